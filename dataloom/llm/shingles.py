"""Word and shingle hashes of whole texts, computed over Arrow string buffers.

Texts arrive in Arrow batches whose string column is one UTF-8 buffer, so words
are found and hashed for many texts at once with numpy; no Python object is made
for a word.  Words are separated by ASCII bytes only, which never occur inside a
multi-byte UTF-8 character.  Hashes have 64 bits.

Long texts are handled in pieces cut between words, so the extra memory stays
near eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole value (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _separators(spans: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


#: between the words of running text: blank, tab and line ends
WHITE_SPACE = _separators([(0x20, 0x20), (0x09, 0x0D)])
#: every ASCII character but digits and small letters (texts are lower-cased first)
NOT_ALPHANUMERIC = _separators([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: one random-looking value for each byte, small and capital letters alike
_BYTE_VALUES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER)


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse, as far as needed."""

    def __init__(self) -> None:
        self.base = 0xD1342543DE82EF95
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                steps = np.full(n + 1, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


def _hash_piece(data: np.ndarray, cuts: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in ``data``; no word runs over the positions ``cuts``."""
    inside = ~separators[_LOWER[data]]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[cuts] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    _POWERS.reach(len(data))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64),
                           np.cumsum(_BYTE_VALUES[data] * _POWERS.up[:len(data)], dtype=np.uint64)))
    return starts, mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; nulls are empty."""
    column = pc.fill_null(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def hash_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the bounds of each text's words.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``; ASCII capitals
    count as small letters.
    """
    if not len(column):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    data, offsets = text_buffer(column)
    at, end = int(offsets[0]), int(offsets[-1])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while at < end:
        stop = min(end, at + PIECE_BYTES)
        while stop < end:  # move the cut to a text's end or a separator
            near = offsets[np.searchsorted(offsets, stop)]
            gap = np.flatnonzero(separators[_LOWER[data[stop:min(near, stop + PIECE_BYTES)]]])
            if len(gap) or near <= stop + PIECE_BYTES:
                stop = stop + int(gap[0]) if len(gap) else int(near)
                break
            stop += PIECE_BYTES
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop, "right")] - at
        starts, hashes = _hash_piece(data[at:stop], cuts, separators)
        found.append((starts + at, hashes))
        at = stop
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = np.concatenate([s for s, _ in found])
    return np.concatenate([h for _, h in found]), np.searchsorted(starts, offsets)


def hash_sequence(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words."""
    n = len(words) - width + 1
    out = np.full(max(n, 0), width, dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        out = out * _MULTIPLIER + words[k:k + n]
    return mix(out)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words, bounds = hash_words(column)
    shingles = hash_sequence(words, width)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        else:
            yield hash_sequence(words[a:b], b - a) if b > a else words[:0]


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a set of shingles; equal sets have equal keys."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(mix(shingles + _MULTIPLIER), dtype=np.uint64)
        return int(mix(np.array([total + np.uint64(len(shingles)) * _MULTIPLIER], dtype=np.uint64)).view(np.int64)[0])
