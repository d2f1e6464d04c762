"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Merging adjacent pairs by rank always ends in the same tokens, and a sequence of
tokens is that result exactly if each adjacent pair in it survives merging on its
own.  So every prefix of a piece of text has one valid last token, found from the
last tokens of shorter prefixes.  Storing those last tokens makes the encoding
linear in the length, lets text be appended without encoding anew, and limits the
work after an edit to its surroundings (``PrefixTable``).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: the split pattern published with the rank file; no token crosses its matches
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: pieces of text whose tokens a task remembers, and the longest of them
REMEMBERED, REMEMBERED_CHARS = 300_000, 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Tokens with their ranks (which are their ids), and which of them may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token
        self.known: dict[int, bool] = {}
        self.edges = lru_cache(None)(self._edges)

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token; None for a byte or a token that merging never makes."""
        parts, end = [token[i:i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, end), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= end:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edges(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """What stands at the token's left and right edge while it is merged, each with the rank that ends it."""
        never = len(self.token)
        if len(token) == 1:
            return [(token, never)], [(token, never)]
        if (halves := self._halves(token)) is None:
            return None
        sides = []
        for side, part in enumerate(halves):
            inner = self.edges(part)
            if inner is None:
                return None
            sides.append([(token, never), (part, self.ranks[token]), *inner[side][1:]])
        return sides[0], sides[1]

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether merging ``before + token`` gives these two tokens again.

        It does unless something at the right edge of the first and at the left edge of
        the second can merge before either is merged into its own token.  Of equal ranks,
        the left one goes first.
        """
        key = self.ranks.get(before, -1) * len(self.token) + self.ranks[token]
        if (answer := self.known.get(key)) is None:
            left, right = self.edges(before) if before else ((), ()), self.edges(token)
            answer = right is not None
            if answer:
                get, never = self.ranks.get, len(self.token)
                for a, end_a in left[1]:
                    for b, end_b in right[0]:
                        rank = get(a + b, never)
                        if rank < end_a and rank <= end_b and rank < never:
                            answer = False
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[key] = answer
        return answer


    def last_token(self, piece: bytes, last: list[bytes]) -> bytes:
        """The last token of the next prefix, given the last tokens of all shorter ones."""
        ranks, fits, end = self.ranks, self.fits, len(last)
        for start in range(max(0, end - self.longest), end):
            token = piece[start:end]
            if token in ranks and fits(last[start], token):
                return token
        raise ValueError(f"no token of the vocabulary ends at byte {end}")

    def ids(self, piece: bytes, last: list[bytes]) -> list[int]:
        """The ids of a whole piece, read backwards from its last token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        out, end = [], len(piece)
        while end:
            out.append(self.ranks[last[end]])
            end -= len(last[end])
        return out[::-1]


class PrefixTable:
    """A piece of text with the last token of each of its prefixes, for text that changes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b"") -> None:
        self.vocabulary, self.piece, self.last = vocabulary, b"", [b""]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is there keeps its entries."""
        self.piece += more
        while len(self.last) <= len(self.piece):
            self.last.append(self.vocabulary.last_token(self.piece, self.last))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes ``start:stop``; returns how many prefixes were looked at.

        Entries before the edit stay.  Behind it, entries are renewed until as many in a
        row as the longest token has bytes come out as before: later ones depend on
        nothing else.
        """
        tail = self.last[stop + 1:]
        self.piece = self.piece[:start] + new + self.piece[stop:]
        del self.last[start + 1:]
        same, first_old = 0, start + len(new) + 1
        for end in range(start + 1, len(self.piece) + 1):
            self.last.append(self.vocabulary.last_token(self.piece, self.last))
            same = same + 1 if end >= first_old and self.last[end] == tail[end - first_old] else 0
            if same > self.vocabulary.longest:
                self.last += tail[end - first_old + 1:]
                return end - start
        return len(self.piece) - start

    def tokens(self) -> list[int]:
        return self.vocabulary.ids(self.piece, self.last)


class LastTokens(dict):
    """The last token of byte prefixes, found when first asked for; words share many of them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__({b"": b""})
        self.ranks, self.fits, self.longest = vocabulary.ranks, vocabulary.fits, vocabulary.longest

    def __missing__(self, prefix: bytes) -> bytes:
        ranks, fits = self.ranks, self.fits
        for start in range(max(0, len(prefix) - self.longest), len(prefix)):
            token = prefix[start:]
            if token in ranks and fits(self[prefix[:start]], token):
                self[prefix] = token
                return token
        raise ValueError(f"no token of the vocabulary ends {prefix!r}")


class Encoder(dict):
    """Packed ids of whole texts; remembers the ids of short pieces."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.vocabulary = Vocabulary(ranks)
        self.last = LastTokens(self.vocabulary)
        self.pieces = regex.compile(PATTERN).findall

    def __missing__(self, text: str) -> bytes:
        piece, ranks = text.encode(), self.vocabulary.ranks
        if len(text) > REMEMBERED_CHARS:
            return np.array(PrefixTable(self.vocabulary, piece).tokens(), dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.last) >= REMEMBERED:
            self.last = LastTokens(self.vocabulary)
        if piece in ranks:
            packed = ranks[piece].to_bytes(4, "little")
        else:
            packed = b""
            while piece:
                token = self.last[piece]
                packed = ranks[token].to_bytes(4, "little") + packed
                piece = piece[:-len(token)]
        self[text] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text or "")))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.token.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def _with_binary(name: str, ranks, keep: list[str], work):
    """The columns ``keep`` of each batch, and ``work`` on each value of its last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            values = pa.array([work(encoder, x.as_py()) for x in batch.columns[-1]], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), values], names=[*keep, name])

    return run


def _ranks(spark: SparkSession, tokenizer_dir: str | None):
    return spark.sparkContext.broadcast(read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, ids`` of each row: the whole text's token ids as packed little-endian 32-bit integers.

    Null texts are empty and have no ids.  Repeated rows stay; other columns are
    ignored.  ``tokenizer_dir`` holds the rank file (default: the environment variable
    TOKENIZER_DIR); it is read once and broadcast, about 1 MB.
    """
    work = _with_binary("ids", _ranks(documents.sparkSession, tokenizer_dir), ["doc_id"], Encoder.encode)
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(work, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids binary"))


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the output of ``encode``."""
    work = _with_binary("decoded", _ranks(encoded.sparkSession, tokenizer_dir), ["doc_id", "ids"],
                        lambda encoder, packed: encoder.decode(packed or b""))
    return encoded.select("doc_id", "ids").mapInArrow(
        work, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    return decode(encode(documents, tokenizer_dir), tokenizer_dir).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole table ``documents``."""
    return token_digests(read_table(spark, folder, "documents"))
