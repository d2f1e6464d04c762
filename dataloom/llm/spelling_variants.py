"""Spelling variants: words one edit apart, each led back to the most frequent spelling.

Words are compared in sorted lists.  The words of a list that begin alike form a range, and
a row of the edit matrix between a question and the letters they share is worked out once
for the whole range.  Only the three cells next to the diagonal can be within one edit.
Where all three are beyond it, the range is skipped; the others are split by the next letter.
numpy does this for all questions of a list at once, one letter a step.

Two words one edit apart share their first or their last half, taken from the shorter word.
So there are lists by first half, and lists of reversed words by last half, and a word never
meets a vocabulary, only the words it shares a half with.  A half that very many words share
is cut into parts, and each part asks each other part.

The vocabulary is counted in all texts and grows with them; nothing of it is broadcast or
collected but the number of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataloom.session import materialize

#: Latin letters, with and without marks; these bounds also take in the signs for times and divided by
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: most words of one half that are compared in one list
LIST_WORDS = 50_000
#: how many different words a task counts before it hands them on
_COUNTED = 300_000
_LONG = 1_000_000
#: how many questions are asked of a list at a time
_ASKED = 20_000
_FAR = np.int8(2)


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode(errors="surrogatepass").lower().decode(errors="surrogatepass")


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in the whole texts of ``docs``, A-Z in lower case.

    A null text has no words.  Only ``text`` is read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                text = lower_ascii(text.as_py() or "")
                # the words of a very long text are never listed at once
                seen.update(LETTERS.findall(text) if len(text) < _LONG else (found[0] for found in LETTERS.finditer(text)))
                if len(seen) >= _COUNTED:
                    yield _counted(seen)
                    seen.clear()
        yield _counted(seen)

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})


def _one_edit_apart(letters: np.ndarray, asking: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (question, other) of words exactly one edit apart that share their first ``shared`` letters.

    ``letters`` holds one word a row, in sorted order and padded with zeros to one letter
    more than the length of the questions, the rows in ``asking``.
    """
    length = letters.shape[1] - 1
    differs = letters[1:] != letters[:-1]
    # how many letters each word has in common with the one before
    common = np.concatenate([[-1], np.where(differs.any(axis=1), differs.argmax(axis=1), length + 1)])
    starts = np.flatnonzero(common < shared)
    at, asked = np.searchsorted(starts, asking, "right") - 1, asking
    # cells of the edit matrix for one letter less, as many, and one more of the question
    less = np.full(len(asked), 1 if shared else _FAR, np.int8)
    same, more = np.zeros(len(asked), np.int8), np.ones(len(asked), np.int8)
    for depth in range(shared, length + 1):
        # split each range by its next letter
        inner = np.flatnonzero(common <= depth)
        first = np.searchsorted(inner, starts)
        count = np.diff(np.append(first, len(inner)))[at]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(first[at], count) + step
        asked, less, same, more = (np.repeat(x, count) for x in (asked, less, same, more))
        starts = inner
        letter = letters[starts[at], depth]
        below = np.minimum(less + (letters[asked, max(depth - 1, 0)] != letter), same + 1)
        if depth == length:  # the word ends here, or has this one letter more than the question
            near = np.where(letter == 0, same, below) == 1
            return asked[near], starts[at[near]]
        # words that end before the question's last letter aren't in the list
        level = np.minimum(np.minimum(same + (letters[asked, depth] != letter), more + 1), below + 1)
        above = np.minimum(more + (letters[asked, depth + 1] != letter), level + 1)
        alive = np.minimum(np.minimum(below, level), above) < _FAR
        at, asked = at[alive], asked[alive]
        less, same, more = (np.minimum(x[alive], _FAR).astype(np.int8) for x in (below, level, above))


def _search(table: pa.Table) -> pa.Table:
    """For the words of some lists: how many words are near in them, and the most frequent one of these."""
    frame = table.to_pandas()
    results = []
    for (backward, length, _, _), part in frame.groupby(["backward", "length", "row_part", "column_part"], sort=False):
        length = int(length)
        spelt = part["word"].str[::-1] if backward else part["word"]
        words = spelt.to_numpy().astype(f"U{length + 1}")
        order = np.argsort(words)
        part, words = part.iloc[order], words[order]
        letters = words.view(np.uint32).reshape(len(words), length + 1)
        sizes = (letters != 0).sum(axis=1)
        asks, answers = part["asks"].to_numpy(), part["answers"].to_numpy()
        asking = np.flatnonzero(asks & (sizes == length))
        half = length // 2
        found = [_one_edit_apart(letters, asking[i:i + _ASKED], half) for i in range(0, len(asking), _ASKED)]
        if not found:
            continue
        a, b = (np.concatenate(side) for side in zip(*found))
        keep = answers[b]
        if backward:  # words that share their first half as well have met in another list
            alike = np.ones(len(a), bool)
            for i in range(1, half + 1):
                alike &= letters[a, sizes[a] - i] == letters[b, sizes[b] - i]
            keep &= ~alike
        a, b = a[keep], b[keep]
        longer = sizes[b] > length  # these don't ask themselves
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        words, n = part["word"].to_numpy(), part["n"].to_numpy()
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(words.astype(str))] = np.arange(len(words))
        order = np.lexsort((rank[b], -n[b], a))
        a, b = a[order], b[order]
        word, first, near = np.unique(a, return_index=True, return_counts=True)
        results.append(pa.table({"word": pa.array(words[word], pa.string()), "near": near,
                                 "form": pa.array(words[b[first]], pa.string()), "form_n": n[b[first]]}))
    empty = pa.schema([("word", pa.string()), ("near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]).empty_table()
    return pa.concat_tables([empty, *results])


def _halves() -> Column:
    """The lists a word is in: with words of its length or one more, and with those of its length or one less."""
    length, word = F.length("word"), F.col("word")
    lists = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        lists += [F.struct(F.lit(False).alias("backward"), size.alias("length"), F.substring(word, F.lit(1), half).alias("half")),
                  F.struct(F.lit(True).alias("backward"), size.alias("length"), F.reverse(F.substring(F.reverse(word), F.lit(1), half)).alias("half"))]
    return F.filter(F.array(*lists), lambda x: x["length"] > 0)


def nearest(counts: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``word, near, form, form_n`` for each of ``counts`` (``word, n``) that has words one edit away.

    ``near`` is their number, ``form`` the most frequent of them, then the first in code-point order.
    """
    lists = counts.select("word", "n", F.explode(_halves()).alias("list"))
    lists = lists.select("word", "n", "list.*", F.xxhash64("list").alias("key"))
    # at most 4 / list_words of the vocabulary's size
    crowded = (lists.groupBy("key").count().where(F.col("count") > list_words)
               .select("key", F.ceil(F.col("count") / list_words).cast("int").alias("parts")))
    own, parts = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    meeting = lambda row, column, asks, answers: F.struct(row.alias("row_part"), column.alias("column_part"),
                                                          asks.alias("asks"), answers.alias("answers"))
    meetings = F.concat(F.transform(parts, lambda i: meeting(F.col("own"), i, F.lit(True), i == F.col("own"))),
                        F.transform(F.filter(parts, lambda i: i != F.col("own")), lambda i: meeting(i, F.col("own"), F.lit(False), F.lit(True))))
    dealt = (lists.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
             .select("word", "n", "backward", "length", "key", F.explode(meetings).alias("m")).select("*", "m.*").drop("m"))
    tasks = counts.count() * 4 // list_words + 1
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("key", "row_part", "column_part"), F.lit(tasks))).drop("key")
    found = dealt.groupBy("task").applyInArrow(_search, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("near").alias("near"), best.alias("best"))
            .select("word", "near", "best.form", (-F.col("best.n")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of ``forms`` (``word, form``).

    Each round doubles the steps taken.  Counts at least double along a chain, so chains are short.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(onward, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def variants(counts: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words of ``counts`` (``word, n``, each word once).

    Words need ``least_length`` characters and ``least_count`` occurrences.  A word's form is
    the most frequent word one inserted, deleted or replaced character away, if it is at
    least ``ratio`` times as frequent, else null; ties go to the first in code-point order.
    The root is where following the forms ends, the word itself without one.  ``n_near``
    counts all words one edit away.  Null words are left out, and an empty table gives an
    empty result.
    """
    words = materialize(counts.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n"), "vocabulary")
    near = words.join(nearest(words), "word", "left")
    follows = F.col("form_n") >= ratio * F.col("n")
    near = materialize(near.select("word", "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(follows, F.col("form")).alias("form"), F.when(follows, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
