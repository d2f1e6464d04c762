"""Toxicity of texts, read through disguises such as ``1d10t``, ``i d i o t`` and ``idiooot``.

A noisy channel turns the intended letters into what is written: letters become
look-alike signs, are repeated, or get signs between them.  A character lattice holds
every reading of a written word; the Viterbi path under a character language model is
the restored word.  The language model counts the distinct words of the whole corpus.
Stems of restored words are weighed by how often labelled documents with them are toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.labelled import fold, labelled_sample, rising_steps
from dataloom.sources.tables import read_table

#: labelled rows used for fitting, and the longest of them in characters
SAMPLE_ROWS, SAMPLE_CHARS = 6000, 20_000
#: every fourth document by its id's fold is held out from fitting
FOLDS, HELD_OUT = 4, 2
#: least score of a document that counts as toxic
THRESHOLD = 0.3
#: letters that a sign can stand for
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a",
               "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
#: natural logarithms of the channel's odds: a letter written as a sign, a repetition, a sign put in between
SIGN, REPEAT, FILLER = -1.0, -0.5, -0.5
#: what leaving out a character costs besides: about a letter's mean surprise, so short readings don't win by length
LEFT_OUT = -2.5
#: and more if it is a look-alike amid the word
LETTER_LEFT_OUT = -12.0
#: a listed stem has so many letters, is in so many toxic texts, and is so many times as frequent there as elsewhere
STEM, LEAST_TEXTS, LEAST_RATIO = 4, 5, 8
#: words that tasks remember, and the longest stem, also the longest word pieced together from fragments
REMEMBERED, LONGEST = 400_000, 60

#: characters that are neither letters nor digits, as they stand in and around words
SIGNS = "".join(set(LOOK_ALIKES) - set("0123456789")) + "\"#%&'*,-./:;<=>?[\\]^_`{}~)"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: classes of characters in the language model: word edge, a to z, any other letter
CLASSES = 28
_CODE = {c: i for i, c in enumerate(LETTERS, 1)}
PARTS = re.compile(r"[^\W_]+")
#: neighbouring fragments of up to four characters, with any white space between them
FRAGMENTS = re.compile(r"(?<!\S)\S{1,4}(?:\s+\S{1,4}(?!\S))+")


def trigram_counts(words: DataFrame) -> np.ndarray:
    """Counts of three classes in a row over the column ``word``; a table of 28 x 28 x 28."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            text = "\n\n".join(["", *batch.column("word").to_pylist(), ""])
            points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
            codes = np.where((points >= 97) & (points <= 122), points - 96, np.where(points == 10, 0, 27))
            total += np.bincount(codes[:-2] * CLASSES ** 2 + codes[1:-1] * CLASSES + codes[2:], minlength=CLASSES ** 3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(at, pa.int32()), "n": pa.array(total[at], pa.int64())})

    # at most 28 ** 3 rows, whatever the corpus
    found = words.mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(CLASSES ** 3)
    out[found["gram"].to_numpy(int)] = found["n"]
    return out.reshape(CLASSES, CLASSES, CLASSES)


def corpus_words(documents: DataFrame) -> DataFrame:
    """The distinct words of all texts (lower case, letters only).

    Each word counts once, so that neither filler nor copies shape the language model.
    """
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"\P{L}+"))
    return documents.select(F.explode(words).alias("word")).where(F.length("word") > 1).distinct()


@dataclass
class Deobfuscator:
    """Restores disguised words; ``log_p[a, b, c]`` is the chance of class c after a and b."""

    log_p: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Deobfuscator:
        pairs = counts.sum(axis=0) + 0.1
        backoff = pairs / pairs.sum(axis=1, keepdims=True)
        mixed = (counts + 5 * backoff) / (counts.sum(axis=2, keepdims=True) + 5)
        # a fifth for letters at random: words in disguise are often rare ones
        return cls(np.log(0.8 * mixed + 0.2 / CLASSES))

    def decode(self, written: str) -> str:
        """The likeliest intended word."""
        return self.read(written)[1]

    def read(self, written: str) -> tuple[float, str]:
        """The likeliest intended word after its log-likelihood (Viterbi over the character lattice).

        A state is the last two classes with the last written character; each keeps its
        best path, as its last letter and the path before.  Letters outside a to z stand for
        themselves.
        """
        written = written.lower()
        log_p = self.log_p
        states: dict[tuple[int, int, str], tuple[float, tuple]] = {(0, 0, ""): (0.0, ())}
        inner = range(len(written) - len(written.lstrip(SIGNS)), len(written.rstrip(SIGNS)))
        for at, c in enumerate(written):
            new: dict[tuple[int, int, str], tuple[float, tuple]] = {}

            def offer(key: tuple[int, int, str], cost: float, path: tuple) -> None:
                if key not in new or new[key][0] < cost:
                    new[key] = (cost, path)

            for (a, b, before), (cost, path) in states.items():
                if c.isalpha():
                    readings = [(c, 0.0)]
                else:
                    readings = [(x, SIGN) for x in LOOK_ALIKES.get(c, "")]
                    offer((a, b, before), cost + FILLER + LEFT_OUT + LETTER_LEFT_OUT * (at in inner and bool(readings)), path)
                for letter, price in readings:
                    code = _CODE.get(letter, 27)
                    offer((b, code, letter), cost + price + float(log_p[a, b, code]), (letter, path))
                    if letter == before:  # written again, meant once
                        offer((a, b, before), cost + price + REPEAT + LEFT_OUT, path)
            states = new or states
        total, path = max(((cost + float(log_p[a, b, 0]), path) for (a, b, _), (cost, path) in states.items()), key=lambda x: x[0])
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return total, "".join(reversed(letters))


def without_copies(texts: list[list[str]]) -> list[int]:
    """Positions of word lists that repeat little of earlier ones, judged by runs of five words."""
    seen: set[tuple[str, ...]] = set()
    kept = []
    for i, words in enumerate(texts):
        runs = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
        if len(runs & seen) <= len(runs) // 5:
            kept.append(i)
        seen |= runs
    return kept


@dataclass
class ToxicityModel:
    """How much each listed stem speaks for a toxic text, and each word of text against it.

    Counts of stems are taken as Poisson with one rate in toxic texts and a lower one in
    others; ``steps`` turn the logarithm of their odds into a probability.
    """

    stems: dict[str, float]
    per_word: float
    reader: Deobfuscator
    steps: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.05))

    def __post_init__(self) -> None:
        self.begun = {w[:n] for w in self.stems for n in range(1, len(w) + 1)}
        self.lengths = sorted({len(w) for w in self.stems})
        self.known: dict[str, tuple[str, ...]] = {}
        self.openings: dict[str, set[str]] = {}

    def read_on(self, written: str, ways: set[str]) -> tuple[set[str], bool]:
        """Follow all readings of ``written`` from beginnings of listed stems to longer ones.

        Returns the beginnings at its end, and whether a stem was complete on the way.  The
        readings are those of ``Deobfuscator.decode``, whatever they cost.
        """
        complete = False
        for c in written.lower():
            if c.isalpha():
                longer = {x for w in ways if (x := w + c) in self.begun}
                ways = longer.union(w for w in ways if w[-1:] == c)
            else:
                longer = {x for w in ways for letter in LOOK_ALIKES.get(c, "") if (x := w + letter) in self.begun}
                ways = ways | longer
            if not ways:
                break
            complete = complete or not self.stems.keys().isdisjoint(longer)
        return ways, complete

    def _start(self, word: str) -> str:
        """The listed stem that a restored word begins with, or nothing."""
        return next((word[:n] for n in self.lengths if word[:n] in self.stems), "")

    def _stem(self, part: str) -> str:
        if not self.read_on(part, {""})[1]:
            return ""
        return self._start(part.lower()) or self._start(self.reader.decode(part))

    def listed(self, written: str) -> tuple[str, ...]:
        """The listed stems of the words that stand in a written one, which signs may part.

        Only words with a reading that begins with a listed stem can have one; the others
        need no decoding.
        """
        if (stems := self.known.get(written)) is None:
            whole = self._stem(written)
            stems = () if written.isalpha() else tuple(filter(None, map(self._stem, PARTS.findall(written))))
            if whole and whole not in stems:
                stems += (whole,)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(written) <= LONGEST:
                self.known[written] = stems
        return stems

    def joined(self, fragments: list[str]) -> Iterator[str]:
        """The listed stems of words that were written in several fragments.

        The blanks between fragments are read as signs put into a word.  That must be
        likelier than that each fragment is a word.
        """
        after = 0
        for i, first in enumerate(fragments):
            if (ways := self.openings.get(first)) is None:
                if len(self.openings) >= REMEMBERED:
                    self.openings.clear()
                ways = self.openings[first] = self.read_on(first, {""})[0] - {""}
            if not ways or i < after or self.listed(first):
                continue
            written = first
            for j in range(i + 1, len(fragments)):
                written += fragments[j]
                ways, complete = self.read_on(fragments[j], ways)
                if not ways or len(written) > LONGEST:
                    break
                if complete:
                    together, word = self.reader.read(written)
                    apart = sum(self.reader.read(x)[0] for x in fragments[i:j + 1])
                    if (stem := self._start(word)) and together + (j - i) * (FILLER + LEFT_OUT) > apart:
                        yield stem
                        after = j + 1
                        break

    def found(self, text: str | None) -> tuple[dict[str, int], float]:
        """How often each listed stem occurs in a whole text, and the logarithm of the odds."""
        words = (text or "").split()
        counts = Counter(chain.from_iterable(map(self.listed, words)))
        for run in FRAGMENTS.findall(text or ""):
            counts.update(self.joined(run.split()))
        return counts, sum(self.stems[s] * n for s, n in counts.items()) - self.per_word * len(words)


def prefixes(words: list[str]) -> set[str]:
    return {w[:n] for w in set(words) for n in range(STEM, min(len(w), LONGEST) + 1)}


def fit(sample: pd.DataFrame, counts: np.ndarray) -> ToxicityModel:
    """List the word stems that toxic texts hold far more often than others.

    Stems come from two thirds of the rows, the step from odds to probability from the
    rest.  Copies of a text count once, else all its words would look telling.  Without
    toxic rows no stem is listed and every score is low.
    """
    lists = [re.findall(r"[^\W\d_]+", (t or "").lower()) for t in sample["text"]]
    kept = [i for i in without_copies(lists) if i % 3 != 2]
    toxic = sample["label"].to_numpy()
    texts = Counter(p for i in kept if toxic[i] for p in prefixes(lists[i]))
    texts = {p for p, n in texts.items() if n >= LEAST_TEXTS}
    seen: tuple[Counter, Counter] = Counter(), Counter()
    words = [1, 1]
    for i in kept:
        words[toxic[i]] += len(lists[i])
        seen[toxic[i]].update(w[:n] for w in lists[i] for n in range(STEM, len(w) + 1) if w[:n] in texts)
    rates = {p: ((seen[0][p] + 1) / words[0], (seen[1][p] + 0.5) / words[1]) for p in texts}
    telling = {p for p, (other, own) in rates.items() if own >= LEAST_RATIO * other}
    shortest = {p for p in telling if not any(p[:n] in telling for n in range(STEM, len(p)))}
    stems = set()
    for stem in shortest:  # lengthened as long as it stays the same words
        while longer := [p for p in telling if p[:-1] == stem and seen[1][p] >= 0.9 * seen[1][stem]]:
            stem = longer[0]
        stems.add(stem)
    model = ToxicityModel({p: math.log(rates[p][1] / rates[p][0]) for p in stems},
                          sum(rates[p][1] - rates[p][0] for p in stems), Deobfuscator.from_counts(counts))
    held = range(2, len(sample), 3)
    if held:
        odds = np.array([model.found(sample["text"][i])[1] for i in held])
        model.steps = rising_steps(odds, toxic[2::3])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, stems`` for the whole text of each row; null texts count as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent.value
        for batch in batches:
            found = [fitted.found(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": pa.array(np.interp([odds for _, odds in found], *fitted.steps), pa.float64()),
                "stems": pa.array([sorted(stems) for stems, _ in found], pa.list_(pa.string()))})

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double, stems array<string>")


def fitted_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Language model of all documents, word list of a bounded sample of labelled ones."""
    sample = labelled_sample(documents, labels, "toxic", fold("doc_id", FOLDS) != HELD_OUT, SAMPLE_ROWS, SAMPLE_CHARS)
    return fit(sample, trigram_counts(corpus_words(documents)))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score below the threshold, with all their columns."""
    sent = documents.sparkSession.sparkContext.broadcast(fitted_model(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent.value
        for batch in batches:
            odds = [fitted.found(t.as_py())[1] for t in batch.column("text")]
            yield batch.filter(pa.array(np.interp(odds, *fitted.steps) < THRESHOLD))

    return documents.mapInArrow(run, documents.schema)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on labelled documents outside the held-out fold, then score every document.

    Repeated rows are scored alike; other columns are ignored.
    """
    return score_toxicity(documents, fitted_model(documents, labels)).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "stems")


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the table ``documents``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
