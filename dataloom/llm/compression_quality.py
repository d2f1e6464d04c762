"""Text quality from how well a text compresses with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled text.  A good text compresses
better with the dictionary of good text, noise better with the other one, and
repeated filler equally well with both.  The difference of the two compressed sizes per
byte of text is turned into a probability with held-back labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.labelled import fold, labelled_sample, rising_steps
from dataloom.sources.tables import read_table

#: labelled rows used for fitting, and the longest of them in characters
SAMPLE_ROWS, SAMPLE_CHARS = 6000, 20_000
#: texts are compressed in blocks, so that the dictionary counts throughout a long text
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 1 << 20
LEVEL = 6
#: bytes that count as saved in every text: a text of a few words shows no difference and has the benefit of the doubt
ALLOWANCE = 4
#: every fifth document by its id's fold is held out from fitting
FOLDS, HELD_OUT = 5, 0
#: least score of a document that counts as good
THRESHOLD = 0.3


def blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text, and the steps from size difference to probability."""

    good: bytes
    bad: bytes
    differences: np.ndarray
    scores: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return out

    def score(self, difference: np.ndarray) -> np.ndarray:
        return np.interp(difference, self.differences, self.scores)


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes that the good dictionary saves against the bad one, per byte of text."""
    data = (text or "").encode()
    good, bad = (sum(len(c.compress(b)) for b in blocks(data)) for c in compressors)
    return (bad - good + ALLOWANCE) / max(len(data), 1)


def fit(sample: pd.DataFrame) -> CompressionModel:
    """Fit on ``text`` and ``label``: dictionaries on two thirds of the rows, probabilities on the rest.

    Where a class has no rows there is nothing to compare; then every score is the share
    of label 1 (0.5 without any rows).
    """
    part = np.arange(len(sample)) % 3 == 2
    contents = []
    for label in (1, 0):
        texts = [t.encode() for t in sample["text"][~part & (sample["label"] == label)] if t]
        # the start of each text: as much as lets all of them take part
        share = DICTIONARY_BYTES // max(len(texts), 1)
        contents.append(b"".join(t[:share] for t in texts))
    model = CompressionModel(*contents, np.zeros(1), np.full(1, sample["label"].mean() if len(sample) else 0.5))
    if min(map(len, contents)) >= 8 and part.any():
        compressors = model.compressors()
        held = sample[part]
        values = np.array([size_difference(t, compressors) for t in held["text"]])
        model.differences, model.scores = rising_steps(values, held["label"].to_numpy())
    return model


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id, difference, score`` for the whole text of each row; null texts count as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent.value
        compressors = fitted.compressors() if min(len(fitted.good), len(fitted.bad)) >= 8 else None
        for batch in batches:
            values = np.array([size_difference(t.as_py(), compressors) if compressors else 0.0
                               for t in batch.column("text")])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "difference": pa.array(values, pa.float64()),
                                              "score": pa.array(fitted.score(values), pa.float64())})

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, difference double, score double")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on labelled documents outside the held-out fold, then score every document.

    Repeated rows are scored alike; other columns are ignored.
    """
    sample = labelled_sample(documents, labels, "quality", fold("doc_id", FOLDS) != HELD_OUT, SAMPLE_ROWS, SAMPLE_CHARS)
    scored = score_quality(documents, fit(sample))
    return scored.select("doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "difference")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the table ``documents``."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
