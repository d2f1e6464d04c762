"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document by its id; the same in every run."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                    rows: int, max_chars: int) -> pd.DataFrame:
    """Texts with their 0/1 ``label``, at most ``rows`` of them, in the order of a hash of the id.

    Only label rows that satisfy ``usable`` take part; an id with several labels has its
    largest.  Texts longer than ``max_chars`` are left out, so at most
    ``rows * max_chars`` characters reach the driver.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") <= max_chars)
    # a join against at most `rows` ids and labels
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    return found.select("doc_id", "text", "label").toPandas().sort_values("doc_id", ignore_index=True)


def rising_steps(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of label 1 as a never-falling function of the value (isotonic regression)."""
    order = np.argsort(values, kind="stable")
    steps: list[list[float]] = []  # sum of labels, rows, first value, last value
    for value, label in zip(values[order].tolist(), labels[order].tolist()):
        steps.append([label, 1, value, value])
        while len(steps) > 1 and steps[-2][0] / steps[-2][1] >= steps[-1][0] / steps[-1][1]:
            last = steps.pop()
            steps[-1] = [steps[-1][0] + last[0], steps[-1][1] + last[1], steps[-1][2], last[3]]
    x = np.array([v for s in steps for v in s[2:]])
    y = np.repeat([(s[0] + 0.5) / (s[1] + 1) for s in steps], 2)
    return x, np.maximum.accumulate(y)
