"""Licence notices in documents, found with a suffix automaton over licence words.

The automaton accepts every run of words of every template.  A document's words are
streamed through it, which gives at each word the longest run ending there that some
template has (the matching statistics).  Long matches are chained along a template, and a
template that is covered to a large part labels the document.  Short fixed phrases are
templates of their own and count wherever they stand in full.

Only stretches in which each two neighbouring words also stand side by side in a
template are streamed; elsewhere no match has more than one word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.shingles import NOT_ALPHANUMERIC, hash_words
from dataloom.sources.tables import read_table

#: phrases that name a licence
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: the wording of notices, by label
NOTICES = {
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
}
#: least words of a match in a chain, most words between two of them, and least covered share of a template
LONG_MATCH, GAP, COVERED = 3, 12, 0.6


class SuffixAutomaton:
    """Accepts all runs of words of several templates, and knows where in them each run ends."""

    def __init__(self, templates: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]  # (template, index of its last word)
        for t, words in enumerate(templates):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].append((t, i))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]].extend(self.ends[state])  # a suffix ends wherever the longer run does

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for exactly the run of ``before`` and ``word``, parted from longer ones if need be."""
        target = self.next[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        part = self._new(self.length[before] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest run that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenceFinder:
    """Phrases and notices of a set of templates in batches of texts."""

    def __init__(self) -> None:
        texts = [*PHRASES, *(t for notices in NOTICES.values() for t in notices)]
        self.labels = [*PHRASES.values(), *(label for label, notices in NOTICES.items() for _ in notices)]
        hashes, bounds = hash_words(pa.array(texts), NOT_ALPHANUMERIC)
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        templates = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        self.sizes = [len(t) for t in templates]
        self.automaton = SuffixAutomaton(templates)
        # the phrases that end wherever a state's runs end: its own and those of its suffixes
        self.whole: list[list[int]] = [[] for _ in self.automaton.next]
        for t in range(len(PHRASES)):
            *_, (state, _) = self.automaton.matches(templates[t])
            self.whole[state].append(t)
        for state in sorted(range(1, len(self.whole)), key=self.automaton.length.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[self.automaton.link[state]]
        n = len(self.vocabulary) + 1
        self.neighbours = np.zeros((n, n), dtype=bool)
        for t in templates:
            self.neighbours[t[:-1], t[1:]] = True

    def stretches(self, column: pa.Array) -> tuple[np.ndarray, Iterator[tuple[int, int, list[int]]]]:
        """Words per text, and the stretches worth streaming: text, first word, word ids."""
        hashes, bounds = hash_words(column, NOT_ALPHANUMERIC)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))
        joined = self.neighbours[ids[:-1], ids[1:]]
        joined[bounds[(bounds > 0) & (bounds < len(ids))] - 1] = False  # not across texts
        edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False]))))
        starts, stops = edges[::2], edges[1::2] + 1
        texts = np.searchsorted(bounds, starts, "right") - 1

        def each() -> Iterator[tuple[int, int, list[int]]]:
            for text, a, b in zip(texts.tolist(), starts.tolist(), stops.tolist()):
                yield text, a - int(bounds[text]), ids[a:b].tolist()

        return np.diff(bounds), each()

    def search(self, column: pa.Array) -> tuple[np.ndarray, dict[int, list[tuple[int, int]]], dict[int, list[tuple]]]:
        """Words per text; per text the phrases (start, template) and long matches (template, end there, end, length)."""
        n_words, stretches = self.stretches(column)
        phrases, long = defaultdict(list), defaultdict(list)
        for text, first, words in stretches:
            found = list(self.automaton.matches(words))
            for i, (state, length) in enumerate(found):
                phrases[text] += [(first + i + 1 - self.sizes[t], t) for t in self.whole[state] if self.sizes[t] <= length]
                if length >= LONG_MATCH and (i + 1 == len(found) or found[i + 1][1] <= length):
                    long[text] += [(t, end, first + i, length) for t, end in self.automaton.ends[state] if t >= len(PHRASES)]
        return n_words, phrases, long

    def chains(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Label, first word, end and covered share of each template that the matches cover well enough."""
        by_template = defaultdict(list)
        for template, there, end, length in matches:
            by_template[template].append((end - length + 1, end + 1, there - length + 1, there + 1))
        out = []
        for template, found in by_template.items():
            size, found = self.sizes[template], sorted(found)
            # per match the most template words that a chain ending with it covers, and where that chain starts
            best: list[tuple[int, int]] = []
            oldest = 0
            for start, _, there, there_end in found:
                while found[oldest][0] + size + GAP < start:  # too far back for any match to reach here
                    oldest += 1
                covered, begin = there_end - there, start
                for (_, end, _, before), (total, first) in zip(found[oldest:len(best)], best[oldest:]):
                    # further along both the text and the template
                    if before < there_end and start - end <= GAP:
                        covered, begin = max((covered, begin), (total + there_end - max(there, before), first))
                best.append((covered, begin))
            # the fullest chains first; a notice that stands twice gives two
            taken: list[tuple[int, int]] = []
            for (covered, begin), (_, end, _, _) in sorted(zip(best, found), key=lambda x: (-x[0][0], x[0][1])):
                if covered < COVERED * size:
                    break
                if all(end <= a or b <= begin for a, b in taken):
                    taken.append((begin, end))
                    out.append((self.labels[template], begin, end, covered / size))
        return sorted(out, key=lambda span: span[1:3])


SPANS = "array<struct<label: string, start: int, stop: int, covered: double>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = LicenceFinder()
    kind = pa.struct([("label", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("covered", pa.float64())])
    for batch in batches:
        n_words, phrases, long = finder.search(batch.column("text"))
        spans = []
        for i in range(len(n_words)):
            own = [(finder.labels[t], start, start + finder.sizes[t], 1.0) for start, t in phrases.get(i, ())]
            own.sort(key=lambda s: s[1])
            spans.append((own, finder.chains(long[i]) if i in long else []))
        rows = lambda k: pa.array([[dict(zip(("label", "start", "stop", "covered"), s)) for s in x[k]] for x in spans], pa.list_(kind))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                                          "phrases": rows(0), "notices": rows(1)})


def licence_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for each row; spans count words of letters and digits from 0.

    Null texts count as empty and have no spans.  Repeated rows are treated alike; other
    columns are ignored.
    """
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _find, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, phrases {SPANS}, notices {SPANS}")


def licence_labels(documents: DataFrame) -> DataFrame:
    """Licence labels of each document, with the places of the phrases.

    ``score`` is the largest covered share of a template: 1 where a phrase stands.
    """
    joined = lambda *spans: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{s}.label") for s in spans]))), ",")
    best = F.array_max(F.concat(F.array(F.lit(0.0)), F.col("phrases.covered"), F.col("notices.covered")))
    return licence_spans(documents).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        joined("phrases").alias("base_labels"), joined("phrases", "notices").alias("labels"), best.alias("score"), "notices")


def run_licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of the whole table ``documents``."""
    return licence_labels(read_table(spark, folder, "documents"))
