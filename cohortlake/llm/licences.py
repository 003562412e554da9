"""Licence scans with marked-up templates.

A template is licence wording in which `<<optional>>...<<end>>` encloses what may
be missing and `<<any N>>` stands for up to N words of the licensee's own. It is
compiled into an automaton over words; a text is accepted where all mandatory
wording matches exactly, word by word, whatever its case, marks and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import pieces, split_words

# Phrases that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Licence notices by the label of what they grant.
TEMPLATES = {
    "gpl-notice": "licensed under the <<optional>>terms of the<<end>> GNU <<optional>>Lesser<<end>> General Public License <<optional>>version <<any 2>><<end>>",
    "apache-notice": "licensed under the Apache License version <<any 2>>",
    "cc-by-nc": "licensed under <<optional>>a<<end>> CC BY NC <<optional>>SA<<end>> <<any 2>>",
    "cc-by-sa": "licensed under <<optional>>a<<end>> CC BY SA <<any 2>>",
    "mit-notice": "<<optional>>released<<end>> under the <<optional>>terms of the<<end>> MIT License",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice <<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of the Software.""",
    "isc-text": """Permission to use, copy, modify, <<optional>>and/or<<end>> <<optional>>and<<end>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
}


def scan_licences(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases and notices in each whole text.

    Returns the other columns in `row`, with `n_words`, `n_base` (places where a
    phrase stands), `first_word` and `last_word` (smallest and largest such start,
    in words from 0, else null), `base_labels`, `labels` (with those of accepted
    templates; both sorted arrays) and `score` (share of the words that belong
    to a phrase or notice). Null counts as an empty text.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    row = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("empty"))
    packed = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"))
    long, names = F.lit(0).cast("long"), F.array(F.lit(""))
    nullable = F.when(F.rand() < 2, long)
    out = packed.select("row", long.alias("n_words"), long.alias("n_base"), nullable.alias("first_word"), nullable.alias("last_word"), names.alias("base_labels"), names.alias("labels"), F.lit(0.0).alias("score")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(markup)) for label, markup in templates.items()]
        for piece in pieces(batches):
            yield _scan(piece, phrases, automata, pa.schema([("row", piece.schema.field("row").type), *((f.name, _TYPES[f.name]) for f in out.fields[1:])]))

    return packed.mapInArrow(scan, out)


_TYPES = {c: pa.int64() for c in ("n_words", "n_base", "first_word", "last_word")} | {c: pa.list_(pa.string()) for c in ("base_labels", "labels")} | {"score": pa.float64()}


@lru_cache(maxsize=4096)
def _hashes(words: str) -> tuple[int, ...]:
    return tuple(split_words(pa.array([words])).hashes.tolist())


class Automaton:
    """States are places in the template; each has the words it accepts and may be left without one."""

    def __init__(self, markup: str):
        self.step: list[tuple[int | None, int]] = []  # the word a state wants (None: any), and the state after it
        self.free: dict[int, list[int]] = {}  # states reached without a word
        opened = []
        for mark, count, words in re.findall(r"<<(optional|end|any (\d+))>>|([^<]+)", markup):
            if mark == "optional":
                opened.append(len(self.step))
                self.step.append((0, len(self.step) + 1))
                self.free[opened[-1]] = [len(self.step)]
            elif mark == "end":
                self.free[opened.pop()].append(len(self.step))
            elif mark:
                end = len(self.step) + int(count)
                for _ in range(int(count)):
                    self.free.setdefault(len(self.step), []).append(end)
                    self.step.append((None, len(self.step) + 1))
            else:
                self.step += [(h, len(self.step) + k + 1) for k, h in enumerate(_hashes(words))]
        self.end = len(self.step)
        self.starts = {word for s in self._closed({0}) if s < self.end and (word := self.step[s][0])}

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free.get(todo.pop(), ()):
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def longest(self, words: np.ndarray) -> int:
        """Number of words of the longest accepted run from the first word on; 0 if there is none."""
        states, found = self._closed({0}), 0
        for k, word in enumerate(words.tolist()):
            states = self._closed({self.step[s][1] for s in states if s < self.end and self.step[s][0] in (None, word)})
            if not states:
                break
            if self.end in states:
                found = k + 1
        return found


def _scan(piece: pa.RecordBatch, phrases: dict[str, str], automata: list[tuple[str, Automaton]], schema: pa.Schema) -> pa.RecordBatch:
    found = split_words(piece.column("text"))
    words, doc, first, n = found.hashes, found.doc, found.first(), piece.num_rows
    base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
    covered, places = np.zeros(len(words) + 1, np.int64), []

    def mark(at: np.ndarray, length: int) -> None:
        np.add.at(covered, at, 1)
        np.add.at(covered, at + length, -1)

    for phrase, label in phrases.items():
        wanted = _hashes(phrase)
        at = np.flatnonzero(words[: max(0, len(words) - len(wanted) + 1)] == np.uint64(wanted[0]))
        for k, h in enumerate(wanted):
            at = at[(words[at + k] == np.uint64(h)) & (doc[at + k] == doc[at])]
        places.append(at)
        mark(at, len(wanted))
        for k in set(doc[at].tolist()):
            base[k].add(label)
    for label, automaton in automata:
        for at in np.flatnonzero(np.isin(words, np.array(sorted(automaton.starts), np.uint64))).tolist():
            if length := automaton.longest(words[at : min(first[doc[at] + 1], at + len(automaton.step))]):
                mark(np.array([at]), length)
                labels[doc[at]].add(label)
    at = np.sort(np.concatenate(places))
    upto = np.searchsorted(at, first)
    count = np.diff(upto)
    at = np.append(at, 0)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    none = count == 0
    return pa.record_batch([
        piece.column("row"), pa.array(found.counts.astype(np.int64)), pa.array(count.astype(np.int64)),
        pa.array(at[upto[:-1]] - first[:-1], mask=none), pa.array(at[np.maximum(upto[1:] - 1, 0)] - first[:-1], mask=none),
        pa.array([sorted(x) for x in base], pa.list_(pa.string())), pa.array([sorted(x | y) for x, y in zip(base, labels)], pa.list_(pa.string())),
        pa.array((inside[first[1:]] - inside[first[:-1]]) / np.maximum(found.counts, 1)),
    ], schema=schema)
