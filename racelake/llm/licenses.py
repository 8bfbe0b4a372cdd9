"""Find license notices in texts.

Two ways together.  Phrases are looked up word by word.  Notices that were
reworded or cut are found by an exact set-similarity join: a block of text
matches a template if it contains at least a given share of the template's
different words.  Blocks are lines, and, since notices are often wrapped, all
runs of words across lines that are a little longer than the template.

Template words are ordered by how many documents hold them, rarest first.  A
block that holds enough of a template must hold one of its first few words
(prefix filter), must be long enough (length filter), and must have enough
words left behind the first common one (positional filter).  So nearly all
texts are dismissed by a look at a few rare words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

class Template(NamedTuple):
    """A notice; ``needs`` are words that tell its license from others, ``never`` words that mean another one."""

    label: str
    text: str
    needs: str = ""
    never: str = ""


# Opening words of public licenses and the short notices by which texts refer to them.
TEMPLATES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction", "deal"),
    Template("mit", "Released under the MIT License", "mit license"),
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
             "apache"),
    Template("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                    "Public License as published by the Free Software Foundation", "gnu"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met", "binary"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc", "sa nd"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
             "commons sharealike", "noncommercial"),
)

_IN_WORDS = {*range(48, 58), *range(97, 123), *range(128, 256)}
WORDS = bytes(b | 32 if 65 <= b <= 90 else b if b in _IN_WORDS else 32 for b in range(256))
LINES = bytes(10 if b == 10 else WORDS[b] for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


class Templates:
    """Templates with their words in global order and an index of their prefixes."""

    def __init__(self, templates: tuple[Template, ...], counts: Mapping[bytes, int], least: float):
        self.rank = {w: (counts.get(w, 0), w) for t in templates for w in split_words(t.text.encode())}
        self.items, self.spans, self.index, self.needs, self.never = [], [], defaultdict(list), [], []
        for label, text, needs, never in templates:
            words = sorted({*split_words(text.encode())}, key=self.rank.get)
            need = max(1, math.ceil(least * len(words) - 1e-9))
            for at, w in enumerate(words[:len(words) - need + 1]):
                self.index[w].append((len(self.items), at))
            self.items.append((label, frozenset(words), need))
            self.needs.append(frozenset(split_words(needs.encode())))
            self.never.append(frozenset(split_words(never.encode())))
            self.spans.append(math.ceil(len(split_words(text.encode())) / least))
        self.prefixes = frozenset(self.index)

    def find(self, block: set[bytes]) -> Iterator[tuple[str, float]]:
        """Labels of the templates that the block contains, and how much of each."""
        for t, common in self._contained(block):
            if self.never[t].isdisjoint(block):
                yield self.items[t][0], common / len(self.items[t][1])

    def find_runs(self, text: list[bytes]) -> Iterator[tuple[str, float]]:
        """The same for the best run of words of ``text``, wherever its lines end."""
        for t, _ in self._contained({*text}):
            label, words, need = self.items[t]
            common = _most_in_a_run(text, words, self.spans[t], self.needs[t], self.never[t])
            if common >= need:
                yield label, common / len(words)

    def _contained(self, block: set[bytes]) -> Iterator[tuple[int, int]]:
        """Templates of which the block has enough words, and how many."""
        own = sorted((w for w in block if w in self.rank), key=self.rank.get)
        tried = set()
        for place, w in enumerate(own):
            for t, at in self.index.get(w, ()):
                if t in tried:
                    continue
                tried.add(t)
                _, words, need = self.items[t]
                if self.needs[t] <= block and len(own) >= need and min(len(words) - at, len(own) - place) >= need:
                    common = len(words & block)
                    if common >= need:
                        yield t, common


def _most_in_a_run(text: list[bytes], words: frozenset[bytes], span: int, needs: frozenset[bytes] = frozenset(),
                   never: frozenset[bytes] = frozenset()) -> int:
    """The most different ``words`` that ``span`` words of ``text`` in a row hold, all of ``needs`` and none of ``never`` among them."""
    inside, held, most, told = deque(), Counter(), 0, words | never
    for at, w in enumerate(text):
        if w in told:
            inside.append((at, w))
            held[w] += 1
            while inside[0][0] <= at - span:
                _, old = inside.popleft()
                held[old] -= 1
                if not held[old]:
                    del held[old]
            if len(held) > most and needs <= held.keys() and never.isdisjoint(held):
                most = len(held)
    return most


def _places(joined: bytes, phrase: bytes) -> list[int]:
    """Where the words of ``phrase`` begin, counted in words; both are framed by spaces."""
    found, words, last, at = [], 0, 0, joined.find(phrase)
    while at >= 0:
        words += joined.count(b" ", last, at)
        found.append(words)
        last, at = at, joined.find(phrase, at + 1)
    return found


def _scan(batches: Iterator[pa.RecordBatch], phrases: Mapping[str, str], templates: Templates) -> Iterator[pa.RecordBatch]:
    framed = [(b" " + b" ".join(split_words(p.encode())) + b" ", label) for p, label in phrases.items()]
    for b in batches:
        rows = []
        for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
            raw = text.as_py() or b""
            words = split_words(raw)
            joined = b" " + b" ".join(words) + b" "
            places = {p: _places(joined, p) for p, _ in framed}
            starts = [x for v in places.values() for x in v]
            base = {label for p, label in framed if places[p]}
            found = Counter()
            if not templates.prefixes.isdisjoint(words):
                for label, share in templates.find_runs(words):
                    found[label] = max(found[label], share)
                for line in raw.translate(LINES).split(b"\n"):
                    block = set(line.split())
                    if not templates.prefixes.isdisjoint(block):
                        for label, share in templates.find(block):
                            found[label] = max(found[label], share)
            rows.append({"doc_id": doc_id, "n_words": len(words), "n_base": len(starts),
                         "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                         "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {*found})),
                         "score": 1.0 if base else float(max(found.values(), default=0.0))})
        yield pa.RecordBatch.from_pylist(rows, SCHEMA)


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _holders(batches: Iterator[pa.RecordBatch], vocabulary: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    held = Counter()
    for b in batches:
        for text in b.column("text"):
            held.update(vocabulary.intersection(split_words(text.as_py() or b"")))
    yield pa.RecordBatch.from_arrays([pa.array([*held], pa.binary()), pa.array([*held.values()], pa.int64())], ["word", "n"])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: tuple[Template, ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """License notices per row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places where a phrase stands), first_word
    and last_word (its smallest and largest start, in words from 0, else null),
    base_labels (of phrases), labels (of phrases and of templates of which a
    line or a run of words holds at least ``least``), and score: 1 for a phrase, else the largest
    share of a template found.  A template's own words, such as the license's
    name, must be there whatever the share.  Repeated rows are scanned alike; an
    empty table gives an empty result.  Words are letters and digits, lower-cased in
    A-Z.  Null and empty texts have no words and no labels.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    vocabulary = frozenset(w for t in templates for w in split_words(t.text.encode()))
    counts = (texts.select("text").mapInArrow(lambda it: _holders(it, vocabulary), "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())
    index = Templates(templates, {bytes(r["word"]): r["n"] for r in counts}, least)
    return texts.mapInArrow(
        lambda it: _scan(it, phrases, index),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
