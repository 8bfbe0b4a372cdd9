"""Remove passages that stand in more than one place.

A window of ``words`` words is repeated if its words also start anywhere
else.  Counting every window of a corpus would move it several times over, so
windows grow: only those whose half-length windows are repeated are looked at
in full length, and windows of either length are hashed from two halves.

* Of the half-length windows inside a window, the one with the smallest hash
  stands for it.  Neighbouring windows mostly share theirs and form a span.
  Equal windows have equal half-length windows, so a window can only be
  repeated if its span's half-length window is.
* Spans that pass are extended to full windows.  Equal spans, as copied texts
  have, are extended once and counted as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from racelake.llm.common import mark_possible, stored, text_key

LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SPAN = 32


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of ``length`` words, from those of its two (overlapping) halves."""
    if length == 1:
        return words
    half = (length + 1) // 2
    h = window_hashes(words, half)
    a, b = h[:len(words) - length + 1], h[length - half:]
    return (a ^ (a >> np.uint64(31))) * LEFT + (b ^ (b >> np.uint64(29))) * RIGHT


def _lowest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    if width == 1:
        return h
    half = (width + 1) // 2
    low = _lowest(h, half)
    return np.minimum(low[:len(h) - width + 1], low[width - half:])


def spans(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' hashes, the first window of each span, and each span's half-length hash."""
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    h = np.frombuffer(b"".join(map(xxh64_digest, words)), ">u8").astype(np.uint64)
    half = (length + 1) // 2
    low = _lowest(window_hashes(h, half), length - half + 1)
    new = np.concatenate(([True], low[1:] != low[:-1]))
    starts = np.flatnonzero(new)
    if (np.diff(np.append(starts, len(low))) > SPAN).any():
        at = np.arange(len(low))
        starts = np.flatnonzero((at - starts[np.cumsum(new) - 1]) % SPAN == 0)
    return window_hashes(h, length), starts, low[starts]


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").split()


def _ends(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.append(starts, len(windows))[1:]


def _list(parts: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    flat = np.concatenate([np.empty(0, np.int64), *(p.view(np.int64) for p in parts)])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), pa.array(flat, kind))


def _find_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        halves, whole, twice = [], [], []
        for text in b.column("text"):
            windows, starts, low = spans(_words(text), length)
            last = _ends(windows, starts) - 1
            halves.append(low)
            whole.append((windows[starts] * LEFT ^ windows[last]) * RIGHT
                         + (last - starts).astype(np.uint64))
            twice.append(len(np.unique(windows)) < len(windows))
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_key"), _list(halves), _list(whole), pa.array(twice)],
                                         ["doc_id", "text_key", "halves", "whole", "twice"])


def _extend(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The full windows of the spans asked for."""
    for b in batches:
        names, found = [], []
        for text, asked in zip(b.column("text"), b.column("asked").to_pylist()):
            windows, starts, _ = spans(_words(text), length)
            ends = _ends(windows, starts)
            for x in asked:
                names.append((x["span"], x["n"]))
                found.append(windows[starts[x["at"]]:ends[x["at"]]])
        span, n = zip(*names) if names else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(span, pa.int64()), pa.array(n, pa.int64()), _list(found)],
                                         ["span", "n", "windows"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the words of repeated windows."""
    for b in batches:
        n_words, n_removed, kept = [], [], []
        for text, marked in zip(b.column("text"), b.column("marked").to_pylist()):
            words = _words(text)
            keep = words
            if marked:
                _, starts, _ = spans(words, length)
                at = np.array([(starts[x["at"]], x["mask"]) for x in marked], np.int64)
                bits = (at[:, 1:] >> np.arange(SPAN)) & 1
                hit = (at[:, :1] + np.arange(SPAN))[bits == 1]
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, hit, 1)
                np.add.at(edge, hit + length, -1)
                keep = [w for w, c in zip(words, np.cumsum(edge).tolist()) if not c]
            n_words.append(len(words))
            n_removed.append(len(words) - len(keep))
            kept.append(b" ".join(keep))
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])],
            ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_key") == F.col(f"{b}.text_key"))


def remove_repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed, kept_text and kept_sha256 per document.

    ``docs`` needs doc_id and text.  Removes each word that a repeated window
    of ``words`` words covers; the first occurrence goes too, and windows of
    one document can repeat each other.  Kept words are joined by one space.
    Words are what white space separates, unchanged.  Texts that are null,
    empty or shorter than a window lose nothing.  Rows that repeat a doc_id
    and its text are copies like any other.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    found = stored(texts.mapInArrow(
        lambda it: _find_spans(it, words),
        "doc_id long, text_key long, halves array<long>, whole array<long>, twice boolean"))
    places = found.select("doc_id", "text_key", "twice", F.posexplode(F.arrays_zip("halves", "whole")).alias("at", "x")) \
        .select("doc_id", "text_key", "twice", "at", F.col("x.halves").alias("half"), F.col("x.whole").alias("span"))
    repeated = (places.groupBy("half").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n"))
                .filter("n > 1").select("half"))
    candidates = stored(places.join(repeated, "half").select("doc_id", "text_key", "at", "span"))
    asked = stored(candidates.groupBy("span").agg(F.min(F.struct("doc_id", "text_key", "at")).alias("x"), F.count("*").alias("n"))
             .groupBy("x.doc_id", "x.text_key").agg(F.collect_list(F.struct("x.at", "span", "n")).alias("asked")))
    known = ["doc_id", "text_key"]
    extended = stored(
        mark_possible(texts, asked, known).filter("possible").alias("t").join(asked.hint("shuffle_hash").alias("a"), _same("t", "a")).select("text", "asked")
        .mapInArrow(lambda it: _extend(it, words), "span long, n long, windows array<long>"))
    windows = extended.select("span", "n", F.posexplode("windows").alias("i", "window"))
    again = windows.groupBy("window").agg(F.sum("n").alias("all")).filter("all > 1").select("window")
    masks = windows.join(again, "window").groupBy("span").agg(
        F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
    marked = stored(candidates.join(masks, "span").groupBy("doc_id", "text_key")
                    .agg(F.collect_set(F.struct("at", "mask")).alias("marked")))
    seen = mark_possible(texts, marked, known)
    whole = seen.filter("NOT possible").select("doc_id", "text", F.lit(None).cast(marked.schema["marked"].dataType).alias("marked"))
    rest = (seen.filter("possible").alias("t").join(marked.hint("shuffle_hash").alias("m"), _same("t", "m"), "left")
            .select("t.doc_id", "text", "marked"))
    return whole.union(rest).mapInArrow(
        lambda it: _cut(it, words), "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
