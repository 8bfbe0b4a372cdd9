"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of the hashes of its
shingles have it set.  Documents link if their fingerprints differ in few
bits.  The pairs are found by joining a binary trie of the fingerprints with
itself: two nodes are followed down together, the bits in which their paths
differ add up, and a pair is dropped once they exceed the limit.

To spread the join, the 64 bits are cut into ``limit + 2`` blocks.  Two linked
fingerprints differ in at most ``limit`` of them, so at least two blocks are
equal.  Fingerprints are grouped by each choice of two blocks, and each group
has a trie of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from racelake.llm.common import keep_rows, stored, text_key
from racelake.llm.components import component_roots

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
NODE_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, words_each: int = 4) -> int:
    """The 64-bit fingerprint of a UTF-8 text as a signed number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words_each, len(words))
    starts, ends = starts[:len(words) - k + 1], ends[k - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = b"".join([xxh64_digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist())])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = [fingerprint(t.as_py(), words_each) for t in b.column("text")]
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("text_key"), pa.array(found, pa.int64())], ["doc_id", "text_key", "print"])


class Trie:
    """Fingerprints of one or more groups, sorted, as the leaves of binary tries."""

    def __init__(self, prints: np.ndarray, groups: np.ndarray, limit: int):
        self.prints, self.limit = prints, limit
        self.starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        self.ends = np.append(self.starts[1:], len(prints))
        self.ones: dict[int, np.ndarray] = {}
        near = (np.bitwise_count(prints[1:] ^ prints[:-1]) <= limit) & (groups[1:] == groups[:-1])
        at = np.flatnonzero(near)
        self.links = [(at, at + 1)]
        self._label(np.cumsum(np.concatenate(([0], ~near))))

    def _label(self, labels: np.ndarray) -> None:
        """labels: leaves already known to hang together; changes tells whether a whole node does."""
        self.labels = labels
        self.changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))

    def _middle(self, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the leaves with the bit at ``depth`` set begin in each node."""
        if depth not in self.ones:
            bit = (self.prints >> np.uint64(63 - depth)) & np.uint64(1)
            self.ones[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int64))))
        return high - (self.ones[depth][high] - self.ones[depth][low])

    def join(self) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect all leaves within the limit: enough of them for the components."""
        own = self.ends - self.starts > 1
        first = np.stack([self.starts, self.ends, self.starts, self.ends, 0 * self.starts])[:, own]
        stack = [(0, first)]
        while stack:
            depth, pairs = stack.pop()
            pairs = self._open(pairs)
            if pairs.shape[1] > NODE_PAIRS_AT_ONCE:
                half = pairs.shape[1] // 2
                stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            elif pairs.shape[1] and depth < 64:
                stack.append((depth + 1, self._children(depth, pairs)))
        return tuple(np.concatenate(x) for x in zip(*self.links))

    def _open(self, pairs: np.ndarray) -> np.ndarray:
        """The node pairs still to follow; compares those that are two leaves."""
        a, a_end, b, b_end, _ = pairs
        known = ((self.labels[a] == self.labels[b]) & (self.changes[a] == self.changes[a_end - 1])
                 & (self.changes[b] == self.changes[b_end - 1]))
        leaves = ~known & (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(self.prints[x] ^ self.prints[y]) <= self.limit
        if near.any():
            self._link(x[near], y[near])
        return pairs[:, ~known & ~leaves]

    def _link(self, x: np.ndarray, y: np.ndarray) -> None:
        """Keeps one link for each two sets of leaves that it brings together."""
        _, at = np.unique(self.labels[x] * len(self.labels) + self.labels[y], return_index=True)
        self.links.append((x[at], y[at]))
        root = np.arange(self.labels.max() + 1)
        a, b = self.labels[x[at]], self.labels[y[at]]
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
        self._label(root[self.labels])

    def _children(self, depth: int, pairs: np.ndarray) -> np.ndarray:
        a, a_end, b, b_end, bits = pairs
        a_mid, b_mid = self._middle(depth, a, a_end), self._middle(depth, b, b_end)
        self_pair = a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, bits]),
            np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, ~self_pair]], axis=1)
        a, a_end, b, b_end, bits = below
        return below[:, (a < a_end) & (b < b_end) & (bits <= self.limit) & ((a != b) | (a_end - a > 1))]


def _trie_links(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Joins the tries of whole groups; the rows arrive sorted by group and fingerprint."""
    rest = None
    for b in batches:
        rows = np.stack([b.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("choice", "block", "print")])
        rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
        differs = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        cuts = np.flatnonzero(differs) + 1
        cut = cuts[-1] if len(cuts) else 0
        rest = rows[:, cut:]
        if cut:
            yield _linked(rows[:, :cut], limit)
    if rest is not None and rest.shape[1]:
        yield _linked(rest, limit)


def _linked(rows: np.ndarray, limit: int) -> pa.RecordBatch:
    group = np.concatenate(([0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))))
    order = np.lexsort((rows[2], group))
    prints = rows[2][order]
    a, b = Trie(prints, group[order], limit).join()
    return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (a, b)], ["a", "b"])


def near_links(prints: DataFrame, limit: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``limit`` bits.

    Of the pairs within a set that other links already connect, some are left
    out, so a large set of near copies gives links in proportion to its size.
    """
    n = limit + 2
    edges = [round(i * 64 / n) for i in range(n + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (m >> 63 << 64) for m in (x | y for x, y in combinations(masks, 2))]
    grouped = (prints.select("print").distinct()
               .select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "block"))
               .select(F.col("choice").cast("long"), "block", "print")
               .repartition("choice", "block").sortWithinPartitions("choice", "block", "print"))
    return grouped.mapInArrow(lambda it: _trie_links(it, limit), "a long, b long")


def find_near_copies(docs: DataFrame, words_each: int = 4, limit: int = 4) -> DataFrame:
    """doc_id, fingerprint (hex), component_id, and root, print, text_key per document.

    ``docs`` needs doc_id and text.  component_id is the smallest doc_id that
    links reach, the document's own included; root tells components apart that
    have no doc_id or share their smallest one.  Texts are lower-cased in A-Z;
    one with fewer words than a shingle is hashed whole; null, empty and blank
    texts have fingerprint 0 and link like any other.  An empty table gives an
    empty result.
    """
    rows = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    prints = stored(rows.mapInArrow(lambda it: _fingerprints(it, words_each), "doc_id long, text_key long, print long"))
    roots = component_roots(near_links(prints, limit))
    lowest = (prints.groupBy("print").agg(F.min("doc_id").alias("low"))
              .join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "low", F.coalesce("root", "print").alias("root")))
    named = lowest.join(lowest.groupBy("root").agg(F.min("low").alias("component_id")), "root")
    return (prints.join(named.select("print", "component_id", "root"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
                    "root", "print", "text_key"))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id.

    Where rows repeat that doc_id, the one with the smallest hash of its text stays;
    a component without any doc_id keeps one row as well.
    """
    found = find_near_copies(docs, **options)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows")
    kept = (found.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("rows"))
            .groupBy("root").agg(F.min(first).alias("kept"))
            .select("kept.doc_id", "kept.text_key", "kept.rows"))
    return keep_rows(docs, stored(kept))
