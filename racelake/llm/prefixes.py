"""A trie of conversations: which beginnings they share, and how much that saves.

A prefix of a conversation is known by a digest of all its turns.  Most
prefixes belong to one conversation only.  A count-min sketch of all digests
finds them: its estimate is never below the true count, so an estimate of one
proves that nobody shares the prefix, nor any longer one.  These tails of the
trie are written where they stand.  Only the other prefixes are shuffled and
counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelake.llm.common import stored

WIDTH = 16
ROOT = bytes(WIDTH)
SLICE = 1 << 16
HOT_SHARE = 1000
PREFIXES = "conv_id long, depth long, prefix binary, parent binary, chars long, last boolean"
NOTHING = hashlib.sha256(b"").hexdigest()


def _size(text: Column) -> Column:
    return F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation and depth; each digest covers the one before it and the row's turn."""
    conv, prefix = None, ROOT
    for b in batches:
        parents, prefixes = [], []
        for c, depth, turn in zip(b["conv_id"].to_pylist(), b["depth"].to_pylist(), b["turn"].to_pylist()):
            if c != conv or not depth:
                conv, prefix = c, ROOT
            parents.append(prefix if depth else None)
            if depth:
                prefix = hashlib.sha256(prefix + turn).digest()[:WIDTH]
            prefixes.append(prefix)
        yield pa.RecordBatch.from_arrays(
            [b["conv_id"], b["depth"], pa.array(prefixes, pa.binary()), pa.array(parents, pa.binary()), b["chars"], b["last"]],
            ["conv_id", "depth", "prefix", "parent", "chars", "last"])


def _cells(prefixes: pa.Array, cells: int) -> np.ndarray:
    """The cells of each prefix, one in each row of the sketch.  Digests are evenly spread, so their parts will do."""
    parts = np.frombuffer(b"".join(prefixes.to_pylist()), "<u8").reshape(-1, WIDTH // 8)
    return (parts % np.uint64(cells)).astype(np.int64) + np.arange(parts.shape[1]) * cells


def _sketch(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """Counts of this task's prefixes; two stands for more, too."""
    counts = np.zeros(WIDTH // 8 * cells, np.uint8)
    for b in batches:
        at, n = np.unique(_cells(b["prefix"], cells), return_counts=True)
        counts[at] = np.minimum(counts[at] + n, 2)
    yield from _slices((i, part) for i, part in enumerate(np.split(counts, len(counts) // SLICE)) if part.any())


def _slices(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for i, part in parts:
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["slice", "counts"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up slices sorted by number, one at a time."""
    def sums() -> Iterator[tuple[int, np.ndarray]]:
        at, total = None, None
        for b in batches:
            for i, counts in zip(b["slice"].to_pylist(), b["counts"]):
                part = np.frombuffer(counts.as_buffer(), np.uint8)
                if i != at:
                    if at is not None:
                        yield at, total
                    at, total = i, part
                else:
                    total = np.minimum(total + part, 2)
        if at is not None:
            yield at, total

    yield from _slices(sums())


def _screen(batches: Iterator[pa.RecordBatch], sketch, cells: int) -> Iterator[pa.RecordBatch]:
    """Adds ``alone`` (this prefix or a shorter one of the conversation is proven to be its own) and ``head`` (the first such)."""
    counts, conv, alone = np.frombuffer(sketch.value, np.uint8), None, False
    for b in batches:
        if not len(b):
            continue
        ids = b["conv_id"].to_numpy(zero_copy_only=False)
        single = counts[_cells(b["prefix"], cells)].min(axis=1) == 1
        first = np.concatenate(([ids[0] != conv], ids[1:] != ids[:-1]))
        starts = np.flatnonzero(first)
        at = np.arange(len(ids))
        begin = np.maximum.accumulate(np.where(first, at, 0))
        latest = np.maximum.accumulate(np.where(single, at, -1))
        found = latest >= begin
        if not first[0]:
            found[:starts[0] if len(starts) else len(ids)] |= alone
        before = np.concatenate(([alone and not first[0]], found[:-1])) & ~first
        conv, alone = ids[-1], bool(found[-1])
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found), pa.array(found & ~before)], [*b.schema.names, "alone", "head"])


def _screened(prefixes: DataFrame, max_cells: int) -> DataFrame:
    """``prefixes`` with what the sketch proves.  The sketch has about eight cells for each prefix, ``max_cells`` at most."""
    cells = SLICE
    rows = prefixes.count()
    while cells < min(8 * rows, max_cells):
        cells *= 2
    merged = (prefixes.select("prefix").mapInArrow(lambda it: _sketch(it, cells), "slice int, counts binary")
              .repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, counts binary"))
    whole = bytearray(WIDTH // 8 * cells)
    for r in merged.toLocalIterator():
        whole[r["slice"] * SLICE:(r["slice"] + 1) * SLICE] = r["counts"]
    sketch = prefixes.sparkSession.sparkContext.broadcast(bytes(whole))
    return prefixes.mapInArrow(lambda it: _screen(it, sketch, cells), f"{PREFIXES}, alone boolean, head boolean")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each prefix as comma-joined texts of bounded length."""
    for b in batches:
        keys = b["prefix"].to_pylist()
        ids = pc.cast(b["conv_id"], pa.string()).to_pylist()
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        spans = [(a, z) for a, z in zip(edges, edges[1:]) if a < z]
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[a] for a, _ in spans], pa.binary()), pa.array([b["conv_id"][a].as_py() for a, _ in spans], pa.int64()),
             pa.array([",".join(ids[a:z]) for a, z in spans], pa.string())], ["prefix", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for all texts of a prefix, which follow each other."""
    key, digest = None, None
    for b in batches:
        done = []
        for k, ids in zip(b["prefix"].to_pylist(), b["ids"].to_pylist()):
            if k == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256()
            digest.update(ids.encode())
        yield _hashed(done)
    yield _hashed([] if key is None else [(key, digest.hexdigest())])


def _hashed(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["prefix", "ends_sha256"])


def _ends(shared: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each shared prefix.

    Any number of equal conversations may end at one prefix.  Their sorted ids
    are joined over many ranges; one task then reads the joined texts in order.
    """
    ids = shared.filter("last").select("prefix", "conv_id")
    texts = (ids.repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
             .mapInArrow(_join_ids, "prefix binary, first long, ids string"))
    return (texts.repartition("prefix").sortWithinPartitions("prefix", "first")
            .mapInArrow(_hash_ids, "prefix binary, ends_sha256 string"))


def _with_parent(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id.  Prefixes with more than a thousandth of all members, a thousand at most, are broadcast."""
    members = nodes.agg(F.sum("n_convs")).first()[0] or 0
    names = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    hot = names.filter(F.col("n_convs") * HOT_SHARE > members).drop("n_convs")
    rest = names.filter(F.col("n_convs") * HOT_SHARE <= members).drop("n_convs")
    first = rows.join(F.broadcast(hot), "parent", "left")
    found = first.filter("parent IS NULL OR parent_conv_id IS NOT NULL")
    return found.unionByName(first.filter("parent IS NOT NULL AND parent_conv_id IS NULL").drop("parent_conv_id").join(rest, "parent"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every turn with the digest of its conversation up to there, and depth 0 for the common root."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), F.lit(False).alias("root"),
        F.unhex(F.sha2(F.concat(_size(role), text), 256)).alias("turn"), F.length(text).cast("long").alias("chars"))
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(
        conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select("conv_id", F.lit(None).alias("at"), F.lit(True).alias("root"), F.lit(None).alias("turn"), F.lit(0).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("root"), "at", "turn")
    placed = rows.unionByName(roots).select("conv_id", (F.row_number().over(order) - 1).cast("long").alias("depth"), "turn", "chars",
                                            F.lead(F.lit(1)).over(order).isNull().alias("last"))
    return placed.mapInArrow(_digests, PREFIXES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_cells: int = 1 << 24) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` needs conv_id, turn, role and text; ``conversations`` may name
    more conv_ids, which have no turns.  A node stands for the first ``depth``
    turns, role and text, that its members share; all are members of the root.
    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes below or at the node), saved_tokens
    (characters that members need not repeat, summed over all nodes below and
    at the node) and ends_sha256 (of the ids of members that end here, sorted
    and joined by commas).

    Turns are in order of turn, null first; equal ones in a fixed order by
    content, repeated rows included.  Null roles and texts count as empty.
    Rows without conv_id belong to no conversation.  Without conversations there
    is no node.  ``max_cells`` bounds the sketch, which every task holds: beyond
    an eighth as many turns it proves less and more prefixes are shuffled.
    """
    screened = stored(_screened(stored(conversation_prefixes(turns, conversations)), max_cells))
    shared, tails = screened.filter("NOT alone"), screened.filter("alone")
    heads = tails.filter("head")
    nodes = stored(shared.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("chars").alias("chars"), F.count("*").alias("n_convs")))
    children = (nodes.select("parent").unionByName(heads.select("parent")).filter("parent IS NOT NULL")
                .groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "prefix"))
    nodes = stored(nodes.join(children, "prefix", "left").fillna(0, ["n_children"]))

    # What a node adds to all nodes above it goes up the path of its smallest member.
    adds = nodes.select("conv_id", "depth", F.lit(None).alias("prefix"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                        (F.col("n_children") == 0).cast("long").alias("leaves"))
    adds = adds.unionByName(heads.select("conv_id", "depth", F.lit(None).alias("prefix"), F.lit(0).alias("saved"), F.lit(1).alias("leaves")))
    path = shared.select("conv_id", "depth", "prefix", F.lit(0).alias("saved"), F.lit(0).alias("leaves"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (path.unionByName(adds).select("prefix", F.sum("saved").over(below).alias("saved"), F.sum("leaves").over(below).alias("leaves"))
            .filter("prefix IS NOT NULL").groupBy("prefix").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = (nodes.join(sums, "prefix").join(_ends(shared), "prefix", "left").fillna(NOTHING, ["ends_sha256"]))
    end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING)
    own = tails.select("conv_id", "depth", "parent", "head", F.lit(1).alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
                       F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), end.alias("ends_sha256"))
    joined = inner.select(*(c for c in columns if c != "parent_conv_id"), "parent").unionByName(own.filter("head").drop("head"))
    rest = own.filter("NOT head").withColumn("parent_conv_id", F.col("conv_id"))
    return (_with_parent(joined, nodes).select(*columns).unionByName(rest.select(*columns))
            .select(*(F.col(c) if c == "ends_sha256" else F.col(c).cast("long").alias(c) for c in columns)))
