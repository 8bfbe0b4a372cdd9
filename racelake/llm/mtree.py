"""Exact search for the vectors with the largest inner products.

Vectors get one more component that makes them all equally long.  The nearest
ones to a query are then those with the largest inner product, and distances
obey the triangle inequality, which an M-tree needs.  A tree has pages of
vectors.  A page keeps its centre, its covering radius and each vector's
distance to the centre; pages of pages keep the same.  A query visits pages
in order of the least distance that they can hold, and stops when that is no
better than what it has found.

Every shard of the vectors has a tree.  Queries come in blocks, and each block
meets each shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from racelake.llm.common import stored

PAGE = 128
SLACK = 1e-6


@dataclass
class Page:
    """A node: ``at`` are rows of a leaf, ``pages`` the children of an inner node."""

    centre: np.ndarray
    radius: float
    parent: np.ndarray
    at: np.ndarray | None = None
    pages: list[Page] | None = None
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None
    squared: float = 0.0


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    d = x - y
    return np.sqrt(np.einsum("...i,...i", d, d))


def build(x: np.ndarray, at: np.ndarray, rng: np.random.Generator) -> Page:
    """A tree over rows ``at`` of ``x``; a set of equal vectors is cut anywhere."""
    centre = x[at].mean(axis=0)
    own = _distance(x[at], centre)
    if len(at) <= PAGE:
        return Page(centre, float(own.max()), own, at=at)
    seeds = x[rng.choice(at, min(16, -(-len(at) // PAGE)), replace=False)]
    near = (np.square(seeds).sum(axis=1) - 2 * x[at] @ seeds.T).argmin(axis=1)
    parts = [at[near == i] for i in range(len(seeds)) if (near == i).any()]
    if max(map(len, parts)) > 0.9 * len(at):
        parts = np.array_split(at, 2)
    pages = [build(x, p, rng) for p in parts]
    centres = np.stack([p.centre for p in pages])
    return Page(centre, float(own.max()), _distance(centres, centre), pages=pages, centres=centres,
                radii=np.array([p.radius for p in pages]))


def search(root: Page, scores_of: Callable[[np.ndarray], np.ndarray], ids: np.ndarray, query: np.ndarray, own: int,
           k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, -id) but for id ``own``, best first.

    ``root.squared`` is the squared length that all vectors of the tree have.
    """
    best: list[tuple[int, int]] = []
    limit = np.inf
    queue = [(0.0, 0, root, float(_distance(query, root.centre)))]
    pushed = 0
    while queue:
        least, _, page, far = heapq.heappop(queue)
        if least > limit:
            break
        if page.at is None:
            open_ = np.flatnonzero(np.abs(far - page.parent) - page.radii <= limit)
            d = _distance(page.centres[open_], query)
            for i, away in zip(open_.tolist(), d.tolist()):
                bound = max(0.0, away - page.radii[i])
                if bound <= limit:
                    pushed += 1
                    heapq.heappush(queue, (bound, pushed, page.pages[i], away))
            continue
        at = page.at[(np.abs(far - page.parent) <= limit) & (ids[page.at] != own)]
        scores = scores_of(at)
        if len(best) == k:
            at, scores = at[scores >= best[-1][0]], scores[scores >= best[-1][0]]
        if len(at):
            order = np.lexsort((ids[at], -scores))
            s, i = scores[order], ids[at][order]
            new = np.flatnonzero(np.append(True, (s[1:] != s[:-1]) | (i[1:] != i[:-1])))[:k]
            best = sorted({*best, *zip(s[new].astype(np.int64).tolist(), (-i[new]).tolist())}, reverse=True)[:k]
            if len(best) == k:
                squared = float(query @ query) + root.squared - 2 * best[-1][0]
                limit = np.sqrt(max(0.0, squared)) * (1 + SLACK) + SLACK
    return best


def _matrix(lists: pa.Array, scale: int, width: int) -> np.ndarray:
    """Whole-number components; shorter vectors are filled up with zeros."""
    out = np.zeros((len(lists), width))
    for row, v in zip(out, lists):
        values = v.values.to_numpy(zero_copy_only=False)
        row[:len(values)] = np.floor(values.astype(np.float64) * scale)
    return out


def _width(lists: pa.Array) -> int:
    return max((len(v) for v in lists), default=0)


def _search_shard(batches: Iterator[pa.RecordBatch], scale: int, k: int) -> Iterator[pa.RecordBatch]:
    """Each row holds the vectors of a shard and a block of queries."""
    tree, built = None, None
    for b in batches:
        for r in range(b.num_rows):
            shard = b.column("shard")[r].as_py()
            queries, vectors = b.column("queries")[r].values, b.column("vectors")[r].values
            width = max(_width(queries.field("v")), _width(vectors.field("v")))
            if built != (shard, width):
                ids = vectors.field("id").to_numpy()
                x = _matrix(vectors.field("v"), scale, width)
                squares = np.square(x).sum(axis=1)
                longest = float(squares.max())
                tall = np.column_stack([x, np.sqrt(longest - squares)])
                tree, built = build(tall, np.arange(len(x)), np.random.default_rng(0)), (shard, width)
                tree.squared = longest
            rows = []
            for own, q in zip(queries.field("id").to_pylist(), _matrix(queries.field("v"), scale, width)):
                found = search(tree, lambda at: x[at] @ q, ids, np.append(q, 0.0), own, k)
                rows += [(own, -i, s) for s, i in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["query_id", "vec_id", "score"])


def _usable(v: str) -> Column:
    return F.col(v).isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _blocks(vectors: DataFrame, name: str, rows: int, held: str) -> DataFrame:
    """Vectors gathered into arrays of about ``rows``, dealt out by a hash of their id and place."""
    n = max(1, -(-vectors.count() // rows))
    place = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(n))
    return vectors.withColumn(name, place).groupBy(name).agg(F.collect_list(F.struct("id", "v")).alias(held))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
            shard_rows: int = 16_384, block_rows: int = 1_024) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` largest inner products of each query.

    Both tables need vec_id and embedding.  Components are multiplied by
    ``scale`` and rounded down; scores are exact up to 2^53.  Equal scores are
    ranked by vec_id.  A query doesn't find rows with its own vec_id.  Vectors
    that are null or hold null or non-finite components take no part, nor do
    rows without vec_id; shorter vectors are filled up with zeros.  Rows that
    repeat a vec_id and score count once.  Without vectors or queries the result is empty.
    """
    take = lambda df: df.select(F.col("vec_id").alias("id"), F.col("embedding").alias("v")).filter(_usable("v") & F.col("id").isNotNull())
    shards = stored(_blocks(take(vectors), "shard", shard_rows, "vectors"))
    blocks = _blocks(take(queries), "block", block_rows, "queries")
    each = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(0, _last(shards))))))
    met = each.join(shards, "shard").select("shard", "queries", "vectors")
    found = met.mapInArrow(lambda it: _search_shard(it, scale, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _last(shards: DataFrame) -> int:
    return shards.agg(F.max("shard")).first()[0] or 0
