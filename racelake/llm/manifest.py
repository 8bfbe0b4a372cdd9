"""A manifest of a table: one hash tree over all rows, with a proof for each.

Every row has a digest, its leaf.  Leaves ascend by id within their group;
runs of neighbours are hashed together, level after level, until one digest is
left, the group's subroot.  The subroots form the top of the tree in the same
way.  Whoever knows the root can check a single row with the digests beside
its path, without the rest of the table.

The tree is cut into aligned blocks, so a group that holds most rows spreads
over many tasks.  A block keeps each of its levels as one string of hex
digests, all of one width: parents are hashes of fixed substrings, and the
siblings of a node are the substrings on its two sides.  The blocks' own roots
are the leaves of the next round.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelake.llm.common import stored

HEX = 64
PARTITION_BITS = 33
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of all values: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's place within its tree, from 0, and the number of nodes of the tree.

    Nodes are sorted over ranges.  A row's number within its range and one row
    of counts per range and tree give its place, so no task sees a whole tree.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("range", F.shiftright("row", PARTITION_BITS)))
    tree = Window.partitionBy("tree")
    ranges = (rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
              .select("tree", "range", F.sum("rows").over(tree).alias("size"),
                      (F.sum("rows").over(tree.orderBy("range")) - F.col("rows") - F.col("first")).alias("shift")))
    return rows.join(ranges, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def _levels(leaves: Column, height: Column, run: int, tallest: int) -> Column:
    """All levels of a block, lowest first, each as one string of digests."""
    width = HEX * run

    def parents(level: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(level), F.lit(width))
        return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(width)), 256)), "")

    return F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(tallest)), F.lit(1), height), F.array(leaves),
                       lambda known, _: F.concat(known, F.array(parents(F.element_at(known, -1)))))


def _siblings(levels: Column, height: Column, place: Column, run: int) -> Column:
    """The digests left and right of a node's path in each run, from its own level up."""

    def beside(level: Column, above: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(run), above))
        own, start = at * HEX + 1, F.floor(at / run) * HEX * run + 1
        return F.struct(F.substring(level, start, own - start).alias("left"),
                        F.substring(level, own + HEX, start + HEX * run - own - HEX).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), height), beside)


def _grow(nodes: DataFrame, order: Sequence[str], run: int, tallest: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round, lowest first, and the root of each tree."""
    nodes = _numbered(nodes, order)
    size = run ** tallest
    rounds = []
    while True:
        block = F.floor(F.col("place") / size)
        height = F.size(F.filter(F.array(*(F.lit(run ** i) for i in range(tallest))), lambda reach: reach < F.col("size")))
        blocks = (nodes.groupBy("tree", "size", block.alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
                  .withColumn("height", height)
                  .withColumn("levels", _levels(F.array_join("nodes.digest", ""), F.col("height"), run, tallest)))
        rounds.append(stored(blocks))
        nodes = rounds[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / size).alias("size"),
                                  F.element_at("levels", -1).alias("digest"), F.lit(None).alias("item"))
        if rounds[-1].filter(F.col("size") > size).isEmpty():
            return rounds, nodes.select("tree", "digest")


def _proofs(rounds: Sequence[DataFrame], tops: DataFrame, run: int, tallest: int) -> DataFrame:
    """Every item with what ``tops`` tells of its tree; ``siblings`` grows from the tree's own to the item's."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for i, blocks in reversed(list(enumerate(rounds))):
        rest = [c for c in above.columns if c not in ("tree", "block", "siblings")]
        own = _siblings(F.col("levels"), F.col("height"), F.col("node.place") % run ** tallest, run)
        below = (blocks.join(above, ["tree", "block"]).withColumn("node", F.explode("nodes"))
                 .withColumn("siblings", F.concat(own, "siblings")))
        above = below.select("tree", F.col("node.place").alias("block"), "siblings", *rest, *(["node.item", "node.digest"] if not i else []))
    return above.drop("block")


def hash_tree(leaves: DataFrame, order: Sequence[str], run: int = 2, tallest: int = 8) -> DataFrame:
    """item, digest, subroot, root and siblings of every leaf.

    ``leaves`` needs group (text, null first), digest (64 hex digits), item
    (anything to carry along) and the columns of ``order``, which sort a group.
    ``run`` neighbours are hashed together; the last ones of a level may be
    fewer.  A block has at most ``run ** tallest`` leaves.  siblings lists the
    digests to the left and right of the path, from the leaf up to the root.
    """
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))
    rounds, subroots = _grow(leaves, order, run, tallest)
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    top, root = _grow(trees, ["item"], run, tallest)
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = _proofs(top, root.select("tree", F.col("digest").alias("root"), none.alias("siblings")), run, tallest)
    tops = tops.select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings")
    return _proofs(rounds, tops, run, tallest).select("item", "digest", "subroot", "root", "siblings")


def fold(digest: str | Column, siblings: str | Column = "siblings") -> Column:
    """The root that a leaf's digest leads to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(siblings, start, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def check_documents(docs: DataFrame, claimed: Mapping[str, Column] | None = None, by: str = "lang",
                    fields: Sequence[str] = FIELDS, **options) -> DataFrame:
    """The manifest of ``docs``, and whether it confirms what is claimed of each row.

    ``claimed`` gives other values for some of the ``fields``, such as those of
    a received copy.  Returns one row per row of ``docs``: doc_id, leaf,
    subroot, root, siblings, folded_root (what the claimed row and the siblings
    lead to) and verified.

    Every row is a leaf, repeated ones too.  Rows with equal ids are in order
    of their digests.  Null and empty values give different leaves.  Rows
    without ``by`` form a group of their own, the first one.  An empty table
    gives an empty result.
    """
    claimed = claimed or {}
    leaf = leaf_digest([F.col(c) for c in fields])
    seen = leaf_digest([claimed.get(c, F.col(c)) for c in fields]) if claimed else leaf
    leaves = stored(docs.select(F.col(by).cast("string").alias("group"), "doc_id", leaf.alias("digest"), seen.alias("seen")))
    tree = hash_tree(leaves.withColumn("item", F.struct("doc_id", "seen")), ["doc_id", "digest"], **options)
    folded = tree.withColumn("folded_root", fold("item.seen"))
    return folded.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_digest(siblings: str | Column = "siblings") -> Column:
    """SHA-256 of all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)
