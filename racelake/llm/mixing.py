"""Mix sources to target weights.

The mix takes a share of all words and divides it among the sources by
weight.  No source is read more than ``max_epochs`` times: what a source
cannot give is divided again among the others, by weight, until every target
is feasible (capped water-filling).  A target of 1.4 times a source's words
takes every document once and a seeded 40 % of them a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from racelake.llm.common import BROADCAST_BYTES, WORD, free_name, stored

HALF_RANGE = float(2 ** 63)


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _order(seed: int) -> Column:
    """A seeded place of each document, evenly spread over 0 .. 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def _fill(sources: DataFrame, share: float) -> tuple[float, bool]:
    """The level at which ``min(cap, level * weight)`` adds up to the mix.

    Each step clamps the sources whose cap lies below the level and divides
    the rest among the others.  The level only rises, so the steps end when
    no further source is clamped.  Also tells whether ``sources`` is small
    enough to broadcast.
    """
    total, weight, size = sources.agg(
        F.sum("source_size"), F.sum("weight"),
        F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()
    small = (size or 0) <= BROADCAST_BYTES
    if not total or not weight:
        return 0.0, small
    budget, level, clamped = share * total, share * total / weight, 0
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        n, given, free = sources.filter("weight > 0").agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == clamped or not free:
            return level, small
        clamped, level = n, (budget - given) / free


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
             seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Targets per source and the words each document gives to the mix.

    ``docs`` needs doc_id, text and source; ``weights`` has source and weight,
    one row per source.  Returns two tables:

    * sources: source, source_size, target, epochs (whole repetitions), last
      (documents up to this seeded place are taken once more);
    * documents: doc_id, source, size, place.

    A null source is a source of its own.  A null text has no words.  Sources
    without a weight give nothing.  Rows that repeat a doc_id share their
    place, so they are taken alike.  Empty tables give empty results.

    The extra documents are the first ones in seeded order whose words come
    nearest to the rest of the target.  The order of a source of n documents
    is cut into about sqrt(n) ranges: range totals find the one in which the
    rest runs out, and only that range is scanned in order.
    """
    sized = stored(docs.select("doc_id", "source", n_words().alias("size"), _order(seed).alias("place")))
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = stored(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .join(weights, F.col("source").eqNullSafe(F.col("named")), "left")
        .select("source", "source_size", F.ceil(F.sqrt("rows")).alias("ranges"),
                F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
                (F.lit(float(max_epochs)) * F.col("source_size")).alias("cap")))
    level, small = _fill(sources, share)
    sources = (sources.withColumn("target", F.least("cap", F.lit(level) * F.col("weight")))
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    ranged = _with_source(sized, sources.select("source", "ranges", "rest"), small).withColumn(
        "range", F.floor(F.col("place") / HALF_RANGE * F.col("ranges")))
    before = F.sum("words").over(W.partitionBy("source").orderBy("range")) - F.col("words")
    edge = (ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
            .withColumn("left", F.col("rest") - before)
            .filter("left >= 0 AND left < words")
            .select(F.col("source").alias("edge_source"), F.col("range").alias("edge_range"), "left"))
    through = F.sum("size").over(W.partitionBy("source").orderBy("place"))
    last = (ranged.join(F.broadcast(edge) if small else edge,
                        F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("range") == F.col("edge_range")))
            .withColumn("taken", through - F.col("size") / 2 <= F.col("left"))
            .groupBy("source")
            .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.min("place") - 1).alias("last"))
            .withColumnRenamed("source", "last_source"))
    sources = stored(sources.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
                     .select("source", "source_size", "target", "epochs",
                             F.coalesce("last", F.lit(-1)).alias("last")))
    return (F.broadcast(sources) if small else sources), sized


def _with_source(docs: DataFrame, sources: DataFrame, small: bool) -> DataFrame:
    """Adds the columns of ``sources`` to each document of the source."""
    side = sources.withColumnRenamed("source", "joined_source")
    return docs.join(F.broadcast(side) if small else side,
                     F.col("source").eqNullSafe(F.col("joined_source"))).drop("joined_source")


def mix_amounts(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes) per document."""
    sources, sized = plan_mix(docs, weights, **options)
    side = sources.withColumnRenamed("source", "joined_source")
    copies = F.col("epochs") + (F.col("place") <= F.col("last")).cast("long")
    return (sized.join(side, F.col("source").eqNullSafe(F.col("joined_source")))
            .select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source"))


def mixed_documents(docs: DataFrame, weights: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    sources, _ = plan_mix(docs, weights, seed=seed, **options)
    side = sources.select(*(F.struct(*sources.columns).alias(free_name(docs, "mix_source")),))
    s = side.columns[0]
    copies = F.col(f"{s}.epochs") + (_order(seed) <= F.col(f"{s}.last")).cast("long")
    n = free_name(docs, "copy")
    return (docs.join(side, F.col("source").eqNullSafe(F.col(f"{s}.source")))
            .withColumn(n, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*docs.columns))


def weights_by_position(docs: DataFrame, pattern: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources of ``docs`` in code point order, null last, repeating ``pattern``."""
    order = W.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(pattern)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, pattern)), (place + 1).cast("int")).alias("weight"))
