"""What several text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.session import checkpoint_root

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

BROADCAST_BYTES = 8 << 20
BITMAP_BITS = 1 << 15
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, the shuffle files of a write are removed once it has finished, not when the driver forgets them."""
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: str = "text") -> Column:
    """Tells rows apart that share a doc_id but hold different texts."""
    return F.xxhash64(F.col(text))


def mark_possible(rows: DataFrame, named: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``possible``: false proves that a row's ``keys`` aren't in ``named``, so a join need not shuffle it.

    A bitmap of at most ``BROADCAST_BYTES`` has a bit for each hash of the
    keys.  The more keys are named, the more other rows seem possible too.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(8 * BROADCAST_BYTES))
    part, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    bitmaps = (named.select(part.alias("bits_of"), bit.alias("bit")).groupBy("bits_of")
               .agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    one = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return (rows.join(F.broadcast(bitmaps), part == F.col("bits_of"), "left")
            .withColumn("possible", F.coalesce(one, F.lit(False))).drop("bits_of", "bits"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` (doc_id, text_key, rows) names, each once.

    ``rows`` counts how often the same doc_id and text are stored.  Documents
    stored once need a semi-join only; if some are stored repeatedly, one row
    of each stays.
    """
    key, again = free_name(docs, "text_key"), free_name(docs, "again")
    kept_id, kept_key, kept_again = (free_name(docs, name) for name in ("kept_id", "kept_key", "kept_again"))
    names = kept.select(F.col("doc_id").alias(kept_id), F.col("text_key").alias(kept_key),
                        (F.col("rows") > 1).alias(kept_again))
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_key))
    marked = docs.withColumn(key, text_key())
    if names.filter(F.col(kept_again)).isEmpty():
        return marked.join(names.hint("shuffle_hash"), same, "left_semi").select(*docs.columns)
    joined = marked.join(names, same).withColumn(again, F.col(kept_again))
    once = joined.filter(~F.col(again)).select(*docs.columns)
    many = joined.filter(F.col(again)).dropDuplicates(["doc_id", key]).select(*docs.columns)
    return once.unionByName(many)
