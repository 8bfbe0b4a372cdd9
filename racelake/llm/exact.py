"""Find documents with equal texts.

Every input partition reduces its texts to a run: one entry per digest, with
the smallest doc_id and the number of rows.  Runs then merge in rounds, a
fixed number of neighbours at a time, until one run is left.  A digest that
a third of all rows share is thus one entry per run from the start.  The
answers go back the same way: first to each run, then to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.common import SPACES, keep_rows, stored, text_key

RUN_BITS = 33


def find_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Which document each text is a copy of.

    ``docs`` needs doc_id and text.  Texts are equal if they are identical
    after each run of white space is replaced by one space; null counts as
    empty.  Returns one row per row of ``docs``: doc_id, keep_id (smallest
    doc_id among equal texts), group_size, kept, text_sha256, text_key.

    Entries merge only if a second, independent hash and the length of the
    text agree with the digest.  Among rows that repeat the smallest doc_id one is kept.  A null doc_id
    is kept only if its whole group has none.  An empty table gives an empty
    result.
    """
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    rows = stored(
        docs.select("doc_id", plain.alias("plain"), text_key().alias("text_key"))
        .select("doc_id", "text_key", F.unhex(F.sha2("plain", 256)).alias("digest"),
                F.xxhash64(F.octet_length("plain"), F.col("plain")).alias("proof"),
                F.monotonically_increasing_id().alias("row"))
        .withColumn("run", F.shiftright("row", RUN_BITS)))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("row"))
    leaves = rows.groupBy("run", "digest", "proof").agg(F.min(first).alias("first"), F.count("*").alias("n"))
    merged, runs = leaves, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in))
                  .groupBy("run", "digest", "proof").agg(F.min("first").alias("first"), F.sum("n").alias("n")))
        runs = -(-runs // fan_in)
    answers = leaves.select("run", "digest", "proof").join(merged.drop("run"), ["digest", "proof"])
    return (rows.join(answers, ["run", "digest", "proof"])
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                    (F.col("row") == F.col("first.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), "text_key"))


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest doc_id."""
    found = find_copies(docs, **options)
    kept = (found.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
            .filter("kept").select("doc_id", "text_key", "rows"))
    return keep_rows(docs, stored(kept))
