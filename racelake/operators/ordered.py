"""Scans in order that never need a whole group, or the whole table, in one task.

Rows are range-partitioned by group and order, so a group that holds a third
of all rows spreads over many ranges, and there are more ranges where there
are more rows.  A window looks inside each range; what a range needs to know
of the ones before it comes from a table with one row per group and range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racelake.session import checkpoint_root


def _ranged(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with the number of its range in ``_range``, rising with ``by`` and ``order``.

    Stored, because the scans read it several times and ranges are drawn from a sample.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()


def _join_ranges(rows: DataFrame, ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds the columns of ``ranges`` to the rows of the same group (NULL equals NULL) and range."""
    keys = [*by, "_range"]
    side = ranges.select(*(F.col(c).alias(f"_k_{c}") for c in keys), *(c for c in ranges.columns if c not in keys))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys))
    return rows.join(side, same, "left").drop(*(f"_k_{c}" for c in keys))


def running_max_before(df: DataFrame, order_col: str, value_col: str, by: Sequence[str] = (),
                       out_col: str = "max_before") -> DataFrame:
    """Greatest ``value_col`` among rows of the same ``by`` group with a smaller
    ``order_col``; NULL for the first row of a group.

    ``order_col`` values are expected to be distinct within a group.
    """
    by = list(by)
    rows = _ranged(df, by, [order_col])

    def before(keys: Sequence[str], order: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    ranges = (rows.groupBy(*by, "_range").agg(F.max(value_col).alias("_max"))
              .withColumn("_earlier", F.max("_max").over(before(by, "_range"))).drop("_max"))
    within = rows.withColumn("_within", F.max(value_col).over(before([*by, "_range"], order_col)))
    return (_join_ranges(within, ranges, by)
            .withColumn(out_col, F.greatest("_earlier", "_within")).drop("_range", "_earlier", "_within"))


def neighbour_in_order(df: DataFrame, by: Sequence[str], order: Sequence[str],
                       values: Sequence[str], out: str = "prev", following: bool = False) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the preceding row (or the
    following row when ``following``) of the same ``by`` group in ``order``.

    ``out`` is NULL for the first (last) row of a group.  ``order`` must be
    unique within a group.  The first row of each range takes the last row of
    the nearest earlier range that has rows of its group.
    """
    by = list(by)
    rows = _ranged(df, by, order)

    def direction(columns: Sequence[str]):
        return [F.col(c).desc() if following else F.col(c).asc() for c in columns]

    inside = Window.partitionBy(*by, "_range").orderBy(*direction(order))
    inner = (rows.withColumn("_near", F.lag(F.struct(*values)).over(inside))
             .withColumn("_first", F.row_number().over(inside) == 1))
    pick = F.min_by if following else F.max_by
    ranges = (rows.groupBy(*by, "_range").agg(pick(F.struct(*values), F.struct(*order)).alias("_last"))
              .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*by).orderBy(*direction(["_range"])))).drop("_last"))
    return (_join_ranges(inner, ranges, by)
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_near")))
            .drop("_near", "_first", "_carry", "_range"))
