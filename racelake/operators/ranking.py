"""Dense ranking and top-k by distinct value.

A dense rank depends on the distinct values only.  They are few where the
values are counts or totals, so they alone go through the window; the ranks
are then joined back to the rows.  Ties can return more than k rows, and no
task holds all rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_dense_rank(df: DataFrame, measure: str, by: Sequence[str] = (), ascending: bool = False,
                   rank_name: str = "rnk", k: int | None = None) -> DataFrame:
    """``df`` with the dense rank of ``measure`` within ``by``; only ranks up to ``k`` if given."""
    order = F.col(measure).asc() if ascending else F.col(measure).desc()
    keys = [*by, measure]
    ranks = (df.select(*keys).distinct()
             .withColumn(rank_name, F.dense_rank().over(Window.partitionBy(*by).orderBy(order))))
    if k is not None:
        ranks = ranks.filter(F.col(rank_name) <= k)
    ranks = ranks.select(*(F.col(c).alias(f"_rank_{c}") for c in keys), rank_name)
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_rank_{c}"))
    return df.join(ranks, same).drop(*(f"_rank_{c}" for c in keys))


def top_ranks(df: DataFrame, measure: str, k: int = 10, by: Sequence[str] = (),
              ascending: bool = False, rank_name: str = "rnk") -> DataFrame:
    """Rows whose dense rank of ``measure`` (within ``by``) is at most ``k``."""
    return add_dense_rank(df, measure, by, ascending, rank_name, k)
