"""Clustered rewrite: compact files that hold narrow ranges of several columns.

The rows are cut in two at a column's median, each half again at another
column's, and so on until there are as many parts as files.  Neighbouring
branches begin with different columns, so even with few files every column
is cut somewhere, and min/max statistics let a lookup on any one of them
skip files.  The medians come from a bounded sample: they decide where rows
are placed, never which rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from racelake.session import checkpoint_root

SAMPLE_ROWS = 20_000


def _cut(rows: list[Row], covered: dict[str, float], used: tuple[str, ...], depth: int, part: int) -> Column:
    """The number of the part that a row belongs to, as nested conditions.

    ``covered`` adds up, for each column, the share of the table that was cut
    by it; the column cut least comes next.
    """
    if depth == 0:
        return F.lit(part)
    for name in sorted(covered, key=lambda c: (used.count(c), covered[c])):
        values = sorted(r[name] for r in rows if r[name] is not None)
        if values and values[0] != values[-1]:
            middle = values[(len(values) - 1) // 2]
            if middle == values[-1]:
                middle = max(v for v in values if v != middle)
            low = [r for r in rows if r[name] is None or r[name] <= middle]
            high = [r for r in rows if r[name] is not None and r[name] > middle]
            covered[name] += 0.5 ** len(used)
            low_part = _cut(low, covered, (*used, name), depth - 1, 2 * part)
            high_part = _cut(high, covered, (*used, name), depth - 1, 2 * part + 1)
            return F.when(F.col(name) > F.lit(middle), high_part).otherwise(low_part)
    return F.lit(part << depth)


def cluster_key(df: DataFrame, columns: Sequence[str], n_parts: int) -> Column:
    """Numbers below ``n_parts`` that are equal for rows close to each other in all ``columns``."""
    share = min(1.0, SAMPLE_ROWS / max(1, df.count()))
    rows = df.select(*columns).sample(share, seed=7).collect()
    return _cut(rows, dict.fromkeys(columns, 0.0), (), max(0, n_parts.bit_length() - 1), 0)


def clustered_rewrite(df: DataFrame, columns: Sequence[str], n_files: int = 8) -> DataFrame:
    """``df`` laid out for a write of at most ``n_files`` clustered files.

    Rows and columns are unchanged; only their placement differs.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    return (df.withColumn("_part", cluster_key(df, columns, n_files))
            .repartitionByRange(n_files, "_part")
            .sortWithinPartitions("_part", *columns)
            .drop("_part"))
