"""Data-quality operators: de-duplication, audits and load counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_keep_least(df: DataFrame, subset: Sequence[str], by: str = "source") -> DataFrame:
    """One row per distinct ``subset`` value, keeping the least ``by``.

    NULLs compare equal, as in GROUP BY.  Columns outside ``subset`` and
    ``by`` are taken from the surviving row.  Planned as a partial and a final
    aggregate, so repeated keys are combined before the shuffle.
    """
    rest = [c for c in df.columns if c not in subset and c != by]
    agg = F.min_by(F.struct(by, *rest), F.col(by)) if rest else None
    if agg is None:
        return df.groupBy(*subset).agg(F.min(by).alias(by)).select(*df.columns)
    return (df.groupBy(*subset).agg(agg.alias("_keep"))
            .select(*subset, "_keep.*").select(*df.columns))


def dedupe_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in ``subset`` (all columns by default) appear once."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def null_key_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed column is NULL; nothing is removed from ``df``."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)


def repeated_values(df: DataFrame, columns: Sequence[str], count_name: str = "count") -> DataFrame:
    """Values of ``columns`` that occur in more than one row, with their counts."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def cast_failure_counts(raw: DataFrame, casts: Mapping[str, tuple[str, object]],
                        table_name: str) -> DataFrame:
    """Count values that a lenient cast turned into NULL, per column.

    ``casts`` maps an output column name to ``(raw column, cast expression)``.
    One pass over ``raw``: each row becomes one small record per failing
    column, then a grouped count with the least failing text.
    """
    items = [F.when(F.col(src).isNotNull() & expr.isNull(),
                    F.struct(F.lit(name).alias("column_name"), F.col(src).alias("raw")))
             for name, (src, expr) in casts.items()]
    failing = raw.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("f"))
    return (failing.groupBy(F.col("f.column_name").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("f.raw").alias("example"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "failures", "example"))
