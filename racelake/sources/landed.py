"""Read landed response tables.

Responses are landed as Parquet, one table per collection, under a base
location.  Reading selects only the columns the caller needs, so the scan
prunes the (large) ``body`` column wherever a job does not parse it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from racelake.schemas import RESPONSE_TABLES


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base: str, table: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table named ``table`` under ``base``."""
    df = spark.read.parquet(table_path(base, table))
    return df.select(*columns) if columns else df


def read_responses(spark: SparkSession, base: str, entity: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The landed responses of one collection: drivers, results, ..."""
    return read_table(spark, base, RESPONSE_TABLES[entity], columns)
