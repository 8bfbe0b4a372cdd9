"""Table sinks and catalog management for the three layers.

Tables are Parquet folders under one root, registered in the session catalog
as external tables of the namespaces ``raw``, ``processed`` and
``presentation``.  Partitioned tables are written by path with an explicit
partition-overwrite mode per write, never a session-wide setting:

* :func:`overwrite_partitions` replaces only the partitions present in the
  input;
* :func:`replace_rows` replaces the rows of some keys, such as the results of
  one race, and writes only the partitions (seasons) that hold them;
* :func:`replace_partitioned` replaces the whole table;
* :func:`overwrite_table` replaces an unpartitioned table.

Every write brings the rows of a partition together first, so a partition is
a few files of a useful size instead of one file per task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.session import at_once

LAYERS = ("raw", "processed", "presentation")


def table_location(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def create_layers(spark: SparkSession, root: str, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Create the layer namespaces if absent, each located under ``root``.

    Returns (layer, location) as the catalog describes them.
    """
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} "
                  f"LOCATION '{root.rstrip('/')}/{layer}'")
    rows = []
    for layer in layers:
        info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE {layer}").collect()}
        rows.append((layer, info.get("Location")))
    return spark.createDataFrame(rows, "layer string, location string")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register(spark: SparkSession, name: str, path: str, schema: T.StructType,
             partition_by: Sequence[str] = ()) -> None:
    """Register (or re-point) an external Parquet table over ``path`` and make
    newly written partitions and files visible."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{parts} "
              f"LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def read_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table folder with its declared schema (partition values keep
    their declared types instead of inferred ones)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_path`, but without rows where nothing is stored yet."""
    try:
        return read_path(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def partition_folder(path: str, partition: Mapping[str, object]) -> str:
    """Where a table keeps the rows of one partition."""
    def text(value: object) -> str:
        if value is None or value == "":
            return "__HIVE_DEFAULT_PARTITION__"
        return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))

    return "/".join([path, *(f"{k}={text(v)}" for k, v in partition.items())])


def clear_partition(spark: SparkSession, path: str, schema: T.StructType,
                    partition: Mapping[str, object]) -> None:
    """Replace the rows of one partition by none, which a dynamic overwrite cannot do."""
    inside = T.StructType([f for f in schema.fields if f.name not in partition])
    overwrite_table(spark.createDataFrame([], inside), partition_folder(path, partition))


def matching(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``columns`` are in ``keys`` (not in it with ``left_anti``); NULL equals NULL."""
    side = keys.select(*(F.col(c).alias(f"_key_{c}") for c in columns))
    return df.join(side, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in columns)), how)


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition together; large partitions are shared by several tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, path: str) -> None:
    """Create or wholly replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all others keep their files.

    An empty ``df`` changes nothing.
    """
    (_by_partition(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _stored_names(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Partition values as they are read back: an empty text is stored as NULL."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns({c: F.nullif(c, F.lit("")) for c in partition_by if c in texts})


def replace_rows(df: DataFrame, covered: DataFrame, path: str, schema: T.StructType, keys: Sequence[str],
                 partition_by: Sequence[str]) -> None:
    """Replace the stored rows whose ``keys`` are in ``covered`` by ``df``.

    ``keys`` include the partition columns.  Only partitions that ``covered``
    names are written: their other rows are carried over, and one that is left
    without rows is emptied.  The new files take the place of the old ones when
    all are written, so the table can be read meanwhile.  ``df`` is read twice.
    """
    spark = df.sparkSession
    covered = _stored_names(covered.select(*keys), partition_by).distinct()
    touched = [r.asDict() for r in covered.select(*partition_by).distinct().collect()]
    if not touched:
        return
    inside = reduce(or_, (reduce(and_, (F.col(c).eqNullSafe(F.lit(v)) for c, v in p.items())) for p in touched))
    stored = read_if_present(spark, path, schema).filter(inside)
    rows = matching(stored, covered, keys, "left_anti").unionByName(df.select(*schema.fieldNames()))
    left = _stored_names(rows.select(*partition_by), partition_by).distinct()
    emptied = matching(stored.select(*partition_by).distinct(), left, partition_by, "left_anti").collect()
    overwrite_partitions(rows, path, partition_by)
    for row in emptied:
        clear_partition(spark, path, schema, row.asDict())


def replace_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace a whole partitioned table: partitions absent from ``df`` vanish."""
    (_by_partition(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Drop a table if present and create it empty with a fixed schema.

    Dropping an external table leaves its files, so the folder is also
    overwritten with an empty frame of the schema.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    register(spark, name, path, schema)


def table_location_of(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next((r[1] for r in rows if r[0] == "Location"), None)


def _bare(uri: str) -> str:
    return uri.removeprefix("file:").strip("/")


def _same_place(a: str | None, b: str) -> bool:
    return a is not None and _bare(a) == _bare(b)


def create_if_absent(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Create an empty table at ``path`` unless the table already lives there."""
    if not _same_place(table_location_of(spark, name), path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        register(spark, name, path, schema)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace the rows of an existing table, matching columns by position."""
    df.write.insertInto(name, overwrite=True)
    df.sparkSession.catalog.refreshTable(name)


def create_table_as(spark: SparkSession, df: DataFrame, name: str, path: str,
                    schema: T.StructType, replace: bool = False) -> None:
    """Store a query as a new table; fails if the table exists unless ``replace``."""
    if spark.catalog.tableExists(name) and not replace:
        raise ValueError(f"table {name} already exists")
    overwrite_table(df, path)
    register(spark, name, path, schema)


def count_rows(spark: SparkSession, tables: Sequence[tuple[str, str, str, T.StructType]]
               ) -> DataFrame:
    """(layer, table_name, row_count) of stored tables, in one job.

    ``tables`` holds (layer, table_name, path, schema).
    """
    def part(layer: str, name: str, path: str, schema: T.StructType) -> DataFrame:
        return (read_path(spark, path, schema).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))

    return reduce(DataFrame.unionByName, at_once(spark, *(partial(part, *t) for t in tables)))
