"""Table sinks: partition-wise and whole replacement, positional inserts,
create-table-as and the layer namespaces."""

from __future__ import annotations

import glob

import pytest

from racelake.sources import tables as tb
from racelake.schemas import ddl

SCHEMA = ddl("driverref string, points int, race_year string, round string")


def _rows(spark, path):
    return sorted(tuple(r) for r in tb.read_path(spark, path, SCHEMA).collect())


def test_partition_overwrite_keeps_other_races_and_replace_drops_them(spark, scratch):
    rounds = [("a", 1, "2019", "1"), ("b", 2, "2019", "2"), ("c", 3, "2019", "10")]
    reload = [("z", 9, "2019", "2")]
    kept, replaced = f"{scratch}/kept", f"{scratch}/replaced"
    for path in (kept, replaced):
        tb.overwrite_partitions(spark.createDataFrame(rounds, SCHEMA), path,
                                ["race_year", "round"])
    tb.overwrite_partitions(spark.createDataFrame(reload, SCHEMA), kept, ["race_year", "round"])
    tb.replace_partitioned(spark.createDataFrame(reload, SCHEMA), replaced,
                           ["race_year", "round"])
    assert _rows(spark, kept) == [("a", 1, "2019", "1"), ("c", 3, "2019", "10"),
                                  ("z", 9, "2019", "2")]
    assert _rows(spark, replaced) == [("z", 9, "2019", "2")]
    tb.overwrite_partitions(spark.createDataFrame([], SCHEMA), kept, ["race_year", "round"])
    assert len(_rows(spark, kept)) == 3


def test_insert_matches_columns_by_position(spark, scratch):
    tb.create_layers(spark, scratch)
    target = ddl("driverref string, points int")
    tb.recreate_table(spark, "processed.position_check", target, f"{scratch}/pc")
    other_names = spark.createDataFrame([("ada", 7)], "who string, score int")
    tb.insert_overwrite(other_names, "processed.position_check")
    assert [tuple(r) for r in spark.table("processed.position_check").collect()] == [("ada", 7)]


def test_create_table_as_refuses_an_existing_table_unless_replacing(spark, scratch):
    tb.create_layers(spark, scratch)
    schema = ddl("x int")
    df = spark.createDataFrame([(1,)], schema)
    tb.create_table_as(spark, df, "presentation.once", f"{scratch}/once", schema, replace=True)
    with pytest.raises(ValueError):
        tb.create_table_as(spark, df, "presentation.once", f"{scratch}/once", schema)
    tb.create_table_as(spark, spark.createDataFrame([(2,)], schema), "presentation.once",
                       f"{scratch}/once", schema, replace=True)
    assert [r.x for r in spark.table("presentation.once").collect()] == [2]


def test_layers_are_created_once(spark, scratch):
    first = {r.layer for r in tb.create_layers(spark, scratch).collect()}
    again = {r.layer for r in tb.create_layers(spark, scratch).collect()}
    assert first == again == {"raw", "processed", "presentation"}


def test_races_of_a_season_share_files_and_are_replaced_one_by_one(spark, scratch):
    by, keys, path = ["race_year"], ["race_year", "round"], f"{scratch}/t"
    first = spark.createDataFrame([(f"d{i}", i, year, str(i)) for year in ("2019", "2020", "") for i in range(40)], SCHEMA)
    tb.replace_rows(first, first, path, SCHEMA, keys, by)
    assert len(glob.glob(f"{path}/**/*.parquet", recursive=True)) == 3
    again = spark.createDataFrame([("new", 1, "2019", "7"), ("new", 1, "", "7")], SCHEMA)
    covered = spark.createDataFrame([("2019", "7"), ("2019", "8"), ("", "7")], "race_year string, round string")
    tb.replace_rows(again, covered, path, SCHEMA, keys, by)
    left = [tuple(r) for r in tb.read_path(spark, path, SCHEMA).collect()]
    assert len(left) == 119 and ("new", 1, "2019", "7") in left and ("new", 1, None, "7") in left
    assert not {("d7", 7, "2019", "7"), ("d8", 8, "2019", "8"), ("d7", 7, None, "7")} & set(left)
    tb.replace_rows(first.limit(0), first.filter("race_year = '2020'"), path, SCHEMA, keys, by)
    assert {r[2] for r in tb.read_path(spark, path, SCHEMA).collect()} == {"2019", None}
