"""Only real numbers are numbers, whole texts match, and totals don't depend on the order of rows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from racelake.functions.columns import duration_ms, is_classified, lap_ms, lenient_cast
from racelake.plans import analytics, races


def test_text_that_is_no_number_becomes_null(spark):
    given = {"10": 10.0, " 12.5 ": 12.5, "-.5": -0.5, "1e2": 100.0, "7.": 7.0, "10d": None, "1f": None, "0x1p3": None,
             "NaN": None, "Infinity": None, "": None, "1,5": None, "5\n": None}
    df = spark.createDataFrame([(t,) for t in given], "t string")
    got = {r["t"]: r["n"] for r in df.select("t", lenient_cast("t", "double").alias("n")).collect()}
    assert got == given


def test_a_line_break_is_part_of_the_text(spark):
    df = spark.createDataFrame([("Finished", "20.123", "1:28.500"), ("Finished\n", "20.123\n", "1:28.500\n")], "s string, d string, l string")
    assert [tuple(r) for r in df.select(is_classified("s"), duration_ms("d"), lap_ms("l")).collect()] == [(True, 20123, 88500), (False, None, None)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_no_driver_is_lost_with_uneven_points(spark, partitions):
    """Made-up points such as 8.14, whose sum depends on the order when added as floating-point numbers."""
    pick = random.Random(2)
    rows = [(2020, i % 50, f"d{i % 97}", f"t{i % 10}", pick.randrange(3000) / 100, 1 + i % 20) for i in range(6000)]
    df = spark.createDataFrame(rows, "race_year int, round int, driverref string, constructorref string, points double, position int").repartition(partitions)
    totals: dict[str, Decimal] = {}
    for r in rows:
        totals[r[2]] = totals.get(r[2], Decimal(0)) + Decimal(str(r[4]))
    got = analytics.official_driver_championship(df).collect()
    order = sorted(set(totals.values()), reverse=True)
    assert {r["driverref"]: (r["points"], r["rnk"]) for r in got} == {d: (float(t), 1 + order.index(t)) for d, t in totals.items()}
    assert analytics.constructor_championship(df).count() == 10
    calendar = spark.range(50).select(F.lit(2020).alias("race_year"), F.col("id").cast("int").alias("round"), F.lit("c").alias("circuitId"))
    assert races.driver_points_by_circuit(df, calendar).count() == 97
