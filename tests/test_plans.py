"""Physical plans: core jobs stay in the JVM; reads of stored tables prune
partitions and columns and push filters into the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from racelake import queries as q
from racelake.plans import refresh

PYTHON_NODES = ("EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ingest_results", "process_results", "accident_facts",
                                  "season_leaderboard", "top_accident_drivers",
                                  "official_driver_championship", "rejected_responses"])
def test_core_jobs_run_without_python(spark, small_base, name):
    plan = _plan(getattr(q, name)(spark, small_base))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_stored_results_prune_partitions_and_columns(spark, small_base, scratch):
    refresh.build_results(spark, q.responses(spark, small_base, "results"), scratch,
                          as_of="2025-01-01")
    stored = refresh.Layout(scratch).read(spark, "processed", "race_results")
    one = (stored.filter((F.col("race_year") == 2013) & (F.col("status") == "Accident"))
           .select("driverref", "grid"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        one.explain(mode="formatted")
    formatted = out.getvalue()
    assert "PartitionFilters: [isnotnull(race_year" in formatted
    assert "EqualTo(status,Accident)" in formatted
    read_schema = [line for line in formatted.splitlines() if "ReadSchema" in line][0]
    assert "driverref" in read_schema and "laptime_time" not in read_schema
