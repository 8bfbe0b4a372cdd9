"""Table writes: reloads touch one race, upserts are idempotent, clustering
keeps rows and narrows file ranges, a rerun of the full refresh changes nothing."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from racelake import queries as q
from racelake.operators.ordered import neighbour_in_order
from racelake.plans import refresh
from tests.compare import assert_same, rows


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_reload_rewrites_only_the_requested_race(spark, small_base, scratch):
    resp = q.responses(spark, small_base, "results")
    refresh.build_results(spark, resp.filter(F.col("fetched_at") <= "2025-07-01"), scratch,
                          as_of="2025-01-01")
    layout = refresh.Layout(scratch)
    before = _files(layout.path("processed", "race_results"))
    raw_before = _files(layout.path("raw", "race_results"))
    others_before = {layer: rows(layout.read(spark, layer, "race_results").filter(
        "NOT (race_year = 2026 AND round = 1)").toPandas()) for layer in ("raw", "processed")}
    refresh.reload_race(spark, resp, scratch, "2026", "1", as_of="2025-01-01")
    after = _files(layout.path("processed", "race_results"))
    raw_after = _files(layout.path("raw", "race_results"))
    season_dir = "race_year=2026/"
    for old, new in ((before, after), (raw_before, raw_after)):
        others_old = {f: t for f, t in old.items() if season_dir not in f}
        others_new = {f: t for f, t in new.items() if season_dir not in f}
        assert others_old == others_new
    for layer in ("raw", "processed"):
        others = layout.read(spark, layer, "race_results").filter("NOT (race_year = 2026 AND round = 1)")
        assert rows(others.toPandas()) == others_before[layer]


def test_upsert_in_two_batches_equals_one_and_rerun_changes_nothing(spark, small_base, scratch):
    resp = q.responses(spark, small_base, "results")
    one = refresh.upsert_results(spark, resp, f"{scratch}/one").toPandas()
    two_path = f"{scratch}/two"
    refresh.upsert_results(spark, resp.filter(F.col("response_id") % 2 == 0), two_path)
    refresh.upsert_results(spark, resp.filter(F.col("response_id") % 2 == 1), two_path)
    two = refresh.upsert_results(spark, resp, two_path).toPandas()
    assert_same(two, one)
    again = refresh.upsert_results(spark, resp, f"{scratch}/one").toPandas()
    assert_same(again, one)


def test_clustered_accidents_keep_rows_and_narrow_files(spark, mid_base, scratch):
    facts = q.accident_facts(spark, mid_base)
    out = refresh.cluster_accident_facts(facts, f"{scratch}/acc", n_files=4)
    assert rows(out.toPandas()) == rows(facts.toPandas())
    files = glob.glob(f"{scratch}/acc/*.parquet")
    assert 1 <= len(files) <= 4
    years = []
    for f in files:
        t = pq.read_table(f, columns=["race_year"]).column(0).to_pylist()
        years.append((min(t), max(t)))
    total = max(y[1] for y in years) - min(y[0] for y in years)
    # each file covers well under the whole span of years
    assert sum(hi - lo for lo, hi in years) < 0.8 * total * len(files)


def test_a_lookup_on_any_cluster_column_skips_files(spark, mid_base, scratch):
    facts = q.accident_facts(spark, mid_base)
    refresh.cluster_accident_facts(facts, f"{scratch}/acc", n_files=8)
    files = [pq.read_table(f).to_pandas() for f in glob.glob(f"{scratch}/acc/*.parquet")]
    for column in refresh.ACCIDENT_CLUSTER_COLUMNS:
        spans = [(f[column].dropna().min(), f[column].dropna().max()) for f in files if f[column].notna().any()]
        values = {v for f in files for v in f[column].dropna()}
        touched = sum(lo <= v <= hi for v in values for lo, hi in spans) / len(values)
        assert touched < 0.8 * len(files), (column, touched)


def test_full_refresh_twice_gives_the_same_tables(spark, small_base, scratch):
    first = q.full_refresh(spark, small_base, as_of="2025-01-01", root=f"{scratch}/a")
    counts = {(r.layer, r.table_name): r.row_count for r in first.collect()}
    assert len(counts) == 16
    layout = refresh.Layout(f"{scratch}/a")
    found = spark.read.parquet(f"{scratch}/a/reports/load_report").toPandas()
    assert rows(found) == rows(q.load_report(spark, small_base).toPandas())
    accidents = layout.read(spark, "presentation", "race_results_accidents").toPandas()
    second = q.full_refresh(spark, small_base, as_of="2025-01-01", root=f"{scratch}/a")
    assert {(r.layer, r.table_name): r.row_count for r in second.collect()} == counts
    assert rows(layout.read(spark, "presentation", "race_results_accidents").toPandas()) \
        == rows(accidents)


def test_previous_row_in_a_hot_group_is_cut_into_ranges(spark):
    data = [("hot", i, i * 10) for i in range(500)] + [("cold", i, -i) for i in range(7)]
    df = spark.createDataFrame(data, "g string, t long, v long")
    got = (neighbour_in_order(df, ["g"], ["t"], ["v"], out="prev")
           .select("g", "t", F.col("prev.v").alias("pv")).toPandas())
    for g, t, pv in got.itertuples(index=False):
        want = None if t == 0 else ((t - 1) * 10 if g == "hot" else -(t - 1))
        assert (pd.isna(pv) and want is None) or pv == want
    nxt = (neighbour_in_order(df, ["g"], ["t"], ["v"], out="next", following=True)
           .select("g", "t", F.col("next.v").alias("nv")).toPandas())
    for g, t, nv in nxt.itertuples(index=False):
        last = 499 if g == "hot" else 6
        want = None if t == last else ((t + 1) * 10 if g == "hot" else -(t + 1))
        assert (pd.isna(nv) and want is None) or nv == want
