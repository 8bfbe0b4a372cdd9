"""Estimates against exact answers computed in pandas."""

from __future__ import annotations

import math

import numpy as np

from racelake import queries as q
from racelake.functions.columns import duration_ms
from racelake.plans import analytics


def test_distinct_drivers_within_bounds(spark, mid_base):
    res = q._results(spark, mid_base).toPandas()
    exact = (res.dropna(subset=["race_year"]).groupby("race_year")["driverref"].nunique())
    got = q.approx_distinct_drivers_per_season(spark, mid_base).toPandas()
    got = dict(zip(got["race_year"], got["drivers_est"]))
    assert set(got) == set(exact.index)
    for year, n in exact.items():
        if n < 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


def test_distinct_drivers_large_season_uses_the_sketch(spark):
    rows = [(2000, f"d{i}") for i in range(5000)] + [(2001, "a"), (2001, "b"), (2001, None)]
    df = spark.createDataFrame(rows, "race_year int, driverref string")
    got = dict(analytics.approx_distinct_drivers_per_season(df).collect())
    assert got[2001] == 2
    assert abs(got[2000] - 5000) <= 250


def test_pitstop_quantiles_within_rank_error(spark, mid_base):
    stops = q.processed(spark, mid_base, "pitstops")
    d = (stops.select("race_year", duration_ms("duration").alias("d"))
         .dropna().toPandas())
    got = q.approx_pitstop_duration_quantiles(spark, mid_base).toPandas()
    for r in got.itertuples(index=False):
        vals = np.sort(d[d["race_year"] == r.race_year]["d"].to_numpy())
        assert r.stops == len(vals)
        for qq, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = math.ceil(qq * len(vals))
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            assert v in vals
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(vals) or lo <= target <= hi


def test_heavy_constructors_found(spark, mid_base):
    res = q._results(spark, mid_base).toPandas()
    n = len(res)
    counts = res.groupby("constructorref", dropna=False).size()
    got = q.approx_heavy_constructors(spark, mid_base).toPandas()
    got = dict(zip(got["constructorref"], got["rows_est"]))
    for team, c in counts.items():
        if c >= 0.05 * n:
            assert team in got
        if c < 0.8 * 0.05 * n:
            assert team not in got
    for team, est in got.items():
        assert abs(est - counts[team]) <= 0.01 * n
