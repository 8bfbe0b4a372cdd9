"""Fetching on executors, with paging, against an injected fetch function."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

from racelake import queries as q
from racelake.sources.fetch import fetch_pages


# The fake API runs inside executor tasks: ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _page(total, limit, offset, n):
    # made-up API page for the test
    return json.dumps({"MRData": {"total": str(total), "limit": str(limit),
                                  "offset": str(offset),
                                  "RaceTable": {"Races": [{"PitStops": [{}] * n}]}}})


def fake_api(url: str):
    if "/2020/" in url:
        return 503, "<html>busy</html>"
    offset = int(url.split("offset=")[1])
    return 200, _page(250, 100, offset, min(100, 250 - offset))


def test_every_page_of_every_key_is_fetched(spark):
    keys = spark.createDataFrame([("2019", "1"), ("2019", "2"), ("2020", "1"), ("2019", "1")],
                                 "race_year string, round string")
    got = fetch_pages(keys, "api://x/%s/%s/pitstops.json?limit=100", ["race_year", "round"],
                      fetch=fake_api).toPandas()
    ok = got[got["race_year"] == "2019"]
    assert sorted(ok["url"].str.extract(r"offset=(\d+)")[0].astype(int)) == [0, 0, 100, 100,
                                                                            200, 200]
    assert (ok["status"] == 200).all()
    failed = got[got["race_year"] == "2020"]
    assert list(failed["status"]) == [503]


def test_live_query_without_an_api_lands_failures(spark, small_base):
    got = q.fetch_responses_live(spark, small_base).toPandas()
    races = q.ingest_races(spark, small_base).toPandas().dropna(subset=["race_year", "round"])
    assert len(got) == len(races.drop_duplicates(["race_year", "round"]))
    assert got["status"].isna().all()


def test_resume_fetches_only_what_is_missing(spark, odd_base):
    from racelake.sources.fetch import resume_fetches
    missing = q.missing_fetches(spark, odd_base)
    got = resume_fetches(missing, "api://x", fetch=lambda url: (404, "not found")).toPandas()
    want = {(r.kind, r.race_year, r.round) for r in missing.collect()}
    assert {(r.kind, r.race_year, r.round) for r in got.itertuples(index=False)} == want
    assert len(got) == len(want)
