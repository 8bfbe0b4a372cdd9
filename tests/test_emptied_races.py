"""Races whose newest response lists nothing lose their rows; only real JSON counts as a response."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from racelake.plans import audits, ingest, refresh
from racelake.schemas import RAW, response_schema
from racelake.streaming.ingest import PitstopsIngest, ResultsIngest


def response(n: int, records: list | None, array: str = "Results", status: int = 200, body: str | None = None):
    """A made-up response of race 2020/3, fetched on day ``n``."""
    if body is None:
        race = {"season": "2020", "round": "3", array: records}
        body = json.dumps({"MRData": {"total": str(len(records or [])), "RaceTable": {"Races": [race]}}})
    return {"response_id": n, "url": "r?limit=100&offset=0", "status": status, "body": body,
            "fetched_at": dt.datetime(2024, 1, n), "race_year": "2020", "round": "3"}


def landed(spark, entity, *rows):
    schema = response_schema(entity)
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


RESULT = [{"position": "1", "status": "Finished", "Driver": {"driverId": "a"}, "Constructor": {"constructorId": "t"}}]
STOP = [{"driverId": "a", "lap": "1", "stop": "1", "duration": "20.1"}]


def test_stream_empties_results(spark, scratch):
    handler = ResultsIngest(scratch)
    handler(landed(spark, "results", response(1, RESULT)), 0)
    assert handler.raw_results(spark).count() == 1
    handler(landed(spark, "results", response(2, [])), 1)
    assert handler.raw_results(spark).count() == 0
    assert spark.read.schema(RAW["race_results"]).parquet(handler.raw_path).count() == 0
    handler(landed(spark, "results", response(3, None, status=500, body="busy")), 2)
    handler(landed(spark, "results", response(4, RESULT)), 3)
    assert handler.raw_results(spark).count() == 1


def test_stream_empties_pitstops(spark, scratch):
    handler = PitstopsIngest(scratch)
    handler(landed(spark, "pitstops", response(1, STOP, "PitStops")), 0)
    assert handler.raw_pitstops(spark).count() == 1
    handler(landed(spark, "pitstops", response(2, [], "PitStops")), 1)
    assert handler.raw_pitstops(spark).count() == 0
    assert spark.read.schema(RAW["pitstops"]).parquet(handler.raw_path).count() == 0


def test_a_second_full_load_drops_emptied_races(spark, scratch):
    layout = refresh.Layout(scratch)
    refresh.build_results(spark, landed(spark, "results", response(1, RESULT)), scratch)
    refresh.build_results(spark, landed(spark, "results", response(1, RESULT), response(2, [])), scratch)
    assert [layout.read(spark, layer, "race_results").count() for layer in ("raw", "processed")] == [0, 0]


@pytest.mark.parametrize("newest, left", [(response(2, []), 0), (response(2, None, status=500, body="busy"), 1)])
def test_reload_empties_a_race_only_if_it_is_listed_empty(spark, scratch, newest, left):
    refresh.build_results(spark, landed(spark, "results", response(1, RESULT)), scratch)
    out = refresh.reload_race(spark, landed(spark, "results", newest), scratch, "2020", "3")
    assert out.count() == left
    assert refresh.Layout(scratch).read(spark, "raw", "race_results").count() == left


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_json_counts(spark, ansi):
    good = response(1, RESULT)["body"]
    rows = [response(1, None, body=good), response(2, None, body=good + " trailing text"),
            response(3, None, body=good.replace('"', "'")), response(4, None, body=good + good), response(5, None, body=good[:-5]),
            response(6, None, body=good.replace('"1"', "NaN", 1))]
    df = landed(spark, "results", *rows)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rejected = {r["response_id"] for r in audits.rejected_responses({"results": df}).collect()}
        assert rejected == {2, 3, 4, 5, 6}
        assert ingest.ingest_results(df).count() == 1
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
