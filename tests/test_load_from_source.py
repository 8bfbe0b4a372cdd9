"""A load of all collections from an injected source."""

from __future__ import annotations

import json
import os
import re
import sys
from collections import Counter
from threading import Barrier

from pyspark import cloudpickle

from racelake.plans import refresh
from racelake.schemas import RAW
from racelake.sources.fetch import LIST_PATHS, live_source

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A made-up source: two seasons, 40 circuits on two pages, one race that fails at first.
RACE = {"season": "2020", "round": "1", "raceName": "a", "date": "2020-03-01", "Circuit": {"circuitId": "c0"}}
LISTS = {
    "seasons": ("SeasonTable", "Seasons", [{"season": "2019"}, {"season": "2020"}]),
    "circuits": ("CircuitTable", "Circuits", [{"circuitId": f"c{i}", "circuitName": "x"} for i in range(40)]),
    "constructors": ("ConstructorTable", "Constructors", [{"constructorId": "t"}]),
    "drivers": ("DriverTable", "Drivers", [{"driverId": "d"}]),
    "2019/races": ("RaceTable", "Races", []),
    "2020/races": ("RaceTable", "Races", [RACE, {**RACE, "round": "2"}]),
    "2020/1/results": ("RaceTable", "Races", [{**RACE, "Results": [{"position": "1", "Driver": {"driverId": "d"}}]}]),
    "2020/1/pitstops": ("RaceTable", "Races", [{**RACE, "PitStops": [{"driverId": "d", "stop": "1"}]}]),
}


def source(log: str):
    def fetch(url: str):
        with open(log, "a") as f:
            f.write(url + "\n")
        name, limit, offset = re.fullmatch(r"api://x/(.*)\.json\?limit=(\d+)&offset=(\d+)", url).groups()
        if name not in LISTS:
            return 503, "busy"
        table, array, rows = LISTS[name]
        part = rows[int(offset):int(offset) + int(limit)]
        return 200, json.dumps({"MRData": {"total": str(len(rows)), "limit": limit, table: {array: part}}})

    return fetch


def test_every_page_is_requested_once_and_reaches_the_raw_tables(spark, scratch):
    log = os.path.join(scratch, "requests")
    out = refresh.load_from_source(spark, live_source("api://x", source(log)), f"{scratch}/landed", f"{scratch}/lake").collect()
    with open(log) as f:
        asked = Counter(f.read().split())
    assert set(asked.values()) == {1} and set(asked) == {r["url"] for r in out}
    assert Counter(r["status"] for r in out) == {200: 9, 503: 2}
    layout = refresh.Layout(f"{scratch}/lake")
    rows = {t: layout.read(spark, "raw", t).count() for t in RAW}
    assert rows == {"seasons": 2, "circuits": 40, "constructors": 1, "drivers": 1, "races": 2, "race_results": 1, "pitstops": 1}
    again = refresh.load_from_source(spark, live_source("api://x", lambda url: (503, "busy")), f"{scratch}/landed", f"{scratch}/lake")
    assert again.filter("status = 200").isEmpty()
    assert layout.read(spark, "raw", "circuits").count() == 40
    landed = spark.read.parquet(f"{scratch}/landed/circuit_responses.parquet")
    assert landed.select("response_id").distinct().count() == landed.count() == 3


def test_a_stopped_load_requests_only_missing_pages(spark, scratch):
    """The made-up race 2020/1 has 250 stops on three pages; the first run gets neither its results nor its last page."""
    stops = [{"driverId": "d", "stop": str(i)} for i in range(250)]

    def answers(log: str, broken: tuple):
        def fetch(url: str):
            with open(log, "a") as f:
                f.write(url + "\n")
            if not broken and "2020/2/" in url:
                return 404, None
            if any(b in url for b in broken):
                return None, None
            if "pitstops" in url and "2020/1/" in url:
                offset = int(url.rsplit("=", 1)[1])
                race = {**RACE, "PitStops": stops[offset:offset + 100]}
                return 200, json.dumps({"MRData": {"total": "250", "limit": "100", "RaceTable": {"Races": [race]}}})
            return source(log + "-inner")(url)
        return fetch

    places = (f"{scratch}/landed", f"{scratch}/lake")
    refresh.load_from_source(spark, live_source("api://x", answers(f"{scratch}/1", ("2020/1/results", "offset=200", "2020/2/"))), *places)
    layout = refresh.Layout(places[1])
    refresh.resume_load(spark, "api://x", *places, answers(f"{scratch}/2", ()))
    with open(f"{scratch}/2") as f:
        asked = sorted(u.removeprefix("api://x/2020/") for u in f.read().split())
    assert asked == ["1/pitstops.json?limit=100&offset=200", "1/results.json?limit=1000&offset=0",
                     "2/pitstops.json?limit=100&offset=0", "2/results.json?limit=1000&offset=0"]
    assert layout.read(spark, "raw", "pitstops").count() == 250 and layout.read(spark, "raw", "race_results").count() == 1


def test_the_lists_are_requested_side_by_side(spark, scratch):
    together, ask = Barrier(len(LIST_PATHS), timeout=30), live_source("api://x", source(f"{scratch}/requests"))

    def waiting(entity, keys):
        if entity in LIST_PATHS:
            together.wait()
        return ask(entity, keys)

    out = refresh.load_from_source(spark, waiting, f"{scratch}/landed", f"{scratch}/lake")
    assert out.filter("status = 200").count() == 9
