"""Which pit-stop pages are still to fetch."""

from __future__ import annotations

import datetime as dt
import json

from racelake.plans import races
from racelake.schemas import response_schema


def page(n: int, round_: str, offset: int, total: str | None, status: int = 200):
    """A made-up page of pit stops of race 2020/``round_``."""
    body = json.dumps({"MRData": {"total": total, "RaceTable": {"Races": []}}})
    return (n, "2020", round_, f"{round_}?limit=100&offset={offset}", status, body, dt.datetime(2024, 1, 1))


def test_pages_below_the_announced_total_are_listed_until_they_are_held(spark):
    calendar = spark.createDataFrame([("2020", str(r)) for r in range(1, 7)] + [("2011", "1"), ("2020", "1"), (None, "2")],
                                     "race_year string, round string")
    landed = spark.createDataFrame([
        page(1, "1", 0, "250"), page(2, "1", 100, "250"), page(3, "2", 0, "0"), page(4, "3", 0, "many"), page(5, "4", 100, "201"),
        page(6, "5", 0, "90", status=500)], response_schema("pitstops"))
    got = {tuple(r) for r in races.pitstop_pages_fetch_plan(calendar, landed).collect()}
    assert got == {("2020", "1", 200, 250), ("2020", "3", 0, None), ("2020", "4", 0, 201), ("2020", "4", 200, 201),
                   ("2020", "5", 0, None), ("2020", "6", 0, None)}
