"""A small season worked out by hand, from literal JSON responses to reports.

All names, dates and results below are made up for the test.  Ada is listed
twice; ghost has a result but no driver page; ages use the mean-year rule,
so Ada is 18 on her nineteenth birthday.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from racelake import queries as q

AT = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _envelope(table: str, array: str, records: list, total: int | None = None) -> str:
    return json.dumps({"MRData": {"limit": "100", "offset": "0",
                                  "total": str(total if total is not None else len(records)),
                                  table: {array: records}}})


def _driver(i, given, family, born, nat="Irish"):
    return {"driverId": i, "givenName": given, "familyName": family, "dateOfBirth": born,
            "nationality": nat}


DRIVERS = [_driver("ada", "Ada", "Stone", "2000-03-01"), _driver("ada", "Ada", "Stone",
                                                                    "2000-03-01"),
           _driver("ben", "Ben", "Reed", "1990-06-15"), _driver("cy", "Cy", "Vale", "1985-12-31")]
CIRCUITS = [{"circuitId": c, "circuitName": c.title(), "Location": {"lat": "1", "long": "2",
                                                                    "locality": c,
                                                                    "country": "X"}}
            for c in ("north", "south")]
RACES = [{"season": "2019", "round": r, "raceName": f"GP {r}", "date": d,
          "Circuit": {"circuitId": c, "circuitName": c.title()}}
         for r, d, c in (("1", "2019-03-01", "north"), ("2", "2019-04-01", "south"),
                         ("10", "2019-09-01", "north"))]
RESULTS = {
    "1": [("ben", "Red", "1", "Finished"), ("cy", "Blue", "2", "Finished"),
          ("ada", "Red", "11", "Accident")],
    "2": [("cy", "Blue", "1", "Finished"), ("ben", "Red", "2", "Finished"),
          ("ada", "Red", "10", "Accident")],
    "10": [("ada", "Blue", "1", "Finished"), ("ghost", "Blue", "2", "Accident"),
           ("ben", "Red", "12", "Accident"), ("cy", "Blue", "13", "Collision")],
}
BORN = {"ada": "2000-03-01", "ben": "1990-06-15", "cy": "1985-12-31", "ghost": "1999-01-01"}


def _result(driver, team, pos, status):
    return {"number": "1", "position": pos, "points": "0", "grid": pos, "laps": "50",
            "status": status,
            "Driver": {"driverId": driver, "dateOfBirth": BORN[driver]},
            "Constructor": {"constructorId": team.lower(), "name": team}}


def _write(base, table, rows, keys=()):
    cols = {"response_id": pa.array([r[0] for r in rows], pa.int64())}
    for i, k in enumerate(keys):
        cols[k] = pa.array([r[1 + i] for r in rows], pa.string())
    n = len(keys)
    cols["url"] = pa.array([r[1 + n] for r in rows], pa.string())
    cols["status"] = pa.array([200] * len(rows), pa.int32())
    cols["body"] = pa.array([r[2 + n] for r in rows], pa.string())
    cols["fetched_at"] = pa.array([AT] * len(rows), pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table(cols), os.path.join(base, f"{table}.parquet"))


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("landed"))
    _write(d, "driver_responses", [(1, "drivers.json", _envelope("DriverTable", "Drivers",
                                                                  DRIVERS))])
    _write(d, "circuit_responses", [(2, "circuits.json", _envelope("CircuitTable", "Circuits",
                                                                    CIRCUITS))])
    _write(d, "race_responses", [(3, "2019", "2019/races.json",
                                  _envelope("RaceTable", "Races", RACES))], ("season",))
    rows = []
    for i, (rnd, entries) in enumerate(RESULTS.items()):
        race = {"season": "2019", "round": rnd, "Results": [_result(*e) for e in entries]}
        rows.append((10 + i, "2019", rnd, f"2019/{rnd}/results.json?limit=1000",
                     _envelope("RaceTable", "Races", [race])))
    _write(d, "result_responses", rows, ("race_year", "round"))
    return d


def test_accident_table_and_reports(spark, base):
    facts = q.accident_facts(spark, base).collect()
    assert sorted((r.round, r.driverref, r.age) for r in facts) == [
        (1, "ada", 18), (2, "ada", 19), (10, "ben", 29)]
    assert [tuple(r) for r in q.accidents_by_season(spark, base).collect()] == [(2019, 3)]
    assert sorted((r.circuitref, r.accident_count, r.rnk)
                  for r in q.top_accident_circuits(spark, base).collect()) == [
        ("north", 2, 1), ("south", 1, 2)]
    assert sorted((r.driverref, r.accident_count, r.rnk)
                  for r in q.top_accident_drivers(spark, base).collect()) == [
        ("ada", 2, 1), ("ben", 1, 2)]


def test_standings_and_leaderboard(spark, base):
    st = q.driver_standings(spark, base).collect()
    assert [(r.round, r.driverref, r.calculated_points) for r in st] == [
        (1, "cy", 9), (1, "ben", 10), (2, "ada", 1), (2, "ben", 9), (2, "cy", 10),
        (10, "ada", 10)]
    board = q.season_leaderboard(spark, base, year=2019).collect()
    assert sorted((r.drivername, r.constructorname, r.points, r.rnk) for r in board) == sorted([
        ("Ben Reed", "Red", 19, 1), ("Cy Vale", "Blue", 19, 1), ("Ada Stone", "Blue", 10, 2),
        ("Ada Stone", "Red", 1, 3)])
    assert [r.rnk for r in board] == sorted(r.rnk for r in board)
