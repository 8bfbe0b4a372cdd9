"""Ingest jobs: landed responses to raw tables.

Each job takes the landed response table of its collection and returns the
raw rows as a DataFrame; writing is a separate step (see
:mod:`racelake.sources.tables`).  For every url only its latest usable
response counts; results count the latest usable response per race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions.columns import stamp_lineage
from racelake.operators.nested import prune_empty
from racelake.operators.responses import (complete_races, latest_pages, latest_per,
                                          parse_responses, usable_condition)
from racelake.schemas import RAW

# Earliest season with pit-stop data, compared as text like the request key.
PITSTOP_FIRST_SEASON = "2012"

RESULT_TOP_LEVEL = ("number", "position", "positionText", "points", "Driver", "Constructor",
                    "grid", "laps", "status", "Time", "FastestLap")


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW[table].fields])


def collection_records(responses: DataFrame, name: str) -> DataFrame:
    """Record elements of the latest usable page of every url."""
    pages = latest_pages(responses, name)
    return pages.select(F.inline("records"))


def ingest_seasons(responses: DataFrame, source: str = "", as_of=None) -> DataFrame:
    rows = collection_records(responses, "seasons").select("season")
    return conform_raw(stamp_lineage(rows, source, as_of), "seasons")


def ingest_circuits(responses: DataFrame, source: str = "", as_of=None) -> DataFrame:
    rows = collection_records(responses, "circuits").select(
        F.col("circuitId").alias("circuitref"), "url", "circuitName",
        F.col("Location.lat").alias("latitude"), F.col("Location.long").alias("longitude"),
        F.col("Location.locality").alias("locality"), F.col("Location.country").alias("country"))
    return conform_raw(stamp_lineage(rows, source, as_of), "circuits")


def ingest_constructors(responses: DataFrame, source: str = "", as_of=None) -> DataFrame:
    rows = collection_records(responses, "constructors").select(
        F.col("constructorId").alias("constructorref"), F.col("name").alias("constructorname"),
        "nationality")
    return conform_raw(stamp_lineage(rows, source, as_of), "constructors")


def ingest_drivers(responses: DataFrame, source: str = "", as_of=None) -> DataFrame:
    rows = collection_records(responses, "drivers").select(
        F.col("driverId").alias("driverref"), F.col("givenName").alias("firstname"),
        F.col("familyName").alias("lastname"), "dateOfBirth", "nationality")
    return conform_raw(stamp_lineage(rows, source, as_of), "drivers")


def race_elements(responses: DataFrame) -> DataFrame:
    """Race elements of the latest usable page of every race-calendar url."""
    return collection_records(responses, "races")


def ingest_races(responses: DataFrame, source: str = "", as_of=None) -> DataFrame:
    """Race calendars; the year is the payload's season, not the request's."""
    rows = race_elements(responses).select(
        F.col("season").alias("race_year"), "round", "raceName",
        F.col("date").alias("race_date"),
        F.col("Circuit.circuitId").alias("circuitId"),
        F.col("Circuit.circuitName").alias("circuitName"))
    return conform_raw(stamp_lineage(rows, source, as_of), "races")


def latest_result_races(responses: DataFrame) -> DataFrame:
    """Per requested race, ``Races[0]`` of its latest usable non-empty response."""
    parsed = parse_responses(responses.filter(F.col("status") == 200), "results")
    return latest_per(parsed, ["race_year", "round"],
                      ["response_id", "fetched_at", F.get("records", 0).alias("race")],
                      usable_condition(non_empty=True))


def flatten_result_records(recs: DataFrame, keep=("race_year", "round")) -> DataFrame:
    """Result records (one column per top-level field) to the raw results columns.

    Blank top-level values become NULL and records left with nothing are
    dropped; a record without ``Time`` or ``FastestLap`` gets NULLs there.
    """
    recs = prune_empty(recs.select(*keep, *RESULT_TOP_LEVEL), RESULT_TOP_LEVEL)
    return recs.select(
        "number", "position", "grid", "laps", "status", "points",
        F.col("Driver.driverId").alias("driverref"),
        F.col("Driver.code").alias("drivercode"),
        F.col("Driver.givenName").alias("driverfirstname"),
        F.col("Driver.familyName").alias("driverlastname"),
        F.col("Driver.dateOfBirth").alias("driverdob"),
        F.col("Driver.nationality").alias("drivernationality"),
        F.col("Constructor.constructorId").alias("constructorref"),
        F.col("Constructor.name").alias("constructorname"),
        F.col("Time.time").alias("laptime_time"),
        F.col("Time.millis").alias("laptime_millis"),
        F.col("FastestLap.AverageSpeed.speed").alias("fastestlap_avgspeed_kph"),
        F.col("FastestLap.rank").alias("fastestlap_rank"),
        F.col("FastestLap.lap").alias("fastestlap_lap"),
        F.col("FastestLap.Time.time").alias("fastestlap_time"),
        *keep)


def result_records(race_rows: DataFrame, keep=("race_year", "round")) -> DataFrame:
    """Flatten the ``Results`` of ``race`` rows to the raw results columns."""
    recs = race_rows.select(*keep, F.inline(F.col("race.Results")))
    return flatten_result_records(recs, keep)


def ingest_results(responses: DataFrame, source: str = "", as_of=None) -> DataFrame:
    """Results of the latest usable response of each requested race.

    Facts take the year and round of their request, not of the payload.
    """
    rows = result_records(latest_result_races(responses))
    return conform_raw(stamp_lineage(rows, source, as_of), "race_results")


def pitstop_pages(responses: DataFrame, first_season: str = PITSTOP_FIRST_SEASON) -> DataFrame:
    """Latest usable page per pit-stop url, for races from ``first_season`` on."""
    wanted = responses.filter(F.col("race_year") >= F.lit(first_season))
    return latest_pages(wanted, "pitstops", extra=("race_year", "round"))


def ingest_pitstops(responses: DataFrame, source: str = "", as_of=None,
                    first_season: str = PITSTOP_FIRST_SEASON) -> DataFrame:
    """Pit stops of races whose pages are all present.

    A race with a missing page gives no rows at all, so a partial race never
    replaces a stored one.
    """
    pages = pitstop_pages(responses, first_season)
    done = complete_races(pages)
    rows = (pages.join(done, ["race_year", "round"], "left_semi")
            .select("race_year", "round", F.inline(F.get("records", 0).getField("PitStops")))
            .select("driverId", "lap", "stop", "time", "duration", "race_year", "round"))
    return conform_raw(stamp_lineage(rows, source, as_of), "pitstops")


# -- reference SQL (DuckDB) ------------------------------------------------------
# The same results stated in DuckDB SQL over the landed tables, used by the
# tests to check the Spark jobs.  ``{source}`` and ``{as_of}`` are SQL literals.

def latest_pages_sql(table: str, path: str, partition: str = "url",
                      non_empty: bool = False, extra: str = "") -> str:
    cond = f"json_type(j, '{path}') = 'ARRAY'"
    if non_empty:
        cond += f" AND json_array_length(j, '{path}') > 0"
    return f"""
    SELECT * FROM (
      SELECT response_id, url, fetched_at, {extra}
             CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS j
      FROM {table})
    WHERE {cond}
    QUALIFY row_number() OVER (PARTITION BY {partition}
                               ORDER BY fetched_at DESC, response_id DESC) = 1"""


def _collection_sql(table: str, path: str, select: str) -> str:
    return f"""
    SELECT {select}, {{source}} AS source, {{as_of}} AS loaddate
    FROM (SELECT unnest(json_extract(j, '{path}[*]')) AS x
          FROM ({latest_pages_sql(table, path)}))"""


INGEST_SEASONS_SQL = _collection_sql(
    "season_responses", "$.MRData.SeasonTable.Seasons", "x->>'season' AS season")

INGEST_CIRCUITS_SQL = _collection_sql(
    "circuit_responses", "$.MRData.CircuitTable.Circuits",
    "x->>'circuitId' AS circuitref, x->>'url' AS url, x->>'circuitName' AS circuitName, "
    "x->>'$.Location.lat' AS latitude, x->>'$.Location.long' AS longitude, "
    "x->>'$.Location.locality' AS locality, x->>'$.Location.country' AS country")

INGEST_CONSTRUCTORS_SQL = _collection_sql(
    "constructor_responses", "$.MRData.ConstructorTable.Constructors",
    "x->>'constructorId' AS constructorref, x->>'name' AS constructorname, "
    "x->>'nationality' AS nationality")

INGEST_DRIVERS_SQL = _collection_sql(
    "driver_responses", "$.MRData.DriverTable.Drivers",
    "x->>'driverId' AS driverref, x->>'givenName' AS firstname, "
    "x->>'familyName' AS lastname, x->>'dateOfBirth' AS dateOfBirth, "
    "x->>'nationality' AS nationality")

INGEST_RACES_SQL = _collection_sql(
    "race_responses", "$.MRData.RaceTable.Races",
    "x->>'season' AS race_year, x->>'round' AS round, x->>'raceName' AS raceName, "
    "x->>'date' AS race_date, x->>'$.Circuit.circuitId' AS circuitId, "
    "x->>'$.Circuit.circuitName' AS circuitName")


def _blank(expr: str) -> str:
    """A top-level value counts as empty: missing, JSON null, "" or an empty object."""
    return (f"({expr} IS NULL OR json_type({expr}) = 'NULL' OR {expr}::VARCHAR IN ('\"\"', '{{}}', '[]'))")


_RESULT_FIELDS = ["number", "position", "positionText", "points", "Driver", "Constructor",
                  "grid", "laps", "status", "Time", "FastestLap"]

def result_rows_sql(records: str, keep: str = "race_year, round") -> str:
    """Flatten result records ``x`` of the ``records`` query to the raw columns,
    carrying ``keep``; blank top-level values become NULL and empty records go."""
    return f"""
    SELECT nullif(x->>'number', '') AS number, nullif(x->>'position', '') AS position,
           nullif(x->>'grid', '') AS grid, nullif(x->>'laps', '') AS laps,
           nullif(x->>'status', '') AS status, nullif(x->>'points', '') AS points,
           x->>'$.Driver.driverId' AS driverref, x->>'$.Driver.code' AS drivercode,
           x->>'$.Driver.givenName' AS driverfirstname,
           x->>'$.Driver.familyName' AS driverlastname,
           x->>'$.Driver.dateOfBirth' AS driverdob,
           x->>'$.Driver.nationality' AS drivernationality,
           x->>'$.Constructor.constructorId' AS constructorref,
           x->>'$.Constructor.name' AS constructorname,
           x->>'$.Time.time' AS laptime_time, x->>'$.Time.millis' AS laptime_millis,
           x->>'$.FastestLap.AverageSpeed.speed' AS fastestlap_avgspeed_kph,
           x->>'$.FastestLap.rank' AS fastestlap_rank, x->>'$.FastestLap.lap' AS fastestlap_lap,
           x->>'$.FastestLap.Time.time' AS fastestlap_time,
           {keep}
    FROM ({records})
    WHERE NOT ({' AND '.join(_blank(f"(x->'{f}')") for f in _RESULT_FIELDS)})"""


INGEST_RESULTS_SQL = result_rows_sql(f"""
    SELECT race_year, round,
           unnest(json_extract(j, '$.MRData.RaceTable.Races[0].Results[*]')) AS x
    FROM ({latest_pages_sql('result_responses', '$.MRData.RaceTable.Races',
                             'race_year, round', True, 'race_year, round,')})""",
    "race_year, round, {source} AS source, {as_of} AS loaddate")

_PITSTOP_PAGES_SQL = latest_pages_sql(
    "(SELECT * FROM pitstop_responses WHERE race_year >= '2012')",
    "$.MRData.RaceTable.Races", "url", False, "race_year, round,")

PITSTOP_COMPLETE_RACES_SQL = f"""
    SELECT race_year, round FROM (
      SELECT race_year, round,
             max(CASE WHEN off = 0 THEN TRY_CAST(trim(j->>'$.MRData.total') AS BIGINT) END) AS t,
             coalesce(max(lim), 100) AS lim, list(off) AS offs
      FROM (SELECT *, TRY_CAST(regexp_extract(url, '[?&]offset=([0-9]+)', 1) AS BIGINT) AS off,
                      TRY_CAST(regexp_extract(url, '[?&]limit=([0-9]+)', 1) AS BIGINT) AS lim
            FROM ({_PITSTOP_PAGES_SQL}))
      GROUP BY race_year, round)
    WHERE t IS NOT NULL AND list_contains(offs, 0)
      AND list_bool_and([list_contains(offs, k * lim)
                         for k in range(0, greatest(CAST(ceil(t / lim) AS BIGINT), 1))])"""

INGEST_PITSTOPS_SQL = f"""
    WITH p AS ({_PITSTOP_PAGES_SQL}),
    c AS ({PITSTOP_COMPLETE_RACES_SQL}),
    e AS (SELECT race_year, round,
                 unnest(json_extract(j, '$.MRData.RaceTable.Races[0].PitStops[*]')) AS x
          FROM p SEMI JOIN c USING (race_year, round))
    SELECT x->>'driverId' AS driverId, x->>'lap' AS lap, x->>'stop' AS stop,
           x->>'time' AS time, x->>'duration' AS duration, race_year, round,
           {{source}} AS source, {{as_of}} AS loaddate
    FROM e"""
