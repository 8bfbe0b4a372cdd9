"""Processing jobs: raw tables to processed tables.

Each job types its input with lenient casts (bad text becomes NULL whatever
the session's ANSI setting), stamps the load date of the run and removes
duplicates.  Where the source label is outside the de-duplication columns the
row with the least source survives, so reruns choose the same row.

The ``*_audit`` functions return the rows a job reports (NULL keys) as lazy
DataFrames; they never remove anything from the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions.columns import full_name, lenient_cast, load_stamp
from racelake.plans import ingest as _ingest
from racelake.operators.quality import (cast_failure_counts, dedupe_keep_least, dedupe_rows,
                                        null_key_rows)
from racelake.schemas import PROCESSED

AUDIT_COLUMNS = {
    "drivers": ("driverref", "drivername"),
    "constructors": ("constructorref", "constructorname"),
    "circuits": ("circuitref", "circuitName"),
    "pitstops": ("driverref", "lap", "duration"),
}

# Typed columns of each processed table: output name -> (raw name, type).
CASTS = {
    "seasons": {"season": ("season", "int")},
    "races": {"race_year": ("race_year", "int"), "round": ("round", "int"),
              "race_date": ("race_date", "date")},
    "results": {
        "number": ("number", "int"), "position": ("position", "int"),
        "grid": ("grid", "int"), "laps": ("laps", "int"), "points": ("points", "double"),
        "driverdob": ("driverdob", "date"), "laptime_millis": ("laptime_millis", "bigint"),
        "fastestlap_avgspeed_kph": ("fastestlap_avgspeed_kph", "double"),
        "fastestlap_rank": ("fastestlap_rank", "int"), "fastestlap_lap": ("fastestlap_lap", "int"),
        "race_year": ("race_year", "int"), "round": ("round", "int"),
    },
    "pitstops": {"lap": ("lap", "int"), "stop": ("stop", "int"),
                 "race_year": ("race_year", "int"), "round": ("round", "int")},
}


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in PROCESSED[table].fields])


def _typed(raw: DataFrame, table: str) -> dict:
    return {out: lenient_cast(src, t) for out, (src, t) in CASTS[table].items()}


# -- drivers -----------------------------------------------------------------

def drivers_before_dedupe(raw: DataFrame, as_of=None) -> DataFrame:
    return raw.select("driverref", full_name("firstname", "lastname").alias("drivername"),
                      "dateOfBirth", "nationality", "source",
                      load_stamp(as_of).alias("load_date"))


def process_drivers(raw: DataFrame, as_of=None) -> DataFrame:
    rows = drivers_before_dedupe(raw, as_of)
    out = dedupe_keep_least(rows, ["driverref", "drivername", "dateOfBirth", "nationality"])
    return _conform(out, "drivers")


# -- constructors ------------------------------------------------------------

def constructors_before_dedupe(raw: DataFrame, as_of=None) -> DataFrame:
    return raw.select("constructorref", "constructorname", "nationality", "source",
                      load_stamp(as_of).alias("load_date"))


def process_constructors(raw: DataFrame, as_of=None) -> DataFrame:
    rows = constructors_before_dedupe(raw, as_of)
    out = dedupe_keep_least(rows, ["constructorref", "constructorname", "nationality"])
    return _conform(out, "constructors")


# -- circuits ----------------------------------------------------------------

CIRCUIT_KEYS = ["circuitref", "circuitName", "latitude", "longitude", "locality", "country"]


def circuits_before_dedupe(raw: DataFrame, as_of=None) -> DataFrame:
    return raw.select(*CIRCUIT_KEYS, "source", load_stamp(as_of).alias("load_date"))


def process_circuits(raw: DataFrame, as_of=None) -> DataFrame:
    out = dedupe_keep_least(circuits_before_dedupe(raw, as_of), CIRCUIT_KEYS)
    return _conform(out, "circuits")


# -- seasons -----------------------------------------------------------------

def process_seasons(raw: DataFrame, as_of=None) -> DataFrame:
    rows = raw.select(lenient_cast("season", "int").alias("season"), "source",
                      load_stamp(as_of).alias("load_date"))
    return _conform(dedupe_keep_least(rows, ["season"]), "seasons")


# -- races -------------------------------------------------------------------

def process_races(raw: DataFrame, as_of=None) -> DataFrame:
    t = _typed(raw, "races")
    rows = raw.select(t["race_year"].alias("race_year"), t["round"].alias("round"),
                      F.col("raceName").alias("race_name"), t["race_date"].alias("race_date"),
                      "circuitId", "source", load_stamp(as_of).alias("load_date"))
    return _conform(dedupe_rows(rows), "races")


# -- results -----------------------------------------------------------------

RESULT_COLUMNS = [f.name for f in PROCESSED["race_results"].fields if f.name != "load_date"]


def results_typed(raw: DataFrame, extra=()) -> DataFrame:
    """Raw result rows with the processed types, before de-duplication.

    ``extra`` columns are carried through unchanged.
    """
    t = _typed(raw, "results")
    return raw.select(*[t[c].alias(c) if c in t else F.col(c) for c in RESULT_COLUMNS], *extra)


def process_results(raw: DataFrame, as_of=None) -> DataFrame:
    rows = results_typed(raw).withColumn("load_date", load_stamp(as_of))
    return _conform(dedupe_rows(rows), "race_results")


# -- pit stops ---------------------------------------------------------------

def pitstops_before_dedupe(raw: DataFrame, as_of=None) -> DataFrame:
    t = _typed(raw, "pitstops")
    return raw.select(F.col("driverId").alias("driverref"), t["lap"].alias("lap"),
                      t["stop"].alias("stop"), "time", "duration",
                      t["race_year"].alias("race_year"), t["round"].alias("round"),
                      "source", load_stamp(as_of).alias("load_date"))


def process_pitstops(raw: DataFrame, as_of=None) -> DataFrame:
    return _conform(dedupe_rows(pitstops_before_dedupe(raw, as_of)), "pitstops")


# -- audits ------------------------------------------------------------------

def audit_rows(kind: str, rows: DataFrame) -> DataFrame:
    """Rows a processing job reports for NULL audited columns."""
    return null_key_rows(rows, AUDIT_COLUMNS[kind])


def null_key_summary(drivers: DataFrame, constructors: DataFrame, circuits: DataFrame,
                     pitstops: DataFrame) -> DataFrame:
    """Audited rows of the four jobs, one row per distinct reported value set.

    Inputs are the rows before de-duplication.
    """
    parts = [
        audit_rows("drivers", drivers).select(
            F.lit("drivers").alias("table_name"), F.col("driverref").alias("ref"),
            F.col("drivername").alias("attr1"), F.lit(None).cast("string").alias("attr2")),
        audit_rows("constructors", constructors).select(
            F.lit("constructors").alias("table_name"), F.col("constructorref").alias("ref"),
            F.col("constructorname").alias("attr1"), F.lit(None).cast("string").alias("attr2")),
        audit_rows("circuits", circuits).select(
            F.lit("circuits").alias("table_name"), F.col("circuitref").alias("ref"),
            F.col("circuitName").alias("attr1"), F.lit(None).cast("string").alias("attr2")),
        audit_rows("pitstops", pitstops).select(
            F.lit("pitstops").alias("table_name"), F.col("driverref").alias("ref"),
            F.col("lap").cast("string").alias("attr1"), F.col("duration").alias("attr2")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("table_name", "ref", "attr1", "attr2").agg(F.count(F.lit(1)).alias("rows"))


def cast_failures(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """Values each processing job's casts turned into NULL, per table and column.

    ``raw_by_table`` maps 'seasons', 'races', 'results' and 'pitstops' to the
    raw rows those jobs read.
    """
    out = None
    for table, raw in raw_by_table.items():
        casts = {name: (src, lenient_cast(src, t)) for name, (src, t) in CASTS[table].items()}
        part = cast_failure_counts(raw, casts, table)
        out = part if out is None else out.unionByName(part)
    return out


# -- reference SQL (DuckDB) ------------------------------------------------------
# The processing jobs stated in DuckDB SQL over the raw rows of the ingest
# SQL; ``{source}`` and ``{as_of}`` are SQL literals.


def sql_int(x: str, t: str = "INTEGER") -> str:
    """Lenient integer cast: optional sign and digits only, spaces ignored."""
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS {t}) END"


def sql_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(trim({x}) AS DATE) END")


def sql_double(x: str) -> str:
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(trim({x}), '{number}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


PROCESS_DRIVERS_BEFORE_DEDUPE_SQL = f"""
    SELECT driverref, firstname || ' ' || lastname AS drivername, dateOfBirth, nationality,
           source, {{as_of}} AS load_date
    FROM ({_ingest.INGEST_DRIVERS_SQL})"""

PROCESS_DRIVERS_SQL = f"""
    SELECT driverref, drivername, dateOfBirth, nationality, min(source) AS source,
           any_value(load_date) AS load_date
    FROM ({PROCESS_DRIVERS_BEFORE_DEDUPE_SQL})
    GROUP BY driverref, drivername, dateOfBirth, nationality"""

PROCESS_CONSTRUCTORS_SQL = f"""
    SELECT constructorref, constructorname, nationality, min(source) AS source,
           {{as_of}} AS load_date
    FROM ({_ingest.INGEST_CONSTRUCTORS_SQL})
    GROUP BY constructorref, constructorname, nationality"""

PROCESS_CIRCUITS_SQL = f"""
    SELECT circuitref, circuitName, latitude, longitude, locality, country,
           min(source) AS source, {{as_of}} AS load_date
    FROM ({_ingest.INGEST_CIRCUITS_SQL})
    GROUP BY circuitref, circuitName, latitude, longitude, locality, country"""

PROCESS_SEASONS_SQL = f"""
    SELECT {sql_int('season')} AS season, min(source) AS source, {{as_of}} AS load_date
    FROM ({_ingest.INGEST_SEASONS_SQL})
    GROUP BY 1"""

PROCESS_RACES_SQL = f"""
    SELECT DISTINCT {sql_int('race_year')} AS race_year, {sql_int('round')} AS round,
           raceName AS race_name, {sql_date('race_date')} AS race_date, circuitId, source,
           {{as_of}} AS load_date
    FROM ({_ingest.INGEST_RACES_SQL})"""

RESULTS_TYPED_SQL = f"""
    SELECT {sql_int('number')} AS number, {sql_int('position')} AS position,
           {sql_int('grid')} AS grid, {sql_int('laps')} AS laps, status,
           {sql_double('points')} AS points, driverref, driverfirstname, driverlastname,
           drivernationality, {sql_date('driverdob')} AS driverdob, constructorref,
           constructorname, laptime_time, {sql_int('laptime_millis', 'BIGINT')} AS laptime_millis,
           {sql_double('fastestlap_avgspeed_kph')} AS fastestlap_avgspeed_kph,
           {sql_int('fastestlap_rank')} AS fastestlap_rank,
           {sql_int('fastestlap_lap')} AS fastestlap_lap, fastestlap_time,
           {sql_int('race_year')} AS race_year, {sql_int('round')} AS round
    FROM ({_ingest.INGEST_RESULTS_SQL})"""

PROCESS_RESULTS_SQL = f"""
    SELECT DISTINCT *, {{as_of}} AS load_date FROM ({RESULTS_TYPED_SQL})"""

PITSTOPS_BEFORE_DEDUPE_SQL = f"""
    SELECT driverId AS driverref, {sql_int('lap')} AS lap, {sql_int('stop')} AS stop, time,
           duration, {sql_int('race_year')} AS race_year, {sql_int('round')} AS round, source,
           {{as_of}} AS load_date
    FROM ({_ingest.INGEST_PITSTOPS_SQL})"""

PROCESS_PITSTOPS_SQL = f"SELECT DISTINCT * FROM ({PITSTOPS_BEFORE_DEDUPE_SQL})"

NULL_KEY_AUDIT_SQL = f"""
    SELECT table_name, ref, attr1, attr2, count(*) AS rows FROM (
      SELECT 'drivers' AS table_name, driverref AS ref, drivername AS attr1,
             NULL::VARCHAR AS attr2
      FROM ({PROCESS_DRIVERS_BEFORE_DEDUPE_SQL}) WHERE driverref IS NULL OR drivername IS NULL
      UNION ALL
      SELECT 'constructors', constructorref, constructorname, NULL
      FROM ({_ingest.INGEST_CONSTRUCTORS_SQL})
      WHERE constructorref IS NULL OR constructorname IS NULL
      UNION ALL
      SELECT 'circuits', circuitref, circuitName, NULL
      FROM ({_ingest.INGEST_CIRCUITS_SQL}) WHERE circuitref IS NULL OR circuitName IS NULL
      UNION ALL
      SELECT 'pitstops', driverref, CAST(lap AS VARCHAR), duration
      FROM ({PITSTOPS_BEFORE_DEDUPE_SQL})
      WHERE driverref IS NULL OR lap IS NULL OR duration IS NULL)
    GROUP BY ALL"""

DUPLICATE_DRIVER_NAMES_SQL = f"""
    SELECT drivername, count(*) AS name_count FROM ({PROCESS_DRIVERS_SQL})
    GROUP BY drivername HAVING count(*) > 1"""


def _failures_sql(table: str, raw_sql: str, casts: dict) -> str:
    parts = []
    for name, (src, t) in casts.items():
        conv = {"int": sql_int(src), "bigint": sql_int(src, "BIGINT"), "date": sql_date(src),
                "double": sql_double(src)}[t]
        parts.append(f"""
      SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS failures,
             min({src} COLLATE "binary") AS example
      FROM ({raw_sql}) WHERE {src} IS NOT NULL AND ({conv}) IS NULL
      HAVING count(*) > 0""")
    return " UNION ALL ".join(parts)


CAST_FAILURES_SQL = " UNION ALL ".join([
    _failures_sql("seasons", _ingest.INGEST_SEASONS_SQL, CASTS["seasons"]),
    _failures_sql("races", _ingest.INGEST_RACES_SQL, CASTS["races"]),
    _failures_sql("results", _ingest.INGEST_RESULTS_SQL, CASTS["results"]),
    _failures_sql("pitstops", _ingest.INGEST_PITSTOPS_SQL, CASTS["pitstops"]),
])
