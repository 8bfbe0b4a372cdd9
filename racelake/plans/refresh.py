"""Whole-pipeline jobs: full refresh, one-race reload and keyed upsert.

:func:`full_refresh` runs the ingest, processing and presentation jobs in
dependency order and writes each of the sixteen tables once.  Later steps
read the stored tables of earlier steps, so each job's plan starts from a
compact columnar table.  The tables of one step don't need each other and are
written side by side.

A failing step raises before the next one begins, so the tables written by
earlier steps stay as they are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.functions.columns import lenient_cast
from racelake.operators.layout import clustered_rewrite
from racelake.operators.responses import parse_responses, usable_condition
from racelake.plans import audits, ingest, presentation, process, report
from racelake.plans import races as races_plan
from racelake.schemas import PARTITIONS, PRESENTATION, PROCESSED, RAW, RESPONSE_TABLES, response_schema
from racelake.session import at_once, checkpoint_root
from racelake.sources import tables as tb
from racelake.sources.fetch import (LIST_PATHS, PITSTOPS_PATH, RESULTS_PATH, fetch_one_page, fetch_pages, fetch_urls,
                                    land_responses)
from racelake.sources.landed import read_responses, table_path

LOG = logging.getLogger("racelake.refresh")

ENTITY_OF = {"seasons": "seasons", "circuits": "circuits", "constructors": "constructors",
             "drivers": "drivers", "races": "races", "race_results": "results",
             "pitstops": "pitstops"}

INGEST = {"seasons": ingest.ingest_seasons, "circuits": ingest.ingest_circuits,
          "constructors": ingest.ingest_constructors, "drivers": ingest.ingest_drivers,
          "races": ingest.ingest_races, "race_results": ingest.ingest_results,
          "pitstops": ingest.ingest_pitstops}

PROCESS = {"seasons": process.process_seasons, "circuits": process.process_circuits,
           "constructors": process.process_constructors, "drivers": process.process_drivers,
           "races": process.process_races, "race_results": process.process_results,
           "pitstops": process.process_pitstops}

RACE = ("race_year", "round")

# Columns the accident table is clustered on.
ACCIDENT_CLUSTER_COLUMNS = ("race_year", "driverref", "circuitref", "constructorref")

class Layout:
    """Locations of the sixteen tables under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return tb.table_location(self.root, layer, table)

    def schema(self, layer: str, table: str):
        return {"raw": RAW, "processed": PROCESSED, "presentation": PRESENTATION}[layer][table]

    def partitions(self, layer: str, table: str) -> tuple[str, ...]:
        return PARTITIONS.get((layer, table), ())

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return tb.read_path(spark, self.path(layer, table), self.schema(layer, table))

    def register(self, spark: SparkSession, layer: str, table: str) -> None:
        tb.register(spark, f"{layer}.{table}", self.path(layer, table),
                    self.schema(layer, table), self.partitions(layer, table))


def write_raw(spark: SparkSession, layout: Layout, table: str, rows: DataFrame) -> None:
    """Replace a whole raw table."""
    by = layout.partitions("raw", table)
    if by:
        tb.replace_partitioned(rows, layout.path("raw", table), by)
    else:
        tb.overwrite_table(rows, layout.path("raw", table))
    layout.register(spark, "raw", table)


def write_processed(spark: SparkSession, layout: Layout, table: str, rows: DataFrame) -> None:
    path = layout.path("processed", table)
    name = f"processed.{table}"
    schema = layout.schema("processed", table)
    if table == "drivers":
        # A fixed schema, recreated empty, then rows placed by position.
        tb.recreate_table(spark, name, schema, path)
        tb.insert_overwrite(rows, name)
        return
    if table == "constructors":
        tb.create_if_absent(spark, name, schema, path)
        tb.insert_overwrite(rows, name)
        return
    if by := layout.partitions("processed", table):
        tb.replace_partitioned(rows, path, by)
    else:
        tb.overwrite_table(rows, path)
    layout.register(spark, "processed", table)


def write_presentation(spark: SparkSession, layout: Layout, table: str, rows: DataFrame) -> None:
    if table == "race_results_accidents":
        rows = clustered_rewrite(rows, ACCIDENT_CLUSTER_COLUMNS)
    tb.create_table_as(spark, rows, f"presentation.{table}", layout.path("presentation", table),
                       PRESENTATION[table], replace=True)


def full_refresh(spark: SparkSession, base: str, root: str, source: str = "",
                 as_of=None) -> DataFrame:
    """Load the responses landed under ``base``; return (layer, table_name, row_count)."""
    return load_tables(spark, {t: read_responses(spark, base, e) for t, e in ENTITY_OF.items()}, root, source, as_of)


def load_tables(spark: SparkSession, responses: dict[str, DataFrame], root: str, source: str = "",
                as_of=None) -> DataFrame:
    """Run every job in dependency order over ``responses``, one table of them per raw table."""
    layout = Layout(root)
    tb.create_layers(spark, layout.root)

    by_entity = {e: responses[t] for t, e in ENTITY_OF.items()}

    def ingested(table: str) -> None:
        write_raw(spark, layout, table, INGEST[table](responses[table], source, as_of))

    def quarantined() -> None:
        tb.overwrite_table(audits.rejected_responses(by_entity), f"{layout.root}/quarantine/rejected_responses")

    def counted() -> None:
        # Seven rows, one per landed table.
        for row in audits.accepted_rejected_counts(by_entity).collect():
            LOG.info("%s: %d responses accepted, %d rejected", row["table_name"], row["accepted"],
                     row["rejected"])

    def processed(table: str) -> None:
        write_processed(spark, layout, table, PROCESS[table](layout.read(spark, "raw", table), as_of))

    def reported() -> None:
        found = report.load_report(by_entity, {t: layout.read(spark, "raw", t) for t in report.BEFORE_DEDUPE},
                                   {t: layout.read(spark, "processed", t) for t in PROCESS})
        tb.overwrite_table(found, f"{layout.root}/reports/load_report")

    at_once(spark, *(partial(ingested, t) for t in INGEST))
    at_once(spark, *(partial(processed, t) for t in PROCESS), quarantined, counted)
    results = layout.read(spark, "processed", "race_results")
    drivers = layout.read(spark, "processed", "drivers")
    accidents = presentation.accident_facts(results, layout.read(spark, "processed", "races"),
                                            layout.read(spark, "processed", "circuits"), drivers)
    at_once(spark, partial(write_presentation, spark, layout, "race_results_accidents", accidents),
            partial(write_presentation, spark, layout, "driver_standings", presentation.driver_standings(results, drivers)),
            reported)
    return count_tables(spark, layout)


def count_tables(spark: SparkSession, layout: Layout) -> DataFrame:
    """layer, table_name and row_count of the sixteen tables."""
    written = ([("raw", t) for t in INGEST] + [("processed", t) for t in PROCESS]
               + [("presentation", "race_results_accidents"),
                  ("presentation", "driver_standings")])
    return tb.count_rows(spark, [(layer, t, layout.path(layer, t), layout.schema(layer, t))
                                 for layer, t in written])


# -- load from the source ---------------------------------------------------------------

def received_seasons(pages: DataFrame) -> DataFrame:
    return ingest.ingest_seasons(pages).select("season").dropna().distinct()


def received_races(pages: DataFrame) -> DataFrame:
    return ingest.race_elements(pages).select(F.col("season").alias("race_year"), "round").dropna().distinct()


def _land(spark: SparkSession, layout: Layout, landing: str, entity: str, pages: DataFrame) -> DataFrame:
    """Land the pages of a collection and write its raw table anew from all that has been landed for it."""
    target = table_path(landing, RESPONSE_TABLES[entity])
    last = tb.read_if_present(spark, target, response_schema(entity)).agg(F.max("response_id")).first()[0]
    landed = land_responses(pages, target, entity, 0 if last is None else last + 1)
    table = next(t for t, e in ENTITY_OF.items() if e == entity)
    if not parse_responses(landed.filter("status = 200"), entity).filter(usable_condition()).isEmpty():
        write_raw(spark, layout, table, INGEST[table](tb.read_path(spark, target, response_schema(entity))))
    return landed


def requests_made(landed: dict[str, DataFrame]) -> DataFrame:
    """One row per request: table_name, url, status and records (elements of the page's record list)."""
    inner = {"results": "Results", "pitstops": "PitStops"}
    parts = []
    for entity, pages in landed.items():
        records = F.get("records", 0).getField(inner[entity]) if entity in inner else F.col("records")
        parts.append(parse_responses(pages, entity).select(
            F.lit(RESPONSE_TABLES[entity]).alias("table_name"), "url", "status",
            F.coalesce(F.greatest(F.size(records), F.lit(0)), F.lit(0)).cast("long").alias("records")))
    return reduce(DataFrame.unionByName, parts)


def load_from_source(spark: SparkSession, ask: Callable[[str, DataFrame], DataFrame], landing: str, root: str) -> DataFrame:
    """Request all seven collections, land the answers and write the raw tables.

    ``ask(entity, keys)`` returns the source's pages with their request keys,
    such as :func:`racelake.sources.fetch.live_source`.  Lists come first, then
    the races of the seasons received, then results and pit stops of the races
    received.  Collections that don't need each other are requested side by
    side.  Failed requests are landed too, but leave stored rows as they are.
    Returns one row per request, see :func:`requests_made`.
    """
    layout = Layout(root)
    tb.create_layers(spark, layout.root)
    checkpoint_root(spark)

    def load(entity: str, keys: DataFrame) -> DataFrame:
        return _land(spark, layout, landing, entity, ask(entity, keys))

    landed = dict(zip(LIST_PATHS, at_once(spark, *(partial(load, e, spark.range(1)) for e in LIST_PATHS))))
    landed["races"] = load("races", received_seasons(landed["seasons"]))
    races = received_races(landed["races"]).checkpoint()
    recent = races.filter(F.col("race_year") >= ingest.PITSTOP_FIRST_SEASON)
    landed["results"], landed["pitstops"] = at_once(spark, partial(load, "results", races), partial(load, "pitstops", recent))
    return requests_made(landed)


def resume_load(spark: SparkSession, api_base: str, landing: str, root: str,
                fetch: Callable[[str], tuple] | None = None) -> DataFrame:
    """Request only what a stopped load still needs of the races landed so far.

    Results are requested by race, pit stops by page: when a race's first page
    arrives it may announce more, so the plan is made again until it lists no
    page that this run hasn't asked for.  Returns one row per request.
    """
    layout, base = Layout(root), api_base.rstrip("/")
    kept = {e: tb.read_if_present(spark, table_path(landing, RESPONSE_TABLES[e]), response_schema(e)) for e in ("races", "results", "pitstops")}
    missing = audits.missing_fetches(kept["races"], kept["results"], kept["pitstops"]).filter("kind = 'results'")
    made = {"results": _land(spark, layout, landing, "results", fetch_pages(
        missing, base.replace("%", "%%") + RESULTS_PATH, ["race_year", "round"], fetch))}
    raw_races, asked = ingest.ingest_races(kept["races"]), None
    while True:
        pages = tb.read_if_present(spark, table_path(landing, RESPONSE_TABLES["pitstops"]), response_schema("pitstops"))
        url = F.format_string(base.replace("%", "%%") + PITSTOPS_PATH + "&offset=%d", "race_year", "round", "page_offset")
        plan = races_plan.pitstop_pages_fetch_plan(raw_races, pages).select("race_year", "round", url.alias("url"))
        plan = (plan if asked is None else plan.join(asked.select("url"), "url", "left_anti")).checkpoint()
        if plan.isEmpty():
            return requests_made(made if asked is None else made | {"pitstops": asked})
        landed = _land(spark, layout, landing, "pitstops", fetch_urls(plan, fetch, pages=fetch_one_page))
        asked = landed if asked is None else asked.unionByName(landed)


# -- one-race reload -------------------------------------------------------------------

def reload_race(spark: SparkSession, responses: DataFrame, root: str, race_year: str,
                round_: str, source: str = "", as_of=None) -> DataFrame:
    """Replace one race's rows in the raw and processed results tables.

    Only the requested race's responses are parsed, and only its season is
    written; the rows of the season's other races are carried over.  When no
    response is usable both tables stay as they were.  When the latest usable
    one lists no results, the race loses its rows in both tables.
    """
    layout = Layout(root)
    checkpoint_root(spark)
    one = responses.filter((F.col("race_year") == race_year) & (F.col("round") == round_)).checkpoint()
    race = ingest.latest_result_races(one).select(*RACE).checkpoint()
    _replace_races(spark, layout, "raw", ingest.ingest_results(one, source, as_of), race)
    numbers = {c: lenient_cast(c, "int") for c in RACE}
    race = race.withColumns(numbers)
    raw_race = tb.matching(layout.read(spark, "raw", "race_results").withColumns({f"_{c}": n for c, n in numbers.items()}),
                           race.toDF("_race_year", "_round"), ["_race_year", "_round"]).drop("_race_year", "_round")
    _replace_races(spark, layout, "processed", process.process_results(raw_race, as_of).checkpoint(), race)
    return layout.read(spark, "processed", "race_results")


def _replace_races(spark: SparkSession, layout: Layout, layer: str, rows: DataFrame, races: DataFrame) -> None:
    tb.replace_rows(rows, races, layout.path(layer, "race_results"), layout.schema(layer, "race_results"), RACE,
                    layout.partitions(layer, "race_results"))
    layout.register(spark, layer, "race_results")


def build_results(spark: SparkSession, responses: DataFrame, root: str, source: str = "",
                  as_of=None) -> DataFrame:
    """Raw and processed results tables from ``responses``."""
    layout = Layout(root)
    tb.create_layers(spark, layout.root)
    write_raw(spark, layout, "race_results", ingest.ingest_results(responses, source, as_of))
    write_processed(spark, layout, "race_results",
                    process.process_results(layout.read(spark, "raw", "race_results"), as_of))
    return layout.read(spark, "processed", "race_results")


# -- clustered accident table ------------------------------------------------------------

def cluster_accident_facts(accidents: DataFrame, path: str, n_files: int = 8,
                           columns: Sequence[str] = ACCIDENT_CLUSTER_COLUMNS) -> DataFrame:
    """Write ``accidents`` as at most ``n_files`` clustered files at ``path``
    (a new location, never the one it reads) and return the stored rows."""
    tb.overwrite_table(clustered_rewrite(accidents, columns, n_files), path)
    return tb.read_path(accidents.sparkSession, path, PRESENTATION["race_results_accidents"])


# -- keyed upsert --------------------------------------------------------------------------

UPSERT_KEYS = ("race_year", "round", "driverref")
UPSERT_COLUMNS = [f.name for f in PROCESSED["race_results"].fields if f.name != "load_date"]


def response_result_rows(responses: DataFrame) -> DataFrame:
    """Typed result records of every usable response (copies once), with the
    response's ``response_id``, ``fetched_at`` and each record's position in it."""
    parsed = parse_responses(responses.filter(F.col("status") == 200), "results")
    once = (parsed.groupBy("response_id")
            .agg(F.first(F.struct("race_year", "round", "fetched_at",
                                  F.get("records", 0).alias("race"),
                                  F.size("records").alias("_n"))).alias("_r"))
            .select("response_id", "_r.*")
            .filter(F.col("_n") > 0))
    recs = (once.select("response_id", "fetched_at", "race_year", "round",
                        F.posexplode(F.col("race.Results")).alias("pos", "rec"))
            .select("response_id", "fetched_at", "race_year", "round", "pos", "rec.*"))
    flat = ingest.flatten_result_records(recs, keep=("race_year", "round", "response_id",
                                                     "fetched_at", "pos"))
    typed = process.results_typed(flat, extra=("response_id", "fetched_at", "pos"))
    return typed.select(*UPSERT_COLUMNS, "response_id", "fetched_at", "pos")


def merge_latest(target: DataFrame, updates: DataFrame, keys: Sequence[str] = UPSERT_KEYS
                 ) -> DataFrame:
    """Merge ``updates`` into ``target`` by key: per key the row of the newest
    (fetched_at, response_id) wins, and within one response its first record.

    Keys absent from ``updates`` keep their target row; nothing is deleted.
    Planned as a partial and a final aggregate, so a key updated by many
    polls is combined before the shuffle.
    """
    cols = [*UPSERT_COLUMNS, "response_id", "fetched_at"]
    both = (target.select(*cols, F.lit(0).alias("pos"))
            .unionByName(updates.select(*cols, "pos")))
    order = F.struct(F.col("fetched_at"), F.col("response_id"), -F.col("pos"))
    return (both.filter(F.col("driverref").isNotNull())
            .groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_w"))
            .select("_w.*"))


def upsert_results(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Upsert the usable result responses into the keyed table at ``path``.

    Only the seasons named by the updates are rewritten (dynamic partition
    overwrite); rerunning the same input leaves the table unchanged.
    """
    updates = response_result_rows(responses)
    schema = PROCESSED["race_results"].fields[:-1]
    stored = T.StructType([f for f in schema if f.name != "race_year"]
                          + [T.StructField("response_id", T.LongType()),
                             T.StructField("fetched_at", T.TimestampType()),
                             T.StructField("race_year", T.IntegerType())])
    current = tb.matching(tb.read_if_present(spark, path, stored), updates.select("race_year").distinct(), ["race_year"])
    checkpoint_root(spark)
    merged = merge_latest(current, updates).checkpoint()
    tb.overwrite_partitions(merged.select(*[f.name for f in stored.fields]), path, ["race_year"])
    return tb.read_path(spark, path, stored).select(*UPSERT_COLUMNS, "response_id")


# -- reference SQL (DuckDB) ------------------------------------------------------------

def _count_sql(layer: str, table: str, sql: str) -> str:
    return f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count FROM ({sql})"


FULL_REFRESH_SQL = " UNION ALL ".join([
    _count_sql("raw", "seasons", ingest.INGEST_SEASONS_SQL),
    _count_sql("raw", "circuits", ingest.INGEST_CIRCUITS_SQL),
    _count_sql("raw", "constructors", ingest.INGEST_CONSTRUCTORS_SQL),
    _count_sql("raw", "drivers", ingest.INGEST_DRIVERS_SQL),
    _count_sql("raw", "races", ingest.INGEST_RACES_SQL),
    _count_sql("raw", "race_results", ingest.INGEST_RESULTS_SQL),
    _count_sql("raw", "pitstops", ingest.INGEST_PITSTOPS_SQL),
    _count_sql("processed", "seasons", process.PROCESS_SEASONS_SQL),
    _count_sql("processed", "circuits", process.PROCESS_CIRCUITS_SQL),
    _count_sql("processed", "constructors", process.PROCESS_CONSTRUCTORS_SQL),
    _count_sql("processed", "drivers", process.PROCESS_DRIVERS_SQL),
    _count_sql("processed", "races", process.PROCESS_RACES_SQL),
    _count_sql("processed", "race_results", process.PROCESS_RESULTS_SQL),
    _count_sql("processed", "pitstops", process.PROCESS_PITSTOPS_SQL),
    _count_sql("presentation", "race_results_accidents", presentation.ACCIDENT_FACTS_SQL),
    _count_sql("presentation", "driver_standings", presentation.DRIVER_STANDINGS_SQL),
])

CLUSTER_ACCIDENT_FACTS_SQL = presentation.ACCIDENT_FACTS_SQL


def reload_race_sql(race_year: str = "2026", round_: str = "1",
                    cutoff: str = "2025-07-01 00:00:00") -> str:
    """Processed results loaded up to ``cutoff``, with one race then reloaded
    from every fetch (its earlier rows kept when no fetch is usable)."""
    before = process.PROCESS_RESULTS_SQL.replace(
        "FROM result_responses",
        f"FROM (SELECT * FROM result_responses WHERE fetched_at <= TIMESTAMP '{cutoff}') "
        "AS result_responses")
    after = process.PROCESS_RESULTS_SQL
    race = f"race_year = {int(race_year)} AND round = {int(round_)}"
    return f"""
    WITH b AS ({before}), a AS ({after})
    SELECT * FROM b WHERE race_year IS DISTINCT FROM {int(race_year)}
                       OR round IS DISTINCT FROM {int(round_)}
    UNION ALL SELECT * FROM a WHERE {race}
    UNION ALL SELECT * FROM b WHERE {race} AND NOT EXISTS (SELECT 1 FROM a WHERE {race})"""


RELOAD_RACE_SQL = reload_race_sql()

UPSERT_RESULTS_SQL = f"""
    WITH r AS (
      SELECT DISTINCT ON (response_id) response_id, race_year, round, fetched_at, body::JSON AS j
      FROM result_responses
      WHERE status = 200 AND json_valid(body)
        AND json_type(body, '$.MRData.RaceTable.Races') = 'ARRAY'
        AND json_array_length(body, '$.MRData.RaceTable.Races') > 0),
    e AS (
      SELECT response_id, race_year, round, fetched_at,
             unnest(json_extract(j, '$.MRData.RaceTable.Races[0].Results[*]')) AS x,
             generate_subscripts(json_extract(j, '$.MRData.RaceTable.Races[0].Results[*]'), 1)
               AS pos
      FROM r),
    flat AS ({ingest.result_rows_sql("e", "race_year, round, response_id, fetched_at, pos")}),
    typed AS ({process.RESULTS_TYPED_SQL.replace(
        "FROM (" + ingest.INGEST_RESULTS_SQL + ")", "FROM flat").replace(
        "AS round\n", "AS round, response_id, fetched_at, pos\n")})
    SELECT * EXCLUDE (fetched_at, pos) FROM typed WHERE driverref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_year, round, driverref
                               ORDER BY fetched_at DESC, response_id DESC, pos) = 1"""
