"""Audits of the landed responses and of the links between tables.

They answer operational questions: which responses cannot be used, whether
paged requests are complete, which fetches are still needed to resume a
stopped load, which responses name another race than requested, which
responses landed late, which JSON fields actually occur, and which
references point to nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.operators.inventory import field_inventory
from racelake.operators.nested import flatten_struct_fill
from racelake.operators.ordered import running_max_before
from racelake.operators.responses import (complete_races, latest_pages, latest_per,
                                          parse_responses, rejection_reason, usable_condition)
from racelake.plans import ingest as _ingest
from racelake.plans import process as _process
from racelake.plans.ingest import PITSTOP_FIRST_SEASON, pitstop_pages, race_elements
from racelake.schemas import RESPONSE_TABLES

# Paged collections and how their requests group into one paged request.
COLLECTIONS = ("seasons", "circuits", "constructors", "drivers")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- rejects -------------------------------------------------------------------

def classified(responses: DataFrame, entity: str) -> DataFrame:
    """Every landed response of one collection with its rejection reason (or NULL)."""
    parsed = parse_responses(responses.select("response_id", "url", "status", "body",
                                              "fetched_at"), entity)
    return parsed.select(F.lit(RESPONSE_TABLES[entity]).alias("table_name"), "response_id",
                         "url", "status", "fetched_at", rejection_reason().alias("reason"))


def rejected_responses(responses_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """The quarantine: one row per unusable response_id of every table.

    Repeated landings are collapsed before the reason filter, so the filter
    sits above an aggregate and bodies are parsed once.
    """
    parts = [classified(df, entity) for entity, df in responses_by_entity.items()]
    once = _union(parts).dropDuplicates(["table_name", "response_id"])
    return once.filter(F.col("reason").isNotNull())


def accepted_rejected_counts(responses_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, how many distinct responses are usable and how many are not."""
    parts = []
    for entity, df in responses_by_entity.items():
        parsed = parse_responses(df.select("response_id", "url", "status", "body", "fetched_at"),
                                 entity)
        parts.append(parsed.select(F.lit(RESPONSE_TABLES[entity]).alias("table_name"),
                                   "response_id", rejection_reason().isNull().alias("ok")))
    once = _union(parts).dropDuplicates(["table_name", "response_id"])
    return once.groupBy("table_name").agg(
        F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"))


# -- paging ------------------------------------------------------------------------

def _record_count(entity: str):
    if entity == "pitstops":
        records = F.get("records", 0).getField("PitStops")
    else:
        records = F.col("records")
    return F.when(records.isNotNull(), F.size(records)).otherwise(0)


def _request_key(entity: str):
    if entity == "races":
        return F.col("season")
    if entity == "pitstops":
        return F.concat_ws("/", "race_year", "round")
    return F.lit("")


def paging_completeness(responses_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Does each paged request's set of counted pages cover the announced total?"""
    parts = []
    for entity, df in responses_by_entity.items():
        keyed = df.withColumn("request_key", _request_key(entity))
        groups = keyed.select("request_key").distinct()
        pages = latest_pages(keyed, entity, extra=("request_key",))
        stats = (pages.groupBy("request_key")
                 .agg(F.max(F.trim("total").try_cast("bigint")).alias("announced"),
                      F.sum(_record_count(entity)).cast("bigint").alias("received")))
        out = (groups.join(stats, "request_key", "left")
               .select(F.lit(RESPONSE_TABLES[entity]).alias("table_name"), "request_key",
                       "announced", F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
                       F.when(F.col("received").isNull(), F.lit(False))
                       .otherwise(F.col("received") >= F.col("announced")).alias("complete")))
        parts.append(out)
    return _union(parts)


# -- resuming a load -------------------------------------------------------------------

def missing_fetches(race_responses: DataFrame, result_responses: DataFrame,
                    pitstop_responses: DataFrame,
                    first_season: str = PITSTOP_FIRST_SEASON) -> DataFrame:
    """Result and pit-stop requests a resumed load still has to make."""
    races = (race_elements(race_responses)
             .select(F.col("season").alias("race_year"), "round")
             .dropna().distinct())
    parsed = parse_responses(result_responses.filter(F.col("status") == 200), "results")
    have_results = latest_per(parsed, ["race_year", "round"], ["response_id"],
                              usable_condition(non_empty=True)).select("race_year", "round")
    results = (races.join(have_results, ["race_year", "round"], "left_anti")
               .select(F.lit("results").alias("kind"), "race_year", "round"))
    done = complete_races(pitstop_pages(pitstop_responses, first_season))
    pit = (races.filter(F.col("race_year") >= F.lit(first_season))
           .join(done, ["race_year", "round"], "left_anti")
           .select(F.lit("pitstops").alias("kind"), "race_year", "round"))
    return results.unionByName(pit)


# -- payload consistency ------------------------------------------------------------------

def payload_key_mismatches(responses_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Responses whose payload names another race than requested, or several."""
    parts = []
    for entity, df in responses_by_entity.items():
        parsed = parse_responses(df.filter(F.col("status") == 200), entity)
        first = F.get("records", 0)
        parts.append(parsed.select(
            F.lit(RESPONSE_TABLES[entity]).alias("table_name"), "response_id", "race_year",
            "round", first.getField("season").alias("payload_season"),
            first.getField("round").alias("payload_round"),
            F.size("records").cast("int").alias("races")))
    once = _union(parts).dropDuplicates(["table_name", "response_id"])
    bad = (~F.col("payload_season").eqNullSafe(F.col("race_year"))
           | ~F.col("payload_round").eqNullSafe(F.col("round")) | (F.col("races") > 1))
    return once.filter((F.col("races") > 0) & bad)


# -- late landings -------------------------------------------------------------------------

def late_landings(responses_by_entity: Mapping[str, DataFrame],
                  lag_seconds: int = 3600) -> DataFrame:
    """Responses that landed after newer ones: how many seconds older they are
    than the newest response landed before them."""
    light = _union([df.select(F.lit(RESPONSE_TABLES[e]).alias("table_name"), "response_id",
                              "fetched_at")
                    for e, df in responses_by_entity.items()])
    once = light.dropDuplicates(["table_name", "response_id"])
    scanned = running_max_before(once, "response_id", "fetched_at", ["table_name"],
                                 out_col="newest_before")
    late = F.expr("(unix_micros(newest_before) - unix_micros(fetched_at)) div 1000000")
    return (scanned.select("table_name", "response_id", "fetched_at",
                           late.cast("bigint").alias("lateness_seconds"))
            .filter(F.col("lateness_seconds") > lag_seconds))


# -- JSON fields -----------------------------------------------------------------------------

def json_field_inventory(responses_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    bodies = _union([df.filter(F.col("status") == 200)
                     .select(F.lit(RESPONSE_TABLES[e]).alias("table_name"), "response_id", "body")
                     for e, df in responses_by_entity.items()])
    return field_inventory(bodies)


# -- links ---------------------------------------------------------------------------------------

def orphan_references(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame,
                      pitstops: DataFrame) -> DataFrame:
    """References that point to nothing, with how many rows make them."""
    def dangling(kind, referrers, ref_cols, targets, target_cols, ref_text):
        refs = referrers.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(ref_cols)])
        refs = refs.dropna()
        keys = targets.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(target_cols)])
        cols = [f"_r{i}" for i in range(len(ref_cols))]
        return (refs.join(keys.dropna().distinct(), cols, "left_anti")
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("referrers"))
                .select(F.lit(kind).alias("kind"), ref_text(cols).alias("ref"), "referrers"))

    def one(cols):
        return F.col(cols[0]).cast("string")

    def joined(cols):
        return F.concat_ws("/", *[F.col(c).cast("string") for c in cols])

    return _union([
        dangling("result_driver", results, ["driverref"], drivers, ["driverref"], one),
        dangling("result_constructor", results, ["constructorref"], constructors,
                 ["constructorref"], one),
        dangling("result_race", results, ["race_year", "round"], races,
                 ["race_year", "round"], joined),
        dangling("race_circuit", races, ["circuitId"], circuits, ["circuitref"], one),
        dangling("pitstop_result", pitstops, ["race_year", "round", "driverref"], results,
                 ["race_year", "round", "driverref"], joined),
    ])


def drivers_without_results(drivers: DataFrame, results: DataFrame) -> DataFrame:
    listed = drivers.select("driverref", "drivername", "dateOfBirth", "nationality")
    raced = results.select("driverref").dropna().distinct()
    return (listed.filter(F.col("driverref").isNotNull())
            .join(raced, "driverref", "left_anti").distinct())


# -- flattening with a fill ------------------------------------------------------------------

def flatten_circuit_with_fill(race_responses: DataFrame, fill: str = "unknown") -> DataFrame:
    """Race elements with their Circuit object flattened, missing values filled."""
    elements = race_elements(race_responses).select(
        F.col("season").alias("race_year"), "round", "raceName",
        F.col("date").alias("race_date"),
        F.struct(F.col("Circuit.circuitId").alias("circuitId"),
                 F.col("Circuit.circuitName").alias("circuitName")).alias("Circuit"))
    return flatten_struct_fill(elements, "Circuit", fill).select(
        "race_year", "round", "raceName", "race_date", "circuitId", "circuitName")


# -- reference SQL (DuckDB) ------------------------------------------------------------

_PATHS = {"seasons": "$.MRData.SeasonTable.Seasons", "circuits": "$.MRData.CircuitTable.Circuits",
          "constructors": "$.MRData.ConstructorTable.Constructors",
          "drivers": "$.MRData.DriverTable.Drivers", "races": "$.MRData.RaceTable.Races",
          "results": "$.MRData.RaceTable.Races", "pitstops": "$.MRData.RaceTable.Races"}


def _rejected_sql(entity: str) -> str:
    table = RESPONSE_TABLES[entity]
    return f"""
    SELECT * FROM (
      SELECT DISTINCT ON (response_id) '{table}' AS table_name, response_id, url, status,
             fetched_at,
             CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_error'
                  WHEN body IS NULL OR NOT json_valid(body)
                    OR json_type(body, '{_PATHS[entity]}') IS DISTINCT FROM 'ARRAY'
                  THEN 'malformed' END AS reason
      FROM {table})
    WHERE reason IS NOT NULL"""


REJECTED_RESPONSES_SQL = " UNION ALL ".join(_rejected_sql(e) for e in RESPONSE_TABLES)


def _paging_sql(entity: str) -> str:
    table = RESPONSE_TABLES[entity]
    key = {"races": "season", "pitstops": "race_year || '/' || round"}.get(entity, "''")
    path = _PATHS[entity]
    count = (f"coalesce(json_array_length(j, '{path}[0].PitStops'), 0)" if entity == "pitstops"
             else f"json_array_length(j, '{path}')")
    pages = _ingest.latest_pages_sql(f"(SELECT *, {key} AS request_key FROM {table})", path,
                                     "url", False, "request_key,")
    return f"""
    SELECT '{table}' AS table_name, g.request_key, s.announced,
           coalesce(s.received, 0)::BIGINT AS received,
           CASE WHEN s.received IS NULL THEN false ELSE s.received >= s.announced END AS complete
    FROM (SELECT DISTINCT {key} AS request_key FROM {table}) g
    LEFT JOIN (SELECT request_key,
                      max(TRY_CAST(trim(j->>'$.MRData.total') AS BIGINT)) AS announced,
                      sum({count}) AS received
               FROM ({pages}) GROUP BY request_key) s USING (request_key)"""


PAGING_COMPLETENESS_SQL = " UNION ALL ".join(
    _paging_sql(e) for e in ("seasons", "circuits", "constructors", "drivers", "races",
                             "pitstops"))

MISSING_FETCHES_SQL = f"""
    WITH races AS (SELECT DISTINCT race_year, round FROM ({_ingest.INGEST_RACES_SQL})
                   WHERE race_year IS NOT NULL AND round IS NOT NULL),
    got AS (SELECT DISTINCT race_year, round FROM result_responses
            WHERE status = 200 AND json_valid(body)
              AND json_type(body, '$.MRData.RaceTable.Races') = 'ARRAY'
              AND json_array_length(body, '$.MRData.RaceTable.Races') > 0),
    done AS ({_ingest.PITSTOP_COMPLETE_RACES_SQL})
    SELECT 'results' AS kind, race_year, round FROM races ANTI JOIN got USING (race_year, round)
    UNION ALL
    SELECT 'pitstops', race_year, round FROM races WHERE race_year >= '2012'
      AND NOT EXISTS (SELECT 1 FROM done WHERE done.race_year = races.race_year
                                           AND done.round = races.round)"""


def _mismatch_sql(entity: str) -> str:
    table = RESPONSE_TABLES[entity]
    return f"""
    SELECT * FROM (
      SELECT DISTINCT ON (response_id) '{table}' AS table_name, response_id, race_year, round,
             body->>'$.MRData.RaceTable.Races[0].season' AS payload_season,
             body->>'$.MRData.RaceTable.Races[0].round' AS payload_round,
             CAST(json_array_length(body, '$.MRData.RaceTable.Races') AS INTEGER) AS races
      FROM {table}
      WHERE status = 200 AND json_valid(body)
        AND json_type(body, '$.MRData.RaceTable.Races') = 'ARRAY')
    WHERE races > 0 AND (payload_season IS DISTINCT FROM race_year
                         OR payload_round IS DISTINCT FROM round OR races > 1)"""


PAYLOAD_KEY_MISMATCHES_SQL = " UNION ALL ".join(_mismatch_sql(e)
                                                for e in ("results", "pitstops"))


def _late_sql(table: str, lag_seconds: int) -> str:
    return f"""
    SELECT * FROM (
      SELECT '{table}' AS table_name, response_id, fetched_at,
             (epoch_us(max(fetched_at) OVER (ORDER BY response_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              - epoch_us(fetched_at)) // 1000000 AS lateness_seconds
      FROM (SELECT DISTINCT response_id, fetched_at FROM {table}))
    WHERE lateness_seconds > {lag_seconds}"""


LATE_LANDINGS_SQL = " UNION ALL ".join(_late_sql(t, 3600) for t in RESPONSE_TABLES.values())

FLATTEN_CIRCUIT_WITH_FILL_SQL = f"""
    SELECT x->>'season' AS race_year, x->>'round' AS round, x->>'raceName' AS raceName,
           x->>'date' AS race_date, coalesce(x->>'$.Circuit.circuitId', 'unknown') AS circuitId,
           coalesce(x->>'$.Circuit.circuitName', 'unknown') AS circuitName
    FROM (SELECT unnest(json_extract(j, '$.MRData.RaceTable.Races[*]')) AS x
          FROM ({_ingest.latest_pages_sql('race_responses', '$.MRData.RaceTable.Races')}))"""

ORPHAN_REFERENCES_SQL = f"""
    WITH rr AS ({_process.PROCESS_RESULTS_SQL}), r AS ({_process.PROCESS_RACES_SQL}),
    c AS ({_process.PROCESS_CIRCUITS_SQL}), d AS ({_process.PROCESS_DRIVERS_SQL}),
    k AS ({_process.PROCESS_CONSTRUCTORS_SQL}), p AS ({_process.PROCESS_PITSTOPS_SQL})
    SELECT 'result_driver' AS kind, driverref AS ref, count(*) AS referrers FROM rr
    WHERE driverref IS NOT NULL AND driverref NOT IN (SELECT driverref FROM d
                                                      WHERE driverref IS NOT NULL)
    GROUP BY 2
    UNION ALL
    SELECT 'result_constructor', constructorref, count(*) FROM rr
    WHERE constructorref IS NOT NULL
      AND constructorref NOT IN (SELECT constructorref FROM k WHERE constructorref IS NOT NULL)
    GROUP BY 2
    UNION ALL
    SELECT 'result_race', race_year || '/' || round, count(*) FROM rr
    WHERE race_year IS NOT NULL AND round IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM r WHERE r.race_year = rr.race_year AND r.round = rr.round)
    GROUP BY 2
    UNION ALL
    SELECT 'race_circuit', circuitId, count(*) FROM r
    WHERE circuitId IS NOT NULL
      AND circuitId NOT IN (SELECT circuitref FROM c WHERE circuitref IS NOT NULL)
    GROUP BY 2
    UNION ALL
    SELECT 'pitstop_result', p.race_year || '/' || p.round || '/' || p.driverref, count(*)
    FROM p WHERE p.race_year IS NOT NULL AND p.round IS NOT NULL AND p.driverref IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM rr WHERE rr.race_year = p.race_year
                        AND rr.round = p.round AND rr.driverref = p.driverref)
    GROUP BY 2"""

DRIVERS_WITHOUT_RESULTS_SQL = f"""
    SELECT DISTINCT driverref, drivername, dateOfBirth, nationality
    FROM ({_process.PROCESS_DRIVERS_SQL}) d
    WHERE driverref IS NOT NULL
      AND driverref NOT IN (SELECT driverref FROM ({_process.PROCESS_RESULTS_SQL})
                            WHERE driverref IS NOT NULL)"""
