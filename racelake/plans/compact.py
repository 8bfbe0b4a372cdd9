"""Keep the landed responses that ingest needs; archive failed and superseded ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.operators.responses import parse_responses, usable_condition
from racelake.plans import ingest
from racelake.schemas import RESPONSE_TABLES
from racelake.session import checkpoint_root
from racelake.sources.landed import table_path
from racelake.sources.tables import overwrite_table

RACE = ("race_year", "round")


def needed_responses(responses: DataFrame, entity: str) -> DataFrame:
    """response_id, url, fetched_at of the response that counts for each request, and ``archived``: how many others it has.

    A request is a url; for results it is a race, and empty race lists don't count.
    """
    keys = RACE if entity == "results" else ("url",)
    usable = usable_condition(non_empty=entity == "results")
    order = F.when(usable, F.struct("fetched_at", "response_id"))
    one = (parse_responses(responses, entity).withColumn("order", order)
           .groupBy(*keys, "response_id").agg(F.max_by(F.struct("url", "fetched_at", "order"), "order").alias("r")))
    return (one.groupBy(*keys)
            .agg(F.max_by(F.struct("response_id", F.col("r.url").alias("url"), F.col("r.fetched_at").alias("fetched_at")), "r.order").alias("latest"),
                 (F.count("response_id") - 1).alias("archived"))
            .filter("latest IS NOT NULL").select("latest.*", "archived"))


def compact_landed_responses(responses: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write needed responses under ``root``/needed and all others under ``root``/archive; list the needed ones.

    Both folders hold tables named like the landed ones, so loads can read
    the needed folder in their place.  The landed tables stay as they are.
    """
    parts = []
    for entity, landed in responses.items():
        checkpoint_root(landed.sparkSession)
        needed, name = needed_responses(landed, entity).checkpoint(), RESPONSE_TABLES[entity]
        ids = needed.select("response_id")
        overwrite_table(landed.join(ids, "response_id", "left_semi").dropDuplicates(["response_id"]).select(*landed.columns),
                        table_path(f"{root}/needed", name))
        overwrite_table(landed.join(ids, "response_id", "left_anti").select(*landed.columns), table_path(f"{root}/archive", name))
        parts.append(needed.select(F.lit(name).alias("table_name"), "response_id", "url", "fetched_at", "archived"))
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB) ------------------------------------------------------------

PATHS = {"seasons": "SeasonTable.Seasons", "circuits": "CircuitTable.Circuits", "constructors": "ConstructorTable.Constructors",
         "drivers": "DriverTable.Drivers", "races": "RaceTable.Races", "results": "RaceTable.Races", "pitstops": "RaceTable.Races"}


def _needed_sql(entity: str) -> str:
    table, results = RESPONSE_TABLES[entity], entity == "results"
    keys = "race_year, round" if results else "url"
    same = " AND ".join(f"o.{k} IS NOT DISTINCT FROM p.{k}" for k in keys.split(", "))
    pages = ingest.latest_pages_sql(table, f"$.MRData.{PATHS[entity]}", keys, results, "race_year, round," if results else "")
    return f"""
    SELECT '{table}' AS table_name, p.response_id, any_value(p.url) AS url, any_value(p.fetched_at) AS fetched_at,
           count(DISTINCT o.response_id) - 1 AS archived
    FROM ({pages}) p JOIN {table} o ON {same} GROUP BY p.response_id"""


COMPACT_LANDED_RESPONSES_SQL = " UNION ALL ".join(map(_needed_sql, PATHS))
