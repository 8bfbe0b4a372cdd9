"""What a load found: rows without keys, missing pages, races held back and row counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.operators.responses import complete_races
from racelake.plans import audits, ingest, process
from racelake.schemas import RESPONSE_TABLES

TABLE_OF = {"results": "race_results"}
RACE = ("race_year", "round")
BEFORE_DEDUPE = {"drivers": process.drivers_before_dedupe, "constructors": process.constructors_before_dedupe,
                 "circuits": process.circuits_before_dedupe, "pitstops": process.pitstops_before_dedupe}


def _item(*parts: str) -> Column:
    """The parts as text with slashes between; a missing part is empty."""
    return F.concat_ws("/", *(F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts))


def _rows(table: str | Column, check: str, df: DataFrame, item: Column, figure: Column) -> DataFrame:
    name = F.lit(table) if isinstance(table, str) else table
    return df.select(name.alias("table_name"), F.lit(check).alias("check_name"), item.alias("item"), figure.cast("bigint").alias("figure"))


def load_report(responses: Mapping[str, DataFrame], raw: Mapping[str, DataFrame],
                processed: Mapping[str, DataFrame]) -> DataFrame:
    """One figure per (table_name, check_name, item).

    * null_keys: rows without a key, before copies are removed
    * page_shortfall: records announced but not received, per request; NULL if none were announced
    * held_back: stops of races that wait for missing pages
    * rows: processed rows, per season for races, per race for results and stops
    * rounds: rounds with results, per season

    ``responses`` is keyed by collection, the other two by table.
    """
    n, none = F.col("n"), F.lit("")
    count = F.count("*").alias("n")
    parts = [_rows(t, "null_keys", process.audit_rows(t, before(raw[t])).agg(count), none, n) for t, before in BEFORE_DEDUPE.items()]

    paged = {e: df for e, df in responses.items() if e != "results"}
    names = F.create_map(*(F.lit(x) for e in paged for x in (RESPONSE_TABLES[e], TABLE_OF.get(e, e))))
    short = audits.paging_completeness(paged).filter(~F.coalesce("complete", F.lit(False)))
    parts.append(_rows(names[F.col("table_name")], "page_shortfall", short, F.col("request_key"), F.col("announced") - F.col("received")))

    pages = ingest.pitstop_pages(responses["pitstops"])
    stops = F.get("records", 0).getField("PitStops")
    held = (pages.join(complete_races(pages), [*RACE], "left_anti")
            .groupBy(*RACE).agg(F.sum(F.when(stops.isNotNull(), F.size(stops)).otherwise(0)).alias("n")))
    parts.append(_rows("pitstops", "held_back", held, _item(*RACE), n))

    for table in ("seasons", "circuits", "constructors", "drivers"):
        parts.append(_rows(table, "rows", processed[table].agg(count), none, n))
    for table, by in (("races", RACE[:1]), ("race_results", RACE), ("pitstops", RACE)):
        parts.append(_rows(table, "rows", processed[table].groupBy(*by).agg(count), _item(*by), n))
    rounds = processed["race_results"].groupBy("race_year").agg(F.count_distinct("round").alias("n"))
    parts.append(_rows("race_results", "rounds", rounds, _item("race_year"), n))
    return reduce(DataFrame.unionByName, parts)
