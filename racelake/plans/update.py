"""Keep the stored tables up to date as responses land, without a full load.

Each job learns what changed in the tables it reads and works out only that:
newly landed responses name the races to parse again, changed races of the raw
tables are processed again, and the presentation tables follow changed races,
circuits and drivers.  New rows are compared with the stored ones, and only
partitions and tables that differ are written.  So an update that stopped
halfway can simply be run again.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.functions.columns import lenient_cast
from racelake.plans import ingest, presentation
from racelake.plans.refresh import INGEST, PROCESS, Layout, count_tables, write_presentation, write_processed, write_raw
from racelake.session import at_once, checkpoint_root
from racelake.sources import tables as tb

RACE = ["race_year", "round"]
LISTS = ("seasons", "circuits", "constructors", "drivers", "races")
FACTS = ("race_results", "pitstops")
WRITE = {"raw": write_raw, "processed": write_processed, "presentation": write_presentation}


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` has more often than ``old`` (``_more`` above 0) or less often (below 0)."""
    both = old.select(*new.columns, F.lit(-1).alias("_more")).unionByName(new.withColumn("_more", F.lit(1)))
    return both.groupBy(*new.columns).agg(F.sum("_more").alias("_more")).filter("_more <> 0")


def store(spark: SparkSession, layout: Layout, layer: str, table: str, new: DataFrame,
          covered: DataFrame | None = None) -> DataFrame:
    """Write what is new in ``new`` and return the difference.

    ``covered`` names the races that ``new`` tells of, all if None.
    Partitions whose rows stay the same keep their files.
    """
    by, schema, path = layout.partitions(layer, table), layout.schema(layer, table), layout.path(layer, table)
    keys = RACE if table in FACTS else by
    old, new = layout.read(spark, layer, table), new.checkpoint()
    changes = difference(old if covered is None else tb.matching(old, covered, keys), new).checkpoint()
    if changes.isEmpty():
        return changes
    if by:
        tb.replace_rows(tb.matching(new, changes, keys), changes, path, schema, keys, by)
        layout.register(spark, layer, table)
    else:
        WRITE[layer](spark, layout, table, new)
    return changes


def result_responses_of(landed: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The races that ``new`` may change, and all landed responses that decide about them."""
    races = new.filter("status = 200").select(*RACE).distinct()
    return races, tb.matching(landed, races, RACE)


def pitstop_responses_of(landed: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`result_responses_of`; a page counts by its url, which may have been landed for another race before."""
    urls = new.filter("status = 200").select("url").distinct()
    races = landed.join(urls, "url", "left_semi").select(*RACE).distinct()
    pages = tb.matching(landed.select("url", *RACE), races, RACE).select("url").distinct()
    return races, landed.join(pages, "url", "left_semi")


DECIDING = {"race_results": result_responses_of, "pitstops": pitstop_responses_of}


def _affected(df: DataFrame, races: DataFrame, drivers: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` that belong to one of the races or drivers (``left_semi``), or to none of them (``left_anti``)."""
    if how == "left_anti":
        return tb.matching(tb.matching(df, races, RACE, how), drivers, ["driverref"], how)
    of_race = tb.matching(df, races, RACE)
    return of_race.unionByName(tb.matching(tb.matching(df, races, RACE, "left_anti"), drivers, ["driverref"]))


def update_tables(spark: SparkSession, landed: dict[str, DataFrame], new: dict[str, DataFrame], root: str,
                  source: str = "", as_of=None) -> DataFrame:
    """Bring the sixteen tables under ``root`` up to date with the responses ``new``.

    ``landed`` holds all responses, the new ones included; both have one table
    of responses per raw table.  Afterwards the tables equal those of a full
    load of ``landed``.  Returns one row per table: layer, table_name,
    rows_before, rows_after, rows_added and rows_removed.
    """
    layout = Layout(root)
    checkpoint_root(spark)
    before = {(r["layer"], r["table_name"]): r["row_count"] for r in count_tables(spark, layout).collect()}
    changes: dict[tuple[str, str], DataFrame] = {}

    def update(table: str) -> None:
        """The raw table, then the processed one that is made from it."""
        races = None
        if table in FACTS:
            races, responses = DECIDING[table](landed[table], new[table])
            races = races.checkpoint()
            rows = tb.matching(INGEST[table](responses, source, as_of), races, RACE)
        elif new[table].filter("status = 200").isEmpty():
            return
        else:
            rows = INGEST[table](landed[table], source, as_of)
        raw = changes["raw", table] = store(spark, layout, "raw", table, rows, races)
        if raw.isEmpty():
            return
        rows = layout.read(spark, "raw", table)
        if table in FACTS:
            number = {c: lenient_cast(c, "int") for c in RACE}
            races = raw.select(*(n.alias(c) for c, n in number.items())).distinct().checkpoint()
            keyed = rows.withColumns({f"_{c}": n for c, n in number.items()})
            rows = tb.matching(keyed, races.toDF("_race_year", "_round"), ["_race_year", "_round"]).drop("_race_year", "_round")
        changes["processed", table] = store(spark, layout, "processed", table, PROCESS[table](rows, as_of), races)

    at_once(spark, *(partial(update, t) for t in (*FACTS, *LISTS)))
    changes |= _follow(spark, layout, {t: c for (layer, t), c in changes.items() if layer == "processed"})
    after = {(r["layer"], r["table_name"]): r["row_count"] for r in count_tables(spark, layout).collect()}
    more = {(r["layer"], r["table_name"]): (r["added"], r["removed"]) for r in reduce(DataFrame.unionByName, (
        c.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "_more") for (layer, table), c in changes.items()))
        .groupBy("layer", "table_name").agg(F.sum(F.greatest("_more", F.lit(0))).alias("added"),
                                            F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("removed")).collect()}
    report = [(*t, n, after[t], *more.get(t, (0, 0))) for t, n in before.items()]
    return spark.createDataFrame(report, "layer string, table_name string, rows_before long, rows_after long, rows_added long, rows_removed long")


def _follow(spark: SparkSession, layout: Layout, changes: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """Work out again the presentation rows of changed races, circuits and drivers; all others are kept."""
    read = {t: layout.read(spark, "processed", t) for t in ("race_results", "races", "circuits", "drivers")}
    races = read["races"].select(*RACE).limit(0)
    for table in {"race_results", "races"} & changes.keys():
        races = races.unionByName(changes[table].select(*RACE))
    if "circuits" in changes:
        moved = changes["circuits"].select(F.col("circuitref").alias("circuitId"))
        races = races.unionByName(read["races"].join(moved, "circuitId", "left_semi").select(*RACE))
    races = races.distinct().checkpoint()
    drivers = (changes["drivers"] if "drivers" in changes else read["drivers"].limit(0)).select("driverref").distinct().checkpoint()
    if races.isEmpty() and drivers.isEmpty():
        return {}
    results = _affected(read["race_results"], races, drivers, "left_semi")
    new = {"race_results_accidents": presentation.accident_facts(results, read["races"], read["circuits"], read["drivers"]),
           "driver_standings": presentation.driver_standings(results, read["drivers"])}
    stored = at_once(spark, *(partial(store, spark, layout, "presentation", t, _affected(
        layout.read(spark, "presentation", t), races, drivers, "left_anti").unionByName(rows)) for t, rows in new.items()))
    return {("presentation", t): changes for t, changes in zip(new, stored)}
