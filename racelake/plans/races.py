"""Races seen as a whole: summaries, venues, pace, team changes, decided titles, missing pit-stop pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelake.functions.columns import exact_sum
from racelake.operators.ranking import add_dense_rank
from racelake.operators.responses import page_offset
from racelake.plans import ingest, process

RACE = ["race_year", "round"]
PAGE_SIZE = 100


def _nulls_last(*columns: str) -> Column:
    return F.struct(*(f(c) for c in columns for f in (lambda c: F.col(c).isNull().alias(f"no_{c}"), F.col)))


def race_summary(results: DataFrame, races: DataFrame, pitstops: DataFrame) -> DataFrame:
    """One row per race with results: where and when, who won, and what happened.

    Of several calendar rows the first by date, name and circuit counts.  A race
    without stored pit stops has NULL stops, since missing data isn't zero stops.
    """
    def holder(column: str) -> Column:
        return F.min(F.when(F.col(column) == 1, F.col("driverref")))

    facts = results.dropna(subset=RACE).groupBy(*RACE).agg(
        holder("position").alias("winner"), holder("grid").alias("pole"), holder("fastestlap_rank").alias("fastest"),
        F.count_distinct("driverref").alias("starters"), F.count_if(F.col("status") == "Accident").alias("accidents"),
        F.max("laps").alias("laps"))
    calendar = races.groupBy(*RACE).agg(F.min(_nulls_last("race_date", "race_name", "circuitId")).alias("c"))
    stops = pitstops.groupBy(*RACE).agg(F.count("*").alias("pit_stops"))
    return (facts.join(calendar, RACE, "left").join(stops, RACE, "left")
            .select(*RACE, "c.race_name", "c.race_date", "c.circuitId", "winner", "pole", "fastest", "starters",
                    "accidents", "laps", "pit_stops"))


def driver_points_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Official points of each driver at each circuit, ranked within the circuit."""
    scored = results.filter(F.col("driverref").isNotNull()).groupBy(*RACE, "driverref").agg(exact_sum("points").alias("points"))
    venues = races.filter(F.col("circuitId").isNotNull()).select(*RACE, "circuitId").distinct()
    totals = scored.join(venues, RACE).groupBy("circuitId", "driverref").agg(
        F.count("*").alias("races"), exact_sum("points").alias("points"))
    return add_dense_rank(totals, "points", ["circuitId"])


def qualifying_vs_race_pace(results: DataFrame) -> DataFrame:
    """Fastest-lap rank against grid slot and finishing position, per driver and race.

    A pit-lane start (grid 0) has no slot.
    """
    known = results.dropna(subset=[*RACE, "driverref", "position", "fastestlap_rank"])
    one = known.groupBy(*RACE, "driverref").agg(F.min(_nulls_last("position", "fastestlap_rank", "grid")).alias("r"))
    slot = F.nullif(F.col("r.grid"), F.lit(0))
    return one.select(*RACE, "driverref", slot.alias("grid"), F.col("r.fastestlap_rank").alias("pace_rank"),
                      F.col("r.position").alias("position"), (slot - F.col("r.fastestlap_rank")).alias("pace_gain"),
                      (F.col("r.fastestlap_rank") - F.col("r.position")).alias("racecraft_gain"))


def team_mate_switches(results: DataFrame) -> DataFrame:
    """Rounds in which a driver appears for another team than in their round before, within a season."""
    teams = (results.dropna(subset=[*RACE, "driverref", "constructorref"])
             .groupBy("race_year", "driverref", "round").agg(F.min("constructorref").alias("to_team")))
    before = Window.partitionBy("race_year", "driverref").orderBy("round")
    return (teams.withColumn("from_team", F.lag("to_team").over(before)).withColumn("last_round", F.lag("round").over(before))
            .filter(F.col("from_team") != F.col("to_team"))
            .select("race_year", "driverref", "from_team", "to_team", "last_round", F.col("round").alias("first_round")))


def title_decided_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """The first round after which a season's leader could not be caught any more.

    Only the driver who ends up with the most points can have decided the
    title, so that driver is compared, round by round, with the best total
    among all others.  No driver can gain more in a round than the most that
    anyone scored in one round of the season.
    """
    scored = results.dropna(subset=[*RACE, "driverref"]).groupBy(*RACE, "driverref").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
    so_far = Window.partitionBy("race_year", "driverref").orderBy("round")
    totals = scored.withColumn("total", F.sum("points").over(so_far))
    seasons = scored.groupBy("race_year", "driverref").agg(F.sum("points").alias("final")).groupBy("race_year").agg(
        F.max_by("driverref", F.struct("final", "driverref")).alias("leader"), F.count("*").alias("drivers"))
    best = scored.groupBy("race_year").agg(F.max("points").alias("best"))
    calendar = races.select(*RACE).dropna().union(scored.select(*RACE)).distinct()
    later = F.count("*").over(Window.partitionBy("race_year").orderBy(F.desc("round"))) - 1
    is_leader = F.col("driverref") == F.col("leader")
    by_round = totals.join(seasons, "race_year").groupBy(*RACE, "leader", "drivers").agg(
        F.max(F.when(is_leader, F.col("total"))).alias("own"), F.max(F.when(~is_leader, F.col("total"))).alias("other"))
    until = Window.partitionBy("race_year").orderBy("round")
    decided = (by_round.withColumn("own", F.coalesce(F.max("own").over(until), F.lit(0.0)))
               .withColumn("other", F.coalesce(F.max("other").over(until), F.lit(0.0)))
               .join(calendar.withColumn("rounds_left", later), RACE).join(best, "race_year")
               .filter((F.col("drivers") == 1) | (F.col("own") - F.col("other") > F.col("best") * F.col("rounds_left"))))
    return decided.groupBy("race_year").agg(
        F.min(F.struct("round", "leader", "rounds_left", "own")).alias("d")).select(
        "race_year", F.col("d.leader").alias("driverref"), "d.round", "d.rounds_left", F.col("d.own").alias("points"))


def pitstop_pages_fetch_plan(races: DataFrame, responses: DataFrame,
                             first_season: str = ingest.PITSTOP_FIRST_SEASON) -> DataFrame:
    """The pit-stop pages still to fetch, by race and offset.

    ``races`` are raw calendar rows, ``responses`` the landed pit-stop pages.
    Without a usable first page, the other pages' totals tell how many there are.
    """
    wanted = races.dropna(subset=RACE).filter(F.col("race_year") >= first_season).select(*RACE).distinct()
    pages = ingest.pitstop_pages(responses, first_season).select(
        *RACE, F.coalesce(page_offset("url"), F.lit(0)).alias("at"), F.trim("total").try_cast("bigint").alias("total"))
    held = pages.filter((F.col("at") > 0) | F.col("total").isNotNull()).groupBy(*RACE).agg(
        F.collect_set("at").alias("held"),
        F.coalesce(F.max(F.when(F.col("at") == 0, F.col("total"))), F.max("total")).alias("announced"))
    last = F.greatest(F.coalesce("announced", F.lit(0)) - 1, F.lit(0))
    return (wanted.join(held, RACE, "left")
            .withColumn("page_offset", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(PAGE_SIZE).cast("bigint"))))
            .filter(~F.coalesce(F.array_contains("held", F.col("page_offset")), F.lit(False)))
            .select(*RACE, "page_offset", "announced"))


# -- reference SQL (DuckDB) ------------------------------------------------------------

_WITH = f"WITH r AS ({process.PROCESS_RESULTS_SQL}), c AS ({process.PROCESS_RACES_SQL})"

RACE_SUMMARY_SQL = f"""{_WITH}, p AS ({process.PROCESS_PITSTOPS_SQL}),
    d AS (SELECT DISTINCT ON (race_year, round) race_year, round, race_name, race_date, circuitId FROM c
          ORDER BY race_year, round, race_date NULLS LAST, race_name NULLS LAST, circuitId NULLS LAST),
    s AS (SELECT race_year, round, count(*) AS pit_stops FROM p GROUP BY ALL),
    f AS (SELECT race_year, round, min(driverref) FILTER (position = 1) AS winner, min(driverref) FILTER (grid = 1) AS pole,
                 min(driverref) FILTER (fastestlap_rank = 1) AS fastest, count(DISTINCT driverref) AS starters,
                 count(*) FILTER (status = 'Accident') AS accidents, max(laps) AS laps
          FROM r WHERE race_year IS NOT NULL AND round IS NOT NULL GROUP BY ALL)
    SELECT race_year, round, race_name, race_date, circuitId, winner, pole, fastest, starters, accidents, laps, pit_stops
    FROM f LEFT JOIN d USING (race_year, round) LEFT JOIN s USING (race_year, round)"""

DRIVER_POINTS_BY_CIRCUIT_SQL = f"""{_WITH},
    v AS (SELECT DISTINCT race_year, round, circuitId FROM c WHERE circuitId IS NOT NULL),
    t AS (SELECT circuitId, driverref, count(DISTINCT (race_year, round)) AS races, coalesce(sum(points), 0)::DOUBLE AS points
          FROM r JOIN v USING (race_year, round) WHERE driverref IS NOT NULL GROUP BY ALL)
    SELECT *, dense_rank() OVER (PARTITION BY circuitId ORDER BY points DESC)::INTEGER AS rnk FROM t"""

QUALIFYING_VS_RACE_PACE_SQL = f"""{_WITH},
    o AS (SELECT DISTINCT ON (race_year, round, driverref) race_year, round, driverref, nullif(grid, 0) AS grid,
                 fastestlap_rank AS pace_rank, position
          FROM r WHERE race_year IS NOT NULL AND round IS NOT NULL AND driverref IS NOT NULL AND position IS NOT NULL
                   AND fastestlap_rank IS NOT NULL
          ORDER BY race_year, round, driverref, position, fastestlap_rank, r.grid NULLS LAST)
    SELECT *, grid - pace_rank AS pace_gain, pace_rank - position AS racecraft_gain FROM o"""

TEAM_MATE_SWITCHES_SQL = f"""{_WITH},
    t AS (SELECT race_year, driverref, round, min(constructorref) AS team FROM r
          WHERE race_year IS NOT NULL AND round IS NOT NULL AND driverref IS NOT NULL AND constructorref IS NOT NULL GROUP BY ALL),
    w AS (SELECT race_year, driverref, lag(team) OVER o AS from_team, team AS to_team, lag(round) OVER o AS last_round,
                 round AS first_round
          FROM t WINDOW o AS (PARTITION BY race_year, driverref ORDER BY round))
    SELECT * FROM w WHERE from_team <> to_team"""

TITLE_DECIDED_ROUND_SQL = f"""{_WITH},
    s AS (SELECT race_year, round, driverref, sum(coalesce(points, 0)) AS points FROM r
          WHERE race_year IS NOT NULL AND round IS NOT NULL AND driverref IS NOT NULL GROUP BY ALL),
    n AS (SELECT race_year, round FROM s UNION SELECT race_year, round FROM c WHERE race_year IS NOT NULL AND round IS NOT NULL),
    l AS (SELECT *, count(*) OVER (PARTITION BY race_year ORDER BY round DESC) - 1 AS rounds_left FROM n),
    g AS (SELECT x.race_year, x.round, d.driverref,
                 coalesce((SELECT sum(points) FROM s WHERE s.race_year = x.race_year AND s.driverref = d.driverref
                                                       AND s.round <= x.round), 0) AS total
          FROM (SELECT DISTINCT race_year, round FROM s) x JOIN (SELECT DISTINCT race_year, driverref FROM s) d USING (race_year)),
    k AS (SELECT race_year, round, arg_max(driverref, total) AS driverref, max(total) AS points,
                 list_sort(list(total), 'DESC')[2] AS second FROM g GROUP BY ALL),
    b AS (SELECT race_year, max(points) AS best FROM s GROUP BY ALL)
    SELECT DISTINCT ON (race_year) race_year, driverref, round, rounds_left, points::DOUBLE AS points
    FROM k JOIN l USING (race_year, round) JOIN b USING (race_year)
    WHERE second IS NULL OR points - second > best * rounds_left ORDER BY race_year, round"""
