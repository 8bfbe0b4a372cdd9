"""Season, career, team and pit-stop analytics over the processed tables.

Design rules used throughout:

* aggregate first, with Spark's partial (map-side) aggregation, and only then
  join or rank, so hot keys (a team in every race, a circuit hosting a tenth
  of all races) are combined before any shuffle;
* windows are partitioned by keys whose groups stay small as data grows (one
  driver's career, one season, one race), never by a hot dimension;
* "distinct races per X" is computed as a two-level aggregate (per race, then
  per X) instead of COUNT(DISTINCT), which would expand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racelake.functions.columns import (CRASH_STATUSES, age_in_years, duration_ms, exact_sum,
                                        is_retirement, lap_ms)
from racelake.operators.ordered import neighbour_in_order
from racelake.operators.ranking import add_dense_rank, top_ranks
from racelake.plans import process as _p
from racelake.session import checkpoint_root

ACCIDENT = "Accident"


def _sum_points():
    return exact_sum("points")


# -- championships ----------------------------------------------------------------

def official_driver_championship(results: DataFrame) -> DataFrame:
    rows = results.filter(F.col("driverref").isNotNull() & F.col("race_year").isNotNull())
    agg = rows.groupBy("race_year", "driverref").agg(
        _sum_points().alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    return add_dense_rank(agg, "points", ["race_year"])


def constructor_championship(results: DataFrame) -> DataFrame:
    rows = results.filter(F.col("constructorref").isNotNull() & F.col("race_year").isNotNull())
    agg = rows.groupBy("race_year", "constructorref").agg(
        _sum_points().alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count(F.lit(1)).alias("entries"))
    return add_dense_rank(agg, "points", ["race_year"])


def standings_after_each_round(results: DataFrame) -> DataFrame:
    """Cumulative points and wins of each driver after every round they raced."""
    rows = results.filter(F.col("race_year").isNotNull() & F.col("round").isNotNull()
                          & F.col("driverref").isNotNull())
    per_round = rows.groupBy("race_year", "round", "driverref").agg(
        _sum_points().alias("round_points"),
        F.count_if(F.col("position") == 1).alias("round_wins"))
    w = (Window.partitionBy("race_year", "driverref").orderBy("round")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_round.select(
        "race_year", "round", "driverref", "round_points",
        F.sum("round_points").over(w).cast("double").alias("cum_points"),
        F.sum("round_wins").over(w).cast("bigint").alias("cum_wins"))


# -- careers and reliability ----------------------------------------------------------

def driver_career_summary(results: DataFrame) -> DataFrame:
    rows = results.filter(F.col("driverref").isNotNull())
    per_race = rows.groupBy("driverref", "race_year", "round").agg(
        F.max(F.col("position") == 1).alias("won"),
        F.max(F.col("position").between(1, 3)).alias("podium"),
        F.sum("points").alias("points"),
        F.count_if(is_retirement("status")).alias("retirements"))
    raced = F.col("race_year").isNotNull() & F.col("round").isNotNull()
    return per_race.groupBy("driverref").agg(
        F.count_if(raced).alias("starts"),
        F.count_if(raced & F.coalesce("won", F.lit(False))).alias("wins"),
        F.count_if(raced & F.coalesce("podium", F.lit(False))).alias("podiums"),
        _sum_points().alias("points"),
        F.sum("retirements").cast("bigint").alias("retirements"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"))


def constructor_reliability(results: DataFrame) -> DataFrame:
    rows = results.filter(F.col("race_year").isNotNull() & F.col("constructorref").isNotNull())
    agg = rows.groupBy("race_year", "constructorref").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_retirement("status")).alias("retirements"),
        F.count_if(F.col("status").isin(*CRASH_STATUSES)).alias("crash_retirements"))
    return agg.withColumn("retirement_rate",
                          (F.col("retirements") / F.col("entries")).cast("double"))


def status_breakdown_by_decade(results: DataFrame) -> DataFrame:
    rows = results.filter(F.col("race_year").isNotNull()).withColumn(
        "decade", (F.floor(F.col("race_year") / 10) * 10).cast("int"))
    per_status = rows.groupBy("decade", "status").agg(F.count(F.lit(1)).alias("results"))
    total = F.sum("results").over(Window.partitionBy("decade"))
    return per_status.select("decade", "status", "results",
                             (F.col("results") / total).cast("double").alias("share"))


def grid_to_finish_gain(results: DataFrame) -> DataFrame:
    rows = results.filter(F.col("race_year").isNotNull() & F.col("driverref").isNotNull()
                          & F.col("position").isNotNull() & F.col("grid").isNotNull()
                          & (F.col("grid") > 0))
    return rows.groupBy("race_year", "driverref").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg(F.col("grid") - F.col("position")).cast("double").alias("avg_gain"))


# -- races and circuits ---------------------------------------------------------------

def _with_race(results: DataFrame, races: DataFrame, cols=("circuitId",)) -> DataFrame:
    r = races.select("race_year", "round", *cols)
    return results.join(r, ["race_year", "round"])


def pole_conversion_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of races whose pole sitter won, per circuit.

    Aggregated per race first, then per circuit: a circuit hosting many races
    is combined map-side instead of gathered in one task.
    """
    joined = _with_race(results.select("race_year", "round", "grid", "position"), races)
    poles = joined.filter((F.col("grid") == 1) & F.col("circuitId").isNotNull())
    per_race = poles.groupBy("circuitId", "race_year", "round").agg(
        F.max(F.coalesce(F.col("position") == 1, F.lit(False))).alias("converted"))
    agg = per_race.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("poles"), F.count_if("converted").alias("converted"))
    return agg.withColumn("rate", (F.col("converted") / F.col("poles")).cast("double"))


def fastest_lap_records_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever at each circuit, with who set it and when.

    The record per circuit is an aggregate (combined map-side, so a busy
    circuit is no hot spot); the rows achieving it are found by joining the
    small per-circuit records back.
    """
    laps = (_with_race(results.select("race_year", "round", "driverref", "fastestlap_time"),
                       races)
            .select("circuitId", "race_year", "round", "driverref",
                    lap_ms("fastestlap_time").alias("lap_ms"))
            .filter(F.col("circuitId").isNotNull() & F.col("lap_ms").isNotNull()))
    best = laps.groupBy("circuitId").agg(F.min("lap_ms").alias("lap_ms"))
    return (laps.join(best, ["circuitId", "lap_ms"])
            .select("circuitId", "lap_ms", "race_year", "round", "driverref").distinct())


def race_calendar_gaps(races: DataFrame) -> DataFrame:
    """Days since the previous race of the same season, in (date, round) order.

    The previous race comes from an ordered scan that cuts a season with very
    many races into date ranges, so no season is sorted by one task.
    """
    dated = races.select("race_year", "round", "race_date").dropna().distinct()
    scanned = neighbour_in_order(dated, ["race_year"], ["race_date", "round"],
                                 ["round", "race_date"], out="prev")
    return scanned.select("race_year", "round", "race_date",
                          F.col("prev.round").alias("prev_round"),
                          F.datediff("race_date", F.col("prev.race_date")).alias("gap_days"))


def gap_to_winner(results: DataFrame) -> DataFrame:
    """Milliseconds behind the winner for classified finishers with a time."""
    timed = results.filter(F.col("laptime_millis").isNotNull())
    winners = (timed.filter(F.col("position") == 1)
               .groupBy("race_year", "round")
               .agg(F.min("laptime_millis").alias("_lo"), F.max("laptime_millis").alias("_hi"))
               .filter(F.col("_lo") == F.col("_hi"))
               .select("race_year", "round", F.col("_lo").alias("winning_ms")))
    rows = timed.select("race_year", "round", "driverref", "position",
                        "laptime_millis").distinct()
    return rows.join(winners, ["race_year", "round"]).select(
        "race_year", "round", "driverref", "position",
        (F.col("laptime_millis") - F.col("winning_ms")).alias("gap_ms"))


# -- drivers ---------------------------------------------------------------------------

def win_streaks(results: DataFrame) -> DataFrame:
    """Longest run of consecutive wins among the races each driver entered.

    Gaps and islands over each driver's own races: a window per driver, whose
    size is bounded by a career.
    """
    races = (results.filter(F.col("driverref").isNotNull() & F.col("race_year").isNotNull()
                            & F.col("round").isNotNull())
             .groupBy("driverref", "race_year", "round")
             .agg(F.max(F.coalesce(F.col("position") == 1, F.lit(False))).alias("won")))
    w = Window.partitionBy("driverref").orderBy("race_year", "round")
    seq = races.select("driverref", "race_year", "round", "won",
                       F.row_number().over(w).alias("n"),
                       F.sum(F.when(~F.col("won"), 1).otherwise(0)).over(
                           w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                       .alias("losses_before"))
    streaks = (seq.filter("won").groupBy("driverref", "losses_before")
               .agg(F.count(F.lit(1)).alias("length"),
                    F.min(F.struct("race_year", "round")).alias("start")))
    best = streaks.groupBy("driverref").agg(
        F.max_by(F.struct("length", "start"),
                 F.struct(F.col("length"), F.struct(-F.col("start.race_year"),
                                                    -F.col("start.round")))).alias("b"))
    return best.select("driverref", F.col("b.length").cast("bigint").alias("longest_streak"),
                       F.col("b.start.race_year").alias("start_year"),
                       F.col("b.start.round").alias("start_round"))


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """Finishing record between drivers of the same team in the same races.

    Pairs are formed only within one (race, team): a bounded handful of cars,
    so the self-join never multiplies a season or a team's history.
    """
    entries = (results.filter(F.col("race_year").isNotNull() & F.col("round").isNotNull()
                              & F.col("constructorref").isNotNull()
                              & F.col("driverref").isNotNull())
               .groupBy("race_year", "round", "constructorref", "driverref")
               .agg(F.min("position").alias("position")))
    a = entries.select("race_year", "round", "constructorref",
                       F.col("driverref").alias("driver_a"), F.col("position").alias("pa"))
    b = entries.select("race_year", "round", "constructorref",
                       F.col("driverref").alias("driver_b"), F.col("position").alias("pb"))
    pairs = (a.join(b, ["race_year", "round", "constructorref"])
             .filter(F.col("driver_a") < F.col("driver_b")))
    return pairs.groupBy("race_year", "constructorref", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
        F.count_if(F.col("pb") < F.col("pa")).alias("b_ahead"))


def youngest_winners(results: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    wins = results.filter((F.col("position") == 1) & F.col("driverref").isNotNull()
                          & F.col("driverdob").isNotNull()).select(
        "race_year", "round", "driverref", "driverdob")
    dated = races.select("race_year", "round", "race_date").filter(
        F.col("race_date").isNotNull())
    ages = wins.join(dated, ["race_year", "round"]).select(
        "driverref", "race_year", "round",
        F.datediff("race_date", "driverdob").alias("age_days"))
    youngest = ages.groupBy("driverref").agg(
        F.min(F.struct("age_days", "race_year", "round")).alias("y"))
    flat = youngest.select("driverref", F.col("y.race_year").alias("race_year"),
                           F.col("y.round").alias("round"),
                           F.col("y.age_days").cast("int").alias("age_days"))
    ranked = top_ranks(flat, "age_days", k, ascending=True)
    return ranked.select("driverref", "race_year", "round", "age_days",
                         F.col("rnk").cast("int").alias("rnk"))


def accident_rate_by_age(results: DataFrame, races: DataFrame) -> DataFrame:
    dated = races.select("race_year", "round", "race_date").distinct()
    rows = (results.select("race_year", "round", "driverdob", "status")
            .join(dated, ["race_year", "round"])
            .select(age_in_years("race_date", "driverdob").alias("age"), "status")
            .filter(F.col("age").isNotNull()))
    agg = rows.groupBy("age").agg(F.count(F.lit(1)).alias("starts"),
                                  F.count_if(F.col("status") == ACCIDENT).alias("accidents"))
    return agg.withColumn("rate", (F.col("accidents") / F.col("starts")).cast("double"))


# -- pit stops ---------------------------------------------------------------------------

def _median_disc(c: str):
    """The value at position ceil(n/2) in ascending order."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def pitstop_duration_stats(pitstops: DataFrame, results: DataFrame) -> DataFrame:
    """Stop count, mean, median and fastest stop per season and team.

    The team of a stop is the least constructorref of the driver's results in
    that race, looked up from a per-(race, driver) aggregate.
    """
    teams = (results.groupBy("race_year", "round", "driverref")
             .agg(F.min("constructorref").alias("constructorref")))
    stops = (pitstops.select("race_year", "round", "driverref",
                             duration_ms("duration").alias("duration_ms"))
             .filter(F.col("duration_ms").isNotNull() & F.col("race_year").isNotNull()))
    keyed = stops.join(teams, ["race_year", "round", "driverref"], "left")
    return keyed.groupBy("race_year", "constructorref").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("duration_ms").cast("double").alias("mean_ms"),
        _median_disc("duration_ms").cast("bigint").alias("median_ms"),
        F.min("duration_ms").alias("min_ms"))


def pitstop_strategy_outcomes(pitstops: DataFrame, results: DataFrame) -> DataFrame:
    entries = (pitstops.filter(F.col("stop").isNotNull() & F.col("race_year").isNotNull()
                               & F.col("round").isNotNull() & F.col("driverref").isNotNull())
               .groupBy("race_year", "round", "driverref")
               .agg(F.count_distinct("stop").alias("stop_count")))
    finish = (results.groupBy("race_year", "round", "driverref")
              .agg(F.min("position").alias("position")))
    joined = entries.join(finish, ["race_year", "round", "driverref"], "left")
    return joined.groupBy("race_year", "stop_count").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.avg("position").cast("double").alias("avg_position"))


def pitstop_anomalies(pitstops: DataFrame) -> DataFrame:
    """Stops longer than twice the median stop of their race."""
    stops = (pitstops.filter(F.col("race_year").isNotNull() & F.col("round").isNotNull())
             .select("race_year", "round", "driverref", "stop", "lap",
                     duration_ms("duration").alias("duration_ms")))
    medians = (stops.filter(F.col("duration_ms").isNotNull())
               .groupBy("race_year", "round")
               .agg(_median_disc("duration_ms").cast("bigint").alias("race_median_ms")))
    return (stops.join(medians, ["race_year", "round"])
            .filter(F.col("duration_ms") > 2 * F.col("race_median_ms"))
            .select("race_year", "round", "driverref", "stop", "lap", "duration_ms",
                    "race_median_ms").distinct())


# -- estimates -------------------------------------------------------------------------------

def approx_distinct_drivers_per_season(results: DataFrame, rsd: float = 0.01,
                                       exact_below: int = 150) -> DataFrame:
    """Distinct drivers per season: a HyperLogLog++ estimate (mergeable, fixed
    size per season), replaced by an exact count where the estimate is small.

    Small seasons are counted exactly with a two-level aggregate over their
    rows only, so estimates of fewer than 100 drivers are exact while large
    seasons never build a set of their drivers.
    """
    rows = results.filter(F.col("race_year").isNotNull()).select("race_year", "driverref")
    est = rows.groupBy("race_year").agg(
        F.approx_count_distinct("driverref", rsd).cast("bigint").alias("drivers_est"))
    small = est.filter(F.col("drivers_est") < exact_below).select("race_year")
    exact = (rows.filter(F.col("driverref").isNotNull())
             .join(small, "race_year", "left_semi")
             .select("race_year", "driverref").distinct()
             .groupBy("race_year").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "race_year", "left")
            .select("race_year", F.coalesce(F.col("exact"), F.when(
                F.col("drivers_est") < exact_below, F.lit(0)).otherwise(F.col("drivers_est")))
                .cast("bigint").alias("drivers_est")))


def approx_heavy_constructors(results: DataFrame, share: float = 0.05) -> DataFrame:
    """Teams holding at least ``share`` of all result rows.

    A grouped count is combined map-side, so its cost does not depend on how
    skewed the teams are; the total comes from the small per-team table as
    one number.
    """
    checkpoint_root(results.sparkSession)
    per_team = (results.groupBy("constructorref").agg(F.count(F.lit(1)).alias("rows_est"))
                .checkpoint())
    total = per_team.agg(F.sum("rows_est")).first()[0] or 0
    return (per_team.filter(F.col("rows_est") >= F.lit(share * total))
            .select("constructorref", "rows_est"))


def approx_pitstop_duration_quantiles(pitstops: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile stop durations per season, from a
    bounded-size quantile sketch (rank error 1/accuracy)."""
    stops = (pitstops.filter(F.col("race_year").isNotNull())
             .select("race_year", duration_ms("duration").alias("d"))
             .filter(F.col("d").isNotNull()))
    agg = stops.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("stops"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("race_year", "stops",
                      F.col("q")[0].cast("bigint").alias("p50_ms"),
                      F.col("q")[1].cast("bigint").alias("p90_ms"),
                      F.col("q")[2].cast("bigint").alias("p99_ms"))



# -- reference SQL (DuckDB) ------------------------------------------------------------


_RR = f"({_p.PROCESS_RESULTS_SQL})"
_RACES = f"({_p.PROCESS_RACES_SQL})"
_PIT = f"({_p.PROCESS_PITSTOPS_SQL})"
_CLASSIFIED = "regexp_full_match(status, '(Finished|\\+[1-9][0-9]* Laps?)')"
_RETIRED = f"(status IS NOT NULL AND NOT {_CLASSIFIED})"
_DURATION_MS = """CASE
  WHEN regexp_full_match(duration, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
    THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
       + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT) * 1000
       + CAST(split_part(duration, '.', 2) AS BIGINT)
  WHEN regexp_full_match(duration, '[0-9]+\\.[0-9]{3}')
    THEN CAST(split_part(duration, '.', 1) AS BIGINT) * 1000
       + CAST(split_part(duration, '.', 2) AS BIGINT)
END"""

OFFICIAL_DRIVER_CHAMPIONSHIP_SQL = f"""
    SELECT race_year, driverref, coalesce(sum(points), 0)::DOUBLE AS points,
           count(*) FILTER (WHERE position = 1) AS wins,
           CAST(dense_rank() OVER (PARTITION BY race_year
                                   ORDER BY coalesce(sum(points), 0) DESC) AS INTEGER) AS rnk
    FROM {_RR} WHERE driverref IS NOT NULL AND race_year IS NOT NULL
    GROUP BY race_year, driverref"""

CONSTRUCTOR_CHAMPIONSHIP_SQL = f"""
    SELECT race_year, constructorref, coalesce(sum(points), 0)::DOUBLE AS points,
           count(*) FILTER (WHERE position = 1) AS wins, count(*) AS entries,
           CAST(dense_rank() OVER (PARTITION BY race_year
                                   ORDER BY coalesce(sum(points), 0) DESC) AS INTEGER) AS rnk
    FROM {_RR} WHERE constructorref IS NOT NULL AND race_year IS NOT NULL
    GROUP BY race_year, constructorref"""

STANDINGS_AFTER_EACH_ROUND_SQL = f"""
    SELECT race_year, round, driverref, round_points,
           sum(round_points) OVER w AS cum_points, CAST(sum(round_wins) OVER w AS BIGINT) AS cum_wins
    FROM (SELECT race_year, round, driverref, coalesce(sum(points), 0)::DOUBLE AS round_points,
                 count(*) FILTER (WHERE position = 1) AS round_wins
          FROM {_RR}
          WHERE race_year IS NOT NULL AND round IS NOT NULL AND driverref IS NOT NULL
          GROUP BY ALL)
    WINDOW w AS (PARTITION BY race_year, driverref ORDER BY round
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

DRIVER_CAREER_SUMMARY_SQL = f"""
    SELECT driverref,
           count(DISTINCT (race_year, round)) FILTER (WHERE race_year IS NOT NULL AND round IS NOT NULL) AS starts,
           count(DISTINCT (race_year, round)) FILTER (WHERE position = 1 AND race_year IS NOT NULL AND round IS NOT NULL) AS wins,
           count(DISTINCT (race_year, round)) FILTER (WHERE position BETWEEN 1 AND 3 AND race_year IS NOT NULL AND round IS NOT NULL) AS podiums,
           coalesce(sum(points), 0)::DOUBLE AS points,
           count(*) FILTER (WHERE {_RETIRED}) AS retirements,
           min(race_year) AS first_season, max(race_year) AS last_season
    FROM {_RR} WHERE driverref IS NOT NULL GROUP BY driverref"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
    SELECT race_year, constructorref, count(*) AS entries,
           count(*) FILTER (WHERE {_RETIRED}) AS retirements,
           count(*) FILTER (WHERE status IN ('Accident', 'Collision', 'Spun off')) AS crash_retirements,
           (count(*) FILTER (WHERE {_RETIRED}))::DOUBLE / count(*) AS retirement_rate
    FROM {_RR} WHERE race_year IS NOT NULL AND constructorref IS NOT NULL
    GROUP BY race_year, constructorref"""

STATUS_BREAKDOWN_BY_DECADE_SQL = f"""
    SELECT decade, status, results, results::DOUBLE / sum(results) OVER (PARTITION BY decade) AS share
    FROM (SELECT CAST(floor(race_year / 10) * 10 AS INTEGER) AS decade, status, count(*) AS results
          FROM {_RR} WHERE race_year IS NOT NULL GROUP BY ALL)"""

GRID_TO_FINISH_GAIN_SQL = f"""
    SELECT race_year, driverref, count(*) AS races, avg(grid - position)::DOUBLE AS avg_gain
    FROM {_RR}
    WHERE race_year IS NOT NULL AND driverref IS NOT NULL AND position IS NOT NULL
      AND grid IS NOT NULL AND grid > 0
    GROUP BY race_year, driverref"""

POLE_CONVERSION_BY_CIRCUIT_SQL = f"""
    SELECT circuitId, count(DISTINCT (rr.race_year, rr.round)) AS poles,
           count(DISTINCT (rr.race_year, rr.round)) FILTER (WHERE position = 1) AS converted,
           (count(DISTINCT (rr.race_year, rr.round)) FILTER (WHERE position = 1))::DOUBLE
             / count(DISTINCT (rr.race_year, rr.round)) AS rate
    FROM {_RR} rr JOIN {_RACES} r ON rr.race_year = r.race_year AND rr.round = r.round
    WHERE grid = 1 AND circuitId IS NOT NULL GROUP BY circuitId"""

_LAP_MS = """CASE WHEN regexp_full_match(fastestlap_time, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
  THEN CAST(split_part(fastestlap_time, ':', 1) AS BIGINT) * 60000
     + CAST(split_part(split_part(fastestlap_time, ':', 2), '.', 1) AS BIGINT) * 1000
     + CAST(split_part(fastestlap_time, '.', 2) AS BIGINT) END"""

FASTEST_LAP_RECORDS_BY_CIRCUIT_SQL = f"""
    SELECT DISTINCT circuitId, lap_ms, race_year, round, driverref FROM (
      SELECT r.circuitId, {_LAP_MS} AS lap_ms, rr.race_year, rr.round, rr.driverref,
             min({_LAP_MS}) OVER (PARTITION BY r.circuitId) AS best
      FROM {_RR} rr JOIN {_RACES} r ON rr.race_year = r.race_year AND rr.round = r.round
      WHERE r.circuitId IS NOT NULL AND {_LAP_MS} IS NOT NULL)
    WHERE lap_ms = best"""

RACE_CALENDAR_GAPS_SQL = f"""
    SELECT race_year, round, race_date, lag(round) OVER w AS prev_round,
           CAST(race_date - lag(race_date) OVER w AS INTEGER) AS gap_days
    FROM (SELECT DISTINCT race_year, round, race_date FROM {_RACES}
          WHERE race_year IS NOT NULL AND round IS NOT NULL AND race_date IS NOT NULL)
    WINDOW w AS (PARTITION BY race_year ORDER BY race_date, round)"""

GAP_TO_WINNER_SQL = f"""
    SELECT d.race_year, d.round, d.driverref, d.position, d.laptime_millis - w.ms AS gap_ms
    FROM (SELECT DISTINCT race_year, round, driverref, position, laptime_millis FROM {_RR}
          WHERE laptime_millis IS NOT NULL) d
    JOIN (SELECT race_year, round, min(laptime_millis) AS ms FROM {_RR}
          WHERE position = 1 AND laptime_millis IS NOT NULL GROUP BY race_year, round
          HAVING min(laptime_millis) = max(laptime_millis)) w
      ON d.race_year = w.race_year AND d.round = w.round"""

WIN_STREAKS_SQL = f"""
    WITH races AS (
      SELECT driverref, race_year, round, bool_or(coalesce(position = 1, false)) AS won
      FROM {_RR} WHERE driverref IS NOT NULL AND race_year IS NOT NULL AND round IS NOT NULL
      GROUP BY ALL),
    seq AS (SELECT *, sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (
              PARTITION BY driverref ORDER BY race_year, round
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM races),
    streaks AS (SELECT driverref, grp, count(*) AS len, min((race_year, round)) AS st
                FROM seq WHERE won GROUP BY driverref, grp)
    SELECT driverref, len AS longest_streak, st[1] AS start_year, st[2] AS start_round
    FROM streaks
    QUALIFY row_number() OVER (PARTITION BY driverref ORDER BY len DESC, st) = 1"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
    WITH e AS (SELECT race_year, round, constructorref, driverref, min(position) AS position
               FROM {_RR} WHERE race_year IS NOT NULL AND round IS NOT NULL
                 AND constructorref IS NOT NULL AND driverref IS NOT NULL GROUP BY ALL)
    SELECT a.race_year, a.constructorref, a.driverref AS driver_a, b.driverref AS driver_b,
           count(*) AS races, count(*) FILTER (WHERE a.position < b.position) AS a_ahead,
           count(*) FILTER (WHERE b.position < a.position) AS b_ahead
    FROM e a JOIN e b ON a.race_year = b.race_year AND a.round = b.round
                     AND a.constructorref = b.constructorref AND a.driverref < b.driverref
    GROUP BY ALL"""

YOUNGEST_WINNERS_SQL = f"""
    WITH a AS (
      SELECT rr.driverref, rr.race_year, rr.round, CAST(r.race_date - rr.driverdob AS INTEGER) AS age_days
      FROM {_RR} rr JOIN {_RACES} r ON rr.race_year = r.race_year AND rr.round = r.round
      WHERE rr.position = 1 AND rr.driverref IS NOT NULL AND rr.driverdob IS NOT NULL
        AND r.race_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rr.driverref
                                 ORDER BY age_days, rr.race_year, rr.round) = 1)
    SELECT * FROM (SELECT *, CAST(dense_rank() OVER (ORDER BY age_days) AS INTEGER) AS rnk FROM a)
    WHERE rnk <= 10"""

ACCIDENT_RATE_BY_AGE_SQL = f"""
    SELECT age, count(*) AS starts, count(*) FILTER (WHERE status = 'Accident') AS accidents,
           (count(*) FILTER (WHERE status = 'Accident'))::DOUBLE / count(*) AS rate
    FROM (SELECT CAST(floor((r.race_date - rr.driverdob) / 365.2425) AS INTEGER) AS age, rr.status
          FROM {_RR} rr
          JOIN (SELECT DISTINCT race_year, round, race_date FROM {_RACES}) r
            ON rr.race_year = r.race_year AND rr.round = r.round)
    WHERE age IS NOT NULL GROUP BY age"""

PITSTOP_DURATION_STATS_SQL = f"""
    WITH t AS (SELECT race_year, round, driverref, min(constructorref) AS constructorref
               FROM {_RR} GROUP BY ALL),
    s AS (SELECT p.race_year, t.constructorref, {_DURATION_MS} AS d
          FROM {_PIT} p LEFT JOIN t ON p.race_year = t.race_year AND p.round = t.round
                                    AND p.driverref = t.driverref)
    SELECT race_year, constructorref, count(*) AS stops, avg(d)::DOUBLE AS mean_ms,
           CAST(quantile_disc(d, 0.5) AS BIGINT) AS median_ms, min(d) AS min_ms
    FROM s WHERE d IS NOT NULL AND race_year IS NOT NULL GROUP BY ALL"""

PITSTOP_STRATEGY_OUTCOMES_SQL = f"""
    WITH e AS (SELECT race_year, round, driverref, count(DISTINCT stop) AS stop_count
               FROM {_PIT} WHERE stop IS NOT NULL AND race_year IS NOT NULL AND round IS NOT NULL
                 AND driverref IS NOT NULL GROUP BY ALL),
    f AS (SELECT race_year, round, driverref, min(position) AS position FROM {_RR} GROUP BY ALL)
    SELECT e.race_year, stop_count, count(*) AS entries,
           count(*) FILTER (WHERE position = 1) AS wins, avg(position)::DOUBLE AS avg_position
    FROM e LEFT JOIN f ON e.race_year = f.race_year AND e.round = f.round
                       AND e.driverref = f.driverref
    GROUP BY ALL"""

PITSTOP_ANOMALIES_SQL = f"""
    WITH s AS (SELECT race_year, round, driverref, stop, lap, {_DURATION_MS} AS duration_ms
               FROM {_PIT} WHERE race_year IS NOT NULL AND round IS NOT NULL),
    m AS (SELECT race_year, round, CAST(quantile_disc(duration_ms, 0.5) AS BIGINT) AS race_median_ms
          FROM s WHERE duration_ms IS NOT NULL GROUP BY ALL)
    SELECT DISTINCT s.*, m.race_median_ms FROM s JOIN m USING (race_year, round)
    WHERE duration_ms > 2 * race_median_ms"""
