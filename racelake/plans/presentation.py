"""Presentation tables and the reports on them.

``accident_facts`` and ``driver_standings`` are the two presentation tables;
the reports aggregate and rank them.  Joins are inner equi-joins with no
hints: Spark and adaptive execution choose broadcast or sort-merge from the
measured sizes, so a dimension is broadcast only while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions.columns import age_in_years, position_points
from racelake.operators.ranking import top_ranks
from racelake.plans import process as _p
from racelake.schemas import PRESENTATION

ACCIDENT_STATUS = "Accident"


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in PRESENTATION[table].fields])


def accident_facts(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame) -> DataFrame:
    """One row per result with status exactly 'Accident', with race, circuit,
    driver name and the driver's age on race day.

    Every matching dimension row yields a row, so repeated dimension rows
    multiply, as in the table's definition.
    """
    rr = results.filter(F.col("status") == ACCIDENT_STATUS).select(
        "race_year", "round", "driverref", "drivernationality", "driverdob", "position", "grid",
        "status", "constructorref", "constructorname")
    r = races.select("race_year", "round", "race_date", "circuitId")
    c = circuits.select("circuitref", "circuitName", "locality", "country")
    dr = drivers.select(F.col("driverref").alias("_dref"), "drivername")
    joined = (rr.join(r, ["race_year", "round"])
              .join(c, F.col("circuitId") == F.col("circuitref"))
              .join(dr, F.col("driverref") == F.col("_dref")))
    out = joined.select(
        "race_year", "round", "race_date", "circuitref", "circuitName", "locality", "country",
        "driverref", "drivername", "drivernationality",
        age_in_years("race_date", "driverdob").alias("age"),
        F.col("position").alias("driver_position"), "grid", "status", "constructorref",
        "constructorname")
    return _conform(out, "race_results_accidents")


def driver_standings(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Top-ten finishes, whatever the status, with calculated points.

    Ordered by year, round and calculated points ascending.
    """
    rr = results.filter(F.col("position") <= 10).select(
        "race_year", "round", "driverref", "position", "constructorname")
    dr = drivers.select(F.col("driverref").alias("_dref"), "drivername")
    out = (rr.join(dr, F.col("driverref") == F.col("_dref"))
           .select("race_year", "round", "driverref", "drivername", "position",
                   position_points("position").alias("calculated_points"), "constructorname"))
    return _conform(out, "driver_standings").orderBy("race_year", "round", "calculated_points")


def accidents_by_season(accidents: DataFrame) -> DataFrame:
    return (accidents.groupBy("race_year").agg(F.count(F.lit(1)).alias("accident_count"))
            .orderBy(F.col("accident_count").desc()))


def top_accident_circuits(accidents: DataFrame, k: int = 10) -> DataFrame:
    """Circuits with the k highest distinct crash counts (counting known drivers)."""
    agg = accidents.groupBy("circuitref", "circuitName").agg(
        F.count("driverref").alias("accident_count"))
    return top_ranks(agg, "accident_count", k).select(
        "circuitref", "circuitName", "accident_count", "rnk")


def top_accident_drivers(accidents: DataFrame, k: int = 10) -> DataFrame:
    """Drivers with the k highest distinct crash counts.

    The rank is on the count of known driver keys, which equals the row count
    after the inner join that built the table.
    """
    agg = accidents.groupBy("driverref", "drivername").agg(
        F.count(F.lit(1)).alias("accident_count"), F.count("driverref").alias("_known"))
    return top_ranks(agg, "_known", k).select("driverref", "drivername", "accident_count", "rnk")


def accidents_by_constructor(accidents: DataFrame, k: int = 10) -> DataFrame:
    agg = accidents.groupBy("constructorref", "constructorname").agg(
        F.count(F.lit(1)).alias("accident_count"))
    return top_ranks(agg, "accident_count", k).select(
        "constructorref", "constructorname", "accident_count", "rnk")


def season_leaderboard(standings: DataFrame, year: int = 2023, k: int = 10) -> DataFrame:
    """Calculated points per driver name and team in one season, top k distinct totals.

    The season filter is applied before the aggregate, so it reaches the scan.
    """
    season = standings.filter(F.col("race_year") == year)
    agg = season.groupBy("race_year", "drivername", "constructorname").agg(
        F.sum("calculated_points").cast("bigint").alias("points"))
    ranked = top_ranks(agg, "points", k, by=["race_year"])
    return ranked.select("race_year", "drivername", "constructorname", "points",
                         F.col("rnk").cast("int").alias("rnk")).orderBy("race_year", "rnk")


def latest_season(seasons: DataFrame) -> DataFrame:
    return seasons.agg(F.max("season").cast("int").alias("season"))


def races_per_season(races: DataFrame) -> DataFrame:
    return (races.groupBy("race_year").agg(F.count(F.lit(1)).alias("races"))
            .orderBy("race_year"))


def rows_per_race(results: DataFrame, pitstops: DataFrame) -> DataFrame:
    def count(df, fact):
        return (df.groupBy("race_year", "round").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(fact).alias("fact"), "race_year", "round", "row_count"))
    return count(results, "results").unionByName(count(pitstops, "pitstops"))


def rounds_per_season(results: DataFrame) -> DataFrame:
    return results.groupBy("race_year").agg(F.count_distinct("round").alias("rounds"))


# -- reference SQL (DuckDB) ------------------------------------------------------


ACCIDENT_FACTS_SQL = f"""
    SELECT rr.race_year, rr.round, r.race_date, c.circuitref, c.circuitName, c.locality,
           c.country, rr.driverref, dr.drivername, rr.drivernationality,
           CAST(floor((r.race_date - rr.driverdob) / 365.2425) AS INTEGER) AS age,
           rr.position AS driver_position, rr.grid, rr.status, rr.constructorref,
           rr.constructorname
    FROM ({_p.PROCESS_RESULTS_SQL}) rr
    JOIN ({_p.PROCESS_RACES_SQL}) r ON rr.race_year = r.race_year AND rr.round = r.round
    JOIN ({_p.PROCESS_CIRCUITS_SQL}) c ON r.circuitId = c.circuitref
    JOIN ({_p.PROCESS_DRIVERS_SQL}) dr ON rr.driverref = dr.driverref
    WHERE rr.status = 'Accident'"""

DRIVER_STANDINGS_SQL = f"""
    SELECT rr.race_year, rr.round, rr.driverref, dr.drivername, rr.position,
           CAST(11 - rr.position AS INTEGER) AS calculated_points, rr.constructorname
    FROM ({_p.PROCESS_RESULTS_SQL}) rr
    JOIN ({_p.PROCESS_DRIVERS_SQL}) dr ON rr.driverref = dr.driverref
    WHERE rr.position <= 10
    ORDER BY rr.race_year, rr.round, calculated_points"""

ACCIDENTS_BY_SEASON_SQL = f"""
    SELECT race_year, count(*) AS accident_count FROM ({ACCIDENT_FACTS_SQL})
    GROUP BY race_year ORDER BY accident_count DESC"""

TOP_ACCIDENT_CIRCUITS_SQL = f"""
    SELECT * FROM (
      SELECT circuitref, circuitName, count(driverref) AS accident_count,
             CAST(dense_rank() OVER (ORDER BY count(driverref) DESC) AS INTEGER) AS rnk
      FROM ({ACCIDENT_FACTS_SQL}) GROUP BY circuitref, circuitName)
    WHERE rnk <= 10"""

TOP_ACCIDENT_DRIVERS_SQL = f"""
    SELECT * FROM (
      SELECT driverref, drivername, count(*) AS accident_count,
             CAST(dense_rank() OVER (ORDER BY count(driverref) DESC) AS INTEGER) AS rnk
      FROM ({ACCIDENT_FACTS_SQL}) GROUP BY driverref, drivername)
    WHERE rnk <= 10"""

ACCIDENTS_BY_CONSTRUCTOR_SQL = f"""
    SELECT * FROM (
      SELECT constructorref, constructorname, count(*) AS accident_count,
             CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rnk
      FROM ({ACCIDENT_FACTS_SQL}) GROUP BY constructorref, constructorname)
    WHERE rnk <= 10"""

SEASON_LEADERBOARD_SQL = f"""
    SELECT * FROM (
      SELECT race_year, drivername, constructorname,
             CAST(sum(calculated_points) AS BIGINT) AS points,
             CAST(dense_rank() OVER (PARTITION BY race_year
                                     ORDER BY sum(calculated_points) DESC) AS INTEGER) AS rnk
      FROM ({DRIVER_STANDINGS_SQL}) GROUP BY race_year, drivername, constructorname)
    WHERE race_year = 2023 AND rnk <= 10
    ORDER BY race_year, rnk"""

LATEST_SEASON_SQL = f"SELECT max(season) AS season FROM ({_p.PROCESS_SEASONS_SQL})"

RACES_PER_SEASON_SQL = f"""
    SELECT race_year, count(*) AS races FROM ({_p.PROCESS_RACES_SQL})
    GROUP BY race_year ORDER BY race_year"""

ROWS_PER_RACE_SQL = f"""
    SELECT 'results' AS fact, race_year, round, count(*) AS row_count
    FROM ({_p.PROCESS_RESULTS_SQL}) GROUP BY race_year, round
    UNION ALL
    SELECT 'pitstops', race_year, round, count(*)
    FROM ({_p.PROCESS_PITSTOPS_SQL}) GROUP BY race_year, round"""

ROUNDS_PER_SEASON_SQL = f"""
    SELECT race_year, count(DISTINCT round) AS rounds FROM ({_p.PROCESS_RESULTS_SQL})
    GROUP BY race_year"""

STREAM_ACCIDENT_COUNTS_SQL = f"""
    SELECT race_year, count(*) AS accidents FROM ({_p.PROCESS_RESULTS_SQL})
    WHERE status = 'Accident' GROUP BY race_year"""
