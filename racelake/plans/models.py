"""Learned models of race outcomes: retirement risk and finishing position.

Both are trained on seasons before a holdout year and score the seasons from
it on.  Features use only what was known before a race: the starting grid,
the season and the driver's age, and form from the *previous* season (the
league's, the team's and the driver's).  Previous-season form is a grouped
aggregate per season joined one season forward, so every feature is an
ordinary join and the training set never has to fit in one place.  Models
are Spark ML estimators, trained with distributed aggregation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions.columns import is_retirement
from racelake.session import checkpoint_root

HOLDOUT_YEAR = 2020
# Pseudo-count that pulls a team's or driver's rate toward the league rate.
SMOOTHING = 20.0


def _logit(p):
    q = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(q / (1 - q))


def _once(df: DataFrame) -> DataFrame:
    """``df`` computed once: forms, training and scoring all read it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _previous(per_season: DataFrame) -> DataFrame:
    """Shift a per-season aggregate one season forward."""
    return per_season.withColumn("race_year", F.col("race_year") + 1)


def _race_dates(races: DataFrame) -> DataFrame:
    return races.groupBy("race_year", "round").agg(F.min("race_date").alias("race_date"))


# -- retirement risk ------------------------------------------------------------------------------

RETIRE_FEATURES = ["league_logit", "team_logit", "driver_logit", "grid_f", "pit_lane",
                   "age_f", "age_missing", "year_f"]


def retirement_features(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _once(results.filter(F.col("race_year").isNotNull() & F.col("round").isNotNull()
                                & F.col("driverref").isNotNull() & F.col("status").isNotNull())
                 .select("race_year", "round", "driverref", "constructorref", "grid", "driverdob",
                         is_retirement("status").cast("double").alias("label")))
    league = rows.groupBy("race_year").agg(F.avg("label").alias("league_rate"))
    team = rows.groupBy("race_year", "constructorref").agg(
        F.sum("label").alias("t_ret"), F.count(F.lit(1)).alias("t_n"))
    driver = rows.groupBy("race_year", "driverref").agg(
        F.sum("label").alias("d_ret"), F.count(F.lit(1)).alias("d_n"))
    prior = F.coalesce(F.col("league_rate"), F.lit(0.25))
    feats = (rows.join(_previous(league), "race_year", "left")
             .join(_previous(team), ["race_year", "constructorref"], "left")
             .join(_previous(driver), ["race_year", "driverref"], "left")
             .join(_race_dates(races), ["race_year", "round"], "left"))
    age = F.datediff("race_date", "driverdob") / F.lit(365.2425)
    return feats.select(
        "race_year", "round", "driverref", "label",
        _logit(prior).alias("league_logit"),
        _logit((F.coalesce("t_ret", F.lit(0.0)) + SMOOTHING * prior)
               / (F.coalesce("t_n", F.lit(0)) + SMOOTHING)).alias("team_logit"),
        _logit((F.coalesce("d_ret", F.lit(0.0)) + SMOOTHING * prior)
               / (F.coalesce("d_n", F.lit(0)) + SMOOTHING)).alias("driver_logit"),
        F.coalesce(F.col("grid"), F.lit(0)).cast("double").alias("grid_f"),
        (F.coalesce(F.col("grid"), F.lit(0)) == 0).cast("double").alias("pit_lane"),
        F.coalesce(age, F.lit(30.0)).alias("age_f"),
        age.isNull().cast("double").alias("age_missing"),
        (F.col("race_year") - F.lit(2000)).cast("double").alias("year_f"))


def retirement_risk_model(results: DataFrame, races: DataFrame,
                          holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Per scored (race_year, round, driverref): the chance of retiring."""
    feats = VectorAssembler(inputCols=RETIRE_FEATURES, outputCol="features").transform(
        _once(retirement_features(results, races)))
    train = feats.filter(F.col("race_year") < holdout_year)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=1e-4).fit(train)
    scored = model.transform(feats.filter(F.col("race_year") >= holdout_year))
    p = vector_to_array("probability")[1]
    return (scored.groupBy("race_year", "round", "driverref")
            .agg(F.avg(p).cast("double").alias("p_retire")))


# -- finishing position ---------------------------------------------------------------------------

POSITION_FEATURES = ["grid_eff", "entrants", "team_form", "driver_form", "driver_known"]


def position_features(results: DataFrame) -> DataFrame:
    entries = _once(results.filter(F.col("race_year").isNotNull() & F.col("round").isNotNull()
                                   & F.col("driverref").isNotNull())
                    .groupBy("race_year", "round", "driverref")
                    .agg(F.min("position").alias("position"), F.min("grid").alias("grid"),
                         F.min("constructorref").alias("constructorref")))
    size = entries.groupBy("race_year", "round").agg(F.count(F.lit(1)).alias("entrants"))
    placed = entries.filter(F.col("position").isNotNull()).join(size, ["race_year", "round"])
    rel = F.col("position") / F.col("entrants")
    team = placed.groupBy("race_year", "constructorref").agg(F.avg(rel).alias("team_form"))
    driver = placed.groupBy("race_year", "driverref").agg(F.avg(rel).alias("driver_form"))
    feats = (entries.join(size, ["race_year", "round"])
             .join(_previous(team), ["race_year", "constructorref"], "left")
             .join(_previous(driver), ["race_year", "driverref"], "left"))
    grid_eff = F.when(F.coalesce(F.col("grid"), F.lit(0)) == 0, F.col("entrants")) \
        .otherwise(F.col("grid"))
    return feats.select(
        "race_year", "round", "driverref", F.col("position").cast("double").alias("label"),
        grid_eff.cast("double").alias("grid_eff"), F.col("entrants").cast("double"),
        F.coalesce("team_form", F.lit(0.5)).alias("team_form"),
        F.coalesce("driver_form", F.lit(0.5)).alias("driver_form"),
        F.col("driver_form").isNotNull().cast("double").alias("driver_known"))


def finish_position_model(results: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Predicted finishing position per scored entry with a known position."""
    feats = (VectorAssembler(inputCols=POSITION_FEATURES, outputCol="features")
             .transform(_once(position_features(results)))
             .filter(F.col("label").isNotNull()))
    train = feats.filter(F.col("race_year") < holdout_year)
    model = LinearRegression(featuresCol="features", labelCol="label", loss="huber",
                             maxIter=100, regParam=0.0).fit(train)
    scored = model.transform(feats.filter(F.col("race_year") >= holdout_year))
    return scored.select("race_year", "round", "driverref",
                         F.col("prediction").cast("double").alias("predicted_position"))


# -- checks of the models' laws ------------------------------------------------------------------

def retirement_check(results: DataFrame, races: DataFrame, scored: DataFrame,
                     holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Observed rate, mean prediction, model Brier score and the Brier score of
    predicting the training rate, over scored rows."""
    f = retirement_features(results, races)
    train_rate = f.filter(F.col("race_year") < holdout_year).agg(F.avg("label")).first()[0]
    obs = (f.filter(F.col("race_year") >= holdout_year)
           .groupBy("race_year", "round", "driverref").agg(F.avg("label").alias("y"))
           .join(scored, ["race_year", "round", "driverref"]))
    return obs.agg(F.avg("y").alias("observed"), F.avg("p_retire").alias("predicted"),
                   F.avg((F.col("p_retire") - F.col("y")) ** 2).alias("brier"),
                   F.avg((F.lit(train_rate) - F.col("y")) ** 2).alias("brier_base"))


def position_check(results: DataFrame, scored: DataFrame) -> DataFrame:
    """Model MAE against the MAE of predicting the (effective) grid slot."""
    f = position_features(results).filter(F.col("label").isNotNull())
    j = f.join(scored, ["race_year", "round", "driverref"])
    return j.agg(F.avg(F.abs(F.col("predicted_position") - F.col("label"))).alias("mae"),
                 F.avg(F.abs(F.col("grid_eff") - F.col("label"))).alias("mae_grid"))
