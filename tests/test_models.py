"""Held-out accuracy of the learned models on seasons they were not trained on."""

from __future__ import annotations

import pytest

from racelake import queries as q
from racelake.plans import models


@pytest.fixture(scope="module")
def inputs(spark, mid_base):
    return (q._results(spark, mid_base).persist(),
            q.processed(spark, mid_base, "races").persist())


def test_retirement_risk_is_calibrated_and_beats_the_base_rate(inputs):
    results, races = inputs
    scored = models.retirement_risk_model(results, races)
    pdf = scored.toPandas()
    assert pdf["p_retire"].between(0, 1).all()
    assert not pdf.duplicated(["race_year", "round", "driverref"]).any()
    assert (pdf["race_year"] >= models.HOLDOUT_YEAR).all()
    check = models.retirement_check(results, races, scored).first()
    assert abs(check["predicted"] - check["observed"]) <= 0.02
    assert check["brier"] <= check["brier_base"] + 0.005


def test_finish_position_beats_the_grid(inputs):
    results, _ = inputs
    scored = models.finish_position_model(results)
    pdf = scored.toPandas()
    assert not pdf.duplicated(["race_year", "round", "driverref"]).any()
    check = models.position_check(results, scored).first()
    assert check["mae"] <= check["mae_grid"]


def test_results_are_worked_out_once_for_all_features(spark, small_base):
    results = q.process_results(spark, small_base)
    rows = models.retirement_features(results, q.process_races(spark, small_base))
    assert not any("result_responses" in f for f in rows.inputFiles())
    assert not models.position_features(results).inputFiles()
