"""Type-2 driver history merged batch by batch equals the history of all fetches."""

from __future__ import annotations

from pyspark.sql import functions as F

from racelake import queries as q
from racelake.plans import history
from tests.compare import assert_same


def test_history_merged_in_any_order_equals_one_build(spark, odd_base, scratch):
    resp = q.responses(spark, odd_base, "drivers")
    whole = history.driver_history_scd2(resp).toPandas()
    early, late = F.col("fetched_at") < "2024-12-01", F.col("fetched_at") >= "2025-09-01"
    for batch in (early, late, ~early & ~late, late):
        merged = history.merge_driver_history(spark, resp.filter(batch), scratch)
    assert_same(merged.toPandas()[whole.columns], whole)
