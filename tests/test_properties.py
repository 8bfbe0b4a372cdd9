"""Properties: answers do not depend on the shuffle partition count, and
de-duplication is idempotent."""

from __future__ import annotations

import pytest

from racelake import queries as q
from racelake.operators.quality import dedupe_keep_least
from tests.compare import rows


@pytest.mark.parametrize("name", ["season_leaderboard", "win_streaks", "race_calendar_gaps",
                                  "teammate_head_to_head", "live_leader_changes",
                                  "process_pitstops"])
def test_partition_count_does_not_change_answers(spark, small_base, name):
    fn = getattr(q, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows(fn(spark, small_base).toPandas())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows(fn(spark, small_base).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


def test_dedupe_is_idempotent(spark, odd_base):
    raw = q.raw(spark, odd_base, "drivers")
    subset = ["driverref", "firstname", "lastname", "dateOfBirth", "nationality"]
    once = dedupe_keep_least(raw, subset)
    twice = dedupe_keep_least(once, subset)
    assert rows(once.toPandas()) == rows(twice.toPandas())
