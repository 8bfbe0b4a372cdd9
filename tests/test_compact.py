"""Loads read the same rows from the needed responses as from all of them."""

from __future__ import annotations

import pytest

from racelake import queries as q
from racelake.plans.refresh import ENTITY_OF
from tests.compare import assert_same


@pytest.mark.parametrize("table", ENTITY_OF)
def test_needed_responses_give_the_same_raw_rows(spark, odd_base, compacted, table):
    assert_same(q.raw(spark, f"{compacted}/needed", table).toPandas(), q.raw(spark, odd_base, table).toPandas())


def test_no_response_is_lost(spark, odd_base, compacted):
    for entity in ENTITY_OF.values():
        ids = [q.responses(spark, b, entity).select("response_id") for b in (odd_base, f"{compacted}/needed", f"{compacted}/archive")]
        assert ids[0].exceptAll(ids[1].unionAll(ids[2])).distinct().join(ids[1], "response_id", "left_anti").isEmpty()
        assert ids[1].intersect(ids[2]).isEmpty() and ids[1].distinct().count() == ids[1].count()


@pytest.fixture(scope="module")
def compacted(spark, odd_base, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("compacted"))
    q.compact_landed_responses(spark, odd_base, root)
    return root
