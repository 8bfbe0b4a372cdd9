"""An update with new responses gives the tables of a full load and writes only what changed."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from racelake.plans.refresh import ENTITY_OF, Layout, count_tables, load_tables
from racelake.plans.update import difference, update_tables
from racelake.sources.landed import read_responses


def files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def folders(found: dict[str, float]) -> dict[str, set]:
    out: dict[str, set] = {}
    for f, t in found.items():
        out.setdefault(os.path.dirname(f), set()).add((f, t))
    return out


@pytest.mark.parametrize("table_set", ["small_base", "odd_base"])
def test_an_update_equals_a_full_load(spark, scratch, request, table_set):
    landed = {t: read_responses(spark, request.getfixturevalue(table_set), e) for t, e in ENTITY_OF.items()}
    parts = [{t: r.filter(F.col("response_id") % 2 == n) for t, r in landed.items()} for n in (0, 1)]
    load_tables(spark, parts[0], f"{scratch}/a", as_of="2025-01-01")
    layout, whole = Layout(f"{scratch}/a"), Layout(f"{scratch}/b")
    before = folders(files(layout.path("raw", "race_results")))
    report = update_tables(spark, landed, parts[1], layout.root, as_of="2025-01-01").collect()
    assert len(report) == 16 and any(r["rows_added"] for r in report)
    assert all(r["rows_after"] == r["rows_before"] + r["rows_added"] - r["rows_removed"] for r in report)

    load_tables(spark, landed, whole.root, as_of="2025-01-01")
    for row in count_tables(spark, whole).collect():
        here, there = (x.read(spark, row["layer"], row["table_name"]) for x in (layout, whole))
        assert difference(here, there).isEmpty(), row

    after = files(layout.root)
    kept = folders(files(layout.path("raw", "race_results")))
    assert sum(before[f] == kept.get(f) for f in before) > 0
    again = update_tables(spark, landed, parts[1], layout.root, as_of="2025-01-01").collect()
    assert not any(r["rows_added"] or r["rows_removed"] for r in again) and files(layout.root) == after
