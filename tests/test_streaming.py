"""Streams over a landed table split into many files, in landing order, with a
stop and a restart in the middle, end equal to the batch ingest jobs."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from racelake import queries as q
from racelake.streaming import ingest as st
from tests.compare import assert_same


def split_landing(src_base: str, table: str, dest: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` files ordered by response_id (landing order)."""
    t = pq.read_table(f"{src_base}/{table}.parquet").sort_by("response_id")
    step = max(1, -(-t.num_rows // parts))
    files = []
    for i in range(0, t.num_rows, step):
        path = os.path.join(dest, f"{table}-{i // step:04d}.parquet")
        pq.write_table(t.slice(i, step), path)
        os.utime(path, (time.time() + i, time.time() + i))
        files.append(path)
    return files


def _run_in_two_runs(spark, base_dir, entity, handler, root, files):
    """First run sees half the files, the second resumes from the checkpoint."""
    hidden = []
    for f in files[len(files) // 2:]:
        os.rename(f, f + ".later")
        hidden.append(f)
    st.run_until_caught_up(st.response_stream(spark, base_dir, entity, 1), handler,
                           f"{root}/_checkpoint")
    for f in hidden:
        os.rename(f + ".later", f)
    st.run_until_caught_up(st.response_stream(spark, base_dir, entity, 2), handler,
                           f"{root}/_checkpoint")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_results_stream_equals_batch_ingest(spark, small_base, odd_base, scratch, which):
    base = small_base if which == "small" else odd_base
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    files = split_landing(base, "result_responses", land, 6)
    handler = st.ResultsIngest(os.path.join(scratch, "out"), as_of="2025-01-01")
    _run_in_two_runs(spark, land, "results", handler, os.path.join(scratch, "out"), files)
    got = handler.raw_results(spark).toPandas()
    expected = q.ingest_results(spark, base, as_of="2025-01-01").toPandas()
    assert_same(got, expected)
    counts = handler.accident_counts(spark).toPandas()
    res = q.process_results(spark, base).toPandas()
    acc = res[res["status"] == "Accident"].groupby("race_year").size()
    assert dict(zip(counts["race_year"], counts["accidents"])) == acc.to_dict()


def test_pitstops_stream_holds_back_incomplete_races(spark, small_base, scratch):
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    files = split_landing(small_base, "pitstop_responses", land, 5)
    handler = st.PitstopsIngest(os.path.join(scratch, "out"), as_of="2025-01-01")
    _run_in_two_runs(spark, land, "pitstops", handler, os.path.join(scratch, "out"), files)
    got = handler.raw_pitstops(spark).toPandas()
    expected = q.ingest_pitstops(spark, small_base, as_of="2025-01-01").toPandas()
    assert_same(got, expected)


def test_small_files_share_a_micro_batch(spark, small_base, scratch):
    land, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(land)
    split_landing(small_base, "pitstop_responses", land, 5)
    got = q.stream_pitstops_ingest(spark, land, out).toPandas()
    assert_same(got, q.ingest_pitstops(spark, small_base).toPandas())
    assert os.listdir(f"{out}/quarantine/pitstop_responses") == ["batch=0"]
