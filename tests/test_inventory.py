"""The JSON field inventory against a plain walk of every usable body."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from racelake import queries as q
from racelake.operators import inventory
from racelake.schemas import RESPONSE_TABLES


def _walk(doc, counts, prefix=""):
    if isinstance(doc, dict):
        for k, v in doc.items():
            p = f"{prefix}.{k}" if prefix else k
            counts[(p, _kind(v))] += 1
            _walk(v, counts, p)
    elif isinstance(doc, list):
        for v in doc:
            counts[(f"{prefix}[]", _kind(v))] += 1
            _walk(v, counts, f"{prefix}[]")


def _kind(v):
    return ("object" if isinstance(v, dict) else "array" if isinstance(v, list)
            else "string" if isinstance(v, str) else "other")


def test_inventory_matches_a_plain_walk(spark, odd_base):
    expected = Counter()
    for table in RESPONSE_TABLES.values():
        t = pq.read_table(f"{odd_base}/{table}.parquet",
                          columns=["response_id", "status", "body"]).to_pylist()
        seen = set()
        for row in t:
            if row["status"] != 200 or row["response_id"] in seen:
                continue
            seen.add(row["response_id"])
            try:
                doc = json.loads(row["body"])
            except (TypeError, ValueError):
                continue
            counts = Counter()
            _walk(doc, counts)
            for (path, kind), n in counts.items():
                expected[(table, path, kind)] += n
    got = q.json_field_inventory(spark, odd_base).toPandas()
    assert {(r.table_name, r.path, r.value_kind): r.occurrences
            for r in got.itertuples(index=False)} == dict(expected)


def test_counts_leave_a_task_in_small_batches():
    bodies = pa.RecordBatch.from_pydict({"table_name": ["t"] * 5000, "response_id": list(range(5000)),
                                         "body": ['{"a": {"b": 1, "c": [2]}}'] * 5000})
    sizes = [b.num_rows for b in inventory._walk_batches(iter([bodies]))]
    assert sum(sizes) == 20_000 and max(sizes) <= inventory.ROWS_AT_ONCE
