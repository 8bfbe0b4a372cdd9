"""Inventory of the JSON paths present in landed bodies.

Spark has no built-in that lists every path of a free-form document, so the
walk is a small Python helper run with ``mapInArrow``: each task walks its
own bodies, counts paths per response, and Spark does the rest (removing
repeated landings and summing) with ordinary aggregates.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The walk runs on executors; ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INVENTORY_SCHEMA = ("table_name string, response_id bigint, path string, value_kind string, "
                    "occurrences bigint")
ROWS_AT_ONCE = 10_000


def json_kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    return "other"


def walk_paths(doc, counts: Counter, prefix: str = "") -> None:
    """Count (path, kind) for every value below the root of ``doc``."""
    if isinstance(doc, dict):
        for key, value in doc.items():
            path = f"{prefix}.{key}" if prefix else key
            counts[(path, json_kind(value))] += 1
            walk_paths(value, counts, path)
    elif isinstance(doc, list):
        path = f"{prefix}[]"
        for value in doc:
            counts[(path, json_kind(value))] += 1
            walk_paths(value, counts, path)


def _walk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each body, a bounded number at once; only one body is held as Python objects."""
    kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = ["table_name", "response_id", "path", "value_kind", "occurrences"]

    def counted(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        rows: list[tuple] = []
        for table, rid, body in zip(*(batch.column(c) for c in ("table_name", "response_id", "body"))):
            try:
                doc = json.loads(body.as_py())
            except (TypeError, ValueError):
                continue
            counts: Counter = Counter()
            walk_paths(doc, counts)
            rows += [(table.as_py(), rid.as_py(), path, kind, n) for (path, kind), n in counts.items()]
            if len(rows) >= ROWS_AT_ONCE:
                yield counted(rows)
                rows = []
        if rows:
            yield counted(rows)


def field_inventory(bodies: DataFrame) -> DataFrame:
    """(table_name, path, value_kind, occurrences) over ``bodies``.

    ``bodies`` has ``table_name``, ``response_id`` and ``body`` of status-200
    responses.  Each response counts once however often it was landed.
    """
    per_response = bodies.mapInArrow(_walk_batches, INVENTORY_SCHEMA)
    once = per_response.dropDuplicates(["table_name", "response_id", "path", "value_kind"])
    return (once.groupBy("table_name", "path", "value_kind")
            .agg(F.sum("occurrences").cast("bigint").alias("occurrences"))
            .select("table_name", "path", "value_kind", "occurrences"))
