"""Landed HTTP responses: parse, classify and choose the ones that count.

A landed response is one row ``(response_id, url, status, body, fetched_at)``
plus the request keys of keyed collections.  Bodies are parsed with
``from_json`` against a declared envelope, so only the fields we use are
materialised and the work stays in the JVM.

Choosing "the latest usable response per request" is done with a
``max_by`` aggregate ordered by ``(fetched_at, response_id)``.  It is planned
as a partial and a final aggregate: each map task keeps one candidate per
request before the shuffle, so a request fetched thousands of times (a race
polled live) never lands in one task, and exact copies of a landing collapse
on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.schemas import ENTITIES, Entity

REASON_TIMEOUT = "timeout"
REASON_HTTP = "http_error"
REASON_MALFORMED = "malformed"

_OFFSET = r"[?&]offset=([0-9]+)"
_LIMIT = r"[?&]limit=([0-9]+)"


def entity(name: str | Entity) -> Entity:
    return name if isinstance(name, Entity) else ENTITIES[name]


def parse_responses(responses: DataFrame, name: str | Entity) -> DataFrame:
    """Parse bodies of status-200 responses against the entity's envelope.

    Adds ``records`` (the record array, NULL when the body is not JSON or
    lacks the path), ``total`` and drops ``body``.  Other statuses are never
    parsed.
    """
    e = entity(name)
    # Within brackets, text after the JSON value breaks the array instead of being ignored.
    parsed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(e.envelope),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    keep = [c for c in responses.columns if c != "body"]
    return (responses
            .select(*keep, F.when(F.col("status") == 200, parsed).alias("_all"))
            .select(*keep, F.when(F.size("_all") == 1, F.get("_all", 0).getField("MRData")).alias("_md"))
            .select(*keep,
                    F.col("_md").getField(e.table).getField(e.array).alias("records"),
                    F.col("_md").getField("total").alias("total")))


def rejection_reason(status: str | Column = "status", records: str | Column = "records") -> Column:
    """Why a response cannot be used; NULL when it can."""
    st = F.col(status) if isinstance(status, str) else status
    rec = F.col(records) if isinstance(records, str) else records
    return (F.when(st.isNull(), F.lit(REASON_TIMEOUT))
            .when(st != 200, F.lit(REASON_HTTP))
            .when(rec.isNull(), F.lit(REASON_MALFORMED)))


def latest_per(df: DataFrame, keys: Sequence[str], carry: Sequence[str | Column],
               when: Column | None = None) -> DataFrame:
    """One row per key: the carried columns of the greatest (fetched_at, response_id)
    among rows where ``when`` holds.

    Rows failing ``when`` get a NULL ordering, which ``max_by`` ignores, and
    keys without any qualifying row are dropped after the aggregate.  Keeping
    the condition inside the aggregate (instead of a filter below it) means
    the optimizer cannot push it under the projection that parses the body,
    so each body is parsed once.  Copies of a landing are identical, so
    whichever copy wins is the same row.
    """
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    if when is not None:
        order = F.when(when, order)
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*carry), order).alias("_latest"))
            .filter(F.col("_latest").isNotNull())
            .select(*keys, "_latest.*"))


def page_offset(url: str | Column = "url") -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, _OFFSET, 1).try_cast("bigint")


def page_limit(url: str | Column = "url") -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, _LIMIT, 1).try_cast("bigint")


def usable_condition(non_empty: bool = False) -> Column:
    cond = F.col("records").isNotNull()
    if non_empty:
        cond = cond & (F.size("records") > 0)
    return cond


def latest_pages(responses: DataFrame, name: str | Entity, non_empty: bool = False,
                 keys: Sequence[str] = ("url",),
                 extra: Sequence[str] = ()) -> DataFrame:
    """Latest usable response per request, with its record array."""
    parsed = parse_responses(responses.filter(F.col("status") == 200), name)
    carry = ["response_id", "fetched_at", "records", "total", *extra]
    return latest_per(parsed, list(keys), carry, usable_condition(non_empty))


def complete_races(pages: DataFrame) -> DataFrame:
    """Races whose counted pages cover every offset below the announced total.

    ``pages`` holds one counted page per url with race keys, ``url`` and
    ``total``.  A race is complete when its offset-0 page is counted, announces
    ``T``, and a page exists at each offset ``0, L, 2L, ... < T`` for the
    page size ``L`` of the requests.  Pages per race are few, so the check is
    a plain aggregate per race.
    """
    with_off = pages.select("race_year", "round",
                            page_offset("url").alias("offset"),
                            page_limit("url").alias("limit"),
                            F.when(page_offset("url") == 0,
                                   F.trim("total").try_cast("bigint")).alias("t0"))
    per_race = (with_off.groupBy("race_year", "round")
                .agg(F.max("t0").alias("announced"),
                     F.max("limit").alias("limit"),
                     F.collect_set("offset").alias("offsets")))
    step = F.coalesce(F.col("limit"), F.lit(100))
    needed = F.when(F.col("announced") <= 0, F.lit(0)).otherwise(
        F.ceil(F.col("announced") / step))
    covered = F.forall(
        F.sequence(F.lit(0).cast("bigint"), F.greatest(needed - 1, F.lit(0)).cast("bigint")),
        lambda k: F.array_contains("offsets", k * step))
    ok = (F.array_contains("offsets", F.lit(0).cast("bigint"))
          & F.col("announced").isNotNull() & (step > 0) & covered)
    return per_race.filter(ok).select("race_year", "round")
