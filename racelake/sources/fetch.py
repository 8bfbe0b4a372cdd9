"""Fetch API pages on the executors and land them as response rows.

The keys of the requests (seasons, or race year and round) are a DataFrame;
URLs are built with ``format_string`` and fetched by ``mapInPandas`` tasks,
so requests run in parallel on the cluster, bounded by the number of
partitions.  Each request follows ``offset`` paging until the announced
``total`` is covered.  Every page becomes one row in the landed response
layout (request keys, url, status, body, fetched_at); a timed-out request
lands with NULL status and body.

Fetching is repeated by every action and task retry, so the rows are meant
to be written once (:func:`land_responses`) and parsed from the stored copy.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.schemas import response_schema
from racelake.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = "url string, status int, body string, fetched_at timestamp"


def http_get(url: str, timeout: float = 10.0, retries: int = 2,
             backoff: float = 1.0) -> tuple[int | None, str | None]:
    """(status, body) of one GET; (None, None) after repeated time-outs."""
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status if hasattr(resp, "status") else 200, \
                    resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            if e.code in (429, 500, 503) and attempt < retries:
                time.sleep(backoff * (attempt + 1))
                continue
            return e.code, body
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            timed_out = isinstance(getattr(e, "reason", e), TimeoutError)
            if timed_out and attempt < retries:
                time.sleep(backoff * (attempt + 1))
                continue
            # A time-out after the last try, or a request that cannot succeed.
            return None, None
    return None, None


def _with_offset(url: str, offset: int) -> str:
    if re.search(r"[?&]offset=\d+", url):
        return re.sub(r"([?&]offset=)\d+", lambda m: f"{m.group(1)}{offset}", url)
    return f"{url}{'&' if '?' in url else '?'}offset={offset}"


def _announced(body: str | None) -> tuple[int | None, int | None]:
    """(total, limit) announced by a page, when it parses."""
    try:
        md = json.loads(body)["MRData"]
        return int(str(md.get("total")).strip()), int(str(md.get("limit")).strip())
    except (TypeError, ValueError, KeyError, AttributeError):
        return None, None


def fetch_all_pages(url: str, fetch: Callable[[str], tuple]) -> Iterator[tuple]:
    """Fetch ``url`` and every further page up to the announced total, one by one."""
    first = _with_offset(url, 0)
    status, body = fetch(first)
    yield first, status, body, dt.datetime.now(dt.timezone.utc)
    total, limit = _announced(body) if status == 200 else (None, None)
    if total is None or not limit:
        return
    for offset in range(limit, total, limit):
        page = _with_offset(url, offset)
        status, body = fetch(page)
        yield page, status, body, dt.datetime.now(dt.timezone.utc)


def fetch_one_page(url: str, fetch: Callable[[str], tuple]) -> Iterator[tuple]:
    """Fetch exactly ``url``."""
    yield url, *fetch(url), dt.datetime.now(dt.timezone.utc)


def fetch_pages(keys: DataFrame, url_template: str, key_columns: Sequence[str],
                fetch: Callable[[str], tuple] | None = None,
                parallelism: int | None = None) -> DataFrame:
    """One landed row per fetched page of each key's request.

    ``url_template`` is a ``format_string`` pattern filled from
    ``key_columns`` in order.  At most ``parallelism`` requests run at once
    (one per task); by default one per core of the cluster.
    """
    requests = (keys.select(*key_columns).distinct()
                .withColumn("url", F.format_string(url_template, *key_columns)))
    return fetch_urls(requests, fetch, parallelism)


def fetch_urls(requests: DataFrame, fetch: Callable[[str], tuple] | None = None, parallelism: int | None = None,
               pages: Callable[[str, Callable], Iterator[tuple]] = fetch_all_pages) -> DataFrame:
    """Fetch each ``url`` and carry the other columns of its row, which are request keys."""
    fetch = fetch or http_get
    key_columns = [c for c in requests.columns if c != "url"]
    want = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    key_schema = "".join(f"{k} string, " for k in key_columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                for page in pages(rec["url"], fetch):
                    frame = pd.DataFrame([(*(rec[k] for k in key_columns), *page)],
                                         columns=[*key_columns, "url", "status", "body", "fetched_at"])
                    frame["status"] = frame["status"].astype("Int32")
                    yield frame

    return (requests.select(*key_columns, "url").repartition(want, "url")
            .mapInPandas(run, f"{key_schema}{FETCH_SCHEMA}"))


def land_responses(fetched: DataFrame, path: str, entity: str, first_id: int = 0) -> DataFrame:
    """Append fetched pages to a landed response table; return the pages just landed.

    The pages are stored before they are sorted and numbered, so each is
    requested once.  Ids start at ``first_id``, which is above all ids landed
    before, and rise in landing order.
    """
    checkpoint_root(fetched.sparkSession)
    pages = fetched.checkpoint()
    schema = response_schema(entity)
    numbered = (pages.orderBy("fetched_at", "url")
                .withColumn("response_id", F.lit(first_id) + F.monotonically_increasing_id())
                .select(*(F.col(f.name).cast(f.dataType) for f in schema.fields)))
    numbered.write.mode("append").parquet(path)
    return fetched.sparkSession.read.schema(schema).parquet(path).filter(F.col("response_id") >= first_id)


# Request paths of the collections without keys, and by season.
LIST_PATHS = {"seasons": "/seasons.json?limit=30", "circuits": "/circuits.json?limit=30",
              "constructors": "/constructors.json?limit=30", "drivers": "/drivers.json?limit=100"}
RACES_PATH = "/%s/races.json?limit=30"

# Request paths of the keyed collections, filled with (race_year, round).
RESULTS_PATH = "/%s/%s/results.json?limit=1000"
PITSTOPS_PATH = "/%s/%s/pitstops.json?limit=100"
KEYED_PATHS = {"races": RACES_PATH, "results": RESULTS_PATH, "pitstops": PITSTOPS_PATH}


def live_source(api_base: str, fetch: Callable[[str], tuple] | None = None) -> Callable[[str, DataFrame], DataFrame]:
    """Asks an API for a collection: every page of a list, or of the requests that ``keys`` names."""
    base = api_base.rstrip("/").replace("%", "%%")

    def ask(entity: str, keys: DataFrame) -> DataFrame:
        if entity in LIST_PATHS:
            return fetch_urls(keys.select(F.lit(base.replace("%%", "%") + LIST_PATHS[entity]).alias("url")), fetch)
        return fetch_pages(keys, base + KEYED_PATHS[entity], keys.columns, fetch)

    return ask


def resume_fetches(missing: DataFrame, api_base: str,
                   fetch: Callable[[str], tuple] | None = None) -> DataFrame:
    """Fetch only the requests a stopped load still needs.

    ``missing`` has (kind, race_year, round) with kind 'results' or
    'pitstops', as listed by the missing-fetch audit.  Returns the landed
    rows of both kinds, with ``kind`` kept.
    """
    base = api_base.rstrip("/").replace("%", "%%")
    parts = []
    for kind, path in (("results", RESULTS_PATH), ("pitstops", PITSTOPS_PATH)):
        keys = missing.filter(F.col("kind") == kind)
        parts.append(fetch_pages(keys, base + path, ["race_year", "round"], fetch=fetch)
                     .withColumn("kind", F.lit(kind)))
    return parts[0].unionByName(parts[1])
