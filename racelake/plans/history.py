"""Change history across successive fetches of the same request.

The API is polled repeatedly: a race during its live session, result pages
after corrections, driver and team pages over seasons.  These jobs compare
each fetch with the one before it and keep what changed:

* :func:`live_leader_changes` - who led each race across polls;
* :func:`result_corrections` - entries added, removed or changed per fetch;
* :func:`driver_history_scd2` - versioned driver attributes (type-2 history);
* :func:`constructor_renames` - teams seen under more than one name.

"Previous fetch of the same race" is found with
:func:`racelake.operators.ordered.neighbour_in_order`, which cuts a race
polled thousands of times into ranges instead of one window task.  Bodies are
parsed once per response id into a small per-response row; every later step
works on those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.operators.ordered import neighbour_in_order
from racelake.operators.responses import parse_responses
from racelake.session import checkpoint_root
from racelake.sources.tables import overwrite_partitions, read_if_present

RACE_KEYS = ("race_year", "round")
ORDER = ("fetched_at", "response_id")


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def usable_result_races(responses: DataFrame) -> DataFrame:
    """One row per usable result response id: request keys, fetch time and the
    ``Results`` array of ``Races[0]``.  Usable: status 200, parsable body and a
    non-empty Races list; repeated landings count once."""
    parsed = parse_responses(responses.filter(F.col("status") == 200), "results")
    once = (parsed.groupBy("response_id")
            .agg(F.first(F.struct("race_year", "round", "fetched_at",
                                  F.size("records").alias("_n"),
                                  F.get("records", 0).getField("Results").alias("results")))
                 .alias("_r"))
            .select("response_id", "_r.*"))
    return once.filter(F.col("_n") > 0).drop("_n")


def with_previous_response(per_response: DataFrame, values=("response_id",)) -> DataFrame:
    """Add ``prev``: the given values of the previous usable response of the
    same race in (fetched_at, response_id) order."""
    return neighbour_in_order(per_response, RACE_KEYS, ORDER, list(values), out="prev")


# -- leaders -------------------------------------------------------------------------------------

def live_leader_changes(responses: DataFrame) -> DataFrame:
    """One row per response whose leader differs from the previous response's.

    A response's leader is the driverId of its first record whose position
    text is exactly "1"; the first response of each race always yields a row.
    """
    races = usable_result_races(responses)
    first_winner = F.get(F.filter("results", lambda r: r.getField("position") == "1"), 0)
    leaders = races.select(*RACE_KEYS, "response_id", "fetched_at",
                           first_winner.getField("Driver").getField("driverId").alias("leader"))
    scanned = with_previous_response(leaders, ["leader"])
    changed = F.col("prev").isNull() | _null_safe_differs(F.col("prev.leader"), F.col("leader"))
    return scanned.filter(changed).select(*RACE_KEYS, "response_id", "fetched_at", "leader")


# -- corrections ---------------------------------------------------------------------------------

CORRECTION_FIELDS = ("position", "status", "points")


def response_entries(races: DataFrame) -> DataFrame:
    """Entries of each response keyed by driverId; the first record of a driver wins."""
    recs = (races.select("response_id", F.posexplode("results").alias("pos", "r"))
            .select("response_id", "pos",
                    F.col("r.Driver.driverId").alias("driverref"),
                    *[F.col(f"r.{f}").alias(f) for f in CORRECTION_FIELDS])
            .filter(F.col("driverref").isNotNull()))
    return (recs.groupBy("response_id", "driverref")
            .agg(F.min_by(F.struct(*CORRECTION_FIELDS), F.col("pos")).alias("_e"))
            .select("response_id", "driverref", "_e.*"))


def result_corrections(responses: DataFrame) -> DataFrame:
    """Entries added, removed or changed between successive fetches of a race."""
    # Read twice (response order and entries): parse the bodies once.
    checkpoint_root(responses.sparkSession)
    races = usable_result_races(responses).checkpoint()
    heads = races.select(*RACE_KEYS, "response_id", "fetched_at")
    pairs = (with_previous_response(heads, ["response_id"])
             .filter(F.col("prev").isNotNull())
             .select(*RACE_KEYS, "response_id", "fetched_at",
                     F.col("prev.response_id").alias("prev_id")))
    entries = response_entries(races)
    new = entries.join(pairs.select("response_id"), "response_id").select(
        "response_id", "driverref", *[F.col(f).alias(f"new_{f}") for f in CORRECTION_FIELDS],
        F.lit(True).alias("_in_new"))
    old = (entries.withColumnRenamed("response_id", "prev_id")
           .join(pairs.select("prev_id", "response_id"), "prev_id")
           .select("response_id", "driverref",
                   *[F.col(f).alias(f"old_{f}") for f in CORRECTION_FIELDS],
                   F.lit(True).alias("_in_old")))
    both = new.join(old, ["response_id", "driverref"], "full_outer")
    differs = None
    for f in CORRECTION_FIELDS:
        d = _null_safe_differs(F.col(f"old_{f}"), F.col(f"new_{f}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    out = (both.withColumn("change", change).filter(F.col("change").isNotNull())
           .join(pairs.select(*RACE_KEYS, "response_id", "fetched_at"), "response_id"))
    return out.select(*RACE_KEYS, "response_id", "fetched_at", "driverref", "change",
                      "old_position", "new_position", "old_status", "new_status",
                      "old_points", "new_points")


# -- driver history ------------------------------------------------------------------------------

DRIVER_ATTRS = ("firstname", "lastname", "dateOfBirth", "nationality")


def driver_observations(responses: DataFrame) -> DataFrame:
    """Every Drivers element of every usable driver response (copies once), at
    its response's fetch time, with its position in the array."""
    parsed = parse_responses(responses.filter(F.col("status") == 200), "drivers")
    once = (parsed.groupBy("response_id")
            .agg(F.first(F.struct("fetched_at", "records")).alias("_r"))
            .select("response_id", "_r.*")
            .filter(F.col("records").isNotNull()))
    return (once.select("response_id", "fetched_at", F.posexplode("records").alias("pos", "d"))
            .select(F.col("d.driverId").alias("driverref"),
                    F.col("d.givenName").alias("firstname"),
                    F.col("d.familyName").alias("lastname"),
                    F.col("d.dateOfBirth").alias("dateOfBirth"),
                    F.col("d.nationality").alias("nationality"),
                    "fetched_at", "response_id", "pos"))


def history_versions(observations: DataFrame, key: str, attrs, order) -> DataFrame:
    """Type-2 versions: a new version starts at a key's first observation and
    whenever its attributes differ from the previous observation."""
    scanned = neighbour_in_order(observations, [key], list(order), list(attrs), out="prev")
    differs = None
    for a in attrs:
        d = _null_safe_differs(F.col(f"prev.{a}"), F.col(a))
        differs = d if differs is None else differs | d
    # The second scan reads the first several times; a checkpoint keeps the
    # plan from growing with each use.
    checkpoint_root(observations.sparkSession)
    starts = scanned.filter(F.col("prev").isNull() | differs).drop("prev").checkpoint()
    nxt = neighbour_in_order(starts, [key], list(order), [order[0]], out="next",
                             following=True)
    return nxt.select(key, *attrs, F.col(order[0]).alias("valid_from"),
                      F.col(f"next.{order[0]}").alias("valid_to"),
                      F.col("next").isNull().alias("is_current"))


def driver_history_scd2(responses: DataFrame) -> DataFrame:
    obs = driver_observations(responses)
    return history_versions(obs, "driverref", DRIVER_ATTRS,
                            ("fetched_at", "response_id", "pos"))


def merge_driver_history(spark: SparkSession, responses: DataFrame, root: str, buckets: int = 16) -> DataFrame:
    """Merge new driver responses into the history stored under ``root``; return the whole history.

    Beside the versions, every observation is stored, so late ones find their
    place whatever came before.  Both tables are cut into ``buckets`` by
    driver; only those with new observations are worked out again.
    """
    checkpoint_root(spark)
    seen_path, path = f"{root}/driver_observations", f"{root}/driver_history"
    new = driver_observations(responses).withColumn(
        "bucket", F.pmod(F.xxhash64("driverref"), F.lit(buckets)).cast("int")).checkpoint()
    stored = read_if_present(spark, seen_path, new.schema)
    seen = (stored.join(new.select("bucket").distinct(), "bucket", "left_semi").unionByName(new)
            .dropDuplicates(["driverref", "response_id", "pos"]).checkpoint())
    overwrite_partitions(seen, seen_path, ["bucket"])
    versions = history_versions(seen, "driverref", DRIVER_ATTRS, ("fetched_at", "response_id", "pos")).withColumn(
        "bucket", F.pmod(F.xxhash64("driverref"), F.lit(buckets)).cast("int"))
    overwrite_partitions(versions, path, ["bucket"])
    return read_if_present(spark, path, versions.schema).drop("bucket")


# -- team names ----------------------------------------------------------------------------------

def constructor_renames(responses: DataFrame) -> DataFrame:
    """Teams seen under two or more names across all fetches: one row per
    (team, name) with the first and last time it was seen and how many
    distinct fetches held it."""
    parsed = parse_responses(responses.filter(F.col("status") == 200), "constructors")
    once = (parsed.groupBy("response_id")
            .agg(F.first(F.struct("fetched_at", "records")).alias("_r"))
            .select("response_id", "_r.*")
            .filter(F.col("records").isNotNull()))
    obs = once.select("response_id", "fetched_at", F.explode("records").alias("c")).select(
        F.col("c.constructorId").alias("constructorref"),
        F.col("c.name").alias("constructorname"), "fetched_at", "response_id")
    per_name = (obs.groupBy("constructorref", "constructorname", "response_id")
                .agg(F.min("fetched_at").alias("t"))
                .groupBy("constructorref", "constructorname")
                .agg(F.min("t").alias("first_seen"), F.max("t").alias("last_seen"),
                     F.count(F.lit(1)).alias("fetches")))
    renamed = (per_name.groupBy("constructorref").agg(F.count(F.lit(1)).alias("_names"))
               .filter(F.col("_names") >= 2).select("constructorref"))
    return (per_name.join(renamed, per_name["constructorref"].eqNullSafe(renamed["constructorref"]),
                          "left_semi")
            .select("constructorref", "constructorname", "first_seen", "last_seen", "fetches"))


# -- reference SQL (DuckDB) ------------------------------------------------------------

_RESULTS_PATH = "$.MRData.RaceTable.Races"
_USABLE_RESULTS_SQL = f"""
    SELECT DISTINCT ON (response_id) response_id, race_year, round, fetched_at, body::JSON AS j
    FROM result_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body, '{_RESULTS_PATH}') = 'ARRAY'
      AND json_array_length(body, '{_RESULTS_PATH}') > 0"""

_RESULT_RECORDS_SQL = f"""
    SELECT response_id, unnest(json_extract(j, '{_RESULTS_PATH}[0].Results[*]')) AS x,
           generate_subscripts(json_extract(j, '{_RESULTS_PATH}[0].Results[*]'), 1) AS pos
    FROM r"""

LIVE_LEADER_CHANGES_SQL = f"""
    WITH r AS ({_USABLE_RESULTS_SQL}),
    e AS ({_RESULT_RECORDS_SQL}),
    l AS (SELECT response_id, arg_min(x->>'$.Driver.driverId', pos) AS leader
          FROM e WHERE x->>'position' = '1' GROUP BY response_id),
    s AS (SELECT r.race_year, r.round, r.response_id, r.fetched_at, l.leader,
                 lag(l.leader) OVER w AS prev, row_number() OVER w AS rn
          FROM r LEFT JOIN l USING (response_id)
          WINDOW w AS (PARTITION BY r.race_year, r.round ORDER BY r.fetched_at, r.response_id))
    SELECT race_year, round, response_id, fetched_at, leader FROM s
    WHERE rn = 1 OR leader IS DISTINCT FROM prev"""

RESULT_CORRECTIONS_SQL = f"""
    WITH r AS ({_USABLE_RESULTS_SQL}),
    h AS (SELECT race_year, round, response_id, fetched_at,
                 lag(response_id) OVER (PARTITION BY race_year, round
                                        ORDER BY fetched_at, response_id) AS prev_id FROM r),
    p AS (SELECT * FROM h WHERE prev_id IS NOT NULL),
    e0 AS ({_RESULT_RECORDS_SQL}),
    e AS (SELECT response_id, x->>'$.Driver.driverId' AS driverref, x->>'position' AS position,
                 x->>'status' AS status, x->>'points' AS points
          FROM e0 WHERE x->>'$.Driver.driverId' IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY response_id, x->>'$.Driver.driverId'
                                     ORDER BY pos) = 1),
    n AS (SELECT p.response_id, e.* EXCLUDE (response_id) FROM p JOIN e USING (response_id)),
    o AS (SELECT p.response_id, e.* EXCLUDE (response_id)
          FROM p JOIN e ON e.response_id = p.prev_id),
    c AS (SELECT coalesce(n.response_id, o.response_id) AS response_id,
                 coalesce(n.driverref, o.driverref) AS driverref,
                 CASE WHEN o.driverref IS NULL THEN 'added'
                      WHEN n.driverref IS NULL THEN 'removed'
                      WHEN o.position IS DISTINCT FROM n.position
                        OR o.status IS DISTINCT FROM n.status
                        OR o.points IS DISTINCT FROM n.points THEN 'changed' END AS change,
                 o.position AS old_position, n.position AS new_position,
                 o.status AS old_status, n.status AS new_status,
                 o.points AS old_points, n.points AS new_points
          FROM n FULL JOIN o ON n.response_id = o.response_id AND n.driverref = o.driverref)
    SELECT p.race_year, p.round, c.response_id, p.fetched_at, c.driverref, c.change,
           c.old_position, c.new_position, c.old_status, c.new_status, c.old_points,
           c.new_points
    FROM c JOIN p USING (response_id) WHERE c.change IS NOT NULL"""

_DRIVERS_PATH = "$.MRData.DriverTable.Drivers"

DRIVER_HISTORY_SCD2_SQL = f"""
    WITH r AS (SELECT DISTINCT ON (response_id) response_id, fetched_at, body::JSON AS j
               FROM driver_responses
               WHERE status = 200 AND json_valid(body)
                 AND json_type(body, '{_DRIVERS_PATH}') = 'ARRAY'),
    o AS (SELECT response_id, fetched_at, unnest(json_extract(j, '{_DRIVERS_PATH}[*]')) AS x,
                 generate_subscripts(json_extract(j, '{_DRIVERS_PATH}[*]'), 1) AS pos FROM r),
    f AS (SELECT x->>'driverId' AS driverref, x->>'givenName' AS firstname,
                 x->>'familyName' AS lastname, x->>'dateOfBirth' AS dateOfBirth,
                 x->>'nationality' AS nationality, fetched_at, response_id, pos FROM o),
    s AS (SELECT *, row_number() OVER w AS rn, lag(firstname) OVER w AS p1,
                 lag(lastname) OVER w AS p2, lag(dateOfBirth) OVER w AS p3,
                 lag(nationality) OVER w AS p4
          FROM f WINDOW w AS (PARTITION BY driverref ORDER BY fetched_at, response_id, pos)),
    v AS (SELECT * FROM s WHERE rn = 1 OR p1 IS DISTINCT FROM firstname
                            OR p2 IS DISTINCT FROM lastname OR p3 IS DISTINCT FROM dateOfBirth
                            OR p4 IS DISTINCT FROM nationality)
    SELECT driverref, firstname, lastname, dateOfBirth, nationality, fetched_at AS valid_from,
           lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
    FROM v WINDOW w AS (PARTITION BY driverref ORDER BY fetched_at, response_id, pos)"""

_TEAMS_PATH = "$.MRData.ConstructorTable.Constructors"

CONSTRUCTOR_RENAMES_SQL = f"""
    WITH r AS (SELECT DISTINCT ON (response_id) response_id, fetched_at, body::JSON AS j
               FROM constructor_responses
               WHERE status = 200 AND json_valid(body)
                 AND json_type(body, '{_TEAMS_PATH}') = 'ARRAY'),
    f AS (SELECT response_id, fetched_at, x->>'constructorId' AS cid, x->>'name' AS nm
          FROM (SELECT response_id, fetched_at,
                       unnest(json_extract(j, '{_TEAMS_PATH}[*]')) AS x FROM r)),
    g AS (SELECT cid, nm, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
                 count(DISTINCT response_id) AS fetches FROM f GROUP BY ALL),
    k AS (SELECT cid FROM g GROUP BY cid HAVING count(*) >= 2)
    SELECT g.cid AS constructorref, g.nm AS constructorname, first_seen, last_seen, fetches
    FROM g SEMI JOIN k ON g.cid IS NOT DISTINCT FROM k.cid"""
