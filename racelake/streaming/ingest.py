"""Streaming ingest of landed responses with Structured Streaming.

Responses are read from the landed Parquet files as a file stream.  Each
micro-batch is compared with what earlier ones left: for results a log of the
responses counted so far, for pit stops the latest usable page per url.  The
greatest (fetched_at, response_id) counts, so

* a late landing (high response_id, old fetched_at) never replaces a newer
  fetch, whichever batch it arrives in;
* replaying a batch after a failure gives the same tables, so restarts from
  the stream checkpoint lose and duplicate nothing;
* only the seasons of changed races are written.

After all files are processed the output tables equal the batch ingest jobs
over the whole landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from racelake.functions.columns import lenient_cast, stamp_lineage
from racelake.operators.responses import (complete_races, latest_per, parse_responses,
                                          usable_condition)
from racelake.plans import audits, ingest, process
from racelake.schemas import ENTITIES, RAW, RESPONSE_TABLES, response_schema
from racelake.session import checkpoint_root
from racelake.sources import tables as tb

RACE = ["race_year", "round"]


# Landed bytes that a micro-batch takes at most, unless a single file is larger.
BATCH_BYTES = 512 << 20


def response_stream(spark: SparkSession, base: str, entity: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed responses of one collection as a file stream, oldest files first.

    A micro-batch writes every season it touches, however few responses it
    holds.  So it takes files up to ``BATCH_BYTES``, or as many as
    ``max_files_per_trigger`` says.
    """
    table = RESPONSE_TABLES[entity]
    most = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (spark.readStream.schema(response_schema(entity))
            .option(*most)
            .parquet(f"{base.rstrip('/')}/{table}*.parquet"))


def _spread(batch: DataFrame) -> DataFrame:
    """The batch dealt to all cores: one landed file would be parsed by a task or two."""
    return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)


def _quarantine(batch: DataFrame, entity: str, root: str, batch_id: int) -> None:
    rejected = audits.rejected_responses({entity: batch})
    rejected.write.mode("overwrite").parquet(
        f"{root}/quarantine/{RESPONSE_TABLES[entity]}/batch={batch_id}")


# -- results --------------------------------------------------------------------------------

COUNTED_RACES = T.StructType([T.StructField("race_year", T.StringType()),
                              T.StructField("round", T.StringType()),
                              T.StructField("fetched_at", T.TimestampType()),
                              T.StructField("response_id", T.LongType()),
                              T.StructField("accidents", T.LongType())])

SEASON_ACCIDENTS = T.StructType([T.StructField("season", T.IntegerType()),
                                 T.StructField("accidents", T.LongType())])


class ResultsIngest:
    """foreachBatch handler: raw results table and per-season accident counts."""

    def __init__(self, root: str, source: str = "", as_of=None):
        self.root = root.rstrip("/")
        self.source = source
        self.as_of = as_of

    @property
    def state_path(self) -> str:
        return f"{self.root}/state/counted_races"

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw/race_results"

    @property
    def season_accidents_path(self) -> str:
        return f"{self.root}/presentation/accidents_per_season"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        batch = _spread(batch)
        _quarantine(batch, "results", self.root, batch_id)
        races = self._newer(spark, ingest.latest_result_races(batch)).checkpoint()
        raw_rows = ingest.conform_raw(stamp_lineage(ingest.result_records(races), self.source, self.as_of), "race_results")
        tb.replace_rows(raw_rows, races, self.raw_path, RAW["race_results"], RACE, ["race_year"])
        # Logged last: a batch that failed before is simply done again.
        self._accidents(raw_rows, races).coalesce(1).write.mode("append").parquet(self.state_path)
        totals = (self._counted(spark).groupBy(lenient_cast("race_year", "int").alias("season"))
                  .agg(F.sum("accidents").alias("accidents")))
        tb.overwrite_table(totals.coalesce(1), self.season_accidents_path)

    def _counted(self, spark: SparkSession) -> DataFrame:
        """The latest logged response of each race."""
        return latest_per(tb.read_if_present(spark, self.state_path, COUNTED_RACES), RACE,
                          ["fetched_at", "response_id", "accidents"])

    def _newer(self, spark: SparkSession, races: DataFrame) -> DataFrame:
        """The races of a batch without those that a later response has decided."""
        known = self._counted(spark).select(*RACE, F.struct("fetched_at", "response_id").alias("_known"))
        latest = F.struct("fetched_at", "response_id")
        return (races.join(known, RACE, "left")
                .filter(F.col("_known").isNull() | (latest >= F.col("_known"))).drop("_known"))

    @staticmethod
    def _accidents(raw_rows: DataFrame, races: DataFrame) -> DataFrame:
        """One log row per race, with its number of accidents."""
        keyed = raw_rows.select(*RAW["race_results"].fieldNames(),
                                F.col("race_year").alias("_ry"), F.col("round").alias("_rd"))
        typed = process.results_typed(keyed, extra=("_ry", "_rd")).dropDuplicates()
        counts = (typed.filter(F.col("status") == "Accident")
                  .groupBy(F.col("_ry").alias("race_year"), F.col("_rd").alias("round"))
                  .agg(F.count(F.lit(1)).alias("accidents")))
        return (races.select(*RACE, "fetched_at", "response_id").join(counts, RACE, "left")
                .withColumn("accidents", F.coalesce("accidents", F.lit(0)).cast("bigint")))

    def raw_results(self, spark: SparkSession) -> DataFrame:
        """Stored rows, as of the last processed batch."""
        return tb.read_if_present(spark, self.raw_path, RAW["race_results"])

    def accident_counts(self, spark: SparkSession) -> DataFrame:
        """Accidents per season as of the last processed batch."""
        return (tb.read_path(spark, self.season_accidents_path, SEASON_ACCIDENTS)
                .filter(F.col("accidents") > 0)
                .select(F.col("season").alias("race_year"), "accidents"))


# -- pit stops ------------------------------------------------------------------------------

PAGE_STATE = T.StructType([T.StructField("url", T.StringType()),
                           T.StructField("response_id", T.LongType()),
                           T.StructField("fetched_at", T.TimestampType()),
                           T.StructField("total", T.StringType()),
                           T.StructField("records", ENTITIES["pitstops"].envelope["MRData"]
                                         .dataType["RaceTable"].dataType["Races"].dataType),
                           T.StructField("race_year", T.StringType()),
                           T.StructField("round", T.StringType())])


class PitstopsIngest:
    """foreachBatch handler: a race's pit stops are written once all its pages
    up to the announced total are usable; until then they are held back."""

    def __init__(self, root: str, source: str = "", as_of=None,
                 first_season: str = ingest.PITSTOP_FIRST_SEASON):
        self.root = root.rstrip("/")
        self.source = source
        self.as_of = as_of
        self.first_season = first_season

    @property
    def state_path(self) -> str:
        return f"{self.root}/state/latest_pitstop_pages"

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw/pitstops"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        batch = _spread(batch)
        _quarantine(batch, "pitstops", self.root, batch_id)
        wanted = batch.filter(F.col("race_year") >= F.lit(self.first_season))
        parsed = parse_responses(wanted.filter(F.col("status") == 200), "pitstops")
        cands = latest_per(parsed, ["url"], ["response_id", "fetched_at", "records", "total",
                                             "race_year", "round"], usable_condition())
        cands = cands.checkpoint()
        touched = cands.select(*RACE).distinct()
        stored = tb.read_if_present(spark, self.state_path, PAGE_STATE).join(touched, RACE,
                                                                          "left_semi")
        cols = ["url", "response_id", "fetched_at", "total", "records"]
        pages = (stored.select(*RACE, *cols).unionByName(cands.select(*RACE, *cols))
                 .groupBy("url")
                 .agg(F.max_by(F.struct(*cols, *RACE), F.struct("fetched_at", "response_id"))
                      .alias("_p"))
                 .select("_p.*")
                 .select(*[f.name for f in PAGE_STATE.fields])
                 .checkpoint())
        tb.replace_rows(pages, touched, self.state_path, PAGE_STATE, RACE, ["race_year"])
        listed = pages.filter(F.size(F.get("records", 0).getField("PitStops")) > 0).select(*RACE)
        done = complete_races(pages).join(listed, RACE, "left_semi")
        rows = (pages.join(done, RACE, "left_semi")
                .select(*RACE, F.inline(F.get("records", 0).getField("PitStops")))
                .select("driverId", "lap", "stop", "time", "duration", *RACE))
        rows = ingest.conform_raw(stamp_lineage(rows, self.source, self.as_of), "pitstops")
        tb.replace_rows(rows, touched, self.raw_path, RAW["pitstops"], RACE, ["race_year"])

    def raw_pitstops(self, spark: SparkSession) -> DataFrame:
        """Stored rows of races whose pages are, as last seen, all present and not empty."""
        return tb.read_if_present(spark, self.raw_path, RAW["pitstops"])


# -- running a stream ------------------------------------------------------------------------

def run_until_caught_up(stream: DataFrame, handler, checkpoint_location: str,
                        timeout_seconds: int | None = None) -> StreamingQuery:
    """Process every file available now in micro-batches, then stop.

    Progress is kept at ``checkpoint_location``: a later run with the same
    location resumes after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query
