"""Runnable queries: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the location holding the landed response tables
(``result_responses.parquet`` and friends).  Each query builds its inputs
from the landed responses with the ingest and processing jobs, so a query
can run on its own; :func:`racelake.plans.refresh.full_refresh` instead
writes the layers once and lets later jobs read the stored tables.

Parameters have the documented defaults; ``as_of`` defaults to today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.plans import ingest, presentation, process
from racelake.sources.landed import read_responses


# -- inputs ------------------------------------------------------------------

def responses(spark: SparkSession, base: str, entity: str) -> DataFrame:
    return read_responses(spark, base, entity)


def raw(spark: SparkSession, base: str, table: str, source: str = "", as_of=None) -> DataFrame:
    """Raw table rows computed from the landed responses."""
    jobs = {
        "seasons": ("seasons", ingest.ingest_seasons),
        "circuits": ("circuits", ingest.ingest_circuits),
        "constructors": ("constructors", ingest.ingest_constructors),
        "drivers": ("drivers", ingest.ingest_drivers),
        "races": ("races", ingest.ingest_races),
        "race_results": ("results", ingest.ingest_results),
        "pitstops": ("pitstops", ingest.ingest_pitstops),
    }
    entity, job = jobs[table]
    return job(responses(spark, base, entity), source, as_of)


def processed(spark: SparkSession, base: str, table: str, source: str = "",
              as_of=None) -> DataFrame:
    """Processed table rows computed from the landed responses."""
    jobs = {
        "seasons": process.process_seasons,
        "circuits": process.process_circuits,
        "constructors": process.process_constructors,
        "drivers": process.process_drivers,
        "races": process.process_races,
        "race_results": process.process_results,
        "pitstops": process.process_pitstops,
    }
    return jobs[table](raw(spark, base, table, source, as_of), as_of)


# -- ingest ------------------------------------------------------------------

def ingest_seasons(spark, base, source="", as_of=None):
    return raw(spark, base, "seasons", source, as_of)


def ingest_circuits(spark, base, source="", as_of=None):
    return raw(spark, base, "circuits", source, as_of)


def ingest_constructors(spark, base, source="", as_of=None):
    return raw(spark, base, "constructors", source, as_of)


def ingest_drivers(spark, base, source="", as_of=None):
    return raw(spark, base, "drivers", source, as_of)


def ingest_races(spark, base, source="", as_of=None):
    return raw(spark, base, "races", source, as_of)


def ingest_results(spark, base, source="", as_of=None):
    return raw(spark, base, "race_results", source, as_of)


def ingest_pitstops(spark, base, source="", as_of=None):
    return raw(spark, base, "pitstops", source, as_of)


# -- processing --------------------------------------------------------------

def process_seasons(spark, base, source="", as_of=None):
    return processed(spark, base, "seasons", source, as_of)


def process_circuits(spark, base, source="", as_of=None):
    return processed(spark, base, "circuits", source, as_of)


def process_constructors(spark, base, source="", as_of=None):
    return processed(spark, base, "constructors", source, as_of)


def process_drivers(spark, base, source="", as_of=None):
    return processed(spark, base, "drivers", source, as_of)


def process_races(spark, base, source="", as_of=None):
    return processed(spark, base, "races", source, as_of)


def process_results(spark, base, source="", as_of=None):
    return processed(spark, base, "race_results", source, as_of)


def process_pitstops(spark, base, source="", as_of=None):
    return processed(spark, base, "pitstops", source, as_of)


# -- presentation and reports -------------------------------------------------

def accident_facts(spark, base, source="", as_of=None):
    return presentation.accident_facts(
        processed(spark, base, "race_results", source, as_of),
        processed(spark, base, "races", source, as_of),
        processed(spark, base, "circuits", source, as_of),
        processed(spark, base, "drivers", source, as_of))


def driver_standings(spark, base, source="", as_of=None):
    return presentation.driver_standings(
        processed(spark, base, "race_results", source, as_of),
        processed(spark, base, "drivers", source, as_of))


def accidents_by_season(spark, base):
    return presentation.accidents_by_season(accident_facts(spark, base))


def top_accident_circuits(spark, base, k: int = 10):
    return presentation.top_accident_circuits(accident_facts(spark, base), k)


def top_accident_drivers(spark, base, k: int = 10):
    return presentation.top_accident_drivers(accident_facts(spark, base), k)


def accidents_by_constructor(spark, base, k: int = 10):
    return presentation.accidents_by_constructor(accident_facts(spark, base), k)


def season_leaderboard(spark, base, year: int = 2023, k: int = 10):
    return presentation.season_leaderboard(driver_standings(spark, base), year, k)


def latest_season(spark, base):
    return presentation.latest_season(processed(spark, base, "seasons"))


def races_per_season(spark, base):
    return presentation.races_per_season(processed(spark, base, "races"))


def rows_per_race(spark, base):
    return presentation.rows_per_race(processed(spark, base, "race_results"),
                                      processed(spark, base, "pitstops"))


def rounds_per_season(spark, base):
    return presentation.rounds_per_season(processed(spark, base, "race_results"))


# -- audits of processing ------------------------------------------------------

def null_key_audit(spark, base, source="", as_of=None):
    return process.null_key_summary(
        process.drivers_before_dedupe(raw(spark, base, "drivers", source, as_of), as_of),
        process.constructors_before_dedupe(raw(spark, base, "constructors", source, as_of), as_of),
        process.circuits_before_dedupe(raw(spark, base, "circuits", source, as_of), as_of),
        process.pitstops_before_dedupe(raw(spark, base, "pitstops", source, as_of), as_of))


def duplicate_driver_names(spark, base):
    from racelake.operators.quality import repeated_values
    return repeated_values(processed(spark, base, "drivers"), ["drivername"], "name_count")


def cast_failures(spark, base):
    return process.cast_failures({
        "seasons": raw(spark, base, "seasons"),
        "races": raw(spark, base, "races"),
        "results": raw(spark, base, "race_results"),
        "pitstops": raw(spark, base, "pitstops"),
    })


# -- response audits -----------------------------------------------------------------

ALL_ENTITIES = ("seasons", "circuits", "constructors", "drivers", "races", "results", "pitstops")


def _all_responses(spark, base, entities=ALL_ENTITIES) -> dict:
    return {e: responses(spark, base, e) for e in entities}


def rejected_responses(spark, base):
    from racelake.plans import audits
    return audits.rejected_responses(_all_responses(spark, base))


def paging_completeness(spark, base):
    from racelake.plans import audits
    return audits.paging_completeness(_all_responses(
        spark, base, ("seasons", "circuits", "constructors", "drivers", "races", "pitstops")))


def missing_fetches(spark, base):
    from racelake.plans import audits
    return audits.missing_fetches(responses(spark, base, "races"),
                                  responses(spark, base, "results"),
                                  responses(spark, base, "pitstops"))


def payload_key_mismatches(spark, base):
    from racelake.plans import audits
    return audits.payload_key_mismatches(_all_responses(spark, base, ("results", "pitstops")))


def late_landings(spark, base, lag_seconds: int = 3600):
    from racelake.plans import audits
    return audits.late_landings(_all_responses(spark, base), lag_seconds)


def json_field_inventory(spark, base):
    from racelake.plans import audits
    return audits.json_field_inventory(_all_responses(spark, base))


def flatten_circuit_with_fill(spark, base, fill: str = "unknown"):
    from racelake.plans import audits
    return audits.flatten_circuit_with_fill(responses(spark, base, "races"), fill)


def orphan_references(spark, base):
    from racelake.plans import audits
    return audits.orphan_references(
        processed(spark, base, "race_results"), processed(spark, base, "races"),
        processed(spark, base, "circuits"), processed(spark, base, "drivers"),
        processed(spark, base, "constructors"), processed(spark, base, "pitstops"))


def drivers_without_results(spark, base):
    from racelake.plans import audits
    return audits.drivers_without_results(processed(spark, base, "drivers"),
                                          processed(spark, base, "race_results"))


# -- analytics -------------------------------------------------------------------------

def _results(spark, base):
    return processed(spark, base, "race_results")


def official_driver_championship(spark, base):
    from racelake.plans import analytics
    return analytics.official_driver_championship(_results(spark, base))


def constructor_championship(spark, base):
    from racelake.plans import analytics
    return analytics.constructor_championship(_results(spark, base))


def standings_after_each_round(spark, base):
    from racelake.plans import analytics
    return analytics.standings_after_each_round(_results(spark, base))


def driver_career_summary(spark, base):
    from racelake.plans import analytics
    return analytics.driver_career_summary(_results(spark, base))


def constructor_reliability(spark, base):
    from racelake.plans import analytics
    return analytics.constructor_reliability(_results(spark, base))


def status_breakdown_by_decade(spark, base):
    from racelake.plans import analytics
    return analytics.status_breakdown_by_decade(_results(spark, base))


def grid_to_finish_gain(spark, base):
    from racelake.plans import analytics
    return analytics.grid_to_finish_gain(_results(spark, base))


def pole_conversion_by_circuit(spark, base):
    from racelake.plans import analytics
    return analytics.pole_conversion_by_circuit(_results(spark, base),
                                                processed(spark, base, "races"))


def fastest_lap_records_by_circuit(spark, base):
    from racelake.plans import analytics
    return analytics.fastest_lap_records_by_circuit(_results(spark, base),
                                                    processed(spark, base, "races"))


def race_calendar_gaps(spark, base):
    from racelake.plans import analytics
    return analytics.race_calendar_gaps(processed(spark, base, "races"))


def gap_to_winner(spark, base):
    from racelake.plans import analytics
    return analytics.gap_to_winner(_results(spark, base))


def win_streaks(spark, base):
    from racelake.plans import analytics
    return analytics.win_streaks(_results(spark, base))


def teammate_head_to_head(spark, base):
    from racelake.plans import analytics
    return analytics.teammate_head_to_head(_results(spark, base))


def youngest_winners(spark, base, k: int = 10):
    from racelake.plans import analytics
    return analytics.youngest_winners(_results(spark, base), processed(spark, base, "races"), k)


def accident_rate_by_age(spark, base):
    from racelake.plans import analytics
    return analytics.accident_rate_by_age(_results(spark, base), processed(spark, base, "races"))


def pitstop_duration_stats(spark, base):
    from racelake.plans import analytics
    return analytics.pitstop_duration_stats(processed(spark, base, "pitstops"),
                                            _results(spark, base))


def pitstop_strategy_outcomes(spark, base):
    from racelake.plans import analytics
    return analytics.pitstop_strategy_outcomes(processed(spark, base, "pitstops"),
                                               _results(spark, base))


def pitstop_anomalies(spark, base):
    from racelake.plans import analytics
    return analytics.pitstop_anomalies(processed(spark, base, "pitstops"))


def approx_distinct_drivers_per_season(spark, base):
    from racelake.plans import analytics
    return analytics.approx_distinct_drivers_per_season(_results(spark, base))


def approx_heavy_constructors(spark, base, share: float = 0.05):
    from racelake.plans import analytics
    return analytics.approx_heavy_constructors(_results(spark, base), share)


def approx_pitstop_duration_quantiles(spark, base):
    from racelake.plans import analytics
    return analytics.approx_pitstop_duration_quantiles(processed(spark, base, "pitstops"))


# -- whole-pipeline jobs ---------------------------------------------------------------

def full_refresh(spark, base, source="", as_of=None, root=None):
    from racelake.plans import refresh
    from racelake.session import work_dir
    return refresh.full_refresh(spark, base, root or work_dir(spark, "refresh"), source, as_of)


def reload_race(spark, base, race_year: str = "2026", round_: str = "1",
                cutoff: str = "2025-07-01 00:00:00", as_of=None, root=None):
    """Load results fetched up to ``cutoff``, then reload one race from all fetches."""
    from pyspark.sql import functions as F
    from racelake.plans import refresh
    from racelake.session import work_dir
    root = root or work_dir(spark, "reload")
    resp = responses(spark, base, "results")
    refresh.build_results(spark, resp.filter(F.col("fetched_at") <= F.lit(cutoff).cast("timestamp")),
                          root, as_of=as_of)
    return refresh.reload_race(spark, resp, root, race_year, round_, as_of=as_of)


def cluster_accident_facts(spark, base, n_files: int = 8, path=None):
    from racelake.plans import refresh
    from racelake.session import work_dir
    return refresh.cluster_accident_facts(accident_facts(spark, base),
                                          path or work_dir(spark, "accidents-clustered"), n_files)


def upsert_results(spark, base, path=None):
    from racelake.plans import refresh
    from racelake.session import work_dir
    return refresh.upsert_results(spark, responses(spark, base, "results"),
                                  path or work_dir(spark, "results-upserted"))


# -- change history across fetches ------------------------------------------------------

def live_leader_changes(spark, base):
    from racelake.plans import history
    return history.live_leader_changes(responses(spark, base, "results"))


def result_corrections(spark, base):
    from racelake.plans import history
    return history.result_corrections(responses(spark, base, "results"))


def driver_history_scd2(spark, base):
    from racelake.plans import history
    from racelake.session import work_dir
    return history.merge_driver_history(spark, responses(spark, base, "drivers"), work_dir(spark, "driver-history"))


def constructor_renames(spark, base):
    from racelake.plans import history
    return history.constructor_renames(responses(spark, base, "constructors"))


# -- graphs and ratings ------------------------------------------------------------------


# -- models ---------------------------------------------------------------------------------

def retirement_risk_model(spark, base, holdout_year: int = 2020):
    from racelake.plans import models
    return models.retirement_risk_model(_results(spark, base), processed(spark, base, "races"),
                                        holdout_year)


def finish_position_model(spark, base, holdout_year: int = 2020):
    from racelake.plans import models
    return models.finish_position_model(_results(spark, base), holdout_year)


# -- streams ----------------------------------------------------------------------------------

def _stream_root(spark, name, root):
    from racelake.session import work_dir
    return root or work_dir(spark, name)


def stream_results_ingest(spark, base, root=None, max_files_per_trigger: int | None = None):
    """Stream result responses into the raw results table; return it when caught up."""
    from racelake.streaming import ingest as st
    root = _stream_root(spark, "stream-results", root)
    handler = st.ResultsIngest(root)
    st.run_until_caught_up(st.response_stream(spark, base, "results", max_files_per_trigger),
                           handler, f"{root}/_checkpoint")
    return handler.raw_results(spark)


def stream_pitstops_ingest(spark, base, root=None, max_files_per_trigger: int | None = None):
    from racelake.streaming import ingest as st
    root = _stream_root(spark, "stream-pitstops", root)
    handler = st.PitstopsIngest(root)
    st.run_until_caught_up(st.response_stream(spark, base, "pitstops", max_files_per_trigger),
                           handler, f"{root}/_checkpoint")
    return handler.raw_pitstops(spark)


def stream_accident_counts(spark, base, root=None, max_files_per_trigger: int | None = None):
    from racelake.streaming import ingest as st
    root = _stream_root(spark, "stream-accidents", root)
    handler = st.ResultsIngest(root)
    st.run_until_caught_up(st.response_stream(spark, base, "results", max_files_per_trigger),
                           handler, f"{root}/_checkpoint")
    return handler.accident_counts(spark)


# -- live fetch ---------------------------------------------------------------------------

RESULTS_URL = "%s/%s/results.json?limit=1000"


def fetch_responses_live(spark, base, api_base: str | None = None, fetch=None):
    """Fetch the result pages of every race in the landed race calendar.

    ``api_base`` defaults to the session setting ``racelake.api.base``; when
    that is unset too, a ``file:`` folder of this run is used, which holds no
    pages, so every request lands as a failed response.
    """
    from pyspark.sql import functions as F
    from racelake.session import work_dir
    from racelake.sources.fetch import fetch_pages
    api = api_base or spark.conf.get("racelake.api.base", None) or \
        "file://" + work_dir(spark, "api").removeprefix("file:")
    keys = (ingest.race_elements(responses(spark, base, "races"))
            .select(F.col("season").alias("race_year"), "round").dropna())
    url = RESULTS_URL.replace("%s", api.rstrip("/").replace("%", "%%"), 1)
    return fetch_pages(keys, url, ["race_year", "round"], fetch=fetch)


# -- races as a whole ------------------------------------------------------------------

def race_summary(spark, base, root=None):
    """Writes the summary as a presentation table, replacing it whole, and reads it back."""
    from racelake.plans import races
    from racelake.session import work_dir
    from racelake.sources import tables
    path = tables.table_location(root or work_dir(spark, "race-summary"), "presentation", "race_summary")
    out = races.race_summary(_results(spark, base), processed(spark, base, "races"), processed(spark, base, "pitstops"))
    tables.overwrite_table(out, path)
    return tables.read_path(spark, path, out.schema)


def driver_points_by_circuit(spark, base):
    from racelake.plans import races
    return races.driver_points_by_circuit(_results(spark, base), processed(spark, base, "races"))


def qualifying_vs_race_pace(spark, base):
    from racelake.plans import races
    return races.qualifying_vs_race_pace(_results(spark, base))


def team_mate_switches(spark, base):
    from racelake.plans import races
    return races.team_mate_switches(_results(spark, base))


def title_decided_round(spark, base):
    from racelake.plans import races
    return races.title_decided_round(_results(spark, base), processed(spark, base, "races"))


def pitstop_pages_fetch_plan(spark, base):
    from racelake.plans import races
    return races.pitstop_pages_fetch_plan(raw(spark, base, "races"), responses(spark, base, "pitstops"))


def load_report(spark, base):
    """What a full load of the landed responses finds; full_refresh stores the same report."""
    from racelake.plans import refresh, report
    return report.load_report(_all_responses(spark, base), {t: raw(spark, base, t) for t in report.BEFORE_DEDUPE},
                              {t: processed(spark, base, t) for t in refresh.PROCESS})


# -- landed responses and drivers made clean ----------------------------------------------

def conformed_drivers(spark, base):
    from racelake.plans import conform
    return conform.conformed_drivers(raw(spark, base, "drivers"), raw(spark, base, "race_results"), raw(spark, base, "pitstops"))


def compact_landed_responses(spark, base, root=None):
    from racelake.plans import compact
    from racelake.session import work_dir
    return compact.compact_landed_responses(_all_responses(spark, base), root or work_dir(spark, "compacted"))
