"""Every query with reference SQL returns the same rows as DuckDB on the
small and the odd table sets (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from racelake import queries as q
from racelake.plans import analytics as N
from racelake.plans import audits as A
from racelake.plans import compact as K
from racelake.plans import conform as D
from racelake.plans import history as H
from racelake.plans import ingest as I
from racelake.plans import presentation as R
from racelake.plans import process as P
from racelake.plans import races as C
from racelake.plans import refresh as X
from tests.compare import assert_same, duck, sql_for_today

CASES = {
    "conformed_drivers": (q.conformed_drivers, D.CONFORMED_DRIVERS_SQL),
    "compact_landed_responses": (q.compact_landed_responses, K.COMPACT_LANDED_RESPONSES_SQL),
    "race_summary": (q.race_summary, C.RACE_SUMMARY_SQL),
    "driver_points_by_circuit": (q.driver_points_by_circuit, C.DRIVER_POINTS_BY_CIRCUIT_SQL),
    "qualifying_vs_race_pace": (q.qualifying_vs_race_pace, C.QUALIFYING_VS_RACE_PACE_SQL),
    "team_mate_switches": (q.team_mate_switches, C.TEAM_MATE_SWITCHES_SQL),
    "title_decided_round": (q.title_decided_round, C.TITLE_DECIDED_ROUND_SQL),
    "ingest_seasons": (q.ingest_seasons, I.INGEST_SEASONS_SQL),
    "ingest_circuits": (q.ingest_circuits, I.INGEST_CIRCUITS_SQL),
    "ingest_constructors": (q.ingest_constructors, I.INGEST_CONSTRUCTORS_SQL),
    "ingest_drivers": (q.ingest_drivers, I.INGEST_DRIVERS_SQL),
    "ingest_races": (q.ingest_races, I.INGEST_RACES_SQL),
    "ingest_results": (q.ingest_results, I.INGEST_RESULTS_SQL),
    "ingest_pitstops": (q.ingest_pitstops, I.INGEST_PITSTOPS_SQL),
    "process_seasons": (q.process_seasons, P.PROCESS_SEASONS_SQL),
    "process_circuits": (q.process_circuits, P.PROCESS_CIRCUITS_SQL),
    "process_constructors": (q.process_constructors, P.PROCESS_CONSTRUCTORS_SQL),
    "process_drivers": (q.process_drivers, P.PROCESS_DRIVERS_SQL),
    "process_races": (q.process_races, P.PROCESS_RACES_SQL),
    "process_results": (q.process_results, P.PROCESS_RESULTS_SQL),
    "process_pitstops": (q.process_pitstops, P.PROCESS_PITSTOPS_SQL),
    "null_key_audit": (q.null_key_audit, P.NULL_KEY_AUDIT_SQL),
    "duplicate_driver_names": (q.duplicate_driver_names, P.DUPLICATE_DRIVER_NAMES_SQL),
    "cast_failures": (q.cast_failures, P.CAST_FAILURES_SQL),
    "accident_facts": (q.accident_facts, R.ACCIDENT_FACTS_SQL),
    "driver_standings": (q.driver_standings, R.DRIVER_STANDINGS_SQL),
    "accidents_by_season": (q.accidents_by_season, R.ACCIDENTS_BY_SEASON_SQL),
    "top_accident_circuits": (q.top_accident_circuits, R.TOP_ACCIDENT_CIRCUITS_SQL),
    "top_accident_drivers": (q.top_accident_drivers, R.TOP_ACCIDENT_DRIVERS_SQL),
    "accidents_by_constructor": (q.accidents_by_constructor, R.ACCIDENTS_BY_CONSTRUCTOR_SQL),
    "season_leaderboard": (q.season_leaderboard, R.SEASON_LEADERBOARD_SQL),
    "latest_season": (q.latest_season, R.LATEST_SEASON_SQL),
    "races_per_season": (q.races_per_season, R.RACES_PER_SEASON_SQL),
    "rows_per_race": (q.rows_per_race, R.ROWS_PER_RACE_SQL),
    "rounds_per_season": (q.rounds_per_season, R.ROUNDS_PER_SEASON_SQL),
    "official_driver_championship": (q.official_driver_championship,
                                     N.OFFICIAL_DRIVER_CHAMPIONSHIP_SQL),
    "constructor_championship": (q.constructor_championship, N.CONSTRUCTOR_CHAMPIONSHIP_SQL),
    "standings_after_each_round": (q.standings_after_each_round,
                                   N.STANDINGS_AFTER_EACH_ROUND_SQL),
    "driver_career_summary": (q.driver_career_summary, N.DRIVER_CAREER_SUMMARY_SQL),
    "constructor_reliability": (q.constructor_reliability, N.CONSTRUCTOR_RELIABILITY_SQL),
    "status_breakdown_by_decade": (q.status_breakdown_by_decade,
                                   N.STATUS_BREAKDOWN_BY_DECADE_SQL),
    "grid_to_finish_gain": (q.grid_to_finish_gain, N.GRID_TO_FINISH_GAIN_SQL),
    "pole_conversion_by_circuit": (q.pole_conversion_by_circuit,
                                   N.POLE_CONVERSION_BY_CIRCUIT_SQL),
    "fastest_lap_records_by_circuit": (q.fastest_lap_records_by_circuit,
                                       N.FASTEST_LAP_RECORDS_BY_CIRCUIT_SQL),
    "race_calendar_gaps": (q.race_calendar_gaps, N.RACE_CALENDAR_GAPS_SQL),
    "gap_to_winner": (q.gap_to_winner, N.GAP_TO_WINNER_SQL),
    "win_streaks": (q.win_streaks, N.WIN_STREAKS_SQL),
    "teammate_head_to_head": (q.teammate_head_to_head, N.TEAMMATE_HEAD_TO_HEAD_SQL),
    "youngest_winners": (q.youngest_winners, N.YOUNGEST_WINNERS_SQL),
    "accident_rate_by_age": (q.accident_rate_by_age, N.ACCIDENT_RATE_BY_AGE_SQL),
    "pitstop_duration_stats": (q.pitstop_duration_stats, N.PITSTOP_DURATION_STATS_SQL),
    "pitstop_strategy_outcomes": (q.pitstop_strategy_outcomes, N.PITSTOP_STRATEGY_OUTCOMES_SQL),
    "pitstop_anomalies": (q.pitstop_anomalies, N.PITSTOP_ANOMALIES_SQL),
    "rejected_responses": (q.rejected_responses, A.REJECTED_RESPONSES_SQL),
    "paging_completeness": (q.paging_completeness, A.PAGING_COMPLETENESS_SQL),
    "missing_fetches": (q.missing_fetches, A.MISSING_FETCHES_SQL),
    "payload_key_mismatches": (q.payload_key_mismatches, A.PAYLOAD_KEY_MISMATCHES_SQL),
    "late_landings": (q.late_landings, A.LATE_LANDINGS_SQL),
    "flatten_circuit_with_fill": (q.flatten_circuit_with_fill, A.FLATTEN_CIRCUIT_WITH_FILL_SQL),
    "orphan_references": (q.orphan_references, A.ORPHAN_REFERENCES_SQL),
    "drivers_without_results": (q.drivers_without_results, A.DRIVERS_WITHOUT_RESULTS_SQL),
    "live_leader_changes": (q.live_leader_changes, H.LIVE_LEADER_CHANGES_SQL),
    "result_corrections": (q.result_corrections, H.RESULT_CORRECTIONS_SQL),
    "driver_history_scd2": (q.driver_history_scd2, H.DRIVER_HISTORY_SCD2_SQL),
    "constructor_renames": (q.constructor_renames, H.CONSTRUCTOR_RENAMES_SQL),
    "upsert_results": (q.upsert_results, X.UPSERT_RESULTS_SQL),
    "reload_race": (q.reload_race, X.RELOAD_RACE_SQL),
    "cluster_accident_facts": (q.cluster_accident_facts, X.CLUSTER_ACCIDENT_FACTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_base, odd_base, which, name):
    base = small_base if which == "small" else odd_base
    fn, sql = CASES[name]
    got = fn(spark, base).toPandas()
    expected = duck(base).execute(sql_for_today(sql)).df()
    assert_same(got, expected)
