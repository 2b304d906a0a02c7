"""Battery-side, grid-side and export jobs against their reference SQL at sf0.01."""

import pytest

from fleetgrid.plans import fleet, grid, runs
from tests.conftest import assert_same_rows

CASES = [
    ("request_latency", fleet.request_latency, fleet.REQUEST_LATENCY_SQL, ["request_id"]),
    ("coordinator_backlog_job", fleet.coordinator_backlog_job, fleet.COORDINATOR_BACKLOG_SQL, ["run_id", "window_start"]),
    ("control_run_comparison", runs.control_run_comparison, runs.CONTROL_RUN_COMPARISON_SQL, ["file_name", "line_no"]),
    ("unanswered_requests", fleet.unanswered_requests, fleet.UNANSWERED_REQUESTS_SQL, ["request_id"]),
    ("latency_stats", fleet.latency_stats, fleet.LATENCY_STATS_SQL, ["run_id"]),
    ("latency_histogram", fleet.latency_histogram, fleet.LATENCY_HISTOGRAM_SQL, ["run_id", "bucket"]),
    ("top_latency_requests", fleet.top_latency_requests, fleet.TOP_LATENCY_REQUESTS_SQL, ["run_id", "rank"]),
    ("fleet_responses", fleet.fleet_responses, fleet.FLEET_RESPONSES_SQL, ["request_id"]),
    ("current_responses", fleet.current_responses, fleet.CURRENT_RESPONSES_SQL, ["request_id"]),
    ("granted_actions", fleet.granted_actions, fleet.GRANTED_ACTIONS_SQL, ["request_id"]),
    ("stale_response_rate", fleet.stale_response_rate, fleet.STALE_RESPONSE_RATE_SQL, ["run_id"]),
    ("denial_streaks", fleet.denial_streaks, fleet.DENIAL_STREAKS_SQL, ["battery_id"]),
    ("orphan_responses", fleet.orphan_responses, fleet.ORPHAN_RESPONSES_SQL, ["request_id"]),
    ("packet_energy", fleet.packet_energy, fleet.PACKET_ENERGY_SQL, ["msg_seq"]),
    ("state_of_charge", fleet.state_of_charge, fleet.STATE_OF_CHARGE_SQL, ["msg_seq"]),
    ("run_energy_balance", fleet.run_energy_balance, fleet.RUN_ENERGY_BALANCE_SQL, ["run_id"]),
    ("fleet_size_check", fleet.fleet_size_check, fleet.FLEET_SIZE_CHECK_SQL, ["run_id"]),
    ("pmu_history_scan", grid.pmu_history_scan, grid.PMU_HISTORY_SCAN_SQL, ["file_name", "position"]),
    ("location_count", grid.location_count, grid.LOCATION_COUNT_SQL, ["run_id"]),
    ("inertia_asof", grid.inertia_asof, grid.INERTIA_ASOF_SQL, ["run_id", "batch_id"]),
    ("actions_by_tick", grid.actions_by_tick, grid.ACTIONS_BY_TICK_SQL, ["msg_seq"]),
    ("net_energy", grid.net_energy, grid.NET_ENERGY_SQL, ["run_id", "batch_id"]),
    ("nominal_crossings", grid.nominal_crossings, grid.NOMINAL_CROSSINGS_SQL, ["run_id", "batch_id"]),
    ("location_head", grid.location_head, grid.LOCATION_HEAD_SQL, ["run_id", "location", "rn"]),
    ("inertia_gaps", grid.inertia_gaps, grid.INERTIA_GAPS_SQL, ["hour_utc"]),
    ("run_results_scan", runs.run_results_scan, runs.RUN_RESULTS_SCAN_SQL, ["file_name", "line_no"]),
    ("frequency_trace_scan", runs.frequency_trace_scan, runs.FREQUENCY_TRACE_SCAN_SQL, ["file_name", "line_no"]),
    ("elapsed_seconds", runs.elapsed_seconds, runs.ELAPSED_SECONDS_SQL, ["file_name", "line_no"]),
    ("trace_slice", runs.trace_slice, runs.TRACE_SLICE_SQL, ["file_name", "pos"]),
    ("compare_runs", runs.compare_runs, runs.COMPARE_RUNS_SQL, ["file_name", "line_no"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, job, sql, key):
    actual = job(spark, sf001).toPandas()
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected, key)
