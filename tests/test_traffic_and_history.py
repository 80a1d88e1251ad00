"""Each job against its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from accesslens.operators import conform, history, windows
from accesslens.plans import history as hjobs
from accesslens.plans import traffic as tjobs
from tests.support import assert_same_rows, duck

CASES = [
    (tjobs.conform_access_log_job, conform.CONFORM_ACCESS_LOG_SQL, False),
    (tjobs.derive_request_fields_job, conform.DERIVE_REQUEST_FIELDS_SQL, False),
    (tjobs.traffic_overview_job, windows.TRAFFIC_OVERVIEW_SQL, False),
    (tjobs.top_pages_job, windows.TOP_PAGES_SQL, False),
    (tjobs.error_bursts_job, windows.ERROR_BURSTS_SQL, False),
    (tjobs.latency_percentiles_job, windows.LATENCY_PERCENTILES_SQL, False),
    (tjobs.health_pulse_job, windows.HEALTH_PULSE_SQL, False),
    (tjobs.running_totals_job, windows.RUNNING_TOTALS_SQL, False),
    (tjobs.traffic_spikes_job, windows.TRAFFIC_SPIKES_SQL, False),
    (tjobs.spike_alerts_job, windows.SPIKE_ALERTS_SQL, False),
    (tjobs.bot_detection_job, windows.BOT_DETECTION_SQL, False),
    (tjobs.bot_alerts_job, windows.BOT_ALERTS_SQL, False),
    (tjobs.geo_device_breakdown_job, windows.GEO_DEVICE_BREAKDOWN_SQL, False),
    (tjobs.session_activity_job, windows.SESSION_ACTIVITY_SQL, False),
    (tjobs.session_insights_job, windows.SESSION_INSIGHTS_SQL, False),
    (tjobs.resource_health_job, windows.RESOURCE_HEALTH_SQL, False),
    (tjobs.error_rate_alerts_job, windows.ERROR_RATE_ALERTS_SQL, False),
    (tjobs.brute_force_alerts_job, windows.BRUTE_FORCE_ALERTS_SQL, False),
    (hjobs.top_ips_history_job, history.TOP_IPS_HISTORY_SQL, True),
    (hjobs.status_distribution_job, history.STATUS_DISTRIBUTION_SQL, False),
    (hjobs.hourly_pattern_job, history.HOURLY_PATTERN_SQL, True),
    (hjobs.top_endpoints_job, history.TOP_ENDPOINTS_SQL, True),
    (hjobs.top_request_lines_job, history.TOP_REQUEST_LINES_SQL, True),
    (hjobs.request_volume_job, history.REQUEST_VOLUME_SQL, False),
    (hjobs.categorize_status_job, history.CATEGORIZE_STATUS_SQL, False),
    (hjobs.hourly_error_rate_job, history.HOURLY_ERROR_RATE_SQL, True),
    (hjobs.slow_requests_job, history.SLOW_REQUESTS_SQL, True),
    (hjobs.endpoint_percentiles_job, history.ENDPOINT_PERCENTILES_SQL, True),
    (hjobs.visitor_session_summary_job, history.VISITOR_SESSION_SUMMARY_SQL, False),
    (hjobs.top_forwarded_clients_job, history.TOP_FORWARDED_CLIENTS_SQL, True),
    (hjobs.traffic_heatmap_job, history.TRAFFIC_HEATMAP_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, ordered, request):
    from tests.conftest import data_dir

    warehouse = data_dir(folder)
    con = duck(warehouse)
    assert_same_rows(job(spark, warehouse), con, sql, ordered=ordered)
