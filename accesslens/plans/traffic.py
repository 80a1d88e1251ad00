"""Named traffic jobs: read a warehouse folder, return the result DataFrame.

Each job takes ``(spark, warehouse)`` where ``warehouse`` is the folder that
holds the log tables, and composes a source with one operator.  Nothing is
collected; the caller decides whether to show, write or stream the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import alerts, anomaly, windows
from accesslens.operators.conform import conform_access_log, derive_request_fields
from accesslens.sources.tables import read_table


def canonical_logs(spark: SparkSession, warehouse: str, streaming: bool = False) -> DataFrame:
    return conform_access_log(read_table(spark, warehouse, "access_log", streaming))


def conform_access_log_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Landed access rows as canonical records."""
    return canonical_logs(spark, warehouse)


def derive_request_fields_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Access rows with method, URI, protocol and UTC partition date and hour."""
    df = derive_request_fields(read_table(spark, warehouse, "access_log"))
    return df.select(
        "log_id", "time_local", "request", "method", "uri", "protocol", "processing_date", "processing_hour"
    )


def traffic_overview_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-minute requests, distinct visitors, mean size and latency, and errors."""
    return windows.traffic_overview(canonical_logs(spark, warehouse))


def approx_unique_visitors_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-minute requests and a sketch estimate of distinct visitors."""
    return windows.approx_unique_visitors(canonical_logs(spark, warehouse))


def top_pages_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pages with at least ten requests per five minutes, with latency and error rate."""
    return windows.top_pages(canonical_logs(spark, warehouse))


def error_bursts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Status, page and client combinations with three or more errors per 30 seconds."""
    return windows.error_bursts(canonical_logs(spark, warehouse))


def latency_percentiles_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-page latency minimum, maximum, mean and exact p50/p95/p99 per two minutes."""
    return windows.latency_percentiles(canonical_logs(spark, warehouse))


def approx_latency_percentiles_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-page approximate p50/p95/p99 latency per two minutes."""
    return windows.approx_latency_percentiles(canonical_logs(spark, warehouse))


def health_pulse_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ten-second pulse of requests, latency and errors."""
    return windows.health_pulse(canonical_logs(spark, warehouse))


def running_totals_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests, latency and errors over all rows, with no window."""
    return windows.running_totals(canonical_logs(spark, warehouse))


def traffic_spikes_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-minute address counts above twenty, flagged against their recent baseline."""
    return windows.traffic_spikes(canonical_logs(spark, warehouse))


def bot_detection_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Busy addresses per five minutes classified as suspected bot, likely bot or human."""
    return windows.bot_detection(canonical_logs(spark, warehouse))


def geo_device_breakdown_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Traffic per country and device type per ten minutes."""
    return windows.geo_device_breakdown(canonical_logs(spark, warehouse))


def session_activity_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Active (session, address) pairs per fifteen minutes."""
    return windows.session_activity(canonical_logs(spark, warehouse))


def resource_health_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Latency, size and volume per page and device with a performance label."""
    return windows.resource_health(canonical_logs(spark, warehouse))


def error_rate_alerts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Request rate, error rate and firing flag per five minutes for both alert rules."""
    return windows.error_rate_alerts(canonical_logs(spark, warehouse))


def brute_force_alerts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Addresses with ten or more 401/403 responses per five minutes."""
    return windows.brute_force_alerts(canonical_logs(spark, warehouse))


def spike_alerts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Traffic spikes only: the alert feed."""
    return alerts.spike_alerts(traffic_spikes_job(spark, warehouse))


def bot_alerts_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Suspected and likely bots only: the alert feed."""
    return alerts.bot_alerts(bot_detection_job(spark, warehouse))


def session_insights_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Active sessions without first and last request times: the insight feed."""
    return alerts.session_insights(session_activity_job(spark, warehouse))


def learned_anomaly_scoring_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every (window, address) scored against a baseline learned from the data."""
    return anomaly.learned_anomaly_scoring(canonical_logs(spark, warehouse))
