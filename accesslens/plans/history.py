"""Named historical jobs over the access table of a warehouse folder.

The access table is read with only the columns a job needs (Spark prunes the
Parquet scan to them) and the look-back filter is pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import history, upkeep
from accesslens.plans.storage import landed_access_table
from accesslens.sources.tables import read_table


def _access(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "access_log")


def top_ips_history_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ten busiest addresses of the last seven days with their active days."""
    return history.top_ips(upkeep.read_access_table(spark, landed_access_table(spark, warehouse)))


def status_distribution_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Share of each status among the last day's requests."""
    return history.status_distribution(_access(spark, warehouse))


def hourly_pattern_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests, mean and p95 response time per hour of the as-of date."""
    return history.hourly_pattern(_access(spark, warehouse))


def top_endpoints_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Twenty most requested endpoints of the last day."""
    return history.top_endpoints(_access(spark, warehouse))


def top_request_lines_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Twenty most frequent whole request lines of the last day."""
    return history.top_request_lines(_access(spark, warehouse))


def request_volume_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests, addresses and bytes per five minutes over the last hour."""
    return history.request_volume(_access(spark, warehouse))


def categorize_status_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every stored request with its status category."""
    return history.categorize_status(_access(spark, warehouse))


def hourly_error_rate_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Error rate per hour of day over the last day."""
    return history.hourly_error_rate(_access(spark, warehouse))


def slow_requests_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fifty slowest requests of the last day above five seconds."""
    return history.slow_requests(_access(spark, warehouse))


def endpoint_percentiles_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Twenty endpoints with the worst p95 latency over the last day."""
    return history.endpoint_percentiles(_access(spark, warehouse))


def visitor_session_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """One-row summary of the last day's visitor sessions."""
    return history.visitor_session_summary(_access(spark, warehouse))


def top_forwarded_clients_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Hundred busiest originating clients of the last seven days."""
    return history.top_forwarded_clients(_access(spark, warehouse))


def traffic_heatmap_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Requests per ISO weekday and hour of day."""
    return history.traffic_heatmap(_access(spark, warehouse))
