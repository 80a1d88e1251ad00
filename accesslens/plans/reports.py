"""Named jobs for rollups, metric panels, ingest delay and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from accesslens.operators import error_log, incidents, lag, metrics, rollups, summaries
from accesslens.operators.conform import conform_access_log
from accesslens.plans.workspace import new_location
from accesslens.sources.tables import read_table

HOURLY_ROLLUP = T.StructType(
    [
        T.StructField("hour_bucket", T.TimestampType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("unique_ips", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
        T.StructField("avg_response_time", T.DoubleType()),
        T.StructField("p95_response_time", T.DoubleType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("status_2xx", T.LongType()),
        T.StructField("status_3xx", T.LongType()),
        T.StructField("status_4xx", T.LongType()),
        T.StructField("status_5xx", T.LongType()),
        T.StructField("processing_date", T.DateType()),
    ]
)


def refresh_hourly_rollup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The hourly rollup table, written and read back."""
    path = new_location(spark, "hourly_rollup")
    rollups.refresh_rollup(rollups.hourly_stats(read_table(spark, warehouse, "access_log")), path, "processing_date")
    return spark.read.schema(HOURLY_ROLLUP).parquet(path)


def refresh_daily_rollup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The daily rollup table with top endpoints and agents, written and read back."""
    path = new_location(spark, "daily_rollup")
    daily = rollups.daily_stats(read_table(spark, warehouse, "access_log"))
    rollups.refresh_rollup(daily, path, "date_bucket")
    schema = T.StructType(
        [f for f in daily.schema.fields if f.name != "date_bucket"] + [T.StructField("date_bucket", T.DateType())]
    )
    return spark.read.schema(schema).parquet(path).select(*daily.columns)


def gauge_series_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Latest memory-usage sample per series and minute."""
    return metrics.gauge_series(read_table(spark, warehouse, "metric_samples"))


def services_up_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Services up per minute with the panel state."""
    return metrics.services_up(read_table(spark, warehouse, "metric_samples"))


def counter_rate_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-second CPU counter growth over trailing five minutes, times 100."""
    return metrics.counter_rate(read_table(spark, warehouse, "metric_samples"))


def ingest_lag_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per ingest minute: maximum and p99 ingest delay against the 2,000 ms limit."""
    return lag.ingest_lag(read_table(spark, warehouse, "access_log"))


def late_arrivals_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows a live one-minute stream with a five-second watermark drops as late."""
    return lag.late_arrivals(read_table(spark, warehouse, "access_log"))


def error_log_summary_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Error-log entries per hour, level and host."""
    return error_log.error_log_summary(read_table(spark, warehouse, "error_log"))


def alert_incidents_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Alerts on error rates, spikes, bots and password guessing, merged into incidents."""
    return incidents.incidents(incidents.alert_feed(conform_access_log(read_table(spark, warehouse, "access_log"))))


def login_breakins_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Successful requests right after many refused ones of the same address to the same page."""
    return incidents.login_breakins(conform_access_log(read_table(spark, warehouse, "access_log")))


def server_error_causes_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Server errors per hour and host beside the causes that the error log names."""
    return incidents.server_error_causes(read_table(spark, warehouse, "access_log"), read_table(spark, warehouse, "error_log"))


def restate_daily_rollup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily figures as first published and as restated after late and repeated deliveries."""
    return rollups.restated_daily_stats(read_table(spark, warehouse, "access_log"))


def refresh_weekly_rollup_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Weekly traffic from stored hourly summaries."""
    path = new_location(spark, "hourly_summaries")
    summaries.refresh_summaries(read_table(spark, warehouse, "access_log"), path)
    return summaries.weekly_stats(summaries.stored_summaries(spark, path))
