"""Summaries of the web server's error log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.columns import count_where


def error_log_summary(error_log: DataFrame, size: str = "1 hour") -> DataFrame:
    """Entries per UTC hour (of ``log_time``, else of ``log_timestamp``),
    level (lower-cased, so ``ERROR`` and ``error`` are one level) and host:
    entries, distinct client addresses, process-level entries (no client)
    and distinct messages.  One aggregation keyed by (hour, level, host)."""
    when = F.coalesce(F.col("log_time"), F.col("log_timestamp"))
    agg = error_log.groupBy(
        F.window(when, size).start.alias("hour_bucket"),
        F.lower("log_level").alias("log_level"),
        "hostname",
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("client_ip").alias("clients"),
        count_where(F.col("client_ip").isNull()).alias("process_entries"),
        F.countDistinct("message").alias("distinct_messages"),
    )
    return agg


ERROR_LOG_SUMMARY_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(coalesce(log_time, log_timestamp)) / 3600000000) AS BIGINT) * 3600000000)
         AS hour_bucket,
       lower(log_level) AS log_level, hostname, count(*) AS entries, count(DISTINCT client_ip) AS clients,
       count(*) FILTER (WHERE client_ip IS NULL) AS process_entries, count(DISTINCT message) AS distinct_messages
FROM error_log GROUP BY 1, 2, hostname
"""
