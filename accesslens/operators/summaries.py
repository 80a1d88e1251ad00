"""Hourly traffic summaries that can be merged over any span of hours.

Counts and sums add up; distinct addresses are kept as HyperLogLog sketches and
response times as quantile sketches, so a week or a quarter is answered from a
few hundred small rows and no raw data.  Sketches have a fixed size: about 1%
error for distinct addresses and 0.3% of the ranks for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.columns import count_where, is_error, percent, utc_date
from accesslens.operators.revisions import REVISION, latest_rows, read_revisions, write_revision

#: Logarithm of the registers of a visitor sketch, and the size of a latency sketch.
VISITOR_REGISTERS = 14
LATENCY_SIZE = 1000

MERGED = {
    "total_requests": lambda: F.sum("total_requests").cast("bigint"),
    "total_bytes": lambda: F.sum("total_bytes").cast("bigint"),
    "errors": lambda: F.sum("errors").cast("bigint"),
    "timed": lambda: F.sum("timed").cast("bigint"),
    "response_time": lambda: F.sum("response_time"),
    "visitors": lambda: F.hll_union_agg("visitors"),
    "latencies": lambda: F.kll_merge_agg_double("latencies"),
}


def hourly_summaries(access: DataFrame) -> DataFrame:
    """One row per UTC hour of ``time_local`` that has rows."""
    rows = access.where(F.col("time_local").isNotNull())
    return rows.groupBy(F.window("time_local", "1 hour").start.alias("hour_start")).agg(
        F.count("*").alias("total_requests"),
        F.sum("body_bytes_sent").cast("bigint").alias("total_bytes"),
        count_where(is_error()).alias("errors"),
        F.count("request_time").alias("timed"),
        F.sum("request_time").alias("response_time"),
        F.hll_sketch_agg("remote_addr", VISITOR_REGISTERS).alias("visitors"),
        F.kll_sketch_agg_double("request_time", LATENCY_SIZE).alias("latencies"),
    )


def refresh_summaries(access: DataFrame, path: str, arrived: DataFrame | None = None) -> None:
    """Renew the summaries at ``path`` of the hours in which ``arrived`` has rows; of all hours without it.

    ``access`` is the whole table, the new rows included.
    """
    spark, hour = access.sparkSession, F.window("time_local", "1 hour").start
    if arrived is not None:
        hours = arrived.where("time_local is not null").select(hour.alias("_hour")).distinct()
        access = access.where("time_local is not null").withColumn("_hour", hour).join(hours, "_hour", "left_semi")
    summaries = hourly_summaries(access)
    last = read_revisions(spark, path, summaries.schema).agg(F.max(REVISION)).first()[0]
    write_revision(summaries, path, 0 if last is None else last + 1)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    empty = "time_local timestamp, remote_addr string, body_bytes_sent bigint, status int, request_time double"
    schema = hourly_summaries(spark.createDataFrame([], empty)).schema
    return latest_rows(spark, path, schema, ["hour_start"])


def merged_summaries(summaries: DataFrame, *span) -> DataFrame:
    """Traffic per ``span`` (columns that group hours; none for one row over all), from hourly summaries."""
    merged = summaries.groupBy(*span).agg(*[merge().alias(name) for name, merge in MERGED.items()])
    names = [c for c in merged.columns if c not in MERGED]
    return merged.select(
        *names,
        "total_requests",
        F.hll_sketch_estimate("visitors").alias("unique_ips"),
        "total_bytes",
        (F.col("response_time") / F.when(F.col("timed") > 0, F.col("timed"))).alias("avg_response_time"),
        F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(0.95))).alias("p95_response_time"),
        percent("errors", "total_requests").alias("error_rate"),
    )


def weekly_stats(summaries: DataFrame) -> DataFrame:
    """Traffic per week from Monday to Sunday, UTC."""
    day = utc_date("hour_start")
    return merged_summaries(summaries, F.date_sub(day, F.weekday(day)).alias("week_start"))


# --- DuckDB statement of the exact weekly figures, used as a test oracle. ---

WEEKLY_STATS_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', time_local)) AS DATE) AS week_start, count(*) AS total_requests,
       count(DISTINCT remote_addr) AS unique_ips, CAST(sum(body_bytes_sent) AS BIGINT) AS total_bytes,
       avg(request_time) AS avg_response_time, list(request_time ORDER BY request_time) FILTER (WHERE request_time IS NOT NULL) AS times,
       100.0 * count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM access_log WHERE time_local IS NOT NULL GROUP BY 1
"""
