"""Hourly and daily rollups of the access table, built from raw rows.

Distinct counts and percentiles do not add up across hours, so the daily
rollup is computed from raw rows too, not from the hourly one.  Both are
written partitioned by date with dynamic partition overwrite, so a refresh
replaces only the dates present in the new input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import count_where, is_error, percent, utc_date
from accesslens.functions.request import endpoint


def _status_between(low: int, high: int) -> Column:
    return count_where(F.coalesce((F.col("status") >= low) & (F.col("status") <= high), F.lit(False)))


def _traffic_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_requests"),
        F.countDistinct("remote_addr").alias("unique_ips"),
        F.sum("body_bytes_sent").cast("bigint").alias("total_bytes"),
        F.avg("request_time").alias("avg_response_time"),
        F.percentile("request_time", 0.95).alias("p95_response_time"),
        count_where(is_error()).alias("_errors"),
    ]


def hourly_stats(df: DataFrame) -> DataFrame:
    """One row per UTC hour with traffic, latency, error and status-class
    measures; ``processing_date`` is the hour's date."""
    rows = df.where(F.col("time_local").isNotNull())
    agg = rows.groupBy(F.window("time_local", "1 hour").start.alias("hour_bucket")).agg(
        *_traffic_measures(),
        _status_between(200, 299).alias("status_2xx"),
        _status_between(300, 399).alias("status_3xx"),
        _status_between(400, 499).alias("status_4xx"),
        _status_between(500, 599).alias("status_5xx"),
    )
    return agg.select(
        "hour_bucket",
        "total_requests",
        "unique_ips",
        "total_bytes",
        "avg_response_time",
        "p95_response_time",
        percent("_errors", "total_requests").alias("error_rate"),
        "status_2xx",
        "status_3xx",
        "status_4xx",
        "status_5xx",
        utc_date("hour_bucket").alias("processing_date"),
    )


def _top_k_per_day(rows: DataFrame, key: Column, name: str, k: int) -> DataFrame:
    """Ranked ``array<struct<name, requests>>`` of the ``k`` most frequent
    non-NULL keys per day.  The ``row_number`` filter is planned as a
    partial top-k per task before the shuffle on date."""
    counts = (
        rows.select("date_bucket", key.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy("date_bucket", name)
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    order = Window.partitionBy("date_bucket").orderBy(F.col("requests").desc(), F.col(name).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    collected = ranked.groupBy("date_bucket").agg(
        F.sort_array(F.collect_list(F.struct("rank", name, "requests"))).alias("_ranked")
    )
    return collected.select(
        "date_bucket",
        F.transform("_ranked", lambda r: F.struct(r[name].alias(name), r["requests"].alias("requests"))).alias(
            f"top_{name}s"
        ),
    )


def daily_stats(df: DataFrame, k: int = 10) -> DataFrame:
    """One row per UTC date with the traffic measures and the ``k`` top
    endpoints and user agents as ranked arrays.

    The three per-day aggregates are joined on the date; each has one row
    per day, so the joins move a handful of rows.
    """
    rows = df.where(F.col("time_local").isNotNull()).withColumn("date_bucket", utc_date("time_local"))
    base = rows.groupBy("date_bucket").agg(*_traffic_measures())
    base = base.withColumn("error_rate", percent("_errors", "total_requests")).drop("_errors")
    endpoints = _top_k_per_day(rows, endpoint("request"), "endpoint", k)
    agents = _top_k_per_day(rows, F.col("http_user_agent"), "user_agent", k)
    empty_ep = F.array().cast("array<struct<endpoint:string,requests:bigint>>")
    empty_ua = F.array().cast("array<struct<user_agent:string,requests:bigint>>")
    return (
        base.join(endpoints, "date_bucket", "left")
        .join(agents, "date_bucket", "left")
        .select(
            "date_bucket",
            "total_requests",
            "unique_ips",
            "total_bytes",
            "avg_response_time",
            "p95_response_time",
            "error_rate",
            F.coalesce("top_endpoints", empty_ep).alias("top_endpoints"),
            F.coalesce("top_user_agents", empty_ua).alias("top_user_agents"),
        )
    )


def restated_daily_stats(df: DataFrame) -> DataFrame:
    """The daily rollup with late rows and without copies, beside what each day first showed.

    A row is late if it was ingested after its date had ended.  The published
    figures count every delivery that was there by then, copies included.
    """
    rows = df.where(F.col("time_local").isNotNull()).withColumn("date_bucket", utc_date("time_local"))
    late = utc_date("log_timestamp") > F.col("date_bucket")
    shown = rows.groupBy("date_bucket").agg(
        count_where(~late).alias("published_requests"),
        count_where(~late & is_error()).alias("_errors"),
        F.countDistinct(F.when(late, F.col("log_id"))).alias("late_requests"),
    )
    daily = daily_stats(df.dropDuplicates(["log_id"]))
    return shown.join(daily, "date_bucket").select(
        "date_bucket",
        "published_requests",
        percent("_errors", "published_requests").alias("published_error_rate"),
        "late_requests",
        *daily.columns[1:],
    )


def restate_rollup(restated: DataFrame, path: str) -> None:
    """Replace the rows of the daily rollup in ``path`` for dates that had late rows or copies."""
    changed = restated.where("late_requests > 0 or published_requests <> total_requests")
    refresh_rollup(changed.drop("published_requests", "published_error_rate", "late_requests"), path, "date_bucket")


def refresh_rollup(rollup: DataFrame, path: str, partition_col: str) -> None:
    """Write ``rollup`` to ``path`` partitioned by ``partition_col``,
    replacing only the partitions present in ``rollup``."""
    (
        rollup.repartition(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(partition_col)
        .parquet(path)
    )


# --- DuckDB statements of the same results, used as test oracles. ----------

_ROLLUP_MEASURES_SQL = """
count(*) AS total_requests, count(DISTINCT remote_addr) AS unique_ips, CAST(sum(body_bytes_sent) AS BIGINT) AS total_bytes,
avg(request_time) AS avg_response_time, quantile_cont(request_time, 0.95) AS p95_response_time,
100.0 * count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
"""

REFRESH_HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', time_local)) AS hour_bucket, {_ROLLUP_MEASURES_SQL},
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS status_5xx,
       CAST(date_trunc('hour', timezone('UTC', time_local)) AS DATE) AS processing_date
FROM access_log WHERE time_local IS NOT NULL GROUP BY 1
"""

REFRESH_DAILY_ROLLUP_SQL = f"""
WITH r AS (
  SELECT *, CAST(timezone('UTC', time_local) AS DATE) AS date_bucket,
         nullif(regexp_extract(request, '^[A-Z]+ ([^ ]*)', 1), '') AS endpoint
  FROM access_log WHERE time_local IS NOT NULL),
base AS (SELECT date_bucket, {_ROLLUP_MEASURES_SQL} FROM r GROUP BY date_bucket),
ep AS (
  SELECT date_bucket, list({{'endpoint': endpoint, 'requests': requests}} ORDER BY requests DESC, endpoint) AS top_endpoints
  FROM (SELECT date_bucket, endpoint, count(*) AS requests FROM r WHERE endpoint IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY date_bucket ORDER BY count(*) DESC, endpoint) <= 10)
  GROUP BY date_bucket),
ua AS (
  SELECT date_bucket, list({{'user_agent': http_user_agent, 'requests': requests}} ORDER BY requests DESC, http_user_agent)
         AS top_user_agents
  FROM (SELECT date_bucket, http_user_agent, count(*) AS requests FROM r WHERE http_user_agent IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY date_bucket ORDER BY count(*) DESC, http_user_agent) <= 10)
  GROUP BY date_bucket)
SELECT base.date_bucket, total_requests, unique_ips, total_bytes, avg_response_time, p95_response_time, error_rate,
       coalesce(top_endpoints, []) AS top_endpoints, coalesce(top_user_agents, []) AS top_user_agents
FROM base LEFT JOIN ep USING (date_bucket) LEFT JOIN ua USING (date_bucket)
"""

# "Copies" are rows that agree in every column.
RESTATE_DAILY_ROLLUP_SQL = f"""
WITH d AS ({REFRESH_DAILY_ROLLUP_SQL.replace("FROM access_log", "FROM (SELECT DISTINCT * FROM access_log)")}),
r AS (
  SELECT log_id, status, CAST(timezone('UTC', time_local) AS DATE) AS date_bucket,
         timezone('UTC', log_timestamp) >= CAST(timezone('UTC', time_local) AS DATE) + INTERVAL 1 DAY AS late
  FROM access_log WHERE time_local IS NOT NULL),
p AS (
  SELECT date_bucket, count(*) FILTER (WHERE NOT late) AS published_requests,
         100.0 * count(*) FILTER (WHERE NOT late AND status >= 400) / nullif(count(*) FILTER (WHERE NOT late), 0)
           AS published_error_rate,
         count(DISTINCT log_id) FILTER (WHERE late) AS late_requests
  FROM r GROUP BY date_bucket)
SELECT * FROM p JOIN d USING (date_bucket)
"""
