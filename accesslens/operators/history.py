"""Historical questions over the access table.

Inputs use the access-table columns (``time_local``, ``remote_addr``,
``request``, ``status``, ``body_bytes_sent``, ``http_user_agent``,
``http_x_forwarded_for``, ``request_time``).  ``as_of`` stands in for the
wall clock so that answers are reproducible.  A look-back of ``days`` keeps
rows whose UTC date is on or after ``date(as_of) - days``, with no upper
bound.  When the input carries the ``processing_date`` partition column,
the same bound is also stated on it so that Spark prunes partitions.

Every top-k is a single ``orderBy(...).limit(k)``, which Spark plans as a
per-task partial top-k merged on one task (``TakeOrderedAndProject``): the
data moved is ``k`` rows per task, never the whole aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import (
    count_where,
    is_error,
    local_hour,
    local_iso_weekday,
    percent,
    round_half_up,
    status_category,
    utc_date,
    utc_hour,
)
from accesslens.functions.request import endpoint
from accesslens.operators.oracle_sql import ratio_r, utc, window_start
from accesslens.operators.oracle_sql import utc_date as sql_date
from accesslens.operators.oracle_sql import utc_hour as sql_hour

DEFAULT_AS_OF = "2026-04-30 23:59:59"


def as_of_instant(as_of: str | _dt.datetime) -> _dt.datetime:
    """Parse ``as_of`` as a UTC instant (naive values are read as UTC)."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def as_of_micros(as_of: str | _dt.datetime) -> int:
    instant = as_of_instant(as_of)
    return (instant - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)


def timestamp_literal(as_of: str | _dt.datetime) -> Column:
    """A timestamp literal independent of the session time zone."""
    return F.timestamp_micros(F.lit(as_of_micros(as_of)))


def first_date(as_of: str | _dt.datetime, days: int) -> _dt.date:
    return as_of_instant(as_of).date() - _dt.timedelta(days=days)


def since_date(df: DataFrame, start: _dt.date, time_col: str = "time_local") -> DataFrame:
    """Rows whose UTC event date is on or after ``start`` (NULL time is out).

    The bound is on the time itself, so the scan can skip row groups by it.
    """
    cond = F.col(time_col) >= timestamp_literal(str(start))
    if "processing_date" in df.columns:
        cond = (F.col("processing_date") >= F.lit(start)) & cond
    return df.where(cond)


def on_date(df: DataFrame, day: _dt.date, time_col: str = "time_local") -> DataFrame:
    following = day + _dt.timedelta(days=1)
    cond = (F.col(time_col) >= timestamp_literal(str(day))) & (F.col(time_col) < timestamp_literal(str(following)))
    if "processing_date" in df.columns:
        cond = (F.col("processing_date") == F.lit(day)) & cond
    return df.where(cond)


def last_days(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    return since_date(df, first_date(as_of, days))


def top_ips(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    """Busiest client addresses of the look-back with their active days."""
    rows = last_days(df, as_of, days)
    agg = rows.groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.countDistinct(utc_date("time_local")).alias("active_days"),
    )
    return agg.orderBy(F.col("request_count").desc(), F.col("remote_addr").asc()).limit(k)


def status_distribution(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Share of each status among the look-back's requests, most frequent first.

    The grand total is a window over the per-status aggregate, which holds
    one row per distinct status, so the unpartitioned window stays tiny.
    """
    agg = last_days(df, as_of, days).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return agg.select(
        "status", "count", round_half_up(percent(F.col("count"), total), 2).alias("percentage")
    ).orderBy(F.col("count").desc(), F.col("status").asc_nulls_last())


def hourly_pattern(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests, mean and p95 response time (seconds) per UTC hour of one date."""
    rows = on_date(df, as_of_instant(as_of).date())
    agg = rows.groupBy(utc_hour("time_local").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("request_time").alias("avg_response_time"),
        F.percentile("request_time", 0.95).alias("p95_response_time"),
    )
    return agg.orderBy("hour")


def top_endpoints(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1, k: int = 20) -> DataFrame:
    """Most requested endpoints (path after an upper-case method)."""
    rows = last_days(df, as_of, days)
    agg = rows.groupBy(endpoint("request").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("request_time").alias("avg_response_time"),
    )
    return agg.orderBy(F.col("requests").desc(), F.col("endpoint").asc_nulls_last()).limit(k)


def top_request_lines(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1, k: int = 20) -> DataFrame:
    """Most frequent whole request lines, compared exactly."""
    rows = last_days(df, as_of, days)
    agg = rows.groupBy("request").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("request_time").alias("avg_response_time"),
    )
    return agg.orderBy(F.col("requests").desc(), F.col("request").asc()).limit(k)


def request_volume(
    df: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 1, size: str = "5 minutes"
) -> DataFrame:
    """Requests, distinct addresses and bytes per bucket over the last hours.

    The time bound is restated on the event date, so the scan reads only the
    dates the span touches.
    """
    start = as_of_instant(as_of) - _dt.timedelta(hours=hours)
    rows = since_date(df, start.date()).where(F.col("time_local") >= timestamp_literal(start))
    agg = rows.groupBy(F.window("time_local", size).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("remote_addr").alias("unique_ips"),
        F.sum("body_bytes_sent").cast("bigint").alias("total_bytes"),
    )
    return agg.select(F.col("w.start").alias("time_bucket"), "requests", "unique_ips", "total_bytes")


def categorize_status(df: DataFrame) -> DataFrame:
    """Every stored request with its status category; a reusable view."""
    return df.select(
        "log_id",
        utc_date("time_local").alias("processing_date"),
        "remote_addr",
        "request",
        "status",
        "time_local",
        "request_time",
        status_category("status").alias("status_category"),
    )


def hourly_error_rate(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Error rate per UTC hour of day, merging that hour across dates."""
    rows = last_days(df, as_of, days)
    agg = rows.groupBy(utc_hour("time_local").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        count_where(is_error()).alias("error_requests"),
    )
    return agg.select(
        "hour",
        "total_requests",
        "error_requests",
        round_half_up(percent("error_requests", "total_requests"), 2).alias("error_rate_percent"),
    ).orderBy("hour")


def slow_requests(
    df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1, over: float = 5.0, k: int = 50
) -> DataFrame:
    """The ``k`` slowest requests above ``over`` seconds, slowest first."""
    rows = last_days(df, as_of, days).where(F.col("request_time") > over)
    return rows.select("remote_addr", "request", "request_time", "time_local", "status").orderBy(
        F.col("request_time").desc(),
        F.col("time_local").asc(),
        F.col("remote_addr").asc(),
        F.col("request").asc(),
    ).limit(k)


def endpoint_percentiles(
    df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1, at_least: int = 10, k: int = 20
) -> DataFrame:
    """Latency mean, p50/p95/p99 and maximum per endpoint with enough timed
    requests; the ``k`` worst by rounded p95.

    Ties are rounded up as decimals: the mean is taken over decimals, and
    interpolated percentiles lose their binary noise first.
    """
    rows = last_days(df, as_of, days).where(F.col("request_time").isNotNull())
    agg = rows.groupBy(endpoint("request").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.col("request_time").cast("decimal(18,6)")).alias("avg_time"),
        F.percentile("request_time", [0.5, 0.95, 0.99]).alias("p"),
        F.max("request_time").alias("max_time"),
    )
    out = agg.where(F.col("requests") >= at_least).select(
        "endpoint",
        "requests",
        round_half_up("avg_time", 3).cast("double").alias("avg_time"),
        *[round_half_up(round_half_up(F.col("p")[i], 9), 3).alias(name) for i, name in enumerate(["p50", "p95", "p99"])],
        round_half_up("max_time", 3).alias("max_time"),
    )
    return out.orderBy(F.col("p95").desc(), F.col("endpoint").asc_nulls_last()).limit(k)


def visitor_session_summary(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """One-row summary of sessions, a session being one (address, agent).

    Two aggregations: the first is keyed by (address, agent) and partially
    aggregated map-side, the second is global over the per-session rows.
    """
    rows = last_days(df, as_of, days)
    sessions = rows.groupBy("remote_addr", "http_user_agent").agg(
        F.count(F.lit(1)).alias("page_views"),
        ((F.unix_micros(F.max("time_local")) - F.unix_micros(F.min("time_local"))) / F.lit(1e6)).alias("duration"),
        F.sum("body_bytes_sent").alias("bytes"),
    )
    kept = sessions.where(F.col("duration") > 0)
    return kept.agg(
        round_half_up(F.avg("page_views"), 2).alias("avg_page_views"),
        round_half_up(F.avg("duration"), 2).alias("avg_session_duration_seconds"),
        round_half_up(F.avg("bytes"), 2).alias("avg_bytes_per_session"),
        F.count(F.lit(1)).alias("total_sessions"),
    )


def originating_client(xff: str = "http_x_forwarded_for", peer: str = "remote_addr") -> Column:
    """First forwarded-for entry, untrimmed, or the peer address if absent."""
    return F.when(F.col(xff).isNotNull(), F.substring_index(F.col(xff), ",", 1)).otherwise(F.col(peer))


def top_forwarded_clients(df: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7, k: int = 100) -> DataFrame:
    """Busiest originating clients of the look-back with their active days."""
    rows = last_days(df, as_of, days)
    agg = rows.groupBy(originating_client().alias("client_ip")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(utc_date("time_local")).alias("active_days"),
    )
    return agg.orderBy(F.col("requests").desc(), F.col("client_ip").asc()).limit(k)


def traffic_heatmap(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Requests per ISO weekday and hour of day, read in zone ``tz``."""
    rows = df.where(F.col("time_local").isNotNull())
    return rows.groupBy(
        local_iso_weekday("time_local", tz).alias("weekday"), local_hour("time_local", tz).alias("hour")
    ).agg(F.count(F.lit(1)).alias("requests"))


# --- DuckDB statements of the same results (default parameters), used as
# test oracles over the ``access_log`` view.

_DAY = "DATE '2026-04-29'"
_WEEK = "DATE '2026-04-23'"
_ENDPOINT_SQL = "nullif(regexp_extract(request, '^[A-Z]+ ([^ ]*)', 1), '')"

TOP_IPS_HISTORY_SQL = f"""
SELECT remote_addr, count(*) AS request_count, count(DISTINCT {sql_date('time_local')}) AS active_days
FROM access_log WHERE {sql_date('time_local')} >= {_WEEK}
GROUP BY remote_addr ORDER BY request_count DESC, remote_addr LIMIT 10
"""

STATUS_DISTRIBUTION_SQL = f"""
SELECT status, count(*) AS count, {ratio_r('count(*)', 'sum(count(*)) OVER ()', scale=100)} AS percentage
FROM access_log WHERE {sql_date('time_local')} >= {_DAY}
GROUP BY status ORDER BY count DESC
"""

HOURLY_PATTERN_SQL = f"""
SELECT {sql_hour('time_local')} AS hour, count(*) AS requests, avg(request_time) AS avg_response_time,
       quantile_cont(request_time, 0.95) AS p95_response_time
FROM access_log WHERE {sql_date('time_local')} = DATE '2026-04-30' GROUP BY 1 ORDER BY 1
"""

TOP_ENDPOINTS_SQL = f"""
SELECT {_ENDPOINT_SQL} AS endpoint, count(*) AS requests, avg(request_time) AS avg_response_time
FROM access_log WHERE {sql_date('time_local')} >= {_DAY}
GROUP BY 1 ORDER BY requests DESC, endpoint ASC NULLS LAST LIMIT 20
"""

TOP_REQUEST_LINES_SQL = f"""
SELECT request, count(*) AS requests, avg(request_time) AS avg_response_time
FROM access_log WHERE {sql_date('time_local')} >= {_DAY}
GROUP BY request ORDER BY requests DESC, request LIMIT 20
"""

REQUEST_VOLUME_SQL = f"""
SELECT {window_start(300, 'time_local')} AS time_bucket, count(*) AS requests,
       count(DISTINCT remote_addr) AS unique_ips, CAST(sum(body_bytes_sent) AS BIGINT) AS total_bytes
FROM access_log WHERE epoch_us(time_local) >= epoch_us(TIMESTAMPTZ '2026-04-30 22:59:59+00')
GROUP BY 1
"""

CATEGORIZE_STATUS_SQL = f"""
SELECT log_id, {sql_date('time_local')} AS processing_date, remote_addr, request, status,
       {utc('time_local')} AS time_local, request_time,
       CASE WHEN status >= 500 THEN 'Server Error' WHEN status >= 400 THEN 'Client Error'
            WHEN status >= 300 THEN 'Redirect' WHEN status >= 200 THEN 'Success' ELSE 'Other' END AS status_category
FROM access_log
"""

HOURLY_ERROR_RATE_SQL = f"""
SELECT {sql_hour('time_local')} AS hour, count(*) AS total_requests,
       count(*) FILTER (WHERE status >= 400) AS error_requests,
       {ratio_r('count(*) FILTER (WHERE status >= 400)', 'count(*)', scale=100)} AS error_rate_percent
FROM access_log WHERE {sql_date('time_local')} >= {_DAY} GROUP BY 1 ORDER BY 1
"""

SLOW_REQUESTS_SQL = f"""
SELECT remote_addr, request, request_time, {utc('time_local')} AS time_local, status
FROM access_log WHERE {sql_date('time_local')} >= {_DAY} AND request_time > 5.0
ORDER BY request_time DESC, time_local, remote_addr, request LIMIT 50
"""

ENDPOINT_PERCENTILES_SQL = f"""
SELECT {_ENDPOINT_SQL} AS endpoint, count(*) AS requests,
       ((2 * sum(CAST(round(request_time * 1000000) AS HUGEINT)) + 1000 * count(*)) // (2000 * count(*))) / 1000.0 AS avg_time,
       round(round(quantile_cont(request_time, 0.5), 9), 3) AS p50,
       round(round(quantile_cont(request_time, 0.95), 9), 3) AS p95,
       round(round(quantile_cont(request_time, 0.99), 9), 3) AS p99, round(max(request_time), 3) AS max_time
FROM access_log WHERE {sql_date('time_local')} >= {_DAY} AND request_time IS NOT NULL
GROUP BY 1 HAVING count(*) >= 10 ORDER BY p95 DESC, endpoint ASC NULLS LAST LIMIT 20
"""

VISITOR_SESSION_SUMMARY_SQL = f"""
WITH s AS (
  SELECT remote_addr, http_user_agent, count(*) AS page_views,
         epoch_us(max(time_local)) - epoch_us(min(time_local)) AS duration_us, sum(body_bytes_sent) AS bytes
  FROM access_log WHERE {sql_date('time_local')} >= {_DAY} GROUP BY remote_addr, http_user_agent)
SELECT {ratio_r('sum(page_views)', 'count(*)')} AS avg_page_views,
       {ratio_r('sum(duration_us)', 'count(*) * 1000000')} AS avg_session_duration_seconds,
       {ratio_r('sum(bytes)', 'count(bytes)')} AS avg_bytes_per_session,
       count(*) AS total_sessions
FROM s WHERE duration_us > 0
"""

TOP_FORWARDED_CLIENTS_SQL = f"""
SELECT CASE WHEN http_x_forwarded_for IS NOT NULL THEN split_part(http_x_forwarded_for, ',', 1)
            ELSE remote_addr END AS client_ip,
       count(*) AS requests, count(DISTINCT {sql_date('time_local')}) AS active_days
FROM access_log WHERE {sql_date('time_local')} >= {_WEEK}
GROUP BY 1 ORDER BY requests DESC, client_ip LIMIT 100
"""

TRAFFIC_HEATMAP_SQL = f"""
SELECT CAST(isodow({utc('time_local')}) AS INTEGER) AS weekday, {sql_hour('time_local')} AS hour,
       count(*) AS requests
FROM access_log WHERE time_local IS NOT NULL GROUP BY 1, 2
"""
