"""Answers that join several signals: incidents, break-ins and causes of errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import MICROS_PER_SECOND
from accesslens.operators import alerts, windows
from accesslens.operators.oracle_sql import with_logs

#: Error-log levels that name the cause of a failed request.
CAUSE_LEVELS = ["error", "crit", "alert", "emerg"]


#: Per kind of alert, the columns that hold its subject and its level.
ALERTS = {
    "error_rate": ("rule", "error_rate"),
    "spike": ("client_ip", "request_count"),
    "bot": ("client_ip", "total_requests"),
    "brute_force": ("client_ip", "failed_attempts"),
}


def joined_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Alerts by kind in one layout: ``kind``, ``subject``, ``window_start``, ``window_end``, ``level``."""
    parts = []
    for kind, feed in feeds.items():
        subject, level = (F.col(name) for name in ALERTS[kind])
        names = [F.lit(kind).alias("kind"), subject.alias("subject"), "window_start", "window_end"]
        parts.append(feed.select(*names, level.cast("double").alias("level")))
    return reduce(DataFrame.unionByName, parts)


def alert_feed(logs: DataFrame) -> DataFrame:
    """All firing alerts of a batch of access rows."""
    return joined_feeds(
        {
            "error_rate": windows.error_rate_alerts(logs).where("firing"),
            "spike": alerts.spike_alerts(windows.traffic_spikes(logs)),
            "bot": alerts.bot_alerts(windows.bot_detection(logs)),
            "brute_force": windows.brute_force_alerts(logs),
        }
    )


def incidents(feed: DataFrame) -> DataFrame:
    """Alerts of one kind and subject in adjoining windows, merged into one row.

    A subject has at most one alert per window and kind, so the ordered
    partitions grow with time, not with traffic.
    """
    order = Window.partitionBy("kind", "subject").orderBy("window_start")
    opens = F.coalesce(F.lag("window_end").over(order) != F.col("window_start"), F.lit(True))
    numbered = feed.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order))
    return (
        numbered.groupBy("kind", "subject", "number")
        .agg(
            F.min("window_start").alias("started_at"),
            F.max("window_end").alias("ended_at"),
            F.count(F.lit(1)).alias("alerts"),
            F.max("level").alias("peak"),
        )
        .drop("number")
    )


def login_breakins(logs: DataFrame, minutes: int = 5, at_least: int = 10) -> DataFrame:
    """Successful requests after ``at_least`` refused ones (401, 403) of the same
    address to the same path within ``minutes`` before them.

    Copies of a row count once.  Time is cut into spans of that length, and a
    failure is kept for its own span and the next one, which together hold all
    that a success can see.  Only addresses, paths and spans with enough
    failures are compared, so ordinary traffic never enters a window.

    A success sees the failures of its own span that are earlier, and those of
    the last span that, moved on by ``minutes``, are not.  Both are running
    totals, one forwards and one backwards in time, so the work per place grows
    with its rows and not with their square.
    """
    size = minutes * 60 * MICROS_PER_SECOND
    at = F.unix_micros("ts")
    rows = logs.where(F.col("ts").isNotNull() & F.col("uri").isNotNull()).select(
        "log_id",
        "ts",
        "client_ip",
        F.substring_index("uri", "?", 1).alias("path"),
        "status",
        at.alias("at"),
        ((at - F.pmod(at, F.lit(size))) / size).cast("bigint").alias("span"),
    )
    place = ["client_ip", "path", "span"]
    failed = F.col("status").isin(windows.AUTH_FAILURE_STATUSES)
    spans = F.explode(F.when(failed, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    seen = rows.where(failed | F.col("status").between(200, 299)).withColumn("moved", spans)
    seen = seen.withColumns({"span": F.col("span") + F.col("moved"), "at": F.col("at") + F.col("moved") * size})
    busy = seen.where(failed).groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least)
    near = seen.join(busy, place, "left_semi").dropDuplicates(["log_id", "span"])
    own, last = (F.when(failed & (F.col("moved") == moved), F.col("ts")) for moved in (0, 1))
    earlier = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    in_reach = Window.partitionBy(*place).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    counted = near.withColumns(
        {
            "failed_before": F.count(own).over(earlier) + F.count(last).over(in_reach),
            "first_failure": F.least(F.min(own).over(earlier), F.min(last).over(in_reach)),
        }
    )
    return counted.where(~failed & (F.col("failed_before") >= at_least)).select(
        "log_id", "ts", "client_ip", "path", "status", "failed_before", "first_failure"
    )


def server_error_causes(access: DataFrame, errors: DataFrame) -> DataFrame:
    """Server errors per hour and host beside the causes in the host's error log.

    A cause is a message up to its client details, with numbers as ``#``.
    Hours with server errors but no entry have one row without a cause.
    """
    failed = access.where((F.col("status") >= 500) & F.col("time_local").isNotNull())
    failed = failed.groupBy(F.window("time_local", "1 hour").start.alias("hour_start"), "hostname").agg(
        F.count(F.lit(1)).alias("server_errors")
    )
    cause = F.regexp_replace(F.substring_index("message", ", client:", 1), "[0-9]+", "#")
    named = errors.where(F.lower("log_level").isin(CAUSE_LEVELS) & F.col("log_time").isNotNull())
    named = named.groupBy(F.window("log_time", "1 hour").start.alias("hour_start"), "hostname", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("client_ip").alias("clients")
    )
    return failed.join(named, ["hour_start", "hostname"], "left").select(
        "hour_start",
        "hostname",
        "server_errors",
        "cause",
        F.coalesce("entries", F.lit(0)).alias("entries"),
        F.coalesce("clients", F.lit(0)).alias("clients"),
    )


# --- DuckDB statements of the same results, used as test oracles. ----------

ALERT_INCIDENTS_SQL = f"""
WITH a AS (
  SELECT 'error_rate' AS kind, rule AS subject, window_start, window_end, error_rate AS level
  FROM ({windows.ERROR_RATE_ALERTS_SQL}) WHERE firing
  UNION ALL SELECT 'spike', client_ip, window_start, window_end, request_count FROM ({windows.SPIKE_ALERTS_SQL})
  UNION ALL SELECT 'bot', client_ip, window_start, window_end, total_requests FROM ({windows.BOT_ALERTS_SQL})
  UNION ALL SELECT 'brute_force', client_ip, window_start, window_end, failed_attempts
  FROM ({windows.BRUTE_FORCE_ALERTS_SQL})),
o AS (
  SELECT *, lag(window_end) OVER (PARTITION BY kind, subject ORDER BY window_start) IS DISTINCT FROM window_start AS opens
  FROM a),
n AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY kind, subject ORDER BY window_start) AS number FROM o)
SELECT kind, subject, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS alerts,
       CAST(max(level) AS DOUBLE) AS peak
FROM n GROUP BY kind, subject, number
"""

LOGIN_BREAKINS_SQL = with_logs(
    """
, r AS (
  SELECT DISTINCT log_id, ts, client_ip, split_part(uri, '?', 1) AS path, status
  FROM logs WHERE ts IS NOT NULL AND uri IS NOT NULL)
SELECT s.log_id, timezone('UTC', s.ts) AS ts, s.client_ip, s.path, s.status, count(*) AS failed_before,
       timezone('UTC', min(f.ts)) AS first_failure
FROM r AS s JOIN r AS f
  ON f.client_ip = s.client_ip AND f.path = s.path AND f.ts < s.ts AND f.ts >= s.ts - INTERVAL 5 MINUTE
WHERE s.status BETWEEN 200 AND 299 AND f.status IN (401, 403)
GROUP BY s.log_id, s.ts, s.client_ip, s.path, s.status HAVING count(*) >= 10
"""
)

SERVER_ERROR_CAUSES_SQL = """
WITH f AS (
  SELECT date_trunc('hour', timezone('UTC', time_local)) AS hour_start, hostname, count(*) AS server_errors
  FROM access_log WHERE status >= 500 AND time_local IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT date_trunc('hour', timezone('UTC', log_time)) AS hour_start, hostname,
         regexp_replace(split_part(message, ', client:', 1), '[0-9]+', '#', 'g') AS cause,
         count(*) AS entries, count(DISTINCT client_ip) AS clients
  FROM error_log WHERE lower(log_level) IN ('error', 'crit', 'alert', 'emerg') AND log_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT hour_start, hostname, server_errors, cause, coalesce(entries, 0) AS entries, coalesce(clients, 0) AS clients
FROM f LEFT JOIN c USING (hour_start, hostname)
"""
