"""Event-time window aggregations over canonical log records.

Every function takes a canonical DataFrame (see ``conform_access_log``) and
works unchanged on a batch table or on a streaming DataFrame that carries a
watermark on ``ts``.  Windows are UTC epoch-aligned, half-open tumbling
windows; rows with a NULL event time never reach a window.  Each result
starts with ``window_start`` and ``window_end``.

Plans: one hash aggregation per job, partially aggregated before the shuffle
on (window, keys).  A hot key (one address holding a third of the traffic)
is split by the window itself and collapsed map-side, so no task receives
its raw rows.  Exact distinct counts use ``count(DISTINCT)`` in batch; on
streams, where Spark rejects it, rows are aggregated per distinct value first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import count_where, is_error, percent, round_half_up
from accesslens.operators.oracle_sql import mean_r, ratio_r, window_end, window_start, with_logs


def _window(df: DataFrame, size: str, ts: str = "ts") -> tuple[DataFrame, Column]:
    return df.where(F.col(ts).isNotNull()), F.window(ts, size).alias("window")


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def _mean_latency() -> Column:
    return F.avg("latency_ms")


COUNT = (F.count, F.sum)
SUM = (F.sum, F.sum)
MIN = (F.min, F.min)
MAX = (F.max, F.max)


def per_window(
    df: DataFrame,
    size: str,
    keys: list[str],
    totals: dict[str, tuple],
    means: dict[str, str],
    distinct: dict[str, str],
) -> DataFrame:
    """One row per ``window`` and ``keys`` with totals, means and exact distinct counts.

    ``totals`` maps a name to a column and one of ``COUNT``, ``SUM``, ``MIN``
    and ``MAX``; ``means`` and ``distinct`` map names to columns.  On a stream
    the rows are aggregated per distinct value first and the values are counted
    after that, so state holds one small row per value and never a set.
    """
    rows, win = _window(df, size)
    if not df.isStreaming:
        return rows.groupBy(win, *keys).agg(
            *[first(c).alias(name) for name, (c, (first, _)) in totals.items()],
            *[F.avg(c).alias(name) for name, c in means.items()],
            *[F.countDistinct(c).alias(name) for name, c in distinct.items()],
        )
    for name, c in means.items():
        totals = totals | {f"{name}_sum": (c, SUM), f"{name}_count": (c, COUNT)}
    values = [F.struct(F.lit(i).alias("of"), F.col(c).alias("value")) for i, c in enumerate(distinct.values())]
    per_value = rows.withColumn("counted", F.explode(F.array(*values))).groupBy(win, *keys, "counted").agg(
        *[first(c).alias(name) for name, (c, (first, _)) in totals.items()]
    )
    # A row appears once per counted column; its totals are taken from the first.
    once = F.col("counted.of") == 0
    merged = per_value.groupBy("window", *keys).agg(
        *[merge(F.when(once, F.col(name))).alias(name) for name, (_, (_, merge)) in totals.items()],
        *[F.count(F.when(F.col("counted.of") == i, F.col("counted.value"))).alias(n) for i, n in enumerate(distinct)],
    )
    mean = {n: F.try_divide(F.col(f"{n}_sum").cast("double"), F.col(f"{n}_count").cast("double")) for n in means}
    return merged.withColumns(mean)


def all_rows() -> tuple:
    """The number of rows, as one of the ``totals`` of :func:`per_window`."""
    return F.lit(1), COUNT


def error_rows() -> tuple:
    """The number of rows with an error status, likewise."""
    return F.when(F.col("status") >= 400, 1), COUNT


def traffic_overview(df: DataFrame, size: str = "1 minute") -> DataFrame:
    """Requests, distinct visitors, mean size and latency, and errors per window."""
    agg = per_window(
        df,
        size,
        [],
        {"total_requests": all_rows(), "error_count": error_rows()},
        {"avg_size": "bytes_sent", "avg_latency": "latency_ms"},
        {"unique_visitors": "client_ip"},
    )
    return agg.select(
        *_bounds(),
        "total_requests",
        "unique_visitors",
        round_half_up("avg_size", 2).alias("avg_response_size"),
        round_half_up("avg_latency", 2).alias("avg_processing_time"),
        "error_count",
        round_half_up(percent("error_count", "total_requests"), 2).alias("error_rate_percent"),
    )


def approx_unique_visitors(df: DataFrame, size: str = "1 minute", lg_config_k: int = 14) -> DataFrame:
    """Requests and an HLL estimate of distinct visitors per window.

    The sketch has a fixed size per window (2^lg_config_k registers), so
    streaming state does not grow with the number of visitors.  Small
    cardinalities are held as exact coupon lists inside the sketch.
    """
    rows, win = _window(df, size)
    agg = rows.groupBy(win).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.hll_sketch_agg("client_ip", lg_config_k).alias("sketch"),
    )
    return agg.select(
        *_bounds(),
        "total_requests",
        F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_unique_visitors"),
    )


def top_pages(df: DataFrame, size: str = "5 minutes", at_least: int = 10) -> DataFrame:
    """Pages (URI with query string) with at least ``at_least`` requests per window."""
    rows, win = _window(df, size)
    agg = rows.groupBy(win, "uri").agg(
        F.count(F.lit(1)).alias("request_count"),
        _mean_latency().alias("avg_latency"),
        count_where(is_error()).alias("errors"),
    )
    return agg.where(F.col("request_count") >= at_least).select(
        *_bounds(),
        "uri",
        "request_count",
        round_half_up("avg_latency", 2).alias("avg_processing_time"),
        round_half_up(percent("errors", "request_count"), 2).alias("error_rate_percent"),
    )


def error_bursts(df: DataFrame, size: str = "30 seconds", at_least: int = 3) -> DataFrame:
    """(status, uri, client) combinations with at least ``at_least`` errors per window."""
    rows, win = _window(df.where(F.col("status") >= 400), size)
    agg = rows.groupBy(win, "status", "uri", "client_ip").agg(F.count(F.lit(1)).alias("error_count"))
    return agg.where(F.col("error_count") >= at_least).select(
        *_bounds(), "status", "uri", "client_ip", "error_count"
    )


PERCENTILES = [0.5, 0.95, 0.99]


def latency_percentiles(df: DataFrame, size: str = "2 minutes", at_least: int = 5) -> DataFrame:
    """Min, max, mean and interpolated p50/p95/p99 latency per page and window.

    ``percentile`` keeps a value -> count map per group, so its memory is
    bounded by distinct latencies (whole milliseconds), not by rows.
    """
    rows, win = _window(df, size)
    agg = rows.groupBy(win, "uri").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.min("latency_ms").alias("min_response_time"),
        F.max("latency_ms").alias("max_response_time"),
        _mean_latency().alias("avg_latency"),
        F.percentile("latency_ms", PERCENTILES).alias("p"),
    )
    return agg.where(F.col("request_count") >= at_least).select(
        *_bounds(),
        "uri",
        "request_count",
        "min_response_time",
        "max_response_time",
        round_half_up("avg_latency", 2).alias("avg_response_time"),
        F.col("p")[0].alias("p50_response_time"),
        F.col("p")[1].alias("p95_response_time"),
        F.col("p")[2].alias("p99_response_time"),
    )


def approx_latency_percentiles(
    df: DataFrame, size: str = "2 minutes", at_least: int = 5, accuracy: int = 1000
) -> DataFrame:
    """Approximate p50/p95/p99 latency per page and window.

    ``percentile_approx`` keeps a quantile summary whose size depends on
    ``accuracy`` only (rank error at most n / accuracy), never on the number
    of distinct values.
    """
    rows, win = _window(df, size)
    agg = rows.groupBy(win, "uri").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.percentile_approx("latency_ms", PERCENTILES, accuracy).alias("p"),
    )
    return agg.where(F.col("request_count") >= at_least).select(
        *_bounds(),
        "uri",
        "request_count",
        F.col("p")[0].cast("double").alias("p50_response_time"),
        F.col("p")[1].cast("double").alias("p95_response_time"),
        F.col("p")[2].cast("double").alias("p99_response_time"),
    )


def health_pulse(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Requests, mean latency, errors and error rate per short window."""
    rows, win = _window(df, size)
    agg = rows.groupBy(win).agg(
        F.count(F.lit(1)).alias("total_requests"),
        _mean_latency().alias("avg_latency"),
        count_where(is_error()).alias("error_count"),
    )
    return agg.select(
        *_bounds(),
        "total_requests",
        round_half_up("avg_latency", 2).alias("avg_response_time"),
        "error_count",
        round_half_up(percent("error_count", "total_requests"), 2).alias("error_rate"),
    )


def running_totals(df: DataFrame) -> DataFrame:
    """The pulse measures over all input so far, with no window.

    Every row counts, NULL event times included.  On empty input
    ``total_requests`` is 0 and the other measures are NULL.  On a stream this
    is an unwindowed aggregate, emitted in update or complete mode.
    """
    errors = F.sum(F.when(is_error(), F.lit(1)).otherwise(F.lit(0))).cast("bigint")
    agg = df.agg(
        F.count(F.lit(1)).alias("total_requests"),
        _mean_latency().alias("avg_latency"),
        errors.alias("error_count"),
    )
    return agg.select(
        "total_requests",
        round_half_up("avg_latency", 2).alias("avg_response_time"),
        "error_count",
        round_half_up(percent("error_count", "total_requests"), 2).alias("error_rate"),
    )


def per_address_counts(df: DataFrame, size: str = "1 minute", more_than: int = 20) -> DataFrame:
    """Requests per window and client address, kept above ``more_than``."""
    rows, win = _window(df, size)
    agg = rows.groupBy(win, "client_ip").agg(F.count(F.lit(1)).alias("request_count"))
    return agg.where(F.col("request_count") > more_than).select(*_bounds(), "client_ip", "request_count")


def classify_spikes(counts: DataFrame, lookback: int = 5, factor: float = 3.0) -> DataFrame:
    """Compare each kept count with the mean of the address's previous
    ``lookback`` kept counts, however far back they lie.

    The frame runs over per-minute aggregates, so one address holds at most
    one row per minute of the covered span, however hot it is.
    """
    w = Window.partitionBy("client_ip").orderBy("window_start").rowsBetween(-lookback, -1)
    baseline = F.avg(F.col("request_count").cast("double")).over(w)
    out = counts.withColumn("avg_requests_last_5min", baseline)
    return out.select(
        "window_start",
        "window_end",
        "client_ip",
        "request_count",
        "avg_requests_last_5min",
        F.when(F.col("request_count") > F.lit(factor) * F.col("avg_requests_last_5min"), "SPIKE_DETECTED")
        .otherwise("NORMAL")
        .alias("anomaly_status"),
    )


def traffic_spikes(
    df: DataFrame, size: str = "1 minute", more_than: int = 20, lookback: int = 5, factor: float = 3.0
) -> DataFrame:
    """Per-minute address counts above ``more_than``, flagged against their
    own recent baseline.  Streams use :mod:`accesslens.streaming.spikes`,
    which keeps the last counts as keyed state."""
    return classify_spikes(per_address_counts(df, size, more_than), lookback, factor)


def bot_detection(df: DataFrame, size: str = "5 minutes", more_than: int = 30) -> DataFrame:
    """Busy addresses per window with page and session spread, classified as
    suspected bot, likely bot or human (first matching rule wins)."""
    agg = per_window(
        df,
        size,
        ["client_ip"],
        {"total_requests": all_rows()},
        {"avg_latency": "latency_ms"},
        {"unique_pages": "uri", "unique_sessions": "session_id"},
    )
    ratio = F.try_divide(F.col("total_requests").cast("double"), F.col("unique_pages").cast("double"))
    suspected = (F.col("total_requests") > 100) & (F.col("unique_pages") < 5) & (F.col("avg_latency") < 50)
    likely = (F.col("total_requests") > 200) & (F.col("unique_sessions") == 1)
    label = (
        F.when(F.coalesce(suspected, F.lit(False)), "SUSPECTED_BOT")
        .when(F.coalesce(likely, F.lit(False)), "LIKELY_BOT")
        .otherwise("HUMAN")
    )
    return agg.where(F.col("total_requests") > more_than).select(
        *_bounds(),
        "client_ip",
        "total_requests",
        "unique_pages",
        "unique_sessions",
        round_half_up("avg_latency", 2).alias("avg_processing_time"),
        round_half_up(ratio, 2).alias("requests_per_page_ratio"),
        label.alias("classification"),
    )


def geo_device_breakdown(df: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Traffic per country and device type per window."""
    agg = per_window(
        df,
        size,
        ["country_code", "device_type"],
        {"request_count": all_rows(), "error_count": error_rows()},
        {"avg_size": "bytes_sent", "avg_latency": "latency_ms"},
        {"unique_ips": "client_ip"},
    )
    return agg.select(
        *_bounds(),
        "country_code",
        "device_type",
        "request_count",
        "unique_ips",
        round_half_up("avg_size", 2).alias("avg_response_size"),
        round_half_up("avg_latency", 2).alias("avg_processing_time"),
        "error_count",
        round_half_up(percent("error_count", "request_count"), 2).alias("error_rate"),
    )


def session_activity(df: DataFrame, size: str = "15 minutes", more_than: int = 5) -> DataFrame:
    """Active (session, address) pairs per window: views, pages, first and
    last request, duration, bytes and mean latency.  Sessions are not split
    by inactivity; the window bounds them."""
    agg = per_window(
        df,
        size,
        ["session_id", "client_ip"],
        {
            "page_views": all_rows(),
            "session_start": ("ts", MIN),
            "session_end": ("ts", MAX),
            "total_bytes_transferred": ("bytes_sent", SUM),
        },
        {"avg_latency": "latency_ms"},
        {"unique_pages": "uri"},
    )
    minutes = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000.0)
    return agg.where(F.col("page_views") > more_than).select(
        *_bounds(),
        "session_id",
        "client_ip",
        "page_views",
        "unique_pages",
        "session_start",
        "session_end",
        round_half_up(minutes, 2).alias("session_duration_minutes"),
        F.col("total_bytes_transferred").cast("bigint").alias("total_bytes_transferred"),
        round_half_up("avg_latency", 2).alias("avg_page_load_time"),
    )


def resource_health(df: DataFrame, size: str = "5 minutes", at_least: int = 10) -> DataFrame:
    """Latency, size and volume per page and device type, with a label."""
    rows, win = _window(df, size)
    agg = rows.groupBy(win, "uri", "device_type").agg(
        F.count(F.lit(1)).alias("request_count"),
        _mean_latency().alias("avg_latency"),
        F.avg("bytes_sent").alias("avg_size"),
        F.sum("bytes_sent").alias("bytes"),
    )
    slow_and_big = (F.col("avg_latency") > 1000) & (F.col("avg_size") > 10000)
    label = (
        F.when(F.coalesce(slow_and_big, F.lit(False)), "OPTIMIZE_NEEDED")
        .when(F.coalesce(F.col("avg_latency") > 500, F.lit(False)), "MONITOR_PERFORMANCE")
        .otherwise("GOOD_PERFORMANCE")
    )
    return agg.where(F.col("request_count") >= at_least).select(
        *_bounds(),
        "uri",
        "device_type",
        "request_count",
        round_half_up("avg_latency", 2).alias("avg_processing_time"),
        round_half_up("avg_size", 2).alias("avg_response_size"),
        round_half_up(F.col("bytes") / F.lit(1048576.0), 2).alias("total_mb_transferred"),
        label.alias("performance_status"),
    )


# Preset alert rules: name, lowest and highest matching status, threshold in percent.
ERROR_RATE_RULES = [("4xx", 400, 499, 5.0), ("all", 400, None, 1.0)]


def error_rate_alerts(df: DataFrame, size: str = "5 minutes", rules=None) -> DataFrame:
    """Request rate, error rate and a firing flag per window and alert rule.

    All rules are evaluated in one aggregation and unpivoted afterwards, so
    the input is scanned and shuffled once whatever the number of rules.
    """
    rules = rules or ERROR_RATE_RULES
    rows, win = _window(df, size)
    seconds = F.unix_seconds(F.col("window.end")) - F.unix_seconds(F.col("window.start"))
    matched = []
    for i, (_, low, high, _) in enumerate(rules):
        cond = F.col("status") >= low
        if high is not None:
            cond = cond & (F.col("status") <= high)
        matched.append(count_where(F.coalesce(cond, F.lit(False))).alias(f"m{i}"))
    agg = rows.groupBy(win).agg(F.count(F.lit(1)).alias("requests"), *matched)
    per_rule = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"m{i}").alias("matched"), F.lit(float(over)).alias("over"))
            for i, (name, _, _, over) in enumerate(rules)
        ]
    )
    out = agg.select(*_bounds(), seconds.alias("seconds"), "requests", F.explode(per_rule).alias("r"))
    rate = percent("r.matched", "requests")
    return out.select(
        "window_start",
        "window_end",
        F.col("r.rule").alias("rule"),
        "requests",
        (F.col("requests").cast("double") / F.col("seconds").cast("double")).alias("requests_per_second"),
        F.col("r.matched").alias("matched"),
        rate.alias("error_rate"),
        (rate > F.col("r.over")).alias("firing"),
    )


AUTH_FAILURE_STATUSES = [401, 403]


def brute_force_alerts(df: DataFrame, size: str = "5 minutes", at_least: int = 10) -> DataFrame:
    """Addresses with at least ``at_least`` 401/403 responses in a window."""
    agg = per_window(
        df.where(F.col("status").isin(AUTH_FAILURE_STATUSES)),
        size,
        ["client_ip"],
        {"failed_attempts": all_rows(), "first_attempt": ("ts", MIN), "last_attempt": ("ts", MAX)},
        {},
        {"distinct_uris": "uri"},
    )
    return agg.where(F.col("failed_attempts") >= at_least).select(
        *_bounds(), "client_ip", "failed_attempts", "distinct_uris", "first_attempt", "last_attempt"
    )


# --- DuckDB statements of the same results, used as test oracles. ----------
# They read the ``access_log`` view and state each job in plain SQL.

def _w(seconds: int) -> str:
    return f"{window_start(seconds)} AS window_start, {window_end(seconds)} AS window_end"


TRAFFIC_OVERVIEW_SQL = with_logs(
    f"""
SELECT {_w(60)}, count(*) AS total_requests, count(DISTINCT client_ip) AS unique_visitors,
       {mean_r('bytes_sent')} AS avg_response_size, {mean_r('latency_ms')} AS avg_processing_time,
       count(*) FILTER (WHERE status >= 400) AS error_count,
       {ratio_r('count(*) FILTER (WHERE status >= 400)', 'count(*)', scale=100)} AS error_rate_percent
FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2
"""
)

TOP_PAGES_SQL = with_logs(
    f"""
SELECT {_w(300)}, uri, count(*) AS request_count, {mean_r('latency_ms')} AS avg_processing_time,
       {ratio_r('count(*) FILTER (WHERE status >= 400)', 'count(*)', scale=100)} AS error_rate_percent
FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2, uri HAVING count(*) >= 10
"""
)

ERROR_BURSTS_SQL = with_logs(
    f"""
SELECT {_w(30)}, status, uri, client_ip, count(*) AS error_count
FROM logs WHERE ts IS NOT NULL AND status >= 400 GROUP BY 1, 2, status, uri, client_ip HAVING count(*) >= 3
"""
)

LATENCY_PERCENTILES_SQL = with_logs(
    f"""
SELECT {_w(120)}, uri, count(*) AS request_count, min(latency_ms) AS min_response_time,
       max(latency_ms) AS max_response_time, {mean_r('latency_ms')} AS avg_response_time,
       quantile_cont(latency_ms, 0.5) AS p50_response_time, quantile_cont(latency_ms, 0.95) AS p95_response_time,
       quantile_cont(latency_ms, 0.99) AS p99_response_time
FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2, uri HAVING count(*) >= 5
"""
)

HEALTH_PULSE_SQL = with_logs(
    f"""
SELECT {_w(10)}, count(*) AS total_requests, {mean_r('latency_ms')} AS avg_response_time,
       count(*) FILTER (WHERE status >= 400) AS error_count,
       {ratio_r('count(*) FILTER (WHERE status >= 400)', 'count(*)', scale=100)} AS error_rate
FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2
"""
)

RUNNING_TOTALS_SQL = with_logs(
    f"""
SELECT count(*) AS total_requests, {mean_r('latency_ms')} AS avg_response_time,
       CAST(sum(CASE WHEN status >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
       {ratio_r('sum(CASE WHEN status >= 400 THEN 1 ELSE 0 END)', 'count(*)', scale=100)} AS error_rate
FROM logs
"""
)

TRAFFIC_SPIKES_SQL = with_logs(
    f"""
, counts AS (
  SELECT {_w(60)}, client_ip, count(*) AS request_count
  FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2, client_ip HAVING count(*) > 20)
, framed AS (
  SELECT *, avg(request_count) OVER (PARTITION BY client_ip ORDER BY window_start
                                     ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS avg_requests_last_5min
  FROM counts)
SELECT window_start, window_end, client_ip, request_count, avg_requests_last_5min,
       CASE WHEN request_count > 3 * avg_requests_last_5min THEN 'SPIKE_DETECTED' ELSE 'NORMAL' END AS anomaly_status
FROM framed
"""
)

SPIKE_ALERTS_SQL = f"SELECT * FROM ({TRAFFIC_SPIKES_SQL}) WHERE anomaly_status = 'SPIKE_DETECTED'"

BOT_DETECTION_SQL = with_logs(
    f"""
, g AS (
  SELECT {_w(300)}, client_ip, count(*) AS total_requests, count(DISTINCT uri) AS unique_pages,
         count(DISTINCT session_id) AS unique_sessions, avg(latency_ms) AS mean_latency,
         {mean_r('latency_ms')} AS avg_processing_time
  FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2, client_ip HAVING count(*) > 30)
SELECT window_start, window_end, client_ip, total_requests, unique_pages, unique_sessions, avg_processing_time,
       {ratio_r('total_requests', 'unique_pages')} AS requests_per_page_ratio,
       CASE WHEN total_requests > 100 AND unique_pages < 5 AND mean_latency < 50 THEN 'SUSPECTED_BOT'
            WHEN total_requests > 200 AND unique_sessions = 1 THEN 'LIKELY_BOT'
            ELSE 'HUMAN' END AS classification
FROM g
"""
)

BOT_ALERTS_SQL = f"""
SELECT window_start, window_end, client_ip, total_requests, unique_pages, unique_sessions,
       requests_per_page_ratio, classification
FROM ({BOT_DETECTION_SQL}) WHERE classification IN ('SUSPECTED_BOT', 'LIKELY_BOT')
"""

GEO_DEVICE_BREAKDOWN_SQL = with_logs(
    f"""
SELECT {_w(600)}, country_code, device_type, count(*) AS request_count, count(DISTINCT client_ip) AS unique_ips,
       {mean_r('bytes_sent')} AS avg_response_size, {mean_r('latency_ms')} AS avg_processing_time,
       count(*) FILTER (WHERE status >= 400) AS error_count,
       {ratio_r('count(*) FILTER (WHERE status >= 400)', 'count(*)', scale=100)} AS error_rate
FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2, country_code, device_type
"""
)

SESSION_ACTIVITY_SQL = with_logs(
    f"""
SELECT {_w(900)}, session_id, client_ip, count(*) AS page_views, count(DISTINCT uri) AS unique_pages,
       timezone('UTC', min(ts)) AS session_start, timezone('UTC', max(ts)) AS session_end,
       {ratio_r('epoch_us(max(ts)) - epoch_us(min(ts))', '60000000')} AS session_duration_minutes,
       CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_transferred, {mean_r('latency_ms')} AS avg_page_load_time
FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2, session_id, client_ip HAVING count(*) > 5
"""
)

SESSION_INSIGHTS_SQL = f"""
SELECT window_start, window_end, session_id, client_ip, page_views, unique_pages, session_duration_minutes,
       total_bytes_transferred, avg_page_load_time
FROM ({SESSION_ACTIVITY_SQL})
"""

RESOURCE_HEALTH_SQL = with_logs(
    f"""
SELECT {_w(300)}, uri, device_type, count(*) AS request_count, {mean_r('latency_ms')} AS avg_processing_time,
       {mean_r('bytes_sent')} AS avg_response_size, {ratio_r('sum(bytes_sent)', '1048576')} AS total_mb_transferred,
       CASE WHEN avg(latency_ms) > 1000 AND avg(bytes_sent) > 10000 THEN 'OPTIMIZE_NEEDED'
            WHEN avg(latency_ms) > 500 THEN 'MONITOR_PERFORMANCE'
            ELSE 'GOOD_PERFORMANCE' END AS performance_status
FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2, uri, device_type HAVING count(*) >= 10
"""
)

ERROR_RATE_ALERTS_SQL = with_logs(
    f"""
, g AS (
  SELECT {_w(300)}, count(*) AS requests,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS m4xx,
         count(*) FILTER (WHERE status >= 400) AS mall
  FROM logs WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT window_start, window_end, rule, requests, requests / 300.0 AS requests_per_second, matched,
       100.0 * matched / requests AS error_rate, 100.0 * matched / requests > over_percent AS firing
FROM (SELECT window_start, window_end, '4xx' AS rule, requests, m4xx AS matched, 5.0 AS over_percent FROM g
      UNION ALL
      SELECT window_start, window_end, 'all', requests, mall, 1.0 FROM g)
"""
)

BRUTE_FORCE_ALERTS_SQL = with_logs(
    f"""
SELECT {_w(300)}, client_ip, count(*) AS failed_attempts, count(DISTINCT uri) AS distinct_uris,
       timezone('UTC', min(ts)) AS first_attempt, timezone('UTC', max(ts)) AS last_attempt
FROM logs WHERE ts IS NOT NULL AND status IN (401, 403) GROUP BY 1, 2, client_ip HAVING count(*) >= 10
"""
)
