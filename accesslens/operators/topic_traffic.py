"""Window aggregations over decoded topic records.

Input is the output of :func:`accesslens.sources.topic.decode_messages`:
``remote_addr``, ``event_time``, ``request``, ``status``,
``body_bytes_sent``, ``http_referer``, ``http_user_agent``, ``hostname``.
Windows are UTC epoch-aligned and half-open on ``event_time``.

String "maxima" (``top_user_agent``, ``sample_uri``) are the greatest value
in code-point order, which is how Spark orders UTF-8 strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(df: DataFrame, size: str, ts: str) -> tuple[DataFrame, Column]:
    return df.where(F.col(ts).isNotNull()), F.window(ts, size).alias("window")


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def status_breakdown(df: DataFrame, size: str = "1 minute", ts: str = "event_time") -> DataFrame:
    """Requests, bytes, mean bytes and the greatest user agent per status."""
    rows, win = _window(df, size, ts)
    agg = rows.groupBy(win, F.col("status").alias("status_code")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("body_bytes_sent").cast("bigint").alias("total_bytes"),
        F.avg("body_bytes_sent").alias("avg_bytes"),
        F.max("http_user_agent").alias("top_user_agent"),
    )
    return agg.select(*_bounds(), "status_code", "request_count", "total_bytes", "avg_bytes", "top_user_agent")


def error_type(status: str = "status") -> Column:
    return F.when(F.col(status) >= 500, "5xx_Server_Error").otherwise("4xx_Client_Error")


def _class_counts(df: DataFrame, size: str, ts: str) -> DataFrame:
    rows, win = _window(df.where(F.col("status") >= 400), size, ts)
    return rows.groupBy(win, error_type().alias("error_type")).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.max("request").alias("sample_uri"),
        F.max("http_user_agent").alias("sample_user_agent"),
    )


def error_class_share(
    df: DataFrame, size: str = "30 seconds", more_than: int = 0, ts: str = "event_time"
) -> DataFrame:
    """Errors per class and window with each class's share of the window's
    errors (percent, unrounded) and sample request line and agent.

    Shares are computed before the ``more_than`` filter, so with
    ``more_than=5`` (the alert setting) kept shares may sum to less than 100.
    On a stream the class counts are aggregated a second time per window,
    since analytic windows are not allowed on streams.
    """
    counts = _class_counts(df, size, ts)
    if df.isStreaming:
        per_window = counts.groupBy(F.col("window")).agg(
            F.collect_list(F.struct("error_type", "error_count", "sample_uri", "sample_user_agent")).alias("c"),
            F.sum("error_count").alias("window_errors"),
        )
        counts = per_window.select("window", "window_errors", F.inline("c"))
    else:
        counts = counts.withColumn("window_errors", F.sum("error_count").over(Window.partitionBy("window")))
    share = F.col("error_count").cast("double") * F.lit(100.0) / F.col("window_errors").cast("double")
    return counts.where(F.col("error_count") > more_than).select(
        *_bounds(),
        "error_type",
        "error_count",
        share.alias("error_rate"),
        "sample_uri",
        "sample_user_agent",
    )


def error_class_alerts(df: DataFrame, size: str = "30 seconds", ts: str = "event_time") -> DataFrame:
    """Error classes with more than five failures in a window."""
    return error_class_share(df, size, more_than=5, ts=ts)


def address_windows(
    df: DataFrame, size: str = "2 minutes", at_least: int = 10, ts: str = "event_time"
) -> DataFrame:
    """Requests and bytes per window and address, kept from ``at_least``."""
    rows, win = _window(df, size, ts)
    agg = rows.groupBy(win, F.col("remote_addr").alias("top_item")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("body_bytes_sent").cast("bigint").alias("total_bytes"),
    )
    return agg.where(F.col("request_count") >= at_least).select(
        *_bounds(),
        F.lit("TOP_IP").alias("analysis_type"),
        "top_item",
        "request_count",
        "total_bytes",
        F.lit(1).cast("bigint").alias("unique_ips"),
    )


def top_ips_windowed(
    df: DataFrame,
    size: str = "2 minutes",
    at_least: int = 10,
    k: int = 5,
    scope: str = "window",
    ts: str = "event_time",
) -> DataFrame:
    """The ``k`` busiest addresses (at least ``at_least`` requests).

    ``scope='window'`` ranks within each window; ties go to the smaller
    address.  ``scope='global'`` ranks all (window, address) pairs together,
    ties by window start then address.  The per-window rank is a
    ``row_number`` filter, which Spark turns into a partial top-k before the
    shuffle.
    """
    if df.isStreaming and scope != "global":
        return _top_per_window_stream(df, size, at_least, k, ts)
    pairs = address_windows(df, size, at_least, ts)
    if scope == "global":
        return top_ips_all_windows_of(pairs, k)
    order = Window.partitionBy("window_start").orderBy(F.col("request_count").desc(), F.col("top_item").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).drop("rank")


def _top_per_window_stream(df: DataFrame, size: str, at_least: int, k: int, ts: str, buckets: int = 256) -> DataFrame:
    """Per-window top-k on a stream, where analytic windows are not allowed.

    The (window, address) counts are dealt to ``buckets`` by a hash of the
    address.  Each bucket keeps its first ``k`` by (negated count, address),
    and the window's first ``k`` are chosen from those, so no state row holds
    all addresses of a window.  All aggregations run in append mode: each
    window is emitted once, after the watermark closes it.
    """
    rows, win = _window(df, size, ts)
    counts = rows.groupBy(win, F.col("remote_addr").alias("top_item")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("body_bytes_sent").cast("bigint").alias("total_bytes"),
    )
    entries = F.struct((-F.col("request_count")).alias("neg"), "top_item", "request_count", "total_bytes")
    bucket = F.pmod(F.xxhash64("top_item"), F.lit(buckets)).alias("bucket")
    first = lambda items: F.slice(F.sort_array(items), 1, k)
    per_bucket = counts.where(F.col("request_count") >= at_least).groupBy("window", bucket)
    per_bucket = per_bucket.agg(first(F.collect_list(entries)).alias("items"))
    per_window = per_bucket.groupBy("window").agg(first(F.flatten(F.collect_list("items"))).alias("items"))
    top = per_window.select("window", F.inline("items"))
    return top.select(
        *_bounds(),
        F.lit("TOP_IP").alias("analysis_type"),
        "top_item",
        "request_count",
        "total_bytes",
        F.lit(1).cast("bigint").alias("unique_ips"),
    )


def top_ips_all_windows_of(pairs: DataFrame, k: int = 5) -> DataFrame:
    return pairs.orderBy(
        F.col("request_count").desc(), F.col("window_start").asc(), F.col("top_item").asc()
    ).limit(k)


def top_ips_all_windows(
    df: DataFrame, size: str = "2 minutes", at_least: int = 10, k: int = 5, ts: str = "event_time"
) -> DataFrame:
    """The ``k`` busiest (window, address) pairs over all windows together."""
    return top_ips_windowed(df, size, at_least, k, scope="global", ts=ts)


# --- DuckDB statements of the same results, used as test oracles. ----------
# They read the ``topic_messages`` view through the decoding statement.


def _with_decoded(body: str) -> str:
    from accesslens.sources.topic import DECODE_TOPIC_MESSAGES_SQL

    return f"WITH decoded AS ({DECODE_TOPIC_MESSAGES_SQL})\n{body}"


def _w(seconds: int) -> str:
    us = seconds * 1_000_000
    start = f"make_timestamp(CAST(floor(epoch_us(event_time) / {us}) AS BIGINT) * {us})"
    end = f"make_timestamp(CAST(floor(epoch_us(event_time) / {us}) AS BIGINT) * {us} + {us})"
    return f"{start} AS window_start, {end} AS window_end"


STATUS_BREAKDOWN_SQL = _with_decoded(
    f"""
SELECT {_w(60)}, status AS status_code, count(*) AS request_count, CAST(sum(body_bytes_sent) AS BIGINT) AS total_bytes,
       avg(body_bytes_sent) AS avg_bytes, max(http_user_agent) AS top_user_agent
FROM decoded GROUP BY 1, 2, status
"""
)

_CLASSES_SQL = _with_decoded(
    f"""
, e AS (
  SELECT {_w(30)}, CASE WHEN status >= 500 THEN '5xx_Server_Error' ELSE '4xx_Client_Error' END AS error_type,
         request, http_user_agent
  FROM decoded WHERE status >= 400)
, g AS (
  SELECT window_start, window_end, error_type, count(*) AS error_count, max(request) AS sample_uri,
         max(http_user_agent) AS sample_user_agent
  FROM e GROUP BY window_start, window_end, error_type)
, s AS (
  SELECT *, 100.0 * error_count / sum(error_count) OVER (PARTITION BY window_start) AS error_rate FROM g)
"""
)

ERROR_CLASS_SHARE_SQL = f"""{_CLASSES_SQL}
SELECT window_start, window_end, error_type, error_count, error_rate, sample_uri, sample_user_agent
FROM s WHERE error_count > 0
"""

ERROR_CLASS_ALERTS_SQL = f"""{_CLASSES_SQL}
SELECT window_start, window_end, error_type, error_count, error_rate, sample_uri, sample_user_agent
FROM s WHERE error_count > 5
"""

_ADDRESS_WINDOWS_SQL = _with_decoded(
    f"""
, a AS (
  SELECT {_w(120)}, remote_addr AS top_item, count(*) AS request_count, CAST(sum(body_bytes_sent) AS BIGINT) AS total_bytes
  FROM decoded GROUP BY 1, 2, remote_addr HAVING count(*) >= 10)
"""
)

TOP_IPS_WINDOWED_SQL = f"""{_ADDRESS_WINDOWS_SQL}
SELECT window_start, window_end, 'TOP_IP' AS analysis_type, top_item, request_count, total_bytes,
       CAST(1 AS BIGINT) AS unique_ips
FROM a QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY request_count DESC, top_item) <= 5
"""

TOP_IPS_ALL_WINDOWS_SQL = f"""{_ADDRESS_WINDOWS_SQL}
SELECT window_start, window_end, 'TOP_IP' AS analysis_type, top_item, request_count, total_bytes,
       CAST(1 AS BIGINT) AS unique_ips
FROM a ORDER BY request_count DESC, window_start, top_item LIMIT 5
"""
