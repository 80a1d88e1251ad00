"""Ingest delay and late rows.

``ingest_lag`` measures how far ingest trails event time.  ``late_arrivals``
lists the rows a live windowed stream drops as too late: with rows arriving
in ingest order, a row's watermark is the greatest event time seen strictly
before it, minus the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.columns import count_where
from accesslens.operators.quantiles import exact_percentile


def ingest_lag(df: DataFrame, limit_ms: float = 2000.0, size: str = "1 minute") -> DataFrame:
    """Per window of ingest time: rows, maximum and p99 delay from event
    time to ingest (ms), rows over the limit, and whether the window stays
    within it.  Negative delays mean the event clock ran ahead.

    Lags have microsecond resolution, so a busy minute holds nearly as many
    distinct values as rows; the exact p99 comes from
    :func:`accesslens.operators.quantiles.exact_percentile`, whose per-group
    state is a fixed-size sketch plus a small bracket of candidate rows.
    """
    w = F.window("log_timestamp", size)
    rows = df.where(F.col("time_local").isNotNull()).select(
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        ((F.unix_micros("log_timestamp") - F.unix_micros("time_local")) / F.lit(1000.0)).alias("lag_ms"),
    )
    agg = rows.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lag_ms").alias("max_lag_ms"),
        count_where(F.col("lag_ms") > limit_ms).alias("over_limit"),
    )
    p99 = exact_percentile(rows, ["window_start"], "lag_ms", 0.99, name="p99_lag_ms")
    return agg.join(p99, "window_start").select(
        "window_start",
        "window_end",
        "rows",
        "max_lag_ms",
        "p99_lag_ms",
        "over_limit",
        (F.col("max_lag_ms") <= limit_ms).alias("within_limit"),
    )


def late_arrivals(
    df: DataFrame, delay_seconds: int = 5, size_seconds: int = 60, bucket_seconds: int = 60, with_own: bool = False
) -> DataFrame:
    """Rows a windowed stream with this watermark delay drops as too late.

    ``with_own`` also lets rows of the same ingest instant move the watermark,
    which gives the rows that a stream *may* drop, however it is cut into batches.

    All rows ingested at the same instant see the same watermark: the
    greatest event time ingested strictly earlier, minus the delay.  So the
    running maximum is computed over distinct ingest instants, never over raw
    rows:

    1. the greatest event time per ingest instant (partial aggregation
       collapses a hot instant to one row before the shuffle);
    2. the greatest per ingest bucket and a running maximum over buckets,
       itself in two levels (buckets within a day, then days), so each
       window holds at most a day of buckets or one row per day;
    3. a running maximum over the instants inside each bucket (bounded by the
       clock resolution, not by the number of rows);
    4. each row joins its instant's watermark; adaptive execution splits a
       skewed instant on the row side, the instant side holds one row per key.
    """
    bucket_us = bucket_seconds * 1_000_000
    instants = df.groupBy("log_timestamp").agg(F.max("time_local").alias("_instant_max"))
    instants = instants.withColumn("_bucket", F.floor(F.unix_micros("log_timestamp") / F.lit(bucket_us)))
    buckets = instants.groupBy("_bucket").agg(F.max("_instant_max").alias("_bucket_max"))
    buckets = buckets.withColumn("_day", F.floor(F.col("_bucket") * F.lit(bucket_seconds) / F.lit(86_400)))
    # Running maximum over buckets in two levels: within each day, then over
    # the per-day maxima, so no window sees more than a day of buckets or
    # more than one row per day.
    earlier = Window.unboundedPreceding
    days = buckets.groupBy("_day").agg(F.max("_bucket_max").alias("_day_max"))
    before_day = days.select(
        F.col("_day").alias("_d"),
        F.max("_day_max").over(Window.orderBy("_day").rowsBetween(earlier, -1)).alias("_before_day"),
    )
    in_day = Window.partitionBy("_day").orderBy("_bucket").rowsBetween(earlier, -1)
    within = buckets.withColumn("_before_in_day", F.max("_bucket_max").over(in_day))
    before_bucket = within.join(before_day, within["_day"] == before_day["_d"], "left").select(
        F.col("_bucket").alias("_b"), F.greatest("_before_in_day", "_before_day").alias("_prior")
    )
    inside = Window.partitionBy("_bucket").orderBy("log_timestamp").rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    seen = instants.withColumn("_inside", F.max("_instant_max").over(inside))
    marks = seen.join(before_bucket, seen["_bucket"] == before_bucket["_b"], "left").select(
        F.col("log_timestamp").alias("_ingest"),
        F.timestamp_micros(
            F.unix_micros(F.greatest("_inside", "_prior")) - F.lit(delay_seconds * 1_000_000)
        ).alias("watermark"),
    )
    size_us = size_seconds * 1_000_000
    start_us = F.floor(F.unix_micros("time_local") / F.lit(size_us)) * F.lit(size_us)
    rows = df.where(F.col("time_local").isNotNull()).select("log_id", "time_local", "log_timestamp")
    joined = rows.join(marks, rows["log_timestamp"] == marks["_ingest"], "inner")
    late = F.col("watermark").isNotNull() & ((start_us + F.lit(size_us)) <= F.unix_micros("watermark"))
    return joined.where(late).select(
        "log_id",
        "time_local",
        "log_timestamp",
        F.timestamp_micros(start_us.cast("bigint")).alias("window_start"),
        "watermark",
    )


# --- DuckDB statements of the same results, used as test oracles. ----------

INGEST_LAG_SQL = """
WITH l AS (
  SELECT log_timestamp, (epoch_us(log_timestamp) - epoch_us(time_local)) / 1000.0 AS lag_ms
  FROM access_log WHERE time_local IS NOT NULL)
SELECT make_timestamp(CAST(floor(epoch_us(log_timestamp) / 60000000) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(log_timestamp) / 60000000) AS BIGINT) * 60000000 + 60000000) AS window_end,
       count(*) AS rows, max(lag_ms) AS max_lag_ms, quantile_cont(lag_ms, 0.99) AS p99_lag_ms,
       count(*) FILTER (WHERE lag_ms > 2000) AS over_limit, max(lag_ms) <= 2000 AS within_limit
FROM l GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT log_id, time_local, log_timestamp,
         max(epoch_us(time_local)) OVER (ORDER BY epoch_us(log_timestamp)
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM access_log)
SELECT log_id, timezone('UTC', time_local) AS time_local, timezone('UTC', log_timestamp) AS log_timestamp,
       make_timestamp(CAST(floor(epoch_us(time_local) / 60000000) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(seen - 5000000) AS watermark
FROM r
WHERE time_local IS NOT NULL AND seen IS NOT NULL
  AND CAST(floor(epoch_us(time_local) / 60000000) AS BIGINT) * 60000000 + 60000000 <= seen - 5000000
"""
