"""Dashboard metric queries over a long table of scraped samples.

A sample is ``(metric, job, instance, name, ts, value)``; a series is a
metric plus ``(job, instance, name)``, where a NULL name is one value.
Steps and spans are UTC epoch-aligned, half-open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["job", "instance", "name"]


def latest_samples(samples: DataFrame, step: str = "1 minute", further: list[str] | None = None) -> DataFrame:
    """Latest sample of each series per step, in batch or on a stream; ``further`` columns also part series."""
    keys = [*(further or []), *SERIES]
    agg = samples.groupBy(F.window("ts", step).alias("window"), *keys).agg(F.max(F.struct("ts", "value")).alias("last"))
    names = [*(further or []), F.col("window.start").alias("window_start"), *SERIES]
    return agg.select(*names, F.col("last.ts").alias("ts"), F.col("last.value").alias("value"))


def gauge_series(samples: DataFrame, metric: str = "container_memory_usage_bytes", step: str = "1 minute") -> DataFrame:
    """Latest sample of each series per step (the largest value when several
    share the latest time).  Steps without samples are absent."""
    return latest_samples(samples.where(F.col("metric") == metric), step)


def services_up(samples: DataFrame, step: str = "1 minute") -> DataFrame:
    """Sum of each ``up`` series' latest value per step, with the panel state:
    red below 1, yellow from 1, green from 2."""
    latest = gauge_series(samples, "up", step)
    agg = latest.groupBy("window_start").agg(F.sum("value").alias("services_up"))
    state = F.when(F.col("services_up") < 1, "red").when(F.col("services_up") < 2, "yellow").otherwise("green")
    return agg.select("window_start", "services_up", state.alias("state"))


def counter_rate(
    samples: DataFrame,
    metric: str = "container_cpu_usage_seconds_total",
    span: str = "5 minutes",
    step: str = "1 minute",
    scale: float = 100.0,
) -> DataFrame:
    """Per-second growth of a counter over trailing spans, times ``scale``.

    Each sample first gets its increase over the series' previous sample
    (the new value itself after a reset) with ``lag`` over the series,
    ordered by time.  A sample's increase belongs to a span only when its
    predecessor lies in the same span, so summing over the sliding window
    counts exactly the consecutive pairs inside it.  The ``lag`` partitions
    by series; a series holds one sample per scrape interval, so its size is
    bounded by its time span.
    """
    rows = samples.where(F.col("metric") == metric).select(*SERIES, "ts", "value")
    order = Window.partitionBy(*SERIES).orderBy("ts", "value")
    prev_value = F.lag("value").over(order)
    prev_ts = F.lag("ts").over(order)
    steps = rows.select(
        *SERIES,
        "ts",
        prev_ts.alias("prev_ts"),
        F.when(F.col("value") >= prev_value, F.col("value") - prev_value).otherwise(F.col("value")).alias("inc"),
    )
    windowed = steps.withColumn("w", F.window("ts", span, step))
    agg = windowed.groupBy("w", *SERIES).agg(
        F.sum(F.when(F.col("prev_ts") >= F.col("w.start"), F.col("inc")).otherwise(F.lit(0.0))).alias("increase"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    # At least two distinct sample times is the same as first < last.
    return agg.where(F.col("first_ts") < F.col("last_ts")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *SERIES,
        (F.col("increase") / seconds * F.lit(scale)).alias("rate"),
    )


# --- DuckDB statements of the same results, used as test oracles. ----------


def _latest_sql(metric: str) -> str:
    return f"""
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS window_start, job, instance, name,
       timezone('UTC', max(ts)) AS ts, arg_max(value, (epoch_us(ts), value)) AS value
FROM metric_samples WHERE metric = '{metric}' GROUP BY 1, job, instance, name
"""


GAUGE_SERIES_SQL = _latest_sql("container_memory_usage_bytes")

SERVICES_UP_SQL = f"""
SELECT window_start, sum(value) AS services_up,
       CASE WHEN sum(value) < 1 THEN 'red' WHEN sum(value) < 2 THEN 'yellow' ELSE 'green' END AS state
FROM ({_latest_sql('up')}) GROUP BY window_start
"""

COUNTER_RATE_SQL = """
WITH s AS (
  SELECT job, instance, name, epoch_us(ts) AS t, value,
         lag(epoch_us(ts)) OVER (PARTITION BY job, instance, name ORDER BY ts, value) AS prev_t,
         lag(value) OVER (PARTITION BY job, instance, name ORDER BY ts, value) AS prev_v
  FROM metric_samples WHERE metric = 'container_cpu_usage_seconds_total'),
w AS (
  SELECT s.*, (CAST(floor(t / 60000000) AS BIGINT) - k) * 60000000 AS ws
  FROM s, range(0, 5) AS r(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, job, instance, name,
       sum(CASE WHEN prev_t >= ws THEN CASE WHEN value >= prev_v THEN value - prev_v ELSE value END ELSE 0 END)
         / ((max(t) - min(t)) / 1e6) * 100 AS rate
FROM w GROUP BY ws, job, instance, name HAVING count(DISTINCT t) >= 2
"""

GAUGE_PANELS_SQL = """
SELECT metric, time_bucket(INTERVAL 1 MINUTE, timezone('UTC', ts)) AS window_start, job, instance, name,
       timezone('UTC', max(ts)) AS ts, arg_max(value, (ts, value)) AS value
FROM metric_samples WHERE metric IN ('up', 'container_memory_usage_bytes') GROUP BY ALL
"""
