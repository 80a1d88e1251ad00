"""Checks without an SQL statement: injected anomalies are found, and the
laws that tie outputs together hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from accesslens.operators import anomaly, windows
from accesslens.operators.conform import conform_access_log
from accesslens.plans import traffic
from accesslens.sources.tables import read_table
from tests.conftest import data_dir


def test_injected_bursts_are_flagged(spark):
    warehouse = data_dir("sf0.01")
    logs = conform_access_log(read_table(spark, warehouse, "access_log"))
    # Made up for the test: three clients, each sending 400 failing requests
    # to 300 pages within one minute at a quiet time.
    start = dt.datetime(2026, 2, 15, 3, 0, tzinfo=dt.timezone.utc)
    injected = (
        spark.range(3 * 400)
        .select(
            (F.col("id") + F.lit(10**12)).alias("log_id"),
            F.timestamp_micros(F.lit(int(start.timestamp() * 1e6)) + F.col("id") * 1000).alias("ts"),
            F.concat(F.lit("203.0.113."), (F.col("id") % 3).cast("string")).alias("client_ip"),
            F.lit("GET /x HTTP/1.1").alias("request"),
            F.lit("GET").alias("method"),
            F.concat(F.lit("/p"), (F.col("id") % 300).cast("string")).alias("uri"),
            F.lit("HTTP/1.1").alias("protocol"),
            F.lit(503).alias("status"),
        )
    )
    combined = logs.unionByName(injected, allowMissingColumns=True)
    scored = anomaly.learned_anomaly_scoring(combined)
    flagged = scored.where(F.col("client_ip").startswith("203.0.113.")).select("is_anomaly").collect()
    assert len(flagged) == 3 and all(r.is_anomaly for r in flagged)
    share = scored.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert share < 0.05


def test_approx_visitors_within_bounds(spark):
    warehouse = data_dir("sf0.01")
    approx = traffic.approx_unique_visitors_job(spark, warehouse)
    exact = traffic.traffic_overview_job(spark, warehouse).select("window_start", "unique_visitors")
    joined = approx.join(exact, "window_start")
    err = F.abs(F.col("approx_unique_visitors") - F.col("unique_visitors")) / F.col("unique_visitors")
    assert joined.where((F.col("unique_visitors") < 100) & (err > 0)).count() == 0
    assert joined.where(err > 0.15).count() == 0


def test_approx_percentiles_within_rank_error(spark):
    warehouse = data_dir("sf0.01")
    logs = conform_access_log(read_table(spark, warehouse, "access_log"))
    approx = windows.approx_latency_percentiles(logs)
    exact_lists = (
        logs.where(F.col("ts").isNotNull() & F.col("latency_ms").isNotNull())
        .groupBy(F.window("ts", "2 minutes").start.alias("window_start"), "uri")
        .agg(F.sort_array(F.collect_list("latency_ms")).alias("v"))
    )
    rows = approx.join(exact_lists, ["window_start", "uri"], "left").collect()
    for r in rows:
        if r.v is None:
            assert r.p50_response_time is None
            continue
        n = len(r.v)
        for p, got in [(0.5, r.p50_response_time), (0.95, r.p95_response_time), (0.99, r.p99_response_time)]:
            lo = max(0, int((p * (n - 1) - 0.01 * n) // 1))
            hi = min(n - 1, -int(-(p * (n - 1) + 0.01 * n) // 1))
            assert r.v[lo] <= got <= r.v[hi]
