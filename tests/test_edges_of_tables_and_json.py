"""Replaced tables, many slices, ties in rounding, pushed-down dates and JSON with trailing text.

The rows and messages are made up for these tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json

import pytest
from pyspark.sql import functions as F

from accesslens.operators import history, upkeep
from accesslens.plans import storage
from accesslens.schema import ACCESS_LOG
from accesslens.sources.tables import read_table

NOON = dt.datetime(2026, 4, 30, 12, tzinfo=dt.timezone.utc)


def access_rows(spark, rows: list[dict]):
    """Access rows with the given fields; the others are null."""
    full = [tuple({"log_id": i, "log_timestamp": NOON, "request": "GET /a HTTP/1.1"} | row for row in [row]) for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r[0].get(f.name) for f in ACCESS_LOG.fields) for r in full], ACCESS_LOG)


def test_a_replaced_log_is_seen_by_every_table_job(spark, tmp_path):
    counts = []
    for n in (3, 5):
        access_rows(spark, [{"time_local": NOON, "status": 500}] * n).write.mode("overwrite").parquet(f"{tmp_path}/access_log.parquet")
        day = storage.day_request_count_job(spark, str(tmp_path)).first()
        files = storage.file_inventory_job(spark, str(tmp_path)).agg(F.sum("rows")).first()[0]
        parts = storage.partition_inventory_job(spark, str(tmp_path)).agg(F.sum("rows")).first()[0]
        compacted = storage.compact_with_retention_job(spark, str(tmp_path)).count()
        listed = storage.day_error_listing_job(spark, str(tmp_path)).count()
        counts.append((n in tuple(day), files, parts, compacted, listed))
    assert counts == [(True, 3, 3, 3, 3), (True, 5, 5, 5, 5)]


def test_compaction_cuts_a_partition_into_more_than_256_slices(spark, tmp_path):
    second = dt.timedelta(seconds=1)
    rows = [{"time_local": NOON + i * second} for i in range(900)] + [{"time_local": None}] * 900
    src, dst = f"{tmp_path}/src", f"{tmp_path}/dst"
    table = upkeep.access_table_rows(access_rows(spark, rows))
    table.repartition(450).write.partitionBy(*upkeep.HOURLY_LAYOUT).parquet(src)
    upkeep.compact_table(spark, src, dst, "2026-04-30 23:59:59", target_bytes=16)
    after = upkeep.partition_inventory(upkeep.file_inventory(upkeep.read_access_table(spark, dst))).collect()
    assert sorted(r["rows"] for r in after) == [900, 900]
    assert all(r["files"] > 200 for r in after) and max(r["files"] for r in after) > 256


def test_percentiles_round_ties_up(spark):
    # Ten requests: mean 0.0285, median 0.0285; the 95th percentile lies between the last two.
    times = [0.028, 0.029] * 5
    other = [7.3975] * 10
    rows = [{"time_local": NOON, "request": f"GET {path} HTTP/1.1", "request_time": t} for path, ts in (("/a", times), ("/b", other)) for t in ts]
    got = {r["endpoint"]: r for r in history.endpoint_percentiles(access_rows(spark, rows)).collect()}
    assert (got["/a"]["avg_time"], got["/a"]["p50"], got["/a"]["p95"]) == (0.029, 0.029, 0.029)
    assert {got["/b"][c] for c in ("avg_time", "p50", "p95", "p99", "max_time")} == {7.398}


@pytest.mark.parametrize("report", [history.top_ips, history.status_distribution, history.hourly_error_rate, history.endpoint_percentiles])
def test_look_back_reaches_the_scan(spark, sf0001, report):
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        report(read_table(spark, sf0001, "access_log")).explain("formatted")
    assert "GreaterThanOrEqual(time_local," in shown.getvalue()


TRAILING = [" trailing", "{}", ",{}", "]", "}", "],[", '},"w":{']
