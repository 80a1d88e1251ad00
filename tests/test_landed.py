"""The shared access table, replays, live panels and stored summaries, against SQL and across restarts."""

from __future__ import annotations

import datetime as dt
import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from accesslens.operators import metrics, summaries, upkeep
from accesslens.plans import history, landed, reports, storage
from accesslens.sources.tables import read_table
from accesslens.streaming import panels
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_history_of_all_paths(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert assert_same_rows(landed.landed_traffic_history_job(spark, folder), duck(folder), landed.LANDED_TRAFFIC_HISTORY_SQL)


def _grow(spark, warehouse: str, table: str, folder: Path, part: int, parts: int, order: str) -> None:
    """Add one part of a table's rows to the folder ``table`` of a growing warehouse."""
    rows = read_table(spark, warehouse, table)
    ranked = rows.orderBy(order).toPandas()
    size = -(-len(ranked) // parts)
    some = spark.createDataFrame(ranked.iloc[part * size : (part + 1) * size], rows.schema)
    made = folder.parent / f"{table}-{part}"
    some.coalesce(1).write.parquet(str(made))
    (folder / f"{table}.parquet").mkdir(exist_ok=True)
    for file in made.glob("*.parquet"):
        shutil.copy(file, folder / f"{table}.parquet" / f"part-{part}.parquet")


def test_each_path_resumes_without_touching_the_others(spark, sf0001, tmp_path):
    growing, table, quarantine = tmp_path / "in", str(tmp_path / "t"), str(tmp_path / "q")
    growing.mkdir()
    for part in range(2):
        for name, order in (("raw_lines", "line_id"), ("topic_messages", "msg_id")):
            _grow(spark, sf0001, name, growing, part, 2, order)
        for source in ("file", "topic", "file"):
            landed.land_source(spark, str(growing), source, table, str(tmp_path / "c"), quarantine).awaitTermination()
    rows = landed.landed_rows(spark, table)
    assert rows.count() == rows.select("source", "row_id").distinct().count()
    total = {name: read_table(spark, sf0001, name).count() for name in ("raw_lines", "topic_messages")}
    rejected = spark.read.parquet(quarantine)
    assert rows.count() + rejected.count() == sum(total.values())
    assert rejected.where("reason is null").count() == 0


def test_panels_across_a_restart(spark, sf0001, tmp_path):
    growing = tmp_path / "in"
    growing.mkdir()
    for part in range(3):
        _grow(spark, sf0001, "metric_samples", growing, part, 3, "ts")
        report = panels.panel_stream(read_table(spark, str(growing), "metric_samples", True))
        panels.keep_current(report, str(tmp_path / "p"), str(tmp_path / "c")).awaitTermination()
    shown = panels.current_rows(spark, report, str(tmp_path / "p"), panels.PANEL_KEYS)
    assert assert_same_rows(shown, duck(sf0001), metrics.GAUGE_PANELS_SQL)


def test_weeks_from_stored_hours(spark, sf001, tmp_path):
    got = {r["week_start"]: r for r in reports.refresh_weekly_rollup_job(spark, sf001).collect()}
    exact = duck(sf001).sql(summaries.WEEKLY_STATS_SQL).fetchall()
    assert len(got) == len(exact)
    for week, requests, visitors, size, mean, times, errors in exact:
        row, n = got[week], len(times)
        assert (row["total_requests"], row["total_bytes"]) == (requests, size)
        assert row["avg_response_time"] == pytest.approx(mean) and row["error_rate"] == pytest.approx(errors)
        assert abs(row["unique_ips"] - visitors) <= 0.05 * visitors
        low, high = math.floor(0.95 * (n - 1) - 0.01 * n), math.ceil(0.95 * (n - 1) + 0.01 * n)
        assert times[max(0, low)] <= row["p95_response_time"] <= times[min(n - 1, high)]


def test_only_hours_with_new_rows_are_renewed(spark, sf0001, tmp_path):
    access, path = read_table(spark, sf0001, "access_log"), str(tmp_path / "s")
    new = access.where("time_local >= '2026-04-30 12:00:00' and time_local < '2026-04-30 14:00:00' and log_id % 2 = 0")
    summaries.refresh_summaries(access.join(new.select("log_id"), "log_id", "left_anti"), path)
    summaries.refresh_summaries(access, path, new)
    assert spark.read.parquet(path).where("revision = 1").count() == 2
    stored = summaries.stored_summaries(spark, path)
    assert stored.agg(F.sum("total_requests")).first()[0] == access.where("time_local is not null").count()


def test_access_table_is_landed_again_only_if_the_log_changed(spark, sf0001, tmp_path):
    growing = tmp_path / "in"
    growing.mkdir()
    _grow(spark, sf0001, "access_log", growing, 0, 2, "log_id")
    first = storage.landed_access_table(spark, str(growing))
    assert storage.landed_access_table(spark, str(growing)) == first
    _grow(spark, sf0001, "access_log", growing, 1, 2, "log_id")
    second = storage.landed_access_table(spark, str(growing))
    assert second != first
    assert upkeep.read_access_table(spark, second).count() == read_table(spark, sf0001, "access_log").count()


def test_top_addresses_prune_partitions(spark, sf0001):
    plan = history.top_ips_history_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processing_date" in plan
