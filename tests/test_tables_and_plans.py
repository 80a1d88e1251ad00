"""Table writers, compaction and landing laws, and physical-plan checks."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from accesslens.operators import upkeep
from accesslens.plans import storage
from accesslens.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_append_doubles_rows_and_keeps_files(spark, tmp_path):
    warehouse = data_dir("sf0.001")
    access = read_table(spark, warehouse, "access_log")
    path = str(tmp_path / "table")
    upkeep.write_access_table(access, path)
    first = {str(p) for p in Path(path).rglob("*.parquet")}
    stamps = {p: os.stat(p).st_mtime_ns for p in first}
    upkeep.write_access_table(access, path)
    after = {str(p) for p in Path(path).rglob("*.parquet")}
    assert first <= after
    assert all(os.stat(p).st_mtime_ns == stamps[p] for p in first)
    assert upkeep.read_access_table(spark, path).count() == 2 * access.count()


def test_files_sorted_by_time_and_zstd(spark, tmp_path):
    warehouse = data_dir("sf0.01")
    path = str(tmp_path / "table")
    upkeep.write_access_table(read_table(spark, warehouse, "access_log"), path)
    files = list(Path(path).rglob("*.parquet"))
    assert files
    for f in files[:200]:
        meta = pq.ParquetFile(f).metadata
        assert meta.row_group(0).column(0).compression == "ZSTD"
        times = pq.read_table(f, columns=["time_local"]).column(0).to_pylist()
        present = [t for t in times if t is not None]
        assert present == sorted(present)


def test_daily_layout(spark, tmp_path):
    warehouse = data_dir("sf0.001")
    path = str(tmp_path / "daily")
    upkeep.write_access_table(read_table(spark, warehouse, "access_log"), path, layout="daily")
    dirs = {p.name.split("=")[0] for p in Path(path).iterdir() if p.is_dir()}
    assert dirs == {"processing_date"}
    table = spark.read.parquet(path)
    assert "processing_hour" in table.columns
    assert table.count() == read_table(spark, warehouse, "access_log").count()


def test_compaction_laws(spark, tmp_path):
    warehouse = data_dir("sf0.01")
    src = str(tmp_path / "src")
    access = read_table(spark, warehouse, "access_log")
    upkeep.write_access_table(access, src)
    upkeep.write_access_table(access, src)
    dst = str(tmp_path / "dst")
    target = 4096
    report = upkeep.compact_table(spark, src, dst, "2026-04-30 23:59:59", keep_days=90, target_bytes=target)
    before = upkeep.partition_inventory(upkeep.file_inventory(upkeep.read_access_table(spark, src)))
    after = upkeep.partition_inventory(upkeep.file_inventory(upkeep.read_access_table(spark, dst)))
    joined = after.alias("a").join(
        before.alias("b"),
        on=[F.col("a.processing_date").eqNullSafe(F.col("b.processing_date")),
            F.col("a.processing_hour").eqNullSafe(F.col("b.processing_hour"))],
    )
    assert joined.where(F.col("a.files") > F.col("b.files")).count() == 0
    assert joined.where(F.col("a.rows") != F.col("b.rows")).count() == 0
    small = upkeep.file_inventory(upkeep.read_access_table(spark, dst)).where(F.col("file_bytes") < target / 4)
    assert small.groupBy("processing_date", "processing_hour").count().where(F.col("count") > 1).count() == 0
    expired = report.agg(F.sum("expired_rows")).first()[0]
    kept = upkeep.read_access_table(spark, dst).count()
    assert kept + expired == 2 * access.count()


def test_day_scan_prunes_partitions_and_pushes_filters(spark):
    warehouse = data_dir("sf0.001")
    table = upkeep.read_access_table(spark, storage.landed_access_table(spark, warehouse))
    plan = _plan(upkeep.day_error_listing(table, "2026-04-30"))
    assert "PartitionFilters: [isnotnull(processing_date" in plan
    assert "GreaterThanOrEqual(status,400)" in plan
    count_plan = _plan(upkeep.day_request_count(table, "2026-04-30"))
    assert "(processing_date" in count_plan and "2026-04-30" in count_plan


def test_history_scans_read_only_needed_columns(spark):
    from accesslens.plans import history

    warehouse = data_dir("sf0.001")
    plan = _plan(history.top_ips_history_job(spark, warehouse))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "time_local" in read_schema and "remote_addr" in read_schema and "http_user_agent" not in read_schema


def test_rollup_refresh_replaces_only_new_dates(spark, tmp_path):
    from accesslens.operators import rollups

    warehouse = data_dir("sf0.01")
    access = read_table(spark, warehouse, "access_log")
    path = str(tmp_path / "hourly")
    rollups.refresh_rollup(rollups.hourly_stats(access), path, "processing_date")
    before = spark.read.parquet(path).where(F.col("processing_date") != F.lit("2026-04-30")).orderBy("hour_bucket")
    expected_other = [tuple(r) for r in before.collect()]
    one_day = access.where(F.col("time_local") >= F.lit("2026-04-30 12:00:00").cast("timestamp"))
    rollups.refresh_rollup(rollups.hourly_stats(one_day), path, "processing_date")
    table = spark.read.parquet(path)
    other = table.where(F.col("processing_date") != F.lit("2026-04-30")).orderBy("hour_bucket")
    assert [tuple(r) for r in other.collect()] == expected_other
    day = table.where(F.col("processing_date") == F.lit("2026-04-30"))
    assert day.agg(F.min(F.hour("hour_bucket"))).first()[0] == 12


def test_scan_access_table_and_retention(spark):
    warehouse = data_dir("sf0.01")
    path = storage.landed_access_table(spark, warehouse)
    scan = upkeep.scan_access_table(spark, path, day="2026-04-30", min_status=500, columns=["log_id", "status"])
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(processing_date" in plan and "GreaterThanOrEqual(status,500)" in plan
    assert scan.columns == ["log_id", "status"]
    assert scan.where(F.col("status") < 500).count() == 0
    table = upkeep.read_access_table(spark, path)
    kept = upkeep.apply_retention(table, "2026-04-30 23:59:59", keep_days=30)
    expired = upkeep.retention_expiry_report(read_table(spark, warehouse, "access_log"), "2026-04-30 23:59:59", 30)
    assert kept.count() + expired.agg(F.sum("expired_rows")).first()[0] == table.count()


def test_inventory_laws(spark):
    warehouse = data_dir("sf0.01")
    table = upkeep.read_access_table(spark, storage.landed_access_table(spark, warehouse))
    files = upkeep.file_inventory(table)
    parts = upkeep.partition_inventory(files)
    assert files.agg(F.sum("rows")).first()[0] == table.count() == read_table(spark, warehouse, "access_log").count()
    assert files.where(F.col("file_bytes") <= 0).count() == 0
    assert parts.where((F.col("files") < 1) | (F.col("total_bytes") <= 0)).count() == 0
    hour_start = F.timestamp_micros(
        (F.unix_date("processing_date").cast("bigint") * 86400 + F.col("processing_hour") * 3600) * 1_000_000
    )
    outside = files.where(F.col("processing_date").isNotNull()).where(
        (F.col("min_time") < hour_start) | (F.col("max_time") >= hour_start + F.expr("INTERVAL 1 HOUR"))
    )
    assert outside.count() == 0
    by_time = (
        read_table(spark, warehouse, "access_log")
        .groupBy(F.to_date(F.col("time_local")).alias("d"), F.hour("time_local").alias("h"))
        .count()
    )
    assert parts.count() == by_time.count()


def test_request_fields_are_added_after_rows_are_moved(spark, sf0001, tmp_path, monkeypatch):
    given, derive = [], upkeep.access_table_rows
    monkeypatch.setattr(upkeep, "access_table_rows", lambda df: given.append(df) or derive(df))
    access = read_table(spark, sf0001, "access_log")
    upkeep.write_access_table(access, str(tmp_path / "access"))
    assert given[0].columns == access.columns
    assert given[0]._jdf.queryExecution().logical().nodeName() == "RepartitionByExpression"
    assert upkeep.read_access_table(spark, str(tmp_path / "access")).exceptAll(derive(access)).count() == 0
