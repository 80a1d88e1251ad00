"""Access-table storage: write, pruned reads, inventories, compaction,
retention and the error-log table.

The access table is ZSTD Parquet partitioned by ``processing_date`` and
``processing_hour`` (the UTC date and hour of ``time_local``), rows sorted
by time within files so row-group statistics skip data on time filters.
Writers only ever add files; compaction writes a new location.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.columns import utc_date
from accesslens.operators.conform import derive_request_fields
from accesslens.operators.history import as_of_instant, timestamp_literal
from accesslens.schema import ACCESS_LOG

HOURLY_LAYOUT = ["processing_date", "processing_hour"]
DAILY_LAYOUT = ["processing_date"]

ACCESS_TABLE = T.StructType(
    list(ACCESS_LOG.fields)
    + [
        T.StructField("method", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("processing_hour", T.IntegerType()),
    ]
)


def access_table_rows(access_log: DataFrame) -> DataFrame:
    """Landed access rows plus request fields and partition values."""
    return derive_request_fields(access_log)


TARGET_FILE_BYTES = 128 * 1024 * 1024

#: Source bytes that a task sorts: in memory, rows take about ten times as much.
SORTED_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of the relations ``df`` reads, from Catalyst's leaf statistics
    (file sizes for scans).  Leaves of unknown size count as 0, so the
    estimate never exceeds what is actually read."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 2**62)


def write_tasks(spark: SparkSession, df: DataFrame | None = None, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of range partitions for a write: enough for files of about
    ``target_bytes``, and at least four per core (or the shuffle setting)."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    floor = max(shuffle, 4 * spark.sparkContext.defaultParallelism)
    if df is None:
        return floor
    by_size = -(-estimated_bytes(df) // target_bytes)
    return int(max(floor, by_size))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    sort_col: str | None = "time_local",
    mode: str = "append",
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write ZSTD Parquet partitioned by ``partition_cols``, sorted by
    ``sort_col`` within each file.

    Rows are range-partitioned on (partition columns, sort column), so one
    busy hour is split across several tasks by time instead of landing in a
    single task, and each task writes few files, each a contiguous time
    slice.  The number of ranges follows the input's estimated size (about
    ``SORTED_BYTES`` per range, which a task sorts without spilling) and is at
    least four per core, because each task opens one file per partition value
    it holds and fewer, longer tasks serialise that cost.

    ``derive`` adds columns once rows are in place, so that these are not
    moved between machines.  Partition columns that it adds must rise with
    ``sort_col``, like the date and hour of a time.
    """
    keys = [*partition_cols] + ([sort_col] if sort_col else [])
    ranges = [k for k in keys if k in df.columns]
    spread = [F.xxhash64("log_id")] if "log_id" in df.columns else []  # rows without a time are many and equal
    out = df.repartitionByRange(write_tasks(df.sparkSession, df, SORTED_BYTES), *ranges, *spread)
    out = (derive(out) if derive else out).sortWithinPartitions(*keys)
    (
        out.write.mode(mode)
        .option("compression", "zstd")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_access_table(access_log: DataFrame, path: str, layout: str = "hourly", mode: str = "append") -> None:
    """Create or append the access table at ``path``.

    ``layout='hourly'`` partitions by date and hour; ``layout='daily'`` by
    date only (the hour stays a data column).  Appending adds files and never
    touches existing ones.
    """
    cols = HOURLY_LAYOUT if layout == "hourly" else DAILY_LAYOUT
    write_partitioned(access_log, path, cols, "time_local", mode, access_table_rows)


def read_access_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ACCESS_TABLE).parquet(path)


def scan_access_table(
    spark: SparkSession,
    path: str,
    day: _dt.date | str | None = None,
    min_status: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Pruned read of the access table: the date selects partitions, the
    status bound is pushed into the Parquet scan and only ``columns`` are
    read.  Rows come back in time order when a day is given."""
    table = read_access_table(spark, path)
    if day is not None:
        day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
        table = table.where(F.col("processing_date") == F.lit(day))
    if min_status is not None:
        table = table.where(F.col("status") >= min_status)
    if columns:
        table = table.select(*columns)
    return table


def apply_retention(df: DataFrame, as_of, keep_days: int = 90, date_col: str = "processing_date") -> DataFrame:
    """Rows kept under a retention of ``keep_days``: dated on or after
    ``date(as_of) - keep_days``, or undated."""
    cutoff = retention_cutoff(as_of, keep_days)
    return df.where(F.col(date_col).isNull() | (F.col(date_col) >= F.lit(cutoff)))


def day_request_count(table: DataFrame, day: _dt.date | str) -> DataFrame:
    """Requests and errors of one day, reading only that day's partitions."""
    day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    rows = table.where(F.col("processing_date") == F.lit(day))
    return rows.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 400, F.lit(1))).alias("errors"),
    ).select(F.lit(day).alias("processing_date"), "requests", "errors")


def day_error_listing(table: DataFrame, day: _dt.date | str, min_status: int = 400) -> DataFrame:
    """One day's failed requests in time order; the date prunes partitions
    and the status filter is pushed into the Parquet scan."""
    day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    rows = table.where((F.col("processing_date") == F.lit(day)) & (F.col("status") >= min_status))
    return rows.select("log_id", "time_local", "remote_addr", "request", "status", "request_time").orderBy(
        "time_local", "log_id"
    )


def file_inventory(table: DataFrame, partition_cols: list[str] = HOURLY_LAYOUT) -> DataFrame:
    """Rows, bytes and event-time range per data file of the table.

    Reads only file metadata columns and ``time_local``; one aggregation keyed
    by file, so its size grows with the number of files, not rows.
    """
    return table.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        *partition_cols,
        F.col("_metadata.file_size").alias("file_bytes"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("time_local").alias("min_time"),
        F.max("time_local").alias("max_time"),
    ).select("file_path", *partition_cols, "rows", "file_bytes", "min_time", "max_time")


def partition_inventory(files: DataFrame, partition_cols: list[str] = HOURLY_LAYOUT) -> DataFrame:
    """Rows, files and bytes per partition, from the file inventory."""
    return files.groupBy(*partition_cols).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("file_bytes").cast("bigint").alias("total_bytes"),
    )


def retention_cutoff(as_of, keep_days: int) -> _dt.date:
    return as_of_instant(as_of).date() - _dt.timedelta(days=keep_days)


def retention_expiry_report(df: DataFrame, as_of, keep_days: int = 90, time_col: str = "time_local") -> DataFrame:
    """Rows removed per expired UTC date under a retention of ``keep_days``."""
    cutoff = retention_cutoff(as_of, keep_days)
    day = utc_date(time_col)
    return (
        df.where(F.col(time_col) < timestamp_literal(str(cutoff)))
        .groupBy(day.alias("processing_date"))
        .agg(F.count(F.lit(1)).alias("expired_rows"))
    )


def compact_table(
    spark: SparkSession,
    src: str,
    dst: str,
    as_of,
    keep_days: int = 90,
    target_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Rewrite the access table at ``src`` into ``dst`` with fewer, larger
    sorted files, dropping partitions past retention.

    Each kept partition gets ``ceil(bytes / target_bytes)`` files (never more
    than it had), cut into contiguous time slices at quantiles of its event
    time, so every output file is one shuffle partition of roughly
    ``target_bytes``.  Row
    counts per kept partition are checked after the write; a mismatch raises
    before anyone switches to the new location.  Returns the expired-row
    report.
    """
    table = read_access_table(spark, src)
    kept = apply_retention(table, as_of, keep_days)
    before = partition_inventory(file_inventory(kept)).withColumn(
        "slices",
        F.least(F.col("files"), F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(float(target_bytes))))),
    )
    # Cut each partition at quantiles of its event time, so its slices hold
    # about equal numbers of rows even when traffic within the hour is
    # uneven.  The quantiles come from a fixed-size sketch per partition.
    most, total = before.agg(F.max("slices"), F.sum("slices")).first()
    steps = max(2, int(most or 1))
    grid = [i / steps for i in range(1, steps)]
    quantiles = kept.groupBy(*HOURLY_LAYOUT).agg(
        F.percentile_approx(F.unix_micros("time_local"), grid, max(10_000, 20 * steps)).alias("_q")
    )
    plan = before.join(quantiles, [before[c].eqNullSafe(quantiles[c]) for c in HOURLY_LAYOUT], "left").select(
        before["processing_date"].alias("_date"), before["processing_hour"].alias("_hour"), "slices", "_q"
    )
    cuts = F.when(
        F.col("slices") > 1,
        F.transform(
            F.sequence(F.lit(1), F.col("slices") - 1),
            lambda j: F.col("_q")[
                F.least(
                    F.greatest(F.round(j * F.lit(steps) / F.col("slices")).cast("int") - 1, F.lit(0)),
                    F.lit(steps - 2),
                )
            ],
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    partition_slices = plan.select("_date", "_hour", "slices", cuts.alias("_cuts"))
    t = F.unix_micros("time_local")
    by_time = F.size(F.filter(F.col("_cuts"), lambda c: c <= t))
    by_hash = F.pmod(F.xxhash64("log_id"), F.col("slices"))  # rows without a time
    slice_no = F.coalesce(F.when(t.isNull(), by_hash).otherwise(by_time), F.lit(0)).cast("int")
    on = F.col("processing_date").eqNullSafe(F.col("_date")) & F.col("processing_hour").eqNullSafe(F.col("_hour"))
    joined = kept.join(partition_slices, on, "left").select(*table.columns, slice_no.alias("_slice"))
    out = joined.repartitionByRange(max(1, int(total or 1)), *HOURLY_LAYOUT, "_slice").sortWithinPartitions(*HOURLY_LAYOUT, "time_local")
    out.drop("_slice").write.mode("errorifexists").option("compression", "zstd").partitionBy(*HOURLY_LAYOUT).parquet(
        dst
    )
    after = partition_inventory(file_inventory(read_access_table(spark, dst)))
    diff = before.alias("b").join(
        after.alias("a"),
        on=[F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in HOURLY_LAYOUT],
        how="full",
    ).where(~F.col("b.rows").eqNullSafe(F.col("a.rows")))
    if diff.limit(1).count():
        raise RuntimeError(f"compaction of {src} changed row counts; {dst} must not be used")
    return retention_expiry_report(table, as_of, keep_days)


ERROR_LOG_LAYOUT = ["processing_date", "log_level"]


def error_log_rows(error_log: DataFrame) -> DataFrame:
    """Error-log entries with ``processing_date``: the UTC date of
    ``log_time``, or of ``log_timestamp`` when the entry has no time."""
    return error_log.withColumn("processing_date", utc_date(F.coalesce(F.col("log_time"), F.col("log_timestamp"))))


def write_error_table(error_log: DataFrame, path: str) -> None:
    """Append error-log entries partitioned by date and level; existing
    partitions are never rewritten."""
    rows = error_log_rows(error_log)
    write_partitioned(rows, path, ERROR_LOG_LAYOUT, sort_col="log_time", mode="append")


# --- DuckDB statements of the same results, used as test oracles. ----------


def _access_table_sql() -> str:
    from accesslens.operators.conform import request_fields_sql

    return f"""
SELECT log_id, timezone('UTC', time_local) AS time_local, remote_addr, remote_user, request, status, body_bytes_sent,
       http_referer, http_user_agent, http_x_forwarded_for, request_time, upstream_response_time, hostname,
       session_id, country_code, device_type, timezone('UTC', log_timestamp) AS log_timestamp,
       {request_fields_sql('request')},
       CAST(timezone('UTC', time_local) AS DATE) AS processing_date,
       CAST(hour(timezone('UTC', time_local)) AS INTEGER) AS processing_hour
FROM access_log
"""


WRITE_ACCESS_TABLE_SQL = _access_table_sql()

DAY_REQUEST_COUNT_SQL = """
SELECT DATE '2026-04-30' AS processing_date, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors
FROM access_log WHERE CAST(timezone('UTC', time_local) AS DATE) = DATE '2026-04-30'
"""

DAY_ERROR_LISTING_SQL = """
SELECT log_id, timezone('UTC', time_local) AS time_local, remote_addr, request, status, request_time
FROM access_log WHERE CAST(timezone('UTC', time_local) AS DATE) = DATE '2026-04-30' AND status >= 400
ORDER BY time_local, log_id
"""

COMPACT_WITH_RETENTION_SQL = """
SELECT log_id, timezone('UTC', time_local) AS time_local, remote_addr, request, status, body_bytes_sent, request_time,
       CAST(timezone('UTC', time_local) AS DATE) AS processing_date,
       CAST(hour(timezone('UTC', time_local)) AS INTEGER) AS processing_hour
FROM access_log
WHERE time_local IS NULL OR CAST(timezone('UTC', time_local) AS DATE) >= DATE '2026-01-30'
"""

RETENTION_EXPIRY_REPORT_SQL = """
SELECT CAST(timezone('UTC', time_local) AS DATE) AS processing_date, count(*) AS expired_rows
FROM access_log WHERE CAST(timezone('UTC', time_local) AS DATE) < DATE '2026-01-30' GROUP BY 1
"""

LAND_ERROR_LOG_SQL = """
SELECT entry_id, timezone('UTC', log_time) AS log_time, log_level, pid, tid, client_ip, message, hostname,
       timezone('UTC', log_timestamp) AS log_timestamp,
       CAST(timezone('UTC', coalesce(log_time, log_timestamp)) AS DATE) AS processing_date
FROM error_log
"""
