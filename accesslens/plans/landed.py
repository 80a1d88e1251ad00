"""One access table for log files, agent batches and topic messages.

Every path lands its rows under its own ``source`` and batch, in partitions of
date and hour, so a path that is stopped and started again replaces its last
batch and never touches the others.  What a path rejects goes to quarantine
with a reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.columns import count_where, is_error, percent, utc_date, utc_hour
from accesslens.functions.request import endpoint
from accesslens.operators.lag import late_arrivals
from accesslens.plans.ingest import BATCH_BYTES
from accesslens.plans.workspace import new_location
from accesslens.sources import access_lines, shipper, topic
from accesslens.sources.tables import is_directory, read_table
from accesslens.streaming import panels
from accesslens.streaming.landing import BATCH_COLUMN, land_stream
from accesslens.streaming.runner import topic_stream

LAYOUT = ["source", "processing_date", "processing_hour"]

#: Columns of the shared access table.
LANDED = (
    "row_id string, remote_addr string, time_local timestamp, request string, status int, body_bytes_sent bigint, "
    "http_referer string, http_user_agent string, source string, processing_date date, processing_hour int, "
    f"{BATCH_COLUMN} bigint"
)
COLUMNS = [column.split()[0] for column in LANDED.split(", ")]


def _record_id() -> Column:
    return F.concat_ws("/", "batch_id", "position")


def _rejected_records(batches: DataFrame) -> DataFrame:
    """Records that could not be typed, and batches that are no arrays."""
    records = shipper.rejected_shipper_records(batches).select(_record_id().alias("row_id"), "reason")
    broken = shipper.audit_batches(batches).where("status = 'error'")
    return records.union(broken.select(F.col("batch_id").cast("string"), "message"))


#: Per source: its table, the rows it accepts with an id, and those it rejects.
PATHS: dict[str, tuple[str, Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "file": (
        "raw_lines",
        lambda rows: access_lines.accepted_lines(rows).withColumn("row_id", F.col("line_id").cast("string")),
        lambda rows: access_lines.rejected_lines(rows).select(F.col("line_id").cast("string").alias("row_id"), "reason"),
    ),
    "agent": (
        "shipper_batches",
        lambda rows: shipper.shipper_records(rows).withColumn("row_id", _record_id()),
        _rejected_records,
    ),
    "topic": (
        "topic_messages",
        lambda rows: topic.decode_messages(rows).withColumns({"row_id": F.col("msg_id").cast("string"), "time_local": F.col("event_time")}),
        lambda rows: topic.quarantine_messages(rows).select(F.col("msg_id").cast("string").alias("row_id"), "reason"),
    ),
}


def land_source(spark: SparkSession, warehouse: str, source: str, table: str, checkpoints: str, quarantine: str, **limits):
    """Start landing what one path has received and not landed yet; ``limits`` bound its micro-batches."""
    name, accept, reject = PATHS[source]

    def split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        parts = {"source": F.lit(source), "processing_date": utc_date("time_local"), "processing_hour": utc_hour("time_local")}
        return accept(batch).withColumns(parts).select(*COLUMNS[:-1]), reject(batch)

    stream = read_table(spark, warehouse, name, True, **({"max_bytes_per_trigger": BATCH_BYTES} | limits))
    return land_stream(stream, split, table, f"{checkpoints}/{source}", LAYOUT, f"{quarantine}/source={source}")


def landed_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(table)


def traffic_history(landed: DataFrame) -> DataFrame:
    """Daily traffic per ingest path, with the most requested endpoint."""
    day = ["source", "processing_date"]
    totals = landed.groupBy(*day).agg(
        F.count("*").alias("requests"),
        F.countDistinct("remote_addr").alias("unique_ips"),
        F.sum("body_bytes_sent").cast("bigint").alias("total_bytes"),
        count_where(is_error()).alias("error_count"),
    )
    pages = landed.groupBy(*day, endpoint("request").alias("endpoint")).count().where("endpoint is not null")
    first = pages.groupBy(*day).agg(F.min(F.struct((-F.col("count")).alias("n"), "endpoint")).alias("top"))
    return totals.join(first, day, "left").select(
        *day,
        "requests",
        "unique_ips",
        "total_bytes",
        "error_count",
        percent("error_count", "requests").alias("error_rate"),
        F.col("top.endpoint").alias("top_endpoint"),
        F.coalesce(-F.col("top.n"), F.lit(0)).cast("bigint").alias("top_endpoint_requests"),
    )


def landed_traffic_history_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Land all three paths in one access table and report its daily traffic per path."""
    table, checkpoints, quarantine = (new_location(spark, name) for name in ("all_access", "all_checkpoints", "all_quarantine"))
    for source in PATHS:
        land_source(spark, warehouse, source, table, checkpoints, quarantine).awaitTermination()
    return traffic_history(landed_rows(spark, table))


def replay_repaired(messages: DataFrame, table: str) -> DataFrame:
    """Land repairable messages in the access table at ``table`` and return them with their repairs.

    Messages that the table already holds are skipped, so a replay may be repeated.
    """
    spark, repaired = messages.sparkSession, topic.repaired_messages(messages)
    days = {"processing_date": utc_date("event_time"), "processing_hour": utc_hour("event_time")}
    constant = {"source": F.lit("replay"), BATCH_COLUMN: F.lit(0).cast("bigint"), "time_local": F.col("event_time")}
    rows = repaired.withColumns(constant | days).withColumn("row_id", F.col("msg_id").cast("string"))
    rows = rows.select(*COLUMNS)
    if is_directory(spark, table):
        known = landed_rows(spark, table).where("source in ('topic', 'replay')").select("row_id")
        rows = rows.join(known, "row_id", "left_anti").select(*COLUMNS)
    rows.write.mode("append").option("compression", "zstd").partitionBy(*LAYOUT, BATCH_COLUMN).parquet(table)
    return repaired


def replay_rejected_messages_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quarantined topic messages that are valid once repaired, landed after all."""
    return replay_repaired(read_table(spark, warehouse, "topic_messages"), new_location(spark, "replayed_access"))


# --- reports on live streams ---------------------------------------------------


def gauge_series_stream_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Memory and up/down panels, kept current from a stream of metric samples."""
    report, path = panels.panel_stream(read_table(spark, warehouse, "metric_samples", True)), new_location(spark, "panels")
    panels.keep_current(report, path, new_location(spark, "panels_checkpoint")).awaitTermination()
    return panels.current_rows(spark, report, path, panels.PANEL_KEYS)


def streaming_status_breakdown_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The status report of the topic, kept current from a stream of its messages."""
    report, path = panels.status_stream(topic_stream(spark, warehouse)), new_location(spark, "status")
    panels.keep_current(report, path, new_location(spark, "status_checkpoint")).awaitTermination()
    return panels.current_rows(spark, report, path, panels.STATUS_KEYS)


def droppable_messages(decoded: DataFrame) -> DataFrame:
    """``msg_id`` and window of the messages that a live status report may drop as late."""
    rows = decoded.select(F.col("msg_id").alias("log_id"), F.col("event_time").alias("time_local"), F.col("publish_time").alias("log_timestamp"))
    late = late_arrivals(rows, with_own=True)
    return late.select(F.col("log_id").alias("msg_id"), "window_start", "watermark")


# --- DuckDB statement of the same result, used as a test oracle. ---------------

LANDED_TRAFFIC_HISTORY_SQL = f"""
WITH landed AS (
  SELECT 'file' AS source, time_local, remote_addr, request, status, body_bytes_sent FROM ({access_lines.LAND_ACCESS_LINES_SQL})
  UNION ALL
  SELECT 'agent', time_local, remote_addr, request, status, body_bytes_sent FROM ({shipper.LAND_SHIPPER_RECORDS_SQL})
  UNION ALL
  SELECT 'topic', event_time, remote_addr, request, status, body_bytes_sent FROM ({topic.DECODE_TOPIC_MESSAGES_SQL})),
r AS (SELECT *, CAST(time_local AS DATE) AS day, nullif(regexp_extract(request, '^[A-Z]+ ([^ ]*)', 1), '') AS endpoint FROM landed),
pages AS (
  SELECT source, day, endpoint, count(*) AS n FROM r WHERE endpoint IS NOT NULL GROUP BY source, day, endpoint
  QUALIFY row_number() OVER (PARTITION BY source, day ORDER BY count(*) DESC, endpoint) = 1),
totals AS (
  SELECT source, day, count(*) AS requests, count(DISTINCT remote_addr) AS unique_ips,
         CAST(sum(body_bytes_sent) AS BIGINT) AS total_bytes, count(*) FILTER (WHERE status >= 400) AS error_count
  FROM r GROUP BY ALL)
SELECT source, day AS processing_date, requests, unique_ips, total_bytes, error_count, 100.0 * error_count / requests AS error_rate,
       endpoint AS top_endpoint, coalesce(n, 0) AS top_endpoint_requests
FROM totals LEFT JOIN pages USING (source, day)
"""
