"""Declared schemas of the log tables and of the canonical log record.

Every table has a fixed schema; nothing is inferred.  Streaming reads need
these up front, and batch reads use them to fail fast on drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCESS_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("time_local", T.TimestampType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("remote_user", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body_bytes_sent", T.LongType()),
        T.StructField("http_referer", T.StringType()),
        T.StructField("http_user_agent", T.StringType()),
        T.StructField("http_x_forwarded_for", T.StringType()),
        T.StructField("request_time", T.DoubleType()),
        T.StructField("upstream_response_time", T.DoubleType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("log_timestamp", T.TimestampType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("read_at", T.TimestampType()),
    ]
)

SHIPPER_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("agent_host", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("producer", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

ERROR_LOG = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("pid", T.IntegerType()),
        T.StructField("tid", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("log_timestamp", T.TimestampType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "access_log": ACCESS_LOG,
    "raw_lines": RAW_LINES,
    "shipper_batches": SHIPPER_BATCHES,
    "topic_messages": TOPIC_MESSAGES,
    "error_log": ERROR_LOG,
    "metric_samples": METRIC_SAMPLES,
}

# The one record layout every windowed and historical job reads.
CANONICAL_COLUMNS = [
    "log_id",
    "ts",
    "client_ip",
    "request",
    "method",
    "uri",
    "protocol",
    "status",
    "bytes_sent",
    "referer",
    "user_agent",
    "forwarded_for",
    "request_time",
    "latency_ms",
    "session_id",
    "country_code",
    "device_type",
    "hostname",
    "ingest_ts",
]
