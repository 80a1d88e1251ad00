"""Map landed access rows to the canonical log record.

Landed rows use the web server's column names (``time_local``,
``remote_addr``, ``body_bytes_sent`` ...).  Every windowed and historical
job reads one canonical layout instead, so the mapping lives here once.
Both functions are narrow projections: no shuffle, streaming-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.columns import latency_ms_from_seconds, utc_date, utc_hour
from accesslens.functions.request import request_fields
from accesslens.schema import CANONICAL_COLUMNS


def derive_request_fields(df: DataFrame, request: str = "request", time_col: str = "time_local") -> DataFrame:
    """Add ``method``, ``uri``, ``protocol`` and the UTC ``processing_date`` /
    ``processing_hour`` partition values of the event time."""
    return df.withColumns(
        {
            **request_fields(request),
            "processing_date": utc_date(time_col),
            "processing_hour": utc_hour(time_col),
        }
    )


def conform_access_log(df: DataFrame) -> DataFrame:
    """Landed ``access_log`` rows to the canonical record, one row each.

    Latency becomes whole milliseconds; ``request_time`` stays in seconds.
    Text is neither trimmed nor re-cased.
    """
    fields = request_fields("request")
    return df.select(
        "log_id",
        F.col("time_local").alias("ts"),
        F.col("remote_addr").alias("client_ip"),
        "request",
        fields["method"].alias("method"),
        fields["uri"].alias("uri"),
        fields["protocol"].alias("protocol"),
        "status",
        F.col("body_bytes_sent").alias("bytes_sent"),
        F.col("http_referer").alias("referer"),
        F.col("http_user_agent").alias("user_agent"),
        F.col("http_x_forwarded_for").alias("forwarded_for"),
        "request_time",
        latency_ms_from_seconds("request_time").alias("latency_ms"),
        "session_id",
        "country_code",
        "device_type",
        "hostname",
        F.col("log_timestamp").alias("ingest_ts"),
    ).select(*CANONICAL_COLUMNS)


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def conform_logs(df: DataFrame, layout: str) -> DataFrame:
    """Map a source layout to the canonical record; missing facts are NULL.

    Layouts: ``access_table`` (landed rows, see :func:`conform_access_log`),
    ``wire`` (decoded topic records), ``access_stream`` (``ts``,
    ``client_ip``, ``request_method``, ``request_uri``, ``http_status``,
    ``response_size``, ``user_agent``, ``referer``, ``processing_time_ms``),
    ``enriched_stream`` (the access stream plus ``session_id``,
    ``country_code``, ``device_type``), ``smoke`` (``id``, ``ts``,
    ``status_code``, ``response_time`` in ms) and ``smoke_epoch`` (the same
    with ``log_time`` in epoch milliseconds instead of ``ts``).
    """
    if layout == "access_table":
        return conform_access_log(df)
    if layout == "wire":
        fields = request_fields("request")
        cols = {
            "log_id": F.col("msg_id"),
            "ts": F.col("event_time"),
            "client_ip": F.col("remote_addr"),
            "request": F.col("request"),
            **fields,
            "status": F.col("status"),
            "bytes_sent": F.col("body_bytes_sent"),
            "referer": F.col("http_referer"),
            "user_agent": F.col("http_user_agent"),
            "hostname": F.col("hostname"),
            "ingest_ts": F.col("publish_time") if "publish_time" in df.columns else _null("timestamp"),
        }
    elif layout in ("access_stream", "enriched_stream"):
        method, uri = F.col("request_method"), F.col("request_uri")
        cols = {
            "ts": F.col("ts"),
            "client_ip": F.col("client_ip"),
            "method": method,
            "uri": uri,
            "status": F.col("http_status"),
            "bytes_sent": F.col("response_size").cast("bigint"),
            "referer": F.col("referer"),
            "user_agent": F.col("user_agent"),
            "request_time": F.col("processing_time_ms") / F.lit(1000.0),
            "latency_ms": F.col("processing_time_ms").cast("int"),
        }
        if layout == "enriched_stream":
            cols.update({c: F.col(c) for c in ("session_id", "country_code", "device_type")})
    elif layout in ("smoke", "smoke_epoch"):
        ts = F.timestamp_millis(F.col("log_time")) if layout == "smoke_epoch" else F.col("ts")
        cols = {
            "log_id": F.col("id"),
            "ts": ts,
            "status": F.col("status_code"),
            "request_time": F.col("response_time") / F.lit(1000.0),
            "latency_ms": F.col("response_time").cast("int"),
        }
    else:
        raise ValueError(f"unknown layout {layout!r}")
    types = dict(CANONICAL_TYPES)
    return df.select(
        *[(cols[c] if c in cols else _null(types[c])).cast(types[c]).alias(c) for c in CANONICAL_COLUMNS]
    )


CANONICAL_TYPES = [
    ("log_id", "bigint"),
    ("ts", "timestamp"),
    ("client_ip", "string"),
    ("request", "string"),
    ("method", "string"),
    ("uri", "string"),
    ("protocol", "string"),
    ("status", "int"),
    ("bytes_sent", "bigint"),
    ("referer", "string"),
    ("user_agent", "string"),
    ("forwarded_for", "string"),
    ("request_time", "double"),
    ("latency_ms", "int"),
    ("session_id", "string"),
    ("country_code", "string"),
    ("device_type", "string"),
    ("hostname", "string"),
    ("ingest_ts", "timestamp"),
]


def to_access_stream(canonical: DataFrame) -> DataFrame:
    """The canonical record in the access-stream layout (the reverse map)."""
    return canonical.select(
        "ts",
        "client_ip",
        F.col("method").alias("request_method"),
        F.col("uri").alias("request_uri"),
        F.col("status").alias("http_status"),
        F.col("bytes_sent").alias("response_size"),
        "user_agent",
        "referer",
        F.col("latency_ms").alias("processing_time_ms"),
    )


# --- DuckDB statements stating the same results, used as test oracles. -----

# Request-line split: method, uri and protocol of a text column ``{r}``.
def request_fields_sql(r: str = "request") -> str:
    sp = f"strpos({r}, ' ')"
    last = f"regexp_extract({r}, '[^ ]*$')"
    has_proto = f"({sp} > 0 AND starts_with({last}, 'HTTP/'))"
    method = f"nullif(CASE WHEN {sp} > 0 THEN substr({r}, 1, {sp} - 1) ELSE {r} END, '')"
    uri = (
        f"nullif(CASE WHEN {sp} > 0 THEN CASE WHEN {has_proto} "
        f"THEN substr({r}, {sp} + 1, greatest(length({r}) - {sp} - length({last}) - 1, 0)) "
        f"ELSE substr({r}, {sp} + 1) END END, '')"
    )
    proto = f"CASE WHEN {has_proto} THEN {last} END"
    return f"{method} AS method, {uri} AS uri, {proto} AS protocol"


def utc_naive_sql(c: str) -> str:
    """A timestamptz column as a zone-less UTC timestamp."""
    return f"timezone('UTC', {c})"


DERIVE_REQUEST_FIELDS_SQL = f"""
SELECT log_id, {utc_naive_sql('time_local')} AS time_local, request, {request_fields_sql('request')},
       CAST(timezone('UTC', time_local) AS DATE) AS processing_date,
       CAST(hour(timezone('UTC', time_local)) AS INTEGER) AS processing_hour
FROM access_log
"""

CONFORMED_ACCESS_SQL = f"""
SELECT log_id, time_local AS ts, remote_addr AS client_ip, request, {request_fields_sql('request')},
       status, body_bytes_sent AS bytes_sent, http_referer AS referer, http_user_agent AS user_agent,
       http_x_forwarded_for AS forwarded_for, request_time,
       CAST(round(CAST(request_time AS DECIMAL(38, 9)) * 1000) AS INTEGER) AS latency_ms,
       session_id, country_code, device_type, hostname, log_timestamp AS ingest_ts
FROM access_log
"""

CONFORM_ACCESS_LOG_SQL = f"""
SELECT log_id, {utc_naive_sql('ts')} AS ts, client_ip, request, method, uri, protocol, status, bytes_sent,
       referer, user_agent, forwarded_for, request_time, latency_ms, session_id, country_code,
       device_type, hostname, {utc_naive_sql('ingest_ts')} AS ingest_ts
FROM ({CONFORMED_ACCESS_SQL})
"""
