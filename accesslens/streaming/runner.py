"""Run window reports on a live access-log stream.

The same operator functions serve batch and streaming; here the canonical
stream gets its event-time watermark and every named report becomes one
append-mode query with its own checkpoint folder under a shared root.  A
restart with the same root resumes each report from its last committed
batch: windows already emitted are not emitted again, and windows still open
keep their partial state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import alerts, topic_traffic, windows
from accesslens.operators.conform import conform_access_log
from accesslens.sources.tables import read_table
from accesslens.sources.topic import decode_messages

# Watermark delays of the reports: 5 seconds for traffic, errors and latency,
# 10 seconds for the detector family (spikes, bots, sessions, devices).
SHORT_DELAY = "5 seconds"
LONG_DELAY = "10 seconds"

REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "traffic_overview": (windows.traffic_overview, SHORT_DELAY),
    "top_pages": (windows.top_pages, SHORT_DELAY),
    "error_bursts": (windows.error_bursts, SHORT_DELAY),
    "latency_percentiles": (windows.latency_percentiles, SHORT_DELAY),
    "health_pulse": (windows.health_pulse, SHORT_DELAY),
    "approx_unique_visitors": (windows.approx_unique_visitors, SHORT_DELAY),
    "approx_latency_percentiles": (windows.approx_latency_percentiles, SHORT_DELAY),
    "error_rate_alerts": (lambda logs: windows.error_rate_alerts(logs).where("firing"), SHORT_DELAY),
    "brute_force_alerts": (windows.brute_force_alerts, SHORT_DELAY),
    "bot_detection": (windows.bot_detection, LONG_DELAY),
    "geo_device_breakdown": (windows.geo_device_breakdown, LONG_DELAY),
    "session_activity": (windows.session_activity, LONG_DELAY),
    "resource_health": (windows.resource_health, LONG_DELAY),
    "spike_counts": (windows.per_address_counts, LONG_DELAY),
    "bot_alerts": (lambda logs: alerts.bot_alerts(windows.bot_detection(logs)), LONG_DELAY),
    "session_insights": (lambda logs: alerts.session_insights(windows.session_activity(logs)), LONG_DELAY),
}


# Reports over decoded topic records, already watermarked on ``event_time``.
TOPIC_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "status_breakdown": topic_traffic.status_breakdown,
    "error_class_share": topic_traffic.error_class_share,
    "error_class_alerts": topic_traffic.error_class_alerts,
    "top_ips_windowed": topic_traffic.top_ips_windowed,
}


def topic_stream(
    spark: SparkSession, source: str | DataFrame, delay: str = SHORT_DELAY, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decoded, valid topic records as a stream with a watermark on
    ``event_time``; ``source`` is a warehouse folder or a streaming
    DataFrame of raw messages."""
    raw = source if isinstance(source, DataFrame) else read_table(
        spark, source, "topic_messages", True, max_files_per_trigger
    )
    return decode_messages(raw).withWatermark("event_time", delay)


def access_stream(
    spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Canonical records of an access-log stream.

    ``source`` is a warehouse folder holding ``access_log`` or an already
    streaming DataFrame of landed access rows.
    """
    if isinstance(source, DataFrame):
        return conform_access_log(source)
    return conform_access_log(read_table(spark, source, "access_log", True, max_files_per_trigger))


def report_stream(logs: DataFrame, name: str) -> DataFrame:
    """The streaming DataFrame of one named report, watermarked on ``ts``."""
    fn, delay = REPORTS[name]
    return fn(logs.withWatermark("ts", delay))


def start_reports(
    logs: DataFrame,
    names: list[str],
    output_root: str,
    checkpoint_root: str,
    sink: str = "parquet",
    available_now: bool = True,
    topic: bool = False,
) -> dict[str, StreamingQuery]:
    """Start one append-mode query per report, writing to
    ``output_root/<name>`` (Parquet, exactly once through the sink's commit
    log) or to an in-memory table named after the report.  With
    ``topic=True``, ``logs`` is a :func:`topic_stream` and ``names`` come from
    ``TOPIC_REPORTS``."""
    queries = {}
    for name in names:
        stream = TOPIC_REPORTS[name](logs) if topic else report_stream(logs, name)
        writer = (
            stream
            .writeStream.queryName(name)
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        if sink == "memory":
            queries[name] = writer.format("memory").start()
        else:
            queries[name] = writer.format("parquet").option("compression", "zstd").start(f"{output_root}/{name}")
    return queries


def running_totals_stream(logs: DataFrame) -> DataFrame:
    """Unwindowed totals, revised after every batch (update or complete mode)."""
    return windows.running_totals(logs)
