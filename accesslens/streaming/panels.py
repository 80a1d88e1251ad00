"""Reports on live streams whose windows show while they are still open.

A query in update mode hands over every group that a batch changed; these are
stored as revisions, and readers take the newest row per group.  State is kept
until the watermark passes a window, and the last windows of an input need no
later rows to appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.metrics import latest_samples
from accesslens.operators.revisions import latest_rows, write_revision
from accesslens.operators.topic_traffic import status_breakdown

#: How far samples of one scrape may lie behind those of another target.
SAMPLE_DELAY = "1 minute"

PANEL_METRICS = ["up", "container_memory_usage_bytes"]

PANEL_KEYS = ["metric", "window_start", "job", "instance", "name"]
STATUS_KEYS = ["window_start", "status_code"]


def keep_current(report: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the changed rows of a streaming ``report`` at ``path``, batch by batch, each batch once."""
    writer = report.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda rows, number: write_revision(rows, path, number))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_rows(spark: SparkSession, report: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """What ``report`` shows now, read from ``path``."""
    return latest_rows(spark, path, report.schema, keys)


def panel_stream(samples: DataFrame, step: str = "1 minute") -> DataFrame:
    """Latest value of each series and step, from a stream of metric samples."""
    rows = samples.where(samples["metric"].isin(PANEL_METRICS)).withWatermark("ts", SAMPLE_DELAY)
    return latest_samples(rows, step, ["metric"])


def status_stream(records: DataFrame) -> DataFrame:
    """Requests and bytes per minute and status, from a watermarked stream of topic records."""
    return status_breakdown(records)
