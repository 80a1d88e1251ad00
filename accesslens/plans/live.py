"""Named streaming job: several window reports from one access stream.

The access table is read as a stream; each report is its own append-mode
query with a checkpoint under one root, writing Parquet.  The job runs until
the input present at start is processed, then returns one summary row per
report read back from its sink: how many closed windows it emitted and
their span.  Windows still open when the input ends are held in state and
are emitted by a later run from the same checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.alerts import spike_alerts
from accesslens.operators.incidents import incidents, joined_feeds
from accesslens.plans.workspace import new_location
from accesslens.streaming.runner import access_stream, report_stream, start_reports
from accesslens.streaming.spikes import OUTPUT_SCHEMA, classify_spike_stream

DEFAULT_REPORTS = ["traffic_overview", "error_bursts", "latency_percentiles", "geo_device_breakdown", "spike_counts"]
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, client_ip string, request_count bigint"


#: Live reports that feed incidents, and the sink in which each kind of alert arrives.
INCIDENT_REPORTS = ["error_rate_alerts", "bot_alerts", "brute_force_alerts", "spike_counts"]
ALERT_SINKS = {"error_rate": "error_rate_alerts", "bot": "bot_alerts", "brute_force": "brute_force_alerts", "spike": "spike_alerts"}


def run_reports(spark: SparkSession, warehouse: str, names: list[str], output_root: str, checkpoint_root: str) -> None:
    """Run the named reports until the present input is processed; with
    ``spike_counts`` among them, also classify the closed counts with the
    stateful spike detector into ``output_root/traffic_spikes`` and send the
    spikes to ``output_root/spike_alerts``."""
    queries = start_reports(access_stream(spark, warehouse), names, output_root, checkpoint_root)
    for query in queries.values():
        query.awaitTermination()
    if "spike_counts" in names:
        counts = spark.readStream.schema(COUNTS_SCHEMA).parquet(f"{output_root}/spike_counts")
        query = (
            classify_spike_stream(counts)
            .writeStream.queryName("traffic_spikes")
            .outputMode("append")
            .format("parquet")
            .option("checkpointLocation", f"{checkpoint_root}/traffic_spikes")
            .trigger(availableNow=True)
            .start(f"{output_root}/traffic_spikes")
        )
        query.awaitTermination()
        start_spike_alerts(spark, f"{output_root}/traffic_spikes", f"{output_root}/spike_alerts", f"{checkpoint_root}/spike_alerts").awaitTermination()


def start_spike_alerts(spark: SparkSession, spikes: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Append the detected spikes among the classified counts in ``spikes`` to
    the alert sink, each once: the checkpoint knows what was read, and the
    sink's commit log what was written."""
    alerts = spike_alerts(spark.readStream.schema(OUTPUT_SCHEMA).parquet(spikes))
    writer = alerts.writeStream.queryName("spike_alerts").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).format("parquet").start(sink)


def live_incidents(spark: SparkSession, warehouse: str, output_root: str, checkpoint_root: str) -> DataFrame:
    """Run the alert feeds on what the access log has new, and merge all alerts sent so far into incidents.

    Each alert reaches its sink once, also across restarts from the same
    checkpoints; incidents are read from the sinks, which hold alerts only.
    """
    run_reports(spark, warehouse, INCIDENT_REPORTS, output_root, checkpoint_root)
    logs = access_stream(spark, warehouse)
    schemas = {name: report_stream(logs, name).schema for name in INCIDENT_REPORTS[:-1]}
    schemas["spike_alerts"] = spike_alerts(spark.createDataFrame([], OUTPUT_SCHEMA)).schema
    sinks = {kind: spark.read.schema(schemas[name]).parquet(f"{output_root}/{name}") for kind, name in ALERT_SINKS.items()}
    return incidents(joined_feeds(sinks))


def multi_sink_run_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Several reports and the spike detector from one access stream, each
    in its own sink; one summary row per output."""
    output_root = new_location(spark, "reports")
    run_reports(spark, warehouse, DEFAULT_REPORTS, output_root, new_location(spark, "reports_checkpoint"))
    summaries = []
    for name in DEFAULT_REPORTS + ["traffic_spikes"]:
        if name == "traffic_spikes":
            schema = OUTPUT_SCHEMA
        else:
            schema = report_stream(access_stream(spark, warehouse), name).schema
        emitted = spark.read.schema(schema).parquet(f"{output_root}/{name}")
        summaries.append(
            emitted.agg(
                F.count(F.lit(1)).alias("windows_emitted"),
                F.min("window_start").alias("first_window"),
                F.max("window_start").alias("last_window"),
            ).select(F.lit(name).alias("report"), "*")
        )
    return reduce(DataFrame.unionByName, summaries)
