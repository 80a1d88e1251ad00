"""Streaming runs equal the batch results, across a restart.

Access rows are replayed as several Parquet files in event-time order, one
file per micro-batch, and the run is stopped after the first files and
restarted from its checkpoint.  A last row far in the future moves the
watermark past every real window so all of them close.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from accesslens.operators import alerts, windows
from accesslens.operators.conform import conform_access_log
from accesslens.plans.live import start_spike_alerts
from accesslens.schema import ACCESS_LOG
from accesslens.sources.tables import read_table
from accesslens.streaming import runner
from accesslens.streaming.spikes import classify_spike_stream
from tests.conftest import data_dir
from tests.support import _spark_rows

SENTINEL_TS = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def _ordered_chunks(spark, warehouse: str, n: int):
    rows = read_table(spark, warehouse, "access_log").where(F.col("time_local").isNotNull())
    pdf = rows.orderBy("time_local", "log_id").toPandas()
    size = -(-len(pdf) // n)
    return [pdf.iloc[i * size : (i + 1) * size] for i in range(n)], rows


def _write_file(pdf, path: Path) -> None:
    schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType.typeName())) for f in ACCESS_LOG.fields])
    pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False), path)


def _arrow_type(name: str):
    return {
        "long": pa.int64(),
        "integer": pa.int32(),
        "string": pa.string(),
        "double": pa.float64(),
        "timestamp": pa.timestamp("us", tz="UTC"),
    }[name]


def _sentinel(template):
    # Made up for the test: a closing row far in the future, status 500.
    row = template.iloc[:1].copy()
    row["log_id"] = -1
    row["time_local"] = SENTINEL_TS
    row["log_timestamp"] = SENTINEL_TS
    row["status"] = 500
    row["remote_addr"] = "sentinel"
    return row


def _run(spark, logs_dir: str, out: str, ckpt: str, names: list[str]):
    stream = spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", 1).parquet(logs_dir)
    queries = runner.start_reports(conform_access_log(stream), names, out, ckpt)
    for q in queries.values():
        q.awaitTermination()
    _classify_spikes(spark, out, ckpt)


def _classify_spikes(spark, out: str, ckpt: str) -> None:
    """Second stage of the spike detector: whole commits of the closed
    counts, classified with per-address state."""
    counts_dir = f"{out}/spike_counts"
    schema = "window_start timestamp, window_end timestamp, client_ip string, request_count bigint"
    q = (
        classify_spike_stream(spark.readStream.schema(schema).parquet(counts_dir))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{ckpt}/spikes")
        .trigger(availableNow=True)
        .start(f"{out}/spikes")
    )
    q.awaitTermination()
    start_spike_alerts(spark, f"{out}/spikes", f"{out}/spike_alerts", f"{ckpt}/spike_alerts").awaitTermination()


NAMES = [
    "traffic_overview",
    "latency_percentiles",
    "bot_detection",
    "session_activity",
    "spike_counts",
    "top_pages",
    "error_bursts",
    "health_pulse",
    "error_rate_alerts",
    "brute_force_alerts",
    "geo_device_breakdown",
    "resource_health",
    "bot_alerts",
    "session_insights",
    "approx_unique_visitors",
    "approx_latency_percentiles",
]


@pytest.fixture(scope="module")
def replay(spark, tmp_path_factory):
    """Replay sf0.01 in five files, stopping after two, then finish."""
    warehouse = data_dir("sf0.01")
    root = tmp_path_factory.mktemp("replay")
    logs, out, ckpt = root / "logs", root / "out", root / "ckpt"
    logs.mkdir()
    chunks, batch_rows = _ordered_chunks(spark, warehouse, 5)
    for i, chunk in enumerate(chunks[:2]):
        _write_file(chunk, logs / f"part-{i}.parquet")
    _run(spark, str(logs), str(out), str(ckpt), NAMES)
    for i, chunk in enumerate(chunks[2:], start=2):
        _write_file(chunk, logs / f"part-{i}.parquet")
    _write_file(_sentinel(chunks[0]), logs / "part-9.parquet")
    _run(spark, str(logs), str(out), str(ckpt), NAMES)
    return out, conform_access_log(batch_rows)


def _streamed(spark, out: Path, name: str):
    df = spark.read.parquet(str(out / name))
    return df.where(F.col("window_start") < F.lit(SENTINEL_TS))


@pytest.mark.parametrize(
    "name,batch_fn",
    [
        ("traffic_overview", windows.traffic_overview),
        ("latency_percentiles", windows.latency_percentiles),
        ("bot_detection", windows.bot_detection),
        ("session_activity", windows.session_activity),
        ("top_pages", windows.top_pages),
        ("error_bursts", windows.error_bursts),
        ("health_pulse", windows.health_pulse),
        ("error_rate_alerts", lambda logs: windows.error_rate_alerts(logs).where("firing")),
        ("brute_force_alerts", windows.brute_force_alerts),
        ("geo_device_breakdown", windows.geo_device_breakdown),
        ("resource_health", windows.resource_health),
        ("bot_alerts", lambda logs: alerts.bot_alerts(windows.bot_detection(logs))),
        ("session_insights", lambda logs: alerts.session_insights(windows.session_activity(logs))),
        ("approx_unique_visitors", windows.approx_unique_visitors),
        ("approx_latency_percentiles", windows.approx_latency_percentiles),
    ],
)
def test_stream_equals_batch_across_restart(spark, replay, name, batch_fn):
    out, logs = replay
    expected = sorted(_spark_rows(batch_fn(logs)), key=repr)
    streamed = _streamed(spark, out, name).select(*batch_fn(logs).columns)
    got = sorted(_spark_rows(streamed), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def test_spike_state_equals_batch(spark, replay):
    out, logs = replay
    got = spark.read.parquet(str(out / "spikes")).where(F.col("window_start") < F.lit(SENTINEL_TS))
    expected = windows.traffic_spikes(logs)
    assert got.count() > 0
    assert sorted(_spark_rows(got.select(*expected.columns)), key=repr) == sorted(_spark_rows(expected), key=repr)


def test_spikes_reach_the_alert_sink_once(spark, replay):
    out, logs = replay
    got = spark.read.parquet(str(out / "spike_alerts"))
    expected = alerts.spike_alerts(windows.traffic_spikes(logs))
    assert got.count() > 0
    assert sorted(_spark_rows(got.select(*expected.columns)), key=repr) == sorted(_spark_rows(expected), key=repr)


def test_running_totals_update_mode(spark, tmp_path):
    warehouse = data_dir("sf0.001")
    stream = read_table(spark, warehouse, "access_log", streaming=True)
    q = (
        runner.running_totals_stream(conform_access_log(stream))
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName("running_totals_probe")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = _spark_rows(spark.table("running_totals_probe"))
    expected = _spark_rows(windows.running_totals(conform_access_log(read_table(spark, warehouse, "access_log"))))
    assert got == expected


def test_running_totals_resume_after_restart(spark, tmp_path):
    warehouse = data_dir("sf0.01")
    rows = read_table(spark, warehouse, "access_log").orderBy("log_timestamp", "log_id").toPandas()
    src = tmp_path / "logs"
    src.mkdir()
    half = len(rows) // 2

    def run():
        stream = spark.readStream.schema(ACCESS_LOG).parquet(str(src))
        q = (
            runner.running_totals_stream(conform_access_log(stream))
            .writeStream.outputMode("complete")
            .format("memory")
            .queryName("running_totals_resumed")
            .option("checkpointLocation", str(tmp_path / "ck"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return _spark_rows(spark.table("running_totals_resumed"))

    _write_file(rows.iloc[:half], src / "part-0.parquet")
    first = run()
    _write_file(rows.iloc[half:], src / "part-1.parquet")
    last = run()
    expected = _spark_rows(windows.running_totals(conform_access_log(read_table(spark, warehouse, "access_log"))))
    assert first[0][0] == half
    assert last == expected


def test_anomaly_scoring_on_a_stream(spark, replay, tmp_path):
    from accesslens.operators import anomaly

    out, logs = replay
    baseline = anomaly.fit_baseline(anomaly.window_features(logs))
    logs_dir = str(out.parent / "logs")
    stream = conform_access_log(spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", 1).parquet(logs_dir))
    q = (
        anomaly.score_stream(stream, baseline)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start(str(tmp_path / "scores"))
    )
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "scores")).where(F.col("window_start") < F.lit(SENTINEL_TS))
    expected = anomaly.score_windows(anomaly.window_features(logs), baseline)
    assert sorted(_spark_rows(got.select(*expected.columns)), key=repr) == sorted(_spark_rows(expected), key=repr)
    assert got.where("is_anomaly").count() > 0


def test_stream_drops_only_listed_late_rows(spark, tmp_path):
    from accesslens.operators.lag import late_arrivals

    warehouse = data_dir("sf0.01")
    access = read_table(spark, warehouse, "access_log")
    rows = access.orderBy("log_timestamp", "log_id").toPandas()
    src = tmp_path / "logs"
    src.mkdir()
    chunk = -(-len(rows) // 12)
    for i in range(12):
        _write_file(rows.iloc[i * chunk : (i + 1) * chunk], src / f"part-{i:02d}.parquet")
    _write_file(_sentinel(rows), src / "part-99.parquet")
    stream = spark.readStream.schema(ACCESS_LOG).option("maxFilesPerTrigger", 1).parquet(str(src))
    q = (
        runner.report_stream(conform_access_log(stream), "traffic_overview")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start(str(tmp_path / "out"))
    )
    q.awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "out")).select(
        "window_start", F.col("total_requests").alias("streamed")
    )
    batch = windows.traffic_overview(conform_access_log(access)).select("window_start", "total_requests")
    late = late_arrivals(access).groupBy("window_start").agg(F.count(F.lit(1)).alias("late"))
    joined = (
        batch.join(streamed, "window_start", "left")
        .join(late, "window_start", "left")
        .fillna(0, ["streamed", "late"])
        .withColumn("lost", F.col("total_requests") - F.col("streamed"))
    )
    assert joined.where((F.col("lost") < 0) | (F.col("lost") > F.col("late"))).count() == 0
    assert joined.agg(F.sum("lost")).first()[0] > 0


def test_live_incidents_across_a_restart(spark, tmp_path):
    from accesslens.operators.incidents import alert_feed, incidents
    from accesslens.plans.live import live_incidents

    chunks, rows = _ordered_chunks(spark, data_dir("sf0.001"), 3)
    source = tmp_path / "in" / "access_log.parquet"
    source.mkdir(parents=True)
    for i, chunk in enumerate([*chunks, _sentinel(chunks[0])]):
        _write_file(chunk, source / f"{i}.parquet")
        if i:  # the first run takes two files, each later one the next
            live = live_incidents(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    expected = _spark_rows(incidents(alert_feed(conform_access_log(rows))))
    assert sorted(_spark_rows(live)) == sorted(expected) and expected
