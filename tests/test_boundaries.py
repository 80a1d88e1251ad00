"""Hand-built rows on both sides of every threshold.

All rows here are made up for the tests; addresses come from documentation
ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from accesslens.operators import history, metrics, topic_traffic, windows
from accesslens.operators.conform import CANONICAL_TYPES
from accesslens.schema import ACCESS_LOG, METRIC_SAMPLES

T0 = dt.datetime(2026, 4, 30, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def logs(spark, rows: list[dict]):
    """Canonical rows with defaults for every column not given."""
    defaults = {
        "log_id": 0,
        "ts": T0,
        "client_ip": "192.0.2.1",
        "request": "GET / HTTP/1.1",
        "method": "GET",
        "uri": "/",
        "protocol": "HTTP/1.1",
        "status": 200,
        "bytes_sent": 100,
        "referer": "-",
        "user_agent": "probe",
        "forwarded_for": None,
        "request_time": 0.01,
        "latency_ms": 10,
        "session_id": "s1",
        "country_code": "US",
        "device_type": "desktop",
        "hostname": "h",
        "ingest_ts": T0,
    }
    schema = ", ".join(f"{c} {t}" for c, t in CANONICAL_TYPES)
    data = [tuple({**defaults, "log_id": i, **r}[c] for c, _ in CANONICAL_TYPES) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def test_window_edges_and_nulls(spark):
    rows = [{"ts": at(0)}, {"ts": at(59.999999)}, {"ts": at(60)}, {"ts": None}, {"status": None, "ts": at(1)}]
    out = {r.window_start: r for r in windows.traffic_overview(logs(spark, rows)).collect()}
    first = out[at(0).replace(tzinfo=None)]
    assert (first.total_requests, first.error_count, first.error_rate_percent) == (3, 0, 0.0)
    assert out[at(60).replace(tzinfo=None)].total_requests == 1
    assert windows.traffic_overview(logs(spark, rows).limit(0)).count() == 0


def test_status_categories_and_error_classes(spark):
    statuses = [199, 200, 299, 300, 399, 400, 499, 500, 600, None]
    df = spark.createDataFrame([(s,) for s in statuses], "status int").withColumn("time_local", F.lit(None).cast("timestamp"))
    df = df.select(F.lit(1).alias("log_id"), "time_local", F.lit("a").alias("remote_addr"), F.lit("r").alias("request"),
                   "status", F.lit(0.1).alias("request_time"))
    cats = [r.status_category for r in history.categorize_status(df).collect()]
    assert cats == ["Other", "Success", "Success", "Redirect", "Redirect", "Client Error", "Client Error",
                    "Server Error", "Server Error", "Other"]
    wire = spark.createDataFrame(
        [(at(i), s, "GET /x HTTP/1.1", "ua") for i, s in enumerate([400, 404, 499, 500, 503, 600, 200])],
        "event_time timestamp, status int, request string, http_user_agent string",
    )
    shares = {r.error_type: (r.error_count, r.error_rate) for r in topic_traffic.error_class_share(wire).collect()}
    assert shares == {"4xx_Client_Error": (3, 50.0), "5xx_Server_Error": (3, 50.0)}


def test_error_class_alert_threshold(spark):
    rows = [(at(i), 500, "GET /x HTTP/1.1", None) for i in range(6)] + [(at(i), 404, "GET /y HTTP/1.1", None) for i in range(5)]
    wire = spark.createDataFrame(rows, "event_time timestamp, status int, request string, http_user_agent string")
    alerts = topic_traffic.error_class_alerts(wire).collect()
    assert [(a.error_type, a.error_count, round(a.error_rate, 6)) for a in alerts] == [("5xx_Server_Error", 6, round(600 / 11, 6))]
    assert alerts[0].sample_user_agent is None


def test_count_thresholds(spark):
    rows = [{"uri": "/nine", "ts": at(i)} for i in range(9)] + [{"uri": "/ten", "ts": at(i)} for i in range(10)]
    assert [r.uri for r in windows.top_pages(logs(spark, rows)).collect()] == ["/ten"]
    errs = [{"status": 500, "uri": "/two", "ts": at(i)} for i in range(2)]
    errs += [{"status": 500, "uri": "/three", "ts": at(i)} for i in range(3)]
    assert [r.uri for r in windows.error_bursts(logs(spark, errs)).collect()] == ["/three"]
    lat = [{"uri": "/four", "ts": at(i)} for i in range(4)] + [{"uri": "/ten", "latency_ms": v, "ts": at(v)} for v in range(1, 11)]
    out = windows.latency_percentiles(logs(spark, lat)).collect()
    assert [(r.uri, r.p50_response_time, round(r.p95_response_time, 6), round(r.p99_response_time, 6)) for r in out] == [
        ("/ten", 5.5, 9.55, 9.91)
    ]


def test_top_ips_tie_at_rank_five(spark):
    rows = []
    for ip, n in [("a", 12), ("b", 11), ("c", 10), ("d", 10), ("e", 10), ("f", 10), ("g", 9)]:
        rows += [(at(i), ip, 1) for i in range(n)]
    wire = spark.createDataFrame(rows, "event_time timestamp, remote_addr string, body_bytes_sent long")
    top = [r.top_item for r in topic_traffic.top_ips_windowed(wire).orderBy(F.desc("request_count"), "top_item").collect()]
    assert top == ["a", "b", "c", "d", "e"]


def test_spike_rules(spark):
    def minute(m: int, n: int, ip: str = "192.0.2.9"):
        return [{"client_ip": ip, "ts": at(60 * m + i * 59.0 / n)} for i in range(n)]

    rows = minute(0, 20) + minute(1, 21) + minute(2, 63)
    rows += minute(0, 21, "192.0.2.8") + minute(500, 64, "192.0.2.8")  # a long gap between qualifying minutes
    out = windows.traffic_spikes(logs(spark, rows)).orderBy("client_ip", "window_start").collect()
    assert [(r.client_ip, r.request_count, r.avg_requests_last_5min, r.anomaly_status) for r in out] == [
        ("192.0.2.8", 21, None, "NORMAL"),
        ("192.0.2.8", 64, 21.0, "SPIKE_DETECTED"),
        ("192.0.2.9", 21, None, "NORMAL"),
        ("192.0.2.9", 63, 21.0, "NORMAL"),
    ]
    seven = []
    for m in range(7):
        seven += minute(m, 30 if m < 6 else 200, "198.51.100.1")
    last = windows.traffic_spikes(logs(spark, seven)).orderBy(F.desc("window_start")).first()
    assert last.avg_requests_last_5min == 30.0 and last.anomaly_status == "SPIKE_DETECTED"


def test_bot_rules(spark):
    def client(ip: str, n: int, pages: int, latency: int, sessions: int = 2):
        return [{"client_ip": ip, "uri": f"/p{i % pages}", "latency_ms": latency, "session_id": f"s{i % sessions}",
                 "ts": at(i * 0.1)} for i in range(n)]

    rows = client("thirty", 30, 3, 10) + client("suspect", 101, 4, 49) + client("edge", 101, 5, 49)
    rows += client("likely", 201, 50, 80, sessions=1) + client("both", 201, 2, 10, sessions=1)
    out = {r.client_ip: r.classification for r in windows.bot_detection(logs(spark, rows)).collect()}
    assert out == {"suspect": "SUSPECTED_BOT", "edge": "HUMAN", "likely": "LIKELY_BOT", "both": "SUSPECTED_BOT"}


def test_resource_health_labels(spark):
    def page(uri: str, latency: int, size: int):
        return [{"uri": uri, "latency_ms": latency, "bytes_sent": size, "ts": at(i)} for i in range(10)]

    rows = page("/a", 500, 1) + page("/b", 501, 1) + page("/c", 1001, 10000) + page("/d", 1001, 10001)
    out = {r.uri: r.performance_status for r in windows.resource_health(logs(spark, rows)).collect()}
    assert out == {"/a": "GOOD_PERFORMANCE", "/b": "MONITOR_PERFORMANCE", "/c": "MONITOR_PERFORMANCE",
                   "/d": "OPTIMIZE_NEEDED"}


def test_sessions_cross_window_edge_and_views(spark):
    rows = [{"session_id": "x", "ts": at(897 + i)} for i in range(6)]
    rows += [{"session_id": "y", "ts": at(i)} for i in range(6)]
    rows += [{"session_id": "z", "client_ip": "192.0.2.2", "ts": at(i)} for i in range(3)]
    rows += [{"session_id": "z", "client_ip": "192.0.2.3", "ts": at(i)} for i in range(3)]
    out = windows.session_activity(logs(spark, rows)).collect()
    assert [(r.session_id, r.page_views, r.session_duration_minutes) for r in out] == [("y", 6, 0.08)]


def _access(spark, rows: list[dict]):
    base = {f.name: None for f in ACCESS_LOG.fields}
    base.update({"log_id": 1, "remote_addr": "192.0.2.1", "request": "GET /a HTTP/1.1", "hostname": "h",
                 "log_timestamp": T0, "time_local": T0, "status": 200, "request_time": 0.1})
    data = [tuple({**base, **r}[f.name] for f in ACCESS_LOG.fields) for r in rows]
    return spark.createDataFrame(data, ACCESS_LOG)


def test_history_lookback_and_parsing(spark):
    as_of = "2026-04-30 23:59:59"
    day = dt.timedelta(days=1)
    rows = [
        {"time_local": T0 - 7 * day, "remote_addr": "seven"},
        {"time_local": T0 - 8 * day, "remote_addr": "eight"},
        {"time_local": T0 + 3 * day, "remote_addr": "future"},
        {"time_local": None, "remote_addr": "none"},
    ]
    ips = {r.remote_addr for r in history.top_ips(_access(spark, rows), as_of).collect()}
    assert ips == {"seven", "future"}
    slow = [{"request_time": 5.0}, {"request_time": None}, {"request_time": 5.001}]
    assert [r.request_time for r in history.slow_requests(_access(spark, slow), as_of).collect()] == [5.001]
    lines = [{"request": "get /lower HTTP/1.1"}, {"request": "GET /x?q=1 HTTP/1.1"}, {"request": "GET  HTTP/1.1"}]
    eps = {r.endpoint for r in history.top_endpoints(_access(spark, lines), as_of).collect()}
    assert eps == {None, "/x?q=1"}
    xff = [{"http_x_forwarded_for": None, "remote_addr": "peer"}, {"http_x_forwarded_for": ""},
           {"http_x_forwarded_for": "-"}, {"http_x_forwarded_for": " 198.18.9.1 , 10.1.0.2"}]
    clients = {r.client_ip for r in history.top_forwarded_clients(_access(spark, xff), as_of).collect()}
    assert clients == {"peer", "", "-", " 198.18.9.1 "}


def test_metric_resets_and_single_samples(spark):
    def sample(i, name, seconds, value, metric="container_cpu_usage_seconds_total"):
        return (i, metric, "cadvisor", "node:8080", name, at(seconds), float(value))

    rows = [sample(1, "a", 0, 10), sample(2, "a", 15, 20), sample(3, "a", 30, 5), sample(4, "a", 45, 9),
            sample(5, "a", 45, 9), sample(6, "lonely", 0, 1)]
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    out = metrics.counter_rate(df).where(F.col("window_start") == F.lit(at(0).replace(tzinfo=None))).collect()
    assert [(r.name, r.rate) for r in out] == [("a", (10 + 5 + 4) / 45 * 100)]
    up = [(i, "up", "j", f"i{k}", None, at(s), v) for i, (k, s, v) in enumerate([(1, 0, 1.0), (1, 30, 0.0), (2, 10, 1.0)])]
    state = metrics.services_up(spark.createDataFrame(up, METRIC_SAMPLES)).first()
    assert (state.services_up, state.state) == (1.0, "yellow")


def test_error_rate_rules_fire_only_above_threshold(spark):
    five = [{"status": 404, "ts": at(i)} for i in range(5)] + [{"ts": at(i)} for i in range(95)]
    six = [{"status": 404, "ts": at(300 + i)} for i in range(6)] + [{"ts": at(300 + i)} for i in range(94)]
    one = [{"status": 500, "ts": at(600)}] + [{"ts": at(600 + i)} for i in range(99)]
    out = {
        (r.window_start.minute, r.rule): (r.matched, r.error_rate, r.firing, r.requests_per_second)
        for r in windows.error_rate_alerts(logs(spark, five + six + one)).collect()
    }
    assert out[(0, "4xx")] == (5, 5.0, False, 100 / 300)
    assert out[(5, "4xx")] == (6, 6.0, True, 100 / 300)
    assert out[(10, "4xx")][2] is False and out[(10, "all")] == (1, 1.0, False, 100 / 300)
    assert out[(0, "all")][2] is True


def test_enriched_layout_feeds_detectors(spark):
    from accesslens.operators.conform import conform_logs, to_access_stream

    rows = [{"client_ip": "192.0.2.5", "uri": f"/p{i % 3}", "session_id": "s", "country_code": "vn",
             "device_type": "bot", "ts": at(i)} for i in range(40)]
    canonical = logs(spark, rows)
    enriched = to_access_stream(canonical).join(
        canonical.select("ts", "client_ip", "session_id", "country_code", "device_type").distinct(), ["ts", "client_ip"]
    )
    back = conform_logs(enriched, "enriched_stream")
    geo = [(r.country_code, r.device_type, r.request_count) for r in windows.geo_device_breakdown(back).collect()]
    assert geo == [("vn", "bot", 40)]
    bots = windows.bot_detection(back).collect()
    assert [(b.total_requests, b.unique_pages, b.unique_sessions) for b in bots] == [(40, 3, 1)]
