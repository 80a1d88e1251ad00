"""Source layouts map to the canonical record and back; records are stamped
and encoded without losing values."""

from __future__ import annotations

import json

from accesslens.operators import windows
from accesslens.operators.conform import conform_access_log, conform_logs, to_access_stream
from accesslens.sources.tables import read_table
from tests.conftest import data_dir
from tests.support import _spark_rows


def test_access_stream_round_trip_keeps_window_results(spark):
    warehouse = data_dir("sf0.01")
    canonical = conform_access_log(read_table(spark, warehouse, "access_log"))
    stream_layout = to_access_stream(canonical)
    back = conform_logs(stream_layout, "access_stream")
    for fn in (windows.health_pulse, windows.error_bursts, windows.latency_percentiles):
        assert sorted(_spark_rows(fn(back)), key=repr) == sorted(_spark_rows(fn(canonical)), key=repr)


def test_smoke_layouts(spark):
    # Made up for the test: three smoke rows in both clock layouts.
    rows = [(1, 1714470000000, 200, 15), (2, 1714470001000, 503, 40), (3, 1714470061000, 404, 5)]
    epoch = spark.createDataFrame(rows, "id long, log_time long, status_code int, response_time int")
    by_epoch = conform_logs(epoch, "smoke_epoch")
    totals = _spark_rows(windows.running_totals(by_epoch))
    assert totals == [(3, 20.0, 2, 66.67)]
    pulses = _spark_rows(windows.health_pulse(by_epoch))
    assert sorted(p[2] for p in pulses) == [1, 2]
