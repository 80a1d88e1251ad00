"""Incidents, break-ins, error causes and restated rollups.

All hand-built rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from accesslens.operators import incidents, rollups
from accesslens.plans import reports
from accesslens.sources.tables import read_table
from tests.conftest import data_dir
from tests.support import assert_same_rows, duck
from tests.test_boundaries import at, logs

CASES = [
    (reports.alert_incidents_job, incidents.ALERT_INCIDENTS_SQL),
    (reports.login_breakins_job, incidents.LOGIN_BREAKINS_SQL),
    (reports.server_error_causes_job, incidents.SERVER_ERROR_CAUSES_SQL),
    (reports.restate_daily_rollup_job, rollups.RESTATE_DAILY_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_breakin_span_is_half_open(spark):
    refused = [{"ts": at(i), "status": 401, "uri": f"/login?try={i}"} for i in range(10)]
    passed = [{"ts": at(s), "uri": "/login", "log_id": 100 + s} for s in (9, 300, 301)]
    copy = {**refused[0], "log_id": 0}
    elsewhere = {"ts": at(20), "uri": "/admin"}
    found = incidents.login_breakins(logs(spark, [*refused, copy, *passed, elsewhere])).collect()
    # At second 9 the tenth failure falls on the same instant; at 301 the first one is out of reach.
    assert [(r.log_id, r.path, r.failed_before) for r in found] == [(400, "/login", 10)]


def test_breakins_at_one_busy_page_equal_brute_force_without_moving_frames(spark):
    rng = random.Random(5)
    rows = [{"log_id": i, "ts": at(rng.randrange(1500)), "status": rng.choice([200, 204, 401, 403, 500])} for i in range(600)]
    got = incidents.login_breakins(logs(spark, rows), at_least=50)
    expected = []
    for row in rows:
        seen = [r["ts"] for r in rows if r["status"] in (401, 403) and 0 < (row["ts"] - r["ts"]).total_seconds() <= 300]
        if row["status"] < 300 and len(seen) >= 50:
            expected.append((row["log_id"], len(seen), min(seen).replace(tzinfo=None)))
    assert expected and sorted((r.log_id, r.failed_before, r.first_failure) for r in got.collect()) == expected
    # A frame that moves at both ends is added up anew for every row.
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", got._jdf.queryExecution().optimizedPlan().toString())
    assert set(frames) == {"unboundedpreceding$()"}


def test_adjoining_alerts_are_one_incident(spark):
    rows = [("bot", "a", at(0), at(300), 5.0), ("bot", "a", at(300), at(600), 9.0), ("bot", "a", at(900), at(1200), 1.0)]
    rows += [("spike", "a", at(600), at(660), 7.0)]
    feed = spark.createDataFrame(rows, "kind string, subject string, window_start timestamp, window_end timestamp, level double")
    found = incidents.incidents(feed).orderBy("kind", "started_at").collect()
    assert [(r.kind, r.alerts, r.peak) for r in found] == [("bot", 2, 9.0), ("bot", 1, 1.0), ("spike", 1, 7.0)]


def test_only_changed_dates_are_restated(spark, tmp_path):
    access = read_table(spark, data_dir("sf0.001"), "access_log").where(F.col("time_local").isNotNull()).limit(1)
    day = access.withColumns({"time_local": F.lit(at(0)), "log_timestamp": F.lit(at(1))})
    late = day.withColumns({"log_id": F.lit(-1).cast("bigint"), "log_timestamp": F.lit(at(0) + dt.timedelta(days=2))})
    other = day.withColumns({c: F.col(c) - F.expr("interval 3 days") for c in ("time_local", "log_timestamp")})
    other = other.withColumn("log_id", F.lit(-2).cast("bigint"))
    path = str(tmp_path / "daily")
    first = rollups.daily_stats(day.union(other)).withColumn("unique_ips", F.lit(77).cast("bigint"))
    rollups.refresh_rollup(first, path, "date_bucket")
    rollups.restate_rollup(rollups.restated_daily_stats(day.union(late).union(other)), path)
    found = {str(r.date_bucket): (r.total_requests, r.unique_ips) for r in spark.read.parquet(path).collect()}
    assert found == {"2026-04-30": (2, 1), "2026-04-27": (1, 77)}
