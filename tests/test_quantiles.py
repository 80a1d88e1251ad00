"""The bounded exact percentile equals Spark's exact ``percentile``."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from accesslens.operators.quantiles import exact_percentile


def test_matches_exact_percentile_on_skewed_groups(spark):
    rng = random.Random(7)
    # Made up for the test: one hot group with many distinct values, small
    # groups, ties, a one-row group and NULLs.
    rows = [("hot", rng.random() * 1e6) for _ in range(20000)]
    rows += [("ties", float(v)) for v in [1, 1, 1, 2, 2, 3]]
    rows += [("one", 42.0), ("nulls", None), ("nulls", 5.0)]
    rows += [(f"g{i % 50}", rng.gauss(0, 1)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double")
    for p in (0.0, 0.5, 0.95, 0.99, 1.0):
        got = {r.k: r.q for r in exact_percentile(df, ["k"], "v", p, accuracy=1000, name="q").collect()}
        want = {r.k: r.q for r in df.groupBy("k").agg(F.percentile("v", p).alias("q")).collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])), (p, k, got[k], want[k])
