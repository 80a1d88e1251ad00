"""Exact interpolated percentiles with bounded per-group state.

``percentile`` keeps a value -> count map per group, which is small for
millisecond latencies but grows with every distinct value for continuous
measures such as microsecond lags.  This selects the exact order statistics
instead, touching only a few rows per group:

1. per group, ``n`` and a fixed-size quantile sketch give two values ``a``
   and ``b`` whose ranks bracket the wanted rank ``p * (n - 1)`` with a
   margin of a few times the sketch's rank error;
2. one pass counts the rows below ``a`` and keeps only the rows in
   ``[a, b]`` (about ``6 n / accuracy`` of them per group);
3. the kept rows are numbered in value order per group, and the rows at the
   two ranks around ``p * (n - 1)`` are interpolated.

Every step checks its bracket; a group whose bracket missed (never seen, but
the sketch bound is probabilistic in edge cases) is answered by the exact
``percentile`` on that group alone.  The join of rows to their group's
bounds is keyed by group with one bound row per key, so adaptive execution
splits a hot group on the row side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(
    df: DataFrame, keys: list[str], value: str, p: float, accuracy: int = 10000, name: str = "percentile"
) -> DataFrame:
    """``keys`` plus ``name``: the linear-interpolation percentile ``p`` of
    non-NULL ``value`` per group (position ``p * (n - 1)`` of the sorted
    values).  Groups without values are absent."""
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    margin = 3.0 / accuracy
    fractions = [max(0.0, p - margin), min(1.0, p + margin)]
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", fractions, accuracy).alias("_ab"),
    )
    bounds = bounds.select(
        *keys,
        "_n",
        F.col("_ab")[0].alias("_a"),
        F.col("_ab")[1].alias("_b"),
        (F.lit(p) * (F.col("_n") - 1)).alias("_pos"),
    )
    joined = rows.join(bounds, keys)
    below = joined.groupBy(*keys).agg(F.sum(F.when(F.col("_v") < F.col("_a"), 1).otherwise(0)).alias("_below"))
    inside = joined.where((F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b")))
    order = Window.partitionBy(*keys).orderBy("_v")
    ranked = inside.withColumn("_rank", F.row_number().over(order) - 1).join(below, keys)
    lo = F.floor("_pos") - F.col("_below")
    picked = ranked.where((F.col("_rank") == lo) | (F.col("_rank") == lo + 1))
    per_group = picked.groupBy(*keys).agg(
        F.max(F.when(F.col("_rank") == lo, F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_rank") == lo + 1, F.col("_v"))).alias("_hi_v"),
        F.first("_pos").alias("_pos"),
        F.first("_n").alias("_n"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    interpolated = F.when(frac == 0, F.col("_lo_v")).otherwise(
        F.col("_lo_v") + frac * (F.col("_hi_v") - F.col("_lo_v"))
    )
    ok = F.col("_lo_v").isNotNull() & ((frac == 0) | F.col("_hi_v").isNotNull())
    found = per_group.select(*keys, interpolated.alias(name), ok.alias("_ok"))
    answered = found.where("_ok").drop("_ok")
    missed = bounds.select(*keys).join(answered.select(*keys), keys, "left_anti")
    fallback = (
        rows.join(missed, keys, "left_semi").groupBy(*keys).agg(F.percentile("_v", p).alias(name))
    )
    return answered.unionByName(fallback)
