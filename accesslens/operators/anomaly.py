"""Learned anomaly scoring of client traffic windows.

Instead of fixed thresholds, each (window, address) is described by four
features, all on a log scale: requests, errors, distinct pages and mean
latency.  A baseline is learned from the data itself: per feature the
median and the median absolute deviation (MAD), both with
``percentile_approx`` so the fit keeps a bounded summary whatever the row
count.  A window's score is the largest modified z-score over the features,
``0.6745 * |x - median| / MAD`` (the mean absolute deviation stands in
when the MAD is 0); scores above 3.5, the usual cut-off for modified
z-scores, are flagged.

The fit is two global aggregations that each return one row of a few
numbers; scoring is a projection with those numbers as literals, so no join
and no rows pass through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.operators.windows import all_rows, error_rows, per_window

FEATURES = ["f_requests", "f_errors", "f_pages", "f_latency"]
Z_SCALE = 0.6745
# Scale of the mean absolute deviation used when the MAD is 0 (sqrt(pi/2)).
MEAN_DEVIATION_SCALE = 1.253314
DEFAULT_CUTOFF = 3.5
# Smallest spread of a feature, in log units (a factor of about 1.65).
MIN_SPREAD = 0.5


def window_features(df: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Per window and address: raw measures and the model features."""
    agg = per_window(
        df,
        size,
        ["client_ip"],
        {"requests": all_rows(), "errors": error_rows()},
        {"avg_latency": "latency_ms"},
        {"unique_pages": "uri"},
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "client_ip",
        "requests",
        (F.col("errors") / F.col("requests")).alias("error_share"),
        "unique_pages",
        "avg_latency",
        F.log1p("requests").alias("f_requests"),
        F.log1p("errors").alias("f_errors"),
        F.log1p("unique_pages").alias("f_pages"),
        F.log1p(F.coalesce("avg_latency", F.lit(0.0))).alias("f_latency"),
    )


def fit_baseline(
    features: DataFrame, accuracy: int = 10000, min_spread: float = MIN_SPREAD
) -> dict[str, tuple[float, float]]:
    """Median and robust spread of every feature, learned from ``features``.

    The spread is the MAD scaled for the modified z-score; where more than
    half the values equal the median (MAD 0) it falls back to the mean
    absolute deviation, and a constant feature gets spread 0 (ignored).
    Spreads are at least ``min_spread`` (log units), so a feature that is
    almost always the same value does not turn every small change into an
    outlier.
    """
    medians = features.agg(*[F.percentile_approx(f, 0.5, accuracy).alias(f) for f in FEATURES]).first()
    spreads = features.agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.lit(medians[f])), 0.5, accuracy).alias(f"mad_{f}") for f in FEATURES],
        *[F.avg(F.abs(F.col(f) - F.lit(medians[f]))).alias(f"mean_{f}") for f in FEATURES],
    ).first()
    baseline = {}
    for f in FEATURES:
        mad = float(spreads[f"mad_{f}"] or 0.0)
        mean_dev = float(spreads[f"mean_{f}"] or 0.0)
        spread = mad / Z_SCALE if mad > 0 else MEAN_DEVIATION_SCALE * mean_dev
        baseline[f] = (float(medians[f] or 0.0), max(spread, min_spread) if spread > 0 else 0.0)
    return baseline


def _z(feature: str, median: float, spread: float) -> Column:
    if spread <= 0:
        return F.lit(0.0)
    return F.abs(F.col(feature) - F.lit(median)) / F.lit(spread)


def score_windows(
    features: DataFrame, baseline: dict[str, tuple[float, float]], cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Anomaly score and flag of every (window, address)."""
    zs = [_z(f, *baseline[f]) for f in FEATURES]
    score = F.greatest(*zs)
    contributions = F.array(*[F.struct(z.alias("z"), F.lit(f[2:]).alias("feature")) for z, f in zip(zs, FEATURES)])
    return features.select(
        "window_start",
        "window_end",
        "client_ip",
        "requests",
        "error_share",
        "unique_pages",
        "avg_latency",
        score.alias("anomaly_score"),
        F.array_max(contributions)["feature"].alias("top_feature"),
        (score > cutoff).alias("is_anomaly"),
    )


def score_stream(
    logs: DataFrame,
    baseline: dict[str, tuple[float, float]],
    size: str = "5 minutes",
    delay: str = "10 seconds",
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score a live canonical stream with a baseline fitted on history:
    each (window, address) is emitted once, when the watermark closes it."""
    return score_windows(window_features(logs.withWatermark("ts", delay), size), baseline, cutoff)


def learned_anomaly_scoring(df: DataFrame, size: str = "5 minutes", cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Fit the baseline on ``df`` and score every window of it."""
    features = window_features(df, size)
    return score_windows(features, fit_baseline(features), cutoff)
