"""Traffic spikes on a live stream, with each address's recent history as
keyed state.

Spark rejects analytic windows on streams, and ``applyInPandasWithState``
cannot follow an aggregation in append mode, so the detector is two
queries.  The first emits closed per-minute address counts above the
threshold (``spike_counts`` in :mod:`accesslens.streaming.runner`) to a
Parquet folder.  The second reads that folder as a stream, groups by
address, and keeps the last ``lookback`` counts per address in state: each
new count is compared with the mean of the kept ones.  The second query must
read whole commits of the first (no ``maxFilesPerTrigger``): one commit
spreads an address's windows over several files, and only a whole commit is
known to hold them all, in window order relative to earlier commits.  State is one short
array per address that ever qualified, and survives restarts in the
checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = (
    "window_start timestamp, window_end timestamp, client_ip string, request_count bigint, "
    "avg_requests_last_5min double, anomaly_status string"
)
STATE_SCHEMA = "history array<bigint>"


def _classifier(lookback: int, factor: float):
    def classify(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        history = list(state.get[0]) if state.exists else []
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames).sort_values("window_start", kind="stable")
        baselines, labels = [], []
        for count in rows["request_count"].tolist():
            recent = history[-lookback:]
            mean = sum(recent) / len(recent) if recent else None
            baselines.append(mean)
            labels.append("SPIKE_DETECTED" if mean is not None and count > factor * mean else "NORMAL")
            history = (recent + [int(count)])[-lookback:]
        state.update((history,))
        yield pd.DataFrame(
            {
                "window_start": rows["window_start"].values,
                "window_end": rows["window_end"].values,
                "client_ip": rows["client_ip"].values,
                "request_count": rows["request_count"].astype("int64").values,
                "avg_requests_last_5min": pd.array(baselines, dtype="Float64").astype("float64"),
                "anomaly_status": labels,
            }
        )

    return classify


def classify_spike_stream(counts: DataFrame, lookback: int = 5, factor: float = 3.0) -> DataFrame:
    """Classify a stream of closed (window, address, count) rows."""
    return counts.groupBy("client_ip").applyInPandasWithState(
        _classifier(lookback, factor),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
