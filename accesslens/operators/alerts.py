"""Alert and insight feeds derived from the window detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOT_CLASSES = ["SUSPECTED_BOT", "LIKELY_BOT"]


def spike_alerts(spikes: DataFrame) -> DataFrame:
    """Rows of ``traffic_spikes`` flagged ``SPIKE_DETECTED``, unchanged."""
    return spikes.where(F.col("anomaly_status") == "SPIKE_DETECTED")


def bot_alerts(bots: DataFrame) -> DataFrame:
    """Rows of ``bot_detection`` in a bot class, without the latency mean."""
    return bots.where(F.col("classification").isin(BOT_CLASSES)).drop("avg_processing_time")


def session_insights(sessions: DataFrame) -> DataFrame:
    """Rows of ``session_activity`` without the first and last request times."""
    return sessions.drop("session_start", "session_end")
