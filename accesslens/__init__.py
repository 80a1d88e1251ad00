"""accesslens: web-server access-log analytics on Apache Spark.

Parse and validate raw log lines and JSON messages, land them in partitioned
Parquet tables, compute event-time traffic, error and latency windows on
batch tables and live streams, detect spikes, bots and error bursts, and
answer historical questions with top-k reports, percentiles, sessions and
hourly and daily rollups.
"""

__version__ = "0.1.0"
