"""Land a stream into a partitioned Parquet table, exactly once.

Each micro-batch is written with dynamic partition overwrite into
partitions keyed by (event date, event hour, ``landing_batch``).  A batch
that is replayed after a failure (same batch id, same input files, recorded
in the checkpoint's offset log) overwrites exactly the partitions its first
attempt wrote, so a restart neither loses nor repeats rows.  Inside a batch
rows are range-partitioned and sorted by time, which streaming plans do not
allow but ``foreachBatch`` does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.upkeep import write_tasks

BATCH_COLUMN = "landing_batch"


def _overwrite_batch(df: DataFrame, path: str, partition_cols: list[str], sort_col: str | None) -> None:
    keys = partition_cols + ([sort_col] if sort_col else [])
    out = df.repartitionByRange(write_tasks(df.sparkSession, df), *keys).sortWithinPartitions(*keys) if keys else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_cols, BATCH_COLUMN)
        .parquet(path)
    )


def land_stream(
    stream: DataFrame,
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
    table_path: str,
    checkpoint: str,
    partition_cols: list[str],
    quarantine_path: str | None = None,
    sort_col: str | None = "time_local",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that lands ``stream`` in ``table_path``.

    ``split`` turns one micro-batch into (accepted rows, rejected rows); the
    accepted rows must carry ``partition_cols``.  Rejected rows go to
    ``quarantine_path`` partitioned by batch only.  With ``available_now``
    the query processes everything present and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted, rejected = split(batch)
            _overwrite_batch(accepted.withColumn(BATCH_COLUMN, F.lit(batch_id)), table_path, partition_cols, sort_col)
            if quarantine_path is not None and rejected is not None:
                _overwrite_batch(rejected.withColumn(BATCH_COLUMN, F.lit(batch_id)), quarantine_path, [], None)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
