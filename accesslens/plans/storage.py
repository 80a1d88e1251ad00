"""Named table jobs: write the access and error-log tables and read them
back, pruned scans, inventories, compaction and retention.

Tables lie under the cluster's shared checkpoint folder.  Questions about the
access table share one, which is landed again only when the log has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.operators import upkeep
from accesslens.plans.workspace import new_location
from accesslens.schema import ERROR_LOG
from accesslens.sources.tables import read_table, table_path

AS_OF = "2026-04-30 23:59:59"
DAY = "2026-04-30"


#: Access tables landed by this process: application, source and its state, to path.
_LANDED: dict[tuple, str] = {}


def source_state(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a file at ``path`` is added, removed or replaced; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(each)).first())


def landed_access_table(spark: SparkSession, warehouse: str, fresh: bool = False) -> str:
    """Path of an access table holding all rows that ``access_log`` has now.

    The log is landed once and again when its files have changed, or if ``fresh``.
    """
    source = table_path(warehouse, "access_log")
    state = (spark.sparkContext.applicationId, source, *source_state(spark, source))
    if fresh or state not in _LANDED:
        path = new_location(spark, "access_table")
        upkeep.write_access_table(read_table(spark, warehouse, "access_log"), path)
        _LANDED[state] = path
    return _LANDED[state]


def write_access_table_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """All access rows written as a fresh access table and read back."""
    path = landed_access_table(spark, warehouse, fresh=True)
    table = upkeep.read_access_table(spark, path)
    return table.select(*[f.name for f in upkeep.ACCESS_TABLE.fields])


def day_request_count_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """One day's requests and errors from the access table, pruned to that day."""
    table = upkeep.read_access_table(spark, landed_access_table(spark, warehouse))
    return upkeep.day_request_count(table, DAY)


def day_error_listing_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """One day's failed requests in time order, pruned and pushed down."""
    table = upkeep.read_access_table(spark, landed_access_table(spark, warehouse))
    return upkeep.day_error_listing(table, DAY)


def file_inventory_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows, bytes and time range per data file of the access table."""
    table = upkeep.read_access_table(spark, landed_access_table(spark, warehouse))
    return upkeep.file_inventory(table)


def partition_inventory_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows, files and bytes per partition of the access table."""
    table = upkeep.read_access_table(spark, landed_access_table(spark, warehouse))
    return upkeep.partition_inventory(upkeep.file_inventory(table))


def compact_with_retention_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """The access table rewritten into fewer sorted files without expired dates."""
    src = landed_access_table(spark, warehouse)
    dst = new_location(spark, "access_table_compacted")
    upkeep.compact_table(spark, src, dst, AS_OF, keep_days=90)
    return upkeep.read_access_table(spark, dst).select(
        "log_id",
        "time_local",
        "remote_addr",
        "request",
        "status",
        "body_bytes_sent",
        "request_time",
        "processing_date",
        "processing_hour",
    )


def retention_expiry_report_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows a 90-day retention removes, per expired date."""
    return upkeep.retention_expiry_report(read_table(spark, warehouse, "access_log"), AS_OF, keep_days=90)


def land_error_log_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Error-log entries written partitioned by date and level, read back."""
    path = new_location(spark, "error_table")
    upkeep.write_error_table(read_table(spark, warehouse, "error_log"), path)
    data_cols = [f for f in ERROR_LOG.fields if f.name != "log_level"]
    schema = T.StructType(
        data_cols + [T.StructField("processing_date", T.DateType()), T.StructField("log_level", T.StringType())]
    )
    table = spark.read.schema(schema).parquet(path)
    return table.select(*[f.name for f in ERROR_LOG.fields], "processing_date")
