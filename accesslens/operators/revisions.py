"""Tables of results that are revised: each revision adds rows, readers take the newest per key.

A revision is one partition.  Writing it again with the same number replaces
it, so a writer that is restarted neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.sources.tables import is_directory

REVISION = "revision"


def write_revision(rows: DataFrame, path: str, number: int) -> None:
    """Store ``rows`` at ``path`` as revision ``number``."""
    out = rows.withColumn(REVISION, F.lit(number).cast("bigint")).write.mode("overwrite")
    out.option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(REVISION).parquet(path)


def read_revisions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All revisions at ``path``; no rows if nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField(REVISION, T.LongType())])
    return spark.read.schema(full).parquet(path) if is_directory(spark, path) else spark.createDataFrame([], full)


def latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per ``keys``, which may be null, with the columns of ``schema``."""
    values = [name for name in schema.names if name not in keys]
    newest = F.max_by(F.struct(*values), REVISION).alias("newest")
    return read_revisions(spark, path, schema).groupBy(*keys).agg(newest).select(*keys, "newest.*").select(*schema.names)
