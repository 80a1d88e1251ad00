"""Line deduplication against levelled, sorted runs of line hashes.

A line that several documents hold stays only in the one with the smallest id.
Documents arrive in batches of ascending ids.  What earlier batches hold lies
in *runs*: tables of line hashes, bucketed and sorted by hash, no hash in two
of them.  A batch is merge-joined with the runs as they lie, without shuffling
or sorting them again; the hashes that no run knows form a new run on level 0,
and ``fanout`` runs of one level are merged into one run of the next, so there
are few runs to join however many batches came.

A shared line costs one row per task and batch before the shuffle (partial
aggregation), and the joins are plain equi-joins that adaptive execution may
split where one line fills a partition.

Null and empty texts are one empty line.  Rows without an id are returned
unchanged and are not remembered.  Rows that share an id count as one document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.frames import SPACES, ascii_lower, free_name, let, saved, table

#: Shorter keys (closing brackets, numbering) repeat by chance and always stay.
MIN_KEY = 10

KEY = ["h1", "h2"]

#: Ids from which the bounds of the batches are taken.
SAMPLE_IDS = 1000

#: Lets Spark rely on the order of a bucket that is a single file.
FILE_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def keyed_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line with a key of at least ``MIN_KEY`` characters: its document, place and 128-bit hash.

    ``version`` tells apart texts that share an id.
    """
    body = F.coalesce(docs[text], F.lit(""))
    lines = docs.where(docs[doc_id].isNotNull()).select(
        docs[doc_id].alias("doc"), F.xxhash64(body).alias("version"), F.posexplode(F.split(body, "\n")).alias("place", "line")
    )
    keys = lines.where(F.char_length("line") >= MIN_KEY).select("doc", "version", "place", line_key(F.col("line")).alias("key"))
    hashes = [F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2")]
    return keys.where(F.char_length("key") >= MIN_KEY).select("doc", "version", "place", *hashes)


@contextmanager
def file_order(spark: SparkSession) -> Iterator[None]:
    """Plan scans of bucketed tables as sorted while the block runs."""
    before = spark.conf.get(FILE_ORDER, "false")
    spark.conf.set(FILE_ORDER, "true")
    try:
        yield
    finally:
        spark.conf.set(FILE_ORDER, before)


@dataclass
class LineRuns:
    """The line hashes seen so far, each with the smallest id of a document that holds it.

    Runs have one bucket, and one file, per shuffle partition of the session,
    so they grow wider with the setting that the size of the data asks for.
    """

    spark: SparkSession
    fanout: int = 3
    buckets: int = 0
    runs: list[tuple[int, str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.buckets = self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{level}_{uuid.uuid4().hex}"
        self.runs.append((level, name))
        tidy = rows.repartition(self.buckets, *KEY)
        tidy.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name)

    def matched(self, lines: DataFrame) -> DataFrame:
        """The distinct keys of ``lines`` with their first owner, and whether they are new and shared."""
        keys = lines.groupBy(*KEY).agg(F.min("doc").alias("owner"), (F.min("doc") < F.max("doc")).alias("shared"))
        known = []
        for i, (_, name) in enumerate(self.runs):
            run = self.spark.table(name).select(*KEY, F.col("owner").alias(f"owner{i}"))
            keys = keys.join(run.hint("merge"), KEY, "left")
            known.append(F.col(f"owner{i}"))
        earlier = F.coalesce(*known, F.lit(None))
        owner, shared = F.coalesce(earlier, "owner").alias("owner"), (earlier.isNotNull() | F.col("shared")).alias("shared")
        return keys.select(*KEY, owner, earlier.isNull().alias("fresh"), shared)

    def add(self, lines: DataFrame) -> DataFrame:
        """Remember the keyed ``lines`` of the next batch; return those to drop.

        A line goes if a document with a smaller id holds its key, in an
        earlier batch (which has smaller ids only) or in this one.
        """
        with file_order(self.spark):
            found = saved(self.matched(lines), "line-keys")
        self._write(found.where("fresh").select(*KEY, "owner"), 0)
        self._compact()
        return lines.join(found.where("shared"), KEY).where("owner < doc").select("doc", "version", "place")

    def _compact(self, level: int = 0) -> None:
        """Merge the runs of a level into one of the next once there are ``fanout`` of them."""
        full = [name for at, name in self.runs if at == level]
        if len(full) < self.fanout:
            return
        merged = self.spark.table(full[0])
        for name in full[1:]:
            merged = merged.union(self.spark.table(name))
        self._write(merged, level + 1)
        self._drop(full)
        self._compact(level + 1)

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.runs = [run for run in self.runs if run[1] not in names]

    def close(self) -> None:
        """Drop the run tables."""
        self._drop([name for _, name in self.runs])


def batch_bounds(docs: DataFrame, doc_id: str, batches: int) -> list:
    """Ids, of any type with an order, that part ``docs`` into about equal batches.

    They come from the ``SAMPLE_IDS`` ids with the least hashes; uneven batches
    change the cost alone.
    """
    ids = docs.select(F.col(doc_id).alias("id")).where("id is not null")
    found = sorted(row["id"] for row in ids.orderBy(F.xxhash64("id")).limit(SAMPLE_IDS).collect())
    return sorted({found[len(found) * i // batches] for i in range(1, batches)}) if found else []


def lines_to_drop(docs: DataFrame, doc_id: str, text: str, batches: int) -> DataFrame:
    """Per document with lines to drop: ``doc``, ``version`` and their places."""
    cuts = batch_bounds(docs, doc_id, batches)
    batch = sum((F.col("doc") > c).cast("int") for c in cuts) if cuts else F.lit(0)
    lines = saved(keyed_lines(docs, doc_id, text).withColumn("batch", batch), "keyed-lines")
    runs = LineRuns(docs.sparkSession)
    try:
        drops = [saved(runs.add(lines.where(F.col("batch") == i)), "dropped-lines") for i in range(len(cuts) + 1)]
    finally:
        runs.close()
    every = drops[0]
    for more in drops[1:]:
        every = every.union(more)
    return every.groupBy("doc", "version").agg(F.collect_set("place").alias("places"))


def without_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = 4) -> DataFrame:
    """``docs`` with a struct column ``lines``: ``n_lines``, ``n_dropped`` and the remaining ``text``.

    The struct's name is lengthened if ``docs`` has such a column; it is the last one.
    """
    drops = lines_to_drop(docs, doc_id, text, batches)
    name, body = free_name(docs, "lines"), F.coalesce(docs[text], F.lit(""))
    joined = docs.join(drops, (docs[doc_id] == drops["doc"]) & (F.xxhash64(body) == drops["version"]), "left")

    def cut(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drops["places"])
        kept = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
        return F.when(drops["places"].isNull(), body).otherwise(kept)

    result = let(
        F.split(body, "\n"),
        lambda lines: F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.size(drops["places"]), F.lit(0)).cast("long").alias("n_dropped"),
            cut(lines).alias("text"),
        ),
    )
    return joined.select(*[docs[c] for c in docs.columns], result.alias(name))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every row of ``documents``, with a digest of what remains."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    done = without_lines(docs)
    return done.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))
