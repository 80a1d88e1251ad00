"""Removal of passages of 100 bytes or more that occur earlier in the corpus.

Whole suffix arrays of a corpus don't fit one machine, so the work is cut by
content.  Every run of ``SPAN`` bytes contains an *anchor*, the 32 bytes with the
least hash in it; equal passages have equal anchors at equal places.  So only
passages around equal anchors can be equal, and Spark deals anchors to tasks by
their hash.

- Where the whole surroundings of two anchors are equal, the later passage goes.
- Different surroundings of one anchor are joined to one text per task.  Its
  suffixes from the anchors on are sorted, and so are those of the reversed text,
  which read from the anchors back.  Neighbours in these two orders tell how far
  passages agree on either side; those that agree in 100 bytes are repeats.

Null and empty texts stay as they are.  Rows with equal id and text count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.frames import saved, table
from accesslens.llm.wordhash import mix, powers

SPAN = 100
ANCHOR = 32

#: Bytes of surroundings that one task sorts at once, unless one anchor has more.
SORTED_TOGETHER = 1 << 22

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = (1 << 28) - 1


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: place, hash, hash of the surroundings, and where these start and end.

    The surroundings are all runs of ``SPAN`` bytes that hold the anchor.
    """
    n = len(data)
    if n < SPAN:
        return (np.empty(0, np.int64),) * 5
    raw = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(raw * powers(_BASE, n), out=sums[1:])
    back = powers(_INVERSE, n)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: n - ANCHOR + 1])
    least = (hashes & ~np.uint64(_PLACES)) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = SPAN - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    at = np.unique(least & np.uint64(_PLACES)).astype(np.int64)
    start, end = np.maximum(at - (SPAN - ANCHOR), 0), np.minimum(at + SPAN, n)
    around = mix((sums[end] - sums[start]) * back[start]) + (at - start).astype(np.uint64)
    return at, hashes[at].view(np.int64), around.view(np.int64), start, end


def occurrences(docs: DataFrame) -> DataFrame:
    """One row per anchor of ``docs`` (``doc``, ``version``, ``data``).

    ``later`` marks those whose surroundings occur earlier among the rows read
    together.  They need no comparison with others, so they get a number of
    their own as ``anchor``; a passage that very many documents share thus
    doesn't send them all to one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                part = part.take(pc.sort_indices(part, sort_keys=[("doc", "ascending"), ("version", "ascending")]))
                ids = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
                found = [anchors(b"" if i and ids[i] == ids[i - 1] else d.as_py()) for i, d in enumerate(part.column(2))]
                row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                at, anchor, around, start, end = (np.concatenate(c) for c in zip(*found))
                later = np.ones(len(around), bool)
                later[np.unique(around, return_index=True)[1]] = False
                own = mix((around + start).view(np.uint64) ^ mix(part.column(1).to_numpy().view(np.uint64)[row])).view(np.int64)
                columns = [np.where(later, own, anchor), around, at, end, later]
                yield pa.RecordBatch.from_arrays([*(part.column(i).take(pa.array(row)) for i in (0, 1)), *map(pa.array, columns)], names)

    names = ["doc", "version", "anchor", "around", "at", "end", "later"]
    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, version long, anchor long, around long, at long, end long, later boolean")


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    padded = np.concatenate([text, np.zeros(SPAN + 16, np.uint8)])
    return np.ndarray((len(padded) - 8,), ">u8", padded, strides=(1,))


def sorted_suffixes(text: np.ndarray, places: np.ndarray, depth: int = SPAN) -> np.ndarray:
    """Indices of ``places`` in the order of the first ``depth`` bytes or more from there on.

    Each pass sorts what still ties by the next eight bytes.
    """
    eights = _eights(text)
    keys = eights[places].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    tie = np.append(keys[1:] == keys[:-1], False)
    for at in range(8, depth, 8):
        tied = np.flatnonzero(tie | np.append(False, tie[:-1]))
        if not len(tied):
            break
        group = np.cumsum(~np.append(False, tie[:-1]))[tied]
        keys = eights[np.minimum(places[order[tied]] + at, len(eights) - 1)].astype(np.uint64)
        by = np.lexsort((keys, group))
        order[tied], keys = order[tied][by], keys[by]
        tie[tied] = np.append((keys[1:] == keys[:-1]) & (group[1:] == group[:-1]), False)
    return order


def common_prefixes(text: np.ndarray, places: np.ndarray, depth: int = SPAN) -> np.ndarray:
    """Bytes that the suffix at each of ``places`` shares with the one before it, counted up to ``depth`` or a little more."""
    eights, shared = _eights(text), np.zeros(len(places), np.int64)
    active = np.arange(1, len(places))
    for at in range(0, depth, 8):
        differ = eights[places[active] + at].astype(np.uint64) ^ eights[places[active - 1] + at].astype(np.uint64)
        shared[active] += sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        active = active[differ == 0]
    return shared


def _alike(text: np.ndarray, places: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function that numbers ``places`` so that those with the same first bytes, as many as asked for, get the same number."""
    order = sorted_suffixes(text, places)
    shared = common_prefixes(text, places[order])

    def numbers(depth: int) -> np.ndarray:
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(shared < depth)
        return out

    return numbers


def repeated_in(rows: pd.DataFrame) -> pd.DataFrame:
    """What the runs of ``SPAN`` bytes around each anchor cover that occur earlier around another one.

    They all hold the anchor, so they cover one range.
    """
    rows = rows.sort_values(["doc", "version", "at"])
    sizes, at = rows["data"].map(len).to_numpy(), rows["at"].to_numpy()
    before = np.minimum(at, SPAN - ANCHOR)
    text, places = np.frombuffer(b"".join(rows["data"]), np.uint8), np.cumsum(sizes) - sizes + before
    ahead, back = _alike(text, places), _alike(text[::-1], len(text) - places)
    nearest, farthest = np.full(len(rows), SPAN), np.full(len(rows), -1)
    for lead in range(SPAN - ANCHOR + 1):  # bytes of the run before the anchor
        whole = np.flatnonzero((before >= lead) & (sizes - before >= SPAN - lead))
        run = back(lead)[whole] * (len(rows) + 1) + ahead(SPAN - lead)[whole]
        later = whole[pd.Series(run).duplicated().to_numpy()]
        nearest[later], farthest[later] = np.minimum(nearest[later], lead), lead
    found = rows.loc[:, ["doc", "version"]].assign(start=at - farthest, end=at - nearest + SPAN)
    return found[farthest >= 0]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as ranges that don't touch."""
    by = np.argsort(starts, kind="stable")
    starts, ends = starts[by], np.maximum.accumulate(ends[by])
    new = np.append(True, starts[1:] > ends[:-1]) if len(starts) else np.empty(0, bool)
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(starts) else ends


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges of ``docs`` (``doc``, ``version``, ``data``) to remove; they may overlap."""
    kind = docs.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, version long, start long, end long"
    dealt = occurrences(docs).repartition("anchor")
    first = F.rank().over(Window.partitionBy("anchor", "around").orderBy("doc", "version", "at"))
    every = Window.partitionBy("anchor")
    judged = dealt.withColumns({"nth": F.when(F.col("later"), 2).otherwise(first), "several": F.min("around").over(every) != F.max("around").over(every)})
    judged = judged.where("nth > 1 or several").withColumn("start", F.greatest(F.col("at") - (SPAN - ANCHOR), F.lit(0)))
    judged = saved(judged, "repeated-anchors")

    places = judged.where("nth = 1").groupBy("doc", "version").agg(F.collect_set(F.struct("anchor", "at", "start", "end")).alias("places"))
    cut = F.expr("transform(places, p -> struct(p.anchor, p.at, substring(data, cast(p.start + 1 as int), cast(p.end - p.start as int)) as data))")
    around = docs.dropDuplicates(["doc", "version"]).join(places, ["doc", "version"]).select("doc", "version", F.inline(cut))
    around = around.repartition("anchor").sortWithinPartitions("anchor")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["data"].map(len).sum())
            if size > SORTED_TOGETHER:
                rows = pd.concat(held)
                last = rows["anchor"] == rows["anchor"].iloc[-1]
                if not last.all():
                    yield repeated_in(rows[~last])
                held, size = [rows[last]], int(rows[last]["data"].map(len).sum())
        if held:
            rows = pd.concat(held)
            if len(rows):
                yield repeated_in(rows)

    return judged.where("nth > 1").select("doc", "version", "start", "end").union(around.mapInPandas(run, schema))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes ``kept`` of every row."""
    data = F.encode(F.coalesce(docs[text], F.lit("")), "utf-8")
    docs = docs.select(docs[doc_id].alias("doc"), F.xxhash64(data).alias("version"), data.alias("data"))
    ranges = repeated_ranges(docs.where("doc is not null"))
    ranges = ranges.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    kind = docs.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                pairs = np.array([(r["start"], r["end"]) for r in ranges or []], np.int64).reshape(-1, 2)
                starts, ends = merged(pairs[:, 0], pairs[:, 1])
                kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)]))
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(ranges, ["doc", "version"], "left").select("doc", "data", "ranges")
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Removed bytes of every row of ``documents``, with a digest of what remains."""
    done = without_repeats(table(spark, folder, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
