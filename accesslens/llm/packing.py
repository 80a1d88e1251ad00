"""Best-fit packing of tokenised documents into sequences of fixed length.

How many documents have which length is all that packing needs, and there are
no more lengths than tokens in a sequence.  So Spark counts the lengths, the
driver plans on the counts, and each document finds its place from its length
and its number among those of the same length.

The plan first applies Martello and Toth's dominance reduction: a document that
can only stand alone, or with one other, or whose best partner fills the
sequence exactly, is fixed with that partner for good, since some optimal
packing does the same.  Best fit, longest first, packs what remains.

Null and empty texts hold only the end token.  Rows that share an id are packed
one by one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.frames import saved, table
from accesslens.llm.tokens import tokenizer
from accesslens.llm.wordhash import chunks

LENGTH = 4096
END_TOKEN = 1

#: Documents of one length that one task numbers.
NUMBERED_TOGETHER = 20_000


class Plan:
    """Places for documents given how many there are of each length.

    ``runs`` has rows (length, first number, first sequence, offset, per
    sequence): documents of that length, from that number on, lie one after the
    other, ``per sequence`` of them in each sequence from that offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for size, n in counts.items():
            self.left[size] = n
        self.used = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._reduce()
        self.fixed = self.sequences
        self._best_fit()

    def _place(self, size: int, n: int, sequence: int, offset: int, each: int = 1) -> None:
        self.runs.append((size, int(self.used[size]), sequence, offset, each))
        self.used[size] += n
        self.left[size] -= n

    def _fix(self, sizes: list[int], times: int) -> None:
        offset = 0
        for size in sizes:
            self._place(size, times, self.sequences, offset)
            offset += size
        self.sequences += times

    def _partner(self, size: int) -> int | None:
        """The partner that dominates all other company of ``size``; 0 for none, null if nothing dominates."""
        room = self.capacity - size
        self.left[size] -= 1
        fits = np.flatnonzero(self.left[: room + 1])
        least = np.flatnonzero(self.left)[:2]
        second = least[0] if len(least) and self.left[least[0]] > 1 else least[-1] if len(least) > 1 else self.capacity
        self.left[size] += 1
        if not len(fits):
            return 0
        if fits[-1] == room or fits[0] + second > room:
            return int(fits[-1])
        return None

    def _reduce(self) -> None:
        changed = True
        while changed:
            changed = False
            for size in range(self.capacity, 0, -1):
                while self.left[size] and (partner := self._partner(size)) is not None:
                    changed = True
                    if partner == 0:
                        self._fix([size], int(self.left[size]))
                    elif partner == size:
                        self._fix([size, size], int(self.left[size] // 2))
                    else:
                        self._fix([size, partner], int(min(self.left[size], self.left[partner])))

    def _best_fit(self) -> None:
        room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, sequences)
        for size in range(self.capacity, 0, -1):
            for free in sorted(r for r in room if r >= size):
                while room[free] and self.left[size]:
                    self._fill(room, size, free, *room[free].pop())
                if not room[free]:
                    del room[free]
                if not self.left[size]:
                    break
            if self.left[size]:
                n = -(-int(self.left[size]) // (self.capacity // size))
                self.sequences += n
                self._fill(room, size, self.capacity, self.sequences - n, n)

    def _fill(self, room: dict[int, list[tuple[int, int]]], size: int, free: int, first: int, n: int) -> None:
        """Put documents of ``size`` into ``n`` equal sequences, as many into each as fit, while there are any."""
        each = free // size
        full = min(n, int(self.left[size]) // each)
        offset = self.capacity - free
        parts = [(first, full, each), (first + full, 1, int(self.left[size]) - full * each)] if full < n else [(first, n, each)]
        taken = 0
        for start, many, inside in parts:
            if many and inside:
                self._place(size, many * inside, start, offset, inside)
                room.setdefault(free - inside * size, []).append((start, many))
                taken += many
        if taken < n:
            room.setdefault(free, []).append((first + taken, n - taken))


def token_pieces(docs: DataFrame, vocabulary: str, doc_id: str, text: str, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks(texts, 1 << 23):
                rows = []
                for k, ids in enumerate(encoder.encode(texts[a:b]), a):
                    ids = np.append(ids, END_TOKEN).astype("<u4")
                    for i, start in enumerate(range(0, len(ids), length)):
                        part = ids[start : start + length]
                        rows.append((k, i, start, len(part), zlib.crc32(part)))
                of, *columns = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), *columns], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` (written to storage, as they are read twice) with ``sequence_id`` and ``offset``.

    Documents of one length are numbered in groups of bounded size.
    """
    total = pieces.count()
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(total // NUMBERED_TOGETHER + 1)).alias("group")
    pieces = pieces.select("*", group)
    sizes = pieces.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(sizes.select("length", "group", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "length-counts")
    plan = Plan({r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (size.to_numpy() << 48) + number.to_numpy(), side="right") - 1
        _, start, sequence, offset, each = runs[run].T
        nth = number.to_numpy() - start
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * size.to_numpy()})

    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("nth", F.row_number().over(order) - 1).join(sizes.drop("n"), ["length", "group"])
    placed = numbered.withColumn("place", place("length", F.col("first") + F.col("nth")))
    return placed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "place.*")


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``length`` tokens.

    ``vocabulary`` is a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(token_pieces(docs, vocabulary, doc_id, text, length), "token-pieces"), length)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every row of ``documents`` in sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"))
