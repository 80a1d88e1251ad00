"""Benchmark decontamination under edit distance.

A document leaks a benchmark item if some stretch of it turns into the item by
editing at most a fifth of the item's words.  Words are lower-case runs of
letters and digits, so punctuation and line breaks don't hide a leak; in scripts
without spaces each character is a word.

1. An item that allows e edits is cut into e + 1 segments.  An edit changes one
   segment at most, so every leak holds one of them word for word; segments
   found in a document propose places.  No leak is lost here.
2. Places that share too few word pairs with the benchmark to be within the
   distance are left out (a bound, not a guess).
3. The exact edit distance decides.  Both ends of the stretch are free, so words
   around it and the ends of the document cost nothing.

The benchmark goes to the executors in blocks of bounded size, one pass over
the documents per block; documents are never shuffled.  Null and empty texts
leak nothing; items below five words must occur word for word.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.frames import free_name, table
from accesslens.llm.wordhash import chunks, mix, word_hashes

#: Share of an item's words that may be edited.
TOLERANCE = 0.2
#: Characters of benchmark text sent to the executors at once.
BLOCK_CHARS = 4_000_000

_TABLE = 1 << 20
#: Proposed places looked at together, and words of text compared together.
_PLACES, _CELLS = 1 << 20, 1 << 15


def item_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower())[1]


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, along the last axis."""
    salts = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    places = max(0, words.shape[-1] - size + 1)
    return sum((words[..., k : k + places] * salts[k] for k in range(size)), np.uint64(0))


def closest(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row by row the stretch of ``texts`` with the least word edit distance to ``items``: distance, start and end.

    Each cell holds the distance times ``unit`` plus the start of the stretch.
    """
    unit = texts.shape[1] + 1
    steps = np.arange(unit)
    row = np.tile(steps, (len(texts), 1))
    for i in range(items.shape[1]):
        best = row + unit
        np.minimum(best[:, 1:], row[:, :-1] + (items[:, i : i + 1] != texts) * unit, out=best[:, 1:])
        row = np.minimum.accumulate(best - steps * unit, axis=1) + steps * unit
    end = unit - 1 - row[:, ::-1].argmin(axis=1)
    return *np.divmod(row[np.arange(len(row)), end], unit), end


class LeakFinder:
    """Index of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], tolerance: float = TOLERANCE):
        self.tolerance = tolerance
        lengths = defaultdict(list)
        for item, words in items:
            lengths[len(words)].append((item, words))
        self.items = {n: (np.array([i for i, _ in x]), np.stack([w for _, w in x])) for n, x in sorted(lengths.items())}
        self.known = np.zeros(_TABLE, np.uint64)
        segments = defaultdict(list)
        for k, (n, (_, words)) in enumerate(self.items.items()):
            for row in words:
                self.known[self.pairs(row)] |= np.uint64(1) << np.uint64(k % 64)
            cuts = [n * i // (self.edits(n) + 1) for i in range(self.edits(n) + 2)]
            for a, b in zip(cuts, cuts[1:]):
                same = np.ones(len(words), np.int64)
                segments[b - a].append(np.stack([grams(words[:, a:b], b - a)[:, 0].view(np.int64), same * k, np.arange(len(words)), same * a]))
        self.segments = {size: self._table(np.concatenate(x, axis=1)) for size, x in segments.items()}

    @staticmethod
    def pairs(words: np.ndarray) -> np.ndarray:
        """Place of each pair of neighbouring words in ``known``, whose bits say which item lengths have it."""
        return (mix(words[..., :-1] * np.uint64(3) + words[..., 1:]) % np.uint64(_TABLE)).astype(np.int64)

    def edits(self, n: int) -> int:
        return int(self.tolerance * n) if n >= 5 else 0

    @staticmethod
    def _table(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes, which of their first 20 bits occur, and length number, item and offset of each segment."""
        segments = segments[:, np.argsort(segments[0].view(np.uint64), kind="stable")]
        keys, occurs = segments[0].view(np.uint64), np.zeros(1 << 20, bool)
        occurs[keys >> np.uint64(44)] = True
        return keys, occurs, segments[1:]

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """Leaks as (text number, item id, first word, words, edits), the best one of those that overlap."""
        texts = [t.lower() for t in texts]
        starts, words = word_hashes("\n".join(texts))
        ends = np.cumsum([len(t) + 1 for t in texts])
        text_of = np.searchsorted(ends, starts, side="right")
        last = np.searchsorted(text_of, np.arange(len(texts)), side="right")
        opening = np.concatenate([[0], last])
        best: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        lengths = list(self.items)
        for kinds, rows, places, owners in self._places(words, text_of, last):
            for k in np.unique(kinds).tolist():
                mine = np.flatnonzero(kinds == k)
                step = max(1, _CELLS // lengths[k])
                for i in range(0, len(mine), step):
                    part = mine[i : i + step]
                    low, high = opening[owners[part]], last[owners[part]]
                    for which, *leak in zip(*self._compare(k, lengths[k], rows[part], places[part], low, high, words)):
                        text = int(owners[part[which]])
                        best[text, int(self.items[lengths[k]][0][rows[part[which]]])].append(tuple(map(int, leak)))
        return [(t, i, a - int(opening[t]), n, d) for (t, i), found in best.items() for a, n, d in self._apart(found)]

    def _places(self, words: np.ndarray, text_of: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Where an item may begin, as its segments say: length number, item, place and text."""
        for size, (keys, occurs, segments) in self.segments.items():
            mine = grams(words, size)
            at = np.flatnonzero(occurs[mine >> np.uint64(44)])
            at = at[at + size <= last[text_of[at]]]
            low, high = np.searchsorted(keys, mine[at]), np.searchsorted(keys, mine[at], side="right")
            at, low, counts = at[high > low], low[high > low], (high - low)[high > low]
            parts = np.cumsum(counts) // _PLACES
            for part in np.unique(parts):
                a, b = np.searchsorted(parts, [part, part + 1])
                n = counts[a:b]
                which = np.repeat(low[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
                kinds, rows, offsets = segments[:, which]
                found = np.repeat(at[a:b], n)
                yield tuple(np.unique(np.stack([kinds, rows, found - offsets, text_of[found]]), axis=1))

    def _compare(self, k: int, n: int, rows: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray, words: np.ndarray):
        """Of the places those within the distance: number, edits, first word and number of words.

        An edit moves the ends of a stretch by one word at most, and breaks at
        most two of the n - 1 pairs of an item.
        """
        edits = self.edits(n)
        at = (places - edits)[:, None] + np.arange(n + 2 * edits)
        inside = (at >= low[:, None]) & (at < high[:, None])
        texts = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
        shared = (self.known[self.pairs(texts)] >> np.uint64(k % 64) & np.uint64(1)).sum(axis=1)
        dense = np.flatnonzero(shared >= np.uint64(max(0, n - 1 - 2 * edits)))
        far, start, end = closest(self.items[n][1][rows[dense]], texts[dense])
        near = far <= edits
        dense, first = dense[near], places[dense[near]] - edits
        start, end = np.maximum(first + start[near], low[dense]), np.minimum(first + end[near], high[dense])
        return dense, far[near], start, end - start

    @staticmethod
    def _apart(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The closest stretches as (first word, words, edits), without those that overlap a closer one."""
        kept: list[tuple[int, int, int]] = []
        for d, a, n in sorted(set(found)):
            i = bisect(kept, (a,))
            if (i == len(kept) or a + n <= kept[i][0]) and (i == 0 or kept[i - 1][0] + kept[i - 1][1] <= a):
                kept.insert(i, (a, n, d))
        return kept


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, chars: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items in blocks of about ``chars`` characters, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(item_id, text).toLocalIterator():
        words = item_words(row[1])
        if row[0] is not None and len(words):
            block.append((row[0], words))
            size += len(row[1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    tolerance: float = TOLERANCE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per leaked item and place: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``n_edits``."""
    spark, kind = docs.sparkSession, docs.select(doc_id).schema[0].dataType.simpleString()
    schema = f"doc_id {kind}, item_id bigint, first_word bigint, n_words bigint, n_edits bigint"
    found = spark.createDataFrame([], schema)
    for items in benchmark_blocks(benchmark, item_id, item_text, block_chars):
        index = spark.sparkContext.broadcast(LeakFinder(items, tolerance))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch.column(1).to_pylist()]
                rows = [(a + t, *rest) for a, b in chunks(texts) for t, *rest in index.value.find(texts[a:b])]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
                yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]], schema_names)

        schema_names = ["doc_id", "item_id", "first_word", "n_words", "n_edits"]
        found = found.union(docs.select(doc_id, text).mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that leak an item; all columns stay."""
    gone = free_name(docs, "leaking")
    leaking = leaks(docs, benchmark, doc_id, text).select(F.col("doc_id").alias(gone)).distinct()
    return docs.join(leaking, docs[doc_id] == leaking[gone], "left_anti")


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a row of ``documents`` leaks an item of ``benchmark``."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
