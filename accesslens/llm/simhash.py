"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Copies with equal fingerprints collapse into one row first.  Two fingerprints
within ``radius`` bits agree on at least two of ``radius + 2`` bit bands, so
only fingerprints that share two bands are compared, and no link is missed.
Bands that very many fingerprints share are split by parts of the other bits.
The comparison is bit-sliced: a block of fingerprints is stored as 64 bit
planes, one machine word then updates 64 distances at once in carry-save
counters, and a block is given up as soon as all its distances exceed the
radius.  Each group of similar fingerprints leaves as a star, never as all its
pairs; connected components join the stars.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.components import components
from accesslens.llm.frames import free_name, saved, table

SEED = 42
SHINGLE = 3
RADIUS = 2

#: Fingerprints compared at once.
BLOCK = 1024

#: Fingerprints that may share two bands before their other bits split them.
CROWD = 4096


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of ``text``, A-Z in lower case; 0 without a word.

    A bit is set if it is set in over half of the shingle hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    stops = (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts, stops)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """``doc`` and ``print`` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc", "print"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc {kind}, print bigint")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) where ``left[i]`` and ``right[j]`` differ in at most ``radius`` bits.

    ``allowed`` (bool, left x right) excludes pairs beforehand.  Column j is
    bit j % 8 of a byte, so each operation below treats 64 columns a word.
    """
    lanes = -len(right) % 64
    pack = lambda rows: np.packbits(np.pad(rows, ((0, 0), (0, lanes))), axis=1, bitorder="little").view(np.uint64)
    planes = pack(((right[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)).astype(np.uint8))
    over = ~pack(allowed.astype(np.uint8))
    counters = [np.zeros_like(over) for _ in range(radius.bit_length())]
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for bit in range(64):
        set_left = np.where((left >> np.uint64(bit)) & np.uint64(1), full, np.uint64(0))
        carry = planes[bit][None, :] ^ set_left[:, None]
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        over |= carry | _above(counters, radius)
        if bit % 8 == 7 and (over == full).all():
            return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, : len(right)])


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose binary counter is greater than ``radius``."""
    greater, equal = np.zeros_like(counters[0]) if counters else np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal = equal & counters[k]
        else:
            greater, equal = greater | (equal & counters[k]), equal & ~counters[k]
    return greater


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest place that the pairs (a, b) connect it to."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        for side in (a, b, before[a], before[b]):
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            return root


def linked_in_groups(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars that connect close fingerprints of equal key; ``keys`` are sorted."""
    root = np.arange(len(keys))
    for i in range(0, len(keys), BLOCK):
        mine, found = slice(i, i + BLOCK), []
        for j in range(np.searchsorted(keys, keys[i]) // BLOCK * BLOCK, i + 1, BLOCK):
            other = slice(j, j + BLOCK)
            a, b = close_pairs(prints[mine], prints[other], radius, keys[mine][:, None] == keys[other][None, :])
            apart = a + i != b + j
            found.append((a[apart] + i, b[apart] + j))
        a, b = (np.concatenate(x) for x in zip(*found))
        if len(a):
            root = _merge(root, a, b)
    far = np.flatnonzero(root != np.arange(len(keys)))
    return prints[far], prints[root[far]]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after also connecting the pairs (a, b)."""
    nodes, place = np.unique(np.concatenate([root[a], root[b]]), return_inverse=True)
    reach = smallest_reachable(len(nodes), place[: len(a)], place[len(a) :])
    move = np.arange(len(root))
    move[nodes] = nodes[reach]
    return move[root]


def shared_bits(bits: list[int], agreeing: int, radius: int) -> list[int]:
    """Masks within ``bits`` such that values within ``radius`` bits are equal under at least one.

    ``bits`` are cut into ``radius + agreeing`` parts, of which ``radius``
    differing bits leave ``agreeing`` untouched.
    """
    parts = np.array_split(bits, radius + agreeing)
    return [sum(1 << int(b) for part in chosen for b in part) for chosen in combinations(parts, agreeing)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def dealt(prints: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Every value of ``print`` once per key ``k`` under which it is compared.

    A key holds the bits of two bands.  Where more than ``crowd`` fingerprints
    share it, three parts of the other bits join the key, which leaves at most
    2^13 fingerprints (radius 2) under one key and loses no link.
    """
    masks = shared_bits(list(range(64)), 2, radius)
    finer = [[m | f for f in shared_bits([b for b in range(64) if not m >> b & 1], 3, radius)] for m in masks]
    value = F.col("print")
    under = lambda mask: value.bitwiseAND(F.lit(_signed(mask)))
    band = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), under(m).alias("held")) for i, m in enumerate(masks)]))
    rows = prints.select(F.col(prints.columns[0]).alias("print")).select("print", band.alias("band")).select("print", "band.*")
    crowded = saved(rows.groupBy("part", "held").count().where(F.col("count") > crowd), "crowded-bands")
    rows = rows.join(crowded, ["part", "held"], "left")
    split = F.lit(None)
    for part, more in enumerate(finer):
        keys = F.array(*[F.xxhash64("part", F.lit(j), under(m)) for j, m in enumerate(more)])
        split = F.when(F.col("part") == part, keys).otherwise(split)
    whole = F.array(F.xxhash64("part", "held"))
    return rows.select(F.explode(F.when(F.col("count").isNull(), whole).otherwise(split)).alias("k"), "print")


def links(prints: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Edges that connect all fingerprints of ``prints`` (one column, no repeats) within ``radius`` bits.

    Rows are dealt by key and sorted by it, so a task reads whole groups one
    after the other and holds 16 bytes a fingerprint.
    """
    rows = dealt(prints, radius, crowd).repartition("k").sortWithinPartitions("k")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys, values = np.concatenate([keys, batch["k"]]), np.concatenate([values, batch["print"]])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield stars(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        yield stars(keys, values)

    def stars(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        several = np.zeros(len(keys), bool)
        several[1:] = keys[1:] == keys[:-1]
        several[:-1] |= several[1:]
        a, b = linked_in_groups(keys[several], values[several].view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return rows.mapInPandas(run, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``doc``, ``print`` and ``component``, the smallest id reachable over links of ``radius`` bits.

    Texts without a word (null and empty ones too) have fingerprint 0.  Rows
    that share an id keep their own fingerprints.  Null ids are never a
    component's name unless it has no other.
    """
    rows = saved(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    classes = saved(rows.groupBy("print").agg(F.min("doc").alias("first")), "fingerprint-classes")
    roots = components(links(classes.select("print"), radius))
    named = classes.join(roots, classes["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(named.join(smallest, "root").select("print", "component"), "print")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """``docs`` without the rows whose component holds a smaller id; all columns stay."""
    found = near_duplicates(docs, doc_id, text, **settings)
    gone = found.where(F.col("component") < F.col("doc")).select(F.col("doc").alias(free_name(docs, "gone"))).distinct()
    return docs.join(gone, docs[doc_id] == gone[gone.columns[0]], "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every row of ``documents``."""
    found = near_duplicates(table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0")
    return found.select(F.col("doc").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))
