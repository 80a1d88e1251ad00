"""How far conversations share their beginnings: a trie of turns with subtree totals.

A node is a distinct sequence of first turns; conversations that begin with it
are its members.  Serving or training on members together saves the tokens of a
shared node for all members but one.

Nodes are keyed by a 128-bit digest of their turns, built up turn by turn in a
window, so conversations are never gathered into one value.  Members are
counted per digest with partial aggregation.  Subtree totals need whole
subtrees in one place: a subtree whose members have few turns left is *light*
and goes to a shard by the digest of its top.  The *heavy* nodes above are few
whatever the data (``MOST_HEAVY`` at most) and form a last shard, fed with the
totals of the light subtrees below them.  In a shard, a minimal perfect hash
gives each digest a slot; counts lie in flat arrays by slot, and each level
adds its totals to its parents' slots, the deepest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.frames import saved
from accesslens.llm.perfect_hash import PerfectHash
from accesslens.llm.quality import words

#: Turns that the members of a light subtree have left, in sum, unless that makes too many heavy nodes.
LIGHT_TURNS = 1 << 15
MOST_HEAVY = 1 << 18

#: Nodes that a shard of light subtrees holds on average.
SHARD_NODES = 1 << 15

#: Conversation ids written into one text before texts are digested in order.
IDS_PER_BLOCK = 1 << 16

NODE = ["d1", "d2"]
PARENT = ["p1", "p2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def _steps(depth: Column) -> list[Column]:
    """128 bits for the turn at ``depth``; a prefix has the exclusive or of its turns' bits."""
    return [F.xxhash64(depth, F.col("t1")), F.xxhash64(F.lit("second"), depth, F.col("t2"))]


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: the digests of the prefix it ends and of the one before.

    ``n_left`` counts the turns from this one to the end.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.size(words(text)).cast("long").alias("n_words"),
        F.xxhash64(role, text).alias("t1"),
        F.xxhash64(F.lit("second"), role, text).alias("t2"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "t1", "t2")
    rows = rows.select("*", F.row_number().over(order).alias("depth"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = [F.bit_xor(step).over(so_far).alias(name) for step, name in zip(_steps(F.col("depth")), NODE)]
    rows = rows.select("*", *digests, (F.count("*").over(whole) - F.col("depth") + 1).alias("n_left"))
    before = [F.col(d).bitwiseXOR(step).alias(p) for d, step, p in zip(NODE, _steps(F.col("depth")), PARENT)]
    return rows.select("conv_id", "depth", *NODE, *before, "n_words", "n_left")


def with_roots(paths: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``paths`` with the empty prefix of every conversation, also of those in ``ids`` without turns."""
    zero = [F.lit(0).cast("long").alias(c) for c in (*NODE, *PARENT, "n_words")]
    root = [F.col("conv_id"), F.lit(0).alias("depth"), *zero]
    out = paths.union(paths.where("depth = 1").select(*root, F.col("n_left") + 1))
    if ids is None:
        return out
    silent = ids.select("conv_id").where("conv_id is not null").distinct().join(paths.where("depth = 1"), "conv_id", "left_anti")
    return out.union(silent.select(*root, F.lit(1).cast("long")))


def accumulate(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up subtrees of one shard.

    ``TOTALS`` come in with what nodes of other shards contribute, and leave
    with the totals of whole subtrees.  ``parent_conv_id`` stays null where the
    parent is in another shard.
    """
    n = len(nodes)
    low, high, up_low, up_high = (nodes[c].to_numpy(np.int64).view(np.uint64) for c in (*NODE, *PARENT))
    table = PerfectHash.build(low, high)
    slot, up = table.slots(low, high), table.slots(up_low, up_high)
    at = np.empty(n, np.int64)
    at[slot] = np.arange(n)
    depth = nodes["depth"].to_numpy()[at]
    here = (low[at][up] == up_low) & (high[at][up] == up_high) & (nodes["depth"].to_numpy() > 0)
    # The extra last slot takes what belongs to parents elsewhere.
    parent = np.where(here, up, n)[at]
    children, leaves, tokens = (np.append(nodes[c].to_numpy(np.int64)[at], 0) for c in TOTALS)
    np.add.at(children, parent, 1)
    leaves[:n][children[:n] == 0] = 1
    tokens[:n] += ((nodes["n_convs"] - 1) * nodes["n_words"]).to_numpy(np.int64)[at]
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(tokens, parent[level], tokens[level])
    ids = nodes["conv_id"].to_numpy()
    parents = pd.Series(np.append(ids[at], 0)[np.where(here, up, n)], dtype="Int64").where(here)
    totals = {name: values[slot] for name, values in zip(TOTALS, (children, leaves, tokens))}
    return nodes[["conv_id", "depth", *NODE, *PARENT, "n_convs"]].assign(**totals, parent_conv_id=parents)


SUMMED = "conv_id long, depth int, d1 long, d2 long, p1 long, p2 long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long"


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per node over its texts, which come in order and may span batches."""
    node, digest = None, None

    def done(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        types = [pa.int64(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[*NODE, "ends_sha256"])

    for batch in batches:
        rows = []
        for d1, d2, text in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if (d1, d2) == node:
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (d1, d2), hashlib.sha256()
            digest.update(text.encode())
        yield done(rows)
    if node:
        yield done([(*node, digest.hexdigest())])


def ends(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in blocks first, so the one task that must digest a node in
    order reads few rows even if very many conversations are copies.
    """
    block = F.expr(f"conv_id div {IDS_PER_BLOCK}").alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = paths.where("n_left = 1").groupBy(*NODE, block).agg(ids.alias("ids"))
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return ordered.select(*NODE, "ids").mapInArrow(_digest_blocks, "d1 long, d2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id`` integer, ``turn``, ``role``, ``text``).

    ``ids`` may name further conversations by ``conv_id`` that have no turns.
    Turns are taken by number, null first, equal numbers by a hash of their
    content; null roles and texts count as empty, rows without ``conv_id`` not
    at all.  Without conversations there are no nodes.  A node is named by its
    smallest member (``conv_id``) and ``depth``; ``saved_tokens`` sums, over its
    subtree, the words of each last turn times the members but one.
    """
    paths = saved(with_roots(saved(prefixes(turns), "turn-prefixes"), ids), "prefix-members")
    per_node = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("n_left").alias("weight")]
    same = [F.max(c).alias(c) for c in (*PARENT, "n_words")]
    nodes = saved(paths.groupBy("depth", *NODE).agg(*per_node, *same), "prefix-nodes")
    count, weight = nodes.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))).first()
    heavy = (F.col("weight") > max(LIGHT_TURNS, weight // MOST_HEAVY)) | (F.col("depth") == 0)

    top = nodes.where(heavy)
    marked = paths.join(F.broadcast(top.select(*NODE, F.lit(True).alias("heavy"))), NODE, "left")
    cuts = marked.where("heavy is null").groupBy("conv_id").agg(F.min_by(F.xxhash64(*NODE), "depth").alias("cut"))
    shard = F.pmod("cut", F.lit(count // SHARD_NODES + 1)).alias("shard")
    nothing = [F.lit(0).cast("long").alias(c) for c in TOTALS]
    light = nodes.where(~heavy).join(cuts, "conv_id").select(shard, *nodes.columns, *nothing)
    light = saved(light.groupBy("shard").applyInPandas(accumulate, SUMMED), "light-subtrees")

    below = light.where("parent_conv_id is null").groupBy(*[F.col(p).alias(d) for p, d in zip(PARENT, NODE)])
    below = below.agg(F.count("*").alias(TOTALS[0]), *[F.sum(c).alias(c) for c in TOTALS[1:]])
    fed = top.join(below, NODE, "left").na.fill(0, TOTALS)
    upper = fed.groupBy().applyInPandas(accumulate, SUMMED)

    above = top.select(*[F.col(d).alias(p) for d, p in zip(NODE, PARENT)], F.col("conv_id").alias("above"))
    every = light.union(upper).join(F.broadcast(above), PARENT, "left").join(ends(paths), NODE, "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "above")).alias("parent_conv_id")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return every.select("conv_id", F.col("depth").cast("long").alias("depth"), parent, "n_convs", *TOTALS, digest)
