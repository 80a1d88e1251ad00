"""Log-probabilities of documents under a language model trained on the others.

Two models score every whole text, both in base-10 logarithms:

* ``base_score``: words by their smoothed frequency in all training documents.
* ``score``: subwords by a causal self-attention model.  It predicts the *unit*
  of the next subword, a group of subwords with like neighbours; the subword
  within its unit follows its frequency after the unit before it, or at the
  start of a word.  White space is not scored, and the end of the text is.

What is counted comes from all training documents: words first, with partial
aggregation, then subwords from the distinct words, and their neighbours from
the whole texts.  The attention model learns to predict every subword of every
training document.  Training runs in ``ROUNDS``, each with its share of the
passages; every task starts from the same parameters, learns from
``TASK_WINDOWS`` windows or so, and the results are averaged, so the number of
tasks follows the corpus and the length of a task does not.

Texts are scored in windows that overlap by ``OVERLAP`` places; each subword is
scored once, with at least that many before it.  The most frequent words are
broadcast, in bounded number; the others are joined by word.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import isqrt, log10, sumprod

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import attention
from accesslens.llm.attention import CONTEXT, UNITS
from accesslens.llm.frames import saved, table
from accesslens.llm.tokens import tokenizer
from accesslens.llm.wordhash import chunks

VOCABULARY = "word_bpe_49k.json"
END_NAME = "<|endoftext|>"

#: Words whose counts a task holds before it passes them on, and words that are broadcast.
MOST_WORDS = 1 << 18
FREQUENT_WORDS = 1 << 18
LONGEST_FREQUENT = 64

#: Subwords with a unit of their own, and those by which neighbours are compared.
SINGLE_UNITS = 64
NEIGHBOURS = 64

#: Weight of a subword's overall share within its unit beside its counts after one unit.
SMOOTHING = 5

ROUNDS = 4
RATES = [5e-3, 5e-3, 2e-3, 1e-3]
TASK_WINDOWS = 1 << 14
#: Small corpora are read again until so many windows were seen.
LEAST_WINDOWS = 60_000
OVERLAP = 4

#: Subwords that a passage predicts, and passages whose neighbours are counted at once.
PASSAGE = 32 * CONTEXT
MOST_PASSAGES = 1 << 11


def _text_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def part() -> pa.RecordBatch:
        made = pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return made

    for batch in batches:
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            counts.update(_text_words(text))
            counts[None] += 1
            if len(counts) > MOST_WORDS:
                yield part()
    yield part()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n``; the null word counts the ends of texts."""
    parts = docs.select("text").mapInArrow(_count_words, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame) -> DataFrame:
    """The null word and at most ``FREQUENT_WORDS`` others, no less frequent than any word of at most ``LONGEST_FREQUENT`` bytes left out."""
    short = words.where(F.octet_length("word") <= LONGEST_FREQUENT)
    level = F.floor(8 * F.log2("n"))
    left, least = FREQUENT_WORDS, float("inf")
    for at, count in sorted(short.groupBy(level).count().collect(), reverse=True):
        if count > left:
            break
        left, least = left - count, at
    return words.where(F.col("word").isNull() | (F.octet_length("word") <= LONGEST_FREQUENT) & (level >= F.lit(least)))


class Subwords:
    """The subword vocabulary at ``path``, with the id that ends a text."""

    def __init__(self, path: str):
        self.tokens = tokenizer(path)
        self.size = self.tokens.library.get_vocab_size()
        self.end = self.tokens.library.token_to_id(END_NAME)


def _subword_counts(path: str):
    """Occurrences of each subword, from counted words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Subwords(path)
        total = np.zeros(known.size, np.int64)
        for batch in batches:
            words, times = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            texts = [(w or b"").decode("utf-8", "replace") for w in words]
            for a, b in chunks(texts):
                ids = [np.array([known.end]) if w is None else i for w, i in zip(words[a:b], known.tokens.encode(texts[a:b]))]
                np.add.at(total, np.concatenate(ids).astype(np.int64), np.repeat(times[a:b], [len(i) for i in ids]))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    return count


def _passages(path: str):
    """Every text as subword ids between two ends, in passages, each with a round of training.

    A passage begins with the last subword of the one before it, so every pair of neighbours is in one passage.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Subwords(path)
        end = np.array([known.end], np.int32)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for a, b in chunks(texts, 1 << 20):
                whole = [np.concatenate([end, ids.astype(np.int32), end]) for ids in known.tokens.encode(texts[a:b])]
                rows = [ids[at : at + PASSAGE + 1].tobytes() for ids in whole for at in range(0, len(ids) - 1, PASSAGE)]
                rounds = pa.array([zlib.crc32(row) % ROUNDS for row in rows], pa.int32())
                yield pa.record_batch([rounds, pa.array(rows, pa.binary())], names=["round", "ids"])

    return cut


def _adjoining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each subword follows each other one in passages."""
    for batch in batches:
        for at in range(0, len(batch), MOST_PASSAGES):
            rows = [np.frombuffer(row, np.int32) for row in batch.column("ids").slice(at, MOST_PASSAGES).to_pylist()]
            pairs = np.concatenate([(row[:-1].astype(np.int64) << 32) + row[1:] for row in rows])
            pairs, n = np.unique(pairs, return_counts=True)
            yield pa.record_batch([pa.array(x) for x in (pairs >> 32, pairs & 0xFFFFFFFF, n)], names=["before", "id", "n"])


def grouped_units(counts: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The unit of every subword: the most frequent have their own, the rest join those with like neighbours.

    ``near`` has a row of neighbour counts per subword.  Groups come from a few
    rounds of k-means on the directions of these rows, weighted by frequency.
    """
    order = np.argsort(-counts, kind="stable")
    units = np.full(len(counts), UNITS - 1)
    units[order[:SINGLE_UNITS]] = np.arange(SINGLE_UNITS)
    rest = order[SINGLE_UNITS:][counts[order[SINGLE_UNITS:]] > 0]
    if len(rest):
        unit_length = lambda x: x / (np.linalg.norm(x, axis=-1, keepdims=True) + 1e-9)
        rows = unit_length(np.sqrt(near[rest]))
        centres = rows[: UNITS - SINGLE_UNITS]
        for _ in range(8):
            nearest = (rows @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, rows * counts[rest][:, None])
            centres = np.where(sums.any(axis=1, keepdims=True), unit_length(sums), centres)
        units[rest] = SINGLE_UNITS + nearest
    return units


def subword_shares(words: DataFrame, passages: DataFrame, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units, how often each occurs, and log10 shares of subwords in their unit, a row per unit before.

    What reaches Spark's driver is bounded by the vocabulary and the number of units.
    """
    size, spark = Subwords(path).size, words.sparkSession
    dense = lambda rows, shape, *at: np.bincount(np.ravel_multi_index([rows[a] for a in at], shape), rows["n"], np.prod(shape)).reshape(shape)
    added = F.sum("n").alias("n")
    counts = words.mapInArrow(_subword_counts(path), "id long, n long").groupBy("id").agg(added)
    counts = dense(counts.toPandas(), (size,), "id")
    pairs = passages.mapInArrow(_adjoining, "before long, id long, n long").groupBy("before", "id").agg(added)
    pairs = saved(pairs, "subword-pairs")
    top = F.array(*map(F.lit, np.argsort(-counts, kind="stable")[:NEIGHBOURS].tolist()))
    sides = pairs.select("id", F.array_position(top, F.col("before")).alias("at"), "n")
    sides = sides.union(pairs.select("before", F.array_position(top, F.col("id")) + NEIGHBOURS + 1, "n"))
    near = dense(sides.groupBy("id", "at").agg(added).toPandas(), (size, 2 * (NEIGHBOURS + 1)), "id", "at")
    units = grouped_units(counts, near)

    known = spark.createDataFrame(list(enumerate(units.tolist())), "before long, unit long")
    after = dense(pairs.join(known, "before").groupBy("unit", "id").agg(added).toPandas(), (UNITS, size), "unit", "id")
    total = np.bincount(units, counts, UNITS)
    overall = (counts + 1) / (total + np.bincount(units, minlength=UNITS))[units]
    members = np.stack([np.bincount(units, row, UNITS) for row in after])
    shares = (after + SMOOTHING * overall) / (members[:, units] + SMOOTHING)
    return units, total, np.log10(shares).astype(np.float32)


def training_windows(rows: list[bytes], units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of units in which each subword of the passages but the first is predicted once, and how much of each is real."""
    sizes, text = np.array([len(row) // 4 for row in rows]), np.frombuffer(b"".join(rows), np.int32)
    text = np.append(units[text], np.zeros(CONTEXT, np.int64))
    count = (sizes - 2) // CONTEXT + 1
    owner = np.repeat(np.arange(len(rows)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * CONTEXT
    first = np.cumsum(sizes) - sizes
    return text[(first[owner] + start)[:, None] + np.arange(CONTEXT + 1)], sizes[owner] - start


def _learn(flat: np.ndarray, units: np.ndarray, rate: float, repeats: int):
    """The windows of a task and the sum of its parameters over them; each repeat takes them in another order."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.column("ids").to_pylist()]
        if rows:
            windows, real = training_windows(rows, units)
            rng = np.random.default_rng(0)
            order = np.concatenate([rng.permutation(len(windows)) for _ in range(repeats)])
            made = attention.train(flat, windows[order], real[order], rate).astype(np.float64) * len(windows)
            yield pa.record_batch([pa.array([len(windows)]), pa.array([made.tobytes()], pa.binary())], names=["n", "flat"])

    return learn


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    if rows:
        flat = reduce(np.add, (np.frombuffer(row[1]) for row in rows))
        yield pa.record_batch([pa.array([sum(row[0] for row in rows)]), pa.array([flat.tobytes()], pa.binary())], names=["n", "flat"])


def trained(passages: DataFrame, units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Parameters of the attention model after all rounds."""
    windows = F.floor((F.octet_length("ids") / 4 - 2) / CONTEXT) + 1
    count = passages.agg(F.sum(windows)).first()[0] or 0
    flat, repeats = attention.fresh(counts), LEAST_WINDOWS // max(1, count) + 1
    tasks = count // ROUNDS // TASK_WINDOWS + 1
    for number, rate in enumerate(RATES):
        some = passages.where(F.col("round") == number).repartition(tasks)
        parts = some.mapInArrow(_learn(flat, units, rate, repeats), "n long, flat binary")
        sums = parts.repartition(isqrt(tasks)).mapInArrow(_add, "n long, flat binary").collect()
        if sums:
            flat = (sum(np.frombuffer(row["flat"]) for row in sums) / sum(row["n"] for row in sums)).astype(np.float32)
    return flat


def subword_scores(model: dict[str, np.ndarray], units: np.ndarray, shares: np.ndarray, known: Subwords, ids: list[np.ndarray]) -> np.ndarray:
    """log10 probability of every text, given as subword ids without its end."""
    end = np.array([known.end])
    flat = np.concatenate([part for text in ids for part in (end, text)] + [end]).astype(np.int64)
    # Text i is predicted from place first[i] on: its subwords, then the end mark that begins the next text.
    sizes = np.array([len(text) + 1 for text in ids])
    first, step = np.cumsum(sizes) - sizes, CONTEXT - OVERLAP
    count = np.maximum(sizes - CONTEXT + step - 1, 0) // step + 1
    text = np.repeat(np.arange(len(ids)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * step
    before, after = flat[:-1], flat[1:]
    scores = shares[units[before], after].astype(np.float64)
    unit, places = np.append(units[flat], np.zeros(CONTEXT, np.int64)), np.arange(CONTEXT)
    for a in range(0, len(text), 64):
        begin, owner = start[a : a + 64, None], text[a : a + 64]
        at = first[owner][:, None] + begin + places
        keep = ((places >= OVERLAP) | (begin == 0)) & (begin + places < sizes[owner][:, None])
        z = attention.forward(model, unit[at])["z"]
        scores[at[keep]] += attention.log_shares(model, z[keep], unit[at[keep] + 1]) / np.log(10)
    return np.add.reduceat(scores, first)


def _score(shared, path: str, ends: int):
    """Both scores of every document, without the part of words that are not frequent; these are listed."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, units, shares, frequent = shared.value
        model, known, row = attention.views(flat), Subwords(path), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for a, b in chunks(texts, 1 << 20):
                out = []
                for text in texts[a:b]:
                    words = Counter(_text_words(text.encode("utf-8", "replace")))
                    values = [frequent.get(word, 0.0) for word in words]
                    rare = [{"word": w, "times": n} for (w, n), value in zip(words.items(), values) if not value]
                    n_known = words.total() - sum(r["times"] for r in rare) + (ends > 0)
                    out.append((words.total() + 1, n_known, sumprod(values, words.values()) + frequent[None], rare))
                scores = subword_scores(model, units, shares, known, known.tokens.encode(texts[a:b]))
                n_tokens, n_known, base, rare = zip(*out)
                made = {"row": pa.array(range(row, row + b - a)), "n_tokens": pa.array(n_tokens), "n_known": pa.array(n_known)}
                made |= {"base_score": pa.array(base, pa.float64()), "score": pa.array(scores), "rare": pa.array(rare, RARE)}
                row += b - a
                given = batch.slice(a, b - a)
                kept = {name: given.column(name) for name in given.schema.names if name != "text"}
                yield pa.record_batch(list((kept | made).values()), names=list(kept | made))

    return score


RARE = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
SCORED = "row long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, times: long>>"


def model_scores(docs: DataFrame, held_out: Column, path: str | None = None) -> DataFrame:
    """Scores of all ``docs`` (``doc_id``, ``text``), learnt from those that are not ``held_out``.

    Null and empty texts consist of their end.  Null in ``held_out`` counts as
    false.  ``n_tokens`` counts words and the end, ``n_known`` those found in
    training, ``train_tokens`` all in training.  Repeated rows are scored one by
    one.  ``path`` is the subword vocabulary, in the folder ``TOKENIZER_DIR``
    names by default.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = docs.where("not held_out")
    words = saved(word_counts(learnt), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    passages = saved(learnt.select("text").mapInArrow(_passages(path), "round int, ids binary"), "passages")
    units, unit_counts, shares = subword_shares(words, passages, path)
    flat = trained(passages, units, unit_counts)

    value = lambda n: log10((n + 1) / (total + distinct + 1))
    top = frequent_words(words).toPandas()
    counts = {None if w is None else bytes(w): n for w, n in zip(top["word"], top["n"])}
    ends = int(counts.get(None, 0))
    frequent = {None: value(ends)} | {w: value(n) for w, n in counts.items()}
    shared = spark.sparkContext.broadcast((flat, units, shares, frequent))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(docs.mapInArrow(_score(shared, path, ends), f"doc_id {id_type}, held_out boolean, {SCORED}"), "scored-documents")
    shared.destroy()

    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times").join(words, "word", "left")
    share = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))
    known = F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * share).alias("more"), known.alias("more_known"))
    every = scored.join(rare, "row", "left").na.fill(0, ["more", "more_known"])
    return every.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("more")).alias("base_score"),
        "score",
    )


def model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, by a hash of ``doc_id``, is held out."""
    docs = table(spark, folder, "documents")
    return model_scores(docs, F.crc32(docs["doc_id"].cast("string")) % 7 == 2)
