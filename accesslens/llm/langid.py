"""Language identification from averaged embeddings of hashed subwords.

A text's subwords are all runs of one to four bytes of its lower-case form.
Each is hashed to a row of an embedding table; the mean of the rows goes
through a linear softmax.  Both are trained by stochastic gradient descent on a
bounded sample of labelled documents.  Part of the sample is set aside to
calibrate: a temperature makes the score a probability, and a threshold says
below which score a prediction should be rejected.

For prediction the two linear steps are multiplied out, so a subword costs one
look-up.  Whole texts are read, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.frames import table
from accesslens.llm.wordhash import chunks

UNKNOWN = "und"

BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORDS = range(1, 5)

#: Documents per language in the training sample, about.
PER_LANGUAGE = 500
EPOCHS = 8
RATE = 0.5

#: Share of accepted predictions that should be right.
PRECISION = 0.99


def subwords(data: bytes) -> Iterator[np.ndarray]:
    """For each subword length, the bucket of the subword at every byte of ``data``."""
    raw = np.frombuffer(data + bytes(len(SUBWORDS)), np.uint8).astype(np.uint32)
    value = np.zeros(len(data), np.uint32)
    for n in SUBWORDS:
        value = value * np.uint32(257) + raw[n - 1 : n - 1 + len(data)] + np.uint32(1)
        yield (value * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def encoded(text: str) -> bytes:
    return f" {text.lower()} ".encode("utf-8", "surrogatepass")


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their shares."""
    counts = sum(np.bincount(b, minlength=BUCKETS) for b in subwords(encoded(text)))
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (counts[found] / counts.sum()).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # buckets x languages: embedding times softmax weights
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        data = [encoded(t) for t in texts]
        sizes = np.array([len(d) for d in data])
        starts = np.cumsum(sizes) - sizes
        sums = sum(np.add.reduceat(self.weights[b], starts, axis=0) for b in subwords(b"".join(data)))
        return softmax(sums / (sizes * len(SUBWORDS))[:, None] / self.temperature)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 0) -> Model:
    """Train on four fifths of the bags and calibrate on the rest."""
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(bags))
    held, train = order[: len(bags) // 5], order[len(bags) // 5 :]
    embedding = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    linear = np.zeros((DIMENSIONS, len(languages)), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(train):
            rows, shares = bags[i]
            mean = shares @ embedding[rows]
            error = softmax(mean @ linear)
            error[target[i]] -= 1
            back = linear @ error
            linear -= rate * np.outer(mean, error)
            embedding[rows] -= rate * len(rows) ** 0.5 * np.outer(shares, back)
    model = Model(languages, embedding @ linear)
    if len(held):
        calibrate(model, np.stack([bags[i][1] @ model.weights[bags[i][0]] for i in held]), target[held])
    return model


def calibrate(model: Model, scores: np.ndarray, target: np.ndarray) -> None:
    """Choose the temperature of least log loss, and the lowest threshold that gives ``PRECISION``.

    The loss counts one error more than there were, so that a faultless sample
    doesn't make the model certain.
    """
    doubt = 1 / (len(target) + 1)

    def loss(temperature: float) -> float:
        right = softmax(scores / temperature)[np.arange(len(target)), target].clip(1e-9, 1 - 1e-9)
        return -((1 - doubt) * np.log(right) + doubt * np.log(1 - right)).mean()

    model.temperature = min(np.geomspace(0.02, 5, 40), key=loss)
    chances = softmax(scores / model.temperature)
    order = np.argsort(-chances.max(axis=1))
    hits = np.cumsum(chances.argmax(axis=1)[order] == target[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(hits >= PRECISION)
    model.threshold = float(chances.max(axis=1)[order[good[-1]]]) if len(good) else 1.0


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> Model | None:
    """Fit on about ``per_language`` different texts of each language, chosen by their hash.

    Their subword counts, not their texts, reach the driver.  Null without a labelled document.
    """
    docs = docs.where(docs[lang].isNotNull() & docs[text].rlike(r"\p{L}")).select(
        docs[lang].alias("lang"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("hash")
    )
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not counts:
        return None
    parts = 1 << 30
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1, per_language / n) * parts))])
    chosen = docs.where(F.pmod("hash", F.lit(parts)) < shares[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
            first = {key: i for i, key in reversed(list(enumerate(keys))) if key not in seen}
            seen.update(first)
            batch = batch.take(pa.array(sorted(first.values()), pa.int64()))
            bags = [bag(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([b.tobytes() for b, _ in bags], pa.binary()), pa.array([s.tobytes() for _, s in bags], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(2)], ["lang", "buckets", "shares", "hash"])

    bags = chosen.mapInArrow(run, "lang string, buckets binary, shares binary, hash long")
    rows = sorted(bags.dropDuplicates(["lang", "hash"]).drop("hash").collect())
    if not rows:
        return None
    return fit([(np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.float32)) for r in rows], [r[0] for r in rows])


def predict(docs: DataFrame, model: Model | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` (false where the score is too low to rely on).

    Null texts, texts without a letter, and all texts if there is no model are
    ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = [i for i, t in enumerate(texts) if model and any(map(str.isalpha, t))]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for a, b in chunks([texts[i] for i in known]):
                chances = model.probabilities([texts[i] for i in known[a:b]])
                scores[known[a:b]] = chances.max(axis=1)
                for i, best in zip(known[a:b], chances.argmax(axis=1)):
                    names[i] = model.languages[best]
            accepted = scores >= max(model.threshold if model else 1, 1e-9)
            columns = [pa.array(names), pa.array(scores), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, fixed by their checksum, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from the rows that are not held out."""
    docs = table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
