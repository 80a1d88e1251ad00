"""Credentials in texts: fixed patterns, and a conditional random field for what they miss.

Patterns find assignments to password-like names, access key ids and long
hexadecimal strings.  A linear-chain conditional random field then tags every
token of a line as begin of a secret, inside one, or outside.  It looks at the
token's shape, at the words around it, at whether a credential's name leads to
it, and at how much of the file looks like settings.  Its training labels come
from the patterns, in a bounded number of documents.

Lines with neither a long token that holds a digit nor a credential's name
before a value are outside as a whole.  Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.frames import table

#: Kind, pattern, group that must have a least length, that length.
PATTERNS = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
]
MODEL = "model"
#: What every match of a pattern holds, for a quick choice of texts.
MATCHES = [r"(?i:passw(?:or)?d|secret|token|api_?key)[\"']?\x20*[:=]", "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}"]

TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+=*|[^\x00-\x7F]+|[^\sA-Za-z0-9+/_.-]")
#: Last parts of names that hold credentials, and the schemes of HTTP authorization.
NAME = r"(?:pass(?:wd|word|phrase)?|pwd|secret|token|key|auth|authorization|credentials?|basic|bearer)"
NAMES = re.compile(rf"(?:.*[_.-]|access|api|client|private|secret)?{NAME}=?", re.I | re.A)
LONG = re.compile(r"[A-Za-z0-9+/_.-]{12,}")
LEADING = re.compile(rf"{NAME}[\"']?\x20*[:=]|(?:basic|bearer)\x20", re.I | re.A)
#: Each match of ``LEADING`` holds one of these, which are faster to find.
STEMS = ("pass", "pwd", "secret", "token", "key", "auth", "credential", "basic", "bearer")
SETTING = re.compile(r"^\s*[\w.-]+\s*[:=]", re.M)

OUTSIDE, BEGIN, INSIDE = range(3)
TAGS = 3
NEVER = -1e9

#: Documents from which the model learns, with a pattern's match and of any kind, and their greatest length.
TRAINING_DOCUMENTS = 400
TRAINING_LENGTH = 20_000
#: Tokens of a line that are learned as one chain.
PIECE = 64

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of the matches, leftmost first and without overlap per kind."""
    found = [
        (*m.span(), kind) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least
    ]
    order = [kind for kind, *_ in PATTERNS]
    return sorted(found, key=lambda s: (s[0], order.index(s[2])))


@lru_cache(1 << 16)
def shape(token: str) -> tuple[str, str]:
    """Kinds of characters with the number of changes between them, and length class."""
    kinds = "".join(k for k, p in (("a", "[a-z]"), ("A", "[A-Z]"), ("0", "[0-9]"), (".", "[.]"), ("-", "[+/_=-]")) if re.search(p, token))
    turns = len(re.findall("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])", token))
    return f"kinds:{kinds}{min(turns, 3)}", f"length:{min(len(token) // 4, 6)}"


@lru_cache(1 << 16)
def word_kind(token: str) -> str:
    if NAMES.fullmatch(token):
        return "name=" if token.endswith("=") else "name"
    return token if token in list("\"'=:>@#$%&*") else "=" if token.endswith("=") else "word"


def may_hold_secret(text: str) -> bool:
    """Whether there is a long token with a digit, or a credential's name before a value."""
    if any(not token.isalpha() and re.search("[0-9]", token) for token in LONG.findall(text)):
        return True
    low = text.lower()
    return any(stem in low for stem in STEMS) and bool(LEADING.search(text))


def lines(text: str) -> Iterator[tuple[list[re.Match], list[tuple[str, ...]]]]:
    """Tokens of every line that may hold a secret, with the features of each token.

    ``led`` tells whether a credential's name precedes the token with nothing
    but quotes between them, and whether a value is assigned to it.
    """
    if not may_hold_secret(text):
        return
    file = f"settings:{min(3, 4 * len(SETTING.findall(text)) // (text.count(chr(10)) + 1))}"
    at = 0
    for line in text.split("\n"):
        if may_hold_secret(line):
            tokens = list(TOKEN.finditer(text, at, at + len(line)))
            kinds = ["^", *(word_kind(m[0]) for m in tokens), "$"]
            led, features = "no", []
            for i, token in enumerate(tokens):
                kind = kinds[i + 1]
                features.append((*shape(token[0]), f"led:{led}", f"own:{kind}", f"before:{kinds[i]}", f"after:{kinds[i + 2]}", file))
                if kind == "name=" or (kind in ("=", ":", ">") and led != "no"):
                    led = "assigned"
                elif kind == "name":
                    led = "assigned" if led == "assigned" else "named"
                elif kind not in ("'", '"'):
                    led = "no"
            yield tokens, features
        at += len(line) + 1


class Tagger:
    """Linear-chain conditional random field over the tokens of a line; outside tokens surround each line."""

    def __init__(self) -> None:
        self.weights: dict[str, list[float]] = {}
        self.prior = [0.0] * TAGS
        self.moves = np.zeros((TAGS, TAGS))

    def fit(self, examples: list[tuple[list[tuple[str, ...]], list[int]]], epochs: int = 60, rate: float = 0.5, decay: float = 1e-3) -> Tagger:
        """Maximise the likelihood of ``examples``, (features, tags) of each piece, by adaptive gradient steps.

        Pieces are padded to one length with tokens that can only be outside,
        which add the same to expected and to seen counts.
        """
        if not examples:
            return self
        ids = {"": 0, "padding": 1}
        long = max(len(tags) for _, tags in examples)
        seen = np.zeros((len(examples), long, len(examples[0][0][0])), np.int64)
        seen[:, :, 0] = 1
        tags = np.zeros((len(examples), long), np.int64)
        for i, (features, right) in enumerate(examples):
            seen[i, : len(right)] = [[ids.setdefault(f, len(ids)) for f in token] for token in features]
            tags[i, : len(right)] = right
        weights = np.zeros((len(ids), TAGS))
        weights[1, 1:] = NEVER
        flat, right = seen.reshape(-1, seen.shape[2]), np.eye(TAGS)[tags]
        path = np.pad(tags, ((0, 0), (1, 1)))
        counts = np.bincount(tags.ravel(), minlength=TAGS) + 1
        self.prior = np.log(counts / counts.sum()).tolist()
        secrets = counts[1:].sum()
        steps = np.bincount((path[:, :-1] * TAGS + path[:, 1:]).ravel(), minlength=TAGS * TAGS).reshape(TAGS, TAGS)
        squares, move_squares = np.full(weights.shape, 1e-2), np.full(self.moves.shape, 1e-2)
        for _ in range(epochs):
            single, double = self._chances(weights[seen].sum(axis=2) + self.prior)
            gain = ((right - single) / secrets).reshape(-1, TAGS)
            slope = np.stack(
                [sum(np.bincount(column, gain[:, tag], len(ids)) for column in flat.T) for tag in range(TAGS)], axis=1
            )
            slope -= decay * weights
            slope[:2] = 0
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
            slope = (steps - double) / secrets - decay * self.moves
            move_squares += slope**2
            self.moves += rate * slope / np.sqrt(move_squares)
        self.weights = {f: weights[i].tolist() for f, i in ids.items() if i > 1}
        return self

    def transitions(self) -> np.ndarray:
        moves = self.moves.copy()
        moves[OUTSIDE, INSIDE] = NEVER
        return moves

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all pieces at once: chance of each tag per token, and expected number of each transition."""
        moves, long = self.transitions(), scores.shape[1]
        ahead, back = np.empty_like(scores), np.empty_like(scores)
        ahead[:, 0], back[:, -1] = moves[OUTSIDE] + scores[:, 0], moves[:, OUTSIDE]
        for t in range(1, long):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            back[:, -t - 1] = _log_sum(moves + (scores[:, -t] + back[:, -t])[:, None, :], 2)
        norm = _log_sum(ahead[:, -1] + back[:, -1], 1)[:, None, None]
        single = np.exp(ahead + back - norm)
        double = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - norm[..., None]).sum(axis=(0, 1))
        double[OUTSIDE] += single[:, 0].sum(axis=0)
        double[:, OUTSIDE] += single[:, -1].sum(axis=0)
        return single, double

    def tag(self, line: list[tuple[str, ...]]) -> list[int]:
        """Viterbi: the most probable tags."""
        none, known = (0.0,) * TAGS, {}
        moves = self.transitions().T.tolist()
        best, came = [0.0, NEVER, NEVER], []
        for features in line:
            scores = known.get(features)
            if scores is None:
                scores = known[features] = [sum(x) for x in zip(self.prior, *(self.weights.get(f, none) for f in features))]
            step = [max((b + m, tag) for tag, (b, m) in enumerate(zip(best, into))) for into in moves]
            came.append([tag for _, tag in step])
            best = [value + score for (value, _), score in zip(step, scores)]
        tag = max(range(TAGS), key=lambda k: best[k] + moves[OUTSIDE][k])
        path = []
        for back in reversed(came):
            path.append(tag)
            tag = back[tag]
        return path[::-1]

    def spans(self, text: str) -> list[Span]:
        found: list[Span] = []
        for tokens, features in lines(text):
            for token, tag in zip(tokens, self.tag(features)):
                if tag == INSIDE and found:
                    found[-1] = (found[-1][0], token.end(), MODEL)
                elif tag == BEGIN:
                    found.append((*token.span(), MODEL))
        return found


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def values_found(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves lie in the patterns' matches, without the names before them."""
    return [m.span(group) for _, pattern, group, least in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least]


def examples(text: str) -> Iterator[tuple[list[tuple[str, ...]], list[int]]]:
    """Pieces of lines with tags from the patterns.

    Pieces with a secret come again, once with shapes only and once with
    only what leads to a token, so that either can be enough to find a secret.
    Once more an ordinary word of the piece stands in the secret's place and is
    none, as names like "key" also lead to ordinary words.
    """
    values = values_found(text)
    for tokens, features in lines(text):
        hit = [next((v for v in values if v[0] < m.end() and m.start() < v[1]), None) for m in tokens] if values else [None] * len(tokens)
        tags = [OUTSIDE if v is None else INSIDE if i and hit[i - 1] == v else BEGIN for i, v in enumerate(hit)]
        start = 0
        while start < len(tags):
            end = start + PIECE
            while end < len(tags) and tags[end] == INSIDE:
                end += 1
            piece, right = features[start:end], tags[start:end]
            yield piece, right
            if any(right):
                yield [(*f[:2], *[""] * (len(f) - 2)) for f in piece], right
                yield [("", "", *f[2:4], *[""] * (len(f) - 4)) for f in piece], right
                words = [f[:2] for f, m, tag in zip(piece, tokens[start:end], right) if not tag and m[0].isalpha()]
                if words:
                    plain = [(*words[i % len(words)], *f[2:]) if tag else f for i, (f, tag) in enumerate(zip(piece, right))]
                    yield plain, [OUTSIDE] * len(right)
            start = end


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", documents: int = TRAINING_DOCUMENTS) -> Tagger:
    """A tagger from at most ``documents`` texts with a match and as many of any kind, drawn from the whole table by hash.

    Hashes are dealt to ``documents`` places and the least one of each place is
    drawn, so only a fixed number of hashes, and then of texts, is gathered.
    Texts above ``TRAINING_LENGTH`` characters are scanned like all others, but not learned from.
    """
    short = docs.where(F.char_length(text) <= TRAINING_LENGTH).select(F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("draw"))
    matching = F.when(F.col("text").rlike("|".join(f"(?:{p})" for p in MATCHES)), F.col("draw"))
    places = short.groupBy(F.pmod("draw", F.lit(documents))).agg(F.min("draw").alias("any"), F.min(matching).alias("matching"))
    drawn = {draw for row in places.select("any", "matching").collect() for draw in row if draw is not None}
    rows = sorted(short.where(F.col("draw").isin(sorted(drawn))).groupBy("draw").agg(F.first("text")).collect())
    return Tagger().fit([example for t in dict.fromkeys(t for _, t in rows) for example in examples(t)])


def digest(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def all_spans(text: str, tagger: Tagger) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and these with the tagger's spans that overlap none of them."""
    base = pattern_spans(text)
    more = [s for s in tagger.spans(text) if all(s[1] <= a or b <= s[0] for a, b, _ in base)]
    return base, sorted([*base, *more], key=lambda s: s[0])


def scan(docs: DataFrame, tagger: Tagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of matches of each pattern, a digest of them, and all spans in code points."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kinds = [kind for kind, *_ in PATTERNS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t or "", shared.value) for t in batch.column(1).to_pylist()]
            counts = [pa.array([sum(s[2] == kind for s in base) for base, _ in found], pa.int64()) for kind in kinds]
            digests = pa.array([hashlib.sha256(digest(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([digest(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, spans], names)

    names = ["doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256", "spans"]
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    longs = ", ".join(f"n_{kind} long" for kind in kinds)
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {id_type}, {longs}, base_sha256 string, spans string")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every row of ``documents``."""
    docs = table(spark, folder, "documents")
    return scan(docs, train(docs))
