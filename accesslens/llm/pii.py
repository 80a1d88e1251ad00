"""Personal data replaced by format-preserving pseudonyms.

E-mail addresses, phone numbers, payment cards, bank accounts (IBAN), IPv4
addresses and dates of birth or other calendar dates are found by pattern and
validated (checksums, number ranges, the calendar).  Each is then permuted by a
keyed Feistel network *within its format*: a card stays a valid card, a date a
date.  Equal values get equal pseudonyms in every document, so they stay
linked, and nobody without the key can tell which value was there.

Texts are rewritten in place, row by row; null stays null, and text without
personal data is returned unchanged.  Keep the key secret and out of the data.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.frames import table

ROUNDS = 8

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"

FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size - 1.

    The Feistel network permutes the next even number of bits; values outside
    the range are permuted again until they fall into it (cycle walking).
    """
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def noise(data: bytes) -> int:
        """As many keyed bits as half a value has."""
        blocks = [blake2b(data + (b":%d" % k if k else b""), key=key, digest_size=64).digest() for k in range((half + 511) // 512)]
        return int.from_bytes(b"".join(blocks)) & mask

    def step(number: int) -> int:
        left, right = number >> half, number & mask
        for i in range(ROUNDS):
            data = b"%d:%s:%d:%d" % (i, kind.encode(), size, right)
            left, right = right, left ^ noise(data)
        return left << half | right

    value = step(value)
    while value >= size:
        value = step(value)
    return value


def permute_text(text: str, key: bytes, kind: str) -> str:
    """``text`` with digits and ASCII letters permuted together, each within its class; the rest stays."""
    places = [(i, DIGITS if c in DIGITS else LETTERS) for i, c in enumerate(text) if c in DIGITS or c.lower() in LETTERS]
    number, size = 0, 1
    for i, alphabet in places:
        number, size = number * len(alphabet) + alphabet.index(text[i].lower()), size * len(alphabet)
    if size == 1:
        return text
    number, out = permute(number, size, key, kind), list(text)
    for i, alphabet in reversed(places):
        number, at = divmod(number, len(alphabet))
        out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
    return "".join(out)


def luhn_sum(digits: str) -> int:
    odd, even = digits[-1::-2], digits[-2::-2]
    return sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)


def iban_rest(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def refill(shape: str, digits: str) -> str:
    """``shape`` with its digits and letters replaced, in order, by those of ``digits``."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in shape)


def email(found: str, key: bytes) -> str:
    name, _, host = found.partition("@")
    site, _, top = host.rpartition(".")
    local = "".join(c if c.isascii() else "x" for c in name)
    return f"{permute_text(local, key, 'email')}@{permute_text(site, key, 'host')}.{top}"


def phone(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    return refill(found, permute_text(digits, key, "phone")) if 9 <= len(digits) <= 15 else None


def card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not 13 <= len(digits) <= 19 or luhn_sum(digits) % 10:
        return None
    body = permute_text(digits[:-1], key, "card")
    return refill(found, body + str(-luhn_sum(body + "0") % 10))


def iban(found: str, key: bytes) -> str | None:
    account = re.sub(r"\s", "", found)
    if not 15 <= len(account) <= 34 or iban_rest(account) != 1:
        return None
    body = permute_text(account[4:], key, "iban")
    return refill(found, f"{account[:2]}{98 - iban_rest(account[:2] + '00' + body):02d}{body}")


def ipv4(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ipv4")
    return ".".join(str(b) for b in number.to_bytes(4))


def calendar_date(found: str, key: bytes) -> str | None:
    """Year-month-day, or day and month before the year (month first where only that is a date)."""
    mark = re.search(r"\D", found)[0]
    a, b, c = (int(x) for x in found.split(mark))
    for order in ((0, 1, 2),) if a > 99 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = date(*((a, b, c)[i] for i in order)).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            parts = [""] * 3
            for place, value in zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")):
                parts[place] = value
            return mark.join(parts)
    return None


#: Kind, pattern and replacement, which gives null where the value is not valid.
KINDS: list[tuple[str, str, Callable[[str, bytes], str | None]]] = [
    ("email", r"(?<![\w.%+-])[\w.%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", email),
    ("iban", r"\b[A-Z]{2}\d{2}[A-Z0-9]*(?: [A-Z0-9]+)*\b", iban),
    ("ipv4", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", ipv4),
    ("date", r"(?<![\d.-])(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?![-.]?\d)", calendar_date),
    ("card", r"(?<![\d-])\d(?:[ -]?\d){12,}", card),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{9,15}(?!\d)", phone),
]

#: Forms of a value between other groups of digits or capitals.  Cards need a
#: usual grouping there: in a table of numbers, one stretch in ten passes the check.
AMONG_GROUPS = {
    "iban": re.compile(r"[A-Z]{2}\d{2}[A-Z0-9 ]+"),
    "card": re.compile(r"\d{13,19}|(?:\d{4}[ -]){3,4}\d{1,4}|\d{4}[ -]\d{6}[ -]\d{4,5}"),
}
LONGEST = 34 + 33

A_DIGIT = re.compile(r"\d")

PATTERNS = [(kind, re.compile(pattern), new) for kind, pattern, new in KINDS]


def readings(kind: str, found: re.Match) -> Iterator[tuple[int, int]]:
    """Where the value may be: all that was found, or some of its groups, from the left and the longest first."""
    yield found.span()
    if kind in AMONG_GROUPS:
        text, form = found.string, AMONG_GROUPS[kind]
        groups = [m.span() for m in re.compile("[^ -]+").finditer(text, *found.span())]
        for i, (start, _) in enumerate(groups):
            if form.match(text, start, found.end()):
                ends = [end for _, end in groups[i : i + LONGEST] if end - start <= LONGEST]
                yield from ((start, end) for end in reversed(ends) if form.fullmatch(text, start, end))


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """``text`` with all personal data replaced, and how many values of each kind there were.

    Where two kinds fit, the first in ``KINDS`` decides; no text is replaced twice.
    """
    counts = dict.fromkeys((kind for kind, *_ in KINDS), 0)
    spans: list[tuple[int, int, str]] = []  # in order, none overlapping
    for kind, pattern, new in PATTERNS:
        if not (("@" in text) if kind == "email" else A_DIGIT.search(text)):
            continue
        for found in pattern.finditer(text):
            for start, end in readings(kind, found):
                at = bisect_left(spans, (start,))
                if at < len(spans) and spans[at][0] < end or at and spans[at - 1][1] > start:
                    continue
                value = new(text[start:end], key)
                if value is not None:
                    spans.insert(at, (start, end, value))
                    counts[kind] += 1
    parts, at = [], 0
    for start, end, value in spans:
        parts += [text[at:start], value]
        at = end
    return "".join(parts) + text[at:], counts


def without_personal_data(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the rewritten ``text`` and the number of values replaced per kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            done = [pseudonymise(t or "", key) for t in texts]
            new = pa.array([None if t is None else d[0] for t, d in zip(texts, done)], pa.string())
            counts = [pa.array([d[1][kind] for d in done], pa.int64()) for kind, *_ in KINDS]
            yield pa.RecordBatch.from_arrays([batch.column(0), new, *counts], names)

    names = ["doc_id", "text", *(f"n_{kind}" for kind, *_ in KINDS)]
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {id_type}, text string, " + ", ".join(f"{n} long" for n in names[2:]))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with personal data replaced.

    The key comes from the setting ``spark.accesslens.pseudonymKey``; without
    one a new key is drawn, and pseudonyms link values within this run only.
    """
    key = spark.conf.get("spark.accesslens.pseudonymKey", None) or token_hex(32)
    return without_personal_data(table(spark, folder, "documents"), key.encode()[:64])
