"""Quality rules as a short-circuit cascade.

A rule is a boolean expression over the text that is true where the document
must go.  Before the run each rule is timed on the first rows of the table,
which also shows how many it rejects; the cascade then tries the rules with the
most rejections per second first, and a rejected document skips the rest.  The
order changes the cost alone, never the verdict.

Everything is an SQL expression: one pass over the documents, no shuffle.
Texts that are null count as empty and are rejected for having too few words.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.frames import let, table

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Rows on which the rules are timed.
SAMPLE_ROWS = 1000

#: From a text and its words to named conditions that reject it.
Rules = Callable[[Column, Column], dict[str, Column]]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """Words covered by windows of ``width`` words that occur twice or more in ``tokens``.

    ``width`` is a power of two: hashes of spans of 1, 2, 4, ... words are
    joined in pairs.  They are compared as a set first; only texts with a
    repeat sort them to find the places.
    """

    def places(hashes: Column) -> Column:
        return let(
            F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda x, k: F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(width), i - acc["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, zero, step, lambda acc: acc["n"])

    def join_pairs(spans: Column, apart: int) -> Column:
        later = lambda h: F.slice(h, apart + 1, F.size(h))
        return let(spans, lambda h: F.zip_with(h, later(h), lambda a, b: F.xxhash64(a, b)))

    def count(w: Column) -> Column:
        spans, apart = F.transform(w, lambda x: F.xxhash64(x)), 1
        while apart < width:
            spans, apart = join_pairs(spans, apart), 2 * apart
        hashes = let(spans, lambda h: F.slice(h, 1, F.size(h) - (width - 1)))
        repeats = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(places(h))).otherwise(0))
        return F.when(F.size(w) > width, repeats).otherwise(0)

    return let(tokens, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def stutters(tokens: Column) -> Column:
    """Words that equal the word before them."""
    return let(tokens, lambda w: F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False)))))


def measures(text: Column, w: Column) -> Column:
    """Word, symbol and repetition counts of ``text`` with the words ``w``, as one struct of longs."""
    return F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    )


def base_rules(text: Column, w: Column) -> dict[str, Column]:
    """Too few words, or too many of them in repeated passages."""
    return {"few_words": F.size(w) < 20, "repeated_passages": 100 * repeated_words(w) > 30 * F.size(w)}


def style_rules(text: Column, w: Column) -> dict[str, Column]:
    """Signs of markup remains, tables, shouting, lists, stutter and broken text."""
    body = F.coalesce(text, F.lit(""))
    return {
        "symbols": F.regexp_count(body, F.lit(SYMBOLS)) * 5 > F.size(w),
        "capitals": F.regexp_count(body, F.lit("[A-Z]")) * 10 > F.char_length(body) * 3,
        "few_letters": F.regexp_count(body, F.lit(r"[!-@\[-`{-~]")) * 3 > F.char_length(body),
        "repeated_lines": repeated_lines(body) * 2 > F.size(F.split(body, "\n")),
        "stutter": stutters(w) * 5 > F.size(w),
        "long_words": F.char_length(body) > 40 * (F.size(w) + 1),
    }


def all_rules(text: Column, w: Column) -> dict[str, Column]:
    return base_rules(text, w) | style_rules(text, w)


def cascade_order(docs: DataFrame, text: str, rules: Rules, rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, those with most rejections per second first.

    Every rule runs twice over the first ``rows`` rows, as far as Spark must
    read to find them; the second run is timed, with its code compiled.  Only
    the verdicts reach the driver.
    """
    gains = {}
    for name in rules(docs[text], docs[text]):
        probe = docs.select(let(words(docs[text]), lambda w: rules(docs[text], w)[name]).alias("hit"))
        probe.take(rows)
        start = time.perf_counter()
        found = probe.take(rows)
        took = time.perf_counter() - start
        gains[name] = (sum(bool(r["hit"]) for r in found) + 1) / (len(found) + 2) / max(took, 1e-4)
    return sorted(gains, key=gains.get, reverse=True)


def rejected_by(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects; null if all accept."""
    first, *rest = order
    return reduce(lambda case, name: case.when(rules[name], F.lit(name)), rest, F.when(rules[first], F.lit(first)))


def keep_quality(docs: DataFrame, text: str = "text", rules: Rules = all_rules) -> DataFrame:
    """The documents that every rule accepts, with all their columns."""
    order = cascade_order(docs, text, rules)
    return docs.where(let(words(docs[text]), lambda w: rejected_by(rules(docs[text], w), order)).isNull())


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document, in one pass.

    ``base_failed`` is true below 20 words or with over 30% of the words in
    repeated passages; ``kept`` also needs every style rule to accept.
    Repeated rows are judged one by one.
    """
    order = cascade_order(docs, text, style_rules)

    def judge(w: Column, m: Column) -> Column:
        failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        kept = F.when(failed, False).otherwise(rejected_by(style_rules(docs[text], w), order).isNull())
        return F.struct(m.alias("m"), failed.alias("base_failed"), kept.alias("kept"))

    verdict = let(words(docs[text]), lambda w: let(measures(docs[text], w), lambda m: judge(w, m)))
    judged = docs.select(docs[doc_id].alias("doc_id"), verdict.alias("verdict"))
    return judged.select("doc_id", "verdict.m.*", "verdict.base_failed", "verdict.kept")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every row of ``documents``."""
    return quality_report(table(spark, folder, "documents"))
