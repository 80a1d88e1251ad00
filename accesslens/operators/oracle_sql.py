"""Helpers that write DuckDB SQL text for the test oracles.

The oracle statements state what a job returns in plain SQL over the log
tables, registered as views under their table names.  Rounding half-up of
integer ratios is written with integer arithmetic so that it is exact.
"""

from __future__ import annotations

from accesslens.operators.conform import CONFORMED_ACCESS_SQL


def window_start(seconds: int, ts: str = "ts") -> str:
    """Start of the UTC epoch-aligned window holding ``ts``, zone-less."""
    us = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us({ts}) / {us}) AS BIGINT) * {us})"


def window_end(seconds: int, ts: str = "ts") -> str:
    us = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us({ts}) / {us}) AS BIGINT) * {us} + {us})"


def ratio_r(num: str, den: str, places: int = 2, scale: int = 1) -> str:
    """scale * num / den rounded half-up to ``places`` (num, den >= 0 integers)."""
    p = 10**places
    return (
        f"CASE WHEN ({den}) > 0 THEN "
        f"CAST((2 * {scale * p} * CAST({num} AS HUGEINT) + ({den})) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {p} END"
    )


def mean_r(col: str, places: int = 2) -> str:
    """Mean of a non-negative integer column rounded half-up, NULL if none."""
    return ratio_r(f"sum({col})", f"count({col})", places)


def with_logs(body: str) -> str:
    return f"WITH logs AS ({CONFORMED_ACCESS_SQL})\n{body}"


def utc(c: str) -> str:
    return f"timezone('UTC', {c})"


def utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def utc_hour(c: str) -> str:
    return f"CAST(hour(timezone('UTC', {c})) AS INTEGER)"
