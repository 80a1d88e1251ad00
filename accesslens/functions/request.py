"""Expressions over an HTTP request line such as ``GET /cart?id=3 HTTP/1.1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions.columns import col_of


def _null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def request_method(request: str | Column = "request") -> Column:
    """Text before the first space, or the whole line when it has none."""
    r = col_of(request)
    first = F.instr(r, " ")
    return _null_if_empty(F.when(first > 0, r.substr(F.lit(1), first - 1)).otherwise(r))


def request_protocol(request: str | Column = "request") -> Column:
    """The last space-separated part when it starts with ``HTTP/``, else NULL."""
    r = col_of(request)
    last_part = F.substring_index(r, " ", -1)
    return F.when((F.instr(r, " ") > 0) & last_part.startswith("HTTP/"), last_part)


def request_uri(request: str | Column = "request") -> Column:
    """Text between the method and the protocol (everything after the method
    when there is no protocol); query strings are kept."""
    r = col_of(request)
    first = F.instr(r, " ")
    last_part = F.substring_index(r, " ", -1)
    has_protocol = (first > 0) & last_part.startswith("HTTP/")
    between = r.substr(first + 1, F.length(r) - first - F.length(last_part) - 1)
    after_method = r.substr(first + 1, F.length(r))
    uri = F.when(first > 0, F.when(has_protocol, between).otherwise(after_method))
    return _null_if_empty(uri)


def request_fields(request: str | Column = "request") -> dict[str, Column]:
    """``method``, ``uri`` and ``protocol`` split from a request line."""
    return {
        "method": request_method(request),
        "uri": request_uri(request),
        "protocol": request_protocol(request),
    }


# An endpoint is the path right after an upper-case method and one space.
ENDPOINT_PATTERN = r"^[A-Z]+ ([^ ]*)"


def endpoint(request: str | Column = "request") -> Column:
    """Request target after an upper-case method, query string included.

    Lines whose method is not upper-case ASCII (``get /x``) or that have an
    empty target give NULL.
    """
    return _null_if_empty(F.regexp_extract(col_of(request), ENDPOINT_PATTERN, 1))
