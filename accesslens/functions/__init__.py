"""Reusable column expressions (built-in Spark functions only)."""

from accesslens.functions.columns import (
    count_where,
    is_error,
    latency_ms_from_seconds,
    local_hour,
    local_iso_weekday,
    percent,
    round_half_up,
    status_category,
    utc_date,
    utc_hour,
)
from accesslens.functions.request import endpoint, request_fields, request_method, request_protocol, request_uri

__all__ = [
    "count_where",
    "endpoint",
    "is_error",
    "latency_ms_from_seconds",
    "local_hour",
    "local_iso_weekday",
    "percent",
    "request_fields",
    "request_method",
    "request_protocol",
    "request_uri",
    "round_half_up",
    "status_category",
    "utc_date",
    "utc_hour",
]
