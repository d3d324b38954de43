"""Helpers for aggregation and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_MIN, _HASH_MAX = -(2**63), 2**63 - 1


def total(value: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_sampled(fraction: float, *key_cols: Column | str) -> Column:
    """Return a deterministic, hash-based predicate that selects about ``fraction`` of all keys."""
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    return F.xxhash64(*key_cols) <= min(_HASH_MIN + int(fraction * 2**64), _HASH_MAX)
