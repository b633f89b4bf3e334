"""Rows as multisets, for comparing results whose order doesn't matter."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value, digits=9):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    """Rows as a multiset of tuples, floats rounded so summation order does not matter."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)
