"""0/1 flags and labelled bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_flag(c, threshold) -> Column:
    """1 when the value is at least ``threshold``; 0 otherwise, missing included."""
    return F.when(_col(c) >= threshold, 1).otherwise(0)


def equals_flag(c, value) -> Column:
    """1 exactly when the value equals ``value``; 0 otherwise, missing included."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def score_band(c, bands: Sequence[tuple[float, float, bool, str]], default: str) -> Column:
    """Label a score by the first band ``(lo, hi, hi_inclusive, label)`` that holds it,
    with ``lo`` inclusive. Missing or out-of-range values get ``default``."""
    x = _col(c)
    expr = None
    for lo, hi, hi_inclusive, label in bands:
        cond = (x >= lo) & ((x <= hi) if hi_inclusive else (x < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def size_band(c, intervals: Sequence[tuple[float | None, float | None, str]]) -> Column:
    """Label by half-open intervals ``(lo, hi]`` (``lo`` None = no lower bound).
    Values in no interval, and missing values, get null."""
    x = _col(c)
    expr = None
    for lo, hi, label in intervals:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x > lo)
        if hi is not None:
            cond = cond & (x <= hi)
        cond = x.isNotNull() & cond
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def all_missing_flag(*cols) -> Column:
    """1 when every listed column is missing, else 0."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNull()
    return cond.cast("int")


def missing_flags(names: dict[str, str]) -> dict[str, Column]:
    """A true/false flag per column (column -> name of its flag) that tells whether its value is missing."""
    return {flag: F.col(c).isNull() for c, flag in names.items()}
