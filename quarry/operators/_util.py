"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_list(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting it is
    always safe and the join never multiplies rows.
    """
    return df.crossJoin(F.broadcast(one_row))


def attach_by_key(df: DataFrame, per_key: DataFrame, keys: Iterable[str], how: str = "inner") -> DataFrame:
    """Join a per-group aggregate back to ``df``; with no keys, attach a one-row aggregate."""
    keys = list(keys)
    if not keys:
        return attach_one_row(df, per_key)
    return df.join(per_key, on=keys, how=how)


def non_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
