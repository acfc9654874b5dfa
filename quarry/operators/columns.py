"""Column housekeeping: header normalisation, projection, casts, dates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

_INTEGER_RANGES = [(ByteType(), -(2 ** 7), 2 ** 7 - 1), (ShortType(), -(2 ** 15), 2 ** 15 - 1),
                   (IntegerType(), -(2 ** 31), 2 ** 31 - 1), (LongType(), -(2 ** 63), 2 ** 63 - 1)]


def snake_case(name: str) -> str:
    """'Year of  Release' -> 'year_of_release'; runs of blanks and punctuation become one '_'."""
    text = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    return re.sub(r"[^0-9a-zA-Zа-яА-ЯёЁ]+", "_", text).strip("_").lower()


def normalize_columns(df: DataFrame, overrides: dict | None = None) -> DataFrame:
    """Rename every column to snake case; ``overrides`` maps an original name, or a
    0-based position, to an explicit new name. Two columns ending with the same name
    raise instead of producing an ambiguous table."""
    overrides = overrides or {}
    names = []
    for i, c in enumerate(df.columns):
        names.append(overrides.get(i, overrides.get(c, snake_case(c))))
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise ValueError(f"columns {df.columns[seen[n]]!r} and {df.columns[i]!r} both become {n!r}")
        seen[n] = i
    return df.toDF(*names)


def project_columns(df: DataFrame, keep: Sequence | None = None, drop: Sequence | None = None) -> DataFrame:
    """Select columns by name or 0-based position (in the given order), then drop some."""
    out = df
    if keep is not None:
        out = out.select(*[F.col(f"`{df.columns[k]}`") if isinstance(k, int) else F.col(f"`{k}`") for k in keep])
    if drop:
        out = out.drop(*[out.columns[d] if isinstance(d, int) else d for d in drop])
    return out


def narrowest_integer_types(df: DataFrame, cols: Sequence[str]) -> dict:
    """The smallest integer type holding each column's values, from one min/max aggregate."""
    bounds = df.agg(*[a for c in cols for a in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).collect()[0]
    out = {}
    for c in cols:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        for t, tlo, thi in _INTEGER_RANGES:
            if lo is None or (tlo <= lo and hi <= thi):
                out[c] = t
                break
    return out


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Cast columns (name -> Spark type or type name); values that do not fit raise
    under ANSI mode rather than wrapping."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def parse_datetime(c, fmt: str | None = None, with_time: bool = True) -> Column:
    """Text to a naive timestamp (or a date); malformed text raises, as a load should."""
    col = F.col(c) if isinstance(c, str) else c
    if with_time:
        return F.to_timestamp_ntz(col, F.lit(fmt)) if fmt else F.to_timestamp_ntz(col)
    return F.to_date(col, fmt) if fmt else F.to_date(col)


def date_parts(c) -> dict[str, Column]:
    """Year, month and weekday (Monday = 0) of a date or timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return {"year": F.year(col), "month": F.month(col), "weekday": F.weekday(col)}
