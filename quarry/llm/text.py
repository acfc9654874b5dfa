"""Column expressions shared by the corpus operators.

All of them treat a null text as an empty one and always read the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The table ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else changed. ``lower`` does just that to ASCII texts,
    several times faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, separators: str) -> Column:
    """The pieces between runs of ``separators``, a greedy pattern, without empty ones."""
    # Only the first and the last piece can be empty.
    return bind(F.split(text, separators), lambda pieces: F.when(
        (F.get(pieces, F.lit(0)) == "") | (F.element_at(pieces, -1) == ""), F.array_remove(pieces, ""))
        .otherwise(pieces))


def blank_separated_words(text: Column) -> Column:
    """The words of a text: its longest runs without ASCII white space."""
    return split_words(text, r"[\x20\x09-\x0D]+")


def word_count(text: Column) -> Column:
    return F.size(blank_separated_words(text)).cast("long")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
