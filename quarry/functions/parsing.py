"""Text parsing: numbers from text, price texts, simple replacements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c) -> Column:
    """Text to double; tokens such as 'unknown' or 'tbd' and any other text that is not
    a plain number become null. Text that Spark alone would accept, like '1d', is
    rejected too."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(_NUMBER), text.cast("double"))


def price_midpoint(c, prefix: str) -> Column:
    """The figure a price text gives after ``prefix``: the mean of the two ends of a
    range ('1000–1500 ₽', hyphen or en dash), or the single number ('от 500 ₽',
    '500 ₽'). Texts with another prefix, or no number, give null. Blanks, including
    no-break spaces, and the currency sign are ignored."""
    text = _col(c)
    compact = F.regexp_replace(text, r"[\s ]", "")
    numbers = F.regexp_extract_all(compact, F.lit(r"([0-9]+)"), 1)
    first = F.element_at(numbers, 1).cast("double")
    second = F.element_at(numbers, 2).cast("double")
    figure = (F.when(F.size(numbers) >= 2, (first + second) / 2)
              .when(F.size(numbers) == 1, first))
    return F.when(text.startswith(prefix), figure)


def replace_text(c, old: str, new: str) -> Column:
    """Literal (not pattern) replacement of every occurrence of ``old``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def round_half_even(c, digits: int = 0) -> Column:
    """Rounded to ``digits`` decimals, halves to the even neighbour, so sums aren't biased upwards."""
    return F.bround(_col(c), digits)
