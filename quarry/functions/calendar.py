"""Calendar labels: season of a date and weekday/weekend day type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names used in the ticket-sales reports: winter, spring, summer, autumn.
SEASONS = {"winter": "зима", "spring": "весна", "summer": "лето", "autumn": "осень"}
# Day types: a working day (Monday to Friday) and a day off.
DAY_TYPES = {"weekday": "будний", "weekend": "выходной"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of(c) -> Column:
    """Months 12-2 winter, 3-5 spring, 6-8 summer, anything else autumn."""
    m = F.month(_col(c))
    return (F.when(m.isin(12, 1, 2), SEASONS["winter"])
            .when(m.isin(3, 4, 5), SEASONS["spring"])
            .when(m.isin(6, 7, 8), SEASONS["summer"])
            .otherwise(SEASONS["autumn"]))


def day_type(c) -> Column:
    """Monday-Friday is a weekday, anything else a weekend day (``weekday``: Monday = 0)."""
    return F.when(F.weekday(_col(c)) < 5, DAY_TYPES["weekday"]).otherwise(DAY_TYPES["weekend"])
