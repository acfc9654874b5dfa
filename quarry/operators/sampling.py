"""Repeatable uniform sampling of stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TWO53 = 9007199254740992.0


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A uniform random sample of ``min(n, rows)`` stored rows without replacement.

    Each stored row gets an independent uniform key and the n smallest keys win. The
    keys are derived from the row's content and the seed only, so the sample does not
    depend on partitioning. Copies of a row are told apart without numbering them one
    by one: identical rows are counted (a map-side-combined aggregate), and for a row
    stored m times only the smallest min(n, m) of its m keys are drawn, as successive
    uniform order statistics. Work per distinct row is O(n), however large m is.
    Only hashes of the rows are shuffled; the rows themselves are read for the n winners.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashes = {"_h": F.xxhash64(*cols, F.lit(int(seed))), "_g": F.xxhash64(F.lit(int(seed)), *cols)}
    counted = df.select(*[h.alias(name) for name, h in hashes.items()]).groupBy(*hashes).agg(F.count(F.lit(1)).alias("_m"))
    row_hash = F.col("_h")

    def uniform(j):
        return (F.pmod(F.xxhash64(row_hash, j), F.lit(int(_TWO53)).cast("bigint")).cast("double") + 0.5) / _TWO53

    def step(acc, j):
        last = acc["last"]
        remaining = (F.col("_m") - j + 1).cast("double")
        nxt = last + (1 - last) * (1 - F.pow(1 - uniform(j), 1 / remaining))
        return F.struct(nxt.alias("last"), F.concat(acc["keys"], F.array(nxt)).alias("keys"))

    start = F.struct(F.lit(0.0).alias("last"), F.array().cast("array<double>").alias("keys"))
    draws = F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("_m"), F.lit(n).cast("bigint"))),
                        start, step)
    winners = counted.select(*hashes, F.explode(draws["keys"]).alias("_key")).orderBy("_key", *hashes).limit(n)
    winners = winners.groupBy(*hashes).agg(F.count(F.lit(1)).cast("int").alias("_times"))
    # At most n rows.
    found = df.withColumns(hashes).join(F.broadcast(winners), on=list(hashes)).dropDuplicates(list(hashes))
    return found.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("_times"))).alias("_copy")).drop("_copy")
