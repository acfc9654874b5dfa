"""φK correlation (Baak, Koopman, Snoek and Klous, 2020) of one target column against
several others of mixed type.

Binning and counting run on Spark: interval columns are cut into equal-width bins,
every pair becomes a contingency table of counts in one aggregate, and Pearson's χ²
and the noise pedestal come from window sums over that small table. Only the final
step, finding the correlation ρ of a binned bivariate normal that reproduces χ², runs
in Python, on one summary row per column pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators._util import attach_one_row

_SQRT2 = math.sqrt(2.0)
_erf = np.frompyfunc(math.erf, 1, 1)


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(np.asarray(x, dtype=float) / _SQRT2).astype(float))


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)


def binned_bivariate_normal(rho: float, rows: int, cols: int, lo: float = -5.0, hi: float = 5.0) -> np.ndarray:
    """Cell probabilities of a standard bivariate normal with correlation ``rho`` on a
    rows x cols grid of equal-width bins over [lo, hi]^2 (Gauss-Legendre in x)."""
    xe = np.linspace(lo, hi, rows + 1)
    ye = np.linspace(lo, hi, cols + 1)
    if rho >= 1.0 - 1e-12:
        a = np.maximum(xe[:-1, None], ye[None, :-1])
        b = np.minimum(xe[1:, None], ye[None, 1:])
        return np.where(b > a, _phi_cdf(b) - _phi_cdf(a), 0.0)
    s = math.sqrt(1.0 - rho * rho)
    out = np.zeros((rows, cols))
    for i in range(rows):
        half = (xe[i + 1] - xe[i]) / 2
        x = xe[i] + half * (_NODES + 1)
        w = _WEIGHTS * half * np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)
        cdf = _phi_cdf((ye[None, :] - rho * x[:, None]) / s)
        out[i] = w @ (cdf[:, 1:] - cdf[:, :-1])
    return out


def _model_chi2(rho: float, n: float, rows: int, cols: int) -> float:
    p = binned_bivariate_normal(rho, rows, cols)
    p = p / p.sum()
    pr, pc = p.sum(axis=1), p.sum(axis=0)
    expected = np.outer(pr, pc)
    mask = expected > 0
    return float(n * ((p[mask] ** 2 / expected[mask]).sum() - 1.0))


def phik_from_chi2(chi2: float, n: float, rows: int, cols: int, pedestal: float) -> float:
    """Solve for φK: the ρ whose scaled model χ² equals the observed χ².

    The model χ² is rescaled linearly so that ρ = 0 gives the pedestal and ρ = 1 gives
    n·min(rows-1, cols-1). φK is 0 at or below the pedestal and 1 at or above the top.
    """
    if n <= 0 or rows < 2 or cols < 2 or chi2 is None or math.isnan(chi2):
        return float("nan")
    top = n * min(rows - 1, cols - 1)
    pedestal = max(0.0, min(pedestal, top))
    if chi2 <= pedestal:
        return 0.0
    if chi2 >= top:
        return 1.0
    model_top = _model_chi2(1.0, n, rows, cols)

    def scaled(rho: float) -> float:
        return pedestal + (top - pedestal) * _model_chi2(rho, n, rows, cols) / model_top

    lo, hi = 0.0, 1.0
    for _ in range(40):
        mid = (lo + hi) / 2
        if scaled(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf[["column_a", "column_b", "pairs", "chi2"]].copy()
    out["phik"] = [1.0 if a == b else phik_from_chi2(c, n, int(r), int(k), p) for a, b, c, n, r, k, p in
                   zip(pdf["column_a"], pdf["column_b"], pdf["chi2"], pdf["pairs"], pdf["rows"], pdf["cols"], pdf["pedestal"])]
    return out


def _bin_expr(c: str, bins: int):
    v = F.col(c).cast("double")
    width = (F.col(f"_{c}_hi") - F.col(f"_{c}_lo")) / bins
    raw = F.floor(F.try_divide(v - F.col(f"_{c}_lo"), width))
    near = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Rounding can put a value on an edge one bin off; the edges themselves decide.
    edge = lambda k: F.col(f"_{c}_lo") + k * width
    k = (F.when(F.col(f"_{c}_hi") == F.col(f"_{c}_lo"), F.lit(0)).when(v < edge(near), near - 1)
         .when((v >= edge(near + 1)) & (near < bins - 1), near + 1).otherwise(near))
    return F.when(v.isNotNull(), k.cast("int"))


def phik_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], interval_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """φK of pairs of columns, their contingency tables counted in one pass.

    Interval columns are cut into ``bins`` equal-width bins over their range (empty
    bins stay in the table); other columns are categories. Rows null in either column
    of a pair are dropped for that pair. Output: column_a, column_b, pairs, chi2, phik;
    φK of a column with itself is 1.
    """
    used = list(dict.fromkeys(c for pair in pairs for c in pair))
    interval = [c for c in used if c in interval_cols]
    ranges = df.agg(*[a for c in interval for a in (F.min(F.col(c).cast("double")).alias(f"_{c}_lo"),
                                                     F.max(F.col(c).cast("double")).alias(f"_{c}_hi"))]) if interval else None
    data = attach_one_row(df, ranges) if interval else df
    coded = data.select(*[(_bin_expr(c, bins) if c in interval_cols else F.col(c)).cast("string").alias(c) for c in used])
    # Equal combinations are counted before they are taken apart into pairs.
    coded = coded.groupBy(*used).agg(F.count(F.lit(1)).alias("_rows"))
    key = ["column_a", "column_b"]
    long = coded.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).alias("_t"), F.col(b).alias("_o"))
        for a, b in pairs])).alias("_p")).select("_rows", "_p.*").where(F.col("_t").isNotNull() & F.col("_o").isNotNull())
    cells = long.groupBy(*key, "_t", "_o").agg(F.sum("_rows").alias("_obs"))

    row_tot = F.sum("_obs").over(Window.partitionBy(*key, "_t"))
    col_tot = F.sum("_obs").over(Window.partitionBy(*key, "_o"))
    cells = cells.select(*key, "_t", "_o", "_obs", (F.col("_obs").cast("double") ** 2 / (row_tot * col_tot)).alias("_q"))
    summary = cells.groupBy(*key).agg(
        F.sum("_obs").alias("pairs"), F.sum("_q").alias("_sq"),
        F.size(F.collect_set("_t")).alias("_t_present"), F.size(F.collect_set("_o")).alias("_o_present"))
    size = lambda column, present: F.when(F.col(column).isin(interval), F.lit(bins)).otherwise(F.col(present))
    summary = summary.select(
        *key, F.col("pairs").cast("bigint"), (F.col("pairs") * (F.col("_sq") - 1)).alias("chi2"),
        size("column_a", "_t_present").alias("rows"), size("column_b", "_o_present").alias("cols"), "_t_present", "_o_present")
    empty_rows = F.col("rows") - F.col("_t_present")
    empty_cols = F.col("cols") - F.col("_o_present")
    empty_expected = empty_rows * F.col("cols") + empty_cols * F.col("rows") - empty_rows * empty_cols
    summary = summary.select(*key, "pairs", "chi2", F.col("rows").cast("int"), F.col("cols").cast("int"),
                             ((F.col("rows") - 1) * (F.col("cols") - 1) - empty_expected).cast("double")
                             .alias("pedestal"))
    return summary.groupBy(*key).applyInPandas(
        _solve_group, "column_a string, column_b string, pairs bigint, chi2 double, phik double")


def phik_against(df: DataFrame, target: str, others: Sequence[str], interval_cols: Sequence[str],
                 bins: int = 10) -> DataFrame:
    """φK of ``target`` with each column of ``others``: other_column, pairs, chi2, phik."""
    return phik_pairs(df, [(target, other) for other in others], interval_cols, bins).select(
        F.col("column_b").alias("other_column"), "pairs", "chi2", "phik")


def phik_matrix(df: DataFrame, columns: Sequence[str], interval_cols: Sequence[str], bins: int = 10) -> DataFrame:
    """φK of every ordered pair of ``columns``, each unordered pair computed once."""
    pairs = phik_pairs(df, list(combinations_with_replacement(columns, 2)), interval_cols, bins)
    mirrored = pairs.where("column_a != column_b").select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "pairs", "chi2", "phik")
    return pairs.unionByName(mirrored)
