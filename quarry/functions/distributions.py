"""Tail probabilities of the normal, Student t and F distributions as Spark columns.

Spark has no error or incomplete-beta function, so the columns call the Commons Math
special functions that ship with Spark through ``reflect``. They are meant for the
handful of summary rows a test produces, not for data-sized columns. Parameter-only
quantiles (e.g. for sample sizing) are computed on the client with ``statistics``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def _guard(value: Column, *args: Column) -> Column:
    ok = F.lit(True)
    for a in args:
        ok = ok & a.isNotNull() & ~F.isnan(a.cast("double"))
    return F.when(ok, value)


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z: erfc(z / sqrt 2) / 2."""
    return _guard(_call(_ERF, "erfc", z / F.lit(math.sqrt(2.0))) / 2, z)


def normal_cdf(z: Column) -> Column:
    """P(Z <= z)."""
    return _guard(_call(_ERF, "erfc", -z / F.lit(math.sqrt(2.0))) / 2, z)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    return _guard(_call(_BETA, "regularizedBeta", x, df / 2, F.lit(0.5)), t, df)


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for the F(d1, d2) distribution: I_{d2/(d2+d1 f)}(d2/2, d1/2)."""
    x = d2 / (d2 + d1 * f)
    return _guard(_call(_BETA, "regularizedBeta", x, d2 / 2, d1 / 2), f, d1, d2)


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a parameter (not data)."""
    return NormalDist().inv_cdf(p)
