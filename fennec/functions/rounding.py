"""Rounding rules as native Column expressions.

Reports in this domain use three different rounding rules, and they disagree
on values such as 2.675 or 0.125:

* ``round_half_up``: half away from zero on the shortest decimal form of the
  double (2.675 -> 2.68, 0.125 -> 0.13).  This is the rule of SQL report
  scripts and it is what Spark's ``round`` does on doubles.
* ``round_exact_even``: half to even on the *exact binary* value of the
  double (2.675 -> 2.67 because the double lies below 2.675; 0.125 -> 0.12
  because it is exactly representable).  This is how Python's ``round`` and
  ``format`` behave, so every number printed into a decision record, flag or
  memo uses it.
* ``round_scaled_even``: multiply by 10^n, round half to even, divide back
  (2.675 -> 2.68, 0.125 -> 0.12).  This is NumPy's ``round``, used by the
  notebook-style reports.

All three stay inside whole-stage code generation; none needs a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1, the Veltkamp splitting constant for IEEE doubles.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, n: int) -> Column:
    """Half away from zero on the shortest decimal form (SQL ``round``)."""
    return F.round(_col(c).cast("double"), n)


def round_scaled_even(c: Column | str, n: int) -> Column:
    """Scale by 10^n, round half to even, divide back (NumPy ``round``)."""
    scale = float(10**n)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_exact_even(c: Column | str, n: int) -> Column:
    """Half to even on the exact binary value of a double (Python ``round``).

    Let ``y = x * 10^n`` in double arithmetic and ``r = rint(y)``.  The
    rounding error of ``y`` is at most half an ulp, so unless the fraction
    of ``y`` lies within a few ulps of one half, ``r`` is the correctly
    rounded integer and the answer is ``r / 10^n`` (IEEE division rounds it
    to the nearest double, as Python does).  Only those rare near-ties take
    the exact path: an error-free product (Veltkamp split, Dekker's
    TwoProduct) gives the true side of the tie, and an exact tie goes to the
    even neighbour.  Everything is double arithmetic inside generated code.

    The near-tie path is bound to its argument as a lambda variable, so the
    expression tree does not repeat the argument for it.
    """
    if not 0 <= n <= 5:
        raise ValueError("round_exact_even supports 0 to 5 decimal places")
    p = float(10**n)
    x = _col(c).cast("double")
    y = x * F.lit(p)
    r = F.rint(y)
    d = y - r
    near = F.abs(F.abs(d) - F.lit(0.5)) <= F.abs(y) * F.lit(2.0**-50)

    def exact(v: Column) -> Column:
        yv = v * F.lit(p)
        rv = F.rint(yv)
        dv = yv - rv
        step = F.signum(dv)
        tie = rv + step * F.lit(0.5)
        neighbour = rv + step
        hi_split = F.lit(_SPLITTER) * v
        v_hi = hi_split - (hi_split - v)
        # 10^n has at most 17 significant bits, so both partial products are
        # exact and ``err`` is the exact rounding error of ``yv``.
        err = (v_hi * F.lit(p) - yv) + (v - v_hi) * F.lit(p)
        side = (yv - tie) + err
        upper = F.greatest(rv, neighbour)
        lower = F.least(rv, neighbour)
        even = F.when(F.abs(rv % F.lit(2.0)) == F.lit(0.0), rv).otherwise(neighbour)
        return (
            F.when(side > 0, upper).when(side < 0, lower).otherwise(even)
        ) / F.lit(p)

    return (
        F.when(F.abs(y) >= F.lit(2.0**52), x)
        .when(near, F.transform(F.array(x), exact)[0])
        .otherwise(r / F.lit(p))
    )


def lossless(c: Column | str, kind: str) -> Column:
    """``c`` as a decimal if that changes nothing, else NULL."""
    cast = _col(c).try_cast(kind)
    return F.when(cast.cast("double") == _col(c).cast("double"), cast)


def sum_of(exact: Column, value: Column) -> Column:
    """Sum of ``value``: exactly over the rows with ``exact``, its decimal form, and as doubles over the others."""
    rest = F.when(exact.isNull(), value.cast("double"))
    whole = F.sum(exact).cast("double")
    return F.when(F.count(rest) == 0, whole).otherwise(F.coalesce(whole, F.lit(0.0)) + F.sum(rest))


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Sum doubles exactly as decimals and return a double.

    A double sum depends on the order rows reach each partial aggregate, so it
    can differ between runs and partitionings.  Money and ratio columns carry
    at most a few decimals, so their decimal sum is exact.  Values that a
    ``decimal(28, scale)`` can't hold unchanged, such as NaN, huge numbers or
    longer fractions, are added as doubles.  NULL when every input is NULL.
    """
    return sum_of(lossless(c, f"decimal(28,{scale})"), _col(c))


def exact_mean(c: Column | str, scale: int = 6) -> Column:
    """Mean as an exact decimal sum divided by the non-NULL count."""
    col = _col(c)
    return F.try_divide(exact_sum(col, scale), F.count(col).cast("double"))
