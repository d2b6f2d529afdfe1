"""Number formatting for flag messages and memos.

The texts of decisions and memos print numbers the way Python's format
specifications do: ``{:.1%}``, ``{:,.0f}`` and ``{:,.2f}``.  Each helper
first rounds with :func:`round_exact_even` and then only lays out the
already rounded value, so no formatter gets to round a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fennec.functions.rounding import round_exact_even


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c: Column | str, n: int) -> Column:
    """Like ``f"{x:.nf}"``: n decimals, no digit grouping."""
    return F.format_string(f"%.{n}f", round_exact_even(_col(c), n))


def grouped(c: Column | str, n: int) -> Column:
    """Like ``f"{x:,.nf}"``: n decimals with comma thousands separators."""
    return F.format_number(round_exact_even(_col(c), n), n)


def percent(c: Column | str, n: int) -> Column:
    """Like ``f"{x:.n%}"``: the value times 100, n decimals, then ``%``."""
    return F.concat(fixed(_col(c) * F.lit(100.0), n), F.lit("%"))


def money(c: Column | str, n: int = 0) -> Column:
    """Like ``f"${x:,.nf}"``."""
    return F.concat(F.lit("$"), grouped(c, n))
