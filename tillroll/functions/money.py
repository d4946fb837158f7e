"""Exact money arithmetic.

Sale values carry two decimals.  Summing them as doubles leaves float noise
that depends on partitioning, so sums and means are taken over whole cents
held in a long: exact, independent of order and cheap inside generated code.
``scale`` is the number of decimals the measure carries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def to_cents(c: Column | str, scale: int = 2) -> Column:
    """The value in units of 10**-scale as a long; null stays null."""
    return F.rint(_col(c) * F.lit(float(10**scale))).cast("long")


def cents_to_value(cents: Column, scale: int = 2) -> Column:
    return cents.cast("double") / F.lit(float(10**scale))


def rounded_mean(total_cents: Column, n: Column, scale: int = 2) -> Column:
    """Mean of ``n`` values summing to ``total_cents``, rounded half away from zero.

    sign(s) * ((2|s| + n) div 2n) is the rounded mean in cents, computed in
    integer arithmetic; null when n is 0.
    """
    q = int_div(F.abs(total_cents) * F.lit(2) + n, n * F.lit(2))
    return F.when(n > 0, cents_to_value(F.signum(total_cents).cast("long") * q, scale))


def money_sum(c: Column | str, scale: int = 2) -> Column:
    """Exact sum of non-null values; null when there are none."""
    return cents_to_value(F.sum(to_cents(c, scale)), scale)


def money_avg(c: Column | str, scale: int = 2) -> Column:
    """Exact mean of non-null values rounded to ``scale`` decimals, halves away from zero."""
    cents = to_cents(c, scale)
    return rounded_mean(F.sum(cents), F.count(cents), scale)


def money_text(c: Column | str, scale: int = 2) -> Column:
    """The value written out with ``scale`` decimals, never in scientific notation."""
    return F.coalesce(_col(c).try_cast(f"decimal(38,{scale})").cast("string"), _col(c).cast("string"))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """rint(v * 10**scale) / 10**scale on binary doubles, the cleaning rounding."""
    factor = F.lit(float(10**scale))
    return F.rint(_col(c) * factor) / factor
