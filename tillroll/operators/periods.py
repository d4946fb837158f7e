"""Report periods: valid sales days, the date range, weekly and monthly periods.

A row is valid when its ``dt`` key names a real day written ``yyyy-MM-dd``.
Weekly periods are seven-day blocks anchored at ``lo``, the first valid day
of the table (not at a Monday); the last is clipped at ``hi``.  Monthly
periods are calendar months, the last clipped at ``hi``.  A period is keyed
by ``(report_type, report_date)`` where the date is the end day for weekly
and ``yyyy-MM`` for monthly periods.

The bounds come from one small aggregate over the ``dt`` column; every
period expression then uses them as literals, so each row's period is a
pure projection (no join, no shuffle) and filters on ``dt`` still reach
the scan.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_day
from tillroll.functions.money import cents_to_value, to_cents
from tillroll.session import checkpointed

WEEKLY, MONTHLY = "weekly", "monthly"
MODES = (WEEKLY, MONTHLY)
PERIOD_KEY = ["report_type", "report_date"]


class NoValidDays(ValueError):
    """The sales table holds no row with a valid day, so no period can be formed."""


class Bounds(NamedTuple):
    lo: _dt.date
    hi: _dt.date
    valid_rows: int


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"report mode must be one of {MODES}, not {mode!r}")
    return mode


def with_day(sales: DataFrame, dt: str = "dt") -> DataFrame:
    """Add ``day``, the strict DATE of ``dt`` (null when invalid)."""
    return sales.withColumn("day", strict_day(dt))


def valid_rows(sales: DataFrame, dt: str = "dt") -> DataFrame:
    """Rows whose day key is valid, with ``day`` added; repeats are kept."""
    return with_day(sales, dt).where(F.col("day").isNotNull())


def date_range(sales: DataFrame, dt: str = "dt") -> DataFrame:
    """One row ``lo, hi, valid_rows`` over the valid rows (nulls when there are none)."""
    day = strict_day(dt)
    return sales.select(day.alias("day")).agg(
        F.min("day").alias("lo"), F.max("day").alias("hi"), F.count("day").alias("valid_rows")
    )


def collect_bounds(sales: DataFrame, dt: str = "dt") -> Bounds:
    """Run the range aggregate and return its single row; fail when there is no valid day."""
    row = date_range(sales, dt).first()
    if row is None or row["lo"] is None:
        raise NoValidDays("the sales table has no row with a valid yyyy-MM-dd day")
    return Bounds(row["lo"], row["hi"], row["valid_rows"])


def checked_range(sales: DataFrame, dt: str = "dt") -> DataFrame:
    """``date_range`` that raises instead of returning an empty range."""
    b = collect_bounds(sales, dt)
    spark = sales.sparkSession
    return spark.createDataFrame([(b.lo, b.hi, b.valid_rows)], "lo date, hi date, valid_rows bigint")


def period_columns(day: Column, mode: str, lo: _dt.date, hi: _dt.date) -> dict[str, Column]:
    """Expressions for the period holding ``day``: key, start and end."""
    check_mode(mode)
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    if mode == WEEKLY:
        start = F.date_add(lo_c, (F.floor(F.datediff(day, lo_c) / F.lit(7)) * F.lit(7)).cast("int"))
        end = F.least(F.date_add(start, 6), hi_c)
        label = F.date_format(end, "yyyy-MM-dd")
    else:
        start = F.trunc(day, "month")
        end = F.least(F.last_day(day), hi_c)
        label = F.date_format(start, "yyyy-MM")
    return {
        "report_type": F.lit(mode),
        "report_date": label,
        "period_start": start,
        "period_end": end,
    }


def with_period(df: DataFrame, mode: str, bounds: Bounds, day: str = "day") -> DataFrame:
    cols = period_columns(F.col(day), mode, bounds.lo, bounds.hi)
    return df.withColumns(cols)


def period_rows(sales: DataFrame, mode: str, bounds: Bounds | None = None, dt: str = "dt") -> DataFrame:
    """Valid sales rows tagged with their period; bounds are computed when not given."""
    bounds = bounds or collect_bounds(sales, dt)
    return with_period(valid_rows(sales, dt), mode, bounds)


def period_calendar(spark: SparkSession, mode: str, bounds: Bounds) -> DataFrame:
    """Every period from lo's to hi's, empty ones included, with its length in days."""
    check_mode(mode)
    lo, hi = F.lit(bounds.lo), F.lit(bounds.hi)
    if mode == WEEKLY:
        starts = F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    else:
        starts = F.sequence(F.trunc(lo, "month"), hi, F.expr("INTERVAL 1 MONTH"))
    first_days = spark.range(1).select(F.explode(starts).alias("day"))
    cols = period_columns(F.col("day"), mode, bounds.lo, bounds.hi)
    return first_days.select(*[c.alias(n) for n, c in cols.items()]).withColumn(
        "days", (F.datediff("period_end", "period_start") + 1).cast("int")
    )


def periods_with_counts(sales: DataFrame, mode: str, bounds: Bounds | None = None, dt: str = "dt") -> DataFrame:
    """The period calendar with ``valid_rows``, the number of valid rows in each period."""
    bounds = bounds or collect_bounds(sales, dt)
    counts = (period_rows(sales, mode, bounds, dt)
              .groupBy(*PERIOD_KEY).agg(F.count(F.lit(1)).alias("valid_rows")))
    cal = period_calendar(sales.sparkSession, mode, bounds)
    return (cal.join(counts, PERIOD_KEY, "left")
            .select(*PERIOD_KEY, "period_start", "period_end", "days",
                    F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows")))


def skipped_periods(sales: DataFrame, dt: str = "dt") -> DataFrame:
    """Weekly and monthly periods with no valid rows: they get no export and no narrative."""
    bounds = collect_bounds(sales, dt)
    parts = [periods_with_counts(sales, m, bounds, dt) for m in MODES]
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("valid_rows") == 0).select(*PERIOD_KEY, "period_start", "period_end")


def day_key_report(sales: DataFrame, dt: str = "dt") -> DataFrame:
    """One row per distinct ``dt`` value (null included): its strict day and row count."""
    return (sales.groupBy(F.col(dt).cast("string").alias("dt")).agg(F.count(F.lit(1)).alias("rows"))
            .select("dt", strict_day("dt").alias("day"), "rows"))


def restated(before: DataFrame, after: DataFrame, dt: str = "dt", amount: str = "sale_amount") -> DataFrame:
    """Periods of ``after`` whose number of valid rows or exact total differs from ``before``.

    Both tables are first reduced to one row per day, which is all that the
    period bounds and both kinds of period need.  Days of ``before`` that no
    period of ``after`` holds are left out.
    """
    rows = [sales.select(F.col(dt).cast("string").alias("dt"), amount, F.lit(side).alias("side"))
            for sales, side in ((before, "before"), (after, "after"))]
    # Saved first, so that the day is read from each distinct key, not from each row.
    sums = checkpointed(rows[0].unionByName(rows[1]).groupBy("dt", "side").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_cents(amount)).alias("cents")))
    days = valid_rows(sums).drop("dt")
    bounds = collect_bounds(days.where("side = 'after'").select(F.date_format("day", "yyyy-MM-dd").alias("dt")))
    both = with_period(days, WEEKLY, bounds).unionByName(with_period(days, MONTHLY, bounds))
    held = both.where(F.col("day").between(F.col("period_start"), F.col("period_end"))
                      & (F.col("period_end") >= F.lit(bounds.lo)))
    sums = []
    for side in ("before", "after"):
        here = F.col("side") == side
        sums += [F.coalesce(F.sum(F.when(here, F.col("n"))), F.lit(0).cast("long")).alias(f"rows_{side}"),
                 F.sum(F.when(here, F.col("cents"))).alias(f"cents_{side}")]
    zero = F.lit(0).cast("long")
    change = F.coalesce("cents_after", zero) - F.coalesce("cents_before", zero)
    per_period = held.groupBy(*PERIOD_KEY, "period_start", "period_end").agg(*sums)
    return per_period.where("rows_before <> rows_after OR NOT cents_before <=> cents_after").select(
        *PERIOD_KEY, "period_start", "period_end", "rows_before", "rows_after",
        cents_to_value(F.col("cents_before")).alias("total_before"),
        cents_to_value(F.col("cents_after")).alias("total_after"), cents_to_value(change).alias("change"))
