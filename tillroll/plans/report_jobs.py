"""Report-period jobs over the cleaned sales table.

All periods of a mode are computed in one pass per analysis: the bounds
aggregate runs first (it only reads ``dt``), then each analysis is one
grouped aggregate keyed by period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.operators import analyses, catalog, drivers, periods
from tillroll.operators.periods import MODES, MONTHLY, PERIOD_KEY, WEEKLY
from tillroll.sources.tables import read_table

SALES = "cleaned_sales"

# Only the columns the analyses read; the scan prunes everything else.
ANALYSIS_COLUMNS = ["dt", "product_id", "store_id", "city_id", "sale_amount", "discount", "holiday_flag",
                    "precpt", "avg_temperature"]


def sales_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALES)


def analysis(sales: DataFrame, name: str, mode: str, bounds: periods.Bounds | None = None) -> DataFrame:
    """One of the seven analyses for every period of ``mode``."""
    rows = periods.period_rows(sales.select(*ANALYSIS_COLUMNS), mode, bounds)
    return analyses.ANALYSES[name](rows)


def _analysis_job(name: str, mode: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return analysis(sales_table(spark, root), name, mode)

    job.__name__ = f"{name}_{mode}"
    job.__doc__ = f"{name.replace('_', ' ').capitalize()} for every {mode} period of the cleaned sales table."
    return job


top_sellers_weekly = _analysis_job("top_sellers", WEEKLY)
top_sellers_monthly = _analysis_job("top_sellers", MONTHLY)
holiday_sales_weekly = _analysis_job("holiday_sales", WEEKLY)
holiday_sales_monthly = _analysis_job("holiday_sales", MONTHLY)
weather_impact_weekly = _analysis_job("weather_impact", WEEKLY)
weather_impact_monthly = _analysis_job("weather_impact", MONTHLY)
weekly_trend_weekly = _analysis_job("weekly_trend", WEEKLY)
weekly_trend_monthly = _analysis_job("weekly_trend", MONTHLY)
discount_impact_weekly = _analysis_job("discount_impact", WEEKLY)
discount_impact_monthly = _analysis_job("discount_impact", MONTHLY)
sales_by_city_weekly = _analysis_job("sales_by_city", WEEKLY)
sales_by_city_monthly = _analysis_job("sales_by_city", MONTHLY)
store_day_reach_weekly = _analysis_job("store_day_reach", WEEKLY)
store_day_reach_monthly = _analysis_job("store_day_reach", MONTHLY)


def sales_date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last valid sales day and the number of valid rows; fails when there is none."""
    return periods.checked_range(sales_table(spark, root))


def valid_sales_days(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct day key of the sales table with its strict day (or null) and row count."""
    return periods.day_key_report(sales_table(spark, root))


def weekly_periods(spark: SparkSession, root: str) -> DataFrame:
    """All weekly periods between the first and last valid day, with valid row counts."""
    return periods.periods_with_counts(sales_table(spark, root).select("dt"), WEEKLY)


def monthly_periods(spark: SparkSession, root: str) -> DataFrame:
    """All calendar-month periods between the first and last valid day, with valid row counts."""
    return periods.periods_with_counts(sales_table(spark, root).select("dt"), MONTHLY)


def skipped_periods(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly periods that hold no valid rows and so get no report."""
    return periods.skipped_periods(sales_table(spark, root).select("dt"))


def late_rows_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Weekly periods that received rows cleaned after the period ended."""
    sales = sales_table(spark, root).select("dt", "cleaned_at")
    rows = periods.period_rows(sales, WEEKLY)
    late = rows.where(F.to_date("cleaned_at") > F.col("period_end"))
    return late.groupBy(*periods.PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("cleaned_at").alias("last_cleaned_at"))


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day of every period against the period before it, for statements about trends.

    Days count if they lie between the first and the last valid sales day.
    An empty period has no row of its own, but its successor is compared with it.
    """
    sales = sales_table(spark, root).select("dt", "sale_amount")
    bounds = periods.collect_bounds(sales)
    before = Window.partitionBy("report_type").orderBy("period_start")
    parts = []
    for mode in MODES:
        totals = periods.period_rows(sales, mode, bounds).groupBy(*PERIOD_KEY).agg(
            money_sum("sale_amount").alias("total_sales"), F.count(F.lit(1)).alias("valid_rows"))
        first_day = F.greatest("period_start", F.lit(bounds.lo))
        parts.append(periods.period_calendar(spark, mode, bounds).join(totals, PERIOD_KEY, "left")
                     .withColumn("days_covered", F.datediff("period_end", first_day) + 1))
    per_day = parts[0].unionByName(parts[1]).withColumn("sales_per_day", F.col("total_sales") / F.col("days_covered"))
    previous = {f"previous_{c}": F.lag(c).over(before) for c in ("report_date", "total_sales", "sales_per_day")}
    change = 100 * (F.col("sales_per_day") - F.col("previous_sales_per_day"))
    return per_day.withColumns(previous).where("valid_rows > 0").select(
        *PERIOD_KEY, "days_covered", "total_sales", "sales_per_day", *previous,
        F.try_divide(change, F.abs("previous_sales_per_day")).alias("change_pct"))


def report_rerun_plan(spark: SparkSession, root: str) -> DataFrame:
    """Periods whose export, insight or document is missing or older than the newest row of their data."""
    sales = sales_table(spark, root).select("dt", "cleaned_at")
    bounds = periods.collect_bounds(sales)
    newest = [periods.period_rows(sales, mode, bounds).groupBy(*PERIOD_KEY).agg(F.max("cleaned_at").alias("newest_data"))
              for mode in MODES]
    outputs = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(name).alias("name"), key.alias("object_key"))
                        for i, (name, key) in enumerate(catalog.output_keys().items())])
    expected = newest[0].unionByName(newest[1]).select("*", F.inline(outputs))
    listed = read_table(spark, root, "bucket_listing").groupBy("object_key").agg(F.max("last_modified").alias("written_at"))
    output = F.struct("place", "name")
    named = expected.join(listed, "object_key", "left").groupBy(*PERIOD_KEY, "newest_data").agg(
        F.sort_array(F.collect_list(F.when(F.col("written_at").isNull(), output))).alias("missing"),
        F.sort_array(F.collect_list(F.when(F.col("written_at") < F.col("newest_data"), output))).alias("outdated"))
    return named.where((F.size("missing") > 0) | (F.size("outdated") > 0)).select(
        *PERIOD_KEY, F.col("missing.name").alias("missing"), F.col("outdated.name").alias("outdated"), "newest_data")


def co_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products most often sold in the same store on the same day, per weekly and monthly period."""
    sales = sales_table(spark, root).select("dt", "store_id", "product_id", "sale_amount")
    bounds = periods.collect_bounds(sales)
    weekly, monthly = (analyses.co_purchases(periods.period_rows(sales, mode, bounds)) for mode in (WEEKLY, MONTHLY))
    return weekly.unionByName(monthly)


def sales_drivers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """What holidays, weather and discounts each add to a sale of the same product, per month."""
    return drivers.sales_drivers(periods.period_rows(sales_table(spark, root).select(*ANALYSIS_COLUMNS), MONTHLY))
