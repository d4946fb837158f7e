"""Insight, outline, catalog and digest jobs over the bucket tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, events, outline, periods
from tillroll.operators.periods import WEEKLY
from tillroll.session import fresh_dir
from tillroll.sources import insights
from tillroll.sources.tables import read_table

# Output keys of weekly reports, each with its label (a yyyy-MM-dd day).
WEEKLY_OUTPUT_PATTERNS = [
    r"^actual-sales/weekly/actual_([^/]*)\.csv$",
    r"^llm-insights/weekly/report_([^/]*)\.json$",
    r"^pdf-reports/weekly/Sales_Weekly_([^/]*)\.pdf$",
]


def read_insight_files(spark: SparkSession, root: str) -> DataFrame:
    """Every readable saved narrative record; broken files are left out."""
    return insights.read_insights(read_table(spark, root, "insight_files"))


def unreadable_insight_files(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of insight files that are not a JSON object, with the reason."""
    return insights.unreadable_insights(read_table(spark, root, "insight_files"))


def strip_markdown_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every narrative line with its Markdown marks removed."""
    return outline.stripped_lines(read_insight_files(spark, root))


def outline_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every narrative line classified for the report document."""
    return outline.outline(read_insight_files(spark, root))


def format_insight_outlines(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per report document: identity, title, output key and outline size.

    The outline rows and the quarantine of unreadable files are written to a
    new folder under the work root, as ``outline_lines`` and ``unreadable``.
    """
    return write_outlines(read_table(spark, root, "insight_files"), fresh_dir(spark, "outlines"))


def write_outlines(files: DataFrame, out_root: str) -> DataFrame:
    """Outline insight files into ``out_root`` and return one summary row per report document."""
    records = insights.read_insights(files)
    outline.outline(records).write.parquet(f"{out_root}/outline_lines")
    insights.unreadable_insights(files).write.parquet(f"{out_root}/unreadable")
    return outline_summary(records)


def outline_summary(records: DataFrame) -> DataFrame:
    """Identity of each readable record and the number of outline rows of its narrative.

    An empty narrative is one empty line, which lays out as one blank row.
    """
    counts = outline.outline(records).groupBy("object_key").agg(
        F.count(F.lit(1)).cast("int").alias("outline_lines"))
    ident = outline.report_identity(records)
    return ident.join(counts, "object_key", "left").select(
        "object_key", "report_type", "report_date", "title", "output_key",
        F.coalesce("outline_lines", F.lit(0)).alias("outline_lines"))


def insight_report_identity(spark: SparkSession, root: str) -> DataFrame:
    """Report identity of every insight record announced by bucket notifications."""
    keys = events.insight_keys(events.distinct_events(read_table(spark, root, "storage_events")))
    return outline.report_identity(keys)


def report_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every report document in the bucket, numbered in digest order."""
    return catalog.report_catalog(read_table(spark, root, "bucket_listing"))


def recent_report_catalog(spark: SparkSession, root: str, since: _dt.datetime) -> DataFrame:
    """Report documents written at or after ``since``, numbered in digest order."""
    return catalog.report_catalog(read_table(spark, root, "bucket_listing"), since)


def send_report_digest(spark: SparkSession, root: str) -> DataFrame:
    """The digest message listing every report document."""
    return catalog.digest(report_catalog(spark, root))


def superseded_weekly_labels(spark: SparkSession, root: str) -> DataFrame:
    """Weekly outputs whose label is no longer the label of a current weekly period."""
    sales = read_table(spark, root, "cleaned_sales").select("dt")
    bounds = periods.collect_bounds(sales)
    listing = read_table(spark, root, "bucket_listing").select("object_key")
    label = F.coalesce(*[F.nullif(F.regexp_extract("object_key", p, 1), F.lit("")) for p in WEEKLY_OUTPUT_PATTERNS])
    outs = listing.withColumn("label", label).withColumn("day", periods.strict_day(F.col("label")))
    outs = outs.where(F.col("day").isNotNull())
    current = periods.period_columns(F.col("day"), WEEKLY, bounds.lo, bounds.hi)["report_date"]
    inside = F.col("day").between(F.lit(bounds.lo), F.lit(bounds.hi))
    outs = outs.withColumn("current_label", F.when(inside, current))
    return outs.where(F.col("current_label").isNull() | (F.col("current_label") != F.col("label"))).select(
        "object_key", "label", "current_label")
