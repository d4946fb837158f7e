"""The full report run for one mode: analyses, exports, bundle, narration, records.

One run covers every period.  The seven analyses are computed from daily
sums of sales, in three scans, and written.  Files are partitioned by period;
a rerun replaces all files of its report type, so none stays under a label
that new days have moved.  Every
later step (top-seller CSV exports, bundle, prompts, narration, insight
records) reads those small written tables instead of rescanning sales.
Periods without valid rows form no group, so they get no export and no
insight.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillroll.functions.dates import wall_clock
from tillroll.operators import analyses, bundle, narrative, outline, periods
from tillroll.operators.periods import MODES, PERIOD_KEY
from tillroll.plans.document_jobs import outline_summary
from tillroll.session import checkpointed
from tillroll.sources import insights

ANALYSIS_DIR = "analyses"
EXPORT_DIR = "actual-sales"
INSIGHT_DIR = "llm-insights"
OUTLINE_DIR = "outlines"
REPLY_DIR = "model-replies"


def _write_by_mode(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write results partitioned by report type; a rerun of a mode replaces that mode only."""
    (df.repartition("report_type").sortWithinPartitions(*PERIOD_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_type").format(fmt).save(path))


def read_partitioned(spark, path: str, schema: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a period-partitioned output back with its declared schema (no type guessing on labels)."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


ANALYSIS_SCHEMAS = {
    "top_sellers": "rank int, product_id bigint, total_sales double",
    "holiday_sales": "day_type string, avg_sales double",
    "weather_impact": "weather string, temp_range string, avg_sales double",
    "weekly_trend": "week date, total_sales double, days_covered int",
    "discount_impact": "discount_level string, avg_sales double",
    "sales_by_city": "rank int, city_id bigint, total_sales double",
    "store_day_reach": "rank int, product_id bigint, product_days bigint",
}
KEY_SCHEMA = "report_type string, report_date string"
ANALYSIS_FIELDS = {n: [f.strip().split(" ")[0] for f in s.split(",")] for n, s in ANALYSIS_SCHEMAS.items()}
EXPORT_COLUMNS = ["rank", "product_id", "total_sales"]


def write_analyses(sums: Mapping[str, DataFrame], mode: str, out_root: str, bounds: periods.Bounds,
                   names: Sequence[str] = tuple(analyses.ANALYSES)) -> None:
    """Write the analyses in ``names``, made from the daily sums they need."""
    results = analyses.from_daily_sums(sums, mode, bounds)
    for name in names:
        _write_by_mode(results[name], f"{out_root}/{ANALYSIS_DIR}/{name}")


def _write_by_label(df: DataFrame, mode: str, path: str, order: Sequence[str] = ()) -> DataFrameWriter:
    """A writer of one folder per period of ``mode`` that replaces all earlier periods of that mode."""
    rows = df.where(F.col("report_type") == mode).drop("report_type")
    return (rows.repartition("report_date").sortWithinPartitions("report_date", *order).write.mode("overwrite")
            .option("partitionOverwriteMode", "static").option("path", f"{path}/report_type={mode}").partitionBy("report_date"))


def read_analysis(spark, out_root: str, name: str, mode: str) -> DataFrame:
    df = read_partitioned(spark, f"{out_root}/{ANALYSIS_DIR}/{name}",
                          f"report_date string, {ANALYSIS_SCHEMAS[name]}, report_type string")
    return df.where(F.col("report_type") == mode).select(*PERIOD_KEY, *ANALYSIS_FIELDS[name])


def bundle_from_written(spark, out_root: str, mode: str, bounds: periods.Bounds) -> DataFrame:
    return bundle.gathered({n: read_analysis(spark, out_root, n, mode) for n in bundle.SECTIONS}, mode, bounds)


def write_exports(spark, out_root: str, mode: str) -> None:
    """One CSV with header and CRLF line ends per non-empty period, in a folder per mode and label."""
    top = read_analysis(spark, out_root, "top_sellers", mode)
    (_write_by_label(top, mode, f"{out_root}/{EXPORT_DIR}", ["rank"]).format("csv")
     .option("header", "true").option("lineSep", "\r\n").save())


def read_exports(spark, out_root: str) -> DataFrame:
    df = (spark.read.schema(f"rank int, product_id bigint, total_sales double, {KEY_SCHEMA}")
          .option("header", "true").csv(f"{out_root}/{EXPORT_DIR}"))
    return df.select(*PERIOD_KEY, *EXPORT_COLUMNS, F.col("_metadata.file_path").alias("file"))


def write_insights(records: DataFrame, out_root: str, modes: Sequence[str] = MODES) -> None:
    """One JSON file per period, in a folder per mode and label; all earlier files of ``modes`` go."""
    for mode in modes:
        _write_by_label(records.select(*PERIOD_KEY, "record"), mode, f"{out_root}/{INSIGHT_DIR}").format("text").save()


def read_written_insights(spark, out_root: str) -> DataFrame:
    """The saved insight files of a run, in the form that ``sources.insights`` reads; none if none was written."""
    files = spark.read.option("recursiveFileLookup", "true").text(f"{out_root}/{INSIGHT_DIR}", wholetext=True)
    mode, label = (F.regexp_extract("_metadata.file_path", f"/{name}=([^/]+)/", 1) for name in PERIOD_KEY)
    return files.select(narrative.insight_key(mode, label).alias("object_key"),
                        F.col("_metadata.file_modification_time").alias("last_modified"), F.col("value").alias("body"))


def run_reports(sales: DataFrame, mode: str, out_root: str, models: Sequence[tuple[str, narrative.Model]] = (),
                run_time: _dt.datetime | None = None) -> DataFrame:
    """Produce every ``mode`` period report from ``sales`` under ``out_root``.

    Returns the top-seller export rows as written.  Fails when the table
    has no valid day.
    """
    periods.check_mode(mode)
    spark = sales.sparkSession
    bounds = periods.collect_bounds(sales)
    write_analyses(analyses.all_daily_sums(sales), mode, out_root, bounds)
    write_exports(spark, out_root, mode)

    b = bundle_from_written(spark, out_root, mode, bounds)
    prompts = bundle.prompts(b).join(narrative.template_narrative(b), PERIOD_KEY)
    narrations = narrative.narrate(prompts, models, fallback="template", replies=f"{out_root}/{REPLY_DIR}" if models else None)
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    when = wall_clock(run_time)
    records = narrative.insight_records(narrations, when)
    write_insights(records, out_root, [mode])
    return read_analysis(spark, out_root, "top_sellers", mode)


def publish_reports(sales: DataFrame, replies: DataFrame, out_root: str, run_time: _dt.datetime) -> DataFrame:
    """Take both kinds of period from sales to outlined report documents under ``out_root``.

    Every period gets its top-seller export.  Those that a model answered for
    in ``replies`` get an insight file too; the files are then read back and
    outlined, one folder of outline rows per document.  A rerun replaces all
    files, also those under labels that have moved.  Returns one row per period with valid
    rows; ``error`` is set, and all else null, where no model answered.
    """
    spark = sales.sparkSession
    bounds, sums = periods.collect_bounds(sales), analyses.all_daily_sums(sales, ["products"])
    for mode in MODES:
        write_analyses(sums, mode, out_root, bounds, names=["top_sellers"])
        write_exports(spark, out_root, mode)
    days = sales.select("dt").distinct()
    covered = reduce(DataFrame.unionByName, [periods.period_rows(days, mode, bounds).select(*PERIOD_KEY) for mode in MODES])
    answered = narrative.choose_model_reply(replies).where("error IS NULL").join(covered.distinct(), PERIOD_KEY, "left_semi")
    records = checkpointed(narrative.insight_records(answered, wall_clock(run_time)))
    write_insights(records, out_root)

    saved = insights.read_insights(read_written_insights(spark, out_root)).join(records.select("object_key"), "object_key", "left_semi")
    lines = outline.outline(saved).join(records.select("object_key", *PERIOD_KEY), "object_key")
    for mode in MODES:
        _write_by_label(lines, mode, f"{out_root}/{OUTLINE_DIR}", ["line_no"]).format("parquet").save()
    documents = outline_summary(saved).select(*PERIOD_KEY, F.col("object_key").alias("insight_key"), "title",
                                              F.col("output_key").alias("document_key"), "outline_lines")
    found = answered.select(*PERIOD_KEY, "model").join(documents, PERIOD_KEY)
    return covered.distinct().join(found, PERIOD_KEY, "left").select(
        *PERIOD_KEY, "model", "insight_key", "title", "document_key", "outline_lines",
        F.when(F.col("insight_key").isNull(), narrative.ALL_FAILED).alias("error"))
