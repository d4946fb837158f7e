"""Streams that keep report outputs current: period analyses and insight outlines."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analyses, bundle, outline, periods
from tillroll.operators.periods import MODES, PERIOD_KEY, WEEKLY
from tillroll.plans.document_jobs import outline_summary
from tillroll.session import checkpointed
from tillroll.sinks import upsert
from tillroll.sources import insights
from tillroll.streaming import file_stream, run_until_idle

TOP_SCHEMA = ("report_type string, report_date string, rank int, product_id bigint, total_sales double, "
              "year string")
BUNDLE_SCHEMA = """
    report_type string, report_date string, period_start date, period_end date,
    top_sellers array<struct<rank: int, product_id: bigint, total_sales: double>>,
    holiday_sales array<struct<day_type: string, avg_sales: double>>,
    weather_impact array<struct<weather: string, temp_range: string, avg_sales: double>>,
    weekly_trend array<struct<week: date, total_sales: double, days_covered: int>>,
    discount_impact array<struct<discount_level: string, avg_sales: double>>,
    sales_by_city array<struct<rank: int, city_id: bigint, total_sales: double>>,
    store_day_reach array<struct<rank: int, product_id: bigint, product_days: bigint>>,
    year string"""
BOUNDS_SCHEMA = "lo date, hi date"
SUM_SCHEMAS = {
    "products": "day date, product_id bigint, store_id bigint",
    "cities": "day date, city_id bigint",
    "conditions": "day date, day_type string, weather string, temp_range string, discount_level string",
}
SUMMED = "cents bigint, n bigint, sold boolean, batch_id bigint, month string"

Report = Callable[[Mapping[str, DataFrame], str, periods.Bounds], DataFrame]


def refresh_top_sellers(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep weekly top sellers current as sales rows arrive; returns the report table."""

    def top_sellers(sums: Mapping[str, DataFrame], mode: str, bounds: periods.Bounds) -> DataFrame:
        return analyses.top_sellers(periods.with_period(sums["products"], mode, bounds))

    stream = file_stream(spark, source, schema, files_per_batch)
    return _refresh(stream, out, checkpoint, [WEEKLY], ["products"], top_sellers, TOP_SCHEMA)


def refresh_bundles(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep all seven analyses of weekly and monthly periods current as sales rows arrive."""
    stream = file_stream(spark, source, schema, files_per_batch)
    return _refresh(stream, out, checkpoint, MODES, list(SUM_SCHEMAS), bundle.from_daily_sums, BUNDLE_SCHEMA)


def _sums(spark: SparkSession, out: str, kind: str) -> DataFrame:
    return spark.read.schema(f"{SUM_SCHEMAS[kind]}, {SUMMED}").parquet(f"{out}/sums/{kind}")


def _add_sums(spark: SparkSession, out: str, kind: str, arrived: DataFrame, batch_id: int) -> None:
    """Add a batch's daily sums to the stored ones, in the months it touches.

    Every month keeps the number of the last batch added to it, so a batch
    that is repeated after a failure is not added twice.
    """
    arrived = arrived.withColumn("month", F.date_format("day", "yyyy-MM"))
    months = {row["month"] for row in arrived.select("month").distinct().collect()}
    total = arrived
    if upsert.table_exists(spark, f"{out}/sums/{kind}"):
        stored = _sums(spark, out, kind).where(F.col("month").isin(list(months)))
        months -= {row["month"] for row in stored.where(F.col("batch_id") >= batch_id).select("month").distinct().collect()}
        total = stored.drop("batch_id").unionByName(arrived).where(F.col("month").isin(list(months)))
    if months:
        added = analyses.daily_sums(total, kind).withColumns({"batch_id": F.lit(batch_id).cast("long"), "month": F.date_format("day", "yyyy-MM")})
        upsert.write_partitioned(checkpointed(added), f"{out}/sums/{kind}", "month")


def _refresh(stream: DataFrame, out: str, checkpoint: str, modes: Sequence[str], kinds: Sequence[str], report: Report,
             report_schema: str) -> DataFrame:
    """Keep ``report(daily sums, mode, bounds)`` current in a table that holds its rows for all periods.

    A batch adds its daily sums to the stored ones; no sales row is read
    again.  Each batch also saves the first and last day so far, so a batch
    that failed half way starts again from those before it.  When the first
    valid day moves, every weekly label changes and the stored days are
    grouped anew.  Otherwise only the periods with new rows are, from the
    months they touch, plus the one that held the last day when that day
    moves (its rows under the old label are retired).  Late rows always count.
    """
    spark = stream.sparkSession
    table, bounds_log = f"{out}/reports", f"{out}/bounds"
    report_columns = spark.createDataFrame([], report_schema).columns

    def rows_for(sums: Mapping[str, DataFrame], mode: str, bounds: periods.Bounds) -> DataFrame:
        return report(sums, mode, bounds).withColumn("year", F.substring("report_date", 1, 4))

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = analyses.all_daily_sums(batch, kinds, by_store=True)
        before, own = (f"{bounds_log}/batch_id={i}" for i in (batch_id - 1, batch_id))
        old = spark.read.schema(BOUNDS_SCHEMA).parquet(before).first() if upsert.table_exists(spark, before) else None
        old_lo, old_hi = old or (None, None)
        days = arrived[kinds[0]].select("day").distinct()
        got = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
        known = [day for day in (old_lo, old_hi, got["lo"], got["hi"]) if day is not None]
        new = periods.Bounds(min(known, default=None), max(known, default=None), 0)
        spark.createDataFrame([new[:2]], BOUNDS_SCHEMA).write.mode("overwrite").parquet(own)
        if got["lo"] is None:
            return
        for kind in kinds:
            _add_sums(spark, out, kind, arrived[kind], batch_id)
        sums = {kind: _sums(spark, out, kind).drop("batch_id") for kind in kinds}
        if new.lo != old_lo:
            everything = reduce(DataFrame.unionByName, [rows_for(sums, mode, new) for mode in modes])
            (everything.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("year").parquet(table))
            return
        last_day = spark.createDataFrame([(old_hi,)], "day date")
        if new.hi != old_hi:
            days = days.unionByName(last_day)
        results, labels = [], []
        for mode in modes:
            touched = checkpointed(periods.with_period(days, mode, new).drop("day").distinct())
            edges = F.array(*[F.date_format(c, "yyyy-MM") for c in ("period_start", "period_end")])
            months = [row["month"] for row in touched.select(F.explode(edges).alias("month")).distinct().collect()]
            own_days = {kind: periods.with_period(df.where(F.col("month").isin(months)), mode, new)
                        .join(touched, PERIOD_KEY, "left_semi").select(*df.columns) for kind, df in sums.items()}
            results.append(rows_for(own_days, mode, new))
            labels.append(touched.select(*PERIOD_KEY))
            if new.hi != old_hi:
                labels.append(periods.with_period(last_day, mode, periods.Bounds(old_lo, old_hi, 0)).select(*PERIOD_KEY))
        replaced = reduce(DataFrame.unionByName, labels).distinct().withColumn("year", F.substring("report_date", 1, 4))
        upsert.replace_rows(spark, table, report_schema, report_columns, "year",
                            reduce(DataFrame.unionByName, results), replaced, [*PERIOD_KEY, "year"])

    run_until_idle(stream, handle, checkpoint, None)
    return spark.read.schema(report_schema).parquet(table).drop("year")


OUTLINE_SCHEMA = ("object_key string, report_type string, report_date string, title string, output_key string, "
                  "outline_lines int, part string")
OUTLINE_COLUMNS = ["object_key", "report_type", "report_date", "title", "output_key", "outline_lines", "part"]
LINES_SCHEMA = "object_key string, line_no int, kind string, text string, nested boolean, part string"
LINES_COLUMNS = ["object_key", "line_no", "kind", "text", "nested", "part"]
QUARANTINE_SCHEMA = "object_key string, reason string, part string"
QUARANTINE_COLUMNS = ["object_key", "reason", "part"]


def _part() -> F.Column:
    """Report type and month of a file, so that a batch rewrites only the months it touches."""
    found = F.regexp_extract("object_key", r"/(weekly|monthly)/report_([0-9]{4}-[0-9]{2})", 0)
    return F.when(found != "", F.translate(F.substring(found, 2, 40), "/", "-")).otherwise("other")


def format_outlines(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Outline insight files as they arrive; a file read again replaces its earlier output."""
    summaries, lines, quarantine = f"{out}/outlines", f"{out}/outline_lines", f"{out}/unreadable"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A file may arrive more than once in a batch; its newest version counts.
        newest = F.max_by(F.struct("body"), F.struct("last_modified", "body"))
        files = insights.json_files(batch).groupBy("object_key").agg(newest.alias("newest")).select("object_key", "newest.body")
        keys = files.select("object_key", _part().alias("part"))
        records = insights.read_insights(files)
        upsert.replace_rows(spark, summaries, OUTLINE_SCHEMA, OUTLINE_COLUMNS, "part",
                            outline_summary(records).withColumn("part", _part()), keys, ["object_key", "part"])
        upsert.replace_rows(spark, lines, LINES_SCHEMA, LINES_COLUMNS, "part",
                            outline.outline(records).withColumn("part", _part()), keys, ["object_key", "part"])
        upsert.replace_rows(spark, quarantine, QUARANTINE_SCHEMA, QUARANTINE_COLUMNS, "part",
                            insights.unreadable_insights(files).withColumn("part", _part()), keys, ["object_key", "part"])

    run_until_idle(file_stream(spark, source, schema, files_per_batch), handle, checkpoint, None)
    return spark.read.schema(OUTLINE_SCHEMA).parquet(summaries).select(*OUTLINE_COLUMNS[:-1])
