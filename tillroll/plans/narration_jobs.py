"""Bundle, prompt, narration and report-run jobs over the tables under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import wall_clock
from tillroll.operators import analyses, bundle, narrative, outline, periods
from tillroll.operators.periods import MONTHLY, MODES, PERIOD_KEY, WEEKLY
from tillroll.plans import report_run
from tillroll.plans.report_jobs import ANALYSIS_COLUMNS, sales_table
from tillroll.session import fresh_dir
from tillroll.sources import insights
from tillroll.sources.tables import read_table


def _bundle(spark: SparkSession, root: str, mode: str) -> DataFrame:
    return bundle.period_bundle(sales_table(spark, root).select(*ANALYSIS_COLUMNS), mode)


def period_bundle_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The seven analyses of every non-empty weekly period, nested into one row per period."""
    return _bundle(spark, root, WEEKLY)


def period_bundle_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The seven analyses of every non-empty monthly period, nested into one row per period."""
    return _bundle(spark, root, MONTHLY)


def _both_bundles(spark: SparkSession, root: str) -> DataFrame:
    sales = sales_table(spark, root).select(*ANALYSIS_COLUMNS)
    bounds, sums = periods.collect_bounds(sales), analyses.all_daily_sums(sales)
    return bundle.from_daily_sums(sums, WEEKLY, bounds).unionByName(bundle.from_daily_sums(sums, MONTHLY, bounds))


def report_markdown_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each period's seven analyses rendered as pipe tables, one row per period and section."""
    return bundle.markdown_tables(_both_bundles(spark, root))


def report_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The text-model prompt of every non-empty weekly and monthly period."""
    return bundle.prompts(_both_bundles(spark, root))


def check_narrative_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers in saved narratives, and whether the tables of the narrated period hold them."""
    records = insights.read_insights(read_table(spark, root, "insight_files")).select("object_key", "llm_summary")
    identity = outline.report_identity(records.select("object_key").distinct()).select("object_key", *PERIOD_KEY)
    sales = sales_table(spark, root).select(*ANALYSIS_COLUMNS)
    bounds, sums = periods.collect_bounds(sales), analyses.all_daily_sums(sales)
    weekly, monthly = (narrative.table_values(analyses.from_daily_sums(sums, mode, bounds)) for mode in MODES)
    return narrative.check_numbers(records.join(identity, "object_key"), weekly.unionByName(monthly))


def choose_model_reply(spark: SparkSession, root: str) -> DataFrame:
    """Per period, the answer of the most preferred model that responded, or the failure."""
    return narrative.choose_model_reply(read_table(spark, root, "model_replies"))


def insight_records(spark: SparkSession, root: str) -> DataFrame:
    """Saved narrative records of every period whose narration succeeded.

    The record time is the end of the narration run: the latest model
    attempt in the reply log.
    """
    replies = read_table(spark, root, "model_replies")
    run_time = replies.agg(F.max("attempted_at")).first()[0]
    chosen = narrative.choose_model_reply(replies)
    return narrative.insight_records(chosen, wall_clock(run_time))


def narrate_period_reports(spark: SparkSession, root: str) -> DataFrame:
    """Narrate every non-empty period from its seven tables, falling back through models.

    The models' answers are taken from the reply log (one row per period
    and attempt, in preference order); when every model failed, the
    period falls back to the built-in template narrative.
    """
    b = _both_bundles(spark, root)
    prompts = bundle.prompts(b).join(narrative.template_narrative(b), PERIOD_KEY)
    chosen = narrative.choose_model_reply(read_table(spark, root, "model_replies"))
    joined = prompts.join(chosen, PERIOD_KEY, "left")
    use_template = F.col("model").isNull()
    return joined.select(
        *PERIOD_KEY,
        F.when(use_template, F.lit(narrative.TEMPLATE_MODEL)).otherwise(F.col("model")).alias("model"),
        F.when(use_template, F.col("template")).otherwise(F.col("llm_summary")).alias("llm_summary"),
        F.col("error").alias("model_error"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "prompt",
    )


def _run(spark: SparkSession, root: str, mode: str) -> DataFrame:
    out = fresh_dir(spark, f"{mode}-reports")
    return report_run.run_reports(sales_table(spark, root), mode, out)


def weekly_report_run(spark: SparkSession, root: str) -> DataFrame:
    """All weekly reports in one run; returns the top-seller export rows."""
    return _run(spark, root, WEEKLY)


def monthly_report_run(spark: SparkSession, root: str) -> DataFrame:
    """All monthly reports in one run; returns the top-seller export rows."""
    return _run(spark, root, MONTHLY)


def top_seller_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write one top-seller CSV per non-empty period of both modes and read the files back."""
    out = fresh_dir(spark, "exports")
    sales = sales_table(spark, root)
    bounds, sums = periods.collect_bounds(sales), analyses.all_daily_sums(sales, ["products"])
    for mode in MODES:
        report_run.write_analyses(sums, mode, out, bounds, names=["top_sellers"])
        report_run.write_exports(spark, out, mode)
    return report_run.read_exports(spark, out)


def publish_period_reports(spark: SparkSession, root: str) -> DataFrame:
    """From sales to outlined report documents, with the logged model replies as narratives.

    The records carry the time of the latest model attempt.
    """
    replies = read_table(spark, root, "model_replies")
    run_time = replies.agg(F.max("attempted_at")).first()[0]
    return report_run.publish_reports(sales_table(spark, root), replies, fresh_dir(spark, "published"), run_time)
