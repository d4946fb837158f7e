"""Bringing published reports up to date after the sales table has changed.

Only periods whose analyses have changed, or that lack an output, are written
again.  Outputs under labels that no period has any more are listed once all
new ones are written, for the owner of the storage to delete.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_day, wall_clock
from tillroll.operators import analyses, bundle, catalog, narrative, outline, periods
from tillroll.operators.periods import MODES, PERIOD_KEY, WEEKLY
from tillroll.plans.cleaning_jobs import merge_cleaned_uploads
from tillroll.plans.report_run import EXPORT_COLUMNS, EXPORT_DIR, INSIGHT_DIR, OUTLINE_DIR
from tillroll.session import checkpointed, fresh_dir
from tillroll.sources import insights
from tillroll.sources.tables import read_table

RETIRED_DIR = "retired"
COLUMNS = ["object_key", "action", "kind", *PERIOD_KEY]


def _with_outputs(rows: DataFrame) -> DataFrame:
    """``output_key, kind`` of every output of each row's period."""
    outputs = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("output_key")) for kind, key in catalog.output_keys().items()])
    return rows.select("*", F.inline(outputs))


def compared_bundles(before: DataFrame, after: DataFrame) -> DataFrame:
    """The bundle of every period of ``after``, and whether ``before`` gives another one for the same days (``changed``)."""
    bounds = periods.collect_bounds(after)
    old, new = analyses.all_daily_sums(before), analyses.all_daily_sums(after)
    # Days past the last one of the new table would be counted to its last period.
    old = {kind: sums.where(F.col("day") <= F.lit(bounds.hi)) for kind, sums in old.items()}
    sections = F.struct(*bundle.SECTIONS)
    parts = []
    for mode in MODES:
        earlier = bundle.from_daily_sums(old, mode, bounds).select(*PERIOD_KEY, sections.alias("earlier"))
        parts.append(bundle.from_daily_sums(new, mode, bounds).join(earlier, PERIOD_KEY, "left")
                     .withColumn("changed", ~sections.eqNullSafe(F.col("earlier"))).drop("earlier"))
    return reduce(DataFrame.unionByName, parts)


def outdated_outputs(listing: DataFrame, current: DataFrame) -> DataFrame:
    """Listed report outputs whose label is a real one but belongs to no period of ``current``."""
    label = F.regexp_extract("object_key", r"_([0-9]{4}-[0-9]{2}(?:-[0-9]{2})?)\.[a-z]+$", 1)
    named = listing.select("object_key").distinct().select(
        "object_key", F.split_part("object_key", F.lit("/"), F.lit(2)).alias("report_type"), label.alias("report_date"))
    first_day = F.when(F.col("report_type") == WEEKLY, F.col("report_date")).otherwise(F.concat("report_date", F.lit("-01")))
    real = F.col("report_type").isin(*MODES) & (F.length(first_day) == 10) & strict_day(first_day).isNotNull()
    return _with_outputs(named.where(real)).where("object_key = output_key").drop("output_key").join(current, PERIOD_KEY, "left_anti")


def _write(rows: DataFrame, path: str, fmt: str, order: list[str], **options: str) -> None:
    """Write one folder for each period in ``rows`` and leave those of all others untouched."""
    (rows.repartition(*PERIOD_KEY).sortWithinPartitions(*PERIOD_KEY, *order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**options).partitionBy(*PERIOD_KEY).format(fmt).save(path))


def update_reports(before: DataFrame, after: DataFrame, replies: DataFrame, listing: DataFrame, out_root: str,
                   run_time: _dt.datetime) -> DataFrame:
    """Write the reports that differ between two states of the sales table, or that ``listing`` lacks.

    Each such period gets its top-seller export.  Where a model answered for
    it in ``replies``, it gets an insight file and the rows of its outlined
    document too; the others go on without.  Every output has its own folder
    that a rerun replaces, so a run that failed can simply be repeated.
    Outdated outputs are listed under ``retired`` and the run's time at the
    end; none is deleted here.

    Returns one row for every output that was written or is to be deleted:
    ``object_key, action, kind, report_type, report_date``.
    """
    bundles = checkpointed(compared_bundles(before, after))
    keys = listing.select(F.col("object_key").alias("output_key")).distinct()
    expected = _with_outputs(bundles.select(*PERIOD_KEY))
    missing = expected.join(keys, "output_key", "left_anti").select(*PERIOD_KEY)
    due = checkpointed(bundles.where("changed").select(*PERIOD_KEY).unionByName(missing).distinct())

    top = bundles.join(due, PERIOD_KEY, "left_semi").select(*PERIOD_KEY, F.inline("top_sellers"))
    _write(top.select(*PERIOD_KEY, *EXPORT_COLUMNS), f"{out_root}/{EXPORT_DIR}", "csv", ["rank"], header="true", lineSep="\r\n")
    answered = narrative.choose_model_reply(replies).where("error IS NULL").join(due, PERIOD_KEY, "left_semi")
    records = checkpointed(narrative.insight_records(answered, wall_clock(run_time)))
    _write(records.select(*PERIOD_KEY, "record"), f"{out_root}/{INSIGHT_DIR}", "text", [])
    files = records.select("object_key", wall_clock(run_time).alias("last_modified"), F.col("record").alias("body"))
    lines = outline.outline(insights.read_insights(files)).join(records.select("object_key", *PERIOD_KEY), "object_key")
    _write(lines, f"{out_root}/{OUTLINE_DIR}", "parquet", ["line_no"])

    outdated = outdated_outputs(listing, bundles.select(*PERIOD_KEY)).withColumn("action", F.lit("delete")).select(*COLUMNS)
    outdated = checkpointed(outdated)
    outdated.write.mode("overwrite").parquet(f"{out_root}/{RETIRED_DIR}/{run_time:%Y%m%dT%H%M%S}")
    told = records.select(*PERIOD_KEY, F.lit(True).alias("told"))
    written = expected.join(due, PERIOD_KEY, "left_semi").join(told, PERIOD_KEY, "left").where("kind = 'export' OR told")
    written = written.withColumnRenamed("output_key", "object_key").withColumn("action", F.lit("write"))
    return written.select(*COLUMNS).unionByName(outdated)


def update_reports_from_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Merge new uploads into a new sales table and bring all reports up to date with it.

    The records carry the time of the latest model attempt.
    """
    replies = read_table(spark, root, "model_replies")
    run_time = replies.agg(F.max("attempted_at")).first()[0]
    return update_reports(read_table(spark, root, "cleaned_sales"), merge_cleaned_uploads(spark, root), replies,
                          read_table(spark, root, "bucket_listing"), fresh_dir(spark, "updated-reports"), run_time)
