"""Streams over bucket notifications: de-duplication and cleaned-partition registration."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import events
from tillroll.sinks import upsert
from tillroll.streaming import file_stream, run_until_idle

EVENT_SCHEMA = ("event_id bigint, event_time timestamp_ntz, event_name string, bucket string, object_key string, "
                "object_size bigint, sequencer string, month string")
EVENT_COLUMNS = [*events.EVENT_COLUMNS, "month"]
FILE_LOG_SCHEMA = "event_id bigint, event_time timestamp_ntz, key string, dt date, month string"
FILE_LOG_COLUMNS = ["event_id", "event_time", "key", "dt", "month"]
DAYS_SCHEMA = "dt date, first_seen timestamp_ntz, files bigint, month string"
DAYS_COLUMNS = ["dt", "first_seen", "files", "month"]


def _month(c) -> F.Column:
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit("unknown"))


def dedupe_events(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep one row per event_id in the table at ``out`` (partitioned by event month).

    Each batch is de-duplicated on its own and upserted by event_id, so a
    repeated delivery in a later batch, a replayed batch or another
    arrival order all leave one identical row per event.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = events.distinct_events(batch).withColumn("month", _month("event_time"))
        upsert.replace_rows(spark, out, EVENT_SCHEMA, EVENT_COLUMNS, "month", rows, replace_on=["event_id", "month"])

    run_until_idle(file_stream(spark, source, schema, files_per_batch), handle, checkpoint, None)
    return read_events(spark, out)


def read_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(out).select(*events.EVENT_COLUMNS)


def register_partitions(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                        refresh: Callable[[list[date]], None] | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Track the cleaned day partitions announced by notifications, refreshing the table per batch.

    The batch's qualifying files are upserted into a file log by event_id;
    the summary rows of the days the batch touched are then recomputed from
    the log (reading only those months) and replaced.  ``refresh`` runs after
    every committed batch with the days it announced, for example
    ``register_days`` on the sales table.
    """
    log, days = f"{out}/files", f"{out}/days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = events.cleaned_partition_files(events.distinct_events(batch))
        files = files.select("event_id", "event_time", "key", "dt", _month("dt").alias("month"))
        upsert.replace_rows(spark, log, FILE_LOG_SCHEMA, FILE_LOG_COLUMNS, "month", files,
                            replace_on=["event_id", "month"])
        touched = [r["dt"] for r in files.select("dt").distinct().collect()]  # one value per day
        if touched:
            months = sorted({d.strftime("%Y-%m") for d in touched})
            logged = spark.read.schema(FILE_LOG_SCHEMA).parquet(log).where(F.col("month").isin(months))
            summary = events.partition_days(logged.where(F.col("dt").isin(touched)))
            upsert.replace_rows(spark, days, DAYS_SCHEMA, DAYS_COLUMNS, "month",
                                summary.withColumn("month", _month("dt")), replace_on=["dt", "month"])
        if refresh is not None:
            refresh(touched)

    run_until_idle(file_stream(spark, source, schema, files_per_batch), handle, checkpoint, None)
    return spark.read.schema(DAYS_SCHEMA).parquet(days).select("dt", "first_seen", "files")
