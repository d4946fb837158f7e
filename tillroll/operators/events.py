"""Bucket notifications: at-least-once delivery collapsed, keys decoded and classified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import DAY_KEY_PATTERN
from tillroll.functions.text import url_decode_key

CLEANED_PREFIX = "retail-cleaned-data/"
INSIGHT_PREFIX = "llm-insights/"
CREATED_PREFIX = "ObjectCreated:"
EVENT_COLUMNS = ["event_id", "event_time", "event_name", "bucket", "object_key", "object_size", "sequencer"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; repeated deliveries are identical, so any copy will do."""
    return events.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def created_keys(events: DataFrame) -> DataFrame:
    """Object-created notifications with their decoded key."""
    return (events.where(F.col("event_name").startswith(CREATED_PREFIX))
            .withColumn("key", url_decode_key(F.col("object_key"))))


def cleaned_partition_files(events: DataFrame) -> DataFrame:
    """Created files under the cleaned prefix with a valid ``dt=<yyyy-MM-dd>`` segment."""
    created = created_keys(events).where(F.col("key").startswith(CLEANED_PREFIX))
    seg = F.regexp_extract(F.col("key"), r"(?:^|/)dt=([^/]*)(?:/|$)", 1)
    day = F.when(seg.rlike(DAY_KEY_PATTERN), F.try_to_date(seg, "yyyy-MM-dd"))
    return created.withColumn("dt", day).where(F.col("dt").isNotNull())


def partition_days(files: DataFrame) -> DataFrame:
    """Per day partition: when it was first seen and how many distinct files it received."""
    return files.groupBy("dt").agg(F.min("event_time").alias("first_seen"),
                                   F.count_distinct("key").alias("files"))


def insight_keys(events: DataFrame) -> DataFrame:
    """Distinct decoded keys of created insight records."""
    created = created_keys(events)
    keys = created.where(F.col("key").startswith(INSIGHT_PREFIX) & F.col("key").endswith(".json"))
    return keys.select(F.col("key").alias("object_key")).distinct()
