"""Streams end equal to the batch jobs, whatever the arrival order and batch boundaries."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import rows_of_spark
from tillroll.operators import analyses, periods
from tillroll.session import fresh_dir
from tillroll.streaming import notifications, reports

SALES_SCHEMA = "dt string, product_id bigint, store_id bigint, sale_amount double"
ALL_SALES_SCHEMA = ("dt string, product_id bigint, store_id bigint, city_id bigint, sale_amount double, "
                    "discount double, holiday_flag double, precpt double, avg_temperature double")
EVENT_SCHEMA = ("event_id bigint, event_time timestamp_ntz, event_name string, bucket string, object_key string, "
                "object_size bigint, sequencer string")


def _arrive(spark, rows, schema, landing, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/arrival={i:04d}")


def test_refresh_follows_moving_bounds(spark):
    # Made-up sales: batch 2 extends the last day, batch 3 brings an earlier first day and a late row.
    batches = [
        [("2024-04-10", 1, 5.0), ("2024-04-12", 2, 7.5), ("unknown", 3, 1.0)],
        [("2024-04-20", 1, 2.25), ("2024-04-13", 3, 4.0)],
        [("2024-04-02", 2, 9.99), ("2024-04-11", 1, 0.01), (None, 1, 3.0)],
        [("2024-04-15", None, 6.0), ("2024-04-16", 4, None)],
    ]
    batches = [[(day, product, 1, amount) for day, product, amount in rows] for rows in batches]
    landing, out, ck = fresh_dir(spark, "landing"), fresh_dir(spark, "out"), fresh_dir(spark, "ck")
    result = None
    for i, rows in enumerate(batches):
        _arrive(spark, rows, SALES_SCHEMA, landing, i)
        result = reports.refresh_top_sellers(spark, f"{landing}/arrival=*",
                                             spark.createDataFrame([], SALES_SCHEMA).schema, out, ck,
                                             files_per_batch=1)
    everything = spark.createDataFrame([r for b in batches for r in b], SALES_SCHEMA)
    want = analyses.top_sellers(periods.period_rows(everything, periods.WEEKLY))
    assert rows_of_spark(result) == rows_of_spark(want)


def test_dedupe_events_across_files(spark):
    t = dt.datetime(2024, 4, 10, 8, 0, 0)
    e1 = (1, t, "ObjectCreated:Put", "b", "retail-cleaned-data/dt%3D2024-04-10/a.csv", 10, "01")
    e2 = (2, t, "ObjectRemoved:Delete", "b", "uploads/x.csv", None, "02")
    e3 = (3, t, "ObjectCreated:Put", "b", "retail-cleaned-data/dt%3D2024-04-10/b+c.csv", 11, "03")
    landing, out, ck = fresh_dir(spark, "landing"), fresh_dir(spark, "out"), fresh_dir(spark, "ck")
    for i, rows in enumerate([[e1, e2, e1], [e3, e2], [e1]]):
        _arrive(spark, rows, EVENT_SCHEMA, landing, i)
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    got = notifications.dedupe_events(spark, f"{landing}/arrival=*", schema, out, ck, files_per_batch=1)
    assert sorted(tuple(r) for r in got.collect()) == sorted([e1, e2, e3])
    days = notifications.register_partitions(spark, f"{landing}/arrival=*", schema, fresh_dir(spark, "days"),
                                             fresh_dir(spark, "ck"), files_per_batch=1)
    assert [tuple(r) for r in days.collect()] == [(dt.date(2024, 4, 10), t, 2)]
