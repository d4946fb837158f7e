"""Merging cleaned uploads into the day-partitioned sales table."""

from __future__ import annotations

import datetime as dt
from tillroll.operators import periods
from tillroll.sources.tables import read_table

RUN = dt.datetime(2026, 1, 1, 12, 0, 0)


def test_restated_periods(spark):
    schema = "dt string, sale_amount double"
    before = [("2024-01-30", 9.0), ("2024-02-01", 1.0), ("2024-02-02", None), ("2024-02-12", 3.0), ("2024-02-20", 8.0), ("no day", 5.0)]
    after = [("2024-02-01", 1.0), ("2024-02-02", 2.5), ("2024-02-12", 1.0), ("2024-02-13", 2.0), ("2024-02-15", 4.0)]
    got = periods.restated(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    day = dt.date
    # The week of 8 February gains a row but keeps its total; 30 January and 20 February lie outside all periods.
    assert sorted(tuple(r) for r in got.collect()) == [
        ("monthly", "2024-02", day(2024, 2, 1), day(2024, 2, 15), 3, 5, 4.0, 10.5, 6.5),
        ("weekly", "2024-02-07", day(2024, 2, 1), day(2024, 2, 7), 2, 2, 1.0, 3.5, 2.5),
        ("weekly", "2024-02-14", day(2024, 2, 8), day(2024, 2, 14), 1, 2, 3.0, 3.0, 0.0),
        ("weekly", "2024-02-15", day(2024, 2, 15), day(2024, 2, 15), 0, 1, None, 4.0, 4.0),
    ]


def test_restated_periods_read_the_day_of_each_key_once(spark, monkeypatch):
    sales = spark.range(20).selectExpr("'2024-02-01' AS dt", "1.0D AS sale_amount")
    saved = []
    monkeypatch.setattr(periods, "checkpointed", lambda df: saved.append(df) or df.checkpoint())
    assert periods.restated(sales, sales.unionByName(sales)).count() == 2
    assert [df.count() for df in saved] == [2]
    assert "as date" not in saved[0]._jdf.queryExecution().optimizedPlan().toString()
