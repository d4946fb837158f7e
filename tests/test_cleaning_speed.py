"""Generated code of the cleaning steps stays small enough for the JVM to compile, and dates read as before."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tillroll.functions.dates import parse_sale_date
from tillroll.operators import cleaning
from tillroll.plans import cleaning_jobs

# The JVM runs longer methods uncompiled.
COMPILED_BYTES = 8000


def _upload(spark, lines):
    return spark.createDataFrame([(1, "a.csv", dt.datetime(2024, 1, 1), n, line) for n, line in enumerate(lines)],
                                 "upload_id long, source_file string, received_at timestamp_ntz, line_no long, line string")


def test_methods_that_read_upload_lines_can_be_compiled(spark, capsys):
    raw = _upload(spark, ["date,sale_amount", "2024-01-01,3"])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cleaning.line_values(raw).explain("codegen")
        cleaning.filled_dates(cleaning.data_lines(raw)).explain("codegen")
        cleaning.with_fields(cleaning.data_lines(raw), cleaning.KNOWN_COLUMNS).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= COMPILED_BYTES


def test_dates_of_every_form(spark):
    day = dt.datetime(2024, 3, 5)
    expected = {
        "2024-03-05": day, " 2024-03-05 23:59:59\t": dt.datetime(2024, 3, 5, 23, 59, 59), "3/5/2024": day, "03.05.2024": day,
        "13/2/2024": dt.datetime(2024, 2, 13), "mar 5, 2024": day, "2024-02-30": None, "2024-03-05 24:00:00": None,
        "2024-03-05 10:60:00": None, "2024-03-05 10:00:60": None, "2024-3-5": None, "0000-01-01": None, "1/1/0000": None,
        "3/5.2024": None, "30/30/2024": None, "0/5/2024": None, "2024-03-05T10:00:00": None, "Foo 5, 2024": None, "Feb 30, 2024": None,
    }
    found = spark.createDataFrame([(text,) for text in expected], "raw string").select("raw", parse_sale_date("raw")).collect()
    assert dict(map(tuple, found)) == expected


def test_column_kinds_use_the_written_status(spark, tmp_path, monkeypatch):
    lines = {1: ["date,sale_amount,note", "2024-01-01,3,good"], 2: ["sale_amount", "3"]}
    rows = [(upload, f"{upload}.csv", dt.datetime(2024, 1, 1), n, line) for upload, file in lines.items() for n, line in enumerate(file)]
    schema = "upload_id long, source_file string, received_at timestamp_ntz, line_no long, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/raw_upload_lines.parquet")
    split_before = []
    status = cleaning.upload_status
    monkeypatch.setattr(cleaning, "upload_status", lambda raw, lines=None: split_before.append(lines is not None) or status(raw, lines))
    found = {tuple(row) for row in cleaning_jobs.sales_table_columns(spark, str(tmp_path)).collect()}
    assert found == {("date", "timestamp", 1), ("sale_amount", "number", 1), ("note", "text", 1)}
    assert split_before == [True]


def test_fields_with_and_without_quotes(spark):
    raw = _upload(spark, ["date,city,quantity", '2024-01-01,"a, ""b""",3', "2024-01-02,,NA", "2024-01-03", ",,"])
    found = cleaning.with_fields(cleaning.data_lines(raw), ["city", "quantity", "date", "discount"], "").orderBy("line_no")
    assert [tuple(row) for row in found.select("city", "quantity", "date", "discount", F.size("fields")).collect()] == [
        ('a, "b"', "3", "2024-01-01", None, 3), (None, None, "2024-01-02", None, 3),
        (None, None, "2024-01-03", None, 1), (None, None, None, None, 3)]


def test_lines_meet_their_header_where_they_are(spark):
    raw = _upload(spark, ["Quantity,dt,city", '"1,5",2024-01-01,"o""fallon"', "1e3,,", "1d,2024-01-02", " 4 ,x,NA"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        values = cleaning.line_values(raw)
        plan = values._jdf.queryExecution().executedPlan().toString()
        found = values.orderBy("line_no").select("quantity", "raw", "city", "hours_sale", "n_fields").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not re.search(r"Exchange.*\n[^a-zA-Z]*Project \[.*fields", plan)
    assert re.search(r"HashJoin \[upload_id#\d+L, block#\d+L\]", plan)
    assert [tuple(row) for row in found] == [
        (None, "2024-01-01", 'O"Fallon', None, 3), (1000.0, None, "Unknown", None, 3), (None, "2024-01-02", "Unknown", None, 2),
        (4.0, "x", "Unknown", None, 3)]


def test_later_steps_read_only_their_columns_of_the_saved_lines(spark):
    values = cleaning.line_values(_upload(spark, ["date,sale_amount", "2024-01-01,3"]), checkpoint=True)
    plan = values.select("upload_id", "n_fields")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<upload_id:bigint,n_fields:int>" in plan


def test_duplicates_are_joined_by_a_hash(spark):
    raw = _upload(spark, ["date,sale_amount", "2024-01-01,3", "2024-01-01,4", "2024-01-01,3.0", "2024-01-01,"])
    marks = cleaning.duplicate_marks(cleaning.cleaned_lines(cleaning.line_values(raw)))
    assert re.search(r"Join \[hash#\d+L, ", marks._jdf.queryExecution().executedPlan().toString())
    assert sorted(map(tuple, marks.collect())) == [(1, 1, 1, True), (1, 2, 2, True), (1, 3, 1, False), (1, 4, 4, True)]


def test_audit_cleans_the_lines_once(spark, tmp_path):
    raw = _upload(spark, ["date,sale_amount", "2024-01-01,3", "2024-01-01,3", "2024-01-01,"])
    raw.write.parquet(f"{tmp_path}/raw_upload_lines.parquet")

    def windows(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Window [")

    audit = cleaning_jobs.cleaning_audit(spark, str(tmp_path))
    assert windows(audit) == windows(cleaning.cleaned_lines(cleaning.line_values(raw, checkpoint=True)))
    assert [tuple(row) for row in audit.collect()] == [(1, "ok", 3, 2, 0, 1, 0, 1)]
