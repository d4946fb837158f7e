"""Cleaning jobs against a direct Python restatement of the rules, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests import brute_cleaning as bc
from tests.conftest import data_dir, rows_of_spark
from tillroll.functions.dates import parse_sale_date
from tillroll.functions.text import title_case
from tillroll.operators import cleaning
from tillroll.plans import cleaning_jobs
from tillroll.sources.uploads import split_fields

FOLDERS = ["sf0.001", "odd"]


def _sorted(rows):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_upload_lines(spark, folder):
    ups, _ = bc.parsed_uploads(data_dir(folder))
    want = [(uid, n, i + 1, name, bc.value(f, i)) for uid, (names, lines) in ups.items()
            for n, f in lines.items() for i, name in enumerate(names)]
    got = rows_of_spark(cleaning_jobs.parse_upload_lines(spark, data_dir(folder)))
    assert got == _sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_status(spark, folder):
    got = rows_of_spark(cleaning_jobs.upload_status(spark, data_dir(folder)))
    assert got == _sorted(bc.status(data_dir(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dates_and_fill(spark, folder):
    ups, _ = bc.parsed_uploads(data_dir(folder))
    want_parse, want_fill = [], []
    for uid, (names, lines) in ups.items():
        if "date" in names:
            for n, (raw, p, d) in bc.filled(names, lines).items():
                want_parse.append((uid, n, raw, p))
                want_fill.append((uid, n, d, p is None and d is not None))
    assert rows_of_spark(cleaning_jobs.parse_sale_dates(spark, data_dir(folder))) == _sorted(want_parse)
    assert rows_of_spark(cleaning_jobs.forward_fill_sale_dates(spark, data_dir(folder))) == _sorted(want_fill)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fences_and_repair(spark, folder):
    ups, _ = bc.parsed_uploads(data_dir(folder))
    want_f, want_r = [], []
    for uid, (names, lines) in ups.items():
        order = sorted(lines)
        for c in bc.REPAIR:
            if c not in names:
                continue
            pos = names.index(c)
            vals = [bc.number(bc.value(lines[n], pos)) for n in order]
            p25, p75, low, high = bc.fences(vals)
            present = sum(v is not None for v in vals)
            outs = sum(v is not None and low is not None and (v < low or v > high) for v in vals)
            want_f.append((uid, c, present, p25, p75, low, high, outs))
            for n, (v, o, i) in zip(order, bc.repaired(vals)):
                want_r.append((uid, n, c, v, o, i))
    assert rows_of_spark(cleaning_jobs.outlier_fences(spark, data_dir(folder))) == _sorted(want_f)
    assert rows_of_spark(cleaning_jobs.repair_numeric_values(spark, data_dir(folder))) == _sorted(want_r)


def test_approx_fences_within_rank_error(spark):
    root = data_dir("sf0.01")
    exact = {(r.upload_id, r.column_name): r for r in cleaning_jobs.outlier_fences(spark, root).collect()}
    ups, _ = bc.parsed_uploads(root)
    for r in cleaning_jobs.outlier_fences_approx(spark, root).collect():
        e = exact[(r.upload_id, r.column_name)]
        assert r.present == e.present
        if not r.present:
            continue
        names, lines = ups[r.upload_id]
        pos = names.index(r.column_name)
        vals = sorted(v for v in (bc.number(bc.value(lines[n], pos)) for n in lines) if v is not None)
        for q, got in ((0.25, r.p25), (0.75, r.p75)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - q * (len(vals) - 1)) for i in ranks) <= 0.01 * len(vals) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_uploads_matches_rules(spark, folder):
    root = data_dir(folder)
    ups, meta = bc.parsed_uploads(root)
    ok = {r[0] for r in bc.status(root) if r[2] == "ok"}
    latest = {}
    for uid, (f, t) in meta.items():
        if f not in latest or (t, uid) > (meta[latest[f]][1], latest[f]):
            latest[f] = uid
    want = []
    for uid in set(latest.values()) & ok:
        names, lines = ups[uid]
        order = sorted(lines)
        dates = bc.filled(names, lines)
        rep = {}
        for c in bc.REPAIR:
            if c in names:
                pos = names.index(c)
                rep[c] = bc.repaired([bc.number(bc.value(lines[n], pos)) for n in order])
        seen = {}
        for i, n in enumerate(order):
            f = lines[n]

            def get(c):
                return bc.value(f, names.index(c)) if c in names else None

            def num(c):
                return bc.number(get(c))

            def text(c):
                if c not in names:
                    return None
                v = get(c)
                v = "unknown" if v is None or v.strip() == "nan" else v.strip()
                return v.lower()

            city = text("city")
            city = None if city is None else "".join(
                p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p
                for p in re.findall(r"[^\W\d_]+|[\W\d_]+", city))
            row = (uid, meta[uid][0], dates[n][2],
                   *[num(c) for c in ("product_id", "store_id", "city_id")],
                   city, *[rep[c][i][0] if c in rep else None for c in bc.REPAIR], num("holiday_flag"),
                   text("hours_sale"), text("hours_stock_status"))
            if row not in seen:
                seen[row] = n
        for row, n in seen.items():
            if row[2] is not None:
                uid_, src, date, p, s, c, city, sa, q, d, pr, t, hf = row[:13]
                p, s, c = (int(x) if x is not None and x == int(x) else None for x in (p, s, c))
                want.append((uid_, src, n, date, date.date(), p, s, c, city, sa, q, d, hf, pr, t))
    got = rows_of_spark(cleaning_jobs.clean_uploads(spark, root))
    assert got == _sorted(want)


def test_split_fields_quotes(spark):
    # Made-up CSV lines covering quoting, empty fields and escaped quotes.
    lines = ['a,,b', ',x,', '"New York, NY",5', '"say ""hi""",2', 'plain']
    got = [r.f for r in spark.createDataFrame([(x,) for x in lines], "line string")
           .select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", "", "b"], ["", "x", ""], ["New York, NY", "5"], ['say "hi"', "2"], ["plain"]]


@pytest.mark.parametrize("raw,expected", [
    ("2024-04-05", dt.datetime(2024, 4, 5)),
    (" 2024-04-05 13:20:00 ", dt.datetime(2024, 4, 5, 13, 20)),
    ("4/5/2024", dt.datetime(2024, 4, 5)),
    ("13/5/2024", dt.datetime(2024, 5, 13)),
    ("05.04.2024", dt.datetime(2024, 5, 4)),
    ("Apr 5, 2024", dt.datetime(2024, 4, 5)),
    ("APR 5, 2024", dt.datetime(2024, 4, 5)),
    ("2024-04-05 13:20:59", dt.datetime(2024, 4, 5, 13, 20, 59)),
    ("2024-04-05 13:20:60", None), ("0000-04-05", None), ("1/1/0000", None),
    ("2024-13-45", None), ("2023-02-30", None), ("not a date", None), ("??", None), ("April 2024", None),
    ("5", None), (None, None),
])
def test_parse_sale_date(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "raw string").select(parse_sale_date(F.col("raw")).alias("p")).first().p
    assert got == expected


@pytest.mark.parametrize("raw,expected", [
    ("o'fallon", "O'Fallon"), ("WINSTON-SALEM", "Winston-Salem"), ("unknown", "Unknown"),
    ("lake velford-dunton", "Lake Velford-Dunton"), ("st. ostport", "St. Ostport"),
])
def test_title_case(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "c string").select(title_case(F.col("c")).alias("t")).first().t
    assert got == expected


def test_fill_down_crosses_blocks(spark):
    rows = [(1, n, dt.datetime(2024, 1, 1) if n in (2, 9) else None) for n in range(1, 13)]
    df = spark.createDataFrame(rows, "upload_id bigint, line_no bigint, parsed timestamp_ntz")
    filled = cleaning.fill_across(cleaning.fill_within(cleaning.in_blocks(df, block_lines=4), "parsed"), "date")
    got = {r.line_no: r.date for r in filled.collect()}
    assert got[1] is None and all(got[n] == dt.datetime(2024, 1, 1) for n in range(2, 13))


def test_long_quoted_field(spark):
    long = 'a, ""b""' * 20_000
    row = spark.createDataFrame([(f'x,"{long}",y',)], "line string").select(split_fields(F.col("line")).alias("f")).first()
    assert row.f == ["x", long.replace('""', '"'), "y"]


def _upload(*lines):
    """One made-up upload with the given text lines."""
    at = dt.datetime(2024, 1, 1)
    return [(1, "raw_a.csv", at, i, line) for i, line in enumerate(lines)]


UPLOAD = "upload_id bigint, source_file string, received_at timestamp_ntz, line_no bigint, line string"


def test_ids_are_whole_numbers_and_compared_as_read(spark):
    raw = spark.createDataFrame(
        _upload("dt,product_id", "2024-01-01,12.2", "2024-01-01,12.7", "2024-01-01,1e30", "2024-01-01,12.0", "2024-01-01,12"), UPLOAD)
    rows, _, _ = cleaning.clean(raw)
    assert sorted((r.line_no, r.product_id) for r in rows.collect()) == [(1, None), (2, None), (3, None), (4, 12)]


def test_repeated_lines_are_counted_once(spark, tmp_path):
    # Line 3 equals line 1 once cleaned, and so does line 4 when its gap is filled with the mean.
    lines = ["dt,city,quantity", "2024-01-01,Ayr,1", "2024-01-01,bray,1", "2024-01-01, ayr ,1.0", "2024-01-01,AYR,", "2024-01-02,ayr,1"]
    spark.createDataFrame(_upload(*lines), UPLOAD).write.parquet(f"{tmp_path}/raw_upload_lines.parquet")
    marks = cleaning_jobs.drop_duplicate_upload_rows(spark, str(tmp_path)).collect()
    assert {r.line_no: r.first_line_no for r in marks} == {1: 1, 2: 2, 3: 1, 4: 1, 5: 5}
    assert all(r.kept == (r.line_no == r.first_line_no) for r in marks)
    audit = cleaning_jobs.cleaning_audit(spark, str(tmp_path)).first()
    assert audit.duplicate_lines == sum(not r.kept for r in marks) and audit.rows_written == sum(r.kept for r in marks)


def test_endless_number_is_junk(spark):
    raw = spark.createDataFrame(_upload("dt,quantity", *[f"2024-01-01,{q}" for q in (1, 2, 3, 4, "1e999")]), UPLOAD)
    rows, _, _ = cleaning.clean(raw)
    assert sorted(r.quantity for r in rows.collect()) == [1, 2, 2.5, 3, 4]


def test_value_quality(spark):
    # Made-up uploads: one with every kind of fault, one with a header only.
    lines = ["date,sale_amount,city_id,note", "2024-01-01,1,5,x", ",2,five,", "soon,3,6,1", "2024-01-02,1000,1e999,y",
             "2024-01-02,oops,7", "2024-01-03,2,,z"]
    raw = [(1, "a.csv", dt.datetime(2024, 2, 1), i, line) for i, line in enumerate(lines)]
    raw.append((2, "b.csv", dt.datetime(2024, 2, 1), 0, "quantity"))
    schema = "upload_id bigint, source_file string, received_at timestamp_ntz, line_no bigint, line string"
    got = cleaning.value_quality(spark.createDataFrame(raw, schema))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "city_id", "a.csv", 6, 1, 2, 0, 0), (1, "date", "a.csv", 6, 1, 1, 0, 2), (1, "note", "a.csv", 6, 2, 0, 0, 0),
        (1, "sale_amount", "a.csv", 6, 0, 1, 1, 1), (2, "quantity", "b.csv", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_value_quality_adds_up_to_the_audit(spark, folder):
    root = data_dir(folder)
    per_upload = cleaning_jobs.upload_value_quality(spark, root).where(F.col("column_name").isin(*cleaning.REPAIR_COLUMNS))
    got = per_upload.groupBy("upload_id").agg(F.sum("outliers").alias("outliers"), F.sum("imputed").alias("imputed"))
    audit = cleaning_jobs.cleaning_audit(spark, root).where("status = 'ok'").select("upload_id", "outliers", "imputed")
    assert rows_of_spark(audit) == rows_of_spark(got.join(audit, "upload_id", "left_semi"))
