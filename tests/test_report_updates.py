"""Reports brought up to date after the sales table has changed."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir, rows_of_spark
from tillroll.operators import analyses, bundle, periods
from tillroll.plans import report_run, report_updates
from tillroll.sources.tables import read_table

RUN = dt.datetime(2024, 3, 1)


def _sales(spark, rows):
    return spark.createDataFrame([(day, 1, 1, 1, amount, 0.0, 0.0, 0.0, 20.0) for day, amount in rows],
                                 "dt string, product_id bigint, store_id bigint, city_id bigint, sale_amount double, "
                                 "discount double, holiday_flag double, precpt double, avg_temperature double")


def _outputs(*labels):
    return [key for mode, day in labels for key in (
        f"actual-sales/{mode}/actual_{day}.csv", f"llm-insights/{mode}/report_{day}.json",
        f"pdf-reports/{mode}/Sales_{mode.title()}_{day}.pdf")]


def _files(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_only_changed_and_missing_reports_are_written(spark, tmp_path):
    # Made-up sales: the last week gets a day more, which also moves its label; a later day goes.
    before = _sales(spark, [("2024-01-01", 5.0), ("2024-01-09", 7.0), ("2024-01-16", 1.0), ("2024-02-20", 1.0), ("no day", 1.0)])
    after = _sales(spark, [("2024-01-01", 5.0), ("2024-01-09", 7.0), ("2024-01-16", 1.0), ("2024-01-17", 2.0)])
    replies = spark.createDataFrame(
        [("weekly", "2024-01-07", 1, "a", "ok", "not due"), ("weekly", "2024-01-17", 1, "a", "ok", ""), ("monthly", "2024-01", 1, "a", "error", None)],
        "report_type string, report_date string, model_rank int, model string, status string, reply string")
    current = [("weekly", "2024-01-07"), ("weekly", "2024-01-14"), ("weekly", "2024-01-17"), ("monthly", "2024-01")]
    stale = _outputs(("weekly", "2024-01-16"), ("monthly", "2023-12"))
    strays = ["actual-sales/weekly/actual_2024-02-30.csv", "pdf-reports/weekly/Sales_weekly_2024-01-16.pdf", "actual-sales/weekly/actual_2024-01.csv",
              "actual-sales/weekly/old/actual_2024-01-16.csv", "notes.txt", None]
    listed = [*_outputs(*current), *stale, *stale, *strays]
    listed.remove("pdf-reports/weekly/Sales_Weekly_2024-01-14.pdf")

    def update(before, listed):
        listing = spark.createDataFrame([(key,) for key in listed], "object_key string")
        got = report_updates.update_reports(before, after, replies, listing, str(tmp_path), RUN)
        return sorted((r.action, r.object_key) for r in got.collect())

    written = ["actual-sales/monthly/actual_2024-01.csv", "actual-sales/weekly/actual_2024-01-14.csv", *_outputs(("weekly", "2024-01-17"))]
    want = sorted([("delete", key) for key in stale] + [("write", key) for key in written])
    assert update(before, listed) == want
    labels = {(path.parts[-4], path.parts[-2]) for path in _files(tmp_path) if "report_date" in str(path)}
    assert labels == {("actual-sales", "report_date=2024-01"), ("actual-sales", "report_date=2024-01-14"),
                      *((folder, "report_date=2024-01-17") for folder in ("actual-sales", "llm-insights", "outlines"))}
    exports = report_run.read_exports(spark, str(tmp_path)).where("report_date = '2024-01-17'").collect()
    assert [(r["rank"], r["product_id"], r["total_sales"]) for r in exports] == [(1, 1, 3.0)]

    assert update(before, listed) == want  # repeated, as after a failure
    assert report_run.read_exports(spark, str(tmp_path)).count() == 3
    files = _files(tmp_path / "actual-sales")
    assert update(after, _outputs(*current)) == []
    assert _files(tmp_path / "actual-sales") == files


def test_due_periods_of_given_tables(spark):
    root = data_dir("odd")
    after = read_table(spark, root, "cleaned_sales")
    before = after.where("dt <> '2023-05-04' OR dt IS NULL")
    got = report_updates.compared_bundles(before, after)
    bounds = periods.collect_bounds(after)
    for mode in ("weekly", "monthly"):
        old = {r[:2]: r[2:] for r in rows_of_spark(bundle.period_bundle(before, mode, bounds))}
        new = {r[:2]: r[2:] for r in rows_of_spark(bundle.period_bundle(after, mode, bounds))}
        changed = {(r.report_type, r.report_date) for r in got.where(f"changed AND report_type = '{mode}'").collect()}
        assert changed == {key for key, value in new.items() if old.get(key) != value}


def test_sums_of_products_do_not_grow_with_stores(spark):
    # Made-up sales: product 1 in 40 stores on each of two days, product 2 in an unknown store, product 3 given away.
    rows = [(f"2024-01-0{day}", 1, store, 1, 2.0) for day in (1, 2) for store in range(40)] * 2
    rows += [("2024-01-01", 2, None, 1, 1.0), ("2024-01-01", 3, 1, 1, 0.0)]
    sales = spark.createDataFrame(rows, "dt string, product_id bigint, store_id bigint, city_id bigint, sale_amount double")
    sums = analyses.all_daily_sums(sales, ["products"])
    assert sums["products"].count() == 4
    found = analyses.from_daily_sums(sums, "monthly", periods.collect_bounds(sales))
    assert [tuple(r)[2:] for r in found["store_day_reach"].orderBy("rank").collect()] == [(1, 1, 80), (2, 2, 0)]
    assert [tuple(r)[2:] for r in found["top_sellers"].orderBy("rank").collect()] == [(1, 1, 320.0), (2, 2, 1.0), (3, 3, 0.0)]
