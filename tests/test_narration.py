"""Bundle, reply choice, insight records and model fallback."""

from __future__ import annotations

import datetime as dt
import uuid
import json

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import wall_clock
from tillroll.operators import bundle, narrative
from tillroll.plans import document_jobs, narration_jobs, narration_sql, report_run, report_sql
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["period_bundle_weekly", "period_bundle_monthly", "choose_model_reply"])
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same_rows(getattr(narration_jobs, name)(spark, root), duck(root), getattr(narration_sql, name.upper()))


def test_report_run_returns_top_sellers(spark):
    root = data_dir("sf0.001")
    assert_same_rows(narration_jobs.weekly_report_run(spark, root), duck(root), report_sql.TOP_SELLERS_WEEKLY)
    assert_same_rows(narration_jobs.monthly_report_run(spark, root), duck(root), report_sql.TOP_SELLERS_MONTHLY)


def test_exports_are_one_file_per_period(spark):
    df = narration_jobs.top_seller_exports(spark, data_dir("sf0.001"))
    per = df.groupBy("report_type", "report_date").agg(F.count_distinct("file").alias("files")).collect()
    assert per and all(r.files == 1 for r in per)


def test_insight_records_round_trip(spark):
    df = narration_jobs.insight_records(spark, data_dir("sf0.01"))
    for r in df.collect():
        obj = json.loads(r.record)
        assert list(obj) == ["report_type", "report_date", "generated_on", "llm_summary"]
        assert (obj["report_type"], obj["report_date"], obj["llm_summary"]) == (
            r.report_type, r.report_date, r.llm_summary)
        assert obj["generated_on"].endswith("Z") and len(obj["generated_on"]) == 27


def test_insight_record_format(spark):
    rows = spark.createDataFrame(
        [("weekly", "2024-04-10", "m", "Ünïcode “quotes” 📈\r\nline", None, 1)],
        narrative.NARRATION_SCHEMA)
    run = dt.datetime(2024, 4, 11, 9, 30, 5, 123456)
    r = narrative.insight_records(rows, wall_clock(run)).first()
    assert r.generated_on == "2024-04-11T09:30:05.123456Z"
    assert r.object_key == "llm-insights/weekly/report_2024-04-10.json"
    assert json.loads(r.record)["llm_summary"] == "Ünïcode “quotes” 📈\r\nline"


def _ok(prompt):
    return "answer"


def _fail(prompt):
    raise RuntimeError("model unavailable")


@pytest.mark.parametrize("models,expected", [
    ([("a", _ok), ("b", _ok)], ("a", "answer", None, 1)),
    ([("a", _fail), ("b", _ok)], ("b", "answer", None, 2)),
    ([("a", _fail), ("b", _fail)], (None, None, narrative.ALL_FAILED, 2)),
])
def test_model_fallback(spark, models, expected):
    prompts = spark.createDataFrame([("weekly", "2024-04-10", "prompt text")],
                                    "report_type string, report_date string, prompt string")
    got = narrative.narrate(prompts, models, fallback=None).first()
    assert (got.model, got.llm_summary, got.error, got.attempts) == expected


def test_template_is_last_resort(spark):
    prompts = spark.createDataFrame([("weekly", "2024-04-10", "prompt text", "### Executive Summary")],
                                    "report_type string, report_date string, prompt string, template string")
    got = narrative.narrate(prompts, [("a", _fail)], fallback="template").first()
    assert (got.model, got.llm_summary, got.error) == (narrative.TEMPLATE_MODEL, "### Executive Summary", None)


def test_money_is_written_out(spark):
    # Made-up bundle of one period with a large total.
    sales = spark.createDataFrame(
        [("2024-01-01", i, 1, 1, 12345678.5 / i, 0.0, 0.0, 0.0, 20.0) for i in range(1, 11)],
        "dt string, product_id bigint, store_id bigint, city_id bigint, sale_amount double, discount double, "
        "holiday_flag double, precpt double, avg_temperature double")
    gathered = bundle.period_bundle(sales, "weekly")
    texts = [bundle.prompts(gathered).first().prompt, narrative.template_narrative(gathered).first().template,
             bundle.markdown_tables(gathered).where("section = 'top_sellers'").first().markdown]
    for text in texts:
        assert "12345678.50" in text and "E7" not in text
    assert all(f"- Product {i} sold " in texts[1] for i in range(1, 11))


def test_saved_insights_lead_to_outlines(spark, tmp_path):
    sales = spark.read.parquet(data_dir("sf0.001") + "/cleaned_sales.parquet")
    out = str(tmp_path)
    top = report_run.run_reports(sales, "monthly", out)
    files = report_run.read_written_insights(spark, out)
    summary = document_jobs.write_outlines(files, f"{out}/outlines")
    periods = {r.report_date for r in top.select("report_date").distinct().collect()}
    assert {r.report_date for r in summary.where("outline_lines > 5").collect()} == periods
    assert spark.read.parquet(f"{out}/outlines/unreadable").count() == 0


def test_numbers_in_narratives(spark):
    # Made-up narrative with dates, list numbers, thousands commas and a repeated number.
    text = "1. From 2024-04-10 on, product 17 sold 1,234.50.\r\n  2. City 4: -12.5, then 12.50\n2024-04 had 99 sales. 3. no list"
    records = spark.createDataFrame([("a", text, "weekly", "2024-04-10"), ("b", "no digits", "weekly", "2024-04-10"),
                                     ("c", "17", "monthly", "2024-04")],
                                    "object_key string, llm_summary string, report_type string, report_date string")
    results = {"top": spark.createDataFrame([("weekly", "2024-04-10", 99, 17, 1234.5), ("weekly", "2024-04-10", 3, None, -12.5)],
                                            "report_type string, report_date string, rank int, product_id bigint, total_sales double")}
    got = narrative.check_numbers(records, narrative.table_values(results))
    assert {(r.object_key, r.number): (r.mentions, r.supported) for r in got.collect()} == {
        ("a", 17.0): (1, True), ("a", 1234.5): (1, True), ("a", 4.0): (1, False), ("a", 12.5): (2, True),
        ("a", 99.0): (1, False), ("a", 3.0): (1, False), ("c", 17.0): (1, False)}


def test_published_reports(spark, tmp_path):
    # Made-up sales of two weeks in one month, and replies of which one is empty, one failed and one is for no period.
    sales = spark.createDataFrame([("2024-01-01", 1, 5.0), ("2024-01-09", 2, 7.0), ("bad", 3, 1.0)],
                                  "dt string, product_id bigint, sale_amount double")
    sales = sales.select("*", *[F.lit(0).cast(t).alias(c) for c, t in [
        ("store_id", "bigint"), ("city_id", "bigint"), ("discount", "double"), ("holiday_flag", "double"),
        ("precpt", "double"), ("avg_temperature", "double")]])
    replies = spark.createDataFrame(
        [("weekly", "2024-01-07", 1, "a", "error", None), ("weekly", "2024-01-07", 2, "b", "ok", "### Summary\nSales rose."),
         ("weekly", "2024-01-09", 1, "a", "error", None), ("monthly", "2024-01", 1, "a", "ok", ""),
         ("monthly", "2023-12", 1, "a", "ok", "no such period")],
        "report_type string, report_date string, model_rank int, model string, status string, reply string")

    def publish():
        got = report_run.publish_reports(sales, replies, str(tmp_path), dt.datetime(2024, 2, 1))
        return {tuple(r) for r in got.collect()}, sorted(p.parent for p in tmp_path.rglob("part-*"))

    rows, files = publish()
    assert rows == {
        ("weekly", "2024-01-07", "b", "llm-insights/weekly/report_2024-01-07.json", "Weekly Report · 2024-01-07",
         "pdf-reports/weekly/Sales_Weekly_2024-01-07.pdf", 2, None),
        ("weekly", "2024-01-09", None, None, None, None, None, narrative.ALL_FAILED),
        ("monthly", "2024-01", "a", "llm-insights/monthly/report_2024-01.json", "Monthly Report · 2024-01",
         "pdf-reports/monthly/Sales_Monthly_2024-01.pdf", 1, None)}
    assert len([p for p in files if "llm-insights" in str(p)]) == 2
    assert len([p for p in files if "actual-sales" in str(p)]) == 3
    assert publish() == (rows, files)


def test_a_prompt_is_answered_once(spark, tmp_path):
    # A made-up model that leaves a file for every call; the second prompt fails each time.
    calls = tmp_path / "calls"
    calls.mkdir()

    def model(prompt):
        (calls / uuid.uuid4().hex).write_text(prompt)
        if prompt == "second":
            raise RuntimeError("model unavailable")
        return f"answer to {prompt}"

    prompts = spark.createDataFrame([("weekly", "2024-04-10", "first"), ("weekly", "2024-04-17", "second")],
                                    "report_type string, report_date string, prompt string")
    asked = narrative.narrate(prompts, [("a", model)], fallback=None, replies=f"{tmp_path}/replies")
    first, again = rows_of_spark(asked), rows_of_spark(asked)
    assert first == again and first[0][3] == "answer to first" and first[1][4] == narrative.ALL_FAILED
    assert sorted(p.read_text() for p in calls.iterdir()) == ["first", "second", "second"]


def _made_up_sales(spark, days):
    rows = [(day, 1, 1, 1, 5.0, 0.0, 0.0, 0.0, 20.0) for day in days]
    return spark.createDataFrame(rows, "dt string, product_id bigint, store_id bigint, city_id bigint, sale_amount double, "
                                       "discount double, holiday_flag double, precpt double, avg_temperature double")


def test_no_report_stays_under_a_moved_label(spark, tmp_path):
    report_run.run_reports(_made_up_sales(spark, ["2024-01-01", "2024-01-09"]), "weekly", str(tmp_path))
    report_run.run_reports(_made_up_sales(spark, ["2024-01-01"]), "monthly", str(tmp_path))
    report_run.run_reports(_made_up_sales(spark, ["2024-01-01", "2024-01-09", "2024-01-10"]), "weekly", str(tmp_path))
    for folder in (report_run.EXPORT_DIR, report_run.INSIGHT_DIR):
        labels = {p.parent.name for p in (tmp_path / folder).rglob("part-*")}
        assert labels == {"report_date=2024-01", "report_date=2024-01-07", "report_date=2024-01-10"}


def test_publishing_without_any_answer(spark, tmp_path):
    replies = spark.createDataFrame([("weekly", "2024-01-01", 1, "a", "error", None)],
                                    "report_type string, report_date string, model_rank int, model string, status string, reply string")
    got = report_run.publish_reports(_made_up_sales(spark, ["2024-01-01"]), replies, str(tmp_path), dt.datetime(2024, 2, 1)).collect()
    assert sorted((r.report_date, r.insight_key, r.error) for r in got) == [
        ("2024-01", None, narrative.ALL_FAILED), ("2024-01-01", None, narrative.ALL_FAILED)]
