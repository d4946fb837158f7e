"""Insight reading, outlines, report identity, catalog and digest."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tillroll.operators import catalog, outline
from tillroll.plans import cleaning_jobs, document_jobs, document_sql

SQL_JOBS = [
    (cleaning_jobs, "repair_sales_table"),
    (document_jobs, "report_catalog"), (document_jobs, "send_report_digest"),
    (cleaning_jobs, "latest_upload_per_file"), (cleaning_jobs, "replace_recleaned_files"),
    (cleaning_jobs, "upload_header_variants"), (document_jobs, "read_insight_files"),
    (document_jobs, "insight_report_identity"), (document_jobs, "superseded_weekly_labels"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", SQL_JOBS)
def test_job_matches_sql(spark, module, name, folder):
    root = data_dir(folder)
    assert_same_rows(getattr(module, name)(spark, root), duck(root), getattr(document_sql, name.upper()))


# One made-up narrative, line by line, with the expected outline rows.
NARRATIVE = "\n".join([
    "### Executive Summary", "Sales rose.", "- Sales Highlights:", "- **Item 7** led", "---", "1. Restock", "",
    "### 👥 Consumer Behavior", "## External Influences", "Performance **Report**", "**Next steps:**",
])
EXPECTED = [
    (1, "heading", "Executive Summary", None), (2, "bullet", "Sales rose.", False),
    (3, "subheading", "Sales Highlights", None), (4, "bullet", "Item 7 led", True),
    (6, "bullet", "1. Restock", True), (7, "blank", "", None), (8, "bullet", "👥 Consumer Behavior", False),
    (9, "subheading", "External Influences", None), (10, "heading", "Performance Report", None),
    (11, "subheading", "Next steps", None),
]


def test_outline_rules(spark):
    df = spark.createDataFrame([("k", NARRATIVE)], "object_key string, llm_summary string")
    got = [(r.line_no, r.kind, r.text, r.nested) for r in outline.outline(df).orderBy("line_no").collect()]
    assert got == EXPECTED


def test_strip_markdown_keeps_crlf_split(spark):
    df = spark.createDataFrame([("k", "# Title\r\n`code` and **bold**\r\n"), ("e", "")],
                               "object_key string, llm_summary string")
    got = sorted((r.object_key, r.line_no, r.text) for r in outline.stripped_lines(df).collect())
    assert got == [("e", 1, ""), ("k", 1, "Title"), ("k", 2, "code and bold"), ("k", 3, "")]


def test_report_identity(spark):
    df = spark.createDataFrame([("llm-insights/weekly/report_2024-04-10.json",),
                                ("llm-insights/monthly/report_2024-04.json",)], "object_key string")
    got = sorted(tuple(r) for r in outline.report_identity(df).collect())
    assert got == [
        ("llm-insights/monthly/report_2024-04.json", "monthly", "2024-04", "Monthly Report · 2024-04",
         "pdf-reports/monthly/Sales_Monthly_2024-04.pdf"),
        ("llm-insights/weekly/report_2024-04-10.json", "weekly", "2024-04-10", "Weekly Report · 2024-04-10",
         "pdf-reports/weekly/Sales_Weekly_2024-04-10.pdf"),
    ]


def test_catalog_and_empty_digest(spark):
    listing = spark.createDataFrame(
        [("pdf-reports/monthly/Sales_Monthly_2024-04.pdf",), ("pdf-reports/weekly/Sales_Weekly_2024-04-10.pdf",),
         ("pdf-reports/weekly/notes.txt",), ("pdf-reports/weekly/X.PDF",)], "object_key string"
    ).selectExpr("object_key", "timestamp_ntz'2024-04-11 00:00:00' AS last_modified")
    cat = catalog.report_catalog(listing)
    assert [(r.position, r.report_type, r.report_date) for r in cat.orderBy("position").collect()] == [
        (1, "Weekly", "2024-04-10"), (2, "Monthly", "2024-04")]
    assert catalog.digest(cat.where("false")).count() == 0
    body = catalog.digest(cat).first().body
    assert body.startswith("Hi,\n\nHere are the latest reports:\n\n📄 Weekly Report – 2024-04-10:\n")
    assert body.endswith("Best,\nReport Bot")


def test_read_insights_sets_aside_broken(spark):
    root = data_dir("sf0.01")
    good = document_jobs.read_insight_files(spark, root).count()
    bad = document_jobs.unreadable_insight_files(spark, root).count()
    total = spark.read.parquet(f"{root}/insight_files.parquet").where("object_key LIKE '%.json'").count()
    assert good + bad == total and bad > 0
