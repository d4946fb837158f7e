"""The report catalog and the digest message built from it.

The catalog holds report documents only (a fixed set per period, not the
data files), so numbering it with one ordered window and folding it into a
single digest row stays small however large the bucket grows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import wall_clock

WEEKLY_PREFIX = "pdf-reports/weekly/"
MONTHLY_PREFIX = "pdf-reports/monthly/"
DIGEST_SUBJECT = "Sales Report Digest"
DEFAULT_BASE_URL = "https://reports.example.invalid/"
# Fixed text of the digest message around the entries.
DIGEST_GREETING = "Hi,\n\nHere are the latest reports:\n\n"
DIGEST_SIGN_OFF = "Best,\nReport Bot"


def output_keys() -> dict[str, Column]:
    """The object key of every output that the period of a row should have."""
    return {
        "export": F.format_string("actual-sales/%s/actual_%s.csv", "report_type", "report_date"),
        "insight": F.format_string("llm-insights/%s/report_%s.json", "report_type", "report_date"),
        "document": F.format_string("pdf-reports/%s/Sales_%s_%s.pdf", "report_type", F.initcap("report_type"), "report_date"),
    }


def report_documents(listing: DataFrame) -> DataFrame:
    """Report documents in the listing, with type, date and digest order rank."""
    key = F.col("object_key")
    docs = listing.where((key.startswith(WEEKLY_PREFIX) | key.startswith(MONTHLY_PREFIX)) & key.endswith(".pdf"))
    return docs.select(
        "object_key",
        F.when(key.contains("weekly"), F.lit("Weekly")).otherwise(F.lit("Monthly")).alias("report_type"),
        F.regexp_replace(F.substring_index(key, "_", -1), r"\.pdf", "").alias("report_date"),
        "last_modified",
        F.when(key.startswith(WEEKLY_PREFIX), F.lit(0)).otherwise(F.lit(1)).alias("_group"),
    )


def number_entries(docs: DataFrame) -> DataFrame:
    """Digest order: weekly documents first, then monthly, each by binary key order."""
    w = Window.orderBy("_group", "object_key")
    return docs.select(F.row_number().over(w).cast("int").alias("position"), "object_key", "report_type",
                       "report_date", "last_modified")


def report_catalog(listing: DataFrame, since: _dt.datetime | None = None) -> DataFrame:
    """Every report document (or those modified at or after ``since``), numbered in digest order."""
    docs = report_documents(listing)
    if since is not None:
        docs = docs.where(F.col("last_modified") >= wall_clock(since))
    return number_entries(docs)


def digest(catalog: DataFrame, base_url: str = DEFAULT_BASE_URL, audience: str = "all") -> DataFrame:
    """One message listing the catalog in position order; no row at all for an empty catalog."""
    entry = F.concat(F.lit("📄 "), F.col("report_type"), F.lit(" Report – "), F.col("report_date"), F.lit(":\n"),
                     F.lit(base_url), F.col("object_key"), F.lit("\n\n"))
    agg = catalog.groupBy(F.lit(audience).alias("audience")).agg(
        F.array_sort(F.collect_list(F.struct("position", entry.alias("text")))).alias("entries"),
        F.count(F.lit(1)).alias("report_count"))
    body = F.concat(F.lit(DIGEST_GREETING), F.array_join(F.transform("entries", lambda e: e["text"]), ""),
                    F.lit(DIGEST_SIGN_OFF))
    return agg.select(F.lit(DIGEST_SUBJECT).alias("subject"), body.alias("body"), "report_count")
