"""Narrative lines: Markdown stripping, outline classification, report identity.

A narrative is split into lines (one row each, ``line_no`` from 1).  Each
line is classified as blank, heading, subheading or bullet; a bullet is
nested when a subheading is open above it.  The open/closed state is the
last state-changing line above, found with a running ``last(...,
ignorenulls)`` over one narrative's lines: a window over a single report's
text, never over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import title_case, trim_ws

# The section names of a report narrative, in report order.
SECTION_NAMES = ["Sales Highlights", "Consumer Behavior", "External Influences", "Strategic Recommendations"]
# Phrases that mark a line as a heading (case-sensitive).
HEADING_PHRASES = ["Summary", "Performance Report"]

BLANK, HEADING, SUBHEADING, BULLET = "blank", "heading", "subheading", "bullet"

_SECTIONS_RE = "|".join(SECTION_NAMES)


def strip_markdown(line: Column) -> Column:
    """Trim, then drop a leading '#' run with its spaces, a leading run of '·', '-' and
    spaces, then unwrap `code` and **bold** pairs (shortest pairs)."""
    t = trim_ws(line)
    t = F.regexp_replace(t, r"(?U)^#+\s*", "")
    t = F.regexp_replace(t, r"(?U)^[·\-\s]+", "")
    t = F.regexp_replace(t, r"(?s)`(.*?)`", "$1")
    return F.regexp_replace(t, r"(?s)\*\*(.*?)\*\*", "$1")


def narrative_lines(records: DataFrame, key: str = "object_key", text: str = "llm_summary") -> DataFrame:
    """One row per line of each narrative; a CR before a line break is dropped."""
    parts = F.split(F.coalesce(F.col(text), F.lit("")), "\r?\n", -1)
    return records.select(key, F.posexplode(parts).alias("pos0", "raw")).select(
        key, (F.col("pos0") + 1).cast("int").alias("line_no"), "raw")


def stripped_lines(records: DataFrame, key: str = "object_key") -> DataFrame:
    lines = narrative_lines(records, key)
    return lines.select(key, "line_no", strip_markdown(F.col("raw")).alias("text"))


def _contains_any(c: Column, phrases: list[str]) -> Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | c.contains(p)
    return cond


def outline(records: DataFrame, key: str = "object_key") -> DataFrame:
    """Classify every narrative line; bullets carry ``nested``.

    Rules, first match wins, on the trimmed line and its stripped text:
    empty -> blank (closes); contains a heading phrase -> heading, text
    trimmed of '#', '·', '-' and spaces (closes); a section name after at
    most three '·', '-' or spaces -> subheading (opens); stripped text
    contains a heading phrase -> heading (closes); stripped text ends with
    ':' or is a section name -> subheading (opens); otherwise a bullet with
    the stripped text, and no row when that is empty.
    """
    lines = narrative_lines(records, key)
    line = trim_ws(F.col("raw"))
    stripped = strip_markdown(F.col("raw"))
    rule3 = line.rlike(rf"(?U)^[·\-\s]{{0,3}}({_SECTIONS_RE})")
    kind = (F.when(line == "", F.lit(BLANK))
            .when(_contains_any(line, HEADING_PHRASES), F.lit(HEADING))
            .when(rule3, F.lit(SUBHEADING))
            .when(_contains_any(stripped, HEADING_PHRASES), F.lit(HEADING))
            .when(stripped.endswith(":") | stripped.isin(*SECTION_NAMES), F.lit(SUBHEADING))
            .otherwise(F.lit(BULLET)))
    text = (F.when(line == "", F.lit(""))
            .when(_contains_any(line, HEADING_PHRASES), F.regexp_replace(line, r"^[#·\- ]+|[#·\- ]+$", ""))
            .when(rule3, F.regexp_replace(F.regexp_replace(line, r"(?U)^[#·\-\s]+", ""), ":+$", ""))
            .when(_contains_any(stripped, HEADING_PHRASES), stripped)
            .when(stripped.endswith(":") | stripped.isin(*SECTION_NAMES), F.regexp_replace(stripped, ":+$", ""))
            .otherwise(stripped))
    classified = lines.select(key, "line_no", kind.alias("kind"), text.alias("text"))
    opens = (F.when(F.col("kind") == SUBHEADING, F.lit(True))
             .when(F.col("kind").isin(BLANK, HEADING), F.lit(False)))
    above = Window.partitionBy(key).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    state = F.coalesce(F.last(opens, ignorenulls=True).over(above), F.lit(False))
    out = classified.withColumn("nested", F.when(F.col("kind") == BULLET, state))
    return out.where(~((F.col("kind") == BULLET) & (F.col("text") == ""))).select(
        key, "line_no", "kind", "text", "nested")


def report_identity(keys: DataFrame, key: str = "object_key") -> DataFrame:
    """Type, date, title and document key from an insight key ``llm-insights/<type>/report_<date>.json``."""
    rtype = F.split_part(F.col(key), F.lit("/"), F.lit(2))
    rdate = F.replace(F.replace(F.split_part(F.col(key), F.lit("/"), F.lit(3)), F.lit("report_"), F.lit("")),
                      F.lit(".json"), F.lit(""))
    return keys.select(
        key, rtype.alias("report_type"), rdate.alias("report_date"),
        F.concat(title_case(rtype), F.lit(" Report · "), rdate).alias("title"),
        F.concat(F.lit("pdf-reports/"), rtype, F.lit("/Sales_"), title_case(rtype), F.lit("_"), rdate,
                 F.lit(".pdf")).alias("output_key"),
    )
