"""The per-period report bundle and the text built from it.

The bundle gathers a period's seven analysis results into one row of
nested arrays.  Each array holds at most a handful of rows (rankings are
capped at ten, bands and weeks are few), so the per-period collection is
bounded whatever the size of the sales table.  Markdown tables and the
model prompt are pure projections of the bundle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_text
from tillroll.operators import analyses, periods
from tillroll.operators.periods import PERIOD_KEY

# Section order of the bundle and the fields each array element carries;
# the first field is the sort key.
SECTIONS: dict[str, list[str]] = {
    "top_sellers": ["rank", "product_id", "total_sales"],
    "holiday_sales": ["day_type", "avg_sales"],
    "weather_impact": ["weather", "temp_range", "avg_sales"],
    "weekly_trend": ["week", "total_sales", "days_covered"],
    "discount_impact": ["discount_level", "avg_sales"],
    "sales_by_city": ["rank", "city_id", "total_sales"],
    "store_day_reach": ["rank", "product_id", "product_days"],
}

MONEY_FIELDS = {"total_sales", "avg_sales"}

# What a reader learns from each section; the prompt puts it above the table.
SECTION_NOTES = {
    "top_sellers": "Products ranked by what they brought in",
    "holiday_sales": "Average value of one sale, holidays against other days",
    "weather_impact": "Average value of one sale by rain and temperature",
    "weekly_trend": "Takings per calendar week; a week cut by the period has fewer days_covered",
    "discount_impact": "Average value of one sale by size of the discount",
    "sales_by_city": "Cities ranked by what they brought in",
    "store_day_reach": "Products ranked by the number of stores and days on which they sold",
}


def nest(result: DataFrame, name: str) -> DataFrame:
    """One row per period with the analysis rows as a sorted array of structs."""
    fields = SECTIONS[name]
    return result.groupBy(*PERIOD_KEY).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def period_bundle(sales: DataFrame, mode: str, bounds: periods.Bounds | None = None) -> DataFrame:
    """One row per non-empty period: its bounds and the seven analyses as arrays."""
    return from_daily_sums(analyses.all_daily_sums(sales), mode, bounds or periods.collect_bounds(sales))


def from_daily_sums(sums: Mapping[str, DataFrame], mode: str, bounds: periods.Bounds) -> DataFrame:
    """``period_bundle`` from the daily sums of all three kinds."""
    return gathered(analyses.from_daily_sums(sums, mode, bounds), mode, bounds)


def gathered(results: dict[str, DataFrame], mode: str, bounds: periods.Bounds) -> DataFrame:
    """One row per non-empty period from the seven analysis results."""
    nested = {name: nest(result, name) for name, result in results.items()}
    cal = periods.period_calendar(nested["top_sellers"].sparkSession, mode, bounds).select(*PERIOD_KEY, "period_start", "period_end")
    # Every valid row belongs to some product group, so a period is non-empty
    # exactly when it has top sellers.
    out = cal.join(nested["top_sellers"], PERIOD_KEY, "inner")
    for name in list(SECTIONS)[1:]:
        out = out.join(nested[name], PERIOD_KEY, "left")
    schema = {f.name: f.dataType for f in out.schema.fields}
    return out.select(
        *PERIOD_KEY, "period_start", "period_end",
        *[F.coalesce(F.col(n), F.array().cast(schema[n])).alias(n) for n in SECTIONS],
    )


def cell_text(element: Column, field: str, missing: str = "") -> Column:
    """A field of an analysis row as text, money with two decimals."""
    text = money_text(element[field]) if field in MONEY_FIELDS else element[field].cast("string")
    return F.coalesce(text, F.lit(missing))


def markdown_block(array_col: str, fields: list[str]) -> Column:
    """Pipe-delimited text: a header line, then one line per element; null cells are empty."""
    header = F.lit("| " + " | ".join(fields) + " |")
    lines = F.transform(
        F.col(array_col),
        lambda e: F.concat(F.lit("| "), F.concat_ws(" | ", *[cell_text(e, f) for f in fields]), F.lit(" |")),
    )
    return F.array_join(F.concat(F.array(header), lines), "\n")


def markdown_tables(bundle: DataFrame) -> DataFrame:
    """One row per period and section with the section rendered as a pipe table."""
    per_section = [
        F.struct(F.lit(i + 1).alias("section_no"), F.lit(name).alias("section"),
                 markdown_block(name, fields).alias("markdown"))
        for i, (name, fields) in enumerate(SECTIONS.items())
    ]
    return (bundle.select(*PERIOD_KEY, F.explode(F.array(*per_section)).alias("s"))
            .select(*PERIOD_KEY, "s.section_no", "s.section", "s.markdown"))


PROMPT_OPENING = """\
Below are seven tables on one %s period of a retail chain, %s up to and including %s (report %s).
Store managers will read your text to decide what to order and promote next. They do not see the tables."""

PROMPT_RULES = """\
Use these headings, in this order:
### Executive Summary
### Sales Highlights
### Consumer Behavior
### External Influences
### Strategic Recommendations

Every number and name in the text has to appear in a table above or follow from one by plain arithmetic; \
where a table is empty, leave its subject out. Weeks of unequal days_covered compare by sales per day. \
A recommendation names the table row that supports it. Stay under 400 words."""


def prompts(bundle: DataFrame) -> DataFrame:
    """The model prompt of each non-empty period, built from its mode and seven tables."""
    intro = F.format_string(PROMPT_OPENING, F.col("report_type"), F.col("period_start").cast("string"),
                            F.col("period_end").cast("string"), F.col("report_date"))
    blocks = [F.concat(F.lit(SECTION_NOTES[name] + ":\n"), markdown_block(name, fields))
              for name, fields in SECTIONS.items()]
    text = F.concat_ws("\n\n", intro, *blocks, F.lit(PROMPT_RULES))
    return bundle.select(*PERIOD_KEY, text.alias("prompt"))

