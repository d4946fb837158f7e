"""Raw CSV uploads held as one row per text line.

Each ``upload_id`` is one arrival of one CSV file: line 0 is its header,
fields are comma-separated and may be double-quoted (``""`` inside quotes
is a quote).  Lines are split into arrays of field texts with one regular
expression, entirely inside the JVM, and each data line is joined to its
upload's header (one row per upload: Spark broadcasts it when it is small
and splits skewed uploads otherwise), so a field is picked by header
position without exploding and regrouping the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_name, null_if_missing

# One CSV field after its comma: either a double-quoted run (with "" escapes)
# or any run without commas.  The repeated groups are possessive: they never
# backtrack, so a field of any length needs no more stack than a short one.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"$'

DATE = "date"
HOURS_COLUMNS = ["hours_sale", "hours_stock_status"]


def written_fields(line: Column) -> Column:
    """The line's fields as they are written, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def split_fields(line: Column) -> Column:
    """The line's fields as texts, quotes removed; empty fields stay empty strings."""
    unquoted = F.transform(
        written_fields(line),
        lambda f: F.when(f.startswith('"') & f.rlike(QUOTED_PATTERN),
                         F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def headers(raw: DataFrame) -> DataFrame:
    """One row per upload: raw header names and their normalised column names."""
    head = raw.where(F.col("line_no") == 0).select("upload_id", split_fields(F.col("line")).alias("raw_names"))
    return head.select("upload_id", "raw_names",
                       F.transform("raw_names", lambda n: normalize_name(n)).alias("names"))


def data_lines(raw: DataFrame) -> DataFrame:
    """Data lines (line_no >= 1) with their fields and their upload's column names."""
    lines = raw.where(F.col("line_no") >= 1).withColumn("fields", split_fields(F.col("line"))).drop("line")
    return lines.join(headers(raw).select("upload_id", "names"), "upload_id")


def lines_with_texts(raw: DataFrame, heads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data lines with ``texts``, what ``field`` gives for each of the columns, and ``n_fields``.

    ``places`` are the columns' header positions from 0, -1 where the upload has none;
    they are looked up once per upload, in its ``headers`` row of ``heads``.
    ``raw`` is dealt to tasks by upload and ``block``; every block gets its own
    copy of the places, so the lines are not dealt out again to meet them.
    """
    places = F.array(*[F.array_position("names", F.lit(c)).cast("int") - 1 for c in columns])
    blocks = raw.select("upload_id", "block").distinct()
    head = heads.select("upload_id", places.alias("places")).join(blocks, "upload_id")
    lines = raw.where(F.col("line_no") >= 1).join(head.hint("shuffle_hash"), ["upload_id", "block"])
    lines = lines.withColumn("fields", split_fields(F.col("line"))).drop("line")
    texts = F.transform(F.transform("places", lambda place: F.get("fields", place)), null_if_missing)
    return lines.withColumns({"texts": texts, "n_fields": F.size("fields")}).drop("fields")


def field(name: str, names: str = "names", fields: str = "fields") -> Column:
    """The named field of a data line: null when the upload lacks the column, the
    line is too short, or the text is a missing-value token."""
    pos = F.array_position(F.col(names), F.lit(name)).cast("int")
    return null_if_missing(F.when(pos > 0, F.try_element_at(F.col(fields), pos)))


def field_values(columns: Sequence[str], names: str = "names", fields: str = "fields") -> Column:
    """What ``field`` gives for each of the columns, as one array.

    An expression for each column would add up to a method too long for the
    JVM to compile, which then runs many times slower.
    """
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_position(F.col(names), c).cast("int"))
    texts = F.transform(places, lambda place: F.when(place > 0, F.try_element_at(F.col(fields), place)))
    return F.transform(texts, null_if_missing)


def with_fields(lines: DataFrame, columns: Sequence[str], prefix: str = "_f_") -> DataFrame:
    """Add the named fields as columns ``<prefix><name>``.

    Later steps refer to these columns instead of repeating the lookup, so
    every field is extracted once per line.
    """
    return (lines.withColumn("_fields", field_values(columns))
            .withColumns({f"{prefix}{c}": F.col("_fields")[i] for i, c in enumerate(columns)}).drop("_fields"))


def long_fields(lines: DataFrame) -> DataFrame:
    """One row per data line and header position (1 first) with the field value."""
    exploded = lines.select("upload_id", "line_no", "fields", F.posexplode("names").alias("pos0", "column_name"))
    value = null_if_missing(F.try_element_at(F.col("fields"), (F.col("pos0") + 1).cast("int")))
    return exploded.select("upload_id", "line_no", (F.col("pos0") + 1).cast("int").alias("position"),
                           "column_name", value.alias("value"))
