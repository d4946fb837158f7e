"""Cleaning raw uploads into sale rows.

Every statistic is per upload and is taken over all of the upload's data
lines, before duplicates and dateless lines are removed.  The steps, in
order: names normalised (``dt`` means ``date``), dates parsed and filled
down, numbers coerced, outliers outside the quartile fences replaced by
the inlier median, gaps filled with the repaired mean, numbers rounded,
text tidied, identical lines dropped, dateless lines set aside.

Scale notes.  Per-upload statistics are grouped aggregates with map-side
partial stages, joined back on ``upload_id`` (one small row per upload).
The date fill runs in fixed-size blocks of lines, carrying each block's
last date forward through a small per-block table, so a very large upload
is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_sale_date
from tillroll.session import checkpointed, saved
from tillroll.functions.money import round_half_even
from tillroll.functions.text import NUMBER_PATTERN, clean_text, is_number, title_case, to_number, trim_ws
from tillroll.sources.uploads import (
    DATE,
    HOURS_COLUMNS,
    data_lines,
    field,
    field_values,
    headers,
    lines_with_texts,
    long_fields,
    with_fields,
    written_fields,
)

# Measure columns whose outliers are repaired and gaps imputed.
REPAIR_COLUMNS = ["sale_amount", "quantity", "discount", "precpt", "avg_temperature"]
# Columns kept as the field's number without repair.
ID_COLUMNS = ["product_id", "store_id", "city_id"]
READ_IDS = [f"{c}__read" for c in ID_COLUMNS]
FLAG_COLUMNS = ["holiday_flag"]
TEXT_COLUMNS = ["city"]
NUMBER_COLUMNS = [*REPAIR_COLUMNS, *ID_COLUMNS, *FLAG_COLUMNS]
KNOWN_COLUMNS = [*NUMBER_COLUMNS, DATE, *TEXT_COLUMNS, *HOURS_COLUMNS]
IQR_FACTOR = 1.5
FILL_BLOCK_LINES = 1 << 16

OK, REJECTED = "ok", "rejected"
TOO_LONG = "line longer than header"
NO_DATE = "no date column"

CLEANED_COLUMNS = ["upload_id", "source_file", "line_no", "date", "dt", "product_id", "store_id", "city_id",
                   "city", "sale_amount", "quantity", "discount", "holiday_flag", "precpt", "avg_temperature"]


# ---------------------------------------------------------------- uploads


def upload_status(raw: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per upload: 'ok', or 'rejected' with the reason, and the number of data lines.

    ``lines`` are its data lines where they are read already (``line_values``), so the text is not split again.
    """
    if lines is None:
        n_fields = F.size(written_fields(F.col("line")))
        lines = raw.where(F.col("line_no") >= 1).select("upload_id", n_fields.alias("n_fields"))
    lines = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("data_lines"), F.max("n_fields").alias("widest"))
    files = raw.where(F.col("line_no") == 0).select("upload_id", "source_file")
    h = headers(raw).join(files, "upload_id")
    j = h.join(lines, "upload_id", "left")
    too_long = F.coalesce(F.col("widest"), F.lit(0)) > F.size("names")
    no_date = ~F.array_contains("names", DATE)
    reason = F.when(too_long, F.lit(TOO_LONG)).when(no_date, F.lit(NO_DATE))
    return j.select("upload_id", "source_file",
                    F.when(reason.isNull(), F.lit(OK)).otherwise(F.lit(REJECTED)).alias("status"),
                    reason.alias("reason"),
                    F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"))


def latest_uploads(raw: DataFrame) -> DataFrame:
    """Per file name, the upload that counts: latest arrival, then greater id."""
    ups = raw.select("source_file", "upload_id", "received_at").distinct()
    return ups.groupBy("source_file").agg(
        F.max(F.struct("received_at", "upload_id"))["upload_id"].alias("kept_upload_id"),
        F.count_distinct("upload_id").alias("uploads"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def header_columns(raw: DataFrame) -> DataFrame:
    """One row per upload and header position (1 first): raw and normalised name."""
    h = headers(raw)
    return h.select("upload_id", F.posexplode(F.arrays_zip("raw_names", "names")).alias("pos0", "n")).select(
        "upload_id", (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("n.raw_names").alias("raw_name"), F.col("n.names").alias("column_name"))


def header_variants(raw: DataFrame) -> DataFrame:
    """Distinct normalised headers (names in file order, comma-joined) and how many uploads share each."""
    return (headers(raw).select(F.array_join("names", ",").alias("header"), "upload_id")
            .groupBy("header").agg(F.count_distinct("upload_id").alias("uploads")))


def column_kinds(raw: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per upload and column: 'number' when every present value is a number, else 'text'.

    ``lines`` are the split data lines of ``raw`` where they are at hand.
    """
    vals = long_fields(data_lines(raw) if lines is None else lines)
    stats = vals.groupBy("upload_id", "column_name").agg(
        F.count("value").alias("present"),
        F.count(F.when(F.col("value").isNotNull() & ~is_number(F.col("value")), F.lit(1))).alias("texts"))
    # Header-only uploads still have columns; they hold no values, so they are numbers.
    cols = header_columns(raw).select("upload_id", "column_name").distinct()
    j = cols.join(stats, ["upload_id", "column_name"], "left")
    return j.select("upload_id", "column_name",
                    F.when(F.coalesce("texts", F.lit(0)) == 0, F.lit("number")).otherwise(F.lit("text")).alias("kind"),
                    F.coalesce("present", F.lit(0)).cast("long").alias("present"))


# ---------------------------------------------------------------- dates


def sale_dates(lines: DataFrame) -> DataFrame:
    """Data lines of uploads with a date column: the raw date text and its parse."""
    return _with_dates(lines.where(F.array_contains("names", DATE)))


def _with_dates(lines: DataFrame) -> DataFrame:
    return lines.withColumn("raw", field(DATE)).withColumn("parsed", parse_sale_date(F.col("raw")))


def in_blocks(lines: DataFrame, block_lines: int = FILL_BLOCK_LINES) -> DataFrame:
    """Lines dealt to tasks by upload and ``block`` of consecutive lines, so that no task gets a whole large upload."""
    block = F.floor(F.col("line_no") / F.lit(block_lines)).cast("long")
    return lines.withColumn("block", block).repartition("upload_id", "block")


def fill_within(lines: DataFrame, value: str) -> DataFrame:
    """Add ``last_here``: ``value`` or, when null, the last one above it in its ``block``."""
    above = Window.partitionBy("upload_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn("last_here", F.last(value, ignorenulls=True).over(above))


def fill_across(lines: DataFrame, out: str) -> DataFrame:
    """Turn ``last_here`` into ``out``: lines that open a block without a value take the last one of earlier blocks.

    Blocks are joined through a table of one row per block.
    """
    last_of_block = lines.groupBy("upload_id", "block").agg(F.max_by("last_here", "line_no").alias("last"))
    before = Window.partitionBy("upload_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_block.select("upload_id", "block", F.last("last", ignorenulls=True).over(before).alias("carry"))
    return (lines.join(carry, ["upload_id", "block"], "left").withColumn(out, F.coalesce("last_here", "carry"))
            .drop("block", "last_here", "carry"))


def filled_dates(lines: DataFrame) -> DataFrame:
    """Parsed dates filled down within each upload; ``filled`` marks borrowed dates."""
    d = fill_across(fill_within(in_blocks(sale_dates(lines)), "parsed"), "date")
    return d.withColumn("filled", F.col("parsed").isNull() & F.col("date").isNotNull())


# ---------------------------------------------------------------- numbers


def finite_number(value: Column) -> Column:
    """The text as a double; null for junk and for numbers beyond a double."""
    text = trim_ws(value)
    number = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def numbers(lines: DataFrame, columns: list[str] = REPAIR_COLUMNS) -> DataFrame:
    """Add each column as a double: the field's number, or null for junk, absence or short lines.

    A number too large for a double is junk, as it would make every quartile infinite.

    The numbers are read in one array, like the fields (``field_values``).
    """
    return _with_numbers(lines, field_values(columns), columns)


def _with_numbers(lines: DataFrame, texts: Column, columns: Sequence[str]) -> DataFrame:
    # Where all texts are made of a number's characters, a cast takes exactly the plain numbers.  Most lines
    # are like that, and looking at each text by itself takes longer than reading it.
    plain = F.array_join(texts, ",").rlike(r"^[-+.,eE0-9]*\z")
    read = F.when(plain, texts.try_cast("array<double>")).otherwise(F.transform(texts, to_number))
    finite = F.transform(read, lambda number: F.when(F.abs(number) < F.lit(float("inf")), number))
    return (lines.withColumn("_numbers", finite).withColumns({c: F.col("_numbers")[i] for i, c in enumerate(columns)})
            .drop("_numbers"))


STATISTICS_KEY = ["upload_id", "column_name"]


def value_rows(nums: DataFrame, columns: list[str] = REPAIR_COLUMNS) -> DataFrame:
    """One row per line and present number: ``upload_id, column_name, value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return nums.select("upload_id", F.inline(pairs)).where(F.col("value").isNotNull())


def value_counts(values: DataFrame) -> DataFrame:
    """The distinct values of every upload and column, with their number ``n``."""
    return values.groupBy(*STATISTICS_KEY, "value").agg(F.count(F.lit(1)).alias("n"))


def with_fences(quartiles: DataFrame, k: float = IQR_FACTOR) -> DataFrame:
    spread = F.lit(k) * (F.col("p75") - F.col("p25"))
    return quartiles.withColumns({"low": F.col("p25") - spread, "high": F.col("p75") + spread})


def _outlier(value: Column, low: Column, high: Column) -> Column:
    return F.coalesce((value < low) | (value > high), F.lit(False))


def _quantile(q: float, last: Column, total: Column, group: WindowSpec) -> Column:
    """The value at ``q`` of ``total`` sorted values, interpolated linearly between two ranks.

    ``last`` is the rank of the last copy of each value, from 0.
    """
    place = F.lit(q) * (total - 1)
    below, above = (F.min(F.when(last >= rank, F.col("value"))).over(group) for rank in (F.floor(place), F.ceil(place)))
    return F.when(below == above, below).otherwise((F.ceil(place) - place) * below + (place - F.floor(place)) * above)


def statistics(counts: DataFrame) -> DataFrame:
    """What repair needs to know of every upload and column, from its value counts.

    ``present, p25, p75, low, high``, the number of ``outliers``, the exact
    ``median`` of all others and the ``mean`` once outliers are replaced.

    Quantiles are selected by rank from the sorted counts, in one shuffle.
    Spark spills the sort and the windows, so memory does not grow with an
    upload.
    """
    group = Window.partitionBy(*STATISTICS_KEY)
    up_to = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    value, n, inner = F.col("value"), F.col("n"), F.col("inner")
    ranked = counts.withColumns({"last": F.sum(n).over(up_to) - 1, "present": F.sum(n).over(group)})
    fenced = with_fences(ranked.withColumns(
        {name: _quantile(q, F.col("last"), F.col("present"), group) for name, q in (("p25", 0.25), ("p75", 0.75))}))
    judged = fenced.withColumn("inner", F.when(_outlier(value, F.col("low"), F.col("high")), F.lit(0)).otherwise(n))
    # Sums do not depend on the order of rows as long as all values fit a decimal.
    exact = F.try_multiply(value.try_cast("decimal(27,12)"), inner.cast("decimal(10,0)"))
    judged = judged.withColumns({
        "inner_last": F.sum(inner).over(up_to) - 1, "inliers": F.sum(inner).over(group), "total": F.sum(value * inner).over(group),
        "exact_total": F.when(F.count(exact).over(group) == F.count(value).over(group), F.try_sum(exact).over(group))})
    found = judged.withColumn("median", _quantile(0.5, F.col("inner_last"), F.col("inliers"), group))
    outliers = F.col("present") - F.col("inliers")
    total = F.coalesce(F.col("exact_total").cast("double"), "total") + outliers.cast("double") * F.coalesce("median", F.lit(0.0))
    return found.where(F.col("last") == F.col("present") - 1).select(
        *STATISTICS_KEY, "present", "p25", "p75", "low", "high", outliers.alias("outliers"), "median", (total / F.col("present")).alias("mean"))


def fence_report(raw: DataFrame, columns: list[str] = REPAIR_COLUMNS, approx_accuracy: int | None = None) -> DataFrame:
    """One row per upload and repair column it has: count, quartiles, fences, outliers.

    Uploads without data lines still get their rows, with count 0.  With
    ``approx_accuracy`` quartiles come from sketches whose rank error is at
    most 1/accuracy of the count.
    """
    values = value_rows(numbers(data_lines(raw), columns), columns)
    if approx_accuracy:
        quartiles = values.groupBy(*STATISTICS_KEY).agg(
            F.count("value").alias("present"), F.percentile_approx("value", [0.25, 0.75], approx_accuracy).alias("q"))
        fenced = with_fences(quartiles.select(*STATISTICS_KEY, "present", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p75")))
        outside = values.join(fenced, STATISTICS_KEY).groupBy(*STATISTICS_KEY).agg(
            F.count_if(_outlier(F.col("value"), F.col("low"), F.col("high"))).alias("outliers"))
        found = fenced.join(outside, STATISTICS_KEY)
    else:
        found = statistics(value_counts(values))
    held = headers(raw).select("upload_id", F.explode(F.array_distinct("names")).alias("column_name"))
    zero = F.lit(0).cast("long")
    return held.where(F.col("column_name").isin(columns)).join(found, STATISTICS_KEY, "left").select(
        *STATISTICS_KEY, F.coalesce("present", zero).alias("present"), "p25", "p75", "low", "high",
        F.coalesce("outliers", zero).alias("outliers"))


def repaired_value(value: Column, found: Column, scale: int = 2) -> Column:
    """``value, was_outlier, was_imputed`` of a number, given the statistics of its upload and column.

    Outliers become the median of the others, gaps the mean, and every value is rounded.
    """
    outlier = _outlier(value, found["low"], found["high"])
    filled = F.coalesce(F.when(outlier, found["median"]).otherwise(value), found["mean"])
    return F.struct(round_half_even(filled, scale).alias("value"), outlier.alias("was_outlier"),
                    (value.isNull() & found["mean"].isNotNull()).alias("was_imputed"))


def repair(lines: DataFrame, found: DataFrame, columns: list[str] = REPAIR_COLUMNS, scale: int = 2) -> DataFrame:
    """Repair ``columns`` by the ``statistics`` of their uploads.

    Adds ``<c>__was_outlier`` and ``<c>__was_imputed`` next to each repaired column.
    """
    kept = F.struct("low", "high", "median", "mean")
    per_upload = found.groupBy("upload_id").agg(
        *[F.max(F.when(F.col("column_name") == c, kept)).alias(f"{c}__statistics") for c in columns])
    repaired = lines.join(per_upload, "upload_id", "left").withColumns(
        {f"{c}__repaired": repaired_value(F.col(c), F.col(f"{c}__statistics"), scale) for c in columns})
    out = {}
    for c in columns:
        out |= {c: F.col(f"{c}__repaired.value"), f"{c}__was_outlier": F.col(f"{c}__repaired.was_outlier"),
                f"{c}__was_imputed": F.col(f"{c}__repaired.was_imputed")}
    return repaired.withColumns(out).drop(*[f"{c}__{s}" for c in columns for s in ("statistics", "repaired")])


def repaired_long(rep: DataFrame, columns: list[str] = REPAIR_COLUMNS) -> DataFrame:
    """One row per data line and repair column the upload has."""
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                              F.col(f"{c}__was_outlier").alias("was_outlier"),
                              F.col(f"{c}__was_imputed").alias("was_imputed")) for c in columns])
    out = rep.select("upload_id", "line_no", "names", F.explode(rows).alias("r"))
    return out.where(F.array_contains("names", F.col("r.column_name"))).select("upload_id", "line_no", "r.*")


def value_quality(raw: DataFrame) -> DataFrame:
    """Per upload and header column: missing, junk, outlying and imputed values.

    All uploads count, rejected and superseded ones too; one without data
    lines gets zeros.  Junk is a value that its column cannot use: an
    unreadable date, or text (or a number beyond a double) where a number
    is due.  A date counts as imputed when it is taken from a line above.
    """
    lines = checkpointed(data_lines(raw))
    value = F.col("value")
    usable = (F.when(F.col("column_name") == DATE, parse_sale_date(value).isNotNull())
              .when(F.col("column_name").isin(*REPAIR_COLUMNS, *FLAG_COLUMNS, *ID_COLUMNS), finite_number(value).isNotNull())
              .otherwise(F.lit(True)))
    fields = long_fields(lines).groupBy("upload_id", "column_name").agg(
        F.count_if(value.isNull()).alias("missing"), F.count_if(value.isNotNull() & ~usable).alias("junk"))
    nums = numbers(lines)
    repaired = repair(nums, statistics(value_counts(value_rows(nums)))).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        *[F.count_if(f"{c}__was_{what}").alias(f"{c}__{what}") for c in REPAIR_COLUMNS for what in ("outlier", "imputed")])
    repairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__outlier").alias("outliers"),
                                 F.col(f"{c}__imputed").alias("imputed")) for c in REPAIR_COLUMNS])
    borrowed = filled_dates(lines).groupBy("upload_id").agg(F.count_if("filled").alias("imputed")).select(
        "upload_id", F.lit(DATE).alias("column_name"), F.lit(0).cast("long").alias("outliers"), "imputed")
    changed = repaired.select("upload_id", F.inline(repairs)).unionByName(borrowed)
    files = raw.where(F.col("line_no") == 0).select("upload_id", "source_file")
    columns = header_columns(raw).select("upload_id", "column_name").distinct().join(files, "upload_id")
    key = ["upload_id", "column_name"]
    return (columns.join(repaired.select("upload_id", "data_lines"), "upload_id", "left")
            .join(fields, key, "left").join(changed, key, "left").fillna(0)
            .select(*key, "source_file", "data_lines", "missing", "junk", "outliers", "imputed"))


# ---------------------------------------------------------------- text


def text_values(raw: DataFrame) -> DataFrame:
    """Tidied values of every text column (per the upload's column kinds), date excluded."""
    kinds = column_kinds(raw).where((F.col("kind") == "text") & (F.col("column_name") != DATE))
    vals = long_fields(data_lines(raw))
    j = vals.join(kinds.select("upload_id", "column_name"), ["upload_id", "column_name"], "left_semi")
    return j.select("upload_id", "line_no", "column_name", clean_text(F.col("value")).alias("value"))


# ---------------------------------------------------------------- assembly


def line_values(raw: DataFrame, checkpoint: bool = False) -> DataFrame:
    """All data lines with what cleaning takes from their text: dates, numbers, texts, and ``n_fields``.

    This is the only step that works on the text.  With ``checkpoint`` its
    result is saved once, and upload status, date fill, statistics and
    repair all start from there.
    """
    lines = lines_with_texts(in_blocks(raw), headers(raw), KNOWN_COLUMNS)
    at = {c: i for i, c in enumerate(KNOWN_COLUMNS)}
    dates = lines.withColumn("raw", F.col("texts")[at[DATE]]).withColumn("parsed", parse_sale_date("raw"))
    plain = _with_numbers(fill_within(dates, "parsed"), F.slice("texts", 1, len(NUMBER_COLUMNS)), NUMBER_COLUMNS)
    # An id is a whole number; duplicates are judged on the number as read.
    ids = {f"{c}__read": F.col(c) for c in ID_COLUMNS}
    ids |= {c: F.when(F.col(c) == F.rint(c), F.col(c).try_cast("long")) for c in ID_COLUMNS}
    tidy = {c: F.when(F.col("places")[at[c]] >= 0, clean_text(F.col("texts")[at[c]])) for c in [*TEXT_COLUMNS, *HOURS_COLUMNS]}
    values = plain.withColumns(ids).withColumns(tidy).withColumn("city", title_case(F.col("city"))).drop("texts", "places")
    return saved(values, "line-values") if checkpoint else values


def dated(values: DataFrame) -> DataFrame:
    """``line_values`` with ``date``, filled down within each upload, and its day ``dt``."""
    return fill_across(values, "date").withColumn("dt", F.to_date("date"))


def cleaned_lines(values: DataFrame, scale: int = 2) -> DataFrame:
    """``line_values`` with every cleaning step applied, before duplicates and
    dateless lines are dropped (the hourly columns still present)."""
    return repair(dated(values), statistics(value_counts(value_rows(values))), scale=scale)


def first_copies(cleaned: DataFrame, further: Sequence[str] = (), totals: Sequence[Column] = ()) -> DataFrame:
    """Keep the first line (least line_no) of each set of identical cleaned lines of an upload.

    A grouped aggregate on all cleaned values: repeated lines collapse
    map-side, so even an upload made of copies moves little data.
    ``further`` names more columns that have to be equal; ``totals`` are
    aggregates over all lines of a set.
    """
    keys = ["upload_id", "source_file", "date", "dt", *ID_COLUMNS, *READ_IDS, "city", *REPAIR_COLUMNS, *FLAG_COLUMNS,
            *HOURS_COLUMNS, *further]
    return cleaned.groupBy(*keys).agg(F.min("line_no").alias("line_no"), *totals)


def duplicate_marks(cleaned: DataFrame) -> DataFrame:
    """Per data line, the first line of its upload with the same cleaned values (nulls equal).

    The first lines come from a grouped aggregate and are joined back, so an
    upload made of copies is a skewed join side, which Spark splits.  The
    join sorts by a hash of the values, which is much quicker to compare than
    the values themselves; these decide which lines match.
    """
    values = F.struct("upload_id", "date", *READ_IDS, "city", *REPAIR_COLUMNS, *FLAG_COLUMNS, *HOURS_COLUMNS)
    lines = cleaned.select("upload_id", "line_no", values.alias("values"))
    first = lines.groupBy(F.col("values").alias("first_values")).agg(F.min("line_no").alias("first_line_no"))
    lines = lines.withColumn("hash", F.xxhash64("values"))
    first = first.withColumn("first_hash", F.xxhash64("first_values"))
    same = (F.col("hash") == F.col("first_hash")) & (F.col("values") == F.col("first_values"))
    return lines.join(first, same).select(
        "upload_id", "line_no", "first_line_no", (F.col("line_no") == F.col("first_line_no")).alias("kept"))


def further_values(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned values of all columns that cleaning has no rule of its own for.

    One row per data line that has any: ``other``, a list of ``name, number,
    text`` ordered by name.  Numeric columns are repaired like the measures,
    text is tidied.  ``lines`` are the split data lines of ``raw``.
    """
    kinds = column_kinds(raw, lines).where(~F.col("column_name").isin(KNOWN_COLUMNS)).select(*STATISTICS_KEY, "kind")
    values = long_fields(lines).join(kinds, STATISTICS_KEY)
    nums = values.where("kind = 'number'").select(*STATISTICS_KEY, "line_no", finite_number(F.col("value")).alias("value"))
    found = statistics(value_counts(nums.where("value IS NOT NULL"))).select(
        *STATISTICS_KEY, F.struct("low", "high", "median", "mean").alias("found"))
    name = F.col("column_name").alias("name")
    repaired = nums.join(found, STATISTICS_KEY, "left").select(
        "upload_id", "line_no", name, repaired_value(F.col("value"), F.col("found"))["value"].alias("number"),
        F.lit(None).cast("string").alias("text"))
    texts = values.where("kind = 'text'").select(
        "upload_id", "line_no", name, F.lit(None).cast("double").alias("number"), clean_text(F.col("value")).alias("text"))
    return repaired.unionByName(texts).groupBy("upload_id", "line_no").agg(
        F.sort_array(F.collect_list(F.struct("name", "number", "text"))).alias("other"))


def clean(raw: DataFrame, scale: int = 2, checkpoint: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean the latest upload of every file.

    Returns ``(rows, status, rejects)``: cleaned sale rows, the status of
    every upload, and the dateless lines of accepted uploads.  With
    ``checkpoint`` the values of all lines are saved to the checkpoint folder
    once, so all outputs read that copy and a lost executor does not split
    the text again.
    """
    values = line_values(raw, checkpoint)
    status = upload_status(raw, values)
    kept = latest_uploads(raw).select(F.col("kept_upload_id").alias("upload_id"))
    ok = status.where(F.col("status") == OK).select("upload_id")
    lines = values.join(ok.join(kept, "upload_id", "left_semi"), "upload_id", "left_semi")
    rows = first_copies(cleaned_lines(lines, scale)).where(F.col("date").isNotNull()).select(*CLEANED_COLUMNS)
    rejects = dated(lines).where(F.col("date").isNull()).select("upload_id", "source_file", "line_no",
                                                                F.col("raw").alias("raw_date"))
    return rows, status, rejects
