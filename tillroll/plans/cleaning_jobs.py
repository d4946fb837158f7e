"""Upload cleaning jobs over ``raw_upload_lines`` (and the current ``cleaned_sales``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType, TimestampNTZType

from tillroll.functions.text import title_case
from tillroll.operators import cleaning
from tillroll.operators.cleaning import OK, REPAIR_COLUMNS
from tillroll.operators.periods import restated
from tillroll.session import checkpointed, fresh_dir
from tillroll.sinks import file_table
from tillroll.sinks import sales_table as sink
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import HOURS_COLUMNS, data_lines, headers, long_fields

RAW = "raw_upload_lines"


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW)


def _ok_lines(raw: DataFrame) -> DataFrame:
    ok = cleaning.upload_status(raw).where(F.col("status") == OK).select("upload_id")
    return data_lines(raw).join(ok, "upload_id", "left_semi")


def _cleaned_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned lines of all accepted uploads, and the status of every upload."""
    values = cleaning.line_values(raw, checkpoint=True)
    status = cleaning.upload_status(raw, values)
    ok = status.where(F.col("status") == OK).select("upload_id")
    return cleaning.cleaned_lines(values.join(ok, "upload_id", "left_semi")), status


def parse_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line's fields by header position, missing tokens as null."""
    return long_fields(data_lines(raw_lines(spark, root)))


def upload_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each upload can be cleaned, with the reason when it cannot."""
    return cleaning.upload_status(raw_lines(spark, root))


def normalize_upload_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each upload's header names as written and normalised."""
    return cleaning.header_columns(raw_lines(spark, root))


def upload_header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised headers and how many uploads use each."""
    return cleaning.header_variants(raw_lines(spark, root))


def infer_upload_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Numeric or text kind of every column of every upload."""
    return cleaning.column_kinds(raw_lines(spark, root))


def parse_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """The raw date text of every data line and its parsed timestamp."""
    d = cleaning.sale_dates(data_lines(raw_lines(spark, root)))
    return d.select("upload_id", "line_no", "raw", "parsed")


def forward_fill_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every dated upload's lines with missing dates filled from the nearest line above."""
    d = cleaning.filled_dates(data_lines(raw_lines(spark, root)))
    return d.select("upload_id", "line_no", "date", "filled")


def coerce_sale_numbers(spark: SparkSession, root: str) -> DataFrame:
    """sale_amount and quantity of every data line as numbers, junk as null."""
    n = cleaning.numbers(data_lines(raw_lines(spark, root)), ["sale_amount", "quantity"])
    return n.select("upload_id", "line_no", "sale_amount", "quantity")


def outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartile fences and outlier counts per upload and measure column."""
    return cleaning.fence_report(raw_lines(spark, root))


# percentile_approx accuracy: rank error at most count/accuracy, well inside 1%.
APPROX_ACCURACY = 10_000


def outlier_fences_approx(spark: SparkSession, root: str) -> DataFrame:
    """Quartile fences from bounded-memory quantile sketches, for very large uploads."""
    return cleaning.fence_report(raw_lines(spark, root), approx_accuracy=APPROX_ACCURACY)


def repair_numeric_values(spark: SparkSession, root: str) -> DataFrame:
    """Every measure value after outlier replacement, mean imputation and rounding."""
    nums = cleaning.numbers(data_lines(raw_lines(spark, root)))
    found = cleaning.statistics(cleaning.value_counts(cleaning.value_rows(nums)))
    return cleaning.repaired_long(cleaning.repair(nums, found))


def clean_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Every text value trimmed, missing as 'unknown', lower-cased."""
    return cleaning.text_values(raw_lines(spark, root))


def title_case_cities(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned city of every line, title-cased."""
    t = cleaning.text_values(raw_lines(spark, root)).where(F.col("column_name") == "city")
    return t.select("upload_id", "line_no", title_case(F.col("value")).alias("city"))


def drop_duplicate_upload_rows(spark: SparkSession, root: str) -> DataFrame:
    """For each line of an accepted upload, the first identical cleaned line and whether it is kept."""
    cleaned, _ = _cleaned_lines(raw_lines(spark, root))
    return cleaning.duplicate_marks(cleaned)


def rejected_dateless_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines of accepted uploads that no date can be given to."""
    d = cleaning.filled_dates(_ok_lines(raw_lines(spark, root)))
    return d.where(F.col("date").isNull()).select("upload_id", "source_file", "line_no",
                                                  F.col("raw").alias("raw_date"))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: lines read, duplicates and dateless lines dropped, rows written, values repaired."""
    cleaned, status = _cleaned_lines(raw_lines(spark, root))
    outliers = sum(F.col(f"{c}__was_outlier").cast("int") for c in REPAIR_COLUMNS)
    imputed = sum(F.col(f"{c}__was_imputed").cast("int") for c in REPAIR_COLUMNS)
    # The repairs are counted along with the copies, so the lines are cleaned only once.
    kept = cleaning.first_copies(cleaned, totals=[
        F.count(F.lit(1)).alias("lines"), F.sum(outliers).alias("outliers"), F.sum(imputed).alias("imputed")])
    counts = kept.groupBy("upload_id").agg(
        *[F.sum(c).alias(c) for c in ("lines", "outliers", "imputed")],
        F.count_if(F.col("date").isNull()).alias("dateless_lines"), F.count("date").alias("rows_written"),
    ).withColumn("duplicate_lines", F.col("lines") - F.col("dateless_lines") - F.col("rows_written"))
    j = status.join(counts, "upload_id", "left")
    zero = F.lit(0).cast("long")
    return j.select("upload_id", "status", "data_lines",
                    *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                      for c in ["duplicate_lines", "dateless_lines", "rows_written", "outliers", "imputed"]])


def upload_value_quality(spark: SparkSession, root: str) -> DataFrame:
    """How many values of every upload column are missing, junk, outlying or imputed."""
    return cleaning.value_quality(raw_lines(spark, root))


def latest_upload_per_file(spark: SparkSession, root: str) -> DataFrame:
    """For each file name, the upload that counts and its arrival history."""
    return cleaning.latest_uploads(raw_lines(spark, root))


def clean_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Clean the latest upload of every file into the day-partitioned sales table.

    Writes the table (partitioned by ``dt``, each file's rows replaced as a
    whole), the status of every upload and the quarantined dateless lines
    under a fresh folder of the work root, and returns the written rows.
    """
    out = fresh_dir(spark, "clean-uploads")
    return sink.clean_and_write(raw_lines(spark, root), out)


def load_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """Load whole CSV files into a registered sales table that keeps all their columns.

    Returns the table's rows; columns beyond those of cleaned sales are gathered in ``other``.
    """
    out = fresh_dir(spark, "csv-folder")
    name = out.rsplit("/", 1)[-1].replace("-", "_")
    return file_table.with_other(file_table.load_files(read_table(spark, root, "upload_files"), out, name))


def replace_recleaned_files(spark: SparkSession, root: str) -> DataFrame:
    """The sales table with only the latest cleaning run of every file."""
    return sink.latest_runs(read_table(spark, root, "cleaned_sales"))


def repair_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """The sales table written anew: rows under their real day, outdated cleaning runs dropped, few files a day."""
    path = fresh_dir(spark, "repaired-sales")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    return sink.repair_table(read_table(spark, root, "cleaned_sales"), path, f"current_{name}")


def _merged_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales table with the uploads merged in; the merge time is the arrival time of the last upload."""
    raw = raw_lines(spark, root)
    return sink.merged(read_table(spark, root, "cleaned_sales"), raw, raw.agg(F.max("received_at")).first()[0])


def merge_cleaned_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Write a new sales table in which the cleaned latest uploads replace the rows of their files."""
    table = fresh_dir(spark, "sales-table")
    sink.write_table(_merged_sales(spark, root), table)
    return sink.read_sales_table(spark, table)


def restated_periods(spark: SparkSession, root: str) -> DataFrame:
    """Period reports whose rows or total change once the uploads are merged into the sales table."""
    return restated(read_table(spark, root, "cleaned_sales"), _merged_sales(spark, root))


def sales_table_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the sales table and their kinds, from every accepted upload.

    The uploads are cleaned into a registered table first, which gets every
    column found, so SQL sees all columns and days at once.
    """
    raw = raw_lines(spark, root)
    out = fresh_dir(spark, "sales-columns")
    days = [row["dt"] for row in sink.clean_and_write(raw, out).select("dt").distinct().collect()]
    # The status was written along with the rows; working it out again would split all lines once more.
    found = checkpointed(_column_kinds(raw, spark.read.parquet(f"{out}/upload_status")))
    types = {"number": DoubleType(), "text": StringType(), "timestamp": TimestampNTZType()}
    schema = StructType.fromDDL(sink.CLEANED_SCHEMA)
    for name, kind, _ in found.collect():
        if name and name not in schema.names:
            schema = schema.add(name, types[kind])
    sink.register_table(spark, out.rsplit("/", 1)[-1].replace("-", "_"), f"{out}/sales", schema, days)
    return found


def _column_kinds(raw: DataFrame, status: DataFrame) -> DataFrame:
    ok = status.where(F.col("status") == OK).select("upload_id")
    kinds = cleaning.column_kinds(raw).join(ok, "upload_id", "left_semi")
    kinds = kinds.where(~F.col("column_name").isin(*HOURS_COLUMNS)).select("upload_id", "column_name", "kind")
    agg = kinds.groupBy("column_name").agg(
        F.count_distinct("upload_id").alias("uploads"),
        F.count(F.when(F.col("kind") != "number", F.lit(1))).alias("texts"))
    kind = (F.when(F.col("column_name") == "date", F.lit("timestamp"))
            .when(F.col("texts") == 0, F.lit("number")).otherwise(F.lit("text")))
    return agg.select("column_name", kind.alias("kind"), "uploads")


