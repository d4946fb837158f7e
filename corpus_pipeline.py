"""From raw documents to a training mixture, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all documents that the
stage before it kept.  ``root`` holds the ``labels`` and ``benchmark`` tables.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_dedup, mixing, near_dedup, quality_model
from tillroll.llm.frames import documents, saved


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` less those that ``found`` names by ``doc_id`` and ``version``."""
    named = found.select(F.col("doc_id").alias("found_id"), "version").distinct()
    row = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    same = row["row.doc_id"].eqNullSafe(named["found_id"]) & (row["version"] == named["version"])
    return row.join(named, same, "left_anti").select("row.*")


def _once(docs: DataFrame) -> DataFrame:
    """One row for every id and text."""
    return docs.dropDuplicates(["doc_id", "text"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = quality_model.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    row = docs.select(F.struct("*").alias("row"), "text")
    return quality_model.with_scores(row, model).where("score >= 0.5").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = line_dedup.without_repeated_lines(docs)
    cut = cut.where((F.col("n_removed_lines") == 0) | F.col("row.text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.char_length("row.text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("row", F.when(F.col("n_removed_lines") == 0, F.col("row")).otherwise(F.col("row").withField("n_chars", length)))
    return cut.select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every near-duplicate class, and all documents without words.

    Rows that repeat each other are one document.
    """
    docs = saved(_once(docs), "distinct-documents")
    classes = saved(near_dedup.near_duplicates(docs).where("class IS NOT NULL"), "near-duplicates")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "version")
    first = classes.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return _without(docs, classes.join(first, "class").where(place > F.col("first")))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark, also with some words changed."""
    return _without(docs, decontamination.find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights, as far as half of all words stay."""
    return mixing.mixed_documents(docs, keep=0.5).select("row.*", F.col("labels.topic").alias("mixture_topic"), F.col("probability").alias("mixture_probability"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
