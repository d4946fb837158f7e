"""Shared DataFrame helpers of the corpus operators.

Documents are identified by their id together with a hash of their text, so
repeated ids with different texts stay apart and a missing id is a value like
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def saved(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back, which cuts its lineage.

    Rows are kept apart by the columns ``folders``, which come last in ``df``.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``version`` (hash of the text) and ``text`` (missing read as empty) of every row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` and ``version`` under which missing ids equal each other."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["version"] == right["version"])
