"""Removal of passages that repeat line by line across a corpus.

Overlapping windows of three consecutive lines are compared by hash over all
documents.  Where a window occurs more than once its first occurrence stays,
and every later one has all its lines removed; overlapping windows merge.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import documents, keyed_texts, same_document

BLANKS = " \t\r\x0b\f"


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """One row per window: two hashes of its lines, its document and its first and last line number.

    Lines without text do not count, and blanks around a line do not matter.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(F.btrim(line, F.lit(BLANKS)).alias("line"), i.alias("at")))
    filled = docs.select("doc_id", "version", F.filter(lines, lambda x: x["line"] != "").alias("lines"))

    def window(first: Column) -> Column:
        last = F.least(first + size - 1, F.size("lines") - 1)
        members = F.transform(F.slice("lines", first + 1, size), lambda x: x["line"])
        return F.struct(
            F.xxhash64(members).alias("key"),
            F.xxhash64(F.lit(size), members).alias("key2"),
            F.get("lines", first)["at"].alias("first"),
            F.get("lines", last)["at"].alias("last"),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - size, F.lit(0)))
    return filled.where(F.size("lines") > 0).select("doc_id", "version", F.inline(F.transform(starts, window)))


def repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """``lines`` (numbers from 0) to remove from each document, keyed by ``doc_id`` and ``version``.

    Documents are ordered by id, then by text hash; those without an id come last.
    """
    windows = _windows(docs, size)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "first")
    earliest = (
        windows.groupBy("key", "key2").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    later = windows.join(earliest, ["key", "key2"]).where(place > F.col("earliest"))
    return later.groupBy("doc_id", "version").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("lines")
    )


def without_repeated_lines(docs: DataFrame, size: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with later occurrences of repeated lines taken out of ``text_col``.

    Each result holds the changed ``row`` and ``n_removed_lines``; all other
    columns of the row stay as they are.  A document of fewer than ``size``
    lines with text counts as one window, so it goes only as a whole.  Rows
    that repeat an id and its text are treated alike, none as a repetition of
    the other.  Missing and empty texts are unchanged.
    """
    row = docs.select(F.struct("*").alias("row"))
    version = F.xxhash64(F.coalesce(f"row.{text_col}", F.lit("")))
    keyed = row.select("row", F.col("row.doc_id").alias("doc_id"), version.alias("version"))
    removed = repeated_lines(keyed_texts(docs, "doc_id", text_col), size)
    kept = keyed.join(removed, same_document(keyed, removed), "left").select("row", "lines")
    lines = F.split(f"row.{text_col}", "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lines")
    text = F.when(F.col("lines").isNull(), F.col(f"row.{text_col}")).otherwise(
        F.array_join(F.transform(staying, lambda i: F.get(lines, i)), "\n")
    )
    return kept.select(F.col("row").withField(text_col, text).alias("row"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with repeated passages removed, and how many lines went."""
    cleaned = without_repeated_lines(documents(spark, root).select("doc_id", "text"))
    return cleaned.select("row.doc_id", "row.text", F.col("n_removed_lines").cast("long").alias("n_removed_lines"))
