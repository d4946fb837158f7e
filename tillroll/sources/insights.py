"""Saved narrative records: one JSON object per file under ``llm-insights/``.

Bodies are parsed with ``try_parse_json`` into a VARIANT, so a cut or
otherwise broken body is recognised exactly (it parses to null), strings
keep their CR characters and escaped Unicode decodes to the real text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = ["report_type", "report_date", "generated_on", "llm_summary"]
NOT_JSON = "not valid JSON"
NOT_OBJECT = "not a JSON object"


def _parsed(body: Column) -> Column:
    return F.try_parse_json(body)


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def json_files(files: DataFrame, key: str = "object_key") -> DataFrame:
    """Files whose key ends with '.json' (case-sensitive)."""
    return files.where(F.col(key).endswith(".json"))


def read_insights(files: DataFrame) -> DataFrame:
    """One row per readable record: its four fields; a missing or null summary is ''."""
    v = json_files(files).withColumn("_v", _parsed(F.col("body")))
    ok = v.where(F.col("_v").isNotNull() & _is_object(F.col("_v")))
    get = {f: F.try_variant_get(F.col("_v"), f"$.{f}", "string") for f in RECORD_FIELDS}
    return ok.select("object_key", get["report_type"].alias("report_type"),
                     get["report_date"].alias("report_date"), get["generated_on"].alias("generated_on"),
                     F.coalesce(get["llm_summary"], F.lit("")).alias("llm_summary"))


def unreadable_insights(files: DataFrame) -> DataFrame:
    """The quarantine: '.json' files that are not a JSON object, with the reason."""
    v = json_files(files).withColumn("_v", _parsed(F.col("body")))
    reason = F.when(F.col("_v").isNull(), F.lit(NOT_JSON)).when(~_is_object(F.col("_v")), F.lit(NOT_OBJECT))
    return v.select("object_key", reason.alias("reason")).where(F.col("reason").isNotNull())
