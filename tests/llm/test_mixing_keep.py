"""A scarce label must not empty the mixture."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm import mixing


def test_scarce_values_are_kept_whole_and_the_rest_stays(spark):
    docs = spark.range(1000).select("id", F.when(F.col("id") < 2, "rare").otherwise("common").alias("kind"))
    asked = {"kind": {"rare": 0.5, "common": 0.5}}
    exact, kept = (
        {r["kind"]: r["n"] for r in mixing.mix(docs, {"kind": F.col("kind")}, F.lit(1), asked, keep=keep)
         .groupBy("labels.kind").agg(F.count("*").alias("n")).collect()}
        for keep in (0.0, 0.5)
    )
    assert exact["rare"] == kept["rare"] == 2
    assert exact.get("common", 0) < 20
    assert 400 < kept["common"] < 800
