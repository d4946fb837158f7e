"""Mixing of sources, languages and topics to target weights.

The token weight of every combination of labels is raked: scaled to the
target of each label in turn until all of them hold (iterative proportional
fitting).  Documents are then sampled with the probabilities that follow.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import documents, saved

# Wanted shares of all tokens; sources are evened out instead, as they differ from corpus to corpus.
TARGETS = {
    "lang": {"en": 0.56, "de": 0.15, "fr": 0.15, "es": 0.14},
    "topic": {"prose": 0.94, "legal": 0.02, "contact": 0.02, "tabular": 0.02},
}


def topic_of(text: Column) -> Column:
    """A coarse topic from marks that a text carries: legal, contact, tabular or prose."""
    return (
        F.when(text.contains("icense") | text.contains("rights reserved"), "legal")
        .when(text.contains("@") | text.contains("://"), "contact")
        .when(text.contains(" | "), "tabular")
        .otherwise("prose")
    )


def _wanted(cells: DataFrame, name: str, total: float, given: Mapping[str, float] | None, evenness: float) -> DataFrame:
    """``value, wanted``: the target of every value of a label that has weight."""
    shares = cells.groupBy(F.col(f"labels.{name}").alias("value")).agg((F.sum("weight") / total).alias("share")).where("share > 0")
    if not given:
        return shares.select("value", F.pow("share", F.lit(1 - evenness)).alias("wanted"))
    named = cells.sparkSession.createDataFrame([(value, float(share)) for value, share in given.items()], "value string, wanted double")
    both = saved(shares.join(named, "value", "left"), "mixture-named")
    unnamed, asked = both.agg(F.sum(F.when(F.col("wanted").isNull(), F.col("share"))), F.sum("wanted")).first()
    if not asked:
        raise ValueError(f"no {name} with weight has a target above zero")
    rest = F.lit((1 - (unnamed or 0.0)) / asked)
    return both.select("value", F.coalesce(F.col("wanted") * rest, "share").alias("wanted"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], rounds: int = 20, tolerance: float = 1e-4) -> DataFrame:
    """``labels, factor`` for all ``cells`` (``labels, weight``), under which the shares of each label meet its targets.

    ``targets`` holds a table ``value, wanted`` for each label, scaled to one
    here.  The factor of a cell is the product of one factor for each of its
    values, so only the factors of the values are written in each round.
    Targets that exclude each other are met as far as ``rounds`` gets.
    """
    total = cells.agg(F.sum("weight")).first()[0]
    wanted, factors = {}, {}
    for name, target in targets.items():
        whole = target.agg(F.sum("wanted")).first()[0] or 0.0
        if whole <= 0:
            raise ValueError("no label with weight has a target above zero")
        wanted[name] = saved(target.select("value", (F.col("wanted") / whole).alias("wanted")), "mixture-targets")
        factors[name] = wanted[name].select("value", F.lit(1.0).alias("factor"))

    def scaled(names: list[str]) -> DataFrame:
        """Cells with weight, and the product of the factors of their values of ``names``."""
        found = cells.where("weight > 0").withColumn("factor", F.lit(1.0))
        for name in names:
            own = factors[name].select(F.col("value").alias("own"), F.col("factor").alias("times"))
            found = found.join(own, F.col(f"labels.{name}") == F.col("own")).select("labels", "weight", (F.col("factor") * F.col("times")).alias("factor"))
        return found

    for _ in range(rounds):
        for name in targets:
            others = scaled([other for other in targets if other != name])
            sums = others.groupBy(F.col(f"labels.{name}").alias("value")).agg((F.sum(F.col("weight") * F.col("factor")) / total).alias("share"))
            fitted = sums.join(wanted[name], "value").join(factors[name], "value")
            factors[name] = saved(
                fitted.select(
                    "value",
                    F.when(F.col("share") > 0, F.col("wanted") / F.col("share")).otherwise(0.0).alias("factor"),
                    F.abs(F.col("share") * F.col("factor") - F.col("wanted")).alias("off"),
                ),
                "mixture-factors",
            )
        off = reduce(DataFrame.unionAll, [table.select("off") for table in factors.values()])
        if off.agg(F.max("off")).first()[0] < tolerance:
            break
    return scaled(list(targets)).select("labels", "factor")


def _scale(cells: DataFrame, most: float, needed: float) -> float:
    """The smallest multiple of all factors, in steps of a root of two, that keeps the weight ``needed``."""
    scales = [2 ** (step / 2) / most for step in range(100)]
    kept = cells.agg(*[F.sum(F.col("weight") * F.least(F.col("factor") * scale, F.lit(1.0))) for scale in scales]).first()
    return next((scale for scale, weight in zip(scales, kept, strict=True) if weight >= needed), scales[-1])


def mix(
    docs: DataFrame,
    labels: Mapping[str, Column],
    weight: Column,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    evenness: float = 0.3,
    seed: int = 17,
    keep: float = 0.0,
) -> DataFrame:
    """A sample of ``docs`` whose expected token weights meet the targets of every label.

    ``targets`` gives wanted shares by label name and value.  Values that it
    does not name keep their present share, and the named ones divide the
    rest.  A label without targets is evened out: each
    value gets its present share to the power ``1 - evenness``.  Every value
    counts by itself, however rare.  A missing label is an ordinary value.
    The scarcest combination is kept whole; all others are sampled in
    proportion, by a hash of the whole row, so a rerun draws the same
    documents.

    One scarce combination can leave little of all others.  Where less than
    the share ``keep`` of all weight would remain, scarce combinations are
    kept whole and fall short of their targets, so that the rest stays.

    Each result holds the ``row``, its ``labels`` and its ``probability``.
    """
    named = docs.select(
        F.struct("*").alias("row"),
        F.struct(*(F.coalesce(value.cast("string"), F.lit("(none)")).alias(name) for name, value in labels.items())).alias("labels"),
        F.coalesce(weight.cast("double"), F.lit(0.0)).alias("weight"),
    )
    # Not a group per value alone: all combinations in one pass over the texts.
    cells = saved(named.groupBy("labels").agg(F.sum("weight").alias("weight")), "label-weights")
    total = cells.agg(F.sum("weight")).first()[0]
    if not total:
        return named.select("row", "labels", F.lit(1.0).alias("probability"))
    wanted = {name: _wanted(cells, name, total, (targets or {}).get(name), evenness) for name in labels}
    factors = saved(rake(cells, wanted), "mixture-rates")
    most = factors.agg(F.max("factor")).first()[0]
    scale = _scale(cells.join(factors, "labels"), most, keep * total) if keep else 1 / most
    rates = factors.select("labels", F.least(F.col("factor") * scale, F.lit(1.0)).alias("probability"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return named.join(rates, "labels").where(draw < F.col("probability")).select("row", "labels", "probability")


def mixed_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] = TARGETS, **options) -> DataFrame:
    """``mix`` by source, language and topic, weighted by the number of words."""
    text = F.coalesce("text", F.lit(""))
    labels = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(text)}
    return mix(docs, labels, F.regexp_count(text, F.lit(r"\S+")), targets, **options)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The sampled documents with their labels and the probability each was drawn with."""
    return mixed_documents(documents(spark, root)).select("row.doc_id", "row.text", "labels.*", "probability")
