"""Benchmark passages in a corpus, found through a positional inverted index.

The index holds the positions of the rarest benchmark words only: every run of
words that counts as a match contains its own rarest word, so the postings of
these few words, aligned to the benchmark by offset, lead to every match.  A
passage with words changed is found by proximity: the rarest third of an
item's words are anchors, and enough of them stand where the item has them.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import ASCII_UPPER, documents, keyed_texts, same_document, saved

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_WORDS = 50_000


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def _split_words(texts: DataFrame) -> DataFrame:
    """``words`` of every text; a text that opens or ends between words has an empty entry there."""
    return texts.withColumn("words", F.split("text", BETWEEN_WORDS))


def _n_words(words: Column) -> Column:
    return F.size(words) - (F.get(words, F.lit(0)) == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")


def _around(words: Column, at: Column, reach: int) -> tuple[Column, Column]:
    """Up to ``reach`` words before (nearest first) and after position ``at``, counted from 0."""
    before = F.reverse(F.slice(words, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach))))
    return before, F.slice(words, at + 2, reach)


def _equal_run(left: Column, right: Column) -> Column:
    """Number of equal words at the start of both arrays."""
    equal = F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False)))
    stop = F.array_position(equal, False)
    return F.when(stop == 0, F.size(equal)).otherwise(stop - 1)


def _postings(corpus: DataFrame, keys: DataFrame, n_keys: int, *columns: Column | str) -> DataFrame:
    """Corpus positions whose word is in ``keys``, with ``columns`` computed beside them.

    The keys are broadcast in blocks of a fixed size, one scan for each block.
    """
    blocks = max(1, ceil(n_keys / BROADCAST_WORDS))
    exploded = corpus.select("*", F.posexplode("words").alias("at", "word")).withColumn("key", F.lower("word"))
    parts = [
        exploded.join(F.broadcast(keys.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block)), "key").select(*columns)
        for block in range(blocks)
    ]
    return reduce(DataFrame.unionAll, parts)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    run: int = 10,
    near_share: float = 0.5,
    slack: int = 5,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Places where ``docs`` repeat a passage of ``items``: one row per document, item and place.

    ``phrases`` lists the spans ``first..last`` (words counted from 0) in
    which ``run`` or more consecutive item words stand; an item of fewer words
    has to stand there as a whole.  ``near`` marks a proximity match: of the
    item's anchors (a third of its words, three at least) a share of
    ``near_share``, and no fewer than three, stand there, each within
    ``slack`` words of the one before.  Words are compared with A-Z
    lower-cased.  Missing and empty texts match nothing, and rows that repeat
    a document or an item count once.
    """
    corpus = _split_words(keyed_texts(docs, doc_id, text_col))
    wanted = _split_words(
        items.select(F.col(item_id).alias("item_id"), ascii_lower(F.coalesce(text_col, F.lit(""))).alias("text"))
    ).select("item_id", F.array_remove("words", "").alias("words"))
    item_words = wanted.select("*", F.posexplode("words").alias("item_at", "term")).withColumn("key", F.lower("term"))
    keys = saved(item_words.select("key").distinct(), "benchmark-words")
    frequency = _postings(corpus.select("words"), keys, keys.count(), "key").groupBy("key").count()

    # The rarest word of every run of words; runs that share it need it once.
    spread = Window.partitionBy("item_id", "words").orderBy("item_at")
    # Words that the corpus lacks are the rarest: no run with one can match, and as anchors they count as not found.
    counted = item_words.join(frequency, "key", "left").fillna(0, ["count"])
    ranked = counted.withColumn("rarity", F.struct("count", "item_at"))
    rarest = ranked.withColumn("rarest", F.min("rarity").over(spread.rangeBetween(0, run - 1)))
    ahead = F.least(F.size("words"), F.lit(run))
    complete = F.col("item_at") + ahead <= F.size("words")
    before, after = _around(F.col("words"), F.col("rarest.item_at"), run - 1)
    pivots = (
        rarest.where(complete)
        .select(
            "item_id",
            F.lower(F.get("words", F.col("rarest.item_at"))).alias("key"),
            F.get("words", F.col("rarest.item_at")).alias("term"),
            F.col("rarest.item_at").alias("item_at"),
            ahead.alias("needed"),
            before.alias("item_before"),
            after.alias("item_after"),
        )
        .distinct()
    )
    n_anchors = F.greatest(F.ceil(F.size("words") / 3), F.lit(3))
    anchors = ranked.withColumn("place", F.dense_rank().over(spread.orderBy("rarity"))).where(F.col("place") <= n_anchors).select(
        "item_id", "key", "term", "item_at", F.greatest(F.ceil(n_anchors * near_share), F.lit(3)).alias("anchors_needed")
    )
    index = saved(pivots.join(anchors.distinct(), ["item_id", "key", "term", "item_at"], "full"), "benchmark-index")
    keys = saved(index.groupBy("key").agg(F.bool_or(F.col("needed").isNotNull()).alias("pivot")), "rare-words")
    before, after = _around(F.col("words"), F.col("at"), run - 1)
    postings = saved(
        _postings(
            corpus.select("doc_id", "version", "words"),
            keys,
            keys.count(),
            "key",
            "doc_id",
            "version",
            (F.col("at") - (F.get("words", F.lit(0)) == "").cast("int")).alias("at"),
            ascii_lower("word").alias("term"),
            # Anchors that open no phrase need no words around them.  The words travel joined: an array
            # function with a lambda here would copy the whole document for every posting.
            F.when(F.col("pivot"), ascii_lower(F.array_join(before, " "))).alias("before"),
            F.when(F.col("pivot"), ascii_lower(F.array_join(after, " "))).alias("after"),
        ),
        "postings",
    )
    back, ahead = (_equal_run(F.split(side, " "), F.col(f"item_{side}")) for side in ("before", "after"))
    aligned = (
        postings.join(index, ["key", "term"])
        .select("doc_id", "version", "item_id", "at", "item_at", "needed", "anchors_needed", back.alias("back"), ahead.alias("ahead"))
        .withColumn("start", F.col("at") - F.col("item_at"))
        .withColumn(
            "phrase",
            F.when(
                F.col("back") + F.col("ahead") + 1 >= F.col("needed"),
                F.struct((F.col("at") - F.col("back")).cast("long").alias("first"), (F.col("at") + F.col("ahead")).cast("long").alias("last")),
            ),
        )
    )
    in_order = Window.partitionBy("doc_id", "version", "item_id").orderBy("start", "at")
    apart = F.coalesce(F.col("start") - F.lag("start").over(in_order) > slack, F.lit(True)).cast("int")
    return (
        aligned.withColumn("apart", apart)
        .withColumn("place", F.sum("apart").over(in_order))
        .groupBy("doc_id", "version", "item_id", "place")
        .agg(
            F.collect_set("phrase").alias("phrases"),
            F.coalesce(F.count_distinct(F.when(F.col("anchors_needed").isNotNull(), F.col("item_at"))) >= F.max("anchors_needed"), F.lit(False)).alias("near"),
            F.min("at").cast("long").alias("first_term"),
            F.max("at").cast("long").alias("last_term"),
        )
        .where((F.size("phrases") > 0) | F.col("near"))
    )


def contamination(docs: DataFrame, items: DataFrame, run: int = 10) -> DataFrame:
    """Words of every document that stand in a phrase of ``items``, with the items found.

    One row per row of ``docs``: ``doc_id, version, n_words, n_hit, items``,
    and ``near_items``, those found by proximity.
    """
    item = F.col("item_id").cast("string")
    hits = (
        find_passages(docs, items, run)
        .select("doc_id", "version", item.alias("item"), "near", F.explode_outer("phrases").alias("span"))
        .select("doc_id", "version", "item", "near", F.explode_outer(F.sequence("span.first", "span.last")).alias("word"))
        .groupBy("doc_id", "version")
        .agg(
            F.count_distinct("word").alias("n_hit"),
            F.collect_set(F.when(F.col("word").isNotNull(), F.col("item"))).alias("items"),
            F.collect_set(F.when(F.col("near"), F.col("item"))).alias("near_items"),
        )
    )
    sizes = _split_words(keyed_texts(docs)).select("doc_id", "version", _n_words(F.col("words")).cast("long").alias("n_words"))
    return sizes.join(hits, same_document(sizes, hits), "left").select(
        sizes["doc_id"],
        sizes["version"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("items", "near_items")],
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_sort("near_items").alias("near_items"),
    )
