"""Ranked lexical search of a whole corpus by a pipeline of term owners.

Posting lists are partitioned by term: each owner holds the lists of some of
the terms, the rarest first.  A bundle of items starts with an empty
accumulator and visits one owner after another.  Each owner adds the integer
contributions of its terms, and the last one selects the best documents.

Documents lie in blocks of bounded size, and every block has a bundle of its
own, so no accumulator grows with the corpus.  A document leaves the bundle as
soon as the terms still to come cannot lift it among the best of its block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, floor, log
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.frames import documents, saved

BETWEEN_TERMS = spans.separators_but(ascii_letters + digits)
BLOCK_DOCS = 5_000
ITEMS_AT_ONCE = 500


def terms_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, keys, first term of every text)`` for slices of texts, A-Z lower-cased."""
    for first, last, data, offsets in spans.slices(texts):
        start, end, first_term = spans.words(data, offsets, BETWEEN_TERMS)
        yield first, last, spans.Fingerprints(data, spans.LOWER_CODES).of(start, end), first_term


def _posting_lists(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Posting lists of the terms in ``vocabulary`` (sorted keys) for every block of ``docs``.

    Each row has its ``block`` and ``term`` (number in the vocabulary), with
    ``docs`` (numbers in the block, in the order of ids) and ``counts``.  One
    more row a block, without a term, holds the ``ids`` and ``lengths`` of its
    documents.
    """
    kind = docs.schema["doc_id"].dataType

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(at, BLOCK_DOCS)
                for first, last, keys, first_term in terms_of(part.column("text")):
                    n, block = last - first, block + 1
                    order = pc.sort_indices(part.column("doc_id").slice(first, n)).to_numpy()
                    place = np.empty(n, np.int64)
                    place[order] = np.arange(n)
                    term = np.searchsorted(vocabulary, keys)
                    known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == keys)
                    doc = np.repeat(place, np.diff(first_term))[known]
                    found, counts = np.unique(term[known] * n + doc, return_counts=True)
                    term, doc = np.divmod(found, n)
                    cuts = np.r_[0, np.flatnonzero(np.diff(term)) + 1, len(term)] if len(term) else np.zeros(1, np.int64)
                    lists = len(cuts) - 1
                    ids = part.column("doc_id").slice(first, n).take(pa.array(order))
                    lengths = pa.array(np.diff(first_term)[order])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(lists + 1, block)),
                            pa.concat_arrays([pa.array(term[cuts[:-1]].astype(np.int32)), pa.nulls(1, pa.int32())]),
                            _then_none(cuts, doc),
                            _then_none(cuts, counts),
                            _last_of(lists, ids),
                            _last_of(lists, lengths),
                        ],
                        ["block", "term", "docs", "counts", "ids", "lengths"],
                    )

    schema = f"block long, term int, docs array<int>, counts array<int>, ids array<{kind.simpleString()}>, lengths array<long>"
    return docs.select("doc_id", "text").mapInArrow(index, schema)


def _then_none(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    """Lists of ``values`` between ``cuts``, and a missing one at the end."""
    lists = pa.ListArray.from_arrays(cuts.astype(np.int32), values.astype(np.int32))
    return pa.concat_arrays([lists, pa.nulls(1, lists.type)])


def _last_of(missing: int, values: pa.Array) -> pa.Array:
    """One list of all ``values`` after so many ``missing`` ones."""
    lists = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.concat_arrays([pa.nulls(missing, lists.type), lists])


@dataclass
class Plan:
    """What the owners need to know about the items: for every term its items and factors."""

    owner: dict[int, int]
    items: dict[int, np.ndarray]
    factors: dict[int, np.ndarray]
    ahead: np.ndarray  # by owner and item: the most that later owners can add
    n_items: int
    n_docs: int
    n_terms: int


def _plan(queries: Sequence[np.ndarray], statistics: dict[int, tuple[int, int]], n_docs: int, n_terms: int, owners: int) -> Plan:
    """Weigh the terms of all items and deal them to owners, rarest first, each with about as many postings."""
    weights = {term: floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for term, (df, _) in statistics.items()}
    by_rarity = sorted((df, term) for term, (df, _) in statistics.items())
    total, seen, owner = sum(df for df, _ in by_rarity), 0, {}
    for df, term in by_rarity:
        owner[term] = min(owners - 1, seen * owners // max(total, 1))
        seen += df
    uses: dict[int, list[tuple[int, int]]] = {}
    ahead = np.zeros((owners, len(queries)), np.int64)
    for item, terms in enumerate(queries):
        for term, repeats in zip(*np.unique(terms, return_counts=True), strict=True):
            if weights.get(int(term), 0) > 0:
                factor, most = int(repeats) * weights[int(term)], statistics[int(term)][1]
                uses.setdefault(int(term), []).append((item, factor))
                # No document is shorter than nothing, so its length term is 75 at least.
                ahead[: owner[int(term)], item] += factor * (10**9 * most // (1000 * most + 12 * 75))
    items, factors = ({term: np.array(pairs)[:, i] for term, pairs in uses.items()} for i in (0, 1))
    return Plan(owner, items, factors, ahead, len(queries), n_docs, n_terms)


def _best_in_block(scores: np.ndarray, top: int) -> np.ndarray:
    """Score of the ``top``-th best document for each item; zero where there are fewer."""
    if scores.shape[1] <= top:
        return np.zeros(len(scores), np.int64)
    return np.partition(scores, -top, axis=1)[:, -top]


def _visit(owner: int, plan: Plan, top: int):
    """The work of one owner on the bundle of one block."""

    def visit(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        lengths = bundle.column("lengths").combine_chunks().flatten().to_numpy()
        item, doc, score = (bundle.column(name).combine_chunks().flatten().to_numpy() for name in ("items", "docs", "scores"))
        scores = np.zeros((plan.n_items, len(lengths)), np.int64)
        scores[item, doc] = score
        weight = 75 + 25 * lengths * plan.n_docs // max(plan.n_terms, 1)
        for term, docs, counts in zip(postings.column("term").to_pylist(), _values(postings, "docs"), _values(postings, "counts"), strict=True):
            if term in plan.items:
                counts = counts.astype(np.int64)
                gain = 10**9 * counts // (1000 * counts + 12 * weight[docs])
                scores[np.ix_(plan.items[term], docs)] += plan.factors[term][:, None] * gain
        # At least `top` documents of this block end no lower than this.
        least = _best_in_block(scores, top)[:, None]
        item, doc = np.nonzero((scores > 0) & (scores + plan.ahead[owner][:, None] >= least))
        score = scores[item, doc]
        if owner == plan.ahead.shape[0] - 1:
            order = np.lexsort((doc, -score, item))
            place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
            chosen = order[place < top]
            ids = bundle.column("ids").combine_chunks().flatten().take(pa.array(doc[chosen]))
            return pa.table({"item": pa.array(item[chosen].astype(np.int32)), "doc_id": ids, "score": pa.array(score[chosen])})
        carried = {"items": item.astype(np.int32), "docs": doc.astype(np.int32), "scores": score}
        lists = {name: pa.ListArray.from_arrays([0, len(values)], values) for name, values in carried.items()}
        kept = {name: bundle.column(name) for name in ("block", "ids", "lengths")}
        return pa.table({"owner": pa.array([owner + 1], pa.int32()), **kept, **lists})

    return visit


def _values(table: pa.Table, name: str) -> list[np.ndarray]:
    column = table.column(name).combine_chunks()
    ends = column.offsets.to_numpy()
    flat = column.values.to_numpy()
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _search(docs: DataFrame, items: Sequence[str], top: int, owners: int) -> DataFrame:
    """``item`` (number in ``items``), ``doc_id`` and ``score`` of the best documents of every block."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    keys = [part[a:b] for _, _, part, ends in terms_of(pa.array(items, pa.string())) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]))
    if not len(vocabulary):
        return spark.createDataFrame([], f"item int, doc_id {kind}, score long")
    index = saved(_posting_lists(docs, vocabulary), "posting-lists")
    blocks, lists = index.where("term IS NULL"), index.where("term IS NOT NULL").drop("ids", "lengths")
    sizes = blocks.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("df"), F.max(F.array_max("counts")).alias("most"))
    statistics = {term: (df, most) for term, df, most in frequency.collect()}
    plan = _plan([np.searchsorted(vocabulary, k) for k in keys], statistics, *sizes, owners)

    # The terms of the items at hand, so a small table.
    owned = lists.join(F.broadcast(spark.createDataFrame(list(plan.owner.items()) or [(0, 0)], "term int, owner int")), "term")
    empty = [F.array().cast(f"array<{of}>").alias(name) for name, of in (("items", "int"), ("docs", "int"), ("scores", "long"))]
    bundles = blocks.select(F.lit(0).alias("owner"), F.col("block").alias("block"), "ids", "lengths", *empty)
    result = f"item int, doc_id {kind}, score long"
    for owner in range(owners):
        schema = result if owner == owners - 1 else bundles.schema
        here = owned.where(F.col("owner") == owner).groupBy("owner", "block")
        bundles = bundles.groupBy("owner", "block").cogroup(here).applyInArrow(_visit(owner, plan, top), schema)
    return bundles


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 20, owners: int = 3, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above zero for every item.

    One row per item and rank: ``item_id, rank, doc_id, score``; equal scores
    rank by ascending id, a missing id last.  All rows of ``docs`` are ranked,
    repeated ones each by itself.  Missing texts have no terms; an item
    without terms has no rows.  Rows that repeat an item's id and text count
    once; different texts of one id are ranked each by itself.

    Items are worked through in blocks of about ``ITEMS_AT_ONCE``, with one
    pass over the corpus for each.  Terms are told apart by 64-bit
    fingerprints.
    """
    wanted = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    blocks = max(1, ceil(wanted.count() / ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        kind = wanted.schema["item_id"].dataType.simpleString()
        names = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item int, item_id {kind}")
        best = _search(docs, [row.text for row in rows], top, owners).join(F.broadcast(names), "item")
        found.append(best.withColumn("block", F.lit(block)))
    order = Window.partitionBy("item_id", "block", "item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents closest to every benchmark item, by their terms."""
    return ranked_search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
