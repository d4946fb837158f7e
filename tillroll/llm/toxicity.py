"""Toxicity classifier: logistic regression over hashed words, word pairs and skip-grams.

The weights are learned online by FTRL-proximal: every coordinate has a
learning rate of its own, and an L1 penalty keeps all but a few hundred of a
million weights at zero, so the model travels with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.frames import documents, saved
from tillroll.llm.quality_model import held_out

BITS = 20
STEM_BYTES = 5
BETWEEN_LETTERS = spans.separators_but(ascii_letters)
PLACES = np.random.default_rng(11).integers(1, 2**62, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed coordinate of every term of a slice of texts, repeats included.

    Terms are words, their first bytes (a crude stem), pairs of neighbours and
    pairs with one word between them.  Words are runs of letters, A-Z
    lower-cased; no term reaches from one text into the next.
    """
    start, end, first_word = spans.words(data, offsets, BETWEEN_LETTERS)
    prints = spans.Fingerprints(data, spans.LOWER_CODES)
    word = prints.of(start, end)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    texts, keys = [text, text], [word, spans.mixed(prints.of(start, np.minimum(end, start + STEM_BYTES)) + PLACES[3])]
    for apart in (1, 2):
        within = text[apart:] == text[:-apart]
        texts.append(text[apart:][within])
        keys.append(spans.mixed(word[:-apart] * PLACES[0] + word[apart:] * PLACES[apart])[within])
    return np.concatenate(texts), (np.concatenate(keys) >> np.uint64(64 - BITS)).astype(np.int64)


def _distinct(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(text << BITS | term)
    return both >> BITS, both & ((1 << BITS) - 1)


class Learner:
    """FTRL-proximal state: for every coordinate the adjusted sum of gradients and the sum of their squares.

    The last coordinate is the intercept, which has no penalty.
    """

    def __init__(self, rate: float = 1.0, smoothing: float = 1.0, l1: float = 3.0, l2: float = 1.0):
        self.rate, self.smoothing = rate, smoothing
        self.l1, self.l2 = np.full((1 << BITS) + 1, l1), np.full((1 << BITS) + 1, l2)
        self.l1[-1] = self.l2[-1] = 0
        self.sums, self.squares = np.zeros((2, (1 << BITS) + 1))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        beyond = np.maximum(np.abs(self.sums[at]) - self.l1[at], 0)
        return -np.sign(self.sums[at]) * beyond / ((self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2[at])

    def learn(self, terms: np.ndarray, label: float) -> None:
        at = np.append(terms, 1 << BITS)
        weights = self.weights(at)
        slope = _probability(weights.sum()) - label
        squares = self.squares[at] + slope * slope
        self.sums[at] += slope - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * weights
        self.squares[at] = squares


def _probability(total):
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


@dataclass
class SparseModel:
    """The coordinates whose weight is not zero."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        table, total = np.zeros(1 << BITS), np.full(len(texts), self.intercept)
        table[self.terms] = self.weights
        for first, last, data, offsets in spans.slices(texts):
            text, term = hashed_terms(data, offsets)
            known = table[term] != 0
            text, term = _distinct(text[known], term[known])
            total[first:last] += np.bincount(text, table[term], last - first)
        return _probability(total)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000, passes: int = 2) -> SparseModel:
    """Learn from at most ``max_rows`` labelled documents that are not held out.

    The sample is the same in every run: the ids with the smallest hashes.
    Its hashed terms stream ``passes`` times through one task, whose memory
    does not grow with them; only weights reach the driver.  A repeated id
    counts as often as it has documents; labels of one id are averaged.
    Without labelled rows every text scores one half.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
    sample = known.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("double").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.select(F.xxhash64("doc_id", "text").alias("turn"), "label", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in spans.slices(batch.column("text")):
                text, term = _distinct(*hashed_terms(data, offsets))
                ends = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, term.astype(np.int32))
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([rows.column("turn"), rows.column("label"), lists], ["turn", "label", "terms"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            for terms, label in zip(batch.column("terms"), batch.column("label").to_numpy(), strict=True):
                learner.learn(terms.values.to_numpy(), label)
        weights = learner.weights(slice(None))
        term = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(weights[term])], ["term", "weight"])

    hashed = saved(texts.mapInArrow(terms, "turn long, label double, terms array<int>").orderBy("turn").limit(max_rows), "toxicity-sample")
    stream = hashed.select(F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass"), "turn", "label", "terms")
    found = stream.repartition(1).sortWithinPartitions("pass", "turn", "label").mapInArrow(learn, "term long, weight double").toPandas()
    term, weight = found["term"].to_numpy(), found["weight"].to_numpy()
    inner = term < 1 << BITS
    return SparseModel(term[inner], weight[inner], float(weight[~inner].sum()))


def with_toxicity(docs: DataFrame, model: SparseModel, score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability of the positive label in ``score_col`` (a column of that name is replaced).

    Only the text enters a score.  Missing texts and texts without words score as the intercept alone.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn(score_col, scores("text"))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labelled part of the corpus."""
    docs = documents(spark, root).select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_toxicity(docs, model, "score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
