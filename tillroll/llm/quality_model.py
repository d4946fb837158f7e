"""Quality classifier: a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and a few pairs of features
have one over both.  The tables are sums of shallow trees, boosted feature by
feature in turn, so a score is a handful of additions and every table can be
read on its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm import spans
from tillroll.llm.frames import documents

FEATURES = (
    "log_words",
    "mean_word_bytes",
    "long_word_share",
    "short_word_share",
    "distinct_word_share",
    "repeated_word_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "bar_share",
    "line_words",
    "foreign_share",
)


def _classes() -> dict[str, np.ndarray]:
    kinds = {
        "upper_share": range(65, 91),
        "digit_share": range(48, 58),
        "symbol_share": b"#*$%&<>@^~=+_\\/{}[]",
        "punctuation_share": b".,;:!?'\"()-",
        "bar_share": b"|",
        "foreign_share": range(128, 256),
    }
    return {name: np.isin(np.arange(256), list(members)) for name, members in kinds.items()}


CLASSES = _classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a text without words has zeros throughout."""
    rows = np.zeros((len(texts), len(FEATURES)))
    at = {name: i for i, name in enumerate(FEATURES)}
    for first, last, data, offsets in spans.slices(texts):
        if not len(data):
            continue
        part = rows[first:last]
        start, end, first_word = spans.words(data, offsets)
        keys = spans.Fingerprints(data, spans.LOWER_CODES).of(start, end)
        n_words = np.diff(first_word)

        def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][bounds])

        size = end - start
        words, length = np.maximum(n_words, 1), np.maximum(totals(size, first_word), 1)
        same = np.r_[False, keys[1:] == keys[:-1]] if len(keys) else np.zeros(0, bool)
        part[:, at["log_words"]] = np.log1p(n_words)
        part[:, at["mean_word_bytes"]] = length / words
        part[:, at["long_word_share"]] = totals(size > 12, first_word) / words
        part[:, at["short_word_share"]] = totals(size < 4, first_word) / words
        part[:, at["repeated_word_share"]] = totals(same, first_word) / words
        part[:, at["distinct_word_share"]] = [
            len(np.unique(keys[a:b])) / max(1, b - a) for a, b in zip(first_word[:-1], first_word[1:], strict=True)
        ]
        part[:, at["line_words"]] = words / (1 + totals(data == 10, offsets))
        for name, members in CLASSES.items():
            part[:, at[name]] = totals(members[data], offsets) / length
        part[n_words == 0] = 0
    return rows


@dataclass
class AdditiveModel:
    """``score = sigmoid(intercept + sum of table entries)``."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = np.full(len(rows), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, damping: float) -> np.ndarray:
    return g * g / (h + damping)


def _split(g: np.ndarray, h: np.ndarray, damping: float) -> tuple[float, int]:
    """Gain and position of the best cut of ordered bins with gradients ``g`` and curvatures ``h``."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h, damping) + _gain(g.sum() - left_g, h.sum() - left_h, damping)
    cut = int(np.argmax(gains))
    return float(gains[cut] - _gain(g.sum(), h.sum(), damping)), cut + 1


def _line_tree(g: np.ndarray, h: np.ndarray, depth: int, damping: float) -> np.ndarray:
    """Step function over the bins fitted by a tree of the given depth."""
    gain, cut = _split(g, h, damping) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + damping))
    return np.r_[_line_tree(g[:cut], h[:cut], depth - 1, damping), _line_tree(g[cut:], h[cut:], depth - 1, damping)]


def _plane_tree(g: np.ndarray, h: np.ndarray, damping: float) -> tuple[float, np.ndarray]:
    """One cut along the rows, then one along the columns of either side, with the gain over no cut."""
    _, cut = _split(g.sum(1), h.sum(1), damping)
    table, gain = np.zeros_like(g), -_gain(g.sum(), h.sum(), damping)
    for rows in (slice(None, cut), slice(cut, None)):
        across_g, across_h = g[rows].sum(0), h[rows].sum(0)
        table[rows] = _line_tree(across_g, across_h, 1, damping)
        own, _ = _split(across_g, across_h, damping)
        gain += own + _gain(across_g.sum(), across_h.sum(), damping)
    return float(gain), table


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 120, n_pairs: int = 5, rate: float = 0.15, n_bins: int = 32, damping: float = 5.0) -> AdditiveModel:
    """Boost tables for every feature in turn, then for the pairs that explain most of what is left.

    Without rows of both classes the model gives every text the share of positive labels (one half without rows).
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in rows.T]
    model = AdditiveModel(edges, tables=[np.zeros(len(e) + 1) for e in edges])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.intercept = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(rows), np.full(len(rows), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, i], x, len(table)) for x in slopes())
            step = rate * _line_tree(g, h, 2, damping)
            table += step
            total += step[bins[:, i]]

    def plane(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = bins[:, i] * shape[1] + bins[:, j]
        g, h = (np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in slopes())
        return _plane_tree(g, h, damping)

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda pair: -plane(*pair)[0])
    model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for pair in ranked[:n_pairs]}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            step = rate * plane(i, j)[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def held_out(doc_id) -> F.Column:
    """True for the third of all ids that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


@F.arrow_udf(ArrayType(DoubleType()))
def features_of(texts: pa.Array) -> pa.Array:
    values = text_features(texts).ravel()
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(FEATURES), dtype=np.int32), values)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents that are not held out.

    The sample is the same in every run: the ids with the smallest hashes.
    Only its ids are broadcast and only its features reach the driver.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
    sample = known.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = texts.select("doc_id", features_of("text").alias("features"), "label").orderBy(F.xxhash64("doc_id", "features")).limit(max_rows)
    rows = found.select("features", "label").toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit(features, rows["label"].to_numpy(dtype=float))


def with_scores(docs: DataFrame, model: AdditiveModel, score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of the positive label in ``score_col`` (a column of that name is replaced).

    Only the text enters a score.  Missing and empty texts are scored as texts without words.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_features(texts)))

    return docs.withColumn(score_col, scores("text"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and predicted label of every document, learned from the labelled part of the corpus."""
    docs = documents(spark, root).select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_scores(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
