"""Near-duplicate documents by the overlap of their word shingles.

1. One hash function orders all shingles; each distinct shingle set keeps its
   smallest values as a sketch.  Documents with equal sets are one from here on.
2. Inverted lists of the few smallest values bring sets together; the sketch
   of their union estimates the similarity and drops the clearly different.
3. What remains hangs together in groups.  Each group's whole sets are
   compared exactly, and links that hold form the classes.

A pair at the threshold is missed in step 2 only if none of its eight smallest
shingles is shared (about 3 in 10 million at a similarity of 0.85) or if the
estimate errs by more than four standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.frames import documents, keyed_texts, same_document, saved
from tillroll.llm.graph import components, sorted_groups

RETAINED = 64
LISTED = 8
BLOCK = 2000
STEPS = np.random.default_rng(7).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of fewer than ``size`` words is one shingle."""
    for _, _, data, offsets in spans.slices(texts):
        start, end, first_word = spans.words(data, offsets)
        keys = spans.Fingerprints(data, spans.LOWER_CODES).of(start, end)
        joined = np.zeros(max(0, len(keys) - size + 1), np.uint64)
        for i in range(size):
            joined += keys[i : i + len(joined)] * STEPS[i]
        joined = spans.mixed(joined)
        for a, b in zip(first_word[:-1], first_word[1:], strict=True):
            if b - a >= size:
                yield np.unique(joined[a : b - size + 1])
            elif b > a:
                yield spans.mixed((keys[a:b] * STEPS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield joined[:0]


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``n_shingles``, ``node`` (identity of the shingle set, null if empty) and ``sketch`` of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, values, ends = [], [], [], [0]
            for found in shingle_sets(batch.column("text"), size):
                counts.append(len(found))
                sums = found.sum(dtype=np.uint64), spans.mixed(found ^ STEPS[63]).sum(dtype=np.uint64)
                nodes.append(np.array(sums, np.uint64).tobytes() if len(found) else None)
                values.append(found[:RETAINED])
                ends.append(ends[-1] + len(values[-1]))
            flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("version"),
                    pa.array(counts, pa.int64()),
                    pa.array(nodes, pa.binary()),
                    pa.ListArray.from_arrays(np.array(ends, np.int32), flat),
                ],
                ["doc_id", "version", "n_shingles", "node", "sketch"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, version long, n_shingles long, node binary, sketch array<long>")


class Overlaps:
    """Sets of one group, with the number of values that one of them shares with all others."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        values, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), self.size)
        self.members = owner[np.argsort(index, kind="stable")]
        self.ends = np.cumsum(counts)
        self.counts, self.index = counts, index
        self.first = np.r_[0, np.cumsum(self.size)]

    def with_all(self, i: int) -> np.ndarray:
        own = self.index[self.first[i] : self.first[i + 1]]
        own = own[self.counts[own] > 1]
        n = self.counts[own]
        places = np.repeat(self.ends[own] - np.cumsum(n), n) + np.arange(n.sum())
        return np.bincount(self.members[places], minlength=len(self.size))


def linked(sets: list[np.ndarray], side: np.ndarray, matches) -> list[tuple[int, int]]:
    """Links that connect every pair of sets for which ``matches`` holds, directly or through others.

    ``matches(i, shared, candidates)`` tells which candidates match set ``i``.
    Sets on the same non-negative ``side`` are compared elsewhere.  Two sets
    that already hang together need no comparison, so only the members outside
    the largest class are compared with all others.
    """
    overlaps, group = Overlaps(sets), np.arange(len(sets))
    links, waiting = [], np.ones(len(sets), bool)
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(waiting & (group != largest))
        if not len(left):
            return links
        i = int(left[0])
        waiting[i] = False
        shared = overlaps.with_all(i)
        candidates = np.flatnonzero((group != group[i]) & (shared > 0) & ((side < 0) | (side != side[i])))
        for j in candidates[matches(i, shared[candidates], candidates)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]


def _in_blocks(members: DataFrame, key: str, count: str) -> DataFrame:
    """Deal groups of more than ``BLOCK`` members into blocks; every two blocks of a group meet in one unit."""
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    placed = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return (
        met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("side", F.when(F.col("low") == F.col("high"), -1).otherwise(F.col("block")))
        .drop("other", "block", count)
        .repartition(key, "low", "high")
        .sortWithinPartitions(key, "low", "high", "node")
    )


def _links(units: DataFrame, key: str, sets_of, matcher) -> DataFrame:
    """Links ``(a, b)`` between nodes found by comparing the sets of every unit."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, [key, "low", "high"]):
            if group.num_rows < 2:
                continue
            sets = sets_of(group)
            found = linked(sets, group.column("side").to_numpy(), matcher(sets))
            if found:
                nodes = group.column("node").combine_chunks()
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(a)), nodes.take(pa.array(b))], ["a", "b"])

    return units.mapInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document under links of at least ``percent`` similarity of ``size``-word shingles.

    One row per row of ``docs``: ``doc_id, version, n_shingles, node, class``.
    Documents of one ``class`` hang together by links; ``node`` tells equal
    shingle sets.  Words are compared with A-Z lower-cased.  Missing texts and
    texts without words have no class.
    """
    keyed = keyed_texts(docs)
    sketched = saved(_sketches(keyed, size), "sketches")
    nodes = saved(
        sketched.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("doc_id", "version")).alias("doc"), F.first("sketch").alias("sketch")),
        "shingle-sets",
    )
    listed = nodes.select("node", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    shared = listed.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    members = listed.join(shared, "value").join(nodes.select("node", "sketch"), "node")
    floor = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / RETAINED) ** 0.5

    def sketches(group: pa.Table) -> list[np.ndarray]:
        column = group.column("sketch").combine_chunks()
        ends = column.offsets.to_numpy()
        flat = column.values.to_numpy().view(np.uint64)
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def estimated(sets: list[np.ndarray]):
        padding = np.uint64(2**64 - 1)
        table = np.full((len(sets), RETAINED), padding)
        for row, values in zip(table, sets, strict=True):
            row[: len(values)] = values

        def matches(i: int, shared: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            good = np.zeros(len(candidates), bool)
            # Values that both sketches hold bound the estimate from above.
            close = np.flatnonzero(shared >= floor * len(sets[i]))
            both = np.sort(np.hstack([np.broadcast_to(table[i], (len(close), RETAINED)), table[candidates[close]]]), axis=1)
            again = np.zeros(both.shape, bool)
            again[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != padding)
            order = np.cumsum(~again, axis=1)  # place of each value in the union
            union = np.minimum(RETAINED, np.max(order, axis=1, where=both != padding, initial=0))
            good[close] = np.sum(again & (order <= RETAINED), axis=1) >= floor * union
            return good

        return matches

    coarse = components(_links(_in_blocks(members, "value", "n"), "value", sketches, estimated))
    sizes = coarse.groupBy("component").agg(F.count("*").alias("n"))
    chosen = coarse.join(sizes, "component").join(nodes.select("node", "doc"), "node").select("component", "n", "node", "doc.*")
    whole = chosen.join(keyed, same_document(chosen, keyed)).select("component", "n", "node", "text")

    def full_sets(group: pa.Table) -> list[np.ndarray]:
        return list(shingle_sets(group.column("text").combine_chunks(), size))

    def exact(sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])

        def matches(i: int, shared: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            return 100 * shared >= percent * (sizes[i] + sizes[candidates] - shared)

        return matches

    classes = components(_links(_in_blocks(whole, "component", "n"), "component", full_sets, exact))
    return sketched.join(classes, "node", "left").select(
        "doc_id", "version", "n_shingles", "node", F.coalesce("component", "node").alias("class")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Smallest document of every near-duplicate class, by three-word shingles and a similarity of 0.85."""
    found = saved(near_duplicates(documents(spark, root), size=3, percent=85), "near-duplicates")
    smallest = found.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return (
        found.join(smallest, "class", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
