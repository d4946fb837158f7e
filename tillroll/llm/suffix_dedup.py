"""Removal of every byte that lies in a long string found more than once.

The method is prefix doubling, as for a suffix array, over the positions of
all texts.  A position's rank is a fingerprint of what follows it, so ranks of
any two texts compare without renumbering.  Positions are sorted by rank at
growing offsets, and a position whose rank is unique leaves:

1. At half the length, one position stands for all windows that share it: the
   place of the smallest hash in their first half.  Most of a corpus leaves here.
2. Where all that remain at one rank agree on the full stretch of their
   windows, every window repeats.
3. Elsewhere every single position is ranked by the pair of its half-length
   rank and its full-length rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.frames import documents, keyed_texts, same_document, saved
from tillroll.llm.graph import sorted_groups
from tillroll.llm.near_dedup import STEPS
from tillroll.llm.substring_dedup import BUCKET_BYTES, _minima

GRAM = 16
REPEATED, RANKED = 1, 2  # marks of a stretch: all its windows repeat; its windows need ranks of their own


def _stretches(prints: spans.Fingerprints, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last window start, half-length rank and content key of all stretches of windows.

    The windows of one stretch share the position of the smallest hash in their first half.
    """
    half = length // 2
    n = int(offsets[-1])
    if n < length:
        return (np.zeros(0, np.int64),) * 5
    places = np.arange(n - GRAM + 1)
    hashes = prints.of(places, places + GRAM)
    hashes = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    anchor = (_minima(hashes, half - GRAM + 1)[: n - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    opens = inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]]
    first = np.flatnonzero(opens)
    last = np.flatnonzero(inside & np.r_[opens[1:] | ~inside[1:], True])
    anchor = anchor[first]
    rank = prints.of(anchor, anchor + half)
    content = spans.mixed(prints.of(first, last + length) + (anchor - first).astype(np.uint64) * STEPS[5])
    return text[first], first, last, rank, content


def _dealt(docs: pa.RecordBatch, owner: np.ndarray, key: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket of ``key`` holding the columns, and the documents they belong to, as lists."""
    bucket = (spans.mixed(key) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket[order])) + 1, len(order)].astype(np.int32)
    rows = pa.array(owner[order])
    lists = [docs.column("doc_id").take(rows), docs.column("version").take(rows), *(pa.array(x[order]) for x in columns.values())]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order[cuts[:-1]]]), *(pa.ListArray.from_arrays(cuts, x) for x in lists)],
        ["bucket", "docs", "versions", *columns],
    )


def _flat(group: pa.Table, *names: str) -> list[np.ndarray]:
    return [group.column(name).combine_chunks().flatten().to_numpy() for name in names]


def _with_document(group: pa.Table, chosen: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    owners = [group.column(name).combine_chunks().flatten().take(pa.array(chosen)) for name in ("docs", "versions")]
    return pa.RecordBatch.from_arrays([*owners, *(pa.array(x.astype(np.int32)) for x in columns.values())], ["doc_id", "version", *columns])


def _same_as_next(*columns: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c[1:] == c[:-1] for c in columns])


def _grouped(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of equal values for every row of sorted columns, and the size of each group."""
    group = np.cumsum(np.r_[0, ~_same_as_next(*columns)])
    return group, np.bincount(group)


def _marks(rank: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Marks of stretches sorted by rank and content; zero for those with a unique rank."""
    by_rank, n_rank = _grouped(rank)
    by_content, n_content = _grouped(rank, content)
    opens = np.r_[True, np.diff(by_content) > 0]
    kinds = np.bincount(by_rank[opens], minlength=len(n_rank))
    marks = np.where(n_content[by_content] > 1, REPEATED, 0)
    # One stretch of each content is enough to meet the windows of others.
    return marks | np.where((kinds[by_rank] > 1) & opens, RANKED, 0)


def repeated_byte_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that also start elsewhere, in the same text or another.

    ``docs`` is a frame of keyed texts.  One row per document that has any:
    ``doc_id, version`` and the lists ``start`` and ``end`` of ranges, which
    may overlap.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, ceil(n_bytes / BUCKET_BYTES))
    kind = docs.schema["doc_id"].dataType.simpleString()
    owner, lists = f"doc_id {kind}, version long", f"bucket int, docs array<{kind}>, versions array<long>"

    def rank_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in spans.slices(batch.column("text")):
                text, first, last, rank, content = _stretches(spans.Fingerprints(data), offsets, length)
                if len(text):
                    columns = {
                        "rank": rank.view(np.int64),
                        "content": content.view(np.int64),
                        "at": (first - offsets[text]).astype(np.int32),
                        "size": (last - first + 1).astype(np.int32),
                    }
                    yield _dealt(batch, text + row, rank, buckets, columns)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket"]):
            rank, content, at, size = _flat(group, "rank", "content", "at", "size")
            order = np.lexsort((content, rank))
            marks = _marks(rank[order], content[order])
            order, marks = order[marks > 0], marks[marks > 0]
            yield _with_document(group, order, {"at": at[order], "size": size[order], "mark": marks})

    stretches = docs.mapInArrow(rank_stretches, f"{lists}, rank array<long>, content array<long>, at array<int>, size array<int>")
    marked = stretches.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(mark, f"{owner}, at int, size int, mark int")
    marked = saved(marked, "repeated-stretches")

    ranked = marked.where(F.col("mark").bitwiseAND(RANKED) > 0)
    plans = ranked.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("at", "size"))).alias("plan"))
    planned = docs.join(plans, same_document(docs, plans), "left").where("plan IS NOT NULL")
    planned = planned.select(docs["doc_id"], docs["version"], "text", "plan.at", "plan.size")

    def rank_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.r_[0, np.cumsum(batch.column("at").value_lengths().to_numpy())]
            at, size = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("at", "size"))
            for row, stop, data, offsets in spans.slices(batch.column("text")):
                own = slice(ends[row], ends[stop])
                text = np.repeat(np.arange(stop - row), np.diff(ends[row : stop + 1]))
                count = size[own]
                place = np.arange(count.sum()) + np.repeat(at[own] + offsets[text] - np.cumsum(count) + count, count)
                text = np.repeat(text, count)
                prints = spans.Fingerprints(data)
                rank = prints.of(place, place + length)
                columns = {
                    "rank": rank.view(np.int64),
                    "half": (prints.of(place, place + length // 2) >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "at": (place - offsets[text]).astype(np.int32),
                }
                yield _dealt(batch, text + row, rank, buckets, columns)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket"]):
            rank, half, at = _flat(group, "rank", "half", "at")
            order = np.lexsort((half, rank))
            number, n = _grouped(rank[order], half[order])
            order = order[n[number] > 1]
            yield _with_document(group, order, {"at": at[order], "size": np.ones(len(order), np.int32)})

    windows = planned.mapInArrow(rank_windows, f"{lists}, rank array<long>, half array<int>, at array<int>")
    found = windows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(find, f"{owner}, at int, size int")
    stretches = marked.where(F.col("mark").bitwiseAND(REPEATED) > 0).select("doc_id", "version", "at", "size")
    covered = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size") - 1 + length).alias("end"))
    return (
        stretches.unionAll(found)
        .groupBy("doc_id", "version")
        .agg(F.collect_set(covered).alias("covered"))
        .select("doc_id", "version", "covered.start", "covered.end")
    )


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes that ``repeated_byte_spans`` finds.

    One row per row of ``docs``: ``doc_id, version, n_bytes, n_removed,
    n_spans`` and the remaining bytes as ``kept`` (removal may cut through a
    character, so they are not text).  Strings are judged on the input and
    never reach across texts.  Rows that repeat a text repeat each other.
    Missing texts are empty.
    """
    keyed = keyed_texts(docs)
    found = repeated_byte_spans(keyed, length)
    joined = keyed.join(found, same_document(keyed, found), "left").select(keyed["doc_id"], keyed["version"], "text", "start", "end")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures, kept = [], []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, starts, ends in zip(texts, batch.column("start"), batch.column("end"), strict=True):
                pieces, at, n_spans = [], 0, 0
                if starts.is_valid:
                    first, last = spans.merged(starts.values.to_numpy(), ends.values.to_numpy())
                    n_spans = len(first)
                    for start, end in zip(first.tolist(), last.tolist(), strict=True):
                        pieces.append(text[at:start])
                        at = end
                kept.append(b"".join([*pieces, text[at:]]))
                figures.append((len(text), len(text) - len(kept[-1]), n_spans))
            columns = np.array(figures, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), *map(pa.array, columns), pa.array(kept, pa.binary())],
                ["doc_id", "version", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, version long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document inside strings of 400 bytes that occur again, and a digest of what is kept."""
    return without_repeated_bytes(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
