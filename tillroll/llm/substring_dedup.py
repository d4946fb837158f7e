"""Removal of word sequences that an earlier document already holds.

Consecutive windows of words that share a minimiser - the smallest hash of two
neighbouring words inside them - form one run.  Each run travels once, as a
packed piece of text, to the bucket of its minimiser.  Equal windows have
equal minimisers and meet there, where sorting finds the first document of
every window exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.frames import documents, keyed_texts, same_document
from tillroll.llm.graph import sorted_groups
from tillroll.llm.near_dedup import STEPS

BUCKET_BYTES = 4 << 20
LAST = np.iinfo(np.int64).max
RUNS = "bucket int, docs array<long>, versions array<int>, firsts array<int>, sizes array<int>, n_bytes long, packed binary"


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` consecutive ones."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _window_keys(keys: np.ndarray, width: int) -> np.ndarray:
    total = np.zeros(max(0, len(keys) - width + 1), np.uint64)
    for i in range(width):
        total += keys[i : i + len(total)] * STEPS[i]
    return spans.mixed(total)


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given pieces of ``data`` one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _runs(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Minimiser, text number, first word, first byte, end byte, content key and number of words of every run."""
    start, end, first_word = spans.words(data, offsets)
    if len(start) < width:
        return (np.zeros(0, np.int64),) * 7
    keys = spans.Fingerprints(data).of(start, end)
    pairs = spans.mixed(keys[:-1] * STEPS[0] + keys[1:] * STEPS[1]) >> np.uint64(1)
    # Pairs of short words are frequent; they come last so that few runs share a minimiser by chance.
    pairs |= (((end - start)[:-1] + (end - start)[1:] < 9).astype(np.uint64)) << np.uint64(63)
    smallest = _minima(pairs, width - 1)
    text = np.searchsorted(first_word, np.arange(len(smallest)), "right") - 1
    inside = np.arange(len(smallest)) + width <= first_word[text + 1]
    opens = inside & np.r_[True, (smallest[1:] != smallest[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])]
    closes = inside & np.r_[opens[1:] | ~inside[1:], True]
    a, b = np.flatnonzero(opens), np.flatnonzero(closes) + width  # words of the run: a..b-1
    # Summed over whole windows, not words: runs with equal keys hold the same windows.
    sums = np.r_[np.uint64(0), np.cumsum(_window_keys(keys, width), dtype=np.uint64)]
    content = spans.mixed(sums[b - width + 1] - sums[a] + (b - a).astype(np.uint64))
    return smallest[a], text[a], a - first_word[text[a]], start[a], end[b - 1], content, b - a


def _packed_runs(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Runs of all documents by bucket.

    Of a run that one slice of the input holds several times, only the first
    document's travels.  The others go as a whole: they have no text, and
    their size is their number of words below zero.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(LAST).to_numpy(zero_copy_only=False)
            versions = batch.column("version").to_numpy()
            for row, _, data, offsets in spans.slices(batch.column("text")):
                smallest, text, first, begin, end, content, n_words = _runs(data, offsets, width)
                if not len(smallest):
                    continue
                text = text + row
                order = np.lexsort((ids[text], content))
                fresh = np.r_[True, content[order][1:] != content[order][:-1]]
                leader = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
                repeated = np.zeros(len(order), bool)
                repeated[order] = ids[text[order]] > ids[text[leader]]
                size = np.where(repeated, -n_words, end - begin)
                bucket = (spans.mixed(smallest) % np.uint64(buckets)).astype(np.int32)
                by_bucket = np.argsort(bucket, kind="stable")
                cuts = np.r_[0, np.flatnonzero(np.diff(bucket[by_bucket])) + 1, len(by_bucket)]
                yield from _rows(codec, bucket, by_bucket, cuts, ids[text], versions[text], first, begin, size, data)

    return docs.mapInArrow(pack, RUNS)


def _rows(codec, bucket, order, cuts, ids, versions, first, begin, size, data) -> Iterator[pa.RecordBatch]:
    packed, n_bytes = [], []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = order[a:b]
        text = _gathered(data, begin[part], np.maximum(size[part], 0))
        n_bytes.append(len(text))
        packed.append(codec.compress(text.tobytes(), asbytes=True))
    ends = cuts.astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (ids, versions, first.astype(np.int32), size.astype(np.int32))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(bucket[order[cuts[:-1]]]), *lists, pa.array(n_bytes, pa.int64()), pa.array(packed, pa.binary())],
        ["bucket", "docs", "versions", "firsts", "sizes", "n_bytes", "packed"],
    )


def _repeated_in(group: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Document, version, first word and end word of every stretch of one bucket that an earlier document holds."""
    codec = pa.Codec("zstd")
    ids, versions, firsts, sizes = (
        group.column(name).combine_chunks().flatten().to_numpy() for name in ("docs", "versions", "firsts", "sizes")
    )
    whole = sizes < 0
    found = [(ids[whole], versions[whole], firsts[whole], firsts[whole] - sizes[whole])]
    ids, versions, firsts, sizes = (x[~whole] for x in (ids, versions, firsts, sizes))
    parts = zip(group.column("packed").to_pylist(), group.column("n_bytes").to_pylist(), strict=True)
    data = np.frombuffer(b"".join(codec.decompress(packed, n, asbytes=True) for packed, n in parts if n), np.uint8)
    keys, first_word = spans.word_keys(data, np.r_[0, np.cumsum(sizes, dtype=np.int64)])
    if len(keys) >= width:
        windows = _window_keys(keys, width)
        run = np.repeat(np.arange(len(ids)), np.diff(first_word))[: len(windows)]
        at = np.flatnonzero(np.arange(len(windows)) + width <= first_word[run + 1])
        order = at[np.lexsort((ids[run[at]], windows[at]))]
        fresh = np.r_[True, windows[order][1:] != windows[order][:-1]]
        leader = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        later = ids[run[order]] > ids[run[leader]]
        order, leader = order[later], leader[later]
        equal = np.ones(len(order), bool)
        for i in range(width):  # word by word, so that no chance agreement of window keys counts
            equal &= keys[order + i] == keys[leader + i]
        gone = np.sort(order[equal])
        if len(gone):
            opens = np.r_[True, (np.diff(gone) > 1) | (np.diff(run[gone]) > 0)]
            first, last = gone[opens], gone[np.r_[opens[1:], True]]
            own = run[first]
            offset = firsts[own] - first_word[own]
            found.append((ids[own], versions[own], first + offset, last + offset + width))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def repeated_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """``spans`` of words (``start`` to before ``end``, from 0) that an earlier document holds, by ``doc_id, version``.

    A word belongs to a span if it lies in a window of ``width`` words that
    also starts in a document with a smaller id.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, ceil(n_bytes / BUCKET_BYTES))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket"]):
            ids, versions, start, end = _repeated_in(group, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == LAST), pa.array(versions), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["doc_id", "version", "start", "end"],
            )

    runs = _packed_runs(docs, width, buckets).repartition("bucket").sortWithinPartitions("bucket")
    found = runs.mapInArrow(find, "doc_id long, version int, start int, end int")
    return found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeated_spans(docs: DataFrame, width: int = 13) -> DataFrame:
    """Every document without the words that an earlier document holds in windows of ``width`` words.

    One row per row of ``docs``: ``doc_id, version, n_words, n_removed, text``;
    the kept words are joined by one blank.  Windows are judged on the input.
    Ids are whole numbers; documents without an id count as later than all
    others, and rows with equal ids never remove each other's words.  Missing
    texts have no words.
    """
    # Every run carries the version, which only has to tell apart texts of equal id, so a short hash does.
    keyed = keyed_texts(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")
    found = repeated_spans(keyed, width)
    joined = keyed.join(found, same_document(keyed, found), "left").select(keyed["doc_id"], keyed["version"], "text", "spans.start", "spans.end")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            rows = zip(*(batch.column(name).to_pylist() for name in ("text", "start", "end")), strict=True)
            for text, starts, ends in rows:
                words = text.encode().split()
                n_words.append(len(words))
                if starts:
                    keep = []
                    at = 0
                    for start, end in zip(*(x.tolist() for x in spans.merged(np.array(starts), np.array(ends))), strict=True):
                        keep += words[at:start]
                        at = end
                    words = keep + words[at:]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "version", "n_words", "n_removed", "text"],
            )

    return joined.mapInArrow(cut, "doc_id long, version int, n_words long, n_removed long, text string")


def document_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that windows of 13 words find in an earlier one, and a digest of what is kept."""
    return without_repeated_spans(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
