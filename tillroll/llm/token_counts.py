"""Token counts of whole texts under a byte-pair vocabulary, without producing the tokens.

A text starts as one symbol per character.  The adjacent pair whose joined
text ranks first in the vocabulary is merged again and again; a heap yields
that pair and a linked list keeps the neighbours.  The count is the number of
initial symbols less the number of merges.  Characters outside the vocabulary
count one token per UTF-8 byte.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import documents

SPACE = "▁"
CACHED_UNITS = 250_000


def read_vocabulary(path: str) -> dict[str, float]:
    """Joined text -> rank (lower merges first) of a sentencepiece byte-pair model with identity normalisation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    if any(model.is_unused(i) for i in ids):
        raise ValueError("vocabularies with unused pieces are not supported")
    return {
        model.id_to_piece(i).replace(SPACE, " "): -model.get_score(i)
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }


def merged_length(unit: str, ranks: dict[str, float]) -> int:
    """Number of tokens that byte-pair merging leaves of ``unit``."""
    count = sum(1 if c in ranks else len(c.encode()) for c in unit)
    size = len(unit)
    text = list(unit)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := unit[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = after[left]
        if not text[left] or right >= size or text[left] + text[right] != pair:
            continue  # one of the two was merged with another neighbour meanwhile
        text[left], text[right] = pair, ""
        count -= 1
        after[left] = right = after[right]
        if right < size:
            before[right] = left
            if (pair := text[left] + text[right]) in ranks:
                heapq.heappush(heap, (ranks[pair], left, pair))
        if (previous := before[left]) >= 0 and (pair := text[previous] + text[left]) in ranks:
            heapq.heappush(heap, (ranks[pair], previous, pair))
    return count


class TokenCounter(dict):
    """Counts texts; remembers the counts of a bounded number of units.

    No entry of the vocabulary continues past a blank that follows other
    characters, so every run of blanks with the word behind it is merged on
    its own; the same holds for line breaks where no entry contains one.
    """

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        if any(" " in entry.lstrip(" ") for entry in ranks):
            pattern = r"(?s).+"
        elif any("\n" in entry for entry in ranks):
            pattern = r" *[^ ]+| +"
        else:
            pattern = r" *[^ \n]+| +|\n"
        self.units = re.compile(pattern).findall

    def __missing__(self, unit: str) -> int:
        if len(self) >= CACHED_UNITS:
            self.clear()
        count = merged_length(unit, self.ranks)
        if len(unit) < 64:
            self[unit] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.units(" " + text.replace(SPACE, " "))))


def with_token_counts(docs: DataFrame, vocabulary: dict[str, float], text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of every whole text in ``count_col`` (a column of that name is replaced).

    Missing and empty texts count zero.  The vocabulary is sent to every
    executor once; its size does not depend on the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return docs.withColumn(count_col, counts(F.col(text_col)))


def document_token_counts(spark: SparkSession, root: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = read_vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = documents(spark, root).select("doc_id", "text")
    return with_token_counts(docs, vocabulary).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
