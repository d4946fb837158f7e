"""Compression of vectors to short codes by one codebook for each of their parts.

Vectors are cut into equal parts, and every part is replaced by the number of
the nearest entry in the codebook of its position.  The codebooks are fitted by
Lloyd's method with resident members: the parts lie where their entry is owned,
partitioned by (position, entry, salt).  Owners add up the members they hold,
and only parts whose nearest entry changes move to another owner.  The salt
spreads an entry that holds much of the data over several owners.

All arithmetic is on integers, so results do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import saved

OWNER_ROWS = 100_000
BLOCK = 4096


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has no missing or non-finite component."""
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.size(vector_col) > 0).where(~broken)


def _integers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, by vector, part and position within the part."""
    flat = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    return flat.astype(np.int64).reshape(len(vectors), parts, -1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry (the lower one of equals) and squared distance for every point.

    Exact for values up to 2**28.
    """
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Floating-point products are faster, and exact while every sum stays below 2**53.
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    table = entries.astype(kind)
    sizes = (table * table).sum(axis=1)
    found, distance = np.zeros((2, len(points)), np.int64)
    for at in range(0, len(points), BLOCK):
        block = points[at : at + BLOCK].astype(kind)
        apart = sizes - 2 * (block @ table.T)
        best = apart.argmin(axis=1)
        found[at : at + BLOCK] = best
        distance[at : at + BLOCK] = np.take_along_axis(apart, best[:, None], 1)[:, 0] + (block * block).sum(axis=1)
    return found, distance


def fit_codebooks(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Codebooks of ``usable_vectors`` as integers: by part, entry and position within the part.

    They start as the parts of the vectors with the smallest ids (missing ids
    last, ties by the vector); fewer vectors give fewer entries.  An entry
    without members stays as it is.  Repeated rows count each.  All vectors
    need one length, a multiple of ``parts``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    n, shortest, width = rows.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not n:
        return np.zeros((parts, 0, 0), np.int64)
    if shortest != width or width % parts:
        raise ValueError(f"vectors need one length, a multiple of {parts}; found {shortest} to {width}")
    width //= parts
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    codebooks = _integers(first.column("vector").combine_chunks(), parts, scale).transpose(1, 0, 2).copy()
    salts = ceil(n / OWNER_ROWS)
    member = "position int, entry int, salt int, part array<bigint>"

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _integers(batch.column("vector"), parts, scale)
            for position in range(parts):
                part = np.ascontiguousarray(points[:, position])
                entry, _ = nearest(part, codebooks[position])
                lists = pa.ListArray.from_arrays(np.arange(0, part.size + 1, width, dtype=np.int32), part.ravel())
                here = pa.array(np.full(len(part), position, np.int32))
                yield pa.RecordBatch.from_arrays([here, pa.array(entry.astype(np.int32)), batch.column("salt"), lists], ["position", "entry", "salt", "part"])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, old = (batch.column(name).to_numpy() for name in ("position", "entry"))
            points, entry = batch.column("part").flatten().to_numpy().reshape(-1, width), old.copy()
            for here in np.unique(position):
                own = position == here
                entry[own], _ = nearest(points[own], codebooks[here])
            columns = [batch.column("position"), pa.array(entry), batch.column("salt"), batch.column("part"), pa.array((entry != old).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["position", "entry", "salt", "part", "moved"])

    def at_owners(members: DataFrame) -> DataFrame:
        return saved(members.repartition("position", "entry", "salt"), "code-members")

    salted = rows.select("vector", F.pmod(F.xxhash64("id", "vector"), F.lit(salts)).cast("int").alias("salt"))
    members = at_owners(salted.mapInArrow(placed, member))
    for turn in range(rounds):
        if turn:
            checked = saved(members.mapInArrow(judged, f"{member}, moved int"), "code-members-checked", "moved")
            residents, movers = (checked.where(F.col("moved") == moved).drop("moved") for moved in (0, 1))
            members = residents.unionAll(at_owners(movers))
        sums = members.groupBy("position", "entry").agg(F.count("*").alias("n"), F.array(*(F.sum(F.get("part", F.lit(i))) for i in range(width))).alias("sums"))
        for position, entry, count, total in sums.collect():
            codebooks[position, entry] = np.array(total, np.int64) // count
    return codebooks


def with_codes(vectors: DataFrame, codebooks: np.ndarray, scale: int = 1024, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what it stands for."""

    @F.arrow_udf("code string, error bigint")
    def encode(column: pa.Array) -> pa.Array:
        points = _integers(column, len(codebooks), scale)
        found = [nearest(np.ascontiguousarray(points[:, i]), entries) for i, entries in enumerate(codebooks)]
        digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in digits], pa.string()), pa.array(error)], ["code", "error"])

    return vectors.withColumn("coded", encode(vector_col)).select(*vectors.columns, "coded.code", "coded.error")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries in decimal, comma-separated by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code and error of every usable vector, with the total error of its label."""
    vectors = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    codebooks = fit_codebooks(vectors)
    coded = saved(with_codes(vectors.select("vec_id", "label", "embedding"), codebooks).drop("embedding"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
