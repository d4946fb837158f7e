"""Connected components and group-wise passes for the duplicate operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import saved


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches in which equal keys follow each other, also across batches."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        cuts = set()
        if batch.num_rows > 1:
            for key in keys:
                column = batch.column(key)
                cuts.update(pc.indices_nonzero(pc.not_equal(column[1:], column[:-1])).to_pylist())
        if waiting and any(waiting[-1].column(k)[-1] != table.column(k)[0] for k in keys):
            yield pa.concat_tables(waiting)
            waiting = []
        start = 0
        for cut in sorted(cuts):
            waiting.append(table.slice(start, cut + 1 - start))
            yield pa.concat_tables(waiting) if len(waiting) > 1 else waiting[0]
            waiting, start = [], cut + 1
        waiting.append(table.slice(start))
    if waiting:
        yield pa.concat_tables(waiting)


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges (a, b)``; the component is its smallest node.

    Alternates two steps that hang the neighbours of every node onto the
    smallest of them, until each component is a star.  All state stays in
    tables of the size of the edges.
    """

    def hung(links: DataFrame, upwards: bool) -> DataFrame:
        """Connect the larger (or the smaller) neighbours of each node to its smallest neighbour."""
        if upwards:
            around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            around = links
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "centre")
        moved = around.join(least, around["a"] == least["centre"]).select("a", "b", "least")
        if upwards:
            pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            pairs = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return pairs.where("a > b").distinct()

    # Every edge points from the larger node to the smaller one.
    links = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        links = saved(hung(hung(links, True), False), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
