"""Incremental jobs on Structured Streaming.

Sources are folders where new Parquet files land.  Each job keeps its
progress in a checkpoint folder and its results in tables under an output
folder; ``run_until_idle`` processes whatever has arrived and stops, so a
scheduler can start the same job again later (or after a failure) and it
resumes where it left off.  Results are written by replacing keyed rows,
never by blind appends, so a replayed micro-batch leaves them unchanged.
No watermark is used anywhere: late rows are always taken in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving under ``source`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_until_idle(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                   name: str | None = None) -> None:
    """Run ``handle(batch, batch_id)`` over everything that has arrived, then stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
