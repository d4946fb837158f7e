"""Table access by name under a root folder.

Each table is stored as Parquet at ``<root>/<name>.parquet`` (a file or a
folder of files, optionally partitioned).  Reads are lazy, so later
projections and filters prune columns and push predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema

