"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a stream, written as a pattern that only this name fits.
    A stream takes a plain path for a folder; a pattern finds a single file too."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table folder; columns are pruned and filters
    pushed into the scan by the optimizer, so callers select what they need."""
    return spark.read.parquet(table_path(data_dir, name))
