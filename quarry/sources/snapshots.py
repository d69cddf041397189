"""Snapshot tables: each write is a new numbered version (v=0, v=1, ...) of a
table folder.  A job never overwrites or deletes the version it (or anyone)
is reading; "replacing" a table means committing a newer version, and readers
take the newest version that has its _SUCCESS marker, so an interrupted write
is never picked up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def list_entries(spark: SparkSession, root: str) -> list[tuple[str, bool]]:
    """(name, committed) of every entry directly under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        p = status.getPath()
        out.append((p.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))))
    return out


def _version_numbers(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    committed, every = [], []
    for name, ok in list_entries(spark, root):
        if name.startswith("v=") and name[2:].isdigit():
            every.append(int(name[2:]))
            if ok:
                committed.append(int(name[2:]))
    return committed, every


def next_version_path(spark: SparkSession, root: str) -> str:
    """A fresh v=N folder under ``root`` (beyond every existing one, committed
    or not, so nothing is ever written over)."""
    _, every = _version_numbers(spark, root)
    return f"{root.rstrip('/')}/v={max(every) + 1 if every else 0}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    committed, _ = _version_numbers(spark, root)
    return f"{root.rstrip('/')}/v={max(committed)}" if committed else None


def write_snapshot(df: DataFrame, root: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                   options: Mapping[str, object] | None = None) -> str:
    """Write ``df`` as the next version under ``root`` and return its path."""
    path = next_version_path(df.sparkSession, root)
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_latest_snapshot(spark: SparkSession, root: str, fmt: str = "parquet",
                         options: Mapping[str, object] | None = None) -> DataFrame | None:
    """The newest committed version under ``root``, or None."""
    path = latest_version_path(spark, root)
    return None if path is None else spark.read.format(fmt).options(**(options or {})).load(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back: one job, and the lineage of iterative jobs is cut, so a
    lost executor recomputes from the written step only."""
    import uuid

    from quarry.session import checkpoint_root

    path = f"{checkpoint_root(df.sparkSession)}/quarry/materialized/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
