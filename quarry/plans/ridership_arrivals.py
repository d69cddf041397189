"""Per-year ridership collections kept current as source files arrive.

A delivery holds any number of source files, late ones for earlier years
included.  Files that have arrived before are skipped.  The rows of the others go
to one folder per year in a batch of their own, so a delivery writes only the
years it holds and never rewrites a collection.  The arrival log names each batch
that counts: it is written last, so a delivery that failed half-way leaves nothing
that readers see, and can simply be delivered again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import with_row_index
from quarry.session import input_tag, job_dir
from quarry.sources.files import read_collections
from quarry.sources.snapshots import read_latest_snapshot, write_snapshot
from quarry.sources.tables import read_table

LOG_SCHEMA = "arrival_no int, source_file string, year int, n_rows bigint, trips bigint, year_total bigint, batch string"


def arrival_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per arrived file and year in it: arrival_no (from 1), source_file,
    year, n_rows, trips, year_total (trips of the year's collection once the file is in) and batch."""
    log = read_latest_snapshot(spark, f"{root}/log")
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def read_years(spark: SparkSession, root: str, years: Sequence[int] | None = None) -> DataFrame:
    """The stored rows of the given years, or of all; other years' folders are not opened."""
    counted = arrival_log(spark, root).select("batch").distinct()
    return read_collections(spark, f"{root}/rows", years).join(counted, "batch", "left_semi").drop("batch")


def receive(delivery: DataFrame, root: str) -> DataFrame:
    """Add the files of ``delivery`` that have not arrived yet and return the arrival log.

    Rows need source_file, loaded_at, year and trip_count.  Files arrive in order
    of their earliest loaded_at, ties by name; null trip counts add nothing.
    """
    spark = delivery.sparkSession
    log = arrival_log(spark, root)
    new = delivery.join(log.select("source_file").distinct(), "source_file", "left_anti")
    if new.isEmpty():
        return log
    batch = f"b-{uuid.uuid4().hex}"
    path = f"{root}/rows/batch={batch}"
    new.sortWithinPartitions("year").write.partitionBy("year").parquet(path)
    parts = (spark.read.parquet(path).groupBy("source_file", "year")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trips"), F.min("loaded_at").alias("_at")))
    files = with_row_index(parts.groupBy("source_file").agg(F.min("_at").alias("_at")), [F.col("_at"), F.col("source_file")], "_i")
    known = log.groupBy(F.col("year").alias("_year")).agg(F.sum("trips").alias("_before"))
    last = log.agg(F.coalesce(F.max("arrival_no"), F.lit(0)).alias("_last"))
    so_far = F.sum("trips").over(Window.partitionBy("year").orderBy("arrival_no"))
    added = (parts.join(files.select("source_file", "_i"), "source_file").join(F.broadcast(last)).join(known, F.col("year") == F.col("_year"), "left")
             .withColumn("arrival_no", (F.col("_last") + F.col("_i") + 1).cast("int"))
             .select("arrival_no", "source_file", "year", "n_rows", "trips", (F.coalesce("_before", F.lit(0)) + so_far).alias("year_total"),
                     F.lit(batch).alias("batch")))
    return spark.read.parquet(write_snapshot(log.unionByName(added), f"{root}/log"))


def run_ridership_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the folder's ridership files and return the log of all arrivals."""
    log = receive(read_table(spark, data_dir, "ridership"), f"{job_dir(spark, 'ridership_arrivals')}/{input_tag(data_dir)}")
    return log.drop("batch")


# ---- DuckDB statement of the same result, used by the tests ------------------

RIDERSHIP_ARRIVALS_SQL = """
WITH files AS (
  SELECT source_file, row_number() OVER (ORDER BY min(loaded_at), source_file)::INT AS arrival_no FROM ridership GROUP BY source_file),
parts AS (
  SELECT source_file, year, count(*) AS n_rows, coalesce(sum(trip_count), 0)::BIGINT AS trips FROM ridership GROUP BY source_file, year)
SELECT arrival_no, source_file, year, n_rows, trips, (sum(trips) OVER (PARTITION BY year ORDER BY arrival_no))::BIGINT AS year_total
FROM parts JOIN files USING (source_file)
"""
