"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: A lookup of at most this many bytes may be copied to every executor.
BROADCAST_BYTES = 32 << 20
#: Rows that go to a Python worker at a time where each holds a whole text or set.
WIDE_ROWS = 1000


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD_PATTERN)).cast("bigint")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.  Later
    steps read one fixed copy, also after an executor is lost; Spark's context
    cleaner removes it once nothing refers to it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside this block pass at most ``WIDE_ROWS`` rows to Python at
    a time.  Spark's usual ten thousand whole texts take hundreds of megabytes in
    every worker and as many outside the executor's heap.  The session's own
    setting comes back at the end; results don't depend on it."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= WIDE_ROWS:
        spark.conf.set(name, str(WIDE_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def gathered(df: DataFrame, rows: int, rows_per_task: int = 50_000) -> DataFrame:
    """``df``, of about ``rows`` small rows, in as many partitions as they fill.
    Before a shuffle or a checkpoint this saves a file or two for each empty one."""
    return df.coalesce(max(8, -(-rows // rows_per_task)))


def join_by_size(big: DataFrame, small: DataFrame, on: str | Column | Sequence[str], how: str,
                 small_rows: int, row_bytes: int) -> DataFrame:
    """Join, copying ``small`` to the executors only if its counted size is
    within ``BROADCAST_BYTES``; beyond it both sides are shuffled."""
    return big.join(F.broadcast(small) if small_rows * row_bytes <= BROADCAST_BYTES else small, on, how)


def values_frame(spark: SparkSession, schema: Sequence[tuple[str, str]],
                 rows: Sequence[Sequence[int | float]]) -> DataFrame:
    """A small frame of numbers held in the plan itself."""
    columns = [f"CAST({name} AS {kind}) AS {name}" for name, kind in schema]
    tuples = ", ".join("(" + ", ".join(str(x) for x in row) + ")" for row in rows)
    names = ", ".join(name for name, _ in schema)
    return spark.sql(f"SELECT {', '.join(columns)} FROM VALUES {tuples} AS t({names})")


def running_total(df: DataFrame, group: Sequence[str], order: str, value: Column, name: str,
                  order_bits: int, bucket_bits: int, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that
    come earlier in ``order``, a whole number of ``order_bits`` bits.

    The leading ``bucket_bits`` bits of the order cut every group into buckets.
    A window runs inside each bucket and the buckets' sums, one row each, give
    the offsets, so that a group of any size spreads over many tasks.  ``df``
    is read twice and must give the same rows both times (see ``settle``).
    Rows that tie in ``order`` follow ``ties``, or each other in either order.
    """
    keys = [*group, "_bucket"]
    cut = df.withColumn("_bucket", F.shiftright(F.col(order), max(0, order_bits - bucket_bits))).withColumn("_value", value)
    inside = Window.partitionBy(*keys).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
                  .select(*keys, F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_offset")))
    return (cut.withColumn("_local", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
               .join(offsets, keys)
               .withColumn(name, F.col("_offset") + F.col("_local"))
               .drop("_bucket", "_value", "_local", "_offset"))


def bits_for(rows: int, rows_per_bucket: int = 20_000) -> int:
    """How many leading bits cut ``rows`` into buckets of about the given size."""
    return max(6, (rows // rows_per_bucket).bit_length())
