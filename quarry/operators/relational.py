"""General relational operators shared by the jobs.

All of them are plain DataFrame compositions: aggregations run as partial plus
final hash aggregates, rankings use partitioned windows (which Spark turns into
a per-partition group limit before the shuffle), and positional numbering uses
a range partition plus per-partition offsets instead of one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_by(df: DataFrame, keys: Sequence[ColumnLike], measure: str,
             name: str = "total") -> DataFrame:
    """Sum of ``measure`` per key; nulls count 0 and an all-null group gives 0."""
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.coalesce(F.col(measure), F.lit(0))), F.lit(0))
        .cast("bigint").alias(name))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken
    by the caller's order so that ranks are deterministic)."""
    if not group:
        # A global top-k is a TakeOrderedAndProject: each task keeps its own k
        # best rows and only those reach the final sort.
        top = df.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= k))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def share_of_total(df: DataFrame, count_col: str, by: Sequence[str],
                   name: str = "percent") -> DataFrame:
    """Each row's count as a percentage of the total of its ``by`` group."""
    w = Window.partitionBy(*by)
    return df.withColumn(name, F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(w))


def stable_hash(seed: int, purpose: str, *cols: ColumnLike) -> Column:
    """A 64-bit hash of the row's key, the seed and a purpose tag.

    Unlike ``rand(seed)`` it does not depend on partitioning or row order, so
    draws made from it are reproducible on any cluster layout.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(c) for c in cols])


def unit_draw(seed: int, purpose: str, *cols: ColumnLike) -> Column:
    """A reproducible uniform draw in [0, 1) derived from :func:`stable_hash`."""
    h = stable_hash(seed, purpose, *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def with_row_index(df: DataFrame, order: Sequence[Column], name: str = "row_index",
                   partition_by: Sequence[str] = (), total_name: str | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order``, optionally restarting per group.

    Rows are range-partitioned on (group, order) and sorted within each
    partition, so every partition holds a contiguous run of the order.  This
    frame is checkpointed: its rows and the per-partition counts taken from it
    (one row per partition and group present in it) then come from the same
    ranges, which Spark would otherwise sample anew for each.  The counts give
    each partition its starting offset.  No single task ever sees more than one
    range of the data, unlike a global ``row_number``.
    ``total_name`` adds the size of the row's group (or of the whole frame).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    group_cols = [F.col(g) for g in partition_by]
    sort_cols = group_cols + [_col(c) for c in order]
    ranged = (df.repartitionByRange(n, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("__ri_pid", F.spark_partition_id())
                .withColumn("__ri_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    checkpoint_root(spark)
    ranged = ranged.checkpoint()
    keys = ["__ri_pid", *partition_by]
    counts = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__ri_n"),
                                       F.min("__ri_local").alias("__ri_first"))
    before = Window.partitionBy(*partition_by).orderBy("__ri_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"__ri_o{i}") for i, k in enumerate(keys)], "__ri_first",
        F.coalesce(F.sum("__ri_n").over(before), F.lit(0)).alias("__ri_offset"),
        F.sum("__ri_n").over(Window.partitionBy(*partition_by)).alias("__ri_total"))
    cond = [F.col(k).eqNullSafe(F.col(f"__ri_o{i}")) for i, k in enumerate(keys)]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    out = ranged.join(offsets, on=cond_all)
    extra = [(F.col("__ri_offset") + F.col("__ri_local") - F.col("__ri_first")).alias(name)]
    if total_name:
        extra.append(F.col("__ri_total").alias(total_name))
    return out.select(*[F.col(c) for c in df.columns], *extra)


def with_running_sum(df: DataFrame, group: str, order: str, value: str, name: str, total_name: str, slices: int = 64) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group and over
    the whole group.  Any fixed order will do: rows are dealt to ``slices`` by a
    hash of ``order``, which is distinct within the group, and follow ``order``
    inside a slice, so that a group with most of the rows is summed by many tasks.
    ``df`` is read twice and must give the same rows both times."""
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)))
    sums = sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
    across = Window.partitionBy(group)
    offsets = sums.select(group, "_slice", F.coalesce(F.sum("_sum").over(across.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
                          F.sum("_sum").over(across).alias(total_name))
    inside = Window.partitionBy(group, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return local.join(offsets, [group, "_slice"]).select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name), total_name)


def exact_split(df: DataFrame, order: Sequence[Column], cuts: Sequence[tuple[str, Column]],
                default: str, partition_by: Sequence[str] = (), name: str = "split") -> DataFrame:
    """Assign split labels by position: ``cuts`` are (label, condition) pairs
    evaluated on ``_i`` (0-based position) and ``_n`` (group size)."""
    indexed = with_row_index(df, order, "_i", partition_by=partition_by, total_name="_n")
    label = F.lit(default)
    for lab, cond in reversed(list(cuts)):
        label = F.when(cond, F.lit(lab)).otherwise(label)
    return indexed.withColumn(name, label).drop("_i", "_n")


def metric_rows(df: DataFrame, metrics: Sequence[tuple[str, Column]],
                name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Unpivot one aggregated row into (metric, value) rows."""
    entries = [F.struct(F.lit(n).alias(name_col), c.cast("double").alias(value_col))
               for n, c in metrics]
    return df.select(F.explode(F.array(*entries)).alias("_m")).select("_m.*")


def pairs_within_groups(df: DataFrame, key: str, item: str, chunk: int = 1024) -> DataFrame:
    """Every pair (a, b), a < b, of distinct items sharing a group key, as
    (key, a, b).  A group of d items yields d(d-1)/2 pairs, which is the
    result itself, but no task builds more than ``chunk`` x d of them: the
    items of a group are split into ceil(d / chunk) salted slices on one side
    and replicated once per slice on the other, so a hub's pairs spread over
    many tasks instead of one."""
    items = df.select(F.col(key).alias("_k"), F.col(item).alias("_a")).filter(
        F.col("_k").isNotNull() & F.col("_a").isNotNull()).distinct()
    sizes = items.groupBy("_k").agg(F.count(F.lit(1)).alias("_d"))
    with_slices = items.join(sizes, "_k").withColumn("_s", F.greatest(F.lit(1), F.ceil(F.col("_d") / chunk)))
    left = with_slices.select("_k", "_a", F.pmod(F.xxhash64("_a"), F.col("_s")).alias("_slice"))
    right = with_slices.select(F.col("_k").alias("_k2"), F.col("_a").alias("_b"),
                               F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_s") - 1)).alias("_slice2"))
    joined = left.join(right, (left["_k"] == right["_k2"]) & (left["_slice"] == right["_slice2"])
                       & (left["_a"] < right["_b"]))
    return joined.select(F.col("_k").alias(key), F.col("_a").alias("a"), F.col("_b").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b), two columns of whole
    numbers; ``component`` is the smallest node that links reach.

    Each round links the larger neighbours of a node, then the smaller ones, to
    its smallest neighbour, until every component is a star around its smallest
    node.  Long chains shrink by a factor in each round instead of one hop.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    links = links.distinct().checkpoint()
    while True:
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("to"))
        outer = both.join(least, "node").filter("other > node").select(F.col("other").alias("hi"), F.col("to").alias("lo"))
        least = outer.groupBy("hi").agg(F.min("lo").alias("to"))
        inner = outer.join(least, "hi").filter("lo > to").select(F.col("lo").alias("hi"), F.col("to").alias("lo"))
        links = inner.union(least).distinct().checkpoint()
        several = links.groupBy("hi").count().filter("count > 1")
        inside = links.join(links.select(F.col("hi").alias("lo")), "lo", "left_semi")
        if several.isEmpty() and inside.isEmpty():
            break
    centres = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.toDF("node", "component").union(centres)


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of the non-null values per group (the middle value, or the
    mean of the two middle values).  Values are range-partitioned and
    numbered within each group, so even a group holding a third of the rows
    is spread over many tasks; only the one or two middle rows per group are
    aggregated."""
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    idx = with_row_index(vals, [F.col("_v")], "_i", partition_by=keys, total_name="_n")
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    mid = idx.filter((F.col("_i") == lo) | (F.col("_i") == hi))
    return mid.groupBy(*keys).agg(F.avg("_v").alias(name))


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy row-wise work over every core when the scan yields
    fewer splits than the cluster has task slots (a few large files).  Inputs
    that already have enough partitions are returned unchanged, so large
    tables are never shuffled for this."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
