"""Everyday DataFrame operators: projection and renaming, casts, value
mapping and defaults, joins (including a nested lookup and a size-checked
dimension broadcast), counts, de-duplication, ordered keep-first/last,
per-group numbering, set operations, pivots, period deltas, array and JSON
helpers, column checks, dimensions and catalog tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import total_by, with_row_index

# ---- projections and predicates ------------------------------------------------------


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Explicit renames, or by default every space becomes an underscore."""
    m = dict(mapping) if mapping is not None else {c: c.replace(" ", "_") for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in m.items() if k in df.columns and k != v})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts that give null for bad input instead of failing the job."""
    return df.withColumns({c: F.trim(F.col(c)).try_cast(t) if dict(df.dtypes)[c] == "string"
                           else F.col(c).try_cast(t) for c, t in types.items()})


def add_columns(df: DataFrame, exprs: Mapping[str, Column | object]) -> DataFrame:
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Half-open range lo <= x < hi."""
    return df.filter((F.col(col) >= lo) & (F.col(col) < hi))


def filter_min_length(df: DataFrame, col: str, n: int = 200) -> DataFrame:
    return df.filter(F.length(col) >= n)


def map_values(col: Column, mapping: Mapping, default=None) -> Column:
    """Look a value up in a literal map; unmapped values get ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, col)
    return F.coalesce(hit, F.lit(default)) if default is not None else hit


def fill_defaults(fallbacks: Sequence[Column], default) -> Column:
    """First non-null of several candidates, else a default."""
    return F.coalesce(*fallbacks, F.lit(default))


# ---- joins ------------------------------------------------------------------------------


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left outer equi-join with SQL semantics (null keys never match)."""
    return left.join(right, list(on), "left")


def lookup_nested(left: DataFrame, right: DataFrame, local: str, foreign: str, name: str) -> DataFrame:
    """One row per left row with its matching right rows as an array (empty
    when none).  The right side is grouped per key first, so the join
    carries one row per key; a single key's array is as large as its group,
    which the caller bounds."""
    nested = (right.groupBy(F.col(foreign).alias("_fk"))
              .agg(F.collect_list(F.struct(*right.columns)).alias(name)))
    joined = left.join(nested, left[local] == nested["_fk"], "left").drop("_fk")
    empty = F.array().cast(nested.schema[name].dataType)
    return joined.withColumn(name, F.coalesce(F.col(name), empty))


def nest_in_parts(df: DataFrame, key: str, order: Sequence[Column], name: str, size: int = 1000) -> DataFrame:
    """The rows of every key as arrays ``name`` of at most ``size`` structs, in
    ``order``: (key, part_no from 1, name).  Only the last part of a key is
    shorter.  Rows are numbered over range partitions and grouped part by part, so
    a key with most of the rows is spread over many tasks."""
    fields = [c for c in df.columns if c != key]
    placed = with_row_index(df, order, "_i", partition_by=[key])
    part = F.array_sort(F.collect_list(F.struct("_i", F.struct(*fields).alias("row"))))
    return (placed.groupBy(key, (F.floor(F.col("_i") / size) + 1).cast("int").alias("part_no"))
            .agg(part.alias("_p")).select(key, "part_no", F.col("_p.row").alias(name)))


def join_endpoints(pairs: DataFrame, nodes: DataFrame, key: str, a: str, b: str,
                   cols: Sequence[str]) -> DataFrame:
    """Attach node attributes to both ends of each pair (suffixes _a, _b)."""
    na = nodes.select(F.col(key).alias(a), *[F.col(c).alias(f"{c}_a") for c in cols])
    nb = nodes.select(F.col(key).alias(b), *[F.col(c).alias(f"{c}_b") for c in cols])
    return pairs.join(na, a, "left").join(nb, b, "left")


def filter_by_manifest(records: DataFrame, manifest: DataFrame, key: str) -> DataFrame:
    """Records that are both listed and present (each kept once per record row)."""
    return records.join(manifest.select(key), key, "left_semi")


def changed_rows(current: DataFrame, state: DataFrame, key: Sequence[str],
                 cols: Sequence[str]) -> DataFrame:
    """Rows that are new or whose tracked columns differ from the stored ones
    (null-safe comparison)."""
    s = state.select(*[F.col(k).alias(f"_s_{k}") for k in key], *[F.col(c).alias(f"_s_{c}") for c in cols])
    same = None
    for c in [*key, *cols]:
        term = current[c].eqNullSafe(s[f"_s_{c}"])
        same = term if same is None else same & term
    return current.join(s, same, "left_anti")


def enrich_from_dimension(df: DataFrame, dim: DataFrame, key: str,
                          max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Left join to a lookup table.  The lookup is broadcast only after its
    row count is checked against ``max_broadcast_rows``; larger lookups use a
    shuffle join.  Misses keep nulls."""
    small = dim.count() <= max_broadcast_rows
    return df.join(F.broadcast(dim) if small else dim, key, "left")


# ---- aggregates --------------------------------------------------------------------------


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"), F.avg(col).alias("avg"),
                  F.sum(col).alias("sum"), F.count(col).alias("count"))


def total_by_month(df: DataFrame, date: str, measure: str, year: str = "year") -> DataFrame:
    rows = df.withColumn("month", F.month(date))
    return total_by(rows, [year, "month"], measure, "total").orderBy(year, "month")


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Frequency of each non-null value (within each ``by`` group), most frequent first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(*by, col).count()
            .orderBy(*by, F.col("count").desc(), col))


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.select(*subset).distinct() if subset else df.distinct()


def pivot_categories(df: DataFrame, keys: Sequence[str], category: str, value: str,
                     names: Mapping[object, str], order: Column) -> DataFrame:
    """One column per category holding the value of the latest row by ``order``."""
    aggs = [F.max_by(F.when(F.col(category) == cat, F.col(value)),
                     F.when(F.col(category) == cat, order)).alias(name) for cat, name in names.items()]
    return df.groupBy(*keys).agg(*aggs)


def period_deltas(df: DataFrame, key: str, period: str, periods: Sequence, measure: str) -> DataFrame:
    """Totals per period (0 when absent) for keys present in the first period,
    and earlier-minus-later differences of consecutive periods."""
    tc = F.coalesce(F.col(measure), F.lit(0))
    agg = df.filter(F.col(period).isin(list(periods))).groupBy(key).agg(
        F.count(F.when(F.col(period) == periods[0], 1)).alias("_n0"),
        *[F.coalesce(F.sum(F.when(F.col(period) == p, tc)), F.lit(0)).alias(f"total_{p}") for p in periods])
    out = agg.filter("_n0 > 0").drop("_n0")
    for a, b in zip(periods, periods[1:]):
        out = out.withColumn(f"drop_{a}_{b}", F.col(f"total_{a}") - F.col(f"total_{b}"))
    return out


def concat_text(df: DataFrame, col: str, by: Sequence[str], order: Sequence[str], sep: str = " ") -> DataFrame:
    """Ordered string aggregation of one bounded group per key."""
    s = F.array_sort(F.collect_list(F.struct(*order, F.col(col).alias("_t"))))
    return df.groupBy(*by).agg(F.array_join(F.transform(s, lambda x: x["_t"]), sep).alias(col))


# ---- ordered windows -----------------------------------------------------------------------


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The last row per key under ``order`` (last write wins)."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def sequence_in_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "seq") -> DataFrame:
    """1-based counter per group, computed with the scalable row index so a
    dominant group is spread over range partitions."""
    return with_row_index(df, order, "_i", partition_by=by).withColumn(name, F.col("_i") + 1).drop("_i")


def first_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 2) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def stack_periods(df: DataFrame, key: str, period: str, measure: str, name: str = "stacked_below") -> DataFrame:
    """Cumulative total of the earlier periods of the same key."""
    w = Window.partitionBy(key).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(measure).over(w), F.lit(0)))


def slice_rows(df: DataFrame, order: Sequence[Column], offset: int = 0, n: int = 5) -> DataFrame:
    """The ordered rows offset .. offset + n - 1 (a top-k read, not a full sort)."""
    return df.orderBy(*order).offset(offset).limit(n) if offset else df.orderBy(*order).limit(n)


# ---- set operations -----------------------------------------------------------------------------


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates and null-filling missing columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def distinct_across(df: DataFrame, cols: Sequence[str], name: str = "value") -> DataFrame:
    """Distinct non-null values found in any of several columns."""
    return (df.select(F.explode(F.array(*cols)).alias(name)).filter(F.col(name).isNotNull()).distinct())


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set difference of tuples."""
    return a.subtract(b)


# ---- array, vector and JSON columns -------------------------------------------------------------


def sigmoid_threshold(logits: Column, t: float = 0.5) -> Column:
    """Logits to 0/1 predictions: sigmoid(x) >= t."""
    return F.transform(logits, lambda x: F.when(F.lit(1.0) / (F.lit(1.0) + F.exp(-x)) >= t, 1).otherwise(0))


def array_field_sum(col: Column, field: str) -> Column:
    """Sum of one field over an array of structs; 0 for an empty or null array."""
    return F.aggregate(F.coalesce(col, F.array()), F.lit(0).cast("bigint"),
                       lambda acc, s: acc + F.coalesce(s[field], F.lit(0)).cast("bigint"))


def vector_to_columns(df: DataFrame, cols: Sequence[str], size: int, prefix: str = "Vector_") -> DataFrame:
    """Concatenate array columns and widen them to 1-based numbered columns."""
    cat = F.concat(*cols)
    return df.select("*", *[F.element_at(cat, i).alias(f"{prefix}{i}") for i in range(1, size + 1)])


def distinct_nonempty(cols: Sequence[str], suffix: str = "") -> Column:
    """Sorted set of the non-empty values of several columns, each suffixed."""
    vals = F.filter(F.array(*cols), lambda x: x.isNotNull() & (x != ""))
    return F.array_sort(F.array_distinct(F.transform(vals, lambda x: F.concat(x, F.lit(suffix)))))


def parse_json(df: DataFrame, col: str, schema: str) -> DataFrame:
    """JSON text to typed columns with a fixed schema (bad text gives nulls)."""
    return df.withColumn("_j", F.from_json(F.col(col).cast("string"), schema)).select("*", "_j.*").drop("_j")


def rows_to_json(df: DataFrame, as_bytes: bool = False) -> DataFrame:
    """One JSON object per row, optionally as UTF-8 bytes."""
    j = F.to_json(F.struct(*df.columns))
    return df.select((F.encode(j, "UTF-8") if as_bytes else j).alias("value"))


# ---- checks, dimensions, catalog tables, batch hooks --------------------------------------------


def check_columns(df: DataFrame, spec: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Count violations of declared column rules in one pass: ``not_null``,
    ``max_length`` (characters) and ``type`` (a Spark type the text must cast
    to).  One row per (column_name, rule)."""
    checks = []
    for col, rules in spec.items():
        c = F.col(col)
        if rules.get("not_null"):
            checks.append((col, "not_null", c.isNull()))
        if "max_length" in rules:
            checks.append((col, "length", F.length(c) > int(rules["max_length"])))
        if "type" in rules:
            t = F.trim(c.cast("string"))
            checks.append((col, "type", (t != "") & t.try_cast(str(rules["type"])).isNull()))
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                      for i, (_, _, cond) in enumerate(checks)])
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(r).alias("rule"),
                                 F.col(f"c{i}").cast("bigint").alias("violations"))
                        for i, (n, r, _) in enumerate(checks)])
    return counts.select(F.explode(entries).alias("e")).select("e.*")


def build_dimension(df: DataFrame, col: str, prefix: str, order: Column, width: int = 2,
                    key_name: str | None = None) -> DataFrame:
    """Distinct values keyed prefix + number in order of first appearance
    (C01 ... C99, C100: padded, never truncated)."""
    firsts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.min(order).alias("_first"))
    numbered = with_row_index(firsts, [F.col("_first"), F.col(col)], "_i")
    return numbered.select(col, F.format_string(f"{prefix}%0{width}d", F.col("_i") + 1)
                           .alias(key_name or f"{col}_id"))


def create_tables(spark: SparkSession, ddl: Mapping[str, str], mode: str = "if_absent",
                  database: str | None = None) -> list[str]:
    """Create typed catalog tables from column DDL: ``if_absent`` keeps an
    existing table, ``replace`` recreates it, ``drop`` removes it."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    made = []
    for name, cols in ddl.items():
        full = f"{database}.{name}" if database else name
        if mode == "drop":
            spark.sql(f"DROP TABLE IF EXISTS {full}")
            continue
        verb = "CREATE OR REPLACE TABLE" if mode == "replace" else "CREATE TABLE IF NOT EXISTS"
        spark.sql(f"{verb} {full} ({cols}) USING parquet")
        made.append(full)
    return made


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a pandas function to row batches (Arrow transfer, one call per batch)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def write_stream_append(sdf: DataFrame, sink: str = "console", path: str | None = None,
                        checkpoint: str | None = None, name: str | None = None):
    """Append-mode pass-through of a stream to the console, memory or Parquet."""
    w = sdf.writeStream.outputMode("append").format(sink)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.start(path) if path else w.start()
