"""Sharding by a k-d tree over document metadata.

The documents are points in a space of metadata dimensions.  A node of the
tree holds a box of that space and the number of shards it must still become.
It is cut along its widest dimension at the weighted median, or at the
weighted third and so on where the shards don't halve evenly, until every node
is one shard.  A shard then holds documents that are alike, and all shards
hold about the same number of bytes.

Cuts are found without sorting: a histogram of bytes over the node's box shows
the bin where the cut must lie, and that bin gets a histogram of its own until
it holds a single value.  All nodes of a level are searched in the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import bits_for, running_total, settle, values_frame, whole_text
from quarry.sources.tables import read_table

#: A coordinate has 14 bits of the dimension's value and then 20 bits of a hash of the id, which orders equal values.
VALUE_BITS, TIE_BITS = 14, 20
BINS = 1 << 17


def _coordinates(points: DataFrame, names: list[str]) -> DataFrame:
    """Replace the dimensions' values by whole numbers _d0, _d1, ...  that order the rows of the table."""
    everything = points.agg(*[f(n) for n in names for f in (F.min, F.max)]).first()
    tie = F.pmod(F.xxhash64(F.lit("tie"), "doc_id", "_row"), F.lit(1 << TIE_BITS))
    for i, name in enumerate(names):
        low, high = everything[2 * i], everything[2 * i + 1]
        scale = ((1 << VALUE_BITS) - 1) / (high - low) if low is not None and high > low else 0.0
        value = F.coalesce(F.floor((F.col(name) - F.lit(low or 0.0)) * scale), F.lit(0))
        points = points.withColumn(f"_d{i}", F.shiftleft(value, TIE_BITS) + tie)
    return points.drop(*names)


def _cuts(rows: DataFrame, nodes: dict[int, tuple[int, int]], n_dims: int) -> list[tuple[int, int, int]]:
    """(node, dimension, cut) of every node that holds several shards; ``nodes``: its first shard and their number."""
    open_nodes = {n: k for n, (_, k) in nodes.items() if k > 1}
    edges = [f(f"_d{i}").alias(f"{f.__name__}{i}") for i in range(n_dims) for f in (F.min, F.max)]
    search = {}
    for r in rows.filter(F.col("_node").isin(list(open_nodes))).groupBy("_node").agg(F.sum("size").alias("size"), *edges).collect():
        dim = max(range(n_dims), key=lambda i: r[f"max{i}"] - r[f"min{i}"])
        k = open_nodes[r["_node"]]
        search[r["_node"]] = [dim, r[f"min{dim}"], r[f"max{dim}"] + 1, r["size"] * (k // 2) / k]
    found = []
    while search:
        spec = values_frame(rows.sparkSession, [("_node", "int"), ("_dim", "int"), ("_low", "bigint"), ("_high", "bigint"), ("_wanted", "double"), ("_width", "bigint")],
                            [(n, *s, max(1, -(-(s[2] - s[1]) // BINS))) for n, s in search.items()])
        at = F.element_at(F.array(*[f"_d{i}" for i in range(n_dims)]), F.col("_dim") + 1)
        bins = (rows.join(F.broadcast(spec), "_node").withColumn("_at", at)
                .filter((F.col("_at") >= F.col("_low")) & (F.col("_at") < F.col("_high")))
                .groupBy("_node", "_wanted", "_width", "_dim", (F.col("_low") + F.floor((F.col("_at") - F.col("_low")) / F.col("_width")) * F.col("_width")).alias("_bin"))
                .agg(F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_rows")))
        upto = Window.partitionBy("_node").orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        crossing = (bins.withColumn("_upto", F.sum("_size").over(upto)).filter("_upto >= _wanted")
                    .groupBy("_node").agg(F.min(F.struct("_bin", "_upto", "_size", "_rows", "_width", "_wanted", "_dim")).alias("b")))
        for n, b in crossing.collect():
            if b["_width"] == 1 or b["_rows"] == 1:  # the bin goes to the side that it fits better
                left = b["_upto"] - b["_wanted"] <= b["_size"] / 2
                found.append((n, b["_dim"], b["_bin"] + (b["_width"] if left else 0)))
                del search[n]
            else:
                search[n] = [b["_dim"], b["_bin"], b["_bin"] + b["_width"], b["_wanted"] - (b["_upto"] - b["_size"])]
    return found


def shard_documents(docs: DataFrame, dimensions: Mapping[str, Column], size: Column,
                    shards: int | None = None, target_bytes: int = 1 << 30, keep: tuple[str, ...] = ()) -> DataFrame:
    """Put every row of ``docs`` into a shard, by metadata and near equal sizes.

    ``dimensions``: numeric expressions by name; ``size``: bytes of a row, above
    0.  There are ``shards`` shards, or else as many as make ``target_bytes``
    each.  Returns doc_id, size, shard (from 0), slot (the row's place in its
    shard, gapless from 0) and the columns of ``docs`` named in ``keep``.

    A null metadata value counts as the smallest.  Rows with equal metadata,
    copies too, may fall into different shards: a hash of the id orders them, so
    no group of copies makes a shard too large.  Repeated rows are placed each.
    With fewer rows than shards some shards stay empty; an empty table gives no
    rows.  Only one row per node of the tree comes to Spark's driver.
    """
    names = [f"_m{i}" for i in range(len(dimensions))]
    points = settle(docs.select("doc_id", *keep, size.cast("bigint").alias("size"), F.monotonically_increasing_id().alias("_row"),
                                *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values(), strict=True)]))
    total, n_rows = points.agg(F.sum("size"), F.count(F.lit(1))).first()
    shards = shards or max(1, round((total or 0) / target_bytes))
    rows = _coordinates(points, names).withColumn("_node", F.lit(0))
    nodes = {0: (0, shards)}
    while n_rows and any(k > 1 for _, k in nodes.values()):
        cuts = _cuts(rows, nodes, len(names))
        if not cuts:
            break
        below = {}
        for n, (first, k) in nodes.items():
            below |= {2 * n + 1: (first, k // 2), 2 * n + 2: (first + k // 2, k - k // 2)} if k > 1 else {2 * n + 1: (first, k)}
        spec = values_frame(rows.sparkSession, [("_node", "int"), ("_dim", "int"), ("_cut", "bigint")], cuts)
        at = F.element_at(F.array(*[f"_d{i}" for i in range(len(names))]), F.col("_dim") + 1)
        rows = settle(rows.join(F.broadcast(spec), "_node", "left")
                      .withColumn("_node", F.col("_node") * 2 + F.when(at >= F.col("_cut"), 2).otherwise(1))
                      .drop("_dim", "_cut"))
        nodes = below
    spec = values_frame(rows.sparkSession, [("_node", "int"), ("shard", "int")], [(n, first) for n, (first, _) in nodes.items()])
    placed = (rows.join(F.broadcast(spec), "_node")
              .withColumn("_order", F.pmod(F.xxhash64(F.lit("slot"), "doc_id", "_row"), F.lit(1 << 32))))
    return (running_total(placed, ["shard"], "_order", F.lit(1), "slot", 32, bits_for(n_rows))
            .select("doc_id", "size", "shard", "slot", *keep))


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, near each other in length, source, language and age."""
    text = whole_text()
    docs = (read_table(spark, data_dir, "documents")
            .select("doc_id", (F.octet_length(text) + 8).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                    F.crc32(F.encode(F.coalesce("source", F.lit("")), "UTF-8")).alias("source"),
                    F.crc32(F.encode(F.coalesce("lang", F.lit("")), "UTF-8")).alias("lang")))
    placed = shard_documents(docs, {"length": F.log("size"), "source": F.col("source"), "lang": F.col("lang"), "age": F.col("doc_id")},
                             F.col("size"), shards=24, keep=("text_crc32",))
    return placed.select("doc_id", F.col("size").cast("bigint").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
                         "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
