"""Approximate nearest neighbours by a permutation index.

A few hundred vectors of the table serve as pivots.  Every vector is described
by the order in which the pivots lie around it, nearest first.  Vectors near
each other see the pivots in nearly the same order, so the footrule distance
of two orders, the sum of the pivots' differences in rank, predicts their
nearness.  Each vector is posted in the inverted files of its nearest pivots.
A query reads the files of its own nearest pivots, ranks what it finds by
footrule and compares only the best with the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import settle
from quarry.sources.tables import read_table

BLOCK_ROWS, QUERY_ROWS = 8192, 1024


def choose_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """Up to ``pivots`` distinct directions, drawn by a hash of the id."""
    drawn = vectors.orderBy(F.xxhash64(F.lit("pivot"), "vec_id"), "vec_id").limit(4 * pivots).select("_vector").toPandas()
    if drawn.empty:
        return np.zeros((0, 0))
    unit = _unit(np.stack(drawn["_vector"]))
    _, first = np.unique(unit.round(6), axis=0, return_index=True)
    return unit[np.sort(first)[:pivots]]


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pivot_ranks(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Row i, column p: the rank of pivot p among the pivots around vector i, 0 for the nearest."""
    order = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return ranks


def footrule(ranks: np.ndarray, own_ranks: np.ndarray) -> np.ndarray:
    """Footrule distance of every row of ``ranks`` from ``own_ranks``.  The rows are
    overwritten with their differences, and summed in the narrowest type that holds
    the distance of two opposite orders."""
    ranks -= own_ranks
    widest = np.min_scalar_type(ranks.shape[1] ** 2 // 2)
    return np.abs(ranks, out=ranks).sum(axis=1, dtype=widest).astype(np.int64)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 k: int, files: int, candidates: int) -> pd.DataFrame:
    """Up to k nearest of a block's vectors for each query, as (query_id, vec_id, score)."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Equal vectors are one entry with several ids, so a frequent vector can't crowd out others.
    _, first, entry = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    entry = entry.ravel()
    members = np.argsort(entry, kind="stable")
    starts = np.searchsorted(entry[members], np.arange(len(first) + 1))
    unit, wanted = _unit(vectors[first]), _unit(queries)
    ranks, query_ranks = pivot_ranks(unit, pivots), pivot_ranks(wanted, pivots)
    posted = [np.flatnonzero(ranks[:, p] < files) for p in range(len(pivots))]
    out = []
    for q, own, own_ranks in zip(query_ids, wanted, query_ranks, strict=True):
        found = np.zeros(len(unit), bool)
        for p in np.flatnonzero(own_ranks < files):
            found[posted[p]] = True
        near = np.flatnonzero(found)
        if len(near) < candidates:
            near = np.arange(len(unit))
        if len(near) > candidates:
            near = near[np.argpartition(footrule(ranks[near], own_ranks), candidates)[:candidates]]
        scores = unit[near] @ own
        best = near[scores >= np.partition(scores, -min(len(scores), k + 1))[-min(len(scores), k + 1)]] if len(near) else near
        for e in best:
            same = ids[members[starts[e]: starts[e + 1]]]
            same = same[same != q][:k]
            out.append((np.full(len(same), q), same, np.full(len(same), unit[e] @ own)))
    if not out:
        return pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    found_ids, near_ids, scores = (np.concatenate(column) for column in zip(*out, strict=True))
    hits = pd.DataFrame({"query_id": found_ids, "vec_id": near_ids, "score": scores})
    return hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, pivots: int = 256, files: int = 32,
                       candidates: int = 2000) -> DataFrame:
    """The k rows of largest cosine for every row that ``queries`` holds for.

    ``vectors`` has (vec_id, embedding).  Every row is indexed; only the pivots
    are a sample, of at most ``pivots`` vectors.  Each block of the index offers
    its best ``candidates`` distinct vectors by footrule to the exact measure.
    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to
    the smaller vec_id; a row is never its own neighbour.

    Null and zero vectors, those with null or non-finite components, and those
    whose length isn't the most frequent one (of several the longest) take no part.  With k or fewer other rows
    a query gets them all.  vec_id must be distinct.
    """
    usable = (F.col("_vector").isNotNull() & (F.size("_vector") > 0)
              & F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("_vector", lambda x: x != 0))
    rows = settle(vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("_vector"), F.coalesce(queries, F.lit(False)).alias("_asks"))
                  .filter(usable))
    lengths = rows.groupBy(F.size("_vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.count_if("_asks").alias("n_queries"))
    width, n, n_queries = lengths.orderBy(F.desc("n"), F.desc("width")).first() or (0, 0, 0)
    rows = rows.filter(F.size("_vector") == width)
    around = choose_pivots(rows, pivots)
    n_blocks, n_chunks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_queries // QUERY_ROWS))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    index = rows.select("vec_id", F.col("_vector").alias("vector"), F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"),
                        every(n_chunks).alias("chunk"))
    asked = rows.filter("_asks").select(F.col("vec_id").alias("query_id"), F.col("_vector").alias("query"),
                                        F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks)).cast("int").alias("query_chunk"), every(n_blocks).alias("query_block"))

    def search(block: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        if block.empty or chunk.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(block["vec_id"].to_numpy(), np.stack(block["vector"]), chunk["query_id"].to_numpy(), np.stack(chunk["query"]),
                            around, k, files, candidates)

    found = (index.groupBy("block", "chunk").cogroup(asked.groupBy("query_block", "query_chunk"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
