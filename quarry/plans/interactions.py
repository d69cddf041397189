"""The drug-interaction graph: edges from drug-pair side-effect rows, graph
statistics, link-prediction labels and features, random walks and node
embeddings.

The interaction rows are heavily skewed (one drug sits in a tenth of all
rows), so the operators avoid per-vertex work that grows with the square of a
hub's degree where the result does not require it:

* triangles are listed once, at their lowest-ranked corner, after orienting
  every edge from the lower to the higher (degree, id) rank; a hub then has a
  small out-degree and no task enumerates its neighbour pairs, and the pairs
  are closed in the task that builds them;
* all-pairs labels come from generated index ranges joined back to the vertex
  index (an equi-join), not from a Cartesian product;
* random walks pick neighbours by their place in a vertex's packed list, so a
  step looks up one row per walker instead of expanding every candidate;
  biased (p, q) steps use rejection sampling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import exact_split, metric_rows, unit_draw, with_row_index
from quarry.operators.shared_keys import shared_keys, small_side
from quarry.session import checkpoint_root, input_tag, job_dir
from quarry.sources.snapshots import materialize, next_version_path, write_snapshot
from quarry.sources.tables import read_table


# ---- the graph ---------------------------------------------------------------

def interaction_edges(pairs: DataFrame, a: str = "drug_a", b: str = "drug_b",
                      effect: str = "side_effect_id") -> DataFrame:
    """One undirected edge per pair of different drugs, with the number of
    rows naming it (either order, repeats included) and its sorted distinct
    side effects.  The effect set of one pair is bounded by the effect
    catalogue, so collecting it per pair is safe."""
    rows = pairs.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    return (rows.groupBy(F.least(a, b).alias("drug_lo"), F.greatest(a, b).alias("drug_hi"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set(effect)).alias("effects")))


def graph_vertices(pairs: DataFrame, a: str = "drug_a", b: str = "drug_b") -> DataFrame:
    """Every non-null drug id of either column (self-paired drugs included)."""
    return (pairs.select(F.explode(F.array(F.col(a), F.col(b))).alias("drug_id"))
            .filter(F.col("drug_id").isNotNull()).distinct())


def simple_edges(pairs: DataFrame) -> DataFrame:
    """Distinct (lo, hi) edges without attributes."""
    rows = pairs.filter(F.col("drug_a").isNotNull() & F.col("drug_b").isNotNull()
                        & (F.col("drug_a") != F.col("drug_b")))
    return rows.select(F.least("drug_a", "drug_b").alias("lo"),
                       F.greatest("drug_a", "drug_b").alias("hi")).distinct()


def directed(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected edge as (src, dst)."""
    return (edges.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
            .unionByName(edges.select(F.col("hi").alias("src"), F.col("lo").alias("dst"))))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Degree of every vertex (0 for isolated ones)."""
    d = directed(edges).groupBy(F.col("src").alias("drug_id")).agg(F.count(F.lit(1)).alias("degree"))
    return (vertices.join(d, "drug_id", "left")
            .select("drug_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


def graph_size(pairs: DataFrame) -> DataFrame:
    """Vertex, edge and self-pair counts, from one aggregate over the tagged
    union of the three sets (no join of one-row frames)."""
    vertices = graph_vertices(pairs).select(F.lit("v").alias("t"))
    edges = simple_edges(pairs).select(F.lit("e").alias("t"))
    selfs = (pairs.filter(F.col("drug_a").isNotNull() & (F.col("drug_a") == F.col("drug_b")))
             .select("drug_a").distinct().select(F.lit("s").alias("t")))
    return vertices.unionByName(edges).unionByName(selfs).agg(
        F.count_if(F.col("t") == "v").cast("bigint").alias("n_vertices"),
        F.count_if(F.col("t") == "e").cast("bigint").alias("n_edges"),
        F.count_if(F.col("t") == "s").cast("bigint").alias("n_self_pairs"))


def drug_degree(pairs: DataFrame) -> DataFrame:
    """Degree and degree centrality d / (n - 1); n is one counted number."""
    vertices = graph_vertices(pairs)
    n = vertices.count()
    centrality = (F.col("degree") / F.lit(n - 1)).cast("double") if n > 1 else F.lit(None).cast("double")
    return degrees(vertices, simple_edges(pairs)).select("drug_id", "degree",
                                                         centrality.alias("centrality"))


def degree_distribution(pairs: DataFrame) -> DataFrame:
    vertices = graph_vertices(pairs)
    n = vertices.count()
    return (degrees(vertices, simple_edges(pairs)).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("n_vertices"))
            .select("degree", F.col("n_vertices").cast("bigint"),
                    (F.col("n_vertices") / F.lit(max(n, 1))).cast("double").alias("share")))


#: Edges of each side that one task joins to triangles, about.
EDGES_PER_TASK = 250_000


def _ranked_edges(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges as the ranks of their ends, u < v."""
    n = ranks.count()
    return (edges.join(small_side(ranks.select(F.col("drug_id").alias("lo"), F.col("rank").alias("_lo")), n), "lo")
            .join(small_side(ranks.select(F.col("drug_id").alias("hi"), F.col("rank").alias("_hi")), n), "hi")
            .select(F.least("_lo", "_hi").alias("u"), F.greatest("_lo", "_hi").alias("v")))


def triangles(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Every triangle once, as the ranks x < y < z of its corners.

    ``ranks`` numbers the vertices by degree, so every vertex has at most
    sqrt(2m) neighbours of higher rank, and the wedges (x to y, x to z) stay
    bounded even for hubs (the compact-forward method).  Wedges far outnumber
    edges and are never shuffled: ranks are dealt to groups, and the task of
    every three groups gets the edges between them, which is all it needs to
    build its wedges and to close them.  An edge is sent once per group and side."""
    ranked = materialize(_ranked_edges(ranks, edges), "ranked-edges")
    n = 3 + math.isqrt(ranked.count() // EDGES_PER_TASK)
    third = ranked.select("u", "v", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("third"))

    def side(a: str, b: str, groups: Sequence[str]) -> DataFrame:
        task = reduce(lambda sofar, group: sofar * n + F.col(group) % n, groups, F.lit(0))
        return (third.select(task.cast("int").alias("task"), F.col("u").alias(a), F.col("v").alias(b))
                .repartitionById(n ** 3, F.col("task")))

    xy, xz, yz = side("x", "y", ["u", "v", "third"]), side("x", "z", ["u", "third", "v"]), side("y", "z", ["third", "u", "v"])
    wedges = xy.join(xz.hint("shuffle_hash"), ["task", "x"]).filter("y < z")
    return wedges.join(yz.hint("shuffle_hash"), ["task", "y", "z"], "left_semi").select("x", "y", "z")


def clustering_coefficient(pairs: DataFrame) -> DataFrame:
    vertices = graph_vertices(pairs)
    edges = materialize(simple_edges(pairs), "edges")
    ranks = materialize(with_row_index(degrees(vertices, edges), [F.col("degree"), F.col("drug_id")], "rank"), "ranks")
    corner = (triangles(ranks, edges).select(F.explode(F.array("x", "y", "z")).alias("rank"))
              .groupBy("rank").agg(F.count(F.lit(1)).alias("triangles")))
    d = ranks.join(corner, "rank", "left")
    t = F.coalesce("triangles", F.lit(0)).cast("bigint")
    coef = F.when(F.col("degree") < 2, F.lit(0.0)).otherwise(
        F.lit(2.0) * t / (F.col("degree") * (F.col("degree") - 1)))
    return d.select("drug_id", "degree", t.alias("triangles"), coef.cast("double").alias("coefficient"))


def average_clustering(pairs: DataFrame) -> DataFrame:
    """Mean local coefficient and the number of distinct triangles, each of
    which counts at its three corners."""
    return clustering_coefficient(pairs).agg(
        F.avg("coefficient").alias("average_coefficient"),
        F.coalesce(F.expr("sum(triangles) div 3"), F.lit(0)).cast("bigint").alias("n_triangles"))


def neighbor_jaccard(pairs: DataFrame) -> DataFrame:
    """Jaccard distance of the neighbour sets of every two drugs sharing a
    neighbour.  The result itself holds every pair of a hub's neighbours; the
    shared neighbours are counted per pair, block against block."""
    vertices = graph_vertices(pairs)
    edges = simple_edges(pairs)
    shared = shared_keys(directed(edges), "dst", "src")
    deg = materialize(degrees(vertices, edges), "degrees")
    n = deg.count()
    da = small_side(deg.select(F.col("drug_id").alias("a"), F.col("degree").alias("da")), n)
    db = small_side(deg.select(F.col("drug_id").alias("b"), F.col("degree").alias("db")), n)
    out = shared.join(da, "a").join(db, "b")
    union = F.col("da") + F.col("db") - F.col("shared")
    return out.select(F.col("a").alias("drug_a"), F.col("b").alias("drug_b"),
                      F.col("shared").cast("bigint"), union.cast("bigint").alias("union_size"),
                      (F.lit(1.0) - F.col("shared") / union).cast("double").alias("jaccard_distance"))


def all_pairs(vertices: DataFrame, id_col: str = "drug_id", block: int = 4096, edges: DataFrame | None = None) -> DataFrame:
    """Every unordered pair (lo < hi) of distinct vertex ids, with ``label`` 1 for
    the pairs in ``edges`` (lo, hi; lo < hi) and else 0.

    Vertices are numbered 0..n-1 in id order; vertex i emits the index ranges
    i+1..n-1 in blocks of ``block``.  A range is labelled before it is exploded,
    so that only ranges and edges are shuffled, and the numbers are joined back
    to the vertices.  Arrays stay bounded by the block size and no Cartesian
    product is planned."""
    idx = materialize(with_row_index(vertices.select(F.col(id_col).alias("v")).distinct(), [F.col("v")],
                                     "i", total_name="n"), "vertex-numbers")
    n = idx.count()
    if edges is None:
        edges = idx.select(F.col("v").alias("lo"), F.col("v").alias("hi")).limit(0)
    lows = small_side(idx.select(F.col("v").alias("lo"), "i"), n)
    his = small_side(idx.select(F.col("i").alias("j"), F.col("v").alias("hi")), n)
    first = F.col("i") + 1
    linked = (edges.join(lows, "lo").join(his, "hi")
              .groupBy("i", (first + F.floor((F.col("j") - first) / block) * block).alias("b0")).agg(F.collect_set("j").alias("_linked")))
    ranges = (idx.filter(F.col("i") < F.col("n") - 1)
              .select(F.col("v").alias("lo"), "i", "n", F.explode(F.sequence(first, F.col("n") - 1, F.lit(block).cast("bigint"))).alias("b0"))
              .join(linked, ["i", "b0"], "left").repartition(max(8, n * n // 4_000_000), "i", "b0"))
    ones = F.coalesce("_linked", F.array().cast("array<bigint>"))
    others = F.array_except(F.sequence("b0", F.least(F.col("b0") + block - 1, F.col("n") - 1)), ones)
    marked = F.concat(F.transform(others, lambda j: F.struct(j.alias("j"), F.lit(0).alias("label"))),
                      F.transform(ones, lambda j: F.struct(j.alias("j"), F.lit(1).alias("label"))))
    return ranges.select("lo", F.explode(marked).alias("_m")).select("lo", "_m.*").join(his, "j").select("lo", "hi", "label")


def label_pairs(pairs: DataFrame) -> DataFrame:
    """Every unordered pair of different drugs, 1 when they interact."""
    return (all_pairs(graph_vertices(pairs), edges=simple_edges(pairs))
            .select(F.col("lo").alias("drug_lo"), F.col("hi").alias("drug_hi"), "label"))


def drug_projection(pairs: DataFrame, min_weight: int = 1) -> DataFrame:
    """Project the drug-side-effect bipartite graph onto drugs: weight is the
    number of distinct side effects two drugs share."""
    links = pairs.select(F.explode(F.array("drug_a", "drug_b")).alias("drug"), "side_effect_id")
    return (shared_keys(links, "drug", "side_effect_id").select(F.col("a").alias("drug_a"), F.col("b").alias("drug_b"), F.col("shared").alias("weight"))
            .filter(F.col("weight") >= min_weight))


def bipartite_graph(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices tagged side 0 (drugs) or 1 (side effects), and distinct links."""
    links = (pairs.filter(F.col("side_effect_id").isNotNull())
             .select(F.explode(F.array("drug_a", "drug_b")).alias("drug"), "side_effect_id")
             .filter(F.col("drug").isNotNull()).distinct())
    vertices = (links.select(F.col("drug").alias("id"), F.lit(0).alias("side"))
                .unionByName(links.select(F.col("side_effect_id").alias("id"), F.lit(1).alias("side")))
                .distinct())
    return vertices, links


def multimodal_graph(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Typed links: drug interacts with drug, drug causes side effect, side
    effect belongs to disease class."""
    interacts = simple_edges(pairs).select(
        F.col("lo").alias("src"), F.lit("drug").alias("src_type"), F.col("hi").alias("dst"),
        F.lit("drug").alias("dst_type"), F.lit("interacts").alias("link_type"))
    causes = (pairs.filter(F.col("side_effect_id").isNotNull())
              .select(F.explode(F.array("drug_a", "drug_b")).alias("src"), "side_effect_id")
              .filter(F.col("src").isNotNull())
              .select("src", F.lit("drug").alias("src_type"), F.col("side_effect_id").alias("dst"),
                      F.lit("side_effect").alias("dst_type"), F.lit("causes").alias("link_type")))
    belongs = (classes.filter(F.col("disease_class").isNotNull())
               .select(F.col("side_effect_id").alias("src"), F.lit("side_effect").alias("src_type"),
                       F.col("disease_class").alias("dst"), F.lit("disease_class").alias("dst_type"),
                       F.lit("belongs_to").alias("link_type")))
    return interacts.unionByName(causes).unionByName(belongs).distinct()


# ---- random walks and embeddings ----------------------------------------------

#: A neighbour table of at most this many bytes is copied to the executors.
NEIGHBOUR_BYTES = 64 << 20
#: Turns that the walkers take before they are written, and walkers per task.
TURNS_PER_JOB, WALKERS_PER_TASK = 10, 200_000


def neighbour_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(at, name, near): every vertex's number in id order, its id, and the sorted
    numbers of its neighbours, four bytes each."""
    named = vertices.select(F.col("drug_id").alias("name")).union(edges.select("lo")).union(edges.select("hi")).distinct()
    names = materialize(with_row_index(named, [F.col("name")], "at").withColumn("at", F.col("at").cast("int")), "vertex-numbers")
    n = names.count()
    numbered = (edges.join(small_side(names.select(F.col("name").alias("lo"), F.col("at").alias("_lo")), n), "lo")
                .join(small_side(names.select(F.col("name").alias("hi"), F.col("at").alias("_hi")), n), "hi")
                .select(F.col("_lo").alias("lo"), F.col("_hi").alias("hi")))
    near = directed(numbered).groupBy(F.col("src").alias("at")).agg(F.array_sort(F.collect_list("dst")).alias("near"))
    lists = names.join(near, "at", "left").select("at", "name", F.coalesce("near", F.array().cast("array<int>")).alias("near"))
    return materialize(lists, "neighbour-lists")


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def walk_variants(vertices: DataFrame, edges: DataFrame, variants: Sequence[tuple[float, float]],
                  n_walks: int = 200, length: int = 30, seed: int = 42, tries: int = 4) -> DataFrame:
    """Second-order biased random walks (node2vec) for every (p, q) of
    ``variants``: from the current vertex, returning to the previous one has
    weight 1/p, moving to a common neighbour weight 1, and moving elsewhere
    weight 1/q.

    All walkers move together.  In a turn each one draws up to ``tries``
    uniform neighbours from its vertex's list and takes the first that it
    accepts, with probability weight / max weight; a walker that accepts none
    stays and draws again in the next turn, so the steps follow the weights
    exactly.  Every draw is a hash of (seed, variant, walk, turn, try), so walks
    are reproducible whatever the partitioning.  The neighbour lists are copied
    to the executors only below a counted size; then walkers never change their
    task.  After a few turns they are written to the shared checkpoint folder,
    which cuts the lineage.  A vertex without neighbours has walks of itself alone.
    Returns (p, q, start, walk_no, walk).
    """
    lists = neighbour_lists(vertices, edges)
    n, links = lists.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("near")), F.lit(0))).first()
    copied = F.broadcast if 80 * n + 4 * links <= NEIGHBOUR_BYTES else (lambda side: side)
    here = copied(lists.select(F.col("at").alias("cur"), "name", "near"))
    before = copied(lists.select(F.col("at").alias("prev"), F.col("near").alias("_near_prev")))

    walk = ["p", "q", "start", "walk_no"]
    p, q = F.col("p"), F.col("q")
    w_max = F.greatest(1 / p, F.lit(1.0), 1 / q)
    numbers = F.sequence(F.lit(0), F.when((p == 1) & (q == 1), 0).otherwise(tries - 1))

    def weight(to: Column) -> Column:
        return (F.when(F.col("prev").isNull() | (F.size("near") == 1), w_max).when(to == F.col("prev"), 1 / p)
                .when(F.array_contains("_near_prev", to), 1.0).otherwise(1 / q))

    pairs = F.array(*[F.struct(F.lit(float(a)).alias("p"), F.lit(float(b)).alias("q")) for a, b in variants])
    starts = (lists.join(vertices.select(F.col("drug_id").alias("name")), "name", "left_semi")
              .select(F.col("name").alias("start"), F.col("at").alias("cur"), (F.size("near") == 0).alias("alone"), F.explode(pairs).alias("_pq"))
              .select("_pq.*", "start", F.explode(F.sequence(F.lit(0), F.lit(n_walks - 1))).alias("walk_no"),
                      F.array().cast("array<string>").alias("walk"), F.lit(None).cast("int").alias("prev"), "cur", "alone"))
    tasks = max(vertices.sparkSession.sparkContext.defaultParallelism, n * n_walks * len(variants) // WALKERS_PER_TASK)
    walkers, turn, done = starts.repartition(tasks), 0, []
    while True:
        # ``walk`` has the vertices before the current one
        walkers = materialize(walkers, "walkers")
        going = (F.size("walk") < length - 1) & ~F.col("alone")
        done.append(walkers.filter(~going))
        walkers = walkers.filter(going)
        if turn >= length - 1 and walkers.isEmpty():
            break
        for turn in range(turn + 1, turn + 1 + min(TURNS_PER_JOB, length - 1 - turn if turn < length - 1 else TURNS_PER_JOB)):
            # left joins, though every vertex has a list: inner ones would add a null check that repeats the draws
            drawn = walkers.join(here, "cur", "left").join(before, "prev", "left")
            draw = lambda purpose, i: unit_draw(seed, f"{purpose}-{turn}", *walk, i)
            drawn = drawn.select("*", F.transform(numbers, lambda i: F.get("near", F.floor(draw("walk", i) * F.size("near")).cast("int"))).alias("_tried"),
                                 F.transform(numbers, lambda i: draw("accept", i) * w_max).alias("_luck"))
            tried = [(F.get("_tried", F.lit(i)), F.get("_luck", F.lit(i))) for i in range(tries)]
            to = F.coalesce(*[F.when(luck < weight(to), to) for to, luck in tried])
            moved = F.col("_to").isNotNull()
            walkers = (drawn.withColumn("_to", F.when(going, to))
                       .select(*walk, F.when(moved, F.concat("walk", F.array("name"))).otherwise(F.col("walk")).alias("walk"),
                               F.when(moved, F.col("cur")).otherwise(F.col("prev")).alias("prev"), F.coalesce("_to", "cur").alias("cur"), "alone"))
    return (reduce(DataFrame.unionAll, done).join(copied(lists.select(F.col("at").alias("cur"), "name")), "cur")
            .select(*walk, F.concat("walk", F.array("name")).alias("walk")))


def random_walks(vertices: DataFrame, edges: DataFrame, n_walks: int = 200, length: int = 30,
                 p: float = 1.0, q: float = 1.0, seed: int = 42) -> DataFrame:
    """The walks of one variant (see :func:`walk_variants`): (start, walk_no, walk)."""
    return walk_variants(vertices, edges, [(p, q)], n_walks, length, seed).select("start", "walk_no", "walk")


def node_embeddings(walks: DataFrame, dim: int = 64, window: int = 10, seed: int = 42,
                    partitions: int | None = None) -> DataFrame:
    """Skip-gram vectors (Word2Vec, min_count 1) learned from the walks."""
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    spark = walks.sparkSession
    n = partitions or 8
    model = Word2Vec(vectorSize=dim, windowSize=window, minCount=1, seed=seed, numPartitions=n,
                     maxIter=1, inputCol="walk", outputCol="_v").fit(walks)
    return model.getVectors().select(F.col("word").alias("drug_id"),
                                     vector_to_array("vector", "float32").alias("embedding"))


def pair_features(labels: DataFrame, vectors: DataFrame) -> DataFrame:
    """Both endpoint vectors of each labelled pair, concatenated, with the label.
    The vectors go to the pairs, which are far more, as long as they are few."""
    vectors = materialize(vectors.select("drug_id", "embedding"), "pair-vectors")
    n, row_bytes = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0)) * 8 + 60).first()
    lo = small_side(vectors.select(F.col("drug_id").alias("drug_lo"), F.col("embedding").alias("_vlo")), n, row_bytes)
    hi = small_side(vectors.select(F.col("drug_id").alias("drug_hi"), F.col("embedding").alias("_vhi")), n, row_bytes)
    return (labels.join(lo, "drug_lo").join(hi, "drug_hi")
            .select("drug_lo", "drug_hi", F.concat("_vlo", "_vhi").cast("array<float>").alias("features"),
                    "label"))


def propagate_features(vertices: DataFrame, edges: DataFrame, features: DataFrame,
                       dim: int, hops: int = 2) -> DataFrame:
    """Graph-convolution propagation with self-loops and symmetric degree
    normalisation, ``hops`` times: h'(v) = sum over u in N(v)+v of
    h(u) / sqrt(d(u) d(v)).  Vertices without a start vector start at zeros.

    Each hop is one join of the messages with the current vectors and one
    grouped vector sum (Summarizer, with partial aggregation, so a hub's many
    incoming messages are pre-summed in every task)."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    deg = degrees(vertices, edges).select("drug_id", (F.col("degree") + 1).alias("d"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    h = (vertices.join(features, "drug_id", "left")
         .select("drug_id", F.coalesce(F.col("embedding").cast("array<double>"), zeros).alias("h")))
    loops = vertices.select(F.col("drug_id").alias("src"), F.col("drug_id").alias("dst"))
    msgs = directed(edges).unionByName(loops)
    ds = deg.select(F.col("drug_id").alias("src"), F.col("d").alias("ds"))
    dd = deg.select(F.col("drug_id").alias("dst"), F.col("d").alias("dd"))
    scaled_edges = (msgs.join(ds, "src").join(dd, "dst")
                    .select("src", "dst", (F.lit(1.0) / F.sqrt(F.col("ds") * F.col("dd"))).alias("c")))
    for _ in range(hops):
        hv = h.select(F.col("drug_id").alias("src"), "h")
        contrib = scaled_edges.join(hv, "src").select(
            "dst", array_to_vector(F.transform("h", lambda x: x * F.col("c"))).alias("m"))
        summed = contrib.groupBy("dst").agg(Summarizer.sum(F.col("m")).alias("s"))
        h = summed.select(F.col("dst").alias("drug_id"), vector_to_array("s").alias("h"))
        h = _checkpointed(h) if hops > 3 else h
    return h.select("drug_id", F.col("h").alias("features"))


# ---- link prediction -------------------------------------------------------------

def link_prediction(pairs: DataFrame, out_dir: str, seed: int = 42, test_share: float = 0.2,
                    n_walks: int = 50, length: int = 40, p: float = 1.0, q: float = 0.5,
                    dim: int = 64) -> DataFrame:
    """Hold out ``test_share`` of each label (rounded up), learn vertex vectors
    from walks over the positive training pairs only, describe pairs by both
    endpoint vectors, train a random forest and score the held-out pairs.
    Writes the model and the test predictions under ``out_dir``."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    labels = label_pairs(pairs)
    split = exact_split(labels, [unit_draw(seed, "link-split", "drug_lo", "drug_hi"),
                                 F.col("drug_lo"), F.col("drug_hi")],
                        [("test", F.col("_i") < F.ceil(F.col("_n") * test_share))], "train",
                        partition_by=["label"])
    split = _checkpointed(split)
    train_pos = (split.filter((F.col("split") == "train") & (F.col("label") == 1))
                 .select(F.col("drug_lo").alias("lo"), F.col("drug_hi").alias("hi")))
    vertices = graph_vertices(pairs)
    walks = random_walks(vertices, train_pos, n_walks=n_walks, length=length, p=p, q=q, seed=seed)
    vectors = node_embeddings(walks, dim=dim, seed=seed)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    vec_all = (vertices.join(vectors, "drug_id", "left")
               .select("drug_id", F.coalesce("embedding", zeros).alias("embedding")))
    feats = (pair_features(split.select("drug_lo", "drug_hi", "label"), vec_all)
             .join(split.select("drug_lo", "drug_hi", "split"), ["drug_lo", "drug_hi"])
             .withColumn("fv", array_to_vector("features"))
             .withColumn("y", F.col("label").cast("double")))
    train = feats.filter(F.col("split") == "train")
    test = feats.filter(F.col("split") == "test")
    model = RandomForestClassifier(featuresCol="fv", labelCol="y", numTrees=100, maxDepth=8,
                                   seed=seed).fit(train)
    model.write().save(next_version_path(pairs.sparkSession, f"{out_dir}/model"))
    pred = model.transform(test).select("drug_lo", "drug_hi", "label",
                                        F.col("prediction").cast("int").alias("prediction"))
    pred = pred.sparkSession.read.parquet(write_snapshot(pred, f"{out_dir}/test_predictions"))
    return binary_metrics(pred, "label", "prediction")


def binary_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1, and balanced accuracy."""
    y, yhat = F.col(label), F.col(prediction)
    m = pred.agg(F.count_if((y == 1) & (yhat == 1)).alias("tp"),
                 F.count_if((y == 0) & (yhat == 1)).alias("fp"),
                 F.count_if((y == 1) & (yhat == 0)).alias("fn"),
                 F.count_if((y == 0) & (yhat == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return metric_rows(m, [
        ("accuracy", ratio(tp + tn, tp + tn + fp + fn)),
        ("precision", precision), ("recall", recall),
        ("f1", ratio(F.lit(2.0) * precision * recall, precision + recall)),
        ("balanced_accuracy", (recall + ratio(tn, tn + fp)) / 2)])


# ---- table-folder entry points -------------------------------------------

def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drug_pairs")


def run_interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{job_dir(spark, 'interaction_edges')}/{input_tag(data_dir)}"
    return spark.read.parquet(write_snapshot(interaction_edges(_pairs(spark, data_dir)), out))


def run_interaction_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_size(_pairs(spark, data_dir))


def run_drug_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_degree(_pairs(spark, data_dir))


def run_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_distribution(_pairs(spark, data_dir))


def run_clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering_coefficient(_pairs(spark, data_dir))


def run_average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_clustering(_pairs(spark, data_dir))


def run_neighbor_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbor_jaccard(_pairs(spark, data_dir))


def run_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_pairs(_pairs(spark, data_dir))


def run_drug_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_projection(_pairs(spark, data_dir))


def run_multimodal_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return multimodal_graph(_pairs(spark, data_dir), read_table(spark, data_dir, "effect_classes"))


def run_random_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir)
    return walk_variants(graph_vertices(pairs), simple_edges(pairs), [(1.0, 1.0), (1.0, 0.5)], n_walks=200, length=30)


def run_node_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _pairs(spark, data_dir)
    walks = random_walks(graph_vertices(pairs), simple_edges(pairs), n_walks=200, length=30, q=0.5)
    return node_embeddings(walks, dim=64, window=10)


def run_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{job_dir(spark, 'link_prediction')}/{input_tag(data_dir)}"
    return link_prediction(_pairs(spark, data_dir), out)


# ---- DuckDB statements of the same results, used by the tests ---------------

_GRAPH_SQL = """
WITH v AS (
  SELECT DISTINCT id AS drug_id FROM (SELECT drug_a AS id FROM drug_pairs UNION ALL
                                      SELECT drug_b FROM drug_pairs) WHERE id IS NOT NULL),
e AS (
  SELECT DISTINCT least(drug_a, drug_b) AS lo, greatest(drug_a, drug_b) AS hi FROM drug_pairs
  WHERE drug_a IS NOT NULL AND drug_b IS NOT NULL AND drug_a <> drug_b),
adj AS (SELECT lo AS src, hi AS dst FROM e UNION ALL SELECT hi, lo FROM e),
deg AS (
  SELECT v.drug_id, count(adj.dst)::BIGINT AS degree FROM v LEFT JOIN adj ON adj.src = v.drug_id
  GROUP BY v.drug_id),
tri AS (
  SELECT a.lo AS x, a.hi AS y, b.hi AS z FROM e a JOIN e b ON a.lo = b.lo AND a.hi < b.hi
  JOIN e c ON c.lo = a.hi AND c.hi = b.hi)
"""

INTERACTION_EDGES_SQL = """
SELECT least(drug_a, drug_b) AS drug_lo, greatest(drug_a, drug_b) AS drug_hi,
       count(*)::BIGINT AS n_rows,
       coalesce(list_sort(list_distinct(list(side_effect_id))), []::VARCHAR[]) AS effects
FROM drug_pairs WHERE drug_a IS NOT NULL AND drug_b IS NOT NULL AND drug_a <> drug_b
GROUP BY 1, 2
"""

INTERACTION_GRAPH_SIZE_SQL = _GRAPH_SQL + """
SELECT (SELECT count(*) FROM v)::BIGINT AS n_vertices, (SELECT count(*) FROM e)::BIGINT AS n_edges,
       (SELECT count(DISTINCT drug_a) FROM drug_pairs WHERE drug_a = drug_b)::BIGINT AS n_self_pairs
"""

DRUG_DEGREE_SQL = _GRAPH_SQL + """
SELECT drug_id, degree,
       CASE WHEN (SELECT count(*) FROM v) > 1
            THEN degree / ((SELECT count(*) FROM v) - 1) END::DOUBLE AS centrality
FROM deg
"""

DEGREE_DISTRIBUTION_SQL = _GRAPH_SQL + """
SELECT degree, count(*)::BIGINT AS n_vertices, (count(*) / (SELECT count(*) FROM v))::DOUBLE AS share
FROM deg GROUP BY degree
"""

CLUSTERING_COEFFICIENT_SQL = _GRAPH_SQL + """,
corner AS (SELECT c AS drug_id, count(*) AS t FROM (
  SELECT x AS c FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY c)
SELECT deg.drug_id, degree, coalesce(t, 0)::BIGINT AS triangles,
       CASE WHEN degree < 2 THEN 0.0 ELSE 2.0 * coalesce(t, 0) / (degree * (degree - 1)) END::DOUBLE
         AS coefficient
FROM deg LEFT JOIN corner USING (drug_id)
"""

AVERAGE_CLUSTERING_SQL = f"""
WITH cc AS ({CLUSTERING_COEFFICIENT_SQL}), {_GRAPH_SQL.strip()[5:]}
SELECT (SELECT avg(coefficient) FROM cc)::DOUBLE AS average_coefficient,
       (SELECT count(*) FROM tri)::BIGINT AS n_triangles
"""

NEIGHBOR_JACCARD_SQL = _GRAPH_SQL + """,
shared AS (
  SELECT l.dst AS a, r.dst AS b, count(*) AS s FROM adj l JOIN adj r ON l.src = r.src AND l.dst < r.dst
  GROUP BY 1, 2)
SELECT a AS drug_a, b AS drug_b, s::BIGINT AS shared, (da.degree + db.degree - s)::BIGINT AS union_size,
       (1.0 - s / (da.degree + db.degree - s))::DOUBLE AS jaccard_distance
FROM shared JOIN deg da ON da.drug_id = a JOIN deg db ON db.drug_id = b
"""

LABEL_PAIRS_SQL = _GRAPH_SQL + """
SELECT x.drug_id AS drug_lo, y.drug_id AS drug_hi,
       (CASE WHEN e.lo IS NULL THEN 0 ELSE 1 END)::INT AS label
FROM v x JOIN v y ON x.drug_id < y.drug_id
LEFT JOIN e ON e.lo = x.drug_id AND e.hi = y.drug_id
"""

DRUG_PROJECTION_SQL = """
WITH links AS (
  SELECT DISTINCT drug, side_effect_id FROM (
    SELECT drug_a AS drug, side_effect_id FROM drug_pairs UNION ALL
    SELECT drug_b, side_effect_id FROM drug_pairs)
  WHERE drug IS NOT NULL AND side_effect_id IS NOT NULL)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(*)::BIGINT AS weight
FROM links a JOIN links b ON a.side_effect_id = b.side_effect_id AND a.drug < b.drug
GROUP BY 1, 2
"""

MULTIMODAL_GRAPH_SQL = """
SELECT DISTINCT * FROM (
  SELECT least(drug_a, drug_b) AS src, 'drug' AS src_type, greatest(drug_a, drug_b) AS dst,
         'drug' AS dst_type, 'interacts' AS link_type
  FROM drug_pairs WHERE drug_a IS NOT NULL AND drug_b IS NOT NULL AND drug_a <> drug_b
  UNION ALL
  SELECT d, 'drug', side_effect_id, 'side_effect', 'causes' FROM (
    SELECT drug_a AS d, side_effect_id FROM drug_pairs UNION ALL
    SELECT drug_b, side_effect_id FROM drug_pairs) WHERE d IS NOT NULL AND side_effect_id IS NOT NULL
  UNION ALL
  SELECT side_effect_id, 'side_effect', disease_class, 'disease_class', 'belongs_to'
  FROM effect_classes WHERE disease_class IS NOT NULL)
"""


def simple_graph(df: DataFrame, a: str, b: str, attr: str, order: str) -> DataFrame:
    """Collapse rows to undirected edges; the attribute of the latest row by
    ``order`` wins (see interaction_edges for keeping every label)."""
    rows = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    return (rows.groupBy(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .agg(F.max_by(attr, order).alias(attr)))


def match_edges(edges: DataFrame, pairs: DataFrame, edge_type: str | None = None) -> DataFrame:
    """Undirected one-hop match: edges (src, dst[, type]) between the given
    (a, b) vertex pairs, in either direction."""
    e = edges if edge_type is None else edges.filter(F.col("type") == edge_type)
    p = pairs.select(F.least("a", "b").alias("_lo"), F.greatest("a", "b").alias("_hi")).distinct()
    return e.join(p, (F.least(e["src"], e["dst"]) == p["_lo"]) & (F.greatest(e["src"], e["dst"]) == p["_hi"]),
                  "left_semi")
