import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import interactions as G
from tests.oracle import assert_same_rows

CASES = [
    (G.run_interaction_edges, G.INTERACTION_EDGES_SQL),
    (G.run_interaction_graph_size, G.INTERACTION_GRAPH_SIZE_SQL),
    (G.run_drug_degree, G.DRUG_DEGREE_SQL),
    (G.run_degree_distribution, G.DEGREE_DISTRIBUTION_SQL),
    (G.run_clustering_coefficient, G.CLUSTERING_COEFFICIENT_SQL),
    (G.run_average_clustering, G.AVERAGE_CLUSTERING_SQL),
    (G.run_neighbor_jaccard, G.NEIGHBOR_JACCARD_SQL),
    (G.run_label_pairs, G.LABEL_PAIRS_SQL),
    (G.run_drug_projection, G.DRUG_PROJECTION_SQL),
    (G.run_multimodal_graph, G.MULTIMODAL_GRAPH_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, run, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(run(spark, d), d, sql)


def _pairs(spark, rows):
    return spark.createDataFrame([(a, b, "E1") for a, b in rows],
                                 "drug_a string, drug_b string, side_effect_id string")


def test_average_clustering_lists_the_triangles_once(spark, monkeypatch):
    rows = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "b"), ("e", "e"), (None, "f"), ("f", "a"), (None, None)]
    listed = []
    monkeypatch.setattr(G, "triangles", lambda *args, f=G.triangles: listed.append(1) or f(*args))
    got = G.average_clustering(_pairs(spark, rows))
    assert dict(got.dtypes) == {"average_coefficient": "double", "n_triangles": "bigint"}
    mean, n = got.first()
    assert n == 2 and mean == pytest.approx((1 / 3 + 2 / 3 + 2 / 3 + 1 + 0 + 0) / 6) and len(listed) == 1


@pytest.mark.parametrize("rows,mean", [([], None), ([(None, None)], None), ([("e", "e"), ("a", "b")], 0.0)])
def test_average_clustering_without_triangles(spark, rows, mean):
    assert tuple(G.average_clustering(_pairs(spark, rows)).first()) == (mean, 0)


@pytest.mark.parametrize("edges_per_task", [250_000, 20])
def test_clustering_matches_brute_force(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(G, "EDGES_PER_TASK", edges_per_task)
    draw = random.Random(5)
    links = {tuple(draw.sample(range(40), 2)) for _ in range(260)} | {(0, i) for i in range(1, 60)}  # 0 is a hub
    rows = [(f"d{a:02d}", f"d{b:02d}") for a, b in links]
    near = {}
    for a, b in rows:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    near |= {"alone": set(), "half": set()}
    expected = {v: (len(s), sum(b in near[a] for a, b in itertools.combinations(s, 2))) for v, s in near.items()}
    got = G.clustering_coefficient(_pairs(spark, rows + rows[:30] + [("alone", "alone"), ("half", None), (None, None)])).collect()
    assert {r.drug_id: (r.degree, r.triangles) for r in got} == expected and len(got) == len(expected)
    assert all(r.coefficient == pytest.approx(2 * r.triangles / (r.degree * (r.degree - 1)) if r.degree > 1 else 0) for r in got)


def test_neighbour_pairs_are_closed_where_they_are_built(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "d")], "lo string, hi string")
    ranks = spark.createDataFrame([("d", 0), ("a", 1), ("b", 2), ("c", 3)], "drug_id string, rank bigint")
    got = G.triangles(ranks, edges)
    assert [tuple(r) for r in got.collect()] == [(1, 2, 3)]
    plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange ") == 3 and plan.count("REPARTITION_BY_NUM") == 3  # only the three sides of edges


def test_all_pairs_small_blocks(spark):
    v = spark.createDataFrame([(f"d{i:02d}",) for i in range(23)], "drug_id string")
    got = G.all_pairs(v, block=4).collect()
    assert len(got) == 23 * 22 // 2 and all(r.lo < r.hi for r in got)
    assert len({(r.lo, r.hi) for r in got}) == len(got)


def test_pairs_are_labelled_before_they_are_listed(spark):
    v = spark.createDataFrame([(f"d{i:02d}",) for i in range(23)], "drug_id string")
    linked = {("d00", "d01"), ("d00", "d05"), ("d03", "d22"), ("d21", "d22")}
    got = G.all_pairs(v, block=4, edges=spark.createDataFrame(sorted(linked), "lo string, hi string"))
    assert {(r.lo, r.hi) for r in got.collect() if r.label} == linked and got.count() == 23 * 22 // 2
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("LeftOuter")  # the edges join the ranges, not the pairs


def test_walks_follow_edges_and_are_reproducible(spark):
    pairs = _pairs(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "e")])
    v, e = G.graph_vertices(pairs), G.simple_edges(pairs)
    edges = {tuple(sorted((r.lo, r.hi))) for r in e.collect()}
    for p, q in [(1.0, 1.0), (1.0, 0.5), (4.0, 0.25)]:
        walks = G.random_walks(v, e, n_walks=5, length=6, p=p, q=q, seed=7)
        rows = walks.collect()
        assert len(rows) == 5 * 5
        for r in rows:
            if r.start == "e":
                assert r.walk == ["e"]
                continue
            assert len(r.walk) == 6 and r.walk[0] == r.start
            for x, y in zip(r.walk, r.walk[1:]):
                assert tuple(sorted((x, y))) in edges
        again = G.random_walks(v, e.repartition(3), n_walks=5, length=6, p=p, q=q, seed=7)
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_walks_look_up_one_packed_row_per_vertex(spark, monkeypatch):
    pairs = _pairs(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "e")])
    v, e = G.graph_vertices(pairs), G.simple_edges(pairs)
    lists = G.neighbour_lists(v, e)
    assert dict(lists.dtypes)["near"] == "array<int>"
    assert sorted(map(tuple, lists.collect())) == [(0, "a", [1, 2]), (1, "b", [0, 2]), (2, "c", [0, 1, 3]), (3, "d", [2]), (4, "e", [])]
    copied = G.random_walks(v, e, n_walks=3, length=4, q=0.5, seed=3).collect()
    monkeypatch.setattr(G, "NEIGHBOUR_BYTES", 0)  # lists too large to copy are shuffled
    assert sorted(G.random_walks(v, e, n_walks=3, length=4, q=0.5, seed=3).collect()) == sorted(copied)


def test_biased_walks_prefer_outward_moves(spark):
    # a path graph: with a small q the walk should rarely step back
    pairs = _pairs(spark, [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)])
    v, e = G.graph_vertices(pairs), G.simple_edges(pairs)
    back = 0
    total = 0
    for r in G.random_walks(v, e, n_walks=10, length=8, p=4.0, q=0.25, seed=1).collect():
        for a, b, c in zip(r.walk, r.walk[1:], r.walk[2:]):
            total += 1
            back += a == c
    assert total > 0 and back / total < 0.3


def test_both_walk_variants(spark, tmp_path):
    # a ring without triangles: a step back has weight 1 against 1/q for the step on
    _pairs(spark, [(f"n{i:02d}", f"n{(i + 1) % 10:02d}") for i in range(10)]).write.parquet(str(tmp_path / "drug_pairs.parquet"))
    walks = G.run_random_walks(spark, str(tmp_path)).toPandas()
    assert (walks.groupby(["p", "q", "start"]).size() == 200).all() and (walks["walk"].map(len) == 30).all()
    back = walks["walk"].map(lambda w: sum(a == c for a, c in zip(w, w[2:])) / 28).groupby([walks["p"], walks["q"]]).mean()
    assert back.to_dict() == pytest.approx({(1.0, 1.0): 1 / 2, (1.0, 0.5): 1 / 3}, abs=0.02)


def test_propagation_matches_hand_computation(spark):
    pairs = _pairs(spark, [("a", "b")])
    v, e = G.graph_vertices(pairs), G.simple_edges(pairs)
    feats = spark.createDataFrame([("a", [1.0, 0.0])], "drug_id string, embedding array<double>")
    got = {r.drug_id: r.features for r in G.propagate_features(v, e, feats, dim=2, hops=1).collect()}
    assert got["a"] == pytest.approx([0.5, 0.0]) and got["b"] == pytest.approx([0.5, 0.0])


def test_link_prediction_on_a_clustered_graph(spark, tmp_path):
    # made-up graph for the test: two dense communities with a few bridges
    rows = []
    for g in range(2):
        ids = [f"g{g}n{i:02d}" for i in range(14)]
        rows += [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (i + len(b)) % 3]
    rows += [("g0n00", "g1n00"), ("g0n01", "g1n02")]
    pairs = _pairs(spark, rows)
    metrics = {r.metric: r.value for r in G.link_prediction(pairs, str(tmp_path / "lp"),
                                                             n_walks=10, length=10).collect()}
    assert metrics["balanced_accuracy"] > 0.6
