import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import vectors as V


@pytest.fixture(scope="module")
def emb(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return V.usable_vectors(spark.read.parquet(f"{d}/embeddings.parquet"))


def _matrix(df):
    return np.array([r.embedding for r in df.select("embedding").collect()], dtype=np.float64)


def test_pca_and_svd_match_numpy(emb):
    x = _matrix(emb)
    ev = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    got = [r.variance_ratio for r in V.reduce_pca(emb).orderBy("component").collect()]
    assert np.allclose(got, ev / ev.sum(), atol=1e-9)
    s = np.linalg.svd(x, compute_uv=False)
    svd = V.reduce_svd(emb).orderBy("component").collect()
    assert np.allclose([r.singular_value for r in svd], s, rtol=1e-6)
    cum = np.cumsum(s ** 2) / np.sum(s ** 2)
    m = int(np.argmax(cum >= 0.8)) + 1
    assert [r.component for r in svd if r.selected] == list(range(1, m + 1))


def test_kmeans_copies_only_the_given_columns_and_clusters(spark, monkeypatch):
    copied, write = [], V._checkpointed
    monkeypatch.setattr(V, "_checkpointed", lambda df: copied.append(df.columns) or write(df))
    points = spark.createDataFrame([(i, [float(i % 2), i / 100]) for i in range(20)], "vec_id long, embedding array<float>")
    rows = V.cluster_kmeans(points, k=2).collect()
    assert len({(r.vec_id % 2, r.cluster) for r in rows}) == 2
    assert copied[0] == ["vec_id", "embedding"] and all(c == ["vec_id", "embedding", "cluster"] for c in copied[1:])


def test_kmeans_is_a_fixed_point(emb):
    out = V.cluster_kmeans(emb, k=3).collect()
    x = np.array([r.embedding for r in out])
    lab = np.array([r.cluster for r in out])
    assert set(lab) == {0, 1, 2}
    means = np.array([x[lab == c].mean(0) for c in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(1) + 1e-9)


def _dbscan(x, ids, eps, min_pts):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    core = nb.sum(1) >= min_pts
    label = [None] * n
    for i in range(n):
        if core[i] and label[i] is None:
            stack, comp = [i], []
            label[i] = -2
            while stack:
                j = stack.pop()
                comp.append(j)
                for t in np.nonzero(nb[j] & core)[0]:
                    if label[t] is None:
                        label[t] = -2
                        stack.append(t)
            cid = min(ids[j] for j in comp)
            for j in comp:
                label[j] = cid
    out = []
    for i in range(n):
        if core[i]:
            out.append((ids[i], label[i], True))
        else:
            cs = [label[t] for t in np.nonzero(nb[i] & core)[0]]
            out.append((ids[i], min(cs) if cs else -1, False))
    return sorted(out)


def test_density_clusters_match_brute_force(spark, emb):
    x = _matrix(emb)
    ids = [r.vec_id for r in emb.select("vec_id").collect()]
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    eps = float(np.quantile(d[d > 0], 0.02))
    got = sorted(tuple(r) for r in V.cluster_density(emb, eps=eps, min_points=5).collect())
    assert got == _dbscan(x, ids, eps, 5)


def test_a_long_chain_is_one_density_cluster(spark):
    chain = spark.range(260).selectExpr("id + 7 AS vec_id", "array(cast(id AS float), 0f) AS embedding")
    far = spark.createDataFrame([(1, [900.0, 0.0])], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.cluster for r in V.cluster_density(chain.union(far), eps=1.0, min_points=2).collect()}
    assert got == {1: -1} | {i + 7: 7 for i in range(260)}


def test_split_sizes(spark):
    docs = spark.range(101).withColumnRenamed("id", "doc_id")
    got = {r.split: r["count"] for r in V.split_dataset(docs, "doc_id").groupBy("split").count().collect()}
    assert got == {"train": 70, "validation": 15, "test": 16}
    again = {r.doc_id: r.split for r in V.split_dataset(docs.repartition(7), "doc_id").collect()}
    first = {r.doc_id: r.split for r in V.split_dataset(docs, "doc_id").collect()}
    assert again == first


def test_stratified_split_sizes(spark, emb):
    out = V.split_stratified(emb, "label")
    per = {}
    for r in out.groupBy("label", "split").count().collect():
        per.setdefault(r.label, {})[r.split] = r["count"]
    for lab, c in per.items():
        n = sum(c.values())
        assert c.get("valid", 0) == math.ceil(0.15 * n)


def test_smote_balances_classes(spark, emb):
    out = V.oversample_smote(emb.filter(F.col("label") < 3))
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert len(set(counts.values())) == 1
    assert out.filter(F.size("embedding") != 64).count() == 0


def test_smote_balances_tiny_classes(spark):
    rows = [(i, label, [float(i), float(label)]) for i, label in enumerate([0] * 40 + [1] * 3 + [2])]
    out = V.oversample_smote(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).toPandas()
    assert out.groupby("label").size().to_dict() == {0: 40, 1: 40, 2: 40}
    assert all(40 <= v[0] <= 42 for v in out[out["label"] == 1]["embedding"])
    assert all(list(v) == [43.0, 2.0] for v in out[out["label"] == 2]["embedding"])


def test_metrics_edge_cases(spark):
    df = spark.createDataFrame([([1.0, -1.0], [1, 0]), ([2.0, 3.0], [1, 1])], "lg array<double>, y array<int>")
    r = V.multilabel_metrics(df, "lg", "y").first()
    assert r.micro_f1 == 1.0 and r.accuracy == 1.0 and r.roc_auc == 1.0
    one_class = spark.createDataFrame([([1.0], [1])], "lg array<double>, y array<int>")
    assert V.multilabel_metrics(one_class, "lg", "y").first().roc_auc is None


def test_plateau_example(spark):
    vals = [5.0, 4.0, 4.5, 4.2, 4.1, 4.0, 4.3, 3.0]
    log = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "run int, t int, v double")
    r = V.first_plateau(log, "run", ["t"], "v").first()
    assert r.stop_step == 7 and r.best_value == 4.0 and r.n_steps == 8
