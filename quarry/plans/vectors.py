"""Embedding vectors: retrieval, scaling, dimensionality reduction,
clustering, splits, oversampling, model tuning and evaluation metrics.

Dense linear algebra runs per partition (numpy inside ``mapInPandas`` /
cogroup tasks) and is combined with Spark aggregates; only d x d matrices and
k x d centroids, bounded by the vector length and cluster count, ever reach
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.knn import nearest_neighbours, radius_pairs
from quarry.operators.relational import connected_components, exact_split, stable_hash, unit_draw, with_row_index
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Attach a unique ``row`` id and pin it with a reliable checkpoint, so
    every later branch of the plan sees the same ids."""
    return _checkpointed(df.withColumn("row", F.monotonically_increasing_id()))


def usable_vectors(emb: DataFrame, col: str = "embedding") -> DataFrame:
    """Rows whose vector is non-null, has no null element and has the common
    (most frequent) length."""
    ok = emb.filter(F.col(col).isNotNull() & ~F.exists(col, lambda x: x.isNull()))
    top = (ok.groupBy(F.size(col).alias("n")).count()
           .orderBy(F.col("count").desc(), F.col("n")).limit(1).collect())
    if not top:
        return ok.limit(0)
    return ok.filter(F.size(col) == top[0]["n"])


# ---- retrieval ---------------------------------------------------------------

def retrieve_top_k(emb: DataFrame, k: int = 2) -> DataFrame:
    """For every stored vector as a query, its k most cosine-similar other rows."""
    nonzero = F.exists("embedding", lambda x: x != 0)
    rows = with_row_ids(emb.filter(F.col("embedding").isNotNull() & nonzero)
                        .filter(~F.exists("embedding", lambda x: x.isNull())))
    hits = nearest_neighbours(rows, rows, k=k)
    return hits.select(F.col("query_id").cast("bigint"), "rank", F.col("hit_id").cast("bigint"),
                       "similarity")


# ---- scaling and reduction -------------------------------------------------------

def position_stats(vectors: DataFrame, col: str) -> tuple[list[float], list[float]]:
    stats = (vectors.select(F.posexplode(col).alias("i", "x"))
             .groupBy("i").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
             .orderBy("i").collect())
    return [r["m"] for r in stats], [r["s"] or 0.0 for r in stats]


def standardize(vectors: DataFrame, col: str = "embedding") -> DataFrame:
    """Per position (x - mean) / population std, 0 where the std is 0."""
    means, stds = position_stats(vectors, col)
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    scaled = F.transform(col, lambda x, i: F.when(F.element_at(s, i + 1) == 0, F.lit(0.0))
                         .otherwise((x - F.element_at(m, i + 1)) / F.element_at(s, i + 1)))
    return vectors.withColumn("features", scaled.cast("array<double>"))


def gram_matrix(vectors: DataFrame, col: str = "embedding") -> tuple[np.ndarray, np.ndarray, int]:
    """X^T X, the column sums and the row count, from per-partition numpy
    products summed by Spark (only d x d numbers reach the driver)."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = None
        s = None
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[col].to_numpy()).astype(np.float64)
            g = x.T @ x if g is None else g + x.T @ x
            s = x.sum(0) if s is None else s + x.sum(0)
            n += x.shape[0]
        if g is not None:
            yield pd.DataFrame({"g": [g.ravel().tolist()], "s": [s.tolist()], "n": [n]})

    parts = vectors.select(col).mapInPandas(partial, "g array<double>, s array<double>, n bigint")
    d_row = vectors.select(F.size(col).alias("d")).first()
    if d_row is None:
        return np.zeros((0, 0)), np.zeros(0), 0
    d = d_row["d"]
    summed = parts.select(F.posexplode("g").alias("i", "v"), F.lit(0).alias("_k")).groupBy("i").agg(
        F.sum("v").alias("v")).orderBy("i").collect()
    sums = parts.select(F.posexplode("s").alias("i", "v")).groupBy("i").agg(
        F.sum("v").alias("v")).orderBy("i").collect()
    n = parts.agg(F.sum("n")).first()[0] or 0
    g = np.array([r["v"] for r in summed]).reshape(d, d)
    return g, np.array([r["v"] for r in sums]), int(n)


def _component_table(spark: SparkSession, values: np.ndarray, target: float,
                     with_singular: bool) -> DataFrame:
    values = np.clip(np.sort(values)[::-1], 0.0, None)
    total = values.sum()
    ratio = values / total if total > 0 else np.zeros_like(values)
    cum = np.cumsum(ratio)
    m = int(np.searchsorted(cum, target - 1e-12) + 1) if total > 0 else len(values)
    rows = []
    for i, (v, r, c) in enumerate(zip(values, ratio, cum), start=1):
        row = [i] + ([float(np.sqrt(v))] if with_singular else []) + [float(r), float(min(c, 1.0)), i <= m]
        rows.append(tuple(row))
    schema = ("component int, " + ("singular_value double, " if with_singular else "")
              + "variance_ratio double, cumulative double, selected boolean")
    return spark.createDataFrame(rows, schema)


def reduce_pca(vectors: DataFrame, col: str = "embedding", variance: float = 0.8) -> DataFrame:
    """Variance explained by each principal component and the fewest
    components reaching ``variance``."""
    g, s, n = gram_matrix(vectors, col)
    mean = s / max(n, 1)
    cov = (g - n * np.outer(mean, mean)) / max(n - 1, 1)
    return _component_table(vectors.sparkSession, np.linalg.eigvalsh(cov), variance, False)


def reduce_svd(vectors: DataFrame, col: str = "embedding", variance: float = 0.8) -> DataFrame:
    """Singular values of the uncentred matrix and their variance shares."""
    g, _, _ = gram_matrix(vectors, col)
    return _component_table(vectors.sparkSession, np.linalg.eigvalsh(g), variance, True)


# ---- clustering --------------------------------------------------------------------

def _nearest_center(col: str, centers: np.ndarray, own: str | None = None) -> Column:
    """Number of the nearest centre; among equally near ones ``own``, if given, else the first."""
    cs = [F.array(*[F.lit(float(v)) for v in c]) for c in centers]
    dists = F.array(*[F.aggregate(F.zip_with(col, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                                  lambda acc, x: acc + x) for c in cs])
    best = F.array_min(dists)
    first = (F.array_position(dists, best) - 1).cast("int")
    return F.when(F.get(dists, F.col(own)) == best, F.col(own)).otherwise(first) if own else first


def cluster_kmeans(vectors: DataFrame, k: int = 3, col: str = "embedding", seed: int = 42, restarts: int = 1) -> DataFrame:
    """k-means clusters, refined by Lloyd steps until the assignment is a
    fixed point (every vector is nearest to its own cluster's mean).  Of several
    ``restarts`` the one with the smallest squared distances is refined."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = _checkpointed(vectors)
    points = data.select(array_to_vector(F.col(col).cast("array<double>")).alias("_v"))
    models = [KMeans(k=k, seed=seed + i, featuresCol="_v", maxIter=50).fit(points) for i in range(restarts)]
    model = min(models, key=lambda m: m.summary.trainingCost) if restarts > 1 else models[0]
    centers = np.array([np.array(c) for c in model.clusterCenters()])
    assigned = data.withColumn("cluster", _nearest_center(col, centers))
    changed = 1
    while changed:
        assigned = _checkpointed(assigned)
        means = (assigned.select("cluster", F.posexplode(col).alias("i", "x"))
                 .groupBy("cluster", "i").agg(F.avg("x").alias("m")).collect())
        new_centers = centers.copy()
        for r in means:
            new_centers[r["cluster"], r["i"]] = r["m"]
        nxt = assigned.withColumn("_new", _nearest_center(col, new_centers, "cluster"))
        changed = nxt.filter(F.col("_new") != F.col("cluster")).count()
        centers = new_centers
        assigned = nxt.drop("cluster").withColumnRenamed("_new", "cluster")
    return assigned


def select_cluster_count(vectors: DataFrame, ks: Sequence[int] = (2, 3, 4, 5, 6, 7, 8),
                         col: str = "embedding", seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares and silhouette for each candidate k."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.functions import array_to_vector

    data = _checkpointed(vectors.select(array_to_vector(F.col(col).cast("array<double>")).alias("_v")))
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=seed, featuresCol="_v").fit(data)
        sil = ClusteringEvaluator(featuresCol="_v", predictionCol="prediction").evaluate(
            model.transform(data))
        rows.append((int(k), float(model.summary.trainingCost), float(sil)))
    return vectors.sparkSession.createDataFrame(rows, "k int, wssse double, silhouette double")


def cluster_density(vectors: DataFrame, eps: float = 1.0, min_points: int = 5,
                    col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """DBSCAN: core points have at least ``min_points`` points (themselves
    included) within ``eps``; connected cores form a cluster numbered by its
    smallest id; border points join the smallest-numbered adjacent cluster;
    the rest are noise (-1).  Neighbourhoods come from a blocked radius join
    and the clusters are the connected components of the core points."""
    pts = with_row_ids(vectors)
    pairs = _checkpointed(radius_pairs(pts, eps, vec_col=col))
    counts = pairs.groupBy(F.col("a_row").alias("row")).agg(F.count(F.lit(1)).alias("_nb"))
    ids = pts.select("row", F.col(id_col).alias("_id"))
    core = (ids.join(counts, "row", "left")
            .withColumn("is_core", F.coalesce(F.col("_nb"), F.lit(0)) >= min_points))
    core = _checkpointed(core)
    core_rows = core.filter("is_core").select("row", "_id")
    edges = (pairs.join(core_rows.select(F.col("row").alias("a_row")), "a_row", "left_semi")
             .join(core_rows.select(F.col("row").alias("b_row")), "b_row", "left_semi")
             .select("a_row", "b_row"))
    groups = connected_components(edges.toDF("a", "b")).toDF("row", "_g")
    grouped = core_rows.join(groups, "row", "left").withColumn("_g", F.coalesce("_g", "row"))
    numbers = grouped.groupBy("_g").agg(F.min("_id").alias("label"))
    labels = _checkpointed(grouped.join(numbers, "_g").select("row", "label"))
    border = (pairs.join(core.filter(~F.col("is_core")).select(F.col("row").alias("a_row")), "a_row", "left_semi")
              .join(labels.select(F.col("row").alias("b_row"), F.col("label").alias("_l")), "b_row")
              .groupBy(F.col("a_row").alias("row")).agg(F.min("_l").alias("_bl")))
    out = (core.join(labels, "row", "left").join(border, "row", "left")
           .select(F.col("_id").cast("bigint").alias(id_col),
                   F.coalesce("label", "_bl", F.lit(-1)).cast("bigint").alias("cluster"), "is_core"))
    return out


# ---- splits, oversampling, tuning ------------------------------------------------------

def split_stratified(df: DataFrame, label: str, fraction: float = 0.15, seed: int = 42) -> DataFrame:
    """ceil(fraction x c) rows of each class (null its own class) become
    'valid', the rest 'train'; reproducible per seed."""
    order = [stable_hash(seed, "stratified", *df.columns), *[F.col(c) for c in df.columns
                                                             if dict(df.dtypes)[c] != "array<float>"]]
    return exact_split(df, order, [("valid", F.col("_i") < F.ceil(F.col("_n") * fraction))],
                       "train", partition_by=[label])


def split_dataset(df: DataFrame, key: str, seed: int = 42, held_share: float = 0.3) -> DataFrame:
    """Exact 70/15/15 sizes: held = ceil(0.3 n), test = ceil(held / 2)."""
    held = F.ceil(F.col("_n") * held_share)
    test = F.ceil(held / 2)
    train_n = F.col("_n") - held
    cuts = [("train", F.col("_i") < train_n), ("validation", F.col("_i") < train_n + held - test)]
    return exact_split(df, [stable_hash(seed, "split", key), F.col(key)], cuts, "test")


def oversample_smote(train: DataFrame, label: str = "label", col: str = "embedding",
                     id_col: str = "vec_id", k: int = 5, seed: int = 42) -> DataFrame:
    """Balance classes: every class smaller than the largest gets synthetic
    vectors x + u (neighbour - x), with the neighbour one of the vector's k
    nearest same-class vectors, or of all others in a class of fewer; base
    vectors are used round robin.  A class of one vector gets copies of it."""
    rows = with_row_ids(train.filter(F.col(label).isNotNull()))
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    biggest = sizes.agg(F.max("_c")).first()[0]
    nn = nearest_neighbours(rows, rows, k=k, metric="l2", group=label)
    near = (nn.groupBy(F.col("query_row").alias("row"))
            .agg(F.array_sort(F.collect_list(F.struct("rank", "hit_row")))["hit_row"].alias("_near")))
    vec = rows.select(F.col("row").alias("_pick"), F.col(col).alias("_nbv"))
    idx = rows.join(sizes, label)
    idx = with_row_index(idx, [stable_hash(seed, "smote-base", "row"), F.col("row")], "_pos",
                         partition_by=[label])
    need = F.lit(biggest) - F.col("_c")
    reps = idx.filter((need > 0) & (F.col("_pos") < need)).withColumn(
        "_s", F.explode(F.sequence(F.lit(0), F.floor((need - 1 - F.col("_pos")) / F.col("_c")).cast("bigint"))))
    reps = reps.filter(F.col("_pos") + F.col("_s") * F.col("_c") < need)
    place = F.floor(unit_draw(seed, "smote-nb", "row", "_s") * F.size("_near")).cast("int")
    synth = (reps.join(near, "row", "left")
             .withColumn("_pick", F.coalesce(F.get("_near", place), F.col("row"))).join(vec, "_pick"))
    u = unit_draw(seed, "smote-gap", "row", "_s")
    synth = synth.withColumn(col, F.zip_with(col, "_nbv", lambda a, b: (a + (b - a) * u).cast("float")))
    keep = [id_col, label, col]
    return (rows.select(*keep, F.lit(False).alias("synthetic"))
            .unionByName(synth.select(*keep, F.lit(True).alias("synthetic"))))


def tune_classifier(df: DataFrame, label: str = "label", col: str = "embedding", folds: int = 3,
                    seed: int = 42) -> DataFrame:
    """Cross-validated grid search of a logistic regression; one row per
    setting with its mean accuracy."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    data = _checkpointed(df.filter(F.col(label).isNotNull()).select(
        array_to_vector(F.col(col).cast("array<double>")).alias("_v"),
        F.col(label).cast("double").alias("_y")))
    lr = LogisticRegression(featuresCol="_v", labelCol="_y", maxIter=50)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0])
            .addGrid(lr.elasticNetParam, [0.0, 0.5]).build())
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=4,
                        evaluator=MulticlassClassificationEvaluator(labelCol="_y", metricName="accuracy"))
    model = cv.fit(data)
    rows = [(float(pm[lr.regParam]), float(pm[lr.elasticNetParam]), float(score))
            for pm, score in zip(grid, model.avgMetrics)]
    return df.sparkSession.createDataFrame(rows, "reg_param double, elastic_net double, accuracy double")


# ---- evaluation metrics --------------------------------------------------------------

def multilabel_metrics(df: DataFrame, logits: str, labels: str, threshold: float = 0.5) -> DataFrame:
    """Micro F1, micro ROC AUC on thresholded predictions ((TPR + TNR) / 2,
    null when a flag class is absent) and exact-match accuracy."""
    cut = float(np.log(threshold / (1 - threshold)))
    preds = F.transform(logits, lambda x: F.when(x >= cut, 1).otherwise(0))
    pairs = F.arrays_zip(preds.alias("p"), F.col(labels).alias("y"))

    def count(cond) -> Column:
        return F.aggregate(F.filter(pairs, cond), F.lit(0), lambda a, _: a + 1)

    per_row = df.select(count(lambda z: (z["p"] == 1) & (z["y"] == 1)).alias("tp"),
                        count(lambda z: (z["p"] == 1) & (z["y"] == 0)).alias("fp"),
                        count(lambda z: (z["p"] == 0) & (z["y"] == 1)).alias("fn"),
                        count(lambda z: (z["p"] == 0) & (z["y"] == 0)).alias("tn"),
                        F.forall(pairs, lambda z: z["p"] == z["y"]).alias("exact"))
    s = per_row.agg(*[F.sum(c).cast("double").alias(c) for c in ("tp", "fp", "fn", "tn")],
                    F.avg(F.col("exact").cast("double")).alias("accuracy"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    f1 = F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0))
    auc = F.when((tp + fn > 0) & (tn + fp > 0), (tp / (tp + fn) + tn / (tn + fp)) / 2)
    return s.select(f1.alias("micro_f1"), auc.alias("roc_auc"), F.col("accuracy").cast("double"))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    rows = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return rows.groupBy(F.col(label).cast("int").alias("actual"),
                        F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class precision, recall, F1 and support, plus an accuracy row
    (class null).  A ratio with a zero denominator is 0."""
    cm = confusion_matrix(df, label, prediction)
    classes = (cm.select(F.col("actual").alias("class")).unionByName(cm.select(F.col("predicted").alias("class")))
               .distinct())
    sup = cm.groupBy(F.col("actual").alias("class")).agg(F.sum("n").alias("support"))
    pred = cm.groupBy(F.col("predicted").alias("class")).agg(F.sum("n").alias("npred"))
    hit = cm.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("class"),
                                                                  F.col("n").alias("tp"))
    per = classes.join(sup, "class", "left").join(pred, "class", "left").join(hit, "class", "left")
    tp = F.coalesce("tp", F.lit(0)).cast("double")
    support = F.coalesce("support", F.lit(0)).cast("double")
    npred = F.coalesce("npred", F.lit(0)).cast("double")
    precision = F.when(npred > 0, tp / npred).otherwise(F.lit(0.0))
    recall = F.when(support > 0, tp / support).otherwise(F.lit(0.0))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    per_class = per.select(F.col("class").cast("int"), precision.alias("precision"), recall.alias("recall"),
                           f1.alias("f1"), support.cast("bigint").alias("support"))
    total = cm.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("c"))
    acc = F.when(F.col("n") > 0, F.coalesce("c", F.lit(0)) / F.col("n")).otherwise(F.lit(0.0)).cast("double")
    overall = total.select(F.lit(None).cast("int").alias("class"), acc.alias("precision"), acc.alias("recall"),
                           acc.alias("f1"), F.coalesce("n", F.lit(0)).cast("bigint").alias("support"))
    return per_class.unionByName(overall)


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, MAE, MSE and R^2 = 1 - SSE / SST (null when SST is 0)."""
    rows = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    s = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(y - p)).alias("mae"),
                 F.avg((y - p) * (y - p)).alias("mse"), F.sum((y - p) * (y - p)).alias("sse"),
                 F.var_pop(y).alias("vp"))
    sst = F.col("vp") * F.col("n")
    return s.select(F.col("n").cast("bigint"), "mae", "mse",
                    F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def first_plateau(log: DataFrame, run: str, order: Sequence[str], value: str,
                  patience: int = 5) -> DataFrame:
    """Early stopping read from a metric log: per run, the step of the
    ``patience``-th consecutive evaluation that is not strictly below every
    earlier value, and the best value up to it (or over the whole run).
    Evaluations are ordered by ``order`` and then by value, nulls last, so
    tied rows number deterministically.  Windows are per run; no join is needed."""
    evals = log.filter(F.col(value).isNotNull())
    w = Window.partitionBy(run).orderBy(*[F.col(c).asc_nulls_last() for c in (*order, value)])
    e = (evals.withColumn("step", F.row_number().over(w))
         .withColumn("_prior", F.min(value).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    e = e.withColumn("_imp", (F.col("_prior").isNull() | (F.col(value) < F.col("_prior"))).cast("int"))
    by_step = Window.partitionBy(run).orderBy("step")
    e = e.withColumn("_sid", F.sum("_imp").over(by_step.rowsBetween(Window.unboundedPreceding, 0)))
    e = e.withColumn("_streak", F.row_number().over(Window.partitionBy(run, "_sid").orderBy("step")) - 1)
    e = e.withColumn("_stop", F.min(F.when(F.col("_streak") == patience, F.col("step"))).over(
        Window.partitionBy(run)))
    upto = F.col("_stop").isNull() | (F.col("step") <= F.col("_stop"))
    return e.groupBy(run).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_steps"),
        F.first("_stop").cast("bigint").alias("stop_step"),
        F.min(F.when(upto, F.col(value))).cast("double").alias("best_value"))


# ---- table-folder entry points -------------------------------------------

def _emb(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def run_retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieve_top_k(_emb(spark, data_dir), 2)


def run_standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(usable_vectors(_emb(spark, data_dir))).select("vec_id", "label", "features")


def run_reduce_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce_pca(usable_vectors(_emb(spark, data_dir)))


def run_reduce_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce_svd(usable_vectors(_emb(spark, data_dir)))


def run_cluster_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_kmeans(usable_vectors(_emb(spark, data_dir)), k=3).select("vec_id", "label", "cluster")


def run_select_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_cluster_count(usable_vectors(_emb(spark, data_dir)))


def run_cluster_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_density(usable_vectors(_emb(spark, data_dir)), eps=1.0, min_points=5)


def run_split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_stratified(_emb(spark, data_dir), "label").select("vec_id", "label", "split")


def run_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return split_dataset(docs, "doc_id").select("doc_id", "split")


def run_oversample_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    emb = usable_vectors(_emb(spark, data_dir))
    train = split_stratified(emb, "label").filter(F.col("split") == "train").drop("split")
    return oversample_smote(train)


def run_tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_classifier(usable_vectors(_emb(spark, data_dir)))


# ---- DuckDB statements of the same results, used by the tests ---------------

RETRIEVE_TOP_K_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS r, vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND list_max(list_transform(embedding, lambda x: abs(x))) > 0),
s AS (
  SELECT q.vec_id AS query_id, q.r AS qr, h.vec_id AS hit_id,
         list_cosine_similarity(q.embedding::DOUBLE[], h.embedding::DOUBLE[]) AS similarity
  FROM e q JOIN e h ON q.r <> h.r)
SELECT query_id, rank::INT AS rank, hit_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY qr ORDER BY similarity DESC, hit_id) AS rank FROM s)
WHERE rank <= 2
"""

STANDARDIZE_VECTORS_SQL = """
WITH e AS (SELECT row_number() OVER () AS r, vec_id, label, embedding FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) = (
             SELECT len(embedding) FROM embeddings WHERE embedding IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)),
x AS (SELECT r, vec_id, label, unnest(embedding)::DOUBLE AS v, generate_subscripts(embedding, 1) AS i FROM e),
st AS (SELECT i, avg(v) AS m, stddev_pop(v) AS s FROM x GROUP BY i)
SELECT vec_id, label,
       list(CASE WHEN st.s = 0 THEN 0.0 ELSE (v - st.m) / st.s END ORDER BY x.i) AS features
FROM x JOIN st USING (i) GROUP BY r, vec_id, label
"""

SPLIT_DATASET_COUNTS_SQL = """
WITH n AS (SELECT count(*) AS n FROM documents),
h AS (SELECT n, ceil(0.3 * n) AS held FROM n)
SELECT 'train' AS split, (n - held)::BIGINT AS n FROM h
UNION ALL SELECT 'validation', (held - ceil(held / 2))::BIGINT FROM h
UNION ALL SELECT 'test', ceil(held / 2)::BIGINT FROM h
"""


def train_classifier(df: DataFrame, kind: str = "logistic", label: str = "label",
                     col: str = "features", seed: int = 42):
    """Fit a binary classifier on array features: 'logistic', 'forest' or
    'svm' (linear).  Returns the fitted model; predictions via transform on
    a frame with the vector column ``_v``."""
    from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    data = df.select(array_to_vector(F.col(col).cast("array<double>")).alias("_v"),
                     F.col(label).cast("double").alias("_y"))
    est = {"logistic": LogisticRegression(featuresCol="_v", labelCol="_y", maxIter=100),
           "forest": RandomForestClassifier(featuresCol="_v", labelCol="_y", numTrees=100, seed=seed),
           "svm": LinearSVC(featuresCol="_v", labelCol="_y", maxIter=100)}[kind]
    return est.fit(data)
