"""Discharge notes: instruction-tuning examples for readmission and a
readmission classifier learned from the note text.

Exact repeated rows are dropped first (a distinct over the row), splits are
by hashed order with exact sizes, and the classifier splits by patient so
that no subject appears on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import instruction
from quarry.operators.relational import metric_rows, unit_draw
from quarry.plans.vectors import split_dataset
from quarry.session import input_tag, job_dir
from quarry.sources.snapshots import write_snapshot
from quarry.sources.tables import read_table

NO_ANSWER = "No, the patient will not be readmitted."
YES_ANSWER = "Yes, the patient will be readmitted."


def notes_instruction_dataset(notes: DataFrame, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """One instruction example per distinct note row, asking whether the
    patient will be readmitted, split 70/15/15 with exact sizes."""
    rows = notes.distinct()
    answer = F.when(F.col("readmitted") == 0, F.lit(NO_ANSWER)).otherwise(F.lit(YES_ANSWER))
    ex = rows.select("subject_id", "hadm_id", instruction(F.col("note_text"), answer).alias("text"),
                     F.xxhash64("subject_id", "hadm_id", "note_text", "readmitted").alias("_key"))
    out = split_dataset(ex, "_key", seed=seed).drop("_key")
    if out_dir:
        path = write_snapshot(out, out_dir, partition_by=["split"])
        return notes.sparkSession.read.parquet(path).select("subject_id", "hadm_id", "text", "split")
    return out


def readmission_classifier(notes: DataFrame, out_dir: str, seed: int = 42, train_share: float = 0.7,
                           features: int = 1 << 14) -> DataFrame:
    """TF-IDF logistic regression on note text, split by patient; held-out
    accuracy, precision, recall and F1 of class 1, ROC AUC and the majority
    rate.  Writes the held-out predictions."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import IDF, HashingTF

    rows = (notes.filter(F.col("readmitted").isNotNull()).distinct()
            .withColumn("_tok", F.filter(F.split(F.lower(F.coalesce("note_text", F.lit(""))), r"[^a-z0-9]+"),
                                         lambda w: w != ""))
            .withColumn("y", F.col("readmitted").cast("double"))
            .withColumn("_train", unit_draw(seed, "notes-split", "subject_id") < train_share))
    train, test = rows.filter("_train"), rows.filter(~F.col("_train"))
    model = Pipeline(stages=[HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=features),
                             IDF(inputCol="_tf", outputCol="_x"),
                             LogisticRegression(featuresCol="_x", labelCol="y", maxIter=100,
                                                regParam=0.05)]).fit(train)
    pred = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rawPrediction").evaluate(pred)
    from pyspark.ml.functions import vector_to_array

    kept = pred.select("subject_id", "hadm_id", "y", "prediction",
                       F.element_at(vector_to_array("probability"), 2).alias("score"))
    kept = notes.sparkSession.read.parquet(write_snapshot(kept, f"{out_dir}/predictions"))
    y, p = F.col("y"), F.col("prediction")
    m = kept.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                 F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    return metric_rows(m, [("accuracy", F.try_divide(tp + tn, n)), ("precision", prec), ("recall", rec),
                           ("f1", f1), ("auc", F.lit(float(auc))),
                           ("majority_rate", F.try_divide(F.greatest(tp + fn, tn + fp), n))])


def run_notes_instruction_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{job_dir(spark, 'notes_instruction')}/{input_tag(data_dir)}"
    return notes_instruction_dataset(read_table(spark, data_dir, "patient_notes"), out)


def run_readmission_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{job_dir(spark, 'readmission_classifier')}/{input_tag(data_dir)}"
    return readmission_classifier(read_table(spark, data_dir, "patient_notes"), out)


NOTES_SPLIT_SIZES_SQL = """
WITH n AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM patient_notes)),
h AS (SELECT n, ceil(0.3 * n) AS held FROM n)
SELECT 'train' AS split, (n - held)::BIGINT AS n FROM h
UNION ALL SELECT 'validation', (held - ceil(held / 2))::BIGINT FROM h
UNION ALL SELECT 'test', ceil(held / 2)::BIGINT FROM h
"""
