import os

from pyspark.sql import functions as F

from quarry.plans import notes as N
from tests.oracle import duck, rows_of_duck


def test_instruction_dataset_sizes_and_text(spark, sf001, tmp_path):
    out = N.notes_instruction_dataset(spark.read.parquet(f"{sf001}/patient_notes.parquet"), str(tmp_path / "d"))
    got = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    want = dict(rows_of_duck(duck(sf001), N.NOTES_SPLIT_SIZES_SQL))
    assert got == want
    t = out.first().text
    assert t.startswith("<s>[INST] ") and t.endswith(" </s>") and " [/INST] " in t


def test_readmission_classifier_beats_chance(spark, sf001):
    metrics = {r.metric: r.value for r in N.run_readmission_classifier(spark, sf001).collect()}
    assert set(metrics) == {"accuracy", "precision", "recall", "f1", "auc", "majority_rate"}
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    big = {r.metric: r.value for r in N.run_readmission_classifier(spark, sf01).collect()}
    assert big["auc"] > 0.55
