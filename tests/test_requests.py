import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.plans import requests as Q
from quarry.streaming import status_stream as S
from tests.oracle import assert_same_rows, rows_of_spark

CASES = [
    (Q.run_complete_requests, Q.COMPLETE_REQUESTS_SQL),
    (Q.run_request_payloads, Q.REQUEST_PAYLOADS_SQL),
    (Q.run_status_feed_job, Q.STATUS_FEED_JOB_SQL),
    (Q.run_request_outbox, Q.REQUEST_OUTBOX_SQL),
    (Q.run_request_state, Q.REQUEST_STATE_SQL),
    (Q.run_listed_documents, Q.LISTED_DOCUMENTS_SQL),
    (S.run_status_change_stream, Q.STATUS_FEED_JOB_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, run, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(run(spark, d), d, sql)


def test_polling_the_same_records_again_changes_nothing(spark, sf001):
    for run in (Q.run_status_feed_job, Q.run_request_outbox, Q.run_request_state):
        assert sorted(map(str, run(spark, sf001).collect())) == sorted(map(str, run(spark, sf001).collect()))


def test_polls_in_several_runs_give_the_same_state(spark, sf001, tmp_path):
    recs = spark.read.parquet(f"{sf001}/request_records.parquet")
    cut = recs.agg(F.expr("percentile_approx(fetched_at, 0.5)")).first()[0]
    root = str(tmp_path)
    first = Q.run_status_feed(recs.filter(F.col("fetched_at") <= cut), f"{root}/state", f"{root}/outbox")
    second = Q.run_status_feed(recs, f"{root}/state", f"{root}/outbox")
    again = Q.run_status_feed(recs, f"{root}/state", f"{root}/outbox")
    assert again.count() == 0
    state = Q.read_latest_snapshot(spark, f"{root}/state")
    one_run = Q.latest_state(Q.status_changes(Q.request_payloads(Q.complete_requests(recs))))
    assert sorted(rows_of_spark(state)) == sorted(rows_of_spark(one_run))
    all_changes = Q.status_changes(Q.request_payloads(Q.complete_requests(recs))).select(*Q.CHANGE_COLUMNS)
    assert first.count() + second.count() == all_changes.count()


def test_stream_over_several_batches_matches_batch(spark, sf001, tmp_path):
    recs = spark.read.parquet(f"{sf001}/request_records.parquet")
    folder = str(tmp_path / "in")
    ordered = recs.withColumn("_b", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("fetched_at")))
    for b in range(1, 5):
        ordered.filter(F.col("_b") == b).drop("_b").write.mode("overwrite").parquet(f"{folder}/b{b}")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for _ in range(2):  # restart with nothing new repeats nothing
        q = S.start_status_stream(spark, folder + "/*", sink, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    got = spark.read.parquet(sink).select(*Q.CHANGE_COLUMNS)
    want = Q.status_changes(Q.request_payloads(Q.complete_requests(recs))).select(*Q.CHANGE_COLUMNS)
    assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(want), key=repr)


def test_status_stream_reads_table_of_several_files(spark, tmp_path):
    at = datetime(2024, 1, 5)  # the requests are made up for the test
    rows = [(f"r{i}", at, {"external_status": "Accepted"}, [("s", {"a": "b"})]) for i in range(3)]
    table = spark.createDataFrame(rows, S.RECORD_SCHEMA)
    table.repartition(3, "uuid").write.parquet(f"{tmp_path}/request_records.parquet")
    assert sorted(r.uuid for r in S.run_status_change_stream(spark, str(tmp_path)).collect()) == ["r0", "r1", "r2"]
