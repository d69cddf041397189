"""Station documents, request messages and synonym replacement."""

import os
import re

import pytest
from pyspark.sql import functions as F
from quarry.plans import request_messages as M
from quarry.plans import station_documents as S
from quarry.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [(M.run_request_messages, M.REQUEST_MESSAGES_SQL), (S.run_station_documents, S.STATION_DOCUMENTS_SQL)]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, run, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(run(spark, d), d, sql)


def test_a_hub_is_cut_into_parts(spark):
    rides = spark.range(1050).select(F.lit("HUB").alias("origin"), F.lit("2020-01-01").alias("ride_date"), (F.col("id") % 24).alias("hour"),
                                     F.lit("B").alias("destination"), F.lit(2).alias("trip_count"))
    stops = spark.createDataFrame([("HUB", "Hub", 1), ("Q", "Quiet", 1), ("P", "Platform", 0)], "stop_id string, stop_name string, location_type int")
    got = {(r.station_id, r.part_no): r for r in S.station_documents(rides, stops, size=100).collect()}
    assert {k: r.n_trips for k, r in got.items()} == {("HUB", i): 100 for i in range(1, 11)} | {("HUB", 11): 50, ("Q", 1): 0}
    assert [t.hour for i in range(1, 12) for t in got["HUB", i].trips] == sorted(i % 24 for i in range(1050))
    assert got["HUB", 11].total_trips == 100 and got["Q", 1].station_name == "Quiet"


def test_templates(spark, sf001, tmp_path):
    # made-up templates and values for the test
    row = spark.createDataFrame([("{b}", "B$1\\", "x{a}{a}\n{c}{{b}}{")], "a string, b string, t string")
    assert row.select(M.filled(F.col("t"), ["a", "b"])).first()[0] == "x{b}{b}\n{c}{B$1\\}{"
    templates = spark.createDataFrame([("summary", "{uuid} {priority}"), ("submitted_task", "")], "template_key string, body string")
    written = M.write_messages(read_table(spark, sf001, "request_records"), str(tmp_path), templates, team="us@example.org")
    rows = written.collect()
    assert {r.body is None for r in rows if r.template_key not in ("summary", "submitted_task")} == {True}
    assert {r.body for r in rows if r.template_key == "submitted_task"} == {""}
    assert all(r.body.startswith(r.uuid + " ") and r.recipients == ["us@example.org"] for r in rows if r.kind == "summary")
    missing = {r.template_key: r.n_messages for r in spark.read.parquet(str(tmp_path / "missing_templates" / "v=0")).collect()}
    assert "accepted_task" in missing and sum(missing.values()) == sum(r.body is None for r in rows)
