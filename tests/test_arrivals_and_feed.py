"""Loads that run again and again: arriving ridership files and the transit feed."""

import os

import pytest

from quarry.plans import ridership_arrivals as A
from quarry.plans import transit_feed as T
from quarry.plans.feed_load import FEED, feed_row_status, load_feed
from quarry.sources.snapshots import read_latest_snapshot
from tests.oracle import assert_same_rows

CASES = [
    (A.run_ridership_arrivals, A.RIDERSHIP_ARRIVALS_SQL),
    (T.run_denormalize_routes, T.DENORMALIZE_ROUTES_SQL),
    (T.run_denormalize_fares, T.DENORMALIZE_FARES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, run, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(run(spark, d), d, sql)


def test_late_and_repeated_deliveries(spark, tmp_path):
    schema = "source_file string, loaded_at string, year int, trip_count bigint"
    first = [("b.csv", "2020-01-02", 2019, 5), ("a.csv", "2020-01-02", 2019, 3), ("a.csv", "2020-01-03", 2018, None)]
    late = [("late.csv", "2019-01-01", 2018, 7), ("late.csv", "2019-01-01", 2018, 7), ("a.csv", "2020-01-02", 2019, 100)]
    root = str(tmp_path / "rides")
    A.receive(spark.createDataFrame(first, schema), root)
    years = {p.name for p in (tmp_path / "rides" / "rows").glob("*/year=*")}
    assert years == {"year=2018", "year=2019"}
    log = A.receive(spark.createDataFrame(late, schema), root)
    want = [(1, "a.csv", 2018, 1, 0, 0), (1, "a.csv", 2019, 1, 3, 3), (2, "b.csv", 2019, 1, 5, 8), (3, "late.csv", 2018, 2, 14, 14)]
    assert sorted(tuple(r)[:6] for r in log.collect()) == want
    batches = {p.parent.name: p.name for p in (tmp_path / "rides" / "rows").glob("*/year=2018")}
    assert len(batches) == 2 and len(list((tmp_path / "rides" / "rows").glob("*/year=2019"))) == 1
    again = A.receive(spark.createDataFrame(first + late, schema), root)
    assert sorted(tuple(r)[:6] for r in again.collect()) == want
    assert len(list((tmp_path / "rides" / "rows").iterdir())) == 2
    # a delivery that stopped before its log was written does not count
    spark.createDataFrame([("x.csv", "2021-01-01", 9)], "source_file string, loaded_at string, trip_count bigint").write.parquet(f"{root}/rows/batch=b-lost/year=2018")
    assert sorted((r.source_file, r.trip_count) for r in A.read_years(spark, root, [2018]).collect()) == [("a.csv", None), ("late.csv", 7), ("late.csv", 7)]
    assert A.read_years(spark, root).count() == 5


def test_feed_files_keep_text_and_reject_bad_keys(spark, tmp_path):
    # made-up feed files for the test
    name = ' Main "A", one\r\nline\rbreak\nhere\t '
    quoted = name.replace('"', '""')
    files = {
        "routes.txt": f'route_id,route_long_name,route_type\r\n1,"{quoted}",3\r\n1,"{quoted}",x\r\n"",nameless,3\r\n',
        "realtime_routes.txt": "route_id,realtime_enabled\r\n1,1\r\n 1,1\r\n",
        "route_attributes.txt": "route_id\tcategory\r\n1\t2\r\n9\t2\r\n",
        "fare_attributes.txt": 'fare_id,price\r\nF1," 2.50 "\r\n',
        "fare_rules.txt": "fare_id,route_id,origin_id,destination_id\r\nF1,1,,\r\nF1,1,,\r\nF1,,A,B\r\nF2,1,,\r\nF1,9,,\r\n,9,,\r\n",
    }
    for file, text in files.items():
        (tmp_path / file).write_bytes(("﻿" + text).encode())
    out = str(tmp_path / "tables")
    got = sorted((r.table_name, r.route_id or "", r.fare_id or "", r.status) for r in feed_row_status(load_feed(spark, str(tmp_path), out)).collect())
    assert got == [
        ("fare_attributes", "", "F1", "loaded"),
        ("fare_rules", "", "F1", "loaded"), ("fare_rules", "1", "F1", "duplicate"), ("fare_rules", "1", "F1", "loaded"),
        ("fare_rules", "1", "F2", "orphan"), ("fare_rules", "9", "", "no_key"), ("fare_rules", "9", "F1", "orphan"),
        ("realtime_routes", " 1", "", "orphan"), ("realtime_routes", "1", "", "loaded"),
        ("route_attributes", "1", "", "loaded"), ("route_attributes", "9", "", "orphan"),
        ("routes", "", "", "no_key"), ("routes", "1", "", "duplicate"), ("routes", "1", "", "loaded")]
    assert read_latest_snapshot(spark, f"{out}/routes").first()["route_long_name"] == name
    assert str(read_latest_snapshot(spark, f"{out}/fare_attributes").first()["price"]) == "2.50"
    load_feed(spark, str(tmp_path), out)
    assert read_latest_snapshot(spark, f"{out}/fare_rules").count() == 2
    assert {r.status for r in read_latest_snapshot(spark, f"{out}/fare_rules_rejected").collect()} == {"duplicate", "orphan", "no_key"}
    assert len(FEED) == 5
