import json

import pytest
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.operators import common as C
from quarry.operators.relational import with_row_index
from quarry.sources import files


def test_rename_cast_clamp(spark):
    df = spark.createDataFrame([("1", " 12.5 ", "x"), ("n/a", None, "y")], "`Job Code` string, `Total Pay` string, k string")
    out = C.cast_columns(C.rename_columns(df), {"Job_Code": "int", "Total_Pay": "decimal(15,2)"})
    rows = out.orderBy("k").collect()
    assert out.columns == ["Job_Code", "Total_Pay", "k"]
    assert rows[0].Job_Code == 1 and str(rows[0].Total_Pay) == "12.50"
    assert rows[1].Job_Code is None and rows[1].Total_Pay is None


def test_lookup_nested_gives_empty_arrays(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "fk bigint, v string")
    got = {r.k: sorted(x.v for x in r.items) for r in C.lookup_nested(left, right, "k", "fk", "items").collect()}
    assert got == {1: ["a", "b"], 2: [], None: []}


def test_enrich_and_changed_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k bigint, s string")
    dim = spark.createDataFrame([(1, "one")], "k bigint, name string")
    assert {r.k: r.name for r in C.enrich_from_dimension(df, dim, "k").collect()} == {1: "one", 2: None, 3: None}
    assert {r.k: r.name for r in C.enrich_from_dimension(df, dim, "k", max_broadcast_rows=0).collect()} == \
        {1: "one", 2: None, 3: None}
    state = spark.createDataFrame([(1, "a"), (3, None), (2, "x")], "k bigint, s string")
    assert sorted(r.k for r in C.changed_rows(df, state, ["k"], ["s"]).collect()) == [2]


def test_set_operations_and_counts(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k bigint, v string")
    b = spark.createDataFrame([(1, "x", 5)], "k bigint, v string, extra int")
    assert C.union_all(a, b).count() == 4
    assert sorted(r.value for r in C.distinct_across(a.withColumn("w", F.lit("x")), ["v", "w"]).collect()) == ["x"]
    assert C.except_rows(a, b.drop("extra")).collect()[0].k == 2
    assert [tuple(r) for r in C.value_counts(a, "v").collect()] == [("x", 2)]


def test_pivot_and_deltas(spark):
    df = spark.createDataFrame([("p", 5, 1.0, 1), ("p", 5, 2.0, 2), ("p", 2, 3.0, 1), ("q", 1, None, 3)],
                               "pair string, cat int, price double, t int")
    got = {r.pair: (r.youth, r.senior) for r in C.pivot_categories(df, ["pair"], "cat", "price",
                                                                   {5: "youth", 2: "senior"}, F.col("t")).collect()}
    assert got == {"p": (2.0, 3.0), "q": (None, None)}
    trips = spark.createDataFrame([("A", 2018, 5), ("A", 2019, 3), ("B", 2019, 4), ("A", 2018, None)],
                                  "o string, year int, n bigint")
    d = {r.o: (r.total_2018, r.total_2019, r.total_2020, r.drop_2018_2019)
         for r in C.period_deltas(trips, "o", "year", [2018, 2019, 2020], "n").collect()}
    assert d == {"A": (5, 3, 0, 2)}


def test_windows(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (1, 3, "d")], "g int, t int, v string")
    assert sorted(r.v for r in C.keep_last(df, ["g"], [F.col("t")]).collect()) == ["c", "d"]
    seq = {r.v: r.seq for r in C.sequence_in_group(df, ["g"], [F.col("t")]).collect()}
    assert seq == {"a": 1, "b": 2, "d": 3, "c": 1}
    assert sorted(r.v for r in C.first_n_per_group(df, ["g"], [F.col("t")], 2).collect()) == ["a", "b", "c"]
    st = {r.v: r.stacked_below for r in C.stack_periods(df.withColumn("m", F.col("t")), "g", "t", "m").collect()}
    assert st == {"a": 0, "b": 1, "d": 3, "c": 0}


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"), (F.col("id") % 3).alias("g"))
    idx = with_row_index(df, [F.col("x")], "i", partition_by=["g"], total_name="n", num_partitions=7).collect()
    by_g = {}
    for r in idx:
        by_g.setdefault(r.g, []).append((r.i, r.x, r.n))
    for g, rows in by_g.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        assert [r[1] for r in rows] == sorted(r[1] for r in rows)
        assert all(r[2] == len(rows) for r in rows)


def test_array_and_json_helpers(spark):
    df = spark.createDataFrame([([{"n": 2}, {"n": None}, {"n": 5}], ["a", "", None, "a", "b"], [0.1, -3.0])],
                               "items array<struct<n:int>>, ids array<string>, lg array<double>")
    r = df.select(C.array_field_sum(F.col("items"), "n").alias("s"),
                  C.sigmoid_threshold(F.col("lg")).alias("p")).first()
    assert r.s == 7 and r.p == [1, 0]
    ids = spark.createDataFrame([("a", "", "b", "a")], "x string, y string, z string, w string")
    assert ids.select(C.distinct_nonempty(["x", "y", "z", "w"], "@d")).first()[0] == ["a@d", "b@d"]
    j = C.rows_to_json(spark.createDataFrame([(1, "é")], "k int, v string"), as_bytes=True).first()[0]
    assert json.loads(bytes(j).decode()) == {"k": 1, "v": "é"}
    parsed = C.parse_json(spark.createDataFrame([('{"a": 1}',), ("{bad",)], "t string"), "t", "a int")
    assert sorted((r.a for r in parsed.collect()), key=lambda x: (x is None, x)) == [1, None]


def test_check_columns_and_dimension(spark):
    df = spark.createDataFrame([("abc", "12"), (None, "x"), ("abcdef", "")], "name string, n string")
    got = {(r.column_name, r.rule): r.violations for r in C.check_columns(
        df, {"name": {"not_null": True, "max_length": 4}, "n": {"type": "int"}}).collect()}
    assert got == {("name", "not_null"): 1, ("name", "length"): 1, ("n", "type"): 1}
    cities = spark.createDataFrame([(f"city{i}", i) for i in range(105)] + [("city3", 999)], "city string, seen int")
    dim = {r.city: r.city_id for r in C.build_dimension(cities, "city", "C", F.col("seen")).collect()}
    assert dim["city0"] == "C01" and dim["city99"] == "C100" and len(dim) == 105


def test_csv_round_trip_and_feed(spark, tmp_path):
    # made-up feed rows for the test, with a BOM, CRLF line ends and a tab-separated table
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "stops.csv").write_bytes("﻿stop_id,stop_name\r\nA,\"Main, St\"\r\nB,Second\r\n".encode())
    (tmp_path / "feed" / "calendar.txt").write_text("service_id\tstart_date\tmonday\nS1\t20240101\t1\nS2\tbad\tx\n")
    t = files.read_feed(spark, str(tmp_path / "feed"), [
        files.FeedTable("stops", "stops.csv", "stop_id string, stop_name string"),
        files.FeedTable("calendar", "calendar.txt", "service_id string, start_date date, monday int", "\t",
                        ("start_date",))])
    assert sorted(tuple(r) for r in t["stops"].collect()) == [("A", "Main, St"), ("B", "Second")]
    cal = {r.service_id: (r.start_date, r.monday) for r in t["calendar"].collect()}
    assert str(cal["S1"][0]) == "2024-01-01" and cal["S2"] == (None, None)
    df = spark.createDataFrame([(1, 'say "hi",\nbye')], "k int, t string")
    files.write_csv(df, str(tmp_path / "out"))
    back = files.read_csv(spark, str(tmp_path / "out"))
    assert back.first().t == 'say "hi",\nbye'


def test_json_documents_and_text_dir(spark, tmp_path):
    # made-up request documents for the test
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "r1.json").write_text('{\n "main": {"external_status": "Submitted"}\n}')
    (tmp_path / "docs" / "r2.json").write_text('{"main": null}')
    got = {r.doc_id: r.main for r in files.read_json_documents(
        spark, str(tmp_path / "docs"), "main map<string,string>").collect()}
    assert got["r1"] == {"external_status": "Submitted"} and got["r2"] is None
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a.txt").write_text("line one\nline two\n")
    txt = files.read_document_dir(spark, str(tmp_path / "t")).first()
    assert txt.text == "line one\nline two\n" and txt.path.endswith("a.txt")


def test_create_tables_and_distributed_write(spark, tmp_path):
    made = C.create_tables(spark, {"dim_city": "city string, city_id string"}, database="quarry_test")
    assert made == ["quarry_test.dim_city"]
    assert C.create_tables(spark, {"dim_city": "x int"}, mode="if_absent", database="quarry_test")
    assert spark.table("quarry_test.dim_city").columns == ["city", "city_id"]
    df = spark.range(100).withColumn("k", F.col("id") % 7)
    files.write_distributed(df, str(tmp_path / "d"), ["k"], 4, sort=["id"])
    back = spark.read.parquet(str(tmp_path / "d"))
    assert back.count() == 100
    per_file = back.groupBy(F.input_file_name()).agg(F.collect_set("k").alias("ks")).collect()
    keys = [k for r in per_file for k in r.ks]
    assert len(keys) == len(set(keys))


def test_pairs_within_groups_with_small_chunks(spark):
    from quarry.operators.relational import group_median, pairs_within_groups
    rows = [("hub", f"n{i:02d}") for i in range(40)] + [("g", "x"), ("g", "y"), ("g", "y"), (None, "z")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = sorted((r.k, r.a, r.b) for r in pairs_within_groups(df, "k", "v", chunk=3).collect())
    want = sorted([("hub", f"n{i:02d}", f"n{j:02d}") for i in range(40) for j in range(i + 1, 40)] + [("g", "x", "y")])
    assert got == want
    vals = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 2.0), ("a", None), ("b", 5.0), ("b", 7.0)],
                                 "g string, v double")
    assert {r.g: r.median for r in group_median(vals, ["g"], "v").collect()} == {"a": 2.0, "b": 6.0}
