import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import stations as S
from quarry.plans import transit_feed as T
from tests.oracle import assert_same_rows

CASES = [
    (S.run_station_vertices, S.STATION_VERTICES_SQL),
    (S.run_fare_edges, S.FARE_EDGES_SQL),
    (S.run_time_edges, S.TIME_EDGES_SQL),
    (S.run_station_graph_load, S.STATION_GRAPH_LOAD_SQL),
    (S.run_station_fare_lookup, S.STATION_FARE_LOOKUP_SQL),
    (T.run_station_table, T.STATION_TABLE_SQL),
    (T.run_check_stop_parents, T.CHECK_STOP_PARENTS_SQL),
    (T.run_fare_key_violations, T.FARE_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, run, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(run(spark, d), d, sql)


def test_graph_load_keeps_existing_vertex_names(spark, tmp_path):
    quotes = spark.createDataFrame(
        [(1, "A", "Alpha", "B", "Beta", 5, 2.5, "2024-01-01 00:00:00")],
        "quote_id bigint, origin_id string, origin_station string, destination_id string, "
        "destination_station string, rider_category_id int, price double, quoted_at string"
    ).withColumn("price", F.col("price").cast("decimal(8,3)")).withColumn(
        "quoted_at", F.col("quoted_at").cast("timestamp"))
    times = spark.createDataFrame([("B", "C", 4)], "origin_id string, destination_id string, minutes int")
    root = str(tmp_path / "g")
    S.load_station_graph(quotes, times, root)
    renamed = quotes.withColumn("origin_station", F.lit("Renamed"))
    edges = S.load_station_graph(renamed, times, root)
    verts = {r.station_id: r.name for r in S.read_latest_snapshot(spark, f"{root}/vertices").collect()}
    assert verts == {"A": "Alpha", "B": "Beta", "C": None}
    assert edges.filter("type = 'time'").count() == 2 and edges.filter("type = 'fare'").count() == 2
