import pytest
from pyspark.sql import functions as F

from quarry.plans import ridership as R
from tests.oracle import assert_same_rows

CASES = [
    (R.run_top_stations, R.TOP_STATIONS_SQL),
    (R.run_top_od_pairs, R.TOP_OD_PAIRS_SQL),
    (R.run_top_hours, R.TOP_HOURS_SQL),
    (R.run_hour_totals_stacked, R.HOUR_TOTALS_STACKED_SQL),
    (R.run_ridership_by_month, R.RIDERSHIP_BY_MONTH_SQL),
    (R.run_ridership_by_weekday, R.RIDERSHIP_BY_WEEKDAY_SQL),
    (R.run_largest_drop, R.LARGEST_DROP_SQL),
    (R.run_station_dimension, R.STATION_DIMENSION_SQL),
    (R.run_date_dimension, R.DATE_DIMENSION_SQL),
    (R.run_ridership_load, R.RIDERSHIP_LOAD_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, run, sql):
    assert_same_rows(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


def test_top_stations_ties_and_nulls(spark):
    rows = [("2018-01-01", 1, "B", "X", 5, 2018), ("2018-01-01", 1, "A", "X", 5, 2018),
            ("2018-01-02", 2, None, "X", 100, 2018), ("2018-01-02", 2, "C", "X", None, 2018),
            ("2018-01-02", 2, "A", "X", 1, 2018), ("2019-01-01", 3, "a", "X", 7, 2019)]
    df = spark.createDataFrame(rows, "ride_date string, hour int, origin string, "
                                     "destination string, trip_count bigint, year int")
    got = [tuple(r) for r in R.top_stations(df).orderBy("year", "rank").collect()]
    assert got == [(2018, 1, "A", 6), (2018, 2, "B", 5), (2018, 3, "C", 0), (2019, 1, "a", 7)]


def test_station_keys_are_never_truncated(spark):
    rows = [(f"2018-01-{1 + i // 50:02d}", i % 24, f"S{i:03d}", f"S{i:03d}", 1, 2018)
            for i in range(120)]
    df = spark.createDataFrame(rows, "ride_date string, hour int, origin string, "
                                     "destination string, trip_count bigint, year int")
    dim = R.station_dimension(df)
    keys = {r.station_no: r.station_key for r in dim.collect()}
    assert len(keys) == 120 and keys[1] == "ST01" and keys[100] == "ST100"


def test_load_quarantines_bad_rows(spark, tmp_path):
    rows = [("2018-01-01", 1, "A", "B", 2, 2018), ("2018-13-01", 1, "A", "B", 2, 2018),
            ("2019-01-01", 1, "A", "B", 2, 2018), ("bad", 1, "A", "B", 2, 2018)]
    df = spark.createDataFrame(rows, "ride_date string, hour int, origin string, "
                                     "destination string, trip_count bigint, year int")
    out = R.load_ridership(df, str(tmp_path / "t"), str(tmp_path / "q"))
    assert out.count() == 1
    again = R.load_ridership(df, str(tmp_path / "t"), str(tmp_path / "q"))
    assert again.count() == 1
    from quarry.sources.snapshots import read_latest_snapshot
    q = read_latest_snapshot(spark, str(tmp_path / "q"))
    assert q.count() == 3
    assert q.filter(F.col("reject_reason").isNull()).count() == 0
