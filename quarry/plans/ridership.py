"""Ridership reports over hourly origin-destination trip counts.

The yearly feeds deliver rows of (ride_date text, hour, origin, destination,
trip_count, year).  The reports are per-year aggregates with rankings; each is
one year-pruned scan (the ``year`` filter reaches the Parquet reader), a
partial + final hash aggregate, and, for top-k reports, a window partitioned
by year that Spark plans as a per-partition group limit.  Skewed hub stations
do not hurt: partial aggregation collapses every station to one row per task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import day_name, parse_iso_date
from quarry.operators.relational import top_k_per_group, total_by, with_row_index
from quarry.session import job_dir
from quarry.sources.snapshots import write_snapshot
from quarry.sources.tables import read_table

REPORT_YEARS = (2018, 2019, 2020)


def _in_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    return df.filter(F.col("year").isin(list(years)))


def top_stations(ridership: DataFrame, years: Sequence[int] = REPORT_YEARS,
                 k: int = 10) -> DataFrame:
    """The ``k`` busiest origin stations of each year by total trips."""
    rows = _in_years(ridership, years).filter(F.col("origin").isNotNull())
    totals = total_by(rows, ["year", "origin"], "trip_count", "total_trips")
    ranked = top_k_per_group(totals, ["year"],
                             [F.col("total_trips").desc(), F.col("origin")], k)
    return ranked.select(F.col("year").cast("int"), "rank", "origin", "total_trips")


def top_od_pairs(ridership: DataFrame, years: Sequence[int] = REPORT_YEARS,
                 k: int = 10) -> DataFrame:
    """The ``k`` busiest directed origin-destination pairs of each year."""
    rows = (_in_years(ridership, years)
            .filter(F.col("origin").isNotNull() & F.col("destination").isNotNull()))
    totals = total_by(rows, ["year", "origin", "destination"], "trip_count", "total_trips")
    ranked = top_k_per_group(
        totals, ["year"],
        [F.col("total_trips").desc(), F.col("origin"), F.col("destination")], k)
    return ranked.select(
        F.col("year").cast("int"), "rank", "origin", "destination",
        F.concat_ws(" - ", "origin", "destination").alias("pair_label"), "total_trips")


def top_hours(ridership: DataFrame, years: Sequence[int] = REPORT_YEARS,
              k: int = 5) -> DataFrame:
    """The ``k`` busiest hours of the day of each year, over all stations."""
    rows = _in_years(ridership, years).filter(F.col("hour").isNotNull())
    totals = total_by(rows, ["year", "hour"], "trip_count", "total_trips")
    ranked = top_k_per_group(totals, ["year"],
                             [F.col("total_trips").desc(), F.col("hour")], k)
    return ranked.select(F.col("year").cast("int"), "rank",
                         F.col("hour").cast("int"), "total_trips")


def hour_totals_stacked(ridership: DataFrame,
                        years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Trips per hour and year, with the totals of the earlier years of the
    same hour stacked below (stacking is by actual hour, never by rank).

    One aggregate keyed by hour computes every year's total at once
    (conditional sums), so the stacking needs no join or window.
    """
    rows = _in_years(ridership, years).filter(F.col("hour").isNotNull())
    tc = F.coalesce(F.col("trip_count"), F.lit(0))
    per_hour = rows.groupBy("hour").agg(*[
        F.coalesce(F.sum(F.when(F.col("year") == y, tc)), F.lit(0)).cast("bigint").alias(f"y{y}")
        for y in years])
    entries = []
    for i, y in enumerate(years):
        below = F.lit(0).cast("bigint")
        for earlier in years[:i]:
            below = below + F.col(f"y{earlier}")
        entries.append(F.struct(F.lit(y).alias("year"), F.col(f"y{y}").alias("total_trips"),
                                below.alias("stacked_below")))
    return (per_hour.select(F.col("hour").cast("int").alias("hour"),
                            F.explode(F.array(*entries)).alias("e"))
                    .select("hour", F.col("e.year").cast("int").alias("year"),
                            "e.total_trips", "e.stacked_below"))


def ridership_by_month(ridership: DataFrame,
                       years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Total trips per calendar month of each year (rows with a bad date are ignored)."""
    rows = (_in_years(ridership, years)
            .withColumn("_d", parse_iso_date(F.col("ride_date")))
            .filter(F.col("_d").isNotNull())
            .withColumn("month", F.month("_d")))
    return (total_by(rows, ["year", "month"], "trip_count", "total_trips")
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "total_trips"))


def ridership_by_weekday(ridership: DataFrame,
                         years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Total trips per day of week (1 = Sunday) of each year, with the day name."""
    rows = (_in_years(ridership, years)
            .withColumn("_d", parse_iso_date(F.col("ride_date")))
            .filter(F.col("_d").isNotNull())
            .withColumn("weekday", F.dayofweek("_d")))
    totals = total_by(rows, ["year", "weekday"], "trip_count", "total_trips")
    return totals.select(F.col("year").cast("int"), F.col("weekday").cast("int"),
                         day_name(F.col("weekday")).alias("day_name"), "total_trips")


def largest_drop(ridership: DataFrame, years: Sequence[int] = REPORT_YEARS,
                 k: int = 10) -> DataFrame:
    """Origins whose trips fell most between the first two years, the fall
    between the last two breaking ties.  Only origins present in the first
    year are ranked; a station's absent year counts 0.

    One conditional aggregate per origin replaces the lookup-and-subtract
    pipeline: no join is needed.
    """
    y0, y1, y2 = years
    tc = F.coalesce(F.col("trip_count"), F.lit(0))
    per_origin = (_in_years(ridership, years).filter(F.col("origin").isNotNull())
                  .groupBy("origin").agg(
                      F.count(F.when(F.col("year") == y0, 1)).alias("_n0"),
                      *[F.coalesce(F.sum(F.when(F.col("year") == y, tc)), F.lit(0))
                        .cast("bigint").alias(f"total_{y}") for y in years]))
    deltas = (per_origin.filter(F.col("_n0") > 0)
              .withColumn(f"drop_{y0}_{y1}", F.col(f"total_{y0}") - F.col(f"total_{y1}"))
              .withColumn(f"drop_{y1}_{y2}", F.col(f"total_{y1}") - F.col(f"total_{y2}")))
    ranked = top_k_per_group(deltas, [], [F.col(f"drop_{y0}_{y1}").desc(),
                                          F.col(f"drop_{y1}_{y2}").desc(), F.col("origin")], k)
    return ranked.select("rank", "origin", f"total_{y0}", f"total_{y1}", f"total_{y2}",
                         f"drop_{y0}_{y1}", f"drop_{y1}_{y2}")


LOADED_COLUMNS = ["year", "ride_date", "month", "weekday", "hour", "origin",
                  "destination", "trip_count"]


def conform_ridership(raw: DataFrame) -> DataFrame:
    """Typed ridership rows plus a ``reject_reason`` (null for good rows)."""
    d = parse_iso_date(F.col("ride_date"))
    return (raw.withColumn("_date", d)
               .withColumn("reject_reason",
                           F.when(F.col("_date").isNull(), F.lit("unparseable ride_date"))
                            .when(F.col("year").isNull() | (F.year("_date") != F.col("year")),
                                  F.lit("year does not match ride_date"))))


def load_ridership(raw: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed ridership table partitioned by year, and the rejected
    rows with their reason beside it, each as a new snapshot version: a rerun
    replaces both for readers (who take the newest version) without writing
    over the version being read.

    Rows are sorted by year and date within each task before the partitioned
    write, so each task streams one file per year and the files carry tight
    date ranges for min/max skipping.  Returns the written table.
    """
    conformed = conform_ridership(raw)
    good = (conformed.filter(F.col("reject_reason").isNull())
            .select(F.col("year").cast("int"), F.col("_date").alias("ride_date"),
                    F.month("_date").cast("int").alias("month"),
                    F.dayofweek("_date").cast("int").alias("weekday"),
                    F.col("hour").cast("int"), "origin", "destination",
                    F.col("trip_count").cast("bigint")))
    path = write_snapshot(good.sortWithinPartitions("year", "ride_date"), table_dir, partition_by=["year"])
    write_snapshot(conformed.filter(F.col("reject_reason").isNotNull()).select(*raw.columns, "reject_reason"),
                   quarantine_dir)
    return raw.sparkSession.read.parquet(path).select(*LOADED_COLUMNS)


def station_dimension(ridership: DataFrame) -> DataFrame:
    """Every station code seen at either end, keyed ST01, ST02, ... in order
    of first appearance (date text, then hour with nulls last, then code)."""
    first_seen = F.struct(F.col("ride_date"), F.col("hour").isNull().alias("_hn"),
                          F.col("hour"))
    ends = ridership.select(F.explode(F.array(
        F.struct(F.col("origin").alias("code"), first_seen.alias("seen")),
        F.struct(F.col("destination").alias("code"), first_seen.alias("seen")))).alias("e"))
    firsts = (ends.filter(F.col("e.code").isNotNull())
              .groupBy(F.col("e.code").alias("station_code"))
              .agg(F.min("e.seen").alias("seen")))
    numbered = with_row_index(firsts, [F.col("seen"), F.col("station_code")], "_i")
    return numbered.select(
        F.format_string("ST%02d", F.col("_i") + 1).alias("station_key"),
        "station_code", (F.col("_i") + 1).cast("int").alias("station_no"),
        F.col("seen.ride_date").alias("first_date"))


def date_dimension(ridership: DataFrame, holidays: Sequence[str] = ()) -> DataFrame:
    """One row per day between the first and last parseable ride dates."""
    span = (ridership.select(parse_iso_date(F.col("ride_date")).alias("d"))
            .agg(F.min("d").alias("lo"), F.max("d").alias("hi")))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    dow = F.dayofweek("date")
    weekend = F.when(dow.isin(1, 7), 1).otherwise(0)
    holiday = (F.when(F.col("date").isin([F.lit(h).cast("date") for h in holidays]), 1)
               .otherwise(0) if holidays else F.lit(0))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_id"),
        "date",
        F.date_format("date", "yyyyMMdd").alias("date_yyyymmdd"),
        day_name(dow).alias("day_of_week"),
        (F.lit(1) - weekend).cast("int").alias("is_weekday"),
        weekend.cast("int").alias("is_weekend"),
        holiday.cast("int").alias("is_holiday"),
        F.weekofyear("date").cast("int").alias("week_no"),
        F.date_trunc("week", "date").cast("date").alias("week_start_date"),
        F.date_format("date", "MMMM").alias("month"),
        F.trunc("date", "month").alias("month_start_date"),
        F.year("date").cast("int").alias("year"))


# ---- table-folder entry points -------------------------------------------

def _ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ridership")


def run_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_stations(_ridership(spark, data_dir))


def run_top_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_od_pairs(_ridership(spark, data_dir))


def run_top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_hours(_ridership(spark, data_dir))


def run_hour_totals_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_totals_stacked(_ridership(spark, data_dir))


def run_ridership_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership_by_month(_ridership(spark, data_dir))


def run_ridership_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership_by_weekday(_ridership(spark, data_dir))


def run_largest_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_drop(_ridership(spark, data_dir))


def run_ridership_load(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "ridership_load")
    return load_ridership(_ridership(spark, data_dir), f"{out}/table", f"{out}/quarantine")


def run_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_dimension(_ridership(spark, data_dir))


def run_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_dimension(_ridership(spark, data_dir))


# ---- DuckDB statements of the same results, used by the tests ---------------

TOP_STATIONS_SQL = """
SELECT year::INT AS year, rank::INT AS rank, origin, total_trips FROM (
  SELECT year, origin, total_trips,
         row_number() OVER (PARTITION BY year ORDER BY total_trips DESC, origin) AS rank
  FROM (SELECT year, origin, coalesce(sum(coalesce(trip_count, 0)), 0)::BIGINT AS total_trips
        FROM ridership WHERE year IN (2018, 2019, 2020) AND origin IS NOT NULL
        GROUP BY year, origin))
WHERE rank <= 10
"""

TOP_OD_PAIRS_SQL = """
SELECT year::INT AS year, rank::INT AS rank, origin, destination,
       origin || ' - ' || destination AS pair_label, total_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY year
                               ORDER BY total_trips DESC, origin, destination) AS rank
  FROM (SELECT year, origin, destination,
               coalesce(sum(coalesce(trip_count, 0)), 0)::BIGINT AS total_trips
        FROM ridership WHERE year IN (2018, 2019, 2020)
          AND origin IS NOT NULL AND destination IS NOT NULL
        GROUP BY year, origin, destination))
WHERE rank <= 10
"""

TOP_HOURS_SQL = """
SELECT year::INT AS year, rank::INT AS rank, hour::INT AS hour, total_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_trips DESC, hour) AS rank
  FROM (SELECT year, hour, coalesce(sum(coalesce(trip_count, 0)), 0)::BIGINT AS total_trips
        FROM ridership WHERE year IN (2018, 2019, 2020) AND hour IS NOT NULL
        GROUP BY year, hour))
WHERE rank <= 5
"""

HOUR_TOTALS_STACKED_SQL = """
WITH t AS (
  SELECT hour, year, sum(coalesce(trip_count, 0))::BIGINT AS total
  FROM ridership WHERE year IN (2018, 2019, 2020) AND hour IS NOT NULL GROUP BY hour, year),
hours AS (SELECT DISTINCT hour FROM t),
years AS (SELECT unnest([2018, 2019, 2020]) AS year),
grid AS (
  SELECT h.hour, y.year, coalesce(t.total, 0)::BIGINT AS total_trips
  FROM hours h, years y LEFT JOIN t ON t.hour = h.hour AND t.year = y.year)
SELECT hour::INT AS hour, year::INT AS year, total_trips,
       coalesce(sum(total_trips) OVER (PARTITION BY hour ORDER BY year
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS stacked_below
FROM grid
"""

RIDERSHIP_BY_MONTH_SQL = """
SELECT year::INT AS year, month(d)::INT AS month,
       sum(coalesce(trip_count, 0))::BIGINT AS total_trips
FROM (SELECT *, CASE WHEN regexp_full_match(ride_date, '\\d{4}-\\d{2}-\\d{2}')
                     THEN try_strptime(ride_date, '%Y-%m-%d')::DATE END AS d FROM ridership)
WHERE year IN (2018, 2019, 2020) AND d IS NOT NULL
GROUP BY 1, 2
"""

RIDERSHIP_BY_WEEKDAY_SQL = """
SELECT year::INT AS year, (dayofweek(d) + 1)::INT AS weekday, dayname(d) AS day_name,
       sum(coalesce(trip_count, 0))::BIGINT AS total_trips
FROM (SELECT *, CASE WHEN regexp_full_match(ride_date, '\\d{4}-\\d{2}-\\d{2}')
                     THEN try_strptime(ride_date, '%Y-%m-%d')::DATE END AS d FROM ridership)
WHERE year IN (2018, 2019, 2020) AND d IS NOT NULL
GROUP BY 1, 2, 3
"""

LARGEST_DROP_SQL = """
WITH t AS (
  SELECT origin,
         count(*) FILTER (WHERE year = 2018) AS n0,
         coalesce(sum(coalesce(trip_count, 0)) FILTER (WHERE year = 2018), 0)::BIGINT AS total_2018,
         coalesce(sum(coalesce(trip_count, 0)) FILTER (WHERE year = 2019), 0)::BIGINT AS total_2019,
         coalesce(sum(coalesce(trip_count, 0)) FILTER (WHERE year = 2020), 0)::BIGINT AS total_2020
  FROM ridership WHERE year IN (2018, 2019, 2020) AND origin IS NOT NULL GROUP BY origin),
d AS (
  SELECT origin, total_2018, total_2019, total_2020,
         total_2018 - total_2019 AS drop_2018_2019, total_2019 - total_2020 AS drop_2019_2020
  FROM t WHERE n0 > 0)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY drop_2018_2019 DESC, drop_2019_2020 DESC, origin)::INT AS rank,
         origin, total_2018, total_2019, total_2020, drop_2018_2019, drop_2019_2020 FROM d)
WHERE rank <= 10
"""

RIDERSHIP_LOAD_SQL = """
SELECT year::INT AS year, d AS ride_date, month(d)::INT AS month,
       (dayofweek(d) + 1)::INT AS weekday, hour::INT AS hour, origin, destination,
       trip_count::BIGINT AS trip_count
FROM (SELECT *, CASE WHEN regexp_full_match(ride_date, '\\d{4}-\\d{2}-\\d{2}')
                     THEN try_strptime(ride_date, '%Y-%m-%d')::DATE END AS d FROM ridership)
WHERE d IS NOT NULL AND year = year(d)
"""

STATION_DIMENSION_SQL = """
WITH ends AS (
  SELECT origin AS code, ride_date, hour FROM ridership
  UNION ALL SELECT destination, ride_date, hour FROM ridership),
firsts AS (
  SELECT code, arg_min(ride_date, (ride_date, hour IS NULL, hour)) AS first_date,
         min((ride_date, hour IS NULL, hour)) AS seen
  FROM ends WHERE code IS NOT NULL GROUP BY code),
numbered AS (
  SELECT code, first_date, row_number() OVER (ORDER BY seen, code) AS n FROM firsts)
SELECT 'ST' || CASE WHEN n < 10 THEN '0' || n::VARCHAR ELSE n::VARCHAR END AS station_key,
       code AS station_code, n::INT AS station_no, first_date
FROM numbered
"""

DATE_DIMENSION_SQL = """
WITH span AS (
  SELECT min(d) AS lo, max(d) AS hi
  FROM (SELECT CASE WHEN regexp_full_match(ride_date, '\\d{4}-\\d{2}-\\d{2}')
                    THEN try_strptime(ride_date, '%Y-%m-%d')::DATE END AS d FROM ridership)),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT strftime(date, '%Y%m%d')::INT AS date_id, date, strftime(date, '%Y%m%d') AS date_yyyymmdd,
       dayname(date) AS day_of_week,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 0 ELSE 1 END AS is_weekday,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       0 AS is_holiday, week(date)::INT AS week_no,
       date_trunc('week', date)::DATE AS week_start_date, monthname(date) AS month,
       date_trunc('month', date)::DATE AS month_start_date, year(date)::INT AS year
FROM days
"""
