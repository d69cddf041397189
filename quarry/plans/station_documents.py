"""Ridership as nested documents: each station with its trips inside, in parts
that stay below the size limit of a document database.  A hub's trips are cut into
parts before they are nested, so no task holds all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.common import array_field_sum, nest_in_parts
from quarry.plans.transit_feed import STATION
from quarry.session import input_tag, job_dir
from quarry.sources.snapshots import write_snapshot
from quarry.sources.tables import read_table

TRIP_COLUMNS = ["ride_date", "hour", "destination", "trip_count"]
DOCUMENT = ("station_id string, station_name string, part_no int, n_trips int, total_trips bigint, "
            "trips array<struct<ride_date:string,hour:int,destination:string,trip_count:bigint>>")


def station_documents(ridership: DataFrame, stops: DataFrame, size: int = 1000) -> DataFrame:
    """One row per station and part of at most ``size`` trips, ordered by date,
    hour, destination and count, nulls last.

    Stations are those of ``stops`` and all other origins of ``ridership``, which
    have no name.  A station without trips has one document with an empty list."""
    rides = ridership.select(F.col("origin").alias("station_id"), "ride_date", F.col("hour").cast("int").alias("hour"), "destination",
                             F.col("trip_count").cast("bigint").alias("trip_count"))
    parts = nest_in_parts(rides, "station_id", [F.col(c).asc_nulls_last() for c in TRIP_COLUMNS], "trips", size)
    names = stops.filter(F.col("location_type") == STATION).select("stop_id", F.col("stop_name").alias("station_name"))
    joined = parts.join(names, F.col("station_id") == F.col("stop_id"), "full")
    trips = F.coalesce("trips", F.array().cast(parts.schema["trips"].dataType))
    return joined.select(F.coalesce("station_id", "stop_id").alias("station_id"), "station_name", F.coalesce("part_no", F.lit(1)).alias("part_no"),
                         F.size(trips).alias("n_trips"), array_field_sum(trips, "trip_count").alias("total_trips"), trips.alias("trips"))


def run_station_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as JSON lines and return what was stored."""
    documents = station_documents(read_table(spark, data_dir, "ridership"), read_table(spark, data_dir, "transit_stops"))
    path = write_snapshot(documents, f"{job_dir(spark, 'station_documents')}/{input_tag(data_dir)}", fmt="json", options={"ignoreNullFields": False})
    return spark.read.schema(DOCUMENT).json(path)


# ---- DuckDB statement of the same result, used by the tests ------------------

STATION_DOCUMENTS_SQL = """
WITH placed AS (
  SELECT origin, ride_date, hour::INT AS hour, destination, trip_count,
         row_number() OVER (PARTITION BY origin ORDER BY ride_date NULLS LAST, hour NULLS LAST, destination NULLS LAST, trip_count NULLS LAST) - 1 AS i
  FROM ridership),
parts AS (
  SELECT origin, (i // 1000 + 1)::INT AS part_no, count(*)::INT AS n_trips, coalesce(sum(trip_count), 0)::BIGINT AS total_trips,
         list({'ride_date': ride_date, 'hour': hour, 'destination': destination, 'trip_count': trip_count} ORDER BY i) AS trips
  FROM placed GROUP BY ALL)
SELECT coalesce(origin, stop_id) AS station_id, stop_name AS station_name, coalesce(part_no, 1) AS part_no, coalesce(n_trips, 0) AS n_trips,
       coalesce(total_trips, 0) AS total_trips, coalesce(trips, []) AS trips
FROM parts FULL JOIN (SELECT * FROM transit_stops WHERE location_type = 1) ON origin = stop_id
"""
