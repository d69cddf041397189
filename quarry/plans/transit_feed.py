"""Transit feed tables: the boarding-platform table with parent stations
resolved, integrity checks of the feed, and denormalised route and fare rows.

The feed's dimension tables are small and fixed-size, but the operators are
written as plain joins and aggregates, so Spark broadcasts them when the
optimizer's size estimate allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

PLATFORM, STATION = 0, 1
#: The columns that each route file of the feed has besides route_id.
ROUTE_FILE_COLUMNS = {
    "routes": ["agency_id", "route_short_name", "route_long_name", "route_desc", "route_type", "route_url",
               "route_color", "route_text_color", "route_sort_order", "ext_route_type"],
    "realtime_routes": ["realtime_enabled", "realtime_routename", "realtime_routecode"],
    "route_attributes": ["category", "subcategory", "running_way"],
}


def station_table(stops: DataFrame) -> DataFrame:
    """One row per boarding platform (location_type 0 or null) with its parent
    station's name and coordinates; stations and entrances give no row."""
    platforms = stops.filter(F.coalesce(F.col("location_type"), F.lit(PLATFORM)) == PLATFORM)
    stations = stops.filter(F.col("location_type") == STATION).select(
        F.col("stop_id").alias("_sid"), F.col("stop_name").alias("station_name"),
        F.col("stop_lat").alias("station_lat"), F.col("stop_lon").alias("station_lon"))
    joined = platforms.join(stations, platforms["parent_station"] == stations["_sid"], "left")
    return joined.select("stop_id", "stop_name", "stop_code",
                         F.col("parent_station").alias("station_id"), "station_name",
                         F.col("station_lat").cast("decimal(11,8)"),
                         F.col("station_lon").cast("decimal(11,8)"))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_cols: list[str],
                      parent_cols: list[str]) -> DataFrame:
    """Child rows whose key (all parts non-null) matches no parent row."""
    keyed = child.dropna(subset=child_cols)
    cond = None
    for c, p in zip(child_cols, parent_cols):
        term = keyed[c] == parent[p]
        cond = term if cond is None else cond & term
    return keyed.join(parent, cond, "left_anti")


def check_stop_parents(stops: DataFrame) -> DataFrame:
    """Stops whose parent_station names no station row (location_type 1)."""
    stations = stops.filter(F.col("location_type") == STATION).select(F.col("stop_id").alias("_sid"))
    orphans = check_foreign_key(stops, stations, ["parent_station"], ["_sid"])
    return orphans.select("stop_id", F.col("location_type").cast("int"), "parent_station")


def check_primary_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Key tuples that repeat or have a null part, with their row count and
    reason ('null' wins over 'duplicate')."""
    any_null = None
    for k in key:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counted.withColumn("reason", F.when(any_null, F.lit("null"))
                               .when(F.col("n_rows") > 1, F.lit("duplicate")))
            .filter(F.col("reason").isNotNull()))


def fare_key_violations(quotes: DataFrame) -> DataFrame:
    key = ["origin_id", "destination_id", "rider_category_id"]
    return check_primary_key(quotes, key).select(
        "origin_id", "destination_id", F.col("rider_category_id").cast("int"),
        F.col("n_rows").cast("bigint"), "reason")


def one_per_key(df: DataFrame, key: str, order: Column | None = None) -> DataFrame:
    """One row per non-null ``key``, the smallest by ``order``, then by all columns."""
    rest = F.struct(*([order.alias("_order")] if order is not None else []), *[c for c in df.columns if c != key])
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(rest).alias("_r"))
            .select(*[key if c == key else F.col(f"_r.{c}") for c in df.columns]))


def denormalize_routes(routes: DataFrame, realtime: DataFrame, attributes: DataFrame) -> DataFrame:
    """One wide row per route: the route with its real-time and attribute
    columns, null where the feed has none.  Where a table lists an id several
    times, one of its rows counts (see :func:`one_per_key`)."""
    return (one_per_key(routes, "route_id").join(one_per_key(realtime, "route_id"), "route_id", "left")
            .join(one_per_key(attributes, "route_id"), "route_id", "left"))


def denormalize_fares(attributes: DataFrame, rules: DataFrame) -> DataFrame:
    """One priced row per distinct fare rule, by route or by origin and
    destination zone.  Rules of unknown fares give no row; of a fare listed with
    several prices the lowest counts."""
    fares = attributes.withColumn("price", F.trim("price").try_cast("decimal(10,2)"))
    priced = one_per_key(fares, "fare_id", F.struct(F.col("price").isNull(), "price"))
    return (rules.select("fare_id", "route_id", "origin_id", "destination_id").distinct().join(priced, "fare_id")
            .select("fare_id", F.when(F.col("route_id").isNotNull(), "route").otherwise("zones").alias("applies_to"),
                    "route_id", "origin_id", "destination_id", *[c for c in fares.columns if c != "fare_id"]))


# ---- table-folder entry points -------------------------------------------

def run_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_table(read_table(spark, data_dir, "transit_stops"))


def run_check_stop_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_stop_parents(read_table(spark, data_dir, "transit_stops"))


def run_fare_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_key_violations(read_table(spark, data_dir, "fare_quotes"))


def run_denormalize_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "route_files")
    return denormalize_routes(*[files.filter(F.col("file_name") == name).select("route_id", *columns)
                                for name, columns in ROUTE_FILE_COLUMNS.items()])


def run_denormalize_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return denormalize_fares(read_table(spark, data_dir, "fare_attributes"), read_table(spark, data_dir, "fare_rules"))


# ---- DuckDB statements of the same results, used by the tests ---------------

DENORMALIZE_ROUTES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, route_id ORDER BY
    agency_id NULLS FIRST, route_short_name NULLS FIRST, route_long_name NULLS FIRST, route_desc NULLS FIRST,
    route_type NULLS FIRST, route_url NULLS FIRST, route_color NULLS FIRST, route_text_color NULLS FIRST,
    route_sort_order NULLS FIRST, ext_route_type NULLS FIRST, realtime_enabled NULLS FIRST,
    realtime_routename NULLS FIRST, realtime_routecode NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
    running_way NULLS FIRST) AS n
  FROM route_files WHERE route_id IS NOT NULL)
SELECT r.route_id, r.agency_id, r.route_short_name, r.route_long_name, r.route_desc, r.route_type, r.route_url,
       r.route_color, r.route_text_color, r.route_sort_order, r.ext_route_type,
       t.realtime_enabled, t.realtime_routename, t.realtime_routecode, a.category, a.subcategory, a.running_way
FROM ranked r
LEFT JOIN ranked t ON t.route_id = r.route_id AND t.file_name = 'realtime_routes' AND t.n = 1
LEFT JOIN ranked a ON a.route_id = r.route_id AND a.file_name = 'route_attributes' AND a.n = 1
WHERE r.file_name = 'routes' AND r.n = 1
"""

DENORMALIZE_FARES_SQL = """
WITH fares AS (
  SELECT fare_id, try_cast(trim(price) AS DECIMAL(10,2)) AS price, currency_type, payment_method, transfers, transfer_duration
  FROM fare_attributes WHERE fare_id IS NOT NULL),
priced AS (
  SELECT *, row_number() OVER (PARTITION BY fare_id ORDER BY price NULLS LAST, currency_type NULLS FIRST,
    payment_method NULLS FIRST, transfers NULLS FIRST, transfer_duration NULLS FIRST) AS n FROM fares)
SELECT r.fare_id, CASE WHEN r.route_id IS NULL THEN 'zones' ELSE 'route' END AS applies_to, r.route_id, r.origin_id,
       r.destination_id, p.price, p.currency_type, p.payment_method, p.transfers, p.transfer_duration
FROM (SELECT DISTINCT fare_id, route_id, origin_id, destination_id FROM fare_rules) r
JOIN priced p ON p.fare_id = r.fare_id AND p.n = 1
"""

STATION_TABLE_SQL = """
SELECT p.stop_id, p.stop_name, p.stop_code, p.parent_station AS station_id,
       s.stop_name AS station_name, s.stop_lat::DECIMAL(11,8) AS station_lat,
       s.stop_lon::DECIMAL(11,8) AS station_lon
FROM transit_stops p
LEFT JOIN (SELECT * FROM transit_stops WHERE location_type = 1) s ON p.parent_station = s.stop_id
WHERE coalesce(p.location_type, 0) = 0
"""

CHECK_STOP_PARENTS_SQL = """
SELECT stop_id, location_type::INT AS location_type, parent_station FROM transit_stops c
WHERE parent_station IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM transit_stops p WHERE p.location_type = 1 AND p.stop_id = c.parent_station)
"""

FARE_KEY_VIOLATIONS_SQL = """
SELECT origin_id, destination_id, rider_category_id::INT AS rider_category_id,
       count(*)::BIGINT AS n_rows,
       CASE WHEN origin_id IS NULL OR destination_id IS NULL OR rider_category_id IS NULL
            THEN 'null' ELSE 'duplicate' END AS reason
FROM fare_quotes GROUP BY origin_id, destination_id, rider_category_id
HAVING count(*) > 1 OR origin_id IS NULL OR destination_id IS NULL OR rider_category_id IS NULL
"""
