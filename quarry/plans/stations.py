"""The station graph: vertices and fare and travel-time edges built from fare
quotes and travel times, stored as vertex and edge tables.

Fare quotes arrive in either direction and are revised over time, so a fare
edge carries, per rider category, the price of the latest quote of the
unordered pair, and is mirrored so that both directions carry the same fares.
Travel times are kept row by row in both directions; conflicting rows are not
merged.  Everything is a grouped aggregate or a union; no per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import job_dir
from quarry.sources.snapshots import read_latest_snapshot, write_snapshot
from quarry.sources.tables import read_table

# Rider category id of each fare column of a fare edge.
FARE_CATEGORIES = [("youth_fare", 5), ("senior_fare", 2), ("clipper_start_fare", 16),
                   ("clipper_fare", 1)]
FARE_COLUMNS = [name for name, _ in FARE_CATEGORIES]
EDGE_COLUMNS = ["src", "dst", "type", *FARE_COLUMNS, "minutes"]


def _both_ways(lo, hi, payload: list) -> F.Column:
    """One struct per direction of (lo, hi), a single one for a self pair."""
    fwd = F.struct(lo.alias("src"), hi.alias("dst"), *payload)
    back = F.struct(hi.alias("src"), lo.alias("dst"), *payload)
    return F.explode(F.when(lo == hi, F.array(fwd)).otherwise(F.array(fwd, back)))


def station_vertices(quotes: DataFrame, times: DataFrame) -> DataFrame:
    """One vertex per station id, named by the earliest quote naming it
    (by quoted_at, quote_id, origin side first); ids seen only in travel
    times, or only with null names, get a null name."""
    def order(side: int) -> F.Column:
        return F.struct("quoted_at", "quote_id", F.lit(side).alias("side"))

    sides = quotes.select(F.explode(F.array(
        F.struct(F.col("origin_id").alias("id"), F.col("origin_station").alias("name"),
                 order(0).alias("o")),
        F.struct(F.col("destination_id").alias("id"), F.col("destination_station").alias("name"),
                 order(1).alias("o")))).alias("s")).select("s.*")
    named = (sides.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
             .groupBy("id").agg(F.min_by("name", "o").alias("name")))
    ids = (sides.select("id")
           .unionByName(times.select(F.col("origin_id").alias("id")))
           .unionByName(times.select(F.col("destination_id").alias("id")))
           .filter(F.col("id").isNotNull()).distinct())
    return (ids.join(named, "id", "left")
            .select(F.col("id").alias("station_id"), "name"))


def fare_edges(quotes: DataFrame) -> DataFrame:
    """Latest fare per rider category of every quoted station pair, in both
    directions."""
    q = (quotes.filter(F.col("origin_id").isNotNull() & F.col("destination_id").isNotNull())
         .withColumn("lo", F.least("origin_id", "destination_id"))
         .withColumn("hi", F.greatest("origin_id", "destination_id"))
         .withColumn("_at", F.struct("quoted_at", "quote_id")))
    fares = q.groupBy("lo", "hi").agg(*[
        F.max_by(F.when(F.col("rider_category_id") == cat, F.col("price")),
                 F.when(F.col("rider_category_id") == cat, F.col("_at"))).alias(name)
        for name, cat in FARE_CATEGORIES])
    return (fares.select(_both_ways(F.col("lo"), F.col("hi"),
                                    [F.col(c) for c in FARE_COLUMNS]).alias("e"))
            .select("e.src", "e.dst", *[F.col(f"e.{c}").cast("decimal(8,3)").alias(c)
                                        for c in FARE_COLUMNS]))


def time_edges(times: DataFrame) -> DataFrame:
    """Every travel-time row as an edge each way (one for a self pair)."""
    return (times.select(_both_ways(F.col("origin_id"), F.col("destination_id"),
                                    [F.col("minutes").cast("int").alias("minutes")]).alias("e"))
            .select("e.src", "e.dst", "e.minutes"))


def graph_edges(quotes: DataFrame, times: DataFrame) -> DataFrame:
    """Fare and time edges in one typed edge table."""
    fare = fare_edges(quotes).select("src", "dst", F.lit("fare").alias("type"), *FARE_COLUMNS,
                                     F.lit(None).cast("int").alias("minutes"))
    time = time_edges(times).select("src", "dst", F.lit("time").alias("type"),
                                    *[F.lit(None).cast("decimal(8,3)").alias(c) for c in FARE_COLUMNS],
                                    "minutes")
    return fare.unionByName(time)


def load_station_graph(quotes: DataFrame, times: DataFrame, graph_dir: str) -> DataFrame:
    """Store the station graph: vertices are get-or-create (existing ones keep
    their names, only new ids are added, as a new snapshot); edges are written
    as a new snapshot of the edge table, partitioned by type.  Returns the
    edge table."""
    spark = quotes.sparkSession
    vertices = station_vertices(quotes, times)
    existing = read_latest_snapshot(spark, f"{graph_dir}/vertices")
    if existing is not None:
        vertices = existing.unionByName(vertices.join(existing, "station_id", "left_anti"))
    write_snapshot(vertices, f"{graph_dir}/vertices")
    path = write_snapshot(graph_edges(quotes, times), f"{graph_dir}/edges", partition_by=["type"])
    return spark.read.parquet(path).select(*EDGE_COLUMNS)


def station_fare_lookup(quotes: DataFrame, times: DataFrame) -> DataFrame:
    """Each fare edge (src < dst) with the range and number of travel-time
    edges between the same two stations in either direction."""
    fares = fare_edges(quotes).filter(F.col("src") < F.col("dst"))
    t = (time_edges(times)
         .groupBy(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
         .agg(F.min("minutes").alias("min_minutes"), F.max("minutes").alias("max_minutes"),
              F.count(F.lit(1)).alias("n_time_rows")))
    joined = fares.join(t, (fares["src"] == t["lo"]) & (fares["dst"] == t["hi"]), "left")
    return joined.select("src", "dst", *FARE_COLUMNS, F.col("min_minutes").cast("int"),
                         F.col("max_minutes").cast("int"),
                         F.coalesce("n_time_rows", F.lit(0)).cast("bigint").alias("n_time_rows"))


# ---- table-folder entry points -------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fare_quotes"), read_table(spark, data_dir, "travel_times")


def run_station_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_vertices(*_inputs(spark, data_dir))


def run_fare_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_edges(read_table(spark, data_dir, "fare_quotes"))


def run_time_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_edges(read_table(spark, data_dir, "travel_times"))


def run_station_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.session import input_tag

    return load_station_graph(*_inputs(spark, data_dir),
                              f"{job_dir(spark, 'station_graph')}/{input_tag(data_dir)}")


def run_station_fare_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_fare_lookup(*_inputs(spark, data_dir))


# ---- DuckDB statements of the same results, used by the tests ---------------

STATION_VERTICES_SQL = """
WITH sides AS (
  SELECT origin_id AS id, origin_station AS name, quoted_at, quote_id, 0 AS side FROM fare_quotes
  UNION ALL
  SELECT destination_id, destination_station, quoted_at, quote_id, 1 FROM fare_quotes),
named AS (
  SELECT id, arg_min(name, (quoted_at, quote_id, side)) AS name
  FROM sides WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY id),
ids AS (
  SELECT id FROM sides WHERE id IS NOT NULL
  UNION SELECT origin_id FROM travel_times WHERE origin_id IS NOT NULL
  UNION SELECT destination_id FROM travel_times WHERE destination_id IS NOT NULL)
SELECT ids.id AS station_id, named.name FROM ids LEFT JOIN named USING (id)
"""

_FARES_SQL = """
WITH q AS (
  SELECT least(origin_id, destination_id) AS lo, greatest(origin_id, destination_id) AS hi, *
  FROM fare_quotes WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL),
latest AS (
  SELECT lo, hi, rider_category_id, price,
         row_number() OVER (PARTITION BY lo, hi, rider_category_id
                            ORDER BY quoted_at DESC, quote_id DESC) AS rn
  FROM q),
pairs AS (SELECT DISTINCT lo, hi FROM q),
fares AS (
  SELECT p.lo, p.hi,
    max(price) FILTER (WHERE rider_category_id = 5 AND rn = 1)::DECIMAL(8,3) AS youth_fare,
    max(price) FILTER (WHERE rider_category_id = 2 AND rn = 1)::DECIMAL(8,3) AS senior_fare,
    max(price) FILTER (WHERE rider_category_id = 16 AND rn = 1)::DECIMAL(8,3) AS clipper_start_fare,
    max(price) FILTER (WHERE rider_category_id = 1 AND rn = 1)::DECIMAL(8,3) AS clipper_fare
  FROM pairs p LEFT JOIN latest l ON l.lo = p.lo AND l.hi = p.hi
  GROUP BY p.lo, p.hi),
edges AS (
  SELECT lo AS src, hi AS dst, youth_fare, senior_fare, clipper_start_fare, clipper_fare FROM fares
  UNION ALL
  SELECT hi, lo, youth_fare, senior_fare, clipper_start_fare, clipper_fare FROM fares WHERE lo <> hi)
"""

FARE_EDGES_SQL = _FARES_SQL + "SELECT * FROM edges"

TIME_EDGES_SQL = """
SELECT origin_id AS src, destination_id AS dst, minutes::INT AS minutes FROM travel_times
UNION ALL
SELECT destination_id, origin_id, minutes::INT FROM travel_times
WHERE origin_id IS DISTINCT FROM destination_id
"""

STATION_GRAPH_LOAD_SQL = f"""
WITH fe AS ({FARE_EDGES_SQL}), te AS ({TIME_EDGES_SQL})
SELECT src, dst, 'fare' AS type, youth_fare, senior_fare, clipper_start_fare, clipper_fare,
       NULL::INT AS minutes FROM fe
UNION ALL
SELECT src, dst, 'time', NULL::DECIMAL(8,3), NULL::DECIMAL(8,3), NULL::DECIMAL(8,3),
       NULL::DECIMAL(8,3), minutes FROM te
"""

STATION_FARE_LOOKUP_SQL = f"""
WITH fe AS ({FARE_EDGES_SQL}), te AS ({TIME_EDGES_SQL}),
t AS (SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, min(minutes) AS mn,
             max(minutes) AS mx, count(*) AS n FROM te GROUP BY 1, 2)
SELECT fe.src, fe.dst, youth_fare, senior_fare, clipper_start_fare, clipper_fare,
       mn::INT AS min_minutes, mx::INT AS max_minutes, coalesce(n, 0)::BIGINT AS n_time_rows
FROM fe LEFT JOIN t ON t.lo = fe.src AND t.hi = fe.dst
WHERE fe.src < fe.dst
"""
