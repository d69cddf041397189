"""Fastest routes through the station network, what riders spend on them, and how
many ride over each link.

Routes grow by doubling: a route of more than 2**k links is a fastest route of
exactly 2**k links followed by another fastest one, so a network that takes n
links to cross needs about log2(n) joins.  Only routes of full length are
extended, which keeps each join far below all pairs times all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import total_by
from quarry.plans.stations import fare_edges, time_edges
from quarry.sources.snapshots import materialize
from quarry.sources.tables import read_table


def station_links(times: DataFrame) -> DataFrame:
    """The direct links (src, dst, minutes) between different stations, both ways,
    with the smallest minutes where rows disagree; negative and null minutes are ignored."""
    return (time_edges(times).filter("src <> dst AND minutes >= 0")
            .groupBy("src", "dst").agg(F.min("minutes").cast("bigint").alias("minutes")))


def best_routes(links: DataFrame) -> DataFrame:
    """Every ordered pair of different stations that ``links`` join, with the
    smallest minutes, the fewest links that take so long (n_links) and the number
    of such routes (n_routes)."""
    routes = materialize(links.select("src", "dst", "minutes", F.lit(1).alias("n_links"), F.lit(1.0).alias("n_routes")), "routes")
    length = 1
    while not (full := routes.filter(F.col("n_links") == length)).isEmpty():
        onward = routes.select(F.col("src").alias("dst"), F.col("dst").alias("_to"), F.col("minutes").alias("_minutes"),
                               F.col("n_links").alias("_links"), F.col("n_routes").alias("_routes"))
        longer = full.join(onward, "dst").filter("src <> _to").select(
            "src", F.col("_to").alias("dst"), F.col("minutes") + F.col("_minutes"), F.col("n_links") + F.col("_links"), F.col("n_routes") * F.col("_routes"))
        equal = routes.union(longer).groupBy("src", "dst", "minutes", "n_links").agg(F.sum("n_routes").alias("n_routes"))
        best = equal.groupBy("src", "dst").agg(F.min(F.struct("minutes", "n_links", "n_routes")).alias("b"))
        routes = materialize(best.select("src", "dst", "b.*"), "routes")
        length *= 2
    return routes


def fastest_routes(times: DataFrame) -> DataFrame:
    """Smallest travel time of every two stations, over any number of links."""
    return best_routes(station_links(times)).drop("n_routes")


def pair_trips(ridership: DataFrame) -> DataFrame:
    return total_by(ridership, ["year", "origin", "destination"], "trip_count", "trips")


def commute_cost(ridership: DataFrame, times: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trips, minutes and fares of every year, origin and destination.

    Ridership is summed per pair first, so the joins meet one row per pair however
    many trips a hub has.  Pairs without a route or a fare stay, with nulls."""
    minutes = fastest_routes(times).select(F.col("src").alias("origin"), F.col("dst").alias("destination"), "minutes")
    fares = fare_edges(quotes).select(F.col("src").alias("origin"), F.col("dst").alias("destination"), F.col("clipper_fare").alias("fare"))
    pair = ["origin", "destination"]
    time = F.when(F.col("origin") == F.col("destination"), F.lit(0).cast("bigint")).otherwise(F.col("minutes"))
    return (pair_trips(ridership).join(minutes, pair, "left").join(fares, pair, "left")
            .select(F.col("year").cast("int").alias("year"), *pair, "trips", time.alias("minutes"), "fare",
                    (F.col("trips") * time).alias("passenger_minutes"),
                    (F.col("trips").cast("decimal(19,0)") * F.col("fare")).cast("decimal(28,3)").alias("fare_total")))


def link_loads(ridership: DataFrame, times: DataFrame) -> DataFrame:
    """Passengers over each link and direction per year, if all take a fastest route
    with the fewest links; equally good routes share a pair's trips equally.

    A link's share of a pair is the number of the pair's best routes through it
    over all of them.  Where a route to the link and one from it don't add up to a
    best route, the link has no share.
    """
    links = materialize(station_links(times), "links")
    routes = best_routes(links)
    stay = links.select("src", F.col("src").alias("dst"), F.lit(0).cast("bigint").alias("minutes"), F.lit(0).alias("n_links"), F.lit(1.0).alias("n_routes")).distinct()
    reach = routes.union(stay)
    to_link = reach.select(F.col("src").alias("origin"), F.col("dst").alias("src"), F.struct("minutes", "n_links", "n_routes").alias("a"))
    from_link = reach.select(F.col("src").alias("dst"), F.col("dst").alias("destination"), F.struct("minutes", "n_links", "n_routes").alias("b"))
    best = routes.select(F.col("src").alias("origin"), F.col("dst").alias("destination"), F.struct("minutes", "n_links", "n_routes").alias("r"))
    minutes = F.col("a.minutes") + F.col("minutes") + F.col("b.minutes")
    over = (to_link.join(links, "src").join(from_link, "dst").join(best, ["origin", "destination"])
            .filter((minutes == F.col("r.minutes")) & (F.col("a.n_links") + 1 + F.col("b.n_links") == F.col("r.n_links")))
            .select("origin", "destination", "src", "dst", (F.col("a.n_routes") * F.col("b.n_routes") / F.col("r.n_routes")).alias("share")))
    trips = materialize(pair_trips(ridership), "pair-trips")
    loads = (over.join(trips, ["origin", "destination"]).groupBy("year", "src", "dst")
             .agg(F.sum(F.col("share") * F.col("trips")).alias("passengers")))
    every = trips.select("year").distinct().crossJoin(links)  # a handful of years
    return (every.join(loads, ["year", "src", "dst"], "left")
            .select(F.col("year").cast("int").alias("year"), "src", "dst", F.col("minutes").cast("int").alias("minutes"),
                    F.coalesce("passengers", F.lit(0.0)).alias("passengers")))


# ---- table-folder entry points -------------------------------------------

def run_fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fastest_routes(read_table(spark, data_dir, "travel_times"))


def run_commute_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return commute_cost(*[read_table(spark, data_dir, t) for t in ("ridership", "travel_times", "fare_quotes")])


def run_link_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_loads(read_table(spark, data_dir, "ridership"), read_table(spark, data_dir, "travel_times"))
