"""Routes, their cost and link loads against a search from every station."""

import heapq
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from quarry.plans import routes as R
from quarry.sources.tables import read_table
from tests.oracle import duck

TIMES = "origin_id string, destination_id string, minutes int"


def links_of(times):
    links = {}
    for a, b, minutes in times:
        if a is not None and b is not None and a != b and minutes is not None and minutes >= 0:
            for pair in ((a, b), (b, a)):
                links[pair] = min(links.get(pair, minutes), minutes)
    return links


def search(links):
    """{(src, dst): (minutes, n_links, routes as lists of links)} by trying routes in order of cost."""
    best = {}
    for start in {a for a, _ in links}:
        queue = [((0, 0), start, ())]
        while queue:
            cost, at, route = heapq.heappop(queue)
            known = best.setdefault((start, at), (*cost, []))
            if known[:2] < cost:
                continue
            known[2].append(route)
            for (a, b), minutes in links.items():
                if a == at and best.get((start, b), (cost[0] + minutes, cost[1] + 1))[:2] >= (cost[0] + minutes, cost[1] + 1):
                    heapq.heappush(queue, ((cost[0] + minutes, cost[1] + 1), b, (*route, (a, b))))
    return {pair: found for pair, found in best.items() if pair[0] != pair[1]}


def invented_networks():
    rng = random.Random(7)
    yield [(f"s{i}", f"s{i + 1}", rng.randint(1, 5)) for i in range(20)] + [("x", "y", 3), ("x", "x", 1), ("y", "x", 2), ("x", None, 1), ("y", "z", None)]
    yield [(f"s{i}{j}", f"s{i + a}{j + b}", 2) for i in range(3) for j in range(4) for a, b in ((0, 1), (1, 0))]  # many equal routes
    yield [(f"s{rng.randrange(9)}", f"s{rng.randrange(9)}", rng.randint(0, 4)) for _ in range(16)]
    yield []


@pytest.mark.parametrize("times", list(invented_networks()), ids=["chain", "grid", "random", "empty"])
def test_routes_and_loads(spark, times):
    rng = random.Random(8)
    frame, best = spark.createDataFrame(times, TIMES), search(links_of(times))
    got = {(r.src, r.dst): (r.minutes, r.n_links) for r in R.fastest_routes(frame).collect()}
    assert got == {pair: found[:2] for pair, found in best.items()}
    stations = sorted({a for a, _ in links_of(times)}) + ["far"]
    rides = [(rng.choice([2018, 2019]), rng.choice(stations), rng.choice(stations), rng.choice([None, 1, 7])) for _ in range(60)]
    want = defaultdict(float)
    for year, a, b, trips in rides:
        found = best.get((a, b))
        for route in found[2] if found else []:
            for link in route:
                want[year, *link] += (trips or 0) / len(found[2])
    loads = R.link_loads(spark.createDataFrame(rides, "year int, origin string, destination string, trip_count bigint"), frame).collect()
    assert {(r.year, r.src, r.dst): r.minutes for r in loads} == {(y, *link): m for y in (2018, 2019) for link, m in links_of(times).items()}
    assert {(r.year, r.src, r.dst): r.passengers for r in loads} == pytest.approx({(r.year, r.src, r.dst): want[r.year, r.src, r.dst] for r in loads})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_commute_cost(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(d)
    best = search(links_of(con.execute("SELECT origin_id, destination_id, minutes FROM travel_times").fetchall()))
    fares = {(r.src, r.dst): r.clipper_fare for r in R.fare_edges(read_table(spark, d, "fare_quotes")).collect()}
    want = {}
    for year, a, b, trips in con.execute("SELECT year, origin, destination, coalesce(sum(trip_count), 0)::BIGINT FROM ridership GROUP BY ALL").fetchall():
        minutes = 0 if a == b else best[a, b][0] if (a, b) in best else None
        fare = fares.get((a, b))
        want[year, a, b] = (trips, minutes, fare, None if minutes is None else trips * minutes, None if fare is None else trips * Decimal(fare))
    got = R.run_commute_cost(spark, d)
    assert dict(got.dtypes)["fare_total"] == "decimal(28,3)"
    assert {(r.year, r.origin, r.destination): tuple(r)[3:] for r in got.collect()} == want
