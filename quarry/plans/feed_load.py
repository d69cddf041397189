"""Loading a transit feed: delimited route and fare files become typed tables.

The files are read as they are delivered, with byte-order marks, mixed
separators and quoted line breaks.  A table takes only rows that have their key,
refer to rows that exist and don't repeat a key; the others go to its quarantine
with the reason.  Both are snapshot tables, so a rerun replaces what an earlier
one wrote for every reader, and never touches a version that is being read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import FeedTable, read_feed
from quarry.sources.snapshots import materialize, write_snapshot

LOADED = "loaded"


@dataclass(frozen=True)
class KeyedTable:
    """A feed file with its rules: ``required`` columns must not be null, each
    column of ``references`` names a row of another file by that file's column of
    the same name, and rows are told apart by ``key`` (None: the whole row)."""
    file: FeedTable
    required: tuple[str, ...]
    key: tuple[str, ...] | None = None
    references: Mapping[str, str] = field(default_factory=dict)


ROUTE_KEY = {"required": ("route_id",), "key": ("route_id",)}
FEED = [
    KeyedTable(FeedTable("routes", "routes.txt", "route_id string, agency_id string, route_short_name string, route_long_name string, "
                         "route_desc string, route_type int, route_url string, route_color string, route_text_color string, "
                         "route_sort_order int, ext_route_type int"), **ROUTE_KEY),
    KeyedTable(FeedTable("realtime_routes", "realtime_routes.txt", "route_id string, realtime_enabled int, realtime_routename string, "
                         "realtime_routecode string"), references={"route_id": "routes"}, **ROUTE_KEY),
    KeyedTable(FeedTable("route_attributes", "route_attributes.txt", "route_id string, category int, subcategory int, running_way int", sep="\t"),
               references={"route_id": "routes"}, **ROUTE_KEY),
    KeyedTable(FeedTable("fare_attributes", "fare_attributes.txt", "fare_id string, price decimal(10,2), currency_type string, "
                         "payment_method int, transfers int, transfer_duration int"), required=("fare_id",), key=("fare_id",)),
    KeyedTable(FeedTable("fare_rules", "fare_rules.txt", "fare_id string, route_id string, origin_id string, destination_id string, "
                         "contains_id string"), required=("fare_id",), references={"route_id": "routes", "fare_id": "fare_attributes"}),
]


def with_key_status(rows: DataFrame, table: KeyedTable, others: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``status``, the first that applies: 'no_key' (a required column is
    null), 'orphan' (a reference that isn't null finds no row), 'duplicate'
    (another row with the key is loaded) or 'loaded'.

    One row per key is loaded, the one with the smallest ``_row``, a distinct
    number of every row.  Keys are grouped by an aggregate, not a window, so a key
    that most rows share costs one row per task.
    """
    marked, orphan = rows, F.lit(False)
    for i, (column, other) in enumerate(table.references.items()):
        known = others[other].select(F.col(column).alias(f"_id{i}")).filter(f"_id{i} IS NOT NULL").distinct()
        marked = marked.join(known, F.col(column) == F.col(f"_id{i}"), "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_id{i}").isNull())
    missing = F.lit(False)
    for column in table.required:
        missing = missing | F.col(column).isNull()
    marked = marked.select(*rows.columns, F.when(missing, "no_key").when(orphan, "orphan").alias("_reason"))
    key = table.key or [c for c in rows.columns if c != "_row"]
    first = marked.filter("_reason IS NULL").groupBy(*key).agg(F.min("_row").alias("_row")).select("_row", F.lit(LOADED).alias("_loaded"))
    return (marked.join(first, "_row", "left")
            .select(*[c for c in rows.columns if c != "_row"], F.coalesce("_reason", "_loaded", F.lit("duplicate")).alias("status")))


def load_feed(spark: SparkSession, folder: str, out_dir: str, tables: Sequence[KeyedTable] = FEED) -> dict[str, DataFrame]:
    """Load the files of ``folder`` into one typed table each under ``out_dir``,
    with the rejected rows beside it in ``<name>_rejected``.  Returns every file's
    rows with their status."""
    read = {name: materialize(df.withColumn("_row", F.monotonically_increasing_id()), name)
            for name, df in read_feed(spark, folder, [t.file for t in tables]).items()}
    checked = {}
    for table in tables:
        name = table.file.name
        rows = checked[name] = materialize(with_key_status(read[name], table, read), f"{name}-checked")
        write_snapshot(rows.filter(F.col("status") == LOADED).drop("status"), f"{out_dir}/{name}")
        write_snapshot(rows.filter(F.col("status") != LOADED), f"{out_dir}/{name}_rejected")
    return checked


def feed_row_status(checked: Mapping[str, DataFrame]) -> DataFrame:
    """One row per file row of ``load_feed``: table_name, route_id, fare_id (null
    where the file has none) and status."""
    def ids(df: DataFrame, column: str) -> F.Column:
        return (F.col(column) if column in df.columns else F.lit(None).cast("string")).alias(column)

    parts = [df.select(F.lit(name).alias("table_name"), ids(df, "route_id"), ids(df, "fare_id"), "status") for name, df in checked.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
