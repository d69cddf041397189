"""The retail star schema: date, customer, segment and region dimensions and a
sales fact table that refers to them.

Segments and regions get short surrogate keys in order of first appearance.  The
first order of each value is found by an aggregate over the orders, so a value
that most orders share costs one row per task.  Line items without an order can't
be dated and go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import day_name
from quarry.operators.common import build_dimension
from quarry.session import input_tag, job_dir
from quarry.sources.snapshots import materialize, write_snapshot
from quarry.sources.tables import read_table

FACT_COLUMNS = ["order_id", "line_number", "date_id", "customer_id", "segment_id", "region_id", "quantity", "sales"]


def order_attributes(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Every order with its date, and its customer's id, segment and region where they are known."""
    places = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey")).select("n_nationkey", F.col("r_name").alias("region"))
    buyers = (customers.join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
              .select("c_custkey", F.col("c_mktsegment").alias("segment"), "region"))
    return (orders.join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left")
            .select(F.col("o_orderkey").alias("order_id"), F.to_date("o_orderdate").alias("date"), F.col("c_custkey").alias("customer_id"), "segment", "region"))


def date_rows(dates: DataFrame) -> DataFrame:
    """One row per distinct non-null ``date``, with date_id yyyyMMdd."""
    day = F.dayofweek("date")
    return (dates.filter("date IS NOT NULL").select("date").distinct()
            .select(date_id(F.col("date")).alias("date_id"), "date", day_name(day).alias("day_of_week"), day.isin(1, 7).alias("is_weekend"),
                    F.month("date").alias("month"), F.quarter("date").alias("quarter"), F.year("date").alias("year")))


def date_id(date: F.Column) -> F.Column:
    return F.date_format(date, "yyyyMMdd").cast("int")


def load_retail_star(lineitem: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame, out_dir: str) -> DataFrame:
    """Write the four dimensions, the facts and the line items without an order
    under ``out_dir``, each as a new snapshot, and return the facts.

    A line item's order is joined once, with all that the facts need from it.
    """
    spark = lineitem.sparkSession
    sold = materialize(order_attributes(orders, customers, nations, regions), "order-attributes")
    segments = build_dimension(sold, "segment", "SG", F.col("order_id"), key_name="segment_id")
    areas = build_dimension(sold, "region", "R", F.col("order_id"), key_name="region_id")
    dimensions = {"segment": segments, "region": areas, "date": date_rows(sold),
                  "customer": customers.select(F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("name"), F.col("c_nationkey").alias("nation_id"))}
    stored = {name: spark.read.parquet(write_snapshot(rows, f"{out_dir}/{name}")) for name, rows in dimensions.items()}
    keyed = (sold.join(stored["segment"], "segment", "left").join(stored["region"], "region", "left")
             .select("order_id", date_id(F.col("date")).alias("date_id"), "customer_id", "segment_id", "region_id", F.lit(True).alias("_sold")))
    lines = materialize(lineitem.join(keyed, F.col("l_orderkey") == F.col("order_id"), "left"), "sales-lines")
    write_snapshot(lines.filter("_sold IS NULL").select(lineitem.columns), f"{out_dir}/lines_without_order")
    facts = lines.filter("_sold").select(
        "order_id", F.col("l_linenumber").cast("int").alias("line_number"), "date_id", "customer_id", "segment_id", "region_id",
        F.col("l_quantity").cast("double").alias("quantity"),
        (F.col("l_extendedprice").cast("double") * (1 - F.col("l_discount").cast("double"))).alias("sales"))
    return spark.read.parquet(write_snapshot(facts, f"{out_dir}/sales"))


def run_retail_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "nation", "region")]
    return load_retail_star(*tables, f"{job_dir(spark, 'retail_star')}/{input_tag(data_dir)}")


# ---- DuckDB statement of the same result, used by the tests ------------------

RETAIL_STAR_SQL = """
WITH sold AS (
  SELECT o_orderkey, o_orderdate, c_custkey, c_mktsegment, r_name
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey
  LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey),
segments AS (SELECT c_mktsegment, row_number() OVER (ORDER BY min(o_orderkey)) AS n FROM sold WHERE c_mktsegment IS NOT NULL GROUP BY 1),
regions AS (SELECT r_name, row_number() OVER (ORDER BY min(o_orderkey)) AS n FROM sold WHERE r_name IS NOT NULL GROUP BY 1)
SELECT o_orderkey AS order_id, l_linenumber::INT AS line_number, strftime(o_orderdate, '%Y%m%d')::INT AS date_id, c_custkey AS customer_id,
       'SG' || CASE WHEN s.n < 10 THEN '0' ELSE '' END || s.n AS segment_id, 'R' || CASE WHEN r.n < 10 THEN '0' ELSE '' END || r.n AS region_id,
       l_quantity::DOUBLE AS quantity, l_extendedprice::DOUBLE * (1 - l_discount::DOUBLE) AS sales
FROM lineitem JOIN sold ON o_orderkey = l_orderkey LEFT JOIN segments s USING (c_mktsegment) LEFT JOIN regions r USING (r_name)
"""
