"""JDBC sources and sinks.  Connection settings are parameters; nothing here
names a host or a credential."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run a subquery in the remote database (so filters and aggregates are
    computed there) and scan its result."""
    return spark.read.format("jdbc").options(url=url, query=sql, **(properties or {})).load()


def list_tables(spark: SparkSession, url: str, schema: str,
                properties: Mapping[str, str] | None = None,
                catalog_query: str | None = None) -> DataFrame:
    """Table names of one schema, read from the database's information schema
    (or a caller-supplied catalog query for databases without one)."""
    sql = catalog_query or ("SELECT table_name FROM information_schema.tables "
                            f"WHERE table_schema = '{schema}'")
    return read_jdbc_query(spark, url, sql, properties)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: Mapping[str, str] | None = None, max_connections: int | None = None,
               truncate: bool = True) -> None:
    """Append to, or replace (``mode='overwrite'``, truncating so the declared
    table definition is kept), a database table; ``max_connections`` caps the
    writing tasks so the database is not flooded."""
    out = df.coalesce(max_connections) if max_connections else df
    (out.write.format("jdbc").mode(mode)
     .options(url=url, dbtable=table, truncate=str(truncate).lower(), **(properties or {}))
     .save())
