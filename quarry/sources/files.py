"""File sources and sinks: CSV (headered, headerless, typed feed folders),
per-year collections, one-JSON-document-per-file folders, whole-text
document folders, grey images, and distributed or bucketed writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = False, sep: str = ",", line_sep: str | None = None) -> DataFrame:
    """Headered CSV, all strings unless a schema is given or ``infer`` is set.
    Quoted fields may span lines; a leading byte-order mark is dropped.  With
    ``line_sep`` given, line breaks inside quotes stay exactly as they are."""
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("sep", sep))
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


def read_csv_headerless(spark: SparkSession, path: str, names: Sequence[str],
                        types: Mapping[str, str] | None = None) -> DataFrame:
    """CSV without a header, columns named by the caller (strings unless typed)."""
    schema = ", ".join(f"`{n}` {(types or {}).get(n, 'string')}" for n in names)
    return spark.read.schema(schema).option("header", False).csv(path)


@dataclass(frozen=True)
class FeedTable:
    """One table of a feed folder: its file name, delimiter and schema."""
    name: str
    file: str
    schema: str
    sep: str = ","
    date_columns: tuple[str, ...] = ()


def line_end(spark: SparkSession, path: str) -> str:
    """How the lines of a delimited file end, judged by its header."""
    header = spark.read.option("lineSep", "\n").text(path).head()
    return "\r\n" if header and header[0].endswith("\r") else "\n"


def read_feed(spark: SparkSession, folder: str, specs: Sequence[FeedTable]) -> dict[str, DataFrame]:
    """A folder of typed feed tables with mixed comma/tab delimiters and line
    ends; a BOM is stripped from the first
    header, and yyyyMMdd date columns are parsed (bad dates become null).
    Text keeps its outer blanks and line breaks; empty text becomes null."""
    out = {}
    for spec in specs:
        path = f"{folder.rstrip('/')}/{spec.file}"
        df = read_csv(spark, path, sep=spec.sep, line_sep=line_end(spark, path))
        typed = []
        schema = T.StructType.fromDDL(spec.schema)
        for field in schema.fields:
            src = next((c for c in df.columns if c.strip() == field.name), None)
            text = F.nullif(F.col(f"`{src}`"), F.lit("")) if src else F.lit(None).cast("string")
            if field.name in spec.date_columns:
                typed.append(F.to_date(F.try_to_timestamp(F.trim(text), F.lit("yyyyMMdd"))).alias(field.name))
            elif isinstance(field.dataType, T.StringType):
                typed.append(text.alias(field.name))
            else:
                typed.append(F.trim(text).try_cast(field.dataType).alias(field.name))
        out[spec.name] = df.select(*typed)
    return out


def read_collections(spark: SparkSession, root: str, years: Sequence[int] | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Per-year collections stored as ``year=`` folders read as one table;
    the year filter prunes folders before any file is opened."""
    df = spark.read.format(fmt).load(root)
    return df.filter(F.col("year").isin(list(years))) if years is not None else df


def read_json_documents(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """One (possibly multi-line) JSON document per file with a fixed schema;
    ``doc_id`` is the file name without its extension."""
    df = spark.read.schema(schema).option("multiLine", True).json(folder)
    name = F.col("_metadata.file_name")
    return df.withColumn("doc_id", F.regexp_replace(name, r"\.[^.]*$", ""))


def read_document_dir(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """(path, text) for every text document of a folder tree."""
    return (spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def read_gray_images(spark: SparkSession, folder: str) -> DataFrame:
    """Images as 8-bit grey pixels (0.299 R + 0.587 G + 0.114 B, rounded),
    row-major, with their path, height and width.  The image source yields
    BGR(A) bytes; the conversion runs per Arrow batch."""
    import numpy as np
    import pandas as pd

    imgs = spark.read.format("image").option("recursiveFileLookup", True).load(folder).select(
        F.col("image.origin").alias("path"), F.col("image.height").alias("height"),
        F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("data"))

    def to_grey(batches):
        for pdf in batches:
            pixels = []
            for data, ch in zip(pdf["data"], pdf["channels"]):
                a = np.frombuffer(bytes(data), dtype=np.uint8)
                if ch == 1:
                    pixels.append(a.astype(int).tolist())
                    continue
                a = a.reshape(-1, ch).astype(np.float64)
                grey = np.rint(0.299 * a[:, 2] + 0.587 * a[:, 1] + 0.114 * a[:, 0])
                pixels.append(grey.astype(int).tolist())
            yield pd.DataFrame({"path": pdf["path"], "height": pdf["height"], "width": pdf["width"],
                                "pixels": pixels})

    return imgs.mapInPandas(to_grey, "path string, height int, width int, pixels array<int>")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV with RFC-style quoting (no index column); by default the
    path must not exist yet."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_distributed(df: DataFrame, path: str, keys: Sequence[str], partitions: int,
                      sort: Sequence[str] = (), table: str | None = None) -> None:
    """Hash-distribute rows by key into ``partitions`` files, optionally
    sorted within each; with ``table`` the layout is recorded as a bucketed
    catalog table so later joins on the key skip the shuffle.  The path must
    not exist yet."""
    if table:
        writer = df.write.bucketBy(partitions, *keys)
        if sort:
            writer = writer.sortBy(*sort)
        writer.option("path", path).saveAsTable(table)
        return
    out = df.repartition(partitions, *keys)
    if sort:
        out = out.sortWithinPartitions(*sort)
    out.write.parquet(path)


def write_graph(vertices: DataFrame, edges: DataFrame, path: str, type_col: str = "type") -> None:
    """A property graph as two tables (new snapshot versions); edges
    partitioned by their type."""
    from quarry.sources.snapshots import write_snapshot

    write_snapshot(vertices, f"{path}/vertices")
    write_snapshot(edges, f"{path}/edges", partition_by=[type_col])
