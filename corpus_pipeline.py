"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept; ``run`` applies
them in turn and writes what each one returns to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.exact_dedup import drop_duplicates
from quarry.llm.jaccard import drop_near_duplicates
from quarry.llm.mixing import mixed_documents
from quarry.llm.packing import pack_pieces, token_pieces
from quarry.llm.tokens import tokenizer_path
from quarry.llm.toxicity import drop_toxic
from quarry.sources.snapshots import materialize
from quarry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, finds clean."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the wanted shares of their sources, some of them several times."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_path()))


STAGES = [("toxicity", remove_toxic), ("exact copies", remove_copies), ("near copies", remove_near_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
