"""Token counts of a document's sections, from one encoding of the whole text.

Encoding sections apart gives other tokens than the model will see, because
tokens form across their borders.  Here each document is encoded once, every
token gets its span of the text, and the spans are joined to the sections'
intervals.  A token that lies across a border goes to one section by a stated
rule, so the sections' counts always add up to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import whole_text
from quarry.llm.tokens import WholeTextTokenizer, tokenizer_path
from quarry.sources.tables import read_table

RULES = ("first", "last", "most")


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "most") -> tuple[np.ndarray, np.ndarray]:
    """(tokens, crossing tokens) of each section, by the ends of tokens and
    sections in the same text.  A token that overlaps several sections goes to
    the ``first`` or ``last`` of them, or to the one with ``most`` of it (the
    earliest, if several are equal).  Crossing tokens are counted where they went."""
    starts = np.concatenate([[0], token_ends])[:-1].astype(np.int64)
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    to = {"first": first, "last": last, "most": first.copy()}[rule]
    if rule == "most":
        for t in np.flatnonzero(last > first):
            edges = np.clip(np.concatenate([[starts[t]], section_ends[first[t]: last[t] + 1]]), starts[t], token_ends[t])
            to[t] = first[t] + int(np.argmax(np.diff(edges)))
    n = len(section_ends)
    return np.bincount(to, minlength=n), np.bincount(to[last > first], minlength=n)


def section_token_counts(docs: DataFrame, sections: Column, tokenizer: str, rule: str = "most") -> DataFrame:
    """Tokens of every section of every row of ``docs``.

    ``sections``: an array of texts, for example a document's fields or lines;
    joined without anything between them, they are the text that is encoded.
    Returns doc_id, section (from 0), n_bytes, n_tokens and n_crossing, the
    tokens among them that also cover bytes of another section.

    Null sections count as empty; empty ones have a row with 0 tokens.  A null
    or empty array gives no row.  Repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = WholeTextTokenizer.of(tokenizer)
        for batch in batches:
            out = []
            for doc_id, parts in zip(batch["doc_id"], batch["_sections"], strict=True):
                if parts is None or not len(parts):
                    continue
                parts = [p or "" for p in parts]
                sizes = np.array([len(p.encode()) for p in parts])
                token_ends = np.cumsum(tokens.byte_lengths[tokens.encode("".join(parts))])
                n, crossing = attribute_tokens(token_ends, np.cumsum(sizes), rule)
                out.append(pd.DataFrame({"doc_id": doc_id, "section": np.arange(len(parts), dtype=np.int32), "n_bytes": sizes, "n_tokens": n, "n_crossing": crossing}))
            if out:
                yield pd.concat(out)

    return (docs.select(F.col("doc_id").cast("bigint"), sections.alias("_sections"))
            .mapInPandas(count, "doc_id bigint, section int, n_bytes bigint, n_tokens bigint, n_crossing bigint"))


def run_line_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of every document, its line break included."""
    lines = F.split(whole_text(), r"(?<=\n)")
    return section_token_counts(read_table(spark, data_dir, "documents"), lines, tokenizer_path(tokenizer))
