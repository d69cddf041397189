"""Packing documents into sequences by a plan over the length histogram.

Best-fit packing needs only the lengths, and there are no more lengths than a
sequence has tokens.  So the plan is made over counts: from the longest length
down, all pieces of a length go to the open sequences that they fill best,
many equal sequences at a time.  The plan's slots are ranges of ranks: "pieces
100 to 899 of length 731 go to sequences 5,000 to 5,799 at offset 1,300".
Pieces then take their slots by joining on length and rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import bits_for, running_total, settle, whole_text
from quarry.llm.tokens import WholeTextTokenizer, tokenizer_path
from quarry.sources.tables import read_table

END_OF_DOCUMENT = 0
#: Cells that the ranks of a length are dealt into for the join with the plan.
CELLS = 64


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids): every text's token ids and an end
    mark, longer ones cut from the end into pieces of ``length``, so that only
    the first is shorter.  ``ids`` holds unsigned 32-bit little-endian numbers.
    A null or empty text is one piece with the end mark alone."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = WholeTextTokenizer.of(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for doc_id, text in zip(batch["doc_id"][at: at + 256], batch["_text"][at: at + 256], strict=True):
                    ids = np.append(encode(text), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                    rows += [(doc_id, i, max(0, end - length), end - max(0, end - length), ids[max(0, end - length): end].tobytes())
                             for i, end in enumerate(ends)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("_text"))
            .mapInPandas(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"))


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots (length, first rank, end rank, first sequence, offset) for
    ``counts`` pieces of each length, by best-fit decreasing."""
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by space left: runs of sequences (first, number)
    spaces: list[int] = []
    slots, sequences = [], 0

    def leave(first: int, number: int, space: int) -> None:
        if space:
            if not open_runs[space]:
                insort(spaces, space)
            open_runs[space].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, number = open_runs[space].pop()
                if not open_runs[space]:
                    spaces.pop(at)
            else:  # as many new sequences as these pieces fill, the last one perhaps in part
                space, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            deep = min(space // length, -(-left // number))
            for layer in range(deep):
                n = min(number, left)
                slots.append((length, rank, rank + n, first, capacity - space + layer * length))
                rank, left = rank + n, left - n
                if n < number:
                    leave(first + n, number - n, space - layer * length)
                    number = n
            leave(first, number, space - deep * length)
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length``
    of 1 to ``capacity`` and any other columns.

    The pieces of a sequence follow each other without a gap.  Pieces of equal
    length take their places in the order of a hash, repeated rows each their
    own.  An empty table gives no rows.  Only the histogram, one row per length,
    comes to Spark's driver.
    """
    pieces = settle(pieces.withColumn("_row", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    names = [c for c in pieces.columns if c != "_row"]
    if not counts:
        return pieces.select(*names, F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    width = {n: -(-c // CELLS) for n, c in counts.items()}
    slots = [(*s, width[s[0]], cell) for s in plan_best_fit(counts, capacity)
             for cell in range(s[1] // width[s[0]], (s[2] - 1) // width[s[0]] + 1)]
    table = lambda names, rows: pieces.sparkSession.createDataFrame(pa.table(dict(zip(names, np.array(rows, np.int64).T, strict=True))))
    plan = table(["length", "_from", "_to", "_first", "offset", "_width", "_cell"], slots)
    widths = table(["length", "_width"], list(width.items()))
    order = F.pmod(F.xxhash64(F.lit("slot"), "_row"), F.lit(1 << 32))
    ranked = (running_total(pieces.withColumn("_order", order), ["length"], "_order", F.lit(1), "_rank", 32, bits_for(max(counts.values())))
              .join(F.broadcast(widths), "length").withColumn("_cell", F.floor(F.col("_rank") / F.col("_width"))))
    return (ranked.join(F.broadcast(plan.drop("_width")), ["length", "_cell"])  # at most CELLS + slots rows a length
            .filter((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .select(*names, (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))


def run_packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer))
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
