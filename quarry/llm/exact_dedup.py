"""Exact duplicate texts by an exchange of Golomb-coded fingerprints.

Each task fingerprints its texts, sorts the fingerprints and sends every owner
of a fingerprint range one compressed message: the gaps between neighbours in
Golomb-Rice code, about two bytes a text.  An owner answers each message with
a bitmap of the fingerprints that it got more than once.  Only the texts that
a bitmap marks are suspects, and only suspects are moved, to be compared byte
for byte.  A text repeated within a task is sent once, so a huge group of
copies costs an owner one fingerprint per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import join_by_size, settle, whole_text
from quarry.sources.tables import read_table

MESSAGE = "owner int, sender bigint, n int, shift int, low bigint, quotients binary, remainders binary, ids binary, ranks binary, repeated binary"


def golomb_encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Sorted distinct uint64 ``values`` as (remainder bits, first value,
    quotients in unary, remainders).  The gaps' high parts and low parts lie in
    streams of their own, so both can be read back without a loop."""
    gaps = np.diff(values)
    mean = int(values[-1] - values[0]) // max(1, len(gaps))
    shift = max(0, mean.bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    bits = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    return shift, int(values[0]), np.packbits(unary).tobytes(), np.packbits(bits.astype(np.uint8).ravel()).tobytes()


def golomb_decode(n: int, shift: int, low: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[: n - 1]
    high = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8))[: (n - 1) * shift].reshape(n - 1, shift)
    rest = (bits.astype(np.uint64) << np.arange(shift, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.concatenate([[np.uint64(low)], np.uint64(low) + np.cumsum((high << np.uint64(shift)) + rest, dtype=np.uint64)])


def _outbox(owners: int):
    """Messages of one task's (sender, row, fingerprint) rows, in pieces of bounded size."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= 1_000_000:
                yield pack(pd.concat(held))
                held, n = [], 0
        if n:
            yield pack(pd.concat(held))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy().astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        prints, ids = prints[order], rows["row"].to_numpy()[order]
        distinct, first, counts = np.unique(prints, return_index=True, return_counts=True)
        owner = (distinct >> np.uint64(31)) * np.uint64(owners) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(owner, prepend=np.uint64(owners)))
        out = []
        for a, b in zip(starts, [*starts[1:], len(distinct)], strict=True):
            shift, low, quotients, remainders = golomb_encode(distinct[a:b])
            mine = slice(first[a], first[b - 1] + counts[b - 1])
            out.append((int(owner[a]), int(ids[0]), b - a, shift, low, quotients, remainders, ids[mine].tobytes(),
                        np.repeat(np.arange(b - a, dtype=np.int32), counts[a:b]).tobytes(), np.packbits(counts[a:b] > 1).tobytes()))
        return pd.DataFrame(out, columns=[c.split()[0] for c in MESSAGE.split(", ")])

    return send


def _answers(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message to one owner, the bitmap of its fingerprints that came more than once."""
    prints = [golomb_decode(m.n, m.shift, m.low, m.quotients, m.remainders) for m in messages.itertuples()]
    distinct, back, counts = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    many = counts[back] > 1
    bitmaps, at = [], 0
    for p, own in zip(prints, messages["repeated"], strict=True):
        bitmaps.append((np.packbits(many[at: at + len(p)]) | np.frombuffer(own, np.uint8)).tobytes())
        at += len(p)
    return pd.DataFrame({"owner": messages["owner"], "sender": messages["sender"], "bitmap": bitmaps})


def _marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [np.frombuffer(m.ids, np.int64)[np.unpackbits(np.frombuffer(m.bitmap, np.uint8)).astype(bool)[np.frombuffer(m.ranks, np.int32)]]
                for m in batch.itertuples()]
        yield pd.DataFrame({"doc_id": np.concatenate(rows) if rows else np.zeros(0, np.int64)})


def suspect_ids(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """doc_id of every text whose 63-bit fingerprint occurs more than once."""
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = docs.select(F.col("doc_id").cast("bigint").alias("row"),
                         F.shiftrightunsigned(F.xxhash64(whole_text()), 1).alias("print"))
    outbox = settle(prints.mapInPandas(_outbox(owners), MESSAGE))
    answers = (outbox.drop("ids", "ranks").groupBy("owner")
               .applyInPandas(_answers, "owner int, sender bigint, bitmap binary"))
    return (outbox.select("owner", "sender", "ids", "ranks").join(answers, ["owner", "sender"])
            .select("ids", "ranks", "bitmap").mapInPandas(_marked, "doc_id bigint"))


def find_duplicates(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size) of every document (doc_id, text) whose text
    another document has too, byte for byte; ``keep_id`` is the group's largest id.

    Null counts as the empty text, and empty texts are copies of each other.
    ``doc_id`` must be a distinct whole number.  A table without copies, or an
    empty one, gives no rows.
    """
    suspects = settle(suspect_ids(docs, owners))
    texts = join_by_size(docs.select("doc_id", whole_text().alias("_text")), suspects, "doc_id", "left_semi", suspects.count(), 16)
    groups = texts.groupBy("_text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return texts.join(groups, "_text").select("doc_id", "keep_id", "group_size")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies that ``find_duplicates`` would drop."""
    gone = settle(find_duplicates(docs).filter("doc_id <> keep_id").select("doc_id"))
    return join_by_size(docs, gone, "doc_id", "left_anti", gone.count(), 16)


def run_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays: doc_id, keep_id, group_size, kept, text_sha256."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select("doc_id", F.sha2(F.encode(whole_text(), "UTF-8"), 256).alias("text_sha256"))
    return (digests.join(find_duplicates(docs), "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))
