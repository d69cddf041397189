"""Removing long passages that an earlier document has already.

A passage of 50 bytes or more is looked for in two exchanges of hashes, so that
only doubtful places are compared at full resolution:

* Each 50-byte window is represented by its anchor, the smallest hash among its
  20-byte strings.  Neighbouring windows mostly share it, so a text falls into
  few stretches of windows with one anchor, and equal windows have equal anchors.
  Owners of anchors compare whole stretches: one that an earlier document has too
  is settled, and so is an anchor that always comes with the same stretch.
* What is left are the edges of repeated passages.  There, the first holder of
  each stretch sends its windows' hashes to owners, who answer with a bitmap:
  which of them start in an earlier document too.

Whole copies of an earlier text are known from exact deduplication and send nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import join_by_size, settle, whole_text, wide_rows
from quarry.llm.exact_dedup import find_duplicates
from quarry.llm.jaccard import BASE, MESSAGE, mix_bits, owner_of, to_owners
from quarry.sources.tables import read_table

WINDOW, GRAM = 50, 20
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
OWNER_HASHES = 3_000_000
#: What an owner says of a stretch: an earlier document has it, or its windows must be compared.
REPEATED, DOUBTFUL = 1, 2


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` neighbouring codes, put together from
    hashes of 1, 2, 4, ... codes."""
    out, done, block, size, power = None, 0, codes, 1, np.full(1, BASE)  # arrays wrap around silently
    while size <= width:
        if width & size:
            out = block if out is None else out[: len(codes) - done - size + 1] * power + block[done: len(codes) - size + 1]
            done += size
        block = block[:-size] * power + block[size:]
        size, power = 2 * size, power * power
    return mix_bits(out)


def windows_and_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the anchor of every window, by its start.  Anchors are mixed anew:
    the smallest of many hashes is a small number, and most would go to one owner."""
    if len(text) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    codes = BYTE_VALUES[np.frombuffer(text, np.uint8)]
    low, span, covered = rolling_hashes(codes, GRAM), WINDOW - GRAM + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    return rolling_hashes(codes, WINDOW), mix_bits(low)


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows' hashes; how many windows each stretch has; each stretch's anchor and a hash of its bytes."""
    windows, anchors = windows_and_anchors(text)
    at = np.arange(len(windows))
    run = np.maximum.accumulate(np.where(np.diff(anchors, prepend=~anchors[:1]) != 0, at, 0))
    first = np.flatnonzero((at - run) % WINDOW == 0)  # the first and the last window cover a stretch
    n = np.diff(first, append=len(windows))
    content = mix_bits((windows[first] * BASE + windows[first + n - 1]) * BASE + n.astype(np.uint64))
    return windows, n, np.stack([anchors[first], content], axis=1)


def _stretch_sets(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    return ((doc_id, stretches(text)[2]) for doc_id, text in zip(batch["doc_id"], batch["_text"], strict=True))


def _packed_stretches(pairs: np.ndarray) -> bytes:
    """Half of each anchor, and the stretches' hashes.  The owner follows from the other
    half; where two anchors agree in this one, their stretches are only compared by window."""
    return pairs[:, 0].astype(np.uint32).tobytes() + pairs[:, 1].tobytes()


def _unpacked_stretches(messages: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([np.frombuffer(m, np.uint32, len(m) // 12) for m in messages]),
            np.concatenate([np.frombuffer(m, np.uint64, len(m) // 12, len(m) // 12 * 4) for m in messages]))


#: An owner's answer to a message: a value for each hash, in the message's order.
ANSWER = "sender bigint, owner int, doc_ids binary, counts binary, said binary"


def _answer(messages: pd.DataFrame, said: np.ndarray, pack: Callable[[np.ndarray], np.ndarray]) -> pd.DataFrame:
    ends = np.cumsum([np.frombuffer(c, np.int32).sum() for c in messages["counts"]])
    return messages[["sender", "owner", "doc_ids", "counts"]].assign(said=[pack(part).tobytes() for part in np.split(said, ends[:-1])])


def _by_document(unpack: Callable[[np.ndarray], np.ndarray]):
    """The answers to one sender, by document and then by owner: one row for each document, none if all is 0."""
    def collect(answers: pd.DataFrame) -> pd.DataFrame:
        ids, counts, said = [], [], []
        for row in answers.sort_values("owner").itertuples():
            doc, n = np.frombuffer(row.doc_ids, np.int64), np.frombuffer(row.counts, np.int32)
            once = ~pd.Series(doc).duplicated().to_numpy()  # a repeated row has the same answers
            ids.append(doc[once])
            counts.append(n[once])
            said.append(unpack(np.frombuffer(row.said, np.uint8))[: n.sum()][np.repeat(once, n)])
        doc, said = np.repeat(np.concatenate(ids), np.concatenate(counts)), np.concatenate(said)
        order = np.argsort(doc, kind="stable")
        docs, starts = np.unique(doc[order], return_index=True)
        rows = [(i, part.tobytes(), bool((part == DOUBTFUL).any())) for i, part in zip(docs, np.split(said[order], starts[1:]), strict=True) if part.any()]
        return pd.DataFrame(rows, columns=["doc_id", "said", "doubtful"])

    return collect


def _judge(messages: pd.DataFrame) -> pd.DataFrame:
    """For every stretch at one owner REPEATED, DOUBTFUL or 0."""
    ids = np.concatenate([np.frombuffer(d, np.int64) for d in messages["doc_ids"]])
    counts = np.concatenate([np.frombuffer(c, np.int32) for c in messages["counts"]])
    anchor, content = _unpacked_stretches(messages["shingles"])
    doc = np.repeat(ids, counts)
    order = np.lexsort((doc, content, anchor))
    anchor, content, doc = anchor[order], content[order], doc[order]
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_stretch = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
    holder = doc[np.maximum.accumulate(np.where(new_stretch, np.arange(len(doc)), 0))]
    starts = np.flatnonzero(new_anchor)
    mixed = (np.add.reduceat(new_stretch.astype(np.int64), starts) > 1) & (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))
    states = np.empty(len(doc), np.uint8)
    states[order] = np.where(doc > holder, REPEATED, np.where(np.repeat(mixed, np.diff(starts, append=len(doc))), DOUBTFUL, 0))
    return _answer(messages, states, np.asarray)


def _window_states(text: bytes, said: bytes, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows' hashes, and what the owners said of the stretch that each is in."""
    windows, n, pairs = stretches(text)
    states = np.empty(len(n), np.uint8)
    states[np.argsort(owner_of(pairs[:, 0], owners), kind="stable")] = np.frombuffer(said, np.uint8)
    return windows, np.repeat(states, n)


def _doubtful_windows(owners: int):
    def sets(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        batch = batch[batch["_text"].notna()]
        for doc_id, text, said in zip(batch["doc_id"], batch["_text"], batch["said"], strict=True):
            windows, states = _window_states(text, said, owners)
            yield doc_id, np.unique(windows[states == DOUBTFUL])

    return sets


def _earlier(messages: pd.DataFrame) -> pd.DataFrame:
    """For every hash at one owner whether a smaller doc_id has it too, as a bitmap."""
    ids = np.concatenate([np.frombuffer(d, np.int64) for d in messages["doc_ids"]])
    counts = np.concatenate([np.frombuffer(c, np.int32) for c in messages["counts"]])
    hashes = np.concatenate([np.frombuffer(s, np.uint64) for s in messages["shingles"]])
    doc = np.repeat(ids, counts)
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    first = np.empty(len(doc), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(starts, append=len(doc)))
    return _answer(messages, doc > first, np.packbits)


def _kept_parts(text: bytes, said: bytes | None, earlier: bytes | None, owners: int) -> list[tuple[int, int]]:
    """(start, end) of what stays of the text."""
    if said is None or not len(text):
        return [(0, len(text))] if text else []
    windows, states = _window_states(text, said, owners)
    repeated = states == REPEATED
    if earlier is not None:
        doubtful = np.flatnonzero(states == DOUBTFUL)
        hashes = windows[doubtful]
        repeated[doubtful] = np.frombuffer(earlier, np.uint8)[np.searchsorted(np.unique(hashes), hashes)] == 1
    starts = np.flatnonzero(repeated)
    cover = np.bincount(starts, minlength=len(text) + 1) - np.bincount(starts + WINDOW, minlength=len(text) + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(cover)[:-1] == 0, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _cut(owners: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, n_bytes, text, said, earlier in zip(*(batch[c] for c in ("doc_id", "n_bytes", "_text", "said", "earlier")), strict=True):
                spans = _kept_parts(text, said, earlier, owners) if text is not None else []
                kept = b"".join([text[a:b] for a, b in spans])
                gaps = np.diff([0, *[x for span in spans for x in span], n_bytes])[::2]
                rows.append((doc_id, n_bytes, n_bytes - len(kept), int((gaps > 0).sum()), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs`` (doc_id, text).

    Texts are taken as UTF-8 bytes.  Every byte goes that lies in a string of 50
    bytes which also starts in a document with a smaller doc_id, in the texts as
    they were given.  ``n_spans`` counts the removed runs, and ``kept`` holds the
    other bytes.  Null counts as empty, and shorter texts stay whole.  doc_id must
    be a distinct whole number.
    """
    with wide_rows(docs.sparkSession):
        return _remove_repeats(docs)


def _remove_repeats(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.encode(whole_text(), "UTF-8").alias("_text"))
    copies = find_duplicates(docs)
    first = copies.groupBy("keep_id").agg(F.min("doc_id").alias("_first"))
    copies = settle(copies.join(first, "keep_id").filter("doc_id > _first").select("doc_id", F.lit(True).alias("copy")))
    n_bytes = texts.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]
    owners = max(1, n_bytes // (8 * OWNER_HASHES))
    # nothing stays of a copy, so its text isn't moved
    gone = F.col("copy").isNotNull() & (F.octet_length("_text") >= WINDOW)
    texts = (join_by_size(texts, copies.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left", copies.count(), 16)
             .select("doc_id", F.octet_length("_text").alias("n_bytes"), "copy", F.when(~gone, F.col("_text")).alias("_text")))
    judged = settle(texts.filter("copy IS NULL").select("doc_id", "_text").mapInPandas(to_owners(owners, _stretch_sets, _packed_stretches), MESSAGE)
                    .groupBy("owner").applyInPandas(_judge, ANSWER)
                    .groupBy("sender").applyInPandas(_by_document(np.asarray), "doc_id bigint, said binary, doubtful boolean").dropDuplicates(["doc_id"]))
    # Both the windows and the cut start from this join, in one query: Spark moves the texts once for both.
    # It sees that only as long as no column of the copies' table has the identity of a text's column.
    known = texts.join(judged, "doc_id", "left")
    answers = (known.withColumn("_text", F.when(F.col("doubtful"), F.col("_text"))).mapInPandas(to_owners(owners, _doubtful_windows(owners)), MESSAGE)
               .groupBy("owner").applyInPandas(_earlier, ANSWER)
               .groupBy("sender").applyInPandas(_by_document(np.unpackbits), "doc_id bigint, said binary, doubtful boolean")
               .select("doc_id", F.col("said").alias("earlier")).dropDuplicates(["doc_id"]))
    return known.join(answers, "doc_id", "left").mapInPandas(_cut(owners), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
