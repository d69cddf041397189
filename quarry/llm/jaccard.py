"""Exact similarity join of documents by the Jaccard measure of their word shingles.

The join is set up so that related sets share work:

* Documents with the same set are one entry from the start.
* All shingles have one order, rare ones first.  A table of fixed size counts them
  by their leading bits over all documents, and the hash settles ties.
* A set is posted in the index lists of its first quarter of shingles only: two
  similar sets must share one of them.  Lists of a single set are dropped.
* Each list has a leader, another one in each of a few rounds.  The other sets of
  the list are compared with it; groups that a similar pair connects become one, and
  lists that lie in one group are skipped.
* Pairs whose sets differ too much by a bitmap of parities are skipped unread.
* What is left of the lists is stored in blocks by set size and by place.  Blocks of
  sizes too far apart never meet, nor do two blocks of late places: similar sets
  differ too little to have their first common shingle late in both.
* A set that a leader has been compared with takes over the leader's answers.  How
  far it is from the leader bounds how far it is from the sets that the leader was
  compared with; only where the bounds leave it open are its shingles read.

So a group of thousands of near copies costs about one comparison each.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.common import gathered, join_by_size, settle, whole_text, wide_rows
from quarry.sources.snapshots import materialize
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Random numbers for bytes, capitals A-Z as small letters; 0 marks the bytes between words.
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0
#: Leading bits of a hash by which shingles are counted, and rows in which a task sends its counts.
COUNT_BITS, COUNT_PARTS = 20, 16
#: Shingles per owner, of which a quarter are posted.
OWNER_SHINGLES = 4_000_000
#: Bytes of hashes that a task gathers before it sends them: of posts, and of whole sets.
POST_BYTES, CHUNK_BYTES = 1 << 20, 4 << 20


def mix_bits(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    codes = BYTE_CODES[np.frombuffer(text, np.uint8)]
    inside = codes != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1 - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    return mix_bits(np.add.reduceat(codes[inside] * powers[place], first))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of five words; of the whole sequence, if it is shorter."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    h = words[: len(words) - width + 1] + np.uint64(width)
    for i in range(1, width):
        h = h * BASE + words[i: len(words) - width + 1 + i]
    return np.unique(mix_bits(h))


SUMMARY = "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, part int, counts binary"


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document the size and two sums of its set, which tell equal sets; at
    the end the task's counts of shingles by their leading bits, in parts."""
    seen = np.zeros(1 << COUNT_BITS, np.uint32)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["_text"], strict=True):
            s = shingle_set(text)
            np.add.at(seen, s >> np.uint64(64 - COUNT_BITS), 1)
            rows.append((doc_id, len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mix_bits(s).sum(dtype=np.uint64).view(np.int64)), None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum_a", "sum_b", "part", "counts"])
    if seen.any():
        yield pd.DataFrame([(None, None, None, None, i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(np.split(seen, COUNT_PARTS))],
                           columns=["doc_id", "n_shingles", "sum_a", "sum_b", "part", "counts"])


def _add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = {}
    for batch in batches:
        for part, counts in zip(batch["part"], batch["counts"], strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.uint64)
    yield pd.DataFrame([(part, counts.tobytes()) for part, counts in total.items()], columns=["part", "counts"])


def shingle_counts(summary: DataFrame) -> np.ndarray:
    """How many shingles of all sets start with each value of ``COUNT_BITS`` bits: 8 MB at any size of the corpus."""
    counts = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), np.uint64)
    for row in (summary.filter("part IS NOT NULL").select("part", "counts").repartition(COUNT_PARTS, "part")
                .mapInPandas(_add_counts, "part int, counts binary").collect()):
        counts[row["part"]] = np.frombuffer(row["counts"], np.uint64)
    return counts.ravel()


MESSAGE = "sender bigint, owner int, doc_ids binary, counts binary, shingles binary"


def owner_of(hashes: np.ndarray, owners: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)


def to_owners(owners: int, sets_of: Callable[[pd.DataFrame], Iterator[tuple[int, np.ndarray]]],
              packed: Callable[[np.ndarray], bytes] = np.ndarray.tobytes):
    """Messages (sender, owner, doc_ids, counts, shingles): the hashes of some documents,
    which ``sender`` numbers, cut by owner.  Where a document has rows of hashes, the first of each row decides.
    ``packed`` turns the hashes for one owner into bytes."""
    def pack(sender: int, docs: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
        shingles, doc = np.concatenate(sets), np.repeat(np.arange(len(docs)), [len(s) for s in sets])
        owner = owner_of(shingles.reshape(len(shingles), -1)[:, 0], owners)
        order = np.argsort(owner, kind="stable")
        shingles, doc, owner = shingles[order], doc[order], owner[order]
        edges = np.searchsorted(owner, np.arange(owners + 1))
        rows = []
        for o in np.flatnonzero(np.diff(edges)):
            a, b = edges[o], edges[o + 1]
            starts = np.flatnonzero(np.diff(doc[a:b], prepend=doc[a] - 1))
            rows.append((sender, o, np.array(docs, np.int64)[doc[a:b][starts]].tobytes(), np.diff(starts, append=b - a).astype(np.int32).tobytes(), packed(shingles[a:b])))
        return pd.DataFrame(rows, columns=["sender", "owner", "doc_ids", "counts", "shingles"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, sets, held, sender = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, hashes in sets_of(batch):
                docs.append(doc_id)
                sets.append(hashes)
                held += sets[-1].nbytes
                if held >= CHUNK_BYTES:
                    yield pack(sender, docs, sets)
                    docs, sets, held, sender = [], [], 0, sender + 1
        if held:
            yield pack(sender, docs, sets)

    return send


POSTS = "key bigint, doc_id bigint, n bigint, at bigint"


def _posts(counts: np.ndarray, owners: int):
    """The shingles that each set is posted under, rarest first, in messages to the
    owners of the shingles.  A similar set lacks at most a quarter of a set's shingles.
    Very common shingles are shared for certain; they go to no owner, so that none gets a long list."""
    common = 1000 + 8 * counts.mean()

    def pack(docs: list[int], sizes: list[int], keys: list[np.ndarray]) -> pd.DataFrame:
        lengths = [len(k) for k in keys]
        key, doc, size = np.concatenate(keys), np.repeat(np.array(docs, np.int64), lengths), np.repeat(np.array(sizes, np.int32), lengths)
        at = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
        owner = np.where(counts[key >> np.uint64(64 - COUNT_BITS)] > common, -1, owner_of(key, owners))
        order = np.argsort(owner, kind="stable")
        edges = np.flatnonzero(np.diff(owner[order], prepend=-2, append=owners))
        cuts = [order[i:j] for i, j in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame([(owner[c[0]] if owner[c[0]] >= 0 else -1 - int(doc[0] % owners), key[c].tobytes(), doc[c].tobytes(), size[c].tobytes(), at[c].tobytes())
                             for c in cuts], columns=["owner", "keys", "docs", "sizes", "places"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, sizes, keys, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["_text"], strict=True):
                s = shingle_set(text)
                first = np.argsort(counts[s >> np.uint64(64 - COUNT_BITS)], kind="stable")[: len(s) // 4 + 1]  # s is sorted: ties follow the hash
                docs.append(doc_id)
                sizes.append(len(s))
                keys.append(s[first])
                held += keys[-1].nbytes
                if held >= POST_BYTES:
                    yield pack(docs, sizes, keys)
                    docs, sizes, keys, held = [], [], [], 0
        if held:
            yield pack(docs, sizes, keys)

    return send


def _shared_posts(key: tuple[int], messages: pd.DataFrame) -> pd.DataFrame:
    """One owner's posts, without the shingles that only one set is posted under."""
    keys, docs, sizes, places = (np.concatenate([np.frombuffer(m, kind) for m in messages[column]])
                                 for column, kind in (("keys", np.int64), ("docs", np.int64), ("sizes", np.int32), ("places", np.int32)))
    if key[0] >= 0:
        _, which, sets = np.unique(keys, return_inverse=True, return_counts=True)
        keys, docs, sizes, places = (column[sets[which] > 1] for column in (keys, docs, sizes, places))
    return pd.DataFrame({"key": keys, "doc_id": docs, "n": sizes.astype(np.int64), "at": places.astype(np.int64)})


def odd_classes(s: np.ndarray) -> bytes:
    """Shingles dealt to two to four times as many classes by their last bits: one bit each, whether the class has an odd number."""
    classes = 1 << max(3, (2 * len(s)).bit_length())
    return np.packbits(np.bincount((s & np.uint64(classes - 1)).astype(np.int64), minlength=classes).astype(np.uint8) & 1, bitorder="little").tobytes()


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole sets, passed on a few hundred at a time: they take more memory than their texts."""
    for batch in batches:
        for start in range(0, len(batch), 250):
            part = batch.iloc[start: start + 250]
            sets = [shingle_set(text) for text in part["_text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets],
                                "odd": [odd_classes(s) for s in sets]})


@F.pandas_udf(LongType())
def _least_apart(a: pd.Series, b: pd.Series) -> pd.Series:
    """At least so many shingles are in only one of two sets: one for each class that is odd in one set and even in the other."""
    def least(x: bytes, y: bytes) -> int:
        x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
        return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())

    return pd.Series([least(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


@F.pandas_udf(LongType())
def _apart(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many shingles only one of two sets has."""
    return pd.Series([len(np.setxor1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(a, b, strict=True)], dtype="int64")


def _both_sides(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``size``, both sets' shingles together, and ``column`` of
    each set as _a and _b.  Only the sets that the pairs name are moved."""
    pairs = settle(pairs.select("a", "b"))
    rows = pairs.count()
    side = lambda x: join_by_size(sets.select(F.col("doc_id").alias(x), F.col(column).alias(f"_{x}"), F.col("n").alias(f"_n{x}")), pairs, x, "inner", rows, 32)
    return side("a").join(side("b"), ["a", "b"]).select("a", "b", (F.col("_na") + F.col("_nb")).alias("size"), "_a", "_b")


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose odd classes leave it open whether they are similar."""
    return _both_sides(pairs, sets, "odd").filter(_least_apart("_a", "_b") * 7 <= F.col("size")).select("a", "b")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (a, b) with ``size`` and ``apart``, the number of shingles in one set only."""
    return _both_sides(pairs, sets, "shingles").select("a", "b", "size", _apart("_a", "_b").alias("apart"))


def connected_groups(links: DataFrame) -> DataFrame:
    """(doc_id, group): the smallest id that ``links`` (a, b) reach from each id that
    they name.  Links are drawn anew to the smallest neighbour, which halves long
    chains, until nothing changes."""
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    rows, before = links.count(), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = gathered(both, 2 * rows).groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = gathered(gathered(large, rows).distinct(), rows)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
                 .select("l.*").filter("a <> b"))
        links = settle(gathered(gathered(small, 2 * rows).distinct(), rows))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        rows, before = state[0], state
    return links.groupBy("a").agg(F.min("b").alias("group")).withColumnRenamed("a", "doc_id")


#: A Jaccard measure of 0.75 or more, told by what two sets have apart.
SIMILAR = "apart * 7 <= size"


def _can_match(n_a: str, at_a: str, n_b: str, at_b: str) -> Column:
    """Whether two sets of these sizes can be similar and have the first shingle
    that they share at these places: all earlier ones are in one set only."""
    return ((F.greatest(n_a, n_b) * 3 <= F.least(n_a, n_b) * 4)
            & ((F.col(at_a) + F.col(at_b)) * 7 <= F.col(n_a) + F.col(n_b)))


def _grouped(posts: DataFrame, links: DataFrame) -> DataFrame:
    """``posts`` with each set's group, without the lists that lie in one group."""
    posts = posts.join(connected_groups(links), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    mixed = posts.groupBy("key").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).filter("_low <> _high").select("key")
    return settle(posts.join(mixed, "key"))


def _crossing(posts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar, each once.

    Lists are cut into blocks by size, half a doubling each, and by whether the
    place lies in the first seventh of the set.  Similar sets are at most one size
    apart, and their first common shingle lies in the first seventh of one of them,
    so late blocks meet early ones only."""
    block = F.floor(F.log2("n") * 2).cast("int")
    early = (posts.filter("at * 7 <= n").select("key", F.explode(F.array(block - 1, block, block + 1)).alias("_block"),
             F.col("doc_id").alias("_a"), F.col("n").alias("_na"), F.col("at").alias("_ata"), F.col("group").alias("_group")))
    return (posts.withColumn("_block", block).join(early, ["key", "_block"])
            .filter((F.col("group") != F.col("_group")) & _can_match("n", "at", "_na", "_ata"))
            .select(F.least("doc_id", "_a").alias("a"), F.greatest("doc_id", "_a").alias("b")).distinct())


def _derived_links(pairs: DataFrame, answers: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar, told from their leaders where possible.

    ``answers`` (a, b, size, apart) are the similar leaders b of sets a.  Each set
    goes with its nearest leader, or itself.  The leaders are compared; two sets are
    as far apart as their leaders, give or take how far each is from its own."""
    near = settle(answers.groupBy(F.col("a").alias("doc_id")).agg(F.min(F.struct("apart", "b")).alias("_near"))
                  .select("doc_id", F.col("_near.b").alias("leader"), F.col("_near.apart").alias("off")))
    sizes = sets.select("doc_id", "n").join(near, "doc_id", "left")
    side = lambda x: sizes.select(F.col("doc_id").alias(x), F.col("n").alias(f"_n{x}"), F.coalesce("leader", "doc_id").alias(f"_l{x}"),
                                  F.coalesce("off", F.lit(0)).alias(f"_off{x}"))
    led = settle(pairs.join(side("a"), "a").join(side("b"), "b")
                 .select("a", "b", (F.col("_na") + F.col("_nb")).alias("size"), (F.col("_offa") + F.col("_offb")).alias("off"),
                         F.least("_la", "_lb").alias("_low"), F.greatest("_la", "_lb").alias("_high")))
    leaders = (_compared(led.select(F.col("_low").alias("a"), F.col("_high").alias("b")).distinct(), sets)
               .select(F.col("a").alias("_low"), F.col("b").alias("_high"), "apart"))
    told = settle(led.join(leaders, ["_low", "_high"]).filter("(apart - off) * 7 <= size"))
    sure = "(apart + off) * 7 <= size"
    return (told.filter(sure).select("a", "b")
            .unionAll(_compared(told.filter(f"NOT ({sure})").select("a", "b"), sets).filter(SIMILAR).select("a", "b")))


def similar_groups(docs: DataFrame, leader_rounds: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Documents link when their sets of five-word shingles have a Jaccard measure
    of 0.75 or more; ``component_id`` is the smallest doc_id that links reach.
    Letters A-Z count as small.  A text with fewer than five words has the whole
    sequence as its only shingle; null texts and those without words have an
    empty set and no link.  doc_id must be a distinct whole number.
    """
    with wide_rows(docs.sparkSession):
        return _similar_groups(docs, leader_rounds)


def _similar_groups(docs: DataFrame, leader_rounds: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("_text"))
    passed = settle(texts.mapInPandas(_summaries, SUMMARY))
    summary = passed.filter("part IS NULL").select("doc_id", "n_shingles", "sum_a", "sum_b")
    same = ["n_shingles", "sum_a", "sum_b"]
    entries = settle(summary.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("entry")))
    rest = settle(summary.join(entries, same, "left").filter("entry IS NULL OR entry <> doc_id").select("doc_id"))
    counts = shingle_counts(passed)
    posts = settle(join_by_size(texts, rest, "doc_id", "left_anti", rest.count(), 16)
                   .mapInPandas(_posts(counts, 1 + int(counts.sum()) // OWNER_SHINGLES), "owner int, keys binary, docs binary, sizes binary, places binary")
                   .groupBy("owner").applyInPandas(_shared_posts, POSTS).withColumn("group", F.col("doc_id")))
    posted = settle(posts.select("doc_id").distinct())
    sets = materialize(join_by_size(texts, posted, "doc_id", "left_semi", posted.count(), 16)
                       .mapInPandas(_sets, "doc_id bigint, n bigint, shingles binary, odd binary"), "shingle-sets")

    answers = None
    for turn in range(leader_rounds):
        # Another order in each round: a leader at the edge of its group would keep the group from growing.
        order = F.xxhash64(F.lit(turn), "doc_id")
        leaders = (posts.groupBy("key").agg(F.min(F.struct(order.alias("order"), "doc_id", "group", "n", "at")).alias("_l"))
                   .select("key", F.col("_l.doc_id").alias("b"), F.col("_l.group").alias("_group"), F.col("_l.n").alias("_n"), F.col("_l.at").alias("_at")))
        pairs = (posts.join(leaders, "key").filter((F.col("group") != F.col("_group")) & _can_match("n", "at", "_n", "_at"))
                 .groupBy(F.col("doc_id").alias("a"), "b").count()
                 .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
        found = _compared(_plausible(pairs, sets), sets).filter(SIMILAR)
        answers = settle(found if answers is None else answers.unionAll(found))
        posts = _grouped(posts.drop("group"), answers.select("a", "b"))
        if posts.isEmpty():
            break
    groups = connected_groups(answers.select("a", "b").unionAll(_derived_links(_plausible(_crossing(posts), sets), answers, sets)))
    return (summary.join(entries, same, "left").join(groups.withColumnRenamed("doc_id", "entry"), "entry", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "entry", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that of the smallest doc_id."""
    gone = settle(similar_groups(docs).filter("doc_id <> component_id").select("doc_id"))
    return join_by_size(docs, gone, "doc_id", "left_anti", gone.count(), 16)


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(read_table(spark, data_dir, "documents"))
