"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i falls on the i-th point of a golden-ratio
sequence in [0, 1), and the source whose share of the unit interval holds the
point fills the slot.  Such points never clump, so any stretch of the mix holds
the sources close to their target shares.

Every source's documents are shuffled and laid end to end, over again when they are
used up, until the source's target is reached.  This stream is cut into as many
blocks of equally many words as the source has slots, so targets are met to the
word.  The slots of a source are ranked, and each takes the block of its rank,
counted from a starting rank of the source's own.  Where there are many small
sources, each still gets a few slots, with smaller blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import bits_for, join_by_size, running_total, settle, word_count
from quarry.sources.tables import read_table

#: The golden ratio's inverse as a fraction of 2**31, rounded to an odd number: multiples of it modulo 2**31 visit every value once.
GOLDEN_STEP = 1_327_217_885
POINT_RANGE = 1 << 31
#: Slots of a mix: one for so many documents, within these bounds, and so many for each source at least.
ROWS_PER_SLOT, FEWEST_SLOTS, MOST_SLOTS, SLOTS_PER_SOURCE = 8, 1 << 12, 1 << 22, 48


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): all words shared out by
    weight, no source above ``max_repeats`` times its size, and what a capped
    source leaves shared by weight among the others.

    With L words per unit of weight a source gets min(cap, L * weight).  In
    order of cap / weight the capped sources come first, so L follows from
    running sums over the sources.
    """
    cap = F.col("source_size") * max_repeats
    before = Window.orderBy("_full_at", "_key").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("_full_at", "_key").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("_full_at", cap / F.col("weight"))
            .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                        / F.sum("weight").over(onwards))
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("_level"), F.lit(0.0)) * F.col("weight")))
            .drop("_full_at", "_level"))


def scheduled_slots(sources: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """(_key, slot, _rank): the source that fills each slot of the mix, and the slot's rank in it.

    A source's share of the interval is that of its target, but at least a sixteenth
    of an equal share: with ``SLOTS_PER_SOURCE`` slots a source, some point falls there."""
    everything, upto = Window.partitionBy(), Window.orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = max(4096, n_sources)
    shares = (sources.filter("target > 0")
              .withColumn("_width", F.greatest("target", F.sum("target").over(everything) / (16 * n_sources)))
              .withColumn("_upto", F.sum("_width").over(upto))
              .withColumn("_high", F.col("_upto") / F.max("_upto").over(everything))
              .select("_key", F.lag("_high", 1, 0.0).over(Window.orderBy("_key")).alias("_low"), "_high")
              .withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_low") * cells), F.least(F.floor(F.col("_high") * cells), F.lit(cells - 1))))))
    slots = (sources.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
             .withColumn("_point", F.col("slot") * GOLDEN_STEP % POINT_RANGE / float(POINT_RANGE))
             .withColumn("_cell", F.floor(F.col("_point") * cells)))
    filled = settle(slots.join(shares, "_cell").filter("_point >= _low AND _point < _high").select("_key", "slot"))
    return running_total(filled, ["_key"], "slot", F.lit(1), "_rank", n_slots.bit_length(), bits_for(n_slots))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """How much the mix takes of every row of ``docs`` (doc_id, source, text).

    ``weights`` has (source, weight), weights above 0; without it, sources in
    code point order, null last, weigh 5, 2, 1 and so on again.  A source that
    ``weights`` lacks weighs 1.  The mix has as many words as the documents.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (words wanted of the source), taken (words the mix takes, repeats
    counted), copies (``taken`` in whole documents, rounded) and place (where in
    the mix, from 0 to 1, the slot lies that the document first stands in; null if it is not taken).
    A source's ``taken`` adds up to its target, rounded to whole words and at
    least 1; one document per source is cut there.  The first document of a
    source counts as one copy at least, so that no source is lost.
    Null and empty texts have size 0 and are taken 0 times; a null source is a
    source of its own; repeated rows count each; an empty table gives no rows.
    The result depends on the ids and texts only, not on the partitioning.
    """
    slim = settle(docs.select(
        "doc_id", "source", word_count().alias("size"),
        F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit(""))).alias("_key"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 32)).alias("_order"),
        F.monotonically_increasing_id().alias("_row")))
    sources = slim.groupBy("_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                       F.count(F.lit(1)).alias("_rows"))
    if weights is None:
        turn = F.row_number().over(Window.orderBy("_key")) % 3
        sources = sources.withColumn("weight", F.when(turn == 1, 5.0).when(turn == 2, 2.0).otherwise(1.0))
    else:
        given = weights.select(F.col("source").alias("_given"), F.col("weight").cast("double").alias("weight"))
        sources = (sources.join(given, F.col("source").eqNullSafe(F.col("_given")), "left")
                   .drop("_given").fillna(1.0, ["weight"]))
    wanted = F.when(F.col("source_size") > 0, F.greatest(F.round("target").cast("bigint"), F.lit(1))).otherwise(0)
    sources = settle(source_targets(sources, max_repeats).withColumn("_wanted", wanted)
                     .withColumn("_from", F.row_number().over(Window.orderBy("_key")).cast("bigint") * GOLDEN_STEP % POINT_RANGE / float(POINT_RANGE)))
    rows, n_sources = sources.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.count(F.lit(1))).first()
    n_slots = max(FEWEST_SLOTS, min(rows // ROWS_PER_SLOT, MOST_SLOTS), SLOTS_PER_SOURCE * n_sources)
    slots = settle(scheduled_slots(sources, n_sources, n_slots))
    facts = settle(sources.join(slots.groupBy("_key").agg(F.count(F.lit(1)).alias("_slots")), "_key", "left")
                   .select("_key", "source_size", "target", "_wanted", "_slots", F.floor(F.col("_from") * F.col("_slots")).alias("_first")))

    placed = settle(join_by_size(running_total(slim, ["_key"], "_order", F.col("size"), "_start", 32, bits_for(rows), ties=["doc_id"]),
                                 facts, "_key", "inner", n_sources, 100))
    # where the document stands in the source's stream, in each pass; block r ends before word (r + 1) * wanted / slots
    passes = (placed.filter("size > 0 AND _start < _wanted")
              .withColumn("_pass", F.explode(F.expr("sequence(0L, (_wanted - 1 - _start) div source_size)")))
              .withColumn("_at", F.expr("_start + _pass * source_size")).withColumn("_end", F.expr("least(_at + size, _wanted)")))
    pieces = (passes.withColumn("_block", F.explode(F.expr("sequence(((_at + 1) * _slots - 1) div _wanted, (_end * _slots - 1) div _wanted)")))
              .withColumn("_words", F.expr("least(_end, (_block + 1) * _wanted div _slots) - greatest(_at, _block * _wanted div _slots)"))
              .select("_row", "_key", "_block", "_words", F.expr("(_block + _first) % _slots").alias("_rank")))
    taken = (pieces.join(slots, ["_key", "_rank"]).groupBy("_row")
             .agg(F.sum("_words").alias("taken"), F.min(F.struct("_block", "slot"))["slot"].alias("_slot")))
    copies = F.greatest(F.round(F.col("taken") / F.col("size")), F.when(F.col("_start") == 0, 1).otherwise(0))
    return (placed.join(taken, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("bigint")))
            .select("doc_id", "source", "size", "source_size", "target", "taken",
                    F.when(F.col("taken") > 0, copies).otherwise(0).cast("int").alias("copies"), (F.col("_slot") / n_slots).alias("place")))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, one row each (see ``mix_sources``)."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "place")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as rows of ``docs``: each document as many times as the mix takes
    it, in whole documents.  doc_id must be distinct."""
    copies = mix_sources(docs).filter("copies > 0").select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).select("doc_id")
    return docs.join(copies, "doc_id").select(*docs.columns)
