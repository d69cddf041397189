"""Cheapest repair of damaged chat conversations.

Conversations should read: perhaps a system turn, then user and assistant in
turns.  Turns can be kept, given another role, deleted or inserted, each at a
cost.  What a turn costs depends only on its role and its fault and on the role
that must come next, so a turn is a small matrix of costs between these states,
and equal turns in a row are a power of it.  Long conversations are cut into
blocks: their matrices are multiplied first, which tells each block what follows
it, and then every block chooses its edits by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import settle, whole_text
from quarry.operators.relational import with_row_index

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
#: States: nothing yet, after the system turn, after a user's, after an assistant's.
STATES = range(4)
#: The role that is due in each state, and the state after it.
DUE = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
#: Cost to end in each state, filling in what is missing.
FINAL = (0, 2 * INSERT, INSERT, 0)
#: One letter per role (s, u, a, others) and fault (none, truncated, to be deleted).
SYMBOLS = "ABCDEFGHIJKL"
FAR = 1 << 60

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]


def choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done with a turn, or before it, by edit letter."""
    role, fault = divmod(SYMBOLS.index(symbol), 3)
    found = [("D", DELETE, state), ("I", INSERT, DUE[state][1])]
    if fault < 2:
        if role == 0 and state == 0:
            found.append(("K", TRUNCATED * fault, 1))
        elif role in (1, 2) and DUE[state][1] == role + 1:
            found.append(("K", TRUNCATED * fault, role + 1))
        found.append(("R", REROLE + TRUNCATED * fault, DUE[state][1]))
    return found


def product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def applied(a: Matrix, ahead: Costs) -> Costs:
    return tuple(min(a[i][k] + ahead[k] for k in STATES) for i in STATES)


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> Matrix:
    """Costs between states over 2 ** k turns of one kind; there are 12 kinds and few k."""
    if k:
        return product(power(symbol, k - 1), power(symbol, k - 1))
    costs = [[FAR] * 4 for _ in STATES]
    for start in STATES:
        state, inserted = start, 0
        for _ in range(3):  # after two insertions the states repeat
            for edit, cost, then in choices(symbol, state):
                if edit != "I":
                    costs[start][then] = min(costs[start][then], inserted + cost)
            state, inserted = DUE[state][1], inserted + INSERT
    return tuple(map(tuple, costs))


@lru_cache(maxsize=100_000)
def before(symbol: str, count: int, ahead: Costs) -> Costs:
    """Cost from each state over ``count`` equal turns and what lies ``ahead`` of them."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            ahead = applied(power(symbol, k), ahead)
    return ahead


def runs_of(symbols: str) -> list[tuple[str, int]]:
    return [(s, len(list(g))) for s, g in groupby(symbols)]


def block_costs(symbols: str) -> Matrix:
    """Costs between states over a whole block."""
    total = tuple(tuple(0 if i == j else FAR for j in STATES) for i in STATES)
    for symbol, count in runs_of(symbols):
        for k in range(count.bit_length()):
            if count >> k & 1:
                total = product(total, power(symbol, k))
    return total


def edits(symbols: str, state: int, ahead: Costs, last: bool) -> tuple[list[tuple[str, int, str | None]], int]:
    """The cheapest edits (letter, cost, new role) of a block from ``state``, and
    the state after them.  Of equally cheap ones the first letters decide."""
    runs = runs_of(symbols)
    after = [ahead]  # of each run, the last one first
    for symbol, count in reversed(runs[1:]):
        after.append(before(symbol, count, after[-1]))
    done = []
    for (symbol, count), costs in zip(runs, reversed(after), strict=True):
        while count:
            here, there = before(symbol, count, costs), before(symbol, count - 1, costs)
            for edit, cost, then in choices(symbol, state):
                if here[state] == cost + (here if edit == "I" else there)[then]:
                    break
            done.append((edit, cost, DUE[state][0] if edit in "IR" else None))
            state, count = then, count - (edit != "I")
    while last and FINAL[state]:
        done.append(("I", INSERT, DUE[state][0]))
        state = DUE[state][1]
    return done, state


def numbered_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and its first fault.

    ``turns`` has conv_id, turn, role and text; other columns don't matter.  Turns
    follow ``turn``, nulls first, ties by role and text; null roles and texts
    count as empty.  Returns conv_id, place (from 0), turn, role, text and fault:
    'blank' (only ASCII blanks), 'duplicate' (role and text came before),
    'truncated' (the last character before closing blanks is none of ``.!?``) or null.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), whole_text().alias("text"))
    placed = with_row_index(rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place", partition_by=["conv_id"])
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("_first"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = (F.when(blank, "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    return (placed.join(first.toDF("_conv", "_place", "_first"), same, "left")
            .select("conv_id", "place", "turn", "role", "text", fault.alias("fault")))


def fault_counts(faults: DataFrame) -> DataFrame:
    """Per conversation of ``numbered_faults``: the turn numbers missing between
    the smallest and the largest (gaps), and the blank, duplicate and truncated turns."""
    kinds = ["blank", "duplicate", "truncated"]
    turns = faults.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == k).alias(k) for k in kinds])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint")
    return turns.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(k).alias(k) for k in kinds])


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    legal = {"su", "ua", "au"}
    for batch in batches:
        roles = ["".join("sua?"[SYMBOLS.index(c) // 3] for c in last + s) for last, s in zip(batch["previous"], batch["symbols"], strict=True)]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "block": batch["block"],
                            "illegal": [sum(a + b not in legal for a, b in zip(r, r[1:])) for r in roles],
                            "costs": [[c for row in block_costs(s) for c in row] for s in batch["symbols"]]})


def _aheads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for conv_id, blocks in zip(batch["conv_id"], batch["blocks"], strict=True):
            ahead = FINAL
            for n, b in enumerate(reversed(blocks)):
                out.append((conv_id, b["block"], ahead, n == 0))
                ahead = applied(tuple(tuple(b["costs"][4 * i:4 * i + 4]) for i in STATES), ahead)
        yield pd.DataFrame(out, columns=["conv_id", "block", "ahead", "last"])


def _exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"conv_id": batch["conv_id"], "block": batch["block"],
                            "exits": [[edits(s, state, tuple(a), False)[1] for state in STATES] for s, a in zip(batch["symbols"], batch["ahead"], strict=True)]})


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for conv_id, blocks in zip(batch["conv_id"], batch["blocks"], strict=True):
            state = 0
            for b in blocks:
                out.append((conv_id, b["block"], state))
                state = b["exits"][state]
        yield pd.DataFrame(out, columns=["conv_id", "block", "entry"])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for b in batch.itertuples():
            place = b.first
            for step, (edit, cost, role) in enumerate(edits(b.symbols, b.entry, tuple(b.ahead), b.last)[0]):
                out.append((b.conv_id, (b.block << 32) + step, edit, cost, role, None if edit == "I" else place))
                place += edit != "I"
        yield pd.DataFrame(out, columns=["conv_id", "step", "edit", "cost", "new_role", "place"]).astype({"place": "Int64"})


def per_conversation(blocks: DataFrame, column: str) -> DataFrame:
    """One row per conversation with ``column`` of its blocks in order."""
    return blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", column))).alias("blocks"))


def repair_turns(faults: DataFrame, block_turns: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of the conversations that ``numbered_faults`` returns.

    First frame, one row per edit: conv_id, step (grows along the conversation),
    edit (K keep, R new role, D delete, I insert an empty turn), cost, role and
    text; the repaired conversation is every row but the deleted ones.  Keeping
    is free, a new role costs 2, inserting 2, deleting 3, and a truncated turn
    that stays 1.  Blank turns and duplicates are deleted.  Of equally cheap
    repairs the one whose letters come first is taken.

    Second frame: conv_id and illegal, the number of neighbouring turns that
    can't follow each other.  Conversations without turns are in neither.

    A task works on ``block_turns`` turns of a conversation at once; the result
    doesn't depend on it.
    """
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0)
    symbol = F.substring(F.lit(SYMBOLS), F.when((role > 0) & (F.col("role") != ""), role - 1).otherwise(3) * 3 + kind + 1, F.lit(1))
    block = F.floor(F.col("place") / block_turns)
    both = F.when((F.col("place") + 1) % block_turns == 0, F.array(block, block + 1)).otherwise(F.array(block))  # the next block sees the last turn
    t = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    joined = F.array_join("t.symbol", "")
    context = F.when(F.col("t")[0]["place"] < F.col("first"), 1).otherwise(0)
    blocks = settle(faults.select("conv_id", "place", symbol.alias("symbol"), F.explode(both).alias("block"))
                    .groupBy("conv_id", "block").agg(t.alias("t")).withColumn("first", F.col("block") * block_turns)
                    .select("conv_id", "block", "first", F.substring(joined, F.lit(1), context).alias("previous"), F.substring(joined, context + 1, F.size("t")).alias("symbols"))
                    .filter("symbols <> ''"))
    conv = f"conv_id {faults.schema['conv_id'].dataType.simpleString()}, "
    matrices = settle(blocks.mapInPandas(_matrices, conv + "block bigint, illegal bigint, costs array<bigint>"))
    aheads = per_conversation(matrices, "costs").mapInPandas(_aheads, conv + "block bigint, ahead array<bigint>, last boolean")
    informed = settle(joined_on(blocks, aheads, "block"))
    exits = informed.mapInPandas(_exits, conv + "block bigint, exits array<int>")
    entries = per_conversation(exits, "exits").mapInPandas(_entries, conv + "block bigint, entry int")
    plan = joined_on(informed, entries, "block").mapInPandas(_edits, conv + "step bigint, edit string, cost int, new_role string, place bigint")
    repaired = joined_on(plan, faults.select("conv_id", "place", "role", "text"), "place", "left").select(
        "conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"), whole_text().alias("text"))
    return repaired, matrices.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))


def joined_on(left: DataFrame, right: DataFrame, place: str, how: str = "inner") -> DataFrame:
    """Join on conv_id, which may be null, and ``place``."""
    other = right.withColumnsRenamed({"conv_id": "_conv", place: "_place"})
    return left.join(other, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col(place) == F.col("_place")), how).drop("_conv", "_place")
