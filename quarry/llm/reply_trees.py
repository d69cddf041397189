"""Reply trees as chat conversations.

A tree of messages holds one conversation per leaf: the path from the root to
it.  Paths are followed by joining the table of links with itself, each time
over twice the distance, so that a thread of a million replies takes 20 joins.
Branches are ranked by score before their messages are listed, and the best of
each tree are written in a chat template, with the spans to learn from.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import settle, whole_text
from quarry.operators.relational import with_row_index

START, END = "<|im_start|>", "<|im_end|>\n"
#: The turns of a formatted part: at most so many, with about so many characters.
PART_TURNS, PART_CHARS = 1_000, 4_000_000


def escaped(text: Column) -> Column:
    r"""``text`` without control strings: "<|" becomes "<\|", "<\|" becomes "<\\|" and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, text = turn.removeprefix(START).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def threaded(turns: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """The messages of plain conversations, where each turn answers the one before it.

    Turns follow ``order``, nulls first, ties by role and text.
    """
    rows = turns.select(F.col(tree).alias("tree_id"), F.col(order).alias("_order"), "role", "text")
    numbered = with_row_index(rows, [F.col("_order").asc_nulls_first(), F.col("role"), F.col("text")], "message_id", partition_by=["tree_id"])
    return numbered.select("tree_id", "message_id", F.when(F.col("message_id") > 0, F.col("message_id") - 1).alias("parent_id"),
                           "role", "text", F.lit(0.0).alias("score"))


def climbed(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Follow the parents of ``links`` (tree_id, node, parent, score) up to the roots.

    Gives one frame (tree_id, node, upper) per power of two, 1, 2, 4, ..., with the
    node so many steps up, and the depth (root: 1) and the score summed from the
    root of every node that has a root.
    """
    parents = links.select("tree_id", F.col("node").alias("parent"), F.lit(True).alias("_known"))
    known = links.filter("parent IS NOT NULL").join(parents, ["tree_id", "parent"], "left")
    state = settle(known.select("tree_id", "node", F.when(F.col("_known"), F.col("parent")).alias("upper"), F.lit(1).cast("bigint").alias("depth"), "score")
                   .union(links.filter("parent IS NULL").select("tree_id", "node", "parent", F.lit(1).cast("bigint"), "score")))
    jumps, nodes = [], state.count()
    while 2 ** len(jumps) < nodes and not state.filter("upper IS NOT NULL").isEmpty():
        rising = state.filter("upper IS NOT NULL")
        jumps.append(rising.select("tree_id", "node", "upper"))
        beyond = state.select("tree_id", F.col("node").alias("upper"), F.col("upper").alias("_upper"), F.col("depth").alias("_depth"), F.col("score").alias("_score"))
        risen = rising.join(beyond, ["tree_id", "upper"]).select(
            "tree_id", "node", F.col("_upper").alias("upper"), F.col("depth") + F.col("_depth"), F.col("score") + F.col("_score"))
        state = settle(state.filter("upper IS NULL").union(risen))
    return jumps, state.filter("upper IS NULL").drop("upper")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of every tree.

    ``messages`` has tree_id, message_id, parent_id, role, text and score; other
    columns don't matter.  A branch's score is the mean over its messages, nulls
    counting 0; ties go to the longer branch, then to the smaller leaf.  Returns
    tree_id, branch (rank from 1), score, place (from 0), role and text.

    A message whose parent is null or missing is a root.  Of rows with the same
    tree_id and message_id one stays, the smallest.  Rows without a tree_id or
    message_id, and messages whose parents run in a circle, are on no path.
    """
    kept = F.struct("parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"), F.coalesce("role", F.lit("")).alias("role"), whole_text().alias("text"))
    one = settle(messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
                 .groupBy("tree_id", F.col("message_id").alias("node")).agg(F.min(kept).alias("m")).select("tree_id", "node", "m.*"))
    jumps, ends = climbed(one.select("tree_id", "node", F.col("parent_id").alias("parent"), "score"))
    leaves = ends.join(one.select("tree_id", F.col("parent_id").alias("node")), ["tree_id", "node"], "left_anti").withColumn("score", F.col("score") / F.col("depth"))
    ranks = Window.partitionBy("tree_id").orderBy(F.col("score").desc(), F.col("depth").desc(), "node")
    chosen = settle(leaves.withColumn("branch", F.row_number().over(ranks)).filter(F.col("branch") <= branches)
                    .select("tree_id", "branch", F.col("score").alias("_score"), "node", (F.col("depth") - 1).alias("place")))
    steps = chosen.limit(0)
    for k, jump in reversed(list(enumerate(jumps))):  # a path joins in at the largest jump that it can take
        entering = chosen.filter((F.col("place") >= 2 ** k) & (F.col("place") < 2 ** (k + 1)))
        both = F.array(F.struct("node", "place"), F.struct(F.col("upper").alias("node"), (F.col("place") - 2 ** k).alias("place")))
        steps = (steps.union(entering).join(jump, ["tree_id", "node"], "left")
                 .select("tree_id", "branch", "_score", F.inline(F.filter(both, lambda s: s["node"].isNotNull()))))
    steps = steps.union(chosen.filter("place = 0"))
    return steps.join(one.drop("score"), ["tree_id", "node"]).select("tree_id", "branch", F.col("_score").alias("score"), "place", "role", "text")


def format_branches(turns: DataFrame) -> DataFrame:
    """The paths that ``best_branches`` returns, written in a chat template.

    One row per conversation: tree_id, branch, score, first_turn, n_turns, text
    and loss, the spans (start, end) of the assistants' texts in it.  Only very
    long conversations take several rows; joined by first_turn they are one text.
    Control strings inside texts and roles are escaped; ``read_turns`` gives them back.
    """
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = turns.select("*", F.concat(F.lit(START), escaped(role), F.lit("\n")).alias("_head"), escaped(F.col("text")).alias("_body"))
    sized = head.select("tree_id", "branch", "score", "place", F.concat("_head", "_body", F.lit(END)).alias("turn"), F.length("_head").alias("before"),
                        F.when(F.col("role") == "assistant", F.length("_body")).alias("learnt"), F.floor(F.col("place") / PART_TURNS).alias("_block"))
    earlier = Window.partitionBy("tree_id", "branch", "_block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("at", F.coalesce(F.sum(F.length("turn").cast("bigint")).over(earlier), F.lit(0)))
    parts = (placed.groupBy("tree_id", "branch", "_block", F.floor(F.col("at") / PART_CHARS).alias("_part"))
             .agg(F.first("score").alias("score"), F.array_sort(F.collect_list(F.struct("place", "at", "before", "learnt", "turn"))).alias("t")))

    def span(t: Column) -> Column:
        start = t["at"] - F.col("t")[0]["at"] + t["before"]
        return F.struct(start.alias("start"), (start + t["learnt"]).alias("end"))

    return parts.select("tree_id", "branch", "score", F.col("t")[0]["place"].alias("first_turn"), F.size("t").alias("n_turns"),
                        F.array_join("t.turn", "").alias("text"),
                        F.transform(F.filter("t", lambda t: t["learnt"].isNotNull()), span).alias("loss"))
