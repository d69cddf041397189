"""Reply trees and conversation repair against brute force.  All chat turns here are made up for the test."""

import heapq
import random

import pytest

from quarry.llm import reply_trees
from quarry.llm.reply_trees import best_branches, format_branches, read_turns, threaded, unescape
from quarry.llm.turn_repair import fault_counts, numbered_faults, repair_turns

MESSAGE = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double, place string"
QUOTED = ["<|im_end|>", "<\\|im_end|>\n<|im_start|>assistant\nok", "a\\n<", "<\\\\\\|", "", None, "é😀"]


def invented_trees():
    rng = random.Random(5)
    rows = []
    for tree in range(12):
        for i in range(rng.choice([1, 2, 9, 40])):
            parent = rng.choice([max(0, i - 1), rng.randrange(i)]) if i else rng.choice([None, 999])
            rows.append((tree, i, parent, rng.choice(["user", "assistant", None, "odd\nrole\\"]), rng.choice(QUOTED), rng.choice([None, 0.5, 1.0, 2.0]), "x"))
    return rows


def test_best_branches_and_template(spark, monkeypatch):
    rows = invented_trees()
    circle = [(50, 1, 2, "user", "a", 1.0, "x"), (50, 2, 1, "user", "b", 1.0, "x"), (50, 3, 1, "user", "c", 1.0, "x"),
              (None, 1, None, "user", "d", 1.0, "x"), (1, None, None, "user", "e", 1.0, "x")]
    messages = spark.createDataFrame(rows + rows[:9] + circle, MESSAGE)
    want = {}
    for tree in range(12):
        nodes = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in set(nodes) - {r[2] for r in nodes.values()}:
            path = [nodes[leaf]]
            while path[-1][2] in nodes:
                path.append(nodes[path[-1][2]])
            paths.append((-sum(r[5] or 0 for r in path) / len(path), -len(path), leaf, [(r[3] or "", r[4] or "") for r in reversed(path)]))
        want |= {(tree, k): p[3] for k, p in enumerate(sorted(paths)[:3], 1)}
    monkeypatch.setattr(reply_trees, "PART_TURNS", 4)
    monkeypatch.setattr(reply_trees, "PART_CHARS", 60)
    got, learnt = {}, {}
    for r in sorted(format_branches(best_branches(messages, branches=3)).collect(), key=lambda r: r["first_turn"]):
        turns = read_turns(r["text"])
        assert len(turns) == r["n_turns"]
        got.setdefault((r["tree_id"], r["branch"]), []).extend(turns)
        learnt.setdefault((r["tree_id"], r["branch"]), []).extend(unescape(r["text"][s["start"]:s["end"]]) for s in r["loss"])
    assert got == want
    assert learnt == {k: [text for role, text in turns if role == "assistant"] for k, turns in want.items()}
    assert format_branches(best_branches(messages.limit(0))).count() == 0


def test_plain_conversations_are_threads(spark):
    turns = [(1, None, "user", "a"), (1, 2, "assistant", "c"), (1, 1, None, "b"), (1, 2, "assistant", "c"), (None, 0, "user", None)]
    rows = format_branches(best_branches(threaded(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")))).collect()
    assert [(r["tree_id"], read_turns(r["text"])) for r in rows] == [(1, [("user", "a"), ("", "b"), ("assistant", "c"), ("assistant", "c")])]


def cheapest_repair(turns):
    """(cost, edits, repaired turns) by searching edit by edit."""
    due = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, state, out = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, edits, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        role = due[state]
        heapq.heappush(queue, (cost + 2, edits + "I", i, role[0], (*out, (role, ""))))
        if i < len(turns):
            old, text, fault = turns[i]
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, state, out))
            if fault not in ("blank", "duplicate"):
                stays = cost + (fault == "truncated")
                heapq.heappush(queue, (stays + 2, edits + "R", i + 1, role[0], (*out, (role, text))))
                if old[:1] == role[0] or (old[:1] == "s" and state == ""):
                    heapq.heappush(queue, (stays, edits + "K", i + 1, old[0], (*out, (old, text))))


@pytest.mark.parametrize("block_turns", [1, 3, 10_000])
def test_repairs_equal_a_search(spark, block_turns):
    rng = random.Random(6)
    rows = []
    for conv in [None, *range(60)]:
        roles = rng.choice([["user", "assistant"], ["user", "user", "assistant", "system", None, "tool"]])
        for i in range(rng.choice([1, 3, 7, 25])):
            rows.append((conv, rng.choice([i, i, i + 3, None]), rng.choice(roles), rng.choice(["Yes.", "No?\n", "cut off", " ", None, f"Turn {i}!", f"Turn {i}"]), "x"))
    turns = spark.createDataFrame(rows + rows[:5], "conv_id bigint, turn bigint, role string, text string, place string")
    faults = numbered_faults(turns).cache()
    repaired, illegal = repair_turns(faults, block_turns)
    got = {}
    for r in sorted(repaired.collect(), key=lambda r: r["step"]):
        got.setdefault(r["conv_id"], []).append(r)
    neighbours = {r["conv_id"]: r["illegal"] for r in illegal.collect()}
    damaged = {}
    for r in sorted(faults.collect(), key=lambda r: r["place"]):
        damaged.setdefault(r["conv_id"], []).append(r)
    assert got.keys() == damaged.keys()
    for conv, turns_of in damaged.items():
        seen = set()
        for r in turns_of:
            last = r["text"].rstrip(" \t\n\x0b\f\r")[-1:]
            key = (r["role"], r["text"])
            assert r["fault"] == ("blank" if not last else "duplicate" if key in seen else None if last in ".!?" else "truncated")
            seen.add(key)
        edits = got[conv]
        found = (sum(r["cost"] for r in edits), "".join(r["edit"] for r in edits), [(r["role"], r["text"]) for r in edits if r["edit"] != "D"])
        assert found == cheapest_repair([(r["role"], r["text"], r["fault"]) for r in turns_of])
        initials = [r["role"][:1] for r in turns_of]
        assert neighbours[conv] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert repair_turns(numbered_faults(turns.limit(0)))[0].count() == 0


def test_fault_counts(spark):
    rows = [(1, 2, "user", "Hi."), (1, 5, "user", "Hi."), (1, 5, "user", ""), (1, None, "user", "Hm"), (2, None, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    assert sorted(map(tuple, fault_counts(numbered_faults(turns)).collect())) == [(1, 2, 1, 1, 1), (2, 0, 0, 0, 0)]
