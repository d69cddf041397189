"""Periodic runs of words against brute force on invented texts."""

import random

import pytest

from quarry.llm.periodic_runs import find_word_runs, lyndon_lengths, word_runs


def brute_force_runs(words, min_length, min_exponent):
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                run = words[start:i + period]
                primitive = all(any(a != b for a, b in zip(run, run[p:])) for p in range(1, period))
                if primitive and len(run) >= max(min_length, min_exponent * period):
                    found.append((start, len(run), period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def invented_words(rng):
    words, kinds = [], rng.randint(1, 4)
    for _ in range(rng.randint(0, 8)):
        root = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 7))]
        words += root * rng.choice([1, 1, 2, 4, 6]) + root[:rng.randint(0, len(root))]
    return words


def test_longest_lyndon_words():
    rng = random.Random(3)
    for _ in range(300):
        s = [rng.randrange(3) for _ in range(rng.randint(0, 25))]
        s = [sorted(set(s)).index(x) for x in s]
        ends = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) for i in range(len(s))]
        assert lyndon_lengths(s) == [end - i for i, end in enumerate(ends)]


@pytest.mark.parametrize(("min_length", "min_exponent"), [(6, 4), (5, 3), (2, 2)])
def test_runs_equal_brute_force(min_length, min_exponent):
    rng = random.Random(min_length)
    for _ in range(400):
        words = invented_words(rng)
        assert word_runs(words, min_length, min_exponent) == brute_force_runs(words, min_length, min_exponent)


def test_documents(spark):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "la " * 20_000, "no runs here", "x y " * 7, "x y " * 7]
    texts += [b" ".join(invented_words(rng)).decode() for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    got = {r["doc_id"]: r for r in find_word_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(r) for r in got[i]["runs"]]
        assert runs == (brute_force_runs(words, 6, 4) if len(words) < 1000 else [(0, 20_000, 1)])
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i]["collapsed_text"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i]["n_words"] == len(words)
    assert find_word_runs(docs.filter("doc_id < 0")).count() == 0
