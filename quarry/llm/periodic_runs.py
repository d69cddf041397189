"""Periodic runs of words: stretches such as "go home go home go home go home".

A run repeats its first ``period`` words from end to end and can't be made
longer on either side.  Every run holds a copy of its root that is a Lyndon
word (smaller than all its suffixes) and, in one of two opposite orders of the
words, the longest one that starts there.  So the longest Lyndon words of all
positions, in both orders, name all the places where a run can be.  They come
from the first phase of a suffix sorter that groups suffixes by that word;
equal words are then followed to both sides to find where the run ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import whole_text

RUNS = "doc_id bigint, n_words bigint, start array<bigint>, length array<bigint>, period array<bigint>, collapsed binary"


def lyndon_lengths(symbols: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    ``symbols`` are the numbers 0 to m - 1, each occurring.  Positions begin in
    one group per symbol.  The highest group that is left is final: nothing
    greater can follow its word.  That word is appended to the group before it,
    i.e. to the nearest position on the left that still waits; positions that
    take it equally often form a new group just above the one they leave.
    """
    n = len(symbols)
    groups: list[list[int]] = [[] for _ in range(max(symbols, default=-1) + 1)]
    for i, s in enumerate(symbols, 1):  # position 0 is a border that always waits
        groups[s].append(i)
    group_of = [-1, *symbols]
    size = [1] * len(groups)
    below = list(range(-1, len(groups) - 1))
    above = [*range(1, len(groups)), -1] if groups else []
    waiting = list(range(n + 1))  # a waiting position points to itself, others to the left
    lengths = [0] * (n + 1)
    g = len(groups) - 1
    while g >= 0:
        done = [i for i in groups[g] if group_of[i] == g]
        for i in done:
            lengths[i] = size[g]
            waiting[i] = i - 1
        taken: dict[int, int] = {}
        for i in done:
            j = i - 1
            while waiting[j] != j:
                waiting[j] = j = waiting[waiting[j]]
            if j:
                taken[j] = taken.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in taken.items():
            moves.setdefault((group_of[j], times), []).append(j)
        lower = left = -1
        for old, times in sorted(moves):
            lower = lower if old == left else old
            left, new, upper = old, len(groups), above[lower]
            groups.append(moves[old, times])
            size.append(size[old] + times * size[g])
            below.append(lower)
            above.append(upper)
            above[lower] = new
            below[upper] = new
            for j in groups[new]:
                group_of[j] = new
            lower = new
        g = below[g]
    return lengths[1:]


def _largest(holds: Callable[[int], bool], limit: int) -> int:
    """The largest k up to ``limit`` for which ``holds``, which is true up to some k."""
    step = 1
    while step <= limit and holds(step):
        step *= 2
    low, high = step // 2, min(step, limit + 1)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def _stretches(words: list[bytes], min_length: int, min_exponent: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches that can hold a run.

    The first words of a run, and of each of its later positions up to the last
    copy of the root, occur again a period later.  Stretches without such close
    repeats hold no run; equal hashes only let a stretch through.
    """
    width = min_length - min_length // min_exponent
    n = len(words) - width + 1
    if n < 2:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[k: k + n]
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    if not again.any():
        return
    distance = np.full(n + 1, len(words))
    distance[order[:-1][again]] = (order[1:] - order[:-1])[again]
    repeats = np.flatnonzero(np.diff(distance < len(words), prepend=False))
    for start, end in repeats.reshape(-1, 2):
        longest_period = (end - start + width - 1) // (min_exponent - 1)
        if distance[start:end].min() <= longest_period:
            yield int(start), int(end + width - 1 + longest_period)


def word_runs(words: list[bytes], min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with at least ``min_length`` words and
    ``min_exponent`` (2 or more) periods, by start, then period."""
    found = set()
    for start, end in _stretches(words, min_length, min_exponent):
        numbers: dict[bytes, int] = {}
        symbols = [numbers.setdefault(w, len(numbers)) for w in words[start:end]]
        for order in (symbols, [len(numbers) - 1 - s for s in symbols]):
            roots = np.array(lyndon_lengths(order))
            at = np.flatnonzero(np.arange(len(roots)) + (min_exponent - 1) * roots <= len(roots))
            for k in range(1, min_exponent - 1):  # the next copies of a run's root have its length
                at = at[roots[at + k * roots[at]] == roots[at]]
            ends: dict[int, int] = {}  # of the last run of each period
            for i, period in zip((at + start).tolist(), roots[at].tolist(), strict=True):
                if ends.get(period, 0) >= i + period:
                    continue
                right = _largest(lambda k: words[i:i + k] == words[i + period:i + period + k], len(words) - i - period)
                left = _largest(lambda k: words[i - k:i] == words[i - k + period:i + period], i)
                ends[period] = i + period + right
                if left + period + right >= max(min_length, min_exponent * period):
                    found.add((i - left, left + period + right, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _batch_runs(min_length: int, min_exponent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = bytes(text).split()  # at the six ASCII blanks
                runs = word_runs(words, min_length, min_exponent)
                kept = words
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    kept = [words[i] for i in np.flatnonzero(keep)]
                rows.append((doc_id, len(words), *([r[k] for r in runs] for k in range(3)), b" ".join(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "start", "length", "period", "collapsed"])

    return run


def find_word_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """The periodic runs of every document and its text without the repeats.

    Takes ``doc_id`` and ``text``; other columns don't matter.  Words are what
    stands between ASCII blanks.  One row per input row: doc_id, n_words, runs
    (array of start, length, period, ordered by start, then period; words are
    numbered from 0) and collapsed_text, the words joined by single spaces, less
    those that any run contains after its first period.  Null, empty and blank
    texts have no words, no runs and an empty collapsed text.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.encode(whole_text(), "UTF-8").alias("text"))
    return (rows.mapInPandas(_batch_runs(min_length, min_exponent), RUNS)
            .select("doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"),
                    F.col("collapsed").cast("string").alias("collapsed_text")))
