"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's feature value is its naive Bayes log-count ratio: the log of how
much more often toxic texts hold it than clean ones.  A logistic regression
then weighs these values.  The ratio gives rare but telling n-grams their due,
and the regression corrects for n-grams that come together.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import whole_text
from quarry.sources.tables import read_table

ORDERS = (4, 5)
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Characters hashed at a time, which bounds the memory that a long text takes.
SLICE = 1 << 20
FILTER_BITS = 22


def char_ngrams(text: str):
    """Hashes of the text's lower-cased character n-grams, in arrays of bounded
    size; the text's ends count as blanks."""
    text = f" {text.lower()} "
    for start in range(0, len(text), SLICE):
        part = text[start: start + SLICE + max(ORDERS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        h = codes
        for order in range(2, max(ORDERS) + 1):
            h = h[:-1] * HASH_BASE + codes[order - 1:]
            if order in ORDERS:
                yield h


def distinct_ngrams(text: str) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *char_ngrams(text)]))


@dataclass
class NgramModel:
    """``features``: sorted n-gram hashes; ``weights``: what each adds to the log-odds."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    _filter: np.ndarray | None = field(default=None, repr=False)

    def present(self, text: str) -> np.ndarray:
        """Positions in ``features`` of the n-grams that the text holds, each once."""
        if self._filter is None:
            self._filter = np.zeros(1 << FILTER_BITS, bool)
            self._filter[self.features >> np.uint64(64 - FILTER_BITS)] = True
        found = [h[self._filter[h >> np.uint64(64 - FILTER_BITS)]] for h in char_ngrams(text)]
        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        at = np.minimum(np.searchsorted(self.features, found), max(0, len(self.features) - 1))
        return at[self.features[at] == found] if len(self.features) else at[:0]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[self.present(text)].sum(), -35, 35))))


def _text_counts(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts and how many texts hold each, counted a hundred texts at a time."""
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    texts = iter(texts)
    while part := [distinct_ngrams(t) for t in islice(texts, 100)]:
        new, n = np.unique(np.concatenate(part), return_counts=True)
        merged = np.union1d(grams, new)
        total = np.zeros(len(merged), np.int64)
        total[np.searchsorted(merged, grams)] += counts
        total[np.searchsorted(merged, new)] += n
        grams, counts = merged, total
    return grams, counts


def fit_ngram_model(texts: list[str], toxic: np.ndarray, max_features: int = 50_000, least_toxic_texts: int = 3,
                    penalty: float = 1e-3, steps: int = 400) -> NgramModel:
    """Fit on texts in memory.  Candidates are the n-grams of at least
    ``least_toxic_texts`` toxic texts; the ``max_features`` whose ratio is most
    significant stay.  Without both labels, every score is the share of toxic texts
    (1/2 without any text)."""
    toxic = np.asarray(toxic, bool)
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    prior = float(np.log((n_toxic + 1) / (n_clean + 1)))
    if not n_toxic or not n_clean:
        return NgramModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    grams, in_toxic = _text_counts(t for t, y in zip(texts, toxic, strict=True) if y)
    often = in_toxic >= least_toxic_texts
    model = NgramModel(grams[often], np.zeros(int(often.sum())), prior)
    in_toxic, in_clean = in_toxic[often], np.zeros(len(model.features))
    for text, y in zip(texts, toxic, strict=True):
        if not y:
            in_clean[model.present(text)] += 1
    ratio = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((in_clean + 1) / (n_clean + 2))
    significance = np.abs(ratio) / np.sqrt(1 / (in_toxic + 1) + 1 / (in_clean + 1))
    kept = np.sort(np.argsort(-significance, kind="stable")[:max_features])
    kept = kept[significance[kept] > 3]
    model = NgramModel(model.features[kept], np.zeros(len(kept)), prior)
    rows = [model.present(t).astype(np.int32) for t in texts]
    weights, intercept = _regress(rows, toxic, ratio[kept], prior, penalty, steps)
    return NgramModel(model.features, weights * ratio[kept], intercept)


def _regress(rows: list[np.ndarray], toxic: np.ndarray, values: np.ndarray, intercept: float,
             penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; row i has ``values[j]`` for each j in ``rows[i]``.
    Both labels weigh the same in total."""
    columns = np.concatenate(rows)
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    squares = np.bincount(of, values[columns] ** 2, len(rows)).max(initial=0) + 1
    rate = 4 / squares
    w, before, b, b_before = np.zeros(len(values)), np.zeros(len(values)), 0.0, 0.0
    for step in range(steps):
        pull = step / (step + 3)
        at, b_at = w + pull * (w - before), b + pull * (b - b_before)
        odds = b_at + np.bincount(of, (at * values)[columns], len(rows))
        error = share * (1 / (1 + np.exp(-np.clip(odds, -35, 35))) - toxic)
        before, b_before = w, b
        w = at - rate * (np.bincount(columns, error[of], len(values)) * values + penalty * at)
        b = b_at - rate * error.sum()
    return w, b


def train_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 3_000, max_bytes: int = 32 << 20) -> NgramModel:
    """Fit on a bounded sample of labelled documents: of each label, up to
    ``max_texts`` whole texts of up to ``max_bytes`` together, drawn by a hash
    of the id.  ``labels`` has (doc_id, toxic); null labels and texts are left out,
    and so are texts of more than a 32nd of ``max_bytes``, which would crowd out the others."""
    wanted = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("_toxic"))
    sample = None
    for label in (0, 1):
        drawn = (wanted.filter(F.col("_toxic") == label).withColumn("_draw", F.xxhash64(F.lit("train"), "doc_id"))
                 .orderBy("_draw", "doc_id").limit(max_texts))
        sample = drawn if sample is None else sample.unionAll(drawn)
    upto = Window.partitionBy("_toxic").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (docs.select("doc_id", F.col("text").alias("_text")).filter(F.octet_length("text") <= max_bytes // 32)
            .join(F.broadcast(sample), "doc_id")  # at most 2 * max_texts ids
            .withColumn("_bytes", F.sum(F.octet_length("_text")).over(upto)).filter(F.col("_bytes") <= max_bytes)
            .select("_text", "_toxic").toPandas())
    return fit_ngram_model(rows["_text"].tolist(), rows["_toxic"].to_numpy() == 1)


def toxicity_score(model: NgramModel, text: Column) -> Column:
    """The model's score, 0 to 1, of every whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose score is 0.5 or more."""
    model = train_toxicity(docs, labels)
    return docs.filter(toxicity_score(model, whole_text()) < 0.5)


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted.  A fifth
    of the documents, by crc32 of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, whole_text()).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
