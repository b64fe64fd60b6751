"""Toxicity scores from two Kneser-Ney language models, one per class.

One model learns toxic texts, the other ordinary ones. As Kneser and Ney do for
smoothing, a word counts by the number of different words it follows, not by how
often it occurs. So a word that many copies of one text repeat counts once, while
one that people put anywhere counts in full. Counts are discounted by what may be
chance, and what that frees is shared out by contexts that both classes have.

A text's score is the mean log-likelihood ratio of its words, turned into a
probability. Words that are about as likely in either class say nothing.

The models learn from a bounded, balanced sample of the labelled texts. Which texts
are in it depends on a hash of their ids alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import settle, text_of

SAMPLE_PER_CLASS = 4000
FOLDS = 4  # one of them calibrates what the others teach
PRIOR_WORDS = 30.0
TRUST = 20.0
TELLING = 2.0  # log-likelihood ratios closer to 0 than this don't count
CLASSES = ("toxic", "ordinary")

# Marks part words, and A-Z counts as a-z; all bytes above ASCII belong to words.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(LETTERS).split()


@dataclass
class ToxicityModel:
    """Log-likelihood ratios, toxic over ordinary, of the words that tell the classes apart."""

    ratios: dict[bytes, float]
    slope: float = 1.0
    offset: float = 0.0

    def mean_ratio(self, text: str) -> float:
        """The length-normalised log-likelihood ratio; short texts lean towards 0."""
        words = words_of(text)
        return sum(map(self.ratios.get, words, repeat(0.0))) / (len(words) + PRIOR_WORDS)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * self.mean_ratio(text) + self.offset, -30.0), 30.0)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = SAMPLE_PER_CLASS) -> tuple[DataFrame, float]:
    """About ``per_class`` labelled texts of either class at most, as many toxic as ordinary ones, and the share of toxic labels.

    The labels alone decide which texts are in the sample, so only these are gathered. Equal texts count once.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_id")).agg(F.max(label).alias("toxic"))
    found = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    texts = min(per_class, found.get(0, 0), found.get(1, 0))
    draw = F.xxhash64("_id").bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    chosen = marked.where(draw < F.when(F.col("toxic") == 1, texts / found.get(1, 1)).otherwise(texts / found.get(0, 1)))
    rows = docs.select(F.col(key).alias("_id"), text_of(text).alias("text")).join(F.broadcast(chosen), "_id")
    fold = F.pmod(F.xxhash64(F.lit("fold"), "_id"), F.lit(FOLDS))
    once = rows.groupBy(F.xxhash64("text").alias("_text")).agg(F.max(F.struct("toxic", "text", fold.alias("fold"))).alias("one"))
    return settle(once.select("one.*"), "labelled_sample"), found.get(1, 0) / max(sum(found.values()), 1)


def _count_pairs(sample: DataFrame) -> DataFrame:
    """Word pairs with the number of toxic and ordinary texts that have them; a text's first word follows a null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                counts[toxic].update(set(zip([None, *words], words, strict=False)))
        for toxic, found in counts.items():
            before, word = zip(*found, strict=True) if found else ((), ())
            n, none = pa.array(found.values(), pa.int64()), pa.array([0] * len(found), pa.int64())
            columns = [pa.array(before, pa.binary()), pa.array(word, pa.binary()), n if toxic else none, none if toxic else n]
            yield pa.RecordBatch.from_arrays(columns, names=["before", "word", "toxic", "ordinary"])

    parts = sample.select(F.col("toxic").cast("int"), "text").mapInArrow(count, "before binary, word binary, toxic long, ordinary long")
    return parts.groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def learn_ratios(sample: DataFrame) -> ToxicityModel:
    """Compare both models, learned from the bounded ``sample`` (columns ``toxic`` and ``text``)."""
    contexts = [F.sum((F.col(c) > 0).cast("long")).alias(c) for c in CLASSES]
    words = _count_pairs(sample).groupBy("word").agg(*contexts).toPandas()
    shared = words[list(CLASSES)].min(axis=1).to_numpy(float) + 1
    log_p = []
    for c in CLASSES:
        n = words[c].to_numpy(float)
        kept = np.maximum(n - 2 * np.sqrt(n), 0)  # two standard deviations of a count may be chance
        freed = n.sum() - kept.sum() + 1
        log_p.append(np.log((kept + freed * shared / max(shared.sum(), 1)) / (n.sum() + 1)))
    ratio = log_p[0] - log_p[1]
    return ToxicityModel({bytes(w): float(r) for w, r in zip(words["word"], ratio, strict=True) if abs(r) >= TELLING})


def calibrate(ratios: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve from mean ratios to P(toxic), for a share ``prior`` of toxic texts.

    Few examples can't place the curve. It then stays near one that has a positive
    slope and gives texts with an even ratio the prior; ``TRUST`` examples weigh as
    much as that.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    expected = np.array([2.0, np.log(prior / (1 - prior))])
    if len(set(toxic.tolist())) < 2:
        return 1.0, float(expected[1])
    scale = ratios.std() or 1.0
    x = np.stack([ratios / scale, np.ones(len(ratios))], axis=1)
    weight = np.where(toxic == 1, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean()))
    pull = TRUST * prior * (1 - prior)
    w = expected.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + pull * (w - expected)
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + pull * np.eye(2)
        w -= np.linalg.solve(bend, slope)
    return float(max(w[0], 0.1) / scale), float(w[1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn both models from labelled texts. Labels other than 0 and 1 are ignored."""
    sample, prior = labelled_sample(docs, labels, key, text, label, per_class)
    model = learn_ratios(sample.where("fold > 0"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"], "ratio": frame["text"].map(shared.value.mean_ratio)})

    held = sample.where("fold = 0").select("toxic", "text").mapInPandas(rate, "toxic int, ratio double").toPandas()
    model.slope, model.offset = calibrate(held["ratio"].to_numpy(float), held["toxic"].to_numpy(float), prior)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that a text is toxic, for every row of ``docs``.

    Null and empty texts get the score of a text that says nothing either way.
    Rows that repeat an id are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(map(shared.value.score, batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def is_toxic(score: Column) -> Column:
    return score >= 0.5
