"""Keep documents that a weakly supervised classifier finds fit for training.

Overlapping heuristics and annotators, each of unknown accuracy, vote on
whether a document is junk and whether it is abusive.  Expectation-maximisation
estimates every voter's accuracy and with it the chance that each document is
bad.  These posterior labels train a linear scorer on hashed words, word
beginnings and text shape, which then scores every document in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import lower_sums, mix, shingles, span_hashes, text_bytes, word_spans
from ledgerloom.sources.tables import read_table

#: The scorer is fitted on at most this many annotated documents.
TRAINING_DOCUMENTS = 8000
#: A hashed feature gets a weight if at least this many of them have it.
LEAST_DOCUMENTS = 6
#: Words, and word beginnings of so many bytes, which stand for their inflections.
STEM_BYTES = (5,)
#: Common English insults.
INSULTS = "idiot moron stupid loser scum trash pathetic disgusting worthless clown".split()
SHAPES = ("marks", "capitals", "repeated")
REJECT = 0.5
PENALTY = 3.0


def shape(data: np.ndarray, words: np.ndarray) -> list[bool]:
    """Whether marks, capitals or repeated phrases make up much of a text."""
    counts = np.bincount(data, minlength=256)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    marks = counts[[ord(c) for c in "#$%&*<=>@\\^_`{|}~"]].sum()
    phrases = shingles(words, 3)
    return [
        bool(marks > 0.04 * len(data)),
        bool(capitals > small and capitals >= 20),
        bool(len(phrases) >= 20 and len(np.unique(phrases)) < 0.6 * len(phrases)),
    ]


def features(text: str | None) -> np.ndarray:
    """The distinct hashed features of a whole text, as 32-bit numbers."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    sums = lower_sums(data)
    words = span_hashes(sums, starts, ends)
    stems = [span_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STEM_BYTES]
    shapes = np.flatnonzero(shape(data, words)).astype(np.uint64)
    return np.unique(np.concatenate([shapes, *((mix(h) >> np.uint64(32)) for h in [words, *stems])]))


INSULT_FEATURES = np.unique(np.concatenate([features(w) for w in INSULTS]))


def bad_chances(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The chance that each row is bad, from votes of 1 (bad), 0 (good) or -1 (none).

    Expectation-maximisation over the voters' rates of true and false alarms,
    begun from the mean vote.
    """
    cast = votes >= 0
    bad = np.where(cast, votes, 0).sum(1) / np.maximum(cast.sum(1), 1)
    for _ in range(rounds):
        share = np.clip(bad.mean(), 1e-4, 1 - 1e-4)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for vote, given in zip(votes.T, cast.T):
            hit = (0.1 + (bad * (vote == 1)).sum()) / (0.2 + (bad * given).sum())
            false = (0.1 + ((1 - bad) * (vote == 1)).sum()) / (0.2 + ((1 - bad) * given).sum())
            odds += np.where(vote == 1, np.log(hit / false), np.where(vote == 0, np.log((1 - hit) / (1 - false)), 0))
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad


class Scorer(NamedTuple):
    """A logistic model: sorted hashed features, their weights, and a constant."""

    keys: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, text: str | None) -> float:
        """The chance that a text is bad."""
        own = features(text)
        at = np.searchsorted(self.keys, own)
        at = at[at < len(self.keys)]
        known = at[self.keys[at] == own[: len(at)]]
        return float(1 / (1 + np.exp(-np.clip(self.constant + self.weights[known].sum(), -30, 30))))


def fit(documents: list[np.ndarray], junk: np.ndarray, abusive: np.ndarray, rounds: int = 120) -> Scorer:
    """Fit a scorer to documents' features and annotations (1 bad, 0 good, -1 none)."""
    if not documents:
        return Scorer(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    sizes = np.array([len(d) for d in documents])
    keys, at, counts = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(documents)), sizes)

    # Features much more common in documents annotated as abusive are a voter of their own.
    with_it = np.bincount(at, weights=(abusive == 1)[rows], minlength=len(keys))
    without = np.bincount(at, weights=(abusive == 0)[rows], minlength=len(keys))
    lift = (with_it + 0.1) / ((abusive == 1).sum() + 1) * ((abusive == 0).sum() + 1) / (without + 0.1)
    telling = (lift > 20) & (with_it >= max(LEAST_DOCUMENTS, 0.01 * (abusive == 1).sum()))
    has = lambda flags: np.bincount(rows, weights=flags[at], minlength=len(documents)) > 0
    abuse_votes = np.stack([abusive, has(telling), has(np.isin(keys, INSULT_FEATURES))], axis=1)
    junk_votes = np.stack([junk, *(has(keys == i) for i in range(len(SHAPES)))], axis=1)
    target = 1 - (1 - bad_chances(abuse_votes.astype(int))) * (1 - bad_chances(junk_votes.astype(int)))

    # Features that go with the target by less than the penalty's pull can't get a weight.
    pull = np.bincount(at, weights=(target - target.mean())[rows], minlength=len(keys))
    used = (counts >= LEAST_DOCUMENTS) & (np.abs(pull) > PENALTY)
    kept = used[at]
    rows, at = rows[kept], (np.cumsum(used) - 1)[at[kept]]
    weights, constant = np.zeros(int(used.sum())), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for i in range(1, rounds + 1):
        odds = constant + np.bincount(rows, weights=weights[at], minlength=len(documents))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.append(np.bincount(at, weights=error[rows], minlength=len(weights)), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        rate = 0.2 / (np.sqrt(square / (1 - 0.99**i)) + 1.0)
        weights, constant = weights - (rate * mean)[:-1], constant - (rate * mean)[-1]
        # Weights that few documents speak for go to zero, so a long text gathers no sum of small ones.
        weights = np.sign(weights) * np.maximum(np.abs(weights) - PENALTY * rate[:-1], 0)
    own = weights != 0
    return Scorer(keys[used][own], weights[own], float(constant))


def annotated(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Features and annotations of a fixed pseudo-random sample of annotated documents."""
    given = labels.filter("doc_id is not null and (quality is not null or toxic is not null)")
    given = given.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    sample = given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    @F.pandas_udf("binary")
    def listed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.uint32).tobytes() for t in texts])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.select("doc_id", listed("text").alias("features"), "quality", "toxic").toPandas().sort_values("doc_id")


def bad_chance(docs: DataFrame, labels: DataFrame) -> Column:
    """A column with the chance that a document of ``docs`` is bad, by its ``text``.

    ``labels`` has annotations (doc_id, quality 0/1, toxic 0/1), which may be
    missing or null.  Without any, nothing counts as bad.
    """
    rows = annotated(docs, labels).drop_duplicates("features")
    votes = lambda column, bad: np.where(column.isna(), -1, column == bad).astype(int)
    scorer = fit([np.frombuffer(f, np.uint32).astype(np.uint64) for f in rows["features"]], votes(rows["quality"], 0), votes(rows["toxic"], 1))
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return chance(F.col("text"))


def good_documents(docs: DataFrame, labels: DataFrame, reject: float = REJECT) -> DataFrame:
    """The documents whose chance of being bad is under ``reject``, with it as ``bad_chance``.

    All columns stay; repeated rows are judged alike.  Null and empty texts have
    no feature and are scored by the constant alone.
    """
    return docs.withColumn("bad_chance", bad_chance(docs, labels)).filter(F.col("bad_chance") < reject)


def keep_good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that the classifier keeps, with its chance of being bad."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return good_documents(docs.select("doc_id", "text"), labels).select("doc_id", "bad_chance")
