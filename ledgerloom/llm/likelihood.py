"""Score how likely each document is, by a self-attention model and by word counts.

Both learn from all documents but every fifth, which is held out.  Word counts
cover every training text.  Frequent words are sent to all tasks; how many
there can be follows from the limit on their share.  The others meet their counts
in a join, where none of them has more than that share of the rows.

The attention model is trained where the texts lie: in each round every task
improves its own copy on its next share of the windows of its texts, and the
copies are averaged.  After all rounds, every window of every training text has
been learned from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import attention
from ledgerloom.llm.bpe import encoder, tokenizer_definition
from ledgerloom.llm.words import word_hashes
from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table

#: A word that makes up less than one part in so many of all tokens counts as rare.
FREQUENT_WORDS = 1 << 22
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 20
#: Words of which a process remembers the number.
KNOWN_WORDS = 400_000
#: Words hashed at once.
HASHED_WORDS = 1 << 16
ROUNDS = 2
#: A task with few texts goes over them again until it has made so many steps.
LEAST_STEPS = 80
#: Windows that are put in random order together.
SHUFFLED = 1 << 15
RATES = (0.05, 0.02)
#: Weights are averaged in parts of so many numbers.
PART = 1024
#: The end of a text counts as a word with this number.
END = 0


def _words(text: pa.Scalar) -> list[bytes]:
    """The lower-cased words of a text; a null one has none."""
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def _numbers(words: Iterable[bytes]) -> np.ndarray:
    words = list(words)
    parts = [word_hashes(b" ".join(words[i : i + HASHED_WORDS]).decode("utf-8", "replace")) for i in range(0, len(words), HASHED_WORDS)]
    return np.concatenate([np.zeros(0, np.uint64), *parts]).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, total) of every word's number: how often it occurs in training texts, and in all.

    ``docs`` has (held_out, text).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, kept_out, ends = Counter(), Counter(), [0, 0]

        def rows(n: Counter, trains: bool, ends: int) -> pa.RecordBatch:
            numbers, total = np.append(_numbers(n), END), np.append(np.fromiter(n.values(), np.int64, len(n)), ends)
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(total * trains), pa.array(total)], names=["word", "n", "total"])

        for batch in batches:
            for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                (kept_out if held_out else learned).update(_words(text))
                ends[held_out] += 1
                if len(learned) + len(kept_out) > COUNTED_WORDS:
                    yield rows(learned, True, ends[0])
                    yield rows(kept_out, False, ends[1])
                    learned, kept_out, ends = Counter(), Counter(), [0, 0]
        yield rows(learned, True, ends[0])
        yield rows(kept_out, False, ends[1])

    counted = docs.select("held_out", "text").mapInArrow(count, "word long, n long, total long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("total > 0")


class FrequentWords:
    """Scores of the frequent words, found by number; a process remembers the places of words it has seen."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, shift: float):
        self.index = pd.Index(words)
        # The last entry stands for rare words, which are scored elsewhere.
        self.scores = np.append(np.log10(counts + 0.5) - shift, 0)
        self.known = np.append(counts > 0, False)
        self.end = self.index.get_indexer([END])[0]
        self.places: dict[bytes, int] = {}

    def measure(self, words: list[bytes]) -> tuple[float, int, np.ndarray]:
        """(log10 score, known tokens, numbers of the rare words) of a text's words and its end."""
        try:
            at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        except KeyError:
            if len(self.places) > KNOWN_WORDS:
                self.places.clear()
            new = list({w for w in words if w not in self.places})
            self.places.update(zip(new, self.index.get_indexer(_numbers(new)).tolist()))
            at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        rare = np.flatnonzero(at < 0)
        numbers = _numbers(map(words.__getitem__, rare.tolist())) if len(rare) else rare
        at = np.append(at, self.end)
        return float(self.scores[at].sum()), int(np.count_nonzero(self.known[at])), numbers if self.end >= 0 else np.append(numbers, END)


@lru_cache(maxsize=1)
def _frequent(words: bytes, counts: bytes, shift: float) -> FrequentWords:
    return FrequentWords(np.frombuffer(words, np.int64), np.frombuffer(counts, np.int64), shift)


def measured(docs: DataFrame, definition: str, frequent: pa.Table, shift: float) -> DataFrame:
    """Subword ids of each text and what its frequent words say, with its rare words listed.

    ``shift`` is log10 of the smoothed number of training tokens.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((definition, *(frequent[c].to_numpy().astype(np.int64).tobytes() for c in ("word", "n")), shift))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = encoder(shared.value[0]), _frequent(*shared.value[1:])
        for batch in batches:
            rows, rare, times, ends = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
            for text in batch.column(2):
                words = _words(text)
                score, n_known, others = known.measure(words)
                distinct, n = np.unique(others, return_counts=True)
                rare.append(distinct)
                times.append(n)
                ends.append(ends[-1] + len(distinct))
                rows.append((own.encode(text.as_py()), len(words) + 1, n_known, score))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, kinds)]
            listed = pa.StructArray.from_arrays([pa.array(np.concatenate(rare)), pa.array(np.concatenate(times))], names=["word", "times"])
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "held_out", "ids", "n_tokens", "n_known", "base", "rare"])

    schema = "ids binary, n_tokens long, n_known long, base double, rare array<struct<word:long,times:long>>"
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "held_out", "text").mapInArrow(measure, f"doc_id {doc_id}, held_out boolean, {schema}")
    return found.withColumn("row", F.monotonically_increasing_id())


class Ranks:
    """Token ids by frequency in the training texts; one id after the vocabulary ends a text."""

    def __init__(self, texts: DataFrame, size: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + 1, dtype=np.int64)
            for batch in batches:
                for ids in batch.column(0):
                    total += np.bincount(np.frombuffer(ids.as_buffer(), np.uint32), minlength=size + 1)
                total[size] += len(batch)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

        found = texts.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(max(size, attention.BANDS[-1]) + 1, dtype=np.int64)
        counts[found["id"]] = found["n"]
        order = np.argsort(-counts, kind="stable")
        self.end = size
        self.rank = np.empty(len(order), dtype=np.int32)
        self.rank[order] = np.arange(len(order))
        self.counts = counts[order]
        self.shown = attention.shown_as(self.rank)

    def windows(self, ids: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
        own = np.append(np.frombuffer(ids, dtype=np.uint32), np.uint32(self.end))
        return attention.windows(self.rank.take(own), self.shown.take(own))


def share_of_windows(texts: Iterable[bytes | pa.Buffer], ranks: Ranks, turn: int, rounds: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows that are due in one round, in pools of bounded size; over all rounds each comes once."""
    waiting, size, passed = [], 0, 0
    for ids in texts:
        inputs, targets = ranks.windows(ids)
        due = slice((turn - passed) % rounds, None, rounds)
        passed += len(inputs)
        waiting.append((inputs[due], targets[due]))
        size += len(waiting[-1][0])
        if size >= SHUFFLED:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*waiting)))


def training_batches(pools: Iterable[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of each pool in random order, a batch at a time."""
    steps = 0
    for inputs, targets in pools:
        again = True
        while again:
            for chosen in np.array_split(rng.permutation(len(inputs)), -(-len(inputs) // attention.TRAINED_BATCH)):
                yield inputs[chosen], targets[chosen]
                steps += 1
            again = steps < LEAST_STEPS


def trained(texts: DataFrame, ranks: Ranks, rounds: int = ROUNDS) -> attention.Weights:
    """Weights fitted to the token ids of all training texts, one copy per task and round."""
    context = texts.sparkSession.sparkContext
    weights = attention.new_weights(ranks.counts)
    rare = attention.rare_chances(ranks.counts)

    for turn in range(rounds):
        shared = context.broadcast((ranks, weights, rare))

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranks, weights, rare = shared.value
            rng = np.random.default_rng(TaskContext.get().partitionId() * rounds + turn)
            pools = share_of_windows((ids.as_buffer() for batch in batches for ids in batch.column(0)), ranks, turn, rounds)
            first = next(pools, None)
            if first is not None:
                better = attention.train(weights, rare, training_batches(chain([first], pools), rng), RATES[min(turn, len(RATES) - 1)])
                flat = np.concatenate([better[name].ravel() for name in sorted(better)])
                parts = [flat[i : i + PART].tobytes() for i in range(0, len(flat), PART)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array(parts)], names=["part", "weights"])

        def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, tuple[np.ndarray, int]] = {}
            for batch in batches:
                for part, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                    total, n = sums.get(part, (0, 0))
                    sums[part] = total + np.frombuffer(own.as_buffer(), np.float32).astype(np.float64), n + 1
            means = [(total / n).astype(np.float32).tobytes() for total, n in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(means, pa.binary())], names=["part", "weights"])

        copies = texts.select("ids").mapInArrow(improve, "part long, weights binary")
        parts = dict(map(tuple, copies.repartition("part").mapInArrow(averaged, "part long, weights binary").collect()))
        if parts:
            flat, at = np.frombuffer(b"".join(parts[i] for i in sorted(parts)), np.float32), 0
            for name in sorted(weights):
                size = weights[name].size
                weights[name] = flat[at : at + size].reshape(weights[name].shape)
                at += size
    return weights


def scored(texts: DataFrame, ranks: Ranks, weights: attention.Weights) -> DataFrame:
    """Replace ``ids`` by ``score``, the model's log10 chance of the whole text and its end."""
    shared = texts.sparkSession.sparkContext.broadcast((ranks, weights, attention.rare_chances(ranks.counts)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks, weights, rare = shared.value
        tables = attention.token_tables(weights)
        for batch in batches:
            sums = np.zeros(len(batch))
            waiting, size = [], 0

            def flush() -> None:
                owners, inputs, targets = map(np.concatenate, zip(*waiting))
                for at in range(0, len(owners), attention.BATCH):
                    part = slice(at, at + attention.BATCH)
                    found, _ = attention.log_chances(weights, rare, inputs[part], targets[part], tables)
                    np.add.at(sums, owners[part], found.sum(axis=1, dtype=np.float64))

            for i, ids in enumerate(batch):
                inputs, targets = ranks.windows(ids)
                waiting.append((np.full(len(inputs), i), inputs, targets))
                size += len(inputs)
                if size >= 8 * attention.BATCH:
                    flush()
                    waiting, size = [], 0
            if waiting:
                flush()
            yield pd.Series(sums / np.log(10))

    return texts.withColumn("score", score("ids")).drop("ids")


def text_scores(docs: DataFrame, definition: str) -> DataFrame:
    """Per document of (doc_id, text): held_out, n_tokens, n_known, train_tokens, base_score and score.

    A document is held out if the CRC-32 of its doc_id is one more than a
    multiple of five; one without a doc_id is not.  ``base_score`` is the log10
    chance of its lower-cased words and its end under smoothed word counts, and
    ``score`` the one under the attention model.  A null text is empty, and an
    empty one has only its end.  All rows stay, repeated ones too.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "likelihood")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    given = docs.select("doc_id", held_out.alias("held_out"), "text")
    word_counts(given).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("total"), F.lit(0))).first()
    tokens, distinct, every = sums
    shift = float(np.log10(tokens + 0.5 * (distinct + 1)))
    often = F.col("total") * F.lit(FREQUENT_WORDS) >= F.lit(every)
    measured(given, definition, words.filter(often).select("word", "n").toArrow(), shift).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    learning = texts.filter("not held_out")
    ranks = Ranks(learning, len(encoder(definition).names))
    found = scored(texts.drop("rare"), ranks, trained(learning, ranks))
    rare = texts.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(words.filter(~often), "word")
    more = rare.groupBy("row").agg(
        F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - shift)).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known")
    )
    return found.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score",
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The log10 chance of every document, by word counts and by the attention model."""
    return text_scores(read_table(spark, root, "documents"), tokenizer_definition())
