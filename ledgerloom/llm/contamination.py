"""Find benchmark items inside documents, however long the documents are.

Items are partitioned by size.  A small item is searched by all its shingles
and a larger one by its MinHash sketch: the shingles that are smallest under
each of several hash functions.  A document that holds four fifths of an item
holds each of these with the same chance, whatever else it contains, so missing
all of them is next to impossible.  Exact shingle containment then decides.

Sketches and documents meet in a Spark join, so the benchmark may be of any
size.  A bitmap of fixed size first drops the shingles that no sketch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructType

from ledgerloom.llm.words import BLANKS_AND_MARKS, mix, shingles, word_hashes
from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
#: Items of up to so many shingles are searched by all of them.
SMALL_ITEM = 16
#: Hash functions for larger items, more for each doubling of their size.
SKETCH = 24
#: Bitmaps have two to this power bits (8 MB).
BITMAP_BITS = 26


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the words, without ASCII punctuation."""
    return word_hashes(text, BLANKS_AND_MARKS)


def sketch(item: np.ndarray) -> np.ndarray:
    """The shingles by which an item is searched."""
    if len(item) <= SMALL_ITEM:
        return item
    functions = SKETCH + int(np.log2(len(item) / SMALL_ITEM))
    salts = mix(np.arange(1, functions + 1, dtype=np.uint64))
    return np.unique([item[np.argmin(mix(item ^ salt))] for salt in salts])


@F.pandas_udf(StructType().add("width", IntegerType()).add("entries", ArrayType(LongType())))
def item_sketch(texts: pd.Series) -> pd.DataFrame:
    """Words per shingle, five or all that the item has, and the sketch."""
    words = [words_of(text) for text in texts]
    return pd.DataFrame({
        "width": [min(SHINGLE_WORDS, len(w)) for w in words],
        "entries": [sketch(np.unique(shingles(w, SHINGLE_WORDS))).view(np.int64) for w in words],
    })


class Bitmap:
    """Says of 64-bit values whether they can be among given ones, with one bit for each value's leading bits."""

    def __init__(self, values: DataFrame):
        """``values`` has a long column ``value``; the bitmap has the same size for any number of them."""
        slot = f"shiftrightunsigned(value, {64 - BITMAP_BITS})"
        bits = values.select(F.expr(f"{slot} div 64").alias("at"), F.expr(f"shiftleft(1L, cast({slot} % 64 as int))").alias("bit"))
        table = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
        bitmap[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
        self.shared = values.sparkSession.sparkContext.broadcast(bitmap)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        slots = values >> np.uint64(64 - BITMAP_BITS)
        return self.shared.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def possible_entries(sketches: Bitmap, widths: list[int]) -> Column:
    """The shingles of ``text``, of each width, that can be in a sketch."""
    def search(text: str | None) -> np.ndarray:
        words = words_of(text)
        own = np.concatenate([shingles(words, width) for width in widths])
        return np.unique(own[sketches.may_hold(own)]).view(np.int64)

    @F.pandas_udf(ArrayType(LongType()))
    def entries(texts: pd.Series) -> pd.Series:
        return pd.Series([search(text) for text in texts], dtype=object)

    # A filter on the result would otherwise search every text twice.
    return entries.asNondeterministic()("text")


@F.pandas_udf(DoubleType())
def containment(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """The share of an item's distinct shingles that a text holds.

    Pairs of one text follow each other, so its shingles are made once.
    """
    last, words, sets = None, None, {}
    for texts, items in pairs:
        shares = []
        for text, item in zip(texts, items):
            if text != last:
                last, words, sets = text, words_of(text), {}
            wanted = words_of(item)
            width = min(SHINGLE_WORDS, len(wanted))
            if width not in sets:
                sets[width] = np.unique(shingles(words, width))
            shares.append(float(np.isin(np.unique(shingles(wanted, width)), sets[width]).mean()))
        yield pd.Series(shares, dtype=float)


def contained(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs (text_key, item_key, text, item) whose text holds that share of the item, with the share as ``containment``."""
    # A filter on the result would otherwise compare every pair twice, in two processes for each task.
    share = containment.asNondeterministic()("text", "item").alias("containment")
    return pairs.select("text_key", "item_key", share).filter(F.col("containment") >= least)


def text_key(text: str = "text") -> Column:
    return F.md5(F.col(text).cast("binary"))


def leaked_texts(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """The distinct texts that contain benchmark items, as (text_key, item_key, containment).

    Keys are those of :func:`text_key`.  ``docs`` and ``benchmark`` need only a
    ``text``; copies count once.  An item of fewer than five words is contained
    where all its words stand in a row.  Null texts and those without a word
    contain nothing and are contained in nothing.  The result is written to the
    shared folder, so it is worked out once and joined by its real size.
    """
    spark = docs.sparkSession
    items = benchmark.filter("text is not null").select(text_key().alias("item_key"), F.col("text").alias("item")).dropDuplicates(["item_key"])
    folder = workspace(spark, "benchmark-sketches")
    items.withColumn("sketch", item_sketch("item")).select("item_key", "item", "sketch.*").filter("width > 0").write.parquet(folder)
    items = spark.read.parquet(folder)
    entries = items.select("item_key", F.explode("entries").alias("entry"))
    widths = sorted(row.width for row in items.select("width").distinct().collect())

    folder = workspace(spark, "benchmark-candidates")
    near = docs.filter("text is not null").select("text", text_key().alias("text_key"))
    near = near.withColumn("entries", possible_entries(Bitmap(entries.select(F.col("entry").alias("value"))), widths or [SHINGLE_WORDS]))
    near.filter(F.size("entries") > 0).write.parquet(folder)
    near = spark.read.parquet(folder)

    pairs = near.select("text_key", F.explode("entries").alias("entry")).join(entries, "entry").select("text_key", "item_key").distinct()
    texts = near.select("text_key", "text").dropDuplicates(["text_key"])
    both = pairs.join(items.select("item_key", "item"), "item_key").join(texts, "text_key")
    folder = workspace(spark, "benchmark-leaks")
    contained(both, least).write.parquet(folder)
    return spark.read.parquet(folder)


def possibly_leaked(leaked: DataFrame) -> Column:
    """Whether ``text`` can be among the leaked ones, so that few clean documents need to meet them in a join."""
    keys = Bitmap(leaked.select(F.xxhash64("text_key").alias("value")))

    @F.pandas_udf(BooleanType())
    def possible(values: pd.Series) -> pd.Series:
        return pd.Series(keys.may_hold(values.to_numpy().view(np.uint64)))

    return possible(F.xxhash64(text_key()))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """Documents that contain no benchmark item, with all their columns; null and empty texts stay."""
    leaked = leaked_texts(docs, benchmark, least)
    possible = possibly_leaked(leaked)
    leaked = leaked.select(F.col("text_key").alias("__leaked")).distinct()
    return docs.filter(~possible).union(docs.filter(possible).join(leaked, text_key() == F.col("__leaked"), "left_anti"))


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """(doc_id, item_id, containment) of every document and each benchmark item that it contains.

    Repeated documents give repeated rows, repeated items don't; null ids are kept.
    """
    found = leaked_texts(docs, benchmark, least)
    ids = benchmark.select("item_id", text_key().alias("item_key")).distinct()
    rows = docs.filter(possibly_leaked(found)).select("doc_id", text_key().alias("text_key"))
    return rows.join(found.join(ids, "item_key"), "text_key").select("doc_id", "item_id", "containment")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds four fifths or more."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
