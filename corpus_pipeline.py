"""Turn a table of raw documents into clean, distinct, tokenized training text.

Each stage works on all that the stage before it kept.  :func:`run` writes every
stage's result as Parquet and reads it back, so a lost executor costs at most
one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import tokenizer_definition, with_tokens
from ledgerloom.llm.contamination import without_leaks
from ledgerloom.llm.lines import without_boilerplate
from ledgerloom.llm.quality import good_documents
from ledgerloom.llm.similarity import similar_groups
from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop junk and abusive documents; null and empty texts stay."""
    return good_documents(docs, read_table(spark, root, "labels")).select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that a source repeats on much of its documents; every document stays."""
    return without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Repeated rows are copies too.  Texts without a word are no copies of
    each other, and rows without a doc_id stay unless a group has another.
    """
    groups = similar_groups(docs, words=5, percent=80)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__first")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["__first"]), "left_semi")
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, root, "benchmark")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text and decode it again, as (doc_id, lang, source, n_tokens, ids, decoded)."""
    encoded = with_tokens(docs, tokenizer_definition())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"), "tokens.*")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = workspace(spark, f"stage-{number}")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
