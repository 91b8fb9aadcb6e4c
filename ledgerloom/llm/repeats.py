"""Remove every passage that also stands elsewhere in the corpus, byte by byte.

A byte goes if a string of 200 bytes that covers it starts at another place too,
in the same document or in any other.  Suffix arrays find these strings.  To
keep them small and apart, each string is assigned to its anchor, the short
byte run with the smallest hash inside it, so equal strings have equal anchors.
Anchors that occur once rule their strings out, and equal stretches of text
around an anchor count as copies.  Where the stretches differ, they are dealt
into shards by anchor.  Each shard sorts its suffixes and
compares neighbours; an anchor with too many stretches for one shard is spread
over several, and every two of them are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.suffixes import repeated_starts, sorted_strings, starts_found_in
from ledgerloom.llm.words import BYTE_VALUES, mix, prefix_sums, span_hashes
from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table

REPEATED_BYTES = 200
ANCHOR_BYTES = 50
#: Long texts are read in segments of so many bytes.
SEGMENT = 1 << 20
#: Stretches of one anchor, or of several rare ones, that share a suffix array.
SHARD = 512
COMBINED_ANCHORS = 1 << 19


def anchors(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first start, last start) of each run of strings with one anchor.

    The runs cover every start of a string of ``length`` bytes exactly once.
    """
    found = []
    reach = length - anchor + 1
    for begin in range(0, len(data) - length + 1, SEGMENT):
        part = data[begin : begin + SEGMENT + length - 1]
        at = np.arange(len(part) - anchor + 1)
        hashes = span_hashes(prefix_sums(BYTE_VALUES[part]), at, at + anchor)
        # The place in the low bits makes the first of equal hashes the smallest.
        keys = np.full(-(-len(at) // reach) * reach + reach, ~np.uint64(0))
        keys[: len(at)] = (hashes & ~np.uint64(2 * SEGMENT - 1)) | at.astype(np.uint64)
        blocks = keys.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(part) - length + 1
        least = np.minimum(back[:starts], ahead[reach - 1 : reach - 1 + starts]) & np.uint64(2 * SEGMENT - 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], starts) - 1
        found.append((hashes[least[first].astype(np.int64)], first + begin, last + begin))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def as_bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", dtype=np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def repeated_anchors(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(text_id, first, last) of the runs whose anchor occurs more than once in the corpus.

    A task reports anchors that it meets twice at once and sends on one row for
    each anchor, so even one that most documents have stays small.
    """
    names = ["route", "text_id", "span"]
    batch_of = lambda *values: pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64, copy=False)) for v in values], names=names)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def combined() -> pa.RecordBatch:
            keys, texts, spans = map(np.concatenate, zip(*waiting))
            order = np.argsort(keys, kind="stable")
            keys, texts, spans = keys[order], texts[order], spans[order]
            new = np.append(True, keys[1:] != keys[:-1])
            alone = new & np.append(new[1:], True)
            # Known repeats go anywhere, marked by the sign; only the others need to meet.
            sure = ~alone
            routes = np.concatenate([keys[new], mix(texts[sure].astype(np.uint64) + spans[sure].astype(np.uint64)).astype(np.int64)])
            return batch_of(routes, np.concatenate([texts[new], texts[sure]]), np.concatenate([spans[new], -1 - spans[sure]]))

        for batch in batches:
            for number, text in zip(*batch.columns):
                data = as_bytes(text)
                if len(data) < length:
                    continue
                keys, first, last = anchors(data, length, anchor)
                waiting.append((keys.astype(np.int64), np.full(len(keys), number.as_py()), first << 8 | last - first))
                size += len(keys)
                if size >= COMBINED_ANCHORS:
                    yield combined()
                    waiting, size = [], 0
        if waiting:
            yield combined()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches]
        if not parts:
            return
        keys, texts, spans = map(np.concatenate, zip(*parts))
        sure = spans < 0
        order = np.flatnonzero(~sure)
        order = order[np.argsort(keys[order], kind="stable")]
        again = np.append(False, keys[order][1:] == keys[order][:-1])[: len(order)]
        again |= np.append(again[1:], False)[: len(order)]
        use = np.concatenate([np.flatnonzero(sure), order[again]])
        yield batch_of(keys[use], texts[use], np.where(sure[use], -1 - spans[use], spans[use]))

    rows = texts.select("text_id", "text").mapInArrow(listed, "route long, text_id long, span long")
    return rows.repartition("route").mapInArrow(kept, "route long, text_id long, span long").select("text_id", "span")


def stretches(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(text_id, first, last, anchor, stretch) of every listed run; ``stretch`` is the hash of its bytes."""
    names = ["text_id", "first", "last", "anchor", "stretch"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)] * 5]
            for number, text, spans in zip(*batch.columns):
                data = as_bytes(text)
                keys, first, last = anchors(data, length, anchor)
                known = np.isin(first << 8 | last - first, spans.values.to_numpy())
                keys, first, last = keys[known], first[known], last[known]
                whole = span_hashes(prefix_sums(BYTE_VALUES[data]), first, last + length)
                found.append([np.full(len(first), number.as_py()), first, last, keys.astype(np.int64), whole.astype(np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    return texts.select("text_id", "text", "spans").mapInArrow(listed, ", ".join(f"{name} long" for name in names))


def with_bytes(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """(stretch, anchor, copies, bytes) of the chosen runs, read from their texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(*batch.columns):
                data = as_bytes(text)
                for run in runs.as_py():
                    rows.append((run["stretch"], run["anchor"], run["copies"], data[run["first"] : run["last"] + length].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["stretch", "anchor", "copies", "bytes"])

    runs = chosen.groupBy("text_id").agg(F.collect_list(F.struct("stretch", "anchor", "copies", "first", "last")).alias("runs"))
    return texts.select("text_id", "text").join(runs, "text_id").select("text", "runs").mapInArrow(cut, "stretch long, anchor long, copies long, bytes binary")


def repeated_in(shards: DataFrame, length: int) -> DataFrame:
    """(stretch, starts) with a byte for each start, 1 where its string also stands elsewhere.

    ``shards`` has (task, side, stretch, bytes, copies).  A task with one side
    is a shard of its own; in one with two, each side is searched in the other.
    """
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["side"] == side] for side in (0, 1)]
        if len(sides[1]):
            strings = [list(side["bytes"]) for side in sides]
            if not len(sides[0]):
                return pd.DataFrame(columns=["stretch", "starts"])
            found = [flags for own, other in (strings, strings[::-1]) for flags in starts_found_in(own, sorted_strings(other, length), length)]
        else:
            found = [flags | (copies > 1) for flags, copies in zip(repeated_starts(list(sides[0]["bytes"]), length), sides[0]["copies"])]
        names = [*sides[0]["stretch"], *sides[1]["stretch"]]
        return pd.DataFrame([(name, flags.tobytes()) for name, flags in zip(names, found) if flags.any()], columns=["stretch", "starts"])

    return shards.groupBy("task").applyInPandas(compared, "stretch long, starts binary")


def shards_of(distinct: DataFrame) -> DataFrame:
    """Deal distinct stretches into shards, and pairs of shards where one anchor has several."""
    several = distinct.groupBy("anchor").count().filter(F.col("count") > SHARD)
    placed = distinct.join(several.select("anchor", F.ceil(F.col("count") / SHARD).alias("parts")), "anchor", "left")
    part = F.pmod(F.xxhash64("stretch"), "parts")
    placed = placed.withColumn("part", part).withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    tasks = 1 + distinct.count() // SHARD
    low, high = F.least("part", "other"), F.greatest("part", "other")
    task = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(tasks))).otherwise(F.xxhash64("anchor", low, high))
    return placed.select(task.alias("task"), F.coalesce((F.col("part") > F.col("other")).cast("int"), F.lit(0)).alias("side"), "stretch", "bytes", "copies")


def without_repeats(docs: DataFrame, length: int = REPEATED_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Add to documents ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` holds the UTF-8 bytes of ``text`` that no repeated string of
    ``length`` bytes covers; ``n_spans`` counts the runs removed.  All copies of
    a passage go, the first one too.  Texts shorter than ``length`` are kept
    whole, and a null text is empty.  All rows and other columns stay.
    """
    spark = docs.sparkSession
    # Other columns get names of their own meanwhile, so that none clashes with those used here.
    kept = {c: "text" if c == "text" else f"given_{i}" for i, c in enumerate(docs.columns) if c not in ("kept", "n_bytes", "n_removed", "n_spans")}
    given = docs.select(*[docs[c].alias(name) for c, name in kept.items()], F.xxhash64("text").alias("text_id"))
    folder = workspace(spark, "repeats")
    # Each text is searched once, however many documents share it; copies of a whole text go whole.
    once = given.groupBy("text_id").agg(F.first("text").alias("text"), F.count("*").alias("documents"))
    once.filter(F.octet_length("text") >= length).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    runs = repeated_anchors(texts, length, anchor).groupBy("text_id").agg(F.collect_set("span").alias("spans"))
    stretches(texts.join(runs, "text_id"), length, anchor).write.parquet(f"{folder}/runs")
    pieces = spark.read.parquet(f"{folder}/runs")

    # Where all stretches of an anchor are equal, each is a copy; only differing ones need their bytes compared.
    # Written first, so that the join may split the rows of a very common anchor.
    pieces.groupBy("anchor").agg((F.min("stretch") != F.max("stretch")).alias("differ")).write.parquet(f"{folder}/kinds")
    known = pieces.join(spark.read.parquet(f"{folder}/kinds"), "anchor")
    distinct = known.filter("differ").groupBy("stretch").agg(F.min(F.struct("text_id", "first", "last", "anchor")).alias("run"), F.count("*").alias("copies"))
    with_bytes(texts, distinct.select("stretch", "copies", "run.*"), length).write.parquet(f"{folder}/stretches")
    found = repeated_in(shards_of(spark.read.parquet(f"{folder}/stretches")), length)
    copied = known.filter("not differ").select("text_id", "first", "last", F.lit(None).cast("binary").alias("starts")).distinct()
    places = pieces.select("text_id", "first", "last", "stretch").distinct().join(found, "stretch")
    whole = texts.filter("documents > 1").select("text_id", F.lit(0).cast("long"), (F.octet_length("text") - length).cast("long"), F.lit(None).cast("binary"))
    places = places.select("text_id", "first", "last", "starts").union(copied).union(whole)
    marks = places.groupBy("text_id").agg(F.collect_list(F.struct("first", "last", "starts")).alias("marks"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, marks):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            for mark in own if own is not None else ():
                if mark["starts"] is None:
                    change[mark["first"]] += 1
                    change[mark["last"] + length] -= 1
                else:
                    starts = mark["first"] + np.flatnonzero(np.frombuffer(mark["starts"], dtype=bool))
                    change[starts] += 1
                    change[starts + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            out.append((data[~gone].tobytes(), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    marked = given.join(marks, "text_id", "left").withColumn("cut", cut("text", "marks"))
    return marked.select(*[F.col(name).alias(c) for c, name in kept.items()], F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.*")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many repeated ones were removed in how many runs, and a digest of the rest."""
    out = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
