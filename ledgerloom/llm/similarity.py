"""Group documents whose word shingles overlap beyond a Jaccard similarity.

The join finds every pair at or over the threshold.  It runs in two steps.

First, documents that could be similar meet by signatures.  A document's
shingles are cut into parts by hash.  Two similar documents differ in fewer
shingles than there are parts, so at least one part is the same in both.  All
documents with one such part form a star around the smallest of them, and stars
that overlap are joined in one place as long as they are small.

Then signature trees join the documents of each star.  A tree's leaves are
documents and its nodes hold the OR of their shingle bitmaps and the range of
their sizes.  Two trees are traversed together, and a pair of nodes is left out
as soon as the largest overlap that their bitmaps and sizes allow is too small,
or if all documents below are linked already.  Stars of any size are joined in
blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.words import mix, shingle_set
from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table

#: Documents joined by one tree.
BLOCK = 256
CLASS_GROWTH = 1.2
#: Sets are cut into at most so many times the parts in which similar ones may differ.
MOST_PARTS = 1.6
FANOUT = 4
#: Texts whose signatures a task holds at once.
SIGNED = 256
#: Small stars share tasks of about so many documents.
SMALL_TASK = 64
#: Nodes of this level, with 16 documents each, are compared document by document.
COMPARED_LEVEL = 2
#: Rows of four numbers, about 50 MB.
BROADCAST_ROWS = 1_000_000


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set, equal for equal sets; 0 for the empty set."""
    if not len(shingles):
        return 0
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


class SizeClass(NamedTuple):
    """How sets are cut whose larger one has at least ``low`` shingles.

    Parts of fewer than ``least`` shingles are thin; ``spare`` of them are allowed for.
    """

    low: int
    parts: int
    least: int
    spare: int


@lru_cache
def size_classes(percent: int, largest: int) -> list[SizeClass]:
    """The classes of all set sizes up to the largest, in order.

    Unrelated texts with a common line may share a part that holds one shingle
    of that line and no other, but hardly one with several.  So parts are as
    large as they can be while enough of them hold several shingles.
    """
    out, low = [], 1
    while low <= largest:
        high = max(low, math.ceil(low * CLASS_GROWTH) - 1)
        # Similar sets differ by at most this share of the sum of their sizes.
        needed = 2 * high * (100 - percent) // (100 + percent) + 1
        out.append(next(c for c in (_with_spare(low, needed, least) for least in (3, 2, 1)) if c))
        low = high + 1
    return out


def _with_spare(low: int, needed: int, least: int) -> SizeClass | None:
    """Add parts until the thin ones are allowed for; None if that takes too many."""
    parts = needed
    while needed > 1:
        load = low / parts
        thin = parts * math.exp(-load) * sum(load**i / math.factorial(i) for i in range(least))
        # Sets with too many empty parts all meet, so these must be very rare; those with too many thin ones only add a few signatures.
        spare = math.ceil(thin + (4.5 if least == 1 else 1) * math.sqrt(thin)) + (2 if least == 1 else 1)
        if parts >= needed + spare:
            break
        parts = needed + spare
        if least > 1 and parts > MOST_PARTS * needed:
            return None
        if least == 1:
            break
    return SizeClass(low, parts, least, parts - needed)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set, at least one of which it shares with every similar set.

    It has one set of parts for each size class in which the larger of two
    similar sets may fall.  Thin parts don't count as shared, except between
    sets that both have more of them than their class allows for.
    """
    n = len(shingles)
    if not n:
        return shingles
    out = []
    classes = size_classes(percent, 1 << (n * 100 // percent + 1).bit_length())
    mixed = mix(shingles)
    for number, (low, parts, least, spare) in enumerate(classes):
        above = classes[number + 1].low if number + 1 < len(classes) else math.inf
        if above <= n or low * percent > n * 100:
            continue
        part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sums = np.add.reduceat(mixed, starts)
        salt = np.uint64(number << 32)
        full = np.diff(np.append(starts, n)) >= least
        own = mix(sums ^ mix(part[starts] + salt))
        out.append(own[full])
        if parts - np.count_nonzero(full) > spare:
            out.append(mix(own[~full]))
        if parts - len(starts) > spare:
            out.append(mix(np.array([salt + np.uint64(parts)])))
    return np.concatenate(out)


def _rows(names: tuple[str, str], keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(nodes.astype(np.int64))], names=names)


def signed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(key, node) of every signature and fingerprint of the texts in the first column.

    A text has hundreds of signatures, so those of few texts are held at once.
    """
    seen = set()
    for batch in batches:
        for at in range(0, len(batch), SIGNED):
            keys, nodes = [np.zeros(0, np.uint64)], []
            for text in batch.column(0).slice(at, SIGNED):
                own = shingle_set(text.as_py(), words)
                node = fingerprint(own)
                if node not in seen:
                    seen.add(node)
                    keys.append(signatures(own, percent))
                    nodes.append((node, len(keys[-1])))
            counts = np.array(nodes, dtype=np.int64).reshape(-1, 2)
            yield _rows(("key", "node"), np.concatenate(keys), np.repeat(counts[:, 0], counts[:, 1]))


def met(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(hub, node) of set fingerprints that share a signature, the smallest of them being the hub.

    All sets with one signature meet at one hub.  Rows arrive sorted and are
    read as a stream, so a signature that very many sets share takes no memory.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hub = None, None
        for batch in batches:
            keys, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            first = np.flatnonzero(np.append(keys[0] != key, keys[1:] != keys[:-1]))
            hubs = np.append(hub if key is not None else 0, nodes[first])[np.searchsorted(first, np.arange(len(keys)), side="right")]
            key, hub = keys[-1], hubs[-1]
            pairs = np.unique(np.stack([hubs, nodes], axis=1)[hubs != nodes], axis=0)
            yield _rows(("hub", "node"), pairs[:, 0], pairs[:, 1])

    rows = texts.select("text").mapInArrow(lambda batches: signed(batches, words, percent), "key long, node long").repartition("key").sortWithinPartitions("key", "node")
    return rows.mapInArrow(joined, "hub long, node long").distinct()


class SignatureTree:
    """Nodes over sets in a given order, from single sets up to one root.

    A shingle that two or more of the sets have gets a bit of its own, so the
    common bits of two sets are their exact overlap.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        rows = np.repeat(np.arange(len(sets)), sizes)
        _, own, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        bits = np.cumsum(counts > 1) - 1
        shared = counts[own] > 1
        packed = np.zeros((len(sets), 8 * (1 + (int(bits[-1]) + 1) // 64)), dtype=np.uint8)
        at = bits[own[shared]]
        np.bitwise_or.at(packed, (rows[shared], at >> 3), (1 << (at & 7)).astype(np.uint8))
        self.levels = [(packed.view(np.uint64), sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high = self.levels[-1]
            cuts = np.arange(0, len(maps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def may_link(self, level: int, i: int, j: int, percent: int) -> bool:
        """Whether some set below node i could be similar to one below node j."""
        maps, low, high = self.levels[level]
        if high[i] * 100 < low[j] * percent or high[j] * 100 < low[i] * percent:
            return False
        most = int(np.bitwise_count(maps[i] & maps[j]).sum())
        return most * (100 + percent) >= percent * int(low[i] + low[j])

    def links(self, left: slice, right: slice, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of similar sets between two short ranges."""
        maps, sizes, _ = self.levels[0]
        common = np.stack([np.bitwise_count(row & maps[right]).sum(1) for row in maps[left]]).astype(np.int64)
        total = sizes[left][:, None] + sizes[right][None, :]
        a, b = np.nonzero(100 * common >= percent * (total - common))
        return a + left.start, b + right.start


def linked(sets: list[np.ndarray], percent: int, groups: list[int]) -> list[int]:
    """For each set the number of its group, after all links between the sets.

    Sets with equal numbers in ``groups`` count as linked from the start.
    """
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
    tree = SignatureTree([sets[i] for i in order])
    group = np.array([groups[i] for i in order])
    top = len(tree.levels) - 1
    waiting = [(top, 0, 0)]
    while waiting:
        level, i, j = waiting.pop()
        width = FANOUT**level
        left, right = slice(i * width, (i + 1) * width), slice(j * width, (j + 1) * width)
        first = group[left.start]
        if (group[left] == first).all() and (group[right] == first).all() or not tree.may_link(level, i, j, percent):
            continue
        if level > COMPARED_LEVEL:
            below = len(tree.levels[level - 1][0])
            children = lambda node: range(node * FANOUT, min((node + 1) * FANOUT, below))
            waiting += [(level - 1, a, b) for a in children(i) for b in children(j) if a <= b]
            continue
        for a, b in zip(*tree.links(left, right, percent)):
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
    out = [0] * len(sets)
    for place, i in enumerate(order):
        out[i] = int(group[place])
    return out


def tree_links(blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each block, enough to connect all that are linked.

    ``blocks`` has rows (task, block, node, known, text); rows with equal
    ``known`` are linked already.
    """
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby("block", sort=False):
            own = own.drop_duplicates("node")
            sets = [shingle_set(text, words) for text in own["text"]]
            if len(sets) < 2:
                continue
            first: dict[int, int] = {}
            for node, known, group in zip(own["node"], own["known"], linked(sets, percent, list(own["known"]))):
                out.append((node, first.setdefault(group, node)))
        return pd.DataFrame([pair for pair in out if pair[0] != pair[1]], columns=["a", "b"])

    return blocks.groupBy("task").applyInPandas(join, "a long, b long")


def row_key() -> Column:
    """A number for a row, as doc_id may be null or repeated with another text."""
    return F.xxhash64("doc_id", "text").alias("row")


def verified(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root) of every set that is linked to another one."""
    spark = docs.sparkSession
    pairs = met(docs, words, percent).checkpoint()
    # All that meet directly or by others are joined in one place, if they are few, so that each text is sent there once.
    meeting = components(pairs.toDF("a", "b")).checkpoint()
    few = meeting.join(meeting.groupBy("root").count().filter(F.col("count") <= BLOCK), "root").select(F.col("root").alias("hub"), "node").checkpoint()
    spread = pairs.join(few, "node", "left_anti").select("hub", "node")
    stars = few.union(spread).union(spread.select("hub", "hub").distinct())
    blocks = F.ceil(F.col("count") / BLOCK).alias("blocks")
    sizes = stars.groupBy("hub").count().select("hub", blocks)
    part = F.pmod(F.xxhash64("node", "hub"), "blocks").alias("part")
    places = stars.join(sizes, "hub").groupBy("node").agg(F.collect_list(F.struct("hub", "blocks", part)).alias("places"))
    one = sets.groupBy(F.col("fingerprint").alias("node")).agg(F.min("row").alias("row"))
    chosen = places.join(one, "node").checkpoint()
    nodes = chosen.count()
    # Up to a counted size, sending the chosen numbers to every task spares moving all texts.
    if nodes <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    folder = workspace(spark, "similar")
    docs.select(row_key(), "text").join(chosen, "row").select("node", "places", "text").write.parquet(folder)
    found = spark.read.parquet(folder)
    if found.count() > nodes:  # Some chosen rows are repeated.
        found = found.dropDuplicates(["node"])
    found = found.select("node", "text", F.explode("places").alias("p")).select("node", "text", "p.*")
    tasks = 1 + pairs.count() // SMALL_TASK

    # Every block of a large star is joined together with the star's first block.
    where = F.when(F.col("part") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("part"))
    placed = found.withColumn("place", F.explode(where)).withColumn("block", F.xxhash64("hub", "place"))
    task = F.when(F.col("blocks") > 1, F.col("block")).otherwise(F.pmod("block", F.lit(tasks)))
    # Blocks are dealt anew in each star, so documents that share several stars meet many others.
    links = tree_links(placed.select(task.alias("task"), "block", "node", F.col("node").alias("known"), "text"), words, percent).checkpoint()
    roots = components(links)

    # What a large star's biggest component leaves over still has to meet all its other blocks.
    large = found.filter("blocks > 1").join(roots, "node", "left").withColumn("known", F.coalesce("root", "node")).drop("root")
    counts = large.groupBy("hub", "known").count()
    biggest = counts.groupBy("hub").agg(
        F.max_by("known", F.struct("count", "known")).alias("biggest"), (F.sum("count") - F.max("count")).alias("others")
    )
    biggest = biggest.filter("others > 0").select("hub", "biggest", F.ceil(F.col("others") / BLOCK).alias("rests")).checkpoint()
    if biggest.isEmpty():
        return roots
    left = large.join(biggest, "hub")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rest = left.filter("known <> biggest").withColumn("r", F.pmod(F.xxhash64("node", F.lit(1)), "rests")).withColumn("p", every("blocks"))
    whole = left.withColumn("r", every("rests")).withColumn("p", F.col("part"))
    meeting = rest.unionByName(whole).withColumn("task", F.xxhash64("hub", "r", "p"))
    more = tree_links(meeting.select("task", F.col("task").alias("block"), "node", "known", "text"), words, percent)
    return components(links.union(more))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document of (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when their distinct shingles of so many words have
    a Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest doc_id that links lead to.  Null, empty and blank texts have no
    shingle and are linked with nothing.  All rows stay, repeated ones too.
    """
    @F.pandas_udf("n_shingles long, fingerprint long")
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = (shingle_set(text, words) for text in texts)
        return pd.DataFrame([(len(s), fingerprint(s)) for s in found], columns=["n_shingles", "fingerprint"])

    folder = workspace(docs.sparkSession, "shingles")
    docs.select("doc_id", row_key(), measured("text").alias("m")).select("doc_id", "row", "m.*").write.parquet(folder)
    sets = docs.sparkSession.read.parquet(folder)
    full = sets.filter("n_shingles > 0")
    roots = verified(docs, full, words, percent).toDF("fingerprint", "root")
    grouped = full.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(least, "root").select("doc_id", "n_shingles", "component_id").union(alone)


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct four-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), words=4, percent=85)
