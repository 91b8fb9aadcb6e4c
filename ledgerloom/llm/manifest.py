"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Rows are the leaves of one tree for each source, and the roots of these trees are
the leaves of a last one.  Up to three neighbouring digests are hashed into one.  The manifest is content-addressed: a record
holds a node's digest and its children's digests, and nothing else is needed to
find a row from the root down.

Proofs are read from the root.  A row's rank, written in base three, says which
child to follow at each node, and the children not followed are collected.
Rows whose ranks start with the same digits go down as one until they part, so
a node is looked up once, however many rows lie below.  Each path is then
reversed, as a proof is folded from the leaf up.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table

#: Children of a node.
RUN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(**changed: Column) -> Column:
    """The digest of a document's fields, each marked with its length; some may be replaced."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``at``, each row's place from 0 in the given order, and write the result to a new folder.

    Rows are sorted in ranges, so that no task sees them all; only one row for
    each range is summed up in one place.
    """
    spark = rows.sparkSession
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    sorted_rows = spark.read.parquet(folder)
    sizes = sorted_rows.groupBy("range").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select("range", (before - F.col("first")).alias("shift"))
    return sorted_rows.join(F.broadcast(shifts), "range").withColumn("at", F.col("at") + F.col("shift")).drop("range", "shift")


class Trees(NamedTuple):
    """Records (height, digest, children) in a folder, their greatest height, and each tree's root."""

    folder: str
    height: int
    roots: DataFrame

    def records(self, height: int) -> DataFrame:
        """The store's records of one height; equal ones are the same record."""
        return self.roots.sparkSession.read.parquet(f"{self.folder}/height={height}").select("digest", "children").dropDuplicates(["digest"])


def build(leaves: DataFrame, folder: str) -> Trees:
    """Hash trees level by level until each has one node.

    ``leaves`` has (tree, rank, n, digest, entry): ranks run from 0 to n - 1 in
    each tree, and ``entry`` is kept beside the leaf's digest.
    """
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("n")).first()[0] or 0
    height, level = 0, leaves
    roots = leaves.filter("n = 1").select("tree", "digest", F.lit(0).alias("height"))
    nothing = F.lit(None).cast(leaves.schema["entry"].dataType).alias("entry")
    while largest > 1:
        height, largest = height + 1, -(-largest // RUN)
        runs = level.filter("n > 1").groupBy("tree", F.expr(f"rank div {RUN}").alias("rank"), F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("place"), "digest", "entry"))).alias("children"))
        runs.withColumn("digest", digest(F.array_join("children.digest", ""))).write.parquet(f"{folder}/height={height}")
        level = spark.read.parquet(f"{folder}/height={height}").withColumn("entry", nothing)
        roots = roots.union(level.filter("n = 1").select("tree", "digest", F.lit(height)))
    return Trees(folder, height, roots)


def opened(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """Go from every node to each of its children, with the other children added to the path."""
    others = lambda start, size: F.array_join(F.slice("children.digest", start, size), "")
    below = nodes.join(records, "digest").select("*", F.posexplode("children").alias("digit", "child"))
    segment = F.struct(others(F.lit(1), F.col("digit")).alias("before"), others(F.col("digit") + 2, F.lit(RUN)).alias("after"))
    return below.select(F.col("child.digest").alias("digest"), F.col("child.entry").alias("entry"), "subroot", F.concat("path", F.array(segment)).alias("path"))


def proofs(docs: DataFrame, offered: Column) -> DataFrame:
    """Per document: doc_id, leaf, offered, subroot, root, and ``path``, from the leaf to the root.

    Each source's documents are sorted by doc_id and the sources by name, nulls
    first; repeated rows are leaves of their own.  ``offered`` is an expression
    over the document, returned beside its leaf, as for a digest to be checked.
    Each part of ``path`` has the digests ``before`` and ``after`` the row's own
    node in its run, empty where there are none.  A null in any field is told
    apart from an empty one.  An empty table has no proofs.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "manifest")
    docs.select("source", "doc_id", row_digest().alias("digest"), offered.alias("offered")).write.parquet(f"{folder}/rows")
    rows = numbered(spark.read.parquet(f"{folder}/rows"), ["source", "doc_id", "digest"], f"{folder}/sorted")
    sizes = rows.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("n")).withColumnRenamed("source", "of")
    leaves = rows.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("at") - F.col("tree")).alias("rank"), "n", "digest", F.struct("doc_id", "offered").alias("entry")
    )
    sources = build(leaves, f"{folder}/sources")
    tops = numbered(sources.roots, ["tree"], f"{folder}/subroots")
    count = tops.count()
    top = build(tops.select(F.lit(0).alias("tree"), F.col("at").alias("rank"), F.lit(count).alias("n"), "digest", F.lit(None).cast("int").alias("entry")), f"{folder}/top")

    # From the root to the sources' roots.
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = top.roots.select("digest", F.lit(None).cast("string").alias("subroot"), no_path.alias("path"))
    found = root
    for height in range(top.height, 0, -1):
        found = opened(found, top.records(height)).drop("entry")
    heights = sources.roots.select("digest", "height").dropDuplicates(["digest"])
    found.withColumn("subroot", F.col("digest")).join(heights, "digest").write.parquet(f"{folder}/found")

    # From there to the documents; lower trees join on the way.
    starts = spark.read.parquet(f"{folder}/found")
    at_height = lambda h: starts.filter(F.col("height") == h).select("digest", "subroot", "path")
    entry = leaves.filter("n = 1").select("digest", "entry").dropDuplicates(["digest"])
    alone = at_height(0).join(entry, "digest").select("digest", "entry", "subroot", "path")
    down = at_height(sources.height) if sources.height else None
    for height in range(sources.height, 0, -1):
        down = opened(down, sources.records(height))
        if height > 1:
            down = down.drop("entry").union(at_height(height - 1))
    reached = alone if down is None else down.union(alone)
    whole = root.select(F.col("digest").alias("root"))
    return reached.crossJoin(F.broadcast(whole)).select(
        "entry.doc_id", F.col("digest").alias("leaf"), "entry.offered", "subroot", "root", F.reverse("path").alias("path")
    )


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda own, run: digest(run["before"], own, run["after"]))


def check_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the manifest, after deleting line breaks from the text of about half of them."""
    docs = read_table(spark, root, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = proofs(docs, row_digest(text=text)).withColumn("folded_root", folded("offered", "path"))
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
