"""Compare how the sources of each language use words.

Every (lang, source) group is measured against the other sources of its
language, and against the language as a whole, by the share that each common
term takes.  All numbers are exact integers, so a result does not depend on how
the rows are dealt to tasks.

A group's most telling terms rank by a value that grows with the term's count in
the group and falls with its count in the language; ties go to the earlier term.
A term that k others beat or equal in all three respects can't be among the first k.  So
every task keeps only its dominance skyband, the terms with fewer than k such
others, the skybands are merged, and just what is left is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table

LEAST_DOCUMENTS = 10
TELLING_TERMS = 10
#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 1 << 20
#: Long texts are split into words in parts of about so many bytes.
PART_BYTES = 1 << 22
#: Rows that are reduced to a skyband, or compared between sources, at once.
SKYBAND_ROWS = 1 << 18
COMPARED_ROWS = 100_000
#: Shares of a term held at once while sources are compared.
COMPARED_SHARES = 1 << 22

#: Terms are runs of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    folded = text.translate(_TERM_BYTES)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + PART_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def counted_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents), summed within each task but not between tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in groups.items():
                columns = [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(n.keys(), pa.binary())]
                columns += [pa.array(n.values(), pa.int64()), pa.array(map(documents.__getitem__, n), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                n, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                own: set[bytes] = set()
                for terms in terms_of(text.as_buffer().to_pybytes()):
                    n.update(terms)
                    own.update(terms)
                documents.update(own)
            if sum(len(n) for n, _ in groups.values()) > COUNTED_TERMS:
                yield from rows()
                groups = {}
        yield from rows()

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term binary, n long, documents long")
    return counted.withColumn("term", F.col("term").cast("string"))


def share(count: str, total: str) -> Column:
    """A term's smoothed share of a total, in billionths; ``terms`` is the number of common terms."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * 1000000000) div cast({total} + 2 * terms as decimal(20, 0))")


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """The rows of each (lang, source) that fewer than k others of it dominate.

    A row dominates another if its ``n`` is no lower, its ``lang_n`` no higher
    and its ``term`` earlier.
    """
    lang, source = (rows[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
    place = np.empty(len(rows), dtype=np.int64)
    place[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
    n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    # In this order, every row comes after those that dominate it.
    order = np.lexsort((place, lang_n, -n, group))
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    kept = []
    for own in np.split(order, cuts):
        band = own[:0]
        for start in range(0, len(own), 512):
            block = own[start : start + 512]
            beaten = _dominated(block, band, lang_n, place).sum(1)
            block, beaten = block[beaten < k], beaten[beaten < k]
            beaten = beaten + np.tril(_dominated(block, block, lang_n, place), -1).sum(1)
            band = np.append(band, block[beaten < k])
        kept.append(band)
    return rows.take(np.concatenate(kept))


def _dominated(rows: np.ndarray, by: np.ndarray, lang_n: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (lang_n[by] <= lang_n[rows][:, None]) & (place[by] < place[rows][:, None])


def telling_terms(rows: DataFrame, k: int) -> DataFrame:
    """A skyband of each (lang, source) of the rows (lang, source, term, n, lang_n)."""
    names = ["lang", "source", "term", "n", "lang_n"]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) > SKYBAND_ROWS:
                waiting = skyband(pa.Table.from_batches(waiting), k).to_batches()
                if sum(map(len, waiting)) > SKYBAND_ROWS // 2:
                    yield from waiting
                    waiting = []
        if sum(map(len, waiting)):
            yield from skyband(pa.Table.from_batches(waiting), k).to_batches()

    schema = "lang string, source string, term string, n long, lang_n long"
    parts = rows.select(names).mapInArrow(reduce, schema)
    return parts.groupBy("lang", "source").applyInArrow(lambda own: skyband(own, k), schema)


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language.

    ``shares`` has (lang, source, term, p) and ``groups`` (lang, source, p), the
    share of a term that the source lacks.  Terms are dealt into parts, and each
    part meets all sources of its language.
    """
    parts = 1 + shares.count() // COMPARED_ROWS
    names = ["lang", "source", "item", "value"]

    def compare(sources: pa.Table, rows: pa.Table) -> pa.Table:
        known = sources["source"].to_pylist()
        number = {source: i for i, source in enumerate(known)}
        absent = sources["p"].to_numpy()
        at = np.array([number[s] for s in rows["source"].to_pylist()], dtype=np.int64)
        term = rows["term"].combine_chunks().dictionary_encode()
        column, p = term.indices.to_numpy(), rows["p"].to_numpy()
        order = np.argsort(column, kind="stable")
        sums = np.zeros((len(known), len(known)), dtype=np.int64)
        width = max(1, COMPARED_SHARES // max(1, len(known)))
        for start in range(0, len(term.dictionary), width):
            end = min(start + width, len(term.dictionary))
            own = order[slice(*np.searchsorted(column[order], [start, end]))]
            held = np.repeat(absent[:, None], end - start, axis=1)
            held[at[own], column[own] - start] = p[own]
            for i in range(len(known) - 1):
                gap, both = held[i] - held[i + 1 :], held[i] + held[i + 1 :]
                sums[i, i + 1 :] += (gap * gap // both).sum(1)
        first, second = np.triu_indices(len(known), 1)
        names_of = pa.array(known, pa.string())
        lang = sources["lang"][0].as_py() if len(known) else ""
        return pa.table([pa.repeat(lang, len(first)), names_of.take(pa.array(first)), names_of.take(pa.array(second)), pa.array(sums[first, second])], names=names)

    everywhere = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    dealt = shares.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    met = everywhere.groupBy("lang", "part").cogroup(dealt.groupBy("lang", "part"))
    sums = met.applyInArrow(compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return sums.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("e"), "value").select("lang", "e.*", "value")


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, k: int = TELLING_TERMS) -> DataFrame:
    """How each source differs: rows (lang, source, part, item, value, rank).

    ``docs`` has lang, source and text; null ones count as ''.  Only terms in at
    least so many documents of their language count.  Where ``part`` is
    'pair', ``item`` is another source of the language and ``value`` their
    distance, summed over all terms; it is 0 where the language has no common
    term.  Where it is 'term', ``item`` is one of the k terms that the group
    prefers most over its whole language.  Ranks start at 1 with the greatest
    value; ties go to the item that is earlier as UTF-8.  Repeated rows count as
    often as they occur, an empty table gives no row, and a language's only
    source has no pairs.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "divergence")
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = counted_terms(texts).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    same = Window.partitionBy("lang", "term")
    in_lang = counts.select(
        "lang", "source", "term", "n", F.sum("n").over(same).alias("lang_n"), F.sum("documents").over(same).alias("documents"),
        (F.col("source") == F.min("source").over(same)).alias("leads"),
    )
    in_lang.filter(F.col("documents") >= least_documents).drop("documents").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    own = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = terms.filter("leads").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = texts.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(whole, "lang", "left")
    groups.fillna(0, ["total", "terms", "lang_total"]).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    shares = terms.join(groups, ["lang", "source"]).withColumn("p", share("n", "total")).withColumn("q", share("lang_n", "lang_total"))
    absent = groups.select("lang", "source", F.when(F.col("terms") > 0, share("0", "total")).otherwise(1).alias("p"))
    pairs = source_distances(shares.select("lang", "source", "term", "p"), absent)
    preferred = telling_terms(shares.filter("p > q"), k).join(groups, ["lang", "source"])
    preferred = preferred.withColumn("p", share("n", "total")).withColumn("q", share("lang_n", "lang_total"))
    preferred = preferred.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").union(ranked(preferred, "term").filter(F.col("rank") <= k))


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and each source's ten most telling terms."""
    return divergence(read_table(spark, root, "documents"))
