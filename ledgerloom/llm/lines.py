"""Remove lines that a site repeats on much of its pages.

A line's frequency counts the distinct texts of one site that contain it, divided
by the site's distinct texts.  Menus, notices and licences stand on a large part
of a site and go; the same line on a site where it is rare stays.

The lines of a text that a site has in many slightly different copies are
frequent too, but they are what these pages are about.  So frequencies are taken
twice, and the second time without texts that consist mostly of frequent lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import workspace
from ledgerloom.sources.tables import read_table

#: A line goes if more than this share of its site's distinct texts have it,
#: one in twenty.  Sentences written for one page hardly ever recur in another,
#: so this is far above chance, and low enough for notices that only one section
#: or one kind of page carries.
BOILERPLATE_SHARE = 0.05
#: and at least this many texts, as a line of a single text is no repetition.
LEAST_PAGES = 2


def line_key(line: Column) -> Column:
    """A number for a line, without regard to blanks around it."""
    return F.xxhash64(F.trim(line))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written and read back: a table's size tells Spark whether sending it to every task is cheaper than moving texts."""
    folder = workspace(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def distinct_texts(pages: DataFrame) -> DataFrame:
    """(site, text, lines): each text of a site once, as a number, with the keys and word counts of its distinct lines."""
    lines = F.array_distinct(F.filter(F.transform(F.split("text", "\n", -1), lambda line: F.trim(line)), lambda line: line != ""))
    measured = F.transform(lines, lambda line: F.struct(line_key(line).alias("key"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    texts = pages.select("site", F.xxhash64("text").alias("text"), measured.alias("lines"))
    return texts.filter(F.size("lines") > 0).dropDuplicates(["site", "text"])


def frequent(texts: DataFrame, share: float, least: int) -> DataFrame:
    """Per site, ``frequent``: the keys of lines on at least ``least`` and more than ``share`` of its texts.

    The list is at most as long as a text's mean number of lines divided by ``share``.
    """
    counts = texts.select("site", F.explode("lines.key").alias("key")).groupBy("site", "key").count().filter(F.col("count") >= least)
    totals = texts.groupBy("site").agg(F.count("*").alias("texts"))
    common = counts.join(totals, "site").filter(F.col("count") > share * F.col("texts"))
    return common.groupBy("site").agg(F.collect_list("key").alias("frequent"))


def boilerplate(pages: DataFrame, share: float = BOILERPLATE_SHARE, least: int = LEAST_PAGES) -> DataFrame:
    """Per site, ``frequent``: the keys of its boilerplate lines."""
    texts = stored(distinct_texts(pages), "page-lines")
    words = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + line["words"])
    found = F.filter("lines", lambda line: F.array_contains("frequent", line["key"]))
    marked = texts.join(stored(frequent(texts, share, least), "frequent-lines"), "site").select("site", "lines", found.alias("found"))
    own = marked.filter(2 * words("found") <= words("lines")).select("site", F.col("found").alias("lines"))
    return frequent(own, share, least)


def without_boilerplate(docs: DataFrame, site: str = "source", share: float = BOILERPLATE_SHARE, least: int = LEAST_PAGES) -> DataFrame:
    """Documents with boilerplate lines cut from ``text`` and their number in ``n_removed``.

    Blank lines and all other columns stay, and so does every row.  A text of
    nothing but boilerplate stays whole, so that it can still be told from
    others, and a null text stays null.  Rows without a site are left as they are.
    """
    pages = docs.select(F.col(site).alias("site"), "text").filter(F.col(site).isNotNull())
    lists = stored(boilerplate(pages, share, least), "boilerplate").toDF("__site", "__lines")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line: ~F.array_contains("__lines", line_key(line)))
    joined = docs.join(lists, docs[site] == lists["__site"], "left")
    marked = joined.withColumn("__kept", F.when(F.col("__lines").isNotNull() & F.col("text").isNotNull(), kept))
    cut = F.exists("__kept", lambda line: F.trim(line) != "")
    return marked.withColumns({
        "n_removed": F.when(cut, F.size(lines) - F.size("__kept")).otherwise(0),
        "text": F.when(cut, F.array_join("__kept", "\n")).otherwise(F.col("text")),
    }).drop("__site", "__lines", "__kept")


def remove_site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a twentieth of its documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return without_boilerplate(docs).select("doc_id", "text", "n_removed")
