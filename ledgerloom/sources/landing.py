"""The landing zone: raw tab-separated feed files held as one row per line.

Columns bind by position, never by header name.  Line 1 of every file is a
header and is skipped whatever it says; one trailing carriage return is
removed; an empty line gives no row; each field is parsed strictly, so a bad
field becomes NULL and the row's other fields stay.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import blank_to_null, parse_field, strip_one_cr
from ..schemas import FEED_KEY, FEEDS
from .lake import folders

LINE_KEY = ["feed", "run_date", "file_name", "line_no"]


def feed_day_lines(lines: DataFrame, feed: str, run_date: dt.date | None = None) -> DataFrame:
    """The physical lines of one feed (and day), each once: copies of a line
    (same feed, day, file and line number) count once."""
    rows = lines.where(F.col("feed") == feed)
    if run_date is not None:
        rows = rows.where(F.col("run_date") == F.lit(run_date))
    return rows.dropDuplicates(LINE_KEY)


def _text() -> Column:
    return strip_one_cr(F.col("line"))


def _fields(text: Column) -> Column:
    return F.split(text, "\t", -1)


def _field(fields: Column, i: int) -> Column:
    return blank_to_null(F.try_element_at(fields, F.lit(i + 1)))


def parse_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Typed feed rows from one feed's landing lines, with ``run_date`` last."""
    schema = FEEDS[feed][1]
    data = lines.where(F.col("line_no") != 1).select("run_date", _text().alias("_text")).where(
        F.col("_text") != ""
    )
    fields = _fields(F.col("_text"))
    return data.select(
        *[
            parse_field(_field(fields, i), f.dataType.simpleString()).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
        "run_date",
    )


def _bad_value(feed: str, fields: Column) -> Column:
    """True when the feed's key field is empty or a non-empty field fails its type."""
    schema = FEEDS[feed][1]
    key_at = schema.fieldNames().index(FEED_KEY[feed])
    checks = [_field(fields, key_at).isNull()]
    for i, f in enumerate(schema.fields):
        kind = f.dataType.simpleString()
        if kind == "string":
            continue
        raw = _field(fields, i)
        checks.append(raw.isNotNull() & parse_field(raw, kind).isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def classify_lines(lines: DataFrame) -> DataFrame:
    """Verdict per landing line: header, blank, bad_count, bad_value or ok.

    Keeps the line's text for quarantining.  ``n_fields`` is the number of
    tab-separated fields, 0 for a blank line.  A line's text and fields are
    computed once, and only its own feed's checks run on it.
    """
    split = lines.dropDuplicates(LINE_KEY).select(*LINE_KEY, "line", _text().alias("_text")).select(
        "*", _fields(F.col("_text")).alias("_fields")
    )
    fields = F.col("_fields")
    expected = F.lit(None).cast("int")
    bad_value = F.lit(None).cast("boolean")
    for feed, (_, schema) in FEEDS.items():
        expected = F.when(F.col("feed") == feed, F.lit(len(schema.fields))).otherwise(expected)
        bad_value = F.when(F.col("feed") == feed, _bad_value(feed, fields)).otherwise(bad_value)
    text = F.col("_text")
    n_fields = F.when(text == "", 0).otherwise(F.size(fields))
    verdict = (
        F.when(F.col("line_no") == 1, "header")
        .when(text == "", "blank")
        .when(expected.isNull() | (n_fields != expected), "bad_count")
        .when(bad_value, "bad_value")
        .otherwise("ok")
    )
    return split.select(*LINE_KEY, verdict.alias("verdict"), n_fields.cast("int").alias("n_fields"), "line")


def _raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line after each file's first one, whole: only a line feed ends a line.

    A task reads a part of a file in order, so the first row of the part that
    starts at byte 0 is the file's first line, also if it is blank.
    """
    def after_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = [-1, -1]
        for batch in batches:
            if len(batch):
                parts = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
                new = (np.vstack([previous, parts[:-1]]) != parts).any(axis=1)
                previous = parts[-1]
                yield batch.select(["line"]).filter(pa.array(~new | (parts[:, 1] > 0)))

    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), *place)
    return lines.mapInArrow(after_first, "line string")


def read_feed_files(spark: SparkSession, landing_root: str, feed: str, run_date: dt.date,
                    strict: bool = False) -> DataFrame:
    """Typed rows of one feed-day's files in folder ``<landing_root>/<feed>/<yyyy-MM-dd>/``.

    Each file's first line is its header and is skipped; the others are parsed
    exactly as landing lines.  A missing folder is an empty day, or an error
    when ``strict``.
    """
    path = f"{landing_root.rstrip('/')}/{feed}/{run_date.isoformat()}"
    if not strict and not folders(spark, path, committed=False):
        return spark.createDataFrame([], T.StructType([*FEEDS[feed][1].fields, T.StructField("run_date", T.DateType())]))
    lines = _raw_lines(spark, path).select("line", F.lit(run_date).alias("run_date"), F.lit(2).alias("line_no"))
    return parse_feed_lines(lines, feed)


def waiting_dates(spark: SparkSession, landing_root: str) -> list[dt.date]:
    """The dates that have a folder for any feed, in ascending order; other folders are left alone."""
    found = {f.rpartition("/")[2] for feed in FEEDS for f in folders(spark, f"{landing_root.rstrip('/')}/{feed}/*-*-*", committed=False)}
    return sorted(day for day in map(_as_date, found) if day)


def _as_date(name: str) -> dt.date | None:
    """The date that a folder is named for; other folders, such as unfinished uploads, have none."""
    try:
        return dt.date.fromisoformat(name) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", name) else None
    except ValueError:
        return None


def read_code_file(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """A small code table from a delimited text file with a header line.

    Fields bind by position; the app-name table uses two spaces as separator.
    """
    fields = F.split(_text(), re.escape(sep), -1)
    return _raw_lines(spark, path).where(F.col("line") != "").select(
        *[parse_field(_field(fields, i), f.dataType.simpleString()).alias(f.name) for i, f in enumerate(schema.fields)]
    )
