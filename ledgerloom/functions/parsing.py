"""Strict text-to-value parsers for landing files, as Column expressions.

Each returns NULL for an empty or unparsable field instead of failing the
row, so one bad field never drops its row's other fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# yyyy-MM-dd, a space or 'T', HH:mm:ss, up to three fraction digits, optional 'Z'.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,3})?Z?\z"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def blank_to_null(text: Column) -> Column:
    return F.when(text == "", None).otherwise(text)


def parse_integer(text: Column, kind: str) -> Column:
    """Decimal digits with an optional minus, within the width of ``kind`` (int or bigint)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_timestamp(text: Column) -> Column:
    """A UTC instant from the landing format; impossible dates and times give NULL.

    One pattern test gates the value; its parts are then split out and built
    into an instant in UTC, whatever the session's time zone.
    """
    normal = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    parts = F.split(normal, "[-: .]")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i + 1))

    seconds = F.concat(part(5), F.lit("."), F.coalesce(part(6), F.lit("0"))).try_cast("decimal(9,6)")
    stamp = F.try_make_timestamp(
        part(0).try_cast("int"), part(1).try_cast("int"), part(2).try_cast("int"),
        part(3).try_cast("int"), part(4).try_cast("int"), seconds, F.lit("UTC"),
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN) & (part(5).try_cast("int") < 60), stamp)


def parse_field(text: Column, kind: str) -> Column:
    """Parse one field of a landing line into a value of Spark type name ``kind``."""
    if kind in ("int", "bigint"):
        return parse_integer(text, kind)
    if kind == "date":
        return parse_date(text)
    if kind == "timestamp":
        return parse_timestamp(text)
    if kind == "string":
        return text
    raise ValueError(f"no parser for {kind}")
