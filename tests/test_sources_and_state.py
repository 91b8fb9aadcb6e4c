"""Landing files, code files and the keyed Parquet state table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql.utils import AnalysisException
from ledgerloom.schemas import CODES
from ledgerloom.sources.landing import parse_feed_lines, read_code_file, read_feed_files, waiting_dates

# Made-up feed file: a header with other names, a bad integer, a bad time,
# a short line, a long line with an extra field, a blank line and a CRLF line.
USERS_FILE = (
    "userid\tbirth\tlevel\tsex\tchanged\n"
    "7\t2000-12-31\t1\t1\t2030-01-29 09:15:00.250\n"
    "8x\t1990-01-01\t2\t2\t2030-01-29 25:61:00.000\n"
    "9\t1980-05-05\n"
    "10\t1970-01-01\t3\t2\t2030-01-29T10:00:00Z\textra\n"
    "\n"
    "11\t1960-06-06\t1\t9\t2030-01-29 11:00:00\r\n"
)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_feed_files_parse_like_landing_lines(spark):
    root = tempfile.mkdtemp(prefix="landing-files-")
    day = dt.date(2030, 1, 29)
    _write(f"{root}/users/{day}", "part-00000.csv", USERS_FILE)
    got = sorted((tuple(r) for r in read_feed_files(spark, root, "users", day).collect()), key=repr)
    lines = [Row(feed="users", run_date=day, file_name="f", line_no=i + 1, line=t)
             for i, t in enumerate(USERS_FILE.split("\n")[:-1])]
    want = sorted((tuple(r) for r in parse_feed_lines(spark.createDataFrame(lines), "users").collect()), key=repr)
    assert got == want
    assert len(got) == 5


def test_only_the_first_line_of_each_file_is_a_header(spark):
    root, day = tempfile.mkdtemp(prefix="landing-files-"), dt.date(2030, 1, 29)
    row = "{}\tAB-{}\tGIVEN\t1000\t2030-01-29 09:15:00.250\n"
    # Made-up files: a blank header, a control character in a code, only a header, nothing at all, and many lines.
    texts = ["\n" + row.format(1, 1) + row.format(2, "x\x01y\"z"), "h\n" + row.format(3, 3), "h\n", "", "\n\n" + row.format(4, 4)]
    texts.append("h\n" + "".join(row.format(i, i) for i in range(10, 20010)))
    for i, text in enumerate(texts):
        _write(f"{root}/promotions/{day}", f"file-{i}.tsv", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = {r.user_id: r.voucher_code for r in read_feed_files(spark, root, "promotions", day).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {1: "AB-1", 2: "AB-x\x01y\"z", 3: "AB-3", 4: "AB-4"} | {i: f"AB-{i}" for i in range(10, 20010)}


def test_code_file_with_a_blank_first_line(spark):
    root = tempfile.mkdtemp(prefix="codes-")
    _write(root, "genders.txt", "\n1\tMale\n2\tFe\x01male\n")
    schema = CODES["gender_codes"]
    assert sorted(map(tuple, read_code_file(spark, f"{root}/genders.txt", schema).collect())) == [(1, "Male"), (2, "Fe\x01male")]


def test_folders_that_are_no_dates_are_left_alone(spark):
    root = tempfile.mkdtemp(prefix="landing-files-")
    for name in ("2030-01-30", "2030-01-30-tmp", "2030-02-31", "2030-01-29"):
        _write(f"{root}/users/{name}", "f", "h\n")
    assert waiting_dates(spark, root) == [dt.date(2030, 1, 29), dt.date(2030, 1, 30)]


def test_missing_feed_folder(spark):
    root = tempfile.mkdtemp(prefix="landing-files-")
    assert read_feed_files(spark, root, "transactions", dt.date(2030, 1, 1)).count() == 0
    with pytest.raises(AnalysisException):
        read_feed_files(spark, root, "transactions", dt.date(2030, 1, 1), strict=True).count()


def test_code_file_with_two_space_separator(spark):
    from pyspark.sql import types as T

    root = tempfile.mkdtemp(prefix="codes-")
    _write(root, "appid.csv", "appid  appname\n10  Mobile Topup\n11  Market Place\n")
    schema = T.StructType([T.StructField("app_id", T.IntegerType()), T.StructField("app_name", T.StringType())])
    rows = {r.app_id: r.app_name for r in read_code_file(spark, f"{root}/appid.csv", schema, sep="  ").collect()}
    assert rows == {10: "Mobile Topup", 11: "Market Place"}


def test_last_field_keeps_no_second_carriage_return(spark):
    from pyspark.sql import functions as F

    from ledgerloom.functions.parsing import parse_field

    row = spark.createDataFrame([("12\r", "2030-01-01\n", "2030-01-01 01:02:03\r")], "a string, b string, c string")
    fields = [parse_field(F.col("a"), "int"), parse_field(F.col("b"), "date"), parse_field(F.col("c"), "timestamp")]
    assert tuple(row.select(*fields).first()) == (None, None, None)


def test_whole_lake_jobs_read_days_after_the_known_range(spark, small_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerloom.plans.backfill import _in_range

    days = spark.createDataFrame([(dt.date(2030, 1, 1),), (dt.date(2031, 5, 1),)], "run_date date")
    assert _in_range(days, None, None).count() == 2
    assert _in_range(days, None, dt.date(2030, 12, 31)).count() == 1
