"""Landing: parsing against reference SQL, line verdicts, partition replacement, run_day."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row

from ledgerloom.plans import landing
from ledgerloom.sources.landing import classify_lines, parse_feed_lines

from .conftest import assert_same

CASES = [
    (landing.run_day, landing.RUN_DAY_SQL),
    (landing.validate_landing_lines, landing.VALIDATE_LANDING_LINES_SQL),
    (landing.land_users_day, landing.LAND_USERS_DAY_SQL),
    (landing.land_transactions_day, landing.LAND_TRANSACTIONS_DAY_SQL),
    (landing.land_promotions_day, landing.LAND_PROMOTIONS_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def _lines(spark, feed, texts, run_date=dt.date(2030, 1, 29)):
    rows = [Row(feed=feed, run_date=run_date, file_name="part-0.csv", line_no=i + 1, line=t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows)


def test_transaction_fields_parse_strictly(spark):
    # Made-up landing lines exercising malformed values.
    lines = _lines(spark, "transactions", [
        "any\theader\tnames",
        "T1\t1\t42\t2030-01-29 09:15:00.250\t10\t3\t1,250,000\t30\r",
        "T2\tx\t4x2\t2030-02-30 25:61:00.000\t10\t3\t99999999999\t31",
        "T3\t1\t42\t2030-01-29T09:15:00Z",
        "",
        "\r",
        " T4 \t1\t42\t2030-01-29 09:15:00.5\t10\t3\t-5\t30\textra",
    ])
    got = {r.transaction_id: r for r in parse_feed_lines(lines, "transactions").collect()}
    assert set(got) == {"T1", "T2", "T3", " T4 "}
    assert got["T1"].amount is None and got["T1"].channel_id == 30
    assert got["T1"].transaction_at == dt.datetime(2030, 1, 29, 9, 15, 0, 250000)
    assert got["T2"].status is None and got["T2"].user_id is None and got["T2"].transaction_at is None
    assert got["T2"].amount is None
    assert got["T3"].transaction_at == dt.datetime(2030, 1, 29, 9, 15) and got["T3"].app_id is None
    assert got[" T4 "].amount == -5


def test_line_verdicts(spark):
    lines = _lines(spark, "users", [
        "userId\tbirthdate\tlevel\tgender\ttime",
        "1\t2000-01-01\t1\t1\t2030-01-29 09:00:00.000",
        "",
        "1\t2000-01-01\t1",
        "\t2000-01-01\t1\t1\t2030-01-29 09:00:00.000",
        "1\t2000-13-01\t1\t1\t2030-01-29 09:00:00.000",
    ])
    verdicts = [(r.line_no, r.verdict, r.n_fields) for r in classify_lines(lines).orderBy("line_no").collect()]
    assert verdicts == [(1, "header", 5), (2, "ok", 5), (3, "blank", 0), (4, "bad_count", 3),
                        (5, "bad_value", 5), (6, "bad_value", 5)]


def test_run_day_twice_changes_nothing(spark, small_dir):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    state_root = tempfile.mkdtemp(prefix="state-")
    first = {r.table_name: r for r in landing.run_day(spark, small_dir, lake_root=lake_root,
                                                       state_root=state_root).collect()}
    assert set(first) == {"demographic", "activity", "promotion"}
    assert all(r.changed_keys > 0 for r in first.values())
    second = {r.table_name: r for r in landing.run_day(spark, small_dir, lake_root=lake_root,
                                                        state_root=state_root).collect()}
    assert all(r.changed_keys == 0 for r in second.values())
    assert all(second[n].total_keys == first[n].total_keys for n in first)


VALIDATE_COUNTS_SQL = """
SELECT feed, count(*) FILTER (WHERE line_no = 1) AS headers FROM landing_lines GROUP BY feed
"""


def test_validation_counts_headers_and_quarantine(spark, sf_dir, duck):
    folder = tempfile.mkdtemp(prefix="validated-") + "/lines"
    got = landing.validate_landing_lines(spark, sf_dir, quarantine=folder)
    headers = {r.feed: r["count"] for r in got.where("verdict = 'header'").groupBy("feed").count().collect()}
    assert headers == {feed: n for feed, n in duck.execute(VALIDATE_COUNTS_SQL).fetchall()}
    bad = spark.read.parquet(folder).where("verdict IN ('bad_count', 'bad_value')")
    assert bad.count() == got.where("verdict IN ('bad_count', 'bad_value')").count() > 0
    assert bad.where("line IS NULL").count() == 0
