"""Hand-worked cases for the merge rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators import activity, demographic, promotion
from ledgerloom.schemas import ACTIVITY, DEMOGRAPHIC, PROMOTION

D = dt.date
TS = dt.datetime


def _campaigns(spark):
    deadline = TS(2030, 3, 1)
    return spark.createDataFrame(
        [(1, 1, deadline, 0), (2, 2, deadline, 864000), (3, 2, deadline, None)],
        "campaign_id int, campaign_type int, expires_at timestamp, lifetime_seconds int",
    )


def test_voucher_valid_date_rules(spark):
    events = [
        ("v1", "USED", 2, TS(2030, 3, 5, 8, 0, 0, 250000), TS(2030, 3, 5, 8, 0, 0, 250000)),
        ("v2", "GIVEN", 1, TS(2030, 2, 1, 8), TS(2030, 3, 1)),
        ("v3", "GIVEN", 2, TS(2030, 2, 1, 8, 0, 0, 900000), TS(2030, 2, 11, 8)),
        ("v4", "GIVEN", 2, TS(2030, 2, 25), TS(2030, 3, 1)),
        ("v5", "GIVEN", 2, TS(2030, 2, 19), TS(2030, 3, 1)),
        ("v6", None, 2, TS(2030, 2, 1), TS(2030, 2, 11)),
        ("v7", "GIVEN", 3, TS(2030, 2, 1), None),
    ]
    rows = [(1, code, status, campaign, at, D(2030, 2, 1)) for code, status, campaign, at, _ in events]
    rows.append((1, "v8", "GIVEN", 9, TS(2030, 2, 1), D(2030, 2, 1)))
    df = spark.createDataFrame(rows, "user_id bigint, voucher_code string, status string, campaign_id int, "
                                     "event_at timestamp, run_date date")
    got = {r.voucher_code: r.valid_at for r in promotion.voucher_valid_date(df, _campaigns(spark)).collect()}
    assert got == {code: want for code, _, _, _, want in events}


def _vouchers(spark, rows):
    return spark.createDataFrame(rows, PROMOTION)


def test_voucher_day_and_merge_rules(spark):
    day = D(2030, 2, 1)
    events = spark.createDataFrame(
        [
            (1, "a", "GIVEN", 2, TS(2030, 2, 1, 8), day), (1, "a", "USED", 2, TS(2030, 2, 1, 9), day),
            (1, "b", "USED", 2, TS(2030, 2, 1, 8), day), (1, "b", "GIVEN", 2, TS(2030, 2, 1, 9), day),
            (1, "c", "USED", 2, TS(2030, 2, 1, 9), day), (1, "d", "GIVEN", 2, TS(2030, 2, 1, 9), day),
            (1, "e", "GIVEN", 2, TS(2030, 2, 1, 9), day), (1, "f", "GIVEN", 2, TS(2030, 2, 1, 9), day),
        ],
        "user_id bigint, voucher_code string, status string, campaign_id int, event_at timestamp, run_date date",
    )
    today = promotion.day_vouchers(events, _campaigns(spark), day)
    assert {r.voucher_code: r.status for r in today.collect()}["b"] == "GIVEN"
    stored = _vouchers(spark, [
        ("c", TS(2030, 2, 5), 2, 1, "GIVEN"),
        ("d", TS(2030, 2, 5), 2, 1, "GIVEN"),
        ("e", TS(2030, 2, 5), 2, 1, "USED"),
        ("f", None, 2, 1, "USED"),
    ])
    changed = {r.voucher_code: (r.status, r.valid_at) for r in promotion.voucher_changes(stored, today).collect()}
    assert changed == {
        "a": ("USED", TS(2030, 2, 1, 9)),
        "b": ("GIVEN", TS(2030, 2, 11, 9)),
        "c": ("USED", TS(2030, 2, 1, 9)),
        "f": ("GIVEN", TS(2030, 2, 11, 9)),
    }


def _tx(spark, rows):
    return spark.createDataFrame(
        rows,
        "transaction_id string, status int, user_id bigint, transaction_at timestamp, app_id int, "
        "transaction_type int, amount int, channel_id int, run_date date",
    )


def _types(spark):
    return spark.createDataFrame(
        [(1, "Fund In"), (2, "Fund Out"), (3, "Payment"), (4, "Gift"), (5, "Transfer")],
        "transaction_type int, type_name string",
    )


def test_activity_runs_in_sequence(spark):
    """One user through runs on days 3, 5, 1 (late), 7, 7 again and 7 corrected."""
    runs = [
        (D(2030, 1, 3), [("t1", 1, TS(2030, 1, 3, 9), 11, 5, 31)]),
        (D(2030, 1, 5), [("t2", 1, TS(2030, 1, 5, 9), 10, 3, 30), ("t3", 1, TS(2030, 1, 5, 10), 11, 5, 31),
                         ("t4", -1, TS(2030, 1, 5, 11), 12, 3, 32)]),
        (D(2030, 1, 1), [("t5", 1, TS(2030, 1, 1, 9), 13, 3, 33)]),
        (D(2030, 1, 7), [("t6", 1, TS(2030, 1, 7, 9), 10, 1, 34)]),
        (D(2030, 1, 7), [("t6", 1, TS(2030, 1, 7, 9), 10, 1, 34)]),
        (D(2030, 1, 7), [("t7", 1, TS(2030, 1, 7, 9), 10, 5, 34)]),
    ]
    expected = [
        (D(2030, 1, 3), None, D(2030, 1, 3), None, 5, None, [], [11]),
        (D(2030, 1, 3), D(2030, 1, 5), D(2030, 1, 5), D(2030, 1, 5), 5, 10, [30], [10, 11]),
        (D(2030, 1, 1), D(2030, 1, 1), D(2030, 1, 5), D(2030, 1, 5), 5, 10, [30, 33], [10, 11, 13]),
        (D(2030, 1, 1), D(2030, 1, 1), D(2030, 1, 7), D(2030, 1, 5), 1, 10, [30, 33], [10, 11, 13]),
        (D(2030, 1, 1), D(2030, 1, 1), D(2030, 1, 7), D(2030, 1, 5), 1, 10, [30, 33], [10, 11, 13]),
        (D(2030, 1, 1), D(2030, 1, 1), D(2030, 1, 7), D(2030, 1, 5), 5, 10, [30, 33], [10, 11, 13]),
    ]
    state = spark.createDataFrame([], ACTIVITY)
    writes = []
    for (day, txs), want in zip(runs, expected):
        rows = [(tid, st, 1, at, app, typ, 100, ch, day) for tid, st, at, app, typ, ch in txs]
        q = activity.qualifying_transactions(_tx(spark, rows), _types(spark))
        changes = activity.activity_changes(state, activity.day_summary(q, day)).collect()
        writes.append(len(changes))
        if changes:
            state = spark.createDataFrame(changes, ACTIVITY)
        assert tuple(state.first())[1:] == want
    assert writes == [1, 1, 1, 1, 0, 1]


def test_last_payment_app_readings(spark):
    day = D(2030, 1, 5)
    rows = [("a", 1, 1, TS(2030, 1, 5, 9), 10, 3, 1, 30, day), ("b", 1, 1, TS(2030, 1, 5, 10), 11, 5, 1, 31, day),
            ("c", 1, 2, None, 12, 3, 1, 32, day), ("d", 1, 2, None, 13, 3, 1, 33, day)]
    q = activity.qualifying_transactions(_tx(spark, rows), _types(spark))
    named = {r.user_id: r.last_pay_app_id for r in activity.last_payment_app(q).collect()}
    written = {r.user_id: r.last_pay_app_id for r in activity.last_payment_app_if_newest(q).collect()}
    assert named == {1: 10, 2: 13}
    assert written == {1: None, 2: 13}


def _profiles(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, birthdate date, profile_level int, gender_code int, updated_at timestamp, run_date date"
    )


def test_profile_rules(spark):
    day = D(2030, 1, 1)
    genders = spark.createDataFrame([(1, "Male"), (2, "Female")], "gender_code int, gender string")
    rows = [
        (1, D(2000, 12, 31), 1, 1, TS(2030, 1, 1, 9), day),
        (2, None, 1, 2, TS(2030, 1, 1, 9), day),
        (3, D(1990, 1, 1), 1, 1, TS(2030, 1, 1, 9), day), (3, D(1990, 1, 1), 1, 9, TS(2030, 1, 1, 10), day),
        (4, D(1990, 1, 1), 1, 1, TS(2030, 1, 1, 9), day), (4, D(1990, 1, 1), 3, 1, TS(2030, 1, 1, 9), day),
        (5, D(1990, 1, 1), 1, 1, TS(2030, 1, 1, 9), day), (6, D(1990, 1, 1), 1, 1, TS(2030, 1, 1, 8), day),
        (7, D(1990, 1, 1), 1, 1, None, day), (8, D(1990, 1, 1), 1, 1, TS(2030, 1, 1, 9), day),
    ]
    today = demographic.day_profiles(_profiles(spark, rows), genders, day)
    got = {r.user_id: r for r in today.collect()}
    assert got[1].age == 30 and got[2].age is None and 3 not in got and got[4].profile_level == 3
    stored = spark.createDataFrame(
        [(5, 40, 1, "Male", TS(2030, 1, 1, 9)), (6, 40, 1, "Male", TS(2030, 1, 1, 9)),
         (7, 40, 1, "Male", TS(2029, 1, 1)), (8, 40, 1, "Male", None)],
        DEMOGRAPHIC,
    )
    changed = {r.user_id for r in demographic.profile_changes(stored, today).collect()}
    assert changed == {1, 2, 4, 8}


def test_promotion_fold_reopens_on_undated_use(spark):
    """A use without a time stores no valid date, so a later grant replaces it."""
    rows = spark.createDataFrame(
        [("v", D(2030, 1, 1), None, 1, 1, "USED"), ("v", D(2030, 1, 2), TS(2030, 2, 1), 1, 1, "GIVEN"),
         ("v", D(2030, 1, 3), TS(2030, 2, 2), 1, 1, "GIVEN"), ("w", D(2030, 1, 1), TS(2030, 2, 1), 1, 1, "GIVEN"),
         ("w", D(2030, 1, 2), TS(2030, 1, 2), 1, 1, "USED"), ("w", D(2030, 1, 3), TS(2030, 2, 3), 1, 1, "GIVEN")],
        "voucher_code string, run_date date, valid_at timestamp, campaign_id int, user_id bigint, status string",
    )
    got = {r.voucher_code: (r.status, r.valid_at) for r in promotion.fold_days(None, rows).collect()}
    assert got == {"v": ("GIVEN", TS(2030, 2, 1)), "w": ("USED", TS(2030, 1, 2))}
    assert promotion.fold_days(None, rows).where(F.col("voucher_code").isNull()).count() == 0
