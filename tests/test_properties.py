"""Properties on random small inputs: daily merges applied one by one equal the
one-pass closed forms (in ascending order; in any order for activity), and
re-running a day changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators import activity, demographic, promotion
from ledgerloom.schemas import ACTIVITY, DEMOGRAPHIC, PROMOTION

from .conftest import spark_rows

DAYS = [dt.date(2030, 1, d) for d in (1, 2, 3, 4)]
TIMES = [None, dt.datetime(2030, 1, 2, 9), dt.datetime(2030, 1, 2, 10), dt.datetime(2030, 1, 5, 9)]
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _upsert(spark, state, changes, key, schema):
    rows = {getattr(r, key): tuple(r) for r in state.collect()}
    for r in changes.collect():
        rows[getattr(r, key)] = tuple(r)
    return spark.createDataFrame(list(rows.values()), schema)


transactions = st.lists(
    st.tuples(
        st.sampled_from(["t1", "t2", "t3", None]),    # transaction id
        st.sampled_from([1, 1, 1, -1, None]),         # status
        st.sampled_from([1, 2, None]),                # user
        st.sampled_from(TIMES),
        st.sampled_from([10, 11, None]),              # app
        st.sampled_from([1, 3, 3, 5, 9, None]),       # type (9 unknown)
        st.sampled_from([30, 31, None]),              # channel
        st.sampled_from(DAYS),
    ),
    min_size=1, max_size=12,
)


@SETTINGS
@given(rows=transactions, order=st.permutations(DAYS))
def test_activity_merges_in_any_order_equal_fold(spark, rows, order):
    types = spark.createDataFrame([(1, "Fund In"), (3, "Payment"), (5, "Transfer")],
                                  "transaction_type int, type_name string")
    tx = spark.createDataFrame(
        [(i, s, u, t, a, ty, 100, c, d) for i, s, u, t, a, ty, c, d in rows],
        "transaction_id string, status int, user_id bigint, transaction_at timestamp, app_id int, "
        "transaction_type int, amount int, channel_id int, run_date date",
    )
    q = activity.qualifying_transactions(tx, types)
    stored = spark.createDataFrame([(2, dt.date(2030, 1, 3), None, dt.date(2030, 1, 3), None, 1, 12, None, [12])],
                                   ACTIVITY)
    state = stored
    for day in order:
        state = _upsert(spark, state, activity.activity_changes(state, activity.day_summary(q, day)),
                        "user_id", ACTIVITY)
    again = activity.activity_changes(state, activity.day_summary(q, order[-1]))
    assert again.count() == 0
    folded = activity.fold_days(stored, activity.daily_activity(q))
    assert spark_rows(state) == spark_rows(folded.select(*ACTIVITY.fieldNames()))


profiles = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.sampled_from([dt.date(1990, 5, 5), None]),
        st.sampled_from([1, 3, None]),
        st.sampled_from([1, 2, 9, None]),
        st.sampled_from(TIMES),
        st.sampled_from(DAYS),
    ),
    min_size=1, max_size=10,
)


@SETTINGS
@given(rows=profiles)
def test_demographic_merges_in_order_equal_fold(spark, rows):
    genders = spark.createDataFrame([(1, "Male"), (2, "Female")], "gender_code int, gender string")
    feed = spark.createDataFrame(
        rows, "user_id bigint, birthdate date, profile_level int, gender_code int, updated_at timestamp, run_date date"
    )
    stored = spark.createDataFrame([(1, 40, 2, "Female", dt.datetime(2030, 1, 2, 9)), (2, 30, 1, "Male", None)],
                                   DEMOGRAPHIC)
    state = stored
    for day in DAYS:
        today = demographic.day_profiles(feed, genders, day)
        state = _upsert(spark, state, demographic.profile_changes(state, today), "user_id", DEMOGRAPHIC)
    day_rows = demographic.label_profiles(demographic.latest_profile_per_day(feed), genders)
    assert spark_rows(state) == spark_rows(demographic.fold_days(stored, day_rows))


vouchers = st.lists(
    st.tuples(
        st.sampled_from([1, 2]),
        st.sampled_from(["a", "b", "a "]),
        st.sampled_from(["GIVEN", "USED", "used", None]),
        st.sampled_from([1, 2, 7]),                   # campaign (7 unknown)
        st.sampled_from(TIMES),
        st.sampled_from(DAYS),
    ),
    min_size=1, max_size=12,
)


@SETTINGS
@given(rows=vouchers)
def test_promotion_merges_in_order_equal_fold(spark, rows):
    campaigns = spark.createDataFrame(
        [(1, 1, dt.datetime(2030, 2, 1), 0), (2, 2, dt.datetime(2030, 2, 1), 86400)],
        "campaign_id int, campaign_type int, expires_at timestamp, lifetime_seconds int",
    )
    events = spark.createDataFrame(
        rows, "user_id bigint, voucher_code string, status string, campaign_id int, event_at timestamp, run_date date"
    )
    stored = spark.createDataFrame([("a", dt.datetime(2030, 1, 9), 1, 1, "GIVEN"), ("b", None, 2, 2, "USED")],
                                   PROMOTION)
    state = stored
    for day in DAYS:
        today = promotion.day_vouchers(events, campaigns, day)
        state = _upsert(spark, state, promotion.voucher_changes(state, today), "voucher_code", PROMOTION)
    day_rows = promotion.newest_per_voucher_day(promotion.voucher_valid_date(events, campaigns))
    folded = promotion.fold_days(stored, day_rows)
    assert spark_rows(state) == spark_rows(folded)
    assert folded.groupBy("voucher_code").count().where(F.col("count") > 1).count() == 0


def _fmt(v) -> str:
    if v is None:
        return ""
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.") + f"{v.microsecond // 1000:03d}"
    return str(v)


# Text without tabs or line breaks, and never empty (an empty field reads as NULL).
codes = st.text(alphabet=st.characters(blacklist_categories=("Cc", "Cs"), blacklist_characters="\t\r\n"),
                min_size=1, max_size=12)
times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=t.microsecond // 1000 * 1000))
ints = st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)), st.one_of(st.none(), codes),
                               st.one_of(st.none(), codes), ints, st.one_of(st.none(), times)),
                     min_size=1, max_size=20))
def test_promotion_lines_round_trip(spark, rows):
    from pyspark.sql import Row

    from ledgerloom.sources.landing import parse_feed_lines

    day = dt.date(2030, 1, 31)
    lines = ["userid\tcode\tstatus\tcampaign\ttime"] + ["\t".join(_fmt(v) for v in r) for r in rows]
    table = spark.createDataFrame([Row(feed="promotions", run_date=day, file_name="f", line_no=i + 1, line=t)
                                   for i, t in enumerate(lines)])
    parsed = parse_feed_lines(table, "promotions").collect()
    # A line of only tabs is not blank: it lands as a row of NULLs.
    want = sorted((tuple(r) + (day,) for r in rows), key=repr)
    assert sorted((tuple(r) for r in parsed), key=repr) == want
