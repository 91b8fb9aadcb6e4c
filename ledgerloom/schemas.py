"""Declared schemas of the feeds, code tables and state tables.

Feeds bind by position, never by header name, so these field orders are part
of the file format.  Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "array<int>": T.ArrayType(T.IntegerType()),
}


def _schema(ddl: str) -> T.StructType:
    """A nullable struct from ``"name type, ..."``; needs no running session."""
    fields = []
    for part in ddl.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip()], True))
    return T.StructType(fields)


# Lake feeds, in file order; run_date comes from the folder, never the file.
USERS = _schema(
    "user_id bigint, birthdate date, profile_level int, gender_code int, "
    "updated_at timestamp"
)
TRANSACTIONS = _schema(
    "transaction_id string, status int, user_id bigint, transaction_at timestamp, "
    "app_id int, transaction_type int, amount int, channel_id int"
)
PROMOTIONS = _schema(
    "user_id bigint, voucher_code string, status string, campaign_id int, "
    "event_at timestamp"
)

# Feed name in the landing zone -> lake table name and its positional schema.
FEEDS = {
    "users": ("profile_updates", USERS),
    "transactions": ("wallet_transactions", TRANSACTIONS),
    "promotions": ("voucher_events", PROMOTIONS),
}

# The column that identifies a row's subject, and the row's own event time.
FEED_KEY = {"users": "user_id", "transactions": "transaction_id", "promotions": "voucher_code"}
FEED_TIME = {"users": "updated_at", "transactions": "transaction_at", "promotions": "event_at"}

# Code tables that the daily merges read, in file order.
CODES = {
    "transaction_types": _schema("transaction_type int, type_name string"),
    "gender_codes": _schema("gender_code int, gender string"),
    "campaign_terms": _schema("campaign_id int, campaign_type int, expires_at timestamp, lifetime_seconds int"),
}

# State tables; the first column is the key.
DEMOGRAPHIC = _schema(
    "user_id bigint, age int, profile_level int, gender string, updated_at timestamp"
)
ACTIVITY = _schema(
    "user_id bigint, first_active_date date, first_pay_date date, "
    "last_active_date date, last_pay_date date, last_transaction_type int, "
    "last_pay_app_id int, channel_ids array<int>, app_ids array<int>"
)
PROMOTION = _schema(
    "voucher_code string, valid_at timestamp, campaign_id int, user_id bigint, "
    "status string"
)

DEMOGRAPHIC_COLUMNS = DEMOGRAPHIC.fieldNames()
ACTIVITY_COLUMNS = ACTIVITY.fieldNames()
PROMOTION_COLUMNS = PROMOTION.fieldNames()

# The transaction type label that marks a payment.
PAYMENT_LABEL = "Payment"
# Voucher statuses the merge rules know; matched exactly, case and spaces included.
GIVEN = "GIVEN"
USED = "USED"
