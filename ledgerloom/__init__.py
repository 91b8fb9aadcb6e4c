"""ledgerloom: incremental customer analytics for a payment wallet, on Spark.

Three daily feeds (profile updates, wallet transactions, voucher events) are
landed into a date-partitioned Parquet lake and merged into three keyed state
tables: each user's current demographics, each user's lifetime activity, and
each voucher's status and validity.  Reports, data-quality checks, sketches,
streaming catch-up and small models are built on the same operators.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst prunes, pushes down and plans
them; jobs in :mod:`ledgerloom.plans` wire operators to tables by path.
"""

__version__ = "0.1.0"
