"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

# The day the daily jobs merge when no date is given, and the lake's range.
DEFAULT_RUN_DATE = dt.date(2030, 1, 16)
LAKE_START = dt.date(2030, 1, 1)
LAKE_END = dt.date(2030, 1, 28)


def as_date(value: dt.date | str | None) -> dt.date | None:
    """A run date from a ``date`` or an ISO ``yyyy-MM-dd`` string, parsed in Python; None stays None."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
