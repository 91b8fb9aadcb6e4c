"""Relational operators of the daily job: pure ``DataFrame -> DataFrame`` functions."""
