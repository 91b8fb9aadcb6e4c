"""Read the warehouse's Parquet tables by name.

A table ``name`` under ``root`` is the Parquet file or folder
``{root}/{name}.parquet``.  Reads are lazy: Catalyst prunes columns and
pushes filters (``run_date`` ranges, status, keys) into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Named access to the tables of one warehouse folder.

    Each table is opened (and its files listed) once per instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]

    def path(self, name: str) -> str:
        return table_path(self.root, name)
