"""Helpers for queries that run over a folder of input tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from linescope.session import bound_tasks
from linescope.sources.readers import read_table

# Defaults of the period parameters: the last Sunday of the data's eight ISO weeks.
DEFAULT_END = _dt.date(2026, 12, 27)


class Tables:
    """Lazily read input tables of one folder, each with its explicit schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        bound_tasks(spark)
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
