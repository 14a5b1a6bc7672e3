"""Input tables of the survey pipeline.

A deployment keeps six tables side by side in one folder, one Parquet
dataset each:

  sheet_listing   one row per file of the shared folder (file listing)
  sheet_columns   one row per header cell of each sheet
  sheet_rows      one row per data row of a sheet per weekly fetch
  header_aliases  header text -> canonical field (configuration)
  value_rules     ordered rewrite rules for answer fields (configuration)
  cabinets        the organisation's yearly terms (lookup)
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("sheet_listing", "sheet_columns", "sheet_rows", "header_aliases", "value_rules", "cabinets")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder `root`."""
    return spark.read.parquet(table_path(root, name))


class SurveyTables:
    """The six input tables of one folder, read on first use.

    Any table can be replaced by a DataFrame (e.g. a filtered listing or a
    stream's micro-batch) through the keyword arguments.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._frames = frames

    def _get(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.root is None:
            raise ValueError(f"table {name} was not given and no folder is set")
        return read_table(self.spark, self.root, name)

    @cached_property
    def listing(self) -> DataFrame:
        return self._get("sheet_listing")

    @cached_property
    def columns(self) -> DataFrame:
        return self._get("sheet_columns")

    @cached_property
    def rows(self) -> DataFrame:
        return self._get("sheet_rows")

    @cached_property
    def aliases(self) -> DataFrame:
        return self._get("header_aliases")

    @cached_property
    def rules(self) -> DataFrame:
        return self._get("value_rules")

    @cached_property
    def cabinets(self) -> DataFrame:
        return self._get("cabinets")

    def replace(self, **frames: DataFrame) -> "SurveyTables":
        """A copy with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return SurveyTables(self.spark, self.root, **merged)


def utc(ts: str | datetime) -> datetime:
    """A timezone-aware UTC instant from 'YYYY-MM-DD HH:MM:SS' text (read as
    UTC) or a datetime (naive ones are taken as UTC)."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)
