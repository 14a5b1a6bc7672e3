"""One ingest batch as a chain of lazy DataFrames.

    listing --source_discovery--> sheets (+ event title, event, table slug)
    sheet_columns  ⋉ sheets --> layouts (one row per sheet)
    sheet_rows     ⋉ sheets --> current snapshot
    snapshot ⋈ layouts --> harmonised --> clean

Nothing here collects data rows: only value rules with patterns are
read on the driver, to build one expression from them.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.rules import ValueRules, load_value_rules
from kesan.functions.text import event_name, event_title, table_name_slug
from kesan.operators.cleanse import clean_responses
from kesan.operators.harmonise import harmonise
from kesan.operators.layout import sheet_layouts
from kesan.sources.listing import source_discovery
from kesan.sources.sheets import current_sheet_snapshot
from kesan.sources.tables import SurveyTables


def sheet_events(listing: DataFrame) -> DataFrame:
    """(sheet_id, name, event_title, event, event_table) of listing rows."""
    title = event_title(F.col("name"))
    return listing.select(
        F.col("file_id").alias("sheet_id"),
        "name",
        title.alias("event_title"),
        event_name(F.col("name")).alias("event"),
        table_name_slug(title).alias("event_table"),
    )


class SurveyBatch:
    """The sheets of one run and everything derived from them.

    window_start: the run's logical start for a weekly run, or None for a
    backfill of every eligible sheet. as_of: the load time stamped on rows.
    left_out: (source_id, row_pos) of responses that the run must not contain.
    """

    def __init__(self, tables: SurveyTables, window_start: str | datetime | None = None,
                 as_of: str | datetime = config.DEFAULT_AS_OF, left_out: DataFrame | None = None):
        self.tables = tables
        self.left_out = left_out
        self.window_start = window_start
        self.as_of = as_of

    @cached_property
    def discovered(self) -> DataFrame:
        return source_discovery(self.tables.listing, self.window_start)

    @cached_property
    def sheets(self) -> DataFrame:
        return sheet_events(self.discovered)

    def _eligible(self, df: DataFrame) -> DataFrame:
        return df.join(self.sheets.select("sheet_id"), "sheet_id", "left_semi")

    @cached_property
    def columns(self) -> DataFrame:
        return self._eligible(self.tables.columns)

    @cached_property
    def rows(self) -> DataFrame:
        return self._eligible(self.tables.rows)

    @cached_property
    def snapshot(self) -> DataFrame:
        rows = current_sheet_snapshot(self.rows)
        if self.left_out is None:
            return rows
        return rows.join(self.left_out.withColumnRenamed("source_id", "sheet_id"), ["sheet_id", "row_pos"], "left_anti")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.tables.aliases

    @cached_property
    def rules(self) -> ValueRules:
        return load_value_rules(self.tables.rules)

    @cached_property
    def layouts(self) -> DataFrame:
        return sheet_layouts(self.columns, self.aliases)

    @cached_property
    def harmonised(self) -> DataFrame:
        return harmonise(self.snapshot, self.layouts, self.sheets)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_responses(self.harmonised, self.rules, self.as_of)

    @cached_property
    def clean_with_table(self) -> DataFrame:
        """Clean rows with the event_table of their sheet (for per-event sinks)."""
        return self.clean.join(
            self.sheets.select(F.col("sheet_id").alias("source_id"), "event_table"), "source_id"
        )
