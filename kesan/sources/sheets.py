"""Sheet contents: the current snapshot of each sheet, and its cells in long form.

Every weekly fetch re-reads whole sheets, so `sheet_rows` holds one copy of a
sheet per fetch. A sheet's current content is the rows of its latest fetch.

Plan shape: the latest fetch per sheet (one row per sheet) is stored first, so
its size is known and Spark can broadcast it to the rows instead of shuffling
them. Few rows are exported twice. Which ones is found from hashes of their keys
alone, and only their cells are shuffled; all other rows stay where they are
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kesan.operators.layout import cell_at
from kesan.session import materialize, split_repeated


def latest_fetch(rows: DataFrame) -> DataFrame:
    """(sheet_id, fetched_at) of each sheet's latest fetch."""
    return rows.groupBy("sheet_id").agg(F.max("fetched_at").alias("fetched_at"))


def first_fetch_rows(rows: DataFrame) -> DataFrame:
    """The rows of each sheet's first fetch, as the sheets were then."""
    first = rows.groupBy("sheet_id").agg(F.min("fetched_at").alias("fetched_at"))
    return rows.join(first, ["sheet_id", "fetched_at"], "left_semi").select(*rows.columns)


def current_sheet_snapshot(rows: DataFrame) -> DataFrame:
    """Rows of each sheet's latest fetch, one per (sheet_id, row_pos).

    Rows only in earlier fetches are gone; blank rows are kept; cells are
    returned unchanged.
    """
    latest = materialize(latest_fetch(rows), "latest-fetches")
    current = rows.join(latest, ["sheet_id", "fetched_at"], "left_semi").select("sheet_id", "row_pos", "fetched_at", "cells")
    once, repeated = split_repeated(current, F.xxhash64("sheet_id", "row_pos"))
    return once.unionByName(materialize(repeated.dropDuplicates(["sheet_id", "row_pos"]), "repeated-exports"))


def sheet_cells_long(snapshot: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per snapshot row and header column of its sheet.

    The value is element col_pos of cells, or '' past the end of the list
    (exports omit trailing blanks). Elements beyond the last header are
    dropped. Sheets without headers give nothing.

    The header row of each sheet is gathered into one array first (its size
    is the sheet's width), so the join with the rows is many-to-one and the
    fan-out to cells happens locally in each task by explode.
    """
    headers = columns.groupBy("sheet_id").agg(
        F.collect_list(F.struct("col_pos", "header")).alias("hdrs")
    )
    joined = snapshot.join(headers, "sheet_id")
    exploded = joined.select("sheet_id", "row_pos", "cells", F.explode("hdrs").alias("h"))
    return exploded.select(
        "sheet_id",
        "row_pos",
        F.col("h.col_pos").alias("col_pos"),
        F.col("h.header").alias("header"),
        cell_at(F.col("cells"), F.col("h.col_pos")).alias("value"),
    )
