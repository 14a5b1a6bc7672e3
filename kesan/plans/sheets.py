"""Jobs over the file listing, header rows and raw sheet rows.

Each public function takes (spark, folder) plus optional parameters and
returns a DataFrame; `folder` holds the input tables (see
`sources.tables`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import all_blank
from kesan.functions.derive import parse_timestamp as parse_ts
from kesan.functions.text import sanitize_name
from kesan.operators import layout
from kesan.operators.harmonise import speaker_mean
from kesan.plans.batch import SurveyBatch, sheet_events
from kesan.sources import listing as listing_ops
from kesan.sources import sheets as sheet_ops
from kesan.sources.tables import SurveyTables


def _tables(spark: SparkSession, root: str) -> SurveyTables:
    return SurveyTables(spark, root)


def _spreadsheets(t: SurveyTables) -> DataFrame:
    return t.listing.where(F.col("mime_type") == config.SPREADSHEET_MIME)


# ---------------------------------------------------------------- listing


def change_window_filter(spark: SparkSession, root: str,
                         start: str | datetime = config.DEFAULT_WINDOW_START) -> DataFrame:
    """Listing rows created or modified in the closed window [start, start + 7 days]."""
    t = _tables(spark, root)
    return listing_ops.change_window_filter(t.listing, start).select("file_id", "created_time", "modified_time")


def source_discovery(spark: SparkSession, root: str,
                     start: str | datetime | None = config.DEFAULT_WINDOW_START) -> DataFrame:
    """Response sheets a run must ingest (all eligible sheets when start is None)."""
    t = _tables(spark, root)
    return listing_ops.source_discovery(t.listing, start).select("file_id", "name", "created_time", "modified_time")


def skip_empty_batch(spark: SparkSession, root: str,
                     start: str | datetime = config.DEFAULT_WINDOW_START) -> DataFrame:
    """One row: whether the weekly run for `start` has any sheet to ingest."""
    t = _tables(spark, root)
    n = listing_ops.source_discovery(t.listing, start).agg(F.count(F.lit(1)).alias("n_sheets"))
    return n.select((F.col("n_sheets") > 0).alias("run"), F.col("n_sheets").cast("bigint"))


def event_name_from_title(spark: SparkSession, root: str) -> DataFrame:
    """(file_id, event_title, event) for every spreadsheet of the listing."""
    ev = sheet_events(_spreadsheets(_tables(spark, root)))
    return ev.select(F.col("sheet_id").alias("file_id"), "event_title", "event")


def table_name_slug(spark: SparkSession, root: str) -> DataFrame:
    """(file_id, event_table) for every spreadsheet of the listing."""
    ev = sheet_events(_spreadsheets(_tables(spark, root)))
    return ev.select(F.col("sheet_id").alias("file_id"), "event_table")


def title_case(spark: SparkSession, root: str) -> DataFrame:
    """(event_title, titled) for every distinct event title."""
    from kesan.functions.text import title_case as titled

    ev = sheet_events(_spreadsheets(_tables(spark, root))).select("event_title").distinct()
    return ev.select("event_title", titled("event_title").alias("titled"))


# ---------------------------------------------------------------- headers


def drop_blank_headers(spark: SparkSession, root: str) -> DataFrame:
    return layout.drop_blank_headers(_tables(spark, root).columns).select("sheet_id", "col_pos", "header")


def drop_columns_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    return layout.drop_columns_by_pattern(_tables(spark, root).columns).select("sheet_id", "col_pos", "header")


def header_aliasing(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return layout.header_aliasing(t.columns, t.aliases)


def sanitize_column_names(spark: SparkSession, root: str) -> DataFrame:
    return layout.sanitize_column_names(_tables(spark, root).columns)


def mandatory_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible sheet, the canonical fields it lacks and their stand-ins."""
    b = SurveyBatch(_tables(spark, root))
    return layout.mandatory_columns(b.columns, b.aliases)


def raw_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw-zone columns per event table and how many sheets supply each."""
    b = SurveyBatch(_tables(spark, root))
    named = layout.drop_blank_headers(b.columns).select(
        "sheet_id", "col_pos", sanitize_name(F.col("header")).alias("column_name")
    )
    named = layout.with_suffixed_names(named).join(b.sheets.select("sheet_id", "event_table"), "sheet_id")
    return named.groupBy("event_table", "column_name").agg(
        F.countDistinct("sheet_id").alias("n_sheets"), F.min("col_pos").alias("first_col_pos")
    )


# ---------------------------------------------------------------- rows


def current_sheet_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return sheet_ops.current_sheet_snapshot(_tables(spark, root).rows)


def sheet_cells_long(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return sheet_ops.sheet_cells_long(sheet_ops.current_sheet_snapshot(t.rows), t.columns)


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Submission time and date of every current row of a sheet with headers."""
    t = _tables(spark, root)
    with_headers = t.columns.select("sheet_id").distinct()
    snap = sheet_ops.current_sheet_snapshot(t.rows).join(with_headers, "sheet_id", "left_semi")
    ts = parse_ts(layout.cell_at(F.col("cells"), F.lit(0)))
    return snap.select("sheet_id", "row_pos", ts.alias("timestamp"), F.to_date(ts).alias("date"))


def speaker_positions(columns: DataFrame) -> DataFrame:
    """(sheet_id, speakers): kept per-speaker question positions per sheet."""
    kept = layout.kept_columns(columns).where(layout.is_speaker_header(F.col("header")))
    return kept.groupBy("sheet_id").agg(F.array_sort(F.collect_list("col_pos")).alias("speakers"))


def row_mean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Speaker rating (rounded mean of per-speaker cells) per current row."""
    t = _tables(spark, root)
    snap = sheet_ops.current_sheet_snapshot(t.rows)
    joined = snap.join(speaker_positions(t.columns), "sheet_id")
    return joined.select(
        "sheet_id", "row_pos",
        F.size("speakers").cast("bigint").alias("n_speakers"),
        speaker_mean(F.col("cells"), F.col("speakers")).alias("speaker_rating"),
    )


# ---------------------------------------------------------------- audits


def _rating_positions(lay: DataFrame) -> F.Column:
    rating_pos = [F.col(layout.field_pos_name(f)) for f in config.FIELDS if f.kind == "rating"]
    direct = F.filter(F.array(*rating_pos), lambda p: p.isNotNull())
    # With speaker questions, the speaker field comes from them, but a direct
    # speaker column that was aliased still holds rating cells to check.
    return F.array_distinct(F.concat(direct, F.col("speakers")))


def sheet_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible sheet: rows, unparsable times, blank and malformed rating
    cells, unmatched headers and missing canonical fields."""
    b = SurveyBatch(_tables(spark, root))
    lay = b.layouts.select("sheet_id", F.col(layout.field_pos_name(config.FIELDS[0])).alias("ts_pos"),
                           _rating_positions(b.layouts).alias("rating_pos"),
                           F.size("extras").cast("bigint").alias("n_unmatched_headers"))
    rows = b.snapshot.where(~all_blank(F.col("cells"))).join(lay, "sheet_id")
    cells = F.col("cells")
    rating_cells = F.transform(F.col("rating_pos"), lambda p: F.trim(layout.cell_at(cells, p)))
    valid = F.array(*[F.lit(str(i)) for i in range(1, 6)])
    per_row = rows.select(
        "sheet_id",
        F.when(F.col("ts_pos").isNull(), F.lit(None)).otherwise(
            parse_ts(layout.cell_at(cells, F.col("ts_pos")))).isNull().cast("int").alias("bad_ts"),
        F.size(F.filter(rating_cells, lambda c: c == "")).alias("blank"),
        F.size(F.filter(rating_cells, lambda c: (c != "") & ~F.array_contains(valid, c))).alias("bad"),
    )
    counts = per_row.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("bad_ts").cast("bigint").alias("n_bad_timestamp"),
        F.sum("blank").cast("bigint").alias("n_blank_ratings"),
        F.sum("bad").cast("bigint").alias("n_bad_ratings"),
    )
    missing = layout.mandatory_columns(b.columns, b.aliases).groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("n_missing_fields"))
    sheets = b.sheets.select("sheet_id")
    out = (sheets.join(counts, "sheet_id", "left")
           .join(lay.select("sheet_id", "n_unmatched_headers"), "sheet_id", "left")
           .join(missing, "sheet_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "sheet_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in (
            "n_rows", "n_bad_timestamp", "n_blank_ratings", "n_bad_ratings", "n_unmatched_headers",
            "n_missing_fields")],
    )


def sheet_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: fetch span, and rows added, cleared or edited between its
    first and latest fetch, plus duplicate exports.

    The first and latest fetch of a row meet in one aggregate keyed by
    (sheet_id, row_pos) instead of a self-join of the two fetches.
    """
    rows = _tables(spark, root).rows
    spans = rows.groupBy("sheet_id").agg(
        F.countDistinct("fetched_at").alias("n_fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count(F.lit(1)).alias("n_exports"),
        F.countDistinct("row_pos", "fetched_at").alias("n_distinct"),
    )
    ends = rows.join(spans.select("sheet_id", "first_fetch", "last_fetch"), "sheet_id").where(
        (F.col("fetched_at") == F.col("first_fetch")) | (F.col("fetched_at") == F.col("last_fetch")))
    per_row = ends.groupBy("sheet_id", "row_pos").agg(
        F.first(F.when(F.col("fetched_at") == F.col("first_fetch"), F.col("cells")), ignorenulls=True).alias("a"),
        F.first(F.when(F.col("fetched_at") == F.col("last_fetch"), F.col("cells")), ignorenulls=True).alias("b"),
    )
    a_live = F.col("a").isNotNull() & ~all_blank(F.col("a"))
    b_live = F.col("b").isNotNull() & ~all_blank(F.col("b"))
    width = F.greatest(F.size("a"), F.size("b"))

    def pad(c: str) -> F.Column:
        return F.concat(F.col(c), F.array_repeat(F.lit(""), width - F.size(c)))

    flags = per_row.select(
        "sheet_id",
        b_live.cast("int").alias("cur"),
        (b_live & ~a_live).cast("int").alias("added"),
        (a_live & ~b_live).cast("int").alias("cleared"),
        (a_live & b_live & ~pad("a").eqNullSafe(pad("b"))).cast("int").alias("edited"),
    )
    changes = flags.groupBy("sheet_id").agg(
        F.sum("cur").cast("bigint").alias("n_current"),
        F.sum("added").cast("bigint").alias("n_added"),
        F.sum("cleared").cast("bigint").alias("n_cleared"),
        F.sum("edited").cast("bigint").alias("n_edited"),
    )
    out = spans.join(changes, "sheet_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "sheet_id", F.col("n_fetches").cast("bigint"), "first_fetch", "last_fetch",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_current", "n_added", "n_cleared", "n_edited")],
        (F.col("n_exports") - F.col("n_distinct")).cast("bigint").alias("n_duplicate_exports"),
    )


def speaker_ratings_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Per event and speaker: cells, ratings 1..5 and their mean, from the
    per-speaker questions (including those the ingest drops)."""
    b = SurveyBatch(_tables(spark, root))
    prefix = config.SPEAKER_MARKER + " "
    spk = b.columns.where(F.col("header").startswith(prefix)).select(
        "sheet_id", F.struct(F.col("col_pos").alias("pos"),
                             F.trim(F.substr("header", F.lit(len(prefix) + 1))).alias("speaker")).alias("s"))
    per_sheet = spk.groupBy("sheet_id").agg(F.collect_list("s").alias("spk")).join(
        b.sheets.select("sheet_id", "event"), "sheet_id")
    rows = b.snapshot.where(~all_blank(F.col("cells"))).select("sheet_id", "cells").join(per_sheet, "sheet_id")
    cells = rows.select("event", F.col("cells"), F.explode("spk").alias("s")).select(
        "event", F.col("s.speaker").alias("speaker"), F.trim(layout.cell_at(F.col("cells"), F.col("s.pos"))).alias("v"))
    rated = F.col("v").isin(*[str(i) for i in range(1, 6)])
    return cells.groupBy("event", "speaker").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(rated.cast("int")).cast("bigint").alias("n_rated"),
        F.avg(F.when(rated, F.col("v").cast("int"))).alias("mean_rating"),
    )
