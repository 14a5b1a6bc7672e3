"""Ingest runs that store the raw and clean zones.

    out/raw/        unmasked sheet rows, by run, event and date
    out/clean/      clean rows, by run, event and date, without an event's empty columns
    out/_published/ which run holds each event
    out/_runs/      run states: 'started', then 'done' once both zones are published
    out/_erased/    digests of the keys of people that runs leave out
    out/warehouse/  history tables, dimensions, fact (see plans.warehouse_store)

A run key names each run: 'backfill' for a full ingest, or the window start
of a weekly run. Rerunning a run recomputes its batch from the inputs and
replaces the same events, so a rerun (or a restart after a stop at any
point) leaves the zones as after one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import parse_timestamp
from kesan.functions.text import sanitize_name
from kesan.operators import layout
from kesan.operators.cleanse import CLEAN_COLUMNS
from kesan.plans import people
from kesan.plans.batch import SurveyBatch
from kesan.session import materialize, work_dir
from kesan.sources import zones
from kesan.sources.listing import skip_empty_batch, window_bounds
from kesan.sources.tables import SurveyTables, utc

CORE_COLUMNS = tuple(c for c in CLEAN_COLUMNS if c != "extras")
CORE_TYPES = {
    **{c: "string" for c in CORE_COLUMNS},
    **{c: "bigint" for c in (*config.RATING_FIELDS, "row_pos", "tahun_acara", "tahun_angkatan_peserta")},
    "timestamp": "timestamp_ntz", "date": "date", "load_timestamp": "timestamp",
}


# What the zones hold; the date is in the folder names.
STORED_SCHEMA = ", ".join(f"{c} {CORE_TYPES[c]}" for c in CORE_COLUMNS if c != "date") + ", extras map<string, string>"
RAW_SCHEMA = "source_id string, row_pos bigint, timestamp timestamp_ntz, load_timestamp timestamp, cells map<string, string>"


def current_cells(b: SurveyBatch) -> DataFrame:
    """Every current row unmasked, with its event, time and date; cells are the list that its sheet holds."""
    ts = parse_timestamp(layout.cell_at(F.col("cells"), F.lit(0)))
    rows = b.snapshot.join(b.sheets.select("sheet_id", "event_table"), "sheet_id")
    return rows.select("event_table", F.col("sheet_id").alias("source_id"), "row_pos", ts.alias("timestamp"),
                       F.to_date(ts).alias("date"), F.lit(utc(b.as_of)).alias("load_timestamp"), "cells")


def name_cells(rows: DataFrame, b: SurveyBatch) -> DataFrame:
    """The rows of sheets with headers, cells keyed by sanitised headers
    (blank header dropped, repeats suffixed _2, _3 by position)."""
    named = layout.drop_blank_headers(b.columns).select(
        "sheet_id", "col_pos", sanitize_name(F.col("header")).alias("column_name"))
    per_sheet = layout.with_suffixed_names(named).groupBy("sheet_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("col_pos").alias("pos"), F.col("column_name").alias("name"))))
        .alias("cols"))
    per_sheet = materialize(per_sheet.withColumnRenamed("sheet_id", "source_id"), "sheet-headers")
    as_map = F.map_from_entries(F.transform(
        F.col("cols"), lambda e: F.struct(e["name"].alias("key"), layout.cell_at(F.col("cells"), e["pos"]).alias("value"))))
    return rows.join(per_sheet, "source_id").withColumn("cells", as_map).select(*rows.columns)


def raw_rows(b: SurveyBatch) -> DataFrame:
    """Raw-zone rows: every current row unmasked, with named cells."""
    return name_cells(current_cells(b), b)


def stored_extras(rows: DataFrame) -> DataFrame:
    """(event_table, key, column_name, n_non_null) of every extra question with a
    value: its key, suffixed _2, _3 where another column has that name."""
    counts = rows.select("event_table", F.explode("extras").alias("k", "v")).where(F.col("v").isNotNull()).groupBy(
        "event_table", "k").agg(F.count(F.lit(1)).alias("n"))
    per_event = counts.groupBy("event_table").agg(F.array_sort(F.collect_list(F.struct("k", "n"))).alias("x")).select(
        "event_table", F.col("x.k").alias("keys"), F.col("x.n").alias("counts"))
    return per_event.select("event_table", F.inline(F.arrays_zip(
        F.col("keys").alias("key"), layout.unique_names(F.col("keys"), CORE_COLUMNS).alias("column_name"), F.col("counts").alias("n_non_null"))))


def clean_shapes(clean: DataFrame) -> DataFrame:
    """What each event stores: (event_table, n_rows, core, extras).

    core: its columns with any value, and always the date; extras: the stored
    name of each extra question with any value.
    """
    live = [F.when((F.count(F.col(c)) > 0) | F.lit(c == "date"), F.lit(c)) for c in CORE_COLUMNS]
    core = clean.groupBy("event_table").agg(F.count(F.lit(1)).alias("n_rows"), F.array_compact(F.array(*live)).alias("core"))
    names = stored_extras(clean).groupBy("event_table").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "column_name"))).alias("extras"))
    return core.join(names, "event_table", "left")


def write_clean_zone(clean: DataFrame, shapes: DataFrame, out_root: str, run: str) -> None:
    """Store clean rows without the columns that are empty in their event.

    Events with the same columns share one write, so the jobs grow with the
    different sets of columns in use.
    """
    named = F.map_from_entries(F.transform(
        F.filter(F.map_entries("extras"), lambda e: e["value"].isNotNull()),
        lambda e: F.struct(F.element_at("names", e["key"]).alias("key"), e["value"].alias("value"))))
    shapes = shapes.select("event_table", "core", F.col("extras").alias("names"))
    rows = clean.join(shapes, "event_table").withColumn("extras", named)
    for columns in [r["core"] for r in shapes.select("core").distinct().collect()] or [CORE_COLUMNS]:
        own = rows.where(F.col("core") == F.array(*[F.lit(c) for c in columns]))
        zones.write_zone(own.select("event_table", *columns, "extras"), out_root, "clean", run)


@dataclass
class IngestResult:
    run_key: str
    ran: bool
    batch: SurveyBatch
    clean: DataFrame | None = None
    raw: DataFrame | None = None
    shapes: DataFrame | None = None


def run_key(window_start: str | datetime | None) -> str:
    return "backfill" if window_start is None else utc(window_start).strftime("%Y%m%dT%H%M%SZ")


def store_batch(b: SurveyBatch, out_root: str, key: str, loaded: DataFrame | None = None,
                report: Callable[[str], None] = lambda zone: None) -> IngestResult:
    """Store a batch's rows in both zones and publish its events.

    loaded: (event_table, loaded), the load time that each event's rows keep; without
    it they get the batch's.
    """
    events = loaded if loaded is not None else b.sheets.select("event_table", F.lit(utc(b.as_of)).alias("loaded")).distinct()

    def stamped(rows: DataFrame) -> DataFrame:
        return rows if loaded is None else rows.join(events, "event_table").withColumn("load_timestamp", F.col("loaded")).select(*rows.columns)

    run = f"{key}-{uuid4().hex[:12]}"
    zones.write_zone(stamped(current_cells(b)), out_root, "raw", run, lambda rows: name_cells(rows, b))
    report("raw")
    clean = materialize(stamped(b.clean_with_table), "clean-stage")
    shapes = materialize(clean_shapes(clean), "clean-shapes")
    write_clean_zone(clean, shapes, out_root, run)
    report("clean")
    # All events of the batch, also those that have no rows any more.
    zones.publish(events, out_root, run)
    return IngestResult(key, True, b, clean, None, shapes)


def ingest(
    spark: SparkSession,
    tables: SurveyTables,
    out_root: str,
    window_start: str | datetime | None = None,
    as_of: str | datetime | None = None,
    on_zone_written: Callable[[str], None] | None = None,
) -> IngestResult:
    """Ingest the batch of one run into both zones.

    window_start None ingests every eligible sheet; otherwise only sheets
    changed in [window_start, window_start + 7 days], stamped with the
    window end as load time. With no sheet, no rows are read or written; if an
    earlier attempt of the run stopped midway, it counts as done, as nothing
    of it was published. People on the store's list of erased keys are left out.
    `on_zone_written(zone)` is called after each zone's rows are stored, before
    they are published (progress reporting).
    """
    if as_of is None:
        as_of = config.DEFAULT_AS_OF if window_start is None else window_bounds(window_start)[1]
    key = run_key(window_start)
    marker = f"{out_root}/_runs/{key}"
    b = SurveyBatch(tables, window_start, as_of)
    ran, _ = skip_empty_batch(b.discovered)
    if not ran:
        if zones.marker_state(spark, marker) == "started":
            zones.write_marker(spark, marker, "done", run=key)
        return IngestResult(key, False, b)
    zones.write_marker(spark, marker, "started", run=key, as_of=utc(as_of).isoformat())
    b = SurveyBatch(tables, window_start, as_of, people.erased_responses(tables, out_root))
    r = store_batch(b, out_root, key, report=on_zone_written or (lambda zone: None))
    zones.write_marker(spark, marker, "done", run=key)
    r.raw = zones.read_zone(spark, out_root, "raw", RAW_SCHEMA).join(b.sheets.select("event_table").distinct(), "event_table", "left_semi")
    return r


def _empty_like(spark: SparkSession, columns: list[str], schema_of: DataFrame) -> DataFrame:
    return spark.createDataFrame([], schema_of.select(*columns).schema)


# ---------------------------------------------------------------- queries


def ingest_feedback_sheets(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF,
                           out_root: str | None = None) -> DataFrame:
    """Whole ingest of every eligible sheet; returns the clean rows."""
    out = out_root or work_dir(spark, "zones")
    r = ingest(spark, SurveyTables(spark, root), out, None, as_of)
    cols = ["event", *[c for c in CLEAN_COLUMNS if c != "event"]]
    return r.clean.select(*cols)


def raw_zone_export(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF,
                    out_root: str | None = None) -> DataFrame:
    """Ingest every eligible sheet and return the raw-zone rows."""
    out = out_root or work_dir(spark, "zones")
    r = ingest(spark, SurveyTables(spark, root), out, None, as_of)
    return r.raw.select("event_table", "source_id", "row_pos", "timestamp", "date", "load_timestamp", "cells")


def clean_zone_export(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF,
                      out_root: str | None = None) -> DataFrame:
    """Ingest every eligible sheet; per event table, rows and columns stored."""
    out = out_root or work_dir(spark, "zones")
    r = ingest(spark, SurveyTables(spark, root), out, None, as_of)
    if not r.ran:
        return spark.createDataFrame([], "event_table string, n_rows bigint, n_columns bigint")
    extras = F.coalesce(F.size(F.map_keys("extras")), F.lit(0))
    return r.shapes.select("event_table", "n_rows", (F.size("core") + F.greatest(extras, F.lit(0))).cast("bigint").alias("n_columns"))


WEEKLY_COLUMNS = ("event", "source_id", "row_pos", "timestamp", "date", "load_timestamp", "instansi",
                  "program_studi", "pekerjaan", "kepuasan_terhadap_keseluruhan_acara")


def weekly_incremental_refresh(spark: SparkSession, root: str,
                               start: str | datetime = config.DEFAULT_WINDOW_START,
                               out_root: str | None = None) -> DataFrame:
    """Weekly run for window start `start`: re-ingest the changed sheets and
    replace their events' tables; returns their clean rows (none, and
    nothing written, when no sheet changed)."""
    out = out_root or work_dir(spark, "zones")
    b = SurveyBatch(SurveyTables(spark, root), start)
    r = ingest(spark, b.tables, out, start)
    if not r.ran:
        return _empty_like(spark, list(WEEKLY_COLUMNS), b.clean)
    return r.clean.select(*WEEKLY_COLUMNS)


def zone_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """(event, rows, load_timestamp) per event table of the clean zone."""
    return zones.read_zone(spark, out_root, "clean", STORED_SCHEMA).groupBy("event_table").agg(
        F.min("event").alias("event"), F.count(F.lit(1)).alias("rows"),
        F.max("load_timestamp").alias("load_timestamp")).select("event", "rows", "load_timestamp")


def resume_ingest(spark: SparkSession, root: str, out_root: str,
                  start: str | datetime | None = config.DEFAULT_WINDOW_START) -> DataFrame:
    """Run (or restart) the run for `start` and return the clean zone's
    per-event summary. What an earlier attempt left unpublished is never read;
    the batch is written anew and published whole."""
    ingest(spark, SurveyTables(spark, root), out_root, start)
    return zone_summary(spark, out_root)


def read_clean_zone(spark: SparkSession, out_root: str, version: str | None = None) -> DataFrame:
    """Every stored clean row, with event_table and the core columns (absent ones null)."""
    return zones.read_zone(spark, out_root, "clean", STORED_SCHEMA, version).select("event_table", *CORE_COLUMNS)


def copy_table_sample(spark: SparkSession, root: str, table: str = "cabinets", n: int = 10,
                      dest: str | None = None) -> DataFrame:
    """Copy any n rows of an input table over a destination table."""
    out = dest or work_dir(spark, f"copy-{table}")
    SurveyTables(spark, root)._get(table).limit(n).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def prune_empty(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per event table, every column that carries a value in that event's
    clean rows, with its non-null count: the columns its stored table keeps.

    Extra questions count as columns under their stored names (an extra
    whose name equals a core column is stored with a _2 suffix). Computed
    with two aggregates and no writes.
    """
    clean = SurveyBatch(SurveyTables(spark, root), None, as_of).clean_with_table
    counts = clean.groupBy("event_table").agg(*[F.count(F.col(c)).alias(c) for c in CORE_COLUMNS])
    core = counts.select("event_table", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_non_null")) for c in CORE_COLUMNS])).alias("x"))
    core = core.select("event_table", "x.column_name", "x.n_non_null")
    return core.unionByName(stored_extras(clean).drop("key")).where(F.col("n_non_null") > 0)
