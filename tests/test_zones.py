"""Ingest runs store per-event zones that read back whole and survive reruns."""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from kesan.plans import responses, zones
from kesan.plans.batch import SurveyBatch
from kesan.sources import zones as zone_io
from kesan.sources.tables import SurveyTables


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_backfill_round_trip_and_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-zones-")
    tables = SurveyTables(spark, small_dir)
    first = zones.ingest(spark, tables, out)
    assert zone_io.marker_state(spark, f"{out}/_runs/backfill") == "done"
    clean = responses.clean_responses(spark, small_dir)
    cols = ["source_id", "row_pos", "event", "instansi", "kepuasan_terhadap_pemateri", "date"]
    stored = zones.read_clean_zone(spark, out)
    assert _rows(stored, cols) == _rows(clean, cols)
    assert sum(s.n_rows for s in first.shapes.collect()) == clean.count()
    # A rerun on unchanged input leaves the same stored rows.
    zones.ingest(spark, tables, out)
    assert _rows(zones.read_clean_zone(spark, out), cols) == _rows(clean, cols)
    raw = zone_io.read_zone(spark, out, "raw", zones.RAW_SCHEMA)
    assert raw.count() == first.raw.count() == zones.raw_rows(SurveyBatch(tables)).count() > 0


def test_weekly_run_replaces_only_its_events(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-zones-")
    tables = SurveyTables(spark, small_dir)
    zones.ingest(spark, tables, out)
    before = {r.event: (r.rows, r.load_timestamp) for r in zones.zone_summary(spark, out).collect()}
    r = zones.ingest(spark, tables, out, "2023-03-27 03:00:00")
    after = {r.event: (r.rows, r.load_timestamp) for r in zones.zone_summary(spark, out).collect()}
    touched = {row.event for row in r.clean.select("event").distinct().collect()}
    assert touched
    for ev, v in before.items():
        if ev not in touched:
            assert after[ev] == v
    for ev in touched:
        assert str(after[ev][1]).startswith("2023-04-03")


def test_empty_window_writes_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-zones-")
    r = zones.ingest(spark, SurveyTables(spark, small_dir), out, "2019-01-07 03:00:00")
    assert not r.ran
    assert zone_io.list_tables(spark, out) == []


def test_stored_columns_are_those_with_values(spark, small_dir):
    stored = {r.event_table: r for r in zones.clean_zone_export(spark, small_dir).collect()}
    listed = zones.prune_empty(spark, small_dir).groupBy("event_table").agg({"column_name": "collect_set"}).collect()
    assert stored and {e: r.n_columns for e, r in stored.items()} == {r[0]: len({*r[1], "date"}) for r in listed}


def test_zones_are_stored_with_the_denser_compression(spark):
    root = tempfile.mkdtemp(prefix="run-zones-")
    rows = spark.range(60).selectExpr("concat('event_', id % 4) event_table", "date_add(date'2024-01-01', cast(id % 5 as int)) date", "id")
    zone_io.write_zone(rows, root, "raw", "first")
    files = list(Path(root).glob("raw/run=first/event_table=*/date=*/*.parquet"))
    assert len(files) == 20 and all(f.name.endswith(".zstd.parquet") for f in files)
    assert sorted(r.id for r in spark.read.parquet(f"{root}/raw/run=first").collect()) == list(range(60))


def test_small_zone_files_hold_no_column_statistics(spark):
    root = tempfile.mkdtemp(prefix="run-zones-")
    rows = spark.range(6).selectExpr("'event' event_table", "date_add(date'2024-01-01', cast(id % 3 as int)) date", "id")
    zone_io.write_zone(rows, root, "clean", "first")
    files = list(Path(root).glob("clean/run=first/event_table=*/date=*/*.parquet"))
    assert len(files) == 3 and not any(pq.ParquetFile(f).metadata.row_group(0).column(0).is_stats_set for f in files)
    assert sorted(r.id for r in spark.read.parquet(f"{root}/clean/run=first").where("id > 2").collect()) == [3, 4, 5]
