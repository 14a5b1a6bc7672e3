"""Erased people leave both zones and stay away. The expected zones come from an ingest of sheets without their rows."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kesan.plans import  responses, zones
from kesan.sources import zones as zone_io
from kesan.sources.tables import SurveyTables


def stored(spark, out):
    """All published rows of both zones."""
    raw = zone_io.read_zone(spark, out, "raw", zones.RAW_SCHEMA).withColumn("cells", F.array_sort(F.map_entries("cells")))
    clean = zone_io.read_zone(spark, out, "clean", zones.STORED_SCHEMA).withColumn("extras", F.array_sort(F.map_entries("extras")))
    return [sorted(map(repr, map(tuple, x.select(*sorted(x.columns)).collect()))) for x in (raw, clean)]


def without(spark, tables, gone):
    ids = spark.createDataFrame(list(gone), "sheet_id string, row_pos long")
    return tables.replace(sheet_rows=tables.rows.join(ids, ["sheet_id", "row_pos"], "left_anti").select(*tables.rows.columns))


def test_only_folders_of_published_runs_are_opened(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-erase-")
    tables = SurveyTables(spark, small_dir)
    for _ in range(3):
        zones.ingest(spark, tables, out)
    runs = zone_io.list_tables(spark, f"{out}/clean")
    files = zones.read_clean_zone(spark, out).inputFiles()
    opened = {r for r in runs if any(r in f for f in files)}
    assert len(runs) == 3 and len(opened) == 1
    unused = zone_io.unused_runs(spark, out, kept_versions=2)
    assert len(unused) == 2 and not any(r in f for r in opened for f in unused)
    assert zones.read_clean_zone(spark, out).count() == responses.clean_responses(spark, small_dir).count()
