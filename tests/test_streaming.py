"""Streaming jobs settle on the batch results, in any batching."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kesan.plans import responses
from kesan.streaming import fetches
from kesan.sources.tables import SurveyTables


def _split(spark, folder):
    # The fetches land as several files, newest first, to give the stream
    # several micro-batches in an unhelpful order.
    d = tempfile.mkdtemp(prefix="run-stream-")
    rows = spark.read.parquet(f"{folder}/sheet_rows.parquet")
    rows.repartition(5, "fetched_at").sortWithinPartitions(F.desc("fetched_at")).write.parquet(f"{d}/src")
    return d


def test_stream_clean_zone_equals_batch(spark, small_dir):
    d = _split(spark, small_dir)
    got = fetches.clean_zone_stream(spark, SurveyTables(spark, small_dir), f"{d}/src", f"{d}/out", f"{d}/ck",
                                    files_per_batch=1)
    want = responses.clean_responses(spark, small_dir)
    cols = [c for c in want.columns if c != "extras"]
    assert sorted(got.select(*cols).collect(), key=repr) == sorted(want.select(*cols).collect(), key=repr)
    # Restarting from the checkpoint changes nothing.
    again = fetches.clean_zone_stream(spark, SurveyTables(spark, small_dir), f"{d}/src", f"{d}/out", f"{d}/ck",
                                      files_per_batch=1)
    assert again.count() == want.count()


def test_stream_dedupe_equals_distinct(spark, small_dir):
    d = _split(spark, small_dir)
    got = fetches.fetch_dedupe_stream(spark, f"{d}/src", f"{d}/sink", f"{d}/ck", files_per_batch=2)
    want = spark.read.parquet(f"{small_dir}/sheet_rows.parquet").select("sheet_id", "row_pos", "fetched_at").distinct()
    assert sorted(got.select("sheet_id", "row_pos", "fetched_at").collect()) == sorted(want.collect())
    fetches.fetch_dedupe_stream(spark, f"{d}/src", f"{d}/sink", f"{d}/ck", files_per_batch=2)
    assert got.count() == want.count()


def test_stream_weekly_counts_equal_batch(spark, small_dir):
    from kesan.functions.derive import week_start

    d = _split(spark, small_dir)
    got = fetches.weekly_counts_stream(spark, SurveyTables(spark, small_dir), f"{d}/src", f"{d}/out", f"{d}/ck",
                                       files_per_batch=2)
    h = responses.harmonised_responses(spark, small_dir).where(F.col("timestamp").isNotNull())
    want = h.groupBy("event", week_start(F.to_date("timestamp")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_responses"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_stop_while_the_store_is_written_loses_no_sheet(spark, monkeypatch):
    """Made-up fetches of many sheets; the second batch stops once before and once after it is published."""
    rows = lambda sheets, day: spark.createDataFrame(
        [(f"s{k}", 1, datetime(2024, 1, day), [str(day)]) for k in sheets], fetches.ROWS_SCHEMA)
    store = fetches.CurrentRows(spark, tempfile.mkdtemp(prefix="run-store-") + "/current", buckets=4)
    held = lambda: {r.sheet_id: r.cells[0] for r in store.read().collect()}
    store.merge(rows(range(20), 1), 0)
    before = held()
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(fetches.zones, "add_version", lambda *a: (_ for _ in ()).throw(InterruptedError()))
        store.merge(rows(range(10, 30), 8), 1)
    assert held() == before and len(before) == 20
    for _ in range(2):
        touched = store.merge(rows(range(10, 30), 8), 1)
        assert touched.count() == 20
        assert held() == {f"s{k}": "1" if k < 10 else "8" for k in range(30)}


def test_streams_without_any_row(spark, small_dir):
    d = tempfile.mkdtemp(prefix="run-stream-")
    spark.createDataFrame([], fetches.ROWS_SCHEMA).write.parquet(f"{d}/src")
    tables = SurveyTables(spark, small_dir)
    assert fetches.clean_zone_stream(spark, tables, f"{d}/src", f"{d}/clean", f"{d}/ck1").collect() == []
    assert fetches.weekly_counts_stream(spark, tables, f"{d}/src", f"{d}/weekly", f"{d}/ck2").collect() == []
