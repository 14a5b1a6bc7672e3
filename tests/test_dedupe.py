"""Keep-last deduplication equals a brute-force grouping on rows built here."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kesan.operators.cleanse import dedupe_keep_last
from kesan.session import materialize, split_repeated, step_tables_removed
from kesan.sources.sheets import current_sheet_snapshot


def test_keep_last_by_row_position(spark):
    rows = [
        ("s1", 1, "10:00", "a", None, {"x": "1"}),
        ("s1", 2, "09:00", "a", None, {"x": "1"}),   # same answers later in the sheet: survives
        ("s1", 3, "11:00", "a", "d2", {"x": "1"}),   # another day: its own group
        ("s1", 4, "12:00", "b", None, {"x": "1"}),
        ("s1", 5, "12:30", "b", None, {"x": "2"}),   # extras differ
        ("s1", 6, "13:00", None, None, {}),
        ("s1", 7, "13:30", None, None, {}),          # nulls compare equal
    ]
    df = spark.createDataFrame(rows, "source_id string, row_pos bigint, timestamp string, answer string, "
                                     "day string, extras map<string,string>")
    got = sorted((r.source_id, r.row_pos, r.timestamp) for r in dedupe_keep_last(df).collect())
    assert got == [("s1", 2, "09:00"), ("s1", 3, "11:00"), ("s1", 4, "12:00"), ("s1", 5, "12:30"),
                   ("s1", 7, "13:30")]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"s{i % 3}", i, str(i), str(i % 7), None, {"k": str(i % 2)}) for i in range(200)]
    df = spark.createDataFrame(rows, "source_id string, row_pos bigint, timestamp string, answer string, "
                                     "day string, extras map<string,string>")
    a = sorted(dedupe_keep_last(df.repartition(1)).collect())
    b = sorted(dedupe_keep_last(df.repartition(13)).collect())
    assert a == b


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")


def test_only_repeated_rows_are_shuffled(spark):
    # Made-up rows: an old fetch, and a row of the new one that was exported twice.
    rows = spark.createDataFrame(
        [("a", 1, 1, ["old"]), ("a", 1, 2, ["x"]), ("a", 1, 2, ["x"]), ("a", 2, 2, ["y"]), ("b", 1, 1, ["z"])],
        "sheet_id string, row_pos long, fetched_at long, cells array<string>")
    current = current_sheet_snapshot(rows)
    assert sorted((r.sheet_id, r.row_pos, r.cells) for r in current.collect()) == [("a", 1, ["x"]), ("a", 2, ["y"]), ("b", 1, ["z"])]
    answers = spark.createDataFrame([("s", 1, None, {"q": "1"}), ("s", 2, None, {"q": "1"}), ("s", 3, None, None)],
                                    "source_id string, row_pos long, timestamp timestamp_ntz, extras map<string,string>")
    kept = dedupe_keep_last(answers)
    assert sorted(r.row_pos for r in kept.collect()) == [2, 3]
    assert _shuffles(current) == _shuffles(kept) == 0


def test_rows_stay_in_place_however_many_are_repeated(spark):
    rows = spark.range(5000).select((F.col("id") % 4000).alias("k"), "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the repeated hashes were more than Spark sends to every task by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        once, repeated = split_repeated(rows, F.xxhash64("k"))
        assert _shuffles(once) == _shuffles(repeated) == 0
        alone, others = {r.id for r in once.collect()}, {r.id for r in repeated.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert alone | others == set(range(5000)) and not alone & others
    assert others >= {i for i in range(5000) if i % 4000 < 1000} and len(alone) > 2900


def test_shuffle_files_go_when_a_table_is_stored(spark, monkeypatch):
    # Spark takes the setting when the query starts, and callers find their own again.
    setting, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before = spark.conf.get(setting, None)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(setting)), write(self, path)))
    assert materialize(spark.range(10).groupBy("id").count(), "counts").count() == 10
    assert seen == ["true"] and spark.conf.get(setting, None) == before


def test_a_steps_own_tables_go_at_its_end(spark):
    kept = materialize(spark.range(3), "kept")
    with step_tables_removed(spark):
        own = materialize(kept, "own").inputFiles()
    assert own and not any(Path(urlparse(f).path).parent.exists() for f in own)
    assert materialize(kept, "later").count() == kept.count() == 3
