"""Stored zones (raw and clean), what is published of them, and run markers.

    <root>/<zone>/run=<run>/event_table=<event>/date=<day>/part-*.parquet
    <root>/_published/<version>     which run holds each event

A run writes each zone into a folder of its own, in a number of jobs that does
not grow with the events. Then it publishes its events by adding a version of
the list that names a run for every event. Readers take the newest complete
version, so they see both zones change at once, and nothing of a run that
stopped. An event without rows left is published too, which empties it.

Run markers are tiny JSON datasets: 'started' at the start of a run, 'done' once
it is published.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kesan.session import file_system, shuffles_released


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def list_tables(spark: SparkSession, zone: str) -> list[str]:
    """Names of the folders in a folder, without hidden ones."""
    if not path_exists(spark, zone):
        return []
    fs, p = file_system(spark, zone)
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def write_zone(rows: DataFrame, root: str, zone: str, run: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add rows to a run's part of a zone, by event and day. No reader sees them before `publish`.

    finish: the last step, for one that makes rows larger; it runs after the rows are shuffled to their files.
    """
    # Most files hold one event's day. There, statistics of each column take more room than they save readers.
    writer = finish(rows.hint("rebalance", "event_table", "date")).write.mode("append").options(
        **{"compression": "zstd", "parquet.column.statistics.enabled": "false"})
    with shuffles_released(rows.sparkSession):
        writer.partitionBy("event_table", "date").parquet(f"{root}/{zone}/run={run}")


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of a list's versions that were written to their end, oldest first."""
    return [v for v in list_tables(spark, folder) if path_exists(spark, f"{folder}/{v}/_SUCCESS")]


def read_version(spark: SparkSession, folder: str, schema: str, version: str | None = None) -> DataFrame:
    """A version of a list, by default the newest complete one; without any, no rows."""
    done = complete_versions(spark, folder)
    version = version or (done[-1] if done else None)
    return spark.read.schema(schema).parquet(f"{folder}/{version}") if version else spark.createDataFrame([], schema)


def add_version(rows: DataFrame, folder: str) -> None:
    """Add a version to a list. Of two that are added at once, the later one fails and can be tried again."""
    versions = list_tables(rows.sparkSession, folder)
    rows.coalesce(1).write.parquet(f"{folder}/{int(versions[-1]) + 1 if versions else 1:010d}")


PUBLISHED = "event_table string, run string, loaded timestamp"


def published(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """(event_table, run, loaded) of every event: which run holds it, and the load time of its rows."""
    return read_version(spark, f"{root}/_published", PUBLISHED, version)


def publish(events: DataFrame, root: str, run: str) -> None:
    """Let readers take these events (event_table, loaded) from `run`, and all others from where they were."""
    others = published(events.sparkSession, root).join(events, "event_table", "left_anti")
    add_version(others.unionByName(events.select("event_table", F.lit(run).alias("run"), "loaded")), f"{root}/_published")


def unused_runs(spark: SparkSession, root: str, kept_versions: int = 2) -> list[str]:
    """Folders of runs that none of the newest `kept_versions` lists names.

    No reader that started with one of these lists needs them. Nothing is deleted
    here: that is left to whoever looks after the store. Don't ask while a run writes.
    """
    lists = complete_versions(spark, f"{root}/_published")[-kept_versions:]
    used = {f"run={r['run']}" for v in lists for r in published(spark, root, v).select("run").distinct().collect()}
    return [f"{root}/{zone}/{run}" for zone in ("raw", "clean") for run in list_tables(spark, f"{root}/{zone}") if run not in used]


def read_zone(spark: SparkSession, root: str, zone: str, schema: str, version: str | None = None) -> DataFrame:
    """All published rows of a zone as one relation. Columns that an event doesn't store are null.

    schema: the columns, without event_table and date, which come from the folders.
    version: of the published list, by default the newest. Only the folders of runs that the list names are opened, however many there are.
    """
    full = f"{schema}, run string, event_table string, date date"
    current = published(spark, root, version)
    used = {f"run={r['run']}" for r in current.select("run").distinct().collect()}
    folders = [f"{root}/{zone}/{run}" for run in list_tables(spark, f"{root}/{zone}") if run in used]
    if not folders:
        return spark.createDataFrame([], full).drop("run")
    rows = spark.read.schema(full).option("basePath", f"{root}/{zone}").parquet(*folders)
    # An empty name has the folder of missing values.
    rows = rows.withColumn("event_table", F.coalesce("event_table", F.lit("")))
    return rows.join(current, ["run", "event_table"], "left_semi").drop("run")


def write_marker(spark: SparkSession, path: str, state: str, **fields) -> None:
    """Set a run's state marker: a one-row JSON dataset, replaced on each
    change of state ('started', then 'done')."""
    row = {"state": state, "written_at": datetime.now(timezone.utc).isoformat(),
           **{k: str(v) for k, v in fields.items()}}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(path)


def marker_state(spark: SparkSession, path: str) -> str | None:
    """State of a run marker, or None when the run never started."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    rows = spark.read.json(path).select("state").collect()
    return rows[0]["state"] if rows else None
