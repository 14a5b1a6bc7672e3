"""Structured Streaming over sheet fetches.

`sheet_rows` arrives as a stream of Parquet files (one weekly fetch of
whole sheets, in any order and batching). Three jobs:

* fetch_dedupe_stream: every exported row once. `dropDuplicates` on
  (sheet_id, row_pos, fetched_at) keeps every key seen in the state store,
  with no watermark, so a copy is dropped however late it arrives.

* clean_zone_stream and weekly_counts_stream: keep a store of each sheet's
  current rows (its latest fetch) and, per micro-batch, recompute only the
  events whose sheets the batch touched. The store is a Parquet table
  partitioned by a hash bucket of sheet_id; a batch writes the buckets it
  touches into a folder of its own and then publishes a list that names each
  bucket's folder, so a stop at any time loses no sheet. A newer fetch of a
  sheet replaces its rows; an older fetch arriving late loses the
  max(fetched_at) comparison and changes nothing; repeated rows count once.

Every micro-batch step is idempotent, so a batch replayed after a restart
from the checkpoint leaves the same stores (foreachBatch is at-least-once).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from kesan import config
from kesan.functions.derive import week_start
from kesan.plans.batch import SurveyBatch, sheet_events
from kesan.sources import zones
from kesan.sources.sheets import current_sheet_snapshot
from kesan.sources.tables import SurveyTables, table_path
from kesan.session import materialize, work_dir

ROWS_SCHEMA = StructType([
    StructField("sheet_id", StringType()),
    StructField("row_pos", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("cells", ArrayType(StringType())),
])

# Hash buckets of the current-rows store; a micro-batch writes the buckets
# of the sheets it touches.
STORE_BUCKETS = 64


def read_fetch_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ROWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def fetch_dedupe_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream each distinct (sheet_id, row_pos, fetched_at) once into a
    Parquet sink (exactly-once through the sink's log); returns the sink."""
    rows = read_fetch_stream(spark, source, files_per_batch)
    out = rows.dropDuplicates(["sheet_id", "row_pos", "fetched_at"]).select(
        "sheet_id", "row_pos", "fetched_at", F.size("cells").cast("int").alias("n_cells"))
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema("sheet_id string, row_pos bigint, fetched_at timestamp, n_cells int").parquet(sink)


class CurrentRows:
    """Each sheet's current rows, by bucket.

        path/batch=<batch>/bucket=<bucket>/part-*.parquet
        path/_published/<version>    which batch's folder holds each bucket
    """

    LIST = "bucket int, folder string, batch long"

    def __init__(self, spark: SparkSession, path: str, buckets: int = STORE_BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def bucket(self, sheet_id) -> F.Column:
        return F.pmod(F.xxhash64(sheet_id), F.lit(self.buckets)).cast("int")

    def published(self) -> dict[int, tuple[str, int]]:
        """Folder and batch of every bucket that has rows."""
        return {r["bucket"]: (r["folder"], r["batch"]) for r in zones.read_version(self.spark, f"{self.path}/_published", self.LIST).collect()}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All current rows, or those of some buckets."""
        folders = [f"{self.path}/{folder}/bucket={b}" for b, (folder, _) in self.published().items() if buckets is None or b in buckets]
        return self.spark.read.schema(ROWS_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], ROWS_SCHEMA)

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Fold a micro-batch into the store; returns the touched sheet ids. A batch that is replayed after its merge changes nothing."""
        fresh = materialize(batch.select(*ROWS_SCHEMA.fieldNames()).withColumn("bucket", self.bucket(F.col("sheet_id"))), "stream-batch")
        held = self.published()
        if batch_id > max((b for _, b in held.values()), default=-1):
            touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
            merged = current_sheet_snapshot(self.read(touched).unionByName(fresh.drop("bucket")))
            folder = f"batch={batch_id}-{uuid4().hex[:12]}"
            merged.withColumn("bucket", self.bucket(F.col("sheet_id"))).write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
            held |= {b: (folder, batch_id) for b in touched}
            zones.add_version(self.spark.createDataFrame([(b, *x) for b, x in held.items()], self.LIST), f"{self.path}/_published")
        return fresh.select("sheet_id").distinct()


def _affected(tables: SurveyTables, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Event tables of the touched sheets, and all sheets of those tables."""
    ev = sheet_events(tables.listing)
    hit = ev.join(touched, "sheet_id", "left_semi").select("event_table").distinct()
    sheets = ev.join(hit, "event_table", "left_semi").select("sheet_id")
    return hit, sheets


def _per_batch(tables: SurveyTables, store: CurrentRows, sink: str, compute: Callable[[SurveyBatch], DataFrame],
               as_of: str | datetime = config.DEFAULT_AS_OF) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        touched = store.merge(batch, batch_id)
        events, sheets = _affected(tables, touched)
        rows = store.read().join(sheets, "sheet_id", "left_semi")
        result = compute(SurveyBatch(tables.replace(sheet_rows=rows), None, as_of))
        # An event whose rows are all gone must be replaced too: each touched one
        # gets a row with nothing but its name, which readers leave out.
        result = result.unionByName(events, allowMissingColumns=True)
        (materialize(result, "stream-result").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_table").parquet(sink))

    return handle


def _results(tables: SurveyTables, sink: str, compute: Callable[[SurveyBatch], DataFrame]) -> DataFrame:
    """What a stream has stored; no rows if it never had any to store."""
    if zones.path_exists(tables.spark, sink):
        return tables.spark.read.parquet(sink)
    return compute(SurveyBatch(tables.replace(sheet_rows=tables.spark.createDataFrame([], ROWS_SCHEMA)))).limit(0)


def clean_zone_stream(spark: SparkSession, tables: SurveyTables, source: str, out_root: str, checkpoint: str,
                      as_of: str | datetime = config.DEFAULT_AS_OF,
                      files_per_batch: int | None = None) -> DataFrame:
    """Keep a clean zone (partitioned by event table) equal to the batch
    ingest of every sheet's latest fetch; returns the stored clean rows."""
    store = CurrentRows(spark, f"{out_root}/current")
    sink = f"{out_root}/clean"
    clean = lambda b: b.clean_with_table
    handle = _per_batch(tables, store, sink, clean, as_of)
    _run(read_fetch_stream(spark, source, files_per_batch).writeStream.foreachBatch(handle), checkpoint)
    return _results(tables, sink, clean).where("source_id is not null")


def weekly_counts_stream(spark: SparkSession, tables: SurveyTables, source: str, out_root: str,
                         checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running weekly response counts per event, recomputed for the events
    each micro-batch touches; returns (event, week_start, n_responses)."""
    store = CurrentRows(spark, f"{out_root}/current")
    sink = f"{out_root}/weekly_counts"

    def counts(b: SurveyBatch) -> DataFrame:
        h = b.harmonised.where(F.col("timestamp").isNotNull()).join(
            b.sheets.select(F.col("sheet_id").alias("source_id"), "event_table"), "source_id")
        return h.groupBy("event_table", "event", week_start(F.to_date("timestamp")).alias("week_start")).agg(
            F.count(F.lit(1)).alias("n_responses"))

    handle = _per_batch(tables, store, sink, counts)
    _run(read_fetch_stream(spark, source, files_per_batch).writeStream.foreachBatch(handle), checkpoint)
    out = _results(tables, sink, counts).where("n_responses is not null")
    return out.groupBy("event", "week_start").agg(F.sum("n_responses").cast("bigint").alias("n_responses"))


# ---------------------------------------------------------------- jobs over a folder


def stream_source(root: str, name: str = "sheet_rows") -> str:
    """Stream source of a table: a glob over its Parquet file(s), so new
    fetch files landing beside (or inside) the table are picked up."""
    return f"{table_path(root, name)}*"


STREAM_INGEST_COLUMNS = ("event", "source_id", "row_pos", "timestamp", "date", "instansi",
                         "kepuasan_terhadap_keseluruhan_acara")


def streaming_fetch_dedupe(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each exported sheet row once, streamed from the folder's sheet_rows."""
    out = out_root or work_dir(spark, "stream-dedupe")
    return fetch_dedupe_stream(spark, stream_source(root), f"{out}/rows", f"{out}/checkpoint")


def stream_sheet_rows_ingest(spark: SparkSession, root: str, out_root: str | None = None,
                             as_of: str | datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Clean zone kept by a stream over the folder's sheet_rows."""
    out = out_root or work_dir(spark, "stream-ingest")
    clean = clean_zone_stream(spark, SurveyTables(spark, root), stream_source(root), out,
                              f"{out}/checkpoint", as_of)
    return clean.select(*STREAM_INGEST_COLUMNS)


def streaming_weekly_response_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Weekly response counts per event kept by a stream over sheet_rows."""
    out = out_root or work_dir(spark, "stream-weekly")
    return weekly_counts_stream(spark, SurveyTables(spark, root), stream_source(root), out,
                                f"{out}/checkpoint")
