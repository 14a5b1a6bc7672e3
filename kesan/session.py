"""Session settings and shared folders.

Jobs that write intermediate tables or stream checkpoints put them under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`), read from the
session. Only a local session without that setting gets a fresh folder under
the system temporary directory (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (broadcast only when a side is measured small) and splits
# skewed join partitions; partitions coalesce after shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be set (spark.checkpoint.dir). A local session
    without it gets its own fresh folder, set on the context so that
    DataFrame.checkpoint() uses it too.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="kesan-checkpoint-")
    sc.setCheckpointDir(d)
    return (sc.getCheckpointDir() or d).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/kesan-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries that run within are deleted when each query ends.

    Otherwise they stay on the disks until the JVM happens to collect its garbage,
    so a job of many steps would hold the shuffles of all its steps at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_step_tables: ContextVar[list[str] | None] = ContextVar("step_tables", default=None)


@contextmanager
def step_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Tables that `materialize` stores within are deleted at its end.

    For a step whose result is stored elsewhere: no DataFrame made within may be used later.
    """
    stored: list[str] = []
    token = _step_tables.set(stored)
    try:
        yield
    finally:
        _step_tables.reset(token)
        for path in stored:
            fs, p = file_system(spark, path)
            fs.delete(p, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read
    it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing the whole upstream plan) and lets later scans prune columns,
    which an RDD checkpoint cannot.
    """
    path = work_dir(df.sparkSession, name)
    if (stored := _step_tables.get()) is not None:
        stored.append(path)
    with shuffles_released(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Bits of a filter for hashes: 8 MB, whatever the number of rows.
FILTER_BITS = 1 << 26


def hash_filter(hashes: DataFrame, key: str) -> DataFrame:
    """A bitmap of fixed size (bucket, bits) with the bits of these hashes set."""
    bit = F.pmod(key, F.lit(FILTER_BITS))
    return hashes.groupBy(F.bitmap_bucket_number(bit).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("__bits"))


def with_match(rows: DataFrame, key: str, bits: DataFrame) -> DataFrame:
    """`rows` with __match: true for every hash of a `hash_filter`, and for few others, which share a bit with one.

    Every task gets the whole filter, so the rows are never shuffled.
    """
    bit = F.pmod(key, F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8) + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("__bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "__bucket", "left")
    return found.withColumn("__match", F.coalesce(F.call_function("getbit", byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("__bucket", "__bits")


def split_repeated(df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
    """`df` in two parts: rows whose hash no other row has, and all others.

    Rows with equal keys are all in the second part, so only that part needs
    an exact comparison. It can also hold a few rows whose hashes agree by chance,
    or whose bit in the filter does. Only hashes are shuffled to tell the parts apart,
    however many rows are repeated.
    """
    hashed = df.withColumn("__hash", key_hash)
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = with_match(hashed, "__hash", materialize(hash_filter(repeated, "__hash"), "repeated-hashes")).drop("__hash")
    return marked.where("not __match").drop("__match"), marked.where("__match").drop("__match")
