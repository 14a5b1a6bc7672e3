"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial of its bytes. Chunks are hashed on their
own and combined by length-shifted arithmetic: the hash of `ab` is the hash of
`a` times the base to the length of `b`, plus the hash of `b`. So a huge text is
hashed chunk by chunk, in any grouping. Texts with equal fingerprints are then
compared chunk by chunk, each group of equal chunks being counted before it is
shuffled; no task needs two whole texts or a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan.session import materialize

#: Two prime moduli; products of two remainders fit 64-bit integers.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 69_069_069)
#: Bytes hashed as one chunk, and bytes compared as one chunk.
HASH_CHUNK = 4096
COMPARE_CHUNK = 65_536


def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    """base ** 0 ... base ** (count - 1), by doubling."""
    out = np.ones(1, np.int64)
    while len(out) < count:
        out = np.concatenate([out, out * pow(base, len(out), modulus) % modulus])
    return out[:count]


def combine(left: tuple[int, int], right: tuple[int, int], base: int, modulus: int) -> tuple[int, int]:
    """(hash, length) of two adjoining pieces together."""
    return (left[0] * pow(base, right[1], modulus) + right[0]) % modulus, left[1] + right[1]


def fingerprint(data: bytes, base: int, modulus: int) -> int:
    """The polynomial of the bytes, hashed by chunks that are combined in one step."""
    values = np.frombuffer(data, np.uint8).astype(np.int64) + 1
    if len(values) <= HASH_CHUNK:
        return int((values * _POWERS[base, modulus][HASH_CHUNK - len(values):]).sum() % modulus)
    head = len(values) % HASH_CHUNK
    chunks = (values[head:].reshape(-1, HASH_CHUNK) * _POWERS[base, modulus]).sum(1) % modulus
    shift = _powers(pow(base, HASH_CHUNK, modulus), modulus, len(chunks) + 1)[::-1]
    first = int((values[:head] * _POWERS[base, modulus][HASH_CHUNK - head:]).sum() % modulus)
    return (first * int(shift[0]) + int((chunks * shift[1:] % modulus).sum())) % modulus


_POWERS = {(b, m): _powers(b, m, HASH_CHUNK)[::-1].copy() for b, m in zip(BASES, MODULI)}


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        values = [[fingerprint(x.as_buffer(), b, m) for x in texts] for b, m in zip(BASES, MODULI)]
        marks = np.array(values[0], np.int64) << 31 | np.array(values[1], np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(marks)],
                                         names=[*batch.schema.names[:-1], "mark"])


def normalised(text: Column) -> Column:
    """The text with each run of spaces and control characters 9 to 13 as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark_bits: int = 62) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same after `normalised`; null counts as
    empty, so null and empty texts form one group. keep_id is the smallest id of
    the group, and kept marks the row that stays. Rows without an id stay only
    if no row of the group has one. Of repeated rows with the same id and text,
    all count in group_size and carry the same verdict. Other columns are
    ignored. An empty table gives an empty result.

    mark_bits shortens the fingerprints; fewer bits give more false matches for
    the comparison to part, never other results.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    marked = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("size"),
                          F.col("text").cast("binary").alias("text"))
    marked = materialize(
        marked.mapInArrow(_fingerprints, "doc_id long, text_sha256 string, size int, mark long")
        .withColumn("mark", F.col("mark").bitwiseAND(F.lit((1 << mark_bits) - 1))), "fingerprints")
    group = ["mark", "size"]

    several = marked.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    suspects = marked.join(several, group, "left_semi").select("doc_id", *group).distinct()
    chunks = texts.withColumn("text", F.col("text").cast("binary")).join(suspects, "doc_id").where(
        F.octet_length("text") == F.col("size")).select(*group, F.explode(F.transform(
            F.sequence(F.lit(0), F.floor(F.col("size") / COMPARE_CHUNK)),
            lambda k: F.struct(k.alias("k"), F.substring("text", k * COMPARE_CHUNK + 1, F.lit(COMPARE_CHUNK)).alias("part")))).alias("c"))
    differing = chunks.select(*group, "c.*").groupBy(*group, "k", "part").agg(F.count(F.lit(1)).alias("n")).groupBy(
        *group, "k").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(*group).distinct()

    # Where chunks differ under one fingerprint, the digest of the text parts the group.
    apart = marked.join(differing.withColumn("differs", F.lit(True)), group, "left").withColumn(
        "part", F.when(F.col("differs"), F.col("text_sha256")).otherwise(F.lit("")))
    keys = [*group, "part"]
    kept = apart.groupBy(*keys).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return apart.join(kept, keys).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
