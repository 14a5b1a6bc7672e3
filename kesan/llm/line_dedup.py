"""Repeated and nearly repeated lines, by a segment-partition join on edit distance.

A line within `edits` edits of another leaves at least one of its `edits` + 1
segments unchanged. Each distinct line is indexed by its segments, under its
length. A line probes the index for every length that it can reach, with its
substrings at the few places where a segment of that length can lie. What is
found is verified with a banded edit distance.

For a single edit, the rest of two lines beside the common segment must also
agree in its first or its last half; pairs without that never leave the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan.session import hash_filter, materialize, with_match


def _piece(start: Column | int, length: Column) -> Column:
    """Characters of the line from `start`, counted from 0."""
    return F.substring("line", start + F.lit(1), length)


def _signatures(edits: int, probe: bool) -> Column:
    """Structs (key) of a line of length n; (key, head, tail) for a single edit.

    Index: its own segments. Probe: for each shorter length down to n - edits,
    and each segment that a line of that length has, the substrings at every
    place to which edits can have moved it.
    """
    n, parts, found = F.col("n"), edits + 1, []
    for less in range(edits + 1 if probe else 1):
        length = n - less
        for k in range(parts):
            start, end = F.floor(length * k / parts), F.floor(length * (k + 1) / parts)
            # k edits at most lie before the segment when it is the first unchanged one, and edits - k behind it.
            low, high = (max(-k, less - (edits - k)), min(k, less + (edits - k))) if probe else (0, 0)
            for move in range(low, high + 1):
                at, size = start + move, end - start
                signature = [F.xxhash64(length, F.lit(k), _piece(at, size)).alias("key")]
                if edits == 1:
                    # With two segments, what is beside the common one is in one piece.
                    rest, half = (at + size if k == 0 else F.lit(0)), F.floor((length - size) / 2)
                    signature += [F.hash(_piece(rest, half)).alias("head"), F.hash(_piece(rest + half + less, length - size - half)).alias("tail")]
                found.append(F.struct(*signature))
    return F.array(*found)


def _only(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines whose id is wanted. A filter of fixed size first drops most others where they are read."""
    near = with_match(lines, "line_id", hash_filter(wanted, "line_id")).where("__match")
    return near.select("line_id", "line").distinct().join(wanted, "line_id", "left_semi")


def near_lines(lines: DataFrame, edits: int = 1) -> DataFrame:
    """(a, b, distance): ids of distinct lines within `edits` edits, a < b.

    lines: (line_id, line), the id being the line's xxhash64; repeats count once.
    """
    sized = lines.select("line").distinct().select(F.xxhash64("line").alias("line_id"), F.length("line").alias("n"), "line")
    index = sized.select(F.col("line_id").alias("x"), F.inline(_signatures(edits, False)))
    probes = sized.select(F.col("line_id").alias("y"), F.inline(_signatures(edits, True))).withColumnsRenamed(
        {"head": "head_y", "tail": "tail_y"})
    alike = (F.col("head") == F.col("head_y")) | (F.col("tail") == F.col("tail_y")) if edits == 1 else F.lit(True)
    pairs = materialize(probes.join(index, "key").where((F.col("x") != F.col("y")) & alike).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "line-pairs")
    involved = pairs.select(F.col("a").alias("line_id")).unionByName(pairs.select(F.col("b").alias("line_id"))).distinct()
    texts = materialize(_only(lines, materialize(involved, "line-ids")), "line-texts")
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return both.withColumn("distance", F.levenshtein("line_a", "line_b", edits)).where("distance >= 0").select("a", "b", "distance")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 1, shortest: int = 16) -> DataFrame:
    """One row for each line that goes: doc_id, line_no, line_id, first_doc_id, edits.

    A line goes if an equal line (edits 0), or one within `edits` edits, comes
    earlier: in a document with a smaller id, or before it in the same document.
    first_doc_id has the first occurrence of the earliest such line. Lines end at
    line feeds and count from 0. Those shorter than `shortest` characters go only
    for equal lines, as a few edits make another word of them. Empty lines always
    stay, and so do lines of null texts and of rows without an id. Rows
    with the same id are one document; of their lines with one number and text,
    only the first counts. Other columns are ignored.
    """
    if shortest <= edits:
        raise ValueError("shortest must exceed edits, so that every segment has a character")
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line")).where(
        F.length("line") > 0)
    line_id = F.xxhash64("line").alias("line_id")
    places = materialize(lines.select("doc_id", "line_no", line_id), "line-places")
    first = materialize(places.groupBy("line_id").agg(
        F.min("doc_id").alias("first_doc_id"), F.min_by("line_no", F.struct("doc_id", "line_no")).alias("first_line_no")), "first-lines")
    near = near_lines(lines.where(F.length("line") >= shortest).select(line_id, "line"), edits)
    near = near.select("a", "b", "distance").unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))
    earlier = near.join(first.withColumnRenamed("line_id", "b"), "b").groupBy(F.col("a").alias("line_id")).agg(
        F.min(F.struct("first_doc_id", "first_line_no", "distance")).alias("other"))
    judged = places.join(first, "line_id").join(earlier, "line_id", "left")
    own = F.struct("first_doc_id", "first_line_no")
    nearer = F.col("other").isNotNull() & (F.struct("other.first_doc_id", "other.first_line_no") < own)
    again = (F.col("doc_id") != F.col("first_doc_id")) | (F.col("line_no") != F.col("first_line_no"))
    return judged.where(nearer | again).select(
        "doc_id", "line_no", "line_id", F.when(again, F.col("first_doc_id")).otherwise(F.col("other.first_doc_id")).alias("first_doc_id"),
        F.when(again, F.lit(0)).otherwise(F.col("other.distance")).cast("int").alias("edits")).distinct()


def without_lines(docs: DataFrame, gone: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that `repeated_lines` names; other columns stay."""
    numbers = gone.groupBy(F.col("doc_id").alias(id_col)).agg(F.collect_set("line_no").alias("__gone"))
    kept = F.filter(F.split(text_col, "\n", -1), lambda line, k: ~F.array_contains("__gone", k))
    return docs.join(numbers, id_col, "left").withColumn(
        text_col, F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))).drop("__gone")
