"""Approximate nearest neighbours by cosine: a neighbour graph and greedy search in it.

The graph is built by NN-descent: a neighbour of a neighbour is likely to be a
neighbour. Every vector starts with the best of a few random cells that it lies
in. In each round a vector's neighbours, in both directions, are compared with
one another, and each keeps the best it has met, until hardly any list changes.

A search starts at the query's own place and moves on to the neighbours of the
best vectors found so far, as long as that finds better ones. The final order
uses exact cosines in double precision.

Equal vectors make one node of the graph, so large groups of copies cost nothing
and don't crowd out other neighbours. A vector with very many neighbours has
them dealt into parts, and every two parts are compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kesan.session import materialize


@dataclass(frozen=True)
class Settings:
    """degree: neighbours kept for each vector; cells, cell_rows: random cells that
    a vector starts in and their usual size; part: neighbours compared at once;
    settled: share of changed entries at which the graph is done; beam: vectors
    from which a search goes on."""

    degree: int = 24
    cells: int = 4
    cell_rows: int = 160
    part: int = 64
    settled: float = 0.05
    beam: int = 128


def _list_values(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _prepared(batches: Iterator[pa.RecordBatch], settings: Settings, bits: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors in half precision, and the cell of each under several sets of random planes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        v = _list_values(batch.column(1), float)
        v = (v / np.abs(v).max(1, keepdims=True))
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        planes = np.random.default_rng(0).standard_normal((v.shape[1], settings.cells * bits))
        side = (v @ planes > 0).reshape(len(v), settings.cells, bits)
        cells = (side * (1 << np.arange(bits))).sum(2) + np.arange(settings.cells) * (1 << bits)
        offsets = np.arange(len(v) + 1, dtype=np.int32) * settings.cells
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x.tobytes() for x in v.astype(np.float16)], pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells.ravel().astype(np.int64)))], names=["id", "unit", "cells"])


def _matrix(units: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float16).reshape(len(units), -1).astype(np.float32)


def _compared(batches: Iterator[pa.RecordBatch], best: int, names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """For each vector on the left of a row, the `best` most similar ones on the right that are above its floor.

    Columns: left ids, vectors and floors; right ids and vectors.
    """
    for batch in batches:
        out = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.float32)]]
        for k in range(batch.num_rows):
            left, units, floors, right, others = (batch.column(c)[k].values for c in range(5))
            left, floors, right = (x.to_numpy(zero_copy_only=False) for x in (left, floors, right))
            near = _matrix(units) @ _matrix(others).T
            near[left[:, None] == right] = -2
            n = min(best, len(right))
            top = np.argpartition(-near, n - 1, axis=1)[:, :n]
            value = np.take_along_axis(near, top, 1)
            row, place = np.nonzero(value > np.maximum(floors, -1.5)[:, None])
            out[0].append(left[row]), out[1].append(right[top[row, place]]), out[2].append(value[row, place])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=[*names, "near"])


def _best(edges: DataFrame, degree: int) -> DataFrame:
    edges = edges.groupBy("src", "dst").agg(F.max("near").alias("near"), F.max("old").alias("old"))
    rank = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("near"), "dst"))
    return edges.withColumn("k", rank).where(F.col("k") <= degree).drop("k")


def _parts(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Gather (id, unit, floor) by key, in parts of about `size` rows."""
    counts = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    return (rows.join(counts, key).groupBy(key, F.pmod(F.xxhash64("id"), "parts").alias("part"))
            .agg(*[F.collect_list(c).alias(f"{c}s") for c in ("id", "unit", "floor")]).drop("part"))


def met_within(rows: DataFrame, key: str, size: int, best: int) -> DataFrame:
    """(src, dst, near): for each row (id, unit, floor), the `best` most similar ones in each part of its key's rows."""
    parts = _parts(rows, key, size)
    others = parts.select(key, F.col("ids").alias("d"), F.col("units").alias("e"))
    return parts.join(others, key).select("ids", "units", "floors", "d", "e").mapInArrow(
        functools.partial(_compared, best=best, names=("src", "dst")), "src long, dst long, near float")


def _floors(graph: DataFrame, key: str, size: int) -> DataFrame:
    """The least similarity that each full list of `size` entries still has; -2 for shorter lists."""
    return graph.groupBy(F.col(key).alias("id")).agg(
        F.when(F.count(F.lit(1)) < size, F.lit(-2.0)).otherwise(F.min("near")).cast("float").alias("floor"))


def _hubs(graph: DataFrame) -> DataFrame:
    """(hub, id): neighbours in both directions."""
    return graph.select(F.col("src").alias("hub"), F.col("dst").alias("id")).unionByName(
        graph.select(F.col("dst").alias("hub"), F.col("src").alias("id"))).distinct()


def neighbour_graph(vectors: DataFrame, settings: Settings = Settings()) -> tuple[DataFrame, DataFrame]:
    """(src, dst, near), each vector's neighbours, and (id, unit), the vectors in half precision.

    vectors: distinct finite non-zero vectors (id, vector).
    """
    # A table that fits one cell is compared whole.
    bits = int(np.ceil(np.log2(max(1, vectors.count() / settings.cell_rows))))
    prepared = materialize(vectors.select("id", "vector").mapInArrow(
        functools.partial(_prepared, settings=settings, bits=bits), "id long, unit binary, cells array<long>"), "units")
    units = prepared.select("id", "unit")

    started = met_within(prepared.select("id", "unit", F.lit(-2.0).cast("float").alias("floor"), F.explode("cells").alias("cell")),
                         "cell", 2 * settings.cell_rows, settings.degree // 2)
    graph = materialize(_best(started.withColumn("old", F.lit(0)), settings.degree), "graph")
    while True:
        members = units.join(_floors(graph, "src", settings.degree), "id")
        met = met_within(_hubs(graph).join(members, "id"), "hub", settings.part, 6)
        graph = materialize(_best(graph.withColumn("old", F.lit(1)).unionByName(met.withColumn("old", F.lit(0))), settings.degree), "graph")
        changed, entries = graph.agg(F.count_if(F.col("old") == 0), F.count(F.lit(1))).first()
        if changed <= settings.settled * entries:
            return graph.select("src", "dst", "near"), units


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns, vectors, by their cosine."""
    for batch in batches:
        if batch.num_rows:
            a, b = (_list_values(batch.column(k), np.float64) for k in (-2, -1))
            score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(score)], names=[*batch.schema.names[:-2], "score"])


def search(queries: DataFrame, vectors: DataFrame, graph: DataFrame, units: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(query, id, score): the best vectors found for each query (query, vector), `beam` at most, its own node among them.

    Every query must be a node of the graph. Scores are exact.
    """
    around = materialize(_parts(_hubs(graph).join(units, "id").withColumn("floor", F.lit(-2.0).cast("float")), "hub", settings.part)
                         .select("hub", F.col("ids").alias("d"), F.col("units").alias("e")), "surroundings")
    asking = queries.select(F.col("query").alias("id")).join(units, "id")
    found = queries.select("query", F.col("query").alias("id"), F.lit(1.0).cast("float").alias("near"), F.lit(1).alias("old"))
    found = materialize(found.withColumn("open", F.lit(True)), "found")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "id"))
    while True:
        floors = _floors(found, "query", settings.beam)
        onward = found.where("open").select(F.col("id").alias("hub"), F.col("query").alias("id")).join(asking, "id").join(floors, "id")
        met = (_parts(onward, "hub", settings.part).join(around, "hub").select("ids", "units", "floors", "d", "e")
               .mapInArrow(functools.partial(_compared, best=12, names=("query", "id")), "query long, id long, near float"))
        merged = found.select("query", "id", "near", F.lit(False).alias("open")).unionByName(met.withColumn("open", F.lit(True)))
        # What has been gone on from stays closed.
        found = materialize(merged.groupBy("query", "id").agg(F.max("near").alias("near"), F.min("open").alias("open"))
                            .withColumn("k", rank).where(F.col("k") <= settings.beam).drop("k"), "found")
        if found.where("open").isEmpty():
            break
    return (found.join(queries.withColumnRenamed("vector", "a"), "query").join(vectors.select("id", F.col("vector").alias("b")), "id")
            .select("query", "id", "a", "b").mapInArrow(_cosines, "query long, id long, score double"))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(table: DataFrame, every: int = 50, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            settings: Settings = Settings()) -> DataFrame:
    """The `count` nearest rows to each row whose id is divisible by `every`: query_id, rank, vec_id, score.

    Rows are ranked by falling cosine, equal ones by id; a query's own row is
    left out. Rows without an id, and vectors that are null, zero or hold null or
    non-finite components, take no part. Of repeated ids the least vector counts,
    and only vectors of the most frequent length do. Other columns are ignored.
    """
    rows = table.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(vector_col).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = materialize(rows.where(F.size("vector") == (lengths["n"] if lengths else 0)), "vectors")
    # Copies: the graph has one node for all, and results need only the first few ids of each.
    nodes = materialize(rows.groupBy("vector").agg(F.min("id").alias("id")), "nodes")
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.withColumn("k", order).where(F.col("k") <= count + 1).drop("k").join(
        nodes.withColumnRenamed("id", "node"), "vector").select("node", F.col("id").alias("vec_id"))
    asked = materialize(rows.where(F.col("id") % every == 0).join(nodes.withColumnRenamed("id", "node"), "vector").select(
        F.col("id").alias("query_id"), "node", "vector"), "queries")
    graph, units = neighbour_graph(nodes, settings)
    found = search(asked.groupBy(F.col("node").alias("query")).agg(F.first("vector").alias("vector")), nodes, graph, units, settings)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.select("query_id", "node").join(found.withColumnRenamed("query", "node"), "node").drop("node")
            .join(copies.withColumnRenamed("node", "id"), "id").where("vec_id <> query_id")
            .withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
