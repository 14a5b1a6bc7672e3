"""Short codes for vectors: each part becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of its own.
Components are whole numbers, so results are exact and don't depend on how rows are
dealt over tasks.

A batch's distinct parts at one position form a trie over their components in order.
It is walked depth first, a few neighbouring branches at a time: parts that begin
alike share the distances to all entries that their common beginning has summed up,
and the leaves take the nearest entry and add their part as often as it occurs. The
tries are stored once, and each round of the codebooks reads them alone.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kesan.session import materialize

#: So many leaves of a trie are walked together.
BRANCH_LEAVES = 4096
#: Components must stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Settings:
    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


class Trie:
    """Distinct parts in ascending order, with how often each occurs."""

    def __init__(self, parts: np.ndarray, counts: np.ndarray):
        self.parts, self.counts = parts, counts
        # begins[k, d]: whether leaf k starts a new node at depth d.
        self.begins = np.ones(parts.shape, bool)
        self.begins[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)

    @classmethod
    def of(cls, parts: np.ndarray) -> tuple[Trie, np.ndarray]:
        """The trie of these parts, and each one's leaf."""
        order = np.lexsort(parts.T[::-1])
        ordered = parts[order]
        new = np.ones(len(parts), bool)
        new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
        starts = np.flatnonzero(new)
        leaf = np.empty(len(parts), np.int64)
        leaf[order] = np.cumsum(new) - 1
        return cls(ordered[starts], np.diff(np.append(starts, len(parts)))), leaf

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each leaf's nearest entry, the first of equally near ones, and its squared distance."""
        found, least = np.empty(len(self.parts), np.int64), np.empty(len(self.parts), np.int64)
        for a in range(0, len(self.parts), BRANCH_LEAVES):
            parts, begins = self.parts[a:a + BRANCH_LEAVES], self.begins[a:a + BRANCH_LEAVES].copy()
            begins[0] = True
            distance, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(parts), np.int64)
            for d in range(parts.shape[1]):
                starts = np.flatnonzero(begins[:, d])
                distance = distance[node[starts]] + (parts[starts, d, None] - entries[None, :, d]) ** 2
                node = np.cumsum(begins[:, d]) - 1
            best = distance.argmin(axis=1)
            found[a:a + len(parts)] = best[node]
            least[a:a + len(parts)] = distance[np.arange(len(best)), best][node]
        return found, least


def _cut(vectors: pa.Array, settings: Settings) -> np.ndarray:
    """Whole components as (vectors, parts, width)."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * settings.scale)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    length = int(lengths[0]) if len(lengths) else 0
    if (lengths != length).any() or length % settings.parts:
        raise ValueError(f"all vectors need one length that is a multiple of {settings.parts}")
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST // settings.scale}")
    return values.astype(np.int64).reshape(len(lengths), settings.parts, length // settings.parts)


def _tries(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = _cut(batch.column(0), settings)
        tries = [Trie.of(cut[:, k])[0] for k in range(settings.parts)]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(settings.parts), pa.int32()),
            "components": pa.array([t.parts.ravel().astype(np.int32) for t in tries], pa.list_(pa.int32())),
            "counts": pa.array([t.counts.astype(np.int32) for t in tries], pa.list_(pa.int32()))})


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts each entry is nearest to, and their sum, as one row for each component."""
    parts, entries, width = codebooks.shape
    totals, members = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
    for batch in batches:
        for part, components, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            trie = Trie(components.values.to_numpy().astype(np.int64).reshape(-1, width), counts.values.to_numpy().astype(np.int64))
            found, _ = trie.nearest(codebooks[part])
            np.add.at(members[part], found, trie.counts)
            np.add.at(totals[part], found, trie.parts * trie.counts[:, None])
    part, entry, place = (x.ravel() for x in np.indices(codebooks.shape))
    yield pa.RecordBatch.from_pydict({
        "part": part.astype(np.int32), "entry": entry.astype(np.int32), "place": place.astype(np.int32),
        "members": np.repeat(members.ravel(), width), "total": totals.ravel()})


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and holds neither nulls nor infinite or undefined numbers."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  settings: Settings = Settings()) -> np.ndarray:
    """Codebooks as (parts, entries, width) whole numbers.

    They start as the parts of the vectors with the smallest ids (null ids last, then
    by the vectors themselves). In each round all parts go to their nearest entry, and
    each entry moves to the rounded-down mean of its parts; entries without any stay.
    With fewer vectors than entries, there are as many entries as vectors.
    """
    rows = usable(vectors, vector_col)
    first = rows.select(vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(settings.entries).toArrow()
    codebooks = _cut(first.column(0).combine_chunks(), settings).transpose(1, 0, 2)
    if not codebooks.size:
        return codebooks
    tries = materialize(rows.select(vector_col).mapInArrow(
        functools.partial(_tries, settings=settings), "part int, components array<int>, counts array<int>"), "vector-tries")
    for _ in range(settings.rounds):
        sums = tries.mapInArrow(functools.partial(_sums, codebooks=codebooks),
                                "part int, entry int, place int, members long, total long")
        # As many rows as the codebooks have components.
        moved = sums.groupBy("part", "entry", "place").agg(F.sum("members"), F.sum("total")).where("sum(members) > 0").toArrow()
        part, entry, place, members, total = (c.to_numpy() for c in moved.columns)
        codebooks = codebooks.copy()
        codebooks[part, entry, place] = total // members
    return codebooks


def _coded(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, settings: Settings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = _cut(batch.column(batch.num_columns - 1), settings)
        codes, error = np.zeros(cut.shape[:2], np.uint8), np.zeros(len(cut), np.int64)
        for k in range(settings.parts if len(cut) else 0):
            trie, leaf = Trie.of(cut[:, k])
            found, least = trie.nearest(codebooks[k])
            codes[:, k] = found[leaf]
            error += least[leaf]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                         names=[*batch.schema.names[:-1], "code", "error"])


def encode(vectors: DataFrame, codebooks: np.ndarray, keep: list[str], vector_col: str = "embedding",
           settings: Settings = Settings()) -> DataFrame:
    """The columns `keep` of each usable vector, its code (one byte for each part) and its squared distance from what the code stands for."""
    rows = usable(vectors, vector_col).select(*keep, F.col(vector_col).alias("__vector"))
    schema = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
    return rows.mapInArrow(functools.partial(_coded, codebooks=codebooks, settings=settings), f"{schema}code binary, error long")


def decode(codes: np.ndarray, codebooks: np.ndarray, settings: Settings = Settings()) -> np.ndarray:
    """The vectors that codes, as an array of (vectors, parts), stand for. Entries were rounded down, so half a step is added."""
    entries = codebooks[np.arange(codebooks.shape[0]), codes]
    return (entries.reshape(len(codes), -1) + 0.5) / settings.scale


def compress(vectors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every usable vector's code, its error and the error of all vectors with its label.

    Columns: vec_id, code (two hexadecimal digits for each part), error, label_error
    (vectors without a label count together) and codebooks_sha256. Repeated rows stay,
    and columns other than vec_id, embedding and label are ignored. Without any usable
    vector there are no rows. Vectors of different lengths, and components of 32768 or
    more, are refused with an error.
    """
    codebooks = fit_codebooks(vectors, settings=settings)
    coded = encode(vectors, codebooks, ["vec_id", "label"], settings=settings)
    if codebooks.size:
        coded = materialize(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
