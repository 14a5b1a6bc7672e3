"""Text quality by logistic regression on hashed word n-grams.

Training follows the regularised leader: every weight keeps the sum of its
gradients and of their squares, and is zero until the evidence exceeds the
l1 penalty. Workers train on shares of the labelled rows and their weights are
averaged. A score is a sparse dot product of a text's n-gram frequencies with
the weights.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan.llm.shingles import _blocks, mix, word_hashes


@dataclass(frozen=True)
class Settings:
    """Parameters of features and training.

    most_rows bounds the labelled rows that a fit uses; where there are more,
    those with the smallest hashes of their ids are taken.
    """

    bits: int = 18
    longest: int = 2
    scale: float = 20.0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 4
    shares: int = 8
    most_rows: int = 16_000


#: Turns letters into spaces, which leaves a text's punctuation and digits as words.
_NO_LETTERS = bytes(32 if x >= 128 or chr(x).isalpha() else x for x in range(256))


def ngram_indices(texts: list[str | None], settings: Settings) -> Iterator[np.ndarray]:
    """Each text's hashed n-grams of one to `longest` words, repeats included.

    A word that only repeats the one before it makes the same n-gram whatever
    the word is. Runs of punctuation and digits count as words once more by
    themselves, whatever letters they adjoin.
    """
    mask = np.uint64((1 << settings.bits) - 1)
    for block in _blocks(texts):
        words, bounds = word_hashes(block)
        marks, mark_bounds = word_hashes([x.translate(_NO_LETTERS) for x in block])
        grams, run = [(words & mask).astype(np.int64)], words
        for _ in range(settings.longest - 1):
            with np.errstate(over="ignore"):
                follow = words[len(words) - len(run) + 1:]
                run = np.where(run[:-1] == follow, follow.dtype.type(1), mix(run[:-1] * np.uint64(31) + follow))
            grams.append((run & mask).astype(np.int64))
        marks = (mix(marks) & mask).astype(np.int64)
        for k, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield np.concatenate([*(g[first:max(first, last - n)] for n, g in enumerate(grams)),
                                  marks[mark_bounds[k]:mark_bounds[k + 1]]])


def _probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights, the intercept last, after `passes` passes over rows of (indices, values)."""
    sums, squares = np.zeros((1 << settings.bits) + 1), np.zeros((1 << settings.bits) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        rate = (settings.beta + np.sqrt(squares[at])) / settings.alpha + settings.l2
        return np.where(np.abs(z) > settings.l1, (np.sign(z) * settings.l1 - z) / rate, 0)

    for turn in range(settings.passes):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            at, value = rows[k]
            w = weights(at)
            slope = (_probability(w @ value) - labels[k]) * value
            sums[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / settings.alpha * w
            squares[at] += slope**2
    return weights(slice(None))


def _train_share(part: pd.DataFrame, settings: Settings) -> pd.DataFrame:
    part = part.sort_values(["order", "id"])
    rows = []
    for grams in ngram_indices(part["text"].tolist(), settings):
        at, count = np.unique(grams, return_counts=True)
        rows.append((np.append(at, 1 << settings.bits), np.append(settings.scale * count / max(1, len(grams)), 1.0)))
    weights = follow_leader(rows, part["label"].to_numpy(float), settings)
    return pd.DataFrame({"n": [len(part)], "weights": [weights.astype(np.float32).tobytes()]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", settings: Settings = Settings()) -> np.ndarray:
    """Weights fitted on the labelled documents, at most settings.most_rows of them.

    Labels other than 0 and 1, and rows without an id, are not used. Without any
    usable label all weights are zero, and every score is one half.
    """
    order = F.xxhash64(id_col)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(id_col).agg(F.max(label_col).alias("label"))
              .select(F.col(id_col).alias("id"), "label", order.alias("order"))
              .orderBy("order", "id").limit(settings.most_rows))
    # The join's small side has most_rows rows at most.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    shares = rows.groupBy(F.pmod("order", F.lit(settings.shares)).alias("share")).applyInPandas(
        lambda part: _train_share(part, settings), "n long, weights binary").collect()
    if not shares:
        return np.zeros((1 << settings.bits) + 1, np.float32)
    return np.average([np.frombuffer(x["weights"], np.float32) for x in shares], axis=0,
                      weights=[x["n"] for x in shares]).astype(np.float32)


def _scored(batches: Iterator[pa.RecordBatch], weights, settings: Settings) -> Iterator[pa.RecordBatch]:
    w = weights.value
    for batch in batches:
        margins = [w[-1] + (settings.scale * w[grams].mean(dtype=np.float64) if len(grams) else 0.0)
                   for grams in ngram_indices(batch.column(batch.num_columns - 1).to_pylist(), settings)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(_probability(np.array(margins, float)))],
                                         names=[*batch.schema.names[:-1], "score"])


def score(docs: DataFrame, weights: np.ndarray, keep: list[str], text_col: str = "text",
          settings: Settings = Settings()) -> DataFrame:
    """The columns `keep` and each text's score from 0 to 1.

    Null, empty and wordless texts get the score of the intercept. Every row
    gives a row; columns not kept are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(functools.partial(_scored, weights=shared, settings=settings),
                           f"{schema}{', ' if keep else ''}score double")


def held_out(id_col: Column) -> Column:
    """Whether a document is kept back for evaluation: a third of all, by the checksum of the id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row for each document: doc_id, held_out, score, predicted.

    The labels of held-out documents take no part in training.
    """
    ids = docs.select(F.col("doc_id"), "text")
    weights = fit(ids, labels.where(~held_out(F.col("doc_id"))), settings=settings)
    return score(ids, weights, ["doc_id"], settings=settings).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
