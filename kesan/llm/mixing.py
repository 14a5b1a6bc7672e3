"""Mixing sources to target weights by balanced sampling (the cube method).

Every source should give a target number of words. A document is taken a whole
number of times, plus once more with the source's remaining probability. The
extra copies are drawn so that the words and the number of documents taken stay
at their expected totals: probabilities of three documents at a time move along
the one direction that changes neither total, until one of them is 0 or 1.
At most two documents are then left undecided.

A source is dealt into chunks of bounded size. The few undecided documents of
all chunks go on to the next level, until one chunk holds them and decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kesan.session import materialize

#: Documents in a chunk, on average.
CHUNK_ROWS = 5000
#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: Most times that a document is taken.
MOST_COPIES = 3
_CLOSE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def balance(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and the sum of chance x size.

    Up to two stay between 0 and 1, unless `land` decides these too, by the
    choice nearest to both totals. As these are often long documents, shorter
    ones then change sides as long as that brings the sizes nearer to their total.
    """
    p, s = chance.tolist(), size.tolist()
    draws = random.random(len(p) + 3).tolist()
    open_: list[int] = []
    for nxt, start in enumerate(p):
        if not _CLOSE < start < 1 - _CLOSE:
            p[nxt] = round(start)
            continue
        open_.append(nxt)
        twins = [k for k in open_[:-1] if s[k] == s[nxt]]
        if twins:
            group, way = [twins[0], nxt], (1.0, -1.0)
        elif len(open_) == 3:
            group = open_[:]
            a, b, c = (float(s[k]) for k in group)
            way = (c - b, a - c, b - a)
        else:
            continue
        up = min((1 - p[k]) / u if u > 0 else -p[k] / u for k, u in zip(group, way) if u)
        down = min(p[k] / u if u > 0 else (p[k] - 1) / u for k, u in zip(group, way) if u)
        step = up if draws[nxt] * (up + down) < down else -down
        for k, u in zip(group, way):
            p[k] += step * u
            if not _CLOSE < p[k] < 1 - _CLOSE:
                p[k] = round(p[k])
        open_ = [k for k in open_ if 0 < p[k] < 1]
    if land and open_:
        def away(choice: int) -> tuple[float, float]:
            moved = [(choice >> i & 1) - p[k] for i, k in enumerate(open_)]
            return abs(sum(m * s[k] for m, k in zip(moved, open_))), abs(sum(moved))
        best = min(range(1 << len(open_)), key=away)
        for i, k in enumerate(open_):
            p[k] = best >> i & 1
        over = float(np.dot(np.subtract(p, chance), size))
        for k in np.argsort(-size, kind="stable").tolist():
            if _CLOSE < chance[k] < 1 - _CLOSE and 0 < s[k] <= abs(over) and p[k] == (over > 0):
                p[k] = 1 - p[k]
                over += s[k] if p[k] else -s[k]
    return np.array(p, float)


def _fly(part: pd.DataFrame) -> pd.DataFrame:
    # Long documents first, so that those left undecided are short.
    part = part.sort_values(["size", "order", "id"], ascending=[False, True, True]).reset_index(drop=True)
    seed = [int(part["order"][0]) & (1 << 63) - 1, len(part)]
    part["chance"] = balance(part["chance"].to_numpy(), part["size"].to_numpy(), np.random.default_rng(seed),
                             bool(part["chunks"][0] == 1))
    return part


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add each source's target to one row per source (source, source_size).

    Sources in order of code points, null last, weigh `weights`, repeating. They
    share the total of all sizes by weight; none gets over `most` times its size,
    and what is over goes to the others by weight.
    """
    limit = most * F.col("source_size")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    # Sources fill up in order of limit by weight. The level that the rest share is found where it first stays below.
    fill = Window.orderBy(limit / F.col("w"), "w", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / (F.sum("w").over(everywhere) - F.coalesce(F.sum("w").over(before), F.lit(0)))
    levels = weighed.withColumn("limit", limit).withColumn("level", level).withColumn("place", F.row_number().over(fill)).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("w") <= F.col("limit"), F.struct("place", "level"))).over(everywhere)["level"])
    return levels.select("source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(
        F.col("level") * F.col("w"), F.col("limit").cast("double"))).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        draw_col: str | None = None) -> DataFrame:
    """One row for each document: doc_id, source, size, source_size, target, taken.

    size counts a text's words; taken is size times the copies that the mix
    takes. Draws depend on ids and texts alone, so reruns agree; with draw_col, that
    column's values take the place of the ids in this. Texts without words have size 0 and take nothing. Rows without a source form a source of
    their own, the last one. Rows without an id and repeated rows are documents
    like others. An empty table gives an empty result.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(draw_col or id_col, text_col).alias("order")), "sizes")
    aims = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    aims = materialize(aims.withColumn("share", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "targets")
    aims = aims.withColumn("whole", F.floor(F.col("share") + _CLOSE)).withColumn(
        "chance", F.greatest(F.lit(0.0), F.col("share") - F.col("whole")))

    # Source names meet as text in groups; null gets a text that no name has.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    unsettled = sized.withColumn("name", name).join(aims.select(name.alias("name"), "whole", "chance"), "name").select(
        "name", F.col("doc_id").cast("string").alias("id"), "size", "order", "whole", "chance")
    settled = materialize(unsettled.where((F.col("size") == 0) | (F.col("chance") <= _CLOSE)).withColumn("chance", F.lit(0.0)), "settled")
    unsettled = unsettled.where((F.col("size") > 0) & (F.col("chance") > _CLOSE))
    level = 0
    while True:
        # Stored, so that Spark knows its size and needn't bring a source's rows together for the join.
        counts = materialize(unsettled.groupBy("name").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks")), "chunk-counts")
        moved = materialize(
            unsettled.join(counts, "name").withColumn("chunk", F.pmod(F.xxhash64("order", F.lit(level)), "chunks"))
            .repartition("name", "chunk").groupBy("name", "chunk").applyInPandas(
                _fly, "name string, id string, size long, order long, whole long, chance double, chunks long, chunk long")
            .drop("chunks", "chunk"), "balanced")
        settled = settled.unionByName(moved.where("chance in (0, 1)"))
        unsettled, level = moved.where("chance not in (0, 1)"), level + 1
        if unsettled.isEmpty():
            break
    taken = settled.join(aims.select(name.alias("name"), "source", "source_size", "target"), "name")
    return taken.select(F.col("id").cast(docs.schema[id_col].dataType).alias("doc_id"), "source", "size", "source_size", "target",
                        (F.col("size") * (F.col("whole") + F.col("chance"))).cast("long").alias("taken"))
