"""Exact set-similarity join of documents on word shingles.

Two texts link when their shingle sets have a Jaccard similarity of at least
`percent` / 100. The join follows the relations between sets instead of
comparing all of them:

* Every shingle's document count orders it: unshared shingles first, then rare
  ones. Linked sets have a shingle in common among the first few of this order,
  so only these enter the index lists.
* The lists are cut into blocks by set size. A shingle's position says how much
  of its set is left, thus how large a partner can be, and blocks beyond that
  are skipped.
* In each block one central set answers first. Sets that link to it take over
  its answers, as they are in its component; only sets that still lie in
  different components are then compared.

Texts are read once. One shuffle brings equal shingles together, in binary
blocks; what follows handles only shingles that several sets have. Copies with
equal sets count as one set throughout.

Shingles are compared by 47 bits of their hash within a pair of documents.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan.llm.shingles import mix, shingle_sets
from kesan.operators.identity import components
from kesan.session import materialize

#: Bits of a shingle's hash that are kept.
HASH_BITS = 47
#: A map task hands on its shingles whenever it has gathered this many.
FLUSH_TOKENS = 4_000_000
#: Stands for a null document id inside binary blocks.
NO_ID = np.iinfo(np.int64).min

_MAPPED = "bucket int, docs binary, owners binary, low binary, high binary"
_SHARED = "doc_id long, set_id long, n_shingles long, tokens array<long>"


def _pack(docs: list, sets: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """One row for each bucket of hashes, with the documents whose set id falls there."""
    rest = HASH_BITS - bits
    docs = np.array(docs, np.int64).reshape(-1, 3)
    fresh = np.zeros(len(docs), bool)
    fresh[np.unique(docs[:, 1], return_index=True)[1]] = True
    kept = [s for s, new in zip(sets, fresh) if new]
    tokens = np.concatenate([*kept, np.empty(0, np.uint64)]) >> np.uint64(64 - HASH_BITS)
    owner = np.repeat(np.flatnonzero(fresh), [len(s) for s in kept])
    bucket = (tokens >> np.uint64(rest)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    tokens, owner = tokens[order] & np.uint64((1 << rest) - 1), owner[order]
    ends = np.cumsum(np.bincount(bucket, minlength=1 << bits))
    home = (docs[:, 1].view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    by_home = np.argsort(home, kind="stable")
    home_ends = np.cumsum(np.bincount(home, minlength=1 << bits))
    low, high = tokens.astype(np.uint32), (tokens >> np.uint64(32)).astype(np.uint8)
    rows, a, c = [], 0, 0
    for k, (b, d) in enumerate(zip(ends, home_ends)):
        if b > a or d > c:
            own = owner[a:b]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            runs = np.stack([docs[own[first], 1], np.diff(np.append(first, len(own)))], 1)
            rows.append((k, docs[by_home[c:d]].tobytes(), runs.astype(np.int64).tobytes(),
                         low[a:b].tobytes(), high[a:b].tobytes()))
        a, c = b, d
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
        names=["bucket", "docs", "owners", "low", "high"])


def _hashed(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    docs, sets, size = [], [], 0
    for batch in batches:
        ids = batch.column(0).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
        for doc, tokens in zip(ids, shingle_sets(batch.column(1).to_pylist(), width)):
            whole = mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens)))
            docs.append((doc, whole.view(np.int64)[0], len(tokens)))
            sets.append(tokens)
            size += len(tokens)
            if size >= FLUSH_TOKENS:
                yield _pack(docs, sets, bits)
                docs, sets, size = [], [], 0
    if docs:
        yield _pack(docs, sets, bits)


def _shared(key: tuple, table: pa.Table, bits: int) -> pa.Table:
    """Of one bucket: its documents, and for each set the shingles that others have too.

    A shingle becomes a long whose upper bits are the number of its sets.
    """
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    docs, runs = joined("docs", np.int64).reshape(-1, 3), joined("owners", np.int64).reshape(-1, 2)
    token = joined("low", np.uint32).astype(np.int64) | joined("high", np.uint8).astype(np.int64) << 32
    ranked = np.sort(token)
    often = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    at = np.searchsorted(often, token)
    some = np.flatnonzero(often[np.minimum(at, len(often) - 1)] == token) if len(often) else np.empty(0, np.int64)
    token, owner = token[some], np.repeat(runs[:, 0], runs[:, 1])[some]
    order = np.lexsort((owner, token))
    token, owner = token[order], owner[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])
    token, owner = token[new], owner[new]
    _, inverse, count = np.unique(token, return_inverse=True, return_counts=True)
    count = count[inverse]
    several = count > 1
    value = (np.minimum(count, (1 << 16) - 1) << HASH_BITS | int(key[0].as_py()) << (HASH_BITS - bits) | token)[several]
    owner = owner[several]
    order = np.argsort(owner, kind="stable")
    value, owner = value[order], owner[order]
    first = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1)) if len(owner) else np.empty(0, np.int64)
    offsets = np.concatenate([np.zeros(len(docs), np.int32), np.append(first, len(value)).astype(np.int32)])
    absent = np.zeros(len(docs) + len(first), bool)
    absent[:len(docs)] = True
    nothing = np.zeros(len(first), np.int64)
    return pa.table({
        "doc_id": pa.array(np.concatenate([docs[:, 0], nothing]), mask=np.concatenate([docs[:, 0] == NO_ID, ~absent[len(docs):]])),
        "set_id": pa.array(np.concatenate([docs[:, 1], owner[first]])),
        "n_shingles": pa.array(np.concatenate([docs[:, 2], nothing]), mask=~absent),
        "tokens": pa.ListArray.from_arrays(pa.array(offsets), pa.array(value), mask=pa.array(absent)),
    })


def _level(size: Column) -> Column:
    """Size block: sizes that can link lie in the same block or in neighbouring ones."""
    return F.floor(F.log(size.cast("double")))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that link."""
    side = lambda k: sets.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("tokens").alias(f"t_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("t_a", "t_b"))
    return both.where((100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id.

    component_id is the smallest id that links lead to, the document's own
    included. Null, empty and wordless texts have no shingles and link with
    nothing. Rows without an id get a row without an id; their component_id is
    the smallest id among what they link with, or null. Repeated rows link with
    each other and each give a row. Other columns are ignored. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(20, max(HASH_BITS - 40, math.ceil(math.log2(2 * partitions))))
    mapped = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        functools.partial(_hashed, width=width, bits=bits), _MAPPED)
    found = materialize(mapped.groupBy("bucket").applyInArrow(
        lambda key, table: _shared(key, table, bits), _SHARED), "shingles")

    members = found.where(F.col("n_shingles").isNotNull()).select("doc_id", "set_id", "n_shingles")
    sizes = members.groupBy("set_id").agg(F.max("n_shingles").alias("n"))
    # Shingles that no other set has come first in every set's order.
    last = F.floor(F.col("n") * (100 - percent) / 100) + 1
    unshared = F.col("n") - F.size("tokens")
    sets = materialize(
        found.where(F.col("tokens").isNotNull()).groupBy("set_id")
        .agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"))
        .join(sizes, "set_id").where(unshared < last), "shared-sets")
    lists = sets.select("set_id", "n", unshared.alias("u"), F.posexplode(
        F.slice("tokens", F.lit(1), (last - unshared).cast("int"))).alias("k", "token"))
    position = F.col("u") + F.col("k")
    lists = lists.select(
        "set_id", "n", "token", position.alias("position"),
        F.floor((100 + percent) * (F.col("n") - position) / percent - F.col("n") + 1e-6).alias("most"))
    lists = materialize(lists.where(100 * F.col("most") >= percent * F.col("n")), "shingle-lists")

    def blocks(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Postings in the block of their size, and in each block of larger sets that their position reaches."""
        home = postings.withColumn("level", _level(F.col("n")))
        visit = postings.where(F.col("most") >= F.col("n")).withColumn(
            "level", F.explode(F.sequence(_level(F.col("n")), _level(F.least("most", F.floor(100 * F.col("n") / percent))))))
        return (home.select("token", "level", *[F.col(c).alias(f"h_{c}") for c in postings.columns if c != "token"]),
                visit.select("token", "level", *[F.col(c).alias(f"v_{c}") for c in postings.columns if c != "token"]))

    fits = ((F.col("v_n") <= F.col("h_n")) & (F.col("h_n") <= F.col("v_most")) & (F.col("v_n") <= F.col("h_most"))
            & (100 * F.col("v_n") >= percent * F.col("h_n")) & (F.col("v_set_id") != F.col("h_set_id")))
    pair = [F.least("v_set_id", "h_set_id").alias("a"), F.greatest("v_set_id", "h_set_id").alias("b")]

    home, visit = blocks(lists)
    central = home.groupBy("token", "level").agg(
        F.min(F.struct("h_position", "h_n", "h_set_id", "h_most")).alias("c")).select("token", "level", "c.*")
    links = materialize(_verified(visit.join(central, ["token", "level"]).where(fits).select(*pair).distinct(),
                                  sets, percent), "central-links")

    part = components(links).withColumnRenamed("node", "set_id")
    placed = lists.join(part, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("token").agg(
        F.min("component").alias("x"), F.max("component").alias("y"),
        F.min(F.struct("position", "n", "set_id", "component"))["component"].alias("main")).where("x <> y")
    placed = materialize(placed.join(mixed.select("token", "main"), "token")
                         .withColumn("apart", F.col("component") != F.col("main")).drop("main"), "mixed-lists")
    home, visit = blocks(placed)
    across = fits & (F.col("v_component") != F.col("h_component"))
    pairs = visit.where("v_apart").join(home, ["token", "level"]).where(across).select(*pair).unionByName(
        visit.where("not v_apart").join(home.where("h_apart"), ["token", "level"]).where(across).select(*pair))
    links = materialize(links.unionByName(_verified(pairs.distinct(), sets, percent)), "links")

    part = components(links).withColumnRenamed("node", "set_id")
    grouped = members.join(part, "set_id", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    least = grouped.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
