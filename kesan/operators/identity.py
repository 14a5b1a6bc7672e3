"""Connected components as Spark joins, for linking responses to people.

Responses link when they share a key (normalised email or student number),
transitively. Rather than connecting responses pairwise (all pairs within a
key would be quadratic), each response is an edge between its own keys:
a response with both keys joins them, so components are computed over the
much smaller key graph and every response inherits its keys' component.

Components come from min-label propagation with shortcutting: every key
starts labelled by itself; each round a key takes the least label among
itself and its neighbours, then jumps to its label's label. Labels only
decrease, so the least key of each component spreads through it and the
loop stops when a round changes nothing (no round cap). Each round is
written to the shared checkpoint folder, cutting the lineage so a lost
executor never replays earlier rounds, and keeping the plan flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kesan.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (a, b);
    component is the least node id of its component."""
    und = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    und = materialize(und.where(F.col("a") != F.col("b")).distinct(), "cc-edges")
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labels = materialize(nodes.withColumn("label", F.col("node")), "cc-labels")
    while True:
        nb = und.join(labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b").groupBy("a").agg(
            F.min("lb").alias("nb_min"))
        step = labels.join(nb, labels["node"] == nb["a"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nb_min"), F.col("label"))).alias("label"))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        step = step.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label"))
        step = materialize(step, "cc-labels")
        changed = step.join(labels.select("node", F.col("label").alias("old")), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = step
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def linked_to(rows: DataFrame, id_cols: tuple[str, str], key_cols: tuple[str, ...], listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose group, by shared keys, holds a listed key; and all keys of these groups.

    listed: (key). Starts at the listed keys and follows rows that hold two keys, so the
    work beyond one scan of `rows` grows with the groups found, not with all groups.
    """
    keys = F.array_compact(F.array(*key_cols))
    pairs = materialize(rows.where(F.size(keys) > 1).select(F.explode(keys).alias("key"), keys.alias("keys")).distinct(), "key-pairs")
    found = materialize(listed.select("key").distinct(), "linked-keys")
    size = found.count()
    while True:
        more = pairs.join(found, "key", "left_semi").select(F.explode("keys").alias("key"))
        found = materialize(found.unionByName(more).distinct(), "linked-keys")
        before, size = size, found.count()
        if size == before:
            break
    hit = rows.select(*id_cols, F.explode(keys).alias("key")).join(found, "key", "left_semi")
    return hit.select(*id_cols).distinct(), found


def link_responses(rows: DataFrame, id_cols: tuple[str, str], key_cols: tuple[str, ...]) -> DataFrame:
    """Group rows that share any key, transitively.

    rows: one row per response with id columns and nullable key columns.
    Returns the ids, the group's label (the least id in the group, compared
    by the first id column, then the second) and the group size. Rows with
    no key are groups of one.
    """
    a, b = id_cols
    tagged = rows.select(a, b, *[F.when(F.col(k).isNotNull(), F.concat(F.lit(f"{k}:"), F.col(k))).alias(k)
                                 for k in key_cols])
    present = [F.col(k) for k in key_cols]
    first_key = F.coalesce(*present)
    # Each response joins its keys: edges between its first key and every
    # other key it has (a key alone is a self-edge, kept as a node).
    edges = None
    for k in key_cols:
        e = tagged.where(F.col(k).isNotNull()).select(first_key.alias("a"), F.col(k).alias("b"))
        edges = e if edges is None else edges.unionByName(e)
    comp = components(edges.distinct())
    keyed = tagged.where(first_key.isNotNull()).select(a, b, first_key.alias("node")).join(comp, "node")
    groups = keyed.groupBy("component").agg(
        F.min(F.struct(F.col(a).alias("la"), F.col(b).alias("lb"))).alias("lab"),
        F.count(F.lit(1)).alias("group_size"))
    linked = keyed.join(groups, "component").select(
        a, b, F.col("lab.la").alias(f"label_{a}"), F.col("lab.lb").alias(f"label_{b}"), "group_size")
    alone = tagged.where(first_key.isNull()).select(
        a, b, F.col(a).alias(f"label_{a}"), F.col(b).alias(f"label_{b}"), F.lit(1).cast("bigint").alias("group_size"))
    return linked.unionByName(alone)
