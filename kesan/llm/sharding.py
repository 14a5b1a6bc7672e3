"""Shards of documents in Hilbert-curve order, for pruning by several columns.

Each dimension is quantised at its quantiles over all rows. Rows are sorted by
the index of their cell on a Hilbert curve, which keeps cells with similar values
in all dimensions close together, and the order is cut into runs of equal length.
A filter on any of the dimensions then needs only a few of the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kesan.session import materialize


def _stored(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows written in sorted order, numbered by `__part` and, within it, `__row`."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id())
    return materialize(placed, name).withColumn("__part", F.shiftright("__row", 33)).withColumn("__row", F.col("__row").bitwiseAND((1 << 33) - 1))


def _starts(stored: DataFrame, size: Column) -> DataFrame:
    """For each part, the total size of those before it, and of all."""
    sizes = stored.groupBy("__part").agg(F.sum(size).alias("n"))
    return sizes.select("__part", (F.sum("n").over(Window.orderBy("__part")) - F.col("n")).alias("__start"),
                        F.sum("n").over(Window.partitionBy()).alias("__all"))


def _text_cuts(texts: DataFrame, name: str, cells: int) -> list[str]:
    """Those values of a text column at which its quantiles lie: `cells` at most, found among all distinct values."""
    values = _stored(texts.groupBy(name).agg(F.count(F.lit(1)).alias("__n")), [name], "text-values")
    upto = F.col("__start") + F.sum("__n").over(Window.partitionBy("__part").orderBy("__row"))
    placed = values.join(_starts(values, F.col("__n")), "__part").withColumn("__upto", upto)
    return [x[0] for x in placed.where(f"__upto * {cells} div __all > (__upto - __n) * {cells} div __all").select(name).collect()]


def _curve_index(axes: list[Column], bits: int) -> tuple[Column, Column]:
    """The position of a cell on a Hilbert curve through all cells, in two steps.

    axes: whole numbers of `bits` bits. Every level of the curve turns and mirrors
    the levels below, one axis at a time; the first column has the axes after
    that, and is to be named `__turned`. A Gray code over them then gives the
    order, which is the second column.
    """
    levels = [1 << k for k in range(bits - 1, 0, -1)]
    turns = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(k).alias("axis")) for bit in levels for k in range(len(axes))])

    def turn(cell: Column, step: Column) -> Column:
        first, own, below = cell[0], cell[step["axis"]], step["bit"] - 1
        mirrored = own.bitwiseAND(step["bit"]) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(below)
        return F.transform(cell, lambda v, k: F.when(k == 0, first.bitwiseXOR(F.when(mirrored, below).otherwise(swap)))
                           .when((k == step["axis"]) & ~mirrored, v.bitwiseXOR(swap)).otherwise(v))

    gray, index = [F.col("__turned")[0]], F.lit(0).cast("long")
    for k in range(1, len(axes)):
        gray.append(gray[-1].bitwiseXOR(F.col("__turned")[k]))
    flip = F.lit(0)
    for bit in levels:
        flip = flip.bitwiseXOR(F.when(gray[-1].bitwiseAND(bit) != 0, F.lit(bit - 1)).otherwise(F.lit(0)))
    for k in range(bits - 1, -1, -1):
        for axis in gray:
            index = index * 2 + F.shiftright(axis.bitwiseXOR(flip), k).bitwiseAND(1)
    return F.aggregate(turns, F.array(*axes), turn), index


def hilbert_shards(rows: DataFrame, dimensions: dict[str, Column], tie: list[str], shards: int = 16, bits: int = 4) -> DataFrame:
    """All rows and columns, with curve, shard and slot.

    dimensions: names and columns to order by, numbers or texts; null counts as 0
    or as an empty text. Columns named like an added one are replaced. Rows of
    one cell are ordered by a hash of the columns `tie`, then by these. Shards
    have equally many rows, at most one apart; slots count from 0 in each. With
    fewer rows than shards some shards are empty; an empty table gives an empty
    result. Rows that are equal in all columns of `tie` are interchangeable.
    """
    axes = [f"__axis_{name}" for name in dimensions]
    texts = [a for a, c in zip(axes, dimensions.values()) if rows.select(c).schema[0].dataType.typeName() == "string"]
    valued = rows.withColumns({a: F.coalesce(c, F.lit("")) if a in texts else F.coalesce(c.cast("long"), F.lit(0))
                               for a, c in zip(axes, dimensions.values())})
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    numbers = [F.percentile_approx(a, steps, 10_000).alias(a) for a in axes if a not in texts]
    cuts = {a: _text_cuts(valued, a, 1 << bits) for a in texts} | (valued.agg(*numbers).first().asDict() if numbers else {})
    cell = [sum([(F.col(a) > c).cast("int") for c in sorted(set(cuts[a] or []))], F.lit(0)) for a in axes]
    turned, index = _curve_index(cell, bits)
    order = ["curve", "__hash", *tie]
    placed = valued.withColumn("__turned", turned).withColumns({"curve": index, "__hash": F.xxhash64(*tie)}).drop("__turned", *axes)
    placed = _stored(placed, order, "curve-order").drop("__hash")
    return (placed.join(_starts(placed, F.lit(1)), "__part").withColumn("__rank", F.col("__start") + F.col("__row"))
            .withColumn("shard", F.expr(f"int(__rank * {shards} div __all)"))
            .withColumn("slot", F.expr(f"__rank - (shard * __all + {shards - 1}) div {shards}"))
            .drop("__part", "__row", "__start", "__all", "__rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each sorted along the curve, as Parquet."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Documents are ordered by source, language and size. Null texts count as
    empty. The law is `rows`: shards have equally many documents.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(rows, {"source": F.col("source"), "lang": F.col("lang"), "size": F.col("size")}, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
