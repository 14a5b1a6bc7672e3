"""From raw documents to encoded training text, in five stages.

Each stage reads what the one before it kept. STAGES names them; run() applies
them to the documents of a folder and writes every stage's result under the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kesan.llm.exact_dedup import equal_texts
from kesan.llm.jaccard_join import similar_sets
from kesan.llm.mixing import mix
from kesan.llm.quality import fit, score
from kesan.llm.segmentation import sample_segmentations
from kesan.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of each row's own in `__row`.

    What is decided for a row must reach that row alone. Ids serve where they are
    whole numbers, none null or repeated; only other tables are stored once more with new numbers.
    """
    whole = docs.schema["doc_id"].dataType.typeName() in ("long", "integer")
    if whole and docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("__row", F.col("doc_id").cast("long"))
    return materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group in (__row, group), the row with the smallest id; rows without an id come last."""
    first = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"].alias("__row"))
    return rows.join(first, "__row", "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from all labelled documents."""
    weights = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, weights, docs.columns).where("score >= 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id."""
    rows = _numbered(docs)
    groups = equal_texts(rows, id_col="__row").select(F.col("doc_id").alias("__row"), F.col("keep_id").alias("group"))
    return _first_of_each(rows, groups).select(*docs.columns)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that similar shingles connect, the one with the smallest id."""
    rows = _numbered(docs)
    groups = similar_sets(rows, id_col="__row").select(F.col("doc_id").alias("__row"), F.col("component_id").alias("group"))
    return _first_of_each(rows, groups).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; those it doesn't take go."""
    rows = _numbered(docs)
    copies = mix(rows, id_col="__row", draw_col="doc_id").where("taken > 0").select(
        F.col("doc_id").alias("__row"), F.expr("int(taken div size)").alias("__copies"))
    return (rows.join(copies, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's text as vocabulary pieces, in two sampled ways that decode to it."""
    return sample_segmentations(docs, keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_version),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for all documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
