"""The corpus stages on rows with null and repeated ids. All texts are made up for the tests."""

from collections import Counter

import corpus_pipeline
from kesan.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def kept(stage, docs):
    return Counter((r.doc_id, r.text) for r in stage(docs.sparkSession, docs, "").collect())


def test_one_copy_stays_of_rows_with_null_and_repeated_ids(spark):
    rows = [(None, "a b"), (None, "a b"), (None, "c"), (None, "c"), (5, "a b"), (3, "a b"), (5, "only here"), (7, "d"), (7, "d"), (8, None), (9, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA).repartition(3)
    assert kept(corpus_pipeline.keep_one_copy, docs) == Counter([(3, "a b"), (None, "c"), (5, "only here"), (7, "d"), (8, None)])


def test_one_version_stays_of_rows_with_null_and_repeated_ids(spark):
    text, other = " ".join(f"w{k}" for k in range(60)), "six words that nothing else has"
    rows = [(None, text), (None, text + " more"), (5, text), (4, text + " end"), (5, other), (None, other + " x y z a b c"), (6, None), (6, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA).repartition(3)
    assert kept(corpus_pipeline.keep_one_version, docs) == Counter(
        [(4, text + " end"), (5, other), (None, other + " x y z a b c"), (6, None), (6, None)])


def test_mix_takes_rows_with_null_and_repeated_ids_as_often_as_it_says(spark):
    rows = [(None, f"null {k}", "a") for k in range(20)] + [(1, "same words", "a")] * 20 + [(k, "w " * 9, "b") for k in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = Counter()
    for r in mixing.mix(docs).where("taken > 0").collect():
        want[r.doc_id, r.source, r.size] += r.taken // r.size
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert Counter((r.doc_id, r.source, len(r.text.split())) for r in got) == want
    assert any(r.doc_id is None for r in got)


def test_unique_ids_give_the_same_decisions(spark):
    rows = [(5, "a  b", "s"), (3, "a b", "s"), (7, "c", "t"), (8, None, "t"), (9, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert kept(corpus_pipeline.keep_one_copy, docs) == Counter([(3, "a b"), (7, "c"), (8, None)])
    want = {r.doc_id: r.taken // r.size for r in mixing.mix(docs).where("taken > 0").collect()}
    assert Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()) == want
