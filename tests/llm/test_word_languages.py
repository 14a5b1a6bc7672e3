"""Languages of words and documents: held-out accuracy, a plain forward-backward, and odd rows. Texts are made up for the tests."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from kesan.llm import word_languages


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir.replace('sf0.001', 'sf0.01')}/documents.parquet")
    found = word_languages.document_languages(docs)
    assert found.count() == docs.count()
    right = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_words_of_a_text_that_changes_language(spark, small_dir):
    """Halves of an English and a French document: nearly every word is told by its half."""
    docs = spark.read.parquet(f"{small_dir.replace('sf0.001', 'sf0.01')}/documents.parquet")
    model = word_languages.fit(docs)
    long = {r.lang: r.text for r in docs.where("length(text) between 3000 and 4000").collect()}
    text = long["en"][:1500] + " " + long["fr"][:1500]
    chance, _ = word_languages.label_words([text], model)
    first = len(word_languages.Words([long["en"][:1500]], 18).first)
    found = np.array(model.languages)[chance.argmax(axis=1)]
    assert (found[:first] == "en").mean() > 0.9 and (found[first:] == "fr").mean() > 0.9


def test_chances_equal_a_sum_over_all_labelings():
    rng = np.random.default_rng(1)
    for n, starts in ((1, [0]), (7, [0]), (9, [0, 1, 5])):
        scores, changes = rng.normal(size=(n, 3)), rng.normal(size=(3, 3))
        begins = np.isin(np.arange(n), starts)
        expected = np.zeros((n, 3))
        for way in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[k, x] for k, x in enumerate(way)) + sum(changes[a, b] for k, (a, b) in enumerate(zip(way, way[1:]), 1) if not begins[k]))
            expected[np.arange(n), way] += weight
        ahead, behind, _ = word_languages.chances(scores, changes, begins)
        assert np.allclose(word_languages._shared(ahead * behind), word_languages._shared(expected))


def test_odd_rows(spark):
    texts = {"en": "the quick and the plain words of the house", "xx": "zorb glarb znorg blarg zub"}
    rows = [(k, texts["en" if k % 2 else "xx"], "en" if k % 2 else "xx", 1.0) for k in range(60)]
    odd = [(None, texts["en"], "en", None), (61, None, "en", None), (62, "", "xx", None), (63, "12 - 34 ...", None, None), (5, "zorb", None, None),
           (64, "zorb" * 50_000, None, None), (64, "zorb glarb " * 50_000, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    found = word_languages.document_languages(docs).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id in (61, 62, 63)} == {"und"}
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "xx") for r in found if r.doc_id is not None and r.doc_id < 60 and r.doc_id != 5)
    assert {r.lang_pred for r in found if r.doc_id == 64} == {"xx"}
    unlabelled = word_languages.document_languages(docs.withColumn("lang", F.lit(None).cast("string"))).select("lang_pred").distinct().collect()
    assert [r[0] for r in unlabelled] == ["und"]
    assert word_languages.document_languages(docs.limit(0)).collect() == []
