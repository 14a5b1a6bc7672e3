"""Token alignment against a plain version that compares all tokens of a text. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kesan.llm import alignment

TEXTS = ["", None, " ", "a", "Hello  world \n\n x", "▁ a", "<|endoftext|> <s> </s>", "漢字 \U0001f600 größe", "a" * 3000, "\x00\x7f é é  x",
         "in in in the the", " led by a space", "ends in one ", "don't, it's 1234 5,6"]


def plain(texts):
    """Every text's expected row, with tokens from each vocabulary's own library."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    sizes = [x.bytes for x in alignment._tokenizers(alignment.vocabulary_files())]
    rows, counts, most = [], Counter(), Counter()
    for text in texts:
        spans = []
        for ids, size in zip((first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")), sizes):
            ends = np.cumsum([0, *(len(size[k]) for k in ids)]).tolist()
            spans.append([*zip(ids, ends, ends[1:])])
            if not text or b"".join(size[k] for k in ids) != (" " + text).encode():
                spans = None
                break
        if spans is None:
            rows.append(None)
            continue
        a, b = spans
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(k) for k, _, end in side if low < end <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0,) * 6 + ("",) if r is None else (*r[:3], len(r[3]), sum(counts[x] == most[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), r[4]) for r in rows]


@pytest.mark.parametrize("most_pairs", [10**6, 20])
def test_alignment_equals_a_comparison_of_all_tokens(spark, most_pairs):
    rows = [(k % 9 or None, t, 1.5, "x") for k, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a double, groups string")
    got = alignment.align(docs, most_pairs=most_pairs)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((k, *r)) for (k, *_), r in zip(rows, plain(TEXTS * 2)))


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("text is null or length(text) < 1500")
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    expected = [(k, *r[:6], r[6] and hashlib.sha256(r[6].encode()).hexdigest()) for (k, _), r in zip(texts, plain([t for _, t in texts]))]
    assert sorted(map(repr, map(tuple, alignment.alignment_report(docs).collect()))) == sorted(map(repr, expected))


def test_no_documents(spark):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_galloping_finds_the_place_of_every_value():
    rng = np.random.default_rng(0)
    for size in (0, 1, 2, 63, 64, 65, 1000):
        ends = np.unique(rng.integers(0, 5000, 400))
        sought = np.sort(rng.integers(-5, 5005, size))
        assert (alignment.gallop(sought, ends) == np.searchsorted(ends, sought)).all()
    assert alignment.gallop(np.array([3, 4]), np.zeros(0, int)).tolist() == [0, 0]
