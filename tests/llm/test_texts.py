"""Quality scores, personal data and segmentations. All texts and personal data are made up for the tests."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kesan.llm import personal_data, quality, segmentation

SCHEMA = "doc_id long, text string, score int, found string"


def table(spark, rows):
    return spark.createDataFrame([(k, t, None, "x") for k, t in rows], SCHEMA)


def test_quality_is_learned_for_held_out_documents(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality.score_quality(docs, labels)
    assert scores.count() == docs.count()
    judged = scores.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert judged > 0.95


def test_quality_of_odd_rows(spark):
    good, bad = "plain words in a row", "!!! $$$ buy buy buy"
    docs = table(spark, [(k, good if k % 2 else bad) for k in range(60)] + [(None, good), (None, None), (70, ""), (71, None), (71, "a " * 99999)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(None, 1), (5, None), (70, 7)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 65 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.doc_id is not None and r.doc_id < 60)
    unlabelled = quality.score_quality(docs, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]
    assert quality.score_quality(docs.limit(0), labels).collect() == []


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
TEXTS = [
    "mail a.b+c@mail.example.com now", "a@b.c@d.e x@y @z.example q@.com", "10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8", "010.001.0.255",
    "card 4111 1111 1111 1111 end", "4111-1111-1111-1112", "call +1 (555) 555-0100, or +12", "+1 2", "é €@ ü.x@exämple.com 4111111111111111",
    "write to jo(at)mail.example.com", "", "1" * 5000, "+" * 300 + "a@" * 300, None,
]


def strict(text):
    text = text or ""
    luhn = lambda d: sum(sum(divmod(int(x) * (1 + k % 2), 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = [
        ("email", EMAIL, lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, ok in rules for m in re.finditer(pattern, text) if ok(m[0])]


def test_personal_data_base_spans(spark):
    rows = personal_data.personal_data_report(table(spark, enumerate(TEXTS))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        base = strict(TEXTS[r.doc_id])
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[0] == k for x in base) for k in personal_data.KINDS]
        assert {x for x in text.split(",") if x} <= set(r.spans.split(","))
    assert personal_data.personal_data_report(table(spark, [])).collect() == []


def test_looser_forms_are_found_whole():
    name = "long.name." * 12 + "x"
    cases = {f"write to {name} (at) mail (dot) example": (personal_data.EMAIL, name + " (at) mail (dot) example"),
             "call (555) 123-4567 today": (personal_data.PHONE, "(555) 123-4567"), "tel 555.123.4567.": (personal_data.PHONE, "555.123.4567")}
    for text, (kind, span) in cases.items():
        assert [(k, text[a:b]) for k, a, b in personal_data.looser_spans(text)] == [(kind, span)]
    for text in ("(at) mail.example", "version 10.12.13", "10.0.0.1", "see (12) 3", "1.2.3.4.5.6.7.8"):
        assert personal_data.looser_spans(text) == []


def test_votes_tell_reliable_labelers():
    """Votes drawn with known reliabilities: the estimates come close to them."""
    rng = np.random.default_rng(0)
    true = rng.random(20_000) < 0.4
    cast = [np.where(rng.random(20_000) < right, 2 * true, 2 * ~true) for right in (0.95, 0.8, 0.7)]
    codes, counts = np.unique(cast[0] * 9 + cast[1] * 3 + cast[2], return_counts=True)
    _, chance = personal_data.reliabilities(dict(zip(codes.tolist(), counts.tolist())))
    assert np.allclose([chance[1, k, 2] for k in range(3)], [0.95, 0.8, 0.7], atol=0.04)


@pytest.fixture(scope="module")
def vocabulary():
    pieces = ["a", "b", "ab", "ba", "aba", "▁", "▁a", "▁ab"]
    return segmentation.Vocabulary([*pieces, *[f"<0x{k:02X}>" for k in range(256)]], ["normal"] * len(pieces) + ["byte"] * 256)


def test_ways_are_drawn_without_replacement_by_their_chance(vocabulary):
    n = 30_000
    keys = segmentation.mix(np.arange(n, dtype=np.uint64))
    drawn = [[(tuple(ids), p) for ids, p, _ in ways] for ways in segmentation.segment(["ab\nba"] * n, keys, vocabulary, 2)]
    chance = {ids: math.exp(p) for ways in drawn for ids, p in ways}
    assert abs(sum(chance.values()) - 1) < 1e-6
    assert all(len({ids for ids, _ in ways}) == 2 for ways in drawn)
    first, second = ({k: 0 for k in chance} for _ in range(2))
    for ways in drawn:
        first[ways[0][0]] += 1
        second[ways[1][0]] += 1
    for k, p in chance.items():
        after = sum(q * p / (1 - q) for j, q in chance.items() if j != k)
        assert abs(first[k] / n - p) < 0.015 and abs(second[k] / n - after) < 0.015


def all_ways(text, weights):
    """Every way to write a text with the given pieces, and its weight."""
    if not text:
        return {(): 1.0}
    return {(p, *rest): w * v for p, w in weights.items() if text.startswith(p) for rest, v in all_ways(text[len(p):], weights).items()}


@pytest.mark.parametrize("text", ["b" * 22 + "aba" + "b" * 12, "b" * 300 + "abab", " " * 40 + "aba"])
def test_long_words_have_all_their_ways(text):
    """Pieces anywhere in a long word or run of spaces, against a list of all segmentations."""
    pieces = ["a", "b", "ab", "aba", "▁", "▁a"]
    vocabulary = segmentation.Vocabulary([*pieces, *[f"<0x{k:02X}>" for k in range(256)]], ["normal"] * len(pieces) + ["byte"] * 256)
    weights = {p.replace("▁", " "): 1 / (rank + 10) for rank, p in enumerate(pieces, 1)}
    scale = sum(weights.values())
    # Only where an 'a' is can pieces be chosen; the rest has one way.
    core = (" " + text).lstrip("b") if text[0] == " " else text[text.index("a") - 1:].rstrip("b") + "b"
    ways = all_ways(core[-8:], {p: w / scale for p, w in weights.items()})
    want = sorted(w / sum(ways.values()) for w in ways.values())
    n = 3000
    drawn = segmentation.segment([text] * n, segmentation.mix(np.arange(n, dtype=np.uint64)), vocabulary, 2)
    chance = {tuple(ids): math.exp(p) for found in drawn for ids, p, _ in found}
    assert np.allclose(sorted(chance.values()), want)
    assert all(vocabulary.decode(np.array(ids)) == text for ids in chance)


def test_pieces_across_words_are_refused():
    with pytest.raises(ValueError, match="crosses"):
        segmentation.Vocabulary(["a▁b"], ["normal"])


def test_segmentations_decode_to_the_text(spark):
    texts = [None, "", " ", "a", "Plain words,  two spaces\n\n\tand a tab ", "Größe ł 漢字 \U0001f600", "x" * 3000, "\x00 \x7f", "漢字かな" * 5000, " " * 5000]
    rows = segmentation.sample_segmentations(table(spark, [*enumerate(texts), (3, "a")])).collect()
    assert all(r.restored and 0 < r.inclusion <= 1 for r in rows)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    ways = {}
    for r in rows:
        ways.setdefault((r.doc_id, r.way), set()).add(tuple(r.pieces))
    assert all(len(x) == 1 for x in ways.values())
    assert all(ways[d, 1] != ways.get((d, 2)) for d in range(len(texts)))
    assert segmentation.sample_segmentations(table(spark, [])).collect() == []


def test_report_holds_the_pieces(spark):
    docs = table(spark, [(1, "some words"), (2, "")])
    told = {(r.doc_id, r.way): r.pieces for r in segmentation.segmentation_report(docs).collect()}
    assert told == {(r.doc_id, r.way): r.pieces for r in segmentation.sample_segmentations(docs).collect()}
