"""Duplicate documents and lines against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from kesan.llm.exact_dedup import BASES, HASH_CHUNK, MODULI, combine, equal_texts, fingerprint
from kesan.llm.jaccard_join import similar_sets
from kesan.llm.line_dedup import repeated_lines, without_lines
from kesan.llm.queries import repeated_document_lines

SCHEMA = "doc_id long, text string, line string, size int"


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x", None) for k, t in texts], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def expected_components(rows):
    sets = [shingles(t) for _, t in rows]
    part = list(range(len(rows)))

    def root(k):
        while part[k] != k:
            k = part[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                part[root(a)] = root(b)
    least = {}
    for k, (doc, _) in enumerate(rows):
        least[root(k)] = min(doc, least.get(root(k), doc))
    return sorted((doc, len(sets[k]), least[root(k)]) for k, (doc, _) in enumerate(rows))


def edited(rng, text, edits):
    w = text.split(" ")
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


def test_similar_sets_equal_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \t\n", "one", "ONE", "one two three four", "one two three four five", "a " * 5000]
    for _ in range(12):
        base = " ".join(rng.choices(vocabulary, k=rng.choice([8, 40, 120, 300])))
        texts += [base, base, base.upper()] + [edited(rng, base, rng.randrange(1, 6)) for _ in range(8)]
    # A passage that unrelated texts share, with more and more of their own words.
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=k)) for k in (1, 2, 3, 5, 8, 12, 20, 60, 200) for _ in range(3)]
    rng.shuffle(texts)
    rows = [(k * 3 + 1, t) for k, t in enumerate(texts)]
    got = similar_sets(table(spark, rows))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == expected_components(rows)


def test_similar_sets_of_stored_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is not null").limit(400)
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        got = similar_sets(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(map(tuple, got.collect())) == expected_components(rows)


def test_similar_sets_with_repeats_nulls_and_no_rows(spark):
    text = "the same six words once more"
    got = similar_sets(table(spark, [(None, text), (5, text), (5, text), (None, None), (7, None)]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(None, 2, 5), (5, 2, 5), (5, 2, 5), (None, 0, None), (7, 0, 7)], key=repr)
    assert similar_sets(table(spark, [])).collect() == []


def test_fingerprints_combine():
    data = random.Random(2).randbytes(3 * HASH_CHUNK + 17)
    for base, modulus in zip(BASES, MODULI):
        whole = 0
        for x in data:
            whole = (whole * base + x + 1) % modulus
        assert fingerprint(data, base, modulus) == whole
        for cut in (0, 1, HASH_CHUNK, len(data)):
            parts = [(fingerprint(p, base, modulus), len(p)) for p in (data[:cut], data[cut:])]
            assert combine(*parts, base, modulus) == (whole, len(data))


@pytest.mark.parametrize("mark_bits", [62, 3])
def test_equal_texts(spark, mark_bits):
    long = "long text " * 20_000
    rows = [(9, "a b"), (4, "a \t\n b"), (7, "a b"), (3, None), (2, ""), (1, " "), (8, "A b"), (None, "a b"), (11, long),
            (10, long), (12, long[:-2] + "! "), (13, "c"), (13, "c")]
    rows += [(100 + k, f"text {k % 7:02}") for k in range(40)]
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    want = []
    for text, ids in groups.items():
        keep = min(x for x in ids if x is not None)
        want += [(x, keep, len(ids), x == keep, hashlib.sha256(text.encode()).hexdigest()) for x in ids]
    got = equal_texts(table(spark, rows), mark_bits=mark_bits)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert equal_texts(table(spark, [])).collect() == []


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_repeated_lines_equal_brute_force(spark, edits):
    rng = random.Random(3)
    bases = ["".join(rng.choices("abc ", k=rng.randrange(16, 30))) for _ in range(8)]

    def changed(line):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(line))
            line = rng.choice([line[:at] + line[at + 1:], line[:at] + "z" + line[at:], line[:at] + "y" + line[at + 1:]])
        return line

    rows = [(k, "\n".join(changed(rng.choice(bases)) for _ in range(6)) + "\n\nshort") for k in range(25)] + [(90, None), (91, "")]
    lines = [(doc, n, x) for doc, t in rows for n, x in enumerate((t or "").split("\n")) if x]
    want = {(d, n) for d, n, x in lines if any(
        (e, m) < (d, n) and (x == y or min(len(x), len(y)) >= 16 and distance(x, y) <= edits) for e, m, y in lines)}
    gone = repeated_lines(table(spark, [*rows, (None, rows[0][1])]), edits=edits)
    assert {(r.doc_id, r.line_no) for r in gone.collect()} == want
    kept = {r.doc_id: r.text for r in without_lines(table(spark, rows), gone).collect()}
    assert kept == {doc: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (doc, n) not in want) for doc, t in rows}


def test_repeated_lines_of_documents(spark, tmp_path):
    long = "a line that is long enough to be compared by its edits"
    table(spark, [(1, f"{long}\nshort\n"), (2, f"short\n\n{long.replace('long', 'lean')}"), (3, "shore")]).write.parquet(f"{tmp_path}/documents.parquet")
    gone = repeated_document_lines(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.line_no, r.first_doc_id, r.edits) for r in gone) == [(2, 0, 1, 0), (2, 2, 1, 3)]


def test_near_lines_at_one_place_both_stay(spark):
    line = "two rows with one id can have near lines at one place"
    rows = [(1, line), (1, line + "."), (2, line + "!")] + [(3, f"{line}{c}") for c in "abcdefgh"]
    gone = repeated_lines(table(spark, rows), edits=1).collect()
    assert {(r.doc_id, r.first_doc_id, r.edits) for r in gone} == {(2, 1, 1), (3, 1, 1)}
    assert len(gone) == 9
