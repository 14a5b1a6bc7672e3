"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from kesan.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, part int"


def plain(rows):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    if not kept:
        return []
    parts = np.floor(np.array([r[1] for r in kept], float) * 4096).astype(int).reshape(len(kept), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        distance = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        for k, e in np.ndindex(books.shape[:2]) if turn < 6 else ():
            if (code[:, k] == e).any():
                books[k, e] = parts[code[:, k] == e, k].sum(axis=0) // (code[:, k] == e).sum()
    errors, by_label = distance.min(axis=2).sum(axis=1).tolist(), Counter()
    for r, e in zip(kept, errors):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((repr((r[0], "".join(f"{x:02x}" for x in c), e, by_label[r[2]], digest)) for r, c, e in zip(kept, code, errors)))


def vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    return [(k, (rng.integers(-3, 4, 16) / 5).astype(np.float32).tolist(), [None, 1, 2][k % 3], "x", 5) for k in range(n)]


@pytest.mark.parametrize("rows", [
    vectors(200) + vectors(40), vectors(5), [],
    [(1, None, 1, None, None), (2, [None] * 16, 1, None, None), (3, [float("nan")] * 16, 1, None, None), (None, [float("inf")] * 16, None, None, None)],
    [(None, [0.5] * 16, None, None, None), *vectors(30), (4, [-0.0001] * 16, 1, None, None)],
], ids=["copies", "few", "none", "unusable", "null ids"])
def test_codes_equal_a_plain_version(spark, rows):
    assert sorted(map(repr, map(tuple, vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()))) == plain(rows)


def test_whole_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
        assert sorted(map(repr, map(tuple, vector_codes.compress(table).collect()))) == plain([tuple(r) for r in table.collect()])


def test_codes_stand_for_near_vectors(spark):
    table = spark.createDataFrame(vectors(300), SCHEMA)
    books = vector_codes.fit_codebooks(table)
    rows = vector_codes.encode(table, books, ["embedding"]).collect()
    restored = vector_codes.decode(np.array([list(r.code) for r in rows]), books)
    error = ((restored - np.array([r.embedding for r in rows])) ** 2).sum(axis=1)
    assert np.allclose(error * 4096**2, [r.error for r in rows], rtol=0.01)


def test_vectors_that_cannot_be_cut_are_refused(spark):
    with pytest.raises(Exception, match="one length"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 9, 1, None, None)], SCHEMA)).collect()
