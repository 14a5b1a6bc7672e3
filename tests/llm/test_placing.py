"""Mixing, sharding, URL lists and nearest neighbours. All rows are made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from kesan.llm import mixing, neighbours, sharding, url_filters


def expected_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, left, capped = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return capped | share
        for s in over:
            capped[s] = 3 * sizes[s]
            left -= capped[s]


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.choice([1, 5, 50, 200]), rng.choice(["big"] * 6 + ["a", "é", "z", None]), "x") for k in range(3000)]
    rows += [(None, "one two", "a", "x"), (1, None, "a", "x"), (2, "", "empty", "x"), (3, "w " * 3000, "z", "x"), (3, "w " * 3000, "z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix(docs).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((d, s, len((t or "").split())) for d, t, s, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    want = expected_targets(sizes)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, r.target) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 5 for s in sizes)
    assert sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()), key=repr) == sorted(map(tuple, got), key=repr)
    assert mixing.mix(docs.limit(0)).collect() == []


def test_balance_keeps_both_totals():
    rng = np.random.default_rng(5)
    size, chance = rng.integers(1, 100, 500).astype(float), rng.random(500)
    drawn = [mixing.balance(chance, size, np.random.default_rng(k), True) for k in range(300)]
    for p in drawn:
        assert set(p) <= {0, 1} and abs(p.sum() - chance.sum()) <= 4 and abs(p @ size - chance @ size) <= 4
    assert np.abs(np.mean(drawn, 0) - chance).mean() < 0.04


def test_shards_follow_the_curve(spark, tmp_path):
    side = 16
    rows = spark.createDataFrame([(x * side + y, x, y, "k") for x in range(side) for y in range(side)], "id long, x int, y int, shard_note string")
    got = sharding.hilbert_shards(rows, {"x": rows["x"], "y": rows["y"]}, ["id"], shards=5).orderBy("curve").collect()
    assert [r.curve for r in got] == list(range(side * side))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(got, got[1:]))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [51, 51, 51, 51, 52] and all(s == list(range(len(s))) for s in slots.values())
    placed = sharding.hilbert_shards(rows, {"x": rows["x"], "y": rows["y"]}, ["id"], shards=5)
    sharding.write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).where("shard = 2").count() == len(slots[2])


def test_shards_of_odd_documents(spark):
    rows = [(None, None, None, None, "x")] * 3 + [(1, "é", "s", "en", "x")] * 40 + [(2, "long " * 50000, "s", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, curve string")
    got = sharding.shard_documents(docs).collect()
    assert Counter(r.size for r in got) == Counter({1: 3, 3: 40, 250001: 1})
    count = Counter(r.shard for r in got)
    assert len(got) == 44 and set(count) == set(range(16)) and max(count.values()) - min(count.values()) <= 1
    assert sharding.shard_documents(docs.limit(0)).collect() == []


def test_long_names_that_begin_alike_are_told_apart(spark):
    names = [f"common_crawl_{k}" for k in "abcdefgh"]
    rows = spark.createDataFrame([(k, names[k % 8]) for k in range(1600)], "id long, name string")
    got = sharding.hilbert_shards(rows, {"name": rows["name"], "id": rows["id"]}, ["id"], shards=16).groupBy("shard").agg(
        F.countDistinct("name").alias("n")).collect()
    assert len(got) == 16 and sum(r.n for r in got) < 16 * 8 / 2
    values = spark.createDataFrame([(n,) for k, n in enumerate(names) for _ in range(1 + 20 * (k == 3))], "name string")
    assert set(sharding._text_cuts(values, "name", 4)) == {names[3], names[7]}


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame([
        ("bad.example.com", "spam", day(5), True), ("bad.example.com", "spam", day(10), False), ("BAD.example.com", "spam", day(20), True),
        ("example.com", "adult", day(8), True), ("example.com", "adult", day(9), False), ("example.com", None, day(1), True),
        ("other.example.net", "spam", None, True)], "domain string, category string, listed_at timestamp, listed boolean")
    cases = [("http://bad.example.com/x", 4, None), ("http://u:p@Bad.Example.com:80/x", 5, "bad.example.com"), ("https://a.bad.example.com.", 9, "bad.example.com"),
             ("http://bad.example.com", 10, None), ("http://bad.example.com", 25, "bad.example.com"), ("http://good.example.com", 8, "example.com"),
             ("http://notbad.example.org", 8, None), ("no url", 8, None), (None, 8, None), ("http://bad.example.com", None, None)]
    captures = spark.createDataFrame([(k, u, d and day(d), "x") for k, (u, d, _) in enumerate(cases)] * 2,
                                     "page_id long, url string, fetched_at timestamp, domain string")
    got = url_filters.judge_captures(captures, entries).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.domain, r.blocked) == (cases[r.page_id][2], cases[r.page_id][2] is not None) for r in got)
    assert not any(r.blocked for r in url_filters.judge_captures(captures, entries.limit(0)).collect())


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    points = rng.standard_normal((1500, 12)).astype(np.float32)
    points[100:400] = points[100]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(points)]
    odd = [(5000, None, "x"), (5050, [0.0] * 12, "x"), (5100, [float("nan")] * 12, "x"), (5150, [None] * 12, "x"), (None, rows[0][1], "x"), (5200, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string")
    got = defaultdict(list)
    for r in neighbours.nearest(table).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    found = 0
    assert set(got) == set(range(0, 1500, 50))
    for q, near in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5]
        found += len(set(best.tolist()) & {k for k, _ in near})
        assert np.allclose([s for _, s in near], score[[k for k, _ in near]]) and len(near) == 5
    assert found >= 0.95 * 5 * len(got)
    few = neighbours.nearest(table.where("vec_id in (0, 1, 2)")).collect()
    assert len(few) == 2
    assert neighbours.nearest(table.limit(0)).collect() == []


def test_all_neighbours_of_a_vector_meet(spark):
    points = np.random.default_rng(7).standard_normal((12, 4))
    units = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float16)
    rows = spark.createDataFrame([(1, k, bytearray(v.tobytes()), -2.0) for k, v in enumerate(units)], "hub long, id long, unit binary, floor float")
    met = {(r.src, r.dst) for r in neighbours.met_within(rows, "hub", 3, 12).collect()}
    assert met == {(a, b) for a in range(12) for b in range(12) if a != b}


def test_opposite_vectors_find_each_other(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (50, [-1.0, -2.0])], "vec_id long, embedding array<float>")
    assert sorted((r.query_id, r.vec_id, round(r.score, 6)) for r in neighbours.nearest(table).collect()) == [(0, 50, -1.0), (50, 0, -1.0)]
