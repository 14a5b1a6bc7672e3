"""Jobs that review the survey data: made-up rows, and brute-force versions over whole tables."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kesan.operators import versions
from kesan.plans import responses, reviews

WEEKS = [datetime(2024, 1, d, 3) for d in (1, 8, 15, 22)]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_row_versions_follow_edits_clearing_and_restoring(spark):
    rows = [
        ("s", 1, WEEKS[0], ["a", "", None]), ("s", 1, WEEKS[0], ["a", "", None]),  # exported twice
        ("s", 1, WEEKS[1], ["a"]), ("s", 1, WEEKS[2], ["", None]), ("s", 1, WEEKS[3], ["a"]),
        ("s", 2, WEEKS[1], [None, "b"]), ("s", 2, WEEKS[2], ["", "b"]),
        ("t", 1, WEEKS[3], []),
    ]
    got = versions.row_versions(spark.createDataFrame(rows, "sheet_id string, row_pos long, fetched_at timestamp, cells array<string>"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:3]) == [
        ("s", 1, WEEKS[0], WEEKS[2], ["a"]), ("s", 1, WEEKS[3], None, ["a"]),
        ("s", 2, WEEKS[1], WEEKS[2], [None, "b"]), ("s", 2, WEEKS[2], WEEKS[3], ["", "b"]),
    ]


def test_any_past_state_can_be_restored(spark, folder):
    rows = spark.read.parquet(f"{folder}/sheet_rows.parquet")
    history = reviews.response_history(spark, folder).cache()
    for at in [r[0] for r in rows.select("fetched_at").distinct().orderBy("fetched_at").collect()][::3]:
        last = rows.where(F.col("fetched_at") <= at).groupBy("sheet_id").agg(F.max("fetched_at").alias("fetched_at"))
        filled = rows.join(last, ["sheet_id", "fetched_at"], "left_semi").where(F.exists("cells", lambda x: F.coalesce(x != "", F.lit(False))))
        held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        keys = ["sheet_id", "row_pos"]
        assert sorted(held.select(keys).collect()) == sorted(filled.select(keys).distinct().collect())


def test_header_changes_name_the_lost_field(spark):
    headers = {
        WEEKS[0]: ["Nama", "Email", "No HP", ""],
        WEEKS[1]: ["Email", "Nama", "Asal"],
        WEEKS[2]: ["Email", "Nama Lengkap", "Nama Lengkap"],
        WEEKS[3]: [""],
    }
    rows = [("s", at, k, h) for at, row in headers.items() for k, h in enumerate(row)]
    aliases = [("Nama", "Nama Lengkap"), ("Nama Lengkap", "Nama Lengkap"), ("Email", "Email")]
    got = versions.header_changes(spark.createDataFrame(rows, "sheet_id string, fetched_at timestamp, col_pos int, header string"),
                                  spark.createDataFrame(aliases, "alias string, field string"))
    assert {(r.fetched_at, r.header, r.change, r.lost_field) for r in got.collect()} == {
        (WEEKS[1], "No HP", "removed", None), (WEEKS[1], "Asal", "added", None),
        (WEEKS[2], "Asal", "removed", None), (WEEKS[2], "Nama", "removed", None), (WEEKS[2], "Nama Lengkap", "added", None),
        (WEEKS[3], "Email", "removed", "Email"), (WEEKS[3], "Nama Lengkap", "removed", "Nama Lengkap"),
    }


def test_every_row_is_accounted_for(spark, folder):
    rows = reviews.ingest_reconciliation(spark, folder).collect()
    assert all(r.n_rows == r.n_blank + r.n_repeats + r.n_clean and r.n_fact <= r.n_clean for r in rows)
    assert sum(r.n_clean for r in rows) == responses.clean_responses(spark, folder).count()


def test_rule_preview_counts_every_answer_once(spark, folder):
    rows = reviews.rule_change_preview(spark, folder).collect()
    clean = responses.clean_responses(spark, folder)
    for field in reviews.ANSWER_FIELDS:
        now = Counter()
        for r in rows:
            if r.field == field:
                now[r.current_value] += r.n_responses
        assert now == {r[0]: r[1] for r in clean.where(F.col(field).isNotNull()).groupBy(field).count().collect()}


def test_suggestions_are_the_nearest_names(spark, small_dir):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    rules = responses.batch(spark, small_dir).rules
    rows = reviews.value_rule_suggestions(spark, small_dir).collect()
    assert rows
    for r in rows:
        names = reviews.known_names(rules, r.field)
        assert r.value not in names and (r.distance, r.nearest_name) == min((edits(r.value, n), n) for n in names)


def test_scan_counts_rows_with_addresses_and_numbers(spark, folder):
    clean = responses.batch(spark, folder).clean_with_table.collect()
    expected = Counter()
    for r in clean:
        for value in [r[c] for c in reviews.config.TEXT_FIELDS] + list((r.extras or {}).values()):
            expected["address"] += bool(re.search(reviews.ADDRESS, value or ""))
            expected["number"] += bool(re.search(reviews.LONG_NUMBER, value or ""))
    rows = reviews.clean_zone_pii_scan(spark, folder).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    assert (sum(r.n_addresses for r in rows), sum(r.n_numbers for r in rows)) == (expected["address"], expected["number"])


def test_keywords_match_a_plain_count(spark, small_dir):
    clean = responses.batch(spark, small_dir).clean.select(
        reviews.group_event_name("event").alias("e"), F.col("kritik_dan_saran").alias("c")).collect()
    comments = [(r.e, {w.lower() for w in re.findall(r"[^\W\d_]+", r.c)}) for r in clean if (r.c or "").strip() not in ("", "NA", "-")]
    written, words = Counter(e for e, _ in comments), Counter((e, w) for e, ws in comments for w in ws)
    everywhere = Counter(w for _, ws in comments for w in ws)
    expected = set()
    for event in written:
        scored = [(-round(n / written[event] - everywhere[w] / len(comments), 6), w, n) for (e, w), n in words.items() if e == event]
        expected |= {(event, k, w, n) for k, (s, w, n) in enumerate(sorted(x for x in scored if x[0] < 0)[:10], 1)}
    assert {tuple(r)[:4] for r in reviews.comment_keywords_by_event(spark, small_dir).collect()} == expected


def test_intent_model_scores_every_response(spark, small_dir):
    rows = reviews.revisit_intent_model(spark, small_dir).collect()
    assert len(rows) == responses.clean_responses(spark, small_dir).count()
    assert all(0 <= r.probability <= 1 for r in rows) and {r.held_out for r in rows} == {True, False}
