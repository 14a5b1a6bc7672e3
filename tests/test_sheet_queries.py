"""Queries over sheets and answers against plain Python over the same rows, on the small and the odd folder."""

import re
from collections import defaultdict

import pytest

from kesan.plans import responses, sheets
from kesan.sources.tables import SurveyTables

DROPPED = ("Follow", "follow", "Merge", "merge", "no", "Presensi", "presensi")


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def given(request, spark):
    """A folder, its current rows as {(sheet, row_pos): cells} and its headers as {sheet: {col_pos: header}}."""
    folder = request.getfixturevalue(request.param)
    tables = SurveyTables(spark, folder)
    rows, headers, last = tables.rows.collect(), defaultdict(dict), {}
    for r in rows:
        last[r.sheet_id] = max(last.get(r.sheet_id, r.fetched_at), r.fetched_at)
    for r in tables.columns.collect():
        headers[r.sheet_id][r.col_pos] = r.header
    return folder, {(r.sheet_id, r.row_pos): r.cells for r in rows if r.fetched_at == last[r.sheet_id]}, headers


def test_cells_under_their_headers(spark, given):
    folder, rows, headers = given
    expected = {(s, p, k, h, cells[k] if k < len(cells) else "") for (s, p), cells in rows.items() for k, h in headers[s].items()}
    got = [tuple(r) for r in sheets.sheet_cells_long(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_speaker_ratings_are_rounded_means(spark, given):
    folder, rows, headers = given
    expected = set()
    for (sheet, pos), cells in rows.items():
        asked = [k for k, h in headers[sheet].items() if "Pemaparan materi oleh" in h and not any(x in h for x in DROPPED)]
        found = [int(c.strip(" ")) for c in (cells[k] for k in asked if k < len(cells)) if c and re.fullmatch("[0-9]+", c.strip(" "))]
        if asked:
            expected.add((sheet, pos, len(asked), round(sum(found) / len(found)) if found else None))
    assert {tuple(r) for r in sheets.row_mean_ratings(spark, folder).collect()} == expected


def test_junk_and_professions_follow_their_rules(spark, given):
    folder = given[0]
    rules = sorted(SurveyTables(spark, folder).rules.collect(), key=lambda r: (r.step, r.rule_id))
    junk = {(r.field, r.pattern) for r in rules if r.match_kind == "junk"}
    rows = responses.junk_to_sentinel(spark, folder).collect()
    assert rows and all(r.sentinel == ("NA" if (r.field, r.normalized) in junk else r.normalized) for r in rows)
    rows = responses.exact_value_map(spark, folder).collect()
    assert len({r.pekerjaan for r in rows}) == len(rows) > 0
    for r in rows:
        value = r.pekerjaan
        for rule in rules:
            if (rule.field, rule.match_kind, rule.pattern) == ("pekerjaan", "exact", value):
                value = rule.replacement
        assert r.pekerjaan_clean == value


def test_missing_numbers_become_zero(spark, given):
    folder = given[0]
    plain = {(r.source_id, r.row_pos): r for r in responses.harmonised_responses(spark, folder).collect()}
    rows = responses.fill_zero_cast_int(spark, folder).collect()
    assert len(rows) == len(plain)
    for r in rows:
        h = plain[r.source_id, r.row_pos]
        assert all(r[c] == (h[c] or 0) for c in responses.config.RATING_FIELDS)
        assert r.tahun_acara == (h.timestamp.year if h.timestamp else 0)
