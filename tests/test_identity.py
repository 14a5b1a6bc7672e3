"""Respondent linking equals a brute-force union-find on rows built here."""

import collections

import pytest

from kesan.functions.derive import group_event_name
from kesan.operators.identity import link_responses


def brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sid, pos, e, n in rows:
        node = ("r", sid, pos)
        find(node)
        if e is not None:
            parent[find(node)] = find(("e", e))
        if n is not None:
            parent[find(node)] = find(("n", n))
    groups = collections.defaultdict(list)
    for sid, pos, _, _ in rows:
        groups[find(("r", sid, pos))].append((sid, pos))
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_links_match_union_find(spark):
    # Made-up keys: a chain a-1-b-2-c links five rows transitively; a row
    # without keys stays alone; a hot key joins many rows.
    rows = [
        ("s1", 1, "a@x", None), ("s1", 2, "a@x", "1"), ("s2", 1, "b@x", "1"), ("s2", 2, "b@x", "2"),
        ("s3", 9, "c@x", "2"), ("s3", 1, None, None), ("s3", 2, None, "3"), ("s4", 5, "z@x", None),
    ] + [("hot", i, "hot@x", None) for i in range(50)] + [("s5", 1, None, "3")]
    df = spark.createDataFrame(rows, "source_id string, row_pos bigint, email_key string, npm_key string")
    got = {(r.source_id, r.row_pos): ((r.label_source_id, r.label_row_pos), r.group_size)
           for r in link_responses(df, ("source_id", "row_pos"), ("email_key", "npm_key")).collect()}
    assert got == brute_force(rows)
