"""Unique names, large rule and alias tables, pattern rules and strict cells. All values are made up for the tests."""

from pyspark.sql import functions as F

from kesan.functions.derive import parse_rating, parse_timestamp
from kesan.functions.rules import load_value_rules
from kesan.operators import layout


def test_unique_names_never_collide(spark):
    cases = {("rasa", "rasa", "rasa_2"): ["rasa", "rasa_3", "rasa_2"], ("a", "a", "a"): ["a", "a_2", "a_3"],
             ("kritik", "kritik_2"): ["kritik_3", "kritik_2"], (): []}
    rows = spark.createDataFrame([(k, list(names)) for k, names in enumerate(cases)], "k int, names array<string>")
    got = rows.select("k", layout.unique_names(F.col("names"), ("kritik",)).alias("n")).orderBy("k").collect()
    assert [r.n for r in got] == list(cases.values())


def test_large_alias_and_rule_tables_work(spark):
    aliases = spark.range(20_001).select(F.concat(F.lit("Question "), "id").alias("alias"), F.lit("Email").alias("field"), F.lit("text").alias("field_type"))
    columns = spark.createDataFrame([("s", 0, "Question 20000"), ("s", 1, "question 1")], "sheet_id string, col_pos int, header string")
    assert {(r.header, r.field) for r in layout.header_aliasing(columns, aliases).collect()} == {("Question 20000", "Email"), ("question 1", None)}
    rules = spark.range(5_001).selectExpr("id rule_id", "'instansi' field", "1 step", "'exact' match_kind", "concat('v', id) pattern",
                                          "concat('found ', id) replacement", "cast(null as string) email_domain")
    answers = load_value_rules(rules).apply(spark.range(6_000).select("id", F.concat(F.lit("v"), "id").alias("v")), "w", F.col("v"), "instansi")
    assert {r.id: r.w for r in answers.collect()} == {k: f"found {k}" if k <= 5_000 else f"v{k}" for k in range(6_000)}


def test_one_pattern_rule_catches_several_spellings(spark):
    rules = load_value_rules(spark.createDataFrame(
        [(1, "program_studi", 1, "regex", "^(teknik|tehnik) in?formatika", "informatics", None), (2, "program_studi", 2, "exact", "x", "(", None)],
        "rule_id long, field string, step int, match_kind string, pattern string, replacement string, email_domain string"))
    want = {"teknik informatika": "informatics", "tehnik iformatika s1": "informatics", "sistem informatika": "sistem informatika", "x": "(", None: None}
    rows = spark.createDataFrame([(v,) for v in want], "v string")
    assert {r.v: r.w for r in rules.apply(rows, "w", F.col("v"), "program_studi").collect()} == want


def test_cells_ending_in_a_line_feed_are_refused(spark):
    row = spark.createDataFrame([("1/2/2023 3:04:05\n", "5\n", " 5 ")], "t string, r string, ok string")
    assert tuple(row.select(parse_timestamp("t"), parse_rating("r"), parse_rating("ok")).first()) == (None, None, 5)
