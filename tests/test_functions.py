"""Golden cases for the Column functions, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from kesan.functions import derive, masking, text
from kesan.functions.rules import ValueRule, apply_rules, load_value_rules
from kesan.operators.harmonise import speaker_mean


def one(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_title_case(spark):
    got = one(spark, text.title_case, ["let's code", "lp3i", "CAFÉ coding", "a1b", "", None])
    assert got == ["Let'S Code", "Lp3I", "Café Coding", "A1B", "", None]


def test_title_case_is_idempotent(spark):
    vals = ["Feedback x", "ÉTÉ 2023 ui/ux", "mIxEd-CaSe_words"]
    once = one(spark, text.title_case, vals)
    assert one(spark, text.title_case, once) == once


def test_initcap_delimited(spark):
    got = one(spark, text.initcap_delimited, ["Let'S Code", "Batch 2A", "ui/ux", "a-b c.d"])
    assert got == ["Let's Code", "Batch 2a", "Ui/Ux", "A-B C.D"]


def test_event_title_and_name(spark):
    got = one(spark, text.event_title, ["Feedback Workshop - UI/UX (Responses)", "Form Feedback X\t", "A (Jawaban)"])
    assert got == ["Workshop - UI/UX", "Form X", "A"]
    name = one(spark, text.event_name, ["Feedback Let's Code: Git & GitHub (Responses)"])
    assert name == ["Let'S Code: Git & Github"]


def test_table_name_slug(spark):
    got = one(spark, text.table_name_slug, ["Workshop Ruang Kode - UI/UX", "Let's Code (Batch 2)", "Café: A & B"])
    assert got == ["workshop_ruang_kode_ui_ux", "lets_code_batch_2", "café:_a_&_b"]


def test_sanitize_name(spark):
    got = one(spark, text.sanitize_name, ["No. WhatsApp", "A / B", "a_b", "Email Address ", ""])
    assert got == ["no_whatsapp", "a__b", "ab", "email_address_", ""]


def test_normalize_text(spark):
    got = one(spark, text.normalize_text, ["UNIV LEMBAH SAGARA!", "Universitas Bhakti Sélatan", "-", "  a--b  "])
    assert got == ["univ lembah sagara", "universitas bhakti s latan", "", "a b"]


def test_masks(spark):
    assert one(spark, masking.mask_student_id, ["2000000000042", "123", "7", "NA", None, "", "-"]) == [
        "20**********2", "123", "77", "NAA", "NA", "NA", "--"]
    assert one(spark, masking.mask_name, ["Ayu Lestari", "Al", "X", "NA", None, ""]) == [
        "A*********i", "Al", "XX", "NA", "NA", "NA"]
    # Made-up addresses for the test.
    assert one(spark, masking.mask_email, ["ayu.l@example.org", " RARA.W@MAILKU.EXAMPLE ", "NA", "nobody",
                                           "@x.example", None]) == [
        "a***l", " *****W", "NA", "n****y", "NA", "NA"]


def test_mask_keeps_length_of_long_values(spark):
    vals = ["abcd", "abcdefghij", "ÄÖÜßéè"]
    got = one(spark, masking.mask_name, vals)
    assert [len(g) for g in got] == [len(v) for v in vals]


def test_email_domain(spark):
    got = one(spark, derive.email_domain, [" X@MAILKU.EXAMPLE ", "a@b@surel.example", "nobody", "", "NA", None])
    assert got == ["MAILKU.EXAMPLE ", "surel.example", "nobody", "", "NA", "NA"]


def test_cohort_year(spark):
    got = one(spark, derive.cohort_year, [
        "2254970191517@student.unsika.example", "pusalu.suryo22212@student.unsika.example",
        "rara@student.unsika.example", "abc@student.unsika.example", "19ayu@example.org",
        " 22x@student.unsika.example", None])
    assert got == [2022, 2022, None, None, None, None, None]


def test_parse_timestamp(spark):
    import datetime as dt
    got = one(spark, derive.parse_timestamp, [
        "1/2/2023 3:04:05", " 2023-01-02 03:04:05 ", "2/30/2023 1:00:00", "12/31/2023 24:00:00",
        "1/2/2023 3:04:60", "2023-1-2 03:04:05", "", "junk", None])
    assert got == [dt.datetime(2023, 1, 2, 3, 4, 5), dt.datetime(2023, 1, 2, 3, 4, 5), None, None, None, None,
                   None, None, None]


def test_parse_rating(spark):
    got = one(spark, derive.parse_rating, ["5", " 4 ", "4.5", "5 (Sangat Puas)", "", "007", None])
    assert got == [5, 4, None, None, None, 7, None]


def test_speaker_mean_rounds_half_to_even(spark):
    df = spark.createDataFrame([(["4", "5"],), (["3", "4"],), (["5", ""],), (["", "x"],), (["5"],), (["1", "2", "2"],)],
                               "cells array<string>")
    got = [r[0] for r in df.select(speaker_mean(F.col("cells"), F.array(F.lit(0), F.lit(1), F.lit(2)))).collect()]
    assert got == [4, 4, 5, None, 5, 2]


def test_group_event_name_and_repair(spark):
    got = one(spark, derive.group_event_name, ["Talkshow Silogy Fest Day 2", "TALKSHOW SILOGY FEST DAY 1",
                                               "Let'S Code: Git & Github"])
    assert got == ["Talkshow Silogy Fest", "Talkshow Silogy Fest", "Let's Code: Git & Github"]
    assert one(spark, derive.repair_sentinel, ["Na", "na", "NA ", "Nas"]) == ["NA", "na", "NA ", "Nas"]


def test_surrogate_key_is_md5(spark):
    import hashlib
    got = one(spark, derive.surrogate_key, ["Universitas Lembah Sagara", "NA", None])
    assert got[0] == hashlib.md5("Universitas Lembah Sagara".encode()).digest()
    assert got[1] == hashlib.md5(b"NA").digest()
    assert got[2] is None


# Rules made up for the test; ordered by step then rule_id.
RULES = (
    ValueRule(1, "instansi", 5, "replace", "univ ", "universitas ", None),
    ValueRule(2, "instansi", 10, "contains", "ulsa", "universitas lembah sagara", None),
    ValueRule(3, "instansi", 20, "exact", "himasif", "universitas lembah sagara", None),
    ValueRule(4, "instansi", 30, "exact", "kirana", "universitas kirana nusantara", "mhs.ukirana.example"),
    ValueRule(5, "instansi", 50, "replace", "itnk", "institut teknologi nusa kirana", None),
    ValueRule(6, "instansi", 60, "junk", "", None, None),
    ValueRule(7, "instansi", 60, "junk", "kirana", None, None),
    ValueRule(8, "instansi", 60, "junk", "umum", None, None),
    ValueRule(9, "program_studi", 10, "suffix", "sistem informasi", "sistem informasi", None),
    ValueRule(10, "program_studi", 30, "exact", "ti", "teknik informatika", None),
    ValueRule(11, "program_studi", 40, "junk", "na", None, None),
)


def table_of(spark, rules):
    return spark.createDataFrame([(*vars(r).values(),) for r in rules], "rule_id long, field string, step int, match_kind string, "
                                 "pattern string, replacement string, email_domain string")


def in_order(spark, rows, schema, change):
    """What `change` adds to numbered rows, in their order."""
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], f"k int, {schema}")
    return [r.out for r in change(df).orderBy("k").collect()]


def test_clean_institution(spark):
    rows = [("Univ. Lembah Sagara", "x"), ("ULSA", "x"), ("HIMASIF", "x"), ("Akademi Pulsa Mandiri", "x"),
            ("ITNK Bandung", "x"), ("Kirana", "mhs.ukirana.example"), ("Kirana", "MHS.UKIRANA.EXAMPLE"),
            ("", "x"), ("Umum", "x"), ("Umum sekali", "x"), (None, "x")]
    rules = load_value_rules(table_of(spark, RULES))
    got = in_order(spark, rows, "v string, d string", lambda df: rules.standardise(df, "out", F.col("v"), "instansi", "d"))
    assert got == ["Universitas Lembah Sagara", "Universitas Lembah Sagara", "Universitas Lembah Sagara",
                   "Universitas Lembah Sagara", "Institut Teknologi Nusa Kirana Bandung",
                   "Universitas Kirana Nusantara", "Na", "Na", "Na", "Umum Sekali", None]


def test_clean_degree_program(spark):
    rules = load_value_rules(table_of(spark, RULES))
    got = in_order(spark, [("S1 - Sistem Informasi",), ("TI",), ("-",), ("NA",), ("Teknik Elektro 2019",)], "v string",
                   lambda df: rules.standardise(df, "out", F.col("v"), "program_studi"))
    assert got == ["Sistem Informasi", "Teknik Informatika", "", "Na", "Teknik Elektro 2019"]


def test_rules_apply_in_sequence(spark):
    # The second rule sees the first rule's output.
    rules = (ValueRule(1, "f", 1, "replace", "a", "b", None), ValueRule(2, "f", 2, "exact", "bb", "done", None))
    got = one(spark, lambda c: apply_rules(c, rules), ["aa", "ab", "x"])
    assert got == ["done", "done", "x"]


def test_joined_rules_equal_a_fold(spark):
    """Random rules of all kinds that feed one another, with domains and repeated rules, against one fold over all."""
    import random
    rng = random.Random(3)
    words = ["a", "b", "ab", "ba", "abc", "c", ""]
    for _ in range(4):
        rules = [ValueRule(k, "f", rng.randrange(6), rng.choice(["exact"] * 5 + ["junk", "replace", "contains", "suffix", "regex"]),
                           rng.choice(words[:-1]), rng.choice([*words, None]), rng.choice([None, None, "x", "y"])) for k in range(14)]
        rules = [r if r.match_kind != "replace" or r.replacement is not None else ValueRule(r.rule_id, "f", r.step, "junk", "c", None, None)
                 for r in rules]
        rows = [(v, d) for v in (*words, None, "NA", "cab") for d in ("x", "z", None)]
        ordered = tuple(sorted(rules, key=lambda r: (r.step, r.rule_id)))
        want = in_order(spark, rows, "v string, d string", lambda df: df.withColumn("out", apply_rules(F.col("v"), ordered, F.col("d"))))
        loaded = load_value_rules(table_of(spark, [*rules, rules[0]]))
        assert in_order(spark, rows, "v string, d string", lambda df: loaded.apply(df, "out", F.col("v"), "f", domain="d")) == want
