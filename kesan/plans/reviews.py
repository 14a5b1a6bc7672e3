"""Jobs for those who look after the survey data.

They show what changed in the sheets, where rows got lost, what the value rules
miss or would change, what masking leaves, and what respondents write about. Each
public function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import all_blank, group_event_name, surrogate_key
from kesan.functions.rules import ValueRules, load_value_rules
from kesan.functions.text import normalize_text
from kesan.operators import cleanse, versions
from kesan.operators.warehouse import Warehouse
from kesan.plans.batch import SurveyBatch
from kesan.plans.reports import revisit_answer, written_comment
from kesan.plans.responses import batch
from kesan.plans.zones import stored_extras
from kesan.session import materialize
from kesan.sources.tables import read_table

ANSWER_FIELDS = ("instansi", "program_studi")

# An email address, and ten digits with at most one space or hyphen between two.
ADDRESS = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]"
LONG_NUMBER = r"[0-9]([ -]?[0-9]){9}"


# ---------------------------------------------------------------- changes in sheets


def response_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each sheet row with the times between which it held."""
    return versions.row_versions(read_table(spark, root, "sheet_rows"))


def sheet_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Headers added to or removed from eligible sheets, and the fields lost by it."""
    b = batch(spark, root)
    sheets = b.sheets.select("sheet_id", "event_table")
    headers = read_table(spark, root, "sheet_header_versions").join(sheets, "sheet_id", "left_semi")
    return versions.header_changes(headers, b.aliases).join(sheets, "sheet_id").select(
        "event_table", "week_start", "sheet_id", "fetched_at", "header", "change", "lost_field")


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per event, how many rows each step from the sheets to the reporting view has."""
    b = batch(spark, root)
    w = Warehouse(materialize(b.clean, "clean-zone"), b.tables.cabinets)
    events = b.sheets.select("sheet_id", group_event_name("event").alias("event_name"))
    names = events.select("event_name").distinct()

    def counted(rows: DataFrame, name: str, key: str = "event_name") -> DataFrame:
        return rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))

    per_sheet = b.snapshot.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(all_blank("cells")).alias("n_blank"))
    harmonised = counted(b.harmonised, "n_harmonised", "source_id").withColumnRenamed("source_id", "sheet_id")
    clean = counted(w.clean, "n_clean", "source_id").withColumnRenamed("source_id", "sheet_id")
    fact = counted(w.fact, "n_fact", "event_id").join(
        names.select("event_name", surrogate_key("event_name").alias("event_id")), "event_id").drop("event_id")
    by_event = events.join(per_sheet, "sheet_id", "left").join(harmonised, "sheet_id", "left").join(clean, "sheet_id", "left").groupBy(
        "event_name").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_blank", "n_harmonised", "n_clean")])
    out = by_event.join(fact, "event_name", "left").join(counted(w.view, "n_view"), "event_name", "left").fillna(0)
    return out.select("event_name", "n_rows", "n_blank", (F.col("n_harmonised") - F.col("n_clean")).alias("n_repeats"),
                      "n_clean", "n_fact", "n_view")


# ---------------------------------------------------------------- value rules


def _distinct_answers(b: SurveyBatch) -> DataFrame:
    """Combinations of answers and email domain, with their number of deduplicated responses."""
    rows = cleanse.dedupe_keep_last(cleanse.mask_pii(cleanse.enrich(b.harmonised, b.as_of)))
    return rows.groupBy(*ANSWER_FIELDS, "email_domain").agg(F.count(F.lit(1)).alias("n"))


def _by_field(answers: DataFrame, names: dict[str, str]) -> DataFrame:
    """Responses by field and the columns of `names`, which end in the field's name; the first must have a value."""
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), *[F.col(start + f).alias(name) for name, start in names.items()])
                          for f in ANSWER_FIELDS])
    return answers.select("n", F.inline(per_field)).where(F.col(next(iter(names))).isNotNull()).groupBy("field", *names).agg(
        F.sum("n").alias("n_responses"))


def rule_change_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each institution and programme answer under the current value rules and under `pattern_rules`."""
    b = batch(spark, root)
    answers, new = _distinct_answers(b), load_value_rules(read_table(spark, root, "pattern_rules"))
    for f in ANSWER_FIELDS:
        answers = b.rules.standardise(answers, f"current_{f}", F.col(f), f, "email_domain")
        answers = new.standardise(answers, f"new_{f}", F.col(f), f, "email_domain")
    return _by_field(answers, {"answer": "", "current_value": "current_", "new_value": "new_"})


def known_names(rules: ValueRules, field: str) -> list[str]:
    """The names that a field's rules give to whole answers."""
    named = rules.table.where((F.col("field") == field) & F.col("match_kind").isin("exact", "contains", "suffix"))
    return sorted(r.replacement for r in named.where("replacement is not null").select("replacement").distinct().collect())


def value_rule_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Answers that no rule standardises, each with the known name that takes fewest edits."""
    b = batch(spark, root)
    answers = _distinct_answers(b)
    for f in ANSWER_FIELDS:
        answers = b.rules.apply(answers, f"ruled_{f}", normalize_text(f), f, domain="email_domain")
    values = _by_field(answers, {"value": "ruled_"})
    first, second = (F.array(*map(F.lit, known_names(b.rules, f))).cast("array<string>") for f in ANSWER_FIELDS)
    names = F.when(F.col("field") == ANSWER_FIELDS[0], first).otherwise(second)
    nearest = F.array_min(F.transform(names, lambda x: F.struct(F.levenshtein("value", x).alias("distance"), x.alias("name"))))
    return values.where((F.col("value") != config.SENTINEL) & ~F.array_contains(names, F.col("value"))).withColumn("nearest", nearest).select(
        "field", "value", "n_responses", F.col("nearest.name").alias("nearest_name"), F.col("nearest.distance").cast("long").alias("distance"))


# ---------------------------------------------------------------- clean zone


def clean_zone_pii_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per event table and text column, rows that still hold an email address or a long number."""
    clean = materialize(batch(spark, root).clean_with_table.select("event_table", *config.TEXT_FIELDS, "extras"), "clean-texts")
    core = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value"), F.lit(False).alias("extra")) for c in config.TEXT_FIELDS])
    extra = F.transform(F.map_entries("extras"), lambda e: F.struct(
        e["key"].alias("name"), e["value"].alias("value"), F.lit(True).alias("extra")))
    found = clean.select("event_table", F.inline(F.concat(core, F.coalesce(extra, F.slice(core, 1, 0))))).groupBy(
        "event_table", "name", "extra").agg(F.count_if(F.col("value").rlike(ADDRESS)).alias("n_addresses"),
                                            F.count_if(F.col("value").rlike(LONG_NUMBER)).alias("n_numbers"))
    stored = stored_extras(clean).select("event_table", F.col("key").alias("name"), F.lit(True).alias("extra"), "column_name")
    return found.where("n_addresses + n_numbers > 0").join(stored, ["event_table", "name", "extra"], "left").select(
        "event_table", F.coalesce("column_name", "name").alias("column_name"), "n_addresses", "n_numbers")


def comment_keywords_by_event(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """The words that an event's comments contain more often than those of all events."""
    comments = batch(spark, root).clean.where(written_comment("kritik_dan_saran")).select("event", F.array_distinct(F.transform(
        F.regexp_extract_all("kritik_dan_saran", F.lit(r"(\p{L}+)")), F.lower)).alias("words"))
    # A null word stands for the comment itself, so one pass counts both.
    per_event = comments.select("event", F.explode(F.array_append("words", F.lit(None))).alias("word")).groupBy("event", "word").agg(
        F.count(F.lit(1)).alias("n"))
    counts = materialize(per_event.groupBy(group_event_name("event").alias("event_name"), "word").agg(F.sum("n").alias("n_comments")), "words")
    totals = counts.where("word is null").select("event_name", F.col("n_comments").alias("written"),
                                                 F.sum("n_comments").over(Window.partitionBy()).alias("all_written"))
    everywhere = counts.where("word is not null").groupBy("word").agg(F.sum("n_comments").alias("n_everywhere"))
    score = F.round(F.col("n_comments") / F.col("written") - F.col("n_everywhere") / F.col("all_written"), 6)
    rank = F.row_number().over(Window.partitionBy("event_name").orderBy(F.desc("score"), "word"))
    return (counts.join(everywhere, "word").join(totals, "event_name").withColumn("score", score).where("score > 0")
            .withColumn("rank", rank).where(F.col("rank") <= most)
            .select("event_name", F.col("rank").cast("long").alias("rank"), "word", "n_comments", "score"))


def revisit_intent_model(spark: SparkSession, root: str, features: int = 4096) -> DataFrame:
    """Each response's predicted chance that the respondent would attend again.

    A logistic regression on ratings, profession, programme and event. It learns
    'yes' against 'maybe' and 'no' from four fifths of the answered responses,
    chosen by a hash of their keys; held_out marks the others. `label` is null for
    responses without an answer, which get a chance too. `features` is the number
    of hashed features.
    """
    inputs = [*config.RATING_FIELDS, "pekerjaan", "program_studi", "event"]
    answer = revisit_answer("keikutsertaan_lanjutan")
    rows = materialize(batch(spark, root).clean.select(
        "source_id", "row_pos", *[F.coalesce(c, F.lit(0)).alias(c) for c in config.RATING_FIELDS],
        *[F.coalesce(c, F.lit("")).alias(c) for c in inputs[len(config.RATING_FIELDS):]],
        F.when(answer != "unknown", (answer == "yes").cast("double")).alias("label"),
        (F.pmod(F.xxhash64("source_id", "row_pos"), F.lit(5)) == 0).alias("held_out")), "intent")
    hashed = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=features,
                           categoricalCols=list(config.RATING_FIELDS)).transform(rows)
    model = LogisticRegression(regParam=0.01).fit(hashed.where("label is not null and not held_out"))
    return model.transform(hashed).select("source_id", "row_pos", "held_out", "label",
                                          vector_to_array("probability")[1].alias("probability"))
