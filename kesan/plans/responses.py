"""Jobs over harmonised and clean responses.

Each public function takes (spark, folder) plus optional parameters and
returns a DataFrame. Responses come from every eligible sheet (a backfill);
`as_of` is the load time stamped on clean rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kesan import config
from kesan.functions import derive, masking, text
from kesan.functions.rules import expand_abbreviation as expand
from kesan.operators import cleanse
from kesan.plans.batch import SurveyBatch
from kesan.sources.tables import SurveyTables


def batch(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF) -> SurveyBatch:
    """A backfill batch over every eligible sheet of the folder."""
    return SurveyBatch(SurveyTables(spark, root), None, as_of)


def harmonised_responses(spark: SparkSession, root: str) -> DataFrame:
    """All eligible sheets under one schema: 17 canonical fields, speaker
    mean, typed ratings, extra questions by name."""
    return batch(spark, root).harmonised


def clean_responses(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Clean-zone rows: enriched, masked, deduplicated and standardised."""
    return batch(spark, root, as_of).clean


# ---------------------------------------------------------------- derived attributes


def event_year(spark: SparkSession, root: str) -> DataFrame:
    h = batch(spark, root).harmonised
    return h.select("source_id", "row_pos", derive.event_year("timestamp").alias("tahun_acara"))


def email_domain(spark: SparkSession, root: str) -> DataFrame:
    h = batch(spark, root).harmonised
    return h.select("source_id", "row_pos", derive.email_domain("email").alias("email_domain"))


def cohort_year(spark: SparkSession, root: str) -> DataFrame:
    h = batch(spark, root).harmonised
    return h.select("source_id", "row_pos", derive.cohort_year("email").alias("tahun_angkatan_peserta"))


def fill_zero_cast_int(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and derived years of each response with missing values as 0."""
    h = batch(spark, root).harmonised
    return h.select(
        "source_id", "row_pos",
        *[derive.fill_zero(c).alias(c) for c in config.RATING_FIELDS],
        derive.fill_zero(derive.event_year("timestamp")).alias("tahun_acara"),
        derive.fill_zero(derive.cohort_year("email")).alias("tahun_angkatan_peserta"),
    )


# ---------------------------------------------------------------- masks


def mask_student_id(spark: SparkSession, root: str) -> DataFrame:
    h = batch(spark, root).harmonised
    return h.select("source_id", "row_pos", masking.mask_student_id("npm").alias("npm"))


def mask_name(spark: SparkSession, root: str) -> DataFrame:
    h = batch(spark, root).harmonised
    return h.select("source_id", "row_pos", masking.mask_name("nama_lengkap").alias("nama_lengkap"))


def mask_email(spark: SparkSession, root: str) -> DataFrame:
    h = batch(spark, root).harmonised
    return h.select("source_id", "row_pos", masking.mask_email("email").alias("email"))


def dedupe_keep_last(spark: SparkSession, root: str, as_of: str | datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Survivors of deduplicating masked rows: (source_id, row_pos, timestamp)."""
    b = batch(spark, root, as_of)
    masked = cleanse.mask_pii(cleanse.enrich(b.harmonised, as_of))
    return cleanse.dedupe_keep_last(masked).select("source_id", "row_pos", "timestamp")


# ---------------------------------------------------------------- value rules


def _answers(b: SurveyBatch) -> DataFrame:
    """Distinct (field, raw_value) of institution and programme answers."""
    h = b.harmonised
    inst = h.select(F.lit("instansi").alias("field"), F.col("instansi").alias("raw_value"))
    prog = h.select(F.lit("program_studi").alias("field"), F.col("program_studi").alias("raw_value"))
    return inst.unionByName(prog).where(F.col("raw_value").isNotNull()).distinct()


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    a = _answers(batch(spark, root))
    return a.select("field", "raw_value", text.normalize_text("raw_value").alias("normalized"))


def _normalized(b: SurveyBatch) -> DataFrame:
    return _answers(b).select("field", text.normalize_text("raw_value").alias("normalized")).distinct()


def _ruled(b: SurveyBatch, target: str, kinds: tuple[str, ...]) -> DataFrame:
    """Normalised answers with a column `target`: what their field's rules of some kinds make of them."""
    answers = _normalized(b)
    first, second = (b.rules.apply(answers.where(F.col("field") == f), target, F.col("normalized"), f, kinds)
                     for f in ("instansi", "program_studi"))
    return first.unionByName(second)


def regex_rule_map(spark: SparkSession, root: str) -> DataFrame:
    """Institutions and programmes after the pattern rules that have no domain condition."""
    return _ruled(batch(spark, root), "mapped", ("contains", "suffix", "replace"))


def junk_to_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Institutions and programmes, with 'NA' for junk answers."""
    return _ruled(batch(spark, root), "sentinel", ("junk",))


def expand_abbreviation(spark: SparkSession, root: str) -> DataFrame:
    n = _normalized(batch(spark, root)).where(F.col("field") == "instansi").select("normalized")
    return n.select("normalized", expand(F.col("normalized")).alias("expanded"))


def conditional_override(spark: SparkSession, root: str) -> DataFrame:
    b = batch(spark, root)
    pairs = b.harmonised.select(
        text.normalize_text("instansi").alias("normalized"), derive.email_domain("email").alias("email_domain")
    ).where(F.col("normalized").isNotNull()).distinct()
    return b.rules.apply(pairs, "overridden", F.col("normalized"), "instansi", ("exact",), "email_domain")


def exact_value_map(spark: SparkSession, root: str) -> DataFrame:
    b = batch(spark, root)
    v = b.harmonised.select("pekerjaan").where(F.col("pekerjaan").isNotNull()).distinct()
    return b.rules.apply(v, "pekerjaan_clean", F.col("pekerjaan"), "pekerjaan", ("exact",))


def clean_degree_program(spark: SparkSession, root: str) -> DataFrame:
    b = batch(spark, root)
    v = b.harmonised.select("program_studi").distinct()
    return b.rules.standardise(v, "program_studi_clean", F.col("program_studi"), "program_studi")


def clean_institution(spark: SparkSession, root: str) -> DataFrame:
    b = batch(spark, root)
    v = b.harmonised.select("instansi", derive.email_domain("email").alias("email_domain")).distinct()
    return b.rules.standardise(v, "instansi_clean", F.col("instansi"), "instansi", "email_domain")


# ---------------------------------------------------------------- warehouse naming


def repair_sentinel(spark: SparkSession, root: str) -> DataFrame:
    c = batch(spark, root).clean
    inst = c.select(F.lit("instansi").alias("field"), F.col("instansi").alias("value"))
    prog = c.select(F.lit("program_studi").alias("field"), F.col("program_studi").alias("value"))
    v = inst.unionByName(prog).distinct()
    return v.select("field", "value", derive.repair_sentinel("value").alias("repaired"))


def group_event_names(spark: SparkSession, root: str) -> DataFrame:
    ev = batch(spark, root).clean.select("event").distinct()
    return ev.select("event", derive.group_event_name("event").alias("event_name"))


def initcap_delimited(spark: SparkSession, root: str) -> DataFrame:
    ev = batch(spark, root).clean.select("event").distinct()
    return ev.select("event", text.initcap_delimited("event").alias("initcapped"))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """(kind, name, id) for every warehouse member name."""
    c = batch(spark, root).clean
    events = c.select("event").distinct().select(
        F.lit("event").alias("kind"), derive.group_event_name("event").alias("name"))
    inst = c.select(F.lit("instance").alias("kind"), derive.repair_sentinel("instansi").alias("name"))
    prog = c.select(F.lit("degree_program").alias("kind"), derive.repair_sentinel("program_studi").alias("name"))
    prof = c.select(F.lit("profession").alias("kind"), F.col("pekerjaan").alias("name"))
    names = events.unionByName(inst).unionByName(prog).unionByName(prof).distinct()
    return names.select("kind", "name", derive.surrogate_key("name").alias("id"))


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    c = batch(spark, root).clean
    return c.groupBy("event").agg(
        F.countDistinct("source_id").alias("n_sheets"), F.count(F.lit(1)).alias("n_rows"))
