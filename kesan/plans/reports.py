"""Reports over the reporting view, the clean zone and harmonised responses.

Each public function takes (spark, folder) and returns a DataFrame. Where a
report is keyed by the warehouse event name, rows are first aggregated by
the clean event (few distinct values) and only then renamed and re-summed,
so the proper-casing of event names runs once per event, not once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kesan.functions.derive import group_event_name, week_start
from kesan.operators.warehouse import RATE_NAMES
from kesan.plans.responses import batch
from kesan.plans.warehouse import warehouse


def _view(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).view


def _rated(c: str) -> Column:
    """A rating of the view, null when it is 0 (a missing rating)."""
    return F.when(F.col(c) != 0, F.col(c))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# ---------------------------------------------------------------- over the view


def event_satisfaction_by_cabinet(spark: SparkSession, root: str) -> DataFrame:
    """Average overall rating and response count per event and cabinet,
    ignoring missing (zero) ratings."""
    v = _view(spark, root)
    return v.groupBy("event_name", "cabinet").agg(
        F.max("held_at").alias("held_at"),
        F.count(F.lit(1)).alias("n_responses"),
        F.count(_rated("overall_event_rates")).alias("n_rated"),
        F.avg(_rated("overall_event_rates")).alias("avg_overall"),
    )


ASPECTS = ("speaker", "management", "overall", "duration", "topic", "mc", "moderator")


def rating_profile_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Per event and rating aspect: ratings given (1..5), their mean and the
    share of 4s and 5s."""
    v = _view(spark, root).select("event_name", *RATE_NAMES)
    long = v.select(
        "event_name",
        F.explode(F.array(*[F.struct(F.lit(a).alias("aspect"), F.col(r).alias("rating"))
                            for a, r in zip(ASPECTS, RATE_NAMES)])).alias("x"),
    ).select("event_name", "x.aspect", "x.rating").where(F.col("rating").between(1, 5))
    return long.groupBy("event_name", "aspect").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.avg((F.col("rating") >= 4).cast("double")).alias("top2_share"),
    )


def institution_participation_by_cabinet(spark: SparkSession, root: str) -> DataFrame:
    v = _view(spark, root)
    return v.groupBy("cabinet", "instance_name").agg(
        F.count(F.lit(1)).alias("n_responses"), F.countDistinct("event_name").alias("n_events"))


def degree_program_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    v = _view(spark, root)
    return v.groupBy("degree_program_name").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.avg(_rated("overall_event_rates")).alias("avg_overall"),
        F.avg(_rated("speaker_rates")).alias("avg_speaker"),
    )


def monthly_satisfaction_trend(spark: SparkSession, root: str) -> DataFrame:
    v = _view(spark, root)
    return v.groupBy(F.trunc(F.col("timestamp").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.countDistinct("event_name").alias("n_events"),
        F.avg(_rated("overall_event_rates")).alias("avg_overall"),
    )


def grouped_rating_avg(spark: SparkSession, root: str) -> DataFrame:
    """Plain rating averages per event and profession, zeros included."""
    v = _view(spark, root)
    return v.groupBy("event_name", "profession_name").agg(
        F.count(F.lit(1)).alias("n_responses"), *[F.avg(r).alias(f"avg_{r}") for r in RATE_NAMES])


def approx_rating_quantiles_by_event(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of overall ratings 1..5 per
    event (rank error about 1/accuracy), with the exact count."""
    v = _view(spark, root).where(F.col("overall_event_rates").between(1, 5))
    q = F.percentile_approx("overall_event_rates", [0.5, 0.9], accuracy)
    return v.groupBy("event_name").agg(F.count(F.lit(1)).alias("n_rated"), q.alias("q")).select(
        "event_name", "n_rated", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def top_institutions_by_cabinet(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k institutions with most view rows per cabinet ('NA' excluded),
    ranked by count, then name. The rank filter over a row_number window is
    planned as a per-partition group limit before the shuffle, so only k
    candidates per cabinet leave each task."""
    v = _view(spark, root).where(F.col("instance_name") != "NA")
    counts = v.groupBy("cabinet", "instance_name").agg(F.count(F.lit(1)).alias("n_responses"))
    w = Window.partitionBy("cabinet").orderBy(F.desc("n_responses"), F.asc("instance_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("cabinet", F.col("rank").cast("int"), "instance_name", "n_responses")


# ---------------------------------------------------------------- over the clean zone


def _by_event_name(per_event: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Rename clean events to warehouse names and re-sum the counts."""
    named = per_event.withColumn("event_name", group_event_name("event"))
    return named.groupBy("event_name", *keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def revisit_answer(column: str) -> Column:
    """'yes', 'maybe', 'no' or 'unknown', from a free-text answer."""
    a = F.lower(_strip(F.col(column)))
    return (F.when(a.startswith("ya"), "yes").when(a.startswith("mungkin"), "maybe")
            .when(a.startswith("tidak"), "no").otherwise("unknown"))


def written_comment(column: str) -> Column:
    """Whether a comment says anything: not null, blank, 'NA' or '-'."""
    comment = _strip(F.col(column))
    return comment.isNotNull() & ~comment.isin("", "NA", "-")


def revisit_intent_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Share of respondents per event who would attend again, maybe, or not."""
    c = batch(spark, root).clean
    per_event = c.select("event", revisit_answer("keikutsertaan_lanjutan").alias("cls")).groupBy("event").agg(
        F.count(F.lit(1)).alias("n_responses"),
        *[F.count(F.when(F.col("cls") == k, 1)).alias(f"n_{k}") for k in ("yes", "maybe", "no", "unknown")])
    out = _by_event_name(per_event, [], ["n_responses", "n_yes", "n_maybe", "n_no", "n_unknown"])
    answered = F.col("n_yes") + F.col("n_maybe") + F.col("n_no")
    return out.withColumn("yes_share", F.when(answered > 0, F.col("n_yes") / answered))


def response_volume_by_week(spark: SparkSession, root: str) -> DataFrame:
    c = batch(spark, root).clean
    per_event = c.groupBy("event", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_responses"))
    return _by_event_name(per_event, ["week_start"], ["n_responses"])


def cohort_year_mix_by_event(spark: SparkSession, root: str) -> DataFrame:
    c = batch(spark, root).clean
    per_event = c.groupBy("event", F.col("tahun_angkatan_peserta").alias("student_year")).agg(
        F.count(F.lit(1)).alias("n_responses"))
    out = _by_event_name(per_event, ["student_year"], ["n_responses"])
    # The window runs over the aggregated (event, year) table: a handful of
    # rows per event.
    total = F.sum("n_responses").over(Window.partitionBy("event_name"))
    return out.withColumn("share", F.col("n_responses") / total)


def comment_coverage_by_event(spark: SparkSession, root: str) -> DataFrame:
    c = batch(spark, root).clean
    comment = _strip(F.col("kritik_dan_saran"))
    per_event = c.select("event", written_comment("kritik_dan_saran").alias("w"), F.length(comment).alias("n")).groupBy("event").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("w"), 1)).alias("n_commented"),
        F.sum(F.when(F.col("w"), F.col("n"))).alias("chars"),
    )
    out = _by_event_name(per_event, [], ["n_responses", "n_commented", "chars"])
    return out.select("event_name", "n_responses", "n_commented",
                      F.when(F.col("n_commented") > 0, F.col("chars") / F.col("n_commented")).alias("avg_chars"))


# ---------------------------------------------------------------- over harmonised responses


def respondent_key(email: Column) -> Column:
    """Normalised email of a respondent, or null for blanks and the sentinel."""
    k = F.lower(_strip(email))
    return F.when(~k.isin("", "na"), k)


def distinct_respondents_by_event(spark: SparkSession, root: str) -> DataFrame:
    h = batch(spark, root).harmonised
    return h.groupBy("event").agg(
        F.count(F.lit(1)).alias("n_responses"), F.countDistinct(respondent_key(F.col("email"))).alias("n_respondents"))


def approx_distinct_respondents_by_event(spark: SparkSession, root: str, sketch_bits: int = 14) -> DataFrame:
    """Distinct respondents per event by HyperLogLog sketches of
    2 ** `sketch_bits` registers, near exact for small events: the sketches merge on the map side, so a large
    event never gathers its keys in one task."""
    h = batch(spark, root).harmonised
    return h.groupBy("event").agg(
        F.count(F.lit(1)).alias("exact_responses"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(respondent_key(F.col("email")), F.lit(sketch_bits))), F.lit(0)).cast("double").alias("approx_respondents"))
