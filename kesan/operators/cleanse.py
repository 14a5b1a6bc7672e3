"""From harmonised responses to clean-zone rows.

The order is fixed: enrich (reads the unmasked email), mask, deduplicate
(compares masked but not yet standardised values), standardise, zero-fill.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import cohort_year, email_domain, event_year, fill_zero
from kesan.functions.masking import mask_email, mask_name, mask_student_id
from kesan.functions.rules import ValueRules
from kesan.session import materialize, split_repeated
from kesan.sources.tables import utc

CLEAN_COLUMNS = (
    "source_id", "row_pos", "event", "timestamp", "date", "load_timestamp",
    "nama_lengkap", "email", "npm", "instansi", "program_studi", "pekerjaan", "nama_karya",
    "kritik_dan_saran", "keikutsertaan_lanjutan", *config.RATING_FIELDS,
    "tahun_acara", "email_domain", "tahun_angkatan_peserta", "extras",
)


def enrich(harmonised: DataFrame, as_of: str | datetime) -> DataFrame:
    """Add date, load_timestamp (the run's logical time, not the clock),
    event year, email domain and cohort year, all from unmasked values."""
    return harmonised.withColumns({
        "date": F.to_date(F.col("timestamp")),
        "load_timestamp": F.lit(utc(as_of)),
        "tahun_acara": event_year("timestamp"),
        "email_domain": email_domain("email"),
        "tahun_angkatan_peserta": cohort_year("email"),
    })


def mask_pii(df: DataFrame) -> DataFrame:
    """Mask student number, name and email in place."""
    return df.withColumns({
        "npm": mask_student_id("npm"),
        "nama_lengkap": mask_name("nama_lengkap"),
        "email": mask_email("email"),
    })


def dedupe_keep_last(df: DataFrame, ignore: tuple[str, ...] = ("timestamp", "source_id", "row_pos"),
                     order: str = "row_pos", tie: str = "source_id") -> DataFrame:
    """Collapse rows equal in every column but `ignore`, keeping the one with
    the greatest `order` (then `tie`). Nulls compare equal; map columns
    compare as sets of entries.

    The rows are stored with a hash of the compared columns. Those whose hash is
    their own stay as they are. The others go through one aggregate keyed by the
    compared columns with a max over (order, tie, ignored columns): partial
    aggregation collapses repeats on the map side, so even a group holding a
    large share of all rows never reaches one task whole.
    """
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    keyed = df.withColumns({m: F.array_sort(F.map_entries(F.col(m))) for m in maps})
    keys = [c for c in keyed.columns if c not in ignore]
    stored = materialize(keyed.withColumn("compared", F.xxhash64(*keys)), "compared-rows")
    once, repeated = split_repeated(stored, F.col("compared"))
    carried = [order, tie] + [c for c in ignore if c not in (order, tie)]
    kept = repeated.groupBy(*keys).agg(F.max(F.struct(*carried)).alias("_keep")).select(*[f"_keep.{c}" for c in ignore], *keys)
    rows = once.select(*df.columns).unionByName(materialize(kept, "kept-rows"))
    return rows.withColumns({m: F.map_from_entries(F.col(m)) for m in maps})


ANSWER_KEYS = ("instansi", "program_studi", "pekerjaan", "email_domain")


def standardise_answers(df: DataFrame, rules: ValueRules) -> DataFrame:
    """Rule-driven institution, programme and profession values, and
    zero-filled integer ratings and years.

    Answers repeat heavily, so the rules (joins, string folds and casing) run once per distinct
    (institution, programme, profession, email domain) combination, found by
    a partial aggregate, and join back on those four values (null-safe).
    The combinations are stored first, so Spark knows their size: it broadcasts
    them when they are few and otherwise sort-merge joins them with skew splitting.
    """
    answers = df.select(*ANSWER_KEYS).distinct()
    answers = rules.apply(answers, "_pekerjaan", F.col("pekerjaan"), "pekerjaan", ("exact",))
    for field in ("program_studi", "instansi"):
        answers = rules.standardise(answers, f"_{field}", F.col(field), field, "email_domain")
    answers = materialize(answers.withColumnsRenamed({k: f"_k_{k}" for k in ANSWER_KEYS}), "answers")
    cond = [df[k].eqNullSafe(answers[f"_k_{k}"]) for k in ANSWER_KEYS]
    joined = df.join(answers, cond, "left")
    cols = {c: F.col(f"_{c}") for c in ("pekerjaan", "program_studi", "instansi")}
    for c in (*config.RATING_FIELDS, "tahun_acara", "tahun_angkatan_peserta"):
        cols[c] = fill_zero(c)
    return joined.withColumns(cols).select(*df.columns)


def clean_responses(harmonised: DataFrame, rules: ValueRules, as_of: str | datetime) -> DataFrame:
    """Clean-zone rows: enrich -> mask -> dedupe -> standardise."""
    masked = mask_pii(enrich(harmonised, as_of))
    return standardise_answers(dedupe_keep_last(masked), rules).select(*CLEAN_COLUMNS)
