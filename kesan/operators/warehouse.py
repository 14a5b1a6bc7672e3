"""Star-schema warehouse over the clean zone.

Four history tables record on which days each member (event, institution,
degree programme, profession) appeared; each dimension keeps a member as of
one day; the fact holds one row per distinct response in warehouse terms;
the reporting view joins them back to names.

Members are keyed by the MD5 digest of their name (see
`functions.surrogate_key`), so the fact never looks anything up in a
dimension: both sides hash the same name independently.

Plan notes. History tables reduce to distinct (member, day) before anything
else, so skewed members (the sentinel, the home university) shrink to one
row per day before any per-member work. Dimensions use a group-by on the
member name (partial aggregation) and, for events, a join back on
(name, first day) rather than a window over the member, which would bring a
whole member into one task. The view joins the fact to four dimensions on
binary keys: adaptive execution broadcasts a dimension measured small and
otherwise sort-merge joins with skew splitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import group_event_name, repair_sentinel, surrogate_key

RATE_NAMES = tuple(w for w, _ in config.WAREHOUSE_RATINGS)
AVG_NAMES = tuple(f"avg_{w}" for w in RATE_NAMES)

FACT_KEYS = (
    "timestamp", "event_id", "instance_id", "degree_program_id", "profession_id", "student_year",
    "revisit_expectation", "feedback_comments", *RATE_NAMES,
)

VIEW_COLUMNS = (
    "timestamp", "event_name", "cabinet", "held_at", "instance_name", "degree_program_name",
    "profession_name", "feedback_comments", "revisit_expectation", *RATE_NAMES, *AVG_NAMES,
)


def dim_events_history(clean: DataFrame, cabinets: DataFrame) -> DataFrame:
    """(id, event_name, cabinet, insert_date): distinct (event name, day,
    year) of clean rows paired with every cabinet whose term ends in that
    year. Days without a cabinet, and null days, are absent; a cabinet row
    listed twice doubles its pairings."""
    days = (
        clean.where(F.col("date").isNotNull())
        .select("event", F.col("date").alias("insert_date"), F.col("tahun_acara").alias("year"))
        .distinct()
        .select(group_event_name("event").alias("event_name"), "insert_date", "year")
        .distinct()
    )
    cab = cabinets.select(F.col("name").alias("cabinet"), F.col("end_year"))
    paired = days.join(cab, days["year"] == cab["end_year"], "inner")
    return paired.select(surrogate_key("event_name").alias("id"), "event_name", "cabinet", "insert_date")


def dim_events(history: DataFrame) -> DataFrame:
    """Each event as of its first day: (id, event_name, cabinet, held_at,
    last_responded_feedback_at). Two cabinets on the first day's year give
    two rows with one id."""
    span = history.groupBy("event_name").agg(
        F.min("insert_date").alias("held_at"), F.max("insert_date").alias("last_responded_feedback_at")
    )
    first = history.join(span, "event_name").where(F.col("insert_date") == F.col("held_at"))
    return first.select("id", "event_name", "cabinet", "held_at", "last_responded_feedback_at")


def member_history(clean: DataFrame, value: str, name: str, repair: bool) -> DataFrame:
    """(id, <name>, insert_date): distinct member names and days of the clean
    zone; a null day gives its own row."""
    member = repair_sentinel(value) if repair else F.col(value)
    days = clean.select(member.alias(name), F.col("date").alias("insert_date")).distinct()
    return days.select(surrogate_key(name).alias("id"), name, "insert_date")


def latest_member(history: DataFrame, name: str) -> DataFrame:
    """(id, <name>, last_modified_at): each member on its last non-null day;
    members seen only on null days are absent."""
    last = history.groupBy(name).agg(F.max("insert_date").alias("last_modified_at"))
    last = last.where(F.col("last_modified_at").isNotNull())
    return last.select(surrogate_key(name).alias("id"), name, "last_modified_at")


def fact_rates_by_responses(clean: DataFrame) -> DataFrame:
    """One row per distinct combination of the 15 fact columns, with the
    seven ratings and their averages.

    The averages are grouped by the ratings themselves, so each equals its
    rating as a double; the group-by therefore reduces to a distinct
    projection plus a cast, which is the same result with a cheaper
    aggregate.
    """
    rates = {w: F.col(c) for w, c in config.WAREHOUSE_RATINGS}
    keyed = clean.select(
        F.col("timestamp"),
        surrogate_key(group_event_name("event")).alias("event_id"),
        surrogate_key(repair_sentinel("instansi")).alias("instance_id"),
        surrogate_key(repair_sentinel("program_studi")).alias("degree_program_id"),
        surrogate_key("pekerjaan").alias("profession_id"),
        F.col("tahun_angkatan_peserta").alias("student_year"),
        F.col("keikutsertaan_lanjutan").alias("revisit_expectation"),
        F.col("kritik_dan_saran").alias("feedback_comments"),
        *[v.alias(k) for k, v in rates.items()],
    ).distinct()
    return keyed.select(*FACT_KEYS, *[F.col(r).cast("double").alias(a) for r, a in zip(RATE_NAMES, AVG_NAMES)])


def reporting_view(fact: DataFrame, events: DataFrame, instances: DataFrame, programs: DataFrame,
                   professions: DataFrame) -> DataFrame:
    """Fact rows with names, cabinet and event start instead of keys (inner
    matches on every dimension)."""
    v = (
        fact.join(events.select(F.col("id").alias("event_id"), "event_name", "cabinet", "held_at"), "event_id")
        .join(instances.select(F.col("id").alias("instance_id"), "instance_name"), "instance_id")
        .join(programs.select(F.col("id").alias("degree_program_id"), "degree_program_name"), "degree_program_id")
        .join(professions.select(F.col("id").alias("profession_id"), "profession_name"), "profession_id")
    )
    return v.select(*VIEW_COLUMNS)


@dataclass
class Warehouse:
    """The ten warehouse objects over one clean zone and cabinet lookup."""

    clean: DataFrame
    cabinets: DataFrame

    @cached_property
    def events_history(self) -> DataFrame:
        return dim_events_history(self.clean, self.cabinets)

    @cached_property
    def instances_history(self) -> DataFrame:
        return member_history(self.clean, "instansi", "instance_name", repair=True)

    @cached_property
    def degree_programs_history(self) -> DataFrame:
        return member_history(self.clean, "program_studi", "degree_program_name", repair=True)

    @cached_property
    def professions_history(self) -> DataFrame:
        return member_history(self.clean, "pekerjaan", "profession_name", repair=False)

    @cached_property
    def events(self) -> DataFrame:
        return dim_events(self.events_history)

    @cached_property
    def instances(self) -> DataFrame:
        return latest_member(self.instances_history, "instance_name")

    @cached_property
    def degree_programs(self) -> DataFrame:
        return latest_member(self.degree_programs_history, "degree_program_name")

    @cached_property
    def professions(self) -> DataFrame:
        return latest_member(self.professions_history, "profession_name")

    @cached_property
    def fact(self) -> DataFrame:
        return fact_rates_by_responses(self.clean)

    @cached_property
    def view(self) -> DataFrame:
        return reporting_view(self.fact, self.events, self.instances, self.degree_programs, self.professions)
