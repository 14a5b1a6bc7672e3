"""URL filters with lists that change over time.

A filter list is a log of dated entries: a host or part of a site is added or
removed on a day. Entries become validity intervals, and every capture of a page
is judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kesan.session import materialize


def host(url: Column) -> Column:
    """The lower-case host of an absolute URL, without user, port and final dot; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.+$", ""), F.lit(""))


def _domains(name: Column) -> Column:
    """The host itself and every domain above it, from the longest."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """(domain, category, valid_from, valid_to) from dated entries (domain, category, listed_at, listed).

    An entry holds from its time until the next one of the same domain and
    category; valid_to is null while it lasts. listed says whether the domain is
    on the list from then on. Of entries with the same time, a listing wins.
    Entries without a domain, category or time are void; a null `listed` removes.
    """
    dated = entries.where("domain is not null and category is not null and listed_at is not null").groupBy(
        F.lower("domain").alias("domain"), "category", "listed_at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    later = F.lead("listed_at").over(Window.partitionBy("domain", "category").orderBy("listed_at"))
    return dated.withColumn("valid_to", later).where("listed").select("domain", "category", F.col("listed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """One row for each capture: its id, url, time, and blocked, domain, category, valid_from.

    A capture is blocked if its host or a domain above it was on the list when it
    was fetched; an interval's start belongs to it, its end does not. The longest
    such domain is given, and of its categories the first by name. Captures
    without a usable URL or time are not blocked. Repeated captures each give a
    row. Other columns are ignored.

    Captures are first reduced to distinct hosts and times, so that a frequent
    host is looked up once for each time.
    """
    asked = captures.select(F.col(id_col), F.col(url_col), F.col(time_col), host(F.col(url_col)).alias("__host"))
    lookups = asked.where(F.col("__host").isNotNull() & F.col(time_col).isNotNull()).select("__host", F.col(time_col).alias("__at")).distinct()
    active = materialize(intervals(entries), "intervals")
    hits = lookups.withColumn("domain", F.explode(_domains(F.col("__host")))).join(active, "domain").where(
        (F.col("valid_from") <= F.col("__at")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to"))))
    best = hits.groupBy("__host", "__at").agg(F.min(F.struct(
        (-F.length("domain")).alias("k"), "category", "domain", "valid_from")).alias("hit"))
    return asked.join(best, (asked["__host"] == best["__host"]) & (asked[time_col] == best["__at"]), "left").select(
        id_col, url_col, time_col, F.col("hit").isNotNull().alias("blocked"), "hit.domain", "hit.category", "hit.valid_from")
