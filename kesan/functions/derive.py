"""Derived response attributes: times, ratings, years, domains and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.text import initcap_delimited


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The two accepted submission-time layouts: 'M/D/YYYY H:MM:SS' (month first,
# month, day and hour with one or two digits) and 'YYYY-MM-DD HH:MM:SS'.
_MDY = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"
_ISO = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _make_ts(text: Column, pattern: str, order: tuple[int, int, int, int, int, int]) -> Column:
    parts = [F.regexp_extract(text, pattern, i).cast("int") for i in order]
    y, mo, d, h, mi, s = parts
    # try_make_timestamp_ntz rejects impossible dates; seconds of 60 would
    # roll over to the next minute, so they are refused here.
    ok = text.rlike(pattern) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)")))


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less submission time from its text, or null.

    Surrounding spaces are trimmed. Any other layout, an impossible date or
    time, or '' gives null.
    """
    text = F.trim(_col(c))
    return F.coalesce(
        _make_ts(text, _MDY, (3, 1, 2, 4, 5, 6)),
        _make_ts(text, _ISO, (1, 2, 3, 4, 5, 6)),
    )


def parse_rating(c: Column | str) -> Column:
    """A rating cell as an integer when, trimmed of spaces, it is only ASCII
    digits; otherwise null ('4.5', '5 (Sangat Puas)' and '' give null)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def event_year(ts: Column | str) -> Column:
    """Calendar year of a response's submission time."""
    return F.year(_col(ts)).cast("bigint")


def email_domain(c: Column | str) -> Column:
    """Text after the last '@'; the whole value without '@'; 'NA' for null.
    Case and surrounding spaces are kept."""
    return F.coalesce(F.substring_index(_col(c), "@", -1), F.lit(config.SENTINEL))


def _two_digit_year(two: Column) -> Column:
    return F.when(two.rlike(r"^[0-9]{2}$"), F.lit(2000) + two.cast("bigint"))


def cohort_year(c: Column | str) -> Column:
    """Entry year of a student from a campus student address, else null.

    With two leading ASCII digits, 2000 plus them (the student number
    prefix). Otherwise, when the local part has at least five characters and
    its 5th- and 4th-last are digits, 2000 plus those. Otherwise null.
    """
    v = _col(c)
    local = F.substring_index(v, "@", 1)
    from_prefix = _two_digit_year(F.substring(v, 1, 2))
    from_local = F.when(F.length(local) >= 5, _two_digit_year(F.substring(local, -5, 2)))
    return F.when(v.contains(config.STUDENT_EMAIL_MARKER), F.coalesce(from_prefix, from_local)).cast(
        "bigint"
    )


def surrogate_key(c: Column | str) -> Column:
    """16-byte MD5 digest of a member name's UTF-8 bytes; null stays null."""
    return F.unhex(F.md5(_col(c).cast("binary")))


def repair_sentinel(c: Column | str) -> Column:
    """Turn the title-cased sentinel 'Na' back into 'NA'."""
    v = _col(c)
    return F.when(v == config.TITLED_SENTINEL, F.lit(config.SENTINEL)).otherwise(v)


def group_event_name(c: Column | str) -> Column:
    """Warehouse name of a clean event: every festival talk-show day shares
    one name; other events are proper-cased word by word."""
    v = _col(c)
    return F.when(
        F.lower(v).contains(config.EVENT_GROUP_MARKER), F.lit(config.EVENT_GROUP_NAME)
    ).otherwise(initcap_delimited(v))


def fill_zero(c: Column | str) -> Column:
    """A missing numeric answer becomes 0, so the column is a whole integer."""
    return F.coalesce(_col(c).cast("bigint"), F.lit(0).cast("bigint"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (weeks run Monday to Sunday)."""
    return F.date_trunc("week", _col(d)).cast("date")


def all_blank(cells: Column | str) -> Column:
    """True when every cell of a row is '' or null (or the row is empty)."""
    return F.forall(_col(cells), lambda x: x.isNull() | (x == ""))
