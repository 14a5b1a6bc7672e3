"""PII masks for respondent names, emails and student numbers.

These hide the middle of a value and keep its ends, so the stored text stays
recognisable to the people who typed it. They are not anonymisation: short
values stay readable and equal inputs give equal masks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kesan import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_keep(c: Column | str, head: int, tail: int) -> Column:
    """Keep `head` leading and `tail` trailing characters, with one '*' for
    every character beyond head + tail. Null or '' gives the sentinel 'NA'.

    Lengths count characters (code points). A value shorter than head + tail
    repeats its ends: with head 2 and tail 1, '7' -> '77'.
    """
    v = _col(c)
    stars = F.repeat(F.lit("*"), F.greatest(F.length(v) - (head + tail), F.lit(0)))
    masked = F.concat(F.left(v, F.lit(head)), stars, F.right(v, F.lit(tail)))
    return F.when(v.isNull() | (v == ""), F.lit(config.SENTINEL)).otherwise(masked)


def mask_student_id(c: Column | str) -> Column:
    """First two characters, stars, last character: '2000000000042' ->
    '20**********2'; the stand-in 'NA' becomes 'NAA'."""
    return mask_keep(c, 2, 1)


def mask_name(c: Column | str) -> Column:
    """First and last character with stars between; spaces are masked too."""
    return mask_keep(c, 1, 1)


def mask_email(c: Column | str) -> Column:
    """Mask the text before the first '@' like a name and drop the domain.

    'ayu.l@example.org' -> 'a***l'. An empty local part gives 'NA'.
    """
    v = _col(c)
    local = F.substring_index(v, "@", 1)
    return F.when(v.isNull() | (v == ""), F.lit(config.SENTINEL)).otherwise(mask_name(local))
