"""Which files a run ingests: the change window and source discovery.

Both are filters over the file listing, applied before any sheet is opened,
so the later scans of headers and rows only touch eligible sheets (a
semi-join against the filtered listing).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan import config
from kesan.sources.tables import utc


def window_bounds(start: str | datetime, days: int = config.WINDOW_DAYS) -> tuple[datetime, datetime]:
    """The closed window [start, start + days] of a weekly run, in UTC."""
    lo = utc(start)
    return lo, lo + timedelta(days=days)


def in_window(c: Column, start: str | datetime, days: int = config.WINDOW_DAYS) -> Column:
    lo, hi = window_bounds(start, days)
    return c.between(F.lit(lo), F.lit(hi))


def change_window_filter(listing: DataFrame, start: str | datetime = config.DEFAULT_WINDOW_START,
                         days: int = config.WINDOW_DAYS) -> DataFrame:
    """Listing rows created or modified within [start, start + days], both
    ends inclusive: a file changed exactly on a bound is picked up by two
    consecutive runs. Null times never qualify."""
    cond = in_window(F.col("created_time"), start, days) | in_window(F.col("modified_time"), start, days)
    return listing.where(F.coalesce(cond, F.lit(False)))


def is_eligible_sheet(mime: str = config.SPREADSHEET_MIME) -> Column:
    """A spreadsheet that is neither a pipeline output (title contains
    'output' in any case) nor owned by the ingest account (first owner has
    me = true). An empty or null owner list keeps the file."""
    first_is_me = F.coalesce(F.get(F.col("owners"), 0).getField("me"), F.lit(False))
    return (
        (F.col("mime_type") == mime)
        & ~F.lower(F.col("name")).contains(config.OUTPUT_MARKER)
        & ~first_is_me
    )


def source_discovery(listing: DataFrame, start: str | datetime | None = None,
                     days: int = config.WINDOW_DAYS) -> DataFrame:
    """The response sheets a run must ingest.

    With `start`, only files changed in that run's window; without it, every
    eligible sheet (a backfill).
    """
    out = listing.where(is_eligible_sheet())
    if start is not None:
        out = change_window_filter(out, start, days)
    return out


def skip_empty_batch(discovered: DataFrame) -> tuple[bool, int]:
    """Whether a run has anything to do, and how many sheets it covers.

    Counting the filtered listing is a metadata-sized job; with no sheet the
    caller reads and writes nothing.
    """
    n = discovered.count()
    return n > 0, n
