"""What changed between successive fetches of a sheet: its rows and its headers.

All rows of one sheet_id and fetched_at are one fetch. Fetches are numbered per
sheet, so that "present in the fetch before" is a comparison of two numbers.
Windows run over one row position or one header of a sheet, never a whole sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import week_start
from kesan.operators.layout import is_helper_header, is_speaker_header


def numbered_fetches(rows: DataFrame) -> DataFrame:
    """(sheet_id, fetched_at, fetch, next_at): each sheet's fetches from 1, with the time of the next."""
    order = Window.partitionBy("sheet_id").orderBy("fetched_at")
    return rows.select("sheet_id", "fetched_at").distinct().withColumns(
        {"fetch": F.row_number().over(order), "next_at": F.lead("fetched_at").over(order)})


def row_versions(rows: DataFrame) -> DataFrame:
    """Every version of every sheet row: sheet_id, row_pos, valid_from, valid_to, cells.

    A version lasts as long as successive fetches show the same cells. Blank
    cells at the end don't count, and a row without others is absent. valid_to is
    the first fetch that shows something else, null while the version holds.
    """
    filled = F.coalesce(F.array_max(F.transform("cells", lambda x, k: F.when(x != "", k + 1).otherwise(0))), F.lit(0))
    seen = rows.select("sheet_id", "row_pos", "fetched_at", F.slice("cells", F.lit(1), filled).alias("cells")).where(
        F.size("cells") > 0).join(numbered_fetches(rows), ["sheet_id", "fetched_at"])
    order = Window.partitionBy("sheet_id", "row_pos").orderBy("fetch")
    # Repeated exports have the same fetch number and cells, thus start nothing new.
    goes_on = (F.col("fetch") - F.lag("fetch").over(order) <= 1) & (F.col("cells") == F.lag("cells").over(order))
    runs = seen.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(order))
    return runs.groupBy("sheet_id", "row_pos", "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max(F.struct("fetch", "next_at"))["next_at"].alias("valid_to"),
        F.first("cells").alias("cells")).drop("run")


def header_changes(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Headers added or removed between a sheet's successive header rows.

    versions: (sheet_id, fetched_at, col_pos, header). Returns sheet_id,
    fetched_at (of the later header row), week_start, header, change ('added' or
    'removed') and lost_field: the field that a removed header supplied, if no
    header of the later row supplies it.
    """
    speaker_field = next(f.header for f in config.FIELDS if f.name == config.SPEAKER_FIELD)
    field = F.when(~is_helper_header(F.col("header")),
                   F.coalesce("field", F.when(is_speaker_header(F.col("header")), F.lit(speaker_field))))
    headers = (versions.where("header <> ''").select("sheet_id", "fetched_at", "header").distinct()
               .join(numbered_fetches(versions), ["sheet_id", "fetched_at"])
               .join(aliases.select(F.col("alias").alias("header"), "field"), "header", "left").withColumn("field", field))
    order = Window.partitionBy("sheet_id", "header").orderBy("fetch")
    marked = headers.withColumns({"before": F.coalesce(F.lag("fetch").over(order), F.lit(0)),
                                  "after": F.coalesce(F.lead("fetch").over(order), F.lit(0))})
    added = marked.where("fetch > 1 and before <> fetch - 1").select(
        "sheet_id", "fetched_at", "fetch", "header", F.lit("added").alias("change"), F.lit(None).cast("string").alias("field"))
    removed = marked.where("next_at is not null and after <> fetch + 1").select(
        "sheet_id", F.col("next_at").alias("fetched_at"), (F.col("fetch") + 1).alias("fetch"), "header",
        F.lit("removed").alias("change"), "field")
    supplied = headers.where("field is not null").select("sheet_id", "fetch", "field", F.lit(True).alias("supplied")).distinct()
    in_utc = F.to_utc_timestamp("fetched_at", F.current_timezone())
    return added.unionByName(removed).join(supplied, ["sheet_id", "fetch", "field"], "left").select(
        "sheet_id", "fetched_at", week_start(in_utc).alias("week_start"), "header", "change",
        F.when(F.col("supplied").isNull(), F.col("field")).alias("lost_field"))
