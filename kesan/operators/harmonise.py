"""Harmonised responses: every eligible sheet's rows under one schema.

A row joins its sheet's layout (one row per sheet, see `layout`) and picks
each canonical field's cell by position. Text fields a sheet lacks become
'NA'; rating cells become integers only when they are plain digits; the
per-speaker questions collapse into one speaker rating (their rounded mean);
all other kept questions go into the `extras` map under sanitised names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.derive import all_blank, parse_rating, parse_timestamp
from kesan.operators.layout import cell_at, field_pos_name
from kesan.session import materialize


def speaker_mean(cells: Column, speakers: Column) -> Column:
    """Rounded mean (halves to even) of the integer cells among the speaker
    positions; blanks and non-integers are skipped; null when none qualify."""
    vals = F.filter(F.transform(speakers, lambda p: parse_rating(cell_at(cells, p))), lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0).cast("double"), lambda a, x: a + x.cast("double"))
    return F.when(F.size(vals) > 0, F.bround(total / F.size(vals), 0).cast("bigint"))


def harmonise(snapshot: DataFrame, layouts: DataFrame, sheets: DataFrame) -> DataFrame:
    """Harmonised responses from current sheet rows.

    snapshot: (sheet_id, row_pos, cells), one row per current sheet row
    layouts:  one row per sheet (see `layout.sheet_layouts`)
    sheets:   (sheet_id, event) of the eligible sheets

    Rows whose cells are all blank are skipped. Identical responses stay
    separate; the key is (source_id, row_pos).
    """
    # Stored, so that its size is known and the rows need no shuffle to meet it.
    lay = materialize(layouts.join(sheets.select("sheet_id", "event"), "sheet_id"), "layouts")
    rows = snapshot.where(~all_blank(F.col("cells"))).select("sheet_id", "row_pos", "cells")
    # Many-to-one join on sheet_id; the layout side is one small row per sheet.
    joined = rows.join(lay, "sheet_id")
    cells = F.col("cells")

    def pos(f: config.Field) -> Column:
        return F.col(field_pos_name(f))

    out: list[Column] = [
        F.col("sheet_id").alias("source_id"),
        F.col("row_pos"),
        F.col("event"),
    ]
    for f in config.FIELDS:
        p = pos(f)
        if f.kind == "timestamp":
            value = F.when(p.isNotNull(), parse_timestamp(cell_at(cells, p)))
        elif f.kind == "text":
            value = F.when(p.isNull(), F.lit(config.SENTINEL)).otherwise(cell_at(cells, p))
        else:
            value = F.when(p.isNotNull(), parse_rating(cell_at(cells, p)))
            if f.name == config.SPEAKER_FIELD:
                value = F.when(F.size("speakers") > 0, speaker_mean(cells, F.col("speakers"))).otherwise(value)
        out.append(value.alias(f.name))
    extras = F.map_from_entries(
        F.transform(F.col("extras"), lambda e: F.struct(e["name"].alias("key"), cell_at(cells, e["pos"]).alias("value")))
    )
    out.append(extras.alias("extras"))
    return joined.select(*out)


def row_mean_ratings(snapshot: DataFrame, layouts: DataFrame) -> DataFrame:
    """(sheet_id, row_pos, n_speakers, speaker_rating) for current rows of
    sheets with at least one speaker question."""
    lay = layouts.where(F.size("speakers") > 0).select("sheet_id", "speakers")
    joined = snapshot.select("sheet_id", "row_pos", "cells").join(lay, "sheet_id")
    return joined.select(
        "sheet_id",
        "row_pos",
        F.size("speakers").cast("bigint").alias("n_speakers"),
        speaker_mean(F.col("cells"), F.col("speakers")).alias("speaker_rating"),
    )
