"""Header harmonisation: from each sheet's own header row to one layout row.

Every sheet has its own free-text questions as headers. Instead of reading
headers on the driver and building one scan per layout, the headers are
resolved as a Spark job over `sheet_columns`:

1. blank headers are dropped, then helper columns matched by marker text;
2. each surviving header is looked up in the alias map (exact, case- and
   space-sensitive); when two columns of a sheet map to one field the later
   column wins;
3. per-speaker rating questions and extra questions are collected;
4. everything is folded into ONE row per sheet: the column position of each
   canonical field, the positions of its speaker questions, and the
   (name, position) of its extra questions.

Rows then join this layout many-to-one on sheet_id and pick their cells
with array lookups, so the work grows with the number of rows, not with the
number of distinct header layouts. Arrays gathered per sheet are bounded by
that sheet's width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kesan import config
from kesan.functions.text import sanitize_name

def cell_at(cells: Column, pos: Column) -> Column:
    """Cell `pos` (0-based) of a row; '' past the end of the exported list
    (trailing blanks are not exported). A null element stays null."""
    return F.when(pos < F.size(cells), F.get(cells, pos)).otherwise(F.lit(""))


def drop_blank_headers(columns: DataFrame) -> DataFrame:
    """Header cells other than exactly '' (a header of spaces is kept)."""
    return columns.where(F.col("header") != "")


def is_helper_header(header: Column, markers: tuple[str, ...] = config.DROP_HEADER_MARKERS) -> Column:
    """True when the header contains any marker (case-sensitive substring)."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | header.contains(m)
    return cond


def drop_columns_by_pattern(columns: DataFrame,
                            markers: tuple[str, ...] = config.DROP_HEADER_MARKERS) -> DataFrame:
    """Header cells that contain none of the helper markers."""
    return columns.where(~is_helper_header(F.col("header"), markers))


def is_speaker_header(header: Column) -> Column:
    return header.contains(config.SPEAKER_MARKER)


def kept_columns(columns: DataFrame) -> DataFrame:
    """Columns that survive both drops: not blank and not a helper column."""
    return drop_columns_by_pattern(drop_blank_headers(columns))


def header_aliasing(columns: DataFrame, aliases: DataFrame) -> DataFrame:
    """(sheet_id, col_pos, header, field) for every kept column.

    aliases: (alias, field, field_type), one row per alias. field is the alias
    match, exact in case and spaces, or null. When several columns of a sheet get one
    field, only the one with the greatest col_pos is returned; columns with a
    null field are all returned.
    """
    kept = kept_columns(columns).join(aliases.select(F.col("alias").alias("header"), "field"), "header", "left")
    # A window per (sheet, field) is bounded by the sheet's width.
    last = F.max("col_pos").over(Window.partitionBy("sheet_id", "field"))
    return (
        kept.withColumn("_last", last)
        .where(F.col("field").isNull() | (F.col("col_pos") == F.col("_last")))
        .select("sheet_id", "col_pos", "header", "field")
    )


def sanitize_column_names(columns: DataFrame) -> DataFrame:
    """(header, column_name) for every distinct header."""
    return columns.select("header").distinct().select("header", sanitize_name(F.col("header")).alias("column_name"))


def unique_names(names: Column, reserved: tuple[str, ...] = ()) -> Column:
    """The names of an array, in order, made unique.

    A repeat, or a name that is reserved, gets the lowest suffix _2, _3, ...
    that gives a name found nowhere else: not in the array, not reserved, and not
    given before.
    """
    kept = F.array(*map(F.lit, reserved)).cast("array<string>")

    def add(done: Column, name: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(2), F.size(names) + len(reserved) + 2), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(tries, lambda x: ~F.array_contains(F.concat(done, names, kept), x))
        return F.array_append(done, F.when(F.array_contains(F.concat(done, kept), name), free[0]).otherwise(name))

    return F.aggregate(names, F.array().cast("array<string>"), add)


def with_suffixed_names(cols: DataFrame) -> DataFrame:
    """(sheet_id, col_pos, column_name) with names unique within a sheet, in col_pos order."""
    per_sheet = cols.groupBy("sheet_id").agg(F.array_sort(F.collect_list(F.struct("col_pos", "column_name"))).alias("c"))
    named = per_sheet.select("sheet_id", F.col("c.col_pos").alias("p"), F.col("c.column_name").alias("n"))
    return named.select("sheet_id", F.inline(F.arrays_zip(F.col("p").alias("col_pos"), unique_names(F.col("n")).alias("column_name"))))


def field_pos_name(field: config.Field) -> str:
    return f"pos_{field.name}"


def sheet_layouts(columns: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per sheet with headers:

      pos_<field>  position of each canonical field's column, or null
      speakers     sorted positions of the per-speaker rating questions
      extras       (pos, name) of every other kept column, name sanitised and
                   suffixed _2, _3 on collision, sorted by position
    """
    resolved = header_aliasing(columns, aliases)
    speaker = resolved["field"].isNull() & is_speaker_header(resolved["header"])
    extra = resolved["field"].isNull() & ~is_speaker_header(resolved["header"])
    extras = with_suffixed_names(
        resolved.where(extra).select("sheet_id", "col_pos", sanitize_name(F.col("header")).alias("column_name"))
    ).select("sheet_id", "col_pos", F.col("column_name").alias("extra_name"))
    tagged = resolved.withColumn("is_speaker", speaker).join(extras, ["sheet_id", "col_pos"], "left")
    aggs = [
        F.max(F.when(F.col("field") == f.header, F.col("col_pos"))).alias(field_pos_name(f))
        for f in config.FIELDS
    ]
    aggs.append(F.array_sort(F.collect_list(F.when(F.col("is_speaker"), F.col("col_pos")))).alias("speakers"))
    aggs.append(
        F.array_sort(
            F.collect_list(
                F.when(F.col("extra_name").isNotNull(),
                       F.struct(F.col("col_pos").alias("pos"), F.col("extra_name").alias("name")))
            )
        ).alias("extras")
    )
    # Sheets whose every header was dropped still have a (field-less) layout.
    all_sheets = columns.select("sheet_id").distinct()
    return all_sheets.join(tagged.groupBy("sheet_id").agg(*aggs), "sheet_id", "left").select(
        "sheet_id",
        *[F.col(field_pos_name(f)) for f in config.FIELDS],
        F.coalesce(F.col("speakers"), F.array().cast("array<int>")).alias("speakers"),
        F.coalesce(F.col("extras"), F.array().cast("array<struct<pos:int,name:string>>")).alias("extras"),
    )


def mandatory_columns(columns: DataFrame, aliases: DataFrame) -> DataFrame:
    """(sheet_id, field, field_type, default_value) for every canonical field
    a sheet lacks after aliasing. A sheet with speaker questions has the
    speaker rating. default_value is 'NA' for text and null for ratings.

    The field list is configuration (the distinct fields of the alias map),
    so the per-sheet gaps come from an array difference and explode, with no
    join between sheets and fields.
    """
    fields = sorted((r["field"], r["field_type"]) for r in aliases.select("field", "field_type").distinct().collect())
    resolved = header_aliasing(columns, aliases)
    speaker_field = next(f.header for f in config.FIELDS if f.name == config.SPEAKER_FIELD)
    present = resolved.groupBy("sheet_id").agg(
        F.collect_set(F.col("field")).alias("fields"),
        F.max(F.when(F.col("field").isNull() & is_speaker_header(F.col("header")), 1)).alias("has_speaker"),
    )
    present = columns.select("sheet_id").distinct().join(present, "sheet_id", "left")
    have = F.coalesce(F.col("fields"), F.array().cast("array<string>"))
    have = F.when(F.col("has_speaker") == 1, F.array_union(have, F.array(F.lit(speaker_field)))).otherwise(have)
    all_fields = F.array(*[F.struct(F.lit(f).alias("field"), F.lit(t).alias("field_type")) for f, t in fields])
    missing = F.filter(all_fields, lambda s: ~F.array_contains(have, s["field"]))
    out = present.select("sheet_id", F.explode(missing).alias("m"))
    return out.select(
        "sheet_id",
        F.col("m.field").alias("field"),
        F.col("m.field_type").alias("field_type"),
        F.when(F.col("m.field_type") == "text", F.lit(config.SENTINEL)).cast("string").alias("default_value"),
    )
