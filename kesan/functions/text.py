"""Text column functions: normalising, casing, titles and names.

All are built from JVM-side expressions, so they run inside Spark's
generated code (or, for the two casing functions, as interpreted
higher-order functions) without any Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kesan import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case, turn each run of non-ASCII-alphanumerics into one space, trim.

    'UNIV LEMBAH SAGARA!' -> 'univ lembah sagara'; '-' -> ''. Idempotent.
    """
    return F.trim(F.lower(F.regexp_replace(_col(c), r"[^A-Za-z0-9]+", " ")))


def _capitalise_runs(c: Column, run_pattern: str) -> Column:
    """Split text into the alternating runs matched by `run_pattern` and
    upper-case the first character of each run, lower-casing the rest."""
    runs = F.regexp_extract_all(c, F.lit(run_pattern), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2))))
    )
    return F.array_join(cased, "")


def title_case(c: Column | str) -> Column:
    """Title-case: every letter after a non-letter is upper case, others lower.

    Any Unicode letter counts as a letter; digits, apostrophes and punctuation
    start a new word: "let's code" -> "Let'S Code", 'lp3i' -> 'Lp3I'.
    """
    return _capitalise_runs(_col(c), r"(\p{L}+|\P{L}+)")


_DELIMS = r"\s\[\](){}/|\\<>!?@" + '"' + r"\^#$&~_,.:;*%+\-"


def initcap_delimited(c: Column | str) -> Column:
    """Proper-case word by word; words are split by whitespace and the
    punctuation in `config.INITCAP_DELIMITERS`, not by digits or apostrophes.

    "Let'S Code" -> "Let's Code", 'ui/ux' -> 'Ui/Ux'. Idempotent.
    """
    return _capitalise_runs(_col(c), f"([{_DELIMS}]+|[^{_DELIMS}]+)")


def event_title(name: Column | str) -> Column:
    """Strip form boilerplate from a file title, then surrounding whitespace."""
    out = _col(name)
    for text in config.TITLE_BOILERPLATE:
        out = F.replace(out, F.lit(text), F.lit(""))
    return F.regexp_replace(out, r"^\s+|\s+$", "")


def event_name(name: Column | str) -> Column:
    """Event name of a sheet: its event title, title-cased."""
    return title_case(event_title(name))


def table_name_slug(title: Column | str) -> Column:
    """Name of an event's stored table, from its event title.

    In order: lower-case; delete ' -'; delete apostrophes; '/' -> '_';
    delete parentheses; space -> '_'. 'Workshop Ruang Kode - UI/UX' ->
    'workshop_ruang_kode_ui_ux'.
    """
    out = F.lower(_col(title))
    out = F.replace(out, F.lit(" -"), F.lit(""))
    out = F.replace(out, F.lit("'"), F.lit(""))
    out = F.replace(out, F.lit("/"), F.lit("_"))
    out = F.translate(out, "()", "")
    return F.replace(out, F.lit(" "), F.lit("_"))


def sanitize_name(header: Column | str) -> Column:
    """Storable column name of a question header.

    Deletes every character that is not an ASCII letter, ASCII digit or
    whitespace, lower-cases, and turns each space into '_' (tabs stay).
    'No. WhatsApp' -> 'no_whatsapp'; 'A / B' -> 'a__b'. Not idempotent,
    since '_' itself is deleted.
    """
    kept = F.regexp_replace(_col(header), r"[^A-Za-z0-9\p{IsWhite_Space}]", "")
    return F.replace(F.lower(kept), F.lit(" "), F.lit("_"))
