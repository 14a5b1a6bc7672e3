"""Fixed vocabulary of the survey pipeline.

Everything here is configuration, not data: the canonical response record,
the header markers that drop or collect columns, and the warehouse names.
Rule sets that vary per deployment (header aliases, value rules, cabinets)
are read from tables instead.
"""

from __future__ import annotations

from dataclasses import dataclass

# MIME type of the files that hold response sheets.
SPREADSHEET_MIME = "application/vnd.google-apps.spreadsheet"

# A file title containing this text (any letter case) is a pipeline output.
OUTPUT_MARKER = "output"

# Length of a weekly change window, in days.
WINDOW_DAYS = 7

# Default logical start of a weekly run.
DEFAULT_WINDOW_START = "2023-03-27 03:00:00"

# Default load time stamped on a full (backfill) ingest: the first Monday
# 03:00 UTC after the last fetched week.
DEFAULT_AS_OF = "2025-01-06 03:00:00"

# Header substrings that mark helper columns (follow proof, merge status,
# attendance link, and the bare 'no'). Matching is case-sensitive.
DROP_HEADER_MARKERS = ("Follow", "follow", "Merge", "merge", "no", "Presensi", "presensi")

# Header text that marks one per-speaker rating question.
SPEAKER_MARKER = "Pemaparan materi oleh"

# Form boilerplate removed from a file title to get the event title.
TITLE_BOILERPLATE = ("Feedback ", "(Jawaban)", "(Responses)")

# Events whose lower-cased name contains this text share one warehouse name.
EVENT_GROUP_MARKER = "talkshow silogy fest"
EVENT_GROUP_NAME = "Talkshow Silogy Fest"

# Characters that start a new word for the warehouse's proper-casing, besides
# whitespace.
INITCAP_DELIMITERS = "[](){}/|\\<>!?@\"^#$&~_,.:;*%+-"

# Sentinel for an absent or junk text answer.
SENTINEL = "NA"
# The sentinel after title-casing.
TITLED_SENTINEL = "Na"

# Marker in a campus student address that enables the cohort-year rule.
STUDENT_EMAIL_MARKER = "student.unsika"


@dataclass(frozen=True)
class Field:
    header: str  # canonical question header
    name: str  # stored column name
    kind: str  # 'timestamp', 'text' or 'rating'


# The canonical response record, in stored order.
FIELDS = (
    Field("Timestamp", "timestamp", "timestamp"),
    Field("Nama Lengkap", "nama_lengkap", "text"),
    Field("Email", "email", "text"),
    Field("NPM", "npm", "text"),
    Field("Instansi", "instansi", "text"),
    Field("Program Studi", "program_studi", "text"),
    Field("Pekerjaan", "pekerjaan", "text"),
    Field("Nama Karya", "nama_karya", "text"),
    Field("Kritik dan Saran", "kritik_dan_saran", "text"),
    Field("Keikutsertaan Lanjutan", "keikutsertaan_lanjutan", "text"),
    Field("Kepuasan terhadap Pemateri", "kepuasan_terhadap_pemateri", "rating"),
    Field("Kepuasan terhadap Manajemen", "kepuasan_terhadap_manajemen", "rating"),
    Field("Kepuasan terhadap Keseluruhan Acara", "kepuasan_terhadap_keseluruhan_acara", "rating"),
    Field("Tingkat Kemenarikan Topik", "tingkat_kemenarikan_topik", "rating"),
    Field("Kepuasan terhadap Durasi", "kepuasan_terhadap_durasi", "rating"),
    Field("Performa MC", "performa_mc", "rating"),
    Field("Performa Moderator", "performa_moderator", "rating"),
)

FIELD_BY_HEADER = {f.header: f for f in FIELDS}
TEXT_FIELDS = tuple(f.name for f in FIELDS if f.kind == "text")
RATING_FIELDS = tuple(f.name for f in FIELDS if f.kind == "rating")
SPEAKER_FIELD = "kepuasan_terhadap_pemateri"

# Warehouse rating names, paired with the clean-zone rating they come from,
# in the warehouse's order: speaker, management, overall, duration, topic,
# MC, moderator.
WAREHOUSE_RATINGS = (
    ("speaker_rates", "kepuasan_terhadap_pemateri"),
    ("management_rates", "kepuasan_terhadap_manajemen"),
    ("overall_event_rates", "kepuasan_terhadap_keseluruhan_acara"),
    ("duration_rates", "kepuasan_terhadap_durasi"),
    ("topic_rates", "tingkat_kemenarikan_topik"),
    ("mc_rates", "performa_mc"),
    ("moderator_rates", "performa_moderator"),
)

# Value-rule fields and how each is standardised: whether answers are
# normalised before matching and title-cased after.
RULE_FIELDS = {
    "instansi": {"normalize": True, "title": True},
    "program_studi": {"normalize": True, "title": True},
    "pekerjaan": {"normalize": False, "title": False},
}
