"""Reference SQL (DuckDB dialect) stating what the queries return.

Each entry is a complete query over the input tables registered as views
under their own names (sheet_listing, sheet_columns, sheet_rows,
header_aliases, value_rules, cabinets). They re-express the whole chain in
another engine, so comparing a Spark query with its entry checks the Spark
plan end to end. The shared chain lives in `sql/survey_ctes.sql`.
"""

from __future__ import annotations

from pathlib import Path

SURVEY_CTES = (Path(__file__).parent / "sql" / "survey_ctes.sql").read_text()

# Default weekly window [W, W + 7 days] of the listing queries.
WINDOW = ("TIMESTAMPTZ '2023-03-27 03:00:00+00'", "TIMESTAMPTZ '2023-04-03 03:00:00+00'")


def _with(select: str) -> str:
    return "WITH " + SURVEY_CTES + "\n" + select


RATES = ("speaker_rates", "management_rates", "overall_event_rates", "duration_rates", "topic_rates",
         "mc_rates", "moderator_rates")

_LISTING = {
    "change_window_filter": f"""
SELECT file_id, created_time, modified_time FROM sheet_listing
WHERE created_time BETWEEN {WINDOW[0]} AND {WINDOW[1]} OR modified_time BETWEEN {WINDOW[0]} AND {WINDOW[1]}""",
    "source_discovery": f"""
SELECT file_id, name, created_time, modified_time FROM sheet_listing
WHERE mime_type = 'application/vnd.google-apps.spreadsheet'
  AND NOT contains(lower(name), 'output') AND NOT coalesce(owners[1].me, false)
  AND (created_time BETWEEN {WINDOW[0]} AND {WINDOW[1]} OR modified_time BETWEEN {WINDOW[0]} AND {WINDOW[1]})""",
    "current_sheet_snapshot": """
SELECT DISTINCT r.sheet_id, r.row_pos, r.fetched_at, r.cells FROM sheet_rows r
JOIN (SELECT sheet_id, max(fetched_at) AS m FROM sheet_rows GROUP BY sheet_id) l
  ON r.sheet_id = l.sheet_id AND r.fetched_at = l.m""",
    "drop_blank_headers": "SELECT sheet_id, col_pos, header FROM sheet_columns WHERE header <> ''",
    "drop_columns_by_pattern": """
SELECT sheet_id, col_pos, header FROM sheet_columns
WHERE NOT (contains(header, 'Follow') OR contains(header, 'follow') OR contains(header, 'Merge')
           OR contains(header, 'merge') OR contains(header, 'no') OR contains(header, 'Presensi')
           OR contains(header, 'presensi'))""",
    "sanitize_column_names": """
SELECT DISTINCT header, replace(lower(regexp_replace(header, '[^A-Za-z0-9\\s]', '', 'g')), ' ', '_') AS column_name
FROM sheet_columns""",
    "table_name_slug": """
SELECT file_id, replace(replace(replace(replace(replace(replace(lower(
  regexp_replace(replace(replace(replace(name, 'Feedback ', ''), '(Jawaban)', ''), '(Responses)', ''),
                 '^\\s+|\\s+$', '', 'g')), ' -', ''), '''', ''), '/', '_'), '(', ''), ')', ''), ' ', '_') AS event_table
FROM sheet_listing WHERE mime_type = 'application/vnd.google-apps.spreadsheet'""",
}

_RESPONSES = {
    "distinct_events": "SELECT event, count(DISTINCT source_id) AS n_sheets, count(*) AS n_rows FROM clean GROUP BY event",
    "email_domain": "SELECT source_id, row_pos, email_domain FROM enriched",
    "event_year": "SELECT source_id, row_pos, tahun_acara FROM enriched",
    "cohort_year": "SELECT source_id, row_pos, tahun_angkatan_peserta FROM enriched",
    "mask_student_id": "SELECT source_id, row_pos, npm FROM masked",
    "mask_name": "SELECT source_id, row_pos, nama_lengkap FROM masked",
    "mask_email": "SELECT source_id, row_pos, email FROM masked",
    "dedupe_keep_last": "SELECT keep.source_id AS source_id, keep.row_pos AS row_pos, keep.timestamp AS timestamp FROM deduped",
    "distinct_respondents_by_event": """
SELECT event, count(*) AS n_responses,
  count(DISTINCT CASE WHEN lower(trim(email, ' \t\n\r')) NOT IN ('', 'na') THEN lower(trim(email, ' \t\n\r')) END)
    AS n_respondents
FROM harmonised GROUP BY event""",
    "revisit_intent_by_event": """
SELECT event_name, count(*) AS n_responses,
  count(*) FILTER (WHERE starts_with(a, 'ya')) AS n_yes,
  count(*) FILTER (WHERE starts_with(a, 'mungkin')) AS n_maybe,
  count(*) FILTER (WHERE starts_with(a, 'tidak')) AS n_no,
  count(*) FILTER (WHERE a IS NULL OR NOT (starts_with(a, 'ya') OR starts_with(a, 'mungkin') OR starts_with(a, 'tidak')))
    AS n_unknown,
  CASE WHEN count(*) FILTER (WHERE starts_with(a, 'ya') OR starts_with(a, 'mungkin') OR starts_with(a, 'tidak')) > 0
    THEN (count(*) FILTER (WHERE starts_with(a, 'ya')))::DOUBLE
         / count(*) FILTER (WHERE starts_with(a, 'ya') OR starts_with(a, 'mungkin') OR starts_with(a, 'tidak')) END
    AS yes_share
FROM (SELECT event_name, lower(trim(keikutsertaan_lanjutan, ' \t\n\r')) AS a FROM named_clean)
GROUP BY event_name""",
    "response_volume_by_week": """
SELECT event_name, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_responses
FROM named_clean GROUP BY ALL""",
    "cohort_year_mix_by_event": """
SELECT event_name, tahun_angkatan_peserta AS student_year, count(*) AS n_responses,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY event_name) AS share
FROM named_clean GROUP BY event_name, tahun_angkatan_peserta""",
    "comment_coverage_by_event": """
SELECT event_name, count(*) AS n_responses,
  count(*) FILTER (WHERE c IS NOT NULL AND c NOT IN ('', 'NA', '-')) AS n_commented,
  avg(length(c)) FILTER (WHERE c IS NOT NULL AND c NOT IN ('', 'NA', '-')) AS avg_chars
FROM (SELECT event_name, trim(kritik_dan_saran, ' \t\n\r') AS c FROM named_clean) GROUP BY event_name""",
}

_WAREHOUSE = {
    "dim_events_history": "SELECT * FROM events_history",
    "dim_events": "SELECT * FROM dim_events",
    "dim_instances_history": "SELECT * FROM instances_history",
    "dim_instances": "SELECT * FROM dim_instances",
    "dim_degree_programs_history": "SELECT * FROM degree_programs_history",
    "dim_degree_programs": "SELECT * FROM dim_degree_programs",
    "dim_professions_history": "SELECT * FROM professions_history",
    "dim_professions": "SELECT * FROM dim_professions",
    "fact_rates_by_responses": "SELECT *, " + ", ".join(f"{r}::DOUBLE AS avg_{r}" for r in RATES) + " FROM fact",
    "view_fact_rates_by_responses": "SELECT *, " + ", ".join(f"{r}::DOUBLE AS avg_{r}" for r in RATES)
                                    + " FROM view_rows",
    "event_satisfaction_by_cabinet": """
SELECT event_name, cabinet, max(held_at) AS held_at, count(*) AS n_responses,
  count(*) FILTER (WHERE overall_event_rates <> 0) AS n_rated,
  avg(overall_event_rates) FILTER (WHERE overall_event_rates <> 0) AS avg_overall
FROM view_rows GROUP BY event_name, cabinet""",
    "rating_profile_by_event": """
SELECT event_name, aspect, count(*) AS n_rated, avg(rating) AS mean_rating, avg((rating >= 4)::INT) AS top2_share
FROM (
  SELECT event_name, unnest(['speaker', 'management', 'overall', 'duration', 'topic', 'mc', 'moderator']) AS aspect,
         unnest([speaker_rates, management_rates, overall_event_rates, duration_rates, topic_rates, mc_rates,
                 moderator_rates]) AS rating
  FROM view_rows)
WHERE rating BETWEEN 1 AND 5 GROUP BY event_name, aspect""",
    "institution_participation_by_cabinet": """
SELECT cabinet, instance_name, count(*) AS n_responses, count(DISTINCT event_name) AS n_events
FROM view_rows GROUP BY cabinet, instance_name""",
    "degree_program_satisfaction": """
SELECT degree_program_name, count(*) AS n_responses,
  avg(overall_event_rates) FILTER (WHERE overall_event_rates <> 0) AS avg_overall,
  avg(speaker_rates) FILTER (WHERE speaker_rates <> 0) AS avg_speaker
FROM view_rows GROUP BY degree_program_name""",
    "monthly_satisfaction_trend": """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS n_responses,
  count(DISTINCT event_name) AS n_events,
  avg(overall_event_rates) FILTER (WHERE overall_event_rates <> 0) AS avg_overall
FROM view_rows GROUP BY ALL""",
    "grouped_rating_avg": "SELECT event_name, profession_name, count(*) AS n_responses, "
                          + ", ".join(f"avg({r}) AS avg_{r}" for r in RATES)
                          + " FROM view_rows GROUP BY event_name, profession_name",
    "top_institutions_by_cabinet": """
SELECT cabinet, CAST(rank AS INT) AS rank, instance_name, n_responses FROM (
  SELECT cabinet, instance_name, count(*) AS n_responses,
    row_number() OVER (PARTITION BY cabinet ORDER BY count(*) DESC, instance_name) AS rank
  FROM view_rows WHERE instance_name <> 'NA' GROUP BY cabinet, instance_name)
WHERE rank <= 10""",
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables."""
    out = dict(_LISTING)
    out.update({k: _with(v) for k, v in _RESPONSES.items()})
    out.update({k: _with(v) for k, v in _WAREHOUSE.items()})
    return out
