"""Each query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the small folder and the odd folder
(nulls, repeated rows and repeated keys)."""

import pytest

from compare import duck, rows_of_duck, rows_of_spark
from kesan.plans import reports, responses, sheets, warehouse
from kesan.plans.reference_sql import reference_sql

QUERIES = {
    "change_window_filter": sheets.change_window_filter,
    "source_discovery": sheets.source_discovery,
    "current_sheet_snapshot": sheets.current_sheet_snapshot,
    "drop_blank_headers": sheets.drop_blank_headers,
    "drop_columns_by_pattern": sheets.drop_columns_by_pattern,
    "sanitize_column_names": sheets.sanitize_column_names,
    "table_name_slug": sheets.table_name_slug,
    "distinct_events": responses.distinct_events,
    "email_domain": responses.email_domain,
    "event_year": responses.event_year,
    "cohort_year": responses.cohort_year,
    "mask_student_id": responses.mask_student_id,
    "mask_name": responses.mask_name,
    "mask_email": responses.mask_email,
    "dedupe_keep_last": responses.dedupe_keep_last,
    "distinct_respondents_by_event": reports.distinct_respondents_by_event,
    "revisit_intent_by_event": reports.revisit_intent_by_event,
    "response_volume_by_week": reports.response_volume_by_week,
    "cohort_year_mix_by_event": reports.cohort_year_mix_by_event,
    "comment_coverage_by_event": reports.comment_coverage_by_event,
    "dim_events_history": warehouse.dim_events_history,
    "dim_events": warehouse.dim_events,
    "dim_instances_history": warehouse.dim_instances_history,
    "dim_instances": warehouse.dim_instances,
    "dim_degree_programs_history": warehouse.dim_degree_programs_history,
    "dim_degree_programs": warehouse.dim_degree_programs,
    "dim_professions_history": warehouse.dim_professions_history,
    "dim_professions": warehouse.dim_professions,
    "fact_rates_by_responses": warehouse.fact_rates_by_responses,
    "view_fact_rates_by_responses": warehouse.view_fact_rates_by_responses,
    "event_satisfaction_by_cabinet": reports.event_satisfaction_by_cabinet,
    "rating_profile_by_event": reports.rating_profile_by_event,
    "institution_participation_by_cabinet": reports.institution_participation_by_cabinet,
    "degree_program_satisfaction": reports.degree_program_satisfaction,
    "monthly_satisfaction_trend": reports.monthly_satisfaction_trend,
    "grouped_rating_avg": reports.grouped_rating_avg,
    "top_institutions_by_cabinet": reports.top_institutions_by_cabinet,
}


def test_every_reference_query_is_covered():
    assert set(reference_sql()) == set(QUERIES)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    df = QUERIES[name](spark, path)
    expected = rows_of_duck(duck(path), reference_sql()[name], df.columns)
    assert rows_of_spark(df) == expected
