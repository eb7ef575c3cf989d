"""Each query with reference SQL returns the same bag of rows as DuckDB running that SQL."""

import os

import pytest

from caselake.plans import queries as q
from caselake.plans import reference_sql
from tests.compare import assert_same, duck

LIBRARY_QUERIES = {
    "quality_report": q.quality_report,
    "quarantine_rejected_cases": q.quarantine_rejected_cases,
    "parse_age_text": q.parse_age_text,
    "parse_case_dates": q.parse_case_dates,
    "department_name_variants": q.department_name_variants,
    "city_code_name_conflicts": q.city_code_name_conflicts,
    "column_profile": q.column_profile,
    "case_recurrence": q.case_recurrence,
    "latest_case_state": q.latest_case_state,
    "upsert_case_state": q.upsert_case_state,
    "status_transitions": q.status_transitions,
    "batch_changes": q.batch_changes,
    "late_arrivals": q.late_arrivals,
    "keyed_train_test_split": q.keyed_train_test_split,
    "stream_daily_cases": q.stream_daily_cases,
    "stream_status_counts": q.stream_status_counts,
    "stream_latest_case_state": q.stream_latest_case_state,
    "approx_top_municipalities": q.approx_top_municipalities,
    "etl_to_lake": q.etl_to_lake,
    "duplicate_rows_by_file": q.duplicate_rows_by_file,
    "ingest_audit": q.ingest_audit,
    "ingest_errors": q.ingest_errors,
    "monthly_cases_by_department": q.monthly_cases_by_department,
    "misspelt_municipality_names": q.misspelt_municipality_names,
    "stream_failed_ingests": q.stream_failed_ingests,
    "nowcast_cases_by_onset": q.nowcast_cases_by_onset,
    "outcome_curve_by_age": q.outcome_curve_by_age,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(LIBRARY_QUERIES))
def test_query_matches_reference_sql(spark, folder, con, name):
    df = LIBRARY_QUERIES[name](spark, folder)
    assert_same(df, con, reference_sql.all_queries()[name])
