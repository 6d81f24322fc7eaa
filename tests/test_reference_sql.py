"""Each job against its reference SQL, run by DuckDB over the same tables.

Both results are compared as multisets of rows with the same columns."""

from __future__ import annotations

import duckdb
import pytest

from studyloom.plans import catalog_jobs as C
from studyloom.plans import catalog_sql as CS
from studyloom.plans import curation_jobs as K
from studyloom.plans import curation_sql as KS
from studyloom.plans import response_jobs as R
from studyloom.plans import response_sql as RS

from conftest import data_dir, sorted_rows

TABLES = ("repositories", "projects", "files", "keywords", "person_role", "licenses",
          "responses", "manifest", "attempts", "stored_paths")

CASES = {
    "project_count": (C.run_project_count, CS.PROJECT_COUNT_SQL),
    "file_status_summary": (C.run_file_status_summary, CS.FILE_STATUS_SUMMARY_SQL),
    "catalog_stats": (C.run_catalog_stats, CS.CATALOG_STATS_SQL),
    "extension_counts": (C.run_extension_counts, CS.EXTENSION_COUNTS_SQL),
    "license_counts": (C.run_license_counts, CS.LICENSE_COUNTS_SQL),
    "table_row_counts": (C.run_table_row_counts, CS.TABLE_ROW_COUNTS_SQL),
    "csv_export": (C.run_csv_export, CS.CSV_EXPORT_SQL),
    "catalog_load": (C.run_catalog_load, CS.CATALOG_LOAD_SQL),
    "normalize_status": (C.run_normalize_status, CS.NORMALIZE_STATUS_SQL),
    "dedup_files": (C.run_dedup_files, CS.DEDUP_FILES_SQL),
    "repair_files": (C.run_repair_files, CS.REPAIR_FILES_SQL),
    "constraint_violations": (C.run_constraint_violations, CS.CONSTRAINT_VIOLATIONS_SQL),
    "orphan_rows": (C.run_orphan_rows, CS.ORPHAN_ROWS_SQL),
    "catalog_quality_audit": (C.run_quality_audit, CS.CATALOG_QUALITY_AUDIT_SQL),
    "project_type": (C.run_project_type, CS.PROJECT_TYPE_SQL),
    "project_text": (C.run_project_text, CS.PROJECT_TEXT_SQL),
    "topic_class": (C.run_topic_class, CS.TOPIC_CLASS_SQL),
    "project_file_counts": (C.run_project_file_counts, CS.PROJECT_FILE_COUNTS_SQL),
    "classified_catalog": (C.run_classified_catalog, CS.CLASSIFIED_CATALOG_SQL),
    "classification_table": (C.run_classification_table, CS.CLASSIFICATION_TABLE_SQL),
    "type_distribution": (C.run_type_distribution, CS.TYPE_DISTRIBUTION_SQL),
    "repository_type_counts": (C.run_repository_type_counts, CS.REPOSITORY_TYPE_COUNTS_SQL),
    "repository_class_counts": (C.run_repository_class_counts, CS.REPOSITORY_CLASS_COUNTS_SQL),
    "combined_class_counts": (C.run_combined_class_counts, CS.COMBINED_CLASS_COUNTS_SQL),
    "repository_class_ranking": (C.run_repository_class_ranking,
                                 CS.REPOSITORY_CLASS_RANKING_SQL),
    "repository_scorecard": (C.run_repository_scorecard, CS.REPOSITORY_SCORECARD_SQL),
    "type_share": (C.run_type_share, CS.TYPE_SHARE_SQL),
    "top_classes": (C.run_top_classes, CS.TOP_CLASSES_SQL),
    "overall_class_ranking": (C.run_overall_class_ranking, CS.OVERALL_CLASS_RANKING_SQL),
    "repository_overview": (C.run_repository_overview, CS.REPOSITORY_OVERVIEW_SQL),
    "class_chart_series": (C.run_class_chart_series, CS.CLASS_CHART_SERIES_SQL),
    "usable_responses": (R.run_usable_responses, RS.USABLE_RESPONSES_SQL),
    "download_status": (R.run_download_status, RS.DOWNLOAD_STATUS_SQL),
    "skip_stored": (R.run_skip_stored, RS.SKIP_STORED_SQL),
    "download_settlement": (R.run_download_settlement, RS.DOWNLOAD_SETTLEMENT_SQL),
    "fetch_queue": (R.run_fetch_queue, RS.FETCH_QUEUE_SQL),
    "retry_queue": (R.run_retry_queue, RS.RETRY_QUEUE_SQL),
    "apply_retries": (R.run_apply_retries, RS.APPLY_RETRIES_SQL),
    "retry_failed_files": (R.run_retry_failed_files, RS.RETRY_FAILED_FILES_SQL),
    "no_file_placeholders": (R.run_no_file_placeholders, RS.NO_FILE_PLACEHOLDERS_SQL),
    "duplicate_projects": (C.run_duplicate_projects, CS.DUPLICATE_PROJECTS_SQL),
    "retry_outcome_summary": (R.run_retry_outcome_summary, RS.RETRY_OUTCOME_SUMMARY_SQL),
    "repository_file_outcomes": (C.run_repository_file_outcomes,
                                 CS.REPOSITORY_FILE_OUTCOMES_SQL),
    "role_repair": (K.run_role_repair, KS.ROLE_REPAIR_SQL),
    "type_by_extension_mix": (K.run_type_by_extension_mix, KS.TYPE_BY_EXTENSION_MIX_SQL),
    "qualitative_materials": (K.run_qualitative_materials, KS.QUALITATIVE_MATERIALS_SQL),
    "repair_catalog": (K.run_repair_catalog, KS.REPAIR_CATALOG_SQL),
    "settled_files": (K.run_settled_files, RS.SETTLED_FILES_SQL),
}


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = data_dir(request.param)
    return folder, _duckdb(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    got = job(spark, folder)
    result = con.execute(sql)
    expected_cols = [d[0] for d in result.description]
    expected = result.fetchall()
    assert got.columns == expected_cols
    assert sorted_rows(got.collect()) == sorted_rows(expected)
