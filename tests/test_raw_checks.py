import pytest

from basketlens.jobs import raw as jobs
from basketlens.jobs import raw_sql as sql
from oracle import assert_same_rows

CHECKED = {
    "typed_purchase_scan": sql.TYPED_LINES_SQL,
    "null_profile": sql.NULL_PROFILE_SQL,
    "duplicate_row_count": sql.DUPLICATE_ROW_COUNT_SQL,
    "out_of_range_counts": sql.OUT_OF_RANGE_COUNTS_SQL,
    "unexpected_values": sql.UNEXPECTED_VALUES_SQL,
    "file_gate_results": sql.FILE_GATE_RESULTS_SQL,
    "file_quality_summary": sql.FILE_QUALITY_SUMMARY_SQL,
    "header_layouts": sql.HEADER_LAYOUTS_SQL,
    "strict_validation_gate": sql.STRICT_VALIDATION_GATE_SQL,
    "drop_incomplete_lines": sql.DROP_INCOMPLETE_LINES_SQL,
    "clean_purchases_lenient": sql.CLEAN_PURCHASES_LENIENT_SQL,
    "cleaning_stats": sql.CLEANING_STATS_SQL,
    "purchase_row_lineage": sql.PURCHASE_ROW_LINEAGE_SQL,
    "rejected_line_details": sql.REJECTED_LINE_DETAILS_SQL,
    "export_file_drift": sql.EXPORT_FILE_DRIFT_SQL,
    "revenue_as_known": sql.REVENUE_AS_KNOWN_SQL,
    "ingested_rows": sql.INGEST_PURCHASES_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKED))
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_raw_job_matches_reference_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(getattr(jobs, name)(spark, root), root, CHECKED[name])
