"""Each job against its reference SQL in DuckDB, on the small and the dirty tables."""

from __future__ import annotations

import os

import pytest

from gradewise.plans import (
    explore,
    explore_sql,
    model_jobs,
    model_sql,
    monitoring,
    request_jobs,
    request_sql,
    student_jobs,
    student_sql,
)
from gradewise.streaming import request_stream, student_streams
from tests.helpers import assert_same, duck

CASES = [
    (student_jobs.missing_report, student_sql.MISSING_REPORT_SQL),
    (student_jobs.duplicate_report, student_sql.DUPLICATE_REPORT_SQL),
    (student_jobs.numeric_columns, student_sql.NUMERIC_COLUMNS_SQL),
    (student_jobs.exam_grade_correlation, student_sql.EXAM_GRADE_CORRELATION_SQL),
    (student_jobs.dedupe_records, student_sql.DISTINCT_ROWS_SQL),
    (student_jobs.drop_incomplete_records, student_sql.COMPLETE_ROWS_SQL),
    (student_jobs.reverse_grade_labels, student_sql.REVERSED_LABEL_SQL),
    (student_jobs.orient_grade_label, student_sql.ORIENTED_ROWS_SQL),
    (student_jobs.label_orientation_report, student_sql.ORIENTATION_REPORT_SQL),
    (student_jobs.records_in_range, student_sql.ATTENDANCE_IN_RANGE_SQL),
    (student_jobs.trim_outliers_exact, student_sql.TRIMMED_ROWS_SQL),
    (student_jobs.zscore_features, student_sql.ZSCORED_ROWS_SQL),
    (student_jobs.fit_feature_scaler, student_sql.SCALER_SQL),
    (student_jobs.iqr_fences, student_sql.IQR_FENCES_SQL),
    (student_jobs.outlier_report, student_sql.OUTLIER_REPORT_SQL),
    (student_jobs.removal_summary, student_sql.REMOVAL_SUMMARY_SQL),
    (student_jobs.stage_row_counts, student_sql.STAGE_ROW_COUNTS_SQL),
    (student_jobs.grade_distribution, student_sql.GRADE_DISTRIBUTION_SQL),
    (student_jobs.grade_imbalance, student_sql.GRADE_IMBALANCE_SQL),
    (student_jobs.grade_distribution_by_term, student_sql.GRADE_DISTRIBUTION_BY_TERM_SQL),
    (student_jobs.grade_balance_by_school, student_sql.GRADE_BALANCE_BY_SCHOOL_SQL),
    (student_jobs.grade_correlations, student_sql.GRADE_CORRELATIONS_SQL),
    (student_jobs.rank_grade_correlations, student_sql.RANK_GRADE_CORRELATIONS_SQL),
    (student_jobs.top_grade_features, student_sql.TOP_GRADE_FEATURES_SQL),
    (student_jobs.select_grade_features, student_sql.SELECT_GRADE_FEATURES_SQL),
    (student_jobs.grade_feature_ranking, student_sql.GRADE_FEATURE_RANKING_SQL),
    (student_jobs.grade_correlations_by_school, student_sql.GRADE_CORRELATIONS_BY_SCHOOL_SQL),
    (student_jobs.feature_correlation_matrix, student_sql.CORRELATION_MATRIX_SQL),
    (student_jobs.preview_records, student_sql.PREVIEW_SQL),
    (student_jobs.current_records, student_sql.CURRENT_RECORDS_SQL),
    (student_jobs.correction_report, student_sql.CORRECTION_REPORT_SQL),
    (student_jobs.student_progress, student_sql.STUDENT_PROGRESS_SQL),
    (student_jobs.grade_correlations_by_term, student_sql.GRADE_CORRELATIONS_BY_TERM_SQL),
    (student_jobs.late_submission_report, student_sql.LATE_SUBMISSION_SQL),
    (student_jobs.grade_distribution_by_gender, student_sql.GRADE_DISTRIBUTION_BY_GENDER_SQL),
    (student_jobs.grade_distribution_by_course, student_sql.GRADE_DISTRIBUTION_BY_COURSE_SQL),
    (request_jobs.repeated_uploads, request_sql.REPEATED_UPLOADS_SQL),
    (request_jobs.compare_scores_with_results, request_sql.COMPARE_SCORES_SQL),
    (model_jobs.predict_missing_grades, model_sql.PREDICT_MISSING_GRADES_SQL),
    (model_jobs.model_drift_by_term, model_sql.MODEL_DRIFT_BY_TERM_SQL),
    (request_jobs.request_score_summary, request_sql.REQUEST_SCORE_SUMMARY_SQL),
    (explore.feature_histograms, explore_sql.HISTOGRAM_SQL),
    (explore.feature_density_curves, explore_sql.DENSITY_SQL),
    (explore.scatter_counts, explore_sql.SCATTER_COUNTS_SQL),
    (explore.grade_box_stats, explore_sql.BOX_STATS_SQL),
    (explore.grade_box_fliers, explore_sql.BOX_FLIERS_SQL),
    (model_jobs.holdout_split, model_sql.HOLDOUT_SPLIT_SQL),
    (model_jobs.assemble_feature_vectors, model_sql.FEATURE_VECTORS_SQL),
    (model_jobs.coefficient_stability, model_sql.COEFFICIENT_STABILITY_SQL),
    (model_jobs.intercept_stability, model_sql.INTERCEPT_STABILITY_SQL),
    (model_jobs.load_grade_model, model_sql.LOAD_MODEL_SQL),
    (model_jobs.evaluate_stored_models, model_sql.EVALUATE_STORED_MODELS_SQL),
    (model_jobs.score_student_records, model_sql.SCORE_STUDENT_RECORDS_SQL),
    (model_jobs.apply_stored_scaler, model_sql.APPLY_STORED_SCALER_SQL),
    (request_jobs.validate_score_requests, request_sql.VALIDATE_REQUESTS_SQL),
    (request_jobs.request_field_quality, request_sql.REQUEST_FIELD_QUALITY_SQL),
    (request_jobs.score_grade_requests, request_sql.SCORE_REQUESTS_SQL),
    (request_jobs.ingest_performance_uploads, request_sql.INGEST_UPLOADS_SQL),
    (request_jobs.upload_quality_report, request_sql.UPLOAD_QUALITY_SQL),
    (request_jobs.upload_school_quality, request_sql.UPLOAD_SCHOOL_QUALITY_SQL),
    (request_jobs.score_request_volume, request_sql.SCORE_REQUEST_VOLUME_SQL),
    (request_jobs.upload_grade_duplicates, request_sql.UPLOAD_DUPLICATES_SQL),
    (student_jobs.explain_dropped_records, student_sql.EXPLAIN_DROPPED_SQL),
    (student_jobs.course_grade_correlations, student_sql.COURSE_CORRELATIONS_SQL),
    (monitoring.school_model_drift, model_sql.SCHOOL_MODEL_DRIFT_SQL),
    (monitoring.scoring_input_drift, request_sql.SCORING_INPUT_DRIFT_SQL),
]

# Jobs that write and read back, or run a stream; checked on one folder only.
SLOW_CASES = [
    (student_jobs.export_clean_csv, student_sql.TRIMMED_ROWS_SQL),
    (student_jobs.prepare_student_data, student_sql.ZSCORED_ROWS_SQL),
    (student_streams.streaming_missing_report, student_sql.MISSING_REPORT_SQL),
    (student_streams.streaming_dedupe_records, student_sql.DISTINCT_ROWS_SQL),
    (student_streams.streaming_grade_distribution, student_sql.STORED_GRADE_COUNTS_SQL),
    (request_stream.score_grade_requests_stream, request_sql.SCORE_REQUESTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, con, job, sql):
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize("job,sql", SLOW_CASES, ids=[c[0].__name__ for c in SLOW_CASES])
def test_written_and_streamed_results_match(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, folder), duck(folder), sql)
