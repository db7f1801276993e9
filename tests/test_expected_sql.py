"""Each job against an independent DuckDB statement of what it returns."""

import pytest

from vigil.plans import (coverage, dashboard, estimates, extensions, history, ingest, maintenance, rules_audit, runs,
                         signals, star)
from vigil.plans import expected_sql as R

from .conftest import assert_same_rows

PAIRS = [
    (star.stg_adverse_events, R.STAGED_REPORTS_SQL),
    (star.dim_devices, R.DEVICE_DIMENSION_SQL),
    (star.dim_manufacturers, R.MANUFACTURER_DIMENSION_SQL),
    (star.dim_event_types, R.EVENT_TYPE_DIMENSION_SQL),
    (star.fct_full_build, R.FACT_SQL),
    (star.problem_terms, R.PROBLEM_TERMS_SQL),
    (star.problem_term_categories, R.PROBLEM_TERM_CATEGORIES_SQL),
    (star.primary_problem_category, R.PRIMARY_PROBLEM_CATEGORY_SQL),
    (star.unmatched_problem_terms, R.UNMATCHED_PROBLEM_TERMS_SQL),
    (dashboard.overview_kpis, R.OVERVIEW_KPIS_SQL),
    (dashboard.event_trend, R.EVENT_TREND_SQL),
    (dashboard.event_trend_gap_filled, R.EVENT_TREND_GAP_FILLED_SQL),
    (dashboard.severity_breakdown, R.SEVERITY_BREAKDOWN_SQL),
    (dashboard.manufacturer_comparison, R.MANUFACTURER_COMPARISON_SQL),
    (dashboard.brand_distribution, R.BRAND_DISTRIBUTION_SQL),
    (dashboard.brand_severity_profile, R.BRAND_SEVERITY_PROFILE_SQL),
    (dashboard.top_product_problems, R.TOP_PRODUCT_PROBLEMS_SQL),
    (dashboard.top_patient_problems, R.TOP_PATIENT_PROBLEMS_SQL),
    (dashboard.failure_modes, R.FAILURE_MODES_SQL),
    (dashboard.patient_outcomes, R.PATIENT_OUTCOMES_SQL),
    (dashboard.failure_outcome_crosstab, R.FAILURE_OUTCOME_CROSSTAB_SQL),
    (dashboard.drilldown, R.DRILLDOWN_SQL),
    (dashboard.manufacturer_brand_list, R.MANUFACTURER_BRAND_LIST_SQL),
    (dashboard.manufacturer_flags, R.MANUFACTURER_FLAGS_SQL),
    (dashboard.manufacturer_severity_trend, R.MANUFACTURER_SEVERITY_TREND_SQL),
    (dashboard.weekly_signal_spikes, R.WEEKLY_SIGNAL_SPIKES_SQL),
    (dashboard.report_problem_arrays, R.REPORT_PROBLEM_ARRAYS_SQL),
    (dashboard.device_key_collisions, R.DEVICE_KEY_COLLISIONS_SQL),
    (ingest.source_file_parts, R.SOURCE_FILE_PARTS_SQL),
    (ingest.late_report_audit, R.LATE_REPORT_AUDIT_SQL),
    (ingest.duplicate_reports, R.DUPLICATE_REPORTS_SQL),
    (ingest.latest_report_version, R.LATEST_REPORT_VERSION_SQL),
    (ingest.raw_quarantine, R.RAW_QUARANTINE_SQL),
    (ingest.report_search, R.REPORT_SEARCH_SQL),
    (ingest.extract_windows, R.EXTRACT_WINDOWS_SQL),
    (ingest.reporting_lag_columns, R.REPORTING_LAG_COLUMNS_SQL),
    (ingest.raw_type_coercion, R.RAW_TYPE_COERCION_SQL),
    (ingest.manufacturer_alias_audit, R.MANUFACTURER_ALIAS_AUDIT_SQL),
    (ingest.brand_alias_audit, R.BRAND_ALIAS_AUDIT_SQL),
    (maintenance.report_set_compare, R.REPORT_SET_COMPARE_SQL),
    (maintenance.raw_freshness, R.RAW_FRESHNESS_SQL),
    (maintenance.fact_merge_columns, R.FACT_MERGE_COLUMNS_SQL),
    (maintenance.fact_delete_insert, R.FACT_DELETE_INSERT_SQL),
    (maintenance.fact_microbatch, R.FACT_MICROBATCH_SQL),
    (maintenance.schema_evolution_merge, R.SCHEMA_EVOLUTION_MERGE_SQL),
    (maintenance.incremental_vs_full_diff, R.INCREMENTAL_VS_FULL_DIFF_SQL),
    (maintenance.incremental_replay_log, R.INCREMENTAL_REPLAY_LOG_SQL),
    (maintenance.fct_incremental_upsert, R.FACT_SQL),
    (maintenance.clustered_fact_write, R.FACT_SQL),
    (history.report_history_timestamp, R.REPORT_HISTORY_TIMESTAMP_SQL),
    (history.report_history_check, R.REPORT_HISTORY_CHECK_SQL),
    (estimates.approx_top_problem_terms, R.APPROX_TOP_PROBLEM_TERMS_SQL),
    (ingest.load_audit, R.LOAD_AUDIT_SQL),
    (runs.weekly_run, R.WEEKLY_RUN_SQL),
    (runs.backfill_run, R.BACKFILL_RUN_SQL),
    (star.dim_dates, R.DIM_DATES_SQL),
    (extensions.sql_function_apply, R.SQL_FUNCTION_APPLY_SQL),
    (extensions.dataframe_model, R.DATAFRAME_MODEL_SQL),
    (maintenance.transform_star, R.TRANSFORM_STAR_SQL),
    (maintenance.run_quality_tests, R.RUN_QUALITY_TESTS_SQL),
    (rules_audit.unreachable_rules, R.UNREACHABLE_RULES_SQL),
    (history.report_history_deletes, R.REPORT_HISTORY_DELETES_SQL),
    (ingest.extract_weekly_reports, R.EXTRACT_WEEKLY_REPORTS_SQL),
    (coverage.report_completeness, R.REPORT_COMPLETENESS_SQL),
    (coverage.event_type_variants, R.EVENT_TYPE_VARIANTS_SQL),
    (coverage.weekly_signal_spikes_by_code, R.WEEKLY_SIGNAL_SPIKES_BY_CODE_SQL),
    (coverage.problem_term_trend, R.PROBLEM_TERM_TREND_SQL),
    (signals.manufacturer_response_lag, R.MANUFACTURER_RESPONSE_LAG_SQL),
    (signals.brand_problem_signals, R.BRAND_PROBLEM_SIGNALS_SQL),
    (signals.event_month_nowcast, R.EVENT_MONTH_NOWCAST_SQL),
    (signals.report_devices, R.REPORT_DEVICES_SQL),
    (coverage.staging_quality_thresholds, R.STAGING_QUALITY_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", [
    (star.stg_adverse_events, R.STAGED_REPORTS_SQL),
    (star.fct_full_build, R.FACT_SQL),
    (star.primary_problem_category, R.PRIMARY_PROBLEM_CATEGORY_SQL),
    (signals.brand_problem_signals, R.BRAND_PROBLEM_SIGNALS_SQL),
    (signals.event_month_nowcast, R.EVENT_MONTH_NOWCAST_SQL),
], ids=["staging", "fact", "primary", "signals", "nowcast"])
def test_odd_tables_match_expected_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
