"""Every query whose result SQL can state gives that result, on ordinary and on odd tables."""

from functools import partial

import pytest

from propenso.queries import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    lifecycle,
    lifecycle_sql,
    profiles,
    profiles_sql,
    scorer_log,
    scorer_log_sql,
    scoring,
    scoring_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    training,
    training_sql,
)
from propenso.runtime import run_concurrently
from tests.support.compare import assert_matches_sql
from tests.support.faults import lose_executor_data

REFERENCE_SQL_BY_QUERY = {
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.transform_customers: features_sql.TRANSFORMED_CUSTOMERS,
    features.transform_accounts: features_sql.TRANSFORMED_ACCOUNTS,
    features.transform_fit_apply: features_sql.CUSTOMERS_FITTED_ON_ESTABLISHED,
    features.transform_table: features_sql.BINNED_ACCOUNTS,
    features.transaction_quarter_flags: features_sql.FLAGGED_TRANSACTIONS,
    features.impute_median: features_sql.FILLED_AMOUNTS,
    features.impute_categorical: features_sql.FILLED_CODES,
    features.impute_literal: features_sql.ACCOUNTS_FILLED_WITH_ZERO,
    features.bin_equal_width: features_sql.BINNED_AMOUNTS,
    features.one_hot: features_sql.PERSONAL_FLAGS,
    features.label_recode: features_sql.RECODED_STATES,
    features.scale_min_max: features_sql.SCALED_INPUTS,
    features.customer_account_transactions: features_sql.DETAIL_ROWS,
    features.account_activity: features_sql.ACCOUNT_ACTIVITY,
    features.features_incremental_refresh: features_sql.FEATURES_AFTER_ALL_LOADS,
    features.features_year_end_backfill: features_sql.YEAR_END_FEATURES,
    features.feature_table_upsert: features_sql.MERGED_FEATURES,
    exploration.explore_raw: exploration_sql.RAW_STATISTICS,
    exploration.raw_histograms: exploration_sql.RAW_HISTOGRAMS,
    exploration.raw_frequencies: exploration_sql.RAW_FREQUENCIES,
    exploration.raw_integrity_report: exploration_sql.INTEGRITY_REPORT,
    splits.split_views: splits_sql.TRAIN_AND_TEST_ROWS,
    splits.count_view_rows: splits_sql.VIEW_SIZES,
    splits.split_counts: splits_sql.MEMBERSHIP_COUNTS,
    splits.split_balance: splits_sql.SPLIT_BALANCE,
    training.target_leakage_screen: training_sql.LEAKAGE_SCREEN,
    training.weight_of_evidence: training_sql.WEIGHTS_OF_EVIDENCE,
    scoring.score: scoring_sql.STORED_PREDICTIONS,
    scoring.logistic_score: scoring_sql.PREDICTIONS,
    scoring.logistic_score_labelled: scoring_sql.LABELLED_PREDICTIONS,
    scoring.model_by_version: scoring_sql.PREDICTIONS_OF_FIRST_MODEL,
    scoring.score_from_raw: scoring_sql.PREDICTIONS_FROM_RAW,
    scoring.unscored_rows: scoring_sql.UNSCORED_CUSTOMERS,
    scoring.prediction_reasons: scoring_sql.TOP_REASON_CODES,
    scoring.top_prospects: scoring_sql.TOP_PROSPECTS,
    scoring.propensity_ranking: scoring_sql.PROPENSITY_RANKS,
    evaluation.evaluate: evaluation_sql.TEST_METRICS,
    evaluation.evaluate_linear_versions: evaluation_sql.METRICS_BY_VERSION,
    evaluation.metrics_by_state: evaluation_sql.METRICS_BY_STATE,
    evaluation.threshold_table: evaluation_sql.OUTCOMES_BY_THRESHOLD,
    evaluation.lift_deciles: evaluation_sql.LIFT_BY_DECILE,
    evaluation.prospect_backtest: evaluation_sql.OPENINGS_BY_DECILE,
    scorer_log.score_payload_extract: scorer_log_sql.VALID_PREDICTIONS,
    scorer_log.filter_valid_class: scorer_log_sql.ROWS_WITH_VALID_CLASS,
    scorer_log.json_extract: scorer_log_sql.EXTRACTED_FIELDS,
    scorer_log.score_payload_rejects: scorer_log_sql.OUTCOME_COUNTS,
    scorer_log.confusion_matrix: scorer_log_sql.CONFUSION_MATRICES,
    scorer_log.sink_metrics_json: scorer_log_sql.PUBLISHED_METRICS,
    scorer_log.metrics_report: scorer_log_sql.METRICS_REPORT,
    scorer_log.metric_accuracy: scorer_log_sql.ACCURACY,
    scorer_log.metric_recall: scorer_log_sql.RECALL,
    scorer_log.metric_precision: scorer_log_sql.PRECISION,
    scorer_log.metric_f1: scorer_log_sql.F1_SCORE,
    scorer_log.threshold_curve: scorer_log_sql.THRESHOLD_CURVES,
    scorer_log.roc_auc: scorer_log_sql.CLASS_SEPARATION,
    scorer_log.best_thresholds: scorer_log_sql.BEST_THRESHOLDS,
    scorer_log.calibration_table: scorer_log_sql.CALIBRATION_BANDS,
    profiles.profile_statistics: profiles_sql.TRAINING_STATISTICS,
    profiles.profile_nulls: profiles_sql.NULL_COUNTS,
    profiles.profile_location: profiles_sql.LOCATION,
    profiles.profile_dispersion: profiles_sql.DISPERSION,
    profiles.profile_shape: profiles_sql.SKEWNESS_AND_KURTOSIS,
    profiles.profile_histograms: profiles_sql.TRAINING_HISTOGRAMS,
    profiles.histogram_edges: profiles_sql.TRAINING_BINS,
    profiles.histogram_counts: profiles_sql.TEST_HISTOGRAMS,
    profiles.profile_frequency: profiles_sql.CATEGORY_FREQUENCIES,
    profiles.profile_categories: profiles_sql.LABELLED_CATEGORIES,
    profiles.profile_scoring: profiles_sql.SCORING_PROFILE,
    profiles.feature_drift: profiles_sql.MONTHLY_DRIFT,
    profiles.population_shift: profiles_sql.POPULATION_SHIFT,
    profiles.prediction_drift: profiles_sql.MONTHLY_PREDICTION_DRIFT,
    streams.stream_transaction_ingest: streams_sql.LANDED_TRANSACTIONS,
    streams.stream_customer_activity: features_sql.ACTIVE_CUSTOMERS,
    streams.stream_score_upsert: streams_sql.LATEST_PREDICTIONS,
    streams.stream_daily_metrics: streams_sql.DAILY_QUALITY,
    streams.stream_scoring_profile: profiles_sql.MONTHLY_PROFILES,
    evaluation.opening_backtest: evaluation_sql.NOTICES_BY_DECILE,
    lifecycle.publish_tables: lifecycle_sql.PUBLISHED_RELEASES,
    tables.scan_table: tables_sql.CUSTOMERS,
    tables.scan_query: tables_sql.CARD_ACCOUNTS,
    tables.sink_replace: tables_sql.OWNED_ACCOUNTS,
    tables.sink_create_as: tables_sql.LABELS,
    tables.sink_temporary: scoring_sql.PREDICTIONS,
    tables.view_replace: tables_sql.TEST_VIEW,
    tables.project_select: tables_sql.MODEL_COLUMNS,
    tables.project_assign: tables_sql.ACCOUNTS_WITH_BALANCE,
    tables.project_rename: tables_sql.RENAMED_ATTRIBUTES,
    tables.filter_not_null: tables_sql.LABELLED_ROWS,
    tables.filter_equals: tables_sql.TRAINING_KEYS,
    tables.scalar_add: tables_sql.AMOUNTS,
    tables.date_month: tables_sql.MONTHS,
    tables.quarter_flags: tables_sql.QUARTER_FLAGS,
    tables.conditional_measure: tables_sql.BALANCES_BY_TYPE,
    tables.scalar_cast: tables_sql.TRUNCATED_INCOMES,
    tables.join_left_prefixed: tables_sql.CUSTOMERS_WITH_ACCOUNTS,
    tables.join_left_chain: tables_sql.DETAIL_KEYS,
    tables.join_split_members: tables_sql.TRAINING_VIEW,
    tables.join_scored_rows: tables_sql.CUSTOMERS_WITH_VALID_PREDICTIONS,
    tables.group_aggregate: tables_sql.ACCOUNTS_BY_OWNER,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_its_sql(spark, query, regular, awkward, hollow, empty):
    def check(folder):
        # These queries read a view by a name that is the same for every folder.
        by_name = query in (splits.split_views, tables.view_replace)
        result = query(spark.newSession() if by_name else spark, folder)
        assert_matches_sql(result, folder, REFERENCE_SQL_BY_QUERY[query])

    run_concurrently(
        spark, *(partial(check, folder) for folder in (regular, awkward, hollow, empty))
    )


@pytest.mark.parametrize(
    "query",
    [scoring.propensity_ranking, scorer_log.threshold_curve, tables.sink_temporary],
)
def test_results_built_in_steps_outlive_the_executors(
    spark, query, awkward, like_a_cluster
):
    result = query(spark, awkward)
    result.collect()
    lose_executor_data(spark)
    assert_matches_sql(result, awkward, REFERENCE_SQL_BY_QUERY[query])
