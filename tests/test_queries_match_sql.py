"""Compare every query that has a SQL equivalent against DuckDB on the sample tables."""

import pytest

from demandflow.queries import (
    channels,
    channels_sql,
    errors,
    errors_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    pushes,
    pushes_sql,
    raw,
    raw_sql,
    searches,
    searches_sql,
)
from tests.support import assert_same_rows, duckdb_over

CASES = [
    (features.demand_features, features_sql.FEATURE_MATRIX),
    (features.training_export, features_sql.EXPORTED_LINES),
    (features.melt, features_sql.LONG_SALES),
    (features.calendar_left_join, features_sql.DATED_SALES),
    (features.price_left_join, features_sql.PRICED_SALES),
    (features.lag_features, features_sql.LAGGED_SALES),
    (features.category_index_fit, features_sql.CATEGORY_DICTIONARIES),
    (features.encode_keep_unknown, features_sql.ARRIVAL_CODES),
    (features.train_only_encoding, features_sql.TRAIN_ONLY_CODES),
    (features.row_limit, features_sql.FIRST_JOINED_ROWS),
    (features.keyed_split, features_sql.KEYED_CHANNELS),
    (features.next_day_features, features_sql.NEXT_DAY_FEATURES),
    (features.sql_over_views, features_sql.WEEKLY_REVENUE),
    (features.source_validation, features_sql.SOURCE_VIOLATIONS),
    (features.price_fill_gaps, features_sql.PRICE_GAPS),
    (raw.scan_exclude_globs, raw_sql.FILE_LISTING),
    (raw.raw_catalog_crawl, raw_sql.CATALOG_COLUMNS),
    (raw.catalog_recrawl_merge, raw_sql.CATALOG_CHANGES),
    (raw.catalog_scan, raw_sql.DELIVERED_CALENDAR),
    (raw.schema_evolution_read, raw_sql.PRICE_LINES),
    (raw.wide_csv_ingest, raw_sql.REPORTED_SALES),
    (raw.raw_line_quarantine, raw_sql.MALFORMED_LINES),
    (raw.incremental_ingest, raw_sql.LANDED_PRICES),
    (raw.price_file_upsert, raw_sql.MERGED_PRICES),
    (feed.sales_upsert, feed_sql.MERGED_HISTORY),
    (feed.lag_refresh, feed_sql.CHANGED_LAGS),
    (feed.wide_day_append, feed_sql.APPENDED_DAYS),
    (feed.category_code_shift, feed_sql.ENCODING_DRIFT),
    (feed.stream_enrich_arrivals, feed_sql.ENRICHED_ARRIVALS),
    (feed.stream_lag_features, feed_sql.NEW_DAY_LAGS),
    (feed.stream_feed_completeness, feed_sql.FEED_COMPLETENESS),
    (channels.training_channel_scan, channels_sql.PARSED_LINES),
    (channels.single_file_export, channels_sql.SINGLE_FILES),
    (channels.channel_overlap, channels_sql.VALIDATION_OVERLAP),
    (channels.serving_feature_skew, channels_sql.FEATURE_SKEW),
    (errors.mae, errors_sql.CHANNEL_ERRORS),
    (errors.approval_gate, errors_sql.GATE_DECISIONS),
    (errors.worst_series, errors_sql.WORST_SERIES),
    (errors.mae_by_hierarchy, errors_sql.HIERARCHY_ERRORS),
    (errors.paired_trial_comparison, errors_sql.PAIRWISE_COMPARISON),
    (errors.lag_baseline_mae, errors_sql.NAIVE_ERRORS),
    (errors.stream_mae, errors_sql.WEEKLY_ERRORS),
    (searches.objective_metric_extract, searches_sql.OBJECTIVES),
    (searches.best_trial, searches_sql.BEST_TRIALS),
    (searches.hyperparameter_effects, searches_sql.HYPERPARAMETER_EFFECTS),
    (searches.run_stamp, searches_sql.LAUNCH_RECORDS),
    (searches.search_limit_audit, searches_sql.LIMIT_VIOLATIONS),
    (searches.search_next_step, searches_sql.NEXT_ACTIONS),
    (searches.promote_best_models, searches_sql.PROMOTION_OUTCOMES),
    (searches.registry_merge, searches_sql.MERGED_REGISTRY),
    (searches.manual_approval, searches_sql.MANUAL_DECISIONS),
    (searches.champion_challenger, searches_sql.CHAMPION_CHALLENGER),
    (searches.serving_model_as_of, searches_sql.SERVING_MODELS),
    (searches.stream_promotion, searches_sql.SEARCH_DECISIONS),
    (pushes.push_parse_json, pushes_sql.EVENT_SIZES),
    (pushes.push_modified_paths, pushes_sql.MODIFIED_PATHS),
    (pushes.push_route_targets, pushes_sql.DISTINCT_TARGETS),
    (pushes.push_dispatch, pushes_sql.REPLIES),
    (pushes.stream_push_routing, pushes_sql.PATH_TARGETS),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        duckdb_over(data_dir).sql(sql).to_arrow_table(),
    )
