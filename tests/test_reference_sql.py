"""Every operator with reference SQL returns exactly the SQL's rows on the
stored sf0.01 tables."""

from __future__ import annotations

import pytest

from clickwise import jobs
from clickwise.operators import events_sql, ratings_sql
from tests.oracle import compare, duck

CASES = {
    "json_event_decode": events_sql.JSON_EVENT_DECODE,
    "event_time_parse": events_sql.EVENT_TIME_PARSE,
    "invalid_message_quarantine": events_sql.INVALID_MESSAGE_QUARANTINE,
    "interaction_projection": events_sql.INTERACTION_PROJECTION,
    "reject_reason_counts": events_sql.REJECT_REASON_COUNTS,
    "sliding_event_counts": events_sql.SLIDING_EVENT_COUNTS,
    "per_user_watermark": events_sql.PER_USER_WATERMARK,
    "per_user_late_events": events_sql.PER_USER_LATE_EVENTS,
    "late_event_summary": events_sql.LATE_EVENT_SUMMARY,
    "trailing_event_counts": events_sql.TRAILING_EVENT_COUNTS,
    "interaction_parquet_scan": ratings_sql.INTERACTION_PARQUET_SCAN,
    "interaction_clean": ratings_sql.INTERACTION_CLEAN,
    "event_weight": ratings_sql.EVENT_WEIGHT,
    "positive_flag": ratings_sql.POSITIVE_FLAG,
    "weighted_event_filter": ratings_sql.WEIGHTED_EVENT_FILTER,
    "pair_ratings": ratings_sql.PAIR_RATINGS,
    "user_pair_counts": ratings_sql.USER_PAIR_COUNTS,
    "item_pair_counts": ratings_sql.ITEM_PAIR_COUNTS,
    "dataset_stats": ratings_sql.DATASET_STATS,
    "holdout_eligibility": ratings_sql.HOLDOUT_ELIGIBILITY,
    "latest_positive_pairs": ratings_sql.LATEST_POSITIVE_PAIRS,
    "one_holdout_per_item": ratings_sql.ONE_HOLDOUT_PER_ITEM,
    "holdout_labels": ratings_sql.HOLDOUT_LABELS,
    "split_assignment": ratings_sql.SPLIT_ASSIGNMENT,
    "split_stats": ratings_sql.SPLIT_STATS,
    "relevant_items": ratings_sql.RELEVANT_ITEMS,
    "vocabulary_check": ratings_sql.VOCABULARY_CHECK,
    "merge_ratings": ratings_sql.MERGE_RATINGS,
    "supplied_split_vocabulary_check": ratings_sql.SUPPLIED_SPLIT_VOCABULARY_CHECK,
    "supplied_split_merge": ratings_sql.SUPPLIED_SPLIT_MERGE,
    "restrict_to_test_users": ratings_sql.RESTRICT_TO_TEST_USERS,
    "exclude_seen_items": ratings_sql.EXCLUDE_SEEN_ITEMS,
    "top_k_recommendations": ratings_sql.TOP_K_RECOMMENDATIONS,
    "recommendation_lists": ratings_sql.RECOMMENDATION_LISTS,
    "unseen_top_k_for_test_users": ratings_sql.UNSEEN_TOP_K_FOR_TEST_USERS,
    "unseen_top_k_all_users": ratings_sql.UNSEEN_TOP_K_ALL_USERS,
    "recommendation_hits": ratings_sql.RECOMMENDATION_HITS,
    "precision_at_k": ratings_sql.PRECISION_AT_K,
    "recall_at_k": ratings_sql.RECALL_AT_K,
    "map_at_k": ratings_sql.MAP_AT_K,
    "ndcg_at_k": ratings_sql.NDCG_AT_K,
    "ranking_metrics_report": ratings_sql.RANKING_METRICS_REPORT,
    "rating_rmse": ratings_sql.RATING_RMSE,
    "holdout_score_rmse": ratings_sql.HOLDOUT_SCORE_RMSE,
    "mean_rating_baseline_metrics": ratings_sql.MEAN_RATING_BASELINE_METRICS,
    "session_funnel": events_sql.SESSION_FUNNEL,
    "deduplicated_ratings": ratings_sql.DEDUPLICATED_RATINGS,
    "similar_items": ratings_sql.SIMILAR_ITEMS,
    "recommendation_outcomes": ratings_sql.RECOMMENDATION_OUTCOMES,
    "incremental_ratings": ratings_sql.INCREMENTAL_RATINGS,
    "window_feature_corrections": events_sql.WINDOW_FEATURE_CORRECTIONS,
    "point_in_time_features": events_sql.POINT_IN_TIME_FEATURES,
    "feature_backfill": events_sql.SLIDING_EVENT_COUNTS,
    "interaction_capture_stream": events_sql.INTERACTION_PROJECTION,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    compare(getattr(jobs, name)(spark, sf001), con, CASES[name])
