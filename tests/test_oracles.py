"""Each job against DuckDB SQL that states the same result, at sf0.01 and at two partition counts."""

from __future__ import annotations

import pytest

from reviewlab.plans import cleaning, stats
from reviewlab.plans import ratings as rating_plans
from reviewlab.plans import recommend as rec_plans
from reviewlab.plans import text as text_plans
from tests.oracle import assert_same, duck

CASES = {
    "dedupe_reviews": (cleaning.dedupe_reviews, cleaning.DEDUPE_REVIEWS_SQL),
    "normalize_reviews": (cleaning.normalize_reviews, cleaning.NORMALIZE_REVIEWS_SQL),
    "helpful_ratio": (cleaning.helpful_ratio, cleaning.HELPFUL_RATIO_SQL),
    "text_lengths": (cleaning.text_lengths, cleaning.TEXT_LENGTHS_SQL),
    "category_levels": (cleaning.category_levels, cleaning.CATEGORY_LEVELS_SQL),
    "review_age": (cleaning.review_age, cleaning.REVIEW_AGE_SQL),
    "keyword_labels": (cleaning.keyword_labels, cleaning.KEYWORD_LABELS_SQL),
    "drop_placeholder": (cleaning.drop_placeholder, cleaning.DROP_PLACEHOLDER_SQL),
    "select_reviews": (cleaning.select_reviews, cleaning.SELECT_REVIEWS_SQL),
    "head_rows": (cleaning.head_rows, cleaning.HEAD_ROWS_SQL),
    "stack_tagged": (cleaning.stack_tagged, cleaning.STACK_TAGGED_SQL),
    "read_unlabelled_reviews": (cleaning.read_unlabelled_reviews, cleaning.READ_UNLABELLED_REVIEWS_SQL),
    "read_query_pairs": (cleaning.read_query_pairs, cleaning.READ_QUERY_PAIRS_SQL),
    "combine_text": (cleaning.combine_text, cleaning.COMBINE_TEXT_SQL),
    "read_tweets": (cleaning.read_tweets, cleaning.READ_TWEETS_SQL),
    "collapse_sentiment": (cleaning.collapse_sentiment, cleaning.COLLAPSE_SENTIMENT_SQL),
    "encode_labels": (cleaning.encode_labels, cleaning.ENCODE_LABELS_SQL),
    "item_stats": (stats.item_stats, stats.ITEM_STATS_SQL),
    "user_activity": (stats.user_activity, stats.USER_ACTIVITY_SQL),
    "dataset_summary": (stats.dataset_summary, stats.DATASET_SUMMARY_SQL),
    "field_cardinalities": (stats.field_cardinalities, stats.FIELD_CARDINALITIES_SQL),
    "class_distribution": (stats.class_distribution, stats.CLASS_DISTRIBUTION_SQL),
    "interaction_matrix": (stats.interaction_matrix, stats.INTERACTION_MATRIX_SQL),
    "normalize_interactions": (stats.normalize_interactions, stats.NORMALIZE_INTERACTIONS_SQL),
    "interaction_histories": (stats.interaction_histories, stats.INTERACTION_HISTORIES_SQL),
    "interaction_history_pages": (stats.interaction_history_pages, stats.INTERACTION_HISTORY_PAGES_SQL),
    "item_percentiles": (stats.item_percentiles, stats.ITEM_PERCENTILES_SQL),
    "popularity_deciles": (stats.popularity_deciles, stats.POPULARITY_DECILES_SQL),
    "recency_rank": (stats.recency_rank, stats.RECENCY_RANK_SQL),
    "most_helpful_review": (stats.most_helpful_review, stats.MOST_HELPFUL_REVIEW_SQL),
    "top_rated_per_user": (stats.top_rated_per_user, stats.TOP_RATED_PER_USER_SQL),
    "factorize": (stats.factorize, stats.FACTORIZE_SQL),
    "sample_users": (stats.sample_users, stats.SAMPLE_USERS_SQL),
    "holdout_split": (stats.holdout_split, stats.HOLDOUT_SPLIT_SQL),
    "holdout_split_shuffled": (stats.holdout_split_shuffled, stats.SHUFFLED_HOLDOUT_SQL),
    "leave_last_out": (stats.leave_last_out, stats.LEAVE_LAST_OUT_SQL),
    "temporal_split": (stats.temporal_split, stats.TEMPORAL_SPLIT_SQL),
    "temporal_split_three": (stats.temporal_split_three, stats.TEMPORAL_SPLIT_THREE_SQL),
    "oversample_classes": (stats.oversample_classes, stats.OVERSAMPLE_CLASSES_SQL),
    "cap_classes": (stats.cap_classes, stats.CAP_CLASSES_SQL),
    "balance_to_smallest": (stats.balance_to_smallest, stats.BALANCE_TO_SMALLEST_SQL),
    "rebalance_training_set": (stats.rebalance_training_set, stats.REBALANCE_TRAINING_SET_SQL),
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf01, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), con, sql)


RATING_CASES = {
    "item_mean_model": (rating_plans.item_mean_model, rating_plans.ITEM_MEAN_MODEL_SQL),
    "regression_metrics": (rating_plans.regression_metrics, rating_plans.REGRESSION_METRICS_SQL),
    "bias_model": (rating_plans.bias_model, rating_plans.BIAS_MODEL_SQL),
    "regularized_baseline": (rating_plans.regularized_baseline, rating_plans.REGULARIZED_BASELINE_SQL),
    "resume_baseline_training": (rating_plans.resume_baseline_training, rating_plans.RESUME_BASELINE_TRAINING_SQL),
    "grid_search": (rating_plans.grid_search, rating_plans.GRID_SEARCH_SQL),
    "backoff_predictions": (rating_plans.backoff_predictions, rating_plans.BACKOFF_PREDICTIONS_SQL),
    "score_pairs_from_snapshot": (rating_plans.score_pairs_from_snapshot, rating_plans.SCORE_PAIRS_FROM_SNAPSHOT_SQL),
    "cold_user_override": (rating_plans.cold_user_override, rating_plans.COLD_USER_OVERRIDE_SQL),
    "average_checkpoints": (rating_plans.average_checkpoints, rating_plans.AVERAGE_CHECKPOINTS_SQL),
    "rating_ecdf": (rating_plans.rating_ecdf, rating_plans.RATING_ECDF_SQL),
}


@pytest.mark.parametrize("name", sorted(RATING_CASES))
def test_rating_jobs_match_sql(spark, sf01, con, name):
    job, sql = RATING_CASES[name]
    assert_same(job(spark, sf01), con, sql)


RECOMMEND_CASES = {
    "popularity_recommender": (rec_plans.popularity_recommender, rec_plans.POPULARITY_RECOMMENDER_SQL),
    "item_cosine": (rec_plans.item_cosine, rec_plans.ITEM_COSINE_SQL),
    "item_pearson": (rec_plans.item_pearson, rec_plans.ITEM_PEARSON_SQL),
    "recommend_items": (rec_plans.recommend_items, rec_plans.RECOMMEND_ITEMS_SQL),
    "purchase_by_best_match": (rec_plans.purchase_by_best_match, rec_plans.PURCHASE_BY_BEST_MATCH_SQL),
    "purchase_by_percentile": (rec_plans.purchase_by_percentile, rec_plans.PURCHASE_BY_PERCENTILE_SQL),
    "purchase_by_rating": (rec_plans.purchase_by_rating, rec_plans.PURCHASE_BY_RATING_SQL),
    "purchase_by_volume": (rec_plans.purchase_by_volume, rec_plans.PURCHASE_BY_VOLUME_SQL),
    "known_pairs": (rec_plans.known_pairs, rec_plans.KNOWN_PAIRS_SQL),
    "attach_codes": (rec_plans.attach_codes, rec_plans.ATTACH_CODES_SQL),
    "backfill_codes": (rec_plans.backfill_codes, rec_plans.BACKFILL_CODES_SQL),
    "attach_predictions": (rec_plans.attach_predictions, rec_plans.ATTACH_PREDICTIONS_SQL),
    "task_view": (rec_plans.task_view, rec_plans.TASK_VIEW_SQL),
    "one_hot_features": (rec_plans.one_hot_features, rec_plans.ONE_HOT_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(RECOMMEND_CASES))
def test_recommend_jobs_match_sql(spark, sf01, con, name):
    job, sql = RECOMMEND_CASES[name]
    assert_same(job(spark, sf01), con, sql)


TEXT_CASES = {
    "tokenize": (text_plans.tokenize, text_plans.TOKENIZE_SQL),
    "remove_stopwords": (text_plans.remove_stopwords, text_plans.REMOVE_STOPWORDS_SQL),
    "build_vocabulary": (text_plans.build_vocabulary, text_plans.BUILD_VOCABULARY_SQL),
    "tfidf": (text_plans.tfidf, text_plans.TFIDF_SQL),
    "term_id_sets": (text_plans.term_id_sets, text_plans.TERM_ID_SETS_SQL),
    "encode_tokens": (text_plans.encode_tokens, text_plans.ENCODE_TOKENS_SQL),
    "pad_sequences": (text_plans.pad_sequences, text_plans.PAD_SEQUENCES_SQL),
    "sequence_length_stats": (text_plans.sequence_length_stats, text_plans.SEQUENCE_LENGTH_STATS_SQL),
    "verbalize_metadata": (text_plans.verbalize_metadata, text_plans.VERBALIZE_METADATA_SQL),
}


@pytest.mark.parametrize("name", sorted(TEXT_CASES))
def test_text_jobs_match_sql(spark, sf01, con, name):
    job, sql = TEXT_CASES[name]
    assert_same(job(spark, sf01), con, sql)
