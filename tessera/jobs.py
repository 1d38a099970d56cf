"""Registry of the named jobs, for the command-line runner and for schedulers.

Each job takes a Spark session and the folder holding the input tables and returns a
DataFrame; see the job's docstring for what it computes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import articles
from tessera.plans import audiences
from tessera.plans import books
from tessera.plans import feed
from tessera.plans import members
from tessera.plans import movies
from tessera.plans import ratings
from tessera.plans import recommend
from tessera.plans import samples
from tessera.plans import squads
from tessera.plans import ticks
from tessera.streaming import arrivals
from tessera.streaming import feed as feed_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    "book_json_load": books.book_json_load,
    "books_by_classify": books.books_by_classify,
    "books_per_library": books.books_per_library,
    "library_price_totals": books.library_price_totals,
    "classify_totals_json_export": books.classify_totals_json_export,
    "book_row_json": books.book_row_json,
    "book_price_changes": books.book_price_changes,
    "library_collection_gaps": books.library_collection_gaps,
    "doubled_ages": members.doubled_ages,
    "even_ages": members.even_ages,
    "member_count": members.member_count,
    "member_head": members.member_head,
    "member_top_rows": members.member_top_rows,
    "member_value_counts": members.member_value_counts,
    "member_rating_totals": members.member_rating_totals,
    "member_zip_regions": members.member_zip_regions,
    "rating_histogram": ratings.rating_histogram,
    "ratings_per_month": ratings.ratings_per_month,
    "member_retention_cohorts": ratings.member_retention_cohorts,
    "ratings_global_mean": ratings.ratings_global_mean,
    "ratings_profile": ratings.ratings_profile,
    "ratings_bucket_split": ratings.ratings_bucket_split,
    "ratings_random_split": ratings.ratings_random_split,
    "user_activity_profile": ratings.user_activity_profile,
    "cold_start_coverage": ratings.cold_start_coverage,
    "item_mean_baseline_rmse": ratings.item_mean_baseline_rmse,
    "rating_demographics": ratings.rating_demographics,
    "user_activity_quantiles_approx": ratings.user_activity_quantiles_approx,
    "heavy_hitter_movies_approx": ratings.heavy_hitter_movies_approx,
    "movie_distinct_raters_approx": ratings.movie_distinct_raters_approx,
    "movie_rating_stats": movies.movie_rating_stats,
    "top_rated_movies": movies.top_rated_movies,
    "genre_rating_stats": movies.genre_rating_stats,
    "user_top_genres": movies.user_top_genres,
    "rated_movie_details": movies.rated_movie_details,
    "unseen_movie_candidates": movies.unseen_movie_candidates,
    "starter_movie_lists": movies.starter_movie_lists,
    "similar_movies": movies.similar_movies,
    "feed_offset_coverage": feed.feed_offset_coverage,
    "rating_lines_strict_load": feed.rating_lines_strict_load,
    "rating_feed_quarantine": feed.rating_feed_quarantine,
    "ratings_union_feed": feed.ratings_union_feed,
    "ratings_latest_upsert": feed.ratings_latest_upsert,
    "feed_replay_from_offsets": feed.feed_replay_from_offsets,
    "feed_event_lag_daily": feed.feed_event_lag_daily,
    "feed_audit_lines": feed_streams.feed_audit_lines,
    "feed_rating_stream_ingest": feed_streams.feed_rating_stream_ingest,
    "movie_daily_counts_stream": feed_streams.movie_daily_counts_stream,
    "feed_rating_error_stream": feed_streams.feed_rating_error_stream,
    "rating_sessions_stream": arrivals.rating_sessions_stream,
    "legacy_topic_overlap_stream": arrivals.legacy_topic_overlap_stream,
    "als_holdout_rmse": recommend.als_holdout_rmse,
    "als_tuning_grid": recommend.als_tuning_grid,
    "als_test_report": recommend.als_test_report,
    "personal_top10": recommend.personal_top10,
    "recommend_all_users_top10": recommend.recommend_all_users_top10,
    "prediction_error_by_star": recommend.prediction_error_by_star,
    "recommendation_hit_rate": recommend.recommendation_hit_rate,
    "newcomer_top10": recommend.newcomer_top10,
    "rating_report_subtotals": audiences.rating_report_subtotals,
    "ratings_with_members": audiences.ratings_with_members,
    "movie_audience_growth": audiences.movie_audience_growth,
    "member_activity_forecast": audiences.member_activity_forecast,
    "tick_line_quality": ticks.tick_line_quality,
    "tick_cells_export": ticks.tick_cells_export,
    "tick_row_key_collisions": ticks.tick_row_key_collisions,
    "tick_daily_volume": ticks.tick_daily_volume,
    "tick_minute_bars": ticks.tick_minute_bars,
    "stock_daily_returns": ticks.stock_daily_returns,
    "quotes_with_leader_price": ticks.quotes_with_leader_price,
    "article_label_encoding": articles.article_label_encoding,
    "article_tsv_lines": articles.article_tsv_lines,
    "article_tokens": articles.article_tokens,
    "article_words": articles.article_words,
    "article_term_frequencies": articles.article_term_frequencies,
    "topic_article_counts": articles.topic_article_counts,
    "topic_keywords": articles.topic_keywords,
    "article_latent_topics": articles.article_latent_topics,
    "text_topic_classifier": articles.text_topic_classifier,
    "sample_label_index": samples.sample_label_index,
    "sample_feature_categories": samples.sample_feature_categories,
    "decision_tree_accuracy": samples.decision_tree_accuracy,
    "random_forest_accuracy": samples.random_forest_accuracy,
    "tree_forest_comparison": samples.tree_forest_comparison,
    "svm_pca_accuracy": samples.svm_pca_accuracy,
    "naive_bayes_accuracy": samples.naive_bayes_accuracy,
    "samples_standardized": samples.samples_standardized,
    "samples_pca": samples.samples_pca,
    "samples_libsvm_text": samples.samples_libsvm_text,
    "samples_vector_csv_export": samples.samples_vector_csv_export,
    "squad_kmeans_centres": squads.squad_kmeans_centres,
    "squad_kmeans_cost": squads.squad_kmeans_cost,
    "squad_cluster_assignment": squads.squad_cluster_assignment,
    "squad_kmeans_cost_by_k": squads.squad_kmeans_cost_by_k,
}


def run(spark: SparkSession, name: str, root: str, **options) -> DataFrame:
    """Run the job ``name`` over the tables in ``root``."""
    try:
        job = JOBS[name]
    except KeyError:
        raise KeyError(f"unknown job {name!r}; known jobs: {', '.join(sorted(JOBS))}") from None
    return job(spark, root, **options)
