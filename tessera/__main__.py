"""Run one job from the command line.

    python -m tessera JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

``TABLES_DIR`` holds one ``<table>.parquet`` per table.  With ``--out`` the
result is written as Parquet; otherwise its first rows are printed.
``python -m tessera --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from tessera.plans import als, classify, events, patterns, quotes, recommend, reviews, text, viewlog, weblog
from tessera.session import build_session
from tessera.streaming import windows

JOBS = {
    "weblog_type_share": weblog.type_share_job, "weblog_section_count": weblog.section_count_job,
    "weblog_subtype_share": weblog.subtype_share_job, "weblog_query_url_share": weblog.query_url_share_job,
    "weblog_title_share": weblog.title_share_job, "weblog_non_html_types": weblog.non_html_types_job,
    "weblog_click_histogram": weblog.click_histogram_job, "weblog_single_visit_types": weblog.single_visit_types_job,
    "weblog_single_visit_urls": weblog.single_visit_urls_job, "weblog_top_html": weblog.top_html_job,
    "weblog_pagination_counts": weblog.pagination_counts_job,
    "weblog_canonical_page_hits": weblog.canonical_page_hits_job,
    "weblog_daily_type_trend": weblog.daily_type_trend_job,
    "weblog_approx_distinct_users": weblog.approx_distinct_users_job,
    "weblog_user_hits_quantiles": weblog.user_hits_quantiles_job, "weblog_distinct_rows": weblog.distinct_rows_job,
    "weblog_export_csv": weblog.export_csv_job, "weblog_parity_layout": weblog.parity_layout_job,
    "weblog_load_table": weblog.load_table_job, "weblog_source_codes": weblog.source_codes_job,
    "weblog_hits_by_daypart": weblog.hits_by_daypart_job,
    "reviews_profile": reviews.profile_job, "reviews_histogram": reviews.histogram_job,
    "reviews_top_users": reviews.top_users_job, "reviews_top_meals": reviews.top_meals_job,
    "reviews_per_day": reviews.per_day_job, "reviews_duplicate_keys": reviews.duplicate_keys_job,
    "reviews_duplicate_rows": reviews.duplicate_rows_job, "reviews_keep_latest": reviews.keep_latest_job,
    "user_dictionary": reviews.user_dictionary_job, "meal_dictionary": reviews.meal_dictionary_job,
    "reviews_encode": reviews.encode_job, "reviews_time_split": reviews.time_split_job,
    "reviews_time_split_disjoint": reviews.time_split_disjoint_job,
    "test_minus_validation": reviews.test_minus_validation_job,
    "returning_reviewers": reviews.returning_reviewers_job, "user_meal_lists": reviews.meal_lists_job,
    "reviews_with_menu": reviews.with_menu_job, "menu_unreviewed": reviews.unreviewed_job,
    "unknown_meal_reviews": reviews.unknown_meals_job, "menu_review_coverage": reviews.review_coverage_job,
    "item_similarity": recommend.item_similarity_job, "user_similarity": recommend.user_similarity_job,
    "item_based_lists": recommend.item_based_lists_job, "user_based_lists": recommend.user_based_lists_job,
    "item_based_lists_distinct": recommend.item_based_lists_distinct_job,
    "serve_item_based_strict": recommend.serve_item_based_strict_job,
    "item_based_evaluate": recommend.item_based_evaluate_job, "user_based_evaluate": recommend.user_based_evaluate_job,
    "item_based_evaluate_micro": recommend.item_based_evaluate_micro_job,
    "item_mean_rmse": recommend.item_mean_rmse_job, "serve_item_based": recommend.serve_item_based_job,
    "als_fit_model": als.fit_model_job, "als_tune": als.tune_job, "als_evaluate_micro": als.evaluate_micro_job,
    "als_serve_unseen": als.serve_unseen_job, "als_recommend_all_users": als.recommend_all_users_job,
    "als_recommend_all_items": als.recommend_all_items_job, "als_rating_error": als.rating_error_job,
    "quotes_pct_change": quotes.pct_change_job, "quotes_moving_average": quotes.moving_average_job,
    "quotes_layout_by_year": quotes.layout_by_year_job, "quotes_missing_days": quotes.missing_days_job,
    "quotes_yearly_summary": quotes.yearly_summary_job,
    "quotes_layout_read_back": quotes.read_year_job, "train_test_users": reviews.common_users_job,
    "menu_category_report": reviews.ask_reviews_job, "events_parse_props": events.parse_props_job,
    "viewlog_parse": viewlog.parse_job, "viewlog_heavy_users": viewlog.heavy_users_job,
    "viewlog_heavy_user_pages": viewlog.heavy_user_pages_job, "viewlog_daypart_counts": viewlog.daypart_counts_job,
    "viewlog_line_search": viewlog.line_search_job,
    "word_count": text.word_count_job, "tfidf_terms": text.tfidf_terms_job, "hashed_tf": text.hashed_tf_job,
    "word2vec_vectors": text.word2vec_job, "word_synonyms": text.synonyms_job,
    "nb_train_evaluate": classify.naive_bayes_job, "lr_points_clean": classify.lr_points_clean_job,
    "logistic_train_evaluate": classify.logistic_job,
    "fp_itemsets": patterns.itemsets_job, "fp_rules": patterns.rules_job,
    "heat_feed_parse": windows.heat_feed_parse_job, "page_heat_window_sums": windows.page_heat_window_sums_job,
    "page_heat_leaderboard": windows.page_heat_leaderboard_job,
    "keyword_window_counts": windows.keyword_window_counts_job,
    "keyword_leaderboard": windows.keyword_leaderboard_job, "keyword_window_rows": windows.keyword_window_rows_job,
    "keyword_trends": windows.keyword_trends_job,
    "quotes_daily_panel": quotes.daily_panel_job,
    "quotes_forecast_backtest": quotes.forecast_backtest_job,
    "weblog_visits": weblog.visits_job,
    "basket_offers": patterns.offers_job,
    "recommender_comparison": als.comparison_job,
    "keyword_counts_sequence_file": windows.keyword_counts_sequence_file_job,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = build_session(master=args.master, app_name=f"tessera-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
