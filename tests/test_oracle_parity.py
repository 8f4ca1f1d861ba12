"""Every query with reference SQL agrees with DuckDB over the same tables."""

import os

import pytest

from postlens.plans import accounts, jobs, network, posts, reports
from tests.oracle import compare, duckdb_views, rows_of_duckdb, rows_of_spark

CASES = {
    "count_rows": (posts.run_count_rows, posts.COUNT_ROWS_SQL),
    "distinct_values": (posts.run_distinct_values, posts.DISTINCT_LANGUAGES_SQL),
    "count_distinct_values": (posts.run_count_distinct_values, posts.DISTINCT_VALUE_COUNTS_SQL),
    "count_by_column": (posts.run_count_by_column, posts.POSTS_PER_LANGUAGE_SQL),
    "hashtag_counts": (posts.run_hashtag_counts, posts.HASHTAG_COUNTS_SQL),
    "hashtag_distribution": (posts.run_hashtag_distribution, posts.HASHTAG_DISTRIBUTION_SQL),
    "stance_post_counts": (posts.run_stance_post_counts, posts.STANCE_POST_COUNTS_SQL),
    "stance_mention_counts": (posts.run_stance_mention_counts, posts.STANCE_MENTION_COUNTS_SQL),
    "hourly_counts": (posts.run_hourly_counts, posts.HOURLY_COUNTS_SQL),
    "line_counts": (posts.run_line_counts, posts.LINE_COUNTS_SQL),
    "location_token_counts": (posts.run_location_token_counts, posts.LOCATION_TOKEN_COUNTS_SQL),
    "timezone_counts": (posts.run_timezone_counts, posts.TIMEZONE_COUNTS_SQL),
    "export_json_rows": (posts.run_export_json_rows, posts.HASHTAG_JSON_ROWS_SQL),
    "merge_archives": (posts.run_merge_archives, posts.MERGED_ARCHIVE_SQL),
    "batch_cursors": (posts.run_batch_cursors, posts.BATCH_CURSORS_SQL),
    "keyset_page": (posts.run_keyset_page, posts.NEWEST_PAGE_SQL),
    "search_posts": (posts.run_search_posts, posts.SEARCH_MATCHES_SQL),
    "filter_date_range": (posts.run_filter_date_range, posts.DATE_RANGE_SQL),
    "nested_array_sizes": (posts.run_nested_array_sizes, posts.ORDERS_PER_DOCUMENT_SQL),
    "stance_post_counts_legacy": (posts.run_stance_post_counts_legacy, posts.LEGACY_STANCE_POST_COUNTS_SQL),
    "hourly_counts_legacy": (posts.run_hourly_counts_legacy, posts.LEGACY_HOURLY_COUNTS_SQL),
    "exclude_retweets_legacy": (posts.run_exclude_retweets_legacy, posts.LEGACY_NON_RETWEETS_SQL),
    "top_users_by_followers_legacy": (posts.run_top_users_by_followers_legacy, posts.LEGACY_TOP_USERS_SQL),
    "flatten_posts": (posts.run_flatten_posts, posts.FLAT_POSTS_SQL),
    "project_optional_field": (posts.run_project_optional_field, posts.SHIPPING_ZIPS_SQL),
    "filter_present": (posts.run_filter_present, posts.PRESENT_VALUES_SQL),
    "filter_any_token": (posts.run_filter_any_token, posts.STANCE_SELECTIONS_SQL),
    "filter_tokens_containing": (posts.run_filter_tokens_containing, posts.TOKENS_WITH_TRACKED_TAGS_SQL),
    "exclude_retweets": (posts.run_exclude_retweets, posts.NON_RETWEETS_SQL),
    "clean_locations": (posts.run_clean_locations, posts.CLEAN_LOCATIONS_SQL),
    "tokenize_posts": (posts.run_tokenize_posts, posts.TOKEN_TABLE_SQL),
    "extract_hashtags": (posts.run_extract_hashtags, posts.HASHTAG_ROWS_SQL),
    "normalize_timestamps": (posts.run_normalize_timestamps, posts.PARSED_TIMES_SQL),
    "top_users_by_followers": (posts.run_top_users_by_followers, posts.TOP_USERS_SQL),
    "sort_by_count": (posts.run_sort_by_count, posts.HASHTAGS_RAREST_FIRST_SQL),
    "sort_by_key": (posts.run_sort_by_key, posts.SORTED_HOURS_AND_TOKENS_SQL),
    "union_distinct_posts": (posts.run_union_distinct_posts, posts.SKEPTIC_OR_DENIAL_SQL),
    "take_quota": (posts.run_take_quota, posts.NEWEST_QUOTA_SQL),
    "stance_time_series": (reports.run_stance_time_series, reports.STANCE_HOURLY_SQL),
    "series_records": (reports.run_series_records, reports.STANCE_SERIES_SQL),
    "stance_distribution": (reports.run_stance_distribution, reports.SUPPORT_DENY_SHARES_SQL),
    "language_top_n": (reports.run_language_top_n, reports.TOP_LANGUAGES_SQL),
    "account_tag_matrix": (reports.run_account_tag_matrix, reports.ACCOUNT_TAG_MATRIX_SQL),
    "account_engagement": (reports.run_account_engagement, reports.ACCOUNT_ENGAGEMENT_SQL),
    "hashtag_engagement": (reports.run_hashtag_engagement, reports.HASHTAG_ENGAGEMENT_SQL),
    "tag_language_distribution": (reports.run_tag_language_distribution, reports.TAG_LANGUAGE_MIX_SQL),
    "stance_top_accounts": (reports.run_stance_top_accounts, reports.STANCE_TOP_ACCOUNTS_SQL),
    "factor_effect_terms": (reports.run_factor_effect_terms, reports.FACTOR_EFFECT_POSTS_SQL),
    "label_value_records": (reports.run_label_value_records, reports.STANCE_RECORDS_SQL),
    "hashtag_cooccurrence": (reports.run_hashtag_cooccurrence, reports.HASHTAG_GRAPH_SQL),
    "adjacency_to_edges": (reports.run_adjacency_to_edges, reports.HASHTAG_EDGES_SQL),
    "retweet_cascade_sizes": (reports.run_retweet_cascade_sizes, reports.RETWEET_CASCADES_SQL),
    "reply_thread_depths": (reports.run_reply_thread_depths, reports.REPLY_DEPTHS_SQL),
    "approx_top_hashtags": (reports.run_approx_top_hashtags, reports.TOP_HASHTAGS_SQL),
    "gazetteer_terms": (reports.run_gazetteer_terms, reports.GAZETTEER_TERMS_SQL),
    "match_location_terms": (reports.run_match_location_terms, reports.LOCATION_TERM_MATCHES_SQL),
    "resolve_user_province": (reports.run_resolve_user_province, reports.RESOLVE_PROVINCE_SQL),
    "province_activity_bands": (reports.run_province_activity_bands, reports.PROVINCE_BANDS_SQL),
    "stance_by_province": (reports.run_stance_by_province, reports.STANCE_BY_PROVINCE_SQL),
    "top_towns": (reports.run_top_towns, reports.TOP_TOWNS_SQL),
    "country_awareness": (reports.run_country_awareness, reports.COUNTRY_AWARENESS_SQL),
    "word_count_job": (jobs.run_word_count_job, jobs.WORD_COUNTS_SQL),
    "gazetteer_join_job": (jobs.run_gazetteer_join_job, jobs.GAZETTEER_JOIN_SQL),
    "document_sql_demo": (jobs.run_document_sql_demo, jobs.CUSTOMERS_PER_ZIP_ORACLE_SQL),
    "language_report": (jobs.run_language_report, jobs.LANGUAGE_RECORDS_SQL),
    "tracked_tag_report": (jobs.run_tracked_tag_report, jobs.TRACKED_TAG_RECORDS_SQL),
    "collect_search_quota": (jobs.run_collect_search_quota, jobs.SEARCH_QUOTAS_SQL),
    "mention_network": (reports.run_mention_network, reports.MENTION_NETWORK_SQL),
    "daily_stance_shares": (reports.run_daily_stance_shares, reports.DAILY_STANCE_SHARES_SQL),
    "client_source_counts": (reports.run_client_source_counts, reports.CLIENT_SOURCE_COUNTS_SQL),
    "hashtag_first_seen": (reports.run_hashtag_first_seen, reports.HASHTAG_FIRST_SEEN_SQL),
    "stance_switchers": (reports.run_stance_switchers, reports.STANCE_SWITCHERS_SQL),
    "collection_audit": (accounts.run_collection_audit, accounts.COLLECTION_AUDIT_SQL),
    "author_profile_history": (accounts.run_author_profile_history, accounts.PROFILE_HISTORY_SQL),
    "stance_camp_links": (accounts.run_stance_camp_links, accounts.CAMP_LINKS_SQL),
    "trending_hashtags": (accounts.run_trending_hashtags, accounts.TRENDING_HASHTAGS_SQL),
    "stance_word_contrast": (accounts.run_stance_word_contrast, accounts.WORD_CONTRAST_SQL),
    "recover_dump_posts": (network.run_recover_dump_posts, network.DUMP_POSTS_SQL),
    "missing_post_requests": (network.run_missing_post_requests, network.MISSING_POSTS_SQL),
    "author_retention": (network.run_author_retention, network.AUTHOR_RETENTION_SQL),
    "infer_author_provinces": (network.run_infer_author_provinces, network.AUTHOR_PROVINCES_SQL),
}

TABLE_SETS = ("odd", "sf0.001")

_connections = {}


def _views(base):
    if base not in _connections:
        _connections[base] = duckdb_views(base)
    return _connections[base]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, table_set, name):
    run, sql = CASES[name]
    base = os.path.join(data_root, table_set)
    df = run(spark, base)
    got = rows_of_spark(df)
    want = rows_of_duckdb(_views(base), sql, df.columns)
    assert got, f"{name} returned no rows on {table_set}"
    assert compare(got, want) is None, compare(got, want)
