"""Every job with a statable result equals its reference SQL, on sf0.01 and on the odd-rows tables."""

import pytest

from tagstream.plans import feed, prose, reference_sql as R, sentiment, streams, timeline, trends
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck

CASES = {
    "hashtag_counts": (trends.hashtag_counts, R.HASHTAG_COUNTS_SQL),
    "top_trending_hashtags": (trends.top_trending_hashtags, R.TOP_TRENDING_HASHTAGS_SQL),
    "hashtag_snapshot_sql": (trends.hashtag_snapshot_sql, R.HASHTAG_SNAPSHOT_SQL_SQL),
    "chart_payload": (trends.chart_payload, R.CHART_PAYLOAD_SQL),
    "hashtag_counts_per_hour": (trends.hashtag_counts_per_hour, R.HASHTAG_COUNTS_PER_HOUR_SQL),
    "read_relay_lines": (trends.read_relay_lines, R.READ_RELAY_LINES_SQL),
    "tokenize": (trends.tokenize, R.TOKENIZE_SQL),
    "watchlist_filter": (trends.watchlist_filter, R.WATCHLIST_FILTER_SQL),
    "hashtag_mentions": (trends.hashtag_mentions, R.HASHTAG_MENTIONS_SQL),
    "watchlist_terms": (trends.watchlist_terms, R.WATCHLIST_TERMS_SQL),
    "hashtag_counts_custom_list": (trends.hashtag_counts_custom_list, R.HASHTAG_COUNTS_CUSTOM_LIST_SQL),
    "hashtag_counts_per_relay": (trends.hashtag_counts_per_relay, R.HASHTAG_COUNTS_PER_RELAY_SQL),
    "hashtag_timeline_hourly": (trends.hashtag_timeline_hourly, R.HASHTAG_TIMELINE_HOURLY_SQL),
    "topic_totals": (sentiment.topic_totals, R.TOPIC_TOTALS_SQL),
    "topic_sentiment": (sentiment.topic_sentiment, R.TOPIC_SENTIMENT_SQL),
    "topic_sentiment_case_folded": (sentiment.topic_sentiment_case_folded, R.TOPIC_SENTIMENT_CASE_FOLDED_SQL),
    "topic_sentiment_per_hour": (sentiment.topic_sentiment_per_hour, R.TOPIC_SENTIMENT_PER_HOUR_SQL),
    "read_lexicon": (sentiment.read_lexicon, R.READ_LEXICON_SQL),
    "resolved_taxonomy": (sentiment.resolved_taxonomy, R.RESOLVED_TAXONOMY_SQL),
    "clean_posts": (sentiment.clean_posts, R.CLEAN_POSTS_SQL),
    "assign_topic": (sentiment.assign_topic, R.ASSIGN_TOPIC_SQL),
    "assign_topic_stripped": (sentiment.assign_topic_stripped, R.ASSIGN_TOPIC_STRIPPED_SQL),
    "topic_filter": (sentiment.topic_filter, R.TOPIC_FILTER_SQL),
    "lexicon_hits": (sentiment.lexicon_hits, R.LEXICON_HITS_SQL),
    "rising_hashtags": (trends.rising_hashtags, R.RISING_HASHTAGS_SQL),
    "hashtag_pairs": (trends.hashtag_pairs, R.HASHTAG_PAIRS_SQL),
    "lexicon_hits_large_lexicon": (sentiment.lexicon_hits_large_lexicon, R.LEXICON_HITS_LARGE_LEXICON_SQL),
    "lexicon_candidates": (sentiment.lexicon_candidates, R.LEXICON_CANDIDATES_SQL),
    "line_polarity": (sentiment.line_polarity, R.LINE_POLARITY_SQL),
    "score_lines": (sentiment.score_lines, R.SCORE_LINES_SQL),
    "topic_timeline_hourly": (sentiment.topic_timeline_hourly, R.TOPIC_TIMELINE_HOURLY_SQL),
    "topic_timeline_wide": (sentiment.topic_timeline_wide, R.TOPIC_TIMELINE_WIDE_SQL),
    "parse_posts": (feed.parse_posts, R.PARSE_POSTS_SQL),
    "rejected_posts": (feed.rejected_posts, R.REJECTED_POSTS_SQL),
    "rejected_posts_summary": (feed.rejected_posts_summary, R.REJECTED_POSTS_SUMMARY_SQL),
    "frame_lines": (feed.frame_lines, R.FRAME_LINES_SQL),
    "language_filter": (feed.language_filter, R.LANGUAGE_FILTER_SQL),
    "track_filter": (feed.track_filter, R.TRACK_FILTER_SQL),
    "hashtag_counts_per_language": (feed.hashtag_counts_per_language, R.HASHTAG_COUNTS_PER_LANGUAGE_SQL),
    "post_sentiment": (feed.post_sentiment, R.POST_SENTIMENT_SQL),
    "topic_sentiment_per_post": (feed.topic_sentiment_per_post, R.TOPIC_SENTIMENT_PER_POST_SQL),
    "feed_ingest_job": (feed.feed_ingest_job, R.FEED_INGEST_JOB_SQL),
    "daily_hashtag_report": (feed.daily_hashtag_report, R.DAILY_HASHTAG_REPORT_SQL),
    "clean_prose": (prose.clean_prose, R.CLEAN_PROSE_SQL),
    "remove_stopwords": (prose.remove_stopwords, R.REMOVE_STOPWORDS_SQL),
    "prose_sentiment_job": (prose.prose_sentiment_job, R.PROSE_SENTIMENT_JOB_SQL),
    "prose_polarity_summary": (prose.prose_polarity_summary, R.PROSE_POLARITY_SUMMARY_SQL),
    "read_timeline": (timeline.read_timeline, R.READ_TIMELINE_SQL),
    "elapsed_seconds": (timeline.elapsed_seconds, R.ELAPSED_SECONDS_SQL),
    "timeline_series": (timeline.timeline_series, R.TIMELINE_SERIES_SQL),
    "timeline_series_job": (timeline.timeline_series_job, R.TIMELINE_SERIES_JOB_SQL),
    "timeline_csv_issues": (timeline.timeline_csv_issues, R.TIMELINE_CSV_ISSUES_SQL),
    "timeline_roundtrip": (timeline.timeline_roundtrip, R.TIMELINE_ROUNDTRIP_SQL),
    "tracked_phrases": (feed.tracked_phrases, R.TRACKED_PHRASES_SQL),
    "repost_threads": (feed.repost_threads, R.REPOST_THREADS_SQL),
    "relay_reconciliation": (feed.relay_reconciliation, R.RELAY_RECONCILIATION_SQL),
    "untagged_line_topics": (sentiment.untagged_line_topics, R.UNTAGGED_LINE_TOPICS_SQL),
    "hashtag_trend_job": (streams.hashtag_trend_job, R.HASHTAG_TREND_JOB_SQL),
    "topic_sentiment_job": (streams.topic_sentiment_job, R.TOPIC_SENTIMENT_JOB_SQL),
    "stream_hashtag_counts": (streams.stream_hashtag_counts, R.HASHTAG_COUNTS_SQL),
    "stream_topic_sentiment": (streams.stream_topic_sentiment, R.TOPIC_SENTIMENT_SQL),
    "stream_rejected_posts": (streams.stream_rejected_posts, R.REJECTED_POSTS_SQL),
    "stream_feed_ingest": (streams.stream_feed_ingest, R.FEED_INGEST_JOB_SQL),
    "stream_snapshot_publish": (streams.stream_snapshot_publish, R.HASHTAG_COUNTS_SQL),
    "stream_chart_payload": (streams.stream_chart_payload, R.CHART_PAYLOAD_SQL),
    "stream_hashtag_upsert": (streams.stream_hashtag_upsert, R.HASHTAG_COUNTS_SQL),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, sf01, odd, name, which):
    data_dir = sf01 if which == "sf0.01" else odd
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck(data_dir), sql, cols))


def test_timeline_job_equals_reference_sql(spark, sf01):
    """The 2-second timeline is large; compare it once, at sf0.01."""
    df = feed.topic_sentiment_timeline_job(spark, sf01)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck(sf01), R.TOPIC_SENTIMENT_TIMELINE_JOB_SQL, cols))
