"""Each job with a SQL statement of its result, run on the small and the odd tables."""

import pytest

from soundtrail.plans import catalog, enrichment, events, listening, runs, sessions, sql_enrichment, streaks, topics
from sqlcheck import assert_same, duck

CASES = [
    (catalog.validated_catalog, catalog.CLEAN_CATALOG_SQL),
    (catalog.conflicting_catalog_ids, catalog.CATALOG_CONFLICTS_SQL),
    (events.typed_events, enrichment.VALID_EVENTS_SQL),
    (events.quarantined_events, events.QUARANTINE_SQL),
    (events.event_time_roundtrip, events.EVENT_TIME_SQL),
    (events.deduplicated_events, events.EVENTS_DEDUP_SQL),
    (events.events_as_json, events.EVENTS_TO_JSON_SQL),
    (events.replay_order, events.ARRIVAL_ORDER_SQL),
    (events.late_rows, events.LATE_ARRIVALS_SQL),
    (events.song_counts, events.SONG_EVENT_COUNTS_SQL),
    (events.artist_counts, events.ARTIST_EVENT_COUNTS_SQL),
    (enrichment.lookup_songs, enrichment.ENRICH_LOOKUP_SQL),
    (enrichment.enriched_hits, enrichment.ENRICH_VALID_SQL),
    (enrichment.dead_letters, enrichment.ENRICH_INVALID_SQL),
    (enrichment.split_enrichment, enrichment.ENRICH_SPLIT_SQL),
    (enrichment.raw_from_enriched, enrichment.PROJECT_RAW_SQL),
    (enrichment.artist_events, enrichment.FILTER_BY_ARTIST_SQL),
    (enrichment.embedded_song_drift, enrichment.ENRICHMENT_DRIFT_SQL),
    (sql_enrichment.enriched_view, sql_enrichment.ENRICHED_VIEW_SQL),
    (sql_enrichment.enriched_view_matched, sql_enrichment.ENRICHED_MATCHED_SQL),
    (sql_enrichment.enriched_view_unmatched, sql_enrichment.ENRICHED_UNMATCHED_SQL),
    (sql_enrichment.enriched_by_function, sql_enrichment.ENRICHED_VIEW_SQL),
    (sessions.enriched_log_sessions, sessions.ENRICHED_SESSIONS_SQL),
    (sessions.raw_log_sessions, sessions.RAW_SESSIONS_SQL),
    (sessions.catalog_song_sessions, sessions.CATALOG_SONG_SESSIONS_SQL),
    (sessions.session_event_types, sessions.SESSION_TYPES_SQL),
    (sessions.user_session_totals, sessions.USER_SESSION_TOTALS_SQL),
    (sessions.session_report_lines, sessions.SESSION_REPORT_SQL),
    (enrichment.dead_letter_lines, enrichment.DEAD_LETTER_LINES_SQL),
    (enrichment.enriched_event_lines, enrichment.ENRICHED_EVENT_LINES_SQL),
    (runs.listen_repeat_runs_past_last, runs.REPEAT_RUNS_PAST_LAST_SQL),
    (streaks.enriched_artist_streaks, streaks.ARTIST_STREAKS_SQL),
    (streaks.strict_artist_streaks, streaks.ARTIST_STREAKS_STRICT_SQL),
    (streaks.raw_log_artist_streaks, streaks.ARTIST_STREAKS_FROM_RAW_SQL),
    (streaks.streak_report_lines, streaks.STREAK_REPORT_SQL),
    (runs.listen_repeat_runs, runs.REPEAT_RUNS_SQL),
    (runs.event_repeat_runs, runs.REPEAT_RUNS_EVENTS_SQL),
    (runs.repeat_run_counts, runs.REPEAT_RUN_COUNTS_SQL),
    (topics.deduplicated_topic, topics.TOPIC_DEDUP_SQL),
    (topics.partition_progress, topics.TOPIC_PARTITION_PROGRESS_SQL),
    (topics.published_json_events, topics.PUBLISH_EVENTS_JSON_SQL),
    (topics.published_avro_events, topics.PUBLISH_EVENTS_AVRO_SQL),
    (topics.publishable_enriched_events, topics.PUBLISH_ENRICHED_AVRO_SQL),
    (topics.unpublishable_enriched_events, topics.PUBLISH_QUARANTINE_SQL),
    (topics.avro_events_roundtrip, topics.AVRO_EVENTS_ROUNDTRIP_SQL),
    (topics.avro_stats_roundtrip, topics.AVRO_STATS_ROUNDTRIP_SQL),
    (topics.avro_enriched_roundtrip, topics.AVRO_ENRICHED_ROUNDTRIP_SQL),
    (topics.decoded_avro_events, topics.DECODE_AVRO_EVENTS_SQL),
    (topics.undecodable_avro_records, topics.AVRO_TOPIC_QUARANTINE_SQL),
    (topics.topic_sessions, topics.TOPIC_SESSIONS_SQL),
    (topics.topic_sql_enrichment, topics.TOPIC_SQL_ENRICHMENT_SQL),
    (topics.parsed_json_events, topics.INGEST_JSON_EVENTS_SQL),
    (topics.unparsable_json_records, topics.JSON_TOPIC_QUARANTINE_SQL),
    (topics.json_topic_sessions, topics.JSON_TOPIC_SESSIONS_SQL),
    (topics.merged_feeds, topics.MERGED_FEEDS_SQL),
    (listening.song_listening_time, listening.LISTENING_TIME_SQL),
    (listening.daily_song_chart, listening.DAILY_CHART_SQL),
    (listening.song_transitions, listening.SONG_TRANSITIONS_SQL),
    (sessions.daily_user_sessions, sessions.DAILY_SESSIONS_SQL),
    (events.repaired_event_times, events.REPAIRED_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_tables, odd_tables, job, sql, which):
    tables = small_tables if which == "small" else odd_tables
    assert_same(job(spark, tables), duck(tables), sql)
