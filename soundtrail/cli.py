"""Run one job over a folder of tables and write its result.

    python -m soundtrail.cli --list
    python -m soundtrail.cli session_stats_raw /data/listening /data/out/sessions [--format parquet]

The session gets the settings the jobs expect (UTC, adaptive execution);
on a cluster, submit with ``spark-submit`` and set ``spark.checkpoint.dir``
to shared storage for the jobs that write intermediate tables or streams.
The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from soundtrail.plans import catalog, enrichment, events, listening, runs, sessions, sql_enrichment, streaks, topics
from soundtrail.streaming import enrich as stream_enrich
from soundtrail.streaming import sessions as stream_sessions
from soundtrail.streaming import stateful
from soundtrail.streaming import topics as stream_topics

JOBS = {
    "song_catalog": catalog.validated_catalog,
    "catalog_conflicts": catalog.conflicting_catalog_ids,
    "scan_events": events.typed_events,
    "quarantine_events": events.quarantined_events,
    "events_dedup": events.deduplicated_events,
    "events_to_json": events.events_as_json,
    "arrival_order": events.replay_order,
    "late_arrivals": events.late_rows,
    "song_event_counts": events.song_counts,
    "artist_event_counts": events.artist_counts,
    "song_listeners_approx": events.approximate_song_listeners,
    "enrich_lookup": enrichment.lookup_songs,
    "enrich_valid": enrichment.enriched_hits,
    "enrich_invalid": enrichment.dead_letters,
    "dead_letter_messages": enrichment.dead_letter_lines,
    "enrichment_drift": enrichment.embedded_song_drift,
    "render_records": enrichment.enriched_event_lines,
    "sql_enriched_view": sql_enrichment.enriched_view,
    "enrich_udtf": sql_enrichment.enriched_by_function,
    "session_stats": sessions.enriched_log_sessions,
    "session_stats_raw": sessions.raw_log_sessions,
    "session_stats_enriched": sessions.catalog_song_sessions,
    "session_report": sessions.session_report_lines,
    "session_type_counts": sessions.session_event_types,
    "user_session_summary": sessions.user_session_totals,
    "session_duration_quantiles": sessions.session_duration_percentiles,
    "artist_streaks": streaks.enriched_artist_streaks,
    "artist_streaks_strict": streaks.strict_artist_streaks,
    "artist_streaks_from_raw": streaks.raw_log_artist_streaks,
    "streak_report": streaks.streak_report_lines,
    "repeat_runs": runs.listen_repeat_runs,
    "repeat_runs_past_last": runs.listen_repeat_runs_past_last,
    "repeat_runs_events": runs.event_repeat_runs,
    "repeat_run_counts_by_song": runs.repeat_run_counts,
    "topic_dedup": topics.deduplicated_topic,
    "topic_partition_progress": topics.partition_progress,
    "decode_avro_events": topics.decoded_avro_events,
    "avro_topic_quarantine": topics.undecodable_avro_records,
    "ingest_json_events": topics.parsed_json_events,
    "json_topic_quarantine": topics.unparsable_json_records,
    "json_topic_session_stats": topics.json_topic_sessions,
    "publish_events_avro": topics.publish_log_as_avro,
    "publish_events_json": topics.publish_log_as_json,
    "publish_events": topics.publish_enriched_log,
    "topic_session_stats": topics.topic_sessions,
    "topic_enrich_sql": topics.topic_sql_enrichment,
    "merge_feeds": topics.merged_feeds,
    "stream_session_stats": stream_sessions.all_enriched_sessions,
    "stream_enrich_split": stream_enrich.stream_enrichment_split,
    "stream_ingest_avro_topic": stream_topics.stream_ingest_avro,
    "stream_ingest_json_topic": stream_topics.stream_ingest_json,
    "stream_publish_events_avro": stream_topics.stream_publish_avro,
    "stream_topic_session_stats": stream_topics.stream_topic_sessions,
    "stream_topic_enrich_sql": stream_topics.stream_topic_sql_enrichment,
    "stream_artist_streaks": stateful.stream_artist_streaks,
    "stream_artist_streaks_strict": stateful.stream_artist_streaks_strict,
    "stream_repeat_runs": stateful.stream_repeat_runs,
    "stream_late_events": stream_sessions.stream_late_event_sessions,
    "stream_tiered_watermark": stream_sessions.stream_tiered_sessions,
    "session_corrections": stream_sessions.late_session_corrections,
    "stream_open_sessions": stream_sessions.stream_enriched_sessions,
    "song_listening_time": listening.song_listening_time,
    "daily_song_chart": listening.daily_song_chart,
    "song_transitions": listening.song_transitions,
    "session_stats_raw_by_day": sessions.daily_user_sessions,
    "repair_event_times": events.repaired_event_times,
    "land_event_topic": topics.landed_event_topic,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="soundtrail", description="Run a listening-event job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="new output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master when not submitted")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--run-dir", default=None, help="stream jobs: folder of the run to start or resume")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in JOBS:
        parser.error("give a known job, a tables folder and an output folder")
    job, options = JOBS[args.job], {}
    if args.run_dir:
        if "run_dir" not in signature(job).parameters:
            parser.error(f"{args.job} keeps no run folder")
        options["run_dir"] = args.run_dir
    from soundtrail.runtime import build_session
    spark = build_session(args.master, shuffle_partitions=None)
    job(spark, args.tables_dir, **options).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
