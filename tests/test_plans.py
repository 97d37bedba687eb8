"""Physical-plan properties: pushed-down scans, no single-task windows, one event-scale shuffle."""

from soundtrail.plans import events, runs, sessions, streaks


def final_plan(df, capsys):
    """The executed plan as printed by ``explain`` after the query has run (adaptive final plan)."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_valid_event_filters_reach_the_scan(spark, small_tables, capsys):
    text = final_plan(sessions.raw_log_sessions(spark, small_tables), capsys)
    assert "PushedFilters: [IsNotNull(songId), IsNotNull(timestamp), IsNotNull(userId), IsNotNull(type), In(type" in text
    assert "ReadSchema: struct<songId:bigint,timestamp:bigint,type:string,userId:int>" in text


def test_no_job_moves_all_rows_into_one_partition(spark, small_tables, capsys):
    for df in (sessions.raw_log_sessions(spark, small_tables), streaks.enriched_artist_streaks(spark, small_tables),
               events.late_rows(spark, small_tables)):
        # Only the small per-bucket tables of late_rows may be ordered in one task.
        assert final_plan(df, capsys).count("SinglePartition") <= 1


def test_session_fragments_shuffle_once(spark, small_tables, capsys):
    assert "ReusedExchange" in final_plan(sessions.raw_log_sessions(spark, small_tables), capsys)


def test_small_catalog_is_broadcast_without_a_hint(spark, small_tables, capsys):
    from soundtrail.plans import enrichment
    text = final_plan(enrichment.lookup_songs(spark, small_tables), capsys)
    assert "BroadcastHashJoin" in text and "LeftOuter" in text


def test_past_last_runs_shuffle_all_rows_once(spark, small_tables, capsys):
    text = final_plan(runs.listen_repeat_runs_past_last(spark, small_tables), capsys)
    # All rows, then the runs at the edges of chunks, then the runs that can match.
    assert text.count("- Exchange hashpartitioning") == 3 and text.count("ReusedExchange") == 1
