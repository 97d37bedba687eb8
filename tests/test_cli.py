from soundtrail.cli import JOBS, main
from soundtrail.functions.time import seconds_text_to_timestamp


def test_listing_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)


def test_job_writes_its_result(spark, small_tables, tmp_path):
    out = str(tmp_path / "sessions")
    assert main(["session_stats_raw", small_tables, out]) == 0
    assert spark.read.parquet(out).count() == JOBS["session_stats_raw"](spark, small_tables).count()


def test_seconds_text_to_timestamp(spark):
    from pyspark.sql import functions as F
    got = spark.range(1).select(F.unix_millis(seconds_text_to_timestamp(F.lit(1).cast("long")))).first()[0]
    assert got == 1000


def test_text_lines_are_written_once(spark, small_tables, tmp_path):
    import pytest
    from soundtrail.plans import streaks
    from soundtrail.sources.text import write_lines
    lines = streaks.streak_report_lines(spark, small_tables)
    out = str(tmp_path / "lines")
    write_lines(lines, out)
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == sorted(r["line"] for r in lines.collect())
    with pytest.raises(Exception):
        write_lines(lines, out)
