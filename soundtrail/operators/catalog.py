"""The song catalog: validation into one row per id, and its conflict report.

A catalog id is usable only when all its rows are identical (nulls equal,
text compared exactly). Ids whose rows disagree are left out of the clean
catalog and reported, so a lookup never multiplies events and never picks an
arbitrary version of a song.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SONG_FIELDS = ("length", "name", "author")


def clean_catalog(songs: DataFrame) -> DataFrame:
    """One row per song id whose rows are all identical: id, length, name, author.

    A single aggregation keyed by id: the smallest and largest row of each id
    are equal (null-safe) exactly when all its rows are equal. min, max and
    count combine map-side, so only one partial row per id and task crosses
    the shuffle.
    """
    row = F.struct(*SONG_FIELDS)
    per_id = songs.groupBy("id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return (per_id.where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("id", *[F.col("lo")[f].alias(f) for f in SONG_FIELDS]))


def catalog_conflicts(songs: DataFrame) -> DataFrame:
    """Ids with two or more distinct rows: id, versions (distinct rows), copies (rows)."""
    versions = (songs.groupBy("id", *SONG_FIELDS).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("copies")))
    return versions.where(F.col("versions") > 1).select("id", "versions", F.col("copies").cast("bigint"))


def lengths_from_track_list(tracks: DataFrame) -> DataFrame:
    """Entries of a track list (id, whole ``minutes`` and ``seconds``) with the song's ``length`` in milliseconds."""
    return tracks.select("id", "minutes", "seconds", ((F.col("minutes") * 60 + F.col("seconds")) * 1000).alias("length"))
