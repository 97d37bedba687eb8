"""Repeated plays: a song heard three or more times in a row, then another song.

Per user, rows in a fixed order (arrival), a run is a maximal stretch of
consecutive rows with the same non-null song. A run matches when it has at
least ``min_repeats`` rows and the row after it has a different, non-null
song; a null song or the end of the input ends a run without a match.

Two after-match modes are offered:

* ``next_row``: matching resumes at the row after a match's first row, so
  every row of a matching run with at least ``min_repeats - 1`` run rows
  after it starts a match.
* ``past_last``: matching resumes after the row that ended the match, which
  consumes the first row of the following run. A run of ``min_repeats + 1``
  or more rows always matches; a run of exactly ``min_repeats`` rows that
  follows a chain of such runs matches every other time, depending on the
  run before the chain. That parity is computed with window functions, not
  by scanning.

Each match reports the song, ``fli`` (the id of its first row) and ``lli``
(the id of the run's last row, not of the row that ended it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.operators.partitioning import tasks_for

NEXT_ROW = "next_row"
PAST_LAST = "past_last"


def _segment(df: DataFrame, user: str, song: str, order: list[Column]) -> DataFrame:
    """Rows with run id, run size, position in run, run's last id and whether it is terminated."""
    w = Window.partitionBy(user).orderBy(*order)
    prev_song = F.lag(song).over(w)
    starts = (F.col(song).isNull() | prev_song.isNull() | (F.col(song) != prev_song)).cast("int")
    seg = (df.withColumn("_next_song", F.lead(song).over(w))
           .withColumn("_starts", starts)
           .withColumn("_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    in_run = Window.partitionBy(user, "_run")
    in_run_ordered = in_run.orderBy(*order)
    seg = (seg.withColumn("_n", F.count(F.lit(1)).over(in_run))
           .withColumn("_pos", F.row_number().over(in_run_ordered)))
    return seg.withColumn(
        "_term", F.max(F.when(F.col("_pos") == F.col("_n"), F.col("_next_song").isNotNull())).over(in_run))


def _chunk_rows(df: DataFrame, user: str, song: str, order: list[Column], row_id: str, chunk: Column,
                tasks: int) -> DataFrame:
    """Rows with their run fragment within (user, chunk): its number, first and second ids, the row's place and next row.

    All windows share one order, so rows are sorted once.
    """
    w = Window.partitionBy(user, "_chunk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_song = F.lag(song).over(w)
    starts = F.col(song).isNull() | prev_song.isNull() | (F.col(song) != prev_song)
    rows = df.withColumn("_chunk", chunk).repartition(tasks, user, "_chunk").withColumns({
        "_starts": starts, "_next_song": F.lead(song).over(w), "_next_id": F.lead(row_id).over(w),
        "_row": F.row_number().over(w), "_ends_chunk": F.lead(F.lit(1)).over(w).isNull()})
    start = F.when(F.col("_starts"), F.struct(F.col(row_id).alias("id"), F.col("_next_id").alias("next_id"),
                                              F.col("_row").alias("row")))
    rows = rows.withColumns({"_lrun": F.sum(F.col("_starts").cast("int")).over(upto),
                             "_start": F.last(start, ignorenulls=True).over(upto)})
    return rows.withColumns({"_first_id": F.col("_start.id"), "_second_id": F.col("_start.next_id"),
                             "_pos": F.col("_row") - F.col("_start.row") + 1}).drop("_start", "_row", "_starts")


def _sized_rows(rows: DataFrame, user: str, row_id: str) -> DataFrame:
    """Rows of chunks with their fragment's size, last id and termination, and whether it is at an edge of its chunk."""
    frag = Window.partitionBy(user, "_chunk", "_lrun")
    rows = (rows.withColumn("_n", F.count(F.lit(1)).over(frag))
            .withColumn("_last_id", F.max(row_id).over(frag))
            .withColumn("_term", F.max(F.when(F.col("_pos") == F.col("_n"), F.col("_next_id").isNotNull()
                                              & F.col("_next_song").isNotNull())).over(frag))
            .withColumn("_runs_in_chunk", F.max("_lrun").over(Window.partitionBy(user, "_chunk"))))
    return rows.withColumn("_edge", (F.col("_lrun") == 1) | (F.col("_lrun") == F.col("_runs_in_chunk")))


def _fragments(rows: DataFrame, song: str, row_id: str) -> DataFrame:
    """The last row of each run fragment, with the fragment's song, size, termination and ids, in the order of the rows."""
    goes_on = F.coalesce(F.col("_next_song") == F.col(song), F.lit(False))
    return rows.where(~goes_on).withColumns({
        "_song": F.col(song), "_n": F.col("_pos"), "_last_id": F.col(row_id), "_is_last": F.col("_ends_chunk"),
        "_second_id": F.when(F.col("_pos") > 1, F.col("_second_id")),
        "_term": F.col("_next_id").isNotNull() & F.col("_next_song").isNotNull()})


def _merged_edges(edge_fragments: DataFrame, user: str, tasks: int) -> DataFrame:
    """Edge fragments with the whole run they belong to: run number, size, offset, last id, termination.

    A chunk's last fragment continues into the next chunk's first fragment
    when both carry the same non-null song. Only edge fragments (at most two
    per user and chunk) take part, so this pass is small.
    """
    seq = Window.partitionBy(user).orderBy("_chunk", "_lrun")
    frags = (edge_fragments.repartition(tasks, user)
             .withColumn("_prev_last", F.lag("_is_last").over(seq))
             .withColumn("_prev_song", F.lag("_song").over(seq))
             .withColumn("_next_exists", F.lead("_lrun").over(seq).isNotNull())
             .withColumn("_next_song2", F.lead("_song").over(seq)))
    continues = (F.coalesce(F.col("_prev_last"), F.lit(False)) & (F.col("_lrun") == 1)
                 & F.col("_song").isNotNull() & (F.col("_song") == F.col("_prev_song")))
    frags = frags.withColumn("_grun", F.sum((~F.coalesce(continues, F.lit(False))).cast("int"))
                             .over(seq.rowsBetween(Window.unboundedPreceding, 0)))
    in_run = Window.partitionBy(user, "_grun")
    in_run_ordered = in_run.orderBy("_chunk", "_lrun")
    whole = in_run_ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    end_term = F.when(F.col("_is_last"), F.col("_next_exists") & F.col("_next_song2").isNotNull()) \
        .otherwise(F.col("_term"))
    return (frags.withColumn("_frag_term", end_term)
            .withColumn("_g_n", F.sum("_n").over(in_run))
            .withColumn("_g_last", F.max("_last_id").over(in_run))
            .withColumn("_offset", F.coalesce(F.sum("_n").over(in_run_ordered.rowsBetween(
                Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_g_term", F.last("_frag_term").over(whole))
            .withColumn("_g_first", F.first("_first_id").over(whole))
            .withColumn("_g_second", F.when(F.first("_n").over(whole) >= 2, F.first("_second_id").over(whole))
                        .otherwise(F.nth_value("_first_id", 2).over(whole))))


def _next_row_matches_chunked(df: DataFrame, user: str, song: str, order: list[Column], row_id: str,
                              chunk: Column, min_repeats: int, fli: str, lli: str) -> DataFrame:
    """Next-row matches with each user's rows split into arrival-range chunks.

    Runs are first found within each (user, chunk), one task per chunk, so
    a user with a very large share of all rows is spread over many tasks.
    A run fragment that is neither the first nor the last of its chunk is a
    whole run whose following row is in the same chunk, so its matches are
    decided locally. The first and last fragments of each chunk (at most two
    per user and chunk) are joined across chunk edges in a small pass; only
    their rows are joined back to learn their position in the whole run.
    """
    tasks = tasks_for(df)
    rows = _sized_rows(_chunk_rows(df, user, song, order, row_id, chunk, tasks), user, row_id)
    local = rows.where(~F.col("_edge") & F.col(song).isNotNull() & F.col("_term") & (F.col("_n") >= min_repeats)
                       & (F.col("_pos") <= F.col("_n") - (min_repeats - 1)))
    local = local.select(user, song, F.col(row_id).alias(fli), F.col("_last_id").alias(lli))
    edge_rows = rows.where("_edge")
    info = _merged_edges(_fragments(edge_rows, song, row_id), user, tasks).select(
        user, "_chunk", "_lrun", "_g_n", "_g_last", "_offset", "_g_term")
    fragment = [user, "_chunk", "_lrun"]
    joined = (edge_rows.select(*fragment, song, row_id, "_pos").repartition(tasks, *fragment)
              .join(info.repartition(tasks, *fragment), fragment))
    edge_matches = joined.where(F.col(song).isNotNull() & F.col("_g_term") & (F.col("_g_n") >= min_repeats)
                                & (F.col("_offset") + F.col("_pos") <= F.col("_g_n") - (min_repeats - 1)))
    edge_matches = edge_matches.select(user, song, F.col(row_id).alias(fli), F.col("_g_last").alias(lli))
    return local.unionByName(edge_matches)


def _kinds(size: str, terminated: str, min_repeats: int) -> tuple[Column, Column]:
    """Whether a run can match with exactly ``min_repeats`` rows, and whether it can with more."""
    can_match = F.col("_song").isNotNull() & F.col(terminated)
    return can_match & (F.col(size) == min_repeats), can_match & (F.col(size) > min_repeats)


def _runs_chunked(df: DataFrame, user: str, song: str, order: list[Column], row_id: str,
                  chunk: Column, min_repeats: int) -> DataFrame:
    """Runs that can match, with what decides whether the run before them does.

    That is ``_flips``, the number of exact runs (of ``min_repeats`` rows) before a run in its chunk, and ``_base``,
    set by the last other run there; see :func:`_past_last_matches_chunked`. Both leave out the chunk's first and last
    fragments, which may belong to runs that cross its edges. Those runs are assembled, and their chain followed,
    over at most two fragments per user and chunk. ``_before`` is the state that a run at an edge meets, and
    ``_after_first`` the state that the first fragment of a chunk leaves to the others.
    """
    tasks = tasks_for(df)
    frags = _fragments(_chunk_rows(df.where(F.col(user).isNotNull()), user, song, order, row_id, chunk, tasks), song, row_id)
    edge = (F.col("_lrun") == 1) | F.col("_is_last")
    exact, longer = _kinds("_n", "_term", min_repeats)
    earlier = Window.partitionBy(user, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    frags = frags.withColumn("_flips", F.coalesce(F.sum((~edge & exact).cast("int")).over(earlier), F.lit(0)))
    base = F.when(~edge & ~exact, (longer.cast("int") + F.col("_flips")) % 2)
    frags = frags.withColumn("_base", F.last(base, ignorenulls=True).over(earlier))
    columns = [user, "_chunk", F.col("_song").alias(song), "_flips", "_base"]
    inner = frags.where(~edge & (exact | longer)).select(
        *columns, longer.alias("_longer"), exact.alias("_exact"), "_first_id", "_second_id", "_last_id",
        F.lit(None).cast("long").alias("_before"), F.lit(None).cast("long").alias("_after_first"))

    begins = F.col("_offset") == 0
    exact, longer = (begins & kind for kind in _kinds("_g_n", "_g_term", min_repeats))
    in_order = Window.partitionBy(user).orderBy("_chunk", "_lrun")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    edges = (_merged_edges(frags.where(edge), user, tasks).withColumn("_exact", exact).withColumn("_longer", longer)
             .withColumn("_own_flips", F.col("_flips") + F.col("_exact").cast("int"))
             .withColumn("_all_flips", F.sum("_own_flips").over(upto)))
    base = (F.when(begins & ~F.col("_exact"), F.col("_longer").cast("int") + F.col("_all_flips"))
            .otherwise(F.col("_base") + F.col("_all_flips") - F.col("_own_flips")))
    edges = (edges.withColumn("_after", (F.coalesce(F.last(base, ignorenulls=True).over(upto), F.lit(0))
                                         + F.col("_all_flips")) % 2)
             .withColumn("_before", F.coalesce(F.lag("_after").over(in_order), F.lit(0))))
    edges = edges.where((F.col("_lrun") == 1) | F.col("_exact") | F.col("_longer")).select(
        *columns, "_longer", "_exact", F.col("_g_first").alias("_first_id"), F.col("_g_second").alias("_second_id"),
        F.col("_g_last").alias("_last_id"), "_before", F.when(F.col("_lrun") == 1, F.col("_after")).alias("_after_first"))
    return inner.unionByName(edges)


def _past_last_matches_chunked(runs: DataFrame, user: str, song: str, fli: str, lli: str) -> DataFrame:
    """Past-last matches from the runs of :func:`_runs_chunked`.

    A match consumes the first row of the next run. So a longer run always matches, an exact run only if the run
    before it does not, and any other run never. Whether a run matches thus is the state (1 or 0) that the last run
    that is not exact left, flipped by each exact run since. ``_base`` is that state plus the flips before it in the
    chunk, so adding all flips gives the present state. Without such a run in the chunk the chunk's first fragment,
    or for runs at an edge the edge before, has left the state.
    """
    met = F.coalesce("_base", "_before", F.max("_after_first").over(Window.partitionBy(user, "_chunk")))
    runs = runs.withColumn("_consumed", (met + F.col("_flips")) % 2 == 1)
    return (runs.where(F.col("_longer") | (F.col("_exact") & ~F.col("_consumed")))
            .select(user, song, F.when(F.col("_consumed"), F.col("_second_id")).otherwise(F.col("_first_id"))
                    .alias(fli), F.col("_last_id").alias(lli)))


def repeated_runs(df: DataFrame, user: str = "userid", song: str = "song", order: list[str] | None = None,
                  row_id: str = "listeningid", min_repeats: int = 3, after_match: str = NEXT_ROW,
                  fli: str = "fli", lli: str = "lli", chunk: Column | None = None) -> DataFrame:
    """Matches of repeated runs: ``user``, ``song``, ``fli``, ``lli``.

    ``order`` (default ``[row_id]``) fixes the row order within a user; its
    first key must be ``row_id`` or ordered like it, so the largest id in a
    run is its last row's. ``chunk``, a non-decreasing function of that
    first key (for example an arrival-range number), splits each user's rows
    over tasks: rows are segmented per chunk, and runs crossing chunk edges
    are assembled from their edge fragments; past-last mode evaluates its
    chain rule per chunk too, and carries state across chunk edges with
    these fragments. With ``chunk`` it leaves out rows without a user.
    """
    order_cols = [F.col(c) for c in (order or [row_id])]
    columns = list(dict.fromkeys([user, song, row_id, *(order or [row_id])]))
    if after_match not in (NEXT_ROW, PAST_LAST):
        raise ValueError(f"unknown after-match mode {after_match!r}")
    if chunk is not None:
        if after_match == NEXT_ROW:
            return _next_row_matches_chunked(df.select(*columns), user, song, order_cols, row_id, chunk,
                                             min_repeats, fli, lli)
        runs = _runs_chunked(df.select(*columns), user, song, order_cols, row_id, chunk, min_repeats)
        return _past_last_matches_chunked(runs, user, song, fli, lli)
    seg = _segment(df.select(*columns), user, song, order_cols)
    run_last = F.max(row_id).over(Window.partitionBy(user, "_run"))
    seg = seg.withColumn("_last_id", run_last)
    matching_run = F.col(song).isNotNull() & F.col("_term") & (F.col("_n") >= min_repeats)
    if after_match == NEXT_ROW:
        out = seg.where(matching_run & (F.col("_pos") <= F.col("_n") - (min_repeats - 1)))
        return out.select(user, song, F.col(row_id).alias(fli), F.col("_last_id").alias(lli))

    return _past_last_matches(_runs_of(seg, user, song, row_id), user, song, ["_run"], min_repeats, fli, lli)


def _runs_of(seg: DataFrame, user: str, song: str, row_id: str) -> DataFrame:
    return (seg.groupBy(user, "_run")
            .agg(F.first(song, ignorenulls=False).alias(song), F.max("_n").alias("_n"),
                 F.max("_term").alias("_term"),
                 F.max(F.when(F.col("_pos") == 1, F.col(row_id))).alias("_first_id"),
                 F.max(F.when(F.col("_pos") == 2, F.col(row_id))).alias("_second_id"),
                 F.max("_last_id").alias("_last_id")))


def _past_last_matches(runs: DataFrame, user: str, song: str, run_order: list[str], min_repeats: int,
                       fli: str, lli: str) -> DataFrame:
    """Past-last matches from whole runs in each user's order (a window over runs, not rows)."""
    exact = F.col(song).isNotNull() & F.col("_term") & (F.col("_n") == min_repeats)
    longer = F.col(song).isNotNull() & F.col("_term") & (F.col("_n") > min_repeats)
    by_run = Window.partitionBy(user).orderBy(*run_order)
    runs = (runs.withColumn("_exact", exact).withColumn("_longer", longer)
            .withColumn("_island", F.sum((~F.col("_exact")).cast("int"))
                        .over(by_run.rowsBetween(Window.unboundedPreceding, 0))))
    island = Window.partitionBy(user, "_island")
    base_matched = F.coalesce(F.max(F.when(~F.col("_exact"), F.col("_longer"))).over(island), F.lit(False))
    chain_pos = F.sum(F.col("_exact").cast("int")).over(island.orderBy(*run_order))
    odd = F.pmod(chain_pos, F.lit(2)) == 1
    matched = F.when(F.col("_exact"), F.when(odd, ~base_matched).otherwise(base_matched)).otherwise(F.col("_longer"))
    runs = runs.withColumn("_matched", matched)
    consumed = F.coalesce(F.lag("_matched").over(by_run), F.lit(False))
    runs = runs.withColumn("_consumed", consumed)
    return (runs.where("_matched")
            .select(user, song, F.when(F.col("_consumed"), F.col("_second_id")).otherwise(F.col("_first_id"))
                    .alias(fli), F.col("_last_id").alias(lli)))
