"""Listening reports against walks over each user's events, with sessions that cross time buckets."""

import random
from collections import Counter

from soundtrail.operators.listening import next_plays, timed_plays

MINUTE = 60_000


def _events(seed):
    """Made-up events of two users, minutes apart, with repeated rows and equal times."""
    rng, rows = random.Random(seed), []
    for user in (1, 2):
        at = 0
        for _ in range(150):
            at += rng.choice([0, 3, 11, 19, 20, 21, 45, 200]) * MINUTE
            rows.append((rng.randint(1, 4), at, rng.choice(["PLAY", "PLAY", "SKIP", "PAUSE"]), user))
    return rows + rows[::7]


def test_next_plays_and_play_ends_match_a_walk(spark):
    rows = _events(3)
    events = spark.createDataFrame(rows, "songId long, timestamp long, type string, userId int").repartition(3)
    pairs, ends = Counter(), Counter()
    for user in (1, 2):
        mine = sorted({(t, s, k) for s, t, k, u in rows if u == user})
        last, before = None, None
        for at, song, kind in mine:
            if before is not None and at - before > 20 * MINUTE:
                last = None
            before = at
            if kind == "PLAY":
                if last is not None:
                    pairs[last, song] += 1
                last = song
                ends[song, at, user, min((t for t, _, _ in mine if t > at), default=None)] += 1
    assert Counter(tuple(r) for r in next_plays(events, bucket="1 hour").collect()) == pairs
    assert Counter(tuple(r) for r in timed_plays(events, bucket="1 hour").collect()) == ends
