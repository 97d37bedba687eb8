"""Row-by-row models of the order-sensitive operators, used as test oracles."""

from collections import defaultdict


def sessions_model(events, gap_ms):
    """events: iterable of (user, ts_ms). Returns sorted (user, count, start_ms, end_ms)."""
    by_user = defaultdict(list)
    for user, ts in events:
        if ts is not None:
            by_user[user].append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = last = times[0]
        count = 1
        for ts in times[1:]:
            if ts - last > gap_ms:
                out.append((user, count, start, last + gap_ms))
                start, count = ts, 0
            count += 1
            last = ts
        out.append((user, count, start, last + gap_ms))
    return sorted(out)


def streaks_model(events, gap_ms, threshold=3, strict=False):
    """events: iterable of (user, ts_ms). Returns sorted (user, count) rows."""
    by_user = defaultdict(list)
    for user, ts in events:
        by_user[user].append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        count, last = 0, None
        for ts in times:
            if count == 0:
                count, last = 1, ts
                continue
            if ts - last > gap_ms and (count >= 2 or strict):
                count = 0
            count += 1
            if count >= threshold:
                out.append((user, count))
            last = max(last, ts)
    return sorted(out)


def runs_model(rows, min_repeats=3, past_last=False):
    """rows: iterable of (user, song, id) with ids ordering each user's rows. Returns sorted matches."""
    by_user = defaultdict(list)
    for user, song, row_id in rows:
        by_user[user].append((row_id, song))
    out = []
    for user, seq in by_user.items():
        seq.sort(key=lambda r: r[0])
        n = len(seq)
        i = 0
        while i < n:
            song = seq[i][1]
            if song is None:
                i += 1
                continue
            j = i
            while j + 1 < n and seq[j + 1][1] == song:
                j += 1
            matched = j - i + 1 >= min_repeats and j + 1 < n and seq[j + 1][1] is not None
            if matched:
                out.append((user, song, seq[i][0], seq[j][0]))
                i = j + 2 if past_last else i + 1
            else:
                i += 1
    return sorted(out)
