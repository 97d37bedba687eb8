"""The state function of session streams, called as Spark calls it."""

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from soundtrail.streaming.session_state import PACKET_TYPES, pack_events, session_keeper, unpack_events

GAP = 1_200_000


class State:
    """State of one group between two calls."""

    def __init__(self):
        self.exists, self.hasTimedOut, self.watermark, self.get = False, False, 0, None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, millis):
        assert millis > self.watermark

    def remove(self):
        self.exists = False


def call(state, watermark, *events):
    """Late events and closed sessions that a call returns, as tuples."""
    state.watermark, state.hasTimedOut = watermark, not events
    frame = pd.DataFrame([(1, t, "PLAY", u) for u, t in events], columns=["songId", "timestamp", "type", "userId"])
    out = pd.concat([pd.DataFrame({"late": []}), *session_keeper(GAP)((0,), iter([frame]), state)])
    late = out[out["late"].astype(bool)]
    closed = out[~out["late"].astype(bool)]
    return (sorted(late[["userId", "timestamp"]].itertuples(index=False, name=None)) if len(late) else [],
            sorted(closed[["userId", "count", "first_ms", "last_ms"]].itertuples(index=False, name=None)) if len(closed) else [])


def test_users_who_share_a_state_keep_their_own_sessions():
    state = State()
    assert call(state, 0, (1, 0), (2, 1000), (1, GAP), (2, 2 * GAP)) == ([], [])
    assert call(state, 10 * GAP) == ([], [(1, 2, 0, GAP), (2, 1, 1000, 1000), (2, 1, 2 * GAP, 2 * GAP)])
    assert not state.exists


def test_an_event_is_late_by_its_own_users_sessions():
    state = State()
    call(state, 0, (1, 0), (2, GAP))
    # The watermark has passed the session of user 1; that of user 2 is open and takes its event.
    assert call(state, GAP + 5, (1, 5), (2, 5)) == ([(1, 5)], [(1, 1, 0, 0)])
    assert call(state, 3 * GAP) == ([], [(2, 2, 5, GAP)])


def test_sessions_of_one_state_close_at_different_times():
    state = State()
    call(state, 0, *[(user, user * GAP) for user in range(5)])
    assert [call(state, n * GAP)[1] for n in range(1, 6)] == [[(user, 1, user * GAP, user * GAP)] for user in range(5)]


def test_events_travel_in_packets_of_one_group():
    """Few rows reach a state, each with events of its own group only, and no value changes on the way."""
    events = pa.table({"songId": pa.array([None, 2 ** 60 + 1] * 900), "timestamp": range(1800), "type": ["PLAY", None, "SKIP"] * 600,
                       "userId": pa.array([*range(1799), None], pa.int32()), "_group": pa.array([7, 0, 7] * 600, pa.int32())})
    packets = pa.Table.from_batches(pack_events(iter(events.to_batches(max_chunksize=100)))).to_pandas()
    assert packets["_group"].tolist() == [0, 0, 7, 7, 7]
    for group in (0, 7):
        found = unpack_events(packets["events"][packets["_group"] == group])
        expected = events.filter(pc.equal(events["_group"], group)).drop_columns("_group")
        assert pa.Table.from_pandas(found, PACKET_TYPES, preserve_index=False).to_pylist() == expected.to_pylist()
