"""Passage and near-duplicate removal against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from soundtrail.llm import simhash
from soundtrail.llm.components import connected_components
from soundtrail.llm.simhash import close_fingerprints, deletion_masks, near_duplicate_groups


def repeated_units(rows, split, length):
    """Mask of the units covered by windows that also start under a smaller id, by definition."""
    order = [(float("inf") if i is None else i, split((t or "").encode())) for i, t in rows]
    starts = {}
    for i, units in order:
        for at in range(len(units) - length + 1):
            key = tuple(units[at:at + length])
            starts[key] = min(starts.get(key, i), i)
    masks = []
    for i, units in order:
        mask = [False] * len(units)
        for at in range(len(units) - length + 1):
            if starts[tuple(units[at:at + length])] < i:
                mask[at:at + length] = [True] * length
        masks.append((units, mask))
    return masks


def test_groups_match_brute_force(documents):
    rows = near_duplicate_groups(documents, shingle_words=2, max_distance=4).collect()
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(len(rows)):
            if bin((rows[a].fingerprint ^ rows[b].fingerprint) & (1 << 64) - 1).count("1") <= 4:
                group = [group[a] if g == group[b] else g for g in group]
    for row, g in zip(rows, group):
        assert row.component_id == min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
    assert {r.component_id for r in rows if r.doc_id in (0, 1)} == {0}
    assert {r.fingerprint for r in rows if r.doc_id in (3, 4, 5)} == {0}


def test_large_keys_are_compared_block_by_block(spark):
    # All values differ in their low 16 bits only, so they share the keys of the other segments.
    values = sorted({int(v) for v in np.random.default_rng(3).integers(0, 1 << 16, 300)})
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = close_fingerprints(rows, 2, block=50).collect()

    def groups(pairs):
        root = {v: v for v in values}
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = {v: low if g == high else g for v, g in root.items()}
        return root
    assert groups(links) == groups((a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2)
    keyed = rows.selectExpr("1L as bit", "0L as rest", "fingerprint")
    sizes = [r["count"] for r in simhash._in_blocks(keyed, 50).groupBy("pair").count().collect()]
    assert len(sizes) > 10 and max(sizes) < 150


@given(st.integers(0, (1 << 64) - 1), st.sets(st.integers(0, 63), max_size=4))
def test_close_fingerprints_share_a_variant(value, flipped):
    other = value
    for bit in flipped:
        other ^= 1 << bit
    assert any(value & mask == other & mask for mask in (m & (1 << 64) - 1 for _, m in deletion_masks(4)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
