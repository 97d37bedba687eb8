"""Jaccard classes, compared with all pairs of word shingle sets."""

import random

import numpy as np
import pytest

from soundtrail.llm.jaccard_join import close_sets, jaccard_classes, part_keys


def shingles(text, words=3):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        found = found.replace(space, " ")
    found = [w for w in found.split(" ") if w]
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def classes(sets, share):
    """Smallest place that links lead to, for every set, from all pairs."""
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def varied(rng, texts, copies, edits):
    """Texts with copies of which up to ``edits`` words differ."""
    rows = []
    for number in range(texts):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 160))]
        for _ in range(rng.randrange(1, copies)):
            copy = list(words)
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            rows.append(" ".join(copy) + (" the same closing words for all of them" if number % 2 else ""))
    return rows


@pytest.mark.parametrize("share", [60, 90, 100])
def test_close_sets_equal_all_pairs(share):
    rng = random.Random(share)
    sets = [s for s in (shingles(t) for t in varied(rng, 12, 12, 3)) if s]
    numbers = {s: i for i, s in enumerate(set().union(*sets))}
    links = close_sets([np.unique([numbers[s] for s in one]) for one in sets], share)
    assert all(100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]) for a, b in links)
    root = list(range(len(sets)))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    assert root == classes(sets, share)


@pytest.mark.parametrize("share", [60, 90, 100])
def test_close_sets_share_a_key(share):
    rng = np.random.default_rng(share)
    for size in [1, 2, 9, 10, 11, 19, 20, 21, 57, 300, 2000] * 20:
        universe = rng.integers(0, 2 ** 64, 3 * size, dtype=np.uint64)
        a, changes = universe[:size], rng.integers(0, size // 4 + 1, 2)
        b = np.concatenate([a[changes[0]:], universe[size:size + changes[1]]])
        if 100 * len(np.intersect1d(a, b)) >= share * len(np.union1d(a, b)):
            assert len(np.intersect1d(part_keys(np.unique(a), share), part_keys(np.unique(b), share)))


@pytest.mark.parametrize("block", [500, 2_000_000])
def test_classes_equal_all_pairs(spark, block):
    texts = varied(random.Random(1), 25, 14, 4) + [None, "", " \n", "Two words", "two\tWORDS", "É x y", "é x y"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, region string").repartition(5)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_classes(frame, block=block).collect()}
    sets = [shingles(t) for t in texts]
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, classes(sets, 90)))}


def test_odd_rows(spark, documents, no_documents):
    rows = jaccard_classes(documents).collect()
    assert len(rows) == documents.count()
    assert {row.component_id for row in rows if row.doc_id is None} == {None}
    assert jaccard_classes(no_documents).count() == 0
    long = "word " * 400_000 + " ".join(map(str, range(200_000)))
    frame = spark.createDataFrame([(1, long), (2, long + " end"), (3, "x" * 2_000_000)], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in jaccard_classes(frame).collect()} == {1: 1, 2: 1, 3: 3}
