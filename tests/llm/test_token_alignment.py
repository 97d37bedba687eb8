"""Alignment of two tokenizers, compared with plain loops over all pairs of tokens."""

from collections import Counter
from hashlib import sha256
import os
import random

import pytest
from pyspark.sql import functions as F

from soundtrail.llm.token_alignment import TokenizerPair, aligned_tokens, alignment_report, group_sizes


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def test_group_sizes_equal_common_ends():
    random.seed(3)
    for size in (1, 2, 7, 60, 400):
        for share in (0.05, 0.5, 0.95):
            ends = sorted(random.sample(range(1, 2 * size + 1), size))
            a, b = ([e for e in ends[:-1] if random.random() < share] + ends[-1:] for _ in range(2))
            common = sorted(set(a) & set(b))
            for found, side in zip(group_sizes(a, b), (a, b)):
                inside = [sum(low < e <= high for e in side) for low, high in zip([0] + common, common)]
                assert found.tolist() == inside


def by_loops(pair, texts):
    """The report's columns from all pairs of tokens whose last bytes are the same."""
    linked, rows = [], []
    for text in texts:
        a, b = (ids.tolist() for ids in pair.encode(text or ""))
        ends = []
        for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes)):
            at, ends_of = 0, []
            for i in ids:
                at += len(table[i])
                ends_of.append(at)
            ends.append(ends_of)
        linked.append([(x, y) for x, e in zip(a, ends[0]) for y, f in zip(b, ends[1]) if e == f])
        groups, low = [], 0
        for high in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, of) if low < e <= high)
                                   for ids, of in zip((a, b), ends)))
            low = high
        rows.append((len(a), len(b), len(groups), ";".join(groups)))
    counts = Counter(link for links in linked for link in links)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    return [(n_a, n_b, n, len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
             sha256(text.encode()).hexdigest() if text else "")
            for (n_a, n_b, n, text), links in zip(rows, linked)]


def test_report_equals_loops(spark, documents, vocabularies):
    rows = documents.select("doc_id", "text").collect()
    aligned = aligned_tokens(documents, *vocabularies).cache()
    expected = by_loops(TokenizerPair(*vocabularies), [row.text for row in rows])
    found = [tuple(row) for row in alignment_report(aligned).collect()]
    assert sorted(found, key=repr) == sorted(((row.doc_id, *e) for row, e in zip(rows, expected)), key=repr)
    assert sum(row[1] > 0 for row in found) > 8


def test_odd_texts(vocabularies):
    pair = TokenizerPair(*vocabularies)
    for text in ("<|endoftext|> </s>", "\x00 \x85 tab\t\r\n", "👩‍👩‍👧 é", "\n" * 30_000 + "x", "9" * 300_000, " " * 50_000):
        a, b, a_sizes, b_sizes = pair.align(text)
        assert b"".join(pair.a_bytes[i] for i in a) == b"".join(pair.b_bytes[i] for i in b) == b" " + text.encode()
        assert (a_sizes.sum(), b_sizes.sum()) == (len(a), len(b))
    assert len(pair.align("a ▁ mark")[0]) == 0


def test_no_documents(documents, vocabularies):
    none = aligned_tokens(documents.where(F.lit(False)), *vocabularies)
    assert alignment_report(none).count() == 0
