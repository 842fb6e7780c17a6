"""Near-copy groups against a comparison of all pairs of shingle sets."""

import random

import numpy as np

from blotter.llm import superminhash, token_groups


def _shingles(text, size):
    words = [w.lower() for w in (text or "").encode().split()]
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _expected(texts, size, percent):
    sets = [_shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def _texts():
    """Made-up texts: families of near copies that drift apart, copies, short and empty ones."""
    draw = random.Random(11)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "one two three", "a b c d", "b c d e"]
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([12, 60, 200]))]
        for _ in range(12):
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(400)}"
            texts.append(" ".join(words))
    return texts


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, band int")
    for size, percent, room in ((3, 85, 1_000_000), (5, 80, 500)):
        monkeypatch.setattr(token_groups, "GROUP_SHINGLES", room)
        got = superminhash.group_near_copies(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _expected(texts, size, percent)


def test_signatures_estimate_likeness():
    draw = np.random.default_rng(2)
    one = draw.integers(0, 1 << 62, 100_000).astype(np.uint64)
    two = np.append(one[:80_000], draw.integers(0, 1 << 62, 20_000).astype(np.uint64))
    a, b = superminhash.signatures([one, two], 250)
    assert abs((a == b).mean() - 80 / 120) < 0.12
    assert (superminhash.signatures([one[::-1]], 250)[0] == a).all()


def test_no_rows(spark):
    assert superminhash.group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
