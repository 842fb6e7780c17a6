"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from blotter.llm import spellings


def _near(a, b):
    """One inserted, deleted or replaced code point."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected(words, least_letters=7, times_more=10):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if k >= 2 and len(w) >= least_letters}
    near = {w: [x for x in n if _near(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        if best is not None and n[best] >= times_more * n[w]:
            form[w] = best
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def _words():
    """Made-up words with single edits, doubled letters and chains of rarer forms."""
    draw = random.Random(5)
    words = [None, "", "aaaaaaa", "aaaaaaa", *["aaaaaaaa"] * 20, *["aaaaaaaaa"] * 200, "z" * 3000, "z" * 3000, *["z" * 3001] * 30]
    for _ in range(60):
        base = "".join(draw.choice("abé") for _ in range(draw.randint(6, 12)))
        words += [base] * draw.choice([1, 2, 30])
        for _ in range(6):
            at = draw.randrange(len(base))
            changed = base[:at] + draw.choice(["", "a", "bb", "é"]) + base[at + 1 :]
            words += [changed] * draw.choice([1, 2, 3, 40])
    return words


def test_groups_match_all_pairs(spark, monkeypatch):
    words = _words()
    rows = spark.createDataFrame([(w, "x") for w in words], "word string, form string")
    expected = _expected(words)
    assert {tuple(r) for r in spellings.group_spellings(rows).collect()} == expected
    monkeypatch.setattr(spellings, "TILE_WORDS", 3)
    monkeypatch.setattr(spellings, "CELLS", 40)
    got = spellings.group_spellings(rows).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_words_of_texts(spark):
    # A Kelvin sign looks like K, but is no letter of a word and is not lowered.
    docs = spark.createDataFrame(
        [(1, "Straße-ÀRBRES x×y, Kitchens\u212aitchens"), (2, None), (3, "")], "doc_id long, text string")
    got = sorted((r.doc_id, r.word) for r in spellings.text_words(docs, 3).collect())
    assert got == sorted([(1, "straße"), (1, "Àrbres"), (1, "x×y"), (1, "kitchens"), (1, "itchens")])


def test_no_rows(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "word string")).count() == 0
