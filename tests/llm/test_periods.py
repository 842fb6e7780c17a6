"""Periodic runs against a plain search over every period."""

import hashlib
import random

from blotter.llm.periods import periodic_runs, run_digests


def _runs(words, least=12):
    """Every run by trying all periods, shortest first."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts():
    """Made-up texts over few words, many with tails that repeat."""
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one", " x " * 7, "A a " * 9, "a " * 5000, "b\x0bb\x0cb " * 5]
    for _ in range(150):
        n = draw.choice([11, 12, 13, 30, 90])
        words = [draw.choice("abcde"[: draw.randint(1, 5)]) for _ in range(n)]
        a = draw.randrange(n)
        p = 1 + (n - a) // draw.randint(2, 9)
        texts.append("  ".join(words[i] if i < a else words[a + (i - a) % p] for i in range(n)))
    return texts


def test_runs_match_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Runs string")
    for least in (12, 5):
        for row in periodic_runs(docs, least).collect():
            words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
            expected = _runs(words, least)
            assert [tuple(run) for run in row.runs] == expected, texts[row.doc_id]
            assert row.collapsed == _collapsed(words, expected)


def test_digests(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in run_digests(docs).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = _runs(words)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (best[1] * 1000 // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(_collapsed(words, runs).encode()).hexdigest()


def test_no_rows(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
