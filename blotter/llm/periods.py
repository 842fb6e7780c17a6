"""Find every stretch of words that repeats itself at a fixed distance.

In such a run with period ``p``, the words from its start and those from ``p``
words later are equal, and this pair of stretches can be extended neither way.
So the runs of a text are exactly its maximal pairs whose distance is no more
than the length they share.  These are enumerated from the bottom of the tree of
LCP intervals over the sorted suffixes: each interval keeps the places of its
suffixes by the word to their left, and when two intervals join, only places
near enough and with different left words are paired.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.arrow import add_columns, text_buffer
from blotter.llm.hashing import MULTIPLIER, mixed, space_kinds, word_hashes

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
ADDED = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
LEAST_WORDS = 12


class Places:
    """Sorted places of an interval's suffixes, all together and by left word."""

    __slots__ = ("every", "by_left")

    def __init__(self, place: int, left: int):
        self.every = [place]
        self.by_left = {left: [place]}

    def near(self, place: int, left: int, reach: int) -> list[int]:
        """Places at most ``reach`` away whose left word is not ``left``."""
        first, last = bisect_left(self.every, place - reach), bisect_right(self.every, place + reach)
        if first == last:
            return []
        if last - first <= len(self.by_left):
            same = self.by_left.get(left, ())
            return [x for x in self.every[first:last] if not _holds(same, x)]
        return [
            x for other, own in self.by_left.items() if other != left
            for x in own[bisect_left(own, place - reach) : bisect_right(own, place + reach)]
        ]

    def take(self, other: Places) -> None:
        for place in other.every:
            insort(self.every, place)
        for left, own in other.by_left.items():
            mine = self.by_left.setdefault(left, [])
            for place in own:
                insort(mine, place)


def _holds(places, x: int) -> bool:
    at = bisect_left(places, x)
    return at < len(places) and places[at] == x


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and how many words each shares with the next.

    ``ends`` has the end of the own text of each place.  Words of different
    texts must differ, so that no suffixes of two texts share any.  Ranks by the
    first 1, 2, 4, ... words give the order, and read backwards what is shared.
    """
    n, here = len(words), np.arange(len(words))
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    width, longest = 1, int((ends - here).max())
    while width < longest and ranks[-1].max() < n - 1:
        then = np.minimum(here + width, n - 1)
        key = ranks[-1] * (n + 1) + np.where(here + width < ends, ranks[-1][then] + 1, 0)
        ranks.append(np.unique(key, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (left < ends[order[:-1]]) & (right < ends[order[1:]])
        rank = ranks[level]
        equal = inside & (rank[np.minimum(left, n - 1)] == rank[np.minimum(right, n - 1)])
        step = equal.astype(np.int64) << level
        left, right = left + step, right + step
        shared[:-1] += step
    return order, shared


def near_pairs(order: list[int], shared: list[int], left: list[int], least: int) -> list[tuple[int, int, int]]:
    """Maximal pairs as (place, distance, shared words) with distance <= shared.

    ``shared`` is counted with the next suffix, and ``left`` goes with ``order``.
    Stretches of fewer than ``least`` words are passed over.
    """
    found, stack = [], []

    def join(one: Places, two: Places, depth: int) -> Places:
        large, small = (one, two) if len(one.every) >= len(two.every) else (two, one)
        for before, own in small.by_left.items():
            for place in own:
                found.extend((min(place, x), abs(place - x), depth) for x in large.near(place, before, depth))
        large.take(small)
        return large

    for place, before, depth in zip(order, left, shared):
        node = Places(place, before)
        while stack and stack[-1][0] >= depth:
            above, other = stack.pop()
            node = join(other, node, above)
        if depth >= least:
            stack.append((depth, node))
    return found


def find_runs(words: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text that has any, by start and period.

    A run of ``least`` words shares at least half as many with itself further
    on, so only texts in which that many words recur are looked at.
    """
    half = -(-least // 2)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    own = mixed(words + mixed(text.astype(np.uint64) + np.uint64(1)))
    grams = own
    for step in range(1, half):
        grams = mixed(grams[:-1] * np.uint64(MULTIPLIER) + own[step:])
    order = np.argsort(grams)
    again = order[1:][grams[order[1:]] == grams[order[:-1]]]
    if not len(again):
        return {}
    chosen = np.zeros(len(offsets) - 1, bool)
    chosen[text[again]] = True
    at = np.flatnonzero(chosen[text])
    order, shared = sorted_suffixes(own[at], np.searchsorted(text[at], text[at], side="right"))
    before = np.where(at == offsets[text[at]], np.uint64(0), own[at - 1])
    use = shared >= half
    use[1:] |= shared[:-1] >= half
    order, shared = order[use], shared[use]
    periods: dict[tuple[int, int], int] = {}
    for start, period, length in near_pairs(order.tolist(), shared.tolist(), before[order].tolist(), half):
        if length + period >= least:
            run = start, length + period
            periods[run] = min(periods.get(run, period), period)
    out: dict[int, list[tuple[int, int, int]]] = {}
    for (start, length), period in periods.items():
        owner = int(text[at[start]])
        out.setdefault(owner, []).append((int(at[start] - offsets[owner]), length, period))
    return {owner: sorted(runs, key=lambda run: (run[0], run[2])) for owner, runs in out.items()}


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(word for word, repeats in zip(words, np.cumsum(edges).tolist()) if not repeats)


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Add the runs of every text and the text without their repetitions.

    Words part at ASCII white space and are numbered from 0.  ``runs`` holds
    ``start``, ``length`` and ``period`` of every stretch of at least ``least``
    words and two periods, by start and period.  ``collapsed`` joins by one
    space the words that no run repeats: of each run, one period stays.

    A null or empty text has no runs and an empty ``collapsed``.  A very long
    text is worked on whole, by itself.  An empty table gives an empty one, rows
    that occur twice each get their own result, and all other columns stay,
    except that ones named like the two new ones are replaced.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffer(texts)
        runs = find_runs(*word_hashes(data, offsets, space_kinds(), fold_case=False), least)
        whole, bounds = data.tobytes(), offsets.tolist()
        spans = [
            [{"start": s, "length": n, "period": p} for s, n, p in runs.get(i, ())] for i in range(len(texts))]
        shorter = [_collapsed(whole[a:b], runs.get(i, [])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
        return [pa.array(spans, kind), pa.array(shorter, pa.string())]

    return add_columns(docs, ["text"], ADDED, compute)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all results."""
    found = periodic_runs(docs.select("doc_id", "text"))
    longest = F.try_element_at(
        F.array_sort("runs", lambda a, b: F.when(a.length != b.length, F.signum(b.length - a.length))
                     .when(a.start != b.start, F.signum(a.start - b.start)).otherwise(F.signum(a.period - b.period)).cast("int")),
        F.lit(1))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
