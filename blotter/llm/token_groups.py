"""Link documents whose sets of word shingles are nearly equal.

Similar documents are put into groups, and each group keeps the union of its
members' shingles.  A document can only be linked with a member if it shares
enough shingles with that union.  A first look compares few shingles, the
rarest of each document; groups that pass it are opened and compared in full.
Every link is found: among the rarest shingles, linked documents share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrow import by_size, text_buffer
from blotter.llm.components import connected_components
from blotter.llm.hashing import MULTIPLIER, mixed, shingle_sets, space_kinds, word_hashes
from blotter.llm.prefilter import matchable
from blotter.llm.storage import written

COUNTERS = 1 << 20
COUNTER_ROWS = 1 << 16
ORDERS = mixed(np.arange(1, 11)) | np.uint64(1)
GROUP_SHINGLES = 1_000_000


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    return shingle_sets(*word_hashes(*text_buffer(texts), space_kinds()), size)


def _signatures(own: np.ndarray) -> np.ndarray:
    """Hashes of pairs of smallest shingles, each pair under two orders of its own.

    Nearly equal sets agree in most pairs; sharing a few shingles is not enough.
    """
    least = np.array([(own * factor).min() for factor in ORDERS])
    return mixed(least[::2] * np.uint64(MULTIPLIER) + least[1::2]).view(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """About how many documents have a shingle, by ``shingle % COUNTERS``.

    Shingles that share a counter are counted together.  The counts only decide
    in which order shingles are looked at, so no result depends on them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in by_size(batch):
                for own in _sets(part.column("text"), size):
                    np.add.at(total, own % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(total)
        for low in range(0, len(used), COUNTER_ROWS):
            slots = used[low : low + COUNTER_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["counter", "n"])

    found = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)


def describe_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each document: set size, digest, rarest shingles and signatures.

    With ``n`` shingles, any set that is alike to ``percent`` shares one of the
    first ``n - ceil(n * percent / 100) + 1`` in any common order.
    """
    counts = shingle_counts(docs, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                digests, first, signatures, sizes = [], [], [], []
                for own in _sets(part.column("text"), size):
                    sizes.append(len(own))
                    digests.append(hashlib.md5(own.tobytes()).digest())
                    frequency = counts[own % np.uint64(COUNTERS)]
                    needed = len(own) + (-len(own) * percent // 100) + 1 if len(own) else 0
                    first.append(own[np.lexsort((own, frequency))[:needed]].view(np.int64))
                    signatures.append(_signatures(own) if len(own) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(first, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
                    ["doc_id", "n", "digest", "rarest", "signatures"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, digest binary, rarest array<long>, signatures array<long>")


def assign_groups(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``home``: the group of each set.

    Of its signatures, a set takes the one that most sets have.  Groups of more
    than ``GROUP_SHINGLES`` shingles are dealt out over several.
    """
    signed = sets.select("doc_id", "n", F.explode("signatures").alias("signature"))
    popular = signed.groupBy("signature").agg(F.count("*").alias("times")).where("times > 1")
    chosen = signed.join(popular, "signature").groupBy("doc_id", "n").agg(F.max(F.struct("times", "signature")).alias("best"))
    chosen = chosen.select("doc_id", "n", F.col("best.signature").alias("signature"))
    parts = chosen.groupBy("signature").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    homes = chosen.join(parts, "signature").select(
        "doc_id", F.xxhash64("signature", F.pmod(F.xxhash64("doc_id"), "parts")).alias("shared"))
    return sets.join(homes, "doc_id", "left").select(
        "doc_id", "n", F.coalesce("shared", F.xxhash64("doc_id", F.lit("alone"))).alias("home"))


def qualifying_groups(described: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``n`` and ``home`` of the other groups that may hold a link.

    Linked sets of ``a`` and ``b >= a`` shingles share ``p (a + b) / (100 + p)``
    at least.  Past its rarest shingles, a set of ``b`` has fewer than
    ``p b / 100`` left, so ``p (100 a - p b) / (100 (100 + p))`` of the rarest
    must be shared.  The smallest and largest member that has any of them give
    the bound for a group.
    """
    rare = described.select("doc_id", "rarest").join(grouped, "doc_id").select(
        F.explode("rarest").alias("shingle"), "doc_id", F.col("n").cast("int").alias("n"), "home").repartition("shingle")
    union = rare.groupBy("shingle", F.col("home").alias("other")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    size, least, most = (F.col(c).cast("long") for c in ("n", "least", "most"))
    pairs = rare.join(union, "shingle").where(
        (F.col("home") != F.col("other")) & (most * 100 >= size * percent) & (size * 100 >= least * percent))
    met = pairs.groupBy("doc_id", "n", "other").agg(F.count("*").alias("met"), F.min("least").alias("least"), F.max("most").alias("most"))
    needed = F.least(size * 100 - most * percent, least * 100 - size * percent) * percent
    return met.where(F.col("met") * (100 * (100 + percent)) >= needed).select("doc_id", "n", F.col("other").alias("home"))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set, as the place of one member, by exact comparison.

    Sets that share too little with the union of all others are left alone.
    A set that an earlier one was linked with waits; at the end, only those
    outside the largest component still need their own comparison.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    owner, token = owner[shared], token[shared]
    within = np.bincount(owner, minlength=len(sets))
    bounds = np.append(0, np.cumsum(within))
    order = np.argsort(token, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(token, minlength=len(times)))
    component = np.arange(len(sets))

    def compare(x: int) -> np.ndarray:
        own = token[bounds[x] : bounds[x + 1]]
        met = np.concatenate([holders[ends[t] - times[t] : ends[t]] for t in own])
        common = np.bincount(met, minlength=len(sets))
        common[x] = sizes[x]
        near = np.flatnonzero(common * 100 >= (sizes[x] + sizes - common) * percent)
        joined = np.unique(component[near])
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined[0]
        return near

    open_to = (within * 100 >= sizes * percent) & (sizes > 0)
    reach = np.bincount(owner, times[token], len(sets))
    waiting = np.zeros(len(sets), bool)
    for x in np.argsort(-reach, kind="stable"):
        if open_to[x] and not waiting[x]:
            near = compare(x)
            waiting[near[near != x]] = True
    largest = np.bincount(component[open_to], minlength=len(sets)).argmax()
    for x in np.flatnonzero(waiting & (component != largest)):
        compare(x)
    return component


def open_groups(docs: DataFrame, members: DataFrame, visitors: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (node, near) found by comparing all sets of each group and its visitors.

    Visitors of a busy group come in several parties, each with all members.
    """
    parties = visitors.groupBy("home").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parties"))
    invited = visitors.join(parties, "home").select(
        "doc_id", "home", F.pmod(F.xxhash64("doc_id"), "parties").alias("party"))
    hosts = members.join(parties, "home", "left").select(
        "doc_id", "home", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parties", F.lit(1)) - 1)).alias("party"))
    seats = hosts.unionByName(invited)
    busy = seats.groupBy("home", "party").agg(F.count("*").alias("seats")).where("seats > 1").select("home", "party")
    seats = written(seats.join(busy, ["home", "party"]), "shingle-seats")
    seated = matchable(docs.select("doc_id", "text"), "doc_id", seats.select("doc_id")).join(seats, "doc_id")

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        component = linked_sets(_sets(table["text"].combine_chunks(), size), percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, component, ids)
        near = least[component]
        return pa.table({"node": ids[near != ids], "near": near[near != ids]})

    return seated.groupBy("home", "party").applyInArrow(link, "node long, near long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under near equality of shingle sets.

    The set of a text holds its distinct runs of ``size`` words, A-Z lowered
    and split at ASCII white space.  With fewer words the whole sequence is one
    shingle.  Two documents are linked if their sets share ``percent`` percent
    of their union.  Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id reachable by links.  A null text or one without words is
    linked with nothing.  ``docs`` has ``doc_id`` (unique) and ``text``.
    """
    described = written(describe_sets(docs, size, percent), "shingle-sets")
    filled = described.where("n > 0")
    copies = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = filled.select("doc_id", "n", "signatures").join(
        copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    grouped = written(assign_groups(firsts), "shingle-groups")
    visitors = written(qualifying_groups(described, grouped, percent), "shingle-visitors")
    components = connected_components(open_groups(docs, grouped, visitors, size, percent))
    located = described.select("doc_id", "n", "digest").join(copies, "digest", "left")
    return located.join(components, F.col("first_id") == F.col("node"), "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "first_id", "doc_id").alias("component_id"),
    )
