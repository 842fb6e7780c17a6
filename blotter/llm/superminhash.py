"""Group near copies by signatures of correlated permutation ranks.

For its signature, each shingle of a text deals its own random ranks over the
slots, one slot after another in an order of its own, and every slot keeps the
least rank.  Since a shingle's ranks grow with each slot it deals to, a text is
done as soon as all slots have a rank from fewer steps.

Signatures are cut into bands.  Texts that agree in a whole band are compared on
their full shingle sets: first each with one text of its bands, which settles
most of a large family, then whatever bands still join unlinked texts.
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
from blotter.llm.storage import written
from blotter.llm.token_groups import assign_groups, open_groups

# Texts alike to 0.85 miss each other in all bands once in a million pairs, to 0.8 once in ten thousand.
BANDS, ROWS = 24, 5
SLICE = 1 << 16
STEP_BITS = np.uint64(56)


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` least ranks for each set; sets must not be empty.

    The step in which a rank was dealt stands in its upper eight bits.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    least = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(shingles), SLICE):
        own, item = owner[low : low + SLICE], shingles[low : low + SLICE]
        slots = np.tile(np.arange(size, dtype=np.uint8), (len(item), 1))
        for step in range(size):
            draw = mixed(item + np.uint64(MULTIPLIER * (step + 1) % (1 << 64)))
            row = np.arange(len(item))
            pick = step + ((draw & np.uint64(0xFFFFFF)) * np.uint64(size - step) >> np.uint64(24)).astype(np.int64)
            slot = slots[row, pick]
            slots[row, pick] = slots[:, step]
            rank = (np.uint64(step) << STEP_BITS) | (draw >> np.uint64(8))
            np.minimum.at(least.reshape(-1), own * size + slot, rank)
            going = (least.max(axis=1) >= np.uint64(step + 1) << STEP_BITS)[own]
            if not going.any():
                break
            if not going.all():
                own, item, slots = own[going], item[going], slots[going]
    return least


def band_hashes(least: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; bands of different places differ."""
    bands = least.reshape(len(least), BANDS, ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), BANDS))
    for row in range(ROWS):
        out = mixed(out * np.uint64(MULTIPLIER) + bands[:, :, row])
    return out.view(np.int64)


def describe_texts(docs: DataFrame, size: int) -> DataFrame:
    """Size, digest and bands of each document's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                sets = shingle_sets(*word_hashes(*text_buffer(part.column("text")), space_kinds()), size)
                filled = [i for i, own in enumerate(sets) if len(own)]
                bands: list = [[]] * len(sets)
                if filled:
                    for i, own in zip(filled, band_hashes(signatures([sets[i] for i in filled]))):
                        bands[i] = own
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n long, digest binary, bands array<long>")


def family_links(docs: DataFrame, banded: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of each text with the one it shares most bands with, of those first in a band."""
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"))
    shared = banded.join(heads, "band").where("doc_id <> head").groupBy("doc_id", "n", "head").agg(F.count("*").alias("times"))
    nearest = written(shared.groupBy("doc_id", "n").agg(F.max_by("head", F.struct("times", -F.col("head"))).alias("home")), "near-heads")
    heads = nearest.select(F.col("home").alias("doc_id"), "home").distinct()
    return open_groups(docs, heads, nearest, size, percent)


def remaining_links(docs: DataFrame, banded: DataFrame, linked: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between texts that share a band but are not joined by ``linked`` yet.

    Each text has one home.  For any two that still need a comparison, the one
    with the larger component goes to the home of the other.
    """
    labelled = banded.join(linked, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    apart = labelled.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_bands = written(labelled.join(apart.select("band"), "band"), "open-bands")
    homes = written(assign_groups(open_bands.groupBy("doc_id", "n").agg(F.collect_list("band").alias("signatures"))), "near-homes")
    seen = open_bands.join(homes.select("doc_id", "home"), "doc_id")
    hosts = seen.groupBy("band", F.col("home").alias("other")).agg(F.min("component").alias("least"))
    visits = seen.join(hosts, "band").where("home <> other and least < component").select("doc_id", "n", F.col("other").alias("home"))
    return open_groups(docs, homes, written(visits.distinct(), "near-visits"), size, percent)


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` percent of their union.

    A set holds the distinct runs of ``size`` words of the whole text, A-Z lowered
    and split at ASCII white space; with fewer words, the whole sequence is one
    shingle.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable by links) and ``kept``, true for one document of each group.

    A null text, or one without words, has no shingles and is linked with
    nothing.  Equal texts are always linked.  Very long texts are taken whole.
    ``doc_id`` must be unique; other columns are left out.  An empty table gives
    an empty one.
    """
    described = written(describe_texts(docs, size), "near-bands")
    copies = described.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = described.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = firsts.select(F.explode("bands").alias("band"), "doc_id", "n")
    shared = bands.groupBy("band").agg(F.count("*").alias("times")).where("times > 1").select("band")
    banded = written(bands.join(shared, "band"), "shared-bands")
    family = connected_components(family_links(docs, banded, size, percent))
    rest = remaining_links(docs, banded, family, size, percent)
    components = connected_components(rest.union(family.select("node", "component")))
    located = described.select("doc_id", "n", "digest").join(copies, "digest", "left").join(
        components, F.col("first_id") == F.col("node"), "left")
    group = F.coalesce("component", "first_id", "doc_id")
    return located.select(
        "doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"), (group == F.col("doc_id")).alias("kept"))
