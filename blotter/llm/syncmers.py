"""Document fingerprints from closed syncmers.

Of all runs of ``KMER`` bytes, those count as anchors whose smallest inner run
of ``SMER`` bytes (by hash) lies at one of the two ends.  Whether a run is an
anchor depends on nothing around it, so an edit only touches the anchors that
cover it, and equal passages have equal anchors wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.arrow import add_columns, text_buffer
from blotter.llm.hashing import byte_codes, run_hashes

SMER = 9
KMER = 24
BINS = 128
DIGITS = 4
EMPTY = "f" * DIGITS
ANCHORS = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("hash", T.LongType()),
]))


def closed_syncmers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and hashes of the anchors of one text.

    A text without any anchor (a very short one) is its own single anchor, and
    an empty text has none.
    """
    codes = byte_codes(fold_case=False)
    at = np.zeros(0, np.int64)
    if len(text) >= KMER:
        starts = np.arange(len(text) - SMER + 1)
        inner = run_hashes(text, starts, starts + SMER, codes)
        window, span = KMER - SMER + 1, 1
        least = inner
        while span < window:
            step = min(span, window - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        last = inner[window - 1 :]
        at = np.flatnonzero((least == inner[: len(least)]) | (least == last))
    if len(at):
        return at, run_hashes(text, at, at + KMER, codes)
    whole = np.zeros(min(len(text), 1), np.int64)
    return whole, run_hashes(text, whole, whole + len(text), codes)


def _sketch(hashes: np.ndarray) -> str:
    """The smallest hash of each of ``BINS`` parts, as fixed-width hex digits."""
    bins = np.full(BINS, 16**DIGITS - 1)
    if len(hashes):
        ordered = np.sort(hashes)
        part = (ordered >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
        first = np.append(True, part[1:] != part[:-1])
        low = (ordered[first] & np.uint64(16**DIGITS - 1)).astype(np.int64)
        bins[part[first]] = np.minimum(low, 16**DIGITS - 2)
    return bins.astype(">u2").tobytes().hex()


def _texts(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_buffer(texts)
    return [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def add_anchors(df: DataFrame, text: str = "text", output: str = "anchors") -> DataFrame:
    """``df`` with ``output``: byte position and hash of each anchor of ``text``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [closed_syncmers(t) for t in _texts(texts)]
        rows = [
            [{"position": p, "hash": h} for p, h in zip(at.tolist(), hashes.view(np.int64).tolist())]
            for at, hashes in found
        ]
        return [pa.array(rows, pa.list_(pa.struct([("position", pa.int32()), ("hash", pa.int64())])))]

    return add_columns(df, [text], T.StructType([T.StructField(output, ANCHORS)]), compute)


def add_fingerprint(df: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """``df`` with ``output``: a fingerprint of fixed width of the whole ``text``.

    Equal texts have equal fingerprints.  A null text counts as empty.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([_sketch(closed_syncmers(t)[1]) for t in _texts(texts)], pa.string())]

    return add_columns(df, [text], T.StructType([T.StructField(output, T.StringType())]), compute)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of two texts that they have in common, from 0 to 1.

    With ``m`` equal bins out of ``u`` that either text fills, ``m / u``
    estimates the overlap over the union and ``2m / (m + u)`` the overlap over
    the mean size.  Two empty texts are alike, an empty and a filled one not.
    """

    def bins(print_: Column) -> Column:
        return F.regexp_extract_all(print_, F.lit(f".{{{DIGITS}}}"), F.lit(0))

    pairs = F.filter(
        F.zip_with(bins(left), bins(right), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY),
    )
    same = F.filter(pairs, lambda p: p["a"] == p["b"])
    return F.when(left == right, 1.0).otherwise(2 * F.size(same) / (F.size(same) + F.size(pairs)))
