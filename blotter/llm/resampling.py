"""Choose documents that look like good text, by importance resampling.

Two generative models of hashed word n-grams are fitted: one on text of the
target quality, one on raw text.  The log ratio of the two weighs a document,
and Gumbel noise turns the largest weights into a sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.arrow import add_columns, by_size, text_buffer
from blotter.llm.hashing import MULTIPLIER, mixed, punctuation_kinds, word_hashes
from blotter.llm.prefilter import free_name
from blotter.llm.storage import written

BUCKETS = 1 << 16
FIT_ROWS = 20_000
SMOOTHING = 0.5
SEED = 7
REPEATED = np.uint64(1)


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of target to raw probability of each bucket, and the target share."""

    log_ratio: np.ndarray
    target_share: float


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all texts, and the text of each.

    Case is folded, and punctuation forms words of its own.  A word that
    repeats the one before counts as the same pair whatever the word.
    """
    words, offsets = word_hashes(*text_buffer(texts), punctuation_kinds())
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = mixed(words[:-1] * np.uint64(MULTIPLIER) + words[1:])
    pairs[words[:-1] == words[1:]] = REPEATED
    inside = owner[:-1] == owner[1:]
    grams = np.concatenate([words, pairs[inside]])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def fit_ratio(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> RatioModel:
    """Fit both models on at most ``fit_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor, null unknown).
    Good documents are the target text, and all of them together the raw text.
    The rows are chosen by a hash of their id.  Without labels every ratio is 0.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for part in by_size(batch):
                good = (part.column("quality").to_numpy(zero_copy_only=False) == 1).astype(np.int64)
                buckets, owner = ngram_buckets(part.column("text"))
                seen += np.bincount(good[owner] * BUCKETS + buckets, minlength=2 * BUCKETS).reshape(2, -1)
                documents += np.bincount(good, minlength=2)
        bucket = np.append(np.flatnonzero(seen.any(axis=0)), -1)
        counts = np.append(seen[:, bucket[:-1]], documents[:, None], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), *map(pa.array, counts)], ["bucket", "poor", "good"])

    counted = rows.mapInArrow(count, "bucket long, poor long, good long")
    totals = counted.groupBy("bucket").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas()
    grams = totals[totals.bucket >= 0]
    documents = totals.loc[totals.bucket < 0, ["poor", "good"]].sum()
    target, raw = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    target[grams.bucket] += grams.good
    raw[grams.bucket] += grams.good + grams.poor
    if not documents["good"]:
        return RatioModel(np.zeros(BUCKETS), 1.0)
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())
    return RatioModel(ratio, float(documents["good"] / documents.sum()))


def add_log_weight(df: DataFrame, model: RatioModel, text: str = "text", output: str = "log_weight") -> DataFrame:
    """``df`` with the log ratio of target to raw likelihood of each whole text.

    A null or empty text weighs 0.
    """
    ratio = model.log_ratio

    def compute(texts: pa.Array) -> list[pa.Array]:
        buckets, owner = ngram_buckets(texts)
        return [pa.array(np.bincount(owner, ratio[buckets], minlength=len(texts)).astype(np.float64))]

    return add_columns(df, [text], T.StructType([T.StructField(output, T.DoubleType())]), compute)


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` only."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(draw))


def kth_largest(df: DataFrame, column: str, k: int, steps: int = 1000) -> float | None:
    """The ``k``-th largest value of a column, by histograms of ``steps`` bins.

    Each pass narrows the range to the bin that holds the value.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if k <= 0 or low is None:
        return None
    while low < high:
        value = F.col(column)
        place = F.least(F.floor((value - low) / (high - low) * steps), F.lit(steps - 1))
        bins = (
            df.where(value.between(low, high)).groupBy(place.alias("bin"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("bin")).collect()
        )
        for found in bins:
            if k <= found["n"]:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
    return low


def _noisy(df: DataFrame, model: RatioModel, weight: str = "log_weight", noisy: str = "_noisy") -> DataFrame:
    weighed = add_log_weight(df, model, output=weight)
    return weighed.withColumn(noisy, F.col(weight) + gumbel_noise(F.col("doc_id")))


def _weigh(docs: DataFrame, model: RatioModel) -> tuple[DataFrame, float | None]:
    """Weights with noise of all documents, and the least that the sample keeps."""
    scored = written(_noisy(docs.select("doc_id", "text"), model).drop("text"), "resampling")
    likely = F.exp(F.least(F.col("log_weight") + math.log(model.target_share), F.lit(0.0)))
    size = round(scored.agg(F.sum(likely)).first()[0] or 0)
    return scored, kth_largest(scored, "_noisy", size)


def resample(docs: DataFrame, model: RatioModel) -> DataFrame:
    """Weight of each document, and whether the sample keeps it.

    A document is of the target kind with probability ``share * exp(weight)``,
    1 at most.  The sum of these sets the size of the sample, which consists
    of the largest sums of weight and Gumbel noise.  Returns ``doc_id``,
    ``log_weight`` and ``kept``.
    """
    scored, least = _weigh(docs, model)
    kept = F.coalesce(F.col("_noisy") >= F.lit(least).cast("double"), F.lit(False))
    return scored.select("doc_id", "log_weight", kept.alias("kept"))


def keep_sample(docs: DataFrame, model: RatioModel) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with their own columns.

    Texts are weighed once more instead of moving between machines for a join.
    """
    _, least = _weigh(docs, model)
    weight, noisy = free_name(docs, "log_weight"), free_name(docs, "noisy_weight")
    return _noisy(docs, model, weight, noisy).where(F.col(noisy) >= F.lit(least).cast("double")).drop(weight, noisy)
