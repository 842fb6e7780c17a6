"""Nearest neighbours by inner product through an index of binary codes.

Learned rotations turn vectors into bit codes.  A code is cut into one-byte
substrings, and each substring has its own index.  Two codes that differ in at
most ``r`` bits differ in at most ``r // SUBSTRINGS`` bits of some substring,
so probing every index that far out finds all codes within ``r``.  The radius
grows until enough codes lie inside; these are ranked by their real vectors.

Vectors of similar length share a block, so that a few long ones do not blur
the codes of the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBSTRINGS = 32
BITS = 8 * SUBSTRINGS
FIT_ROWS = 8_192
FIT_ROUNDS = 30
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
CANDIDATES = 800
LENGTH_STEP = 1.1
SEED = 11


@dataclass(frozen=True)
class Coder:
    """Directions whose signs are the bits."""

    directions: np.ndarray

    def codes(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Bit codes, as rows of bytes.

        A further coordinate fills each vector up to the largest length among
        ``vectors``, so that the nearest direction is the largest inner
        product.  Queries have 0 there, as their own length does not matter.
        """
        squares = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.zeros(len(vectors)) if queries else np.sqrt(squares.max(initial=0) - squares)
        return np.packbits(np.column_stack([vectors, rest]) @ self.directions > 0, axis=1)


def _rotation(data: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """An orthogonal rotation that brings ``data`` close to the corners of a cube."""
    turn = np.linalg.qr(rng.normal(size=(data.shape[1],) * 2))[0]
    for _ in range(FIT_ROUNDS):
        left, _, right = np.linalg.svd(data.T @ np.sign(data @ turn))
        turn = left @ right
    return turn


def learn_coder(sample: np.ndarray) -> Coder:
    """Learn rotations on a sample of vectors until they give ``BITS`` bits.

    The vectors are measured by the longest of their block, so none is longer than 1.
    """
    rng = np.random.default_rng(SEED)
    rest = np.sqrt(np.maximum(1 - (sample**2).sum(axis=1), 0))
    data = np.column_stack([sample, rest])
    _, axes = np.linalg.eigh(data.T @ data)
    axes = axes[:, ::-1][:, :BITS] if sample.shape[1] > 1 else np.eye(data.shape[1])
    if np.allclose(rest, 0):
        axes = np.eye(data.shape[1])[:, :-1] if data.shape[1] <= BITS else axes
    parts, bits = [], 0
    while bits < BITS:
        parts.append(axes @ _rotation(data @ axes, rng))
        bits += parts[-1].shape[1]
    return Coder(np.column_stack(parts)[:, :BITS])


class SubstringIndex:
    """For each substring, the rows of a block whose byte is near a given one."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.words = np.ascontiguousarray(codes).view(np.uint64)
        self.near = [np.stack([self._rows_by_value(column) for column in codes.T])]
        self.reach = 0

    @staticmethod
    def _rows_by_value(column: np.ndarray) -> np.ndarray:
        """For each byte, a bitmap of the rows that have it."""
        rows = np.zeros((256, len(column)), bool)
        rows[column, np.arange(len(column))] = True
        return np.packbits(rows, axis=1)

    def within(self, code: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with some substring within ``reach`` bits, and their full distances."""
        while len(self.near) <= reach:
            wider = self.near[-1].copy()
            for bit in range(8):
                wider |= self.near[-1][:, np.arange(256) ^ (1 << bit)]
            self.near.append(wider)
        probed = np.bitwise_or.reduce(self.near[reach][np.arange(SUBSTRINGS), code], axis=0)
        rows = np.flatnonzero(np.unpackbits(probed, count=len(self.codes)))
        return rows, np.bitwise_count(self.words[rows] ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)

    def nearest(self, code: np.ndarray, wanted: int) -> np.ndarray:
        """All rows within the smallest radius that holds ``wanted`` codes.

        The search begins one step short of where the last one ended.
        """
        if wanted >= len(self.codes):
            return np.arange(len(self.codes))
        for reach in range(max(0, self.reach - 1), 9):
            rows, distance = self.within(code, reach)
            sure = SUBSTRINGS * (reach + 1) - 1
            if np.count_nonzero(distance <= sure) >= wanted:
                break
        self.reach = reach
        return rows[distance <= np.partition(distance, wanted - 1)[wanted - 1]]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(base: DataFrame, queries: DataFrame, k: int = 20, candidates: int | None = CANDIDATES) -> DataFrame:
    """The ``k`` vectors of ``base`` with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no
    candidate, and ties go to the smaller id.  Vectors that are null, zero, not
    finite or not of the most common length take no part.  The coder is learned
    on ``FIT_ROWS`` vectors, all vectors are indexed, in blocks of about
    ``BLOCK_ROWS`` whose lengths differ by a factor of ``LENGTH_STEP`` at most,
    and every block meets all queries.  In each block, the real vectors of the
    ``candidates`` nearest codes are compared; None compares all, which makes the
    result exact.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    base, queries = (d.select("vec_id", "embedding").where(usable(F.col("embedding"))) for d in (base, queries))
    schema = "query_id long, vec_id long, score double"
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    width, = base.agg(F.mode(F.size("embedding"), deterministic=True)).first()
    if width is None:
        return base.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base, queries = (d.where(F.size("embedding") == width) for d in (base, queries))
    base = base.withColumn("length", length).withColumn("band", F.round(F.log("length") / math.log(LENGTH_STEP)).cast("int"))
    bands = base.groupBy("band").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).toPandas()
    bands["parts"] = -(-bands["rows"] // BLOCK_ROWS)
    bands["first"] = bands["parts"].cumsum() - bands["parts"]
    blocks = int(bands["parts"].sum())
    base = base.join(F.broadcast(base.sparkSession.createDataFrame(bands)), "band")
    sample = base.orderBy(F.xxhash64("vec_id", F.lit(SEED)), "vec_id").limit(FIT_ROWS).select("embedding", "longest").toArrow()
    coder = learn_coder(_matrix(sample["embedding"]) / sample["longest"].to_numpy()[:, None])
    groups = max(1, -(-queries.count() // QUERY_ROWS))

    def part(parts: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), parts).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, vectors = table["vec_id"].to_numpy(), _matrix(table["embedding"])
        own, rows = ids[~asks], vectors[~asks]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(own):
            index = SubstringIndex(coder.codes(rows))
            for query, vector, code in zip(ids[asks], vectors[asks], coder.codes(vectors[asks], queries=True)):
                near = index.nearest(code, len(own) if candidates is None else candidates + k)
                near = near[own[near] != query]
                scores = rows[near] @ vector
                best = np.lexsort((own[near], -scores))[:k]
                found.append((np.full(len(best), query), own[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    indexed = base.select(
        "vec_id", "embedding", F.lit(False).alias("asks"), (F.col("first") + part(F.col("parts"))).cast("int").alias("block"), every(groups).alias("group"),
    )
    asked = queries.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), part(F.lit(groups)).alias("group"))
    found = indexed.unionByName(asked).groupBy("block", "group").applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
