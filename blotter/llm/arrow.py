"""Run vectorised Python over DataFrame columns in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset where each begins.

    The offsets have one more entry than there are texts.  Nulls count as
    empty texts.
    """
    data = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    _, offsets, content = data.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[data.offset : data.offset + len(data) + 1]
    if content is None or not len(data):
        return np.zeros(0, np.uint8), np.zeros(len(data) + 1, np.int64)
    whole = np.frombuffer(content, dtype=np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def by_size(batch: pa.RecordBatch, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes, one row at least."""
    if not batch.num_rows:
        return
    step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for first in range(0, batch.num_rows, step):
        part = batch.slice(first, step)
        if part.num_rows > 1 and part.get_total_buffer_size() and part.nbytes > 2 * limit:
            yield from by_size(part.slice(0, part.num_rows // 2), limit)
            yield from by_size(part.slice(part.num_rows // 2), limit)
        else:
            yield part


def add_columns(
    df: DataFrame,
    inputs: Sequence[str],
    added: StructType,
    compute: Callable[..., Sequence[pa.Array]],
) -> DataFrame:
    """``df`` with columns computed by ``compute`` from the ``inputs`` arrays.

    A column of ``df`` that has the name of an added one is replaced.  Work
    goes in small runs of rows, so a task's memory does not depend on the size
    of its partition.
    """
    new = {f.name.lower() for f in added.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                made = compute(*(part.column(c) for c in inputs))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), *made], [*names, *added.names]
                )

    return df.mapInArrow(run, StructType([*kept, *added.fields]))
