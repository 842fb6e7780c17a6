"""Leave rows that a join cannot match out of its shuffle.

The ids that a join looks for are hashed into a bitmap of fixed size, which goes
to every task.  A row whose bit is not set has no match for certain.  Among more
ids than bits, most bits are set and the shuffle grows, but no result changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits in a row of the bitmap, as Spark's bitmap functions have them, and the number of rows: 4 MB in all.
ROW_BITS, ROWS = 32_768, 1_024


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ROW_BITS * ROWS))


def marked(df: DataFrame, key: Column, ids: DataFrame, mark: str) -> DataFrame:
    """``df`` with the boolean ``mark``: false if ``key`` is surely not in the one column of ``ids``.

    ``ids`` is read by a job of its own, so it should be a written table.  A null
    ``key`` is hashed like any other value.
    """
    row, bitmap = free_name(df, "bitmap_row"), free_name(df, "bitmap")
    place = _place(F.col(ids.columns[0]).cast("long"))
    bits = ids.select(F.floor(place / ROW_BITS).alias(row), (place % ROW_BITS).alias("bit")).groupBy(row).agg(
        F.bitmap_construct_agg("bit").alias(bitmap))
    own = _place(key.cast("long"))
    bit = own % ROW_BITS
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    joined = df.join(F.broadcast(bits), F.floor(own / ROW_BITS) == F.col(row), "left")
    return joined.select(*(F.col(f"`{c}`") for c in df.columns), F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias(mark))


def matchable(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``ids``, and perhaps a few others."""
    mark = free_name(df, "matchable")
    return marked(df, F.col(key), ids, mark).where(F.col(mark)).drop(mark)
