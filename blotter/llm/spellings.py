"""Group spelling variants: words that differ by one code point.

Two words are one edit apart exactly when their common prefix and common suffix
together reach the length of the longer one less one.  Words are laid out as
padded matrices of code points, and blocks of them are compared whole.  To meet
in a block, words must agree everywhere but in one part of the word, so a word
is only compared with words that are nearly equal already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import written

LETTERS = "A-Za-z\u00C0-\u00FF"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_TIMES, TIMES_MORE = 7, 2, 10
PARTS = 3
TILE_WORDS = 2048
CELLS = 1 << 22


def text_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``least_letters`` letters.

    Only A-Z are lowered.  A null or empty text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def _keys(word: Column) -> Column:
    """What a word has around each of its parts, once for each length of the longer word.

    The word may be the longer one of a pair, or one shorter than it.
    """
    size = F.length(word)
    keys = []
    for longer in (size, size + 1):
        for part in range(PARTS):
            first, rest = F.floor(longer * part / PARTS).cast("int"), longer - F.floor(longer * (part + 1) / PARTS).cast("int")
            keys.append(F.struct(
                F.xxhash64(longer, F.lit(part), F.left(word, first), F.right(word, rest)).alias("key"),
                longer.alias("longer"), F.lit(part).alias("part")))
    return F.explode(F.array(*keys))


def in_tiles(words: DataFrame) -> DataFrame:
    """Words by the tile that compares them; crowded keys are dealt out over many tiles.

    Of a key with several shares, each tile takes two, or one with itself.
    """
    keyed = words.select("word", "n", _keys(F.col("word")).alias("at")).select("word", "n", "at.*")
    crowds = keyed.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    dealt = keyed.join(crowds, "key").withColumn("shares", F.ceil(F.col("times") / TILE_WORDS)).withColumn(
        "share", F.pmod(F.xxhash64("word"), "shares"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    return dealt.withColumn("other", other).select(
        F.xxhash64("key", F.least("share", "other"), F.greatest("share", "other")).alias("tile"),
        "key", (F.col("share") != F.col("other")).alias("mixed"), "share", "word", "n", "longer", "part")


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words padded at the end, the same padded at the front, and lengths."""
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    width = int(sizes.max(initial=0))
    place = np.arange(width)
    front, back = np.zeros((2, len(words), width), np.uint32)
    front[place < sizes[:, None]] = flat
    back[place >= width - sizes[:, None]] = flat
    return front, back, sizes


def one_edit(left: tuple, right: tuple, part: np.ndarray) -> np.ndarray:
    """Whether the words of each row are one edit apart, first differing in ``part``.

    Asking for the part of the first difference makes sure that a pair which
    meets in several blocks counts in one only.
    """
    (front, back, size), (other_front, other_back, other_size) = left, right
    longer, shorter = np.maximum(size, other_size), np.minimum(size, other_size)
    prefix = np.minimum(np.cumprod(front == other_front, axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64), shorter)
    suffix = np.minimum(np.cumprod((back == other_back)[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64), shorter)
    here = (longer * part // PARTS <= prefix) & (prefix < longer * (part + 1) // PARTS)
    return (prefix + suffix >= longer - 1) & (prefix < longer) & here


def blocks(table: pa.Table) -> Iterator[pa.Table]:
    """Cut ``table`` between tiles, so that each matrix has about ``CELLS`` cells, one tile at least."""
    tile = table["tile"].to_numpy()
    begins = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
    ends, widths = np.append(begins[1:], len(tile)).tolist(), table["longer"].to_numpy()[begins].tolist()
    first, width = 0, 0
    for begin, end, longer in zip(begins.tolist(), ends, widths):
        width = max(width, longer)
        if begin > first and (end - first) * width > CELLS:
            yield table.slice(first, begin - first)
            first, width = begin, longer
    yield table.slice(first)


def compare_block(table: pa.Table) -> Iterator[pa.Table]:
    """Both directions of every single edit inside the tiles of ``table``.

    Rows of a tile stand together.  Each is compared with the next row, then
    with the one after it, and so on, for all tiles at once.
    """
    words = table["word"].to_pylist()
    front, back, size = code_points(words)
    tile, key, share, mixed, longer, part = (table[c].to_numpy() for c in ("tile", "key", "share", "mixed", "longer", "part"))
    n = table["n"].to_numpy()
    edges = np.flatnonzero(np.append(tile[1:] != tile[:-1], True)) + 1
    left = edges[np.searchsorted(edges, np.arange(len(tile)), side="right")] - np.arange(len(tile)) - 1
    names = np.array(words, object)
    rows, step = np.flatnonzero(left > 0), 1
    block = max(1, CELLS // max(1, front.shape[1]))
    while len(rows):
        for low in range(0, len(rows), block):
            one = rows[low : low + block]
            two = one + step
            fits = (key[one] == key[two]) & (np.maximum(size[one], size[two]) == longer[one]) & (
                ~mixed[one] | (share[one] != share[two]))
            one, two = one[fits], two[fits]
            near = one_edit((front[one], back[one], size[one]), (front[two], back[two], size[two]), part[one])
            if near.any():
                a, b = np.append(one[near], two[near]), np.append(two[near], one[near])
                yield pa.table({"word": pa.array(names[a], pa.string()), "near": pa.array(names[b], pa.string()), "times": n[b]})
        step += 1
        rows = rows[left[rows] >= step]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and its count ``times`` for all pairs one edit apart, both ways."""

    def edits(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for block in blocks(table) if table.num_rows else ():
            for found in compare_block(block):
                yield from found.to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            tile = table["tile"].to_numpy()
            ready = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            held = table.slice(ready)
            yield from edits(table.slice(0, ready))
        if held is not None:
            yield from edits(held)

    tiles = in_tiles(words).repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(compare, "word string, near string, times long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round doubles how far every word has looked, so chains of any length
    end after few rounds.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = written(reached.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"),
                                                                   F.col("beyond").isNotNull().alias("moved")), "spelling-roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def group_spellings(
    occurrences: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES, times_more: int = TIMES_MORE
) -> DataFrame:
    """The usual form of every word, given one row with ``word`` for each occurrence.

    Words of ``least_letters`` code points and ``least_times`` occurrences (``n``)
    take part.  Words are near if one inserted, deleted or replaced code point
    parts them (``n_near`` of them).  ``form`` is the near word that occurs most,
    the first in code-point order on ties, if it occurs ``times_more`` times as
    often; ``form_n`` is its count.  ``root`` is where the forms lead in the end,
    the word itself if it has none.

    Null words count as none, other columns are left out, and an empty table
    gives an empty one.  Words of any length are compared whole.
    """
    counted = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counted.where(F.col("n") >= least_times), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("times")).alias("less"), F.col("near"))).alias("best"))
    usual = (-F.col("best.less") >= F.col("n") * times_more) & (-F.col("best.less") > F.col("n"))
    joined = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = follow_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
