"""Probability of whole texts under a subword lattice.

A tokenizer's vocabulary gives the arcs of a lattice over each word.  Its ranks
score them at first, and the training text refines the scores.  A forward recursion in log
space sums the probability of all segmentations.  Words seen in training have
one more arc, for the word as a whole, discounted to leave room for new words.
No piece crosses a word, so a text's probability is the product over its words
and the end of the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrow import by_size, text_buffer
from blotter.llm.hashing import byte_codes, run_sums
from blotter.llm.storage import written

DISCOUNT = 0.6
PIECE_PRIOR = 0.01
FIT_ROUNDS = 3
FIRST_RANK = 10
BYTE_RANK = 1_000_000
LATTICE_BYTES = 1 << 18
COMMON_WORDS = 150_000
WORDS_HELD = 200_000
MARK = "▁"
FILTER_BITS = 20


def _words(batch: pa.RecordBatch, text: str) -> list[list[bytes]]:
    """Words of each text: A-Z lowered, split at ASCII white space."""
    data, offsets = text_buffer(batch.column(text))
    whole = data.tobytes().lower()
    return [whole[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of ``docs`` (text, learned) occurs in learned texts.

    Words of other texts are there too, with a count of 0 if never learned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def batch_of() -> pa.RecordBatch:
            columns = [pa.array(list(seen), pa.binary()), pa.array(seen.values(), pa.int64())]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for part in by_size(batch):
                for words, learned in zip(_words(part, "text"), part.column("learned").to_pylist()):
                    seen.update(words if learned else dict.fromkeys(words, 0))
                if len(seen) > WORDS_HELD:
                    yield batch_of()
        yield batch_of()

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(model: bytes) -> tuple[list[bytes], np.ndarray]:
    """Pieces that can be part of a word, and log probabilities by their rank.

    A space begins each piece that begins a word.  Ranks stand for frequency,
    as in Zipf's law.  Single bytes come last, so that any word can be spelled.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks: dict[bytes, float] = {}
    for i in range(pieces.get_piece_size()):
        text = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            ranks.setdefault(bytes([int(text[3:5], 16)]), BYTE_RANK)
        elif not (pieces.is_control(i) or pieces.is_unknown(i) or MARK in text[1:] or text == MARK):
            ranks[text.replace(MARK, " ").encode()] = -pieces.get_score(i)
    ranks.setdefault(b" ", BYTE_RANK)
    weights = 1 / (np.array(list(ranks.values())) + FIRST_RANK)
    return list(ranks), np.log(weights / weights.sum())


def fit_scores(words: DataFrame, vocabulary: list[bytes], scores: np.ndarray) -> np.ndarray:
    """Log probabilities of the pieces, fitted to the learned ``words``.

    Each round counts the pieces of all segmentations, weighed by probability,
    and takes their shares as new scores.  A word counts once, however frequent
    it is: new words are made like the many rare ones, not like the few common.
    """
    size = len(vocabulary)
    for _ in range(FIT_ROUNDS):
        table = PieceTable(vocabulary, scores)

        def count(batches: Iterator[pa.RecordBatch], table: PieceTable = table) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for part in by_size(batch, LATTICE_BYTES):
                    total += Lattice(part.column("word").to_pylist(), table).expected_pieces(size)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        counted = words.where("n > 0").select("word").mapInArrow(count, "piece long, n double")
        found = counted.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(size, PIECE_PRIOR)
        counts[found["piece"]] += found["n"]
        scores = np.log(counts / counts.sum())
    return scores


class PieceTable:
    """Finds all pieces inside many words at once, by hash."""

    def __init__(self, vocabulary: list[bytes], scores: np.ndarray) -> None:
        self.scores = scores
        self.codes = byte_codes(fold_case=False)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(vocabulary):
            by_width.setdefault(len(piece), []).append(i)
        self.tables = {}
        for width, pieces in sorted(by_width.items()):
            sums, scale = run_sums(np.frombuffer(b"".join(vocabulary[i] for i in pieces), np.uint8), self.codes)
            keys = (sums[width::width] - sums[:-width:width]) * scale[:-1:width]
            order = np.argsort(keys)
            maybe = np.zeros(1 << FILTER_BITS, bool)
            maybe[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.tables[width] = keys[order], np.array(pieces)[order], maybe

    def arcs(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width, where pieces of that width start and which they are."""
        sums, scale = run_sums(data, self.codes)
        for width, (keys, pieces, maybe) in self.tables.items():
            if width > len(data):
                return
            hashes = (sums[width:] - sums[:-width]) * scale[: len(data) - width + 1]
            starts = np.flatnonzero(maybe[hashes >> np.uint64(64 - FILTER_BITS)])
            place = np.minimum(np.searchsorted(keys, hashes[starts]), len(keys) - 1)
            found = keys[place] == hashes[starts]
            yield width, starts[found], pieces[place[found]]


class Lattice:
    """All segmentations of a list of words into the pieces of a table."""

    def __init__(self, words: list[bytes], table: PieceTable) -> None:
        data = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        found = [(np.full(len(at), width), at, pieces) for width, at, pieces in table.arcs(data)]
        width, start, piece = (np.concatenate(c) for c in zip(*found))
        reach = start - first[word[start]] + width
        order = np.lexsort((width, reach))
        width, start, reach, self.piece = width[order], start[order], reach[order], piece[order]
        self.source = start + word[start]
        self.target = self.source + width
        self.score = table.scores[self.piece]
        self.begin = first + np.arange(len(words))
        self.end = self.begin + sizes
        cuts = np.flatnonzero((reach[1:] != reach[:-1]) | (width[1:] != width[:-1])) + 1
        self.steps = list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(reach)]))

    def _sums(self, origin: np.ndarray, source: np.ndarray, target: np.ndarray, steps) -> np.ndarray:
        sums = np.full(len(self.end) + self.end[-1], -np.inf)
        sums[origin] = 0.0
        for a, b in steps:
            to = target[a:b]
            sums[to] = np.logaddexp(sums[to], sums[source[a:b]] + self.score[a:b])
        return sums

    def forward(self) -> np.ndarray:
        """Log probability of each word up to each place, over all segmentations."""
        return self._sums(self.begin, self.source, self.target, self.steps)

    def log_likelihoods(self) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word."""
        return self.forward()[self.end]

    def expected_pieces(self, size: int) -> np.ndarray:
        """How often each piece occurs, weighing segmentations by probability."""
        forward = self.forward()
        backward = self._sums(self.end, self.target, self.source, reversed(self.steps))
        whole = np.repeat(forward[self.end], self.end - self.begin + 1)
        with np.errstate(invalid="ignore"):
            share = np.exp(forward[self.source] + self.score + backward[self.target] - whole[self.source])
        return np.bincount(self.piece, np.nan_to_num(share), size)


@dataclass(frozen=True)
class Totals:
    """Learned tokens, distinct ones, and text ends among them."""

    tokens: int
    distinct: int
    ends: int

    def log10(self, counts: np.ndarray, likelihoods: np.ndarray) -> np.ndarray:
        """Log10 probability of tokens with these counts and lattice likelihoods."""
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(counts - DISCOUNT, 0))
        room = math.log(DISCOUNT * self.distinct) if self.distinct else 0.0
        return (np.logaddexp(whole, room + likelihoods) - math.log(max(self.tokens, 1))) / math.log(10)


def score_words(words: DataFrame, table: PieceTable, totals: Totals) -> DataFrame:
    """``words`` (word, n) with ``score``: each word's log10 probability."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, LATTICE_BYTES):
                likelihoods = Lattice(part.column("word").to_pylist(), table).log_likelihoods()
                made = pa.array(totals.log10(part.column("n").to_numpy(), likelihoods))
                yield pa.RecordBatch.from_arrays([part.column("word"), part.column("n"), made], ["word", "n", "score"])

    return words.mapInArrow(score, "word binary, n long, score double")


def score_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Log10 probability of every text, learned from those marked ``learned``.

    ``docs`` has ``doc_id``, ``text`` and ``learned``.  Returns ``doc_id``,
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (by word counts plus one) and ``score``
    (by the lattice).  A null or empty text consists of its end alone.

    The ``COMMON_WORDS`` most frequent words go to every task as one table of
    bounded size; all others are joined.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.select("doc_id", "text", "learned")
    words = written(word_counts(docs), "word-counts")
    tokens, distinct = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    ends = docs.where("learned").count()
    totals = Totals((tokens or 0) + ends, distinct + (ends > 0), ends)
    vocabulary, ranked = read_vocabulary(model)
    table = PieceTable(vocabulary, fit_scores(words, vocabulary, ranked))
    scored = written(score_words(words, table, totals), "word-scores")
    common = scored.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common_words = common["word"].combine_chunks()
    rest = math.log10(totals.tokens + totals.distinct + 1)
    end_base = math.log10(ends + 1) - rest
    end_score = float(totals.log10(np.array([ends]), np.array([-np.inf if ends else 0.0]))[0])
    counts = np.append(common["n"].to_numpy(), 0)
    values = np.stack([np.append(counts[:-1] > 0, 0), np.append(np.log10(counts[:-1] + 1) - rest, 0), np.append(common["score"].to_numpy(), 0)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(common_words.to_pylist())}
        for batch in batches:
            for part in by_size(batch):
                ids, keys, times, sums = [], [], [], []
                for doc_id, words in zip(part.column("doc_id").to_pylist(), _words(part, "text")):
                    found = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                    known, base, score = values[:, found].sum(axis=1)
                    rare = Counter(words[i] for i in np.flatnonzero(found < 0))
                    ids += [doc_id] * (len(rare) + 1)
                    keys += [b" %d" % doc_id, *rare]
                    times += [len(words) + 1 - rare.total(), *rare.values()]
                    sums.append((len(rare), known + (ends > 0), base + end_base, score + end_score))
                at = np.cumsum([0] + [s[0] + 1 for s in sums])[:-1]
                columns = []
                for k in (1, 2, 3):
                    column = np.zeros(len(ids))
                    column[at] = [s[k] for s in sums]
                    columns.append(pa.array(column))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(times, pa.int64()), *columns],
                    ["doc_id", "word", "times", "known", "base", "score"])

    # The sums over common words travel under a key that starts with a space, which no word does.
    parts = docs.mapInArrow(look_up, "doc_id long, word binary, times long, known double, base double, score double")
    joined = parts.join(scored.select("word", "n", F.col("score").alias("own")), "word", "left")
    times, seen = F.col("times"), F.col("n") > 0
    base = F.log10(F.col("n") + 1) - F.lit(rest)
    return joined.groupBy("doc_id").agg(
        F.sum("times").alias("n_tokens"),
        F.sum(F.col("known") + F.when(seen, times).otherwise(0)).cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + F.coalesce(times * base, F.lit(0.0))).alias("base_score"),
        F.sum(F.col("score") + F.coalesce(times * F.col("own"), F.lit(0.0))).alias("score"),
    )
