"""Remove passages of lines that repeat anywhere in a corpus.

Every run of lines with ``LONG_WORDS`` words or more that stands earlier in the
corpus goes, wherever it begins and ends.  Such a run is covered by the
shortest runs of that many words that start or end at its lines, so looking
these up finds all of it.

Shorter passages are found by cutting texts into chunks of lines where a
rolling hash over the hashes of neighbouring lines says so.  The cuts depend on
the lines around them only, so most passages are cut alike wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.prefilter import marked, matchable
from blotter.llm.storage import written

MEAN_LINES = 3
LONG_WORDS = 50


def _words(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " \n", "")) + 1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _passage(lines: Column, at: Column, n: Column) -> Column:
    return F.array_join(F.slice(lines, at + 1, n), "\n")


def _chunk_spans(lines: Column, mean_lines: int, long_words: int) -> Column:
    """First line ``at`` and number of lines ``n`` of each chunk."""

    def starts_chunk(i: Column) -> Column:
        before, line = F.get(lines, i - 1), F.get(lines, i)
        rolled = F.pmod(F.xxhash64(F.xxhash64(before), F.xxhash64(line)), F.lit(mean_lines))
        return (i == 0) | (rolled == 0) | (_words(before) >= long_words) | (_words(line) >= long_words)

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), starts_chunk)
    return _bound(starts, lambda found: F.transform(found, lambda at, i: F.struct(
        at.alias("at"), (F.coalesce(F.get(found, i + 1), F.size(lines)) - at).alias("n"))))


def line_chunks(text: Column, mean_lines: int = MEAN_LINES, long_words: int = LONG_WORDS) -> Column:
    """The chunks of a text; joined by line breaks they give the text again."""
    return _bound(_lines(text), lambda lines: F.transform(
        _chunk_spans(lines, mean_lines, long_words), lambda c: _passage(lines, c["at"], c["n"])))


def _long_spans(words: Column, long_words: int) -> Column:
    """The shortest runs of ``long_words`` words that start or end at each line.

    ``words`` has the number of words of each line.  Runs neither start nor end
    with a blank line, so each has ``long_words`` lines with words at most.
    """
    base = long_words + 1

    def reach(counts: Column, place: Column) -> Column:
        """``base`` times the words of the run from ``place`` on, plus its lines."""
        return F.aggregate(F.slice(counts, place + 1, long_words), F.lit(0), lambda seen, n: F.when(
            seen < long_words * base, seen + n * base + 1).otherwise(seen))

    def span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("at"), (last - first + 1).alias("n"))

    def spans(filled: Column, counts: Column, backwards: Column) -> Column:
        def ahead(at: Column, i: Column) -> Column:
            return _bound(reach(counts, i), lambda seen: F.when(
                seen >= long_words * base, span(at, F.get(filled, i + seen % base - 1))))

        def back(at: Column, i: Column) -> Column:
            new = lambda seen: F.floor(seen / base) - F.get(counts, i) >= long_words
            return _bound(reach(backwards, F.size(counts) - 1 - i), lambda seen: F.when(
                new(seen), span(F.get(filled, i - seen % base + 1), at)))

        return F.filter(F.concat(F.transform(filled, ahead), F.transform(filled, back)), lambda s: s.isNotNull())

    filled = F.filter(F.transform(words, lambda n, i: F.when(n > 0, i)), lambda i: i.isNotNull())
    counts = F.transform(F.filter(words, lambda n: n > 0), lambda n: F.least(n, F.lit(long_words)))
    return _bound(filled, lambda f: _bound(counts, lambda c: _bound(F.reverse(c), lambda b: spans(f, c, b))))


def passages(text: Column, mean_lines: int = MEAN_LINES, long_words: int = LONG_WORDS) -> Column:
    """Runs of lines to look up: ``at``, ``n`` and ``hash`` of each.

    These are the shortest runs of ``long_words`` words, and chunks of several
    lines with fewer words.
    """

    def short(words: Column, chunk: Column) -> Column:
        total = F.aggregate(F.slice(words, chunk["at"] + 1, chunk["n"]), F.lit(0), lambda a, n: a + n)
        return (chunk["n"] > 1) & total.between(1, long_words - 1)

    def hashed(lines: Column, words: Column) -> Column:
        chunks = F.filter(_chunk_spans(lines, mean_lines, long_words), lambda c: short(words, c))
        return _bound(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: F.transform(
            F.concat(_long_spans(words, long_words), chunks),
            lambda s: F.struct(s["at"].alias("at"), s["n"].alias("n"), F.xxhash64(F.slice(hashes, s["at"] + 1, s["n"])).alias("hash"))))

    return _bound(_lines(text), lambda lines: _bound(
        F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+"))), lambda words: hashed(lines, words)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Lines that stand earlier already: ``doc_id``, ``at``, ``n`` and their ``passage``.

    Occurrences go by document id and place in the text, and one that overlaps
    the first does not count.  Hashes find the candidates and travel alone.
    Each line is then asked for once, and the text of its first occurrence goes
    to the documents of the others, for comparison with what stands there.
    """
    spots = written(docs.select("doc_id", F.inline(passages(F.col("text")))), "line-passages")
    firsts = spots.groupBy("hash").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("times"))
    firsts = firsts.where("times > 1").select("hash", F.col("first.doc_id").alias("first_id"), F.col("first.at").alias("first_at"))
    later = spots.join(firsts, "hash").where("doc_id != first_id OR at >= first_at + n")
    before = Window.partitionBy("doc_id").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, -1)
    skip = F.greatest(F.coalesce(F.max(F.col("at") + F.col("n")).over(before), F.lit(0)) - F.col("at"), F.lit(0))
    asked = later.withColumn("skip", skip).where("skip < n").select(
        "doc_id", (F.col("at") + F.col("skip")).alias("at"), (F.col("n") - F.col("skip")).alias("n"),
        "first_id", (F.col("first_at") + F.col("skip")).alias("first_at"))
    asked = written(asked, "line-passages")
    wanted = asked.select("first_id", "first_at", "n").distinct().groupBy(F.col("first_id").alias("doc_id")).agg(
        F.collect_list(F.struct("first_at", "n")).alias("wanted"))
    sources = matchable(docs.select("doc_id", "text"), "doc_id", asked.select("first_id"))
    texts = sources.join(wanted, "doc_id").select(
        F.col("doc_id").alias("first_id"),
        F.inline(_bound(_lines(F.col("text")), lambda lines: F.transform("wanted", lambda w: F.struct(
            w["first_at"].alias("first_at"), w["n"].alias("n"), _passage(lines, w["first_at"], w["n"]).alias("passage"))))))
    return asked.join(texts, ["first_id", "first_at", "n"]).select("doc_id", "at", "n", "passage")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without later occurrences of repeated passages, and with ``removed_chunks``.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns stay.  Lines
    go only if their bytes equal those of the first occurrence, and
    ``removed_chunks`` counts the gaps they leave.  A null text becomes empty,
    and so does a text of which only blank lines are left.  Very long texts are
    worked on whole.  Documents without repeated passages are not shuffled.
    """
    repeats = written(repeated_passages(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "n", "passage"))).alias("repeats")), "line-repeats")

    def end(gone: Column, i: Column) -> Column:
        return F.coalesce(F.get(gone, i)["at"] + F.get(gone, i)["n"], F.lit(0))

    def cut(lines: Column, gone: Column) -> Column:
        kept = F.transform(F.sequence(F.lit(0), F.size(gone)), lambda i: F.slice(
            lines, end(gone, i - 1) + 1, F.coalesce(F.get(gone, i)["at"], F.size(lines)) - end(gone, i - 1)))
        gaps = F.filter(gone, lambda g, i: (i == 0) | (g["at"] > end(gone, i - 1)))
        return F.struct(F.array_join(F.flatten(kept), "\n").alias("text"), F.size(gaps).alias("gaps"))

    def compared(lines: Column) -> Column:
        same = F.filter("repeats", lambda r: _passage(lines, r["at"], r["n"]) == r["passage"])
        return _bound(F.transform(same, lambda r: F.struct(r["at"].alias("at"), r["n"].alias("n"))), lambda gone: cut(lines, gone))

    rows = marked(docs.select(F.struct("*").alias("row")), F.col("row.doc_id"), repeats.select("doc_id"), "repeating")
    text = F.coalesce("row.text", F.lit(""))
    cleaned = rows.where("repeating").join(repeats, F.col("row.doc_id") == F.col("doc_id"), "left").select(
        "row", F.when(F.col("repeats").isNotNull(), _bound(_lines(text), compared)).alias("cut"))
    left = F.when(F.col("cut.gaps") > 0, F.when(F.col("cut.text").rlike(r"\S"), F.col("cut.text")).otherwise(""))
    parts = (
        cleaned.select("row", F.coalesce(left, text).alias("text"), F.coalesce("cut.gaps", F.lit(0)).alias("gaps")),
        rows.where("not repeating").select("row", text.alias("text"), F.lit(0).alias("gaps")),
    )
    return parts[0].union(parts[1]).select(
        *((F.col("text") if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns if c != "removed_chunks"),
        F.col("gaps").alias("removed_chunks"),
    )
