"""Ready corpus jobs, each a function of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import binary_codes, html_text, lattice, line_chunks, mixing, pieces, resampling, superminhash, token_groups
from blotter.sources.tables import read_table

QUERY_STEP = 20
HELD_OUT_PART, PARTS = 2, 7
LINK_WORDS, LINK_PERCENT = 4, 85
COPY_WORDS, COPY_PERCENT = 3, 85


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page and its length."""
    pages = html_text.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's subword ids and of the text they decode to."""
    return pieces.encoding_digests(read_table(spark, root, "documents"), pieces.default_model())


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """How much each document looks like good text, and whether it is kept."""
    docs = read_table(spark, root, "documents")
    return resampling.resample(docs, resampling.fit_ratio(docs, read_table(spark, root, "labels")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return binary_codes.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % PARTS == HELD_OUT_PART
    docs = read_table(spark, root, "documents").withColumn("learned", ~held_out)
    return lattice.score_texts(docs, pieces.default_model()).withColumn("held_out", held_out)


def mixture_draw(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be drawn for the mixture, and whether it is."""
    return mixing.mix(read_table(spark, root, "documents")).drop("text")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages that stand elsewhere already."""
    return line_chunks.drop_repeated_chunks(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return token_groups.near_duplicates(read_table(spark, root, "documents"), LINK_WORDS, LINK_PERCENT)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document, and whether it is the one to keep."""
    return superminhash.group_near_copies(read_table(spark, root, "documents"), COPY_WORDS, COPY_PERCENT)
