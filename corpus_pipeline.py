"""From raw documents to subword pieces for training, in five stages.

Each stage takes the documents that the one before kept and works on all of
them.  Its result is written and reread, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import line_chunks, mixing, pieces, resampling, token_groups
from blotter.llm.storage import written
from blotter.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that do not resemble text labelled as good."""
    labels = read_table(spark, root, "labels")
    return resampling.keep_sample(docs, resampling.fit_ratio(docs, labels))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages that stand in an earlier document.

    A document that consists of such passages only is dropped.
    """
    cleaned = line_chunks.drop_repeated_chunks(docs)
    left = cleaned.where((F.col("text") != "") | (F.col("removed_chunks") == 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    groups = token_groups.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return mixing.mix(docs).where("drawn").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids with their source spans, and whether they decode to the text."""
    encoded = pieces.encode_texts(
        docs.select("doc_id", "lang", "source", "text"), pieces.default_model(), decoded="decoded")
    return encoded.select(
        "doc_id", "lang", "source", "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
