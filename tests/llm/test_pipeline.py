"""Each stage of the corpus pipeline does its own job on what it is given."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import data_root

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet").withColumn("log_weight", F.lit(1))


def test_bad_text_goes_and_good_text_stays(spark, docs, root):
    kept = STAGES["quality classifier"](spark, docs, root)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(f"{root}/labels.parquet")
    shares = {r.quality: r.kept for r in labels.join(docs, "doc_id").join(kept.select("doc_id", F.lit(1).alias("k")), "doc_id", "left")
              .groupBy("quality").agg((F.count("k") / F.count("*")).alias("kept")).collect()}
    assert shares[1] > 0.95 and shares.get(0, 0) < 0.2


def test_repeated_passages_and_near_copies_go(spark, docs, root):
    # Made-up texts: a shared passage of over 50 words, and a copy with one word changed.
    passage = "\n".join(f"line {i} of a shared passage with a few words more" for i in range(9))
    own = " ".join(f"word{i}" for i in range(120))
    rows = [(1, passage, "en", "a", 1), (2, f"{own}\n{passage}", "en", "a", 1), (3, own.replace("word60 ", "other "), "en", "b", 1), (4, None, None, None, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cut = STAGES["line dedup"](spark, made, root)
    assert {r.doc_id: r.text for r in cut.collect()} == {1: passage, 2: own, 3: rows[2][1], 4: ""}
    assert cut.where("n_chars <> length(text)").count() == 0
    single = STAGES["n-gram Jaccard join"](spark, cut, root)
    assert single.columns == made.columns and sorted(r.doc_id for r in single.collect()) == [1, 2, 4]


def test_mixing_draws_whole_documents(spark, docs, root):
    drawn = STAGES["mixing sources to target weights"](spark, docs, root)
    assert drawn.columns == docs.columns
    assert drawn.exceptAll(docs).count() == 0 and 0.5 * docs.count() < drawn.count() <= docs.count()


def test_pieces_give_the_texts_back(spark, docs, root):
    encoded = STAGES["SentencePiece encoding and decoding"](spark, docs, root)
    assert encoded.count() == docs.count() and encoded.where("not lossless").count() == 0


def test_whole_pipeline(spark, root):
    found = corpus_pipeline.run(spark, root)
    assert 0 < found.count() < spark.read.parquet(f"{root}/documents.parquet").count()
