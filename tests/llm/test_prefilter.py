"""The bitmap never hides a match, and hides nearly all rows without one."""

from pyspark.sql import functions as F

from blotter.llm.line_chunks import drop_repeated_chunks
from blotter.llm.prefilter import marked, matchable


def test_no_match_is_lost(spark):
    rows = spark.range(50_000).select((F.col("id") - 20_000).alias("doc_id"), F.lit("x").alias("Bitmap"))
    ids = rows.where("doc_id % 10 = 3").select("doc_id")
    found = marked(rows, F.col("doc_id"), ids, "hit")
    assert found.columns == ["doc_id", "Bitmap", "hit"] and found.count() == 50_000
    assert found.where("doc_id % 10 = 3 and not hit").count() == 0
    assert found.where("doc_id % 10 <> 3 and hit").count() < 50
    assert matchable(rows, "doc_id", ids.limit(0)).count() == 0


def test_clashing_columns_pass_through_line_dedup(spark):
    passage = "\n".join(f"made up line {i} of a passage that two documents share word by word" for i in range(8))
    docs = spark.createDataFrame(
        [(1, passage, 7, 1), (2, f"begin\n{passage}\nend", 8, 2), (3, None, 9, 3)], "doc_id long, text string, _repeats int, row int")
    got = drop_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, passage, 7, 1, 0), (2, "begin\nend", 8, 2, 1), (3, "", 9, 3, 0)]
