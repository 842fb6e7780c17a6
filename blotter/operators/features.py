"""Feature encoding for the arrest models.

Text features are coded by ``StringIndexer`` (code 0 for the most frequent
training value, ties alphabetical); rows with a value unseen in training are
dropped.  The coded columns keep their nominal metadata, so tree learners
treat them as unordered categories.  The vector layout is fixed: category
code, hour, domestic code, district.  Only the dictionaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORICAL = ["primary_type", "domestic_str"]
# Vector layout as (input column, reported feature name).
LAYOUT = [
    ("primary_type_code", "primary_type"),
    ("hour", "hour"),
    ("domestic_str_code", "domestic"),
    ("district", "district"),
]
FEATURES = "features"


def feature_pipeline(categorical: Sequence[str] = CATEGORICAL) -> Pipeline:
    """Indexers for the text columns followed by the fixed-layout assembler."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_code", handleInvalid="skip")
        for c in categorical
    ]
    assembler = VectorAssembler(inputCols=[c for c, _ in LAYOUT], outputCol=FEATURES)
    return Pipeline(stages=[*indexers, assembler])


def fit_features(train: DataFrame, weight: str | None = None) -> PipelineModel:
    """Fit the dictionaries on training rows only.

    ``weight`` names the column with the number of rows that a row stands for.
    Codes then go by these numbers, as ``StringIndexer`` only counts rows.
    """
    pipeline = feature_pipeline()
    if weight is None:
        return pipeline.fit(train)
    *indexers, assembler = pipeline.getStages()
    coded = []
    for indexer in indexers:
        column = indexer.getInputCol()
        counts = train.groupBy(column).agg(F.round(F.sum(weight)).alias("_n")).orderBy(F.desc("_n"), column)
        coded.append(StringIndexerModel.from_labels(
            [r[0] for r in counts.collect()], column, indexer.getOutputCol(), indexer.getHandleInvalid()))
    return PipelineModel(stages=[*coded, assembler])


def dictionaries(spark: SparkSession, model: PipelineModel, train: DataFrame) -> DataFrame:
    """(feature, value, n, code) of every fitted dictionary; n is the training count."""
    parts = []
    for stage in model.stages:
        if not hasattr(stage, "labels"):
            continue
        column = stage.getInputCol()
        coded = spark.createDataFrame(
            [(column, value, float(code)) for code, value in enumerate(stage.labels)],
            "feature string, value string, code double",
        )
        counts = train.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(coded.join(counts, "value").select("feature", "value", "n", "code"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def largest_dictionary(model: PipelineModel) -> int:
    return max((len(s.labels) for s in model.stages if hasattr(s, "labels")), default=0)


def as_array(df: DataFrame, column: str = FEATURES) -> DataFrame:
    """Replace the vector column by an array of doubles."""
    return df.withColumn(column, vector_to_array(F.col(column)))
