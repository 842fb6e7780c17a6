"""Held-out evaluation of binary classifiers from a table of predictions.

Every function takes predictions (one row per scored row, with a 0/1 label,
a raw score and a 0.0/1.0 prediction) and the columns that name a model run,
and returns one row per run.  Confusion counts and the derived metrics are
one aggregate pass.  The exact AUC and ROC curve work on per-score counts and
running totals (see ``preceding_sums``), so a model with billions of scored
rows is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import safe_ratio
from blotter.operators.ordered import preceding_sums

# Order in which models are listed; earlier models win ties on a metric.
MODEL_ORDER = ["logistic_regression", "random_forest", "gbt"]


def confusion_counts(
    pred: DataFrame, group: Sequence[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """tn, fp, fn, tp per group; empty cells are 0."""
    y, p = F.col(label), F.col(prediction)
    return pred.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1) & (p == 0.0)).alias("fn"),
        F.count_if((y == 1) & (p == 1.0)).alias("tp"),
    )


def _term(num: Column, den: Column) -> Column:
    """num / den, with a zero denominator counting as 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy and class-size-weighted precision, recall and F1 from confusion counts.

    Weighted F1 averages the two classes' F1 by class size; it is not the
    positive class's F1.  Weighted recall always equals accuracy.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    w0 = _term(tn + fp, total)
    w1 = _term(tp + fn, total)
    accuracy = _term(tn + tp, total)
    precision = w0 * _term(tn, tn + fn) + w1 * _term(tp, tp + fp)
    f1 = w0 * _term(2 * tn, 2 * tn + fp + fn) + w1 * _term(2 * tp, 2 * tp + fp + fn)
    return confusion.withColumns(
        {
            "accuracy": accuracy,
            "weighted_precision": precision,
            "weighted_recall": accuracy,
            "weighted_f1": f1,
        }
    )


def score_counts(pred: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return pred.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_auc(
    pred: DataFrame, group: Sequence[str], label: str = "label", score: str = "raw_score"
) -> DataFrame:
    """rows and exact AUC per group: P(positive scores higher), ties counting one half.

    NULL when a group lacks either class.  No binning: the sum runs over
    every distinct score.
    """
    counts = score_counts(pred, group, label, score)
    cum = preceding_sums(counts, group, score, ["neg"])
    pairs = F.col("pos").cast("double") * (
        F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2.0
    )
    per_group = cum.groupBy(*group).agg(
        F.sum(pairs).alias("_u"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        F.col("_u") / (F.col("_p").cast("double") * F.col("_n").cast("double")),
    )
    return per_group.select(
        *group, (F.col("_p") + F.col("_n")).cast("bigint").alias("rows"), auc.alias("auc")
    )


def roc_curve(
    pred: DataFrame, group: Sequence[str], label: str = "label", score: str = "raw_score"
) -> DataFrame:
    """tpr and fpr at every distinct score threshold t (rows with score >= t)."""
    counts = score_counts(pred, group, label, score)
    cum = preceding_sums(counts, group, score, ["pos", "neg"])
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    joined = cum.join(totals, on=list(group))
    return joined.select(
        *group,
        F.col(score).alias("threshold"),
        safe_ratio(F.col("_p") - F.col("pos_before"), F.when(F.col("_p") > 0, F.col("_p"))).alias("tpr"),
        safe_ratio(F.col("_n") - F.col("neg_before"), F.when(F.col("_n") > 0, F.col("_n"))).alias("fpr"),
    )


def model_position(model: Column) -> Column:
    """Listing position of a model name; unknown names come after, by name."""
    position = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        position = F.when(model == name, F.lit(i)).otherwise(position)
    return position


def leaderboard(
    pred: DataFrame, run: str = "run_id", model: str = "model"
) -> DataFrame:
    """All held-out metrics per (run, model), ranked by AUC within each run.

    Ties on AUC keep the listing order of the models; a NULL AUC ranks last.
    The ranking window holds one row per model of a run.
    """
    group = [run, model]
    metrics = classification_metrics(confusion_counts(pred, group))
    aucs = roc_auc(pred, group).drop("rows")
    board = metrics.join(aucs, on=group, how="left")
    w = Window.partitionBy(run).orderBy(
        F.col("auc").desc_nulls_last(), model_position(F.col(model)), F.col(model)
    )
    return board.withColumn("rank", F.row_number().over(w).cast("int")).select(
        run, model, "rank", "auc", "accuracy", "weighted_precision", "weighted_recall",
        "weighted_f1", "tn", "fp", "fn", "tp",
    )


def calibration(
    pred: DataFrame, group: Sequence[str], label: str = "label", probability: str = "probability", buckets: int = 10
) -> DataFrame:
    """Mean predicted probability and share of positives, by bucket of equal width.

    Bucket ``b`` begins at the double nearest to ``b / buckets``.  The edges are
    compared, not computed from the probability, so a value on an edge never
    falls below it.  Probability 1 belongs to the last bucket.
    """
    bucket = sum((F.when(F.col(probability) >= b / buckets, 1).otherwise(0) for b in range(1, buckets)), F.lit(0))
    return pred.groupBy(*group, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg((F.col(label) == 1).cast("double")).alias("arrest_rate"),
    )


def code_drift(
    rows: DataFrame, features: Sequence[str], run: str = "run_id", time: str = "trained_at"
) -> DataFrame:
    """How the share and dictionary code of every value moved from run to run.

    ``rows`` holds the training rows of several runs.  Each run but the first is
    compared with the one before it, by the earliest ``time``.  The code of a
    value is its place by count, ties by value, as string indexers give it.  A
    value that one of the two runs lacks has count and share 0 and no code there.

    Windows and joins work on one row for each run and distinct value.
    """
    runs = rows.groupBy(run).agg(F.min(time).alias("_at"), F.count(F.lit(1)).alias("_rows"))
    pairs = runs.select(run, F.lag(run).over(Window.orderBy("_at", run)).alias(f"previous_{run}")).where(
        F.col(f"previous_{run}").isNotNull())
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features)))
    counts = rows.select(run, named.alias("_named")).select(run, "_named.*").where("value is not null").groupBy(
        run, "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(run, "feature").orderBy(F.desc("n"), "value"))
    coded = counts.join(runs, run).select(
        run, "feature", "value", "n", (F.col("n") / F.col("_rows")).alias("share"), (place - 1).cast("double").alias("code"))
    keys = [run, f"previous_{run}", "feature", "value"]
    now = coded.join(pairs, run).select(*keys, "n", "share", "code")
    measures = [F.col(c).alias(f"previous_{c}") for c in ("n", "share", "code")]
    before = coded.withColumnRenamed(run, f"previous_{run}").join(pairs, f"previous_{run}").select(*keys, *measures)
    both = now.join(before, keys, "full")
    for c in ("n", "previous_n", "share", "previous_share"):
        both = both.withColumn(c, F.coalesce(c, F.lit(0)))
    return both.select(
        *keys, "previous_n", "n", "previous_share", "share", (F.col("share") - F.col("previous_share")).alias("share_change"),
        "previous_code", "code", (~F.col("code").eqNullSafe(F.col("previous_code"))).alias("stale"))


def auc_differences(
    pred: DataFrame,
    run: str = "run_id",
    model: str = "model",
    key: str = "incident_id",
    label: str = "label",
    score: str = "raw_score",
) -> DataFrame:
    """AUC of every two models of a run on the rows both scored, and the standard error of the difference.

    The error follows from each row's placement: for a positive the share of
    negatives that score lower, for a negative the share of positives that score
    higher, ties counting one half.  What varies is the gap between a row's two
    placements, so models that err on the same rows have a small error.

    Rows with equal label and scores are summed up first.  Placements come from
    running totals over distinct scores, never from one task per pair of models.
    """
    group = [run, "model_a", "model_b"]
    sides = [
        pred.select(run, key, label, F.col(model).alias(f"model_{s}"), F.col(score).alias(f"score_{s}")) for s in "ab"
    ]
    both = sides[0].join(sides[1], [run, key, label]).where("model_a < model_b")
    cells = both.groupBy(*group, label, "score_a", "score_b").agg(F.count(F.lit(1)).alias("n"))
    positive = F.col(label) == 1

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0))

    scored = F.explode(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab")))
    counts = cells.select(*group, label, "n", scored.alias("_scored")).groupBy(
        *group, F.col("_scored.side").alias("side"), F.col("_scored.score").alias("score")
    ).agg(total(F.col("n"), positive).alias("pos"), total(F.col("n"), ~positive).alias("neg"))
    totals = cells.groupBy(*group).agg(total(F.col("n"), positive).alias("_p"), total(F.col("n"), ~positive).alias("_n"))
    lower = F.try_divide(F.col("neg_before") + F.col("neg") / 2, F.col("_n"))
    higher = 1 - F.try_divide(F.col("pos_before") + F.col("pos") / 2, F.col("_p"))
    placed = preceding_sums(counts, [*group, "side"], "score", ["pos", "neg"]).join(totals, group).select(
        *group, "side", "score", lower.alias("lower"), higher.alias("higher"))
    for s in "ab":
        side = placed.where(F.col("side") == s).select(
            *group, F.col("score").alias(f"score_{s}"), F.col("lower").alias(f"_lower_{s}"), F.col("higher").alias(f"_higher_{s}"))
        cells = cells.join(side, [*group, f"score_{s}"]).withColumn(
            f"_place_{s}", F.when(positive, F.col(f"_lower_{s}")).otherwise(F.col(f"_higher_{s}")))
    n, gap = F.col("n"), F.col("_place_a") - F.col("_place_b")

    def spread(where: Column) -> Column:
        """Sample variance of the gap over a class, divided by the size of the class."""
        size, first, second = (F.sum(F.when(where, v)) for v in (n, n * gap, n * gap * gap))
        return F.when(size >= 2, F.greatest(second - first * first / size, F.lit(0.0)) / (size - 1) / size)

    def auc(place: str) -> Column:
        return F.sum(F.when(positive, n * F.col(place))) / F.sum(F.when(positive, n))

    return cells.groupBy(*group).agg(
        F.sum("n").alias("rows"),
        auc("_place_a").alias("auc_a"),
        auc("_place_b").alias("auc_b"),
        F.sqrt(spread(positive) + spread(~positive)).alias("standard_error"),
    )
