"""Sample documents so that sources, languages and topics reach target shares.

The words of the corpus are counted by source, language and topic.  Iterative
proportional fitting scales these counts until the totals of each dimension
meet their targets, and the ratio of fitted to real count sets how likely a
document of that cell is to be drawn.  The size of the sample is a given share
of all words.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import written

log = logging.getLogger(__name__)

TOPICS = {
    "licence": r"Licen[sc]e|Copyright",
    "contact": r"@|\+\d",
    "table": r" \| ",
    "code": r"[{};]\n",
}
OTHER_TOPIC = "prose"
TEMPERS = {"source": 0.9, "lang": 0.9, "topic": 1.0}
ROUNDS = 4
MOST_PASSES = 10
TOLERANCE = 1e-4
BROADCAST_CELLS = 20_000
SAMPLE_SHARE = 0.85
SEED = 5


def topic_of(text: Column, rules: Mapping[str, str] = TOPICS) -> Column:
    """Name of the first rule whose pattern occurs in ``text``."""
    topic = F.lit(OTHER_TOPIC)
    for name, pattern in reversed(rules.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def with_cells(docs: DataFrame, rules: Mapping[str, str] = TOPICS) -> DataFrame:
    """``doc_id``, all columns as ``row``, and ``_source``, ``_lang``, ``_topic`` and ``_words``.

    Nulls count as ''.  A column ``topic`` is taken as it is; without one, the
    ``rules`` tell the topic from the text.
    """
    given = next((c for c in docs.columns if c.lower() == "topic"), None)
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.length(text) - F.length(F.translate(text, " \n\t", "")) + F.when(text != "", 1).otherwise(0)
    return docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        F.coalesce(F.col("source"), F.lit("")).alias("_source"),
        F.coalesce(F.col("lang"), F.lit("")).alias("_lang"),
        (F.coalesce(F.col(given).cast("string"), F.lit("")) if given else topic_of(text, rules)).alias("_topic"),
        words.cast("double").alias("_words"),
    )


def tempered_targets(cells: DataFrame, tempers: Mapping[str, float] = TEMPERS) -> dict[str, DataFrame]:
    """Target shares (value, share) of each dimension: real shares to a power.

    A power below 1 lifts small sources and languages over large ones.
    """
    targets = {}
    for name, power in tempers.items():
        raised = cells.groupBy(F.col(f"_{name}").alias("value")).agg(F.pow(F.sum("_words"), F.lit(power)).alias("share"))
        targets[name] = raised.withColumn("share", F.col("share") / F.sum("share").over(Window.partitionBy()))
    return targets


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """``cells`` with ``_fitted``: word counts that meet the target shares.

    Values without a target get nothing, and targets without words are left
    out.  Fitting stops when the totals of every dimension are within
    ``TOLERANCE`` of their targets.  Where the cells cannot meet them all, it
    ends after ``ROUNDS * MOST_PASSES`` rounds with a warning that says how far
    off the worst total is.
    """
    fitted = cells.where("_words > 0").withColumn("_fitted", F.col("_words"))
    for name, shares in targets.items():
        fitted = fitted.join(shares.select(F.col("value").alias(f"_{name}"), F.col("share").alias(f"_{name}_share")), f"_{name}")
    total = cells.agg(F.sum("_words")).first()[0] or 0.0

    def excess(name: str) -> Column:
        aim = F.col(f"_{name}_share") * total
        return F.sum("_fitted").over(Window.partitionBy(f"_{name}")) / aim

    fitted = written(fitted.where(" and ".join(f"_{name}_share > 0" for name in targets)), "mixing")
    for _ in range(MOST_PASSES):
        for name in [*targets] * ROUNDS:
            fitted = fitted.withColumn("_fitted", F.col("_fitted") / excess(name))
        fitted = written(fitted, "mixing")
        off = fitted.select(*(F.abs(excess(name) - 1).alias(name) for name in targets)).agg(*(F.max(name) for name in targets)).first()
        worst = max((x for x in off if x is not None), default=0.0)
        if worst < TOLERANCE:
            break
    else:
        log.warning("the targets cannot all be met; the worst total is off by %.2g of its target", worst)
    return fitted.select(*cells.columns, "_fitted")


def sampling_scale(fitted: DataFrame, sample_share: float) -> float:
    """Factor from the ratio of fitted to real words to the probability of a draw.

    With probabilities of 1 at most, the expected sample has ``sample_share``
    of all words.  Cells too small for their part are taken whole, and the
    others make up for what these lack.
    """
    aim = sample_share * (fitted.agg(F.sum("_words")).first()[0] or 0.0)
    scale = 0.0
    while True:
        whole = F.col("_fitted") * scale >= F.col("_words")
        taken, free = fitted.agg(F.sum(F.when(whole, F.col("_words"))), F.sum(F.when(~whole, F.col("_fitted")))).first()
        wider = (aim - (taken or 0.0)) / free if free else scale
        if wider <= scale * (1 + TOLERANCE):
            return scale
        scale = wider


def mix(
    docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, rules: Mapping[str, str] = TOPICS,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """``docs`` with ``topic``, ``words``, ``probability`` and ``drawn``.

    The sample is expected to have ``sample_share`` of the words that have
    targets.  Its shares meet the targets except where a cell has too few
    words; such a cell is drawn whole.  A document without words has no share
    and is always drawn.  The draw depends on the document id only.  ``docs``
    has ``doc_id``, ``text``, ``source`` and ``lang``; other columns stay, except
    ones named like the new columns.  Very long texts count with all their words.
    """
    known = with_cells(docs, rules)
    keys = ["_source", "_lang", "_topic"]
    cells = written(known.groupBy(*keys).agg(F.sum("_words").alias("_words")), "mixing")
    fitted = rake(cells, targets or tempered_targets(cells))
    ratio = F.col("_fitted") / F.col("_words")
    rates = fitted.select(*keys, F.least(ratio * sampling_scale(fitted, sample_share), F.lit(1.0)).alias("_rate"))
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) / F.lit(float(1 << 53))
    rate = F.when(F.col("_words") == 0, 1.0).otherwise(F.coalesce("_rate", F.lit(0.0)))
    added = ("topic", "words", "probability", "drawn")
    return known.join(rates, keys, "left").select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in added),
        F.col("_topic").alias("topic"),
        F.col("_words").cast("long").alias("words"),
        rate.alias("probability"),
        (draw < rate).alias("drawn"),
    )
