"""Descriptive analytics over current incidents.

Each job merges the raw versioned export into current incidents (latest
version per incident, only the columns the job needs) and answers one
question about them: what is reported, where, when, and how often it ends in
an arrest.  Text keys are compared and sorted exactly as stored (code-point
order); a NULL key forms a group of its own unless the job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import normalize_text, occurrence_time, safe_ratio
from blotter.operators.aggregates import (
    count_by,
    min_support,
    overall_rate,
    rate_by_group,
    share_within,
    top_counts,
    top_k,
    top_k_per_group,
)
from blotter.operators.series import close_series
from blotter.operators.sql import sql_query
from blotter.plans.common import current_incidents

# Longest time between two incidents of a series.
REPEAT_DAYS = 14

# Offense categories that get their own column in the district cross-tab,
# as (column name, exact category text).
CROSSTAB_CATEGORIES = [
    ("theft", "THEFT"),
    ("battery", "BATTERY"),
    ("criminal_damage", "CRIMINAL DAMAGE"),
    ("narcotics", "NARCOTICS"),
    ("assault", "ASSAULT"),
]

LOCATION_HOTSPOTS_SQL = """
SELECT location_description, COUNT(*) AS n
FROM current_incidents
WHERE location_description IS NOT NULL
GROUP BY location_description
ORDER BY n DESC, location_description ASC
LIMIT {k}
"""


def category_distribution(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent offense categories among current incidents."""
    current = current_incidents(spark, root, ["primary_type"])
    return top_counts(current, "primary_type", k)


def location_hotspots(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL location descriptions, through Spark SQL."""
    current = current_incidents(spark, root, ["location_description"])
    return sql_query(current, "current_incidents", LOCATION_HOTSPOTS_SQL.format(k=int(k)))


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents per stored year, NULL year first, then ascending."""
    current = current_incidents(spark, root, ["year"])
    return count_by(current, "year").orderBy(F.col("year").asc_nulls_first())


def trend_series(spark: SparkSession, root: str) -> DataFrame:
    """The yearly series behind the trend chart: non-NULL years, ascending."""
    current = current_incidents(spark, root, ["year"])
    known = current.where(F.col("year").isNotNull())
    return count_by(known, "year").orderBy("year")


def overall_arrest_rate(spark: SparkSession, root: str) -> DataFrame:
    """positives, total and pct of current incidents that ended in an arrest."""
    current = current_incidents(spark, root, ["arrest"])
    return overall_rate(current, "arrest")


def arrest_rate_by_category(
    spark: SparkSession, root: str, min_rows: int = 100, k: int = 15
) -> DataFrame:
    """The ``k`` categories with the highest arrest rate among those with ``min_rows``+ incidents."""
    current = current_incidents(spark, root, ["primary_type", "arrest"])
    rates = min_support(rate_by_group(current, "primary_type"), "n", min_rows)
    ranked = top_k(
        rates, [F.col("rate").desc_nulls_last(), F.col("primary_type").asc_nulls_first()], k
    )
    return ranked.select("primary_type", "n", "rate")


def analytics_report(spark: SparkSession, root: str) -> DataFrame:
    """The four classic analyses in one table of (section, rank, key, n, rate).

    All sections read the same narrow current-incidents plan; Spark reuses
    its shuffle across the branches of the union.
    """
    current = current_incidents(
        spark, root, ["primary_type", "location_description", "year", "arrest"]
    )
    null_rate = F.lit(None).cast("double")

    def ranked(df: DataFrame, section: str, key, order) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.row_number().over(_global_order(order)).cast("int").alias("rank"),
            key.cast("string").alias("key"),
            F.col("n").cast("bigint").alias("n"),
            (F.col("rate") if "rate" in df.columns else null_rate).alias("rate"),
        )

    categories = top_counts(current, "primary_type", 10)
    locations = top_counts(current.where(F.col("location_description").isNotNull()), "location_description", 10)
    years = count_by(current, "year")
    overall = current.agg(
        F.count(F.lit(1)).alias("n"),
        safe_ratio(F.count_if(F.col("arrest")), F.count(F.lit(1))).alias("rate"),
    )
    rates = top_k(
        min_support(rate_by_group(current, "primary_type"), "n", 100),
        [F.col("rate").desc_nulls_last(), F.col("primary_type").asc_nulls_first()],
        15,
    )
    parts = [
        ranked(categories, "category", F.col("primary_type"),
               [F.col("n").desc(), F.col("primary_type").asc_nulls_first()]),
        ranked(locations, "location", F.col("location_description"),
               [F.col("n").desc(), F.col("location_description").asc_nulls_first()]),
        ranked(years, "year", F.col("year"), [F.col("year").asc_nulls_first()]),
        ranked(overall, "overall", F.lit(None), [F.col("n")]),
        ranked(rates, "rate", F.col("primary_type"),
               [F.col("rate").desc_nulls_last(), F.col("primary_type").asc_nulls_first()]),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _global_order(order):
    # Each ranked section is already reduced to a handful of rows (at most
    # one per year or k per top list), so a global window over it is small.
    return Window.orderBy(*order)


def arrest_rate_by_district(spark: SparkSession, root: str) -> DataFrame:
    """n, arrests and rate per recorded district (NULL its own group)."""
    current = current_incidents(spark, root, ["district", "arrest"])
    return rate_by_group(current, "district")


def arrest_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """n, arrests and rate per hour of occurrence (unparsed times form the NULL hour)."""
    current = current_incidents(spark, root, ["date_text", "arrest"])
    with_hour = current.withColumn("hour", F.hour(occurrence_time("date_text")))
    return rate_by_group(with_hour, "hour")


def arrest_rate_by_location(spark: SparkSession, root: str, min_rows: int = 100) -> DataFrame:
    """Arrest rate of every location description with at least ``min_rows`` incidents."""
    current = current_incidents(spark, root, ["location_description", "arrest"])
    known = current.where(F.col("location_description").isNotNull())
    return min_support(rate_by_group(known, "location_description"), "n", min_rows)


def arrest_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """n, arrests and rate per stored year (NULL its own group)."""
    current = current_incidents(spark, root, ["year", "arrest"])
    return rate_by_group(current, "year")


def domestic_arrest_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """n, arrests and rate per (category, domestic flag), NULL flag its own group."""
    current = current_incidents(spark, root, ["primary_type", "domestic", "arrest"])
    return rate_by_group(current, ["primary_type", "domestic"])


def category_by_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current incidents per (stored year, category); absent pairs are not filled."""
    current = current_incidents(spark, root, ["year", "primary_type"])
    return count_by(current, ["year", "primary_type"])


def category_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each category's count and share of its stored year's incidents."""
    current = current_incidents(spark, root, ["year", "primary_type"])
    counts = count_by(current.where(F.col("year").isNotNull()), ["year", "primary_type"])
    return share_within(counts, ["year"]).select("year", "primary_type", "n", "share")


def yoy_change_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in counts per category.

    The previous year is matched by an equi-join on ``year - 1`` over the
    aggregated counts (one row per category and year), so a gap in the years
    gives ``prev_n`` 0 rather than an older year's count.
    """
    current = current_incidents(spark, root, ["year", "primary_type"])
    counts = count_by(current.where(F.col("year").isNotNull()), ["primary_type", "year"])
    previous = counts.select(
        F.col("primary_type").alias("_pt"),
        (F.col("year") + 1).alias("_year"),
        F.col("n").alias("_prev"),
    )
    joined = counts.join(
        previous,
        (counts["primary_type"] == previous["_pt"]) & (counts["year"] == previous["_year"]),
        "left",
    )
    prev_n = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    change = F.col("n") - prev_n
    return joined.select(
        "primary_type",
        "year",
        "n",
        prev_n.alias("prev_n"),
        change.alias("change"),
        F.when(prev_n != 0, change.cast("double") * 100.0 / prev_n).alias("pct_change"),
    )


def daily_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and arrests per calendar day of occurrence; unparsed times left out."""
    current = current_incidents(spark, root, ["date_text", "arrest"])
    days = current.withColumn("day", F.to_date(occurrence_time("date_text")))
    return days.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrest")).alias("arrests")
    )


def monthly_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per (month of occurrence, category); unparsed times left out."""
    current = current_incidents(spark, root, ["date_text", "primary_type"])
    months = current.withColumn(
        "month", F.trunc(F.to_date(occurrence_time("date_text")), "month")
    )
    return count_by(months.where(F.col("month").isNotNull()), ["month", "primary_type"])


def district_category_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded district: total and counts of the main categories, the rest in ``other``.

    One pass of conditional counts; categories are matched by exact text,
    so mixed-case spellings fall into ``other``.
    """
    current = current_incidents(spark, root, ["district", "primary_type"])
    known = current.where(F.col("district").isNotNull())
    main = [text for _, text in CROSSTAB_CATEGORIES]
    counts = [F.count_if(F.col("primary_type") == text).alias(name) for name, text in CROSSTAB_CATEGORIES]
    other = F.count_if(~F.col("primary_type").isin(main) | F.col("primary_type").isNull())
    return known.groupBy("district").agg(
        F.count(F.lit(1)).alias("total"), *counts, other.alias("other")
    )


def top_categories_by_district(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent categories in each recorded district."""
    current = current_incidents(spark, root, ["district", "primary_type"])
    counts = count_by(current.where(F.col("district").isNotNull()), ["district", "primary_type"])
    ranked = top_k_per_group(
        counts, ["district"], [F.col("n").desc(), F.col("primary_type").asc_nulls_first()], k
    )
    return ranked.select("district", F.col("rank").cast("int"), "primary_type", "n")


def top_locations_by_district(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent location descriptions in each recorded district."""
    current = current_incidents(spark, root, ["district", "location_description"])
    known = current.where(F.col("district").isNotNull() & F.col("location_description").isNotNull())
    counts = count_by(known, ["district", "location_description"])
    ranked = top_k_per_group(
        counts, ["district"], [F.col("n").desc(), F.col("location_description").asc()], k
    )
    return ranked.select("district", F.col("rank").cast("int"), "location_description", "n")


def top_blocks(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` street blocks with the most current incidents, with their arrests."""
    current = current_incidents(spark, root, ["block", "arrest"])
    per_block = current.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrest")).alias("arrests")
    )
    return top_k(per_block, [F.col("n").desc(), F.col("block").asc_nulls_first()], k)


def geo_grid_hotspots(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The ``k`` densest 0.01-degree cells of incident positions, with arrests."""
    current = current_incidents(spark, root, ["latitude", "longitude", "arrest"])
    placed = current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = placed.select(
        F.floor(F.col("latitude") * 100.0).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * 100.0).cast("bigint").alias("lon_cell"),
        "arrest",
    )
    per_cell = cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrest")).alias("arrests")
    )
    return top_k(per_cell, [F.col("n").desc(), F.col("lat_cell"), F.col("lon_cell")], k)


def location_text_normalized_counts(spark: SparkSession, root: str) -> DataFrame:
    """Location counts after folding case and white-space variants together.

    ``spellings`` counts the distinct raw texts behind each key.  It is
    computed from a first aggregate by (key, raw text), which also shrinks
    the data before the per-key count.
    """
    current = current_incidents(spark, root, ["location_description"])
    keyed = current.withColumn("location_key", normalize_text("location_description"))
    keyed = keyed.where(F.col("location_key").isNotNull() & (F.col("location_key") != ""))
    per_spelling = count_by(keyed, ["location_key", "location_description"])
    return per_spelling.groupBy("location_key").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("spellings")
    )


def repeat_incident_series(spark: SparkSession, root: str) -> DataFrame:
    """Places hit repeatedly: incidents of one category on one block, at most 14 days apart."""
    current = current_incidents(spark, root, ["block", "primary_type", "date_text", "arrest"])
    timed = current.select(
        "block", "primary_type", occurrence_time("date_text").alias("at"),
        F.when(F.col("arrest"), 1).otherwise(0).cast("bigint").alias("arrests"),
    ).where(F.col("at").isNotNull())
    series = close_series(timed, ["block", "primary_type"], "at", REPEAT_DAYS, ["arrests"])
    return series.where(F.col("n") >= 2)
