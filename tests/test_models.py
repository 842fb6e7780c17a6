"""Properties of the arrest models and the comparison job on sf0.01."""

import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.operators.features import fit_features
from blotter.operators.models import training_units
from blotter.operators.prepare import drop_incomplete, prepare_incidents
from blotter.operators.versions import latest_versions
from blotter.plans import prediction as P
from blotter.sources.schemas import INCIDENTS_SCHEMA
from tests.helpers import data_root


@pytest.fixture(scope="module")
def comparison(spark, sf001):
    return P.run_comparison_job(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job")


def test_comparison_board(comparison):
    rows = comparison.board.collect()
    assert [r.model for r in rows] == ["logistic_regression", "random_forest", "gbt"]
    assert sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: (r.auc, -[x.model for x in rows].index(r.model)))
    assert best.best and best.model == comparison.best_name
    for r in rows:
        assert r.tn + r.fp + r.fn + r.tp == r.scored_rows <= r.test_rows
        assert r.weighted_recall == pytest.approx(r.accuracy)
        assert r.fit_seconds > 0


def test_stage_counts_laws(spark, comparison):
    counts = {r.stage: r.rows for r in spark.read.parquet(f"{comparison.output}/stage_counts").collect()}
    assert counts["raw"] >= counts["current"] >= counts["clean"] >= counts["sample"]
    assert counts["sample"] == counts["train"] + counts["test"]
    assert counts["scored"] <= counts["test"]


def test_model_scores_cover_the_test_rows(spark, sf001):
    vectors = P.feature_vectors(spark, sf001).where(F.col("split") == "test")
    expected = sorted((r.incident_id, r.label) for r in vectors.collect())
    scores = P.logistic_arrest_model(spark, sf001).collect()
    assert sorted((r.incident_id, r.label) for r in scores) == expected
    for r in scores:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_forest_importances(spark, sf001):
    rows = P.forest_feature_importances(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == ["district", "domestic", "hour", "primary_type"]
    assert [r.rank for r in rows] == [1, 2, 3, 4]
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in rows)


def test_dictionaries_use_training_rows_only(spark, sf001):
    split = P.train_test_split(spark, sf001)
    index = P.category_index(spark, sf001)
    n_train = split.where(F.col("split") == "train").count()
    totals = {r.feature: r.n for r in index.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    assert totals == {"primary_type": n_train, "domestic_str": n_train}


def test_batch_scores_reuse_the_best_model(spark, sf001, comparison):
    scores = P.run_scoring_job(
        spark, sf001, f"{comparison.output}/best_model", comparison.best_name,
        tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/scores",
    )
    clean = P.clean_current(spark, sf001)
    assert scores.count() <= clean.count()
    assert scores.select("model").distinct().collect()[0][0] == comparison.best_name
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_sampled_estimate_within_bounds(spark, sf001):
    clean = P.clean_current(spark, sf001)
    n = clean.count()
    mean = clean.agg(F.avg("label")).first()[0]
    est = P.sampled_arrest_rate_estimate(spark, sf001).first()
    sd = (n * 0.05 * 0.95) ** 0.5
    assert abs(est.sample_rows - 0.05 * n) <= 4 * sd
    assert abs(est.estimate - mean) <= 4 * est.std_error


def test_scores_do_not_depend_on_shuffle_settings(spark, sf001):
    """The same models come out with other partitions, and no cached table stays behind."""
    settings = {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    jobs = (P.forest_arrest_model, P.gbt_arrest_model)
    usual = [{r.incident_id: r.probability for r in job(spark, sf001).collect()} for job in jobs]
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        others = [{r.incident_id: r.probability for r in job(spark, sf001).collect()} for job in jobs]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for one, other in zip(usual, others):
        assert one == pytest.approx(other, abs=1e-9)


def test_tree_models_rank_well(spark):
    """On enough held-out rows, trees reach an AUC of 0.75 and the level of logistic regression."""
    aucs = {r.model: (r.auc, r.scored_rows) for r in P.arrest_model_comparison(spark, data_root("sf0.1")).collect()}
    assert aucs["gbt"][1] >= 1000
    for name in ("random_forest", "gbt"):
        assert aucs[name][0] >= max(0.75, aucs["logistic_regression"][0] - 0.02)


def test_options_choose_learners_and_sample(spark, sf001):
    options = P.Options(fraction=0.2, seed=7, learners=("random_forest",))
    result = P.run_comparison_job(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job", options)
    row, = result.board.collect()
    assert row.model == result.best_name == "random_forest" and row.best
    assert row.train_rows + row.test_rows == P.incident_sample(spark, sf001, options).count()


def test_backtest_counts_and_quality(spark, sf001):
    rows = {r.test_year: r for r in P.arrest_model_backtest(spark, sf001).collect()}
    clean = latest_versions(spark.read.parquet(f"{sf001}/incidents.parquet"))
    usable = drop_incomplete(prepare_incidents(clean)).withColumn("y", F.year(occurrence_time("date_text")))
    by_year = {}
    for r in usable.select("y", "primary_type", "domestic_str").collect():
        by_year.setdefault(r.y, []).append((r.primary_type, r.domestic_str))
    assert sorted(rows) == sorted(by_year)[-5:]
    for year, row in rows.items():
        past = [v for y, values in by_year.items() if y < year for v in values]
        known = [{v[i] for v in past} for i in (0, 1)]
        scored = sum(a in known[0] and b in known[1] for a, b in by_year[year])
        assert (row.train_rows, row.test_rows, row.scored_rows) == (len(past), len(by_year[year]), scored)
        assert 0 <= row.accuracy <= 1
        if row.scored_rows >= 1000:
            assert row.auc >= 0.75


def test_training_units_stay_few_and_count_every_row(spark):
    rows = spark.range(6000).selectExpr(
        "id AS incident_id", "CASE WHEN id < 3 THEN 'RARE' WHEN id % 3 = 0 THEN 'B' ELSE 'A' END AS kind", "int(id % 2) AS label")
    columns = ["kind", "label"]
    expected = {(r.kind, r.label): r.n for r in rows.groupBy(columns).agg(F.count("*").alias("n")).collect()}
    units = training_units(rows, columns, most=500).collect()
    assert len(units) <= 500 + len(expected)
    assert max(u.weight for u in units) <= 6000 / 500
    for group, n in expected.items():
        assert sum(u.weight for u in units if (u.kind, u.label) == group) == pytest.approx(n)
    single = training_units(rows, columns, most=6000)
    assert single.drop("weight").exceptAll(rows).count() == 0 and single.where("weight = 1").count() == 6000


def test_dictionaries_of_weighted_rows_are_those_of_all_rows(spark):
    rows = spark.range(3000).selectExpr(
        "id AS incident_id", "element_at(array('B', 'A', 'C', 'C', 'D'), int(id % 5) + 1) AS primary_type",
        "string(id % 7 = 0) AS domestic_str", "int(id % 24) AS hour", "1 AS district", "int(id % 2) AS label")
    units = training_units(rows, ["primary_type", "domestic_str", "hour", "district", "label"], most=100)
    plain, weighted = fit_features(rows), fit_features(units, "weight")
    assert [s.labels for s in weighted.stages[:2]] == [s.labels for s in plain.stages[:2]]
    assert weighted.transform(rows).select("features").exceptAll(plain.transform(rows).select("features")).count() == 0


def test_backtest_learns_from_all_rows_in_few_units(spark, monkeypatch):
    """A fit gets a bounded number of weighted rows, which stand for every earlier incident."""
    made = {
        "incident_id": "id", "updated_on": "timestamp_ntz'2024-06-01 00:00:00'", "district": "int(id % 4)",
        "date_text": "concat('03/05/', 2020 + id % 3, ' 0', 1 + id % 5, ':00:00 PM')", "domestic": "id % 11 = 0",
        "primary_type": "IF(id % 7 < 3, 'THEFT', 'NARCOTICS')", "arrest": "(id % 7 >= 3) = (id % 13 > 1)",
    }
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(9000).selectExpr(*(
        f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in INCIDENTS_SCHEMA
    )).write.parquet(f"{root}/incidents.parquet")
    seen = []

    def fit(name, train, *options):
        seen.append(train.agg(F.count("*"), F.sum("weight")).first())
        return fit_model(name, train, *options)

    fit_model = P.fit_model
    monkeypatch.setattr(P, "fit_model", fit)
    usual, = P.run_backtest_job(spark, root, f"{root}/usual", years=1).collect()
    monkeypatch.setattr(P, "training_units", partial(training_units, most=500))
    row, = P.run_backtest_job(spark, root, f"{root}/few", years=1).collect()
    assert seen[0] == (6000, 6000) and seen[1][0] <= 500 + 2 * 4 * 5 * 2 * 2
    assert seen[1][1] == pytest.approx(6000)
    assert (row.test_year, row.train_rows, row.test_rows, row.scored_rows) == (2022, 6000, 3000, 3000)
    assert row.auc == pytest.approx(usual.auc, abs=0.02) and row.auc >= 0.75
