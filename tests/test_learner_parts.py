"""Learners get their rows in few parts, however many the tables before them have."""

from __future__ import annotations

import pytest
from pyspark.ml.base import Estimator
from pyspark.ml.regression import LinearRegression

from learnscale.operators.training import FEW_ROWS, MANY_ROWS, n_parts, n_wide_parts
from learnscale.plans import studies, training

LEARNERS = ("GBTClassifier", "GBTRegressor", "RandomForestRegressor", "LinearRegression")


#: The metadata of the features and the plan that learners last got.
plans: list[tuple[dict, str]] = []


class Seen(Exception):
    """Ends a job at its first fit."""


@pytest.fixture
def parts(spark, monkeypatch):
    """The parts of each learner's rows, with joins that leave 50 parts."""
    seen, fit = [], Estimator.fit
    plans.clear()

    def look(self, dataset, params=None):
        if type(self).__name__ not in LEARNERS:
            return fit(self, dataset, params)
        seen.append(dataset.rdd.getNumPartitions())
        plans.append((dataset.schema["features"].metadata, dataset._jdf.queryExecution().analyzed().toString()))
        raise Seen

    monkeypatch.setattr(Estimator, "fit", look)
    wanted = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield seen
    for k, v in before.items():
        spark.conf.set(k, v)


def test_parts_follow_rows_and_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert n_parts(spark, 0) == n_parts(spark, FEW_ROWS) == 1
    assert n_parts(spark, cores * FEW_ROWS) == n_parts(spark, cores * MANY_ROWS) == cores
    assert n_parts(spark, 10 * cores * MANY_ROWS) == 10 * cores
    assert n_wide_parts(spark, 0) == 1 and n_wide_parts(spark, 10 * cores * MANY_ROWS) == cores


def test_folds_learn_from_one_row_for_each_pair(spark, small_dir, monkeypatch):
    found = []

    def look(self, dataset, params=None):
        found.append((dataset.count(), dataset.selectExpr("string(features)").distinct().count()))
        raise Seen

    monkeypatch.setattr(LinearRegression, "fit", look)
    with pytest.raises(Seen):
        training.cross_validate(spark, small_dir)
    assert found and all(rows == different for rows, different in found)


@pytest.mark.parametrize(("solver", "solved"), [("normal", 4096), ("l-bfgs", 0)])
def test_pairs_give_the_model_of_their_responses(spark, tmp_path, monkeypatch, solver, solved):
    """The responses are made up; most pairs have several."""
    monkeypatch.setattr(training, "SOLVED_FEATURES", solved)
    made = [("s", f"c{i % 5}", f"d{i % 7 * i % 4}", (i * 37 % 101) / 101 + i % 5 / 4) for i in range(90)]
    rows = spark.createDataFrame(made, "source string, cell string, drug string, auc double")
    single = LinearRegression(labelCol="auc", featuresCol="features", regParam=0.1, elasticNetParam=0.3, solver=solver).fit(
        training.id_features(rows, str(tmp_path / "rows")))
    pairs = training.fit_pairs(training.id_features(training.response_pairs(rows), str(tmp_path / "pairs")), 1, penalty=0.1, mix=0.3)
    assert list(pairs.coefficients) == pytest.approx(list(single.coefficients), abs=1e-4) and any(single.coefficients)
    assert pairs.intercept == pytest.approx(single.intercept, abs=1e-4)


@pytest.mark.parametrize("job", [
    training.gbt_classifier_curve,
    training.gbt_learning_curve,
    training.linear_baseline_curve,
    training.random_search,
    training.feature_importance,
    training.random_forest_curve,
    training.cross_validate,
    training.predict_with_model,
])
def test_few_rows_stay_together(spark, small_dir, parts, job):
    with pytest.raises(Seen):
        job(spark, small_dir)
    assert set(parts) == {1}


def test_a_source_keeps_its_small_training_sets_together(spark, small_dir, parts, monkeypatch):
    monkeypatch.setattr(studies, "ROWS_PER_TASK", 5)
    with pytest.raises(Seen):
        studies.source_study(spark, small_dir)
    assert set(parts) == {1}


@pytest.mark.parametrize("job", [training.linear_baseline_curve, training.cross_validate])
def test_steps_of_a_learner_do_not_carry_all_ids(spark, small_dir, parts, job):
    with pytest.raises(Seen):
        job(spark, small_dir)
    assert plans and all("attrs" not in metadata["ml_attr"] and "UDF" not in plan for metadata, plan in plans)


def test_a_row_is_kept_once_for_all_splits(spark, small_dir, parts, monkeypatch):
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append((self.count(), self.schema["features"].dataType.simpleString())) or persist(self, *level))
    with pytest.raises(Seen):
        training.random_forest_curve(spark, small_dir)
    n_rows = training.training_rows(spark, small_dir).where("auc is not null").count()
    assert kept == [(n_rows, "array<float>")]
