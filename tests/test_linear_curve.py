"""Linear models of all training sizes against separate fits, and the archive they are stored in."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from learnscale.operators import archive, linear_curve
from learnscale.plans import training

SIZES = [40, 150, 270]


@pytest.fixture(scope="module")
def made(spark):
    """Made-up rows with a constant feature, large values and a missing label; two splits with gaps in the last size."""
    r = np.random.default_rng(0)
    x = r.normal(1000, 2, (330, 6))
    x[:, 3] = 1
    y = (x - 1000) @ r.normal(0, 0.1, 6) + r.normal(0, 0.3, 330)
    rows = spark.createDataFrame([(str(i), "d", x[i].tolist(), None if i == 5 else float(y[i])) for i in range(330)],
                                 "cell string, drug string, features array<double>, auc double").repartition(7)
    splits = [(s, str(i), "d", "te" if k < 30 else "vl" if k < 40 else "tr", k % 30 + 1 if k < 40 else k - 39)
              for s in range(2) for k, i in enumerate(np.random.default_rng(s).permutation(330))]
    return rows, spark.createDataFrame(splits, "split int, cell string, drug string, set string, rank long")


@pytest.mark.parametrize("penalty, mix", [(0.0, 0.5), (0.02, 0.0), (0.02, 0.5), (0.05, 1.0)])
def test_models_equal_separate_fits(made, penalty, mix):
    rows, splits = made
    data = rows.join(linear_curve.item_places(splits, SIZES), ["cell", "drug"])
    got = {(m.split, m.size): m for m in linear_curve.fit_all_sizes(data, len(SIZES), penalty=penalty, mix=mix).collect()}
    assert len(got) == 2 * len(SIZES)
    for k, size in enumerate(SIZES):
        train = rows.join(splits.where(f"split = 1 and set = 'tr' and rank <= {size}"), ["cell", "drug"]).where("auc is not null")
        alone = LinearRegression(labelCol="auc", featuresCol="v", regParam=penalty, elasticNetParam=mix, solver="normal", tol=1e-12, maxIter=500).fit(
            train.withColumn("v", array_to_vector("features")))
        assert got[1, k].n_rows == train.count()
        assert np.allclose(got[1, k].weights, alone.coefficients.toArray(), atol=1e-5)


def test_predictions_cover_test_items_of_every_split(made):
    rows, splits = made
    data = rows.join(linear_curve.item_places(splits, SIZES), ["cell", "drug"])
    models = linear_curve.fit_all_sizes(data, len(SIZES), penalty=0.0)
    got = {(r.split, r.size, r.cell): r.y_pred for r in linear_curve.predict_all_sizes(data, models, ["cell"]).collect()}
    weights = {(m.split, m.size): (m.intercept, np.array(m.weights)) for m in models.collect()}
    x = {r.cell: np.array(r.features) for r in rows.collect()}
    test = [(r.split, r.cell) for r in splits.where("set = 'te'").collect()]
    assert set(got) == {(s, k, c) for s, c in test for k in range(len(SIZES))}
    assert all(abs(y - weights[s, k][0] - weights[s, k][1] @ x[c]) < 1e-6 for (s, k, c), y in got.items())
    assert linear_curve.predict_all_sizes(data, models.limit(0), ["cell"]).count() == 0


def test_archive_shows_complete_runs_only(spark, tmp_path):
    path = str(tmp_path)
    predictions = spark.createDataFrame([(0, 10, "c", 1.0, 1.5), (0, 10, "d", 2.0, 2.0), (0, 20, "c", 1.0, 1.0)], "split int, n_train long, cell string, y_true double, y_pred double")
    models = spark.createDataFrame([(0, 10, 0.5, {"a": "1"}), (0, 20, 0.7, {"a": "2"})], "split int, n_train long, hours double, arguments map<string,string>")
    keys = ["split", "n_train"]
    first = archive.store_predictions(path, predictions)
    archive.complete_run(path, first, models, keys)
    stopped = archive.store_predictions(path, predictions)
    got = archive.read_runs(spark, path, keys).collect()
    assert len(got) == 3 and {r.run for r in got} == {first} and stopped != first
    assert {r.n_train: r.scores["mean_absolute_error"] for r in got} == {10: 0.25, 20: 0.0}
    assert {r.arguments["a"] for r in got} == {"1", "2"}


def test_archived_runs_of_the_tables(spark, mid_dir, tmp_path):
    got = training.archive_training_runs(spark, mid_dir, out_dir=str(tmp_path)).toPandas()
    assert got.columns.tolist() == ["split", "n_train", "cell", "drug", "y_true", "y_pred", "mean_absolute_error", "hours", "arguments"]
    assert not got.duplicated(["split", "n_train", "cell", "drug"]).any() and (got.hours > 0).all() and got.arguments.map(len).min() > 5
    by_split = {s: part.groupby("n_train").apply(lambda g: frozenset(zip(g.cell, g.drug))) for s, part in got.groupby("split")}
    assert len(by_split) == 2 and all(x.nunique() == 1 and len(x) == 4 for x in by_split.values())
    table = spark.read.parquet(os.path.join(mid_dir, "responses.parquet"))
    assert table.join(spark.createDataFrame(got[["cell", "drug"]]), ["cell", "drug"], "left_semi").select(F.countDistinct("cell", "drug")).first()[0] == len(set(zip(got.cell, got.drug)))
    for _, g in got.groupby(["split", "n_train"]):
        assert np.isclose(g.mean_absolute_error.iloc[0], (g.y_true - g.y_pred).abs().mean())
    largest = got[got.n_train == got.n_train.max()]
    assert largest.mean_absolute_error.iloc[0] < (largest.y_true - largest.y_true.mean()).abs().mean()
