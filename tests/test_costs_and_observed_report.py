"""Remaining training hours and the report from observed errors, on small made-up tables with hand-worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnscale.operators import curves, scores
from learnscale.plans import curves as curve_jobs
from learnscale.plans import splits, tables


def test_remaining_cost(spark):
    mae = ("te", "mean_absolute_error")
    run_scores = spark.createDataFrame([
        ("d", "m", "0", 10, *mae, 0.2), ("d", "m", "0", 20, *mae, float("nan")), ("d", "m", "1", 10, *mae, None),
        ("d", "n", "0", 40, *mae, 0.1), ("e", "m", "0", 10, *mae, 0.3),
    ], "dataset string, model string, split string, tr_size long, set string, metric string, score double")
    run_times = spark.createDataFrame([
        ("d", "m", "0", 10, 1.0, 5), ("d", "m", "0", 10, 3.0, 6), ("d", "m", "0", 10, 2.0, 6), ("d", "m", "1", 10, 5.0, 1),
        ("d", "m", "0", 20, 7.0, 1), ("d", "m", "1", 20, float("nan"), 1), ("d", "n", "0", 10, float("nan"), 9),
    ], "dataset string, model string, split string, tr_size long, hours double, finished_at long")
    got = {(r.dataset, r.model): tuple(r)[2:] for r in scores.remaining_cost(run_scores, run_times).collect()}
    # d, m: sizes 10, 20 and 40 for two splits; missing are 20 and 40 of split 0 and all of split 1
    assert got == {("d", "m"): (6, 1, 18.0, 4.0 + 7.0 + 7.0, 2), ("d", "n"): (3, 1, 0.0, 0.0, 2), ("e", "m"): (1, 1, 0.0, 0.0, 0)}


def test_report_from_observed_errors(spark):
    fits = spark.createDataFrame([("d", "gbt_default", 1.0, -0.5, 0.0, 100, 0.2), ("d", "m", 1.0, -0.5, 0.0, 100, 0.125)],
                                 "dataset string, model string, alpha double, beta double, gamma double, tr_size long, y_max double")
    base, m = curves.report_rows(fits, observed=True).orderBy("model").collect()
    assert (base.sK, base.Ds, m.sK, m.Ds) == (0.2, None, 0.125, 37.5)
    assert m.s2T == pytest.approx(200 ** -0.5) and m.s2T_impv == pytest.approx(100 * (0.125 - 200 ** -0.5) / 0.125, abs=1e-7)
    assert m.m_func_s == int((0.9 * 0.125) ** -2) and m.m_factor == m.m_func_s / 100


def test_observed_report_starts_from_the_median_at_the_largest_size(spark, small_dir):
    got = {(r.dataset, r.model): (r.tr_size, r.sK) for r in curve_jobs.observed_scaling_report(spark, small_dir).collect()}
    points = curve_jobs.fit_points(spark, small_dir).filter((F.col("y") > 0) & (F.col("y") < 1)).collect()
    want = {}
    for p in sorted(points, key=lambda p: p.tr_size):
        want[p.dataset, p.model] = (p.tr_size, p.y)
    assert got and all(want[k] == v for k, v in got.items())


def test_training_keys_are_the_rows_of_the_training_table(spark, small_dir):
    cols = ["source", "cell", "drug", "auc"]
    table = tables.build_training_table(spark, small_dir, verify=False).select(cols)
    keys = tables.training_keys(spark, small_dir)
    assert keys.exceptAll(table).isEmpty() and table.exceptAll(keys).isEmpty()


def test_split_rows_read_no_features(spark, small_dir):
    plan = splits.take_split_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and not any("ge:" in s or "dd:" in s for s in scans)
