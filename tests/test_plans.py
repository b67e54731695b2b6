"""Physical-plan checks: the hot paths stay in the JVM, scans prune columns and push filters."""

from __future__ import annotations

import pytest

from learnscale.plans import curves, scores, splits, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    tables.build_training_table, tables.drop_sparse_descriptors, tables.standard_scale_cells,
    tables.flatten_distribution, tables.sample_exact, splits.generate_splits, splits.nested_subsets,
    splits.split_audit, scores.regression_scores, scores.correlation_scores, scores.auc_roc,
    scores.collect_run_scores, curves.fit_power_law, curves.scaling_report,
])
def test_no_python_in_plan(spark, small_dir, job):
    text = plan_of(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), text


def test_metric_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    text = plan_of(scores.auc_roc(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,gbt_classifier)" in scan
    assert "source" not in scan.split("ReadSchema:")[1] and "y_pred" not in scan.split("ReadSchema:")[1]


def test_score_filters_reach_the_scan_through_collection(spark, small_dir):
    text = plan_of(curves.fit_points(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(set,te)" in scan and "EqualTo(metric,mean_absolute_error)" in scan
