"""Jobs over run scores, run times and predictions: collection, summaries, metrics, campaign state."""

from __future__ import annotations

import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.operators import metrics, scores
from learnscale.session import stable_path, work_path
from learnscale.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

#: Name of the folders of successive lists of missing runs.
_LIST = "listed_at"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.collect_run_scores(_raw(spark, data_dir))


def collect_run_scores_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write the collected scores partitioned by dataset and model, plus the all / test / test-MAE views."""
    out_dir = out_dir or work_path(spark, "scores")
    collected = write_table(_clean(spark, data_dir), f"{out_dir}/collected", partition_by=["dataset", "model"])
    views = scores.score_views(collected)
    for name, view in views.items():
        write_table(view, f"{out_dir}/{name}")
    return {"collected": collected, **views}


def collect_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest write of every score cell, written with its views and read back."""
    t = collect_run_scores_tables(spark, data_dir)["collected"]
    return t.select(*scores.CELL, "score", "written_at")


def score_file_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The score files that runs left in their folders as one table, written with its test and test-MAE views."""
    out_dir = out_dir or work_path(spark, "score_files")
    collected = write_table(scores.collect_score_lines(read_table(spark, data_dir, "score_files")), f"{out_dir}/all")
    for name, view in scores.score_views(collected).items():
        if name != "all":
            write_table(view, f"{out_dir}/{name}")
    return collected


def curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of scores across runs per curve point."""
    return scores.curve_summary(_clean(spark, data_dir))


def approx_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of scores across runs per curve point."""
    return scores.approx_curve_summary(_clean(spark, data_dir))


def pivot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores with one column per metric."""
    return scores.pivot_scores(_raw(spark, data_dir))


def align_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points present in every run of their dataset and model."""
    return scores.align_runs(_clean(spark, data_dir))


def drop_low_r2_cells(spark: SparkSession, data_dir: str, th: float = 0.3) -> DataFrame:
    """Score cells of runs whose r2 exceeds ``th``."""
    return scores.drop_low_r2_cells(_clean(spark, data_dir), th)


def drop_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAE of runs not above median + std at their size."""
    return scores.drop_score_outliers(_clean(spark, data_dir))


def union_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scores and trial scores in one table."""
    return scores.union_runs(_raw(spark, data_dir), read_table(spark, data_dir, "trial_scores"))


def experiment_grid(spark: SparkSession, data_dir: str, resume: bool = False) -> DataFrame:
    """Every campaign cell, numbered, with whether it has a test score.

    With ``resume`` only the cells of the list that ``missing_runs`` wrote last, with the numbers they have in the whole grid.
    """
    grid = scores.experiment_grid(_raw(spark, data_dir))
    if not resume:
        return grid
    listed = last_missing_runs(spark, data_dir)
    same = (F.concat_ws(".", "dataset", "model") == F.col("exp")) & (F.col("split") == F.col("run")) & (F.col("tr_size") == F.col("sz"))
    return grid.join(listed, same, "left_semi")


def remaining_training_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the campaign is done per dataset and model, and the hours that its missing runs will take."""
    return scores.remaining_cost(_raw(spark, data_dir), read_table(spark, data_dir, "run_times"))


def missing_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Started run cells without a test score, written so that ``experiment_grid`` can resume from them.

    Every call adds a list under the campaign's own folder (or ``out_dir``); earlier lists stay.
    """
    m = scores.missing_runs(_raw(spark, data_dir))
    root = out_dir or stable_path(spark, "missing_runs", data_dir)
    written = write_table(m, os.path.join(root, f"{_LIST}={time.time_ns()}"))
    log.info("missing runs written to %s", root)
    return written


def last_missing_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The list that ``missing_runs`` wrote last for these tables."""
    lists = spark.read.parquet(out_dir or stable_path(spark, "missing_runs", data_dir))
    return lists.where(F.col(_LIST) == lists.agg(F.max(_LIST)).first()[0]).drop(_LIST)


def runtime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training hours per size across runs."""
    return scores.runtime_summary(read_table(spark, data_dir, "run_times"))


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression metrics of every run and size."""
    return metrics.regression_scores(metrics.regression_rows(_preds(spark, data_dir)))


def adjusted_r2(spark: SparkSession, data_dir: str, p: int = 104) -> DataFrame:
    """Adjusted r2 for ``p`` features."""
    s = metrics.regression_scores(metrics.regression_rows(_preds(spark, data_dir)))
    return metrics.adjusted_r2(s, p).select(*metrics.GROUP, "n", "r2", "adjusted_r2")


def correlation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlations of every run and size."""
    return metrics.correlation_scores(metrics.regression_rows(_preds(spark, data_dir)))


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier, MCC, accuracy and balanced accuracy of classifier runs."""
    return metrics.classification_scores(metrics.classifier_rows(_preds(spark, data_dir)))


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of classifier runs."""
    return metrics.auc_roc(metrics.classifier_rows(_preds(spark, data_dir)))


def melt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression metrics as long (metric, score) rows."""
    wide = metrics.regression_scores(metrics.regression_rows(_preds(spark, data_dir)))
    names = ["r2", "mean_absolute_error", "median_absolute_error", "mean_squared_error", "rmse", "y_avg_true",
             "y_avg_pred"]
    return scores.melt_scores(wide, metrics.GROUP, names)


def thresholded_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of every run with a computed mcc row added (replacing a stored one)."""
    m = metrics.thresholded_mcc(metrics.regression_rows(_preds(spark, data_dir)))
    m = m.select(*metrics.GROUP, F.lit("te").alias("set"), F.lit("mcc").alias("metric"), F.col("mcc").alias("score"))
    te = _clean(spark, data_dir).filter(F.col("set") == "te").select(*scores.CELL, "score")
    kept = te.join(m.select(*metrics.GROUP, "metric"), [*metrics.GROUP, "metric"], "left_anti")
    return kept.unionByName(m).select(*scores.CELL, "score")
