"""An archive of trained models: predictions, scores, training time and arguments, complete or not at all.

Predictions are written first. Their scores are computed from what was written, and the list of models comes last, in one
file. Readers start from that list, so a run that stopped on the way leaves nothing that they see. It can simply be run
again: every run has folders of its own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.operators import metrics

SCORES = ["r2", "mean_absolute_error", "median_absolute_error", "mean_squared_error", "rmse", "y_avg_true", "y_avg_pred"]


def store_predictions(path: str, predictions: DataFrame) -> str:
    """Write a run's predictions (y_true, y_pred, the model's keys and what names a row) and return the run's name."""
    run = uuid.uuid4().hex
    predictions.write.parquet(os.path.join(path, "predictions", f"run={run}"))
    return run


def complete_run(path: str, run: str, models: DataFrame, keys: Sequence[str]) -> None:
    """Score a run's stored predictions and list its models, which makes the run visible.

    ``models`` has the model's keys, hours and arguments (a map of texts). It holds a row for each trained model and is
    written as one file.
    """
    keys = list(keys)
    stored = models.sparkSession.read.parquet(os.path.join(path, "predictions", f"run={run}"))
    scores = metrics.regression_scores(stored, keys)
    named = F.map_from_arrays(F.lit(SCORES), F.array(*[F.col(c).cast("double") for c in SCORES]))
    listed = models.join(scores.select(*keys, named.alias("scores")), keys)
    listed.select(*keys, "hours", "arguments", "scores").coalesce(1).write.parquet(os.path.join(path, "models", f"run={run}"))


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """All models of complete runs: run, the model's keys, hours, arguments and scores."""
    return spark.read.parquet(os.path.join(path, "models"))


def read_runs(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The predictions of complete runs next to what the archive says about their models."""
    return spark.read.parquet(os.path.join(path, "predictions")).join(read_models(spark, path), ["run", *keys])
