"""Learning curves with Spark MLlib: fit a learner on nested training prefixes and score it.

The ranked split table is joined to the training rows once and persisted.
Each (split, size) cell is one distributed MLlib fit on ``rank <= size``; the
driver only submits the fits (a small thread pool lets independent fits run
concurrently) and records their wall time. Predictions of every cell are
written under one folder partitioned by split and size, and all cells are
scored together by one grouped job over that folder. Boosted trees need many
passes over their rows, so those of all cells are grown together.
"""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.operators import boosted_trees, metrics
from learnscale.operators.boosted_trees import Run

META = ["source", "cell", "drug"]

#: Rows that make a task of their own worth while, and rows that one task holds at most.
FEW_ROWS, MANY_ROWS = 20_000, 200_000


def with_features(table: DataFrame, arrays: Sequence[str] = ("ge", "dd"), name: str = "features") -> DataFrame:
    """Concatenate feature arrays into one MLlib vector column."""
    return table.withColumn(name, array_to_vector(F.concat(*[F.col(a).cast("array<double>") for a in arrays])))


def ranked_rows(table: DataFrame, splits: DataFrame, split_ids: Sequence[int] | None = None) -> DataFrame:
    """Training-table rows with their split, set and the rank of their (cell, drug) item."""
    s = splits if split_ids is None else splits.filter(F.col("split").isin(list(split_ids)))
    return table.join(s, ["cell", "drug"])


def with_places(table: DataFrame, splits: DataFrame, split_ids: Sequence[int]) -> DataFrame:
    """Training-table rows with ``places``, the split, set and rank of their item in every split.

    A row is kept once for all splits; ``rows_of_split`` gives it its place in one of them.
    """
    items = splits.filter(F.col("split").isin(list(split_ids))).groupBy("cell", "drug").agg(
        F.collect_list(F.struct("split", "set", "rank")).alias("places"))
    return table.join(items, ["cell", "drug"])


def rows_of_split(data: DataFrame, split: int) -> DataFrame:
    """The rows of ``with_places`` with their set and rank in one split."""
    own = F.explode(F.filter("places", lambda p: p["split"] == split)).alias("_place")
    return data.select("*", own).select(*[c for c in data.columns if c != "places"], "_place.set", "_place.rank")


def as_vectors(rows: DataFrame) -> DataFrame:
    """Feature arrays as MLlib vectors; vectors stay. Kept rows hold arrays of floats, which take half the memory."""
    return with_features(rows, ["features"]) if dict(rows.dtypes).get("features", "").startswith("array") else rows


def train_counts(splits: DataFrame, split_ids: Sequence[int]) -> dict[int, int]:
    """Training items per split (one small row per split)."""
    rows = (splits.filter((F.col("set") == "tr") & F.col("split").isin(list(split_ids)))
            .groupBy("split").count().collect())
    return {int(r["split"]): int(r["count"]) for r in rows}


def n_parts(spark: SparkSession, n_rows: float) -> int:
    """In how many parts a learner should get ``n_rows`` rows.

    A learner runs a short job for every level of a tree or step of a descent. A part for each core is enough for these,
    few rows need fewer, and very many rows need more so that a task stays small.
    """
    return max(1, min(spark.sparkContext.defaultParallelism, math.ceil(n_rows / FEW_ROWS)), math.ceil(n_rows / MANY_ROWS))


def n_wide_parts(spark: SparkSession, n_rows: float) -> int:
    """In how many parts a linear learner should get ``n_rows`` rows of a few codes among very many features.

    At every step each part sends a gradient as long as all features. With more parts for more rows that would grow with
    rows times features, so there is at most one for each core.
    """
    return min(spark.sparkContext.defaultParallelism, n_parts(spark, n_rows))


def run_cells(cells: Sequence[tuple[int, int]], job: Callable[[int, int], dict], threads: int = 4) -> list[dict]:
    """Run ``job(split, size)`` for every cell; fits are independent Spark jobs submitted concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = [pool.submit(job, s, m) for s, m in cells]
        return [f.result() for f in futures]


def _boosted_cells(rows: DataFrame, splits: DataFrame, sizes: Sequence[int], settings: Run, pred_root: str, split_ids: Sequence[int],
                   label: str, task: str, score_sets: Sequence[str], validation: bool) -> list[dict]:
    """Grow the trees of all cells together and write their predictions; each cell gets an equal share of the time."""
    spark, ids = rows.sparkSession, sorted(split_ids)
    counts = train_counts(splits, ids)
    cells = [(s, int(m)) for s in ids for m in sorted(set(sizes))]
    runs = [replace(settings, size=m, split=ids.index(s)) for s, m in cells]
    classes = task == "classification"
    t0 = time.time()
    models, data = boosted_trees.fit_runs(
        rows.withColumn("group", F.lit(0)), boosted_trees.ranks_of_items(splits.filter(F.col("split").isin(ids))), runs, label,
        n_parts(spark, rows.count()), learner=boosted_trees.GBTClassifier if classes else boosted_trees.GBTRegressor,
        validationTol=0.001 if validation else None)
    seconds = (time.time() - t0) / len(cells)
    named = spark.createDataFrame([(r, s, m) for r, (s, m) in enumerate(cells)], "run int, split int, tr_size long")
    score = F.col("score")
    found = [(score > 0.5).cast("double").alias("y_pred"), score.alias("y_prob")] if classes else [score.alias("y_pred")]
    for name in score_sets:
        scored = models.predict(data, [*META, F.col(label).cast("double").alias("y_true")], boosted_trees.ROLES[name])
        scored.join(F.broadcast(named), "run").select("split", "tr_size", F.lit(name).alias("set"), *META, "y_true", *found).write.mode(
            "append").partitionBy("split", "tr_size").parquet(pred_root)
    return [{"split": s, "tr_size": m, "n_train": min(m, counts.get(s, 0)), "seconds": seconds} for s, m in cells]


def _single_cells(used: DataFrame, splits: DataFrame, sizes: Sequence[int], make_estimator: Callable[[], object], pred_root: str,
                  split_ids: Sequence[int], label: str, task: str, score_sets: Sequence[str], validation: bool, threads: int,
                  models_dir: str | None) -> list[dict]:
    """Fit a learner for each cell and write its predictions."""
    spark = used.sparkSession
    data = with_places(used, splits, split_ids).persist(StorageLevel.MEMORY_AND_DISK)
    counts = train_counts(splits, split_ids)
    placed = data.select(F.inline("places"))
    n_rows = {(r["split"], r["set"]): r["count"] for r in placed.groupBy("split", "set").count().collect()}
    cells = [(s, int(m)) for s in split_ids for m in sizes]
    parts = n_wide_parts if dict(used.dtypes).get("features") == "vector" else n_parts

    def job(split: int, size: int) -> dict:
        part = rows_of_split(data, split)
        train = part.filter((F.col("set") == "tr") & (F.col("rank") <= size)).withColumn("is_val", F.lit(False))
        if validation:
            train = train.unionByName(part.filter(F.col("set") == "vl").withColumn("is_val", F.lit(True)))
        n_fit = n_rows.get((split, "tr"), 0) * min(1, size / max(1, counts.get(split, 0))) + validation * n_rows.get((split, "vl"), 0)
        t0 = time.time()
        model = make_estimator().fit(as_vectors(train).coalesce(parts(spark, n_fit)))
        seconds = time.time() - t0
        if models_dir:
            model.write().overwrite().save(os.path.join(models_dir, f"split={split}", f"tr_size={size}"))
        n_scored = sum(n_rows.get((split, s), 0) for s in score_sets)
        scored = model.transform(as_vectors(part.filter(F.col("set").isin(list(score_sets)))).coalesce(parts(spark, n_scored)))
        cols = [F.col("set"), *[F.col(c) for c in META], F.col(label).cast("double").alias("y_true"),
                F.col("prediction").cast("double").alias("y_pred")]
        if task == "classification":
            cols.append(vector_to_array("probability")[1].alias("y_prob"))
        path = os.path.join(pred_root, f"split={split}", f"tr_size={size}")
        scored.select(*cols).write.mode("overwrite").parquet(path)
        return {"split": split, "tr_size": size, "n_train": min(size, counts.get(split, 0)), "seconds": seconds}

    try:
        return run_cells(cells, job, threads)
    finally:
        data.unpersist()


def learning_curve(spark: SparkSession, rows: DataFrame, splits: DataFrame, sizes: Sequence[int],
                   make_estimator: Callable[[], object] | Run, out_dir: str, split_ids: Sequence[int] = (0,),
                   label: str = "auc", task: str = "regression", score_sets: Sequence[str] = ("te",),
                   validation: bool = False, threads: int = 4, save_models: bool = False) -> dict[str, DataFrame]:
    """Train on the first m ranked training items of each split for each size m and score fixed sets.

    ``rows`` must hold ``features`` (a vector or array), ``label``, the item keys and metadata;
    ``splits`` holds (split, cell, drug, set, rank). With ``validation`` the
    validation rows are added to each fit with ``is_val`` = true for
    estimators that stop early on them. Sizes above a split's training count
    use all its training items; ``n_train`` records the real count, so ``splits``
    must rank only items that have a labelled row. A fit that fails stops the job.
    Settings of boosted trees in place of ``make_estimator`` train all cells at
    once; ``features`` must then be a struct of arrays.
    Returns the written ``predictions``, ``scores`` (long form) and ``runtimes``.
    """
    used = rows.filter(F.col(label).isNotNull()).select(*[c for c in rows.columns if c in (*META, label, "features")])
    pred_root = os.path.join(out_dir, "predictions")
    if isinstance(make_estimator, Run):
        if save_models:
            raise ValueError("boosted trees that were grown together can't be saved")
        runs = _boosted_cells(used, splits, sizes, make_estimator, pred_root, split_ids, label, task, score_sets, validation)
    else:
        runs = _single_cells(used, splits, sizes, make_estimator, pred_root, split_ids, label, task, score_sets, validation, threads,
                             os.path.join(out_dir, "models") if save_models else None)
    runtimes = spark.createDataFrame(
        [(r["split"], r["tr_size"], r["n_train"], r["seconds"] / 3600.0) for r in runs],
        "split int, tr_size long, n_train long, hours double")
    preds = spark.read.parquet(pred_root)
    by = ["split", "tr_size", "set"]
    if task == "classification":
        wide = metrics.classification_scores(preds, by).join(
            metrics.auc_roc(preds, by), by, "left")
        names = ["brier", "mcc", "f1_score", "acc_blnc", "auc"]
    else:
        wide = metrics.regression_scores(preds, by).join(metrics.correlation_scores(preds, by).drop("n"), by, "left")
        names = ["r2", "mean_absolute_error", "median_absolute_error", "mean_squared_error", "rmse",
                 "spearmanr", "pearsonr", "y_avg_true", "y_avg_pred"]
    long = wide.select(*by, *[F.col(n).cast("double").alias(n) for n in names]).unpivot(by, names, "metric", "score")
    long = long.join(runtimes, ["split", "tr_size"])
    scores_path = os.path.join(out_dir, "scores")
    long.select("split", "tr_size", "n_train", "set", "metric", "score", "hours").write.mode("overwrite").parquet(scores_path)
    runtimes.write.mode("overwrite").parquet(os.path.join(out_dir, "runtimes"))
    return {"predictions": preds, "scores": spark.read.parquet(scores_path),
            "runtimes": spark.read.parquet(os.path.join(out_dir, "runtimes"))}
