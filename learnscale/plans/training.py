"""Model-training jobs: learning curves of MLlib learners, cross-validation, tuning and model reuse.

Every job builds the training table from the response and feature tables,
splits the screened pairs with the seeded splitter, and trains on nested
prefixes of the training order. Learners are MLlib estimators, so each fit
is itself distributed.
"""

from __future__ import annotations

import hashlib
import logging
import math
import os
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnscale.functions.columns import is_finite
from learnscale.operators import archive, boosted_trees, linear_curve, metrics, responses, splits, training
from learnscale.operators.boosted_trees import Run
from learnscale.plans.splits import SEED, TE_SIZE
from learnscale.plans.tables import build_training_table, imputed_features
from learnscale.session import work_path
from learnscale.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

DEFAULT_GBT = {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5}
TUNED_GBT = {"maxIter": 2000, "stepSize": 0.05, "maxDepth": 8}


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written training table with all features of a row in one array."""
    return build_training_table(spark, data_dir, verify=False).withColumn("features", F.concat("ge", "dd"))


def listed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written training table with the feature lists of a row side by side, as boosted trees take them."""
    return build_training_table(spark, data_dir, verify=False).withColumn("features", F.struct("ge", "dd"))


def log_sizes(n_train: int, n: int = 5, lo: int = 128) -> list[int]:
    """n log-spaced sizes from ``lo`` to the training count, both ends exact."""
    if n_train <= lo:
        return [n_train]
    vals = [int(lo * (n_train / lo) ** (i / (n - 1))) for i in range(n)]
    vals[0], vals[-1] = lo, n_train
    return vals


def labelled_pairs(rows: DataFrame, label: str = "auc") -> DataFrame:
    """The (cell, drug) pairs with a labelled training row: what splits must rank for sizes to be true."""
    return rows.filter(F.col(label).isNotNull()).select("cell", "drug").distinct()


def _curve(spark: SparkSession, data_dir: str, make, name: str, n_splits: int = 2, n_sizes: int = 4,
           label: str = "auc", task: str = "regression", validation: bool = False, rows: DataFrame | None = None,
           save_models: bool = False, score_sets=("te",)) -> dict[str, DataFrame]:
    rows = rows if rows is not None else training_rows(spark, data_dir)
    out = work_path(spark, name)
    sp = write_table(splits.train_val_test(labelled_pairs(rows, label), n_splits, 0.1, SEED), os.path.join(out, "splits"))
    ids = list(range(n_splits))
    counts = training.train_counts(sp, ids)
    sizes = log_sizes(min(counts.values()), n_sizes)
    res = training.learning_curve(spark, rows, sp, sizes, make, out, ids, label=label, task=task,
                                  validation=validation, save_models=save_models, score_sets=score_sets)
    res["out_dir"] = out
    return res


PENALTY, L1_SHARE = 0.001, 0.5


def _linear_runs(rows: DataFrame, cells: DataFrame, drugs: DataFrame, n_splits: int, n_sizes: int, out: str,
                 keep: list) -> tuple[DataFrame, DataFrame]:
    """Train elastic nets on growing prefixes of every split and predict its test items: predictions and models.

    ``rows`` has source, cell, drug and auc. Both results name a model by split, tr_size and n_train, the items it learned from.
    """
    spark = rows.sparkSession
    items = rows.select("cell", "drug").distinct()
    drawn = write_table(splits.train_val_test(items, n_splits, TE_SIZE, SEED), os.path.join(out, "splits"))
    counts = training.train_counts(drawn, range(n_splits))
    sizes = sorted(set(log_sizes(min(counts.values()), n_sizes))) if counts else []
    named = spark.createDataFrame([(s, k, m, min(m, n)) for s, n in counts.items() for k, m in enumerate(sizes)],
                                  "split int, size int, tr_size long, n_train long")
    data = (rows.join(linear_curve.item_places(drawn, sizes), ["cell", "drug"]).join(cells, "cell").join(drugs, "drug")
            .withColumn("features", F.concat("ge", "dd")))
    models = linear_curve.timed_models(data, len(sizes), os.path.join(out, "models"), penalty=PENALTY, mix=L1_SHARE)
    found = linear_curve.predict_all_sizes(data, models, keep)
    return (found.join(F.broadcast(named), ["split", "size"]).drop("size"),
            models.join(named, ["split", "size"]).select("split", "tr_size", "n_train", "hours"))


def _featured(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean responses with an auc whose cell and drug have features, and the feature lists."""
    cells, drugs = imputed_features(spark, data_dir)
    clean = responses.clean_responses(read_table(spark, data_dir, "responses")).where("auc is not null")
    clean = clean.join(cells.select("cell").distinct(), "cell", "left_semi").join(drugs.select("drug").distinct(), "drug", "left_semi")
    return clean.select("source", "cell", "drug", "auc"), cells, drugs


def featured_pairs(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The screened pairs with features and their mean auc, and one feature list for each cell and drug (the least).

    With ``by`` a pair counts once for each value of these columns.
    """
    rows, cells, drugs = _featured(spark, data_dir)
    source = [] if "source" in by else [F.min("source").alias("source")]
    pairs = rows.groupBy(*by, "cell", "drug").agg(*source, F.avg("auc").alias("auc"))
    return pairs, cells.groupBy("cell").agg(F.min("ge").alias("ge")), drugs.groupBy("drug").agg(F.min("dd").alias("dd"))


def learning_curve_run(spark: SparkSession, data_dir: str, n_splits: int = 3, n_sizes: int = 5) -> DataFrame:
    """Learning curve of an elastic-net linear model on all features: scores per split, size and metric.

    All models come from one pass over the training rows and all predictions from a second one.
    """
    out = work_path(spark, "learning_curve_run")
    rows, cells, drugs = _featured(spark, data_dir)
    found, models = _linear_runs(rows, cells, drugs, n_splits, n_sizes, out, ["source", "cell", "drug", F.col("auc").alias("y_true")])
    predictions = write_table(found.withColumn("set", F.lit("te")), os.path.join(out, "predictions"))
    by = ["split", "tr_size", "set"]
    wide = metrics.regression_scores(predictions, by).join(metrics.correlation_scores(predictions, by).drop("n"), by, "left")
    names = [*archive.SCORES, "spearmanr", "pearsonr"]
    long = wide.select(*by, *[F.col(n).cast("double") for n in names]).unpivot(by, names, "metric", "score")
    return write_table(long.join(models, ["split", "tr_size"]).select("split", "tr_size", "n_train", "set", "metric", "score", "hours"),
                       os.path.join(out, "scores"))


def archive_training_runs(spark: SparkSession, data_dir: str, n_splits: int = 2, n_sizes: int = 4, out_dir: str | None = None) -> DataFrame:
    """Train on growing training sets and archive each model's predictions, scores, training time and arguments.

    An item is a screened pair of cell and drug, its truth the mean auc of the pair's clean responses. A cell or drug
    with several feature lists counts with the least of them.
    """
    out = out_dir or work_path(spark, "training_archive")
    pairs, cells, drugs = featured_pairs(spark, data_dir)
    found, models = _linear_runs(pairs, cells, drugs, n_splits, n_sizes, work_path(spark, "training_runs"),
                                 ["source", "cell", "drug", F.col("auc").alias("y_true")])
    keys = ["split", "n_train"]
    arguments = {"learner": "elastic net", "label": "auc", "penalty": PENALTY, "l1_share": L1_SHARE, "features": "ge, dd",
                 "seed": SEED, "test_share": TE_SIZE, "n_splits": n_splits}
    named = [x for k, v in arguments.items() for x in (F.lit(k), F.lit(str(v)))]
    models = models.withColumn("arguments", F.create_map(
        *named, F.lit("split"), F.col("split").cast("string"), F.lit("n_train"), F.col("n_train").cast("string")))
    run = archive.store_predictions(out, found)
    archive.complete_run(out, run, models, keys)
    log.info("run %s archived in %s", run, out)
    return archive.read_runs(spark, out, keys).where(F.col("run") == run).select(
        *keys, "cell", "drug", "y_true", "y_pred", F.col("scores")["mean_absolute_error"].alias("mean_absolute_error"), "hours", "arguments")


def gbt_learning_curve(spark: SparkSession, data_dir: str, tuned: bool = False) -> DataFrame:
    """Boosted regression trees with early stopping on the validation set, default or tuned settings."""
    p = TUNED_GBT if tuned else DEFAULT_GBT
    return _curve(spark, data_dir, Run(**p), "gbt_curve", validation=True, rows=listed_rows(spark, data_dir))["scores"]


def gbt_classifier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees classifying responders (auc_bin), scored by AUC, Brier, MCC and accuracy."""
    return _curve(spark, data_dir, Run(maxIter=50, maxDepth=5), "gbt_classifier_curve", label="auc_bin", task="classification",
                  rows=listed_rows(spark, data_dir))["scores"]


def random_forest_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 bootstrapped trees with square-root feature sampling."""
    def make():
        return RandomForestRegressor(labelCol="auc", featuresCol="features", numTrees=100,
                                     featureSubsetStrategy="sqrt", bootstrap=True, seed=SEED)
    return _curve(spark, data_dir, make, "random_forest_curve")["scores"]


#: Small enough to leave the coefficients of cells and drugs above zero.
BASELINE_PENALTY = 0.001


def finite_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All responses with a finite auc."""
    return read_table(spark, data_dir, "responses").select("source", "cell", "drug", "auc").filter(is_finite("auc"))


def id_features(table: DataFrame, path: str) -> DataFrame:
    """The rows of ``table`` with one-hot codes of their ids (no level dropped, sorted codes), written to ``path``.

    The encoder knows every id, and so does the column it makes. Each step of a learner is a Spark job that would carry
    both along, so the learner gets the written rows.
    """
    stages = [StringIndexer(inputCol="cell", outputCol="_ci", stringOrderType="alphabetAsc", handleInvalid="keep"),
              StringIndexer(inputCol="drug", outputCol="_di", stringOrderType="alphabetAsc", handleInvalid="keep"),
              OneHotEncoder(inputCols=["_ci", "_di"], outputCols=["_cv", "_dv"], dropLast=False, handleInvalid="keep"),
              VectorAssembler(inputCols=["_cv", "_dv"], outputCol="features")]
    coded = Pipeline(stages=stages).fit(table.select("cell", "drug").distinct()).transform(table)
    width = coded.schema["features"].metadata["ml_attr"]["num_attrs"]
    plain = F.col("features").alias("features", metadata={"ml_attr": {"num_attrs": width}})
    return write_table(coded.select(*table.columns, plain), path)


def linear_baseline_curve(spark: SparkSession, data_dir: str, kind: str = "elastic_net") -> DataFrame:
    """Ids-only baseline on one-hot cell and drug indicators, per split and size.

    ``elastic_net``: l1 ratio 0.5. ``ridge``: the linear-kernel ridge model solved in
    primal form (squared penalty only).
    """
    if kind not in ("elastic_net", "ridge"):
        raise ValueError(f"unknown baseline {kind!r}")
    rows = id_features(finite_responses(spark, data_dir), work_path(spark, "baseline_rows"))
    mix = 0.5 if kind == "elastic_net" else 0.0

    def make():
        return LinearRegression(labelCol="auc", featuresCol="features", regParam=BASELINE_PENALTY, elasticNetParam=mix)
    return _curve(spark, data_dir, make, "linear_baseline_curve", rows=rows)["scores"]


def response_pairs(rows: DataFrame) -> DataFrame:
    """One row for each pair of cell and drug: n responses, their mean auc and the sum of squared deviations from it."""
    return rows.groupBy("cell", "drug").agg(F.count("*").alias("n"), F.avg("auc").alias("auc"), (F.var_pop("auc") * F.count("*")).alias("inner"))


#: Up to so many features MLlib solves a linear model in one pass instead of descending to it.
SOLVED_FEATURES = 4096


def fit_pairs(pairs: DataFrame, n_parts: int, penalty: float = BASELINE_PENALTY, mix: float = 0.5) -> LinearRegressionModel:
    """The elastic net of all responses, learned from ``response_pairs`` with ``features``.

    Responses of one pair have the same features, so their number and mean say all about the squared error. MLlib scales the
    penalty by the deviation of labels and features. The means of pairs deviate less than single responses, and for a descent
    weighted rows count as a smaller sample; the penalty given to MLlib makes up for both.
    """
    solver = "normal" if pairs.schema["features"].metadata["ml_attr"]["num_attrs"] <= SOLVED_FEATURES else "l-bfgs"
    n, auc = F.col("n"), F.col("auc")
    count, squares, total, energy, inner = pairs.agg(F.sum(n), F.sum(n * n), F.sum(n * auc), F.sum(n * auc * auc), F.sum("inner")).first()
    outer = max(energy - total ** 2 / count, 0)
    narrower = math.sqrt(outer / (outer + inner)) if outer else 1
    smaller = math.sqrt((count - squares / count) / (count - 1)) if solver == "l-bfgs" and count > 1 else 1
    share = mix + (1 - mix) * narrower
    return LinearRegression(labelCol="auc", featuresCol="features", weightCol="n", solver=solver,
                            regParam=penalty * smaller * share, elasticNetParam=mix / share).fit(pairs.coalesce(n_parts))


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Train and validation scores of the ids-only elastic net on each of k folds of the pairs."""
    rows = finite_responses(spark, data_dir)
    pairs = write_table(response_pairs(rows), work_path(spark, "validated_pairs"))
    folds = splits.kfold(pairs.select("cell", "drug"), k, SEED).select("cell", "drug", "fold")
    data = id_features(pairs.join(folds, ["cell", "drug"]), work_path(spark, "validated_rows")).persist()
    parts = training.n_wide_parts(spark, data.count())

    def job(fold: int, _: int) -> dict:
        return {"model": fit_pairs(data.filter(F.col("fold") != fold), parts)}

    try:
        scored = data
        for fold, found in enumerate(training.run_cells([(f, 0) for f in range(k)], job)):
            scored = found["model"].setPredictionCol(f"_{fold}").transform(scored)
        scored = write_table(scored.select("cell", "drug", F.col("fold").alias("own"), F.array(*[f"_{f}" for f in range(k)]).alias("found")),
                             work_path(spark, "validated_predictions"))
    finally:
        data.unpersist()
    preds = rows.join(scored, ["cell", "drug"]).select("own", F.col("auc").alias("y_true"), F.posexplode("found").alias("fold", "y_pred"))
    preds = write_table(preds.select("fold", F.when(F.col("fold") == F.col("own"), "vl").otherwise("tr").alias("set"), "y_true", "y_pred"),
                        work_path(spark, "cross_validate"))
    return metrics.regression_scores(preds, ["fold", "set"])


def predict_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest regressor and a responder classifier on split 0 and predict its test set.

    Returns the metadata with the predicted value, the class probability and the class.
    """
    table = listed_rows(spark, data_dir).filter(F.col("auc").isNotNull())
    rows = table.select("source", "cell", "drug", "auc", "auc_bin", "features", F.lit(0).alias("group"))
    sp = write_table(splits.train_val_test(labelled_pairs(rows), 1, 0.1, SEED), work_path(spark, "predicted_splits"))
    joined = F.concat("features.ge", "features.dd").alias("features")
    kept = training.ranked_rows(rows, sp.filter(F.col("set") == "tr")).select("auc", joined).persist()
    train = training.as_vectors(kept).coalesce(training.n_parts(spark, kept.count()))
    reg = RandomForestRegressor(labelCol="auc", featuresCol="features", numTrees=50, featureSubsetStrategy="sqrt",
                                seed=SEED).fit(train)
    kept.unpersist()
    clf, data = boosted_trees.fit_runs(rows, boosted_trees.ranks_of_items(sp), [Run(maxIter=30)], "auc_bin", training.n_parts(spark, rows.count()),
                                       learner=boosted_trees.GBTClassifier, seed=SEED)
    classed = clf.predict(data, ["source", "cell", "drug", F.col("auc").alias("y_true"), joined])
    pred = reg.transform(training.as_vectors(classed))
    return pred.select(F.lit(0).alias("split"), "source", "cell", "drug", "y_true", F.col("prediction").alias("y_pred"),
                       F.col("score").alias("y_prob"), (F.col("score") > 0.5).cast("int").alias("y_class"))


def rescore_saved_models(spark: SparkSession, data_dir: str, sets: tuple[str, ...] = ("te", "vl")) -> DataFrame:
    """Save one model per training size, reload them and score chosen sets without training."""
    def make():
        return LinearRegression(labelCol="auc", featuresCol="features", regParam=0.001, elasticNetParam=0.5,
                                maxIter=50)
    rows = training_rows(spark, data_dir)
    res = _curve(spark, data_dir, make, "saved_models", n_splits=1, n_sizes=3, rows=rows, save_models=True)
    root = os.path.join(res["out_dir"], "models", "split=0")
    sp = splits.train_val_test(labelled_pairs(rows), 1, 0.1, SEED)
    data = training.as_vectors(training.ranked_rows(rows, sp).filter(F.col("set").isin(list(sets)) & F.col("auc").isNotNull()))
    sizes = [int(r["tr_size"]) for r in res["runtimes"].select("tr_size").collect()]
    out = []
    for m in sizes:
        model = LinearRegressionModel.load(os.path.join(root, f"tr_size={m}"))
        out.append(model.transform(data).select(F.lit(m).cast("long").alias("tr_size"), "set",
                                                F.col("auc").alias("y_true"), F.col("prediction").alias("y_pred")))
    preds = out[0]
    for p in out[1:]:
        preds = preds.unionByName(p)
    return metrics.regression_scores(preds, ["tr_size", "set"])


def feature_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k features of a default boosted-tree model by impurity-based importance."""
    rows = build_training_table(spark, data_dir, verify=False).filter(F.col("auc").isNotNull()).select("cell", "drug", "auc", "ge", "dd")
    items = rows.select("cell", "drug").distinct().withColumn("ranks", F.array(F.lit(1)))
    listed = rows.select("cell", "drug", "auc", F.struct("ge", "dd").alias("features"), F.lit(0).alias("group"))
    models, _ = boosted_trees.fit_runs(listed, items, [Run(**DEFAULT_GBT)], "auc", training.n_parts(spark, rows.count()), seed=SEED)
    width_ge = rows.select(F.size("ge")).first()[0]
    imp = models.importances().tolist()
    names = [f"ge_{i}" if i < width_ge else f"dd_{i - width_ge}" for i in range(len(imp))]
    df = spark.createDataFrame(list(zip(names, [float(v) for v in imp])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def random_search(spark: SparkSession, data_dir: str, n_trials: int = 6, seed: int = SEED) -> DataFrame:
    """Draw boosted-tree configurations, train each at two training sizes, keep the lowest validation MAE.

    Draws are seeded hashes of the trial id: maxDepth from {3, 4, 5, 6}, stepSize
    log-uniform in [0.02, 0.3], maxIter from {20, 50}, subsamplingRate uniform
    in [0.5, 1].
    """
    u = [int(hashlib.md5(f"{seed}:{t}:{j}".encode()).hexdigest()[:12], 16) / 16 ** 12
         for t in range(n_trials) for j in range(4)]
    trials = []
    for t in range(n_trials):
        a, b, c, d = u[4 * t: 4 * t + 4]
        trials.append({"trial": t, "maxDepth": [3, 4, 5, 6][int(a * 4) % 4],
                       "stepSize": math.exp(math.log(0.02) + b * (math.log(0.3) - math.log(0.02))),
                       "maxIter": [20, 50][int(c * 2) % 2], "subsamplingRate": 0.5 + 0.5 * d})
    rows = listed_rows(spark, data_dir).filter(F.col("auc").isNotNull()).select("cell", "drug", "auc", "features", F.lit(0).alias("group"))
    sp = write_table(splits.train_val_test(labelled_pairs(rows), 1, 0.1, SEED), work_path(spark, "searched_splits"))
    n_tr = training.train_counts(sp, [0])[0]
    cells = [(t, m) for t in trials for m in (max(1, n_tr // 4), n_tr)]
    runs = [Run(size=m, **{k: v for k, v in t.items() if k != "trial"}) for t, m in cells]
    models, data = boosted_trees.fit_runs(rows, boosted_trees.ranks_of_items(sp), runs, "auc", training.n_parts(spark, rows.count()), seed=seed)
    found = models.predict(data, ["auc"], boosted_trees.VALIDATION).groupBy("run").agg(F.avg(F.abs(F.col("auc") - F.col("score"))).alias("mae"))
    errors = {r["run"]: r["mae"] for r in found.collect()}
    res = [{**t, "tr_size": m, "val_mae": float(errors[i])} for i, (t, m) in enumerate(cells)]
    df = spark.createDataFrame(res)
    w = Window.partitionBy("tr_size").orderBy("val_mae", "trial")
    return df.withColumn("best", F.row_number().over(w) == 1).select(
        "trial", "tr_size", "maxDepth", "stepSize", "maxIter", "subsamplingRate", "val_mae", "best")
