"""Studies of what more, or more varied, training data brings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.operators import boosted_trees, curves, linear_curve, metrics, splits, training
from learnscale.operators.boosted_trees import Run
from learnscale.operators.ranking import hashed_rank
from learnscale.operators.scores import CURVE
from learnscale.plans.splits import SEED, TE_SIZE
from learnscale.plans.training import L1_SHARE, PENALTY, featured_pairs, log_sizes
from learnscale.session import work_path
from learnscale.sources.tables import read_table, write_table

SHARES = (0.125, 0.25, 0.5, 1.0)
KINDS = ("cell", "drug")


#: Boosted trees of the study: few trees, as every level of a tree is a Spark job.
STUDY_MODELS = {"gbt_default": {"maxIter": 10, "stepSize": 0.2, "maxDepth": 5},
                "gbt_tuned": {"maxIter": 15, "stepSize": 0.3, "maxDepth": 4}}
#: Rows whose test items one task predicts.
ROWS_PER_TASK = 20_000


def data_gain_by_cancer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many percent each model's error on each cancer type falls from its smallest to its largest training set.

    Cells without a known type count as ``unknown``. The error is the mean absolute one over all splits.
    """
    rows = metrics.regression_rows(read_table(spark, data_dir, "predictions"))
    name = F.lower(F.regexp_replace("cancer_type", r"^\s+|\s+$", ""))
    types = read_table(spark, data_dir, "cell_types").select("cell", F.when(name != "", name).alias("cancer_type"))
    # errors are added up for each cell before the types are attached, so only these sums move
    error = F.abs(F.col("y_true") - F.col("y_pred"))
    sums = rows.groupBy(*CURVE, "tr_size", "cell").agg(F.sum(error).alias("error"), F.count(F.lit(1)).alias("n"))
    ends = sums.groupBy(*CURVE).agg(F.min("tr_size").alias("small_size"), F.max("tr_size").alias("large_size"))
    typed = sums.join(types, "cell", "left").join(ends, CURVE).withColumn("cancer_type", F.coalesce("cancer_type", F.lit("unknown")))
    small, large = F.col("tr_size") == F.col("small_size"), F.col("tr_size") == F.col("large_size")
    found = typed.groupBy(*CURVE, "cancer_type", "small_size", "large_size").agg(
        F.coalesce(F.sum(F.when(large, F.col("n"))), F.lit(0).cast("long")).alias("n_large"),
        (F.sum(F.when(small, F.col("error"))) / F.sum(F.when(small, F.col("n")))).alias("mae_small"),
        (F.sum(F.when(large, F.col("error"))) / F.sum(F.when(large, F.col("n")))).alias("mae_large"))
    gain = F.when(F.col("mae_small") != 0, 100 * (F.col("mae_small") - F.col("mae_large")) / F.col("mae_small"))
    return found.select(*CURVE, "cancer_type", "small_size", "large_size", "n_large", "mae_small", "mae_large", gain.alias("gain"))


def _admitted(drawn: DataFrame, kind: str) -> DataFrame:
    """The training items of each split for each share of its ids: share, split, cell, drug, n_ids and whether it trains."""
    train = drawn.where("set = 'tr'").select("split", "cell", "drug")
    ids = hashed_rank(train.select("split", F.col(kind).alias("id")).distinct(), SEED, ["id"], by=["split"], name="place", total="all", salt=["split"])
    shares = F.explode(F.array(*[F.lit(s) for s in SHARES])).alias("share")
    items = train.join(ids.withColumnRenamed("id", kind), ["split", kind]).select("*", shares)
    n_ids = F.ceil(F.col("share") * F.col("all"))
    items = items.select("split", "cell", "drug", "share", n_ids.alias("n_ids"), (F.col("place") <= n_ids).alias("admitted"))
    n_train = items.where(f"admitted and share = {SHARES[0]}").groupBy("split").agg(F.count(F.lit(1)).alias("n_train"))
    ranks = hashed_rank(items, SEED, ["cell", "drug"], by=["split", "share", "admitted"], name="order", salt=["split", "share"])
    return ranks.join(F.broadcast(n_train), "split").withColumn("trains", F.col("admitted") & (F.col("order") <= F.col("n_train")))


def diversity_curve(spark: SparkSession, data_dir: str, n_splits: int = 2) -> DataFrame:
    """Test error by how many different cells or drugs the training items cover, at equal training size.

    For each share of a split's cells (or drugs) the same number of training items is drawn from those it admits. All
    models come from one pass over the items and all predictions from a second one.
    """
    out = work_path(spark, "diversity_curve")
    pairs, cells, drugs = featured_pairs(spark, data_dir)
    drawn = write_table(splits.train_val_test(pairs.select("cell", "drug"), n_splits, TE_SIZE, SEED), os.path.join(out, "splits"))
    chosen = None
    for kind in KINDS:
        own = _admitted(drawn, kind).withColumn("kind", F.lit(kind))
        chosen = own if chosen is None else chosen.unionByName(own)
    chosen = write_table(chosen.select("split", "kind", "share", "cell", "drug", "n_ids", "n_train", "trains"), os.path.join(out, "training_items"))

    # every (split, kind, share) is a split of its own for the learner
    runs = chosen.groupBy("split", "kind", "share").agg(F.max("n_ids").alias("n_ids"), F.max("n_train").alias("n_train")).orderBy("split", "kind", "share").collect()
    named = spark.createDataFrame([(i, *r) for i, r in enumerate(runs)], "run int, split int, kind string, share double, n_ids long, n_train long")
    keys = ["split", "kind", "share"]
    train = chosen.join(F.broadcast(named.select("run", *keys)), keys).select("run", "cell", "drug", F.when(F.col("trains"), "tr").otherwise("").alias("set"))
    rest = drawn.where("set != 'tr'").join(F.broadcast(named.select("run", "split")), "split").select("run", "cell", "drug", "set")
    places = linear_curve.item_places(train.union(rest).select(F.col("run").alias("split"), "cell", "drug", "set", F.lit(1).alias("rank")), [1])
    data = pairs.join(places, ["cell", "drug"]).join(cells, "cell").join(drugs, "drug").withColumn("features", F.concat("ge", "dd"))
    models = write_table(linear_curve.fit_all_sizes(data, 1, penalty=PENALTY, mix=L1_SHARE), os.path.join(out, "models"))
    found = linear_curve.predict_all_sizes(data, models, [F.col("auc").alias("y_true")])
    errors = found.groupBy(F.col("split").alias("run")).agg(F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("mean_absolute_error"))
    return named.join(errors, "run").select("split", "kind", "share", "n_ids", "n_train", "mean_absolute_error")


def source_study(spark: SparkSession, data_dir: str, n_splits: int = 2, n_sizes: int = 5, out_dir: str | None = None) -> DataFrame:
    """How good boosted trees get on each source's own screens, and what twice the data would bring.

    Each source is split, learned and fitted alone. Its training table, the splits, all predictions and scores, the fitted
    curves with their quality, and the report are written under ``out_dir``.
    """
    out = out_dir or work_path(spark, "source_study")
    pairs, cells, drugs = featured_pairs(spark, data_dir, ["source"])
    table = pairs.join(cells, "cell").join(drugs, "drug").select("source", "cell", "drug", "auc", "ge", "dd")
    table = write_table(table, os.path.join(out, "tables"), partition_by=["source"])
    drawn = splits.train_val_test(table.select("source", "cell", "drug"), n_splits, TE_SIZE, SEED, within=["source"])
    drawn = write_table(drawn, os.path.join(out, "splits"), partition_by=["source"])
    counts = drawn.where("set = 'tr' and split = 0").groupBy("source").count().orderBy("source").collect()

    if not counts:
        return spark.createDataFrame([], "source string, model string, tr_size long, sK double, Ds double, s2T double, s2T_impv double, m_func_s long, m_factor double")
    runs, names = [], []
    for group, (source, n) in enumerate(counts):
        for size in sorted(set(log_sizes(n, n_sizes, max(1, min(128, n // 8))))):
            for split in range(n_splits):
                for model, settings in STUDY_MODELS.items():
                    runs.append(Run(size=size, split=split, group=group, **settings))
                    names.append((len(names), source, model, split, size))
    groups = F.broadcast(spark.createDataFrame([(r["source"], g) for g, r in enumerate(counts)], "source string, group int"))
    rows = table.select("source", "cell", "drug", "auc", F.struct("ge", "dd").alias("features")).join(groups, "source").drop("source")
    keys = ["group", "drug", "cell"]
    items = boosted_trees.ranks_of_items(drawn.join(groups, "source"), keys)
    models, data = boosted_trees.fit_runs(rows, items, runs, "auc", training.n_parts(spark, rows.count()), keys, seed=SEED)
    named = F.broadcast(spark.createDataFrame(names, "run int, dataset string, model string, split int, tr_size long"))
    spread = data.where(F.array_contains("ranks", boosted_trees.TEST)).repartition(max(1, rows.count() // ROWS_PER_TASK))
    found = models.predict(spread, ["cell", "drug", F.col("auc").alias("y_true")]).join(named, "run")
    found.select(*CURVE, "split", "tr_size", "cell", "drug", "y_true", F.col("score").alias("y_pred")).write.parquet(os.path.join(out, "predictions"))
    predictions = spark.read.parquet(os.path.join(out, "predictions"))
    scored = write_table(metrics.regression_scores(predictions, [*CURVE, "split", "tr_size"]), os.path.join(out, "scores"))
    points = scored.groupBy(*CURVE, "tr_size").agg(F.median("mean_absolute_error").alias("y"))
    fits = write_table(curves.fit_curves(points, "binomial", CURVE).where("status = 'ok'"), os.path.join(out, "params"))
    write_table(curves.goodness_of_fit(points, fits), os.path.join(out, "gof"))
    report = curves.report_rows(curves.anchor_points(points).join(fits.select(*CURVE, "alpha", "beta", "gamma"), CURVE, "left"), observed=True)
    return write_table(report.withColumnRenamed("dataset", "source"), os.path.join(out, "report"))
