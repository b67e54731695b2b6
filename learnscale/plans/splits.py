"""Jobs that split screened (cell, drug) pairs and build nested training subsets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.functions.columns import is_finite
from learnscale.operators import scores as score_ops
from learnscale.operators import splits
from learnscale.operators.ranking import ranked as rank_rows
from learnscale.operators.responses import responder_label
from learnscale.plans.tables import training_keys
from learnscale.session import work_path
from learnscale.sources.files import read_split_files, write_split_files
from learnscale.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

N_SPLITS, TE_SIZE, SEED = 20, 0.1, 0


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct screened (cell, drug) pairs of the responses."""
    return read_table(spark, data_dir, "responses").select("cell", "drug").distinct()


def labelled_items(spark: SparkSession, data_dir: str, th: float = 0.5) -> DataFrame:
    """Pairs with label 1 if their mean non-null auc <= th, 0 if above, null without auc."""
    r = read_table(spark, data_dir, "responses")
    g = r.groupBy("cell", "drug").agg(F.avg(F.when(~F.isnan("auc"), F.col("auc"))).alias("_auc"))
    return g.select("cell", "drug", responder_label(F.col("_auc"), th).alias("label"))


def shuffle_rank(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded permutation of the screened pairs."""
    return splits.shuffle_rank(items(spark, data_dir), seed)


def holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, strata: str | None = None,
                  seed: int = SEED) -> DataFrame:
    """Two-way split of the pairs, plain or stratified by responder label."""
    if strata is None:
        return splits.holdout(items(spark, data_dir), test_size, seed)
    return splits.holdout(labelled_items(spark, data_dir), test_size, seed, strata="label")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Contiguous folds of the seeded permutation."""
    return splits.kfold(items(spark, data_dir), k, seed)


def stratified_kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Folds keeping the responder proportions; pairs without auc are left out."""
    li = labelled_items(spark, data_dir).filter(F.col("label").isNotNull())
    return splits.stratified_kfold(li, "label", k, seed)


def group_kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Whole cells to folds, greedily balancing response rows."""
    w = splits.group_weights(read_table(spark, data_dir, "responses"), "cell")
    return splits.greedy_group_folds(w, "cell", k)


def split_table(spark: SparkSession, data_dir: str, n_splits: int = N_SPLITS, te_size: float = TE_SIZE,
                seed: int = SEED) -> DataFrame:
    """Lazy repeated splits of the screened pairs."""
    return splits.train_val_test(items(spark, data_dir), n_splits, te_size, seed)


def generate_splits(spark: SparkSession, data_dir: str, n_splits: int = N_SPLITS, te_size: float = TE_SIZE,
                    seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Draw, write (partitioned by split and set) and check repeated splits; return them as read back."""
    s = split_table(spark, data_dir, n_splits, te_size, seed)
    return _written(s, items(spark, data_dir), out_dir or work_path(spark, "splits"))


def _written(s: DataFrame, of: DataFrame, path: str) -> DataFrame:
    """Write splits partitioned by split and set, read them back and check that sets are disjoint and complete."""
    back = write_table(s, path, partition_by=["split", "set"]).select(*[F.col(c).cast(t) for c, t in s.dtypes])
    check = splits.check_splits(back, of)
    if check["overlapping"] or check["missing"]:
        raise AssertionError(f"invalid splits: {check}")
    log.info("splits written to %s", path)
    return back


def stratified_splits(spark: SparkSession, data_dir: str, n_splits: int = N_SPLITS, te_size: float = TE_SIZE,
                      seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Repeated splits of the pairs with a response, with the same share of responders in every set."""
    pairs = labelled_items(spark, data_dir).filter(F.col("label").isNotNull())
    s = splits.stratified_train_val_test(pairs, "label", n_splits, te_size, seed)
    return _written(s, pairs, out_dir or work_path(spark, "stratified_splits"))


def grouped_splits(spark: SparkSession, data_dir: str, group: str = "cell", n_splits: int = N_SPLITS,
                   te_size: float = TE_SIZE, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Repeated splits that keep whole cells (or drugs) apart, for the error on cells never seen in training."""
    pairs = items(spark, data_dir)
    s = splits.grouped_train_val_test(pairs, group, n_splits, te_size, seed)
    back = _written(s, pairs, out_dir or work_path(spark, "grouped_splits"))
    for row in splits.groups_per_set(back, group).orderBy("split").collect():
        log.info("split %s: %s groups in training, %s in validation, %s in test, %s shared", *row)
        if row["shared"]:
            raise AssertionError(f"split {row['split']} has {group} groups in two sets")
    return back


def nested_subsets(spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (100, 200, 400, 800)) -> DataFrame:
    """Nested training subsets of each split for each size."""
    return splits.nested_subsets(split_table(spark, data_dir), sizes)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set sizes, shares and overlaps of every split."""
    return splits.split_audit(split_table(spark, data_dir))


def take_split_rows(spark: SparkSession, data_dir: str, set_: str = "te") -> DataFrame:
    """Training-table rows of one set of every split, with the item's rank in that set."""
    table = training_keys(spark, data_dir)
    s = split_table(spark, data_dir).filter(F.col("set") == set_)
    j = table.join(s, ["cell", "drug"])
    return j.select("split", "rank", "source", "cell", "drug", "auc")


def size_schedule(spark: SparkSession, data_dir: str, scale: str = "log", n: int = 10) -> DataFrame:
    """Training sizes per dataset between its smallest and largest recorded size."""
    b = read_table(spark, data_dir, "run_scores").groupBy("dataset").agg(
        F.min("tr_size").alias("lo"), F.max("tr_size").alias("hi"))
    return score_ops.size_schedule(b, scale, n)


def least_squares_learning_curve(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (0, 1, 2),
                                 sizes: tuple[int, ...] | None = (100, 200, 400, 800, 1600)) -> DataFrame:
    """Learning curve of y = a + b x (auc on ec50) fitted by least squares on nested prefixes.

    With ``sizes`` None, the training pairs are halved from all of them down to
    100, or four times if that is more.

    Every prefix fit is one grouped aggregate of sufficient statistics over
    the rows exploded to the sizes that contain them; the test error is one
    join of the test rows to the fits. No per-size job is launched.
    """
    r = read_table(spark, data_dir, "responses")
    it = r.groupBy("cell", "drug").agg(F.avg(F.when(is_finite("auc"), F.col("auc"))).alias("y"),
                                       F.avg(F.when(is_finite("ec50"), F.col("ec50"))).alias("x"))
    it = it.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    ex = it.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
    parts = [F.col("seed").cast("string"), F.lit(":"), F.col("cell"), F.lit(":"), F.col("drug")]
    ex = ex.withColumn("_h", F.md5(F.concat(*parts)))
    rk = rank_rows(ex, ["_h", "cell", "drug"], F.substring("_h", 1, 3), by=["seed"], name="rank", total="_n")
    n_te = F.ceil(F.col("_n") / 10)
    rk = rk.withColumn("_te", F.col("rank") <= n_te).withColumn("_trk", F.col("rank") - n_te).withColumn(
        "_ntr", F.col("_n") - n_te)
    if sizes is None:
        halved = F.transform(F.sequence(F.lit(0), F.length(F.bin("_ntr")) - 1), lambda k: F.ceil(F.col("_ntr") / F.pow(F.lit(2.0), k)))
        steps = F.filter(halved, lambda m, k: (m >= 100) | (k < 5))
    else:
        steps = F.array(*[F.lit(int(m)).cast("long") for m in sizes])
    train = rk.filter(~F.col("_te")).withColumn("tr_size", F.explode(F.filter(steps, lambda m: m >= F.col("_trk"))))
    fits = train.groupBy("seed", "tr_size").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")).otherwise(F.lit(0.0))
    fits = fits.select("seed", "tr_size", "n_train", slope.alias("slope"),
                       (F.col("_my") - slope * F.col("_mx")).alias("intercept"))
    test = rk.filter("_te").select("seed", "x", "y")
    e = F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    err = test.join(fits, "seed").groupBy("seed", "tr_size").agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
    out = fits.join(err, ["seed", "tr_size"])
    return out.select(F.col("seed").cast("int"), "tr_size", F.col("n_train").cast("long"), "intercept", "slope",
                      "mae", "rmse")


def split_response_histogram(spark: SparkSession, data_dir: str, bins: int = 100, n_splits: int = N_SPLITS,
                             te_size: float = TE_SIZE, seed: int = SEED) -> DataFrame:
    """Histogram of the pair response in each set of each split, on shared bin edges.

    A pair's response is the mean of its finite auc values; pairs without one
    are left out. The edges cut the [min, max] of all pair responses into
    ``bins`` equal bins (the maximum in the last bin), so every set of every
    split is counted on the same bins and the shares can be compared.
    """
    r = read_table(spark, data_dir, "responses")
    y = r.groupBy("cell", "drug").agg(F.avg(F.when(is_finite("auc"), F.col("auc"))).alias("y")).filter(
        F.col("y").isNotNull())
    rng = y.agg(F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("y") - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int")
    s = split_table(spark, data_dir, n_splits, te_size, seed).join(y, ["cell", "drug"])
    counts = s.crossJoin(F.broadcast(rng)).withColumn("bin", b).groupBy("split", "set", "bin").agg(
        F.count(F.lit(1)).alias("n_items"))
    sets = counts.groupBy("split", "set").agg(F.sum("n_items").alias("_n"))
    slots = sets.crossJoin(F.broadcast(rng)).withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = slots.join(counts, ["split", "set", "bin"], "left").withColumn("n_items", F.coalesce("n_items", F.lit(0)))
    return out.select("split", "set", "bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                      (F.col("_lo") + F.col("bin") * width).alias("bin_hi"), F.col("n_items").cast("long"),
                      (F.col("n_items") / F.col("_n")).alias("share"))


def export_split_files(spark: SparkSession, data_dir: str, n_splits: int = N_SPLITS, te_size: float = TE_SIZE,
                       seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Write the repeated splits as id files (one folder per split and set, ids in rank order) and read them back.

    The id of a screened pair is ``cell:drug``. Tools that take split id
    files read these folders; the returned (split, set, id, rank) table is
    read from the files, so it checks that the export keeps every id and its
    order.
    """
    s = split_table(spark, data_dir, n_splits, te_size, seed).withColumn("id", F.concat_ws(":", "cell", "drug"))
    path = out_dir or work_path(spark, "split_files")
    write_split_files(s, path)
    return read_split_files(spark, path)


def least_squares_scaling_report(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (0, 1, 2),
                                 sizes: tuple[int, ...] | None = None) -> DataFrame:
    """What twice the data would buy a one-feature least-squares learner, from the raw responses.

    The least-squares learning curve (test MAE per seed and nested training
    size) is reduced to its median over seeds at each training count, the
    power law is fitted with binomial weights, and the report gives the
    fitted error at the largest size, the error at twice that size and the
    size needed for a tenth lower error. There is no baseline model, so Ds is
    null.
    """
    from learnscale.operators import curves as curve_ops

    lc = least_squares_learning_curve(spark, data_dir, seeds, sizes)
    pts = (lc.groupBy(F.col("n_train").alias("tr_size")).agg(F.median("mae").alias("y"))
           .select(F.lit("responses").alias("dataset"), F.lit("least_squares").alias("model"), "tr_size", "y"))
    report, _, _ = curve_ops.scaling_report(pts, baseline=None)
    return report
