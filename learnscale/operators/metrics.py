"""Evaluation metrics of predictions, every (run, size) group scored in one job.

Rank-based metrics and the median need every group ordered. One small
aggregate first finds the largest group: when all groups fit in a task, a
window or an exact percentile per group is used; otherwise the values are
bucketed by an order-preserving key so no task holds a whole group. ``small``
skips the check when the caller knows the answer.

Sums, means and counts are partially aggregated before the shuffle. Rank-based
metrics (Spearman, ROC AUC) first reduce each group to its distinct values
with their counts, so the ordered pass runs over distinct values, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscale.functions.columns import binarize
from learnscale.operators.ranking import (grouped_median, join_on_keys, order_bucket,
                                         running_before)

GROUP = ["dataset", "model", "split", "tr_size"]
CLASSIFIER = "gbt_classifier"


def regression_rows(preds: DataFrame, y_true: str = "y_true", y_pred: str = "y_pred") -> DataFrame:
    """Regressor rows with finite-or-not but non-null, non-NaN truth and prediction."""
    ok = (F.col(y_true).isNotNull() & ~F.isnan(y_true) & F.col(y_pred).isNotNull() & ~F.isnan(y_pred))
    return preds.filter((F.col("model") != CLASSIFIER) & ok)


def classifier_rows(preds: DataFrame) -> DataFrame:
    return preds.filter((F.col("model") == CLASSIFIER) & F.col("y_true").isNotNull() & F.col("y_prob").isNotNull())


def regression_scores(rows: DataFrame, by: Sequence[str] = GROUP, y_true: str = "y_true",
                      y_pred: str = "y_pred", small: bool = False) -> DataFrame:
    """r2, mean / median absolute error, mse, rmse and mean levels per group.

    r2 = 1 - SSE / SST; with constant truth it is 1 for a perfect prediction,
    else 0. The median absolute error is an exact grouped median that does not
    hold a whole group in one task.
    """
    by = list(by)
    e = F.col(y_true) - F.col(y_pred)
    med = grouped_median(rows.select(*by, F.abs(e).alias("_ae")), by, "_ae", "median_absolute_error", small=small)
    g = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mean_absolute_error"),
        F.avg(e * e).alias("mean_squared_error"),
        F.sum(e * e).alias("_sse"), (F.var_pop(y_true) * F.count(F.lit(1))).alias("_sst"),
        F.avg(y_true).alias("y_avg_true"), F.avg(y_pred).alias("y_avg_pred"),
        F.min(y_true).alias("_tmin"), F.max(y_true).alias("_tmax"))
    const = F.col("_tmin") == F.col("_tmax")
    r2 = (F.when(const, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    g = g.join(med, by, "left")
    return g.select(*by, F.col("n").cast("long"), r2.alias("r2"), "mean_absolute_error", "median_absolute_error",
                    "mean_squared_error", F.sqrt("mean_squared_error").alias("rmse"), "y_avg_true", "y_avg_pred")


def adjusted_r2(scores: DataFrame, p: int) -> DataFrame:
    """1 - (1 - r2)(n - 1) / (n - p - 1); null when n - p - 1 <= 0."""
    d = F.col("n") - p - 1
    adj = F.when(d > 0, F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / d)
    return scores.withColumn("adjusted_r2", adj)


def average_ranks(rows: DataFrame, by: Sequence[str], value: str, name: str, small: bool = False) -> DataFrame:
    """Average rank of ``value`` within ``by`` (ties share the mean of their ranks).

    Rows are first counted per distinct value; a running sum over the
    distinct values (bucketed, so a huge group is not one task) gives each
    value's first rank. The result is joined back on (group, value).
    """
    by = list(by)
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranks = running_before(counts, by, value, "_c", None if small else order_bucket(value), "_before")
    ranks = ranks.select(*by, value, (F.col("_before") + (F.col("_c") + 1) / 2.0).alias(name))
    return join_on_keys(rows, ranks, by + [value])


def correlation_scores(rows: DataFrame, by: Sequence[str] = GROUP, y_true: str = "y_true",
                       y_pred: str = "y_pred", small: bool = False) -> DataFrame:
    """Pearson and Spearman correlation per group; null for constant input or n < 2."""
    by = list(by)
    r = average_ranks(rows.select(*by, y_true, y_pred), by, y_true, "_rt", small)
    r = average_ranks(r, by, y_pred, "_rp", small)
    g = r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(y_true, y_pred).alias("_c"), F.stddev_pop(y_true).alias("_st"), F.stddev_pop(y_pred).alias("_sp"),
        F.covar_pop("_rt", "_rp").alias("_rc"), F.stddev_pop("_rt").alias("_rst"), F.stddev_pop("_rp").alias("_rsp"))

    def corr(c: str, a: str, b: str) -> Column:
        ok = (F.col("n") >= 2) & (F.col(a) > 0) & (F.col(b) > 0)
        return F.when(ok, F.col(c) / (F.col(a) * F.col(b)))

    return g.select(*by, F.col("n").cast("long"), corr("_c", "_st", "_sp").alias("pearsonr"),
                    corr("_rc", "_rst", "_rsp").alias("spearmanr"))


def mcc(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    """Matthews correlation from confusion counts; 0 on a zero denominator."""
    tp, tn, fp, fn = (c.cast("double") for c in (tp, tn, fp, fn))
    den = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return F.when(den > 0, (tp * tn - fp * fn) / F.sqrt(den)).otherwise(F.lit(0.0))


def classification_scores(rows: DataFrame, by: Sequence[str] = GROUP, th: float = 0.5) -> DataFrame:
    """Brier score, MCC, micro F1 (= accuracy) and balanced accuracy at ``p > th``."""
    by = list(by)
    y = F.col("y_true")
    pred = F.col("y_prob") > th
    pos = y == 1
    g = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("y_prob") - y, 2)).alias("brier"),
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"), F.count_if(pos & ~pred).alias("fn"))
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    rec_pos = F.when(tp + fn > 0, tp / (tp + fn))
    rec_neg = F.when(tn + fp > 0, tn / (tn + fp))
    n_cls = F.when(tp + fn > 0, 1).otherwise(0) + F.when(tn + fp > 0, 1).otherwise(0)
    bal = (F.coalesce(rec_pos, F.lit(0.0)) + F.coalesce(rec_neg, F.lit(0.0))) / n_cls
    return g.select(*by, F.col("n").cast("long"), "brier", mcc(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")).alias("mcc"),
                    ((tp + tn) / F.col("n")).alias("f1_score"), bal.alias("acc_blnc"))


def auc_roc(rows: DataFrame, by: Sequence[str] = GROUP, label: str = "y_true", score: str = "y_prob",
            small: bool = False) -> DataFrame:
    """Exact ROC AUC (Mann-Whitney): P(score of a positive > score of a negative), ties count half.

    Positives and negatives are counted per distinct score; a running sum of
    negatives over ascending scores gives, for each score, the negatives
    strictly below it.
    """
    by = list(by)
    pos = F.col(label) == 1
    c = rows.groupBy(*by, score).agg(F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_n"))
    c = running_before(c, by, score, "_n", None if small else order_bucket(score), "_below")
    g = c.groupBy(*by).agg(
        F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_below").cast("double") + F.col("_n").cast("double") / 2.0)).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return g.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def thresholded_mcc(rows: DataFrame, by: Sequence[str] = GROUP, th: float = 0.5) -> DataFrame:
    """MCC of regression truth and prediction both binarised as 1 if <= th, class 1 positive."""
    by = list(by)
    t = binarize("y_true", th, "le") == 1
    p = binarize("y_pred", th, "le") == 1
    g = rows.groupBy(*by).agg(F.count_if(t & p).alias("tp"), F.count_if(~t & ~p).alias("tn"),
                              F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn"))
    return g.select(*by, mcc(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")).alias("mcc"))
