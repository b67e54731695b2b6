"""Score tables of learning-curve runs: collection, cleaning, summaries, reshaping.

A score cell is one (dataset, model, split, tr_size, set, metric). Runs write
cells more than once (restarts, repeats), so collection keeps the latest write
of each cell. Everything here is a grouped aggregate with map-side partial
aggregation or a window over a bounded group (one score cell, one run).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscale.functions.columns import nan_to_null
from learnscale.operators.ranking import ranked

CELL = ["dataset", "model", "split", "tr_size", "set", "metric"]
RUN = ["dataset", "model", "split"]
CURVE = ["dataset", "model"]
METRICS = ["r2", "mean_absolute_error", "median_absolute_error", "mean_squared_error", "rmse",
           "spearmanr", "pearsonr", "y_avg_true", "y_avg_pred"]


def collect_run_scores(run_scores: DataFrame) -> DataFrame:
    """Latest write of every score cell; ties on time keep the larger score.

    ``max(struct(written_at, score))`` orders by time, then score, with null
    below any number, so it is one hash aggregate with partial aggregation and
    its result does not depend on arrival order.
    """
    latest = (run_scores
              .select(*CELL, nan_to_null("score").alias("score"), "written_at")
              .groupBy(*CELL)
              .agg(F.max(F.struct("written_at", "score")).alias("_k")))
    return latest.select(*CELL, F.col("_k.score").alias("score"), F.col("_k.written_at").alias("written_at"))


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def collect_score_lines(lines: DataFrame, file_name: str = "lc_scores.csv") -> DataFrame:
    """One row per score line of the files named ``file_name``, from a table of their text (path, line_no, line).

    ``split`` is the folder of the file and ``exp`` the folder above it. The first line that isn't blank names the
    columns, so their order may differ between files. Values that a line lacks, or that don't parse, are null.
    """
    blank = r"^\s+|\s+$"
    text = (lines.filter(F.col("path").endswith("/" + file_name))
            .select("path", "line_no", F.regexp_replace("line", blank, "").alias("_line")).filter(F.col("_line") != ""))
    file = Window.partitionBy("path").orderBy(F.asc_nulls_last("line_no"), "_line")  # a file holds the scores of one run
    rows = text.select("path", F.row_number().over(file).alias("_n"), F.first("_line").over(file).alias("_header"), "_line").filter("_n > 1")

    def cells(line: str) -> Column:
        return F.transform(F.split(line, ","), lambda x: F.regexp_replace(x, blank, ""))

    rows = rows.select(F.split("path", "/").alias("_path"), cells("_header").alias("_names"), cells("_line").alias("_values"))

    def value(name: str) -> Column:
        return F.nullif(F.get("_values", F.array_position("_names", name).cast("int") - 1), F.lit(""))

    def folder(above: int) -> Column:
        return F.nullif(F.get("_path", F.size("_path") - 1 - above), F.lit(""))

    score = F.when(value("score").rlike(_NUMBER), value("score").try_cast("double"))
    return rows.select(
        folder(2).alias("exp"), folder(1).alias("split"),
        F.when(value("tr_size").rlike(r"^[0-9]+$"), value("tr_size").try_cast("long")).alias("tr_size"),
        value("set").alias("set"), value("metric").alias("metric"),
        F.when(F.abs(score) < float("inf"), score).alias("score"))


def score_views(scores: DataFrame) -> dict[str, DataFrame]:
    """The all / test-only / test-MAE views of a collected score table."""
    te = scores.filter(F.col("set") == "te")
    return {"all": scores, "te": te, "te_mae": te.filter(F.col("metric") == "mean_absolute_error")}


def metric_scores(scores: DataFrame, metric: str = "mean_absolute_error", set_: str = "te") -> DataFrame:
    """Non-null scores of one metric and set."""
    return scores.filter((F.col("metric") == metric) & (F.col("set") == set_) & F.col("score").isNotNull())


def curve_summary(scores: DataFrame, by: Sequence[str] = ("dataset", "model", "set", "metric", "tr_size")) -> DataFrame:
    """Spread of scores across runs at each curve point."""
    s = scores.filter(F.col("score").isNotNull())
    return s.groupBy(*by).agg(
        F.count("score").alias("n"), F.avg("score").alias("mean"), F.median("score").alias("median"),
        F.min("score").alias("min"), F.max("score").alias("max"),
        F.stddev_samp("score").alias("std_samp"), F.stddev_pop("score").alias("std_pop"))


def approx_curve_summary(scores: DataFrame, by: Sequence[str] = ("dataset", "model", "set", "metric", "tr_size"),
                         accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch, for score tables too large for exact medians.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across partitions; rank error is at most n / accuracy.
    """
    s = scores.filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    out = s.groupBy(*by).agg(F.count("score").alias("n"), q.alias("_q"))
    return out.select(*by, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q75"))


def pivot_scores(run_scores: DataFrame, set_: str = "te", metrics: Sequence[str] = METRICS) -> DataFrame:
    """One column per metric, the mean of its non-null raw scores per run and size."""
    s = (run_scores.filter(F.col("set") == set_)
         .select("dataset", "model", "split", "tr_size", "metric", nan_to_null("score").alias("score")))
    wide = s.groupBy("dataset", "model", "split", "tr_size").pivot("metric", list(metrics)).agg(F.avg("score"))
    return wide.select("dataset", "model", "split", "tr_size", *[F.col(m).cast("double").alias(m) for m in metrics])


def melt_scores(wide: DataFrame, ids: Sequence[str], metrics: Sequence[str], set_: str = "te") -> DataFrame:
    """Metric columns to (metric, score) rows."""
    long = wide.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(ids), list(metrics), "metric", "score")
    return long.select(*ids, F.lit(set_).alias("set"), "metric", "score")


def align_runs(scores: DataFrame) -> DataFrame:
    """Keep the points present in every run of their (dataset, model).

    Counts replace the N-way inner join of runs: a point survives when its
    number of distinct splits equals that of its curve.
    """
    s = scores.filter(F.col("score").isNotNull())
    point = CURVE + ["metric", "tr_size", "set"]
    per_point = s.groupBy(*point).agg(F.countDistinct("split").alias("_np"))
    per_curve = s.groupBy(*CURVE).agg(F.countDistinct("split").alias("_nc"))
    keep = per_point.join(per_curve, CURVE).filter(F.col("_np") == F.col("_nc")).select(*point)
    return s.join(keep, point, "left_semi").select(*CELL, "score")


def drop_low_r2_cells(scores: DataFrame, th: float = 0.3) -> DataFrame:
    """Keep (run, size, set) cells whose r2 score is above ``th``, with all their metrics."""
    cell = Window.partitionBy("dataset", "model", "split", "tr_size", "set")
    r2 = F.max(F.when(F.col("metric") == "r2", F.col("score"))).over(cell)
    return (scores.withColumn("_r2", r2).filter(F.col("_r2") > th)
            .select(*CELL, "score"))


def drop_score_outliers(scores: DataFrame) -> DataFrame:
    """Test MAE of runs at or below median + sample std of all runs at that size."""
    s = metric_scores(scores)
    point = CURVE + ["tr_size"]
    stats = s.groupBy(*point).agg(F.median("score").alias("_med"), F.stddev_samp("score").alias("_sd"))
    return (s.join(stats, point).filter(F.col("_sd").isNotNull() & (F.col("score") <= F.col("_med") + F.col("_sd")))
            .select(*RUN, "tr_size", "score"))


def union_runs(run_scores: DataFrame, trial_scores: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side are null there."""
    cols = ["dataset", "model", "split", "run_id", "exp", "tr_size", "set", "metric", "score", "written_at"]
    out = run_scores.unionByName(trial_scores, allowMissingColumns=True)
    return out.select(*cols)


def dataset_sizes(scores: DataFrame) -> DataFrame:
    """Every distinct training size seen for each dataset."""
    return scores.select("dataset", "tr_size").distinct()


def campaign_cells(run_scores: DataFrame) -> DataFrame:
    """Every (dataset, model, split, size) cell of a campaign with a done flag.

    A cell is done when any of its rows holds a finite test MAE, so ``done``
    is the complement of ``missing_runs``. The grid is runs present times their
    dataset's sizes: an equi-join on dataset, not a cross join.
    """
    runs = run_scores.select(*RUN).distinct()
    grid = runs.join(dataset_sizes(run_scores), "dataset")
    ok = F.col("score").isNotNull() & ~F.isnan("score")
    done = (run_scores.filter((F.col("set") == "te") & (F.col("metric") == "mean_absolute_error") & ok)
            .select(*RUN, "tr_size").distinct().withColumn("done", F.lit(True)))
    return grid.join(done, RUN + ["tr_size"], "left").withColumn("done", F.coalesce("done", F.lit(False)))


def remaining_cost(run_scores: DataFrame, run_times: DataFrame) -> DataFrame:
    """Per dataset and model: cells in all and done, hours spent, and hours that the missing cells will take.

    A missing cell is expected to take the mean time of the splits timed at its size. A split that was
    started again counts with its latest time there, while the hours spent hold every start. Missing cells of
    sizes that were never timed add no hours and are counted as ``n_untimed``. Rows with NaN hours are ignored.
    """
    timed = run_times.filter(~F.isnan("hours"))
    latest = timed.groupBy(*RUN, "tr_size").agg(F.max(F.struct("finished_at", "hours"))["hours"].alias("hours"))
    expected = latest.groupBy(*CURVE, "tr_size").agg(F.avg("hours").alias("_hours"))
    spent = timed.groupBy(*CURVE).agg(F.sum("hours").alias("_spent"))
    missing = ~F.col("done")
    cells = campaign_cells(run_scores).join(expected, [*CURVE, "tr_size"], "left").groupBy(*CURVE).agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if("done").alias("n_done"),
        F.coalesce(F.sum(F.when(missing, F.col("_hours"))), F.lit(0.0)).alias("hours_left"),
        F.count_if(missing & F.col("_hours").isNull()).alias("n_untimed"))
    return cells.join(spent, CURVE, "left").select(
        *CURVE, "n_cells", "n_done", F.coalesce("_spent", F.lit(0.0)).alias("hours_spent"), "hours_left", "n_untimed")


def experiment_grid(run_scores: DataFrame) -> DataFrame:
    """The cells of a campaign, numbered in (dataset, model, split, tr_size) order without a single-partition window."""
    order = ["dataset", "model", "split", "tr_size"]
    numbered = ranked(campaign_cells(run_scores), order, F.concat_ws("\u0000", "dataset", "model"), name="_r")
    return numbered.select((F.col("_r") - 1).alias("cell_id"), *order, "done")


def missing_runs(run_scores: DataFrame) -> DataFrame:
    """Run cells of a dataset's size schedule that have no finite test MAE."""
    raw = run_scores
    runs = raw.select(*RUN).distinct()
    expected = runs.join(dataset_sizes(raw), "dataset")
    ok = F.col("score").isNotNull() & ~F.isnan("score")
    scored = (raw.filter((F.col("set") == "te") & (F.col("metric") == "mean_absolute_error") & ok)
              .select(*RUN, "tr_size"))
    missing = expected.join(scored, RUN + ["tr_size"], "left_anti")
    return missing.select(F.concat_ws(".", "dataset", "model").alias("exp"), F.col("split").alias("run"),
                          F.col("tr_size").alias("sz"))


def runtime_summary(run_times: DataFrame) -> DataFrame:
    """Latest training time of each (run, size), then its spread across runs."""
    latest = (run_times.groupBy(*RUN, "tr_size")
              .agg(F.max(F.struct("finished_at", "hours")).alias("_k"))
              .select(*RUN, "tr_size", F.col("_k.hours").alias("hours")))
    return latest.groupBy(*CURVE, "tr_size").agg(
        F.count("hours").alias("n_runs"), F.sum("hours").alias("total_hours"), F.avg("hours").alias("mean_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"))


def size_schedule(bounds: DataFrame, scale: str = "log", n: int = 10, by: Sequence[str] = ("dataset",),
                  lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Training sizes between each group's ``lo`` and ``hi``, one row per step.

    ``log``: trunc(lo (hi / lo)^(i / (n - 1))) for i = 0..n-1 with both ends
    exact; ``linear``: trunc(lo + i (hi - lo) / n) for i = 1..n. Sizes are not
    de-duplicated.
    """
    by = list(by)
    lo_c, hi_c = F.col(lo).cast("double"), F.col(hi).cast("double")
    if scale == "log":
        steps = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        b = bounds.select(*by, lo, hi, steps.alias("step"))
        i = F.col("step").cast("double")
        val = F.floor(lo_c * F.pow(hi_c / lo_c, i / float(n - 1)))
        size = (F.when(F.col("step") == 0, F.col(lo)).when(F.col("step") == n - 1, F.col(hi))
                .otherwise(val)).cast("long")
    elif scale == "linear":
        steps = F.explode(F.sequence(F.lit(1), F.lit(n)))
        b = bounds.select(*by, lo, hi, steps.alias("step"))
        i = F.col("step").cast("double")
        size = F.floor(lo_c + i * (hi_c - lo_c) / float(n)).cast("long")
    elif scale in ("log2", "log10"):
        base, top = (2, 29) if scale == "log2" else (10, 7)
        b = bounds.select(*by, F.explode(F.sequence(F.lit(1), F.lit(top))).alias("step"))
        size = F.pow(F.lit(float(base)), F.col("step")).cast("long")
    else:
        raise ValueError(f"unknown scale {scale!r}")
    return b.select(*by, F.col("step").cast("int").alias("step"), size.alias("tr_size"))
