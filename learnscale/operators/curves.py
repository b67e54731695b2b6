"""Learning-curve analysis on collected scores: points, weights, fits, bands, reports.

All operators work on every (dataset, model) curve of a table in one job.
Points are small (one row per curve and size) once the score table has been
reduced, so windows over a curve's points are bounded by its number of sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnscale.functions.columns import trunc_to_long
from learnscale.operators import powerlaw
from learnscale.operators.scores import CURVE, RUN, metric_scores
from learnscale.session import cut_lineage

FIT_COLS = ["n_points", "alpha", "beta", "gamma", "sse", "fit_at_max"]


def fit_points(scores: DataFrame, metric: str = "mean_absolute_error", set_: str = "te",
               lo: int | None = None, hi: int | None = None, exclude: Sequence[int] = (),
               by: Sequence[str] = CURVE) -> DataFrame:
    """Median score across runs per curve and size, marked 'fit' or 'extrap'.

    Sizes below ``lo`` and listed in ``exclude`` are dropped; sizes above ``hi``
    form the extrapolation range. Missing bounds are open.
    """
    by = list(by)
    s = metric_scores(scores, metric, set_)
    if exclude:
        s = s.filter(~F.col("tr_size").isin(list(exclude)))
    if lo is not None:
        s = s.filter(F.col("tr_size") >= lo)
    p = s.groupBy(*by, "tr_size").agg(F.median("score").alias("y"), F.count("score").alias("n_runs"))
    part = F.lit("fit") if hi is None else F.when(F.col("tr_size") <= hi, "fit").otherwise("extrap")
    return p.select(*by, "tr_size", "y", "n_runs", part.alias("part"))


def add_weights(points: DataFrame, kind: str = "binomial", by: Sequence[str] = CURVE,
                x: str = "tr_size", y: str = "y") -> DataFrame:
    """Add ``w``: binomial x / (y (1 - y)) (null unless 0 < y < 1), size x / max x, or 1."""
    xc, yc = F.col(x).cast("double"), F.col(y)
    if kind == "binomial":
        w = F.when((yc > 0) & (yc < 1), xc / (yc * (F.lit(1.0) - yc)))
    elif kind == "size":
        w = xc / F.max(xc).over(Window.partitionBy(*by))
    elif kind == "none":
        w = F.lit(1.0)
    else:
        raise ValueError(f"unknown weight kind {kind!r}")
    return points.withColumn("w", w)


def fit_curves(points: DataFrame, weights: str = "binomial", by: Sequence[str] = CURVE,
               min_points: int = 3) -> DataFrame:
    """Power-law fit of every curve of a points table with the chosen weights."""
    pts = add_weights(points, weights, by)
    return powerlaw.fit_power_law(pts, by, min_points=min_points)


def goodness_of_fit(points: DataFrame, fits: DataFrame, by: Sequence[str] = CURVE) -> DataFrame:
    """Unweighted rmse, mae and r2 of each fit against its points."""
    by = list(by)
    e = powerlaw.evaluate(fits, points.select(*by, "tr_size", "y"), by)
    e = e.withColumn("_e", F.col("y") - F.col("y_hat"))
    g = e.groupBy(*by).agg(F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
                           F.avg(F.abs("_e")).alias("mae"),
                           F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
                           (F.var_pop("y") * F.count("y")).alias("_sst"))
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return g.select(*by, "rmse", "mae", r2.alias("r2"))


def with_worst(gof: DataFrame, over: str = "dataset", label: str = "worst") -> DataFrame:
    """Append per model one row holding the largest rmse and mae and the smallest r2 over ``over``."""
    rest = [c for c in ("dataset", "model") if c != over]
    worst = gof.groupBy(*rest).agg(F.max("rmse").alias("rmse"), F.max("mae").alias("mae"), F.min("r2").alias("r2"))
    worst = worst.withColumn(over, F.lit(label))
    return gof.unionByName(worst)


def fit_per_run(scores: DataFrame, min_points: int = 4, max_p: float | None = 0.2,
                keep_status: bool = False) -> DataFrame:
    """Fit each run's own test MAE curve; ``good`` when all three p-values are <= max_p.

    With ``keep_status`` the fit status is kept, so callers can filter on it;
    a filter on a fitted column would be pushed below the projection and
    repeat the search.
    """
    s = metric_scores(scores)
    pts = s.select(*RUN, "tr_size", F.col("score").alias("y"))
    n = pts.groupBy(*RUN).agg(F.countDistinct("tr_size").alias("_nsz"))
    pts = pts.join(n.filter(F.col("_nsz") >= min_points), RUN, "left_semi")
    wpts = add_weights(pts, "binomial", RUN)
    fits = powerlaw.fit_power_law(wpts, RUN, coefficients=max_p is not None)
    extra = ["status"] if keep_status else []
    if max_p is None:
        return fits.select(*RUN, *FIT_COLS, F.lit(None).cast("boolean").alias("good"), *extra)
    ps = [F.col(f"p_{c}") for c in ("alpha", "beta", "gamma")]
    good = F.lit(True)
    for p in ps:
        good = good & F.coalesce(p <= max_p, F.lit(False))
    return fits.select(*RUN, *FIT_COLS, good.alias("good"), *extra)


def envelope_band(scores: DataFrame) -> DataFrame:
    """Fit the per-size minimum and maximum test MAE across runs; extrapolate to twice the data."""
    s = metric_scores(scores)
    ext = s.groupBy(*CURVE, "tr_size").agg(F.min("score").alias("min"), F.max("score").alias("max"))
    pts = ext.unpivot([*CURVE, "tr_size"], ["min", "max"], "band", "y")
    by = CURVE + ["band"]
    fits = fit_curves(pts, "binomial", by)
    s2t = powerlaw.power_law(F.col("alpha"), F.col("beta"), F.col("gamma"), F.lit(2.0) * F.col("x_max"))
    return fits.select(*by, "alpha", "beta", "gamma", "sse", "fit_at_max", s2t.alias("s2T"))


def quantile_band(scores: DataFrame, levels: Sequence[float] = (0.1, 0.5, 0.9),
                  names: Sequence[str] = ("ci_lwr", "median", "ci_upr"), min_points: int = 4) -> DataFrame:
    """Quantiles across per-run fits at each observed size, each quantile series refitted."""
    runs = fit_per_run(scores, min_points=min_points, max_p=None, keep_status=True).filter(F.col("status") == "ok")
    sizes = metric_scores(scores).select(*CURVE, "tr_size").distinct()
    ev = sizes.join(runs.select(*RUN, "alpha", "beta", "gamma"), CURVE)
    ev = ev.withColumn("_v", powerlaw.power_law(F.col("alpha"), F.col("beta"), F.col("gamma"), F.col("tr_size")))
    q = ev.groupBy(*CURVE, "tr_size").agg(F.percentile("_v", list(levels)).alias("_q"))
    pts = q.select(*CURVE, "tr_size", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    pts = pts.unpivot([*CURVE, "tr_size"], list(names), "band", "y")
    by = CURVE + ["band"]
    fits = fit_curves(pts, "binomial", by)
    return fits.select(*by, "alpha", "beta", "gamma", "sse", "fit_at_max")


def holdout_extrapolation(points: DataFrame, n_ext: int = 1) -> DataFrame:
    """Fit without the ``n_ext`` largest sizes; mean absolute error inside and outside the fit."""
    idx = F.row_number().over(Window.partitionBy(*CURVE).orderBy(F.col("tr_size").desc()))
    p = points.withColumn("_k", idx).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*CURVE)))
    p = p.filter(F.col("_n") >= n_ext + 3)
    inside = p.filter(F.col("_k") > n_ext)
    fits = fit_curves(inside, "binomial", CURVE)
    ev = powerlaw.evaluate(fits, p.select(*CURVE, "tr_size", "y", "_k"), CURVE)
    err = F.abs(F.col("y") - F.col("y_hat"))
    out = ev.groupBy(*CURVE).agg(
        F.count(F.when(F.col("_k") > n_ext, 1)).alias("n_fit"),
        F.count(F.when(F.col("_k") <= n_ext, 1)).alias("n_ext"),
        F.avg(F.when(F.col("_k") > n_ext, err)).alias("mae_it"),
        F.avg(F.when(F.col("_k") <= n_ext, err)).alias("mae_et"))
    return out.select(*CURVE, F.col("n_fit").cast("long"), F.col("n_ext").cast("long"), "mae_it", "mae_et")


def sweep_fit_window(points: DataFrame, min_points: int = 4) -> DataFrame:
    """Refit on every window start..n-2 of consecutive sizes; rank windows by extrapolation error.

    Each point is exploded over the window starts that contain it, so all
    windows are fitted by one grouped job keyed by (curve, start).
    """
    cw = Window.partitionBy(*CURVE)
    p = (points.withColumn("_i", F.row_number().over(cw.orderBy("tr_size")) - 1)
         .withColumn("_n", F.count(F.lit(1)).over(cw)))
    last_start = F.col("_n") - 1 - min_points
    inwin = p.filter((F.col("_i") <= F.col("_n") - 2) & (last_start >= 0))
    inwin = inwin.withColumn("start", F.explode(F.sequence(F.lit(0), F.least(F.col("_i"), last_start))))
    by = CURVE + ["start"]
    fits = cut_lineage(fit_curves(inwin, "binomial", by))
    win = inwin.groupBy(*by).agg(F.min("tr_size").alias("start_size"), F.max("tr_size").alias("end_size"),
                                 F.count(F.lit(1)).alias("n_points"))
    ev_in = powerlaw.evaluate(fits, inwin.select(*by, "tr_size", "y"), by)
    mae_fit = ev_in.groupBy(*by).agg(F.avg(F.abs(F.col("y") - F.col("y_hat"))).alias("mae_fit"))
    last = p.filter(F.col("_i") == F.col("_n") - 1).select(*CURVE, "tr_size", "y")
    ev_out = powerlaw.evaluate(fits, last.join(win.select(*by), CURVE), by)
    mae_ext = ev_out.select(*by, F.abs(F.col("y") - F.col("y_hat")).alias("mae_extrap"))
    out = win.join(mae_fit, by, "left").join(mae_ext, by, "left")
    rank = F.row_number().over(Window.partitionBy(*CURVE).orderBy(F.col("mae_extrap").asc_nulls_last(), "start"))
    return out.select(*CURVE, "start_size", "end_size", F.col("n_points").cast("long"), "mae_fit", "mae_extrap",
                      rank.alias("rank"))


def improvement_over(points: DataFrame, baseline: str = "gbt_default", value: str = "y") -> DataFrame:
    """At each curve's largest size, Ds = round(100 (base - sK) / base, 2) against the baseline model."""
    last = points.groupBy(*CURVE).agg(F.max(F.struct("tr_size", value)).alias("_l"))
    last = last.select(*CURVE, F.col("_l.tr_size").alias("tr_size"), F.col(f"_l.{value}").alias("sK"))
    base = last.filter(F.col("model") == baseline).select("dataset", F.col("sK").alias("_base"))
    out = last.join(base, "dataset", "left")
    ds = F.when(F.col("model") != baseline,
                F.bround(F.lit(100.0) * (F.col("_base") - F.col("sK")) / F.col("_base"), 2))
    return out.select(*CURVE, "tr_size", "sK", ds.alias("Ds"))


def report_rows(fits: DataFrame, baseline: str | None = "gbt_default", factor: float = 2.0,
                ratio: float = 0.9, observed: bool = False) -> DataFrame:
    """Report columns from fitted curves.

    ``fits`` holds dataset, model, alpha, beta, gamma, the largest size
    ``tr_size`` and the observed median there ``y_max``. sK is the fit at
    tr_size, or y_max with ``observed``; Ds = round(100 (sK_base - sK) / sK_base, 2) against the baseline
    model of the same dataset (null without a baseline); s2T is the fit at ``factor`` times tr_size and
    s2T_impv = round(100 (sK - s2T) / sK, 7); m_func_s is the size at which the
    fit reaches ``ratio`` times y_max, truncated, null when unreachable.
    Rounding is half to even.
    """
    a, b, g = F.col("alpha"), F.col("beta"), F.col("gamma")
    r = fits.withColumn("sK", F.col("y_max") if observed else powerlaw.power_law(a, b, g, F.col("tr_size")))
    r = r.withColumn("s2T", powerlaw.power_law(a, b, g, F.lit(factor) * F.col("tr_size")))
    r = r.withColumn("s2T_impv", F.bround(F.lit(100.0) * (F.col("sK") - F.col("s2T")) / F.col("sK"), 7))
    base_ratio = (F.lit(ratio) * F.col("y_max") - g) / a
    raw = F.when((base_ratio > 0) & (b != 0), F.pow(base_ratio, F.lit(1.0) / b))
    r = r.withColumn("m_func_s", trunc_to_long(raw))
    r = r.withColumn("m_factor", F.col("m_func_s") / F.col("tr_size"))
    if baseline is None:
        ds = F.lit(None).cast("double")
    else:
        base = r.filter(F.col("model") == baseline).select("dataset", F.col("sK").alias("_base"))
        r = r.join(base, "dataset", "left")
        ds = F.when(F.col("model") != baseline,
                    F.bround(F.lit(100.0) * (F.col("_base") - F.col("sK")) / F.col("_base"), 2))
    return r.select(*CURVE, F.col("tr_size").cast("long"), "sK", ds.alias("Ds"), "s2T", "s2T_impv",
                    "m_func_s", "m_factor")


def anchor_points(points: DataFrame) -> DataFrame:
    """Per curve the largest size with a usable (0 < y < 1) point and its median: (tr_size, y_max)."""
    wpts = add_weights(points, "binomial").filter(F.col("w").isNotNull())
    last = wpts.groupBy(*CURVE).agg(F.max(F.struct("tr_size", "y")).alias("_l"))
    return last.select(*CURVE, F.col("_l.tr_size").alias("tr_size"), F.col("_l.y").alias("y_max"))


def scaling_report(points: DataFrame, baseline: str | None = "gbt_default", factor: float = 2.0,
                   ratio: float = 0.9) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit every curve and derive the report columns; returns (report, fits, goodness of fit).

    The fit uses binomial weights; the anchor size is the largest size with a
    usable point and the target is ``ratio`` times the observed median there.
    """
    fits = fit_curves(points, "binomial", CURVE).filter(F.col("status") == "ok")
    report = report_rows(fits.select(*CURVE, "alpha", "beta", "gamma").join(anchor_points(points), CURVE),
                         baseline, factor, ratio)
    gof = goodness_of_fit(points, fits)
    return report, fits, gof
