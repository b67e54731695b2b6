"""Curve-analysis jobs over a folder of tables: each takes (spark, data_dir)."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.operators import curves, powerlaw, scores
from learnscale.session import cut_lineage, work_path
from learnscale.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.collect_run_scores(read_table(spark, data_dir, "run_scores"))


def _fit_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.fit_points(_scores(spark, data_dir)).filter(F.col("part") == "fit")


def fit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median test MAE per dataset, model and size, with its fit / extrapolation part."""
    return curves.fit_points(_scores(spark, data_dir))


def add_fit_weights(spark: SparkSession, data_dir: str, kind: str = "binomial") -> DataFrame:
    """Binomial, relative-size or uniform weights of the fit points."""
    pts = curves.add_weights(_fit_part(spark, data_dir), kind)
    return pts.select("dataset", "model", "tr_size", "y", "w")


def fit_power_law(spark: SparkSession, data_dir: str, weights: str = "binomial") -> DataFrame:
    """Power-law fit of every test-MAE learning curve."""
    fits = curves.fit_curves(_fit_part(spark, data_dir), weights)
    return fits.select("dataset", "model", *curves.FIT_COLS, "status")


def fit_power_law_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-law fit of every test-MAE learning curve with unit weights."""
    return fit_power_law(spark, data_dir, weights="none")


def fit_inverse_sqrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start values: y = a + b / sqrt(x) weighted by x per curve."""
    return powerlaw.fit_inverse_sqrt(_fit_part(spark, data_dir), scores.CURVE)


def fit_log_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-parameter law through log size and log error per curve."""
    return powerlaw.fit_log_log(_fit_part(spark, data_dir), scores.CURVE)


def fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, standard error, t and p of each power-law coefficient per curve."""
    pts = curves.add_weights(_fit_part(spark, data_dir), "binomial")
    fits = powerlaw.fit_power_law(pts, scores.CURVE, coefficients=True)
    return powerlaw.coefficient_rows(fits, scores.CURVE)


def predict_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted curves at 2^1..2^24 ('grid') and at the observed sizes ('observed')."""
    pts = _fit_part(spark, data_dir)
    fits = cut_lineage(curves.fit_curves(pts, "binomial"))
    grid = (fits.filter(F.col("status") == "ok").select(*scores.CURVE)
            .withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(24))))
            .select(*scores.CURVE, F.lit("grid").alias("kind"), F.pow(F.lit(2.0), F.col("_k")).cast("long").alias("tr_size")))
    obs = pts.select(*scores.CURVE, F.lit("observed").alias("kind"), "tr_size")
    ev = powerlaw.evaluate(fits, grid.unionByName(obs), scores.CURVE)
    return ev.select(*scores.CURVE, "kind", "tr_size", "y_hat")


def goodness_of_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality per curve plus the worst case over datasets for each model."""
    pts = _fit_part(spark, data_dir)
    fits = cut_lineage(curves.fit_curves(pts, "binomial").filter(F.col("status") == "ok"))
    return curves.with_worst(curves.goodness_of_fit(pts, fits))


def fit_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's own power-law fit and whether all its coefficients are significant."""
    return curves.fit_per_run(_scores(spark, data_dir))


def envelope_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits of the per-size minimum and maximum across runs."""
    return curves.envelope_band(_scores(spark, data_dir))


def quantile_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band from quantiles of per-run fits, each quantile series refitted."""
    return curves.quantile_band(_scores(spark, data_dir))


def holdout_extrapolation(spark: SparkSession, data_dir: str, n_ext: int = 1) -> DataFrame:
    """Fit without the largest sizes; error inside and outside the fitted range."""
    return curves.holdout_extrapolation(curves.fit_points(_scores(spark, data_dir)), n_ext)


def sweep_fit_window(spark: SparkSession, data_dir: str, min_points: int = 4) -> DataFrame:
    """Every window of consecutive sizes before the largest, ranked by extrapolation error."""
    return curves.sweep_fit_window(curves.fit_points(_scores(spark, data_dir)), min_points)


def improvement_over_baseline(spark: SparkSession, data_dir: str, baseline: str = "gbt_default") -> DataFrame:
    """Observed median test MAE at each model's largest size against the baseline model."""
    return curves.improvement_over(curves.fit_points(_scores(spark, data_dir)), baseline)


def scaling_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          baseline: str = "gbt_default", models: Sequence[str] | None = None,
                          observed: bool = False) -> dict[str, DataFrame]:
    """Write fit parameters, fit quality and the report; return the written tables.

    ``models`` limits the fits to these models (the baseline has to be among them to be compared with).
    With ``observed`` the report starts from the error measured at the largest size, not from the fitted one.

    The fits are written first and read back, so the report and the fit
    quality reuse the stored parameters instead of repeating the search.
    """
    out_dir = out_dir or work_path(spark, "scaling_report")
    points = _fit_part(spark, data_dir)
    if models is not None:
        points = points.filter(F.col("model").isin(list(models)))
    fits = curves.fit_curves(points, "binomial", scores.CURVE).filter(F.col("status") == "ok")
    params = write_table(fits.select("dataset", "model", "n_points", "alpha", "beta", "gamma", "sse", "fit_at_max"),
                         f"{out_dir}/params")
    report = curves.report_rows(params.select("dataset", "model", "alpha", "beta", "gamma").join(
        curves.anchor_points(points), scores.CURVE), baseline, observed=observed)
    written = {
        "params": params,
        "gof": write_table(curves.goodness_of_fit(points, params.withColumn("status", F.lit("ok"))), f"{out_dir}/gof"),
        "report": write_table(report, f"{out_dir}/report"),
    }
    log.info("scaling report written to %s", out_dir)
    return written


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted error, gain over the baseline, error at twice the data and data needed per curve."""
    return scaling_report_tables(spark, data_dir)["report"]


def observed_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaling report from the error measured on all data: gain over the baseline, at twice the data, data needed."""
    return scaling_report_tables(spark, data_dir, observed=True)["report"]


def model_across_datasets(spark: SparkSession, data_dir: str, model: str = "gbt_tuned",
                          baseline: str = "gbt_default") -> DataFrame:
    """One model's report rows across all datasets. Only this model and the baseline are fitted."""
    return scaling_report_tables(spark, data_dir, baseline=baseline, models=(model, baseline))["report"].filter(F.col("model") == model)
