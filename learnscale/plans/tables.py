"""Jobs over the response and feature tables: cleaning, profiles, joins, samples, encodings.

Each job takes (spark, data_dir) and returns a DataFrame; jobs whose purpose
includes writing a table write it under the session's checkpoint folder and
return the table as read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.operators import features, responses
from learnscale.session import work_path
from learnscale.sources.tables import MEASURES, read_table, write_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct cells and distinct drugs per source of the raw responses, plus a total."""
    return responses.source_summary(_t(spark, data_dir, "responses"))


def distinct_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact distinct response rows, written once; logs how many repeats were dropped.

    The distinct rows are written and read back, so the dropped count is the
    difference of two row counts that Parquet answers from file metadata,
    with no second pass over the data.
    """
    raw = _t(spark, data_dir, "responses")
    written = write_table(responses.distinct_rows(raw), out_dir or work_path(spark, "distinct_responses"))
    log.info("distinct_responses dropped %s repeated rows", raw.count() - written.count())
    return written


def dedupe_screens(spark: SparkSession, data_dir: str, mark: bool = False) -> DataFrame:
    """One response per screen identity (source, cell, drug, study), or every row with a repeat flag."""
    return responses.dedupe_screens(_t(spark, data_dir, "responses"), mark)


def enrich_with_cancer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with its cell's normalised cancer type."""
    return responses.enrich_with_cancer_type(_t(spark, data_dir, "responses"), _t(spark, data_dir, "cell_types"))


def restrict_to_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses whose cell and drug both have features."""
    return responses.restrict_to_featured(_t(spark, data_dir, "responses"), _t(spark, data_dir, "cell_features"),
                                          _t(spark, data_dir, "drug_features"))


def cancer_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per cancer type, ranked."""
    return responses.cancer_type_counts(_t(spark, data_dir, "responses"), _t(spark, data_dir, "cell_types"))


def top_n_cohort_table(spark: SparkSession, data_dir: str, n: int = 6, out_dir: str | None = None) -> DataFrame:
    """Distinct responses of the most screened cancer types with featured drugs, written as a table."""
    raw = _t(spark, data_dir, "responses")
    path = out_dir or work_path(spark, "top_n_cohort")
    # distinct rows are written once and reused by the type weights, the cohort and the repeat count
    distinct = write_table(responses.distinct_rows(raw), f"{path}/distinct")
    cohort, kept = responses.top_n_cohort(distinct, _t(spark, data_dir, "cell_types"),
                                          _t(spark, data_dir, "drug_features"), n, distinct=True)
    written = write_table(cohort, f"{path}/cohort")
    per_type = written.groupBy("cancer_type").count().orderBy("cancer_type").collect()
    log.info("top_n_cohort: %s exact repeats dropped; responses per kept type: %s", raw.count() - distinct.count(),
             {r["cancer_type"]: r["count"] for r in per_type})
    return written


def imputed_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feature lists as the training table holds them: (cell, ge) and (drug, dd), without missing elements."""
    cells = features.impute_mean(_t(spark, data_dir, "cell_features"), "ge").select(F.col("sample").alias("cell"), "ge")
    return cells, features.impute_constant(_t(spark, data_dir, "drug_features"), "dd", 0.0).select("drug", "dd")


def build_training_table(spark: SparkSession, data_dir: str, quality_th: float = 0.3,
                         sources: list[str] | None = None, responder_th: float = 0.5,
                         out_dir: str | None = None, verify: bool = True) -> DataFrame:
    """Clean responses, label responders, attach imputed features, write the table and verify it.

    Cell features: missing elements become their position's mean over all
    rows and never-measured positions are removed. Drug descriptors: missing
    elements become 0. The inner joins on cell and drug keep every matching
    (response, cell row, drug row) combination.
    """
    raw = _t(spark, data_dir, "responses")
    rsp = responses.clean_responses(raw, quality_th, sources, responder_th)
    cells, drugs = imputed_features(spark, data_dir)
    table = rsp.join(cells, "cell").join(drugs, "drug").select(
        "source", "cell", "drug", *MEASURES, "auc_bin", "ge", "dd")
    path = out_dir or work_path(spark, "training_table")
    written = write_table(table, path, verify=verify)
    # the joined stage is counted on the written table, so the join runs once for the write
    stages = (responses.source_summary(raw, False).withColumn("stage", F.lit("raw"))
              .unionByName(responses.source_summary(rsp, False).withColumn("stage", F.lit("clean")))
              .unionByName(responses.source_summary(written, False).withColumn("stage", F.lit("joined"))))
    for r in stages.collect():
        log.info("build %s %s rows=%s cells=%s drugs=%s", r["stage"], r["source"], r["n_rows"], r["n_cells"], r["n_drugs"])
    return written


def training_keys(spark: SparkSession, data_dir: str, quality_th: float = 0.3) -> DataFrame:
    """The rows of the training table without their features: source, cell, drug and auc. Nothing is written."""
    rsp = responses.clean_responses(_t(spark, data_dir, "responses"), quality_th)
    cells = _t(spark, data_dir, "cell_features").select(F.col("sample").alias("cell"))
    drugs = _t(spark, data_dir, "drug_features").select("drug")
    return rsp.join(cells, "cell").join(drugs, "drug").select("source", "cell", "drug", "auc")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ratio per position of the expression and descriptor arrays."""
    return (features.feature_profile(_t(spark, data_dir, "cell_features"), "ge", "ge")
            .unionByName(features.feature_profile(_t(spark, data_dir, "drug_features"), "dd", "dd")))


def response_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Equal-width histograms of every response measure per source."""
    return responses.histogram(_t(spark, data_dir, "responses"), MEASURES, bins)


def response_density(spark: SparkSession, data_dir: str, measure: str = "auc", grid: int = 200) -> DataFrame:
    """Kernel and normal densities of a response measure on a grid."""
    return responses.density(_t(spark, data_dir, "responses"), measure, grid)


def drop_sparse_cells(spark: SparkSession, data_dir: str, th: float = 0.05, max_na: int | None = None) -> DataFrame:
    """Cell feature rows with few missing values."""
    return features.drop_sparse_rows(_t(spark, data_dir, "cell_features"), "ge", th, max_na)


def drop_sparse_descriptors(spark: SparkSession, data_dir: str, th: float = 0.4, max_na: int | None = None) -> DataFrame:
    """Descriptor positions with a missing share above ``th`` (or more than ``max_na`` missing values) removed from every drug."""
    d = _t(spark, data_dir, "drug_features").select("drug", "dd")
    return features.drop_sparse_positions(d, "dd", th, max_na).select("drug", "dd", "kept_positions")


def drop_constant_features(spark: SparkSession, data_dir: str, rule: str = "std") -> DataFrame:
    """Expression positions without information removed."""
    return features.drop_constant_positions(_t(spark, data_dir, "cell_features"), "ge", rule).select(
        "sample", "ge", "kept_positions")


def align_cell_features(spark: SparkSession, data_dir: str, positions: list[int] | None = None) -> DataFrame:
    """Cell features projected on a saved position list, incomplete rows dropped."""
    pos = positions if positions is not None else list(range(32))
    return features.align_positions(_t(spark, data_dir, "cell_features"), "ge", pos)


def standard_scale_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expression positions standardised."""
    return features.standard_scale(_t(spark, data_dir, "cell_features"), "ge").select("sample", "ge")


def minmax_scale_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor positions scaled to [0, 1]."""
    return features.minmax_scale(_t(spark, data_dir, "drug_features").select("drug", "dd"), "dd")


def robust_scale_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor positions centred on the median and divided by the interquartile range."""
    return features.robust_scale(_t(spark, data_dir, "drug_features").select("drug", "dd"), "dd")


def filter_cell_prefix(spark: SparkSession, data_dir: str, prefixes: tuple[str, ...] = ("orca", "brisk")) -> DataFrame:
    """Cell feature rows of the listed sources."""
    return responses.filter_key_prefix(_t(spark, data_dir, "cell_features"), prefixes, "sample")


def label_encode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes 0..k-1 of the distinct response cells in byte order."""
    return responses.label_codes(_t(spark, data_dir, "responses"), "cell")


def one_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator positions of every response's cell and drug."""
    return responses.one_hot_positions(_t(spark, data_dir, "responses"))


def sample_exact(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 0) -> DataFrame:
    """Exactly n reproducible response rows."""
    return responses.sample_exact(_t(spark, data_dir, "responses"), n, seed)


def flatten_distribution(spark: SparkSession, data_dir: str, n: int = 10000, bins: int = 100, seed: int = 0) -> DataFrame:
    """n responses with an auc histogram as flat as possible."""
    return responses.flatten_distribution(_t(spark, data_dir, "responses"), n, bins, seed)


def impute_cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell features with every missing element set to its position's mean; never-measured positions removed.

    This is the cell side of the training table on its own: imputation runs on
    the small feature table, before any join, so the means do not depend on
    how often a cell was screened.
    """
    return features.impute_mean(_t(spark, data_dir, "cell_features"), "ge").select("sample", "ge")
