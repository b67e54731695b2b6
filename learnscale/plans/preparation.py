"""Jobs that prepare a split of the training table for a learner."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.operators import responses, splits
from learnscale.operators.scaling import apply_scaling, learn_scaling
from learnscale.plans.splits import SEED, TE_SIZE, items
from learnscale.plans.tables import imputed_features
from learnscale.session import work_path
from learnscale.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def scale_on_training_rows(spark: SparkSession, data_dir: str, split: int = 0, kind: str = "standard",
                           out_dir: str | None = None) -> DataFrame:
    """The rows of the training table with their set in a split, and all features scaled by what its training rows show.

    Validation and test rows don't influence the scaling, so scores on them stay honest. Centre and spread of every
    position are written to the folder ``cell_scaling`` and ``drug_scaling`` under ``out_dir``;
    ``operators.scaling.apply_scaling`` applies them to later data.

    The statistics are those of the joined training rows, but feature lists are joined only once, when they are scaled:
    before that each cell's and drug's list counts with the number of training rows it occurs in.
    """
    out_dir = out_dir or work_path(spark, "scaled_split")
    cells, drugs = imputed_features(spark, data_dir)
    pairs = splits.train_val_test(items(spark, data_dir), split + 1, TE_SIZE, SEED).where(F.col("split") == split)
    clean = responses.clean_responses(read_table(spark, data_dir, "responses")).select("source", "cell", "drug", "auc")
    rows = write_table(clean.join(pairs, ["cell", "drug"]).select("set", "rank", "source", "cell", "drug", "auc"), os.path.join(out_dir, "rows"))

    seen = rows.where("set = 'tr'").groupBy("cell", "drug").agg(F.count(F.lit(1)).alias("n"))
    per_cell, per_drug = (df.groupBy(key).agg(F.count(F.lit(1)).alias("times")) for df, key in ((cells, "cell"), (drugs, "drug")))
    scaled = {}
    for df, key, arr, other, other_key in ((cells, "cell", "ge", per_drug, "drug"), (drugs, "drug", "dd", per_cell, "cell")):
        weights = seen.join(other, other_key).groupBy(key).agg(F.sum(F.col("n") * F.col("times")).alias("weight"))
        learned = learn_scaling(df.join(weights, key), arr, kind, "weight")
        stored = write_table(learned, os.path.join(out_dir, f"{key}_scaling"))
        scaled[key] = apply_scaling(df, arr, stored)
    log.info("scaling of split %s written to %s", split, out_dir)
    return rows.join(scaled["cell"], "cell").join(scaled["drug"], "drug").select(
        "set", "rank", "source", "cell", "drug", "auc", F.concat("ge", "dd").alias("features"))
