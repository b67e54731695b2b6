"""Cases that once went wrong: folder tables, text that looks like numbers, true training sizes, a learning baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnscale.operators import scores, training
from learnscale.plans import scores as score_jobs
from learnscale.plans import streaming
from learnscale.plans import training as training_jobs
from learnscale.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.select(*scores.CELL, "score").collect()), key=str)


def test_upsert_reads_a_folder_table_and_resumes(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "run_scores")
    named = raw.withColumn("dataset", F.when(F.col("dataset") == "orca", "007").when(F.col("dataset") == "talon", "").otherwise(F.col("dataset")))
    folder = str(tmp_path / "run_scores.parquet")
    named.repartition(3).write.parquet(folder)
    want = _rows(scores.collect_run_scores(named))
    assert want and _rows(streaming.collect_scores_upsert(spark, str(tmp_path))) == want
    assert _rows(streaming.collect_scores_upsert(spark, str(tmp_path))) == want
    assert _rows(score_jobs.collect_run_scores(spark, str(tmp_path))) == want


def test_training_sizes_and_baseline(spark, small_dir):
    got = training_jobs.linear_baseline_curve(spark, small_dir)
    wide = got.groupBy("split", "tr_size", "n_train").pivot("metric", ["r2", "pearsonr"]).agg(F.first("score")).collect()
    largest = max(r.tr_size for r in wide)
    assert all(r.n_train == r.tr_size for r in wide)
    assert all(r.r2 > 0 and r.pearsonr > 0 for r in wide if r.tr_size == largest)
    assert got.where("hours is null or hours <= 0").isEmpty()


def test_a_failing_fit_is_raised(spark, tmp_path):
    rows = spark.createDataFrame([("s", f"c{i}", "d", 0.5) for i in range(9)], "source string, cell string, drug string, auc double")
    splits = rows.select(F.lit(0).alias("split"), "cell", "drug", F.lit("tr").alias("set"), F.lit(1).cast("long").alias("rank"))

    class Broken:
        def fit(self, _):
            raise MemoryError("no room")

    with pytest.raises(MemoryError):
        training.learning_curve(spark, rows, splits, [5], Broken, str(tmp_path))
