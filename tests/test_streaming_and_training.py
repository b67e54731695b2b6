"""Incremental score collection across batches and restarts; learning-curve jobs end to end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from learnscale.operators import scores
from learnscale.plans import training as training_jobs
from learnscale.sources.tables import read_table
from learnscale.streaming.upsert import collect_incrementally, compact_collected, read_collected


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_matches_batch_collection_across_restarts(spark, mid_dir, tmp_path):
    raw = read_table(spark, mid_dir, "run_scores")
    src = tmp_path / "incoming"
    parts = raw.withColumn("_p", F.abs(F.xxhash64("split", "tr_size", "metric")) % 6)
    for p in range(3):
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(str(src / f"part{p}"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    flat = str(tmp_path / "flat")

    def stage(names):
        for n in names:
            for f in os.listdir(src / n):
                if f.endswith(".parquet"):
                    os.makedirs(flat, exist_ok=True)
                    os.link(src / n / f, os.path.join(flat, f"{n}-{f}"))
    stage(["part0", "part1"])
    first = collect_incrementally(spark, flat, table, ckpt, max_files_per_trigger=1)
    assert first.count() > 0
    for p in range(3, 6):
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(str(src / f"part{p}"))
    # a re-delivered copy of an earlier batch and the rest, picked up after a restart
    parts.filter(F.col("_p") == 0).drop("_p").write.parquet(str(src / "again0"))
    stage(["part2", "part3", "part4", "part5", "again0"])
    final = collect_incrementally(spark, flat, table, ckpt, max_files_per_trigger=2)
    want = scores.collect_run_scores(raw)
    assert _rows(final.select(*scores.CELL, "score", "written_at")) == _rows(want.select(*scores.CELL, "score", "written_at"))
    batches = [d for d in os.listdir(table) if d.startswith("batch=")]
    assert len(batches) >= 4
    # each batch writes only the cells it touched, so the change rows never exceed the rows delivered
    delivered = raw.count() + parts.filter(F.col("_p") == 0).count()
    assert spark.read.parquet(table).count() <= delivered


def test_learning_curve_scores_every_cell(spark, small_dir):
    s = training_jobs.learning_curve_run(spark, small_dir).cache()
    cells = s.select("split", "tr_size").distinct().count()
    assert cells == 3 * 5
    mae = s.filter("metric = 'mean_absolute_error' AND set = 'te'")
    assert mae.filter(F.col("score").isNull() | (F.col("score") < 0)).count() == 0
    assert s.filter("n_train > tr_size").count() == 0


def test_saved_models_rescore_like_fresh_predictions(spark, small_dir):
    r = training_jobs.rescore_saved_models(spark, small_dir).collect()
    assert {row["set"] for row in r} == {"te", "vl"}
    assert all(row["n"] > 0 and row["mean_absolute_error"] >= 0 for row in r)


def test_upsert_ignores_late_older_rows(spark, tmp_path):
    # made-up score writes of one cell, delivered newest first, then older and tied rows
    schema = ("dataset string, model string, split string, tr_size long, set string, metric string, "
              "score double, written_at string")
    batches = [
        [("d", "m", "s0", 10, "te", "mae", 0.20, "2026-02-01 00:00:00")],
        [("d", "m", "s0", 10, "te", "mae", 0.50, "2026-01-01 00:00:00")],
        [("d", "m", "s0", 10, "te", "mae", 0.10, "2026-02-01 00:00:00"),
         ("d", "m", "s1", 10, "te", "mae", float("nan"), "2026-01-03 00:00:00")],
        [("d", "m", "s1", 10, "te", "mae", 0.30, "2026-01-02 00:00:00")],
    ]
    src = tmp_path / "incoming"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        df.withColumn("written_at", F.to_timestamp("written_at")).coalesce(1).write.parquet(str(src / f"b{i}"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i in range(len(batches)):
        for f in os.listdir(src / f"b{i}"):
            if f.endswith(".parquet"):
                os.link(src / f"b{i}" / f, flat / f"{i:02d}-{f}")
    out = collect_incrementally(spark, str(flat), str(tmp_path / "table"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    got = {r["split"]: r["score"] for r in out.collect()}
    assert got == {"s0": 0.20, "s1": None}


def test_snapshot_plus_newer_changes_equals_full_collection(spark, mid_dir, tmp_path):
    raw = read_table(spark, mid_dir, "run_scores")
    parts = raw.withColumn("_p", F.abs(F.xxhash64("split", "tr_size")) % 4)
    flat = tmp_path / "flat"
    flat.mkdir()
    table, ckpt, snap = str(tmp_path / "table"), str(tmp_path / "ckpt"), str(tmp_path / "snapshot")

    def stage(p):
        out = tmp_path / f"part{p}"
        parts.filter(F.col("_p") == p).drop("_p").write.parquet(str(out))
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.link(out / f, flat / f"{p}-{f}")
    stage(0)
    stage(1)
    collect_incrementally(spark, str(flat), table, ckpt)
    compact_collected(spark, table, snap)
    stage(2)
    stage(3)
    collect_incrementally(spark, str(flat), table, ckpt)
    want = scores.collect_run_scores(raw)
    got = read_collected(spark, table, snap)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
