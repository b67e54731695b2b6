"""Parameters, sizes and written lists of single jobs, checked without reference SQL."""

from __future__ import annotations

import math
from learnscale.plans import scores, splits, tables


def test_sparse_descriptors_keep_dense_positions(spark, mid_dir):
    rows = [r.dd for r in spark.read.parquet(f"{mid_dir}/drug_features.parquet").select("dd").collect()]
    missing = [sum(i >= len(d) or d[i] is None or math.isnan(d[i]) for d in rows) for i in range(max(map(len, rows)))]
    got = tables.drop_sparse_descriptors(spark, mid_dir).collect()
    kept = [i for i, n in enumerate(missing) if n / len(rows) <= 0.4]
    assert len(got) == len(rows) and 0 < len(kept) < len(missing)
    assert all(r.kept_positions == kept and len(r.dd) == len(kept) for r in got)
    few = sorted(missing)[3]
    assert tables.drop_sparse_descriptors(spark, mid_dir, max_na=few).first().kept_positions == [i for i, n in enumerate(missing) if n <= few]


def test_least_squares_curve_uses_the_named_sizes(spark, mid_dir):
    got = splits.least_squares_learning_curve(spark, mid_dir).collect()
    assert sorted({(r.seed, r.tr_size) for r in got}) == [(s, m) for s in range(3) for m in (100, 200, 400, 800, 1600)]
    assert all(r.n_train == r.tr_size for r in got)
    capped = splits.least_squares_learning_curve(spark, mid_dir, seeds=(0,), sizes=(10, 10 ** 9)).orderBy("tr_size").collect()
    assert capped[0].n_train == 10 and 1600 < capped[1].n_train < 10 ** 9


def test_the_grid_resumes_from_the_written_list(spark, mid_dir, tmp_path):
    cells = spark.read.parquet(f"{mid_dir}/run_scores.parquet").where("set != 'te' or pmod(hash(model, split, tr_size), 7) != 0")
    cells.write.parquet(f"{tmp_path}/run_scores.parquet")
    mid_dir = str(tmp_path)
    missing = {tuple(r) for r in scores.missing_runs(spark, mid_dir).collect()}
    assert missing and {tuple(r) for r in scores.last_missing_runs(spark, mid_dir).collect()} == missing
    scores.missing_runs(spark, mid_dir)
    left = scores.experiment_grid(spark, mid_dir, resume=True).collect()
    assert {(f"{r.dataset}.{r.model}", r.split, r.tr_size) for r in left} <= missing
    grid = {r.cell_id: r for r in scores.experiment_grid(spark, mid_dir).collect()}
    assert left and all(grid[r.cell_id] == r and not r.done for r in left)
