"""Invariants of the seeded splitting and sampling jobs, whose exact draw is open."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import functions as F

from learnscale.plans import splits as split_jobs
from learnscale.plans import tables as table_jobs
from learnscale.sources.tables import read_table


def _items(spark, folder):
    return read_table(spark, folder, "responses").select("cell", "drug").distinct()


def test_generate_splits_are_complete_disjoint_and_reproducible(spark, small_dir):
    s = split_jobs.generate_splits(spark, small_dir, n_splits=4).cache()
    n = _items(spark, small_dir).count()
    per = {(r["split"], r["set"]): r["count"] for r in s.groupBy("split", "set").count().collect()}
    n_te = math.ceil(n / 10)
    n_vl = math.ceil((n - n_te) / 9)
    for k in range(4):
        assert (per[(k, "te")], per[(k, "vl")], per[(k, "tr")]) == (n_te, n_vl, n - n_te - n_vl)
    assert s.groupBy("split", "cell", "drug").count().filter("count > 1").count() == 0
    gaps = s.groupBy("split", "set").agg((F.max("rank") - F.count("rank")).alias("g"), F.min("rank").alias("lo"))
    assert gaps.filter("g != 0 OR lo != 1").count() == 0
    again = split_jobs.split_table(spark, small_dir, n_splits=4)
    assert s.exceptAll(again).count() == 0
    tests = [set((r["cell"], r["drug"]) for r in s.filter((F.col("split") == k) & (F.col("set") == "te")).collect())
             for k in range(2)]
    assert tests[0] != tests[1]


def test_shuffle_rank_is_a_bijection(spark, small_dir):
    r = split_jobs.shuffle_rank(spark, small_dir, seed=11)
    n = _items(spark, small_dir).count()
    row = r.agg(F.count("rank").alias("c"), F.countDistinct("rank").alias("d"), F.min("rank").alias("lo"),
                F.max("rank").alias("hi")).first()
    assert (row["c"], row["d"], row["lo"], row["hi"]) == (n, n, 1, n)
    other = split_jobs.shuffle_rank(spark, small_dir, seed=12)
    assert r.exceptAll(other).count() > 0


def test_kfold_and_stratified_kfold(spark, small_dir):
    f = split_jobs.kfold_assign(spark, small_dir, k=5)
    n = _items(spark, small_dir).count()
    sizes = sorted(r["count"] for r in f.groupBy("fold").count().collect())
    assert sizes[-1] - sizes[0] <= 1 and sum(sizes) == n
    s = split_jobs.stratified_kfold_assign(spark, small_dir, k=5)
    per = s.groupBy("label", "fold").count().collect()
    for lab in {r["label"] for r in per}:
        c = [r["count"] for r in per if r["label"] == lab]
        assert max(c) - min(c) <= 1


def test_group_kfold_matches_brute_force(spark, small_dir):
    g = split_jobs.group_kfold_assign(spark, small_dir, k=5).collect()
    weights = sorted(((r["n_rows"], r["cell"]) for r in g), key=lambda t: (-t[0], t[1]))
    totals = [0] * 5
    want = {}
    for w, cell in weights:
        f = min(range(5), key=lambda i: (totals[i], i))
        totals[f] += w
        want[cell] = f
    assert {r["cell"]: r["fold"] for r in g} == want
    n_rows = read_table(spark, small_dir, "responses").count()
    assert sum(r["n_rows"] for r in g) == n_rows


def test_holdout_split_sizes(spark, small_dir):
    n = _items(spark, small_dir).count()
    plain = split_jobs.holdout_split(spark, small_dir, test_size=0.2)
    assert plain.filter("set = 'te'").count() == math.ceil(0.2 * n)
    strat = split_jobs.holdout_split(spark, small_dir, test_size=0.2, strata="label")
    assert strat.count() == n and strat.filter("set = 'te'").count() == math.ceil(0.2 * n)


def test_nested_subsets_nest(spark, small_dir):
    sizes = (10, 40, 100000)
    sub = split_jobs.nested_subsets(spark, small_dir, sizes=sizes).cache()
    tr = split_jobs.split_table(spark, small_dir).filter("set = 'tr'").groupBy("split").count()
    n_tr = {r["split"]: r["count"] for r in tr.collect()}
    got = {(r["split"], r["tr_size"]): (r["count"], r["n"]) for r in
           sub.groupBy("split", "tr_size").agg(F.count(F.lit(1)).alias("count"), F.max("n_train").alias("n")).collect()}
    for (split, size), (count, n_train) in got.items():
        assert count == n_train == min(size, n_tr[split])
    small = sub.filter("tr_size = 10").select("split", "cell", "drug")
    big = sub.filter("tr_size = 40").select("split", "cell", "drug")
    assert small.exceptAll(big).count() == 0


def test_split_audit_has_no_overlap(spark, small_dir):
    a = split_jobs.split_audit(spark, small_dir)
    assert a.count() == 20 * 3
    assert a.filter("shared_items != 0").count() == 0
    assert a.filter("share_a <= 0 OR share_a >= 1").count() == 0


def test_take_split_rows_are_test_rows(spark, small_dir):
    rows = split_jobs.take_split_rows(spark, small_dir).filter("split = 0")
    te = split_jobs.split_table(spark, small_dir).filter("split = 0 AND set = 'te'")
    assert rows.select("cell", "drug").distinct().join(te, ["cell", "drug"], "left_anti").count() == 0
    ranks = rows.groupBy("cell", "drug").agg(F.countDistinct("rank").alias("r"))
    assert ranks.filter("r != 1").count() == 0


def test_sample_exact_and_flatten_on_tables(spark, mid_dir):
    raw = read_table(spark, mid_dir, "responses")
    s = table_jobs.sample_exact(spark, mid_dir, n=1000, seed=3)
    assert s.count() == 1000 and s.exceptAll(raw).count() == 0
    f = table_jobs.flatten_distribution(spark, mid_dir, n=1000, seed=3)
    assert f.count() == 1000
    got = {r["bin"]: r["count"] for r in f.groupBy("bin").count().collect()}
    vals = np.array([r[0] for r in raw.select("auc").collect() if r[0] is not None and math.isfinite(r[0])])
    lo, hi = vals.min(), vals.max()
    b = np.maximum(np.ceil((vals - lo) / ((hi - lo) / 100)), 1).astype(int)
    c = {i: int((b == i).sum()) for i in range(1, 101)}
    order = sorted(c, key=lambda i: (c[i], i))
    taken, q = 0, None
    take = {}
    for i, k in enumerate(order):
        qi = (1000 - taken) // (100 - i)
        if q is None and c[k] > 0 and c[k] >= qi:
            q = qi
        take[k] = c[k] if q is None else q
        taken += c[k] if q is None else 0
    assert all(got.get(k, 0) >= take[k] for k in take)
    whole = [k for k in take if take[k] == c[k]]
    assert all(got.get(k, 0) == c[k] for k in whole)
    assert sum(got.values()) == 1000


def test_dedupe_screens_keeps_one_real_row_per_identity(spark, small_dir):
    d = table_jobs.dedupe_screens(spark, small_dir)
    key = ["source", "cell", "drug", "study"]
    assert d.groupBy(*key).count().filter("count > 1").count() == 0
    raw = read_table(spark, small_dir, "responses").withColumn("source", F.lower("source"))
    assert d.exceptAll(raw).count() == 0
    marked = table_jobs.dedupe_screens(spark, small_dir, mark=True)
    kept = marked.filter("NOT repeat").drop("repeat")
    assert kept.exceptAll(d).count() == 0 and d.exceptAll(kept).count() == 0
    assert marked.drop("repeat").exceptAll(raw).count() == 0 and marked.count() == raw.count()


def test_split_response_histogram_counts_every_pair_once_per_split(spark, small_dir):
    h = split_jobs.split_response_histogram(spark, small_dir, n_splits=3).cache()
    assert h.groupBy("split", "set").count().filter("count != 100").count() == 0
    r = read_table(spark, small_dir, "responses")
    finite = r.filter(F.col("auc").isNotNull() & ~F.isnan("auc") & (F.abs("auc") != float("inf")))
    n = finite.select("cell", "drug").distinct().count()
    per_split = {row["split"]: row["n"] for row in h.groupBy("split").agg(F.sum("n_items").alias("n")).collect()}
    assert per_split == {0: n, 1: n, 2: n}
    shares = h.groupBy("split", "set").agg(F.sum("share").alias("s")).collect()
    assert all(abs(row["s"] - 1.0) < 1e-9 for row in shares)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_root):
    import os
    from learnscale.plans import scores as score_jobs
    folder = os.path.join(data_root, "sf0.1")
    got = score_jobs.approx_curve_summary(spark, folder).toPandas()
    exact = score_jobs.collect_run_scores(spark, folder).filter(F.col("score").isNotNull()).toPandas()
    key = ["dataset", "model", "set", "metric", "tr_size"]
    groups = {k: np.sort(g["score"].to_numpy()) for k, g in exact.groupby(key)}
    assert len(groups) == len(got)
    for row in got.itertuples(index=False):
        vals = groups[(row.dataset, row.model, row.set, row.metric, row.tr_size)]
        n = len(vals)
        assert row.n == n
        for p, v in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - math.ceil(p * n))) <= 0.01 * n


def test_exported_split_files_keep_ids_and_order(spark, small_dir):
    back = split_jobs.export_split_files(spark, small_dir, n_splits=3)
    want = split_jobs.split_table(spark, small_dir, n_splits=3).select(
        "split", "set", F.concat_ws(":", "cell", "drug").alias("id"), "rank")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_least_squares_curve_reaches_all_training_pairs(spark, mid_dir):
    r = read_table(spark, mid_dir, "responses")
    known = r.groupBy("cell", "drug").agg(*[F.max((F.abs(c) < float("inf")) & ~F.isnan(c)).alias(c) for c in ("auc", "ec50")])
    n = known.where("auc and ec50").count()
    curve = split_jobs.least_squares_learning_curve(spark, mid_dir, sizes=None).collect()
    halved = [math.ceil((n - math.ceil(n / 10)) / 2 ** k) for k in range(12)]
    want = {m for m in halved if m >= 100}
    assert {x.tr_size for x in curve} == {x.n_train for x in curve} == want
