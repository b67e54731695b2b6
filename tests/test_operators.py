"""Operators on small tables built here, with hand-worked expected values and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnscale.functions.columns import binarize
from learnscale.operators import curves, features, metrics, powerlaw, responses, scores, splits
from learnscale.operators.ranking import ranked, hash_bucket, sorted_rank

GROUP = ["dataset", "model", "split", "tr_size"]


def test_quality_filter_keeps_missing_quality(spark):
    df = spark.createDataFrame([(0.3,), (0.31,), (None,)], "r2fit double")
    kept = sorted(r[0] if r[0] is not None else -1 for r in responses.drop_low_quality(df, "r2fit", 0.3).collect())
    assert kept == [-1, 0.31]


def test_binarize_three_conventions(spark):
    df = spark.createDataFrame([(0.5,), (None,)], "x double")
    row = df.select(binarize("x", 0.5, "le").alias("le"), binarize("x", 0.5, "ge").alias("ge"),
                    binarize("x", 0.5, "gt").alias("gt")).collect()
    assert (row[0]["le"], row[0]["ge"], row[0]["gt"]) == (1, 1, 0)
    assert (row[1]["le"], row[1]["ge"], row[1]["gt"]) == (None, None, None)


def test_auc_worked_example_and_one_class(spark):
    rows = [("d", "m", "s", 1, y, p) for y, p in [(0.0, 0.1), (0.0, 0.5), (1.0, 0.5), (1.0, 0.9)]]
    rows += [("d", "m", "s", 2, 1.0, 0.3), ("d", "m", "s", 2, 1.0, 0.7)]
    df = spark.createDataFrame(rows, "dataset string, model string, split string, tr_size long, y_true double, y_prob double")
    got = {r["tr_size"]: r["auc"] for r in metrics.auc_roc(df).collect()}
    assert got[1] == pytest.approx(0.875)
    assert got[2] is None


def test_regression_scores_constant_truth(spark):
    rows = [("d", "m", "s", 1, 0.5, 0.5), ("d", "m", "s", 1, 0.5, 0.5),
            ("d", "m", "s", 2, 0.5, 0.4), ("d", "m", "s", 2, 0.5, 0.6)]
    df = spark.createDataFrame(rows, "dataset string, model string, split string, tr_size long, y_true double, y_pred double")
    got = {r["tr_size"]: r for r in metrics.regression_scores(df).collect()}
    assert got[1]["r2"] == 1.0 and got[2]["r2"] == 0.0
    assert got[2]["median_absolute_error"] == pytest.approx(0.1)


def test_spearman_uses_average_ranks(spark):
    yt = [1.0, 2.0, 2.0, 3.0, 5.0]
    yp = [0.1, 0.4, 0.2, 0.2, 0.9]
    df = spark.createDataFrame([("d", "m", "s", 1, a, b) for a, b in zip(yt, yp)],
                               "dataset string, model string, split string, tr_size long, y_true double, y_pred double")
    row = metrics.correlation_scores(df).collect()[0]

    def avg_rank(v):
        v = np.asarray(v)
        return np.array([np.sum(v < x) + (np.sum(v == x) + 1) / 2 for x in v])
    want = np.corrcoef(avg_rank(yt), avg_rank(yp))[0, 1]
    assert row["spearmanr"] == pytest.approx(want)
    assert row["pearsonr"] == pytest.approx(np.corrcoef(yt, yp)[0, 1])


def test_mcc_zero_denominator_is_zero(spark):
    rows = [("d", "m", "s", 1, 1.0, 0.9), ("d", "m", "s", 1, 1.0, 0.8)]
    df = spark.createDataFrame(rows, "dataset string, model string, split string, tr_size long, y_true double, y_prob double")
    row = metrics.classification_scores(df).collect()[0]
    assert row["mcc"] == 0.0 and row["f1_score"] == 1.0 and row["acc_blnc"] == 1.0


def test_collect_keeps_latest_and_larger_on_ties(spark):
    # made-up score rows: a restart, a tie on time, a NaN and an exact repeat
    rows = [("d", "m", "s0", 10, "te", "mae", 0.3, "2026-01-01 00:00:00"),
            ("d", "m", "s0", 10, "te", "mae", 0.2, "2026-01-05 00:00:00"),
            ("d", "m", "s1", 10, "te", "mae", 0.4, "2026-01-02 00:00:00"),
            ("d", "m", "s1", 10, "te", "mae", 0.6, "2026-01-02 00:00:00"),
            ("d", "m", "s2", 10, "te", "mae", float("nan"), "2026-01-02 00:00:00"),
            ("d", "m", "s2", 10, "te", "mae", float("nan"), "2026-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "dataset string, model string, split string, tr_size long, set string, "
                                     "metric string, score double, written_at string").withColumn(
        "written_at", F.to_timestamp("written_at"))
    got = {r["split"]: r["score"] for r in scores.collect_run_scores(df).collect()}
    assert got == {"s0": 0.2, "s1": 0.6, "s2": None}
    shuffled = scores.collect_run_scores(df.repartition(3, "score").orderBy(F.rand(7)))
    assert sorted(map(tuple, shuffled.collect()), key=str) == sorted(map(tuple, scores.collect_run_scores(df).collect()), key=str)


def test_size_schedule_expected_sizes(spark):
    b = spark.createDataFrame([("a", 20000, 115863), ("b", 100000, 674999), ("c", 100, 500)],
                              "dataset string, lo long, hi long")
    log = scores.size_schedule(b.filter("dataset != 'c'"), "log", 10)
    got = {d: [r["tr_size"] for r in sorted(log.filter(F.col("dataset") == d).collect(), key=lambda r: r["step"])]
           for d in ("a", "b")}
    assert got["a"] == [20000, 24310, 29550, 35919, 43661, 53072, 64511, 78416, 95318, 115863]
    assert got["b"] == [100000, 123635, 152858, 188988, 233657, 288884, 357164, 441584, 545956, 674999]
    lin = scores.size_schedule(b.filter("dataset = 'c'"), "linear", 4)
    assert sorted(r["tr_size"] for r in lin.collect()) == [200, 300, 400, 500]


def test_three_way_split_sizes_and_order(spark):
    items = spark.createDataFrame([(f"c{i % 37}", f"d{i}") for i in range(1003)], "cell string, drug string")
    s = splits.train_val_test(items, n_splits=2, te_size=0.1, seed=3)
    counts = {(r["split"], r["set"]): r["count"] for r in s.groupBy("split", "set").count().collect()}
    assert all(counts[(k, "te")] == 101 and counts[(k, "vl")] == 101 and counts[(k, "tr")] == 801 for k in (0, 1))
    ranks = s.groupBy("split", "set").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                                         F.countDistinct("rank").alias("n")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] for r in ranks)
    again = splits.train_val_test(items.repartition(5), n_splits=2, te_size=0.1, seed=3)
    assert s.exceptAll(again).count() == 0
    one_sixth = splits.train_val_test(items, n_splits=1, te_size=0.15, seed=3)
    c = {r["set"]: r["count"] for r in one_sixth.groupBy("set").count().collect()}
    assert c["te"] == math.ceil(1003 / 6) and c["vl"] == math.ceil((1003 - c["te"]) / 5)


def test_kfold_fold_sizes(spark):
    items = spark.createDataFrame([(f"c{i}", "d") for i in range(23)], "cell string, drug string")
    f = splits.kfold(items, k=5, seed=1)
    sizes = sorted(((r["fold"], r["count"]) for r in f.groupBy("fold").count().collect()))
    assert sizes == [(0, 5), (1, 5), (2, 5), (3, 4), (4, 4)]


def test_stratified_kfold_balances_each_label(spark):
    rows = [(f"c{i}", "d", 1 if i % 3 == 0 else 0) for i in range(50)]
    items = spark.createDataFrame(rows, "cell string, drug string, label int")
    f = splits.stratified_kfold(items, "label", k=4, seed=2)
    per = f.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        c = [r["count"] for r in per if r["label"] == lab]
        assert max(c) - min(c) <= 1
    with pytest.raises(ValueError):
        splits.stratified_kfold(items.filter("label = 1").limit(3), "label", k=4, seed=2)


def test_greedy_group_folds(spark):
    w = spark.createDataFrame([("a", 10), ("b", 7), ("c", 7), ("d", 3), ("e", 1)], "cell string, n_rows long")
    got = {r["cell"]: r["fold"] for r in splits.greedy_group_folds(w, "cell", 3).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 1, "e": 2}
    with pytest.raises(ValueError):
        splits.greedy_group_folds(w, "cell", 1)


def test_holdout_stratified_counts(spark):
    rows = [(f"c{i}", "d", 1 if i < 13 else (0 if i < 40 else None)) for i in range(47)]
    items = spark.createDataFrame(rows, "cell string, drug string, label int")
    h = splits.holdout(items, 0.2, seed=5, strata="label")
    te = h.filter("set = 'te'").join(items, ["cell", "drug"]).groupBy("label").count().collect()
    counts = {r["label"]: r["count"] for r in te}
    assert sum(counts.values()) == math.ceil(0.2 * 47)
    for lab, size in ((1, 13), (0, 27), (None, 7)):
        assert abs(counts.get(lab, 0) - 0.2 * size) <= 1


def test_flatten_distribution_worked_example(spark):
    # made-up values: four equal-width bins over [0, 4] holding 2, 0, 10 and 50 rows
    vals = [0.0, 0.5] + [2.5] * 10 + [3.5] * 49 + [4.0]
    rows = [("s", f"c{i}", "d", v, 0.9) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "source string, cell string, drug string, auc double, r2fit double")
    out = responses.flatten_distribution(df, n=15, bins=4, seed=1)
    per_bin = {r["bin"]: r["count"] for r in out.groupBy("bin").count().collect()}
    assert out.count() == 15
    assert per_bin[1] == 2 and sorted([per_bin[3], per_bin[4]]) == [6, 7]
    assert out.select("cell").distinct().count() == 15
    assert responses.flatten_distribution(df, n=100, bins=4, seed=1).count() == len(vals)


def test_sample_exact_counts_repeats(spark):
    rows = [("s", "c", "d", 1.0)] * 5 + [("s", f"c{i}", "d", 2.0) for i in range(20)]
    df = spark.createDataFrame(rows, "source string, cell string, drug string, auc double")
    out = responses.sample_exact(df, 12, seed=4)
    assert out.count() == 12
    assert out.exceptAll(df).count() == 0
    assert responses.sample_exact(df.repartition(7), 12, seed=4).exceptAll(out).count() == 0
    assert responses.sample_exact(df, 100, seed=4).count() == 25


def test_constant_position_rules_differ_on_one_value(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0, None, 5.0]), ("b", [1.0, 3.0, None, None])],
                               "sample string, ge array<float>")
    std = features.drop_constant_positions(df, "ge", "std").select("kept_positions").first()[0]
    nun = features.drop_constant_positions(df, "ge", "nunique").select("kept_positions").first()[0]
    assert std == [1, 2, 3] and nun == [1, 2]


def test_planted_power_law_is_recovered(spark):
    xs = [2.0 ** k for k in range(7, 17)]
    rows = [("d", "m", int(x), 2.0 * x ** -0.5 + 0.05) for x in xs]
    rows += [("d", "flat", int(x), 0.2) for x in xs] + [("d", "two", 10, 0.3), ("d", "two", 20, 0.2)]
    pts = spark.createDataFrame(rows, "dataset string, model string, tr_size long, y double")
    fits = {r["model"]: r for r in curves.fit_curves(pts, "binomial").collect()}
    f = fits["m"]
    assert (f["alpha"], f["beta"], f["gamma"]) == (pytest.approx(2.0, rel=1e-6), pytest.approx(-0.5, rel=1e-6),
                                                   pytest.approx(0.05, rel=1e-6))
    assert f["status"] == "ok" and f["sse"] < 1e-12
    assert fits["two"]["status"] == "too_few" and fits["two"]["alpha"] is None
    assert fits["flat"]["fit_at_max"] == pytest.approx(0.2)


def test_report_arithmetic(spark):
    rows = [("nci", "gbt_tuned", 11.02876629479664, -0.5940193568511127, 0.028816177372077915, 674999, 0.03261),
            ("nci", "gbt_default", 1.0, -1.0, 0.0553959, 674999, 0.0554359)]
    fits = spark.createDataFrame(rows, "dataset string, model string, alpha double, beta double, gamma double, "
                                       "tr_size long, y_max double")
    got = {r["model"]: r for r in curves.report_rows(fits).collect()}
    t = got["gbt_tuned"]
    assert t["sK"] == pytest.approx(0.0326163912, abs=1e-10)
    assert t["s2T"] == pytest.approx(0.0313337986, abs=1e-10)
    assert t["s2T_impv"] == pytest.approx(3.932356, abs=1e-6)
    assert got["gbt_default"]["m_func_s"] is None and got["gbt_default"]["Ds"] is None
    base = 1.0 / 674999 + 0.0553959
    assert t["Ds"] == round(100 * (base - t["sK"]) / base, 2)


def test_coefficients_of_noisy_law(spark):
    rng = np.random.default_rng(0)
    xs = np.array([2.0 ** k for k in range(7, 17)])
    ys = 2.0 * xs ** -0.5 + 0.05 + rng.normal(0, 1e-4, xs.size)
    pts = spark.createDataFrame([("d", "m", int(x), float(y)) for x, y in zip(xs, ys)],
                                "dataset string, model string, tr_size long, y double")
    fits = powerlaw.fit_power_law(curves.add_weights(pts, "binomial"), ["dataset", "model"], coefficients=True)
    rows = {r["coef"]: r for r in powerlaw.coefficient_rows(fits, ["dataset", "model"]).collect()}
    assert set(rows) == {"alpha", "beta", "gamma"}
    assert all(r["se"] > 0 and r["p_val"] < 0.05 for r in rows.values())
    assert rows["beta"]["t_val"] == pytest.approx(rows["beta"]["est"] / rows["beta"]["se"])


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = [(f"DRG-{i % 97:07d}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "drug string, k int").distinct()
    a = {tuple(r[:2]): r["rank"] for r in sorted_rank(df, ["drug", "k"]).collect()}
    b = {tuple(r[:2]): r["rank"] for r in sorted_rank(df.repartition(7), ["drug", "k"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))
    assert [k for k, _ in sorted(a.items(), key=lambda t: t[1])] == sorted(a)
    h = df.withColumn("_h", F.xxhash64("drug", "k"))
    c = {tuple(r[:2]): r["rank"] for r in ranked(h, ["_h", "drug", "k"], hash_bucket("_h"), by=["k"]).collect()}
    d = {tuple(r[:2]): r["rank"] for r in ranked(h.repartition(3), ["_h", "drug", "k"], hash_bucket("_h"), by=["k"]).collect()}
    assert c == d


def test_tag_features_and_gather_group(spark):
    wide = spark.createDataFrame([("c1", 1.5, None), ("c2", 2.0, 3.0)], "sample string, g1 double, g2 double")
    tagged = features.tag_features(wide, "sample", "ge_")
    assert tagged.columns == ["sample", "ge_g1", "ge_g2"]
    assert dict(tagged.dtypes)["ge_g1"] == "float"
    arr = features.columns_to_array(tagged, "ge_", "ge")
    assert arr.columns == ["sample", "ge"]
    assert sorted((r["sample"], r["ge"]) for r in arr.collect()) == [("c1", [1.5, None]), ("c2", [2.0, 3.0])]


def test_order_bucket_is_monotone(spark):
    vals = sorted({0.0, -0.0, 1.0, 2.0, 4.0, 0.5, 0.49999999999, 0.5000000001, -3.0, -2.0, -1e-300, 1e-300,
                   7.9e307, -7.9e307, float("inf"), float("-inf")} | {float(x) / 37 for x in range(-200, 200)})
    from learnscale.operators.ranking import order_bucket
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r["b"] for r in df.select("x", order_bucket("x").alias("b")).orderBy("x").collect()]
    assert got == sorted(got)
    assert len(set(got)) > len(vals) // 2


def test_grouped_median_matches_numpy(spark):
    from learnscale.operators.ranking import grouped_median
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 101), ("d", 1000)):
        vals = np.round(rng.normal(0, 1, n), 2)
        rows += [(g, float(v)) for v in vals]
    rows += [("e", 5.0)] * 7 + [("e", None)] * 3 + [("f", -0.0), ("f", 0.0), ("f", 1e-300), ("f", -2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for small in (True, False):
        got = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v", small=small).collect()}
        for g in "abcdef":
            vals = [v for k, v in rows if k == g and v is not None]
            assert got[g] == pytest.approx(float(np.median(vals)), abs=1e-12)


def test_grouped_quantiles_interpolate_like_numpy(spark):
    from learnscale.operators.ranking import grouped_quantiles
    rng = np.random.default_rng(5)
    rows = [("a", float(v)) for v in rng.exponential(2.0, 333)] + [("b", 1.0), ("c", 2.0), ("c", -1.0)]
    rows += [("d", float(v)) for v in np.round(rng.normal(0, 1, 50), 1)]
    df = spark.createDataFrame(rows, "g string, v double")
    for small in (True, False):
        q = grouped_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75, 0.1], ["q1", "q2", "q3", "p10"], small=small)
        got = {r["g"]: r for r in q.collect()}
        for g in "abcd":
            vals = [v for k, v in rows if k == g]
            want = np.quantile(vals, [0.25, 0.5, 0.75, 0.1])
            assert [got[g]["q1"], got[g]["q2"], got[g]["q3"], got[g]["p10"]] == pytest.approx(list(want), abs=1e-12)


def test_auc_and_spearman_match_brute_force_on_random_groups(spark):
    rng = np.random.default_rng(11)
    rows, want_auc, want_rho = [], {}, {}
    for g in range(12):
        n = int(rng.integers(2, 40))
        labels = rng.integers(0, 2, n).astype(float)
        scores = np.round(rng.random(n), 1)
        preds = np.round(rng.normal(0, 1, n), 1)
        rows += [("d", "gbt_classifier", f"s{g}", 1, float(y), float(p), float(q)) for y, p, q in zip(labels, scores, preds)]
        pos, neg = scores[labels == 1], scores[labels == 0]
        want_auc[f"s{g}"] = (None if len(pos) == 0 or len(neg) == 0 else
                             float(np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])))

        def avg_rank(v):
            return np.array([np.sum(v < x) + (np.sum(v == x) + 1) / 2 for x in v])
        ra, rb = avg_rank(labels), avg_rank(preds)
        want_rho[f"s{g}"] = None if ra.std() == 0 or rb.std() == 0 else float(np.corrcoef(ra, rb)[0, 1])
    df = spark.createDataFrame(rows, "dataset string, model string, split string, tr_size long, "
                                     "y_true double, y_prob double, y_pred double")
    for small in (True, False):
        auc = {r["split"]: r["auc"] for r in metrics.auc_roc(df, small=small).collect()}
        rho = {r["split"]: r["spearmanr"] for r in metrics.correlation_scores(df, small=small).collect()}
        for k in want_auc:
            assert (auc[k] is None) == (want_auc[k] is None)
            if want_auc[k] is not None:
                assert auc[k] == pytest.approx(want_auc[k])
            if want_rho[k] is None:
                assert rho[k] is None
            else:
                assert rho[k] == pytest.approx(want_rho[k])


def test_flatten_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    rows = [("s", f"c{i}", f"d{i % 17}", float(v), 0.5) for i, v in enumerate(rng.beta(2, 5, 800))]
    rows += rows[:40]
    df = spark.createDataFrame(rows, "source string, cell string, drug string, auc double, r2fit double")
    a = responses.flatten_distribution(df, n=200, bins=20, seed=4)
    b = responses.flatten_distribution(df.repartition(9, "drug"), n=200, bins=20, seed=4)
    assert a.count() == 200
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bucketed_statistics_keep_null_groups(spark):
    from learnscale.operators.ranking import grouped_median
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, v double")
    got = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v").collect()}
    assert got == {None: 2.0, "a": 2.0}
