"""Every learner job does what it is for: trees and forests beat the mean, folds hold out, searches pick the best."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnscale.plans import training


def _largest(scores, metric: str) -> dict[int, float]:
    """The test score at each split's largest training size."""
    rows = scores.where((F.col("metric") == metric) & (F.col("set") == "te")).collect()
    top = max(r.tr_size for r in rows)
    return {r.split: r.score for r in rows if r.tr_size == top}


def test_boosted_trees_beat_the_mean(spark, mid_dir):
    assert min(_largest(training.gbt_learning_curve(spark, mid_dir), "r2").values()) > 0.3


def test_random_forest_beats_the_mean(spark, mid_dir):
    assert min(_largest(training.random_forest_curve(spark, mid_dir), "r2").values()) > 0.1


def test_classifier_ranks_responders_first(spark, mid_dir):
    assert min(_largest(training.gbt_classifier_curve(spark, mid_dir), "auc").values()) > 0.7


def test_folds_are_held_out(spark, mid_dir):
    got = training.cross_validate(spark, mid_dir, k=3).collect()
    assert {(r.fold, r.set) for r in got} == {(k, s) for k in range(3) for s in ("tr", "vl")}
    sizes = {(r.fold, r.set): r.n for r in got}
    assert len({sizes[k, "tr"] + sizes[k, "vl"] for k in range(3)}) == 1 and sum(sizes[k, "vl"] for k in range(3)) == sizes[0, "tr"] + sizes[0, "vl"]
    error = {s: sum(r.mean_absolute_error for r in got if r.set == s) for s in ("tr", "vl")}
    assert error["tr"] < error["vl"]


def test_predictions_follow_the_truth(spark, mid_dir):
    got = training.predict_with_model(spark, mid_dir)
    r = got.agg(F.corr("y_true", "y_pred").alias("value"), F.corr("y_true", "y_prob").alias("responder"),
                F.count_if((F.col("y_prob") > 0.5) != (F.col("y_class") == 1)).alias("other_class")).first()
    assert r.value > 0.4 and r.responder < -0.3 and r.other_class == 0


def test_important_features_come_first(spark, mid_dir):
    got = training.feature_importance(spark, mid_dir, k=5).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5] and all(r.feature[:3] in ("ge_", "dd_") for r in got)
    assert all(a.importance >= b.importance > 0 for a, b in zip(got, got[1:]))


def test_search_marks_the_lowest_error_of_each_size(spark, small_dir):
    got = training.random_search(spark, small_dir, n_trials=2).collect()
    for size in {r.tr_size for r in got}:
        own = [r for r in got if r.tr_size == size]
        assert len(own) == 2 and [r.trial for r in own if r.best] == [min(own, key=lambda r: (r.val_mae, r.trial)).trial]
