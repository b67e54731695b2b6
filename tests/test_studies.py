"""Studies of training data: what each row promises."""

from __future__ import annotations

import math

from learnscale.plans import studies, training


def test_diversity_at_equal_training_size(spark, mid_dir):
    rows = studies.diversity_curve(spark, mid_dir).collect()
    assert len({(r.split, r.kind, r.share) for r in rows}) == len(rows) == 2 * 2 * 4
    by_run = {(r.split, r.kind): {x.share: x for x in rows if (x.split, x.kind) == (r.split, r.kind)} for r in rows}
    pairs = training.featured_pairs(spark, mid_dir)[0]
    for (split, kind), own in by_run.items():
        assert len({x.n_train for x in own.values()}) == 1 and own[1.0].n_train > 0
        assert all(x.n_ids == math.ceil(s * own[1.0].n_ids) for s, x in own.items())
        assert own[1.0].n_ids <= pairs.select(kind).distinct().count()
        assert all(0 < x.mean_absolute_error < 0.5 for x in own.values())
    # few different drugs teach less about others than many
    assert sum(own[0.125].mean_absolute_error - own[1.0].mean_absolute_error for (_, kind), own in by_run.items() if kind == "drug") > 0


def test_each_source_is_studied_alone(spark, mid_dir, tmp_path):
    rows = studies.source_study(spark, mid_dir, n_splits=1, n_sizes=3, out_dir=str(tmp_path)).collect()
    pairs = training.featured_pairs(spark, mid_dir, ["source"])[0].groupBy("source").count().collect()
    left = {r["source"]: r["count"] - math.ceil(r["count"] / 10) for r in pairs}
    sizes = {s: n - math.ceil(n / 9) for s, n in left.items()}
    assert {(r.source, r.model): r.tr_size for r in rows} == {(s, m): n for s, n in sizes.items() if n for m in studies.STUDY_MODELS}
    found = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    for r in rows:
        own = found[(found.dataset == r.source) & (found.model == r.model) & (found.tr_size == r.tr_size)]
        errors = (own.y_true - own.y_pred).abs().groupby(own.split).mean()
        assert math.isclose(r.sK, errors.median(), rel_tol=1e-9) and (r.Ds is None) == (r.model == "gbt_default")
        if r.tr_size >= 1000:
            assert r.sK < (own.y_true - own.y_true.mean()).abs().mean()
