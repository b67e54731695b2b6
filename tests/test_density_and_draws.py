"""Densities against the direct sum, and draws of rows with many equal ones."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from learnscale.operators import responses


@pytest.mark.parametrize("shape", ["normal", "two values", "far outliers"])
def test_density_equals_the_direct_sum(spark, shape):
    r = np.random.default_rng(1)
    values = {"normal": r.normal(5, 2, 3000), "two values": r.choice([0.1, 0.9], 500), "far outliers": np.r_[r.normal(0, 1, 1000), 1e5, -3e4]}[shape]
    frame = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),), (float("inf"),)], "auc double")
    got = responses.density(frame).orderBy("j").toPandas()
    x = values.min() + np.arange(200) * (np.ptp(values) / 199)
    h = values.std(ddof=1) * len(values) ** -0.2
    want = np.array([np.exp(-((p - values) / h) ** 2 / 2).sum() for p in x]) / (len(values) * h * np.sqrt(2 * np.pi))
    assert len(got) == 200 and np.allclose(got.x, x)
    assert np.abs(got.density - want).max() <= 1e-9 * want.max()


def test_no_density_without_spread(spark):
    assert responses.density(spark.createDataFrame([(1.0,), (1.0,)], "auc double")).count() == 0
    assert responses.density(spark.createDataFrame([], "auc double")).count() == 0


def test_draws_tell_nulls_and_copies_apart(spark):
    rows = [(None, 0.5)] * 40 + [(0.5, None)] * 40 + [(float(i), None) for i in range(20)]
    frame = spark.createDataFrame(rows, "auc double, auc1 double")
    seen = Counter()
    for seed in range(8):
        drawn = Counter(tuple(r) for r in responses.sample_exact(frame, 30, seed).collect())
        assert drawn.total() == 30 and not drawn - Counter(rows)
        assert drawn == Counter(tuple(r) for r in responses.sample_exact(frame.repartition(9), 30, seed).collect())
        seen += drawn
    assert 60 < seen[None, 0.5] < 130 and 60 < seen[0.5, None] < 130
    assert responses.sample_exact(frame.limit(0), 30, 0).count() == 0 and responses.flatten_distribution(frame.limit(0), 5, keep=("auc",)).count() == 0
