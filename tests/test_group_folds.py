"""Folds of whole groups against the rule applied one group after the other."""

from __future__ import annotations

import numpy as np
import pytest

from learnscale.operators import splits


def one_by_one(weights: dict[str, int], k: int) -> dict[str, int]:
    totals, out = [0] * k, {}
    for name in sorted(weights, key=lambda g: (-weights[g], g)):
        out[name] = min(range(k), key=lambda f: (totals[f], f))
        totals[out[name]] += weights[name]
    return out


@pytest.mark.parametrize("k, largest", [(2, 3), (5, 12), (5, 4000), (7, 1)])
def test_folds_follow_the_sequential_rule(spark, k, largest):
    r = np.random.default_rng(k)
    weights = {f"g{i}": int(w) for i, w in enumerate(np.maximum(largest * r.random(700) ** 3, 1))}
    weights["hot"] = 3 * largest + 1
    rows = spark.createDataFrame(list(weights.items()), "cell string, n_rows long").repartition(6)
    got = {x.cell: x.fold for x in splits.greedy_group_folds(rows, "cell", k).collect()}
    assert got == one_by_one(weights, k)


def test_more_folds_than_groups_and_none(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "cell string, n_rows long")
    assert {x.cell: x.fold for x in splits.greedy_group_folds(rows, "cell", 5).collect()} == {"b": 0, "a": 1}
    assert splits.greedy_group_folds(rows.limit(0), "cell", 5).count() == 0
    with pytest.raises(ValueError):
        splits.greedy_group_folds(rows, "cell", 1)
