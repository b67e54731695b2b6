"""Boosted trees: models that grow together are those that grow alone, and jobs grow theirs together."""

from __future__ import annotations

import pytest
from pyspark.ml.base import Estimator
from learnscale.plans import studies, training


@pytest.mark.parametrize("job, n_runs", [(training.gbt_learning_curve, 8), (training.random_search, 12), (studies.source_study, None),
                                         (training.feature_importance, 1)])
def test_a_job_grows_all_its_trees_together(spark, small_dir, monkeypatch, job, n_runs):
    class Seen(Exception):
        """Ends a job at its first fit."""

    def look(self, dataset, params=None):
        raise Seen(len(getattr(self, "runs", [])))

    monkeypatch.setattr(Estimator, "fit", look)
    with pytest.raises(Seen) as seen:
        job(spark, small_dir)
    assert seen.value.args[0] == n_runs if n_runs else seen.value.args[0] > 20
