"""Scaling learned on training rows, against NumPy on the joined rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnscale.operators.scaling import apply_scaling, learn_scaling
from learnscale.plans import preparation, splits, tables


@pytest.mark.parametrize("kind", ["standard", "minmax", "robust"])
def test_weights_count_like_repeated_rows(spark, kind):
    r = np.random.default_rng(1)
    values = np.round(r.normal(1000, 0.5, (40, 4)), 2)
    values[:, 2] = 0.1
    times = r.integers(0, 6, 40)
    frame = spark.createDataFrame([(float(w) if w else None, [None if i == 7 else float(v) for i, v in enumerate(row)] + [float("nan")]) for w, row in zip(times, values)], "w double, x array<double>")
    got = {r.position: (r.centre, r.spread) for r in learn_scaling(frame, "x", kind, "w").collect()}
    rows = np.repeat(values, times, axis=0)
    q1, q2, q3 = np.quantile(rows, [0.25, 0.5, 0.75], axis=0)
    centre, spread = {"standard": (rows.mean(0), rows.std(0)), "minmax": (rows.min(0), np.ptp(rows, axis=0)), "robust": (q2, q3 - q1)}[kind]
    assert sorted(got) == [0, 1, 2, 3] and got[2] == (0.1, 0.0)
    assert np.allclose([got[i] for i in range(4)], np.c_[centre, np.where(np.arange(4) == 2, 0, spread)], rtol=1e-9, atol=1e-12)
    later = spark.createDataFrame([([1000.0, None, 0.1, 5.0, 6.0],), ([],)], "x array<double>")
    scaled = [x.x for x in apply_scaling(later, "x", learn_scaling(frame, "x", kind, "w")).collect()]
    assert scaled[1] == [] and scaled[0][1] is None and scaled[0][2] == 0 and scaled[0][4] is None
    assert scaled[0][0] == pytest.approx((1000 - centre[0]) / spread[0], rel=1e-5)


def test_unknown_kind_is_refused(spark):
    with pytest.raises(ValueError):
        learn_scaling(spark.range(1), "id", "other")


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_only_training_rows_set_the_scale(spark, data_root, tmp_path, table_set):
    folder = os.path.join(data_root, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no {table_set} tables")
    got = preparation.scale_on_training_rows(spark, folder, out_dir=str(tmp_path)).toPandas()
    table = tables.build_training_table(spark, folder, verify=False)
    pairs = splits.split_table(spark, folder).where("split = 0").drop("split")
    want = table.join(pairs, ["cell", "drug"]).select("set", "rank", "cell", "drug", "auc", F.concat("ge", "dd").alias("x")).toPandas()
    raw = np.stack(want.x).astype("float64")
    train = raw[want.set == "tr"]
    spread = np.where(train.min(0) == train.max(0), 1, train.std(0))
    scaled = (raw - np.where(train.min(0) == train.max(0), train[0], train.mean(0))) / spread
    assert len(got) == len(want) == table.count()

    def ordered(frame, x):
        keys = frame[["set", "rank", "cell", "drug"]].astype(str).agg("|".join, axis=1).to_numpy()
        return x[np.lexsort((*np.round(x[:, ::9], 3).T, frame.auc.fillna(-1).to_numpy(), keys))]

    mine = np.stack(got.features)
    assert np.allclose(ordered(got, mine), ordered(want, scaled), atol=2e-3)
    own = mine[got.set == "tr"]
    assert np.allclose(own.mean(0), 0, atol=1e-4) and all(abs(s - 1) < 1e-4 or s == 0 for s in own.std(0))
    stored = spark.read.parquet(str(tmp_path / "cell_scaling"))
    assert stored.columns == ["position", "centre", "spread"] and stored.count() == len(table.first().ge)
