"""Stratified and grouped splits keep their promises; score files are read by the names in their header."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from learnscale.operators import scores, splits

PAIRS = [(f"c{i % 23}", f"d{i}", int(i % 7 == 0)) for i in range(500)] + [(None, "d0", 1), ("c0", None, 0)]
SCHEMA = "cell string, drug string, label int"


def _sets(rows):
    sets = defaultdict(list)
    for r in rows:
        sets[r.split, r.set].append(r)
    for own in sets.values():
        assert sorted(r.rank for r in own) == list(range(1, len(own) + 1))
    return sets


def test_stratified_splits_keep_the_share_of_each_label(spark):
    items = spark.createDataFrame(PAIRS, SCHEMA)
    got = splits.stratified_train_val_test(items, "label", n_splits=3, seed=5).collect()
    again = splits.stratified_train_val_test(items.repartition(5, "drug"), "label", n_splits=3, seed=5).collect()
    assert set(got) == set(again)
    assert all(Counter((r.cell, r.drug) for r in got if r.split == k) == Counter(x[:2] for x in PAIRS) for k in range(3))
    sets = _sets(got)
    for label, n in Counter(x[2] for x in PAIRS).items():
        for k in range(3):
            te, vl = (sum(r.label == label for r in sets[k, s]) for s in ("te", "vl"))
            assert te == math.ceil(n / 10) and vl == math.ceil((n - te) / 9)
    assert len({frozenset((r.cell, r.drug) for r in sets[k, "te"]) for k in range(3)}) == 3


def test_grouped_splits_keep_groups_apart(spark):
    items = spark.createDataFrame(PAIRS, SCHEMA).select("cell", "drug")
    df = splits.grouped_train_val_test(items, "cell", n_splits=4, seed=5)
    got, n, largest = df.collect(), len(PAIRS), max(Counter(x[0] for x in PAIRS).values())
    assert set(got) == set(splits.grouped_train_val_test(items.repartition(5, "drug"), "cell", n_splits=4, seed=5).collect())
    sets = _sets(got)
    for k in range(4):
        assert Counter((r.cell, r.drug) for r in got if r.split == k) == Counter(x[:2] for x in PAIRS)
        te, vl = len(sets[k, "te"]), len(sets[k, "vl"])
        assert abs(te - n / 10) <= largest and abs(vl - (n - te) / 9) <= largest
    report = splits.groups_per_set(df, "cell").collect()
    assert all(r.shared == 0 and r.tr + r.vl + r.te == 24 for r in report)


def test_score_lines_follow_their_header(spark):
    files = {
        "lc.orca.gbt/run_1/lc_scores.csv": ["", "split,tr_size,set,metric,score\r", "0,100,te,r2,0.5\r", "0,100,te,r2,0.5\r", "0,1x,,r2,nan", "0,100"],
        "run_2/lc_scores.csv": [",metric, score ,set,tr_size", "7,rmse,1e-2,vl,200", "8,rmse,1e999,vl,200"],
        "lc.orca.gbt/run_3/lc_scores.csv": ["split,tr_size,set,metric,score"],
        "lc.orca.gbt/run_1/runtime.csv": ["split,tr_size", "0,5"],
    }
    lines = spark.createDataFrame([(p, i, x) for p, own in files.items() for i, x in enumerate(own)], "path string, line_no int, line string")
    got = Counter(map(tuple, scores.collect_score_lines(lines).collect()))
    a = "lc.orca.gbt", "run_1"
    assert got == Counter({(*a, 100, "te", "r2", 0.5): 2, (*a, None, None, "r2", None): 1, (*a, 100, None, None, None): 1,
                           (None, "run_2", 200, "vl", "rmse", 0.01): 1, (None, "run_2", 200, "vl", "rmse", None): 1})
