"""Round trips of campaign file trees through temporary folders."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnscale.operators import scores
from learnscale.operators.splits import train_val_test
from learnscale.sources import files


def test_delimited_tokens_become_null(spark, tmp_path):
    # made-up screening rows with every missing-value token
    p = tmp_path / "rsp.tsv"
    p.write_text("SOURCE\tCELL\tDRUG\tAUC\tIC50\n"
                 "A\tA.c1\tD1\t0.5\tna\n"
                 "A\tA.c2\tD2\t-\t1e3\n"
                 "B\tB.c1\tD1\t\tinf\n"
                 "B\tB.c2\tD3\t0.25\tNA\n")
    df = files.read_delimited(spark, str(p), {"AUC": "double", "IC50": "double"}, rename={"CELL": "cell"},
                              drop=["SOURCE"])
    rows = sorted((r["cell"], r["AUC"], r["IC50"]) for r in df.collect())
    assert df.columns == ["cell", "DRUG", "AUC", "IC50"]
    assert rows == [("A.c1", 0.5, None), ("A.c2", None, 1000.0), ("B.c1", None, float("inf")), ("B.c2", 0.25, None)]
    headless = tmp_path / "meta.tsv"
    headless.write_text("c1\tlung\nc2\t-\n")
    m = files.read_delimited(spark, str(headless), {}, names=["cell", "cancer_type"])
    assert sorted(tuple(r) for r in m.collect()) == [("c1", "lung"), ("c2", None)]


def test_split_files_round_trip(spark, tmp_path):
    items = spark.createDataFrame([(f"c{i % 13}", f"d{i}") for i in range(257)], "cell string, drug string")
    s = train_val_test(items, n_splits=3, te_size=0.1, seed=9).withColumn("id", F.concat_ws(":", "cell", "drug"))
    files.write_split_files(s, str(tmp_path / "splits"))
    back = files.read_split_files(spark, str(tmp_path / "splits"))
    want = s.select("split", "set", "id", "rank")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_flat_split_files_keep_file_order(spark, tmp_path):
    # made-up id files in the flat layout, ids deliberately out of numeric order
    d = tmp_path / "flat"
    d.mkdir()
    ids = {("0", "tr"): [7, 3, 9, 1], ("0", "te"): [4, 2], ("1", "tr"): [5, 8, 6]}
    for (split, set_), vals in ids.items():
        (d / files.split_file_name(int(split), set_)).write_text("\n".join(map(str, vals)) + "\n\n")
    back = files.read_split_files(spark, str(d), id_type="bigint")
    got = {}
    for r in back.orderBy("split", "set", "rank").collect():
        got.setdefault((str(r["split"]), r["set"]), []).append(r["id"])
    assert got == ids
    no_first = files.read_split_files(spark, str(d), header=True, id_type="bigint")
    assert no_first.count() == sum(len(v) - 1 for v in ids.values())


def test_score_file_trees(spark, tmp_path):
    root = tmp_path / "runs"
    frames = {}
    for run in ("split0", "split1", "split3"):
        pdf = pd.DataFrame({"tr_size": [100, 200, 100], "set": ["te", "te", "vl"],
                            "metric": ["mean_absolute_error"] * 3, "score": [0.3, 0.25, float("nan")]})
        (root / run).mkdir(parents=True)
        pdf.to_csv(root / run / "lc_scores.csv", index=False)
        frames[run] = pdf
    (root / "split2").mkdir()
    got = files.collect_score_files(spark, str(root))
    assert got.count() == 9 and {r[0] for r in got.select("split").distinct().collect()} == {"split0", "split1", "split3"}
    assert got.filter(F.col("score").isNull()).count() == 3
    views = scores.score_views(got.withColumn("dataset", F.lit("d")))
    assert views["te_mae"].count() == 6

    trials = tmp_path / "hpo"
    for c, s_, t in ((0, 1, 2), (3, 4, 5)):
        p = trials / "hpo.orca.nn_multi" / f"cnt{c}_split{s_}_trial{t}"
        p.mkdir(parents=True)
        pd.DataFrame({"tr_size": [4000], "set": ["te"], "metric": ["r2"], "score": [0.5]}).to_csv(p / "scores.csv", index=False)
    tr = {(r["cnt"], r["split"], r["trial"]): r["exp"] for r in files.collect_trial_score_files(spark, str(trials)).collect()}
    assert tr == {(0, 1, 2): "hpo.orca.nn_multi", (3, 4, 5): "hpo.orca.nn_multi"}


def test_line_order_survives_file_splits(spark, tmp_path):
    # one made-up id file large enough to be read by several tasks
    d = tmp_path / "big"
    d.mkdir()
    ids = [(i * 7919) % 5003 for i in range(5003)]
    (d / files.split_file_name(0, "tr")).write_text("\n".join(map(str, ids)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        back = files.read_split_files(spark, str(d), id_type="bigint")
        got = [r["id"] for r in back.orderBy("rank").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == ids


def test_read_path_by_extension(spark, tmp_path):
    from learnscale.sources.tables import read_path
    df = spark.createDataFrame([("a", 1.5), ("b", None)], "k string, v double")
    df.write.parquet(str(tmp_path / "t.parquet"))
    assert sorted(tuple(r) for r in read_path(spark, str(tmp_path / "t.parquet")).collect()) == [("a", 1.5), ("b", None)]
    (tmp_path / "t.tsv").write_text("k\tv\na\t1.5\n")
    (tmp_path / "t.dat").write_text("k,v\na,1.5\n")
    assert [tuple(r) for r in read_path(spark, str(tmp_path / "t.tsv")).collect()] == [("a", "1.5")]
    assert [tuple(r) for r in read_path(spark, str(tmp_path / "t.dat")).collect()] == [("a", "1.5")]
    with pytest.raises(Exception):
        read_path(spark, str(tmp_path / "missing.parquet")).collect()
