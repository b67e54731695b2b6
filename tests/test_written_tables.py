"""Tables in folders that readers can skip, checks of what was written, and merged change folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from learnscale.operators import scores
from learnscale.sources import tables
from learnscale.sources.tables import read_table, write_table
from learnscale.streaming import upsert


def test_filters_open_only_their_folder(spark, tmp_path):
    rows = [(d, m, i) for i in range(6) for d in ("007", "", None, "orca", "a/b=c") for m in (1, 2)]
    frame = spark.createDataFrame(rows, "dataset string, model int, x long")
    back = write_table(frame, str(tmp_path / "t"), partition_by=["dataset", "model"], verify=True)
    assert sorted(back.collect(), key=str) == sorted(frame.collect(), key=str) and back.schema == frame.schema
    for value in ("007", "", "a/b=c"):
        own = back.where((F.col("dataset") == value) & (F.col("model") == 2))
        assert own.count() == 6 and len({r.f for r in own.select(F.input_file_name().alias("f")).collect()}) == 1
        plan = own._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: []" not in plan
    assert len(list((tmp_path / "t").glob("*/*/*.parquet"))) == 10


@pytest.mark.parametrize("change", ["x + 1", "NULL"])
def test_a_changed_table_is_noticed(spark, tmp_path, monkeypatch, change):
    frame = spark.createDataFrame([(i % 5, [float(i), None], {"k": "v"}) for i in range(50)], "x long, y array<double>, m map<string,string>")
    write_table(frame, str(tmp_path / "same"), verify=True)
    read = tables.read_partitioned
    monkeypatch.setattr(tables, "read_partitioned", lambda *a: read(*a).withColumn("x", F.expr(f"CASE WHEN y[0] = 7 THEN {change} ELSE x END")))
    with pytest.raises(AssertionError):
        write_table(frame, str(tmp_path / "changed"), verify=True)
    monkeypatch.setattr(tables, "read_partitioned", lambda *a: read(*a).union(read(*a).limit(1)))
    with pytest.raises(AssertionError):
        write_table(frame, str(tmp_path / "repeated"), verify=True)


def test_merged_changes_equal_the_batch_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "FAN_IN", 2)
    raw, table = read_table(spark, small_dir, "run_scores"), str(tmp_path / "table")
    raw.repartition(11).write.parquet(str(tmp_path / "in"))
    got = upsert.collect_incrementally(spark, str(tmp_path / "in"), table, str(tmp_path / "offsets"), max_files_per_trigger=1)
    want = sorted(map(str, scores.collect_run_scores(raw).collect()))
    assert sorted(map(str, got.collect())) == want
    names = [os.path.relpath(f, table) for f in upsert.change_folders(spark, table)]
    assert names == ["_merged_3/batch=7", "_merged_1/batch=9", "batch=10"]
    assert not os.path.exists(tmp_path / "offsets" / "state")
    compact = upsert.compact_collected(spark, table, str(tmp_path / "snapshot"))
    assert sorted(map(str, compact.collect())) == want and upsert.change_folders(spark, table, 11) == []
