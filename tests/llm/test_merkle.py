"""Merkle manifests against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from learnscale.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("step", [1, 2, 8])
def test_roots_and_proofs(spark, monkeypatch, step):
    monkeypatch.setattr(merkle, "STEP", step)
    sizes = {None: 1, "": 2, "a": 37, "b": 300, "é": 5}
    rows = [(k * 7 % 1009 if k else None, g, None if k % 5 == 0 else f"text é {k}", 0) for g, n in sizes.items() for k in range(n)] + [(7, "a", "text é 1", 0)]
    frame = spark.createDataFrame(rows, "id long, kind string, text string, place int").repartition(6)
    got = merkle.manifest(frame, ["id", "text"], "id", "kind", keep=["text", F.col("kind").alias("k")])
    got = got.withColumn("root_again", merkle.folded_root(F.col("leaf"))).withColumn("other_root", merkle.folded_root(merkle.leaf(F.lit("x")))).collect()

    def field(x) -> str:
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    subroots = {}
    for g in sizes:
        own = sorted(((i is not None, i or 0, digest(field(i), field(t))) for i, k, t, _ in rows if k == g))
        subroots[g] = plain_root([leaf for _, _, leaf in own])
        assert [x.leaf for x in sorted((x for x in got if x.k == g), key=lambda x: x.place)] == [leaf for _, _, leaf in own]
    root = plain_root([subroots[g] for g in (None, "", "a", "b", "é")])
    assert len(got) == len(rows)
    for x in got:
        assert (x.subroot, x.root, x.root_again) == (subroots[x.k], root, root) and x.other_root != root
        assert x.leaf == digest(field(x.id), field(x.text))


def test_one_row_and_none(spark):
    one = merkle.manifest(spark.createDataFrame([(1, "a")], "id int, g string"), ["id"], "id", "g").first()
    assert one.leaf == one.subroot == one.root == digest("1:1") and one.siblings == one.group_siblings == []
    assert merkle.manifest(spark.createDataFrame([], "id int, g string"), ["id"], "id", "g").count() == 0
