"""A Merkle tree over the rows of a table, with a proof for every row.

Each row's fields are hashed to a leaf. Leaves stand in the order of their key, one tree for each group, and the
groups' roots are the leaves of a last tree. Two consecutive nodes become their common hash; a node without a
neighbour is hashed alone. A row's proof lists the neighbours on its way to the root, so anyone who holds the root can
check one row without the others.

Only every eighth level is stored. The nodes between are computed once to climb and again, for one subtree of 256 nodes
at a time, when the proofs are written. So the stored part is hardly larger than the leaves, and no task holds more
than a subtree, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscale.operators.ranking import join_on_keys
from learnscale.session import work_path

#: Levels from one stored level to the next.
STEP = 8
_INDEX_BITS = 33


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after the other, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*fields: Column) -> Column:
    """The digest of a row's fields, each with its length in bytes; a hyphen stands for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(node: Column, place: Column, siblings: Column) -> Column:
    """The root that a node leads to: its place tells on which side each sibling stands, null means that there is none."""
    def up(at: Column, other: Column) -> Column:
        own = at["node"]
        both = F.when(other.isNull(), own).when(at["place"] % 2 == 1, F.concat(other, own)).otherwise(F.concat(own, other))
        return F.struct(F.sha2(both, 256).alias("node"), F.shiftright(at["place"], 1).alias("place"))

    return F.aggregate(siblings, F.struct(node.alias("node"), place.alias("place")), up, lambda at: at["node"])


def _store(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Store ``nodes`` with their place in their group (from 0) and the group's size.

    Spark sorts all rows in ranges. Each range's count of each group then tells where its rows begin, so no group is
    ever numbered in one task.
    """
    by = [F.asc_nulls_first(c) for c in ("group", *order)]
    rows = _store(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()), "merkle_leaves")
    ranges = rows.groupBy("group", F.shiftright("_at", _INDEX_BITS).alias("_range")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    every = Window.partitionBy("group")
    before = F.sum("_n").over(every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("group", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(every).alias("n"))
    rows = join_on_keys(rows.withColumn("_range", F.shiftright("_at", _INDEX_BITS)), starts, ["group", "_range"])
    return rows.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Gather each aligned subtree: its members in order, and all its levels from the members up to the next stored level."""
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("group", "place", "n")])))
    trees = nodes.groupBy("group", F.shiftright("place", STEP).alias("above")).agg(members.alias("members"), F.first("n").alias("n"))
    height = F.when(F.col("n") > 1, F.least(F.length(F.bin(F.col("n") - 1)), F.lit(STEP))).otherwise(0)

    def parents(below: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: digest(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))))

    steps = F.slice(F.array(*[F.lit(i) for i in range(STEP)]), F.lit(1), height)
    levels = F.aggregate(steps, F.array(F.transform("members", lambda m: m["node"])),
                         lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    return trees.withColumns({"steps": steps, "levels": levels})


def _tree(nodes: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The root of each group (group, root), and all nodes with their place and siblings.

    ``nodes`` has the columns group and node, and any others, which the result keeps.
    """
    stored = [_numbered(nodes, order)]
    while (stored[-1].agg(F.max("n")).first()[0] or 1) > 1:
        top = _subtrees(stored[-1]).select("group", F.col("above").alias("place"), F.element_at("levels", -1)[0].alias("node"),
                                           F.ceil(F.col("n") / (1 << STEP)).alias("n"))
        stored.append(_store(top, "merkle_level"))
    roots = stored[-1].select("group", F.col("node").alias("root"))
    paths = stored[-1].select("group", F.col("place").alias("above"), F.array().cast("array<string>").alias("siblings"))
    if len(stored) == 1:
        return roots, stored[0].drop("n").withColumn("siblings", F.array().cast("array<string>"))
    for level in reversed(stored[:-1]):
        trees = join_on_keys(_subtrees(level), paths, ["group", "above"])
        rows = trees.select("group", "steps", "levels", F.col("siblings").alias("_up"), F.explode("members").alias("m"))
        inside = F.col("m.place") % (1 << STEP)
        near = F.transform("steps", lambda i: F.get(F.get("levels", i), F.call_function("shiftright", inside, i).bitwiseXOR(F.lit(1)).cast("int")))
        paths = rows.select("group", "m.*", F.concat(near, "_up").alias("siblings"))
        if level is not stored[0]:
            paths = paths.select("group", F.col("place").alias("above"), "siblings")
    return roots, paths


def manifest(rows: DataFrame, fields: Sequence[str], key: str, group: str, keep: Sequence[str | Column] = ()) -> DataFrame:
    """The leaf of every row, the root of its group and of the table, and its proof.

    Columns: ``key``, leaf, subroot, root, place, siblings (up to the group's root), group_place, group_siblings (from there
    to the root) and those in ``keep``. A null among the siblings marks a level without a neighbour. Rows stand in the order
    of their key, nulls first, and rows with equal keys in that of their leaves; repeated rows get a leaf each. Rows
    without a group form a group of their own, the first. An empty table has an empty manifest.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf(*[F.col(f) for f in fields]).alias("node"), F.struct(F.lit(0), *keep).alias("kept"))
    roots, paths = _tree(leaves, ["key", "node"])
    top, above = _tree(roots.select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("root").alias("node")), ["name"])
    above = above.select(F.col("name").alias("group"), F.col("node").alias("subroot"), F.col("place").alias("group_place"), F.col("siblings").alias("group_siblings"))
    root = (top.first() or {"root": None})["root"]
    joined = join_on_keys(paths, above.withColumn("root", F.lit(root).cast("string")), ["group"])
    kept = [f"kept.{c}" for c in rows.select(F.lit(0), *keep).columns[1:]]
    return joined.select(F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "place", "siblings", "group_place", "group_siblings", *kept)


def folded_root(node: Column) -> Column:
    """The table's root as it follows from a leaf and the proof in a manifest's columns."""
    return fold(fold(node, F.col("place"), F.col("siblings")), F.col("group_place"), F.col("group_siblings"))


def proof_digest() -> Column:
    """The digest of all siblings on a manifest row's way to the root."""
    return F.sha2(F.array_join(F.concat("siblings", "group_siblings"), ""), 256)
