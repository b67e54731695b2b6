"""Seeded splits of items into train / validation / test sets and folds.

An item is a key (here a screened cell-drug pair). Every permutation is a
seeded 64-bit hash of the seed, the split number and the key, ranked exactly
with ``ranking.ranked`` (hash buckets plus offsets), so a split is the same
for a seed under any partitioning of the input and never needs a global sort
in one task. Repeated splits explode the item keys over split numbers, a
map-side operation, and rank within each split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscale.operators.ranking import hashed_rank, sorted_rank

ITEM = ["cell", "drug"]


def fold_sizes(n_items: Column, k: int) -> tuple[Column, Column]:
    """(q, rem): folds 0..rem-1 hold q + 1 items, the rest q."""
    return F.floor(n_items / k), n_items % k


def contiguous_fold(rank: Column, n: Column, k: int) -> Column:
    """Fold of a 1-based rank when n ranks are cut into k contiguous folds, larger folds first."""
    q, rem = fold_sizes(n, k)
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1))).otherwise(
        rem + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1)))).cast("int")


def split_fractions(te_size: float) -> tuple[int, int]:
    """k1 = int(1 / te_size) folds for test, then k2 = int(1 / (te_size / (1 - te_size))) for validation."""
    return int(1 / te_size), int(1 / (te_size / (1 - te_size)))


def shuffle_rank(items: DataFrame, seed: int, keys: Sequence[str] = ITEM) -> DataFrame:
    """Seeded permutation rank 1..n of the items."""
    return hashed_rank(items, seed, list(keys), name="rank")


def train_val_test(items: DataFrame, n_splits: int = 20, te_size: float = 0.1, seed: int = 0,
                   keys: Sequence[str] = ITEM, within: Sequence[str] = ()) -> DataFrame:
    """Repeated three-way splits: test is the first fold of a seeded permutation, validation the
    first fold of the rest, train the remainder in permuted order.

    With n items test holds ceil(n / k1) and validation ceil((n - n_te) / k2)
    items; ``rank`` numbers the items of each (split, set) from 1, and the
    train order defines nested training subsets. Each group of ``within`` is split on its own.
    """
    keys = [*within, *keys]
    k1, k2 = split_fractions(te_size)
    exploded = items.select(*keys).withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    r = hashed_rank(exploded, seed, keys, by=["split", *within], name="_r", total="_n", salt=["split"])
    n_te = F.ceil(F.col("_n") / k1)
    n_vl = F.ceil((F.col("_n") - n_te) / k2)
    set_ = F.when(F.col("_r") <= n_te, "te").when(F.col("_r") <= n_te + n_vl, "vl").otherwise("tr")
    rank = (F.when(F.col("_r") <= n_te, F.col("_r")).when(F.col("_r") <= n_te + n_vl, F.col("_r") - n_te)
            .otherwise(F.col("_r") - n_te - n_vl))
    return r.select(F.col("split").cast("int"), *keys, set_.alias("set"), rank.cast("long").alias("rank"))


def stratified_train_val_test(items: DataFrame, label: str, n_splits: int = 20, te_size: float = 0.1, seed: int = 0,
                              keys: Sequence[str] = ITEM) -> DataFrame:
    """Repeated three-way splits in which every set has the same share of each label.

    Each label's items are permuted and cut on their own; ``rank`` then mixes the labels within each (split, set).
    """
    keys = list(keys)
    drawn = items.select(*keys, label).withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    r = hashed_rank(drawn, seed, keys, by=["split", label], name="_r", total="_n", salt=["split"])
    n_te = F.ceil(F.col("_n") * F.lit(te_size).cast("decimal(9,8)"))
    n_vl = F.ceil((F.col("_n") - n_te) / round((1 - te_size) / te_size))
    set_ = F.when(F.col("_r") <= n_te, "te").when(F.col("_r") <= n_te + n_vl, "vl").otherwise("tr")
    sets = r.select("split", *keys, label, set_.alias("set"))
    ranks = hashed_rank(sets, seed + 1, keys, by=["split", "set"], name="rank", salt=["split"])
    return ranks.select(F.col("split").cast("int"), *keys, label, "set", F.col("rank").cast("long").alias("rank"))


#: Groups of a split are added up in this many parts, so that no task sees all of them.
GROUP_PARTS = 1024


def grouped_train_val_test(items: DataFrame, group: str, n_splits: int = 20, te_size: float = 0.1, seed: int = 0,
                           keys: Sequence[str] = ITEM) -> DataFrame:
    """Repeated three-way splits that keep all items of a group in one set.

    Groups are permuted anew for each split. Test takes groups until it holds its share of the items, validation
    does the same with the rest. Both exceed their share by less than the largest group.
    """
    keys = list(keys)
    drawn = (items.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_c"))
             .withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
             .withColumn("_h", F.xxhash64(F.lit(seed), "split", "_g")).withColumn("_part", F.pmod("_h", F.lit(GROUP_PARTS))))
    parts = drawn.groupBy("split", "_part").agg(F.sum("_c").alias("_sum"))
    every = Window.partitionBy("split")
    parts = parts.select("split", "_part", F.sum("_sum").over(every).alias("_n"),
                         (F.sum("_sum").over(every.orderBy("_part")) - F.col("_sum")).alias("_offset"))
    within = Window.partitionBy("split", "_part").orderBy("_h", "_g").rowsBetween(Window.unboundedPreceding, 0)
    before = drawn.join(parts, ["split", "_part"]).withColumn("_before", F.col("_offset") + F.sum("_c").over(within) - F.col("_c"))
    in_test = F.col("_before") < F.col("_n") * te_size
    n_te = before.groupBy("split").agg(F.sum(F.when(in_test, F.col("_c"))).alias("_te"))
    in_validation = F.col("_before") < F.col("_te") + (F.col("_n") - F.col("_te")) / round((1 - te_size) / te_size)
    sets = before.join(n_te, "split").select("split", "_g", F.when(in_test, "te").when(in_validation, "vl").otherwise("tr").alias("set"))
    placed = items.select(*keys).join(sets, F.col(group).eqNullSafe(F.col("_g"))).drop("_g")
    ranks = hashed_rank(placed, seed, keys, by=["split", "set"], name="rank", salt=["split"])
    return ranks.select(F.col("split").cast("int"), *keys, "set", F.col("rank").cast("long").alias("rank"))


def groups_per_set(splits: DataFrame, group: str) -> DataFrame:
    """For each split: how many groups each set holds, and how many stand in more than one (``shared``)."""
    per = splits.groupBy("split", group).agg(*[F.max((F.col("set") == s).cast("int")).alias(s) for s in ("tr", "vl", "te")])
    return per.groupBy("split").agg(*[F.sum(s).alias(s) for s in ("tr", "vl", "te")],
                                    F.count_if(F.col("tr") + F.col("vl") + F.col("te") > 1).alias("shared"))


def check_splits(splits: DataFrame, items: DataFrame, keys: Sequence[str] = ITEM) -> dict[str, int]:
    """Counts that must be zero for valid splits: items in two sets, and items missing from a split."""
    keys = list(keys)
    per = splits.groupBy("split", *keys).agg(F.count(F.lit(1)).alias("_c"))
    n_items = items.select(*keys).distinct().agg(F.count(F.lit(1)).alias("_n"))
    per_split = per.groupBy("split").agg(F.count(F.lit(1)).alias("_k"), F.sum(F.when(F.col("_c") > 1, 1).otherwise(0)).alias("_dup"))
    row = per_split.crossJoin(n_items).agg(
        F.coalesce(F.sum("_dup"), F.lit(0)).alias("overlapping"),
        F.coalesce(F.sum(F.abs(F.col("_n") - F.col("_k"))), F.lit(0)).alias("missing")).collect()[0]
    return {"overlapping": int(row["overlapping"]), "missing": int(row["missing"])}


def holdout(items: DataFrame, test_size: float = 0.2, seed: int = 0, strata: str | None = None,
            keys: Sequence[str] = ITEM) -> DataFrame:
    """One seeded two-way split; ``test_size`` above 1 is a count.

    Stratified: each stratum gives floor(test_size * c) test items plus one
    more for the strata with the largest remainders, so the counts add up to
    the plain total ceil(test_size * n) and each is within 1 of its share.
    """
    keys = list(keys)
    r = hashed_rank(items, seed, keys, by=[strata] if strata else [], name="_r", total="_c")
    if strata is None:
        total = F.col("_c")
        n_test = F.lit(int(test_size)) if test_size > 1 else F.ceil(F.lit(test_size) * total)
        return r.select(*keys, F.when(F.col("_r") <= n_test, "te").otherwise("tr").alias("set"))
    counts = r.groupBy(strata).agg(F.max("_c").alias("c"))
    n_all = counts.agg(F.sum("c").alias("n"))
    c = counts.crossJoin(n_all)
    target = F.lit(int(test_size)) if test_size > 1 else F.ceil(F.lit(test_size) * F.col("n"))
    share = F.col("c") * target / F.col("n")
    c = c.withColumn("_base", F.floor(share)).withColumn("_frac", share - F.floor(share)).withColumn("_target", target)
    order = Window.orderBy(F.col("_frac").desc(), F.col(strata).asc_nulls_first())
    extra = F.col("_target") - F.sum("_base").over(Window.partitionBy())
    c = c.withColumn("_pos", F.row_number().over(order)).withColumn("_extra", extra)
    c = c.select(strata, (F.col("_base") + F.when(F.col("_pos") <= F.col("_extra"), 1).otherwise(0)).alias("_t"))
    out = r.join(F.broadcast(c), r[strata].eqNullSafe(c[strata])).drop(c[strata])
    return out.select(*keys, F.when(F.col("_r") <= F.col("_t"), "te").otherwise("tr").alias("set"))


def kfold(items: DataFrame, k: int = 5, seed: int = 0, keys: Sequence[str] = ITEM) -> DataFrame:
    """Contiguous folds of the seeded permutation; the first n mod k folds hold one more item."""
    keys = list(keys)
    r = hashed_rank(items, seed, keys, name="rank", total="_n")
    return r.select(*keys, "rank", contiguous_fold(F.col("rank"), F.col("_n"), k).alias("fold"))


def stratified_kfold(items: DataFrame, label: str, k: int = 5, seed: int = 0,
                     keys: Sequence[str] = ITEM) -> DataFrame:
    """Folds that keep class proportions: within a label the permutation is dealt round-robin,
    continuing where the previous label stopped, so fold sizes differ by at most one overall."""
    keys = list(keys)
    counts = items.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    small = counts.filter(F.col("_c") < k).limit(1).collect()
    if small:
        raise ValueError(f"label {small[0][label]!r} has fewer than {k} items")
    offs = counts.withColumn("_o", F.coalesce(F.sum("_c").over(
        Window.orderBy(F.col(label).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    r = hashed_rank(items, seed, keys, by=[label], name="_r")
    j = r.join(F.broadcast(offs.select(label, "_o")), label)
    return j.select(*keys, F.col(label), ((F.col("_o") + F.col("_r") - 1) % k).cast("int").alias("fold"))


def group_weights(rows: DataFrame, group: str) -> DataFrame:
    """Rows per group, repeats included."""
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))


def _level(totals: np.ndarray, weight: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How full folds are when ``n`` groups of one weight have been dealt, and how many of them went to folds at that level.

    A fold that starts at T takes its groups at the levels T, T + weight, T + 2 weight and so on. Groups are dealt in the
    order of those levels, so the level follows from counting them. One row for each case.
    """
    low, high = totals.min(axis=1), totals.max(axis=1) + weight * (n + 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = np.maximum(-((totals - middle[:, None]) // weight[:, None]), 0).sum(axis=1) <= n
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low, n - np.maximum(-((totals - low[:, None]) // weight[:, None]), 0).sum(axis=1)


def _next_fold(totals: np.ndarray, weight: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The fold of the group that comes after ``n`` others of its weight."""
    level, done = _level(totals, weight, n)
    ready = (totals <= level[:, None]) & ((level[:, None] - totals) % weight[:, None] == 0)
    return ((ready.cumsum(axis=1) == done[:, None] + 1) & ready).argmax(axis=1)


def _after(totals: np.ndarray, weight: int, n: int) -> np.ndarray:
    """The folds' totals after ``n`` groups of one weight."""
    (level,), (done,) = _level(totals[None], np.array([weight]), np.array([n]))
    ready = (totals <= level) & ((level - totals) % weight == 0)
    taken = np.maximum(-((totals - level) // weight), 0) + (ready & (ready.cumsum() <= done))
    return totals + weight * taken


def greedy_group_folds(weights: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Largest group first into the lightest fold (ties to the lowest fold), without a seed.

    Each fold depends on all heavier groups, but groups of equal weight take folds in a pattern that can be computed. So
    only the different weights are gone through in order, to find the folds' totals before each; every group's fold then
    follows from its place among those of its weight. N rows have fewer than sqrt(2 N) different weights, which bounds
    the table of totals that is sent to every task.
    """
    if k < 2:
        raise ValueError("group k-fold needs k >= 2")

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, before = np.zeros(k, dtype=np.int64), 0
        for found in batches:
            rows = []
            for weight, n in zip(found["n_rows"].tolist(), found["n"].tolist()):
                rows.append((weight, before, now))
                now, before = _after(now, weight, n), before + n
            yield pd.DataFrame(rows, columns=["_weight", "_before", "_totals"])

    @F.pandas_udf("int")
    def fold(totals: pd.Series, weight: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(_next_fold(np.stack(totals.to_numpy()), weight.to_numpy(), n.to_numpy()) if len(n) else [], dtype="int32")

    own = weights.select(group, F.col("n_rows").cast("long"))
    counts = own.groupBy("n_rows").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n_rows")).coalesce(1)
    states = counts.mapInPandas(totals, "_weight long, _before long, _totals array<long>")
    ranks = sorted_rank(own.withColumn("_order", -F.col("n_rows")), ["_order", group], "_rank")
    return ranks.join(F.broadcast(states), F.col("n_rows") == F.col("_weight")).select(
        group, "n_rows", fold("_totals", "n_rows", F.col("_rank") - 1 - F.col("_before")).alias("fold"))


def nested_subsets(splits: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ITEM) -> DataFrame:
    """Training items with rank <= m for each size m; n_train is the real subset size."""
    keys = list(keys)
    tr = splits.filter(F.col("set") == "tr")
    n_tr = tr.groupBy("split").agg(F.count(F.lit(1)).alias("_ntr"))
    sz = F.explode(F.array(*[F.lit(int(s)).cast("long") for s in sizes]))
    grid = n_tr.select("split", "_ntr", sz.alias("tr_size"))
    j = tr.join(F.broadcast(grid), "split").filter(F.col("rank") <= F.col("tr_size"))
    return j.select("split", "tr_size", F.least(F.col("tr_size"), F.col("_ntr")).cast("long").alias("n_train"),
                    *keys, "rank")


def split_audit(splits: DataFrame, keys: Sequence[str] = ITEM, group: str = "cell") -> DataFrame:
    """Per split and pair of sets: sizes, shares, shared items, distinct and shared groups.

    Membership is folded into per-key flags with one aggregation, so the
    overlaps of all pairs come from sums, not from pairwise intersections.
    """
    keys = list(keys)
    sets = ["te", "tr", "vl"]
    flags = [F.max((F.col("set") == s).cast("int")).alias(f"_{s}") for s in sets]
    items = splits.groupBy("split", *keys).agg(*flags)
    groups = splits.groupBy("split", group).agg(*flags)
    it = items.groupBy("split").agg(F.count(F.lit(1)).alias("_total"), *[F.sum(f"_{s}").alias(f"n_{s}") for s in sets],
                                    *[F.sum(F.col(f"_{a}") * F.col(f"_{b}")).alias(f"i_{a}_{b}")
                                      for a in sets for b in sets if a < b])
    gr = groups.groupBy("split").agg(*[F.sum(f"_{s}").alias(f"g_{s}") for s in sets],
                                     *[F.sum(F.col(f"_{a}") * F.col(f"_{b}")).alias(f"s_{a}_{b}")
                                       for a in sets for b in sets if a < b])
    j = it.join(gr, "split")
    rows = [F.struct(F.lit(a).alias("set_a"), F.lit(b).alias("set_b"), F.col(f"n_{a}").alias("n_a"),
                     F.col(f"n_{b}").alias("n_b"), (F.col(f"n_{a}") / F.col("_total")).alias("share_a"),
                     F.col(f"i_{a}_{b}").alias("shared_items"), F.col(f"g_{a}").alias("cells_a"),
                     F.col(f"g_{b}").alias("cells_b"), F.col(f"s_{a}_{b}").alias("shared_cells"))
            for a in sets for b in sets if a < b]
    out = j.select("split", F.explode(F.array(*rows)).alias("_r")).select("split", "_r.*")
    return out.select(F.col("split").cast("int"), "set_a", "set_b",
                      *[F.col(c).cast("long").alias(c) for c in ("n_a", "n_b")], "share_a",
                      *[F.col(c).cast("long").alias(c) for c in ("shared_items", "cells_a", "cells_b", "shared_cells")])

