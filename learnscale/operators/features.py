"""Operators on feature tables that carry their features as one array column.

Wide feature tables stay one ``array<float>`` column per feature group, so a
table with thousands of features is still a narrow Spark schema. Per-position
statistics come from ``posexplode`` followed by a grouped aggregate keyed by
position; the resulting one-row table of per-position statistics (its size is
the feature width, not the row count) is joined to every row and applied with
``transform``, all inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscale.functions.columns import is_missing
from learnscale.operators.ranking import grouped_quantiles


def _valid(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def position_values(df: DataFrame, arr: str) -> DataFrame:
    """(position, value) of the non-null, non-NaN elements of every row."""
    e = df.select(F.posexplode(arr).alias("position", "value"))
    return e.filter(_valid(F.col("value"))).select("position", F.col("value").cast("double").alias("value"))


def position_stats(df: DataFrame, arr: str, aggs: dict[str, Column]) -> DataFrame:
    """One row with ``_stats``: an array indexed by position of structs of ``aggs`` over valid values.

    Positions 0 .. longest list - 1 are all present; a position without a valid
    value gets null statistics.
    """
    vals = position_values(df, arr).groupBy("position").agg(*[a.alias(n) for n, a in aggs.items()])
    return stats_row(df, arr, vals, list(aggs))


def stats_row(df: DataFrame, arr: str, vals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Gather a per-position statistics table into the one-row ``_stats`` array, every position present."""
    width = df.agg(F.max(F.size(arr)).alias("_width"))
    slots = width.select(F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias("position"))
    full = slots.join(vals, "position", "left")
    return full.agg(F.array_sort(F.collect_list(F.struct("position", *names))).alias("_stats"))


def with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the one-row statistics table to every row (a broadcast of a width-sized row)."""
    return df.crossJoin(F.broadcast(stats))


def feature_profile(df: DataFrame, arr: str, group: str) -> DataFrame:
    """Missing ratio per position; an element beyond a row's list counts as missing."""
    n = df.agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.size(arr)).alias("_width"))
    slots = n.select("n_rows", F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias("position"))
    valid = position_values(df, arr).groupBy("position").agg(F.count(F.lit(1)).alias("_ok"))
    p = slots.join(valid, "position", "left").withColumn("_ok", F.coalesce("_ok", F.lit(0)))
    miss = F.col("n_rows") - F.col("_ok")
    return p.select(F.lit(group).alias("feature_group"), F.col("position").cast("int"),
                    F.col("n_rows").cast("long"), miss.cast("long").alias("n_missing"),
                    (miss / F.col("n_rows")).alias("missing_ratio"), (miss == F.col("n_rows")).alias("all_missing"))


def drop_sparse_rows(df: DataFrame, arr: str, th: float = 0.05, max_na: int | None = None,
                     extra_columns: int = 1) -> DataFrame:
    """Keep rows whose missing share (denominator: list length + key columns) is <= th, or count <= max_na."""
    n_miss = F.size(F.filter(arr, is_missing))
    if max_na is not None:
        return df.filter(n_miss <= max_na)
    return df.filter(n_miss / (F.size(arr) + extra_columns) <= th)


def select_positions(arr: str, positions: Column) -> Column:
    """The elements of ``arr`` at the given 0-based positions; beyond the list gives null."""
    return F.transform(positions, lambda p: F.get(F.col(arr), p))


def drop_sparse_positions(df: DataFrame, arr: str, th: float = 0.4, max_na: int | None = None) -> DataFrame:
    """Remove positions whose missing share over all rows exceeds ``th``; adds ``kept_positions``.

    With ``max_na`` the number of missing values counts instead of their share.
    """
    prof = feature_profile(df, arr, arr)
    dense = F.col("missing_ratio") <= th if max_na is None else F.col("n_missing") <= max_na
    kept = prof.filter(dense).agg(
        F.array_sort(F.collect_list(F.col("position"))).alias("kept_positions"))
    j = with_stats(df, kept)
    return j.withColumn(arr, select_positions(arr, F.col("kept_positions")))


def drop_constant_positions(df: DataFrame, arr: str, rule: str = "std") -> DataFrame:
    """Remove positions whose valid values are all equal.

    ``std`` needs at least 2 values to remove a position, ``nunique`` at least
    one; a position without values is kept by both.
    """
    need = 2 if rule == "std" else 1
    if rule not in ("std", "nunique"):
        raise ValueError(f"unknown rule {rule!r}")
    stats = position_stats(df, arr, {"n": F.count("value"), "lo": F.min("value"), "hi": F.max("value")})
    keep = F.filter("_stats", lambda s: ~((F.coalesce(s["n"], F.lit(0)) >= need)
                                           & F.coalesce(s["lo"] == s["hi"], F.lit(False))))
    kept = stats.select(F.transform(keep, lambda s: s["position"].cast("int")).alias("kept_positions"))
    j = with_stats(df, kept)
    return j.withColumn(arr, select_positions(arr, F.col("kept_positions")))


def align_positions(df: DataFrame, arr: str, positions: Sequence[int]) -> DataFrame:
    """Project onto a saved position list in its order, then drop rows with a null or NaN element."""
    pos = F.array(*[F.lit(int(p)) for p in positions])
    out = df.withColumn(arr, select_positions(arr, pos))
    return out.filter(~F.exists(arr, is_missing))


def _apply(df: DataFrame, arr: str, stats: DataFrame, fn) -> DataFrame:
    j = with_stats(df, stats)
    scaled = F.transform(arr, lambda x, i: F.when(_valid(x), fn(x.cast("double"), F.col("_stats")[i])))
    return j.withColumn(arr, scaled).drop("_stats")


def standard_scale(df: DataFrame, arr: str) -> DataFrame:
    """(x - mean) / population std per position; std 0 or undefined counts as 1."""
    stats = position_stats(df, arr, {"m": F.avg("value"), "s": F.stddev_pop("value")})

    def fn(x: Column, s: Column) -> Column:
        sd = F.when(s["s"].isNull() | (s["s"] == 0), F.lit(1.0)).otherwise(s["s"])
        return (x - s["m"]) / sd
    return _apply(df, arr, stats, fn)


def minmax_scale(df: DataFrame, arr: str) -> DataFrame:
    """(x - min) / (max - min) per position; a constant position gives 0."""
    stats = position_stats(df, arr, {"lo": F.min("value"), "hi": F.max("value")})

    def fn(x: Column, s: Column) -> Column:
        return F.when(s["hi"] == s["lo"], F.lit(0.0)).otherwise((x - s["lo"]) / (s["hi"] - s["lo"]))
    return _apply(df, arr, stats, fn)


def robust_scale(df: DataFrame, arr: str) -> DataFrame:
    """(x - median) / (q3 - q1) per position with interpolated quartiles; a zero range divides by 1."""
    # a position's group holds every row of the table: exact quartiles by bucketed selection
    vals = position_values(df, arr)
    q = grouped_quantiles(vals, ["position"], "value", [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    stats = stats_row(df, arr, q, ["q1", "q2", "q3"])

    def fn(x: Column, s: Column) -> Column:
        iqr = s["q3"] - s["q1"]
        return (x - s["q2"]) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return _apply(df, arr, stats, fn)


def impute_mean(df: DataFrame, arr: str) -> DataFrame:
    """Missing elements become their position's mean; positions missing in every row are removed."""
    stats = position_stats(df, arr, {"m": F.avg("value")})
    j = with_stats(df, stats)
    filled = F.transform(arr, lambda x, i: F.when(_valid(x), x).otherwise(F.col("_stats")[i]["m"].cast("float")))
    keep = F.filter(F.col("_stats"), lambda s: s["m"].isNotNull())
    kept = F.transform(keep, lambda s: s["position"].cast("int"))
    out = j.withColumn(arr, filled).withColumn("_kept", kept)
    return out.withColumn(arr, select_positions(arr, F.col("_kept"))).drop("_stats", "_kept")


def impute_constant(df: DataFrame, arr: str, value: float = 0.0) -> DataFrame:
    """Missing elements become ``value``."""
    return df.withColumn(arr, F.transform(arr, lambda x: F.when(_valid(x), x).otherwise(F.lit(value).cast("float"))))


def tag_features(df: DataFrame, key: str, prefix: str, dtype: str = "float",
                 features: Sequence[str] | None = None) -> DataFrame:
    """Prefix and cast the feature columns of a wide table in one projection.

    Every column other than ``key`` (or only ``features``) becomes
    ``<prefix><name>`` cast to ``dtype``, so feature groups stay recognisable
    after a join.
    """
    cols = [c for c in df.columns if c != key] if features is None else list(features)
    return df.select(key, *[F.col(f"`{c}`").cast(dtype).alias(f"{prefix}{c}") for c in cols])


def columns_to_array(df: DataFrame, prefix: str, name: str, dtype: str = "float") -> DataFrame:
    """Gather the columns named ``<prefix>...`` (in table order) into one array column.

    A wide group of thousands of columns becomes one array, which keeps the
    schema narrow and the plans inside whole-stage code generation. Returns
    the table with the group replaced by ``name``.
    """
    group = [c for c in df.columns if c.startswith(prefix)]
    rest = [c for c in df.columns if not c.startswith(prefix)]
    arr = F.array(*[F.col(f"`{c}`").cast(dtype) for c in group])
    return df.select(*[F.col(f"`{c}`") for c in rest], arr.alias(name))
