"""Exact, partition-independent ordering work without a single-partition window.

A global ``row_number()`` with no ``PARTITION BY`` pulls every row into one
task, and a window or percentile over one huge group does the same for that
group. Instead rows are cut into buckets by an expression that is monotone in
the sort order (the leading bits of a hash, or the sign, exponent and leading
mantissa bits of a double), each bucket is handled on its own, and a small
table of bucket totals gives each bucket its offset. Ranks, running sums,
medians and quantiles computed this way equal their global definitions for
any partitioning of the input. ``sorted_rank`` covers keys with no useful
bucket by a distributed range sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscale.functions.columns import col


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null, keeping one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_r_{k}"])
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def hash_bucket(h: str | Column, bits: int = 16) -> Column:
    """Order-preserving bucket of a signed 64-bit hash: its top ``bits`` bits."""
    return F.shiftright(col(h), 64 - bits)


def ranked(df: DataFrame, order: Sequence[str | Column], bucket: Column,
           by: Sequence[str] = (), name: str = "rank", total: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``by`` under ``order``.

    ``order`` must be a total order within each group (break ties on a key);
    ``bucket`` must be non-decreasing along ``order``. With ``total`` the group
    size is added as a column of that name.
    """
    by = list(by)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if total:
        offs = offs.withColumn(total, F.sum("_cnt").over(Window.partitionBy(*by)))
    offs = offs.drop("_cnt")
    within = Window.partitionBy(*by, "_bucket").orderBy(*[col(o) for o in order])
    numbered = b.withColumn("_rn", F.row_number().over(within))
    keys = by + ["_bucket"]
    r = offs.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "_off", *([total] if total else []))
    cond = F.lit(True)
    for k in keys:
        cond = cond & numbered[k].eqNullSafe(r[f"_r_{k}"])
    out = numbered.join(r, cond, "inner")
    out = out.withColumn(name, (F.col("_rn") + F.col("_off")).cast("long"))
    return out.drop("_bucket", "_rn", "_off", *[f"_r_{k}" for k in keys])


def hashed_rank(df: DataFrame, seed: int, keys: Sequence[str], by: Sequence[str] = (),
                name: str = "rank", total: str | None = None, salt: Sequence[str | Column] = ()) -> DataFrame:
    """Seeded pseudo-random permutation rank of the rows within ``by``.

    The order key is a 64-bit hash of the seed, any ``salt`` columns and the
    ``keys``; ties (hash collisions) break on ``keys``.
    """
    h = F.xxhash64(F.lit(seed), *[col(s) for s in salt], *[F.col(k) for k in keys])
    d = df.withColumn("_h", h)
    out = ranked(d, ["_h", *keys], hash_bucket("_h"), by=by, name=name, total=total)
    return out.drop("_h")


def sorted_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """1-based global position of each row under ``order`` (a total order), from a distributed sort.

    The rows are range-partitioned and sorted by Spark; within that sorted
    table ``monotonically_increasing_id`` carries the partition number in its
    upper bits and the position within the partition in its lower bits. A
    table of per-partition counts (one row per partition) gives each
    partition's offset. The sorted table is checkpointed first, so counts and
    positions come from one materialisation. Use this when no short prefix of
    the sort key spreads the rows over many buckets.
    """
    from learnscale.session import cut_lineage

    s = cut_lineage(df.orderBy(*[col(o) for o in order]).withColumn("_mid", F.monotonically_increasing_id()))
    s = s.withColumn("_pid", F.shiftright("_mid", 33))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    low = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    out = s.join(F.broadcast(offs), "_pid").withColumn(name, (F.col("_off") + low + 1).cast("long"))
    return out.drop("_mid", "_pid", "_off")


def order_bucket(x: str | Column, mantissa_bits: int = 8) -> Column:
    """Order-preserving integer bucket of a double: its sign, binary exponent and leading mantissa bits.

    Values of one octave share ``2^mantissa_bits`` buckets, so any value
    distribution is spread over many buckets; infinities get the outermost
    buckets. The bucket is non-decreasing in ``x``, even where ``log2`` rounds
    across a power of two.
    """
    v = col(x)
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * (1 << mantissa_bits))
    mag = (e + 1100) * (1 << mantissa_bits) + m + 1
    mag = F.when(a == F.lit(float("inf")), F.lit(1 << 30)).otherwise(mag)
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def running_before(df: DataFrame, by: Sequence[str], order: str, weight: str, bucket: Column | None,
                   name: str) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over the rows before each row within ``by`` under ``order``.

    Rows must be distinct in (by, order). The rows are cut into buckets that
    are monotone in ``order`` (``order_bucket``); a small table of per-bucket
    totals gives each bucket its offset and a window within (group, bucket)
    adds the running sum inside it. No window spans a whole group, so a group
    holding most of the rows is still spread over many tasks. Without a
    ``bucket`` one window per group is used, for groups known to be small.
    """
    by = list(by)
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.coalesce(F.sum(weight).over(w), F.lit(0)))
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*by, "_bucket").agg(F.sum(weight).alias("_bw"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select(*by, "_bucket", F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("_in", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    out = join_on_keys(within, offs, by + ["_bucket"])
    return out.withColumn(name, F.col("_off") + F.col("_in")).drop("_bucket", "_off", "_in")


def grouped_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str], mantissa_bits: int = 12, small: bool = False, weight: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly between order statistics.

    The quantile p is the value at fractional 0-based rank p (n - 1). Built-in
    ``percentile`` keeps every distinct value of a group in one aggregation
    buffer, which fails when one group holds a large share of the rows. Here
    values are first reduced to (value, count) pairs with partial
    aggregation, counted per order-preserving bucket, and the buckets holding
    the needed ranks are located from the small table of bucket totals; only
    the values of those buckets are then ordered. Null values are ignored;
    groups without values are absent. With ``weight`` a row counts that many times. With ``small`` (groups known to fit in
    one task) the built-in exact ``percentile`` is used instead.
    """
    by = list(by)
    times = F.lit(1) if weight is None else F.col(weight)
    v = df.select(*by, F.col(value).cast("double").alias("_v"), times.alias("_w")).filter(F.col("_v").isNotNull())
    if small:
        q = v.groupBy(*by).agg(F.percentile("_v", [float(p) for p in probs]).alias("_q"))
        return q.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    d = v.groupBy(*by, "_v").agg(F.sum("_w").alias("_c")).withColumn("_bucket", order_bucket("_v", mantissa_bits))
    bt = d.groupBy(*by, "_bucket").agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bt = (bt.withColumn("_b0", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
          .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*by))))

    def pos(p: float) -> Column:
        return F.lit(float(p)) * (F.col("_n") - 1)

    def rank_lo(p: float) -> Column:
        return F.floor(pos(p)) + 1

    def rank_hi(p: float) -> Column:
        return F.least(F.floor(pos(p)) + 2, F.col("_n"))

    def covers(lo: Column, cnt: Column, k: Column) -> Column:
        return (lo < k) & (k <= lo + cnt)

    hit = F.lit(False)
    for p in probs:
        for k in (rank_lo(p), rank_hi(p)):
            hit = hit | covers(F.col("_b0"), F.col("_bc"), k)
    cand = join_on_keys(d, bt.filter(hit).select(*by, "_bucket", "_b0", "_n"), by + ["_bucket"])
    inside = Window.partitionBy(*by, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    cand = cand.withColumn("_lo", F.col("_b0") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(probs):
        aggs.append(F.max(F.when(covers(F.col("_lo"), F.col("_c"), rank_lo(p)), F.col("_v"))).alias(f"_a{i}"))
        aggs.append(F.max(F.when(covers(F.col("_lo"), F.col("_c"), rank_hi(p)), F.col("_v"))).alias(f"_b{i}"))
    g = cand.groupBy(*by).agg(*aggs)
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        frac = pos(p) - F.floor(pos(p))
        outs.append((F.col(f"_a{i}") + frac * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(name))
    return g.select(*by, *outs)


def grouped_median(df: DataFrame, by: Sequence[str], value: str, name: str = "median",
                   small: bool = False) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count); see ``grouped_quantiles``."""
    return grouped_quantiles(df, by, value, [0.5], [name], small=small)
