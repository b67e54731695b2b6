"""Cleaning, joining, profiling and encoding of screening-response tables.

Responses are the fact table (one row per screened cell-drug pair of a
study); cell and drug features and cell metadata are dimensions. Joins are
plain equi-joins left to the optimizer: a dimension small enough for the
broadcast threshold is broadcast at run time, otherwise a sort-merge join is
used, and adaptive execution splits skewed keys (a single drug can hold a
tenth of all responses).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscale.functions.columns import binarize, finite_or_null, is_finite, row_hash
from learnscale.operators.ranking import hash_bucket, ranked, sorted_rank
from learnscale.session import work_path
from learnscale.sources.tables import MEASURES, write_table

RESPONSE_COLS = ["source", "cell", "drug", "study", *MEASURES]


def drop_low_quality(df: DataFrame, col: str = "r2fit", th: float = 0.3) -> DataFrame:
    """Drop rows with quality <= th; a missing quality is kept."""
    return df.filter(F.col(col).isNull() | (F.col(col) > th))


def select_sources(df: DataFrame, values: Sequence[str] | None = None, col: str = "source") -> DataFrame:
    """Lower-case the source and keep the listed ones (all when ``values`` is None)."""
    out = df.withColumn(col, F.lower(col))
    if values is not None:
        out = out.filter(F.col(col).isin([v.lower() for v in values]))
    return out


def nullify_non_finite(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """NaN and infinite values become null."""
    return df.select(*[finite_or_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def clean_responses(df: DataFrame, quality_th: float = 0.3, sources: Sequence[str] | None = None,
                    responder_th: float = 0.5) -> DataFrame:
    """Quality filter, source selection, non-finite to null, ``study`` dropped, ``auc_bin`` added."""
    out = drop_low_quality(df, "r2fit", quality_th)
    out = select_sources(out, sources)
    out = nullify_non_finite(out)
    return out.drop("study").withColumn("auc_bin", binarize("auc", responder_th, "le"))


def source_summary(df: DataFrame, with_total: bool = True) -> DataFrame:
    """Rows and exact distinct cells and drugs per lower-cased source, plus a total of the per-source values."""
    g = (df.groupBy(F.lower("source").alias("source"))
         .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("cell").alias("n_cells"),
              F.countDistinct("drug").alias("n_drugs")))
    g = g.select("source", *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_cells", "n_drugs")])
    if not with_total:
        return g
    total = g.agg(*[F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_cells", "n_drugs")])
    return g.unionByName(total.withColumn("source", F.lit("total")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows; grouping treats null = null and NaN = NaN."""
    return df.dropDuplicates()


def dedupe_screens(df: DataFrame, mark: bool = False) -> DataFrame:
    """One response per (lower-cased source, cell, drug, study), or flag repeats with ``repeat``.

    The kept measures all come from one row: the largest by the measure
    tuple, found by a partially aggregated ``max(struct)``. With ``mark``,
    exact copies are counted once per distinct row and expanded again; the
    first copy of the kept row gets ``repeat`` = false and every other row
    true. No window runs over an identity, so a screen repeated very often
    does not end up in one task.
    """
    key = ["source", "cell", "drug", "study"]
    d = df.withColumn("source", F.lower("source"))
    chosen = d.groupBy(*key).agg(F.max(F.struct(*MEASURES)).alias("_m"))
    if not mark:
        return chosen.select(*key, *[F.col(f"_m.{m}").alias(m) for m in MEASURES])
    cols = d.columns
    copies = d.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    j = copies.join(chosen, key)
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"_m.{m}"))
    j = j.withColumn("_occ", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return j.select(*cols, (~(same & (F.col("_occ") == 1))).alias("repeat"))


def normalized_types(cell_types: DataFrame) -> DataFrame:
    """cell -> trimmed, lower-cased cancer type, null types left out."""
    t = F.lower(F.trim(F.col("cancer_type")))
    return cell_types.select("cell", t.alias("cancer_type")).filter(F.col("cancer_type").isNotNull())


def enrich_with_cancer_type(responses: DataFrame, cell_types: DataFrame) -> DataFrame:
    """Left join: every response once, with its normalised cancer type or null."""
    types = cell_types.select("cell", F.lower(F.trim(F.col("cancer_type"))).alias("cancer_type"))
    return responses.join(types, "cell", "left").select(*responses.columns, "cancer_type")


def restrict_to_featured(responses: DataFrame, cell_features: DataFrame, drug_features: DataFrame) -> DataFrame:
    """Semi-joins: responses whose cell has expression features and whose drug has descriptors."""
    cells = cell_features.select(F.col("sample").alias("cell"))
    drugs = drug_features.select("drug")
    return responses.join(cells, "cell", "left_semi").join(drugs, "drug", "left_semi").select(*responses.columns)


def cancer_type_counts(responses: DataFrame, cell_types: DataFrame) -> DataFrame:
    """Responses per cancer type with a 1-based rank, largest first, ties by type."""
    j = responses.select("cell").join(normalized_types(cell_types), "cell")
    g = j.groupBy("cancer_type").agg(F.count(F.lit(1)).alias("n_responses"))
    # one row per cancer type: the ranking window runs over the aggregated table only
    order = Window.orderBy(F.col("n_responses").desc(), F.col("cancer_type"))
    return g.select("cancer_type", "n_responses", F.row_number().over(order).cast("int").alias("rank"))


def top_n_cohort(responses: DataFrame, cell_types: DataFrame, drug_features: DataFrame, n: int = 6,
                 quality_th: float = 0.0, distinct: bool = False) -> tuple[DataFrame, DataFrame]:
    """Distinct responses of the ``n`` most screened cancer types and of drugs with features.

    A type's weight is its distinct (cell, drug) pairs plus one for each of its
    cells without responses. Returns (cohort rows, kept types with weights).
    Pass ``distinct`` when ``responses`` already holds distinct rows.
    """
    types = normalized_types(cell_types)
    rows = responses if distinct else distinct_rows(responses)
    pairs = rows.select("cell", "drug").distinct()
    per_cell = pairs.groupBy("cell").agg(F.count(F.lit(1)).alias("_pairs"))
    w = types.join(per_cell, "cell", "left").groupBy("cancer_type").agg(
        F.sum(F.coalesce("_pairs", F.lit(1))).alias("weight"))
    order = Window.orderBy(F.col("weight").desc(), F.col("cancer_type"))
    kept = w.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    kept_cells = types.join(kept.select("cancer_type"), "cancer_type", "left_semi")
    cohort = (rows.join(kept_cells, "cell")
              .join(drug_features.select("drug"), "drug", "left_semi"))
    cohort = drop_low_quality(cohort, "r2fit", quality_th)
    return cohort.select(*RESPONSE_COLS, "cancer_type"), kept.select("cancer_type", "weight", "rank")


def histogram(df: DataFrame, measures: Sequence[str] = MEASURES, bins: int = 100,
              by: Sequence[str] = ("source",)) -> DataFrame:
    """Equal-width counts of each measure's finite values per group, all ``bins`` bins present.

    Bin b covers [lo + (b - 1) w, lo + b w) with w = (hi - lo) / bins; the
    maximum goes to the last bin; a constant range puts everything in bin 1.
    The ranges are written first, so that Spark knows their size: a small table
    of them goes to the values, and the values don't move.
    """
    by = list(by)
    long = df.select(*[F.lower(F.col(b)).alias(b) for b in by], *measures).unpivot(by, list(measures), "measure", "value")
    long = long.filter(is_finite("value"))
    rng = long.groupBy("measure", *by).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    rng = write_table(rng, work_path(df.sparkSession, "value_ranges"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = long.join(rng, ["measure", *by]).withColumn("bin", b).groupBy("measure", *by, "bin").agg(
        F.count(F.lit(1)).alias("n_values"))
    slots = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = slots.join(counts, ["measure", *by, "bin"], "left")
    return out.select("measure", *by, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                      (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
                      F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))


#: Values within half a bandwidth are summed up by so many powers of their distance from the middle.
_POWERS = 16


def _hermite(u: Column, sums: Column) -> Column:
    """Sum over k of sums[k] / k! He_k(u), with the probabilists' Hermite polynomials He_k."""
    total, polynomials = sums[0], [[1.0], [0.0, 1.0]]
    for k in range(2, _POWERS):
        longer, shorter = [0.0, *polynomials[-1]], polynomials[-2] + [0.0, 0.0]
        polynomials.append([a - (k - 1) * b for a, b in zip(longer, shorter)])
    for k in range(1, _POWERS):
        value = F.lit(0.0)
        for c in reversed(polynomials[k]):
            value = value * u + F.lit(c)
        total = total + sums[k] * value / math.factorial(k)
    return total


def density(df: DataFrame, measure: str = "auc", grid: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott bandwidth s n^-1/5) and fitted normal density on a grid.

    Values are gathered in intervals of half a bandwidth. A Gaussian around a value expands into Hermite polynomials around the
    middle of its interval, so an interval adds to every grid point by a few sums of powers. The values are read twice,
    whatever the grid; only intervals are combined with grid points, those within 40 bandwidths.
    """
    v = df.select(F.col(measure).cast("double").alias("v")).filter(is_finite("v"))
    st = v.agg(F.count("v").alias("n"), F.avg("v").alias("m"), F.stddev_samp("v").alias("s"),
               F.stddev_pop("v").alias("p"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    st = write_table(st, work_path(df.sparkSession, "density_range"))
    place = (F.col("v") - F.col("lo")) / F.col("h")
    values = v.crossJoin(F.broadcast(st)).select(F.floor(place * 2).alias("interval"), place.alias("place"))
    offset = F.col("place") - (F.col("interval") + 0.5) / 2
    sums = values.withColumn("t", offset).groupBy("interval").agg(
        F.array(F.count("t").cast("double"), *[F.sum(F.pow("t", F.lit(float(k)))) for k in range(1, _POWERS)]).alias("sums"))
    step = (F.col("hi") - F.col("lo")) / F.col("h") / (grid - 1)
    middle = (F.col("interval") + 0.5) / 2
    first = F.greatest(F.ceil((middle - 40) / step), F.lit(0))
    last = F.least(F.floor((middle + 40) / step), F.lit(grid - 1))
    near = sums.crossJoin(F.broadcast(st)).select("sums", middle.alias("middle"), step.alias("step"), first.alias("first"), last.alias("last")).where("first <= last")
    near = near.select("sums", "middle", "step", F.explode(F.sequence("first", "last")).alias("j"))
    u = F.col("j") * F.col("step") - F.col("middle")
    found = near.select("j", "sums", u.alias("u")).groupBy("j").agg(F.sum(_hermite(F.col("u"), F.col("sums")) * F.exp(-F.col("u") * F.col("u") / 2)).alias("k"))
    points = st.withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(grid - 1).cast("long")))).join(found, "j", "left")
    x = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / (grid - 1)
    dens = F.greatest(F.coalesce("k", F.lit(0.0)), F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    normal = F.exp(-F.pow((x - F.col("m")) / F.col("p"), 2) / 2) / (F.col("p") * math.sqrt(2 * math.pi))
    return points.select(F.lit(measure).alias("measure"), F.col("j").cast("int"), x.alias("x"), dens.alias("density"),
                         normal.alias("normal_density"))


def filter_key_prefix(df: DataFrame, prefixes: Sequence[str], col: str = "sample") -> DataFrame:
    """Keep rows whose lower-cased key text before the first '.' is listed."""
    pre = F.lower(F.substring_index(F.col(col), ".", 1))
    return df.filter(pre.isin([p.lower() for p in prefixes]))


def label_codes(values: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Codes 0..k-1 of the distinct values of ``col`` in binary (UTF-8 byte) order."""
    d = values.select(col).filter(F.col(col).isNotNull()).distinct()
    r = sorted_rank(d, [col], name="_r")
    return r.select(col, (F.col("_r") - 1).cast("int").alias(name))


def one_hot_positions(responses: DataFrame) -> DataFrame:
    """Positions of each row's cell and drug indicators in a width kc + kd design matrix."""
    cells = label_codes(responses, "cell", "cell_pos")
    drugs = label_codes(responses, "drug", "_dc")
    kc = cells.agg(F.count(F.lit(1)).alias("_kc"))
    kd = drugs.agg(F.count(F.lit(1)).alias("_kd"))
    sizes = kc.crossJoin(kd)
    j = responses.select("cell", "drug").join(cells, "cell").join(drugs, "drug").crossJoin(F.broadcast(sizes))
    return j.select("cell", "drug", "cell_pos", (F.col("_kc") + F.col("_dc")).cast("int").alias("drug_pos"),
                    (F.col("_kc") + F.col("_kd")).cast("int").alias("width"))


def _copies(keyed: DataFrame, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """One row for each copy of a row, as its hash ``_h`` and a random ``_key``: equal rows differ by their number only."""
    counts = keyed.groupBy("_h", *by).agg(F.count(F.lit(1)).alias("_n"))
    copies = counts.select("_h", *by, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_copy"))
    return copies.withColumn("_key", F.xxhash64(F.lit(seed), "_h", "_copy"))


def _lowest(copies: DataFrame, n: int) -> DataFrame:
    """The ``n`` copies with the lowest keys. Only buckets of keys up to the n-th are put in order."""
    copies = copies.withColumn("_bucket", hash_bucket("_key"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = copies.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    needed = counts.select("_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before")).where(F.col("_before") < n)
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_key", "_h", "_copy")) + F.col("_before")
    return copies.join(F.broadcast(needed), "_bucket").withColumn("_place", place).where(F.col("_place") <= n)


def _fetch(rows: DataFrame, chosen: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The rows that the chosen hashes stand for, each as often as it was chosen."""
    times = chosen.groupBy("_h", *extra).agg(F.count(F.lit(1)).alias("_n"))
    keyed = rows.select(F.struct("*").alias("_row"), row_hash(rows.columns).alias("_h"))
    found = keyed.join(times, "_h").groupBy("_h", "_n", *extra).agg(F.any_value("_row").alias("_row"))
    return found.select("_row", *extra, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))).select("_row.*", *extra)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed under any partitioning.

    The draw runs on 16-byte row hashes; only the chosen ones go back to the table to fetch their rows. Equal rows count
    one by one.
    """
    keyed = df.select(row_hash(df.columns).alias("_h"))
    return _fetch(df, _lowest(_copies(keyed, seed), n))


def _quotas(counts: dict[int, int], n: int, bins: int) -> dict[int, int]:
    """How many rows each bin gives before the shortfall is filled; see ``flatten_distribution``."""
    order, taken, quota, out = sorted(range(1, bins + 1), key=lambda b: (counts.get(b, 0), b)), 0, None, {}
    for i, b in enumerate(order):
        c, share = counts.get(b, 0), (n - taken) // (bins - i)
        if quota is None and 0 < c and share <= c:
            quota = share
        out[b] = c if quota is None else quota
        taken += c
    return out


def flatten_distribution(df: DataFrame, n: int = 10000, bins: int = 100, seed: int = 0, col: str = "auc",
                         keep: Sequence[str] = ("source", "cell", "drug", "auc", "r2fit")) -> DataFrame:
    """n rows whose histogram of ``col`` is as flat as possible.

    Bins are visited by ascending count. A bin below the running quota is
    taken whole; from the first non-empty bin that reaches its quota q_i =
    floor((n - S_i) / (bins - i)) on, every bin gives exactly q random rows;
    a shortfall is filled with random unused rows. The draw runs on a stored
    table of row hashes with their bins; only chosen rows are fetched.
    """
    rows, spark = df.filter(is_finite(col)).select(*keep), df.sparkSession
    lo, hi = rows.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return rows.withColumn("bin", F.lit(1))
    b = F.lit(1) if hi == lo else F.least(F.greatest(F.ceil((F.col(col) - lo) / ((hi - lo) / bins)), F.lit(1)), F.lit(bins)).cast("int")
    keyed = rows.select(row_hash(rows.columns).alias("_h"), b.alias("bin"))
    copies = write_table(_copies(keyed, seed, ["bin"]), work_path(spark, "row_hashes"))
    counts = {r["bin"]: r["c"] for r in copies.groupBy("bin").agg(F.count(F.lit(1)).alias("c")).collect()}
    if sum(counts.values()) <= n:
        return rows.withColumn("bin", b)
    quotas = _quotas(counts, n, bins)
    quota = F.lit([quotas[i] for i in range(1, bins + 1)])[F.col("bin") - 1]
    placed = ranked(copies, ["_key", "_h", "_copy"], hash_bucket("_key"), by=["bin"], name="_r").withColumn("_took", F.col("_r") <= quota)
    left = n - sum(min(quotas[i], c) for i, c in counts.items())
    picked = placed.where("_took").select("_h", "bin")
    if left > 0:
        picked = picked.union(_lowest(placed.where("not _took").select("_h", "bin", "_copy", "_key"), left).select("_h", "bin"))
    return _fetch(rows, picked, ["bin"])


def responder_label(mean_auc: Column, th: float = 0.5) -> Column:
    return binarize(mean_auc, th, "le").cast("int")
