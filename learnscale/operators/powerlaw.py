"""Weighted least-squares fits of learning curves, every curve of a table at once.

The main model is ``y = alpha * x^beta + gamma``. For a fixed ``beta`` it is
linear in ``alpha`` and ``gamma``, so the fit is a one-dimensional search over
``beta`` (variable projection): for every ``beta`` of a grid the weighted sums
of the points solve the linear part in closed form, and the ``beta`` with the
smallest weighted SSE wins. The search then narrows around the winner for a
few rounds.

A curve has one point per training size, so its points are bounded by the
length of the size schedule, not by the data. One grouped aggregate gathers
each curve's points into an array; the whole search then runs as Spark SQL
higher-order functions (``transform`` / ``aggregate``) in a single projection,
one row per curve, with no further shuffle. Curves are spread over tasks like
any other rows.

``x`` is divided by its per-curve maximum before fitting so the sums stay well
conditioned; the reported ``alpha`` is converted back to raw sizes. The
linear part is solved on ``v = (x / x_max)^beta - 1`` computed with
``expm1``: as beta approaches 0 every ``(x / x_max)^beta`` approaches 1 and
sums of them would cancel, while ``v`` keeps its relative precision, so
curves that flatten out (alpha and gamma large with opposite signs) are
still fitted accurately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscale.functions.stats import t_two_sided_p

# The exponent search range. As beta approaches 0 the law turns into a
# logarithmic one and alpha, gamma grow without bound with opposite signs;
# stopping at -1e-6 keeps alpha x^beta + gamma computable in double precision.
BETA_LO, BETA_HI = -3.0, -1e-6
SUMS = ("sw", "su", "sy", "suu", "suy", "syy")
REFINE = 100


def _solve(s: Column):
    """Weighted regression y = c + b v from a struct of weighted sums; returns (c, b, sse)."""
    sw, su, sy, suu, suy, syy = (s[n] for n in SUMS)
    mu, my = su / sw, sy / sw
    cuu = suu - su * mu
    cuy = suy - su * my
    cyy = syy - sy * my
    slope = F.when(cuu > F.lit(1e-12) * F.greatest(suu, F.lit(1e-300)), cuy / cuu).otherwise(F.lit(0.0))
    inter = my - slope * mu
    sse = F.greatest(cyy - slope * cuy, F.lit(0.0))
    return inter, slope, sse


def _basis(beta: Column, lnx: Column, lxm: Column) -> Column:
    """v = (x / x_max)^beta - 1, accurate for beta near 0."""
    return F.expm1(beta * (lnx - lxm))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and bind it to the lambda argument of ``body``."""
    return F.transform(F.array(value), body)[0]


def _sums(points: Column, beta: Column, lxm: Column) -> Column:
    """Weighted sums of (v, y) over a curve's points for v = (x / x_max)^beta - 1."""
    init = F.struct(*[F.lit(0.0).alias(n) for n in SUMS])

    def merge(acc: Column, p: Column) -> Column:
        u = _basis(beta, p["lnx"], lxm)
        w, y = p["w"], p["y"]
        return F.struct((acc["sw"] + w).alias("sw"), (acc["su"] + w * u).alias("su"),
                        (acc["sy"] + w * y).alias("sy"), (acc["suu"] + w * u * u).alias("suu"),
                        (acc["suy"] + w * u * y).alias("suy"), (acc["syy"] + w * y * y).alias("syy"))

    return F.aggregate(points, init, merge)


def _residual_sse(points: Column, beta: Column, slope: Column, inter: Column, lxm: Column) -> Column:
    """sum w (y - c - b v)^2 from the residuals themselves, free of the cancellation in the sums."""
    return F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["w"] * F.pow(
        p["y"] - inter - slope * _basis(beta, p["lnx"], lxm), 2))


def _best_beta(points: Column, grid: Column, lxm: Column) -> Column:
    """The grid value with the smallest weighted SSE (ties to the smaller beta).

    For each beta the linear part comes from the weighted sums; the SSE that
    ranks the betas is then summed from the residuals, which stays accurate
    where the SSE surface is flat. SSEs are compared at single precision, so
    candidates within about 1e-7 of each other count as tied and the smaller
    beta wins: the choice on a flat surface is then set by the grid, not by
    rounding noise in the sums.
    """
    with_sums = F.transform(grid, lambda b: F.struct(b.alias("beta"), _sums(points, b, lxm).alias("s")))

    def score(e: Column) -> Column:
        inter, slope, _ = _solve(e["s"])
        sse = _residual_sse(points, e["beta"], slope, inter, lxm)
        return F.struct(sse.cast("float").alias("sse"), e["beta"].alias("beta"))
    return F.array_min(F.transform(with_sums, score))["beta"]


def curve_arrays(points: DataFrame, by: Sequence[str], x: str = "tr_size", y: str = "y",
                 w: str | None = "w") -> DataFrame:
    """One row per curve: its usable points as an array, their count and the largest x.

    Points with a null or non-positive x, a null or NaN y, or a null, NaN or
    non-positive weight are left out. Curves without usable points are kept
    with an empty array.
    """
    by = list(by)
    wcol = F.col(w).cast("double") if w else F.lit(1.0)
    p = points.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"),
                      wcol.alias("_w"))
    ok = (F.col("_x").isNotNull() & (F.col("_x") > 0) & F.col("_y").isNotNull() & ~F.isnan("_y")
          & F.col("_w").isNotNull() & ~F.isnan("_w") & (F.col("_w") > 0))
    pt = F.when(ok, F.struct(F.col("_x").alias("x"), F.col("_y").alias("y"), F.col("_w").alias("w"),
                             F.log(F.col("_x")).alias("lnx")))
    arr = p.groupBy(*by).agg(F.array_sort(F.collect_list(pt)).alias("_p"),
                             F.max(F.when(ok, F.col("_x"))).alias("x_max"))
    return arr.select(*by, F.size("_p").cast("long").alias("n_points"), "x_max", "_p")


def spread_curves(arrays: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hash-partition curve rows over the cluster's parallelism before the search.

    A table of curves is small in bytes but each row costs a full search, so
    adaptive execution would coalesce it into a single task. An explicit
    partition count keeps one curve per core at a time.
    """
    parallelism = arrays.sparkSession.sparkContext.defaultParallelism
    return arrays.repartition(max(1, parallelism), *by)


def _fit_struct(pts: Column, lxm: Column, grid: int, rounds: int, lo: float, hi: float) -> Column:
    """struct(beta, a, gamma, c, sse) of the best fit in scaled sizes, as one expression.

    With v = (x / x_max)^beta - 1 the fit is y = c + a v, so gamma = c - a and c
    is the fitted value at x_max.
    """
    step = (hi - lo) / (grid - 1)
    g0 = F.transform(F.sequence(F.lit(0), F.lit(grid - 1)), lambda i: F.lit(lo) + i.cast("double") * F.lit(step))
    best = _best_beta(pts, g0, lxm)
    def refine_at(st: float):
        def refine(b: Column) -> Column:
            g = F.transform(F.sequence(F.lit(-REFINE), F.lit(REFINE)),
                            lambda i: F.least(F.greatest(b + i.cast("double") * F.lit(st), F.lit(lo)), F.lit(hi)))
            return _best_beta(pts, g, lxm)
        return refine

    for _ in range(rounds - 1):
        step /= REFINE
        best = _let(best, refine_at(step))

    def params(b: Column) -> Column:
        return _let(_sums(pts, b, lxm), lambda s: F.struct(
            b.alias("beta"), _solve(s)[1].alias("a"), _solve(s)[0].alias("c")))

    def with_sse(f: Column) -> Column:
        sse = _residual_sse(pts, f["beta"], f["a"], f["c"], lxm)
        return F.struct(f["beta"].alias("beta"), f["a"].alias("a"), (f["c"] - f["a"]).alias("gamma"),
                        f["c"].alias("c"), sse.alias("sse"))

    return _let(_let(best, params), with_sse)


def fit_arrays(arrays: DataFrame, min_points: int = 3, grid: int = 301, rounds: int = 4,
               lo: float = BETA_LO, hi: float = BETA_HI, coefficients: bool = False) -> DataFrame:
    """Fit every curve row of ``curve_arrays``; adds alpha, beta, gamma, sse, fit_at_max, status.

    The first round scans ``grid`` values of beta over [lo, hi]; each later
    round scans 201 values around the previous winner at a hundredth of its
    step, so four rounds resolve beta to 1e-8.
    With ``coefficients`` the standard errors, t values and two-sided p values
    of the three coefficients are added as ``se_*``, ``t_*``, ``p_*``.
    """
    ok = F.col("n_points") >= min_points
    lxm = F.log(F.col("x_max"))
    fit = F.when(ok, _fit_struct(F.col("_p"), lxm, grid, rounds, lo, hi))
    df = arrays.withColumn("_f", fit)
    df = df.select(*[c for c in arrays.columns], F.col("_f.beta").alias("beta"), F.col("_f.gamma").alias("gamma"),
                   F.col("_f.sse").alias("sse"),
                   (F.col("_f.a") * F.pow(F.col("x_max"), -F.col("_f.beta"))).alias("alpha"),
                   F.col("_f.c").alias("fit_at_max"))
    df = df.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("too_few")))
    if coefficients:
        df = _with_coefficients(df)
    return df


def _with_coefficients(df: DataFrame) -> DataFrame:
    """se, t and p of alpha, beta, gamma: covariance = sse / (n - 3) * inverse(J'WJ).

    J has rows (x^beta, alpha x^beta ln x, 1) in raw sizes; the 3x3 inverse is
    written out by cofactors. n <= 3 or a singular J'WJ gives nulls.
    """
    names = ("m11", "m12", "m13", "m22", "m23", "m33")
    init = F.struct(*[F.lit(0.0).alias(n) for n in names])

    def moments(f: Column) -> Column:
        def merge(acc: Column, p: Column) -> Column:
            j1 = F.exp(f["beta"] * p["lnx"])
            j2 = f["alpha"] * j1 * p["lnx"]
            w = p["w"]
            return F.struct((acc["m11"] + w * j1 * j1).alias("m11"), (acc["m12"] + w * j1 * j2).alias("m12"),
                            (acc["m13"] + w * j1).alias("m13"), (acc["m22"] + w * j2 * j2).alias("m22"),
                            (acc["m23"] + w * j2).alias("m23"), (acc["m33"] + w).alias("m33"))
        return F.aggregate(F.col("_p"), init, merge)

    df = df.withColumn("_m", _let(F.struct("alpha", "beta"), moments))
    m11, m12, m13, m22, m23, m33 = (F.col("_m")[n] for n in names)
    c11 = m22 * m33 - m23 * m23
    c22 = m11 * m33 - m13 * m13
    c33 = m11 * m22 - m12 * m12
    c12 = m13 * m23 - m12 * m33
    c13 = m12 * m23 - m13 * m22
    det = m11 * c11 + m12 * c12 + m13 * c13
    size = F.abs(m11 * c11) + F.abs(m12 * c12) + F.abs(m13 * c13)
    good = (det != 0) & (F.abs(det) > F.lit(1e-13) * size)
    dof = F.col("n_points") - 3
    s2 = F.when(dof > 0, F.col("sse") / dof.cast("double"))
    for name, diag in (("alpha", c11), ("beta", c22), ("gamma", c33)):
        var = F.when(good & (F.col("status") == "ok"), s2 * diag / det)
        df = df.withColumn(f"se_{name}", F.when(var > 0, F.sqrt(var)))
        df = df.withColumn(f"t_{name}", F.when(F.col(f"se_{name}") > 0, F.col(name) / F.col(f"se_{name}")))
        df = df.withColumn(f"p_{name}", t_two_sided_p(F.col(f"t_{name}"), dof.cast("double")))
    return df.drop("_m")


FIT_OUT = ["n_points", "alpha", "beta", "gamma", "sse", "fit_at_max", "x_max", "status"]


def fit_power_law(points: DataFrame, by: Sequence[str], x: str = "tr_size", y: str = "y", w: str | None = "w",
                  min_points: int = 3, coefficients: bool = False, **search) -> DataFrame:
    """Fit ``y = alpha x^beta + gamma`` (beta in [-3, -1e-6]) to every curve ``by`` of a points table.

    Curves with fewer than ``min_points`` usable points get null parameters
    and status ``too_few``.
    """
    by = list(by)
    arrays = spread_curves(curve_arrays(points, by, x, y, w), by)
    fits = fit_arrays(arrays, min_points=min_points, coefficients=coefficients, **search)
    extra = [c for c in fits.columns if c[:3] in ("se_", "t_a", "t_b", "t_g", "p_a", "p_b", "p_g")]
    return fits.select(*by, *FIT_OUT, *extra)


def coefficient_rows(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per (curve, coef) with est, se, t_val, p_val from a fit with coefficients; null without a fit."""
    by = list(by)
    ok = F.col("status") == "ok"
    rows = [F.struct(F.lit(n).alias("coef"), *[F.when(ok, F.col(c)).alias(a) for c, a in (
        (n, "est"), (f"se_{n}", "se"), (f"t_{n}", "t_val"), (f"p_{n}", "p_val"))]) for n in ("alpha", "beta", "gamma")]
    return fits.select(*by, F.explode(F.array(*rows)).alias("_c")).select(*by, "_c.*")


def power_law(alpha: Column, beta: Column, gamma: Column, x: Column) -> Column:
    """alpha * x^beta + gamma."""
    return alpha * F.pow(x.cast("double"), beta) + gamma


def evaluate(fits: DataFrame, sizes: DataFrame, by: Sequence[str], x: str = "tr_size",
             name: str = "y_hat") -> DataFrame:
    """Join fits to sizes on the curve keys and evaluate the power law."""
    by = list(by)
    f = fits.filter(F.col("status") == "ok").select(*by, "alpha", "beta", "gamma")
    j = sizes.join(f, by)
    return j.withColumn(name, power_law(F.col("alpha"), F.col("beta"), F.col("gamma"), F.col(x)))


def _weighted_line(p: DataFrame, by: list[str], u: Column, wcol: Column, yc: Column) -> DataFrame:
    return p.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_points"), F.countDistinct("_x").alias("_nx"),
        F.struct(F.sum(wcol).alias("sw"), F.sum(wcol * u).alias("su"), F.sum(wcol * yc).alias("sy"),
                 F.sum(wcol * u * u).alias("suu"), F.sum(wcol * u * yc).alias("suy"),
                 F.sum(wcol * yc * yc).alias("syy")).alias("_s"))


def fit_inverse_sqrt(points: DataFrame, by: Sequence[str], x: str = "tr_size", y: str = "y") -> DataFrame:
    """y = a + b / sqrt(x) weighted by x, in closed form; null with fewer than 2 distinct x."""
    by = list(by)
    p = points.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    p = p.filter(F.col("_y").isNotNull() & (F.col("_x") > 0))
    s = _weighted_line(p, by, F.lit(1.0) / F.sqrt("_x"), F.col("_x"), F.col("_y"))
    a, b, _ = _solve(F.col("_s"))
    ok = F.col("_nx") >= 2
    return s.select(*by, F.col("n_points").cast("long"), F.when(ok, a).alias("a"), F.when(ok, b).alias("b"))


def fit_log_log(points: DataFrame, by: Sequence[str], x: str = "tr_size", y: str = "y") -> DataFrame:
    """y = a x^b by an unweighted line through (ln x, ln y); null with fewer than 2 distinct x."""
    by = list(by)
    p = points.filter(F.col(y) > 0).select(*by, F.col(x).cast("double").alias("_x"),
                                           F.log(F.col(y).cast("double")).alias("_ly"))
    s = _weighted_line(p, by, F.log("_x"), F.lit(1.0), F.col("_ly"))
    inter, slope, _ = _solve(F.col("_s"))
    ok = F.col("_nx") >= 2
    return s.select(*by, F.col("n_points").cast("long"), F.when(ok, F.exp(inter)).alias("a"),
                    F.when(ok, slope).alias("b"))
