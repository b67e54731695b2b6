"""Column expressions shared by the operators.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become null; other values pass through."""
    x = col(c)
    return F.when(is_finite(x), x)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column) -> Column:
    """Null or NaN."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def binarize(c: str | Column, th: float = 0.5, rule: str = "le") -> Column:
    """1/0 label of a value against ``th``; null stays null.

    ``le``: 1 if x <= th (responders by area under the curve), ``ge``: 1 if
    x >= th, ``gt``: 1 if x > th (class probabilities).
    """
    x = col(c)
    cond = {"le": x <= th, "ge": x >= th, "gt": x > th}[rule]
    return F.when(x.isNull(), None).when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")








def trunc_to_long(c: str | Column) -> Column:
    """Truncate toward zero to a long; null when not finite or out of range."""
    x = col(c)
    ok = is_finite(x) & (F.abs(x) < F.lit(9.2e18))
    return F.when(ok, F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("long"))




def trim_ws(c: str | Column) -> Column:
    """Trim spaces and tabs on both sides."""
    return F.btrim(col(c), F.lit(" \t"))


def row_hash(columns: Sequence[str]) -> Column:
    """Two 64-bit hashes of a whole row; equal rows, with nulls in the same columns, have equal ones."""
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in columns])
    values = [F.col(f"`{c}`") for c in columns]
    return F.struct(F.xxhash64(nulls, *values).alias("a"), F.xxhash64(F.lit("second"), nulls, *values).alias("b"))
