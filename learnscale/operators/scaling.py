"""Scaling that is learned on some rows and applied to others.

A table of feature arrays is scaled position by position with ``(x - centre) / spread``. Centre and spread are a small
table of their own, so they can be learned from training rows alone, stored, and applied to data that comes later.

Feature rows that occur many times in a joined table need not be joined for that: each counts with the number of rows it
occurs in (``weight``), which gives the statistics of the joined table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscale.functions.columns import is_missing
from learnscale.operators.ranking import grouped_quantiles

KINDS = ("standard", "minmax", "robust")


def learn_scaling(df: DataFrame, arr: str, kind: str = "standard", weight: str | None = None) -> DataFrame:
    """Centre and spread of each position over rows that count ``weight`` times: columns position, centre, spread.

    ``standard``: mean and population standard deviation. ``minmax``: minimum and range. ``robust``: median and
    interquartile range. Null and NaN elements don't count, nor do rows of weight 0 or null. Positions without a value
    are absent. The spread of equal values is exactly 0.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown scaling {kind!r}")
    times = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    cells = df.select(times.alias("w"), F.posexplode(arr).alias("position", "x")).where((F.col("w") > 0) & ~is_missing(F.col("x")))
    values = cells.select("position", "w", F.col("x").cast("double").alias("x"))
    if kind == "robust":
        q = grouped_quantiles(values, ["position"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], weight="w")
        return q.select("position", F.col("q2").alias("centre"), (F.col("q3") - F.col("q1")).alias("spread"))
    ends = values.groupBy("position").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"))
    if kind == "minmax":
        return ends.select("position", F.col("lo").alias("centre"), (F.col("hi") - F.col("lo")).alias("spread"))
    # deviations from the mean, not a difference of squares, so that large values with a small spread keep their digits
    apart = F.col("x") - F.col("mean")
    squares = values.join(ends, "position").groupBy("position", "lo", "hi", "mean").agg((F.sum(F.col("w") * apart * apart) / F.sum("w")).alias("variance"))
    same = F.col("lo") == F.col("hi")
    return squares.select("position", F.when(same, F.col("lo")).otherwise(F.col("mean")).alias("centre"),
                          F.when(same, 0.0).otherwise(F.sqrt("variance")).alias("spread"))


def apply_scaling(df: DataFrame, arr: str, scaling: DataFrame) -> DataFrame:
    """Scale every element of ``arr``; a spread of 0 counts as 1.

    Missing elements, and positions that the scaling doesn't know, become null. The scaling has one row for each feature
    position, whatever the number of rows, and is sent to every task.
    """
    known = scaling.agg(F.map_from_entries(F.collect_list(F.struct("position", F.struct("centre", "spread")))).alias("_scaling"))

    def scaled(x: Column, i: Column) -> Column:
        own = F.col("_scaling")[i]
        spread = F.when(own["spread"] == 0, 1.0).otherwise(own["spread"])
        return F.when(~is_missing(x), ((x.cast("double") - own["centre"]) / spread).cast("float"))

    return df.crossJoin(F.broadcast(known)).withColumn(arr, F.transform(arr, scaled)).drop("_scaling")
