"""Document fingerprints by winnowing, in Spark SQL functions.

Every run of five words has a hash that rolls over the text: the exclusive or of its words' hashes, each rotated by its
place. Of every eight runs in a row the one with the smallest hash is kept, the last of equals. Any passage of
twelve words that two texts share therefore gives both the same entry, and its position tells where it stands.
Windows also reach beyond both ends of a text, so its first and last run are always kept: short texts that begin or
end with the same five words share an entry, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnscale.llm.text import words_column
from learnscale.session import work_path

GRAM = 5
WINDOW = 8
_LAST = (1 << 31) - 1
_BEYOND = (1 << 63) - 1  # above every run
_QUANTILES = 200


def _turned(h: Column, by: int) -> Column:
    return h if not by else F.shiftleft(h, by).bitwiseOR(F.shiftrightunsigned(h, 64 - by))


def add_fingerprint(df: DataFrame, text: str, name: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add an array<bigint> of selected runs in text order: the hash times 2^32, plus 2^31 - 1 minus the position.

    A text with fewer than ``gram`` words has one run of all its words; without words (or null) it has none.
    """
    h, g = f"{name}_words", f"{name}_runs"
    df = df.withColumn(h, F.transform(words_column(F.col(text)), lambda w: F.xxhash64(w)))

    def run(i: Column) -> Column:
        mixed = F.get(h, i)
        for k in range(1, gram):
            mixed = mixed.bitwiseXOR(F.coalesce(_turned(F.get(h, i + k), 11 * k), F.lit(0).cast("long")))
        return F.shiftleft(F.shiftrightunsigned(mixed, 33), 32).bitwiseOR((F.lit(_LAST) - i).cast("long"))

    n = F.size(h)
    df = df.withColumn(g, F.when(n > 0, F.transform(F.sequence(F.lit(0), F.greatest(n - gram, F.lit(0))), run))
                       .otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn(g, F.when(n > 0, F.concat(F.array_repeat(F.lit(_BEYOND), window - 1), F.col(g))).otherwise(F.col(g)))
    runs, have = F.col(g), 1
    while have < window:  # minima of 2, 4, 8 ... runs in a row
        step = min(have, window - have)
        df = df.withColumn(f"{g}_{have}", F.transform(runs, _least_of(runs, step)))
        runs, have = F.col(f"{g}_{have}"), have + step
    return df.withColumn(name, F.array_distinct(runs)).drop(h, g, *[c for c in df.columns if c.startswith(f"{g}_")])


def _least_of(runs: Column, step: int):
    return lambda x, i: F.least(x, F.get(runs, i + step))


def hashes(fingerprint: Column) -> Column:
    """The hashes of a fingerprint's entries, without repeats."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32).cast("int")))


def positions(fingerprint: Column) -> Column:
    """The first word of each entry's run."""
    return F.transform(fingerprint, lambda x: F.lit(_LAST) - x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))


def as_text(fingerprint: Column) -> Column:
    """The hashes of all entries in text order, eight hexadecimal digits each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.substring(F.hex(x.bitwiseOR(F.lit(-1 << 63))), 1, 8)), "")


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over all hashes of two sets; 1 if both are empty."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def with_next(rows: DataFrame, key: str, columns: list[str], name: str = "next", per_range: int = 2000) -> DataFrame:
    """Add a struct of ``columns`` from the row with the next smaller ``key``; after the smallest comes the largest.

    Rows are dealt into ranges of the key of about ``per_range`` rows, cut by interpolated quantiles. The first row of
    each range also visits the range before it, so rows cross the network once and no range waits for another.
    Rows without a key come last.
    """
    keys = rows.select(key)
    n, low = keys.agg(F.count("*"), F.min(key)).first()
    steps = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    marks = sorted(set(keys.agg(F.percentile_approx(key, steps, 2000)).first()[0] or [0]))
    marks = [min(marks[0], low or 0), *marks[1:], marks[-1] + 1]
    part = F.size(F.filter(F.lit(marks), lambda m: m <= F.col(key)))
    start, end = F.get(F.lit(marks), part - 1), F.coalesce(F.get(F.lit(marks), part), F.col(key) + 1)
    share = (F.col(key) - start) / F.greatest(end - start, F.lit(1))
    cells = max(1, n // (per_range * max(1, len(marks) - 1)))
    ranges = F.coalesce(part.cast("long") * cells + F.least(F.floor(share * cells), F.lit(cells - 1)), F.lit(-1).cast("long"))

    path = work_path(rows.sparkSession, "first_of_range")
    order = Window.orderBy("range")
    first = keys.select(key, ranges.alias("range")).groupBy("range").agg(F.max(key).alias(key))
    top = first.agg(F.max("range")).first()[0]
    (first.withColumn("host", F.coalesce(F.lead("range").over(order), F.lit(first.agg(F.min("range")).first()[0])))
     .write.parquet(path))
    guests = rows.sparkSession.read.parquet(path).select(F.col(key).alias("_guest"), "host")
    own = rows.withColumns({"_range": ranges, "_visits": F.lit(False)})
    visits = (rows.join(guests, F.col(key).eqNullSafe(F.col("_guest"))).withColumns({"_range": F.col("host"), "_visits": F.lit(True)})
              .select(*own.columns))
    w = Window.partitionBy("_range").orderBy("_visits", F.desc_nulls_last(key), *[F.col(c) for c in columns[:1]])
    return own.union(visits).withColumn(name, F.lead(F.struct(*columns)).over(w)).where("not _visits").drop("_range", "_visits")
