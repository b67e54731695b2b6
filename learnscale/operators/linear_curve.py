"""Learning curves of linear models: every split and training size from one pass over the features.

A linear model follows from counts, means and products of its training rows. Training sets of a split are nested, so the
ranks are cut into stretches between one size and the next. One pass gathers the products of each stretch, and those of the
first k stretches together give the model of size k. A second pass predicts the test rows with all models at once.

A task holds one matrix of products for each split and size, that is 8 * splits * sizes * features^2 bytes, which suits up to
about a thousand features.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of an item that isn't in training: test items, and all others.
TEST, UNUSED = -1, -2
_MOMENTS = "split int, stretch int, part int, n double, mean array<double>, products binary"
_MODEL = "split int, size int, n_rows long, intercept double, weights array<double>, seconds double"

Moments = tuple[float, np.ndarray, np.ndarray]


def item_places(splits: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ("cell", "drug")) -> DataFrame:
    """One row per item with ``places``: for each split the number of the first size that trains on it, TEST or UNUSED."""
    first = F.size(F.filter(F.lit([int(s) for s in sizes]), lambda s: s < F.col("rank")))
    place = F.when(F.col("set") == "te", TEST).when((F.col("set") != "tr") | (first == len(sizes)), UNUSED).otherwise(first)
    ordered = F.array_sort(F.collect_list(F.struct("split", place.cast("int").alias("place"))))
    return splits.groupBy(*keys).agg(F.transform(ordered, lambda s: s["place"]).alias("places"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def moments(rows: np.ndarray) -> Moments:
    """Count, mean and centred products of some rows."""
    mean = rows.mean(axis=0)
    return len(rows), mean, (rows - mean).T @ (rows - mean)


def together(a: Moments | None, b: Moments) -> Moments:
    """The moments of two sets of rows taken together."""
    if a is None:
        return b
    n, step = a[0] + b[0], b[1] - a[1]
    return n, a[1] + step * (b[0] / n), a[2] + b[2] + np.outer(step, step) * (a[0] * b[0] / n)


def elastic_net(of: Moments, penalty: float, mix: float) -> tuple[float, np.ndarray]:
    """Intercept and weights of the elastic net on standardised features, the label being the last column.

    Coordinate descent finds which weights are zero; the others then follow from a linear system.
    """
    n, mean, products = of
    deviation = np.sqrt(np.maximum(np.diag(products) / n, 0))
    deviation[deviation <= 1e-12 * np.maximum(np.abs(mean), 1e-300)] = 0
    used = np.flatnonzero(deviation[:-1])
    weights = np.zeros(len(mean) - 1)
    if deviation[-1] and len(used):
        scale = deviation[used]
        c = products[np.ix_(used, used)] / n / np.outer(scale, scale)
        target = products[used, -1] / n / scale / deviation[-1]
        first, second = penalty * mix / deviation[-1], penalty * (1 - mix) / deviation[-1]
        b, slope = np.zeros(len(used)), target.copy()
        if first == 0:
            b = np.linalg.lstsq(c + second * np.eye(len(b)), target, rcond=None)[0]
        for _ in range(1000 if first else 0):
            before = b.copy()
            for j in range(len(b)):
                pull = slope[j] + b[j] * c[j, j]
                new = np.sign(pull) * max(abs(pull) - first, 0) / (c[j, j] + second)
                if new != b[j]:
                    slope -= c[:, j] * (new - b[j])
                    b[j] = new
            on = np.flatnonzero(b)
            if np.array_equal(np.sign(before), np.sign(b)):
                exact = np.linalg.lstsq(c[np.ix_(on, on)] + second * np.eye(len(on)), target[on] - first * np.sign(b[on]), rcond=None)[0]
                pull = target - c[:, on] @ exact
                if np.array_equal(np.sign(exact), np.sign(b[on])) and (np.abs(np.delete(pull, on)) <= first + 1e-12).all():
                    b[on] = exact
                    break
            if np.abs(b - before).max(initial=0) < 1e-12:
                break
        weights[used] = b * deviation[-1] / scale
    return float(mean[-1] - weights @ mean[:-1]), weights


def fit_all_sizes(rows: DataFrame, n_sizes: int, label: str = "auc", penalty: float = 0.001, mix: float = 0.5) -> DataFrame:
    """One elastic net per split and size: split, size (its number), n_rows, intercept, weights and seconds.

    ``rows`` has ``places`` (see ``item_places``), ``features`` (arrays of one length without missing elements) and the label.
    ``seconds`` is the time to solve a model from the gathered products.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], Moments] = {}
        for batch in batches:
            if len(batch):
                places, values = _matrix(batch.column(0)), np.c_[_matrix(batch.column(1)).astype("float64"), batch.column(2).to_numpy(zero_copy_only=False)]
                for split, stretches in enumerate(places.T):
                    for stretch in np.unique(stretches[stretches >= 0]).tolist():
                        found[split, stretch] = together(found.get((split, stretch)), moments(values[stretches == stretch]))
        part = TaskContext.get().partitionId() % 16
        for (split, stretch), (n, mean, products) in found.items():
            yield pa.RecordBatch.from_pydict({
                "split": pa.array([split], pa.int32()), "stretch": pa.array([stretch], pa.int32()), "part": pa.array([part], pa.int32()),
                "n": [float(n)], "mean": [mean.tolist()], "products": [products.tobytes()]})

    def add(found: pd.DataFrame) -> pd.DataFrame:
        total = None
        for n, mean, products in zip(found["n"], found["mean"], found["products"]):
            total = together(total, (n, np.array(mean), np.frombuffer(products).reshape(len(mean), -1)))
        first = found.iloc[0]
        return pd.DataFrame({"split": [first["split"]], "stretch": [first["stretch"]], "part": [first["part"]], "n": [total[0]],
                             "mean": [total[1]], "products": [total[2].tobytes()]})

    def solve(found: pd.DataFrame) -> pd.DataFrame:
        stretches: dict[int, Moments] = {}
        for k, n, mean, products in zip(found["stretch"], found["n"], found["mean"], found["products"]):
            stretches[k] = together(stretches.get(k), (n, np.array(mean), np.frombuffer(products).reshape(len(mean), -1)))
        total, out = None, []
        for size in range(n_sizes):
            start = time.perf_counter()
            total = together(total, stretches[size]) if size in stretches else total
            if total is not None:
                intercept, weights = elastic_net(total, penalty, mix)
                out.append((int(found["split"].iloc[0]), size, int(total[0]), intercept, weights, time.perf_counter() - start))
        return pd.DataFrame(out, columns=["split", "size", "n_rows", "intercept", "weights", "seconds"])

    data = rows.where(F.col(label).isNotNull()).select("places", "features", F.col(label).cast("double"))
    parts = data.mapInArrow(gather, _MOMENTS).groupBy("split", "stretch", "part").applyInPandas(add, _MOMENTS)
    return parts.groupBy("split").applyInPandas(solve, _MODEL)


def timed_models(rows: DataFrame, n_sizes: int, path: str, **options) -> DataFrame:
    """Write the models of ``fit_all_sizes`` with their training time in hours.

    The pass over the rows serves all models, so each gets an equal share of its time.
    """
    start = time.perf_counter()
    fit_all_sizes(rows, n_sizes, **options).write.parquet(path)
    models = rows.sparkSession.read.parquet(path)
    own = models.agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds")).first()
    share = max(time.perf_counter() - start - (own["seconds"] or 0), 0) / max(own["n"], 1)
    return models.withColumn("hours", (F.col("seconds") + share) / 3600)


def predict_all_sizes(rows: DataFrame, models: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Predict the test rows of every split with all models of that split: split, size, the kept columns and ``y_pred``.

    ``models`` has a row for each split and size and is sent to every task; so is the result of ``fit_all_sizes``.
    """
    by_split: dict[int, list] = {}
    for m in models.select("split", "size", "intercept", "weights").collect():
        by_split.setdefault(m["split"], []).append((m["size"], m["intercept"], m["weights"]))
    solved = {s: ([m[0] for m in own], np.array([m[1] for m in own]), np.array([m[2] for m in own]).T) for s, own in by_split.items()}
    shared = rows.sparkSession.sparkContext.broadcast(solved)

    def predict(places: pa.Array, features: pa.Array) -> pa.Array:
        """For each row the predictions of all models, split by split; empty where the row isn't a test row."""
        if not len(places):
            return pa.array([], pa.list_(pa.struct([("split", pa.int32()), ("size", pa.int32()), ("y_pred", pa.float64())])))
        place, values = _matrix(places), _matrix(features).astype("float64")
        row, split, size, y = [], [], [], []
        for s, (sizes, intercepts, weights) in shared.value.items():
            own = np.flatnonzero(place[:, s] == TEST)
            row.append(np.repeat(own, len(sizes)))
            split.append(np.full(len(own) * len(sizes), s))
            size.append(np.tile(sizes, len(own)))
            y.append((values[own] @ weights + intercepts).ravel())
        row, split, size, y = map(np.concatenate, (row, split, size, y))
        order = np.argsort(row, kind="stable")
        found = pa.StructArray.from_arrays([pa.array(split[order], pa.int32()), pa.array(size[order], pa.int32()), pa.array(y[order])], ["split", "size", "y_pred"])
        ends = np.searchsorted(row[order], np.arange(len(place) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    test = rows.where(F.array_contains("places", TEST))
    if not solved:
        return test.select(F.lit(0).alias("split"), F.lit(0).alias("size"), *keep, F.lit(0.0).alias("y_pred")).limit(0)
    udf = F.arrow_udf(predict, "array<struct<split:int,size:int,y_pred:double>>")
    return test.select(*keep, F.explode(udf("places", "features")).alias("_p")).select("_p.split", "_p.size", *[F.col(c) for c in test.select(*keep).columns], "_p.y_pred")
