"""Readers and writers for the library's tables.

Every input table is read with an explicit schema, so a file whose columns
drift fails at the scan instead of deep inside a job, and Parquet receives
the column list it needs for pruning and filter pushdown.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()
_FLOATS = T.ArrayType(T.FloatType())

MEASURES = ["auc", "auc1", "ec50", "ec50se", "r2fit", "einf", "ic50", "hs", "aac1", "dss1"]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "responses": _schema(("source", _S), ("cell", _S), ("drug", _S), ("study", _S),
                         *[(m, _D) for m in MEASURES]),
    "cell_features": _schema(("sample", _S), ("ge", _FLOATS)),
    "cell_types": _schema(("cell", _S), ("cancer_type", _S)),
    "drug_features": _schema(("drug", _S), ("name", _S), ("n_descriptors", _I), ("dd", _FLOATS)),
    "run_scores": _schema(("dataset", _S), ("model", _S), ("split", _S), ("tr_size", _L),
                          ("set", _S), ("metric", _S), ("score", _D), ("written_at", _TS)),
    "run_times": _schema(("dataset", _S), ("model", _S), ("split", _S), ("tr_size", _L),
                         ("hours", _D), ("finished_at", _TS)),
    "predictions": _schema(("dataset", _S), ("model", _S), ("split", _S), ("tr_size", _L),
                           ("source", _S), ("cell", _S), ("drug", _S),
                           ("y_true", _D), ("y_pred", _D), ("y_prob", _D)),
    "trial_scores": _schema(("run_id", _S), ("exp", _S), ("tr_size", _L), ("set", _S),
                            ("metric", _S), ("score", _D)),
    "trial_params": _schema(("run_id", _S), ("tr_size", _L), ("line_no", _I), ("line", _S)),
    "score_files": _schema(("path", _S), ("line_no", _I), ("line", _S)),
    "epoch_logs": _schema(("run_id", _S), ("tr_size", _L), ("epoch", _I), ("loss", _D),
                          ("val_loss", _D), ("mean_absolute_error", _D),
                          ("val_mean_absolute_error", _D), ("lr", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the library's tables from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, or None if there is none. Other errors are raised."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(at) if files.exists(at) else None


def read_path(spark: SparkSession, path: str, fmt: str | None = None,
              schema: T.StructType | None = None, **options) -> DataFrame:
    """Read Parquet or delimited text chosen by extension; unknown extensions read as CSV."""
    kind = fmt or os.path.splitext(path.rstrip("/"))[1].lstrip(".").lower()
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if kind == "parquet":
        return reader.parquet(path)
    sep = "\t" if kind in ("tsv", "txt") else options.pop("sep", ",")
    return reader.options(header=True, sep=sep, **options).csv(path)


#: Folder name of an empty text, which Spark would otherwise read back as null.
_EMPTY = "(empty)"


def _row_sums(schema: T.StructType) -> list[Column]:
    """The number of rows and sums of their hashes: the same for the same rows in any order."""
    def value(f: T.StructField) -> Column:
        return F.array_sort(F.map_entries(f"`{f.name}`")) if isinstance(f.dataType, T.MapType) else F.col(f"`{f.name}`")

    nulls = F.concat(*[F.when(F.col(f"`{n}`").isNull(), "1").otherwise("0") for n in schema.names])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *map(value, schema)).cast("decimal(20,0)")).alias(f"hashes_{seed}") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("n_rows"), *sums]


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """Read a table that ``write_table`` wrote in folders. Filters on the partition columns skip the other folders."""
    texts = {c: F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c) == _EMPTY, "") for c in partition_by if schema[c].dataType == _S}
    return spark.read.schema(schema).parquet(path).withColumns(texts).select(*schema.names)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                verify: bool = False, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the table read back from storage.

    With ``partition_by`` the rows are dealt to their folders first, so that each folder gets few files and a large one
    several. With ``verify`` the number of rows and a sum of their hashes are gathered while the table is written and
    compared with those of the table read back, so a changed, lost or repeated row is found and ``df`` runs once.
    """
    spark, schema, written = df.sparkSession, df.schema, Observation()
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if verify:
        df = df.observe(written, *_row_sums(schema))
    writer = df.write.mode(mode)
    if partition_by:
        texts = {c: F.when(F.col(c) == "", _EMPTY).otherwise(F.col(c)) for c in partition_by if schema[c].dataType == _S}
        writer = df.withColumns(texts).write.mode(mode).partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
        back = read_partitioned(spark, path, schema, partition_by or [])
    else:
        sep = "\t" if fmt == "tsv" else ","
        writer.options(header=True, sep=sep).csv(path)
        back = spark.read.schema(schema).options(header=True, sep=sep).csv(path).select(*schema.names)
    if verify and back.agg(*_row_sums(schema)).first().asDict() != written.get:
        raise AssertionError(f"table at {path} differs from what was written")
    return back
