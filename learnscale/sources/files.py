"""Readers and writers for file trees written by learning-curve campaigns.

Runs write small text files: tab-separated inputs with several missing-value
tokens, split id files with one id per line in rank order, per-run or
per-size score files under run directories, ``key: value`` argument files and
per-epoch logs. These readers turn a whole tree into one table in one scan.
Run identity comes from the file path (``_metadata.file_path``), not from a
driver-side loop over files.

File order matters for split ids. The text source reads each file split in
order within one task, so the position of a line is recovered from the file,
the split's start offset and the row's position within its task. A small
table of per-split counts gives every split its offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnscale.operators.ranking import sorted_rank
from learnscale.session import cut_lineage

NA_TOKENS = ("na", "-", "")
SPLIT_FILE = r"1fold_s(\d+)_(tr|vl|te)_id\.csv$"


def read_delimited(spark: SparkSession, path: str, columns: Mapping[str, str], sep: str = "\t",
                   na_values: Sequence[str] = NA_TOKENS, header: bool = True,
                   names: Sequence[str] | None = None, rename: Mapping[str, str] | None = None,
                   drop: Sequence[str] = ()) -> DataFrame:
    """Read delimited text as strings, null out every missing-value token, then cast.

    ``columns`` maps column names to Spark SQL types; a value that does not
    parse becomes null (``try_cast``). ``names`` gives the column names of a
    file without a header. ``rename`` renames key columns after the read;
    ``drop`` removes columns.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    if names is not None:
        reader = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).option("header", False)
    raw = reader.csv(path)
    tokens = [t.lower() for t in na_values]

    def clean(c: str):
        v = F.col(f"`{c}`")
        missing = v.isNull() | F.lower(F.trim(v)).isin(tokens)
        typed = F.when(~missing, v).try_cast(columns.get(c, "string")) if columns.get(c, "string") != "string" \
            else F.when(~missing, v)
        return typed.alias((rename or {}).get(c, c))
    return raw.select(*[clean(c) for c in raw.columns if c not in set(drop)])


def file_order(lines: DataFrame, name: str = "line_no") -> DataFrame:
    """Add the 0-based position of every text line within its file.

    ``lines`` must come straight from ``spark.read.text`` and carry
    ``_file`` (``_metadata.file_path``) and ``_start``
    (``_metadata.file_block_start``). The result is checkpointed before the
    positions are derived, so they come from one read.
    """
    t = cut_lineage(lines.withColumn("_mid", F.monotonically_increasing_id()))
    blocks = t.groupBy("_file", "_start").agg(F.min("_mid").alias("_m0"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offs = blocks.select("_file", "_start", "_m0", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = t.join(offs, ["_file", "_start"])
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long")).drop("_mid", "_m0", "_off")


def _text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    t = reader.text(path)
    return t.select("value", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_start"))


def write_split_files(splits: DataFrame, out_dir: str, id_col: str = "id") -> None:
    """Write one folder per (split, set) holding its ids one per line in rank order.

    Rows are range-partitioned on (split, set, rank), so a large set is
    written by several tasks as consecutive part files, and part-file order
    follows rank order.
    """
    s = splits.select("split", "set", "rank", F.col(id_col).cast("string").alias("_id"))
    s = s.repartitionByRange("split", "set", "rank").sortWithinPartitions("split", "set", "rank")
    s.select("split", "set", F.col("_id").alias("value")).write.mode("overwrite").partitionBy("split", "set").text(out_dir)


def read_split_files(spark: SparkSession, path: str, header: bool = False,
                     id_type: str = "string") -> DataFrame:
    """(split, set, id, rank) from split id files, rank following the order of ids in the files.

    Two layouts are read: folders ``split=<i>/set=<name>/`` written by
    ``write_split_files``, and flat files named ``1fold_s<i>_<set>_id.csv``.
    Blank lines are skipped. With ``header`` the first line of every file is
    taken as a header and dropped (files written without one would lose an id
    that way, so the default keeps every line).
    """
    t = file_order(_text_lines(spark, path))
    name = F.regexp_extract("_file", SPLIT_FILE, 0)
    split = F.when(name != "", F.regexp_extract("_file", SPLIT_FILE, 1)).otherwise(
        F.regexp_extract("_file", r"/split=(\d+)/", 1)).cast("int")
    set_ = F.when(name != "", F.regexp_extract("_file", SPLIT_FILE, 2)).otherwise(
        F.regexp_extract("_file", r"/set=([^/]+)/", 1))
    part = F.regexp_extract("_file", r"([^/]+)$", 1)
    t = t.select(split.alias("split"), set_.alias("set"), part.alias("_part"), "line_no", F.regexp_replace("value", r"\r$", "").alias("_v"))
    if header:
        t = t.filter(F.col("line_no") > 0)
    t = t.filter(F.trim("_v") != "")
    g = sorted_rank(t, ["split", "set", "_part", "line_no"], name="_g")
    first = g.groupBy("split", "set").agg(F.min("_g").alias("_g0"))
    out = g.join(first, ["split", "set"])
    return out.select("split", "set", F.col("_v").try_cast(id_type).alias("id"),
                      (F.col("_g") - F.col("_g0") + 1).cast("long").alias("rank"))


SCORE_COLUMNS = {"tr_size": "bigint", "set": "string", "metric": "string", "score": "double"}


def collect_score_files(spark: SparkSession, root: str, file_name: str = "lc_scores.csv",
                        run_pattern: str = r"/([^/]+)/[^/]+$") -> DataFrame:
    """Union every score file named ``file_name`` under ``root``; ``split`` is the run folder name.

    Run folders without the file are simply absent. For per-size files
    (``split<i>_sz<m>/scores.csv``) pass a ``run_pattern`` that picks the run
    out of the path. NaN scores become null.
    """
    raw = (spark.read.option("header", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", file_name).csv(root))
    cols = [F.col(c).try_cast(t).alias(c) for c, t in SCORE_COLUMNS.items()]
    split = F.regexp_extract(F.col("_metadata.file_path"), run_pattern, 1)
    t = raw.select(*cols, split.alias("split"))
    return t.withColumn("score", F.when(~F.isnan("score"), F.col("score")))


TRIAL_PATH = r"/([^/]+)/cnt(\d+)_split(\d+)_trial(\d+)/[^/]+$"


def collect_trial_score_files(spark: SparkSession, root: str, file_name: str = "scores.csv") -> DataFrame:
    """Scores under ``<exp>/cnt<c>_split<s>_trial<t>/`` folders with exp, cnt, split and trial from the path."""
    raw = (spark.read.option("header", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", file_name).csv(root))
    path = F.col("_metadata.file_path")
    cols = [F.col(c).try_cast(t).alias(c) for c, t in SCORE_COLUMNS.items()]
    return raw.select(*cols, F.regexp_extract(path, TRIAL_PATH, 1).alias("exp"),
                      *[F.regexp_extract(path, TRIAL_PATH, i).cast("int").alias(n)
                        for i, n in ((2, "cnt"), (3, "split"), (4, "trial"))])


def read_param_files(spark: SparkSession, root: str, file_name: str = "*.txt",
                     run_pattern: str = r"/([^/]+)/tr_sz_\d+/", size_pattern: str = r"tr_sz_(\d+)") -> DataFrame:
    """Argument files as (run_id, tr_size, line_no, line) rows, ready for ``tuning.parse_trial_params``.

    The run is the folder above ``tr_sz_<N>``, the size is N, and line_no the
    0-based line position within the file.
    """
    t = file_order(_text_lines(spark, root, file_name))
    return t.select(F.regexp_extract("_file", run_pattern, 1).alias("run_id"),
                    F.regexp_extract("_file", size_pattern, 1).cast("long").alias("tr_size"),
                    F.col("line_no").cast("int"), F.col("value").alias("line"))


LOG_COLUMNS = {"epoch": "int", "loss": "double", "val_loss": "double", "mean_absolute_error": "double",
               "val_mean_absolute_error": "double", "lr": "double"}


def read_epoch_log_files(spark: SparkSession, root: str, file_name: str = "*.log",
                         run_pattern: str = r"/([^/]+)/tr_sz_\d+/", size_pattern: str = r"tr_sz_(\d+)") -> DataFrame:
    """Per-epoch CSV logs as (run_id, tr_size, epoch, metrics...) rows, ready for ``tuning.epoch_log_pairs``."""
    raw = (spark.read.option("header", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", file_name).csv(root))
    path = F.col("_metadata.file_path")
    cols = [F.col(c).try_cast(t).alias(c) if c in raw.columns else F.lit(None).cast(t).alias(c)
            for c, t in LOG_COLUMNS.items()]
    return raw.select(F.regexp_extract(path, run_pattern, 1).alias("run_id"),
                      F.regexp_extract(path, size_pattern, 1).cast("long").alias("tr_size"), *cols)


def split_file_name(split: int, set_: str) -> str:
    """The flat split id file name for a split number and set."""
    return f"1fold_s{split}_{set_}_id.csv"
