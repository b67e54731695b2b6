"""Incremental collection of run scores with Structured Streaming.

Score rows arrive as files while a campaign runs. A streaming query reads them with a file source. Each micro-batch keeps, per
score cell, its row with the largest (written_at, score) and writes them to ``batch=<id>`` under the table folder. The query has
no state but its source offsets, so it doesn't grow with the campaign, and a stopped query resumes where it stopped.

The merge rule (latest write, then larger score) is associative, commutative and idempotent. A reader gets the collected table
by reducing the change folders with the same rule, and neither batch boundaries, arrival order, late rows nor re-delivered files
change it. After every eighth batch the last eight folders are merged into one, after every 64th the last eight of those, and
so on. A reader thus opens at most seven folders of each level, and a row is rewritten once a level.
``compact_collected`` folds everything into a snapshot partitioned by dataset and model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnscale.functions.columns import nan_to_null
from learnscale.operators.scores import CELL, collect_run_scores
from learnscale.sources.tables import SCHEMAS, path_status, read_partitioned, write_table

#: So many folders of one level are merged into one of the next.
FAN_IN = 8
_PARTITIONS = ["dataset", "model"]


def latest_per_cell(rows: DataFrame) -> DataFrame:
    """Per score cell the row with the largest (written_at, score); NaN scores count as null."""
    g = (rows.select(*CELL, nan_to_null("score").alias("score"), "written_at")
         .groupBy(*CELL).agg(F.max(F.struct("written_at", "score")).alias("_k")))
    return g.select(*CELL, F.col("_k.score").alias("score"), F.col("_k.written_at").alias("written_at"))


def start_collection(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming collection of score files under ``source_path`` into ``table_path``."""
    reader = spark.readStream.schema(SCHEMAS["run_scores"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = path_status(spark, source_path)
    if source and source.isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)

    def write_changes(changes: DataFrame, batch_id: int) -> None:
        latest_per_cell(changes).write.mode("overwrite").parquet(_folder(table_path, 0, batch_id))
        level, span = 1, FAN_IN
        while (batch_id + 1) % span == 0:
            parts = [_folder(table_path, level - 1, last) for last in range(batch_id - span + span // FAN_IN, batch_id + 1, span // FAN_IN)]
            rows = changes.sparkSession.read.parquet(*[f for f in parts if path_status(changes.sparkSession, f)])
            latest_per_cell(rows).write.mode("overwrite").parquet(_folder(table_path, level, batch_id))
            level, span = level + 1, span * FAN_IN

    writer = (reader.load(source_path).writeStream.foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _folder(table_path: str, level: int, last: int) -> str:
    """The changes of the FAN_IN^level batches up to ``last``. Spark's readers skip merged ones in the table's folder."""
    return os.path.join(table_path, *([f"_merged_{level}"] if level else []), f"batch={last}")


def change_folders(spark: SparkSession, table_path: str, start: int = 0) -> list[str]:
    """The fewest folders that hold all changes from batch ``start`` on; none before the first batch."""
    if not path_status(spark, table_path):
        return []
    stop, found = spark.read.parquet(table_path).agg(F.max("batch")).first()[0] + 1, []
    while start < stop:
        level = 0
        while start % FAN_IN ** (level + 1) == 0 and start + FAN_IN ** (level + 1) <= stop:
            level += 1
        while level and not path_status(spark, os.path.join(_folder(table_path, level, start + FAN_IN ** level - 1), "_SUCCESS")):
            level -= 1
        start += FAN_IN ** level
        found.append(_folder(table_path, level, start - 1))
    return [f for f in found if path_status(spark, f)]


_ROWS = SCHEMAS["run_scores"]
_SNAPSHOT = T.StructType([*[_ROWS[c] for c in [*CELL, "score", "written_at"]], T.StructField("through_batch", T.LongType())])


def compact_collected(spark: SparkSession, table_path: str, snapshot_path: str) -> DataFrame:
    """Reduce every change folder into a snapshot partitioned by dataset and model.

    The snapshot records the last batch it includes, so ``read_collected`` only has to add the changes written after it.
    Nothing is deleted; the rule is idempotent, so a snapshot that overlaps later changes is still exact.
    """
    folders = change_folders(spark, table_path)
    if not folders:
        return read_collected(spark, table_path)
    through = int(folders[-1].rsplit("=", 1)[1])
    snap = collect_run_scores(spark.read.parquet(*folders).select(*CELL, "score", "written_at"))
    write_table(snap.select(*CELL, "score", "written_at", F.lit(through).cast("long").alias("through_batch")), snapshot_path, partition_by=_PARTITIONS)
    return read_collected(spark, table_path, snapshot_path)


def read_collected(spark: SparkSession, table_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The collected table: a snapshot (if given) and the changes after it, reduced with the latest-write rule."""
    rows, start = spark.createDataFrame([], _ROWS).select(*CELL, "score", "written_at"), 0
    if snapshot_path is not None:
        snap = read_partitioned(spark, snapshot_path, _SNAPSHOT, _PARTITIONS)
        through = snap.agg(F.max("through_batch")).first()[0]
        start = 0 if through is None else through + 1
        rows = snap.drop("through_batch")
    folders = change_folders(spark, table_path, start)
    if folders:
        rows = rows.unionByName(spark.read.parquet(*folders).select(*CELL, "score", "written_at"))
    return collect_run_scores(rows)


def collect_incrementally(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every score file available now and return the collected table."""
    q = start_collection(spark, source_path, table_path, checkpoint_path, max_files_per_trigger)
    q.awaitTermination()
    return read_collected(spark, table_path)
