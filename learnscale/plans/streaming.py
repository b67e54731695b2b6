"""Streaming jobs over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from learnscale.session import ensure_checkpoint_dir
from learnscale.sources.tables import table_path
from learnscale.streaming.upsert import collect_incrementally


def collect_scores_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the run-score files into the collected score table and return it.

    The table and its progress lie in a folder named after the source, so a later call goes on where this one ended.
    """
    source = table_path(data_dir, "run_scores")
    name = hashlib.md5(source.encode()).hexdigest()
    root = out_dir or os.path.join(ensure_checkpoint_dir(spark), "tables", "score_stream", name)
    return collect_incrementally(spark, source, f"{root}/table", f"{root}/checkpoint")
