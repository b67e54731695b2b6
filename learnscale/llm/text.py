"""Words of a text, and Arrow batches cut into pieces of bounded size.

A word is a longest run of digits, letters a-z (after lower-casing A-Z) and characters beyond ASCII.
UTF-8 writes every character beyond ASCII with bytes from 0x80 up, so words can be found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The same words in Spark SQL: what separates them.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BATCH_BYTES = 8 << 20
PIECE_BYTES = 512 << 10

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of one UTF-8 text, in order; none for null."""
    return text.translate(_LOWER).split() if text else []


def words_column(text: Column) -> Column:
    """The same words as an array column; an empty array for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, WORD_GAP), lambda w: w != "")


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[list[bytes | None]]:
    """The texts of an Arrow array as UTF-8, in lists of about ``limit`` bytes (a longer text stands alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    raw = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
    start = 0
    while start < len(raw):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield raw.slice(start, stop - start).to_pylist()
        start = stop


def bound_arrow_batches(spark: SparkSession) -> None:
    """Cut the batches sent to Python by size, so that many long texts don't meet in one batch."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = spark.conf.get(key).strip().lower().removesuffix("b")
    if not now.isdigit() or int(now) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))
