"""Token ids of a corpus in binary files, with Elias-Fano coded document boundaries.

A shard is two files. ``.ids`` holds the ids of its documents one after the other, as little-endian
unsigned integers of 2 or 4 bytes, ready to be memory-mapped. ``.idx`` holds a header and two ascending
sequences in Elias-Fano code, which takes about 2 + log2(largest / count) bits a number and needs no table
of 64-bit offsets: where each document ends, and the document numbers. Shards follow each other in ascending document order.
A manifest in Parquet names the files of finished tasks with their counts; files that a lost task left behind are in no
manifest and are never read.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnscale.llm.bpe import StretchEncoder
from learnscale.llm.text import bound_arrow_batches, pieces

#: Mark, bytes an id, documents without a number, least number, bytes of the first sequence.
_HEADER = struct.Struct("<4sBQqQ")
_MARK = b"EFD1"
_SEQUENCE = struct.Struct("<QBQ")  # count, low bits, bytes of the low part
_SAMPLE = 512
_READ_IDS = 4 << 20
_JOINED = 64
#: The encoder that this Python process used last.
_ENCODERS: dict[str, "TokenizerFile"] = {}


class EliasFano:
    """An ascending sequence of non-negative integers: the low bits of each packed, the high bits in unary.

    Bit ``high[i] + i`` of the upper part is set for number i. ``select`` starts at the nearest of the
    sampled set bits, so a lookup reads a short stretch of the upper part whatever the length.
    """

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray):
        self.count, self._width, self._low, self._high = count, width, low, high
        ones = np.cumsum(np.bitwise_count(high), dtype=np.uint32)
        #: Of every _SAMPLE-th number: the byte that holds its bit, and the set bits before that byte.
        self._byte = np.searchsorted(ones, np.arange(0, count, _SAMPLE), "right").astype(np.uint32)
        self._before = np.where(self._byte > 0, ones[np.maximum(self._byte, 1) - 1], 0).astype(np.uint32)

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, dtype=np.uint64)
        n = len(numbers)
        width = max(0, (int(numbers[-1]) // n).bit_length() - 1) if n else 0
        bits = (numbers[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
        at = (numbers >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, dtype=np.uint8)
        high[at] = 1
        return cls(n, width, np.packbits(bits.ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        return _SEQUENCE.pack(self.count, self._width, len(self._low)) + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        count, width, size = _SEQUENCE.unpack_from(raw)
        body = np.frombuffer(raw, dtype=np.uint8, offset=_SEQUENCE.size)
        return cls(count, width, body[:size], body[size:])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Numbers ``start`` to ``stop`` (without it), as 64-bit integers."""
        start, stop = max(0, start), min(stop, self.count)
        if start >= stop:
            return np.zeros(0, dtype=np.int64)
        k, last = start // _SAMPLE, (stop - 1) // _SAMPLE + 1
        first = int(self._byte[k])
        end = int(self._byte[last]) + 1 if last < len(self._byte) else len(self._high)
        ones = np.flatnonzero(np.unpackbits(self._high[first:end], bitorder="little"))
        skip = start - int(self._before[k])
        high = ones[skip:skip + stop - start] + 8 * first - np.arange(start, stop)
        if not self._width:
            return high
        a, b = start * self._width, stop * self._width
        bits = np.unpackbits(self._low[a // 8:(b + 7) // 8], bitorder="little")[a % 8:a % 8 + b - a]
        low = bits.reshape(-1, self._width).astype(np.int64) << np.arange(self._width)
        return (high << self._width) + low.sum(axis=1)


class TokenizerFile:
    """Encodes whole texts with a tokenizers file; strings of special tokens count as ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core; threads would add memory
        self._tokenizer = t = Tokenizer.from_str(definition)
        t.encode_special_tokens = True
        self.size = t.get_vocab_size()
        split = str(t.pre_tokenizer)
        #: Byte-level files split as bpe.SPLIT does and keep every byte, so texts can go stretch by stretch.
        self._by_stretch = (split.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in split
                            and t.normalizer is None)
        if self._by_stretch:
            names = t.get_vocab()
            self._bytes = np.zeros(max(names.values()) + 1, dtype=np.int64)
            self._bytes[list(names.values())] = [len(name) for name in names]  # one character stands for a byte
            self._stretches = StretchEncoder(self._encode_each)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Texts that begin with a space and a sign and end with a sign go many at a time,
        as no token reaches over from one to the next; token lengths then tell them apart."""
        out: list[bytes] = [b""] * len(texts)
        plain = [i for i, t in enumerate(texts) if t[:1] == " " and not t[1:2].isspace() and not t[-1].isspace()]
        rest = [i for i in set(range(len(texts))).difference(plain) if texts[i]]
        for i, x in zip(rest, self._tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(x.ids, dtype="<u4").tobytes()
        groups = [plain[k:k + _JOINED] for k in range(0, len(plain), _JOINED)]
        done = self._tokenizer.encode_batch_fast(["".join(texts[i] for i in g) for g in groups], add_special_tokens=False)
        for group, x in zip(groups, done):
            ids = np.array(x.ids, dtype="<u4")
            ends = np.cumsum([len(texts[i].encode()) for i in group])
            cuts = [0, *(4 * np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 4).tolist()]
            flat = ids.tobytes()
            for i, a, b in zip(group, cuts, cuts[1:]):
                out[i] = flat[a:b]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self._by_stretch:
            return [np.frombuffer(x, dtype="<u4") for x in self._stretches(texts)]
        return [np.array(x.ids, dtype="<u4") for x in self._tokenizer.encode_batch(texts, add_special_tokens=False)]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


class _ShardWriter:
    """Writes the documents of one task, in the order in which they come."""

    def __init__(self, folder: str, width: int):
        self.name = uuid.uuid4().hex
        self._fs, self._folder = _open(folder)
        self._width, self._sizes, self._docs = width, [], []
        self._out = self._fs.open_output_stream(f"{self._folder}/{self.name}.ids")

    def add(self, docs: list[int | None], ids: list[np.ndarray]) -> None:
        self._docs += docs
        self._sizes += map(len, ids)
        self._out.write(np.concatenate(ids).astype(f"<u{self._width}").tobytes())

    def close(self) -> dict:
        self._out.close()
        known = [d for d in self._docs if d is not None]
        least = known[0] if known else 0
        ends = EliasFano.of(np.cumsum(self._sizes, dtype=np.uint64)).to_bytes()
        docs = EliasFano.of(np.array([d - least for d in known], dtype=np.uint64)).to_bytes()
        with self._fs.open_output_stream(f"{self._folder}/{self.name}.idx") as out:
            out.write(_HEADER.pack(_MARK, self._width, len(self._docs) - len(known), least, len(ends)) + ends + docs)
        return {"shard": self.name, "first_doc": known[0] if known else None, "n_docs": len(self._docs),
                "n_ids": int(sum(self._sizes))}


class Shard:
    """Random access to one shard: the ids of any documents, read by their byte range."""

    def __init__(self, folder: str, name: str):
        files, at = _open(folder)
        with files.open_input_stream(f"{at}/{name}.idx") as f:
            raw = f.read()
        mark, self.width, self._unnumbered, self._least, size = _HEADER.unpack_from(raw)
        if mark != _MARK:
            raise ValueError(f"{name}.idx is not an index of token ids")
        body = raw[_HEADER.size:]
        self.ends, self._docs = EliasFano.from_bytes(body[:size]), EliasFano.from_bytes(body[size:])
        self._ids = files.open_input_file(f"{at}/{name}.ids")

    def __len__(self) -> int:
        return self.ends.count

    def documents(self, start: int, stop: int) -> list[int | None]:
        """The numbers of documents ``start`` to ``stop``; those without a number come first."""
        k = self._unnumbered
        known = (self._docs.select(start - k, max(0, stop - k)) + self._least).tolist()
        return [None] * (min(stop, len(self)) - start - len(known)) + known

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at these places of the shard."""
        return np.frombuffer(self._ids.read_at((stop - start) * self.width, start * self.width), dtype=f"<u{self.width}")


def write_tokens(docs: DataFrame, folder: str, definition: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int | None = None) -> DataFrame:
    """Encode every whole text and write the shards of all documents in ascending order to ``folder``.

    ``definition`` is the content of a tokenizers file. ``end_id`` is added to each document; a null text
    has no other id. Documents without a number come first, equal numbers in the order of their texts.
    Returns the manifest: shard, first_doc, n_docs, n_ids.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    shared, key = spark.sparkContext.broadcast(definition), hashlib.md5(definition.encode()).hexdigest()
    end = np.array([] if end_id is None else [end_id], dtype="<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = TokenizerFile(shared.value)
        encoder, shard = _ENCODERS[key], None
        for batch in batches:
            numbers, start = batch.column(0).to_pylist(), 0
            for part in pieces(batch.column(1)):
                shard = shard or _ShardWriter(folder, 2 if max(encoder.size, end_id or 0) <= 1 << 16 else 4)
                ids = encoder.encode([(t or b"").decode("utf-8", "replace") for t in part])
                shard.add(numbers[start:start + len(part)], [np.concatenate([x, end]) for x in ids])
                start += len(part)
        if shard:
            yield pa.RecordBatch.from_pylist([shard.close()], schema=pa.schema(
                [("shard", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    files, at = _open(folder)
    files.create_dir(at, recursive=True)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    manifest = (rows.repartitionByRange("doc").sortWithinPartitions("doc", "text")
                .mapInArrow(write, "shard string, first_doc long, n_docs long, n_ids long"))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, summary: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Per document its start among all ids, its number of ids, and ``summary`` of its ids.

    Without a ``summary`` function, the column ``ids`` holds the ids themselves. The window that adds up the
    shards runs over the manifest only, which has one row a file.
    """
    before = Window.orderBy(F.asc_nulls_first("first_doc"), "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    kind = pa.list_(pa.int64()) if summary is None else pa.int64()
    schema = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()), ("ids", kind)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            shard, doc = Shard(folder, row["shard"]), 0
            while doc < len(shard):
                ends = np.r_[shard.ends.select(doc - 1, doc) if doc else 0, shard.ends.select(doc, doc + _SAMPLE)]
                n = max(1, int(np.searchsorted(ends[1:], ends[0] + _READ_IDS, "right")))
                ids = shard.ids(int(ends[0]), int(ends[n]))
                each = [ids[a:b] for a, b in zip(ends - ends[0], ends[1:n + 1] - ends[0])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.documents(doc, doc + n), pa.int64()), pa.array(ends[:n] + row["start"]),
                    pa.array(np.diff(ends[:n + 1])), pa.array([x if summary is None else summary(x) for x in each], kind)],
                    schema=schema)
                doc += n

    one_each = shards.select("shard", "start").repartition(max(1, shards.count()), "shard")
    return one_each.mapInArrow(read, f"doc long, start long, n_ids long, ids {'array<long>' if summary is None else 'long'}")


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
