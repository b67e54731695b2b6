"""Byte-level BPE with a sentencepiece model built from a table of ranks.

A rank file lists tokens as bytes with their merge rank. Written as a sentencepiece model, each token
is a piece whose bytes are mapped to one printable character each, scored by its negative rank, without
normalisation. Sentencepiece then merges the same pairs in the same order as the ranks ask for.

Texts are split by a pattern first, and each match is encoded on its own. Most matches recur, so the ids
of each stretch up to the next space are remembered; the memory is emptied when it is full, which
changes the speed only.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import re
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import sentencepiece as spm
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as pb

from learnscale.llm.text import bound_arrow_batches, pieces

#: Contractions, then words, numbers and signs with the space before them, then white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space between two white-space characters: here the text can't be cut at each space.
_SPACE_RUN = re.compile(r" (?<=\s )(?=\s|\Z)")
_REMEMBERED = 500_000
#: Byte b is written as the character this much further, a letter.
_FIRST_CHAR = 0x100
_APART = "\n"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens and ranks of a rank file: a line for each, the token in base64."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model; piece i is the token with the i-th smallest rank."""
    model = pb.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        model.pieces.add(piece="".join(chr(_FIRST_CHAR + b) for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


#: The coder that this Python process used last.
_CODERS: dict[str, "ByteBpe"] = {}


class StretchEncoder:
    """Encodes texts stretch by stretch, for encoders that never join what a space and a word begin.

    ``encode`` turns a list of strings into the ids of each, as bytes. A stretch begins at a space next to
    something else than white space; such a space always begins a match of SPLIT.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, as bytes."""
        gc.disable()  # millions of small objects without cycles, which the collector would visit again and again
        try:
            return self._encode_texts(texts)
        finally:
            gc.enable()

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        cut = ["" if _SPACE_RUN.search(t) else t for t in texts]
        firsts, rests = zip(*((first, rest) for first, *rest in (t.split(" ") for t in cut))) if texts else ((), ())
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new = list(set().union(*rests).difference(self._known))
        self._known.update(zip(new, self._encode([" " + r for r in new])))
        starts = self._encode([f if c else t for f, c, t in zip(firsts, cut, texts)])
        get = self._known.__getitem__
        return [start + b"".join(map(get, rest)) for start, rest in zip(starts, rests)]


class ByteBpe:
    """Encoder and decoder of one rank table."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self._split = regex.compile(split)
        self._by_piece = np.array(sorted(ranks.values()), dtype=np.uint32)
        self._model = spm.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self._stretches = StretchEncoder(self._encode_each)
        tokens = sorted(ranks.items(), key=lambda x: x[1])
        self._bytes = np.frombuffer(b"".join(t for t, _ in tokens), dtype=np.uint8)
        size = np.zeros(int(self._by_piece[-1]) + 1 if tokens else 1, dtype=np.int64)
        size[self._by_piece] = [len(t) for t, _ in tokens]
        self._size, self._start = size, np.cumsum(size) - size

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, match by match. One call encodes all new matches, held apart by a sign
        that no piece holds."""
        matches = [self._split.findall(t) for t in texts]
        new = list(set().union(*matches))
        raw = [m.encode() for m in new]
        ids = {m: self.ranks[r].to_bytes(4, "little") for m, r in zip(new, raw) if r in self.ranks}
        new, raw = [m for m in new if m not in ids], [r for r in raw if r not in self.ranks]
        if new:
            chars = (np.frombuffer(b"".join(raw), dtype=np.uint8).astype("<u2") + _FIRST_CHAR).tobytes().decode("utf-16-le")
            ends = list(accumulate(map(len, raw)))
            found = np.array(self._model.encode(_APART.join(chars[a:b] for a, b in zip([0, *ends], ends))))
            gaps = np.flatnonzero(found == len(self._by_piece))
            flat = self._by_piece[np.minimum(found, len(self._by_piece) - 1)].astype("<u4").tobytes()
            ids |= {m: flat[4 * a:4 * b] for m, a, b in zip(new, [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(found)])}
        return [b"".join(map(ids.__getitem__, own)) for own in matches]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        return [np.frombuffer(ids, dtype="<u4") for ids in self._stretches(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids, one after the other."""
        size = self._size[ids]
        ends = np.cumsum(size)
        at = np.repeat(self._start[ids] - ends + size, size)
        return self._bytes[at + np.arange(len(at))].tobytes()


def _coders(spark: SparkSession, ranks: dict[bytes, int], split: str) -> Callable[[], ByteBpe]:
    """What gives each Python worker its coder, built once from the broadcast vocabulary."""
    bound_arrow_batches(spark)
    shared, key = spark.sparkContext.broadcast((ranks, split)), hashlib.md5(repr((ranks, split)).encode()).hexdigest()

    def coder() -> ByteBpe:
        if key not in _CODERS:
            _CODERS.clear()
            _CODERS[key] = ByteBpe(*shared.value)
        return _CODERS[key]

    return coder


def _encode(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    ids = [x for part in pieces(texts) for x in bpe.encode([(t or b"").decode("utf-8", "replace") for t in part])]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32))


def _decode(bpe: ByteBpe, ids: pa.ListArray) -> pa.Array:
    flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array([bpe.decode(flat[a:b]) if ok else b"" for a, b, ok in zip(ends, ends[1:], ids.is_valid().to_pylist())], pa.binary())


def encoded(df: DataFrame, ranks: dict[bytes, int], text: str = "text", split: str = SPLIT) -> Column:
    """A column array<int> with the ids of the whole text; empty for an empty or null text."""
    coder = _coders(df.sparkSession, ranks, split)
    return F.arrow_udf(lambda texts: _encode(coder(), texts), "array<int>").asNondeterministic()(F.col(text))


def decoded(df: DataFrame, ranks: dict[bytes, int], ids: str) -> Column:
    """A column binary with the bytes that an array of ids stands for; empty for null."""
    coder = _coders(df.sparkSession, ranks, SPLIT)
    return F.arrow_udf(lambda ids: _decode(coder(), ids), "binary").asNondeterministic()(F.col(ids))


def round_trip(df: DataFrame, ranks: dict[bytes, int], text: str = "text", split: str = SPLIT) -> Column:
    """A column struct(ids, raw): the ids of the whole text, and the bytes that these ids decode to.

    Both come from one Python worker, so each task holds one coder instead of two.
    """
    coder = _coders(df.sparkSession, ranks, split)

    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = _encode(coder(), texts)
        return pa.StructArray.from_arrays([ids, _decode(coder(), ids)], ["ids", "raw"])

    return F.arrow_udf(there_and_back, "struct<ids:array<int>,raw:binary>").asNondeterministic()(F.col(text))
