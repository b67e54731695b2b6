"""Encoding with a sentencepiece BPE model by a table of last tokens, in time that grows with the text's length.

The merges of BPE leave one way to cut a text, and also one way to cut each of its prefixes. A cut is the one
that the merges make if and only if each two neighbouring tokens stay apart when merged on their own. So one pass
over a text stores the last token of every prefix: an automaton gives all tokens that end there, and only one of
them stays apart from the last token of the prefix before it. The ids follow from the end of the text backwards.

Most stretches of a text recur, so their ids are remembered. The memory is emptied when it is full, which changes
the speed only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as pb

from learnscale.llm.text import bound_arrow_batches, pieces

#: What the model writes for a space.
SPACE = "▁"
_REMEMBERED = 400_000
#: Longer stretches are encoded anew each time, so that the memory stays small.
_LONGEST_REMEMBERED = 64
#: Texts are cut into parts of about this many characters.
_PART = 1 << 18


class _Memory(dict):
    """Remembers a function's results by argument, up to a number of them."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) > _REMEMBERED:
            self.clear()
        self[key] = found = self._function(key)
        return found


class MergeOrder:
    """The pieces of a model with the time of their merge, and what each is merged from.

    Single characters exist from the start (time -1). Pieces with equal scores are merged from left to right.
    """

    def __init__(self, scores: dict[str, float]):
        times = {score: i for i, score in enumerate(sorted({s for p, s in scores.items() if len(p) > 1}, reverse=True))}
        self._time = {piece: times[s] for piece, s in scores.items() if len(piece) > 1}
        self._halves: dict[str, tuple[str, str]] = {}
        #: By (left, right): whether merging the characters of both gives just these two tokens.
        self.stay_apart = _Memory(lambda pair: pair[0] + pair[1] not in self._halves and not self._met(*pair))
        for piece in sorted(self._time, key=lambda p: (self._time[p], len(p))):
            halves = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
            known = [h for h in halves if all(len(x) == 1 or x in self._halves for x in h) and not self._met(*h)]
            if known:  # a piece without halves is never reached by merges
                self._halves[piece] = known[0]

    @property
    def reached(self) -> list[str]:
        """The pieces of two or more characters that merges can make."""
        return list(self._halves)

    def _met(self, left: str, right: str) -> bool:
        """Whether the border between two neighbours was merged over while they were made.

        Follows both back in time. What was made last is undone first; at equal times the right one, as merges run
        from left to right.
        """
        time = self._time
        while len(left) > 1 or len(right) > 1:
            born_left, born_right = time.get(left, -1), time.get(right, -1)
            if born_left > born_right:
                left = self._halves[left][1]
                if time.get(left + right, born_left) < born_left:
                    return True
            else:
                right = self._halves[right][0]
                if time.get(left + right, born_right + 1) <= born_right:
                    return True
        return False


class PrefixBpe:
    """Encoder and decoder of one sentencepiece BPE model with byte fallback and without normalisation."""

    def __init__(self, model: bytes):
        proto = pb.ModelProto.FromString(model)
        kinds = pb.ModelProto.SentencePiece
        own, rules = proto.trainer_spec, proto.normalizer_spec
        if (own.model_type != pb.TrainerSpec.BPE or not own.byte_fallback or own.treat_whitespace_as_suffix or rules.precompiled_charsmap
                or not rules.escape_whitespaces or not rules.add_dummy_prefix or rules.remove_extra_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError("only BPE models with byte fallback, a leading space and no normalisation are supported")
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        known = {p: np.uint32(i).tobytes() for p, i in ids.items()}
        byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self._order = MergeOrder({p: proto.pieces[i].score for p, i in ids.items()})
        self._ids = _Memory(lambda t: known[t] if t in known else np.array(byte_ids, dtype="<u4")[list(t.encode())].tobytes())
        self._tokens = ahocorasick.Automaton()
        for piece in self._order.reached:
            self._tokens.add_word(piece, piece)
        self._tokens.make_automaton()
        joined = {c for p in self._order.reached for c in p} - {SPACE}
        inside = "".join(map(re.escape, sorted(joined)))
        if any(SPACE in p.lstrip(SPACE) for p in self._order.reached) or not inside:
            self._stretch = re.compile(r"[\s\S]+")
        else:  # no token reaches over the beginning of a run of spaces, or over a character that is only a token of its own
            self._stretch = re.compile(f"{SPACE}*[{inside}]+|{SPACE}+|[^{inside}{SPACE}]")
        self._cuts = re.compile(f"(?<!{SPACE}){SPACE}") if self._stretch.pattern != r"[\s\S]+" else None
        self._known: dict[str, bytes] = {}
        raw = [b""] * len(proto.pieces)
        for piece, i in ids.items():
            raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(byte_ids):
            raw[i] = bytes([value])
        self._bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self._size = np.array([len(r) for r in raw], dtype=np.int64)
        self._start = np.cumsum(self._size) - self._size

    def tokens(self, text: str) -> list[str]:
        """The tokens of one stretch, spaces written as the model writes them."""
        last = list(text)  # by the end of the prefix; a single character where no longer token ends
        apart, done = self._order.stay_apart, -1
        for end, token in self._tokens.iter(text):
            if end != done:
                before = end - len(token)
                if before < 0 or apart[last[before], token]:
                    last[end], done = token, end
        out, end = [], len(text) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _encode_stretch(self, stretch: str) -> bytes:
        return b"".join(map(self._ids.__getitem__, self.tokens(stretch)))

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = self._cuts and self._cuts.search(text, start + _PART)
            stop = cut.start() if cut else len(text)
            yield text[start:stop]
            start = stop

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; none for an empty one."""
        out = []
        for part in self._parts(SPACE + text.replace(" ", SPACE) if text else ""):
            stretches = self._stretch.findall(part)
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            new = {s: self._encode_stretch(s) for s in set(stretches).difference(self._known)}
            self._known.update((s, ids) for s, ids in new.items() if len(s) <= _LONGEST_REMEMBERED)
            if len(new) and max(map(len, new)) > _LONGEST_REMEMBERED:
                out.extend(new[s] if s in new else self._known[s] for s in stretches)
            else:
                out.append(b"".join(map(self._known.__getitem__, stretches)))
        return np.frombuffer(b"".join(out), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of all ids, in UTF-8, without the space that encoding put before it."""
        size = self._size[ids]
        ends = np.cumsum(size)
        at = np.repeat(self._start[ids] - ends + size, size)
        return self._bytes[at + np.arange(len(at))].tobytes().removeprefix(b" ")


#: The coder that this Python process used last.
_CODERS: dict[str, PrefixBpe] = {}


def _coder(key: str, model: Callable[[], bytes]) -> PrefixBpe:
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = PrefixBpe(model())
    return _CODERS[key]


def round_trip(df: DataFrame, model: bytes, text: str = "text") -> Column:
    """A column struct(ids, decoded): the ids of the whole text, and the text that these ids decode to.

    An empty or null text has no ids and decodes to an empty text. Rows are treated one by one, so repeated rows
    give equal results, and an empty table gives none.
    """
    bound_arrow_batches(df.sparkSession)
    shared, key = df.sparkSession.sparkContext.broadcast(model), hashlib.md5(model).hexdigest()

    def there_and_back(texts: pa.Array) -> pa.Array:
        coder = _coder(key, lambda: shared.value)
        ids = [coder.encode((t or b"").decode("utf-8", "replace")) for part in pieces(texts) for t in part]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, flat), pa.array([coder.decode(i) for i in ids], pa.binary())], ["ids", "decoded"])

    return F.arrow_udf(there_and_back, "struct<ids:array<int>,decoded:binary>").asNondeterministic()(F.col(text))
