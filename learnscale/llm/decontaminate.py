"""Benchmark decontamination with suffix arrays over the training texts.

Each Arrow batch of training texts is a shard. Its texts become word numbers, and a suffix array sorts
the places where a benchmark passage could begin. A binary search finds the places of every benchmark
suffix, read up to the window that makes a match; matches on neighbouring words join into
the longest verbatim match. The benchmark reaches the workers in blocks of bounded size, and every block
is searched in all texts.

Places that are hit are marked without regard to items. An item then takes part once for each place, however often it
repeats the words there, and items follow one another in groups, so repeated words and passages that many
items share don't multiply in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscale.llm.text import bound_arrow_batches, pieces, words

WINDOW = 10
BLOCK_WORDS = 2_000_000
_MATCH = pa.struct([("item", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64())])
_HIT = pa.struct([("start", pa.int64()), ("n_words", pa.int64())])
_RESULT = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_HIT)), ("matches", pa.list_(_MATCH))])
#: Places of items that are looked at together; a single item may have more.
ROWS_AT_ONCE = 1 << 20


def _ranges(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` numbers from each start on, and which start each belongs to."""
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) + (start - np.cumsum(n) + n)[owner], owner


def _keys(ids: np.ndarray, starts: np.ndarray, size: int, length: np.ndarray | None = None) -> np.ndarray:
    """The ``size`` word numbers from each start on, as byte strings in the order of the numbers.

    With ``length``, the numbers beyond so many words are 0, which makes the least string that begins with them.
    """
    padded = np.r_[ids, np.zeros(size, dtype=ids.dtype)].astype(">u4")
    rows = np.lib.stride_tricks.sliding_window_view(padded, size)[starts]
    if length is not None:
        rows[np.arange(size) >= length[:, None]] = 0
    return np.ascontiguousarray(rows).view(f"S{4 * size}").ravel()


@dataclass
class BenchmarkBlock:
    """Benchmark items: their words, the windows to search for, and the items that hold each window."""

    names: list[str | None]
    vocabulary: dict[bytes, int]
    low: np.ndarray  #: the least byte string that begins with the window
    high: np.ndarray  #: the first one beyond
    length: np.ndarray  #: words of the window
    item: np.ndarray  #: item of each (window, item) link, ordered by window and item
    offset: np.ndarray  #: where in ``ids`` the window first stands in that item
    ids: np.ndarray  #: word numbers of all items, with 0 behind each item
    begins: np.ndarray  #: first word of each item in ``ids``
    first_link: np.ndarray  #: of each window
    shortest: np.ndarray  #: by word number: words of the shortest window that begins with it

    @classmethod
    def of(cls, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW) -> BenchmarkBlock:
        vocabulary: dict[bytes, int] = {}
        flat, start, length, item, begins = [], [], [], [], []
        for i, (_, own) in enumerate(items):
            begins.append(len(flat))
            size = min(window, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                start.append(len(flat) + k)
                length.append(size)
                item.append(i)
            flat += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in own] + [0]
        ids, start, length = np.array(flat, dtype=np.uint32), np.array(start, dtype=np.int64), np.array(length, dtype=np.int64)
        keys = _keys(ids, start, window, length)
        _, first, link = np.unique(keys, return_index=True, return_inverse=True)
        items_of = np.array(item, dtype=np.int64)
        order = np.argsort(link, kind="stable")  # and by item and place, as they were listed
        order = order[(np.diff(link[order], prepend=-1) != 0) | (np.diff(items_of[order], prepend=-1) != 0)]
        high = ids[start[first]][:, None] * np.ones(window, dtype=np.uint32)
        for k in range(1, window):
            high[:, k] = np.where(k < length[first], ids[np.minimum(start[first] + k, len(ids) - 1)], np.uint32(0xFFFFFFFF))
        shortest = np.full(len(vocabulary) + 1, 1 << 30, dtype=np.int64)
        np.minimum.at(shortest, ids[start], length)
        return cls([name for name, _ in items], vocabulary, keys[first],
                   np.ascontiguousarray(high.astype(">u4")).view(f"S{4 * window}").ravel(), length[first],
                   items_of[order], start[order], ids, np.array(begins, dtype=np.int64),
                   np.searchsorted(link[order], np.arange(len(first) + 1)), shortest)

    def search(self, texts: list[bytes | None], window: int = WINDOW) -> list[dict]:
        """For each text its number of words, the stretches hit by any item, and the longest match with each item."""
        each = [words(t) for t in texts]
        known = self.vocabulary
        ids = np.array([known.get(w, 0) for own in each for w in (*own, b"")], dtype=np.uint32)
        sizes = np.array([len(own) for own in each])
        out = [{"n_words": int(n), "hits": [], "matches": []} for n in sizes]
        begins = np.r_[0, np.cumsum(sizes + 1)]
        stops = np.flatnonzero(ids == 0)
        ahead = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(ids))  # known words from here on
        at = np.flatnonzero(ahead >= self.shortest[ids])
        if not len(at) or not len(self.low):
            return out
        keys = _keys(ids, at, window)
        order = np.argsort(keys, kind="stable")  # the suffix array
        at, keys = at[order], keys[order]
        lo, hi = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        found = np.flatnonzero(hi > lo)
        place, owner = _ranges(lo[found], (hi - lo)[found])
        edges = np.bincount(at[place], minlength=len(ids) + 1) - np.bincount(at[place] + self.length[found[owner]], minlength=len(ids) + 1)
        edges = np.diff(np.cumsum(edges) > 0, prepend=False).nonzero()[0].reshape(-1, 2)
        for doc, (start, end) in zip(np.searchsorted(begins, edges[:, 0], "right") - 1, edges):
            out[doc]["hits"].append({"start": int(start - begins[doc]), "n_words": int(end - start)})

        link, owner = _ranges(self.first_link[found], np.diff(self.first_link)[found])
        order = np.argsort(self.item[link], kind="stable")
        link, query = link[order], found[owner[order]]
        item, ends, start = self.item[link], np.cumsum((hi - lo)[query]), 0
        while start < len(link):
            stop = np.searchsorted(ends, (ends[start - 1] if start else 0) + ROWS_AT_ONCE, "right")
            stop = np.searchsorted(item, item[max(start, stop - 1)], "right")  # whole items
            place, owner = _ranges(lo[query[start:stop]], (hi - lo)[query[start:stop]])
            for doc, own, offset, place, n in self._longest(ids, begins, at[place], link[start:stop][owner], self.length[query[start:stop]][owner]):
                out[doc]["matches"].append({"item": self.names[own], "item_start": offset, "start": place, "n_words": n})
            start = stop
        return out

    def _longest(self, ids: np.ndarray, begins: np.ndarray, place: np.ndarray, link: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Of every text and item the longest match, the first of equals: text, item, place in the item and in the text, words."""
        item, offset = self.item[link], self.offset[link]
        order = np.lexsort((place, item))
        place, item, offset, length = (x[order] for x in (place, item, offset, length))
        first = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1) | (np.diff(offset, prepend=-1) != 1))
        last = np.r_[first[1:], len(place)] - 1
        n = place[last] - place[first] + length[last]
        place, item, offset = place[first], item[first], offset[first]
        doc = np.searchsorted(begins, place, "right") - 1
        order = np.lexsort((place, -n, item, doc))
        order = order[(np.diff(doc[order], prepend=-1) != 0) | (np.diff(item[order], prepend=-1) != 0)]
        place, item, offset, doc, n = (x[order] for x in (place, item, offset, doc, n))
        more = np.arange(len(n))  # where an item repeats words, the match may go on beyond their first place
        while len(more):
            word = ids[place[more] + n[more]]
            more = more[(word != 0) & (word == self.ids[offset[more] + n[more]])]
            n[more] += 1
        return zip(*(x.tolist() for x in (doc, item, offset - self.begins[item], place - begins[doc], n)))


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                     block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkBlock]:
    """The items in blocks of about ``block_words`` words; the driver holds one block at a time."""
    items, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).distinct()
    for name, raw in rows.toLocalIterator():
        items.append((name, words(raw and bytes(raw))))
        size += len(items[-1][1])
        if size >= block_words:
            yield BenchmarkBlock.of(items, window)
            items, size = [], 0
    yield BenchmarkBlock.of(items, window)


def _searcher(block: Broadcast, window: int) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([x for part in pieces(texts) for x in block.value.search(part, window)], _RESULT)

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW) -> Column:
    """A column struct(n_words, hits, matches) for the rows of ``docs``.

    ``hits`` holds the stretches of the text (start, n_words) that lie inside any match. ``matches`` holds for each item
    its longest verbatim match, the first of equals: item, item_start, start and n_words, counted in words. In an
    item that repeats ``window`` words, matches begin where these words first stand. ``window`` words in a row make a
    match; an item with fewer words has to occur whole. A null or empty text, or an item without words, has no match.
    """
    bound_arrow_batches(docs.sparkSession)
    found = []
    for block in benchmark_blocks(benchmark, item_id, item_text, window):
        search = _searcher(docs.sparkSession.sparkContext.broadcast(block), window)
        kind = "n_words long, hits array<struct<start long, n_words long>>, matches array<struct<item string, item_start long, start long, n_words long>>"
        found.append(F.arrow_udf(search, kind).asNondeterministic()(F.col(text)))
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"), *[F.flatten(F.array(*[x[k] for x in found])).alias(k) for k in ("hits", "matches")])


def words_hit(hits: Column) -> Column:
    """The number of words that lie inside any of the stretches, which may overlap."""
    spans = F.array_sort(F.transform(hits, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["n_words"]).alias("b"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), lambda done, s: F.struct(
        (done["n"] + F.greatest(zero, s["b"] - F.greatest(s["a"], done["end"]))).alias("n"),
        F.greatest(done["end"], s["b"]).alias("end")), lambda done: done["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text matches no benchmark item; columns stay as they are."""
    name = "_".join(["benchmark", *docs.columns])
    found = docs.withColumn(name, benchmark_matches(docs, benchmark, text, window=window))
    return found.where(F.size(F.col(name)["matches"]) == 0).drop(name)
