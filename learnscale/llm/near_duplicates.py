"""Near-duplicate documents by weighted minwise hashing.

A text is a weighted set of shingles of five words. The weight is the number of times that the shingle occurs,
times the mean inverse document frequency of its words. Improved consistent weighted sampling draws one
shingle for each hash function, so that two texts draw the same with the probability of their weighted Jaccard
similarity. Texts that agree in all samples of a band are candidates, and only pairs whose weighted Jaccard
similarity reaches the threshold are linked. Classes are the connected components of the links.

Equal texts are one node from the start. A product of matrices gives the similarities of a whole group of texts. Large
buckets are cut into blocks, so that no task has to hold a bucket. First each block is compared within itself and with a
few leaders of its bucket, which joins most near copies. What then lies outside the largest class of its bucket is
compared with the whole bucket. Pairs within one class need no comparison, so no link between classes is lost, and the work
grows with the bucket times the texts outside its largest class instead of the bucket's square.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscale.llm.components import connected_components
from learnscale.llm.text import bound_arrow_batches, pieces, words
from learnscale.session import work_path

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 3
#: A block of a bucket has about so many texts and bytes of text at most.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 2 << 20
#: About so many texts of a large bucket are compared with all of its blocks; together they are no longer than a block.
LEADERS = 16
_CELLS = 1 << 22  # of a matrix
#: Words in fewer texts than this share all have the full inverse document frequency.
RARE = 1e-3
#: What the inverse document frequency adds to the weight 1 of a word. More would tear groups with many
#: copies apart, since an edit puts rare words among words that the copies themselves made frequent.
IDF = 0.25
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)
_SEEDS = np.random.default_rng(20).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def common_words(docs: DataFrame, text: str = "text") -> dict[bytes, float]:
    """The weight of each word that at least the share RARE of all texts holds.

    There are at most (mean number of different words in a text) / RARE such words, whatever the corpus size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter[bytes] = Counter()
            for part in pieces(batch.column(0)):
                for t in part:
                    n.update(set(words(t)))
            yield pa.RecordBatch.from_pydict({"word": list(n), "n": list(n.values())}, schema=pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    total = docs.count()
    found = (docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= RARE * total))
    return {bytes(r.word): 1 + IDF * math.log(r.n / total) / math.log(RARE) for r in found.toLocalIterator()}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(texts: list[bytes | None], weights: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts together, ordered by text: its number, a shingle's hash and the weight of that shingle.

    A text with fewer than five words has one shingle, a text without words has none.
    """
    each = [words(t) for t in texts]
    known = {w: i for i, w in enumerate(set(chain.from_iterable(each)))}
    code = np.array([xxhash.xxh3_64_intdigest(w) for w in known] + [0], dtype=np.uint64)
    value = np.array([weights.get(w, 1 + IDF) for w in known] + [0], dtype=np.float32)
    sizes = np.array([len(own) for own in each], dtype=np.int64)
    gap = [len(known)] * (SHINGLE - 1)
    flat = np.fromiter(chain.from_iterable(chain(map(known.__getitem__, own), gap) for own in each), dtype=np.int64)
    n = np.where(sizes, np.maximum(sizes - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(each)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.cumsum(sizes + SHINGLE - 1) - sizes - SHINGLE + 1, n)
    code, value = code[flat], value[flat]
    shingle = np.zeros(len(at), dtype=np.uint64)
    weight = np.zeros(len(at), dtype=np.float32)
    for k in range(SHINGLE):
        shingle += code[at + k] * _MIX[k]
        weight += value[at + k] / SHINGLE
    # 20 bits for the text within the piece and 44 for the shingle sort both at once
    key = (owner.astype(np.uint64) << np.uint64(44)) | (_mixed(shingle) >> np.uint64(20))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, dtype=np.int64)
    times = np.diff(np.r_[first, len(key)])
    return owner[order][first], key[first] & np.uint64((1 << 44) - 1), weight[order][first] * times


def samples(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A row for each text that has shingles, with one 32-bit sample for each hash function."""
    start = np.flatnonzero(np.diff(owner, prepend=-1))
    out = np.zeros((len(start), len(_SEEDS)), dtype=np.uint32)
    log_weight = np.log(weight)
    for d, seed in enumerate(_SEEDS):
        x = _mixed((shingle + seed) * seed)
        u = (x.view(np.uint16).reshape(-1, 4).astype(np.float32) + np.float32(0.5)) / np.float32(65536)
        r = -np.log(u[:, 0] * u[:, 1])
        beta = ((x * _MIX[0]) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        t = np.floor(log_weight / r + beta)
        least = np.log(-np.log(u[:, 2] * u[:, 3])) - r * (t - beta) - r
        bits = least.astype(np.float32).view(np.int32)
        bits ^= (bits >> 31) & np.int32(0x7FFFFFFF)  # integers in the order of the numbers
        drawn = (x ^ (t.astype(np.int64).view(np.uint64) * _MIX[1])) & np.uint64(0xFFFFFFFF)
        out[:, d] = np.minimum.reduceat((bits.astype(np.int64) << 32) | drawn.view(np.int64), start) & 0xFFFFFFFF
    return out


def similarities(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The weighted Jaccard similarity of every two texts, from the shingles of all.

    The different weights of a shingle are the steps of a stair, and the smaller of two weights is the height of the
    steps that both texts reach. With a column for each step, a matrix product adds up what every two texts share.
    """
    n = int(owner.max()) + 1 if len(owner) else 0
    weight = weight.astype(np.float64)
    total = np.bincount(owner, weight, n)
    order = np.lexsort((weight, shingle))
    owner, shingle, weight = owner[order], shingle[order], weight[order]
    new = np.diff(shingle, prepend=~shingle[:1]) != 0
    step = new | (np.diff(weight, prepend=-1) != 0)
    column = np.cumsum(step) - 1
    height = np.where(new[step], weight[step], np.diff(weight[step], prepend=0))
    reached = column - column[new][np.cumsum(new) - 1] + 1
    text = np.repeat(owner, reached)
    column = np.repeat(column, reached) - np.arange(len(text)) + np.repeat(np.cumsum(reached) - reached, reached)

    common = np.bincount(column, minlength=len(height)) > 1  # no other texts share anything
    text, column = text[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    text, column, root = text[order], column[order], np.sqrt(height[common])
    shared = np.zeros((n, n))
    width = max(1, _CELLS // max(n, 1))
    for start in range(0, len(root), width):
        i, j = np.searchsorted(column, (start, start + width))
        part = np.zeros((n, min(width, len(root) - start)))
        part[text[i:j], column[i:j] - start] = root[column[i:j]]
        shared += part @ part.T
    either = total[:, None] + total - shared
    out = np.divide(shared, either, out=np.zeros((n, n)), where=either > 0)
    np.fill_diagonal(out, 1)
    return out


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix with a true diagonal the first row that links lead to."""
    first = np.arange(len(linked))
    while True:
        now = np.where(linked, first, len(linked)).min(axis=1, initial=len(linked))
        now = now[now]
        if (now == first).all():
            return first
        first = now


def _digest(*columns: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", *columns)))


def _sampler(weights: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def draw(texts: pa.Array) -> pa.Array:
        out: list[bytes | None] = []
        for part in pieces(texts):
            own: list[bytes | None] = [None] * len(part)
            owner, shingle, weight = shingles(part, weights.value)
            if len(owner):
                for i, row in zip(np.unique(owner).tolist(), samples(owner, shingle, weight)):
                    own[i] = row.tobytes()
            out += own
        return pa.array(out, pa.binary())

    return draw


def _linker(weights: Broadcast, threshold: float) -> Callable[[pa.Table], pa.Table]:
    def link(group: pa.Table) -> pa.Table:
        """Compare all texts of a group; each text is linked to the first of its class in the group."""
        texts = group["text"].cast(pa.binary()).to_pylist()
        first = _first_linked(similarities(*shingles(texts, weights.value)) >= threshold)
        rest = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": group["node"].take(pa.array(rest)), "b": group["node"].take(pa.array(first[rest]))})

    return link


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bucket of each node in each band."""
    for batch in batches:
        own = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint32).reshape(batch.num_rows, -1)
        for k in range(BANDS):
            bucket = np.full(len(own), k + 1, dtype=np.uint64)
            for j in range(ROWS):
                bucket = _mixed((bucket ^ own[:, k * ROWS + j]) * _MIX[j])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bucket.view(np.int64))], ["node", "size", "bucket"])


def _blocked(nodes: DataFrame) -> DataFrame:
    """The members of each bucket: node, size, bucket, the number of blocks it is cut into and the node's own block."""
    spark = nodes.sparkSession
    path = work_path(spark, "buckets")
    nodes.select("node", "size", "samples").mapInArrow(_bands, "node binary, size long, bucket long").write.parquet(f"{path}/all")
    rows = spark.read.parquet(f"{path}/all")
    members = [F.count("*").alias("n"), F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("x"),
               F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")]
    # copies often meet in several buckets with the same members, of which one is enough
    buckets = rows.groupBy("bucket").agg(*members).where("n > 1").groupBy("n", "bytes", "x", "y").agg(F.min("bucket").alias("bucket"))
    rows = rows.join(buckets.select("bucket", "n", _blocks(F.col("n"), F.col("bytes")).alias("blocks")), "bucket")
    leads = (F.pmod(F.xxhash64("node", F.lit(3)), "n") < LEADERS) & (F.col("size") <= BLOCK_BYTES // LEADERS)
    rows.select("node", "size", "bucket", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("own"),
                leads.alias("leads")).write.parquet(f"{path}/blocked")
    return spark.read.parquet(f"{path}/blocked")


def _blocks(n: Column, size: Column) -> Column:
    return F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_BYTES, F.lit(1)))


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def _within_blocks(rows: DataFrame) -> DataFrame:
    """Groups (bucket, i, j) of the nodes of one block and its bucket's leaders."""
    none = F.lit(-1).cast("long")
    own = rows.select("node", "bucket", F.col("own").alias("i"), none.alias("j"))
    guests = rows.where("leads and blocks > 1").select("node", "bucket", "own", _every(F.col("blocks")).alias("i"), none.alias("j"))
    return own.union(guests.where("i != own").drop("own"))


def _between_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups (bucket, i, j) of the nodes of block j and of nodes outside the largest class of their bucket."""
    rows = rows.where("blocks > 1").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    largest = rows.groupBy("bucket", "root").count().groupBy("bucket").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    outside = rows.join(largest, "bucket").where("root != largest").select("node", "size", "bucket", "blocks")
    parts = outside.groupBy("bucket").agg(_blocks(F.count("*"), F.sum("size")).alias("parts"))
    outside = outside.join(parts, "bucket").select(
        "node", "bucket", F.pmod(F.xxhash64("node", F.lit(2)), "parts").alias("i"), _every(F.col("blocks")).alias("j"))
    own = rows.join(parts, "bucket").select("node", "bucket", _every(F.col("parts")).alias("i"), F.col("own").alias("j"))
    return outside.union(own).distinct()


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           threshold: float = SIMILARITY) -> DataFrame:
    """The class of every row with a text: columns doc_id, unit, class.

    ``class`` is the same for rows whose texts are equal or linked by pairs of at least ``threshold`` weighted
    Jaccard similarity. ``unit`` tells rows apart that differ in number or text, so repeated rows have the same.
    Texts without words are in one class only if they are equal. Rows with a null text are left out.
    """
    spark = docs.sparkSession
    bound_arrow_batches(spark)
    path = work_path(spark, "near_duplicates")
    weights = spark.sparkContext.broadcast(common_words(docs, text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    rows = rows.withColumns({"node": _digest(F.col("text")), "unit": _digest(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col("text"))})
    drawn = F.arrow_udf(_sampler(weights), "binary").asNondeterministic()(F.col("text"))
    rows.select("doc_id", "node", "unit", F.octet_length("text").cast("long").alias("size"), drawn.alias("samples")).write.parquet(f"{path}/samples")
    sampled = spark.read.parquet(f"{path}/samples")

    nodes = sampled.where("samples is not null").groupBy("node").agg(F.min(F.struct("unit", "size", "samples")).alias("x")).select("node", "x.*")
    nodes.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    rows_of = _blocked(nodes)

    # One row of each text that is in a bucket; only these texts move on. They are picked out of all texts once for both comparisons.
    wanted = nodes.join(rows_of.select("node").distinct(), "node").select("unit")
    rows.select("unit", "node", "text").join(wanted, "unit").dropDuplicates(["unit"]).select("node", "text").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    def links(groups: DataFrame) -> DataFrame:
        return groups.join(texts, "node").groupBy("bucket", "i", "j").applyInArrow(_linker(weights, threshold), "a binary, b binary")

    classes = connected_components(links(_within_blocks(rows_of)))
    _between_classes(rows_of, classes).write.parquet(f"{path}/between")
    between = spark.read.parquet(f"{path}/between")
    if not between.isEmpty():
        classes = connected_components(classes.union(links(between)))
    found = sampled.select("doc_id", "unit", "node").join(classes, "node", "left")
    return found.select("doc_id", "unit", F.coalesce("root", "node").alias("class"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """Of each class the row with the least number; rows with a null text all stay. Columns stay as they are."""
    name = "_".join(["unit", *docs.columns])
    first = near_duplicate_classes(docs, doc_id, text, threshold).groupBy("class").agg(
        F.min(F.struct("doc_id", "unit"))["unit"].alias(name)).select(name)
    unit = _digest(F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), F.col(text))
    kept = docs.where(F.col(text).isNotNull()).withColumn(name, unit).join(first, name)
    return kept.dropDuplicates([name]).select(*docs.columns).union(docs.where(F.col(text).isNull()))
