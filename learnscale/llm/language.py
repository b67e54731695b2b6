"""Language identification by multinomial naive Bayes over hashed character trigrams.

Every letter of the lower-cased text gives one trigram: the letter and its two neighbours, where
everything that isn't a letter counts as a space. Spark sums the trigram counts of each language over
all labelled texts. The model is a matrix of log probabilities, as large as the number of languages
times the number of hash buckets, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnscale.llm.text import bound_arrow_batches, pieces

BUCKETS = 1 << 16
UNDETERMINED = "und"
_TEXTS = -1  # the row that counts texts, for the prior
_LANGUAGES_AT_ONCE = 64
_LETTERS_AT_ONCE = 1 << 18


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], dtype=np.uint32)


def trigrams(texts: list[bytes | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Of all letters in the texts: the number of their text, ascending, and the bucket of their trigram."""
    low = [(t or b"").decode("utf-8", "replace").lower() for t in texts]
    codes = _letters()[np.frombuffer((" " + "  ".join(low) + "  ").encode("utf-32-le", "replace"), dtype="<u4")]
    owner = np.repeat(np.arange(len(low), dtype=np.int32), [len(t) + 2 for t in low])
    owners, found = [owner[:0]], [np.zeros(0, dtype=np.int32)]
    for start in range(1, len(codes) - 1, _LETTERS_AT_ONCE):
        c = codes[start - 1:start + _LETTERS_AT_ONCE + 1].astype(np.uint64)
        middle = np.flatnonzero(c[1:-1] != 32) + 1
        mixed = (c[middle - 1] * np.uint64(0x9E3779B97F4A7C15) + c[middle] * np.uint64(0xC2B2AE3D27D4EB4F)
                 + c[middle + 1] * np.uint64(0x165667B19E3779F9))
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        owners.append(owner[middle + start - 2])
        found.append(((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(found)


@dataclass
class LanguageModel:
    """``log_p`` has a row for each bucket and a column for each language; ``prior`` is added once a text."""

    languages: list[str]
    log_p: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its posterior probability.

        A text without a letter, a null text, and any text if nothing was learned, are undetermined with score 0.
        """
        score = np.zeros(len(texts))
        found = [UNDETERMINED] * len(texts)
        owner, bucket = trigrams(texts, len(self.log_p))
        if not self.languages or not len(owner):
            return found, score
        new = np.diff(owner, prepend=-1) != 0
        first, row = np.flatnonzero(new), np.cumsum(new) - 1
        total = np.tile(self.prior, (len(first), 1))
        for start in range(0, len(row), _LETTERS_AT_ONCE):  # a long text has too many letters for one table
            own = row[start:start + _LETTERS_AT_ONCE]
            cut = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[cut]] += np.add.reduceat(self.log_p[bucket[start:start + _LETTERS_AT_ONCE]], cut, axis=0, dtype=np.float64)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        for i, k, p in zip(owner[first], best, share):
            found[i], score[i] = self.languages[k], p
        return found, score


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", buckets: int = BUCKETS) -> LanguageModel:
    """Learn from all rows with a text and a language. Without any, the model calls every text undetermined."""
    bound_arrow_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, n in sums.items():
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(name, len(at)), "bucket": at - 1, "n": n[at]})
            sums.clear()

        for batch in batches:
            names, start = batch.column(1).to_pylist(), 0
            for part in pieces(batch.column(0)):
                own = names[start:start + len(part)]
                start += len(part)
                kinds = {k: i for i, k in enumerate(dict.fromkeys(own))}
                kind = np.array([kinds[x] for x in own])
                owner, bucket = trigrams(part, buckets)
                n = np.bincount(kind[owner] * buckets + bucket, minlength=len(kinds) * buckets)
                texts = np.bincount(kind, minlength=len(kinds))
                for name, i in kinds.items():
                    sums.setdefault(name, np.zeros(buckets + 1, dtype=np.int64))
                    sums[name] += np.r_[texts[i], n[i * buckets:(i + 1) * buckets]]
                if len(sums) > _LANGUAGES_AT_ONCE:
                    yield from flush()
        yield from flush()

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (rows.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    n = np.zeros((buckets, len(languages)))
    prior = np.zeros(len(languages))
    for k, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        grams = own[own["bucket"] != _TEXTS]
        n[grams["bucket"].to_numpy(), k] = grams["n"]
        prior[k] = np.log(own.loc[own["bucket"] == _TEXTS, "n"].sum())
    log_p = np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * buckets))
    return LanguageModel(languages, log_p.astype(np.float32), prior)


def predicted(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column struct(lang, score) for the rows of ``df``: the language of the whole text."""
    bound_arrow_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(part) for part in pieces(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([x for names, _ in found for x in names], pa.string()),
             pa.array(np.concatenate([p for _, p in found]) if found else np.zeros(0))], ["lang", "score"])

    return F.arrow_udf(score, "lang string, score double").asNondeterministic()(F.col(text))


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows whose text has a language with a posterior of at least ``min_score``; columns stay as they are."""
    name = "_".join(["language", *docs.columns])
    found = docs.withColumn(name, predicted(docs, model, text))
    return found.where((F.col(name)["lang"] != UNDETERMINED) & (F.col(name)["score"] >= min_score)).drop(name)
