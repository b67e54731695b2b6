"""The prefix-table encoder against the sentencepiece library."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as pb

from learnscale.llm.prefix_bpe import PrefixBpe, round_trip
from learnscale.llm.queries import piece_round_trip, tokenizer_file

#: Made-up texts with odd contents.
ODD = ["", " ", "   ", "a", " a ", "▁a", "\x00", "a\n\n b", "漢字 \U0001f600 é", "x" * 5000, " " * 90, " " * 33 + "the", "<s> <0x0A>"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_equals_the_library(model):
    coder, library, r = PrefixBpe(model), SentencePieceProcessor(model_proto=model), random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ODD + ["".join(r.choices(" \n\t'aeinthrso1²é漢._▁", k=r.randint(0, 40))) for _ in range(5000)]
    texts += ["".join(r.choices(pieces, k=r.randint(1, 6))) for _ in range(20_000)]
    for text in texts:
        ids = library.encode(text)
        assert coder.encode(text).tolist() == ids
        assert coder.decode(coder.encode(text)).decode() == library.decode(ids)


def test_long_texts_are_cut_where_no_token_reaches(model, monkeypatch):
    text = " ".join(f"word{i}  {i * i}\nend" for i in range(3000))
    whole = PrefixBpe(model).encode(text).tolist()
    monkeypatch.setattr("learnscale.llm.prefix_bpe._PART", 50)
    monkeypatch.setattr("learnscale.llm.prefix_bpe._REMEMBERED", 100)
    assert PrefixBpe(model).encode(text).tolist() == whole == SentencePieceProcessor(model_proto=model).encode(text)


def test_other_models_are_refused(model):
    other = pb.ModelProto.FromString(model)
    other.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PrefixBpe(other.SerializeToString())


def test_columns(spark, small_dir, model):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *ODD, *ODD])], "id int, text string, ids string")
    library = SentencePieceProcessor(model_proto=model)
    for row in rows.select("text", round_trip(rows, model).alias("r")).collect():
        assert row.r.ids == library.encode(row.text or "") and bytes(row.r.decoded).decode() == library.decode(row.r.ids)
    assert rows.limit(0).select(round_trip(rows, model)).count() == 0
    got = piece_round_trip(spark, small_dir)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("s"))
    assert got.join(texts, "doc_id").where("decoded_sha256 = s").count() == texts.count()
