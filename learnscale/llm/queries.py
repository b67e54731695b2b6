"""Jobs over a folder of tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.llm import bpe, decontaminate, language, license_blocks, near_duplicates, prefix_bpe, template_removal, token_store, url_rules, winnowing
from learnscale.llm.text import words_column
from learnscale.session import work_path
from learnscale.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages of ten words or more, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", decontaminate.benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).alias("r"))
    items = F.array_sort(F.array_distinct(F.transform("r.matches", lambda m: m["item"])))
    return found.select(
        "doc_id", "r.n_words", decontaminate.words_hit(F.col("r.hits")).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("r.matches") > 0).alias("contaminated"), "r.matches")


def multilingual_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary for many languages."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return bpe.parse_ranks(f.read())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without the templates of its site."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = template_removal.extract_main_text(pages.withColumn("host", url_rules.host(F.col("url"))))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url: by the domain rules, else by rules mined from labelled documents.

    A page's path ends in the number of its document. Low-quality and toxic documents are examples of pages to block.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    pages = pages.select("page_id", url_rules.host(F.col("url")).alias("host"), url_rules.path(F.col("url")).alias("path"))
    pages = pages.select("*", url_rules.url_parts(F.col("host"), F.col("path")).alias("parts"),
                         url_rules.domain_rule(F.col("host"), F.col("path")).alias("r"))
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), "block").otherwise("allow").alias("verdict"))
    number = F.regexp_extract("path", r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    examples = pages.select("parts", F.when(number != "", number).cast("long").alias("doc_id")).join(labels, "doc_id")
    mined = url_rules.match_rules(pages.where("r is null"), url_rules.mine_rules(examples), "page_id")
    mined = mined.withColumnsRenamed({"verdict": "mined"})
    return pages.join(mined, "page_id", "left").select(
        "page_id", "host", "path", "r.rule", F.coalesce("r.verdict", "mined", F.lit("allow")).alias("verdict"), "confidence")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases of every document with their places, and the licenses of notices like the known templates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = docs.select("doc_id", words_column(F.col("text")).alias("words"))
    base = words.select("doc_id", F.size("words").cast("long").alias("n_words"), license_blocks.phrase_places(F.col("words")).alias("places"))
    matched = license_blocks.template_matches(docs, "doc_id").groupBy("doc_id").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    labels = F.transform("places", lambda p: p["label"])
    starts = F.transform("places", lambda p: p["start"].cast("long"))
    every = F.concat(labels, F.coalesce("found", F.array().cast("array<string>")))
    return base.join(matched, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.greatest(F.coalesce("containment", F.lit(0.0)), F.when(F.size("places") > 0, 1.0).otherwise(0.0)).alias("score"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of the same text with its last third replaced, and how alike they are.

    The replacement is the beginning of the document with the next smaller number.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = winnowing.with_next(winnowing.add_fingerprint(docs, "text", "own"), "doc_id", ["text", "own"])
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next.text", third))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("next"), edited.alias("edited"))
    docs = winnowing.add_fingerprint(docs.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "changed")
    own, changed, after = (winnowing.hashes(F.col(c)) for c in ("own", "changed", "next"))
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", winnowing.as_text(F.col("own")).alias("fingerprint"),
        winnowing.as_text(F.col("changed")).alias("edited_fingerprint"), winnowing.likeness(own, changed).alias("near_edited"),
        winnowing.likeness(own, after).alias("near_next"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and sum up each document as read back from them."""
    folder = work_path(spark, "token_files")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    token_store.write_tokens(read_table(spark, data_dir, "documents"), folder, definition, end_id=2)
    return token_store.read_tokens(spark, folder, token_store.crc32).select(
        F.col("doc").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.col("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named after its smallest number, and whether the document stays.

    A document without a text is a class of its own.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicate_classes(docs)
    first = found.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_docs"))
    none = docs.where("text is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("n_docs"))
    return (found.join(first, "class").select("doc_id", "class_id", "n_docs").union(none)
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predicted(docs, model).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that these ids decode to."""
    docs = read_table(spark, data_dir, "documents")
    both = docs.select("doc_id", bpe.round_trip(docs, multilingual_ranks()).alias("r"))
    return both.select(
        "doc_id", F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("r.raw", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids under a sentencepiece model, and of the text that these ids decode to."""
    docs = read_table(spark, data_dir, "documents")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        both = docs.select("doc_id", prefix_bpe.round_trip(docs, f.read()).alias("r"))
    return both.select(
        "doc_id", F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("r.decoded", 256).alias("decoded_sha256"))
