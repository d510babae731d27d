"""Corpus queries: each applies one operator to a whole stored table.

Every function takes the session and the folder that holds the tables, one
``<name>.parquet`` each, and returns the rows described in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm import (
    bpe, hamming_search, jaccard_join, language_id, main_text, packing, pii, quality, simhash, toxicity,
)
from slotlens.llm.common import fold_remainder, read_corpus, tokenizer_file


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the keep verdict of every document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return quality.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "kept_percent",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_remainder(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         language_id.predict(spark, model, F.col("text")).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    coded = bpe.encode(spark, read_corpus(spark, folder, "documents"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    docs = read_corpus(spark, folder, "documents")
    return packing.pack(spark, docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_remainder(F.col("doc_id"), 5) == 0
    lexicon = toxicity.train(docs.filter(~held_out), read_corpus(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(spark, lexicon, F.col("text")).alias("t"))
    return scored.select(
        "doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.col("t.matches").alias("matches"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return jaccard_join.link_documents(spark, read_corpus(spark, folder, "documents"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data and secrets."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_entities(spark, docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract(spark, read_corpus(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows nearest to every fiftieth embedding, by the Hamming distance of their sign codes."""
    vectors = read_corpus(spark, folder, "embeddings")
    codes = hamming_search.sign_codes(vectors, "vec_id", "embedding", bits=64)
    return hamming_search.search(spark, codes, codes.filter(F.col("id") % 50 == 0))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component that it links with."""
    found = simhash.near_duplicates(spark, read_corpus(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
