"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of stored tables, and returns what it keeps.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens import session
from slotlens.llm import jaccard_join, packing, pii, quality, toxicity
from slotlens.llm.common import read_corpus, tokenizer_file


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed them."""
    judged = quality.keep_good(docs)
    cleaned = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        cleaned["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.withColumns(cleaned).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, as the labelled ones among them teach it."""
    lexicon = toxicity.train(docs, read_corpus(spark, folder, "labels"))
    scored = docs.withColumn("__toxicity", toxicity.score(spark, lexicon, F.col("text")))
    return scored.filter(F.col("__toxicity.score") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return jaccard_join.keep_first(spark, docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with surrogates in place of personal data and secrets."""
    replaced = pii.replace_entities(spark, docs)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(spark, docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents``, each to what the one before it wrote."""
    docs = read_corpus(spark, folder, "documents")
    work = session.new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
