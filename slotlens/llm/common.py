"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens import session

# White space as the operators understand it: space, tab, \n, \v, \f and \r.
# Everything between two gaps is a word, whatever it holds.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<name>.parquet`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def fold_remainder(key: Column, folds: int) -> Column:
    """crc32 of the key's decimal text, modulo ``folds``; a null key falls in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder once and read it from there.

    Unlike ``checkpoint()``, this computes the rows only once, and Spark plans
    later joins by the size of what was written.
    """
    path = session.new_work_dir(spark, "steps")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
