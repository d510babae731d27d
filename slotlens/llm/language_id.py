"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letter pairs and triples, word edges included, are hashed into a fixed number
of buckets.  Training counts them per language; the matrix of their log
probabilities has a fixed size and is broadcast.  A text is scored in numpy by
summing the matrix rows of its n-grams.

A text that is null or has no letter gets the language ``und`` and score 0.
Rows without a language teach nothing.  With no training rows, every text is
``und``.  Equal scores go to the language that comes first in order.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 16
# About the most distinct labelled texts that training reads.
MAX_TRAINING_DOCS = 20_000
SMOOTHING = 0.5


def _letter_table() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    return np.where([chr(c).isalpha() for c in range(sys.maxunicode + 1)], points, 0).astype(np.uint64)


_LETTERS: list[np.ndarray] = []


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of the letter pairs and triples of a text; empty if it has no letter.

    Whatever is not a letter counts as one gap, and gaps mark the edges of words.
    """
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _LETTERS[0][points]
    solid = letters > 0
    if not solid.any():
        return np.empty(0, dtype=np.int64)
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    keep[0] = True
    letters = letters[keep]
    mixed = letters[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = mixed[:-1] + letters[2:] * np.uint64(0x165667B19E3779F9)
    both = np.concatenate([mixed * np.uint64(0xD6E8FEB86659FD93), triples * np.uint64(0xA0761D6478BD642F)])
    return (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Language names and, per n-gram bucket, the log probability in each of them."""

    languages: list[str]
    log_prob: np.ndarray
    prior: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        buckets = ngram_buckets(text) if text else np.empty(0, dtype=np.int64)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        total = self.prior.copy()
        for start in range(0, len(buckets), 1 << 18):
            total += self.log_prob[buckets[start:start + (1 << 18)]].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def _shares(sizes: dict[str, int], most: int) -> dict[str, int]:
    """How many of a million texts to take of each language: all of the rare ones, as many of each of the others."""
    shares = {}
    for k, (name, n) in enumerate(sorted(sizes.items(), key=lambda x: (x[1], x[0]))):
        taken = min(n, max(most // (len(sizes) - k), 1))
        most -= taken
        shares[name] = -(-taken * 1_000_000 // n)
    return shares


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Fit the model on documents whose language is known.

    Copies of a text teach once.  Beyond ``max_docs`` texts, a share of each
    language's is taken by a hash of the text, so that the model's cost has a
    bound and rare languages keep their texts.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().withColumn("mark", F.xxhash64("text"))
    sizes = {row.lang: row.n for row in known.select("lang", "mark").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) > max_docs:
        shares = F.create_map(*[F.lit(x) for pair in _shares(sizes, max_docs).items() for x in pair])
        known = known.filter(F.pmod("mark", F.lit(1_000_000)) < F.try_element_at(shares, F.col("lang")))
    known = known.dropDuplicates(["lang", "mark"])

    def count(batches):
        for batch in batches:
            found: dict[str, np.ndarray] = {}
            for body, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                buckets = ngram_buckets(body)
                if len(buckets):
                    sums = found.setdefault(name, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                    sums += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            for name, sums in found.items():
                used = np.flatnonzero(sums)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(used), pa.string()),
                    "bucket": pa.array(used, pa.int64()),
                    "n": pa.array(sums[used], pa.int64()),
                })

    rows = (
        known.select("text", "lang").repartition(8).mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    prior = np.zeros(len(languages))
    for k, name in enumerate(languages):
        grams = rows[rows["lang"] == name]
        counts[grams["bucket"].to_numpy(), k] = grams["n"].to_numpy()
        prior[k] = sizes[name]
    counts += SMOOTHING
    return LanguageModel(
        languages,
        np.log(counts / counts.sum(axis=0)).astype(np.float32) if languages else counts,
        np.log(prior / max(prior.sum(), 1.0)),
    )


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, the probability of that language, for each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["lang", "score"],
        )

    return classify(text)
