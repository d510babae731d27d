"""Group the spelling variants of a corpus' words under their most frequent form.

Comparing all words with each other would take a pass per pair, and listing all
strings one edit away takes an alphabet's worth of rows per letter.  Letters are
therefore first reduced to a few symbols.  Words one edit apart have reduced forms
at most one edit apart, so each word looks for partners at every reduced form
within one edit of its own.  Pairs found that way are verified on the words.

Of the two words of a pair only one needs to search: the longer one, or of equal
lengths the one whose reduced form has the larger code.  Rows for insertions and
for half of the replacements are therefore not sent.

Null texts have no words.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.common import cut_lineage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 7
MIN_COUNT = 2
# How many times as frequent as a word its form must be.
FORM_FACTOR = 10

SYMBOLS = 6
# Codes of reduced forms are polynomials modulo 2 ** 64; an odd base can be divided by.
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)

# Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
# Codes that a task sends at once.
SENT_CODES = 500_000


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of letters, A-Z in lower case, with their number of occurrences."""

    def count(batches):
        held: Counter = Counter()

        def rows():
            words = [w for w in held if len(w) >= min_letters]
            # Only A-Z are lowered, so that accented capitals stay words of their own.
            lowered = [w if w.islower() else w.encode().lower().decode() for w in words]
            return pa.RecordBatch.from_pydict({
                "word": pa.array(lowered, pa.string()), "n": pa.array([held[w] for w in words], pa.int64())})

        for batch in batches:
            for one in batch["text"]:
                held.update(LETTERS.findall(one.as_py() or ""))
            if len(held) >= HELD_WORDS:
                yield rows()
                held.clear()
        yield rows()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def reduced_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length: the code of each reduced form, and those one edit away that it looks up.

    The second result has a row per word.  It starts with the own code; a value
    that repeats the own code stands for nothing to look up.
    """
    size = len(words[0])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(-1, size)
    symbols = (letters % SYMBOLS).astype(np.uint64) + np.uint64(1)
    with np.errstate(over="ignore"):
        powers = np.full(size, _BASE, dtype=np.uint64)
        powers[:1] = 1
        powers = np.cumprod(powers)
        values = symbols * powers
        ends = np.cumsum(values, axis=1, dtype=np.uint64)
        own = ends[:, -1:]
        deleted = (ends - values) + (own - ends) * np.uint64(_BACK)
        # Deleting either of two equal neighbours gives the same form.
        repeats = np.concatenate([np.zeros((len(words), 1), dtype=bool), symbols[:, 1:] == symbols[:, :-1]], axis=1)
        deleted = np.where(repeats, own, deleted)
        replaced = []
        for shift in range(1, SYMBOLS):
            other = (symbols - np.uint64(1) + np.uint64(shift)) % np.uint64(SYMBOLS) + np.uint64(1)
            replaced.append(own + (other - symbols) * powers)
        replaced = np.concatenate(replaced, axis=1)
    return own[:, 0], np.concatenate([own, deleted, np.where(replaced < own, replaced, own)], axis=1)


def _code_rows(search: bool):
    """``(code, word)`` rows: each word under its own code, or under every code where it looks for partners."""

    def rows(batches):
        for batch in batches:
            by_size: dict[int, list[str]] = {}
            for word in batch["word"].to_pylist():
                by_size.setdefault(len(word), []).append(word)
            for size, words in by_size.items():
                step = max(1, SENT_CODES // (size * SYMBOLS))
                for at in range(0, len(words), step):
                    part = words[at:at + step]
                    own, codes = reduced_codes(part)
                    if search:
                        sent = codes != own[:, None]
                        sent[:, 0] = True
                        which, place = np.nonzero(sent)
                        own = codes[which, place]
                        part = pa.array(part, pa.string()).take(pa.array(which))
                    yield pa.RecordBatch.from_pydict({"code": pa.array(own.view(np.int64)), "word": pa.array(part, pa.string())})

    return rows


def near_words(words: DataFrame) -> DataFrame:
    """``(a, b)``: every two of the distinct, non-empty ``words(word)`` one edit apart, once in each order."""
    words = words.select("word")
    asked = words.mapInArrow(_code_rows(True), "code long, word string")
    known = words.mapInArrow(_code_rows(False), "code long, word string").withColumnRenamed("word", "other")
    # Words with the same reduced form find each other, and count once.
    found = asked.join(known, "code").filter(F.levenshtein("word", "other", 1) == 1).select(
        F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")).distinct()
    return found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: the last word that forms lead to.

    Each pass doubles how far a word has been followed.  Since forms grow more
    frequent by a factor, no chain is long.
    """
    reached = cut_lineage(spark, forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = cut_lineage(spark, reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")))


def group_variants(spark: SparkSession, words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Every word of ``words(word, n)`` with its form and what it stands for.

    Columns: ``word``, ``form`` (the most frequent word one edit away, if it is at least
    ``factor`` times as frequent; ties go to the first in code-point order), ``root``
    (where forms lead in the end, the word itself if it has none), ``n``, ``n_near``
    (words one edit away) and ``form_n``.
    """
    words = cut_lineage(spark, words.select("word", "n"))
    partners = near_words(words).join(words.withColumnRenamed("word", "b"), "b")
    best = partners.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("is_form", -F.col("best.less") >= factor * F.col("n"))
    judged = cut_lineage(spark, judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), F.col("best.b")).alias("form"), F.when(F.col("is_form"), -F.col("best.less")).alias("form_n")))
    roots = _roots(spark, judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
