"""Line-first quality cleaning of documents, in built-in functions only.

Each line is judged by itself: lines without prose (mostly symbols or
numbers), navigation bars, page boilerplate and short unpunctuated fragments
fail and are removed.  A document is rejected when the removed lines held too
much of its text, or when the whole text is very short or repeats itself.

A null text counts as empty.  Empty texts are rejected.  Input columns are
kept; a result column replaces an input column of the same name.  Repeated
rows are judged separately and alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.common import WORD_GAP, words

# Characters that mark up text rather than write it.
SYMBOLS = "[#*$%&|<>]"
# Characters that separate the entries of a navigation bar.
NAVIGATION_MARKS = "[|>/]"
# Phrases of page furniture; they condemn a line of at most MAX_FURNITURE_CHARS characters.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|privacy policy|cookie policy|terms of (?:use|service)|"
    r"(?:enable|requires) javascript|(?:uses?|accept) (?:all )?cookies|click here|read more|"
    r"skip to (?:main )?content|sign (?:in|up)|log ?in|subscribe now|share (?:this|on)|lorem ipsum)\b"
)
MAX_FURNITURE_WORDS = 20
MAX_FURNITURE_CHARS = 160
SENTENCE_END = r"[.!?…:;。！？।؟][\"'”’»)\]]*$"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_KEPT_PERCENT = 50
SEARCHED_REPEATS = 32
# A line of four words or more is no fragment.
FRAGMENT_LENGTH = r"^[^\x20\t]+(?:[\x20\t]+[^\x20\t]+){3}"


# Every line that is mostly symbols or numbers, or lists menu entries, shows one
# of these somewhere; other lines need no closer look.
SUSPECT = "[#*$%&|<>/0-9]"
SPACES = " \t\x0b\f\r"


def _characters(text: Column, of: str) -> Column:
    """How many characters of ``text`` belong to the regular-expression class ``of``."""
    return F.regexp_count(text, F.lit(of))


def _not_prose(line: Column) -> Column:
    """Whether a line is mostly symbols or numbers, or lists the entries of a menu."""
    solid = F.length(F.regexp_replace(line, WORD_GAP, ""))
    n_words = F.length(line) - solid + 1
    marks = _characters(line, NAVIGATION_MARKS)
    return (
        (2 * F.length(F.regexp_replace(line, r"[^\p{L}\p{M}]+", "")) < solid)
        | (10 * _characters(line, SYMBOLS) > solid)
        | ((marks >= 2) & (3 * marks >= n_words))
        | ((marks >= 2) & ~line.rlike(SENTENCE_END) & (n_words <= MAX_FURNITURE_WORDS))
    )


def line_fails(line: Column) -> Column:
    """Whether a trimmed, non-blank line is not prose that a page's author wrote."""
    return (
        ~line.rlike(r"\p{L}")
        | (line.rlike(SUSPECT) & _not_prose(line))
        | (~line.rlike(FRAGMENT_LENGTH) & ~line.rlike(SENTENCE_END))
        | ((F.length(line) <= MAX_FURNITURE_CHARS) & line.rlike(BOILERPLATE))
    )


def _covered_words(starts: Column) -> Column:
    """Words lying in three-word windows that begin at the given ascending positions."""
    zero = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        starts,
        zero,
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the quality measures, the verdict and the cleaned text of every row.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed``, ``kept`` (boolean),
    ``kept_percent`` (share of the characters that lie in lines that passed,
    double) and ``clean_text`` (the text without the lines that failed).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Each step is a column of its own, so that no array is built twice.
    step = docs.withColumns({"__words": words(body), "__lines": F.split(body, "\n")})
    step = step.withColumns({
        "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
        "__solid_lines": F.filter("__lines", lambda x: F.trim(x, F.lit(SPACES)) != ""),
        "__failed": F.transform("__lines", lambda x: (F.trim(x, F.lit(SPACES)) != "") & line_fails(F.trim(x, F.lit(SPACES)))),
    })
    step = step.withColumn("__windows", F.slice(
        F.transform(
            "__hashes",
            lambda h, i: F.xxhash64(h, F.get(F.col("__hashes"), i + 1), F.get(F.col("__hashes"), i + 2)),
        ),
        F.lit(1),
        F.greatest(F.size("__words") - 2, F.lit(0)),
    ))
    # Sorting brings equal windows together; few texts repeat many different ones.
    step = step.withColumn("__ordered", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"), F.sort_array("__windows")
    ).otherwise(F.array().cast("array<bigint>")))
    step = step.withColumn("__repeated", F.array_distinct(
        F.filter("__ordered", lambda h, i: F.coalesce(h == F.get(F.col("__ordered"), i + 1), F.lit(False)))
    ))
    # A short list of repeated windows is searched at each position.  For a long
    # one, sorting the windows with their positions keeps the work in proportion.
    found = F.filter(
        F.transform("__windows", lambda h, i: F.when(F.array_contains(F.col("__repeated"), h), i)),
        lambda p: p.isNotNull(),
    )
    step = step.withColumn("__ranked", F.when(
        F.size("__repeated") > SEARCHED_REPEATS,
        F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("p")))),
    ))
    neighbours = F.filter("__ranked", lambda x, i: F.coalesce(x["h"] == F.get(F.col("__ranked"), i + 1)["h"], F.lit(False))
                          | ((i > 0) & (x["h"] == F.get(F.col("__ranked"), i - 1)["h"])))
    step = step.withColumn("__starts", F.when(F.size("__repeated") == 0, F.array().cast("array<int>"))
                           .when(F.size("__repeated") <= SEARCHED_REPEATS, found)
                           .otherwise(F.sort_array(F.transform(neighbours, lambda x: x["p"]))))
    lost = F.filter("__lines", lambda _, i: F.get(F.col("__failed"), i))
    step = step.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": _characters(body, SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("__solid_lines") - F.size(F.array_distinct("__solid_lines"))).cast("long"),
        "n_repeat_words": _covered_words(F.col("__starts")),
        "__any_failed": F.array_contains("__failed", True),
    })
    step = step.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "clean_text": F.when(
            F.col("__any_failed"), F.array_join(F.filter("__lines", lambda _, i: ~F.get(F.col("__failed"), i)), "\n")
        ).otherwise(body),
        "kept_percent": F.when(F.col("word_chars") == 0, 0.0).when(
            F.col("__any_failed"),
            100.0 - 100.0 * F.length(F.regexp_replace(F.array_join(lost, " "), WORD_GAP, "")) / F.col("word_chars"),
        ).otherwise(100.0),
    })
    step = step.withColumn("kept", ~F.col("base_failed") & (F.col("kept_percent") >= MIN_KEPT_PERCENT))
    return step.drop("__words", "__lines", "__hashes", "__solid_lines", "__failed", "__windows", "__ordered",
                     "__repeated", "__ranked", "__starts", "__any_failed")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that pass, with the columns of :func:`clean_lines`.

    Spark would move a plain filter on ``kept`` below the steps that work it out
    and repeat all of them inside it.  A row number holds the filter in place.
    """
    judged = clean_lines(docs, text).withColumn("__row", F.monotonically_increasing_id())
    return judged.filter(F.col("kept") & (F.col("__row") >= 0)).drop("__row")
