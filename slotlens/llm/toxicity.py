"""Toxicity scores from a learned lexicon that tolerates misspelling.

Labelled documents teach which words, and which word stems, occur in toxic
texts and not in others.  The lexicon is a trie; Levenshtein automata of all
its terms are intersected with it into one automaton that reads a word letter
by letter and stops as soon as no term can match.  Each match is weighed by
what surrounds it: other matches nearby raise it, quotation marks around it
lower it, since a text that quotes abuse is not itself abusive.

A null text counts as empty; texts without a match get the lowest score.
Labels that are null, or whose document is missing, teach nothing.  Without
toxic examples the lexicon is empty.  Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Most labelled documents that training reads; beyond it, a hash of the id decides.
MAX_LABELLED = 30_000
MAX_TERMS = 3_000
# Terms that may enter the lexicon by chance alone, over the whole vocabulary.
CHANCE_TERMS = 0.5
# Unrelated toxic texts that a term may be asked to occur in.
EVIDENCE = range(3, 40)
# Hashes that stand for a text's words, how many of them two texts must share to be
# compared, and how many copies of one text share at least.
HASHES = 32
BAND = 4
COPY_HASHES = 20
# Most clean documents of a term for each toxic one.
MAX_CLEAN_SHARE = 0.02
STEM_LENGTHS = range(4, 9)
MIN_STEM_WORDS = 3

TERM_WEIGHT = 6.0
MISSPELLED_WEIGHT = 3.5
THRESHOLD = 3.0
WINDOW_WORDS = 12
WINDOW_CHARS = 120
QUOTED = 0.4

WORD = re.compile(r"[^\W_]+")
QUOTES = (("“", "”"), ("„", "“"), ("«", "»"), ("‘", "’"), ('"', '"'))


def allowed_edits(term: str) -> int:
    """Letters that may be wrong, missing or extra: none in short terms."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class Lexicon:
    """A trie of terms and stems, read through their Levenshtein automata.

    An automaton state is a set of trie nodes with the edits spent to reach
    each.  States and steps are worked out when first needed and remembered.
    """

    terms: list[str]
    stems: list[str]
    harmless: frozenset[str] = frozenset()
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    term_at: dict[int, str] = field(default_factory=dict)
    stem_at: set[int] = field(default_factory=set)
    room: list[int] = field(default_factory=lambda: [0])

    MAX_STATES = 100_000

    def __post_init__(self):
        for term in self.terms:
            self.term_at[self._insert(term, allowed_edits(term))] = term
        for stem in self.stems:
            self.stem_at.add(self._insert(stem, 0))
        self._forget()

    def _insert(self, term: str, edits: int) -> int:
        node = 0
        self.room[0] = max(self.room[0], edits)
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.room.append(0)
            node = self.children[node][letter]
            self.room[node] = max(self.room[node], edits)
        return node

    def _forget(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The state of these nodes and of those reached by leaving out letters of a term."""
        todo = list(reached)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                spent = reached[node] + 1
                if spent <= self.room[child] and spent < reached.get(child, 9):
                    reached[child] = spent
                    todo.append(child)
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, spent: int) -> None:
            if spent <= self.room[node] and spent < reached.get(node, 9):
                reached[node] = spent

        for node, spent in self.members[state]:
            reach(node, spent + 1)
            for own, child in self.children[node].items():
                reach(child, spent if own == letter else spent + 1)
        return self._state(reached) if reached else -1

    def match(self, word: str) -> float:
        """The weight of a word: that of a term, of a misspelled one, or 0."""
        state = self.start
        for letter in word:
            after = self.steps[state].get(letter)
            if after is None:
                if len(self.members) > self.MAX_STATES:
                    return self._match_afresh(word)
                after = self.steps[state][letter] = self._step(state, letter)
            if after < 0:
                return 0.0
            state = after
            if self.stem_at and any(spent == 0 and node in self.stem_at for node, spent in self.members[state]):
                return TERM_WEIGHT
        edits = [spent for node, spent in self.members[state]
                 if node in self.term_at and spent <= allowed_edits(self.term_at[node])]
        if not edits or word in self.harmless:
            return 0.0
        return TERM_WEIGHT if min(edits) == 0 else MISSPELLED_WEIGHT

    def _match_afresh(self, word: str) -> float:
        self._forget()
        return self.match(word)


def _quoted(text: str, start: int, end: int) -> bool:
    before = text[max(0, start - WINDOW_CHARS):start].rsplit("\n", 1)[-1]
    after = text[end:end + WINDOW_CHARS].split("\n", 1)[0]
    for opening, closing in QUOTES:
        if opening == closing:
            if before.count(opening) % 2 and closing in after:
                return True
        elif before.rfind(opening) > before.rfind(closing) and closing in after:
            return True
    return False


class Scorer:
    """Scores texts in one task; remembers which words match nothing."""

    MAX_REMEMBERED = 300_000

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.innocent: set[str] = set()

    def score(self, text: str) -> tuple[float, int]:
        """A probability that the text is toxic, and its number of matches."""
        lowered = text.lower()
        new = set(WORD.findall(lowered)) - self.innocent
        weights = {w: self.lexicon.match(w) for w in new}
        if len(self.innocent) > self.MAX_REMEMBERED:
            self.innocent = set()
        self.innocent.update(w for w, weight in weights.items() if not weight)
        found = []
        if any(weights.values()):
            for place, m in enumerate(WORD.finditer(lowered)):
                if weight := weights.get(m.group(), 0.0):
                    found.append((place, weight * (QUOTED if _quoted(lowered, *m.span()) else 1.0)))
        total = 0.0
        for k, (place, weight) in enumerate(found):
            near = (k > 0 and place - found[k - 1][0] <= WINDOW_WORDS) or (
                k + 1 < len(found) and found[k + 1][0] - place <= WINDOW_WORDS)
            total += weight * (1.0 if near else 0.85)
        return 1.0 / (1.0 + math.exp(min(THRESHOLD - total, 50.0))), len(found)


def _signatures(batches):
    """The least hashes of each text's words, under ``HASHES`` hash functions."""
    factors = np.random.default_rng(1).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            own = set(WORD.findall((text or "").lower())) or {""}
            hashes = np.fromiter((zlib.crc32(w.encode()) for w in own), np.uint64, len(own)) + np.uint64(1)
            mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            found.append(np.array([(mixed * f >> np.uint64(32)).min() for f in factors], dtype=np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays([batch["mark"], pa.array(found, pa.binary())], names=["mark", "signature"])


def group_copies(signatures: dict[int, bytes]) -> dict[int, int]:
    """For each text's mark, that of the family of near copies it belongs to."""
    family = {mark: mark for mark in signatures}

    def head(mark: int) -> int:
        while family[mark] != mark:
            family[mark] = mark = family[family[mark]]
        return mark

    first: dict[tuple[int, bytes], int] = {}
    for mark in sorted(signatures):
        own = np.frombuffer(signatures[mark], dtype=np.uint32)
        for at in range(0, HASHES, BAND):
            other = first.setdefault((at, own[at:at + BAND].tobytes()), mark)
            if head(other) != head(mark) and (np.frombuffer(signatures[other], dtype=np.uint32) == own).sum() >= COPY_HASHES:
                family[head(mark)] = head(other)
    return {mark: head(mark) for mark in family}


def _family_words(family: dict[int, int]):
    """Each word of each labelled text, with the text's family."""
    def rows(batches):
        for batch in batches:
            words, families, labels = [], [], []
            for text, mark, toxic in zip(*(batch[c].to_pylist() for c in ("text", "mark", "toxic"))):
                own = set(WORD.findall((text or "").lower()))
                words += own
                families += [family[mark]] * len(own)
                labels += [toxic] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(families, pa.int64()), pa.array(labels, pa.bool_())],
                names=["word", "family", "toxic"],
            )

    return rows


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn the lexicon from the documents that ``labels`` marks with 0 or 1."""
    known = labels.select(F.col(key).alias("key"), (F.col(label) > 0).alias("toxic")).dropna()
    known = known.groupBy("key").agg(F.max("toxic").alias("toxic"))
    n_labels = known.count()
    if n_labels > max_labelled:
        known = known.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(max_labelled / n_labels * 1_000_000))
    # At most about ``max_labelled`` small rows are broadcast; the texts stay where they are.
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(known), "key")
    rows = rows.select("text", "toxic", F.xxhash64("text").alias("mark"))
    signatures = rows.select("text", "mark").mapInArrow(_signatures, "mark long, signature binary").distinct()
    family = group_copies({row.mark: bytes(row.signature) for row in signatures.collect()})
    # However many copies a text has, its words count once.
    seen = rows.mapInArrow(_family_words(family), "word string, family long, toxic boolean").distinct().cache()
    evidence = seen.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"),
    ).cache()
    # A word of k unrelated texts has all of them toxic by chance with probability share^k.
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if share == 0.0:
        return Lexicon([], [])
    support = F.col("toxic") + F.col("clean")
    rivals = evidence.agg(*[F.count_if(support >= k).alias(str(k)) for k in EVIDENCE]).first()
    least = next((k for k in EVIDENCE if rivals[str(k)] * min(share, 0.5) ** k <= CHANCE_TERMS), EVIDENCE[-1])
    telling = (F.col("toxic") >= least) & (F.col("clean") <= MAX_CLEAN_SHARE * F.col("toxic"))
    terms = evidence.filter(telling).orderBy(F.desc("toxic"), "word").limit(MAX_TERMS)
    lengths = F.array(*[F.lit(n) for n in STEM_LENGTHS])

    def stems_of(words: DataFrame) -> DataFrame:
        cut = words.withColumn("n", F.explode(F.filter(lengths, lambda n: n < F.length("word"))))
        return cut.withColumn("stem", F.expr("substring(word, 1, n)"))

    toxic_stems = stems_of(seen.filter("toxic")).groupBy("stem").agg(
        F.count_distinct("family").alias("toxic"), F.count_distinct("word").alias("words")
    ).filter((F.col("toxic") >= least) & (F.col("words") >= MIN_STEM_WORDS))
    clean_stems = stems_of(evidence.filter("clean > 0")).groupBy("stem").agg(F.sum("clean").alias("clean"))
    stems = toxic_stems.join(clean_stems, "stem", "left").fillna(0, ["clean"]).filter(telling).orderBy(
        F.desc("toxic"), "stem").limit(MAX_TERMS).withColumnRenamed("stem", "word")
    support = {row.word: row.toxic for row in stems.collect()}
    # Of stems that say the same, the longest is the most specific.
    longer = {s for s in support if any(t != s and t.startswith(s) and support[t] >= 0.9 * support[s] for t in support)}
    chosen = sorted(set(support) - longer)
    chosen = [s for s in chosen if not any(s != t and s.startswith(t) for t in chosen)]
    lexicon = Lexicon([row.word for row in terms.collect()], chosen)

    def near_misses(batches):
        for batch in batches:
            yield batch.filter(pa.array([lexicon.match(w) == MISSPELLED_WEIGHT for w in batch["word"].to_pylist()], pa.bool_()))

    # Words of clean texts that resemble a term are words of their own.
    clean = evidence.filter(F.col("clean") > 0).select("word").mapInArrow(near_misses, "word string")
    harmless = frozenset(row.word for row in clean.collect())
    evidence.unpersist()
    seen.unpersist()
    return Lexicon(lexicon.terms, lexicon.stems, harmless)


def score(spark: SparkSession, lexicon: Lexicon, text: Column) -> Column:
    """A struct of ``score`` (0 to 1) and ``matches`` for each text."""
    shared = spark.sparkContext.broadcast((lexicon.terms, lexicon.stems, lexicon.harmless))
    scorers: list[Scorer] = []

    @F.arrow_udf("score double, matches int")
    def judge(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(Scorer(Lexicon(*shared.value)))
        found = [scorers[0].score(x.as_py() or "") for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.int32())],
            names=["score", "matches"],
        )

    return judge(text)
