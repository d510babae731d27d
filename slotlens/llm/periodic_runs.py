"""Find passages that repeat the same words over and over, and collapse them to one turn.

A run is a stretch of consecutive words in which words one period apart are
equal, and which no neighbouring word extends.  Runs are read off a suffix
automaton of the text.  Its nodes are colored with the place where their strings
ended last.  Each further word recolors the path of everything that ends with it.
Where a string on that path, of length L, ended d words before, the last L + d
words have period d.

Only passages in which every word returns often enough for a run are given an
automaton.  Words that are too rare for that can't be part of a run, so texts are
first cut at them, again and again until nothing more falls away.

A null text has no words and no runs, and collapses to an empty text.  Repeated
rows are treated alike; the key may be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_TURNS = 4

RUN = "struct<start:long,length:long,period:long>"
RESULT = f"struct<n_words:long,runs:array<{RUN}>,collapsed:string>"


def passages(words: np.ndarray, turns: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Start and words of each passage whose words all occur at least ``turns`` times in it."""
    waiting = [(0, words)]
    while waiting:
        start, part = waiting.pop()
        if len(part) < least:
            continue
        _, number, count = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[number] < turns)
        if not len(rare):
            yield start, number
            continue
        ends = np.concatenate([[-1], rare, [len(part)]])
        for k in np.flatnonzero(np.diff(ends) > least):
            waiting.append((start + int(ends[k]) + 1, part[ends[k] + 1:ends[k + 1]]))


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and longest lengths by state, and the state of each prefix."""
    link, length, moves, last, prefix = [-1], [0], [{}], 0, []
    for n, word in enumerate(words, 1):
        state = len(link)
        link.append(0)
        length.append(n)
        moves.append({})
        at, last = last, state
        prefix.append(state)
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at < 0:
            continue
        target = moves[at][word]
        if length[target] > length[at] + 1:
            # Shorter strings of the target now end at one more place, so they get a state of their own.
            split = len(link)
            link.append(link[target])
            length.append(length[at] + 1)
            moves.append(dict(moves[target]))
            link[target] = split
            while at >= 0 and moves[at].get(word) == target:
                moves[at][word] = split
                at = link[at]
            target = split
        link[state] = target
    return link, length, prefix


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """For each state the top of its heavy path, in the tree that the links form."""
    order = np.argsort(length, kind="stable").tolist()[1:]
    weight, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order):
        up = link[state]
        weight[up] += weight[state]
        if not heavy[up] or weight[state] > weight[heavy[up]]:
            heavy[up] = state
    top = [0] * len(link)
    for state in order:
        up = link[state]
        top[state] = top[up] if up and heavy[up] == state else state
    return top


def runs_of(words: list[int], turns: int = MIN_TURNS, least: int = MIN_WORDS) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of every run with at least ``turns`` periods and ``least`` words.

    A path from a state to the root crosses few heavy paths.  On each, the
    colors lie in layers, and a new word covers the layers from the top down to
    where it enters.  Of each color only the deepest place counts, which is met first.
    """
    link, length, prefix = automaton(words)
    top = _heavy_paths(link, length)
    layers: dict[int, list[tuple[int, int]]] = {}
    for end, state in enumerate(prefix):
        last = None
        while state > 0:
            path, depth, covered = layers.setdefault(top[state], []), length[state], 0
            seen = []
            while path and path[-1][0] <= depth:
                seen.append(path.pop())
                covered = seen[-1][0]
            if path and covered < depth:
                seen.append((depth, path[-1][1]))
            path.append((depth, end))
            for common, before in reversed(seen):
                if before == last:
                    continue
                last, period = before, end - before
                if common >= (turns - 1) * period and common + period >= least and (
                        end + 1 == len(words) or words[end + 1] != words[end + 1 - period]):
                    yield end + 1 - common - period, common + period, period
            state = link[top[state]]


def collapse(text: bytes | None, turns: int = MIN_TURNS, least: int = MIN_WORDS) -> dict:
    """A text's number of words, its runs by start and period, and its words without the later turns."""
    # Splitting bytes cuts at space and \t to \r only.
    words = (text or b"").split()
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    found = sorted(
        ((start + first, length, period) for start, part in passages(coded, turns, least)
         for first, length, period in runs_of(part.tolist(), turns, least)),
        key=lambda run: (run[0], run[2]))
    if found:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        kept_words = [words[k] for k in np.flatnonzero(kept)]
    else:
        kept_words = words
    return {"n_words": len(words), "runs": [dict(zip(("start", "length", "period"), run)) for run in found],
            "collapsed": b" ".join(kept_words).decode("utf-8", "replace")}


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", turns: int = MIN_TURNS,
              least: int = MIN_WORDS) -> DataFrame:
    """Every row's key, ``n_words``, ``runs`` in order of start and period, and ``collapsed`` text.

    ``turns`` (2 or more) is how often the period must fit into a run, ``least`` its
    number of words.  The collapsed text joins with single spaces the words that
    are in no run after its first turn.
    """

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
        return pa.array([collapse(x.as_py(), turns, least) for x in texts], kind)

    found = docs.select(F.col(key), search(F.col(text).cast("binary")).alias("__found"))
    return found.select(F.col(key), "__found.n_words", "__found.runs", "__found.collapsed")
