"""Periodic runs against a direct search of every period.  The texts are made up."""

import random

import pytest

from slotlens.llm import periodic_runs


def plain_runs(words, turns=4, least=6):
    """Every stretch that keeps a period and can't grow, found period by period."""
    found = {}
    for period in range(1, len(words) // turns + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least, turns * period):
                found.setdefault((at, length), period)
            at = max(end, at) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(rng):
    for _ in range(250):
        words = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            turn = rng.choices("abcdefgh", k=rng.randint(1, 9))
            words += (turn * 9)[:rng.randint(1, 9 * len(turn))] + rng.choices("abxyz", k=rng.randint(0, 4))
        yield words


@pytest.mark.parametrize("turns, least", [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_a_direct_search(turns, least):
    for words in texts(random.Random(turns)):
        found = periodic_runs.collapse(" ".join(words).encode(), turns, least)
        runs = [(r["start"], r["length"], r["period"]) for r in found["runs"]]
        want = plain_runs(words, turns, least)
        assert sorted(runs) == want and runs == sorted(runs, key=lambda r: (r[0], r[2]))
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert found["collapsed"].split() == [w for k, w in enumerate(words) if k not in dropped]


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, " \t\n", "x"), (3, "a b c\x1cd", "x"), (4, "ja nein " * 30_000, "x"),
            (5, "w" * 100_000, "x"), (6, "one  two\nthree", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found}
    assert (by[None].n_words, by[None].runs, by[None].collapsed) == (0, [], "") and by[2].collapsed == ""
    assert by[3].n_words == 2 and by[6].collapsed == "one two three"
    assert [tuple(r) for r in by[4].runs] == [(0, 60_000, 2)] and by[4].collapsed == "ja nein"
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
