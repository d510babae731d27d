"""Spelling variants against a comparison of all pairs of words.  The texts are made up."""

import random
from collections import Counter

from slotlens.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(count, factor=10):
    rows = {}
    for word, n in count.items():
        near = [w for w in count if one_edit(word, w)]
        best = min(near, key=lambda w: (-count[w], w), default=None)
        form = best if best and count[best] >= factor * n else None
        rows[word] = (form, n, len(near), count[form] if form else None)
    out = set()
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.add((word, row[0], root, *row[1:]))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    count = {"": 0}
    for _ in range(60):
        word, n = "".join(rng.choices("abcdeüÿé", k=rng.randint(1, 12))), rng.choice((3, 40, 5000))
        for _ in range(9):
            count[word] = n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ü", word[at] * 2]) + word[at + rng.randint(0, 1):] or "a"
            n = max(1, n // rng.choice((1, 10, 12)))
    del count[""]
    words = spark.createDataFrame(list(count.items()), "word string, n long")
    found = {tuple(r) for r in spelling.group_variants(spark, words).collect()}
    assert found == plain_variants(count)
    assert any(form and form != root for _, form, root, *_ in found)


def test_words_are_runs_of_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = [None, "", "Straße-straße STRAßE3straße", "Élevage élevage×élevages", "x" * 50_000, "short word", "x" * 50_000, "naïveté_naïveté"]
    docs = spark.createDataFrame([(t, "k") for t in texts], "text string, word string")
    found = {r.word: r.n for r in spelling.count_words(docs, min_letters=6).collect()}
    want = Counter()
    for text in texts:
        want.update(w.encode().lower().decode() for w in spelling.LETTERS.findall(text or "") if len(w) >= 6)
    assert found == {w: n for w, n in want.items() if n >= 2} and found["straße"] == 4
    assert spelling.group_variants(spark, spelling.count_words(docs.limit(0))).count() == 0
