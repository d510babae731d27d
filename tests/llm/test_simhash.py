"""SimHash fingerprints and their links against a comparison of all pairs.  The texts are made up."""

import random

import numpy as np
import xxhash

from slotlens.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
             .translate(dict.fromkeys([*range(9, 14)], " ")).split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, radius=3):
    """The smallest place that links reach, by comparing every two codes."""
    codes = np.array(codes, dtype=np.uint64)
    near = [np.flatnonzero(np.bitwise_count(codes ^ c) <= radius) for c in codes]
    label = np.arange(len(codes))
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            return label
        label = new


def clouds(rng, centres, size, flips):
    """Codes around some centres, each with a few bits flipped."""
    found = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        found |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))) for _ in range(size)}
    return sorted(found)


def test_fingerprints_equal_a_direct_count():
    for text in (None, "", " \n", "One", "one two", "A b\tC  d e É é", "x y " * 300, "z" * 9000):
        assert simhash.fingerprint(text and text.encode()) % 2**64 == plain_fingerprint(text)


def test_trees_link_what_a_comparison_of_all_pairs_links():
    rng = random.Random(1)
    for centres, size, flips in ((300, 1, 0), (20, 40, 2), (3, 400, 5), (1, 1500, 4)):
        codes = clouds(rng, centres, size, flips)
        rng.shuffle(codes)
        found = simhash.linked_groups(np.zeros(len(codes), dtype=np.int64), np.array(codes, dtype=np.uint64).view(np.int64))
        assert (found == plain_groups(codes)).all()
    assert len(simhash.linked_groups(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))) == 0


def test_links_cross_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FOREST_ROWS", 50)
    codes = clouds(random.Random(2), 40, 12, 4)
    rows = [(int(c),) for c in np.array(codes, dtype=np.uint64).view(np.int64)]
    found = dict(tuple(r) for r in simhash.link_fingerprints(spark, spark.createDataFrame(rows, "code long")).collect())
    want = plain_groups(codes)
    groups = {}
    for (code,), label in zip(rows, want.tolist()):
        groups.setdefault(label, set()).add(found.get(code, code))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_components_of_documents(spark):
    rng = random.Random(3)
    body = [" ".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(6)]
    rows = [(k, body[k % 6] + " end" * (k % 3)) for k in range(40)]
    rows += [(None, body[0]), (90, None), (91, " \n"), (92, ""), (93, "Two words"), (3, body[3]), (2, "another text of the same id")]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component_id string, code int")
    found = simhash.near_duplicates(spark, docs).collect()
    codes = [plain_fingerprint(t) for _, t in rows]
    label = plain_groups(codes)
    want = [(d, code, min((rows[k][0] for k in np.flatnonzero(label == own) if rows[k][0] is not None)) if d is not None else None)
            for (d, _), code, own in zip(rows, codes, label)]
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=repr) == sorted(want, key=repr)
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0
