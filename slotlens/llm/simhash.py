"""Near duplicates by SimHash fingerprints, linked through BK-trees.

A fingerprint has 64 bits.  Each is the majority among the hashes of a text's
three-word shingles.  Texts link if their fingerprints differ in few bits.

1. Equal fingerprints are one class, however many texts have them.
2. Classes meet in shards.  Fingerprints that differ in at most ``radius`` bits
   agree on one of ``radius + 1`` pieces, and of the bits that are left again on
   one of as many pieces.  A shard holds the classes that agree on both pieces,
   so every link lies inside a shard and shards stay small at any corpus size.
3. A task grows the BK-trees of its shards, where a child stands under its
   parent by their distance, and looks every class up along the edges that lie
   within the radius.  Subtrees that are already linked with the searcher are
   passed over, so a large group of near copies takes neither a search nor an
   output row per pair.

Null texts and texts without words have fingerprint zero and link like any
other.  Rows without an id keep their fingerprint, but name no component.  Rows
that repeat an id are judged by their own text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from slotlens.llm.common import cut_lineage
from slotlens.llm.components import connected_components

SHINGLE_WORDS = 3
BITS = 64
RADIUS = 3
HASH_SEED = 42
# Shingles whose bits are counted at once, and rows whose trees a task grows together.
BLOCK_SHINGLES = 1 << 16
FOREST_ROWS = 200_000


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a UTF-8 text as a signed integer, A-Z read in lower case."""
    from xxhash import xxh64_digest

    # Splitting bytes cuts at space and \t to \r only.
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(SHINGLE_WORDS, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), BLOCK_SHINGLES):
        hashes = b"".join([xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans[at:at + BLOCK_SHINGLES]])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(x.as_py()) for x in texts], pa.int64())


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the groups of each ``a`` and ``b`` became one; a group's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        label = label.copy()
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def linked_groups(shard: np.ndarray, code: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each code, the first row that links reach inside its shard.

    ``shard`` is sorted, and codes differ within a shard.  Trees of all shards grow
    at once, level by level: of the codes that wait at the same place the first
    becomes a node, and the others go on to its child at their distance.
    """
    n, code = len(code), code.view(np.uint64)
    rows = np.arange(n)
    label, parent, edge = rows, np.full(n, -1), np.zeros(n, dtype=np.int64)
    waiting, place, levels = rows, shard, []
    while len(waiting):
        _, first, group = np.unique(place, return_index=True, return_inverse=True)
        levels.append(waiting[first])
        node = waiting[first][group]
        rest = waiting != node
        waiting, node = waiting[rest], node[rest]
        apart = np.bitwise_count(code[waiting] ^ code[node]).astype(np.int64)
        label = _merge(label, waiting[apart <= radius], node[apart <= radius])
        parent[waiting], edge[waiting] = node, apart
        place = node * (BITS + 1) + apart

    address = parent * (BITS + 1) + edge
    children = np.setdiff1d(rows, levels[0]) if n else rows
    children = children[np.argsort(address[children], kind="stable")]
    address = address[children]
    _, first, group = np.unique(shard, return_index=True, return_inverse=True)
    rank, root = rows - first[group], first[group]
    # A few codes of each shard search first.  What they link, the many after them pass over.
    start, stop = 0, 1
    while n and start <= rank.max():
        least, most = label.copy(), label.copy()
        for level in reversed(levels[1:]):
            np.minimum.at(least, parent[level], least[level])
            np.maximum.at(most, parent[level], most[level])
        seeker = np.flatnonzero((rank >= start) & (rank < stop))
        node, found = root[seeker], []
        while len(seeker):
            own = label[seeker]
            other = (least[node] != own) | (most[node] != own)
            seeker, node = seeker[other], node[other]
            apart = np.bitwise_count(code[seeker] ^ code[node]).astype(np.int64)
            found.append((seeker[apart <= radius], node[apart <= radius]))
            low = np.searchsorted(address, node * (BITS + 1) + np.maximum(apart - radius, 0))
            high = np.searchsorted(address, node * (BITS + 1) + np.minimum(apart + radius, BITS), side="right")
            width = high - low
            seeker = np.repeat(seeker, width)
            node = children[np.repeat(low - np.cumsum(width) + width, width) + np.arange(len(seeker))]
        if found:
            label = _merge(label, *map(np.concatenate, zip(*found)))
        start, stop = stop, 2 * stop
    return label


def _link_shards(radius: int):
    """Links that tie each group of a shard together, from rows sorted by shard."""

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        shard, code = table["shard"].to_numpy(), table["code"].to_numpy()
        label = linked_groups(shard, code, radius)
        tied = label != np.arange(len(label))
        return pa.RecordBatch.from_pydict({"a": code[tied], "b": code[label[tied]]})

    def run(batches):
        held, size = [], 0
        for batch in batches:
            if batch.num_rows and size >= FOREST_ROWS:
                shard = batch["shard"].to_numpy()
                same = int(np.searchsorted(shard, held[-1]["shard"][-1].as_py(), side="right"))
                held.append(batch.slice(0, same))
                if same == batch.num_rows:
                    continue
                yield links(held)
                held, size, batch = [], 0, batch.slice(same)
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
        if held:
            yield links(held)

    return run


def _pieces(code: Column, width: int, parts: int) -> list[tuple[Column, int, Column, int]]:
    """Each piece of the lowest ``width`` bits, and the bits that it leaves, both with their widths."""
    out = []
    for k in range(parts):
        low, high = width * k // parts, width * (k + 1) // parts
        piece = F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        rest = code.bitwiseAND(F.lit((1 << low) - 1))
        if high < width:
            rest = rest.bitwiseOR(F.shiftleft(F.shiftrightunsigned(code, high), low))
        out.append((piece, high - low, rest, width - (high - low)))
    return out


def _shards(code: Column, radius: int) -> Column:
    """The numbers of all shards that a fingerprint belongs to."""
    found = []
    for piece, _, rest, left in _pieces(code, BITS, radius + 1):
        for inner, width, _, _ in _pieces(rest, left, radius + 1):
            pair = F.shiftleft(piece, width).bitwiseOR(inner)
            found.append(pair * F.lit((radius + 1) ** 2) + F.lit(len(found)))
    return F.array(*found)


def link_fingerprints(spark: SparkSession, codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(node, component)`` for every one of the distinct ``codes(code)`` that links with another.

    ``radius`` is at least 1.
    """
    shards = codes.select(F.explode(_shards(F.col("code"), radius)).alias("shard"), "code")
    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_link_shards(radius), "a long, b long")
    return connected_components(spark, links)


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                    radius: int = RADIUS) -> DataFrame:
    """Every row's id, fingerprint and the smallest id that links reach from it, in ``component_id``."""
    rows = cut_lineage(spark, docs.select(F.col(key), _fingerprints(F.col(text).cast("binary")).alias("fingerprint")))
    classes = cut_lineage(spark, rows.groupBy(F.col("fingerprint").alias("code")).agg(F.min(key).alias("least")))
    tied = link_fingerprints(spark, classes.select("code"), radius)
    named = classes.join(tied, classes["code"] == tied["node"], "left").select(
        "code", "least", F.coalesce("component", "code").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.select("code", "component").join(names, "component").select("code", "component_id")
    return rows.join(found, rows["fingerprint"] == found["code"]).select(
        rows[key], "fingerprint", F.when(rows[key].isNotNull(), F.col("component_id")).alias("component_id"))
