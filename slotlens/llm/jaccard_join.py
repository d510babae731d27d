"""Exact near-duplicate join of documents by the Jaccard similarity of their word shingles.

1. Every shingle learns how many documents hold it.  Two documents can only be
   similar if most shingles of each are shared, so most documents end here.
2. The rest meet in tiles, one per rare shared shingle and band of set sizes.
   Ordered from rare to common, the first quarter of two similar sets has a
   shingle in common, so no similar pair is missed.
3. In each tile, every document is first compared with one leader.  That ties
   large groups of copies together with one comparison per member.
4. Tiles that still hold unconnected documents compare their members through
   hashed bitmaps, whose bit counts bound the overlap from above, in blocks of
   bounded size.  Pairs that pass are verified on their sorted shingle arrays.

Shingles are 48-bit hashes.  Sets of null or blank texts are empty and linked
with nothing.  Rows that share an id are one node and share a component; rows
without an id are linked with nothing and have a null component.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import BinaryType

from slotlens.llm.common import cut_lineage
from slotlens.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BLOCK_ROWS = 2048

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, A-Z in lower case.

    A text of fewer words has one hash, of all its words; a blank one has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(~space & np.concatenate([[True], space])[:-1])
    if not len(starts):
        return np.empty(0, dtype=np.int64)
    raw, space, starts = raw[starts[0]:], space[starts[0]:], starts - starts[0]
    places = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    letters = np.where(space, 0, raw.astype(np.uint64) + np.uint64(1))
    words = _mix(np.add.reduceat(letters * _POWERS[places & 0xFFFF], starts))
    if len(words) < size:
        size = len(words)
    last = len(words) - size + 1
    found = np.full(last, size, dtype=np.uint64)
    for k in range(size):
        found = _mix(found + words[k:k + last])
    return np.unique(found >> np.uint64(16)).astype(np.int64)


def count_shingles(text: Column) -> Column:
    """The size of each text's shingle set."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(shingles(x.as_py())) for x in texts], pa.int64())

    return count(text)


def _shingle_rows(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [shingles(x.as_py()) for x in part["text"]]
            sizes = np.array([len(x) for x in sets])
            if sizes.sum():
                yield pa.RecordBatch.from_pydict({
                    "doc": pa.array(np.repeat(part["doc"].to_numpy(zero_copy_only=False), sizes)),
                    "n": pa.array(np.repeat(sizes, sizes)),
                    "shingle": pa.array(np.concatenate(sets)),
                })


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (a + b - overlap)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough.  Both sides of a pair are looked up by their id."""
    left = sets.select(F.col("doc").alias("a"), F.col("n").alias("na"), F.col("shared").alias("sa"))
    right = sets.select(F.col("doc").alias("b"), F.col("n").alias("nb"), F.col("shared").alias("sb"))
    overlap = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").filter(_similar(overlap, F.col("na"), F.col("nb"), percent)).select("a", "b")


def bitmap(values: np.ndarray, bits: int) -> np.ndarray:
    """For each bit, whether an odd number of the values fall on it, packed into bytes."""
    return np.packbits((np.bincount(values % bits, minlength=bits) & 1).astype(bool))


def _bits(band: int) -> int:
    """Bitmap width for the sets of a size band: at least twice as many bits as members."""
    return 1 << max(8, math.ceil((band + 2) * math.log2(4 / 3)) + 1)


@F.arrow_udf(BinaryType())
def _bitmaps(sets: pa.Array, bands: pa.Array) -> pa.Array:
    """Each set's bitmap, as wide as its tile's size band asks for."""
    return pa.array([bitmap(np.asarray(x.values), _bits(b.as_py())).tobytes() for x, b in zip(sets, bands)], pa.binary())


def _compare_block(percent: int):
    """Pairs of one block of a tile whose bitmaps allow enough overlap."""

    def compare(block: pa.Table) -> pa.Table:
        doc, part, n = (block[c].to_numpy() for c in ("doc", "component", "n"))
        own, probe = block["own"].to_numpy(zero_copy_only=False), block["probe"].to_numpy(zero_copy_only=False)
        size = block["held"].to_numpy()
        maps = np.frombuffer(b"".join(block["bits"].to_pylist()), dtype=np.uint64).reshape(len(block), -1)
        found_a, found_b = [], []
        for i in np.flatnonzero(probe):
            other = np.flatnonzero((part != part[i]) & (own | own[i])
                                   & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])))
            if len(other):
                apart = np.bitwise_count(maps[other] ^ maps[i]).sum(axis=1, dtype=np.int64)
                most = (size[other] + size[i] - apart) // 2
                other = other[100 * most >= percent * (n[other] + n[i] - most)]
                found_a.append(np.full(len(other), doc[i]))
                found_b.append(doc[other])
        a = np.concatenate(found_a) if found_a else np.empty(0, dtype=np.int64)
        b = np.concatenate(found_b) if found_b else np.empty(0, dtype=np.int64)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return compare


def near_duplicate_components(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                              percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc, component)`` for every document that is linked with another one.

    Two documents are linked if their common shingles are at least ``percent``
    hundredths of all shingles of both; a component's id is its smallest document id.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).filter("doc is not null")
    postings = rows.mapInArrow(_shingle_rows, "doc long, n long, shingle long")
    # The rarity class goes above the 48 bits of the hash, so that sorting puts rare shingles first.
    rarity = F.least(F.floor(F.log2(F.col("held_by"))), F.lit(30)).cast("long")
    shared = (
        postings.withColumn("held_by", F.count("*").over(W.partitionBy("shingle"))).filter("held_by > 1")
        .select("doc", "n", F.shiftleft(rarity, 48).bitwiseOR(F.col("shingle")).alias("shingle"))
    )
    # A similar partner holds at least ``percent`` hundredths of a set.
    sets = cut_lineage(spark, shared.groupBy("doc", "n").agg(F.sort_array(F.collect_set("shingle")).alias("shared"))
                       .filter(100 * F.size("shared") >= percent * F.col("n")))

    # Equal sets are one class, named by its smallest document.
    # Sets with shingles of their own differ from all others and keep their own mark.
    own = F.when(F.size("shared") < F.col("n"), F.col("doc").cast("string")).otherwise("")
    marks = [F.xxhash64("shared", own).alias("mark"), F.xxhash64(own, F.reverse("shared")).alias("mark2")]
    classes = sets.groupBy(*marks, "n").agg(F.min("doc").alias("doc"))
    copies = sets.select("doc", "n", *marks).join(
        classes.withColumnRenamed("doc", "b"), ["mark", "mark2", "n"]).select(F.col("doc").alias("a"), "b")
    sets = cut_lineage(spark, sets.join(classes.select("doc", "n"), ["doc", "n"], "left_semi"))

    band = F.floor(F.log("n") / math.log(4 / 3)).cast("int")
    needed = F.ceil(F.col("n") * percent / 100)
    first = (F.size("shared") - needed + 1).cast("int")
    members = sets.withColumn("band", band).select("doc", "n", "band", F.explode(F.slice("shared", F.lit(1), first)).alias("tile"))

    # One comparison per member and tile: with the tile's leader in the same or the next band.
    leaders = members.groupBy("tile", "band").agg(F.min("doc").alias("b"))
    near = leaders.unionByName(leaders.withColumn("band", F.col("band") - 1))
    pairs = members.join(near, ["tile", "band"]).filter("doc != b").select(
        F.greatest("doc", "b").alias("a"), F.least("doc", "b").alias("b")).distinct()
    ties = cut_lineage(spark, _verify(pairs, sets, percent))
    tied = connected_components(spark, ties)

    # Tiles whose members are not all connected yet; each row also stands in the band below its own.
    placed = members.join(tied, F.col("doc") == F.col("node"), "left").select(
        "doc", "n", "tile", "band", F.coalesce("component", "doc").alias("component"))
    placed = placed.withColumn("own", F.lit(True)).unionByName(
        placed.withColumns({"own": F.lit(False), "band": F.col("band") - 1}))
    tiles = placed.groupBy("tile", "band").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count_if("own").alias("owned"),
        F.min_by("component", "doc").alias("main"), F.count("*").alias("n_all"),
    ).filter("least < most and owned > 0")
    open_rows = placed.join(tiles, ["tile", "band"]).withColumn("probe", F.col("component") != F.col("main"))
    # Blocks hold bitmaps; the sets themselves are read again only for the pairs that remain.
    open_rows = open_rows.join(sets.select("doc", "n", "shared"), ["doc", "n"]).select(
        "tile", "band", "doc", "n", "component", "own", "probe", "n_all", F.size("shared").cast("long").alias("held"),
        _bitmaps(F.col("shared"), F.col("band")).alias("bits"))
    # Documents outside the tile's main component are compared with all: a grid of blocks.
    blocks = F.ceil(F.col("n_all") / BLOCK_ROWS).cast("int")
    spot = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    grid = F.sequence(F.lit(0), blocks - 1)
    as_target = open_rows.select("*", F.explode(grid).alias("row"), spot.alias("column")).withColumn("probe", F.lit(False))
    as_probe = open_rows.filter("probe").select("*", spot.alias("row"), F.explode(grid).alias("column"))
    candidates = as_target.unionByName(as_probe).drop("n_all").groupBy("tile", "band", "row", "column").applyInArrow(
        _compare_block(percent), "a long, b long")
    late = _verify(candidates.distinct(), sets, percent)
    return connected_components(spark, ties.unionByName(late).unionByName(copies)).withColumnRenamed("node", "doc")


def link_documents(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                   percent: int = MIN_PERCENT) -> DataFrame:
    """Every row's id, the size of its shingle set and the smallest id reachable by links."""
    found = near_duplicate_components(spark, docs, key, text, percent)
    rows = docs.select(F.col(key), count_shingles(F.col(text)).alias("n_shingles"))
    return rows.join(found, rows[key] == found["doc"], "left").select(
        rows[key], "n_shingles", F.coalesce("component", rows[key]).alias("component_id"))


def keep_first(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
               percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate of smaller id in their component."""
    found = near_duplicate_components(spark, docs, key, text, percent)
    later = found.filter("doc != component").select(F.col("doc").alias("__later"))
    return docs.join(later, docs[key] == later["__later"], "left_anti")
