"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments of 16 bits, and every segment's value is indexed.  A
search looks up the values within a small radius of each of its own segments.  If two
codes differ in fewer bits than segments times (radius + 1), some segment
differs in at most ``radius`` bits, so all such codes have been seen.  The radius
grows, for the queries that need it, until the k-th verified distance lies
within that bound.

Most values within a larger radius belong to no code.  Tasks know which values
exist from a bitmap of 8 KiB a segment and look up only those.  Of the segments
that lead to a code only the closest one counts, so every pair is met once.

Equal codes are indexed once.  Ties go to the smaller id.  Rows with a null id or
vector, or an empty vector, are neither searched nor found; repeated rows count
once.  If fewer than k rows exist, all are returned.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slotlens.llm.common import cut_lineage

SEGMENT_BITS = 16
MAX_BITS = 64
# Values that a task tries at once.
TRIED = 2_000_000


def sign_codes(vectors: DataFrame, key: str, vector: str, bits: int) -> DataFrame:
    """``(id, code)``: the signs of the first ``bits`` (at most 64) dimensions as an integer."""
    code = F.aggregate(F.slice(F.col(vector), 1, bits), F.lit(0).cast("long"),
                       lambda a, x: F.shiftleft(a, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long")))
    return vectors.filter(F.col(key).isNotNull() & (F.size(vector) > 0)).select(F.col(key).alias("id"), code.alias("code")).distinct()


def _segment(code: Column, number: int) -> Column:
    return F.shiftrightunsigned(code, number * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int")


def _segments(code: Column, count: int) -> Column:
    return F.posexplode(F.array(*[_segment(code, s) for s in range(count)])).alias("segment", "value")


def _existing(index: DataFrame, segments: int) -> np.ndarray:
    """For each segment and value, whether the index has it."""
    found = np.zeros((segments, 1 << SEGMENT_BITS), dtype=bool)
    place = F.col("value").cast("long") + 1
    half = 1 << (SEGMENT_BITS - 1)
    for segment, bucket, bits in index.groupBy("segment", F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        found[segment, (bucket - 1) * half:bucket * half] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
    return found


def _probes(waiting: DataFrame, existing, segments: int, radius: int) -> DataFrame:
    """Existing values that differ from a waiting query's segment in exactly ``radius`` bits."""
    flips = np.array([sum(1 << b for b in flipped) for flipped in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)

    def rows(batches):
        for batch in batches:
            codes, worst = batch["query"].to_numpy(), batch["worst"].to_numpy()
            step = max(1, TRIED // len(flips))
            for at in range(0, len(codes), step):
                part = codes[at:at + step]
                for segment in range(segments):
                    own = part >> (segment * SEGMENT_BITS) & ((1 << SEGMENT_BITS) - 1)
                    values = own[:, None] ^ flips
                    which, place = np.nonzero(existing.value[segment][values])
                    yield pa.RecordBatch.from_pydict({
                        "query": pa.array(part[which]), "worst": pa.array(worst[at:at + step][which]), "segment": pa.array(np.full(len(which), segment, dtype=np.int32)),
                        "value": pa.array(values[which, place].astype(np.int32))})

    return waiting.select("query", "worst").mapInArrow(rows, "query long, worst int, segment int, value int")


def search(spark: SparkSession, codes: DataFrame, queries: DataFrame, k: int = 10, bits: int = MAX_BITS) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries``: both are ``(id, code)`` with codes of ``bits`` bits.

    Columns: ``query_id``, ``neighbour_id``, ``distance`` and ``rank`` from 1.
    """
    segments = -(-bits // SEGMENT_BITS)
    # Of equal codes, no search can return more than the k smallest ids.
    members = cut_lineage(spark, codes.withColumn("place", F.row_number().over(W.partitionBy("code").orderBy("id")))
                          .filter(F.col("place") <= k).drop("place"))
    classes = members.groupBy("code").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    index = cut_lineage(spark, classes.select("*", _segments(F.col("code"), segments)))
    existing = spark.sparkContext.broadcast(_existing(index, segments))
    asked = cut_lineage(spark, queries.select(F.col("code").alias("query")).distinct())
    # The distance that a code may have at most to be among a query's nearest.
    waiting, seen = asked.withColumn("worst", F.lit(bits)), None
    for radius in range(SEGMENT_BITS + 1):
        differing = F.col("query").bitwiseXOR(F.col("code"))
        closest = F.least(*[F.bit_count(_segment(differing, s)) * segments + s for s in range(segments)])
        # The number of probes is unknown before they are made, so they are never broadcast.
        found = _probes(waiting, existing, segments, radius).hint("merge").join(index, ["segment", "value"]).filter(
            (closest == F.lit(radius * segments) + F.col("segment")) & (F.bit_count(differing) <= F.col("worst"))
        ).select("query", "code", "least", "rows", F.bit_count(differing).alias("distance"))
        # Each class stands for one row at least, so the k nearest classes hold the k nearest rows.
        near = found if seen is None else found.unionByName(seen)
        nearest = W.partitionBy("query").orderBy("distance", "least")
        seen = cut_lineage(spark, near.withColumn("near", F.row_number().over(nearest)).filter(F.col("near") <= k).drop("near"))
        covered = segments * (radius + 1) - 1
        reached = seen.groupBy("query").agg(
            F.sum(F.when(F.col("distance") <= covered, F.col("rows")).otherwise(0)).alias("verified"),
            F.when(F.count("*") == k, F.max("distance")).otherwise(bits).alias("worst"))
        waiting = cut_lineage(spark, asked.join(reached, "query", "left").filter(
            F.coalesce("verified", F.lit(0)) < k).select("query", F.coalesce("worst", F.lit(bits)).alias("worst")))
        if waiting.isEmpty():
            break
    ranked = seen.select("query", "code", "distance").join(members, "code").withColumn(
        "rank", F.row_number().over(W.partitionBy("query").orderBy("distance", "id"))).filter(F.col("rank") <= k)
    return queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(ranked, "query").select(
        "query_id", F.col("id").alias("neighbour_id"), "distance", "rank")
