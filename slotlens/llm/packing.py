"""Pack documents into fixed-length training sequences by a histogram of lengths.

Documents are tokenized once and cut into full sequences and a remainder.  The
histogram of piece lengths, whose size the sequence length bounds, is packed
shortest-pack-first: lengths go from longest to shortest, each into the
shortest packs that still have room.  The result is a set of patterns (piece
lengths that share a sequence) with counts.  Pieces are joined to them by their
rank among pieces of the same length, so no step orders the corpus as a whole.

A null text counts as empty; every document ends with one end token, so an
empty one is a piece of length 1.  Repeated rows are packed separately.
"""

from __future__ import annotations

import heapq
import json
import struct
import zlib
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slotlens.llm.bpe import SPLIT_PATTERN
from slotlens.llm.common import cut_lineage

SEQUENCE_TOKENS = 1024
END_ID = 0

PIECES = "key long, start long, length long, ids_crc32 long, doc_tokens long"


def byte_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a byte-level BPE tokenizer file, without its special tokens.

    Such a file writes each byte as a character: printable ones as themselves, the
    others in order as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["id"] for token in stored.get("added_tokens", [])}
    return {bytes(map(byte_of.__getitem__, token)): number
            for token, number in stored["model"]["vocab"].items() if number not in special}


def text_coder(path: str) -> Callable[[str], bytes]:
    """Gives a text's token ids as little-endian unsigned 32-bit integers."""
    import tiktoken

    coder = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_ranks(path), special_tokens={})

    def encode(text: str) -> bytes:
        ids = coder.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


def shortest_pack_first(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths with the number of sequences that follow each.

    ``histogram`` counts the pieces of each length.  Packs that hold the same
    lengths are kept as one pattern with a count.
    """
    packs: list[tuple[int, tuple[int, ...], int]] = []  # a heap: total length, lengths, count
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        grown = []
        while left and packs and packs[0][0] + length <= size:
            total, lengths, count = heapq.heappop(packs)
            used = min(left, count)
            grown.append((total + length, (*lengths, length), used))
            if count > used:
                heapq.heappush(packs, (total, lengths, count - used))
            left -= used
            if not left or not packs or packs[0][0] + length > size:
                for pack in grown:
                    heapq.heappush(packs, pack)
                grown = []
        for pack in grown:
            heapq.heappush(packs, pack)
        if left:
            each = max(1, size // length)
            full, rest = divmod(left, each)
            if full:
                heapq.heappush(packs, (each * length, (length,) * each, full))
            if rest:
                heapq.heappush(packs, (rest * length, (length,) * rest, 1))
    merged: Counter = Counter()
    for _, lengths, count in packs:
        merged[lengths] += count
    return sorted(merged.items())


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, ranges of ranks with the sequence and offset that the first of them gets."""
    placed: Counter = Counter()
    rows, sequence = [], 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, placed[length], placed[length] + count, sequence, offset))
            placed[length] += count
            offset += length
        sequence += count
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every document and cut it into pieces of at most ``size`` ids."""

    def cut(batches):
        encode = text_coder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for one, body in zip(part["key"].to_pylist(), part["text"].to_pylist()):
                    ids = encode(body or "") + struct.pack("<I", END_ID)
                    total = len(ids) // 4
                    rows += [
                        (one, start, min(size, total - start), zlib.crc32(ids[4 * start:4 * (start + size)]), total)
                        for start in range(0, total, size)
                    ]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    names=["key", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its place in its document, its sequence and its offset there.

    Sequence ids count from 0 without gaps; the offsets of a sequence's pieces
    follow each other without gaps.
    """
    # Tokenized once; later steps read the short piece rows, each with the number of the task that wrote it.
    pieces = cut_lineage(spark, cut_documents(docs, tokenizer, key, text, size).withColumn("part", F.spark_partition_id()))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    patterns = shortest_pack_first({row.length: row.n for row in totals}, size)
    slots = spark.createDataFrame(
        _slots(patterns), "length long, first long, last long, sequence long, offset long"
    )
    # The rank among all pieces of a length: those in earlier partitions, then those before it in its own.
    earlier = counts.select(
        "length", "part",
        (F.sum("n").over(W.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    own = F.row_number().over(W.partitionBy("part", "length").orderBy("key", "start", "ids_crc32"))
    ranked = pieces.withColumn("own", own).join(earlier, ["part", "length"]).withColumn(
        "rank", F.col("before") + F.col("own") - 1
    )
    # Both sides of this join are bounded by the sequence length, but for the pieces themselves.
    placed = ranked.join(
        F.broadcast(slots.groupBy("length").agg(F.sort_array(F.collect_list(
            F.struct("first", "last", "sequence", "offset"))).alias("slots"))), "length")
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["last"]))[0]
    placed = placed.withColumn("slot", slot)
    return placed.select(
        F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("slot.sequence") + F.col("rank") - F.col("slot.first")).alias("sequence_id"),
        F.col("slot.offset").alias("offset"),
    )
