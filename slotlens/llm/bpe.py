"""Byte-level BPE encoding that encodes each distinct word once, and its inverse.

The corpus is cut into chunks of bounded size.  A chunk's distinct words go
through one global shuffle, dealt to buckets by their hash, where each distinct
word is encoded once however many chunks hold it.  A bounded number of frequent words, which nearly every
chunk holds, is known to all tasks and stays out of the shuffle.  The ids travel back to the chunks, and every text is put
together from them by word position.  Only word numbers and distinct words are
shuffled, not the texts.  Decoding looks ids up in the table of token bytes,
whose size the vocabulary bounds.

A null text counts as empty and has no ids.  Repeated rows are kept; keys may
be null or repeat.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.chunks import TEXT_SCHEMA, pack, read_chunks, text_rows, texts_of, unpack
from slotlens.llm.pieces import split_pieces

# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A chunk ends with the text that brings it to this many characters.
CHUNK_CHARS = 8_000_000
# Words that tasks know from the start, their length, and the rows they are taken from.
FREQUENT_WORDS = 100_000
MAX_FREQUENT_CHARS = 32
SAMPLED_TASKS = 64
SAMPLED_ROWS = 500
# Distinct words are dealt to so many buckets at most, by their hash.
MAX_BUCKETS = 1024
# Words of a bucket that are kept with their ids.
REMEMBERED_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a rank file: base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


def _words(text: str) -> list[str]:
    """A text's pieces with their leading spaces, so that " a" and "a" are two words."""
    first, *rest = split_pieces(text)
    return ([first] if first else []) + list(map(" ".__add__, rest))


def frequent_words(docs: DataFrame, text: str, most: int = FREQUENT_WORDS) -> list[str]:
    """Up to ``most`` words that are common in the first rows of some tasks, in no particular order.

    They save look-ups; which words they are changes no result.
    """

    def count(batches):
        found: Counter = Counter()
        if TaskContext.get().partitionId() < SAMPLED_TASKS:
            for part in islice((x for batch in batches for x in batch["text"]), SAMPLED_ROWS):
                found.update(w for w in _words(part.as_py() or "") if len(w) <= MAX_FREQUENT_CHARS)
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    total = counted.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    return [r.word for r in total.orderBy(F.desc("n")).limit(most).collect()]


def encode(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int],
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every row's text: columns ``key`` and ``ids``.

    ``key`` names an integer column; ``ids`` is binary and holds the ids as
    little-endian unsigned 32-bit integers.  ``docs`` must give the same rows
    in the same order when it is read again, as stored tables do.
    """
    vocabulary = spark.sparkContext.broadcast(ranks)
    frequent = spark.sparkContext.broadcast(frequent_words(docs, text))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.lit(False).alias("counted"))

    def known() -> dict[str, int]:
        return {word: number for number, word in enumerate(frequent.value)}

    def coder():
        import tiktoken

        one = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        return lambda word: np.array(one.encode_ordinary(word), dtype=np.uint32)

    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)

    def deal_words(batches):
        first = len(known())
        for chunk in read_chunks(batches, _words, known(), CHUNK_CHARS):
            words = list(chunk.words)[first:]
            bucket = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) % buckets for w in words], dtype=np.int32)
            order = np.argsort(bucket, kind="stable")
            words, bucket = pa.array(words, pa.string()).take(pa.array(order)), bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(order)]):
                part = pack({"word": words.slice(start, stop - start), "number": (order[start:stop] + first).astype(np.uint32)})
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([int(bucket[start])], pa.int32()), "chunk": [chunk.id], "words": [part]})

    def encode_words(batches):
        encode_word = coder()
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["words"]):
                part = unpack(packed.as_py())
                coded = []
                for word in part["word"].to_pylist():
                    ids = seen.get(word)
                    if ids is None:
                        ids = seen[word] = encode_word(word)
                    coded.append(ids)
                numbers = pack({"number": part["number"], "n": np.array([len(x) for x in coded], dtype=np.uint32)})
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "numbers": [numbers], "ids": [pack({"id": np.concatenate(coded)})]})
                if len(seen) > REMEMBERED_WORDS:
                    seen.clear()

    encoded = (
        rows.mapInArrow(deal_words, "bucket int, chunk long, words binary")
        .repartition("bucket").mapInArrow(encode_words, "chunk long, numbers binary, ids binary")
    )
    common: list[np.ndarray] = []

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        if frequent.value and not common:
            common.extend(map(coder(), frequent.value))
        numbers, sizes, ids = [np.arange(len(common))], [np.array([len(x) for x in common], dtype=np.int64)], list(common)
        for packed, joined in zip(words["numbers"].to_pylist(), words["ids"].to_pylist()):
            part = unpack(packed)
            numbers.append(part["number"].to_numpy())
            sizes.append(part["n"].to_numpy())
            ids.append(unpack(joined)["id"].to_numpy())
        where, size = np.concatenate(numbers), np.concatenate(sizes).astype(np.int64)
        length, start = np.zeros(len(where), dtype=np.int64), np.zeros(len(where), dtype=np.int64)
        length[where] = size
        start[where] = np.cumsum(size) - size
        pool = np.concatenate(ids) if ids else np.empty(0, dtype=np.uint32)
        keys, out = [], []
        for one, own in texts_of(texts):
            size = length[own]
            # The place of each id in the pool: its word's start plus its place in the word.
            before = np.cumsum(size) - size
            places = np.repeat(start[own] - before, size) + np.arange(size.sum())
            keys.append(one)
            out.append(pool[places].astype("<u4").tobytes())
        return pa.table({"key": pa.array(keys, pa.int64()), "ids": pa.array(out, pa.binary())})

    chunks = rows.mapInArrow(text_rows(_words, known, CHUNK_CHARS), TEXT_SCHEMA)
    return (
        chunks.groupBy("chunk").cogroup(encoded.groupBy("chunk"))
        .applyInArrow(assemble, "key long, ids binary")
        .withColumnRenamed("key", key)
    )


def decode(spark: SparkSession, ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that a binary column of ids stands for; null stays null."""
    table = spark.sparkContext.broadcast({number: token for token, number in ranks.items()})

    @F.arrow_udf("binary")
    def join_tokens(column: pa.Array) -> pa.Array:
        token = table.value.__getitem__
        return pa.array(
            [None if x is None else b"".join(map(token, np.frombuffer(x, dtype="<u4").tolist())) for x in column.to_pylist()],
            pa.binary(),
        )

    return join_tokens(ids)
