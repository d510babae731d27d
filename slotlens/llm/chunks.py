"""Move the distinct words of a corpus instead of its texts.

A corpus is cut into chunks of bounded size, each a run of rows that one task
reads.  ``word_rows`` gives every chunk's distinct words with their numbers, to
be looked up or worked on once for the whole corpus; ``text_rows`` gives the
chunk's texts as word numbers in order.  Both number chunks and words alike, as
long as the rows come in the same order each time they are read, as those of
stored tables do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

# A chunk ends with the text that brings it to this many characters.
CHUNK_CHARS = 32_000_000

WORD_SCHEMA = "chunk long, number int, n long"
TEXT_SCHEMA = "chunk long, texts binary, words binary"


class _Chunk:
    """Texts read so far, as numbers of their words: known words keep theirs, others number as they first appear."""

    def __init__(self, number: int, known: dict):
        self.id = (TaskContext.get().partitionId() << 32) + number
        self.words: dict = dict(known)
        self.keys: list = []
        self.counted: list[bool] = []
        self.texts: list[np.ndarray] = []
        self.chars = 0

    def add(self, key, words: list, counted: bool, chars: int) -> None:
        numbers = self.words
        self.texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint32))
        self.keys.append(key)
        self.counted.append(counted)
        self.chars += chars


def read_chunks(batches: Iterator[pa.RecordBatch], split: Callable[[str], list], known: dict, size: int) -> Iterator[_Chunk]:
    """The chunks of a task's rows, each of which ends at ``size`` characters."""
    chunk, number = _Chunk(0, known), 0
    for batch in batches:
        for key, text, counted in zip(batch["key"], batch["text"], batch["counted"]):
            body = text.as_py() or ""
            chunk.add(key.as_py(), split(body), counted.as_py(), len(body))
            if chunk.chars >= size:
                yield chunk
                number += 1
                chunk = _Chunk(number, known)
    if chunk.keys:
        yield chunk


def pack(columns: dict) -> bytes:
    """Columns of equal length as one compressed value."""
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def text_rows(split: Callable[[str], list], known: Callable[[], dict] = dict, size: int = CHUNK_CHARS):
    """One row per chunk: its keys, its texts' word counts and its word numbers."""

    def rows(batches):
        for chunk in read_chunks(batches, split, known(), size):
            lengths = np.array([len(x) for x in chunk.texts], dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "chunk": [chunk.id],
                "texts": [pack({"key": pa.array(chunk.keys, pa.int64()), "n": lengths})],
                "words": [pack({"word": np.concatenate(chunk.texts)})],
            })

    return rows


def word_rows(split: Callable[[str], list], kind: pa.DataType):
    """A row per distinct word of a chunk, with its count in the texts marked as counted."""

    def rows(batches):
        for chunk in read_chunks(batches, split, {}, CHUNK_CHARS):
            counted = [text for text, own in zip(chunk.texts, chunk.counted) if own]
            count = np.bincount(np.concatenate(counted) if counted else np.empty(0, dtype=np.int64),
                                minlength=len(chunk.words))
            words = pa.array(chunk.words, kind)
            for start in range(0, len(words), 50_000):
                part = words[start:start + 50_000]
                yield pa.RecordBatch.from_pydict({
                    "word": part,
                    "chunk": pa.array(np.full(len(part), chunk.id)),
                    "number": pa.array(np.arange(start, start + len(part), dtype=np.int32)),
                    "n": pa.array(count[start:start + len(part)].astype(np.int64)),
                })

    return rows


def texts_of(table: pa.Table) -> Iterator[tuple[int | None, np.ndarray]]:
    """The key and the word numbers of each text in rows made by ``text_rows``."""
    for packed, joined in zip(table["texts"].to_pylist(), table["words"].to_pylist()):
        part, words = unpack(packed), unpack(joined)["word"].to_numpy()
        at = 0
        for key, n in zip(part["key"].to_pylist(), part["n"].to_pylist()):
            yield key, words[at:at + n]
            at += n
