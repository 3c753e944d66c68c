"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import slices, stored, table, table_of
from eventide.llm.tokens import TextEncoder, default_tokenizer
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Sequences open at a time. With pieces in random order, more open ones save next to nothing.
OPEN_BINS = 256
#: Pieces that one task packs.
PIECES_PER_TASK = 50_000

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64())])


def _encode(tokenizer_json: str, capacity: int, end_id: int):
    """Cut every document's ids into pieces of up to ``capacity``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, end_id)
        for batch in batches:
            for part in slices(batch, "_text"):
                ids, starts = encoder.encode(part.column("_text"))
                pieces = -(-np.diff(starts) // capacity)
                doc = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]
                first = starts[doc] + piece * capacity
                last = np.minimum(first + capacity, starts[doc + 1])
                own = memoryview(ids)
                yield table_of(_PIECES, doc_id=part.column("doc_id").take(pa.array(doc)), piece=piece, start=piece * capacity,
                               length=last - first, ids_crc32=[zlib.crc32(own[a:b]) for a, b in zip(first, last, strict=True)])
    return run


def best_fit(lengths: list[int], capacity: int, open_bins: int = OPEN_BINS) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece, placed in the given order.

    A piece goes to the fullest open bin that has room for it. The set bits of one integer tell
    which amounts of free space open bins have, so the best fit is one shift away. When a new bin
    would exceed ``open_bins``, the fullest one closes.
    """
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    free_spaces = count = opened = 0
    places, offsets = [], []
    for length in lengths:
        fitting = free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = bins[free].pop()
            if not bins[free]:
                free_spaces ^= 1 << free
        else:
            if opened == open_bins:
                fullest = (free_spaces & -free_spaces).bit_length() - 1
                bins[fullest].pop()
                opened -= 1
                if not bins[fullest]:
                    free_spaces ^= 1 << fullest
            chosen, free = count, capacity
            count, opened = count + 1, opened + 1
        places.append(chosen)
        offsets.append(capacity - free)
        if free > length:
            bins[free - length].append(chosen)
            free_spaces |= 1 << (free - length)
        else:
            opened -= 1
    return places, offsets


def _pack(capacity: int, open_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        pieces = pa.Table.from_batches(batches, schema=_PIECES)
        places, offsets = best_fit(pieces.column("length").to_pylist(), capacity, open_bins)
        first = TaskContext.get().partitionId() << 32
        packed = pieces.append_column("sequence_id", pa.array(np.array(places, np.int64) + first))
        yield from packed.append_column("offset", pa.array(offsets, pa.int64())).to_batches(10_000)
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text", open_bins: int = OPEN_BINS) -> DataFrame:
    """Place all documents in as few sequences of ``capacity`` tokens as best fit finds.

    A document's tokens are followed by ``end_id``; null and empty texts have only that one.
    Only documents longer than ``capacity`` are cut. The tokenizer must ignore white space between words.
    Pieces are dealt to tasks at random. Each task places its pieces online, in random order, with at most
    ``open_bins`` open sequences; what a task leaves half empty is few sequences out of thousands.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32`` (of the little-endian
    32-bit ids), ``sequence_id`` and ``offset``, the piece's place there.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("_text"))
    pieces = stored(rows.mapInArrow(_encode(tokenizer_json, capacity, end_id),
                                    "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    tasks = 1 + pieces.count() // PIECES_PER_TASK
    return (pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
            .sortWithinPartitions(F.xxhash64("piece", "ids_crc32", "doc_id"), "doc_id", "piece")
            .mapInArrow(_pack(capacity, open_bins), pieces.schema.add("sequence_id", "long").add("offset", "long")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    ``tokenizer`` is a path that the driver program reads; by default the word-level BPE file
    in the folder ``TOKENIZER_DIR``.
    """
    return pack_documents(table(spark, data_dir, "documents"), default_tokenizer(tokenizer), end_id=1)
