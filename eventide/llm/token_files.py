"""Tokenised documents as flat binary files that a training job maps into memory.

A folder of token files holds the documents in ascending order of their ids, spread over parts. Each part has three files
of little-endian numbers: ``<name>.tokens`` with the token ids of its documents in a row, ``<name>.offsets`` with a
64-bit offset for each document's first token and for the end, and ``<name>.documents`` with the 64-bit document ids.
Token ids take 16 bits if the tokenizer has no more than 65,536, else 32. The Parquet table ``parts`` names
the parts and tells how many documents and tokens stand before each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import slices, stored, table, table_of
from eventide.llm.tokens import TextEncoder, default_tokenizer
from eventide.session import run_dir
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Tokens that a reader passes on at a time, one document at least.
BATCH_TOKENS = 1 << 20

_ENCODED = pa.schema([("range", pa.int32()), ("doc_id", pa.int64()), ("ids", pa.binary())])
_PART = pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("documents", pa.int64()),
                   ("unnamed", pa.int64()), ("tokens", pa.int64())])
_READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
PARTS_SCHEMA = ("part int, name string, width int, documents bigint, unnamed bigint, tokens bigint, "
                "first_document bigint, first_token bigint")


def _open(folder: str):
    """The file system of ``folder``, and the folder's path there."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _encode(tokenizer_json: str, end_id: int, width: int, bounds: list[int]):
    """Encode texts, and tell which range between ``bounds`` their ids lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json, end_id)
        for part in (some for batch in batches for some in slices(batch, "_text")):
            ids, starts = encoder.encode(part.column("_text"))
            names = part.column("doc_id")
            ranges = np.searchsorted(bounds, names.fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
            binary = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((starts * width).astype("<i4")),
                                                                    pa.py_buffer(ids.astype(f"<u{width}"))])
            yield table_of(_ENCODED, range=ranges, doc_id=names, ids=binary)
    return run


def _write(folder: str, width: int):
    """Write one part. Its name is new for every attempt, so a repeated task never touches the files of another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        first = next(batches, None)
        if first is None:
            return
        part, name = first.column("range")[0].as_py(), f"part-{uuid.uuid4().hex}"
        system, path = _open(folder)
        documents = unnamed = tokens = 0
        with (system.open_output_stream(f"{path}/{name}.tokens") as ids_file,
              system.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
              system.open_output_stream(f"{path}/{name}.documents") as names_file):
            offsets_file.write(np.zeros(1, "<i8").tobytes())
            for batch in chain((first,), batches):
                ids, names = batch.column("ids"), batch.column("doc_id")
                lengths = pa.compute.binary_length(ids).to_numpy() // width
                for text in ids:
                    ids_file.write(text.as_buffer())
                offsets_file.write((tokens + np.cumsum(lengths, dtype="<i8")).tobytes())
                names_file.write(names.fill_null(0).to_numpy().astype("<i8").tobytes())
                documents, unnamed, tokens = documents + len(batch), unnamed + names.null_count, tokens + int(lengths.sum())
        yield table_of(_PART, part=[part], name=[name], width=[width], documents=[documents], unnamed=[unnamed], tokens=[tokens])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write all documents to ``folder``, a new one that all executors share, and return its table of parts.

    Each text is followed by ``end_id``; null and empty texts have only that one. Documents without an id come first,
    those that share an id stand side by side. Long texts are kept whole. Each part is a range of document ids; its
    place among all documents and tokens is the sum over the parts before it.
    """
    from tokenizers import Tokenizer
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    _make_folder(docs.sparkSession, folder)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("_text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Bounds from the ids alone: a range partitioner would encode all texts twice, the first time for its sample.
    bounds = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [1.0])).first()[0]
    parts = stored(rows.mapInArrow(_encode(tokenizer_json, end_id, width, sorted(set(bounds or []))), "range int, doc_id long, ids binary")
                   .repartitionById(ranges + 1, F.col("range")).sortWithinPartitions("range", "doc_id", "ids")
                   .mapInArrow(_write(folder, width), PARTS_SCHEMA.split(", first_document")[0]), "token_parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    (parts.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name)
                         for c, name in (("documents", "first_document"), ("tokens", "first_token"))])
     .write.parquet(f"{folder}/parts"))
    return docs.sparkSession.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")


def _make_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        system, path = _open(folder)

        def mapped(name: str) -> pa.NativeFile:
            return pa.memory_map(f"{path}/{name}") if isinstance(system, fs.LocalFileSystem) else system.open_input_file(f"{path}/{name}")

        for part in (row for batch in batches for row in batch.to_pylist()):
            with mapped(f"{part['name']}.offsets") as file:
                offsets = np.frombuffer(file.read(), "<i8")
            with mapped(f"{part['name']}.documents") as file:
                names = np.frombuffer(file.read(), "<i8")
            with mapped(f"{part['name']}.tokens") as file:
                first = 0
                while first < len(names):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_TOKENS, "right")) - 1)
                    width, own = part["width"], offsets[first:last + 1]
                    ids = np.frombuffer(file.read(int(own[-1] - own[0]) * width), f"<u{width}").astype("<u4")
                    ends = pa.py_buffer(((own - own[0]) * 4).astype("<i4"))
                    yield table_of(_READ, doc_id=pa.array(names[first:last], mask=np.arange(first, last) < part["unnamed"]),
                                   start=part["first_token"] + own[:-1], n_tokens=np.diff(own),
                                   ids=pa.Array.from_buffers(pa.binary(), last - first, [None, ends, pa.py_buffer(ids)]))
                    first = last
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder``: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, and ``ids``,
    the token ids as little-endian 32-bit integers."""
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")
    return (parts.repartition(F.col("part")).mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids binary"))


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the table ``documents`` as token files, each document closed by id 2, and describe every one as read back.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers. ``tokenizer`` is the path of the
    tokenizer file.
    """
    folder = folder or run_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), folder, default_tokenizer(tokenizer), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
