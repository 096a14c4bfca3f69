"""Store a corpus as one ordered stream of token ids, in compressed binary files with random access.

Each ``.pfor`` file has the following little-endian layout:

    magic | patched blocks | i64 block offsets and end offset | ``DOCUMENT_DTYPE`` per document | ``TRAILER_DTYPE``

Tasks write directly to shared storage, using unique file names per attempt. The ``manifest``
Parquet table, committed by Spark, lists only the files from successful attempts, so orphaned
files from a lost executor are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    limit_arrow_batch_size,
    chunk_slices,
    sizes_to_offsets,
    cache_per_worker,
    run_starts,
)
from shelfcast.llm.byte_level import (
    ID_TYPE,
    TextEncoder,
    Vocabulary,
    build_token_ids_array,
    token_ids_type,
    library_encoder,
)
from shelfcast.llm.frames import text_bytes
from shelfcast.llm.patched_blocks import BLOCK_SIZE, pack_blocks, unpack_blocks
from shelfcast.sources import files

MAGIC = b"PFORIDS1"
OFFSET_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("id_is_null", "?")])
TRAILER_DTYPE = np.dtype([("n_blocks", "<i8"), ("n_documents", "<i8"), ("magic", "S8")])
MANIFEST_SCHEMA = (
    "file string, part int, start_in_part long, n_tokens long, n_documents long"
)
READ_BATCH_TOKENS = 1 << 19


@dataclass(frozen=True)
class TokenFormat:
    """Token file options. ``end_id`` is appended to every document, and files roll over after ``file_tokens`` ids."""

    end_id: int = 0
    percentile: float = 90
    file_tokens: int = 1 << 28


class TokenFile:
    """Random-access reader for a token file. Reads only the blocks that cover the requested range."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        trailer_offset = source.size() - TRAILER_DTYPE.itemsize
        if (
            trailer_offset < 0
            or source.read_at(len(MAGIC), source.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = np.frombuffer(
            source.read_at(TRAILER_DTYPE.itemsize, trailer_offset), TRAILER_DTYPE
        ).item()
        index_bytes = (n_blocks + 1) * OFFSET_DTYPE.itemsize
        table_bytes = n_documents * DOCUMENT_DTYPE.itemsize
        self.documents = np.frombuffer(
            source.read_at(table_bytes, trailer_offset - table_bytes), DOCUMENT_DTYPE
        )
        self.block_starts = np.frombuffer(
            source.read_at(index_bytes, trailer_offset - table_bytes - index_bytes),
            OFFSET_DTYPE,
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)`` in the file."""
        offsets = self.block_starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self.source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return unpack_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    token_format: TokenFormat = TokenFormat(),
) -> None:
    """Encode each ``text`` in full and write the token ids to a new folder, sorted by ascending integer ``doc_id``.

    Every row becomes a document; null or empty text yields only the end id. Rows with the same
    ``doc_id`` are sorted by text, and null ids sort last. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    uri = files.get_qualified_uri(docs.sparkSession, folder)
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: library_encoder(vocabulary)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        chunks = _encode_chunks(batches, get_encoder, token_format.end_id)
        for first_chunk in chunks:
            file_name = (
                f"part-{partition_id:06d}-{tokens_written:013d}-{uuid4().hex[:12]}.pfor"
            )
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                n_tokens, n_documents = _write_file(
                    sink, chain([first_chunk], chunks), token_format
                )
            location = {
                "file": [file_name],
                "part": np.int32([partition_id]),
                "start_in_part": [tokens_written],
            }
            yield pa.record_batch(
                {**location, "n_tokens": [n_tokens], "n_documents": [n_documents]}
            )
            tokens_written += n_tokens

    sort_cols = [F.col("doc_id").asc_nulls_last(), "text"]
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    # A text prefix preserves sort order and lets a skewed id span partitions, while keeping the sampled keys small.
    sorted_texts = texts.repartitionByRange(
        sort_cols[0], F.substring("text", 1, 32)
    ).sortWithinPartitions(*sort_cols)
    sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``DOCUMENT_DTYPE`` records and token ids for each chunk of documents."""
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"])
        ):
            ids, offsets = get_encoder().encode(chunk["text"].to_pylist())
            documents = np.zeros(len(chunk), DOCUMENT_DTYPE)
            documents["doc_id"], documents["id_is_null"] = (
                chunk["doc_id"].fill_null(0),
                chunk["doc_id"].is_null(),
            )
            documents["n_tokens"] = np.diff(offsets) + 1
            yield documents, np.insert(ids, offsets[1:], end_id)


def _write_file(
    sink: pa.NativeFile,
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
    token_format: TokenFormat,
) -> tuple[int, int]:
    """Write chunks until the file is full or the input is exhausted. Return the token and document counts."""
    block_starts = []
    doc_tables = []
    buffered_ids = np.zeros(0, ID_TYPE)
    n_tokens = 0

    def write_blocks(values: np.ndarray) -> None:
        data, offsets = pack_blocks(values, token_format.percentile)
        block_starts.append(offsets[:-1] + sink.tell())
        sink.write(data)

    sink.write(MAGIC)
    for documents, ids in chunks:
        buffered_ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        doc_tables.append(documents)
        n_tokens += len(ids)
        if n_tokens >= token_format.file_tokens:
            break
    write_blocks(buffered_ids)
    index = np.concatenate([*block_starts, [sink.tell()]]).astype(OFFSET_DTYPE)
    doc_table = np.concatenate(doc_tables)
    sink.write(
        index.tobytes()
        + doc_table.tobytes()
        + np.array((len(index) - 1, len(doc_table), MAGIC), TRAILER_DTYPE).tobytes()
    )
    return n_tokens, len(doc_table)


def read_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: ``file``, ``start`` (global token offset), ``n_tokens`` and ``n_documents``."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # The unpartitioned window processes only one row per write task.
    part_sizes = manifest.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    part_offsets = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
    )
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return manifest.join(part_offsets, "part").select(
        "file", start, "n_tokens", "n_documents"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    The last two include the end id. If ``packed`` is set, ids are packed as little-endian 32-bit integers.
    """
    uri = files.get_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _read_documents(TokenFile(source), entry["start"], packed)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = read_token_manifest(spark, folder).repartitionByRange(
        n_partitions, "file"
    )
    return manifest.mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type(packed)}",
    )


def _read_documents(
    file: TokenFile, file_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    doc_offsets = sizes_to_offsets(file.documents["n_tokens"])
    batch_bounds = [
        *run_starts(doc_offsets[:-1] // READ_BATCH_TOKENS),
        len(file.documents),
    ]
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        documents = file.documents[start:stop]
        offsets = doc_offsets[start : stop + 1]
        columns = {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
            ),
            "start": file_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": build_token_ids_array(
                file.ids(offsets[0], offsets[-1]), offsets - offsets[0], packed
            ),
        }
        yield pa.record_batch(columns)
