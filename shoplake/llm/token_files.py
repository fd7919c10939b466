"""Binary files of token ids, bit-packed to the minimum width the vocabulary allows.

A token store is a folder with two parts::

    ids/<range>-<attempt>.bin   "TOKBITS1", the bit width as one byte, then blocks
    blocks/                     a Parquet index with one row per block

A block is byte-aligned and holds the token ids of whole documents, least significant bit first. Its index row has
its ``file``, ``byte_offset`` and ``width``, its ``start`` and ``n_tokens`` in the corpus, and its ``doc_ids`` and their
``lengths``. Token ``i`` of a block starts at bit ``i * width``, so any contiguous range takes one seek and one read.

Each task attempt writes its own file, and only the attempt that Spark commits is recorded in ``blocks``.
Executor loss can therefore leave an orphan file, but never corrupts the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.batches import (
    binary_array,
    limit_batch_bytes,
    to_flat_bytes,
    lengths_to_offsets,
)
from shoplake.llm.corpus import select_id_and_text
from shoplake.llm.tokenizing import ID_BYTES, ID_TYPE, DocumentEncoder
from shoplake.operators.ordered import running
from shoplake.session import checkpointed, ship_library, get_shuffle_partitions
from shoplake.sources.storage import StoragePath

MAGIC = b"TOKBITS1"

_BLOCK_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(["range", "byte_offset", "width", "n_tokens"], pa.int64())
    | dict.fromkeys(["doc_ids", "lengths"], pa.list_(pa.int64()))
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
    | {"token_ids": pa.binary()}
)


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack the lowest ``width`` bits of each id into a contiguous bit stream."""
    bits = np.unpackbits(ids.astype(ID_TYPE).view(np.uint8), bitorder="little").reshape(
        -1, 8 * ID_BYTES
    )
    return np.packbits(bits[:, :width].ravel(), bitorder="little").tobytes()


def unpack_bits(
    packed: bytes, width: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack ``count`` ids starting at ``bit_offset``. This is the inverse of ``pack_bits``."""
    # View the buffer as overlapping 64-bit words, one per byte. Each fully contains any id starting in that byte.
    words = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=(1,))
    positions = bit_offset + width * np.arange(count)
    return (
        (words[positions >> 3] >> (positions & 7).astype(np.uint8)) & ((1 << width) - 1)
    ).astype(ID_TYPE)


def write_tokens(docs: DataFrame, encoder: DocumentEncoder, folder: str) -> None:
    """Tokenize all documents and write them as a new token store, in ascending order of ``doc_id``.

    Texts are range-partitioned by id in a single shuffle, and each partition becomes one file. A null or empty text
    yields only the EOS token. Every row is written: null ids sort first, and ties are broken by text. Other columns
    are ignored, and empty input gives an empty store. Raises ``FileExistsError`` if ``folder`` already holds a store.
    """
    store = StoragePath(docs.sparkSession, folder)
    if (store / "blocks").exists():
        raise FileExistsError(f"{folder} already holds a token store.")
    (store / "ids").make_folder()
    ids_url = (store / "ids").url()
    width = max(1, encoder.highest_id().bit_length())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.bin"
        fs, root = FileSystem.from_uri(ids_url)
        with fs.open_output_stream(f"{root}/{file_name}") as file:
            file.write(MAGIC + bytes([width]))
            for batch in limit_batch_bytes(chain([first_batch], batches), "text"):
                data, offsets = to_flat_bytes(encoder(batch["text"]))
                ids, lengths = data.view(ID_TYPE), np.diff(offsets) // ID_BYTES
                block = (
                    file_name,
                    partition_id,
                    file.tell(),
                    width,
                    len(ids),
                    batch["doc_id"].to_pylist(),
                    lengths,
                )
                file.write(pack_bits(ids, width))
                yield pa.record_batch(
                    [[value] for value in block], schema=_BLOCK_SCHEMA
                )

    ship_library(docs.sparkSession)
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks = checkpointed(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_BLOCK_SCHEMA))
    )
    running_totals = running(
        blocks, [], ["range", "byte_offset"], col("range"), "n_tokens", F.sum
    )
    block_index = running_totals.withColumn("start", col("running") - col("n_tokens"))
    block_index.drop("running", "range").write.parquet((store / "blocks").uri)


def read_tokens(
    spark: SparkSession, folder: str, first: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Read documents from a token store: ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``token_ids``.

    Only tokens at corpus offsets in ``[first, end)`` are read from the files. Documents that cross either
    boundary are truncated to that range.
    """
    store = StoragePath(spark, folder)
    ids_url = (store / "ids").url()

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(ids_url)
        for block in (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch[i : i + 1].to_pylist()
        ):
            start, width = block["start"], block["width"]
            offsets = lengths_to_offsets(block["lengths"]).clip(
                first - start, end - start
            )
            low, high = int(offsets[0]), int(offsets[-1])
            skip_bytes, bit_offset = divmod(low * width, 8)
            with fs.open_input_file(f"{root}/{block['file']}") as file:
                packed = file.read_at(
                    (high * width + 7) // 8 - skip_bytes,
                    block["byte_offset"] + skip_bytes,
                )
            ids = binary_array(
                unpack_bits(packed, width, high - low, bit_offset),
                (offsets - low) * ID_BYTES,
            )
            yield pa.record_batch(
                [block["doc_ids"], start + offsets[:-1], np.diff(offsets), ids],
                schema=_DOCUMENT_SCHEMA,
            )

    ship_library(spark)
    blocks = spark.read.parquet((store / "blocks").uri).where(
        f"start < {end} AND start + n_tokens > {first}"
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(blocks), "start")
    return repartitioned.mapInArrow(
        read_blocks, from_arrow_schema(_DOCUMENT_SCHEMA)
    ).where("n_tokens > 0")
