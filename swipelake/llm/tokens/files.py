"""Write a corpus as shards of token ids, and read them back.

    FOLDER/shards/00000-UUID.pfor    one shard per doc_id range
    FOLDER/manifest/                 Parquet: each shard's file, n_documents, n_tokens and start

Each task attempt writes to a unique file name, and only files listed in the manifest are read. A lost executor
or a retried task can therefore leave an orphaned file, but never incorrect or duplicate token ids.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.folders import Folder
from swipelake.llm.common.rows import with_offsets
from swipelake.llm.common.tasks import (
    Batches,
    broadcast,
    distribute_library,
    sanitized_text,
)
from swipelake.llm.common.words import iter_chunks
from swipelake.llm.tokens.encoding import TextEncoder
from swipelake.llm.tokens.pfor import PERCENTILE
from swipelake.llm.tokens.shards import ShardReader, ShardWriter
from swipelake.session import shuffle_parallelism
from swipelake.workspace import materialize, working_tables

_SHARD_SCHEMA = "number int, file string, n_documents long, n_tokens long"

# Bytes of text to encode at once. Larger chunks have a lower proportion of distinct words.
_ENCODE_BYTES = 8 << 20


def write_token_files(
    documents: DataFrame,
    folder: Folder,
    tokenizer_file: str | Path,
    end_id: int = 0,
    percentile: float = PERCENTILE,
    order: str = "doc_id",
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Null document ids sort first. Rows with the same id are all written,
    in an order that depends only on their texts, and a heavily repeated id can span several shards. Other columns
    are ignored, and empty input produces an empty manifest. Each text is shuffled once, in full, whatever its length.

    Args:
        folder: a new folder on a file system that pyarrow can also access, such as a shared mount, HDFS or S3.
        percentile: percentage of a block's ids that must fit in its packed bit width; the rest become exceptions.
        order: an alternative sort column, such as the position in a dataset mix. Ties are broken by `doc_id`.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    (folder / "shards").create()
    shards_uri = (folder / "shards").uri()
    encoder = broadcast(documents.sparkSession, TextEncoder(tokenizer_file))

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:05d}-{uuid.uuid4().hex}.pfor"
        file_system, path = FileSystem.from_uri(shards_uri)
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            writer = ShardWriter(file, percentile)
            for batch in chain([first_batch], batches):
                for chunk in iter_chunks(batch["text"], _ENCODE_BYTES):
                    token_ids, offsets = encoder.value.encode(batch["text"][chunk])
                    writer.add(
                        batch["doc_id"][chunk],
                        np.insert(token_ids, offsets[1:], end_id),
                        np.diff(offsets) + 1,
                    )
            n_documents, n_tokens = writer.finish()
        columns = [
            pa.array([partition_id], pa.int32()),
            [file_name],
            [n_documents],
            [n_tokens],
        ]
        yield pa.record_batch(
            columns, names=["number", "file", "n_documents", "n_tokens"]
        )

    # Salt with the partition id so duplicate rows can span ranges. Unlike a random salt, it is stable across reruns.
    texts = documents.select(
        "doc_id",
        sanitized_text(),
        F.col(order).alias("place"),
        F.spark_partition_id().alias("task"),
    )
    sort_keys = "place", "doc_id", F.xxhash64("text")
    sorted_texts = (
        texts.repartitionByRange(*sort_keys, "task")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with working_tables():
        shards = materialize(sorted_texts.mapInArrow(write_shard, _SHARD_SCHEMA))
        with_offsets(shards, ["number"], start="n_tokens").hint(
            "rebalance"
        ).write.parquet((folder / "manifest").path)


def read_token_files(folder: Folder) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""

    def to_list_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_ids.astype(np.int64)
        )

    return _read(folder, "ids", "array<long>", to_list_array)


def checksum_token_files(folder: Folder) -> DataFrame:
    """Like `read_token_files`, but replace `ids` with `ids_crc32`, the CRC-32 of the ids as little-endian uint32."""

    def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        uint32_ids = token_ids.astype("<u4", copy=False)
        return pa.array(
            [
                zlib.crc32(uint32_ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return _read(folder, "ids_crc32", "long", compute_checksums)


def _read(
    folder: Folder,
    column_name: str,
    sql_type: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    """Decode every shard in the manifest. `build_column` maps token ids and offsets to one value per document."""
    spark = folder.spark
    shards_uri = (folder / "shards").uri()
    distribute_library(spark)

    def read_shard(file: str, start: int) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(shards_uri)
        with file_system.open_input_file(f"{path}/{file}") as input_file:
            for doc_ids, offsets, token_ids in ShardReader(input_file).documents():
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    np.diff(offsets),
                    build_column(token_ids, offsets - offsets[0]),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", column_name]
                )

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(**shard)

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        (folder / "manifest").path
    )
    partitioned_manifest = manifest.repartitionById(
        shuffle_parallelism(spark), "number"
    ).select("file", "start")
    return partitioned_manifest.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, {column_name} {sql_type}"
    )
