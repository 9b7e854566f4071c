"""Utilities for running NumPy code over a DataFrame in Spark tasks."""

import io
import pickle
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import swipelake
from swipelake.folders import StagingFolder
from swipelake.llm.common.words import iter_chunks
from swipelake.sizes import stored_bytes
from swipelake.workspace import shared_folder

type Batches = Iterator[pa.RecordBatch]

_LIBRARY_ARCHIVE = "swipelake-for-tasks.zip"

# Spark's file splits are at least `_SPLIT_BYTES`, but NumPy work is worth parallelizing on much smaller partitions.
_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 256 << 10

_REDUCE_SLICE_SIZE = 4096


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors so tasks can import it even if it is not installed there."""
    sc = spark.sparkContext
    if any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(swipelake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    staging_folder = StagingFolder(shared_folder(spark), prefix="library")
    staging_folder.add_file(_LIBRARY_ARCHIVE, buffer.getvalue())
    staging_folder.remove_at_exit()
    sc.addPyFile((staging_folder / _LIBRARY_ARCHIVE).uri())


class _CloudpickleWrapper:
    """Unpickles to the wrapped value. Supports closures, unlike the standard pickle used by broadcasts."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object or function from this library. The caller is responsible for limiting its size."""
    distribute_library(spark)
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose files are too small to give each core a task. Larger inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = stored_bytes(df)
    if (
        size_bytes is None
        or not 2 * _MIN_PARTITION_BYTES <= size_bytes < parallelism * _SPLIT_BYTES
    ):
        return df
    return df.repartition(min(parallelism, size_bytes // _MIN_PARTITION_BYTES))


def annotate(
    documents: DataFrame, batch_fn: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns in `schema_ddl` using `batch_fn`, which maps a batch of texts to one array or list per column.

    `batch_fn` is broadcast along with the model it is bound to. Only the text column is sent to Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))
    broadcast_fn = broadcast(documents.sparkSession, batch_fn)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        results = (
            zip(broadcast_fn.value(texts[chunk]), fields, strict=True)
            for chunk in iter_chunks(texts)
        )
        chunk_arrays = (
            [pa.array(values, field.type) for values, field in result]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, fields=fields)
                for arrays in chunk_arrays
            ]
        )

    # Wrap the UDF in a generator so it runs once. A plain column would be re-evaluated for each filter on its result.
    annotations = F.inline(
        F.array(F.arrow_udf(annotate_batch, schema)(sanitized_text()))
    )
    return repartition_if_small(documents).drop(*schema.names).select("*", annotations)


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    size: int,
    dtype=np.int64,
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting arrays of `size` elements.

    The arrays are split into slices and reduced across the cluster, so only the total is collected to the driver.
    """
    broadcast_fn = broadcast(df.sparkSession, partition_fn)
    schema = "start long, cells binary"

    def serialize_slices(slices: Iterable[tuple[int, np.ndarray]]) -> Batches:
        records = [
            {
                "start": start,
                "cells": pa.compress(values.astype(dtype), "zstd", asbytes=True),
            }
            for start, values in slices
            if values.any()
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)

    def sum_slices(batches: Batches) -> dict[int, np.ndarray]:
        totals = defaultdict(int)
        for batch in batches:
            for start, compressed in zip(*batch.to_pydict().values()):
                num_bytes = (
                    min(_REDUCE_SLICE_SIZE, size - start) * np.dtype(dtype).itemsize
                )
                totals[start] += np.frombuffer(
                    pa.decompress(compressed, num_bytes, "zstd"), dtype
                )
        return totals

    def map_partition(batches: Batches) -> Batches:
        values = broadcast_fn.value(batches).ravel()
        return serialize_slices(
            (start, values[start : start + _REDUCE_SLICE_SIZE])
            for start in range(0, size, _REDUCE_SLICE_SIZE)
        )

    def reduce_partition(batches: Batches) -> Batches:
        return serialize_slices(sum_slices(batches).items())

    slices_df = (
        repartition_if_small(df)
        .mapInArrow(map_partition, schema)
        .repartition("start")
        .mapInArrow(reduce_partition, schema)
    )
    total = np.zeros(size, dtype)
    for start, values in sum_slices(slices_df.toArrow().to_batches()).items():
        total[start : start + len(values)] = values
    return total
