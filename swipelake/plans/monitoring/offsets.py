"""Audit the bronze layer for duplicate and missing Kafka offsets.

Offsets are packed into 64-bit bitmaps before the shuffle. This deduplicates them and leaves
1/64 of the rows to shuffle and sort.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.operators.joins import lookup_join
from swipelake.operators.ordered import with_previous
from swipelake.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize, materialize_if_large

_BITS_PER_WORD = 64


def _build_offset_bitmaps(bronze: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pack each partition's offsets into 64-bit bitmaps, where bit N of `bits` marks offset `base` + N as present."""
    bit_index = F.pmod("offset", F.lit(_BITS_PER_WORD))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
    grouped = bronze.groupBy(
        *PARTITION_COLUMNS, (F.col("offset") - bit_index).alias("base")
    )
    return grouped.agg(F.bit_or(bit_mask).alias("bits"), *extra_aggs)


def _decode_offset_bitmap(base_col: str, bits_col: str) -> Column:
    """Decode a bitmap into an array of offsets in ascending order."""
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_BITS_PER_WORD - 1)),
        lambda bit: F.getbit(bits_col, bit) == 1,
    )
    return F.transform(set_bits, lambda bit: F.col(base_col) + bit)


def audit_offsets(bronze: DataFrame) -> DataFrame:
    """Return the row count, offset range, and duplicate and missing offset counts per partition."""
    bitmaps = _build_offset_bitmaps(
        bronze,
        F.count("*").alias("row_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
    )
    row_count = F.sum("row_count")
    distinct_count = F.sum(F.bit_count("bits"))
    min_offset = F.min("min_offset")
    max_offset = F.max("max_offset")
    return bitmaps.groupBy(*PARTITION_COLUMNS).agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_offsets"),
        min_offset.alias("min_offset"),
        max_offset.alias("max_offset"),
        (row_count - distinct_count).alias("repeated_rows"),
        (max_offset - min_offset + 1 - distinct_count).alias("skipped_offsets"),
        F.min("first_kafka_ts").alias("first_kafka_ts"),
        F.max("last_kafka_ts").alias("last_kafka_ts"),
    )


def find_gaps(bronze: DataFrame) -> DataFrame:
    """Return each gap within a partition's offset range, with the record timestamps before and after it."""
    bitmaps = with_previous(
        materialize_if_large(_build_offset_bitmaps(bronze)),
        PARTITION_COLUMNS,
        ["base"],
        "bits",
    )
    is_adjacent = F.col("previous.base") + _BITS_PER_WORD == F.col("base")
    is_contiguous = is_adjacent & (F.col("bits") == -1) & (F.col("previous.bits") == -1)
    previous_max_offset = F.array_max(
        _decode_offset_bitmap("previous.base", "previous.bits")
    )
    offset_pairs = (
        bitmaps.filter(~is_contiguous.eqNullSafe(True))
        .select(
            *PARTITION_COLUMNS,
            F.array_prepend(
                _decode_offset_bitmap("base", "bits"), previous_max_offset
            ).alias("stored"),
        )
        .select("*", F.posexplode("stored").alias("index", "above"))
        .select(
            *PARTITION_COLUMNS,
            F.get("stored", F.col("index") - 1).alias("below"),
            "above",
        )
    )
    gaps = offset_pairs.filter(F.col("above") - F.col("below") > 1)
    # A few bitmaps can contain many gaps, so only the materialized size shows whether a broadcast is safe.
    boundaries = materialize(
        gaps.withColumn("offset", F.explode(F.array("below", "above")))
    )

    def get_timestamp_at(boundary_col: str) -> Column:
        return F.min(F.when(F.col("offset") == F.col(boundary_col), F.col("kafka_ts")))

    boundary_records = lookup_join(
        bronze.select(*POSITION_COLUMNS, "kafka_ts"), boundaries, POSITION_COLUMNS
    )
    return boundary_records.groupBy(
        *PARTITION_COLUMNS,
        (F.col("below") + 1).alias("gap_start"),
        (F.col("above") - 1).alias("gap_end"),
        (F.col("above") - F.col("below") - 1).alias("missing_offsets"),
    ).agg(
        get_timestamp_at("below").alias("kafka_ts_before"),
        get_timestamp_at("above").alias("kafka_ts_after"),
    )


def bronze_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and missing records per partition of the bronze archive."""
    return audit_offsets(read_table(spark, data_dir, "bronze_archive"))


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the bronze archive so they can be backfilled."""
    return find_gaps(read_table(spark, data_dir, "bronze_archive"))
