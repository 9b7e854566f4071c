"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for `hll_sketch_estimate` and `hll_union_agg`."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
