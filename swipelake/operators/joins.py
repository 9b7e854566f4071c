"""Many-to-one joins that handle skewed join keys.

All joins are null-safe and assume the lookup side has at most a few rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.session import shuffle_parallelism
from swipelake.sizes import fits_broadcast
from swipelake.workspace import materialize

PARTS_PER_TASK = 4


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of the key columns."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup` to `rows`, using a broadcast join if it is small and a salted shuffle join otherwise.

    `how` is "inner" or "left". The salted join scans the keys of `rows` twice.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    hot_keys = HotKeys(rows, keys)
    return null_safe_join(
        hot_keys.salted(rows), hot_keys.replicated(lookup), [*keys, "_salt"], how
    ).drop("_salt")


class HotKeys:
    """Detects keys that are too large for one task and computes the number of salt buckets for each.

    A key is hot if it has more than `1 / num_buckets` of the rows, with four buckets per shuffle task.
    There are therefore always fewer hot keys than buckets, so they are safe to broadcast.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        num_buckets = PARTS_PER_TASK * shuffle_parallelism(rows.sparkSession)
        num_salts = F.ceil(F.col("count") * num_buckets / max(rows.count(), 1)).cast(
            "int"
        )
        salt_counts = (
            rows.groupBy(*keys).count().select(*keys, num_salts.alias("_salts"))
        )
        self._keys = keys
        self._salts = F.broadcast(materialize(salt_counts.filter(F.col("_salts") > 1)))

    def salted(self, rows: DataFrame, salt_column: str = "_salt") -> DataFrame:
        """Add a salt column that distributes each hot key's rows across buckets and is 0 for all other keys."""
        # Hashing the partition id also distributes exact duplicates and, unlike a random salt, is stable on retry.
        salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.col("_salts"))
        return self._with_salts(rows).withColumn(salt_column, salt).drop("_salts")

    def replicated(self, lookup: DataFrame, salt_column: str = "_salt") -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        return self._with_salts(lookup).withColumn(salt_column, salt).drop("_salts")

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        return null_safe_join(rows, self._salts, self._keys, "left").fillna(
            {"_salts": 1}
        )
