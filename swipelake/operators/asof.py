"""As-of join: enrich each row with the value in effect at its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null
from swipelake.operators.joins import lookup_join
from swipelake.operators.ordered import with_running_aggregates, with_binary_search
from swipelake.workspace import materialize

MAX_BROADCAST_QUOTES = 200_000


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    *,
    key: str,
    time: str,
    since: str,
    value: str,
    max_broadcast_quotes: int = MAX_BROADCAST_QUOTES,
) -> DataFrame:
    """Add `value` from the key's latest quote whose `since` is at or before the row's `time`.

    Quotes with a null value are ignored, and ties on `since` resolve to the highest value. The row count
    is preserved: rows with no matching quote get null.
    """
    quotes = quotes.filter(all_not_null(key, since, value)).select(
        key, F.struct(since, value).alias("_quote")
    )
    quote_count = quotes.count()
    if quote_count <= max_broadcast_quotes:
        joined = _asof_join_broadcast(df, quotes, key, time, since, quote_count)
    else:
        joined = _asof_join_merge(df, quotes, key, time, since)
    return joined.select(*df.columns, F.col(f"_quote.{value}"))


def _asof_join_broadcast(
    df: DataFrame, quotes: DataFrame, key: str, time: str, since: str, quote_count: int
) -> DataFrame:
    """Broadcast each key's sorted quotes and binary search them, to avoid shuffling `df`."""
    histories = quotes.groupBy(key).agg(
        F.sort_array(F.collect_list("_quote")).alias("_history")
    )
    df = df.join(F.broadcast(histories), key, "left")
    df = with_binary_search(
        df,
        "_earlier",
        "_history",
        lambda quote: quote[since] <= F.col(time),
        quote_count,
    )
    return df.withColumn("_quote", F.get("_history", F.col("_earlier") - 1))


def _asof_join_merge(
    df: DataFrame, quotes: DataFrame, key: str, time: str, since: str
) -> DataFrame:
    """Union the quotes with each key's distinct timestamps in `df`, forward-fill the latest quote and join back."""
    lookup_times = (
        df.filter(all_not_null(key, time))
        .select(key, time, F.lit(True).alias("_asks"))
        .distinct()
    )
    quote_updates = quotes.select(
        key,
        F.col(f"_quote.{since}").alias(time),
        F.lit(False).alias("_asks"),
        F.col("_quote").alias("_new"),
    )
    timeline = materialize(
        quote_updates.unionByName(lookup_times, allowMissingColumns=True)
    )
    filled = with_running_aggregates(
        timeline, [key], [time, "_asks"], maxima={"_quote": "_new"}
    ).filter("_asks")
    return lookup_join(
        df, materialize(filled.select(key, time, "_quote")), [key, time], "left"
    )
