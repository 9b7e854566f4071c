"""Check approximate aggregations against exact results, within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite

import pytest
from pyspark.sql import functions as F

from swipelake.operators.messages import (
    parse_valid_payments,
    parse_timestamped_payments,
)
from swipelake.plans.realtime.activity import stream_approx_active_cards
from swipelake.plans.reports import estimates
from swipelake.sources.tables import read_table
from tests.compare import rows

MINUTE = timedelta(minutes=1)


def assert_estimate_close(estimate: int, values) -> None:
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_cards_and_users_per_day_and_week(spark, any_tables):
    history = rows(
        read_table(spark, any_tables, "silver_history").select(
            "kafka_ts", "card_id", "user_id"
        )
    )
    result = rows(estimates.approx_active_cards(spark, any_tables))
    assert [row[:2] for row in result] == sorted(
        Counter(time.date() for time, *_ in history).items()
    )
    for day, _, *approx_counts in result:
        for window_days, cards, users in (
            (1, *approx_counts[:2]),
            (7, *approx_counts[2:]),
        ):
            window_rows = [
                row for row in history if 0 <= (day - row[0].date()).days < window_days
            ]
            assert_estimate_close(cards, (card for _, card, _ in window_rows))
            assert_estimate_close(users, (user for *_, user in window_rows))


def test_daily_sketches_merge_over_date_range(spark):
    # Day N has card IDs from 50,000 * N to 50,000 * N + 100,000, and the same seven users.
    day = F.floor(F.col("id") / 100_000)
    history = spark.range(400_000).select(
        F.timestamp_seconds(day * 86_400).alias("kafka_ts"),
        (F.col("id") - 50_000 * day).cast("string").alias("card_id"),
        (F.col("id") % 7).cast("string").alias("user_id"),
    )
    active = estimates.estimate_active_counts(
        estimates.daily_sketches(history), date(1970, 1, 2), date(1970, 1, 3)
    ).first()
    assert active.cards == pytest.approx(150_000, rel=0.05)
    assert active.users == 7


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, any_tables):
    amounts_by_group = defaultdict(list)
    history = read_table(spark, any_tables, "silver_history")
    for *group_key, amount in rows(history.select("currency", "category", "amount")):
        if amount is not None and isfinite(amount):
            amounts_by_group[tuple(group_key)].append(amount)
    result = rows(estimates.approx_amount_quantiles(spark, any_tables))
    assert Counter(row[:2] for row in result) == Counter(amounts_by_group.keys())
    for currency, category, count, *quantiles, max_amount in result:
        amounts = sorted(amounts_by_group[currency, category])
        assert (count, max_amount) == (len(amounts), amounts[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, quantile) + 1
            max_rank = bisect_right(amounts, quantile)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, any_tables
):
    payments = parse_valid_payments(
        read_table(spark, any_tables, "topic_records"), "card_id", "merchant"
    )
    result = rows(estimates.approx_heavy_hitters(spark, any_tables))
    for field in ("card_id", "merchant"):
        exact_counts = Counter(
            value for (value,) in rows(payments.select(field)) if value is not None
        )
        total = exact_counts.total()
        heavy_hitters = {
            value: counts for name, value, *counts in result if name == field
        }
        assert heavy_hitters.keys() >= {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        }
        for value, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total
            assert (
                exact_counts[value]
                >= 0.005 * total
                >= abs(estimate - exact_counts[value])
            )


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    card = F.when(F.col("id") % 100 == 0, "busy").otherwise(F.col("id").cast("string"))
    ((_, value, estimate, total),) = rows(
        estimates.heavy_hitters(spark.range(200_000).select(card.alias("c")), ["c"])
    )
    assert (value, total) == ("busy", 200_000)
    assert abs(estimate - 2000) <= 1000


def test_streaming_activity_covers_closed_minute_windows(spark, any_tables):
    payments = parse_timestamped_payments(
        read_table(spark, any_tables, "topic_records"), "card_id", "merchant"
    )
    events = rows(payments.select("event_time", "card_id", "merchant"))
    windows = defaultdict(list)
    for time, *card_and_merchant in events:
        windows[time.replace(second=0, microsecond=0)].append(card_and_merchant)
    closed_starts = [start for start in windows if start + 6 * MINUTE <= events[-1][0]]
    result = rows(stream_approx_active_cards(spark, any_tables))
    assert [row[:3] for row in result] == [
        (start, start + MINUTE, len(windows[start])) for start in closed_starts
    ]
    for start, _, _, cards, merchants in result:
        assert_estimate_close(cards, (card for card, _ in windows[start]))
        assert_estimate_close(merchants, (merchant for _, merchant in windows[start]))
