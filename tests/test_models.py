"""Check that the models perform comparably to or better than simple baselines on held-out data."""

import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from swipelake.operators.messages import parse_valid_payments
from swipelake.plans.ingest.layers import gold_card_minute
from swipelake.plans.models.anomalies import gold_anomaly_scores
from swipelake.plans.models.declines import (
    decline_model,
    evaluate_predictions,
    stream_decline_scoring,
)
from swipelake.plans.models.forecast import (
    estimate_day_factor,
    forecast_last_day,
    traffic_forecast,
)
from swipelake.plans.models.segments import card_segments
from swipelake.plans.statements import sql_for
from swipelake.schemas import POSITION_COLUMNS
from swipelake.sources.tables import read_table
from tests.compare import as_arrow, assert_rows, assert_same_table, connect, rows
from tests.samples import utc_time, make_message, make_payment, append_to_table

DECIDED_STATUSES = ["APPROVED", "DECLINED"]


def as_pandas(result) -> pd.DataFrame:
    return as_arrow(result).to_pandas()


def auc(scores: pd.Series, declined: pd.Series) -> float:
    num_declined = declined.sum()
    return (
        (scores.rank()[declined].sum() - num_declined * (num_declined + 1) / 2)
        / num_declined
        / (~declined).sum()
    )


def predict_category_baseline(
    train_df: pd.DataFrame, test_df: pd.DataFrame
) -> pd.Series:
    declined = train_df.status == "DECLINED"
    return test_df.category.map(declined.groupby(train_df.category).mean()).fillna(
        declined.mean()
    )


def test_decline_model_holdout_auc_meets_category_baseline(spark, sample_dir, output):
    history = as_pandas(read_table(spark, sample_dir, "silver_history"))
    cutoff = history.kafka_ts.min() + 0.75 * (
        history.kafka_ts.max() - history.kafka_ts.min()
    )
    payments = history.sort_values(["kafka_ts", "json_str"]).drop_duplicates(
        "txn_id", keep="last"
    )
    payments = payments[payments.status.isin(DECIDED_STATUSES)]

    result = decline_model(spark, sample_dir, output)
    holdout = payments[payments.kafka_ts >= cutoff].merge(
        as_pandas(result), "outer", on="txn_id", validate="1:1"
    )
    assert holdout.score.between(0, 1).all() and holdout.status.notna().all()
    assert holdout.declined.equals(holdout.status == "DECLINED")
    baseline = predict_category_baseline(payments[payments.kafka_ts < cutoff], holdout)
    assert (
        auc(holdout.score, holdout.declined) >= auc(baseline, holdout.declined) - 0.02
    )
    assert evaluate_predictions(result).first().auc == pytest.approx(
        auc(holdout.score, holdout.declined), abs=1e-3
    )
    assert {path.name for path in Path(output).iterdir()} == {
        "model",
        "scores",
        "quality",
    }


@pytest.mark.parametrize(
    "earlier_statuses",
    [DECIDED_STATUSES, ["APPROVED"]],
    ids=["both outcomes", "no decline"],
)
def test_decline_scores_have_no_label_leakage(spark, tmp_path, earlier_statuses):
    training = [
        make_payment(f"{status}{n}", status=status, category=status)
        for status in earlier_statuses
        for n in range(9)
    ]
    edge_cases = [
        {"category": None},
        {"category": "unseen", "currency": None},
        {"amount": math.nan},
        {"category": "DECLINED"},
    ]

    def score_holdout(status: str) -> list[tuple]:
        holdout = [
            make_payment(f"later{n}", "20:00:00", status=status, **columns)
            for n, columns in enumerate(edge_cases)
        ]
        result = decline_model(
            spark,
            append_to_table(tmp_path / status, "silver_history", training + holdout),
        )
        return rows(result.select("txn_id", "score"))

    approved_scores = score_holdout("APPROVED")
    assert len(approved_scores) == len(edge_cases) and all(
        0 < score < 1 for _, score in approved_scores
    )
    assert dict(score_holdout("DECLINED")) == pytest.approx(dict(approved_scores))


def test_stream_scores_every_payment_and_meets_baseline_auc(spark, sample_dir):
    history = as_pandas(read_table(spark, sample_dir, "silver_history"))
    valid_df = as_pandas(
        parse_valid_payments(
            read_table(spark, sample_dir, "topic_records"), "category", "status"
        )
    )
    result = as_pandas(stream_decline_scoring(spark, sample_dir))
    scored_df = valid_df.merge(
        result, on=[*POSITION_COLUMNS, "txn_id", "status"], validate="1:1"
    )
    assert len(scored_df) == len(valid_df) == len(result)
    assert scored_df.score.between(0, 1).all()
    assert scored_df.groupby("value").score.nunique().max() == 1

    labeled_df = scored_df[scored_df.status.isin(DECIDED_STATUSES)]
    declined = labeled_df.status == "DECLINED"
    baseline = predict_category_baseline(
        history[history.status.isin(DECIDED_STATUSES)], labeled_df
    )
    assert auc(labeled_df.score, declined) >= auc(baseline, declined) - 0.02


def test_restarted_stream_reuses_model_and_ignores_status(spark, topic, output):
    append_to_table(
        Path(topic.data_dir),
        "silver_history",
        [make_payment("a"), make_payment("b", status="DECLINED")],
    )
    topic.send(make_message(status="APPROVED"))
    stream_decline_scoring(spark, topic.data_dir, output)
    append_to_table(
        Path(topic.data_dir),
        "silver_history",
        [make_payment(str(n), status="DECLINED") for n in range(50)],
    )
    topic.send(make_message(status="DECLINED"))
    first, second = rows(
        stream_decline_scoring(spark, topic.data_dir, output).select("score")
    )
    assert first == second


def test_segments_are_compact_and_cards_match_nearest_centroid(spark, sample_dir):
    cards = as_pandas(card_segments(spark, sample_dir))
    log_distinct_counts = np.log1p(cards[["merchants", "countries"]])
    features = pd.concat(
        [np.log(cards.txn_count), log_distinct_counts, cards.decline_rate], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(cards.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cards.segment).mean() >= 0.95
    assert (
        squared_distances[cards.index, cards.segment].sum()
        <= 0.6 * (features**2).to_numpy().sum()
    )


def test_card_features_match_sql_and_identical_features_share_segment(
    spark, any_tables
):
    result = card_segments(spark, any_tables)
    features_sql = """
        SELECT card_id, count(*), count(DISTINCT merchant), count(DISTINCT country),
            count(*) FILTER (status = 'DECLINED') / count(*)
        FROM silver_history WHERE card_id IS NOT NULL GROUP BY card_id
    """
    with connect(any_tables) as connection:
        assert_rows(result.drop("segment"), connection.sql(features_sql).fetchall())
    cards = rows(result.drop("card_id"))
    assert len(set(cards)) == len({card[:-1] for card in cards})
    assert {segment for *_, segment in cards} <= set(range(5))


def test_identical_cards_form_single_segment(spark, tmp_path):
    data_dir = append_to_table(
        tmp_path,
        "silver_history",
        [make_payment(card_id, card_id=card_id) for card_id in "abc"],
    )
    assert len(set(rows(card_segments(spark, data_dir).select("segment")))) == 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = as_pandas(read_table(spark, data_dir, "silver_history"))
    history = history.assign(
        day=history.kafka_ts.dt.floor("D"), hour=history.kafka_ts.dt.hour
    )
    last_day = history.day.max()
    is_training = history.day < history.day.max()
    grid = pd.MultiIndex.from_product(
        [sorted(history[is_training].category.dropna().unique()), range(24)]
    )
    training_counts, actual = (
        history[mask]
        .groupby(["category", "hour"])
        .size()
        .reindex(grid, fill_value=0)
        .to_numpy()
        for mask in (is_training, ~is_training)
    )

    result = rows(traffic_forecast(spark, data_dir))
    assert [row[:2] for row in result] == [
        (category, last_day + timedelta(hours=hour)) for category, hour in grid
    ]
    assert [row[2] for row in result] == list(actual)
    forecast = np.array([row[3] for row in result])
    hourly_mean = training_counts / (last_day - history.day.min()).days
    assert (forecast >= 0).all()
    assert np.linalg.norm(forecast - actual) <= 1.25 * np.linalg.norm(
        hourly_mean - actual
    )


def test_forecast_has_no_leakage_from_target_day(spark, sample_dir):
    history = read_table(spark, sample_dir, "silver_history")
    burst = history.orderBy(F.desc("kafka_ts")).limit(20)
    baseline, with_burst = (
        forecast_last_day(silver).drop("actual_rows")
        for silver in (history, history.union(burst))
    )
    assert_rows(with_burst, rows(baseline))


def test_day_factor_adjusts_only_for_significant_weekend_effect():
    days = [
        utc_time("2025-01-06").date() + timedelta(days=offset) for offset in range(14)
    ]
    saturday = days[5] + timedelta(weeks=2)
    assert estimate_day_factor({day: 100 for day in days}, saturday) == 1
    assert estimate_day_factor(
        {day: 50 if day.weekday() >= 5 else 100 for day in days}, saturday
    ) == pytest.approx(0.8)
    assert (
        estimate_day_factor(
            {day: 50 if day == days[5] else 100 for day in days}, saturday
        )
        == 1
    )


def test_every_closed_gold_window_has_finite_anomaly_score(spark, any_tables):
    scores = gold_anomaly_scores(spark, any_tables)
    with connect(any_tables) as connection:
        gold = connection.sql(sql_for(gold_card_minute))
        assert_same_table(scores.select(*gold.columns), gold)
    assert all(
        0 <= score < math.inf for (score,) in rows(scores.select("anomaly_score"))
    )


def test_anomalies_are_flagged_against_per_card_baseline(spark, topic):
    baseline_amounts = {"modest": 5.0, "lavish": 5000.0}
    history = [
        make_payment(
            f"{card}{n}",
            str(utc_time("00:00:00") + timedelta(minutes=n)),
            card_id=card,
            amount=baseline * (1 + n % 3 / 10),
        )
        for card, baseline in baseline_amounts.items()
        for n in range(500)
    ]
    append_to_table(Path(topic.data_dir), "silver_history", history)
    topic.send(
        *(make_message("10:00:00", card, 5000.0) for card in baseline_amounts),
        make_message("10:01:00", "modest", 5.0),
    )
    topic.send(
        *(make_message("10:02:00", "lavish", 250.0) for _ in range(20)),
        make_message("10:03:00", "lavish", 1.0),
    )
    topic.send(make_message("10:04:00", "unknown", 100.0), make_message("11:00:00"))
    expected = [
        ("modest", "10:00:00", True),
        ("modest", "10:01:00", False),
        ("unknown", "10:04:00", False),
    ]
    expected += [
        ("lavish", "10:00:00", False),
        ("lavish", "10:02:00", True),
        ("lavish", "10:03:00", True),
    ]
    result = gold_anomaly_scores(spark, topic.data_dir).select(
        "card_id", "window_start", "unusual"
    )
    assert_rows(
        result,
        [(card, utc_time(time), is_anomaly) for card, time, is_anomaly in expected],
    )


@pytest.mark.parametrize(
    "job", [decline_model, stream_decline_scoring, traffic_forecast]
)
def test_empty_history_produces_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
