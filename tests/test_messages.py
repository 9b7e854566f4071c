"""Tests for message parsing, routing and serialization. The malformed messages are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from swipelake.functions.times import event_time
from swipelake.operators import messages
from swipelake.operators.messages import MessageFormat, parse, to_bronze, to_silver
from swipelake.schemas import BRONZE, PAYMENT, QUARANTINE, RECORD, SILVER, extend_schema
from tests.compare import assert_rows, rows
from tests.samples import utc_time, make_message, make_record, make_df

# Accepted messages, mapped to their expected (txn_id, amount).
ACCEPTED = {
    '{"txn_id": "a", "event_ts": "t", "amount": 1.5}': ("a", 1.5),
    '{"txn_id": "a", "event_ts": "t", "extra": {"amount": 1}}': ("a", None),
    '{"txn_id": "a", "amount": "abc", "event_ts": "t"}': ("a", None),
    '{"amount": [1, {"txn_id": "b"}], "txn_id": "a", "event_ts": "t"}': ("a", None),
    '{"txn_id": "a", "event_ts": "t", "amount": "12.5"}': ("a", None),
    '{"txn_id": 7, "event_ts": "t", "amount": 3}': ("7", 3.0),
    '{"txn_id": true, "event_ts": "t", "amount": 1e3}': ("true", 1000.0),
    '{"txn_id": "", "event_ts": ""}': ("", None),
    '{"txn_id": " \\u00e9\\n", "event_ts": "t"}': (" é\n", None),
    '{"txn_id": "a", "txn_id": "b", "event_ts": "t"}': ("b", None),
    '{"txn_id": 1.50, "event_ts": "t", "amount": 5, "amount": "x"}': ("1.5", 5.0),
    "{'txn_id': 'a', 'event_ts': 't'}": ("a", None),
    ' \n{"txn_id": "a", "event_ts": "t"} and more': ("a", None),
}

REJECTED = [
    '{"event_ts": "t"}',
    '{"txn_id": "a", "event_ts": null}',
    '{"txn_id": "a", "event_ts": "t", "txn_id": null}',
    '{"TXN_ID": "a", "event_ts": "t"}',
    '{"payment": {"txn_id": "a", "event_ts": "t"}}',
    '{"txn_id": "a", "event_ts": "t"',
    '{"txn_id": "a", "event_ts": "t", "amount": "x", "city": "cut',
    '{"txn_id": "a", "event_ts": "t", "city": "x\\q}',
    '{"txn_id": "a", "event_ts": "t", "city": "x\n}',
    '{"txn_id": "a", "event_ts": "t", "city": {"Pune", "country": "IN"}',
    '[{"txn_id": "a", "event_ts": "t"}]',
    "{}",
    "not json",
    "null",
    "",
    None,
]

VALID_TIMESTAMPS = {
    "2025-01-01T10:00:05.123456+00:00": "10:00:05.123456",
    "2025-01-01T10:00:05.653Z": "10:00:05.653",
    "2025-01-01T15:30:05.123456+05:30": "10:00:05.123456",
    "2025-01-01 15:30:05.123456+0530": "10:00:05.123456",
    "2024-12-31T23:00:05-11:00": "10:00:05",
    "2025-01-01T10:00:05.123456": "10:00:05.123456",
    "  2025-01-01 10:00:05 ": "10:00:05",
    "2025-01-01T10:00": "10:00:00",
    "2025-01-01T10:00:05.123456999Z": "10:00:05.123456",
    "2025-01-01": "00:00:00",
    "1969-12-31T23:59:59.999999999Z": "1969-12-31 23:59:59.999999",
    # This timestamp falls in a DST gap in the session time zone.
    "2025-09-28 03:00:00": "2025-09-28 03:00:00",
}

INVALID_TIMESTAMPS = [
    "2025-02-30T00:00:00Z",
    "2025-01-01T25:00:00",
    "01/02/2025 10:00",
    "1735725605",
    "10:00:05",
]
INVALID_TIMESTAMPS += ["now", "", None]


def make_records(spark, *values):
    return make_df(
        spark,
        RECORD,
        [make_record(value, offset) for offset, value in enumerate(values)],
    )


def test_messages_are_routed_to_silver_or_quarantine_unchanged(spark):
    parsed = parse(to_bronze(make_records(spark, *ACCEPTED, *REJECTED)))
    expected = [(payload, *fields) for payload, fields in ACCEPTED.items()]
    assert_rows(to_silver(parsed).select("json_str", "txn_id", "amount"), expected)
    assert_rows(
        messages.to_quarantine(parsed),
        [(payload, utc_time("10:00:00")) for payload in REJECTED],
    )


def test_truncated_messages_are_rejected_with_all_fields_null(spark):
    message = make_message(
        merchant='é "}" 😀',
        lat="north",
        device={"id": "d", "tags": [1, {}]},
        lon=-1.5e-3,
    )
    parsed = parse(
        make_records(spark, *(message[:length] for length in range(len(message))))
    )
    assert_rows(
        parsed.select(*PAYMENT.names, "accepted").distinct(),
        [(*[None] * len(PAYMENT), False)],
    )


def test_pruned_schema_accepts_same_messages(spark):
    valid_df = messages.parse_valid_payments(
        to_bronze(make_records(spark, *ACCEPTED, *REJECTED))
    )
    assert_rows(valid_df.select("value"), [(payload,) for payload in ACCEPTED])


def test_fuzzed_message_validation_matches_strict_json_parser(spark):
    rng = random.Random(0)
    message = make_message(
        txn_id="t", merchant='a "b"', city="Pune", device={"tags": [1]}, lat="x"
    )
    positions = (rng.randrange(len(message)) for _ in range(5000))
    insertions = [*'{}[]",:\\\n1e-', "\\q}", ""]
    payloads = {
        message[:pos] + rng.choice(insertions) + message[pos + rng.randrange(9) :]
        for pos in positions
    }

    def is_valid(payload: str) -> bool:
        try:
            fields, _ = json.JSONDecoder().raw_decode(payload.lstrip())
        except ValueError:
            return False
        return isinstance(fields, dict) and None not in (
            fields.get("txn_id"),
            fields.get("event_ts"),
        )

    for message_format in (
        MessageFormat(),
        MessageFormat().narrowed(),
        MessageFormat().narrowed("city", "amount"),
    ):
        parsed = parse(
            to_bronze(make_records(spark, *payloads)), message_format
        ).select("value", "accepted")
        assert_rows(parsed, [(payload, is_valid(payload)) for payload in payloads])


def test_layers_match_expected_schemas(spark):
    bronze = to_bronze(make_records(spark))
    layer_dfs = [
        bronze,
        *(
            transform(parse(bronze))
            for transform in (messages.to_quarantine, to_silver, messages.to_mirror)
        ),
    ]
    assert [df.schema for df in layer_dfs] == [BRONZE, QUARANTINE, SILVER, PAYMENT]


def test_invalid_utf8_bytes_are_replaced_without_error(spark):
    records = make_df(
        spark,
        RECORD,
        [make_record(b'{"txn_id": "\xff", "event_ts": "t"}', key=b"\xfe")],
    )
    assert_rows(
        parse(to_bronze(records)).select("key", "txn_id", "accepted"),
        [("�", "�", True)],
    )


def test_event_time_parses_supported_timestamp_formats(spark):
    df = make_df(
        spark,
        "text string",
        [(text,) for text in (*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS)],
    )
    expected = [(text, utc_time(time)) for text, time in VALID_TIMESTAMPS.items()] + [
        (text, None) for text in INVALID_TIMESTAMPS
    ]
    assert_rows(df.select("text", event_time("text")), expected)


def test_extra_time_patterns_are_tried_in_order_and_default_to_utc(spark):
    raw_timestamps = [
        "2025-01-01T10:00:00Z",
        "01/02/2025 10:00",
        "01/13/2025 10:00",
        "20250101T100000+0100",
        "soon",
    ]
    lenient_format = MessageFormat(
        time_patterns=("dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm", "yyyyMMdd'T'HHmmssXX")
    )
    parsed = parse(
        make_records(spark, *(make_message(event_ts=text) for text in raw_timestamps)),
        lenient_format,
    )
    expected = [
        utc_time("10:00:00"),
        utc_time("2025-02-01 10:00:00"),
        utc_time("2025-01-13 10:00:00"),
        utc_time("09:00:00"),
        None,
    ]
    assert_rows(parsed.select("event_ts", "event_time"), zip(raw_timestamps, expected))


def test_format_supports_custom_required_and_fallback_fields(spark):
    custom_format = MessageFormat(
        extend_schema(PAYMENT, pan=StringType()),
        required=("card_id",),
        stand_ins={"card_id": "pan"},
    )
    parsed = parse(
        make_records(
            spark,
            '{"pan": "p"}',
            '{"pan": "p", "card_id": "c"}',
            make_message(card_id=None),
        ),
        custom_format,
    )
    assert_rows(
        parsed.select("card_id", "accepted"), [("p", True), ("c", True), (None, False)]
    )


def test_format_rejects_required_field_missing_from_schema():
    with pytest.raises(ValueError, match="pan"):
        MessageFormat(required=("pan",))


def test_payment_serialization_round_trips(spark):
    payments = make_df(
        spark,
        PAYMENT,
        [
            {
                "txn_id": "",
                "event_ts": " soon ",
                "card_id": "店",
                "merchant": 'a "b"\\\n\x00😀',
                "amount": 0.1 + 0.2,
            },
            {"card_id": "", "amount": 1e300, "lat": math.nan, "lon": -math.inf},
            {},
        ],
    )
    encoded = messages.to_messages(payments)
    assert_rows(parse(encoded).select(*PAYMENT.names), rows(payments))
    assert_rows(encoded.select("key"), [("店".encode(),), (b"",), (None,)])
    assert all(list(json.loads(value)) == PAYMENT.names for _, value in rows(encoded))


def test_filters_do_not_duplicate_json_parsing(spark, topic):
    topic.send(make_message())
    payments = messages.parse_timestamped_payments(
        spark.read.parquet(str(topic.path)), "card_id"
    ).filter(F.col("card_id") == "a")
    assert (
        str(payments._jdf.queryExecution().optimizedPlan()).count(
            "from_json(StructField(txn_id"
        )
        == 1
    )
