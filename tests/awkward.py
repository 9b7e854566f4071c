"""Generate small synthetic input tables covering the edge cases the schemas allow, including corrupt messages.

The data is skewed: one card has a third of the payments, and one message is heavily duplicated. Timestamps
have low cardinality, so ties and exact window boundaries are common, and some precede the Unix epoch.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from swipelake.schemas import PAYMENT
from tests.samples import utc_time, append_to_table

_START = utc_time("2025-01-01 22:30:00")
_TEXTS = [
    "shop",
    "Shop",
    " shop ",
    "",
    None,
    "a,b",
    'say "hi"',
    "two\nlines",
    "é",
    "é",
    "店",
    "😀",
    "～",
]
_COORDINATES = [
    (0.0, 0.0),
    (10.0, 180.0),
    (10.0, -179.95),
    (10.1, 179.9),
    (-90.0, 5.0),
    (91.0, 0.0),
    (-0.01, -0.01),
]
_COORDINATES += [(0.01, 0.01), (48.85, 2.35), (48.9, 2.4), (None, 3.0)]
_INVALID_MESSAGES = [
    None,
    "",
    " \n",
    "null",
    "7",
    "{}",
    "not json",
    '[{"txn_id": "x", "event_ts": "y"}]',
    '{"txn_id": "cut',
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables to the data directory."""
    rng = random.Random(7)
    records = _generate_records(rng, 900)
    archive = [
        _as_bronze(record) for record in _generate_records(rng, 250, first_offset=-40)
    ]
    rejected = [
        _maybe_corrupt_message(rng, _generate_payment(rng, _START)[0])
        for _ in range(90)
    ]
    history = _generate_silver_history(rng)

    for batch in (records[::2], records[1::2]):
        append_to_table(data_dir, "topic_records", batch)
    append_to_table(
        data_dir, "bronze_archive", archive + rng.choices(archive[:3], k=100)
    )
    append_to_table(
        data_dir, "silver_history", history + rng.choices(history[:4], k=80)
    )
    append_to_table(
        data_dir,
        "quarantine_archive",
        [
            (text, _random_timestamp(rng, 50, hours=1))
            for text in rejected + rejected[:9]
        ],
    )
    append_to_table(
        data_dir,
        "outgoing_payments",
        [
            _generate_payment(rng, _random_timestamp(rng, 40, seconds=30))[0]
            for _ in range(150)
        ],
    )
    append_to_table(data_dir, "outgoing_payments", [{}, {}, {"txn_id": "no time"}])
    mirror_files = _generate_mirror_files(rng)
    append_to_table(data_dir, "mirror_files", mirror_files)
    append_to_table(data_dir, "mirror_archive", mirror_files)
    append_to_table(data_dir, "fx_rates", _generate_fx_rates(rng))
    return append_to_table(
        data_dir, "gold_history", _generate_partial_gold_rows(rng, history)
    )


def _generate_partial_gold_rows(rng: random.Random, history: list[dict]) -> list[tuple]:
    """Return per-payment gold rows with some missing, some duplicated, and one that matches no payment."""
    payments = [row for row in history if row["event_time"]]
    unmatched_row = {"card_id": "unknown", "event_time": _START, "amount": None}
    sampled_rows = [*rng.choices(payments, k=600), unmatched_row]
    window_starts = (
        (row, row["event_time"].replace(second=0, microsecond=0))
        for row in sampled_rows
    )
    return [
        (row["card_id"], start, start + timedelta(minutes=1), 1, *[row["amount"]] * 3)
        for row, start in window_starts
    ]


def _random_timestamp(rng: random.Random, num_steps: int, **step) -> datetime:
    return _START + rng.randrange(num_steps) * timedelta(**step)


def _generate_payment(
    rng: random.Random, arrival_time: datetime
) -> tuple[dict, datetime | None]:
    """Return a random payment's fields and its event time, which is None if event_ts is invalid."""
    lag_seconds = rng.choices(
        [0, 30, 60, 300, 330, 360, 4000, -300, -330], [20, 5, 3, 3, 2, 2, 2, 1, 1]
    )[0]
    event_time = arrival_time - timedelta(
        seconds=lag_seconds, microseconds=rng.choice([0, 0, 0, 1])
    )
    if rng.random() < 0.08:
        event_time = datetime(1970, 1, 1) + timedelta(
            seconds=30 * rng.randrange(-12, 3)
        )
    timestamp_strings = [
        f"{event_time.isoformat()}Z",
        f" {event_time} ",
        f"{(event_time + timedelta(minutes=330)).isoformat()}+0530",
    ]
    event_ts = rng.choice(timestamp_strings)
    if rng.random() < 0.04:
        event_ts = rng.choice(["", "yesterday", "01/02/2025", "2025-02-30"])
        event_time = None
    lat, lon = rng.choice(_COORDINATES)
    card_index = rng.randrange(40)
    fields = {
        "txn_id": rng.choices([f"t{rng.randrange(3000)}", ""], [15, 1])[0],
        "event_ts": event_ts,
        "user_id": rng.choices(
            [f"c{(card_index + rng.randrange(2)) // 3}", None], [5, 1]
        )[0],
        "card_id": rng.choices([f"c{card_index}", "", None], [12, 1, 1])[0],
        "merchant": rng.choice(_TEXTS + ["shop"] * 20),
        "category": rng.choice(["food", "fuel", "", None]),
        "amount": rng.choice([5.0] * 12 + [0.0, -5.0, 50.0, 50.25, 1e9, None]),
        "currency": rng.choice(["USD"] * 9 + ["EUR", "usd", None]),
        "status": rng.choice(["APPROVED", "DECLINED"] * 5 + ["declined", None]),
        "city": rng.choice(_TEXTS),
        "country": rng.choice(["US", "US", "US", "DE", "IN", "us", "", None]),
        "lat": lat,
        "lon": lon,
    }
    if rng.random() < 1 / 3:
        fields |= {"card_id": "company", "user_id": f"employee{card_index}"}
    return fields, event_time


def _sent(rng: random.Random, fields: dict) -> str:
    """Serialize a payment as an accepted message, varying the format and extra fields as producers do."""
    extra_fields = [
        {"channel": "app", "device": {"id": "d", "trusted": True}},
        {"device": "none", "tags": [1], "it's": "7"},
    ]
    extra_fields += [
        {"device": {"id": 5, "trusted": "yes"}, "channel": None},
        {},
        {},
        {},
    ]
    payload = fields | rng.choice(extra_fields)
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return text + rng.choice(["", "", "", " and more"])


def _maybe_corrupt_message(rng: random.Random, fields: dict) -> str | None:
    field_renames = rng.choice(
        [
            {"txn_id": "transaction_id"},
            {"event_ts": "occurred_at"},
            {"txn_id": "TXN_ID"},
        ]
    )
    text = json.dumps(
        {field_renames.get(name, name): value for name, value in fields.items()}
    )
    return rng.choice(
        [
            text,
            text,
            text[:-9],
            json.dumps(fields | {"amount": "5"}),
            rng.choice(_INVALID_MESSAGES),
        ]
    )


def _generate_records(
    rng: random.Random, count: int, first_offset: int = 0
) -> list[dict]:
    offsets = {
        ("transactions", 0): 60,
        ("transactions", 1): 2**40,
        ("refunds", 0): 500 + 8 * first_offset,
    }
    arrival_times = sorted(
        _random_timestamp(rng, 200, seconds=30) for _ in range(count)
    )
    duplicate_message = _sent(rng, _generate_payment(rng, _START)[0])
    records = []
    for arrival_time in arrival_times:
        fields, _ = _generate_payment(rng, arrival_time)
        value = rng.choices(
            [
                _sent(rng, fields),
                _maybe_corrupt_message(rng, fields),
                duplicate_message,
            ],
            [16, 2, 2],
        )[0]
        key = rng.choices([fields["card_id"], None, "other"], [30, 1, 1])[0]
        topic, partition = rng.choices(list(offsets), [6, 3, 1])[0]
        offsets[topic, partition] += rng.choices([1, 2, 64, 200], [60, 2, 1, 1])[0]
        encoded = {
            name: None if text is None else text.encode()
            for name, text in (("key", key), ("value", value))
        }
        offset = offsets[topic, partition] + first_offset
        records.append(
            encoded
            | {
                "topic": topic,
                "partition": partition,
                "offset": offset,
                "timestamp": arrival_time,
            }
        )
    return records


def _as_bronze(record: dict) -> dict:
    decoded = {
        name: None if record[name] is None else record[name].decode()
        for name in ("key", "value")
    }
    return record | decoded | {"kafka_ts": record["timestamp"]}


def _generate_silver_history(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        arrival_time = _random_timestamp(rng, 130, seconds=30) + timedelta(
            days=rng.choice([0, 1, 2, 9])
        )
        fields, event_time = _generate_payment(rng, arrival_time)
        row = fields | {
            "kafka_ts": arrival_time,
            "json_str": _sent(rng, fields),
            "event_time": event_time,
        }
        if rng.random() < 0.02:
            row[rng.choice(["amount", "lat"])] = rng.choice([math.nan, math.inf])
        rows.append(row)
    # Add corrections with the same arrival timestamp as the original records.
    return rows + [
        row | {"status": "REVERSED", "json_str": row["json_str"] + " "}
        for row in rows[:15]
    ]


def _generate_fx_rates(rng: random.Random) -> list[tuple]:
    timestamps = [
        _random_timestamp(rng, 8, minutes=10) + timedelta(minutes=10) for _ in range(30)
    ]
    return [
        (rng.choice(["USD", "EUR"]), timestamp, rng.choice([1.0, 1.25, 0.5, None]))
        for timestamp in timestamps
    ]


def _generate_mirror_files(rng: random.Random) -> list[tuple]:
    def format_csv_field(value) -> str:
        if isinstance(value, str) and (not value or set(value) & set(',"\n')):
            return '"' + value.replace('"', '\\"') + '"'
        return "" if value is None else str(value)

    def generate_csv(num_records: int, *extra_lines: str) -> str:
        payments = (_generate_payment(rng, _START)[0] for _ in range(num_records))
        return "\n".join(
            [
                ",".join(PAYMENT.names),
                *(",".join(map(format_csv_field, row.values())) for row in payments),
                *extra_lines,
            ]
        )

    retried_csv = generate_csv(5, "")
    files = {
        "raw_1_1_0.csv": generate_csv(0, ""),
        "raw_1_2_1.csv": retried_csv,
        "raw_1_3_1.csv": retried_csv,
    }
    files |= {"raw_1_4_9.csv": generate_csv(20)}
    files |= {
        "raw_1_5_10.csv": generate_csv(
            2, "", "short,row", "a,b,c,d,e,f,1.5E9,h,i,j,k,north,2,surplus", "#hash", ""
        )
    }
    files |= {"_odd name=50%:é.csv": generate_csv(3, ""), "empty.csv": ""}
    return [(name, _START, csv_text) for name, csv_text in files.items()]
