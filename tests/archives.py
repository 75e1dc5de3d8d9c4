"""Test archive writers: small archives built from explicit rows, and a generated archive of mostly edge cases.

All data is synthetic, including the malformed messages and lines.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import LOADED_AT, to_iso_string
from tickloom import schemas
from tickloom.queries.lead_asset import LEAD_ID, LEAD_NAME

TABLES = {
    "api_responses": schemas.RESPONSE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "landed_lines": schemas.LANDED_LINE_SCHEMA,
    "landing_commits": schemas.LANDING_COMMIT_SCHEMA,
    "bronze_ticks": schemas.BRONZE_SCHEMA,
    "tick_history": schemas.SILVER_SCHEMA,
    "watch_list": schemas.WATCH_LIST_SCHEMA,
}

# The three-day range spans the end of daylight saving time in the test session's time zone.
START = datetime(2024, 4, 5)
IDS = [LEAD_ID] * 5 + ["b"] * 4 + ["B", "", "two WORDS-here", "flat", "émile"]
NAMES = [None, "", "Shared", "shared", " Shared", 'Say "hi" \\', "星币", "😀"]
PRICES = [None, 0.0, -1.0, 1.0, 1.0, 2.0, 2.675, 4.0, 9.0, 1234.5, 3e-06]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00:00Z",
    "2024-04-05",
    "10:15:00",
    "1711880100",
]
BAD_VALUES = [
    None,
    b"",
    b" ",
    b"[]",
    b"[null]",
    b"null",
    b"42",
    b'"ping"',
    b"{}",
    b'{"status": {"id": "nested"}}',
    b'[{"id": "b"}, 7]',
    b'[[{"id": "b"}]]',
    b'[{"id": "b"}] trailing',
    b'{"id": "b"}{"id": "b"}',
    b'[{"id": "b"}, {"id": ',
    b"[{'id': 'b'}]",
    b'[{"id": "\xff"}]',
    b"<html></html>",
]
BAD_LINES = [
    "",
    " \t",
    "null",
    "7",
    "not json",
    '{"id": "b", "name": "cu',
    '[{"id": "b"}]',
    '{"id": "b"} x',
    "{}",
]
FILE_NAMES = [
    "a.json",
    "b c+d.json",
    "_hidden.json",
    ".dot.json",
    "100%:[x]*.json",
    "é.json",
    "f.json.tmp",
    "A.JSON",
]


def write_test_archive(archive_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write an archive, distributing rows round-robin across each table's files. Omitted tables are empty."""
    return _write_tables(
        archive_dir, {name: tables.get(name, []) for name in TABLES}, files
    )


def write_edge_case_archive(archive_dir: Path, seed: int = 1) -> str:
    """Write an archive of edge cases. Coarse timestamps make ties, exact hours and boundary values common."""
    rng = Random(seed)
    messages = [_random_message(rng, index) for index in range(240)]
    raw_rows = [_random_raw_row(rng, rng.choice(messages)) for _ in range(900)]
    ticks_by_key = {
        (tick["id"], tick["last_updated"]): tick
        for tick in (_random_silver_tick(rng) for _ in range(1200))
    }
    return _write_tables(
        archive_dir,
        {
            "api_responses": [_random_response(rng, poll_id) for poll_id in range(40)],
            "topic_messages": messages,
            "landed_lines": [
                _random_landed_line(rng, index, row)
                for index, row in enumerate(raw_rows[:500])
            ],
            "landing_commits": [
                {
                    "file_name": name,
                    "topic": "t",
                    "batch_id": batch_id,
                    "committed_at": LOADED_AT,
                }
                for batch_id, name in enumerate([*FILE_NAMES[1:], "vanished.json"])
            ],
            "bronze_ticks": [
                {
                    **row,
                    "origin_file": f"file:/raw/{FILE_NAMES[1]}",
                    "processed_to_bronze": LOADED_AT,
                }
                for row in raw_rows + raw_rows[:100]
                if row["id"] is not None
            ],
            "tick_history": list(ticks_by_key.values()),
            "watch_list": [
                {"id": asset_id, "slot": slot, "color": "#112233"}
                for slot, asset_id in enumerate([LEAD_ID, "b", "", "flat", "absent"])
            ],
        },
    )


def _write_tables(
    archive_dir: Path, tables: dict[str, list[dict]], files: int = 3
) -> str:
    for name, rows in tables.items():
        (archive_dir / f"{name}.parquet").mkdir()
        for part in range(files):
            table = pa.Table.from_pylist(
                rows[part::files], to_arrow_schema(TABLES[name])
            )
            pq.write_table(
                table, archive_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(archive_dir)


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(
        minutes=20 * rng.randrange(216), milliseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_tick(rng: Random) -> dict:
    asset_id = rng.choice(IDS)
    default_name = LEAD_NAME if asset_id == LEAD_ID else asset_id.title()
    return {
        "id": asset_id,
        "symbol": rng.choice([asset_id[:2]] * 8 + [None]),
        "name": default_name if rng.random() < 0.9 else rng.choice(NAMES),
        "current_price": 0.1 if asset_id == "flat" else rng.choice(PRICES),
    }


def _random_payload_tick(rng: Random) -> dict:
    timestamp = _random_timestamp(rng)
    valid_timestamps = [
        to_iso_string(timestamp),
        to_iso_string(timestamp - timedelta(hours=3)).replace("Z", "-03:00"),
        timestamp.isoformat(timespec="microseconds") + "+00:00",
        timestamp.isoformat(sep=" "),
    ]
    tick = {
        **_random_tick(rng),
        "last_updated": rng.choice(
            valid_timestamps if rng.random() < 0.9 else INVALID_TIMESTAMPS
        ),
    }
    return tick if rng.random() < 0.95 else {**tick, "id": None}


def _random_silver_tick(rng: Random) -> dict:
    timestamp = _random_timestamp(rng) if rng.random() < 0.98 else None
    return {
        **_random_tick(rng),
        "last_updated": timestamp,
        "processed_to_silver": LOADED_AT,
    }


def _random_response(rng: Random, poll_id: int) -> dict:
    quotes = [
        rng.choice([{**_random_payload_tick(rng), "market_cap": 1e21}] * 5 + [None])
        for _ in range(poll_id % 4)
    ]
    status = rng.choice([200, 200, 200, 429, None])
    payload = quotes if poll_id % 9 else None
    return {
        "poll_id": poll_id,
        "polled_at": _random_timestamp(rng),
        "status_code": status,
        "quotes": payload,
    }


def _random_message(rng: Random, index: int) -> dict:
    def make_element():
        tick = _random_payload_tick(rng) | {
            "market_cap": [1e9, 25, 3.5, 0, "7", None][index % 6]
        }
        return rng.choice(
            [tick] * 12
            + [
                None,
                {**tick, "current_price": "1.5", "name": 7, "ID": True, "tags": []},
            ]
        )

    payload = (
        _random_payload_tick(rng)
        if index % 10 == 0
        else [make_element() for _ in range(rng.randrange(1, 12))]
    )
    return {
        "topic": ("t", "T")[index % 2],
        "partition": index % 3,
        "offset": 2**33 - 20 + index // 6,
        "timestamp": START + timedelta(hours=rng.randrange(75)),
        "value": (
            BAD_VALUES[index]
            if index < len(BAD_VALUES)
            else b"\n" + json.dumps(payload).encode()
        ),
    }


def _random_raw_row(rng: Random, message: dict) -> dict:
    envelope = {
        **{name: message[name] for name in schemas.MESSAGE_KEY},
        "kafka_timestamp": to_iso_string(message["timestamp"]),
        "ingested_at": to_iso_string(
            message["timestamp"] + timedelta(seconds=rng.choice([-1, 30, 4000]))
        ),
    }
    return {
        **{name: value for name, value in envelope.items() if rng.random() < 0.85},
        **_random_payload_tick(rng),
    }


def _random_landed_line(rng: Random, index: int, row: dict) -> dict:
    mistyped_row = {
        **row,
        "offset": "12",
        "current_price": "1.5",
        "symbol": 5,
        "note": {"id": "nested"},
    }
    line = rng.choice(
        [json.dumps(row, ensure_ascii=False)] * 8
        + [json.dumps(mistyped_row), rng.choice(BAD_LINES)]
    )
    return {
        "file_name": rng.choice(FILE_NAMES),
        "line_no": 1 + index * 100,
        "line": line,
    }
