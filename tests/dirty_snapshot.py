"""Generate a small snapshot far dirtier than real data: nulls, ties, duplicates, malformed text.

All of it is synthetic test data, including the corrupted lines and payloads.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bondlake.schema import (
    BRONZE_SCHEMA,
    FAMILIES,
    FIELDS,
    JSON_NAMES,
    MESSAGE_SCHEMA,
    NUMERIC_COLUMNS,
    SOURCE_SCHEMA,
    TIME_COLUMNS,
)
from bondlake.sources.snapshot import EXTRACT_SCHEMAS
from tests.support import HEADER, millis

NAMES = [
    "Papel IPCA+ Contínua",
    "PAPEL IPCA+ CONTÍNUA",
    "Papel IPCA+ Contínua ",
    "Papel Prefixado com Cupom",
    'Papel Prefixado; série "B"',
    "#ipca prefixado €😀",
    "Papel Flutuante",
]
MATURITIES = [date(2025, 12, 24), date(2026, 12, 1), date(2027, 3, 1), date(2046, 6, 1)]
DAYS = [date(2025, 11, 10) + timedelta(days=i) for i in range(70) if i % 7 < 5]
EDGE_CASE_NUMBERS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.004,
    -50.0,
    1.005,
    2500.0,
]
EPOCH = datetime(1970, 1, 1)


def write_dirty_snapshot(output_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    records = _bronze(rng)
    files, lines = _generate_csv_files(rng)
    tables = {
        "bronze_quotes": (records, to_arrow_schema(BRONZE_SCHEMA)),
        "topic_messages": (
            _generate_messages(rng, records),
            to_arrow_schema(MESSAGE_SCHEMA),
        ),
        "capture_cursors": (_cursors(rng), None),
        "csv_files": (files, None),
        "csv_lines": (lines, None),
    }
    for family in FAMILIES:
        tables[f"source_{family}"] = _source(rng, records, family), to_arrow_schema(
            SOURCE_SCHEMA
        )
    inserts = _generate_inserts(random.Random(seed), records)
    tables["source_inserts"] = inserts, to_arrow_schema(
        EXTRACT_SCHEMAS["source_inserts"]
    )
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _bronze(rng: random.Random) -> list[dict]:
    records = []
    for family in FAMILIES:
        for bond_index, name in enumerate([*NAMES, NAMES[0], "", "two\nlines"]):
            price = 900.0
            for day in DAYS:
                price += rng.choice([0, 0, -7.5, 7.5])
                rate = rng.randrange(500, 520) / 100
                quote = {
                    **dict(
                        zip(NUMERIC_COLUMNS, [rate, 5.5, price, price - 2, price - 3])
                    ),
                    "family": family,
                    "tipo": name,
                    "data_vencimento": millis(MATURITIES[bond_index % len(MATURITIES)]),
                    "data_base": millis(day),
                }
                num_versions = rng.choice([0, *[1, 1, 2, 4] * 4])
                records += [_version(rng, quote) for _ in range(num_versions)]
    # Create a hot key by resending the last quote until it makes up a third of all records.
    records += [_version(rng, quote) for _ in range(len(records) // 2)]
    for seq, row in zip(rng.sample(range(10**6), len(records)), records):
        row["seq"] = seq
    return records


def _version(rng: random.Random, quote: dict) -> dict:
    delay_ms = rng.choice([0, 0, 400, 900, 86_400_000, rng.randrange(40 * 86_400_000)])
    row = {**quote, "dt_update": quote["data_base"] + delay_ms}
    landed_since_epoch = timedelta(
        milliseconds=quote["data_base"], hours=rng.choice([0, 1, 1, 30, 24 * 35])
    )
    row.update(
        landed_at=EPOCH + landed_since_epoch,
        topic_partition=rng.choice([0, 0, 1, None]),
    )
    row["msg_offset"] = rng.choice([None, *[65_000 + rng.randrange(900)] * 9])
    if rng.random() < 0.15:
        edge_cases = (
            EDGE_CASE_NUMBERS
            if "Prefixado" in quote["tipo"]
            else EDGE_CASE_NUMBERS[5:] + [None]
        )
        row[rng.choice(NUMERIC_COLUMNS)] = rng.choice(edge_cases)
    if rng.random() < 0.03:
        row[rng.choice(TIME_COLUMNS)] += 10_800_000
    if rng.random() < 0.06:
        row.update(dict.fromkeys(rng.sample(FIELDS, rng.choice([1, 1, 2, 9]))))
    return row


def _source(rng: random.Random, records: list[dict], family: str) -> list[dict]:
    rows = []
    for row in rng.choices([row for row in records if row["family"] == family], k=1200):
        timestamps = {
            name: row[name] and EPOCH + timedelta(milliseconds=row[name])
            for name in TIME_COLUMNS
        }
        if timestamps["dt_update"]:
            timestamps["dt_update"] += timedelta(
                microseconds=rng.choice([0, 0, 999, 999, 1000])
            )
        silent_update = {"pubasemanha": 1.0} if rng.random() < 0.05 else {}
        rows.append({**row, **timestamps, **silent_update})
    return rows


def _generate_inserts(rng: random.Random, records: list[dict]) -> list[dict]:
    """Generate rows with old, new and null timestamps that become visible out of order."""
    rows = [
        (family, row)
        for family in FAMILIES
        for row in _source(rng, records, family)[:300]
    ]
    return [
        {
            **row,
            "insert_id": insert_id,
            "source_table": f"source_{family}",
            "visible_at": datetime(2026, 1, 30) + timedelta(hours=rng.randrange(30)),
        }
        for insert_id, (family, row) in enumerate(rows)
    ]


def _cursors(rng: random.Random) -> list[dict]:
    saved_cursors = [
        ("source_ipca", datetime(2026, 1, 9)),
        ("source_pre", datetime(2026, 1, 5)),
        ("source_ipca", datetime(2025, 12, 15)),
        ("source_pre", rng.choice([None, None, datetime(2026, 1, 2)])),
    ]
    committed_at = datetime(2026, 1, 10)
    return [
        {
            "commit_id": commit_id,
            "source_table": table,
            "committed_at": committed_at,
            "cursor_at": cursor,
        }
        for commit_id, (table, cursor) in enumerate(saved_cursors)
    ]


def _generate_messages(rng: random.Random, records: list[dict]) -> list[dict]:
    lags = [timedelta(minutes=m) for m in (0, 5, 11, 60, -60, 61, -61, 200)]
    messages_by_id = {}
    for row in rng.sample(records, 1500):
        message_id = {
            "topic": f"postgres-source_{row['family']}",
            "topic_partition": (
                2 if row["topic_partition"] is None else row["topic_partition"]
            ),
            "msg_offset": row["msg_offset"] or rng.randrange(200_000),
        }
        produced_at = row["landed_at"] - rng.choice(
            [*lags, timedelta(hours=1, microseconds=1)]
        )
        content = {"produced_at": produced_at, "payload": _generate_payload(rng, row)}
        messages_by_id[tuple(message_id.values())] = {**message_id, **content}
    unique_messages = list(messages_by_id.values())
    return (
        unique_messages
        + rng.choices(unique_messages, k=100)
        + unique_messages[:1] * 700
    )


def _generate_payload(rng: random.Random, row: dict) -> str | None:
    payload = {JSON_NAMES[name]: row[name] for name in FIELDS}
    text = json.dumps(payload, separators=(",", ":"), ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.7:
        return text
    field = rng.choice([*payload, "Origem", "tipo"])
    value = rng.choice(["5,25", "NaN", 5, 5.5, 2**70, True, None, [1], {"a": 1}])
    return rng.choice(
        [
            rng.choice([None, "", " ", "{}", "null", "7", "plain text"]),
            rng.choice(
                [text[:-9], text + " x", text * 2, f"[{text}]", f'{{"payload":{text}}}']
            ),
            json.dumps(payload, indent=1, sort_keys=True),
            json.dumps({name: item for name, item in payload.items() if name != field}),
            json.dumps({**payload, field: value}),
            json.dumps({**payload, field: value}),
        ]
    )


def _generate_csv_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    files, lines = [], []
    for file_id in range(1, 25):
        files.append(
            {
                "file_id": file_id,
                "delivery_id": rng.randrange(14),
                "preference": pa.scalar(rng.choice([1, 2]), pa.int32()),
                "file_path": f"quotes_{file_id}.csv",
                "readable": rng.random() < 0.7,
                "fetched_at": datetime(2025, 12, 29, 9, 0, 0, rng.choice([0, 400]))
                + timedelta(days=rng.randrange(6)),
            }
        )
        columns = HEADER.split(";")
        columns = rng.choice(
            [
                columns,
                columns,
                columns[::-1],
                columns[:-1],
                [*columns, "Nota"],
                [*columns, columns[5]],
            ]
        )
        header = rng.choice([b"", b"\xef\xbb\xbf"]) + ";".join(columns).encode()
        content = [
            header,
            *(
                _generate_csv_line(rng, columns)
                for _ in range(rng.choice([0, 30, 30, 200]))
            ),
        ]
        numbered_lines = list(enumerate(content, 1))[1 if file_id % 8 == 0 else 0 :]
        lines += [
            {
                "file_id": file_id,
                "line_no": line_no,
                "raw_line": line + rng.choice([b"", b"\r"]),
            }
            for line_no, line in numbered_lines
        ]
    return files, lines


def _generate_csv_line(rng: random.Random, columns: list[str]) -> bytes:
    bond_index = rng.randrange(len(NAMES))
    dates = [MATURITIES[bond_index % len(MATURITIES)], rng.choice(DAYS[:8])]
    price = 900 + rng.choice([0, 7.5])
    numeric_values = [rng.randrange(500, 520) / 100, 5.5, price, price - 2, price - 3]
    formatted_values = [
        NAMES[bond_index],
        *(day.strftime("%d/%m/%Y") for day in dates),
        *(f"{value:.2f}".replace(".", ",") for value in numeric_values),
    ]
    fields = [
        dict(zip(HEADER.split(";"), formatted_values)).get(column, "nota")
        for column in columns
    ]
    if rng.random() < 0.3:
        edge_cases = [
            "",
            " ",
            "nan",
            "NaN",
            " -6.5 ",
            "1.234,56",
            "5,",
            "1e3",
            "1/2/2026",
            "31/02/2026",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
    line = ";".join(
        (
            '"' + field.replace('"', '""') + '"'
            if ";" in field or rng.random() < 0.1
            else field
        )
        for field in fields
    )
    if rng.random() < 0.15:
        truncated_line = line[: rng.randrange(len(line))]
        line = rng.choice(["", " ", line + ";", truncated_line, '"' + line, HEADER])
    return line.encode(rng.choice(["utf-8", "latin-1"]), errors="replace")
