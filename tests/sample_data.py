"""Small test datasets. All accounts, payments and malformed lines are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyguard import schemas
from tallyguard.queries.features import DEFAULT_SENDER

TABLE_SCHEMAS = {
    "payment_log": schemas.LOG_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "score_requests": schemas.REQUESTS_SCHEMA,
    "stored_facts": schemas.FACT_TRANSACTION_SCHEMA,
    "stored_accounts": schemas.DIM_ACCOUNT_SCHEMA,
    "stored_hours": schemas.DIM_TIME_SCHEMA,
    "past_scores": schemas.SCORES_SCHEMA,
}

CSV_HEADER = ",".join(schemas.CSV_COLUMN_NAMES.values())

# Eight payments whose expected keys, features and statistics were calculated by hand.
EXAMPLE_PAYMENTS = [
    (25, "PAYMENT", 10.0, "C2", 500.0, 490.0, "M1", 0.0, 0.0, 0),
    (1, "TRANSFER", 199.0, "C1", 199.0, 0.0, "C3", 0.0, 199.0, 1),
    (1, "CASH_OUT", 199.0, "C3", 199.0, 0.0, "C4", 0.0, 199.0, 1),
    (24, "PAYMENT", 20.0, "C2", 490.0, 470.0, "M1", 0.0, 0.0, 0),
    (24, "PAYMENT", 87.0, "C2", 470.0, 383.0, "M2", 0.0, 0.0, 0),
    (48, "CASH_IN", 0.0, "C5", 0.0, 0.0, "C2", 383.0, 383.0, 0),
    (48, "CASH_OUT", 49.0, "C4", 199.0, 150.0, "C1", 0.0, 49.0, 0),
    (2, "DEBIT", 149.0, "C4", 150.0, 1.0, "C4", 1.0, 150.0, 0),
]

LONG_ID = "C" * 3000
EDGE_CASE_IDS = [
    None,
    "",
    "0",
    "c1",
    " C1",
    "C1 ",
    'C1,"old"',
    "Ｃ1",
    "C1\n",
    "C\r\n1",
    "C\\1",
    LONG_ID,
]
EDGE_CASE_TYPES = [
    None,
    "",
    "0",
    "transfer",
    "CASH_OUT ",
    "DÉBIT",
    "ｘ",
    "\N{MONEY BAG}",
]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, -250.5]


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_rows(path: Path, schema: StructType, rows: Iterable[Mapping | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file first so a stream watching the directory never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    temp_path.replace(path)
    return str(path)


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every table to the data directory; tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_example_log() -> list[tuple]:
    return [(10 * index, *row) for index, row in enumerate(EXAMPLE_PAYMENTS)]


def make_payment(
    row_id: int, sender: str | None, receiver: str | None, **overrides: object
) -> dict:
    defaults = {"step": 1, "tx_type": "TRANSFER", "amount": 10.0, "isfraud": 0}
    return {
        "row_id": row_id,
        "nameorig": sender,
        "namedest": receiver,
        **defaults,
        **overrides,
    }


def make_request(request_id: int, minute: float = 0, **overrides: object) -> tuple:
    body = {
        "sender_id": "C2",
        "receiver_id": "M1",
        "type": "PAYMENT",
        "amount": "10",
        **overrides,
    }
    return (
        request_id,
        datetime(2025, 3, 3) + timedelta(minutes=minute),
        json.dumps(body),
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    log = _generate_edge_case_payments(rng, 600)
    # Skew the log: a third of the rows duplicate one withdrawal, which matches one transfer.
    withdrawal = {
        **log[0],
        "tx_type": "CASH_OUT",
        "nameorig": "C3",
        "amount": 50.0,
        "step": 30,
    }
    log += [withdrawal] * 300 + [
        {**withdrawal, "tx_type": "TRANSFER", "namedest": "C3", "step": 6}
    ]
    log += rng.choices(log[:600], k=40)
    row_ids = rng.sample(range(-(2**40), 2**40), len(log))
    return {
        "payment_log": [{**row, "row_id": row_id} for row, row_id in zip(log, row_ids)],
        "log_lines": _generate_edge_case_lines(rng),
        "score_requests": _generate_edge_case_requests(rng),
        **_generate_edge_case_warehouse(rng),
    }


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_account_id(rng: random.Random) -> str | None:
    account_id = DEFAULT_SENDER if rng.random() < 0.35 else f"C{rng.randrange(90)}"
    return _maybe_edge_case(rng, account_id, EDGE_CASE_IDS)


def _random_amount(rng: random.Random) -> float | None:
    amount = rng.choice([50.0, round(rng.lognormvariate(4, 2), 2)])
    return _maybe_edge_case(rng, amount, EDGE_CASE_AMOUNTS)


def _generate_edge_case_payments(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            "step": _maybe_edge_case(rng, rng.randrange(80), [None, -1, -25, 400]),
            "tx_type": _maybe_edge_case(
                rng, rng.choice(schemas.PAYMENT_TYPES), EDGE_CASE_TYPES
            ),
            "nameorig": _random_account_id(rng),
            "namedest": _random_account_id(rng),
            "isfraud": _maybe_edge_case(rng, int(rng.random() < 0.15), [None, 2, 0]),
            **{name: _random_amount(rng) for name in schemas.MONEY_COLUMNS},
        }
        for _ in range(count)
    ]


def _generate_edge_case_warehouse(rng: random.Random) -> dict[str, list]:
    account_ids = [DEFAULT_SENDER, *(f"C{n}" for n in range(60, 120)), *EDGE_CASE_IDS]
    account_ids += [None, "C60", DEFAULT_SENDER]
    steps = [None, None, -1, 5, *range(50)]
    hours = [(key, step, step and step % 24) for key, step in enumerate(steps)] + [
        (54, 70, 3)
    ]

    def random_account_key() -> int:
        return rng.choice(
            [0, rng.randrange(len(account_ids) + 3), rng.randrange(len(account_ids))]
        )

    facts = [
        {
            **row,
            "transaction_id": 3 * index,
            "time_key": rng.randrange(len(hours) + 2),
            "sender_account_key": random_account_key(),
            "receiver_account_key": random_account_key(),
        }
        for index, row in enumerate(_generate_edge_case_payments(rng, 500))
    ]
    edge_case_scores = [None, math.nan, -0.1, 1.5, 0.0, 0.5, 1.0, 0.12345, 0.00005]
    scores = [
        (
            transaction_id,
            _maybe_edge_case(
                rng, round(rng.random(), rng.choice([2, 9])), edge_case_scores
            ),
        )
        for transaction_id in rng.sample(range(0, 1600, 3), 480)
    ]
    return {
        "stored_accounts": list(enumerate(account_ids)),
        "stored_hours": hours,
        "stored_facts": facts,
        "past_scores": scores + rng.choices(scores, k=50),
    }


def _format_csv_line(values: Iterable, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().replace("\r", "").replace("\n", "")


def _generate_edge_case_lines(rng: random.Random) -> list[tuple]:
    lines = []
    row_counts = {
        "b.csv": 250,
        "a.csv": 40,
        "B.csv": 40,
        "é.csv": 20,
        "short": 5,
        "no": 0,
    }
    for file_name, row_count in row_counts.items():
        columns = rng.sample(
            list(schemas.CSV_COLUMN_NAMES), 9 if file_name == "short" else 10
        )
        quoting, line_ending = rng.choice(
            [csv.QUOTE_ALL, csv.QUOTE_MINIMAL]
        ), rng.choice(["", "\r"])
        header = _format_csv_line(
            [*map(schemas.CSV_COLUMN_NAMES.get, columns), "memo"], quoting
        )
        file_lines = [rng.choice(["", "\N{BYTE ORDER MARK}"]) + header]
        for row in _generate_edge_case_payments(rng, row_count):
            line = _format_csv_line(
                [*map(row.get, columns), rng.choice(["", 'a, "b"'])], quoting
            )
            file_lines.append(
                _maybe_edge_case(
                    rng, line, [None, "", "  ", header, line + ",", '"' + line]
                )
            )
        lines += [
            (file_name, 7 * n - 20, line and line + line_ending)
            for n, line in enumerate(file_lines)
        ]
    return rng.sample(lines, len(lines))


def _generate_edge_case_requests(rng: random.Random) -> list[tuple]:
    edge_case_amounts = [
        None,
        "",
        "abc",
        " 12.5 ",
        "1,5",
        "1e3",
        "1e999",
        "NaN",
        19.999,
        -1,
        [1],
        True,
    ]
    requests = []
    for index in range(400):
        request_id, received_at, body = make_request(
            index,
            7 * 24 * 60 + rng.randrange(-400, 400),
            sender_id=_maybe_edge_case(rng, _random_account_id(rng), [7, "C999"]),
            receiver_id=_random_account_id(rng),
            type=_maybe_edge_case(
                rng, rng.choice(schemas.PAYMENT_TYPES), [*EDGE_CASE_TYPES, 5]
            ),
            amount=_maybe_edge_case(
                rng, f"{rng.lognormvariate(6, 2):.2f}", edge_case_amounts
            ),
        )
        body = _maybe_edge_case(
            rng, body, [None, "", "null", "[]", body[:20], body + "x", body * 2]
        )
        requests.append((request_id, received_at, body))
    return requests + rng.choices(requests, k=60)
