"""Test ingestion of CSV files on disk. The malformed lines are synthetic test data."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.errors import MissingInputError
from tallyguard.functions.csv_fields import split_fields
from tallyguard.plans.ingest import ingest_logs, read_transactions
from tests.sample_data import CSV_HEADER, make_df


def reference_split_csv_line(line):
    fields, rest = [], line + ","
    while rest:
        if rest[0] != '"':
            field, _, rest = rest.partition(",")
        else:
            field, rest = "", rest[1:]
            while rest and (rest[0] != '"' or rest[:2] == '""'):
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if rest[:2] != '",':
                return None
            rest = rest[2:]
        fields.append(field)
    return fields


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('"""",,,a \ré', k=rng.randrange(12))) for _ in range(4000)
    ]
    lines.append('a,"' + 'x""y,' * 10_000 + '",b')
    df = make_df(
        spark, schemas.struct(line=schemas.STRING), [(line,) for line in lines]
    )
    for line, fields in df.select("line", split_fields(F.col("line"))).collect():
        assert fields == reference_split_csv_line(line), line


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "in [1]+%"
    (input_dir / "late").mkdir(parents=True)
    reversed_header = ",".join(reversed(CSV_HEADER.split(",")))
    contents = {
        "a 1+%20.csv": [
            f"\N{BYTE ORDER MARK}{CSV_HEADER}\r",
            '1,PAYMENT,1e2,"C,""1""",,NaN, M1 ,0,0,0\r',
            " \r",
            '2,PAYMENT,"5,C1,0,0,M1,0,0,0\r',
            "3,PAYMENT,5\r",
            "4,PAYMENT,5,C1,0,0,M1,junk,0,0.0\r",
            f"{CSV_HEADER}\r",
        ],
        "late/b.csv": [f"memo,{reversed_header}", "hello,1,4,3,M2,2,1,C2,9.5,DEBIT,7"],
        "short.csv": ["step,type", "1,PAYMENT"],
        "unused.csv": [CSV_HEADER],
    }
    for name, lines in contents.items():
        (input_dir / name).write_bytes("\n".join(lines).encode())
    log, quarantine = ingest_logs(
        spark, str(input_dir), str(tmp_path / "log"), str(tmp_path / "bad")
    )
    assert log.orderBy("row_id").collect() == [
        (
            "a 1+%20.csv",
            2,
            0,
            1,
            "PAYMENT",
            100.0,
            'C,"1"',
            None,
            None,
            " M1 ",
            0.0,
            0.0,
            0,
        ),
        ("late/b.csv", 2, 1, 7, "DEBIT", 9.5, "C2", 1.0, 2.0, "M2", 3.0, 4.0, 1),
    ]
    assert sorted(quarantine.collect()) == [
        ("a 1+%20.csv", 4, "bad_quote", None, contents["a 1+%20.csv"][3]),
        ("a 1+%20.csv", 5, "field_count", None, contents["a 1+%20.csv"][4]),
        ("a 1+%20.csv", 6, "bad_number", "oldbalanceDest", contents["a 1+%20.csv"][5]),
        ("a 1+%20.csv", 7, "bad_number", "step", contents["a 1+%20.csv"][6]),
        ("short.csv", 2, "bad_header", None, "1,PAYMENT"),
    ]


def test_preserves_line_order_across_input_partitions(spark, tmp_path):
    def make_csv_text(steps):
        return "\n".join(
            [CSV_HEADER, *(f"{step},PAYMENT,1,C1,0,0,M1,0,0,0" for step in steps), ""]
        )

    (tmp_path / "1.csv").write_text(make_csv_text(range(10)))
    (tmp_path / "2.csv").write_text(make_csv_text(range(10, 3000)))
    (tmp_path / "3.csv.gz").write_bytes(
        gzip.compress(make_csv_text(range(3000, 3100)).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_transactions(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((row.row_id, row.step) for row in rows) == [
        (n, n) for n in range(3100)
    ]
    assert {row.step - row.line_no for row in rows if row.file_name == "2.csv"} == {8}


@pytest.mark.parametrize("folder", ["absent", "empty"])
def test_raises_on_missing_input(spark, tmp_path, folder):
    (tmp_path / "empty").mkdir()
    with pytest.raises(MissingInputError, match="CSV log"):
        ingest_logs(
            spark, str(tmp_path / folder), str(tmp_path / "log"), str(tmp_path / "bad")
        )


def test_read_transactions_returns_valid_and_rejected_lines(spark, tmp_path):
    lines = [f"1,PAYMENT,{amount},C1,0,0,M1,0,0,0" for amount in ("1", "Infinity", "3")]
    (tmp_path / "log.csv").write_text("\n".join([CSV_HEADER, *lines]))
    df = read_transactions(spark, str(tmp_path)).orderBy("line_no")
    assert df.select("row_id", "amount", "reason", "line_text").collect() == [
        (0, 1.0, None, None),
        (None, None, "bad_number", lines[1]),
        (1, 3.0, None, None),
    ]
