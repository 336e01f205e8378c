"""Test the refresh pipeline and CLI end to end with CSV files on disk."""

import json
import logging

import pytest

from tallyguard import cli, schemas
from tallyguard.plans import refresh
from tallyguard.sources.tables import read_stats
from tallyguard.sources.warehouse import read_warehouse
from tallyguard.streaming.requests import read_replies
from tests.sample_data import (
    CSV_HEADER,
    EXAMPLE_PAYMENTS,
    make_request,
    make_example_log,
    write_rows,
)


def write_csv(path):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([CSV_HEADER, *(",".join(map(str, row)) for row in EXAMPLE_PAYMENTS)])
    )


def test_cli_end_to_end_from_csv_to_scores(spark, tmp_path, capsys):
    def run(command, *options):
        name, *paths = command.split()
        assert (
            cli.main([name, *(str(tmp_path / path) for path in paths), *options]) == 0
        )
        return capsys.readouterr().out

    write_csv(tmp_path / "log.csv")
    write_rows(
        tmp_path / "asked" / "1",
        schemas.REQUESTS_SCHEMA,
        [make_request(1), make_request(2, amount="x")],
    )
    write_rows(tmp_path / "more", schemas.LOG_SCHEMA, make_example_log())
    run("ingest log.csv log bad")
    assert json.loads(run("warehouse log star"))["fact_transaction"] == 8
    assert json.loads(run("append more star"))["fact_transaction"] == 16
    assert "1426.0" in run("sql star", "SELECT sum(amount) FROM fact_transaction")
    run("sql star", "SELECT * FROM range(500)", "--output", str(tmp_path / "answer"))
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 500
    assert "C5" in run("senders star choices")
    assert run("sender star history", "C2").count("PAYMENT") == 6
    run("balances star balances")
    assert "DEBIT" in run("recent star latest")
    run("export star records")
    run("stats log stats")
    assert "713.0" in run("dashboard stats")
    run("features star features")
    run("profiles star profiles")
    assert "Fraud (1)" in run("train features model report", "--trees", "2")
    run("score-log log model scores")
    run("score asked profiles model replies")
    run("stream-score asked profiles model live")
    batch_replies = spark.read.json(str(tmp_path / "replies"))
    stream_replies = read_replies(spark, str(tmp_path / "live")).select(
        *batch_replies.columns
    )
    assert batch_replies.count() == 2 and set(stream_replies.collect()) == set(
        batch_replies.collect()
    )
    outputs = [
        sorted(run(f"verdicts {name} verdicts").splitlines())
        for name in ("replies", "live")
    ]
    assert outputs[0] == outputs[1] and any("|error" in line for line in outputs[0])
    run("limits profiles model limits")
    assert spark.read.parquet(str(tmp_path / "limits")).count() == 25
    assert "promoted" in json.loads(run("retrain log model", "--trees", "1"))


def test_builds_warehouse_and_stats_directly_from_csv(spark, tmp_path, capsys):
    csv, warehouse, quarantine, stats = (
        str(tmp_path / name) for name in ("log.csv", "star", "bad", "stats")
    )
    write_csv(tmp_path / "log.csv")
    with open(csv, "a") as file:
        file.write("\nthis line is broken on purpose")
    for command in (
        ["csv-warehouse", csv, warehouse, quarantine],
        ["csv-stats", csv, stats],
    ):
        assert cli.main(command) == 0
        assert json.loads(capsys.readouterr().out)["rejected_lines"] == 1
    assert read_warehouse(spark, warehouse).facts.count() == 8
    assert read_stats(spark, stats).first().kpis == (8, 713.0, 2, 25.0)


def test_missing_input_prints_one_line_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["refresh", f"{tmp_path}/none", f"{tmp_path}/out"]) == 1
    assert (
        capsys.readouterr().err == f"error: The CSV log is missing: {tmp_path}/none\n"
    )


def test_refuses_to_overwrite_unrelated_files(spark, tmp_path, capsys):
    log_path = write_rows(
        tmp_path / "log.parquet", schemas.LOG_SCHEMA, make_example_log()
    )
    for target in (str(tmp_path), log_path):
        assert cli.main(["stats", log_path, target]) == 1
        assert "Refusing to replace" in capsys.readouterr().err
    assert spark.read.parquet(log_path).count() == 8
