"""Test exactly-once processing when a stream fails mid-batch."""

import pytest
from tallyguard.operators.features import build_profiles_from_log
from tallyguard.sources import stream_table
from tallyguard.sources.tables import write_table
from tallyguard.sources.warehouse import read_warehouse, write_warehouse
from tallyguard.streaming import log_files, requests
from tests.failures import inject_load_failure
from tests.sample_data import CSV_HEADER


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_table, "BATCHES_PER_SEAL", 2)
    table = stream_table.StreamTable(spark, str(tmp_path), "ids", spark.range(1).schema)

    def append_batch(batch_id):
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")

    for batch_id in (0, 1, 1):
        append_batch(batch_id)
    for marked in (False, True):
        with inject_load_failure("sealed/ids", 0, marked):
            append_batch(2)
        assert table.read().count() == 2
    for batch_id in (2, 2, 3, 4):
        append_batch(batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(5))
    assert table.row_count() == table.batch_count() == 5
    assert not any(
        "open-0" in path or "open-1" in path for path in table.read().inputFiles()
    )


def test_ingests_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The second data line is intentionally malformed.
    (input_dir / "b 1+%20.csv").write_text(
        f"{CSV_HEADER}\n5,DEBIT,2.5,C1,0,0,M1,0,0,1\n6,DEBIT\n\n"
    )
    with inject_load_failure("report", 0):
        log_files.ingest_log_stream(
            spark, str(input_dir), output_dir
        ).awaitTermination()
    (input_dir / "a[1].csv").write_text(f"{CSV_HEADER}\n7,DEBIT,,C1,0,0,M1,0,0,0\n")
    (input_dir / "header.csv").write_text(CSV_HEADER)
    log_files.ingest_log_stream(spark, str(input_dir), output_dir).awaitTermination()
    log, quarantine, report = (
        table.read() for table in log_files.get_log_tables(spark, output_dir)
    )
    assert sorted(log.select("row_id", "step").collect()) == [(0, 5), (1, 7)]
    assert quarantine.select("line_no", "reason").collect() == [(3, "field_count")]
    assert sorted(report.drop("load_no").collect()) == [
        ("a[1].csv", 1, 0, 0.0, 0, 7, 7),
        ("b 1+%20.csv", 1, 1, 2.5, 1, 5, 5),
        ("header.csv", 0, 0, 0.0, 0, None, None),
    ]
