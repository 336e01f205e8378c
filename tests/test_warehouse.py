"""Test star schema builds and idempotent incremental loads of the warehouse and its totals."""

import pytest

from tallyguard import schemas
from tallyguard.errors import MissingInputError
from tallyguard.functions.numbers import finite_or_null
from tallyguard.operators import star
from tallyguard.plans import running_totals
from tallyguard.queries import inputs
from tallyguard.sources.warehouse import read_warehouse, write_warehouse
from tests.comparison import assert_same_rows
from tests.failures import inject_load_failure
from tests.sample_data import make_df, make_payment, make_example_log, write_rows


@pytest.fixture
def log_path(tmp_path):
    return write_rows(tmp_path / "log.parquet", schemas.LOG_SCHEMA, make_example_log())


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "warehouse")


def test_account_keys_are_contiguous_and_independent_of_partitioning(
    spark, awkward_dir
):
    log = inputs.payment_log(spark, awkward_dir)
    accounts = star.build_dim_account(log).collect()
    assert sorted(row.account_key for row in accounts) == list(range(len(accounts)))
    assert_same_rows(star.build_dim_account(log.repartition(5)).collect(), accounts)


def test_log_fingerprint_depends_on_content_but_not_row_order(spark):
    def fingerprint(*rows):
        return star.compute_log_fingerprint(make_df(spark, schemas.LOG_SCHEMA, rows))

    first = make_payment(1, "C1", None)
    second = make_payment(2, "C2", "C3")
    assert fingerprint(first, second) == fingerprint(second, first)
    assert fingerprint(first) != fingerprint(make_payment(1, None, "C1"))


def test_running_total_upserts_are_idempotent(spark, empty_dir, tmp_path):
    first_path = write_rows(
        tmp_path / "1",
        schemas.LOG_SCHEMA,
        [make_payment(1, "A", "M"), make_payment(2, "B", "M")],
    )
    new_rows = [
        make_payment(3, "A", "M", amount=30, isfraud=1),
        make_payment(4, "C", "M", amount=None, step=2),
    ]
    second_path = write_rows(tmp_path / "2", schemas.LOG_SCHEMA, new_rows)
    accounts, hours, facts = read_warehouse(spark, empty_dir)
    senders_path = str(tmp_path / "senders")
    hourly_path = str(tmp_path / "hourly")
    running_totals.store_sender_totals(facts, accounts, senders_path)
    running_totals.store_hourly_totals(facts, hours, hourly_path)
    for input_path in (first_path, second_path, first_path, second_path):
        profiles = running_totals.upsert_sender_profiles(
            spark, input_path, senders_path
        )
        totals = running_totals.merge_hourly_totals(spark, input_path, hourly_path)
    assert sorted(profiles.collect()) == [
        ("A", "updated", 2, 2, 20.0),
        ("B", "untouched", 1, 1, 10.0),
        ("C", "inserted", 1, 0, 0.0),
    ]
    assert sorted(totals.collect()) == [
        (1, "TRANSFER", "updated", 3, 50.0, 1),
        (2, "TRANSFER", "inserted", 1, 0.0, 0),
    ]


def test_read_raises_when_overwrite_fails_before_writing_facts(
    spark, small_dir, tmp_path
):
    warehouse = read_warehouse(spark, small_dir)
    path = str(tmp_path / "star")
    write_warehouse(warehouse, path)
    with inject_load_failure("dim_time", 0, marked=True):
        write_warehouse(warehouse, path)
    with pytest.raises(MissingInputError, match="did not finish"):
        read_warehouse(spark, path)
