"""Build a star schema from a payment log, and denormalize its facts.

Ids are matched exactly. Null ids share one account dimension row and null steps share one time
dimension row, so every payment gets all three foreign keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.hours import hour_of_day
from tallyguard.functions.numbers import finite_or_null, sum_or_zero
from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.in_place import lookup_in_place
from tallyguard.operators.lookup import (
    KeyDistribution,
    fits_broadcast,
    lookup_join,
    lookup_join_columns,
)
from tallyguard.operators.ordering import (
    SLICE,
    with_row_number,
    slice_by_hash,
    slice_by_value,
    coalesce_slices,
)
from tallyguard.operators.quantiles import get_values_at_ranks

# Maps each role to the log column that holds its account id.
ROLE_COLUMNS = {"sender": "nameorig", "receiver": "namedest"}


def get_first_transactions(log: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``row_id``, using a filter pushed down to the scan."""
    if size < 1:
        raise ValueError(f"A sample needs at least one row, not {size}")
    sliced_ids = slice_by_value(log.select("row_id"), "row_id")
    cutoff_df = get_values_at_ranks(sliced_ids, "row_id", lambda _: [F.lit(size)])
    cutoff_id = cutoff_df.agg(F.max("row_id")).first()[0]
    return log if cutoff_id is None else log.filter(F.col("row_id") <= cutoff_id)


def compute_log_fingerprint(log: DataFrame) -> str:
    """Compute a content fingerprint of the log, independent of row order and file layout."""
    return compute_fingerprint_and_count(compute_step_digests(log))[0]


def compute_step_digests(log: DataFrame) -> DataFrame:
    """Compute the minimum ``row_id``, row ``count`` and content ``digest`` for each ``step``."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        *schemas.LOG_SCHEMA.names,
        *(F.isnull(name) for name in schemas.LOG_SCHEMA.names),
    ]
    return log.groupBy("step").agg(
        F.min("row_id").alias("row_id"),
        F.count("*").alias("count"),
        F.bit_xor(F.xxhash64(*hash_inputs)).alias("digest"),
    )


def compute_fingerprint_and_count(digests: DataFrame) -> tuple[str, int]:
    """Return the log fingerprint and row count from the output of :func:`compute_step_digests`."""
    count, digest = digests.agg(
        sum_or_zero("count"), F.hex(F.bit_xor("digest"))
    ).first()
    return f"log-{count}-{digest or 0}", count


def get_distinct_accounts(log: DataFrame, role: str) -> DataFrame:
    """Return the distinct ``account_id`` values for one role, ``sender`` or ``receiver``."""
    return log.select(F.col(ROLE_COLUMNS[role]).alias("account_id")).distinct()


def get_all_accounts(log: DataFrame) -> DataFrame:
    """Return each distinct ``account_id`` with its ``is_sender`` and ``is_receiver`` flags."""
    role_records = (
        make_struct(account_id=F.col(column), sends=role == "sender")
        for role, column in ROLE_COLUMNS.items()
    )
    return (
        log.select(explode_records(role_records))
        .groupBy("account_id")
        .agg(
            F.bool_or("sends").alias("is_sender"),
            F.bool_or(~F.col("sends")).alias("is_receiver"),
        )
    )


def assign_account_keys(accounts: DataFrame, first_key: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys to distinct accounts.

    Keys follow hash order, which is deterministic and distributes rows evenly.
    """
    sliced_accounts = slice_by_hash(
        accounts.withColumn("_hash", F.xxhash64("account_id")), "_hash"
    )
    keyed_accounts = with_row_number(
        sliced_accounts, ["_hash", "account_id"], "account_key", start=first_key
    )
    return keyed_accounts.drop("_hash")


def build_dim_account(log: DataFrame) -> DataFrame:
    """Build the account dimension, with flags for the roles each account appears in."""
    keyed_accounts = assign_account_keys(get_all_accounts(log))
    return keyed_accounts.select(
        "account_id", "account_key", "is_sender", "is_receiver"
    )


def get_distinct_steps(log: DataFrame) -> DataFrame:
    """Return each distinct ``step`` with its ``hour_of_day`` and ``first_row_id``."""
    steps = log.groupBy("step").agg(F.min("row_id").alias("first_row_id"))
    return steps.select(
        "step", hour_of_day("step").alias("hour_of_day"), "first_row_id"
    )


def assign_time_keys(steps: DataFrame, first_key: int = 0) -> DataFrame:
    """Assign consecutive surrogate keys to distinct steps in order of first appearance."""
    # An unpartitioned window is safe: at one row per hour, even a century fits in one task.
    row_number = F.row_number().over(Window.orderBy("first_row_id")).cast("long")
    return steps.select(
        (row_number + (first_key - 1)).alias("time_key"), *steps.columns
    )


def dim_time(log: DataFrame) -> DataFrame:
    """Build the time dimension, with one row and surrogate key per observed hour."""
    return assign_time_keys(get_distinct_steps(log))


def get_existing_keys(
    dimension: DataFrame, incoming: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the dimension's lowest ``surrogate_key`` for each ``natural_key`` in ``incoming``."""
    incoming_keys = incoming.select(F.col(natural_key).alias("_wanted"))
    matched = dimension.join(
        incoming_keys, F.col(natural_key).eqNullSafe(F.col("_wanted")), "left_semi"
    )
    return matched.groupBy(natural_key).agg(F.min(surrogate_key).alias(surrogate_key))


def find_new_dimension_rows(
    incoming: DataFrame, dimension: DataFrame, natural_key: str
) -> DataFrame:
    """Return the ``incoming`` rows whose ``natural_key`` is not in the dimension."""
    existing_keys = dimension.select(F.col(natural_key).alias("_stored"))
    return incoming.join(
        existing_keys, F.col(natural_key).eqNullSafe(F.col("_stored")), "left_anti"
    )


def build_account_merge_report(
    merged: DataFrame, is_existing: Column, log_accounts: DataFrame
) -> DataFrame:
    """Report each account's merge status: ``inserted``, ``matched`` or ``untouched``.

    ``is_existing`` identifies the rows of the ``merged`` dimension that predate the merge, and
    ``log_accounts`` holds the accounts in the incoming log.
    """
    existing_key = F.min(F.when(is_existing, F.col("account_key")))
    status = (
        F.when(existing_key.isNull(), "inserted")
        .when(F.count("in_log") > 0, "matched")
        .otherwise("untouched")
    )
    return (
        merged.unionByName(
            log_accounts.withColumn("in_log", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("account_id")
        .agg(
            status.alias("status"),
            existing_key.alias("stored_key"),
            F.min("account_key").alias("account_key"),
        )
    )


def attach_time_key(
    log: DataFrame, dim_time: DataFrame, distribution: KeyDistribution | None = None
) -> DataFrame:
    """Add the ``time_key`` of each payment's step."""
    time_keys = dim_time.select("step", "time_key")
    return lookup_join(
        log, time_keys, "step", salt_by="row_id", null_safe=True, spread=distribution
    )


def attach_account_key(
    log: DataFrame,
    dim_account: DataFrame,
    role: str,
    distribution: KeyDistribution | None = None,
) -> DataFrame:
    """Add ``sender_account_key`` or ``receiver_account_key``, according to ``role``."""
    join_key = ROLE_COLUMNS[role]
    account_keys = dim_account.select(
        F.col("account_id").alias(join_key),
        F.col("account_key").alias(f"{role}_account_key"),
    )
    return lookup_join(
        log,
        account_keys,
        join_key,
        salt_by="row_id",
        null_safe=True,
        spread=distribution,
    )


def attach_keys(
    log: DataFrame,
    dim_account: DataFrame,
    dim_time: DataFrame,
    sample: DataFrame | None = None,
    partition_column: str | None = None,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Add all three foreign keys. The dimensions must be unique on account id and step.

    If the log needs a shuffle, one shuffle by ``partition_column`` serves both roles.
    For a log read directly from files or a cache, ``in_place`` shuffles ids instead of full rows.
    """
    distribution = KeyDistribution(log, sample)
    account_keys = dim_account.select("account_id", "account_key")
    output_names = {
        column: f"{role}_account_key" for role, column in ROLE_COLUMNS.items()
    }
    if in_place and _neither_fits_broadcast(log, dim_account):
        return attach_time_key(
            lookup_in_place(log, account_keys, output_names, null_safe=True),
            dim_time,
            distribution,
        )
    keyed_log = attach_time_key(log, dim_time, distribution)
    if partition_column and _neither_fits_broadcast(log, dim_account):
        return lookup_join_columns(
            keyed_log, account_keys, output_names, partition_column, keys_from=log
        )
    for role in ROLE_COLUMNS:
        keyed_log = attach_account_key(keyed_log, dim_account, role, distribution)
    return keyed_log


def _neither_fits_broadcast(df: DataFrame, dim_account: DataFrame) -> bool:
    return not (fits_broadcast(dim_account) or fits_broadcast(df))


def assign_transaction_ids(log: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``transaction_id`` in ``row_id`` order."""
    return with_row_number(slice_by_value(log, "row_id"), ["row_id"], "transaction_id")


def project_fact(keyed_log: DataFrame) -> DataFrame:
    """Select the fact table columns, replacing NaN and infinite monetary values with null."""
    cleaned = keyed_log.withColumns(
        {name: finite_or_null(name) for name in schemas.MONEY_COLUMNS}
    )
    return cleaned.select(*schemas.FACT_TRANSACTION_SCHEMA.names)


def build_fact_rows(
    log: DataFrame,
    dim_account: DataFrame,
    dim_time: DataFrame,
    first_id: int = 0,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per log row, numbered from ``first_id`` in ``row_id`` order.

    Ids are assigned last, so the facts are written clustered by id and range queries can skip
    most of the table using Parquet statistics. A materialized ``sample`` of the log is reused to
    plan all joins and the id assignment.
    """
    sliced_log = slice_by_value(log, "row_id", sample)
    if _neither_fits_broadcast(sliced_log, dim_account):
        # Key lookup and id assignment then share one shuffle, and each account is replicated to
        # every slice that references it.
        sliced_log = coalesce_slices(sliced_log)
    keyed_log = attach_keys(sliced_log, dim_account, dim_time, sample, SLICE)
    return project_fact(
        with_row_number(
            keyed_log, ["row_id"], "transaction_id", start=first_id, counted=sliced_log
        )
    )


def with_account_id(
    facts: DataFrame,
    dim_account: DataFrame,
    role: str,
    distribution: KeyDistribution | None = None,
) -> DataFrame:
    """Add ``sender_id`` or ``receiver_id``, dropping facts with no matching account key."""
    return _join_account(facts, dim_account, role, "inner", distribution)


def denormalize(
    facts: DataFrame,
    dim_account: DataFrame,
    *,
    keep_orphans: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Add ``sender_id`` and ``receiver_id`` from the account dimension.

    Facts with an unmatched account key are dropped, or get a null id if ``keep_orphans`` is set.
    For facts read directly from files or a cache, ``in_place`` shuffles keys instead of full rows.
    """
    how = "left" if keep_orphans else "inner"
    if in_place and _neither_fits_broadcast(facts, dim_account):
        output_names = {f"{role}_account_key": f"{role}_id" for role in ROLE_COLUMNS}
        return lookup_in_place(
            facts,
            dim_account.select("account_key", "account_id"),
            output_names,
            how=how,
        )
    distribution = KeyDistribution(facts)
    for role in ROLE_COLUMNS:
        facts = _join_account(facts, dim_account, role, how, distribution)
    return facts


def with_hour(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add ``step`` and ``hour_of_day``. Both are null for facts with no matching time key."""
    time_lookup = dim_time.select(*schemas.DIM_TIME_SCHEMA.names)
    return lookup_join(facts, time_lookup, "time_key", salt_by="transaction_id")


def _join_account(
    facts: DataFrame,
    dim_account: DataFrame,
    role: str,
    how: str,
    distribution: KeyDistribution | None,
) -> DataFrame:
    join_key = f"{role}_account_key"
    account_ids = dim_account.select(
        F.col("account_key").alias(join_key), F.col("account_id").alias(f"{role}_id")
    )
    return lookup_join(
        facts,
        account_ids,
        join_key,
        salt_by="transaction_id",
        how=how,
        spread=distribution,
    )
