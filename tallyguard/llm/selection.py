"""Filtering documents by the ids listed in a report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast up to 32 MB of ids to avoid shuffling the texts.
_BROADCAST_IDS = 4_000_000


def document_key() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key above 2**62 hashed from the text."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62)


def select_document_keys(documents: DataFrame) -> DataFrame:
    """Select each row's ``doc_id`` and its :func:`document_key` as ``key``.

    Null and non-null ids are scanned separately, so texts are read only where the id is null.
    """
    id_is_null = F.col("doc_id").isNull()
    id_keys = documents.filter(~id_is_null).select(
        "doc_id", F.col("doc_id").cast("long").alias("key")
    )
    return id_keys.union(documents.filter(id_is_null).select("doc_id", document_key()))


def _join_ids(
    documents: DataFrame, ids_df: DataFrame, key: Column | str, how: str
) -> DataFrame:
    join_keys = ids_df.select(F.col("doc_id").alias("key"))
    if join_keys.count() <= _BROADCAST_IDS:
        join_keys = F.broadcast(join_keys)
    # Positional names avoid collisions and, unlike a struct, still allow column pruning.
    temp_names = [f"_{index}" for index in range(len(documents.columns))]
    keyed_df = documents.select(key, "*").toDF("key", *temp_names)
    return (
        keyed_df.join(join_keys, "key", how).select(temp_names).toDF(*documents.columns)
    )


def semi_join_ids(
    documents: DataFrame, ids_df: DataFrame, key: Column | str = "doc_id"
) -> DataFrame:
    """Return the full rows whose ``key`` matches a ``doc_id`` in the materialized ``ids_df``."""
    return _join_ids(documents, ids_df, key, "left_semi")


def anti_join_ids(
    documents: DataFrame, ids_df: DataFrame, key: Column | str = "doc_id"
) -> DataFrame:
    """Return the full rows whose ``key`` matches no ``doc_id`` in the materialized ``ids_df``."""
    return _join_ids(documents, ids_df, key, "left_anti")
