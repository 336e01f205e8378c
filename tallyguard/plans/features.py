"""Jobs: derive the feature table and the sender profiles from the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators import features
from tallyguard.sources.tables import read_features, write_features, write_table
from tallyguard.sources.warehouse import read_warehouse


def build_feature_table(
    spark: SparkSession, warehouse_path: str, features_path: str
) -> DataFrame:
    """Replace the feature table that training reads, and return it as stored."""
    warehouse = read_warehouse(spark, warehouse_path)
    write_features(
        features.build_features(warehouse.facts, warehouse.accounts), features_path
    )
    return read_features(spark, features_path)


def build_profile_table(
    spark: SparkSession, warehouse_path: str, profiles_path: str
) -> DataFrame:
    """Overwrite the sender profile table used for scoring and return the written data."""
    warehouse = read_warehouse(spark, warehouse_path)
    return write_table(
        features.build_profiles_from_warehouse(warehouse.facts, warehouse.accounts),
        profiles_path,
    )
