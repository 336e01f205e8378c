"""Read and write Parquet, CSV and JSON tables, matching declared schemas by column name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyguard import schemas
from tallyguard.errors import UnusableInputError
from tallyguard.sources import files

# These options preserve commas, quotes, surrounding whitespace and line breaks in ids.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
FEATURE_ROWS_PER_FILE = 1_000_000


def read_table(
    spark: SparkSession, path: str, schema: StructType, description: str
) -> DataFrame:
    """Read a Parquet table and cast it to ``schema``; ``description`` identifies it in errors."""
    files.require_exists(spark, path, description)
    df = spark.read.parquet(path)
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise UnusableInputError(
            f"The {description} at {path} lacks the columns {', '.join(missing_columns)}"
        )
    return df.select(*(F.col(c.name).cast(c.dataType).alias(c.name) for c in schema))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed payment log, such as the output of the ingest job."""
    return read_table(spark, path, schemas.LOG_SCHEMA, "payment log")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw scoring requests."""
    return read_table(spark, path, schemas.REQUESTS_SCHEMA, "request table")


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the sender profile lookup table used for scoring."""
    return read_table(spark, path, schemas.PROFILES_SCHEMA, "sender profile table")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    files.require_safe_to_overwrite(rows.sparkSession, path, r"part-.*\.parquet")
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_features(features: DataFrame, path: str) -> None:
    """Replace the feature table, which is kept as headered CSV for use outside Spark."""
    files.require_safe_to_overwrite(features.sparkSession, path, r"part-.*\.csv")
    df = features.select(*schemas.FEATURES_SCHEMA.names)
    writer = df.write.options(
        maxRecordsPerFile=FEATURE_ROWS_PER_FILE, **_LOSSLESS_CSV_OPTIONS
    )
    writer.csv(path, mode="overwrite")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table, failing on a wrong header or a malformed line."""
    files.require_exists(spark, path, "feature table")
    reader = spark.read.schema(schemas.FEATURES_SCHEMA).options(**_LOSSLESS_CSV_OPTIONS)
    features = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    # The table contains no nulls, so any null from the CSV reader was an empty string.
    return features.fillna("")


def write_json_records(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines dataset at ``path`` and read it back."""
    files.require_safe_to_overwrite(rows.sparkSession, path, r"part-.*\.json")
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return read_json_records(rows.sparkSession, path, rows.schema, "export")


def read_json_records(
    spark: SparkSession, path: str, schema: StructType, description: str
) -> DataFrame:
    """Read JSON records with an explicit schema, failing on a malformed record."""
    files.require_exists(spark, path, description)
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def write_stats(stats: DataFrame, path: str) -> None:
    """Overwrite the dashboard statistics, stored as a directory with one JSON document."""
    write_json_records(stats, path)


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored statistics document, which may be spread over lines, as one row."""
    files.require_exists(spark, path, "statistics document")
    return spark.read.schema(schemas.STATS_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
