"""Queries on the raw CSV logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.operators.stats import flatten_stats
from tallyguard.plans import ingest, refresh, reports, warehouse
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.queries.dashboard import GLOBAL_STATS_SQL
from tallyguard.queries.warehouse import LOADED_FACTS_SQL, read_denormalized_facts
from tallyguard.sources.scratch import make_unique_path
from tallyguard.sources.tables import read_stats

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'

CHECKED_LINES_CTE = rf"""stripped AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN is_header THEN '^\x{{FEFF}}|\r$' ELSE '\r$' END AS ignored,
        regexp_replace(line_text, ignored, '', 'g') AS line
    FROM log_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(({_CSV_FIELD_PATTERN}),)*') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM stripped
), cells AS (
    SELECT d.file_name, d.line_no, d.line_text, len(d.fields) AS width,
        len(h.fields) AS header_width, name, name_no, list_position(h.fields, name) AS place,
        nullif(nullif(d.fields[place], ''), 'NaN') AS cell,
        cell IS NULL OR coalesce(CASE
            WHEN name IN ('type', 'nameOrig', 'nameDest') THEN true
            WHEN name NOT IN ('step', 'isFraud')
                THEN regexp_full_match(cell, {sql.DECIMAL_PATTERN})
                    AND isfinite(TRY_CAST(cell AS DOUBLE))
            WHEN NOT regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN false
            WHEN name = 'step' THEN TRY_CAST(cell AS BIGINT) IS NOT NULL
            ELSE TRY_CAST(cell AS INTEGER) IS NOT NULL END, false) AS readable
    FROM split d JOIN split h ON h.file_name = d.file_name AND h.is_header,
        unnest({list(schemas.CSV_COLUMN_NAMES.values())}) WITH ORDINALITY AS names(name, name_no)
    WHERE NOT d.is_header AND trim(d.line, ' ') <> ''
), checked_lines AS (
    SELECT file_name, line_no, line_text, list(cell ORDER BY name_no) AS cell,
        arg_min(name, name_no) FILTER (NOT readable) AS unreadable,
        CASE WHEN count(place) < 10 THEN 'bad_header' WHEN width IS NULL THEN 'bad_quote'
            WHEN width <> header_width THEN 'field_count'
            WHEN unreadable IS NOT NULL THEN 'bad_number' END AS reason
    FROM cells GROUP BY file_name, line_no, line_text, width, header_width
), accepted_lines AS (
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id,
        cell[1]::BIGINT AS step, cell[2] AS tx_type, cell[3]::DOUBLE AS amount,
        cell[4] AS nameorig, cell[5]::DOUBLE AS oldbalanceorg, cell[6]::DOUBLE AS newbalanceorig,
        cell[7] AS namedest, cell[8]::DOUBLE AS oldbalancedest, cell[9]::DOUBLE AS newbalancedest,
        cell[10]::INTEGER AS isfraud
    FROM checked_lines WHERE reason IS NULL
)"""


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV logs into one typed table, with row IDs in file order, and return it."""
    outputs = refresh.Outputs.under(make_unique_path(spark, "ingest"))
    source_path = inputs.get_table_path(data_dir, "log_lines")
    return ingest.ingest_logs(spark, source_path, outputs.log, outputs.quarantine).log


INGEST_LOG_FILES_SQL = f"WITH {CHECKED_LINES_CTE} SELECT * FROM accepted_lines"


def quarantined_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that fail validation, each with its rejection reason."""
    source_path = inputs.get_table_path(data_dir, "log_lines")
    return ingest.validate_logs(
        spark, source_path, make_unique_path(spark, "quarantine")
    )


QUARANTINED_LOG_LINES_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT file_name, line_no, reason,
    CASE WHEN reason = 'bad_number' THEN unreadable END AS bad_column, line_text
FROM checked_lines WHERE reason IS NOT NULL
"""


def warehouse_from_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema directly from the CSV logs, and return the denormalized facts."""
    outputs = refresh.Outputs.under(make_unique_path(spark, "csv-warehouse"))
    source_path = inputs.get_table_path(data_dir, "log_lines")
    warehouse.build_warehouse_from_csv(
        spark, source_path, outputs.warehouse, outputs.quarantine
    )
    return read_denormalized_facts(spark, outputs.warehouse)


_LOG_FROM_LINES_CTE = (
    f"{CHECKED_LINES_CTE}, payment_log AS (SELECT * FROM accepted_lines)"
)

FACTS_FROM_LINES_SQL = f"WITH {_LOG_FROM_LINES_CTE} {LOADED_FACTS_SQL}"


def stats_from_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the statistics document of the CSV logs, and return it with the lines rejected."""
    path = make_unique_path(spark, "stats")
    report = reports.publish_csv_stats(
        spark, inputs.get_table_path(data_dir, "log_lines"), path
    )
    rejected_count = F.lit(report["rejected_lines"]).cast("long")
    return flatten_stats(read_stats(spark, path)).withColumn(
        "rejected_lines", rejected_count
    )


STATS_FROM_LOG_FILES_SQL = f"""
WITH {_LOG_FROM_LINES_CTE}
SELECT *, (SELECT count(reason) FROM checked_lines) AS rejected_lines FROM ({GLOBAL_STATS_SQL})
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw logs to statistics, and return the control totals."""
    source_path = inputs.get_table_path(data_dir, "log_lines")
    return refresh.full_refresh(spark, source_path, make_unique_path(spark, "refresh"))


FULL_REFRESH_SQL = f"""
WITH {CHECKED_LINES_CTE}, sizes AS (
    SELECT count(*) AS n, {sql.total()} AS volume, coalesce(sum(isfraud), 0)::BIGINT AS frauds,
        {sql.count("coalesce(isfraud, 0) IN (0, 1)")} AS labelled
    FROM accepted_lines
)
SELECT unnest(['fact_transaction', 'features', 'stats']) AS output_name, n AS row_count,
    volume AS amount_total, frauds AS fraud_total FROM sizes
UNION ALL SELECT 'train_rows', labelled * 4 // 5, NULL, NULL FROM sizes
UNION ALL SELECT 'test_rows', (labelled + 4) // 5, NULL, NULL FROM sizes
UNION ALL SELECT 'dim_time', count(*), NULL, NULL FROM (SELECT DISTINCT step FROM accepted_lines)
UNION ALL SELECT 'dim_account', count(*), NULL, NULL
FROM (SELECT nameorig FROM accepted_lines UNION SELECT namedest FROM accepted_lines)
"""
