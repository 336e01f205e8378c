"""Schemas and constants for the payment tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOL = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Payment types supported by the service.
PAYMENT_TYPES = ("CASH_OUT", "TRANSFER", "PAYMENT", "CASH_IN", "DEBIT")

# Display names for labels 0 and 1, in model reports and on the dashboard.
CLASS_NAMES = ("Not Fraud (0)", "Fraud (1)")
CLASS_DISPLAY_LABELS = ("Safe Transactions", "Fraud Transactions")

# Maps each target column to its header name in a CSV payment log.
CSV_COLUMN_NAMES = {
    "step": "step",
    "tx_type": "type",
    "amount": "amount",
    "nameorig": "nameOrig",
    "oldbalanceorg": "oldbalanceOrg",
    "newbalanceorig": "newbalanceOrig",
    "namedest": "nameDest",
    "oldbalancedest": "oldbalanceDest",
    "newbalancedest": "newbalanceDest",
    "isfraud": "isFraud",
}

BALANCE_COLUMNS = (
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
MONEY_COLUMNS = ("amount", *BALANCE_COLUMNS)

SENDER_FEATURES = ("sender_tx_count", "sender_avg_amount", "amount_vs_avg")
NUMERIC_PREDICTORS = ("amount", *SENDER_FEATURES)
PREDICTORS = ("tx_type", *NUMERIC_PREDICTORS)

LOG_SCHEMA = struct(
    row_id=LONG,
    step=LONG,
    tx_type=STRING,
    amount=DOUBLE,
    nameorig=STRING,
    oldbalanceorg=DOUBLE,
    newbalanceorig=DOUBLE,
    namedest=STRING,
    oldbalancedest=DOUBLE,
    newbalancedest=DOUBLE,
    isfraud=INT,
)

LOG_LINES_SCHEMA = struct(file_name=STRING, line_no=LONG, line_text=STRING)

INGESTED_LOG_SCHEMA = StructType([*struct(file_name=STRING, line_no=LONG), *LOG_SCHEMA])

QUARANTINED_LINES_SCHEMA = struct(
    file_name=STRING, line_no=LONG, reason=STRING, bad_column=STRING, line_text=STRING
)

DIM_ACCOUNT_SCHEMA = struct(account_key=LONG, account_id=STRING)

DIM_TIME_SCHEMA = struct(time_key=LONG, step=LONG, hour_of_day=LONG)

FACT_TRANSACTION_SCHEMA = struct(
    transaction_id=LONG,
    time_key=LONG,
    sender_account_key=LONG,
    receiver_account_key=LONG,
    tx_type=STRING,
    **dict.fromkeys(MONEY_COLUMNS, DOUBLE),
    isfraud=INT,
)

FEATURES_SCHEMA = struct(
    transaction_id=LONG,
    sender_id=STRING,
    amount=DOUBLE,
    tx_type=STRING,
    sender_tx_count=LONG,
    sender_avg_amount=DOUBLE,
    amount_vs_avg=DOUBLE,
    isfraud=INT,
)

PROFILES_SCHEMA = struct(
    sender_id=STRING,
    sender_tx_count=LONG,
    sender_avg_amount=DOUBLE,
    first_transaction_id=LONG,
)

REQUESTS_SCHEMA = struct(request_id=LONG, received_at=TIMESTAMP_NTZ, body=STRING)

SCORES_SCHEMA = struct(transaction_id=LONG, risk_score=DOUBLE)

_CHART_SCHEMA = struct(labels=ArrayType(STRING), data=ArrayType(LONG))

STATS_SCHEMA = struct(
    kpis=struct(
        total_transactions=LONG,
        total_volume=DOUBLE,
        total_fraud=LONG,
        fraud_rate=DOUBLE,
    ),
    charts=struct(type_chart=_CHART_SCHEMA, fraud_chart=_CHART_SCHEMA),
)
