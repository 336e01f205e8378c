"""Column expressions for labels, predictions and analyst-facing display values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyguard.functions.numbers import as_column

# Payments with a risk score above this threshold are classified as fraud.
ALERT_THRESHOLD = 0.5


def is_labelled_fraud() -> Column:
    """Check whether a row is labelled as fraud; null labels evaluate to false."""
    return F.col("isfraud").eqNullSafe(1)


def fraud_label() -> Column:
    """Return ``Yes`` for rows labelled as fraud, otherwise ``No``."""
    return F.when(is_labelled_fraud(), "Yes").otherwise("No")


def is_valid_score(score: Column | str) -> Column:
    """Check whether a risk score is in the range [0, 1]."""
    return as_column(score).between(0.0, 1.0)


def predicted_class(score: Column | str) -> Column:
    """Return 1 if the score exceeds the alert threshold, 0 if not, or null for a null score."""
    return (as_column(score) > ALERT_THRESHOLD).cast("int")


def risk_percent(score: Column | str) -> Column:
    """Convert a probability to a percentage, rounded half up to two decimal places.

    Rounding happens before scaling, where floating-point error could change how ties round.
    """
    return (as_column(score).cast("decimal(5,4)") * 100).cast("double")


def normalize_type(tx_type: Column | str) -> Column:
    """Uppercase a request's payment type to match the model. Whitespace is not trimmed."""
    return F.upper(tx_type)


def history_band(tx_count: Column | str) -> Column:
    """Bucket a sender's payment count into ``single``, ``few`` (2 to 9) or ``many``."""
    tx_count = as_column(tx_count)
    return F.when(tx_count >= 10, "many").when(tx_count >= 2, "few").otherwise("single")
