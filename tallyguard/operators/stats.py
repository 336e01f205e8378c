"""Dashboard KPIs and chart series.

:func:`aggregate_type_totals` scans the log once to produce one row per payment type. All other
metrics are derived from that small aggregate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.money import split_amount, sum_amount_parts
from tallyguard.functions.numbers import percentage, sum_or_zero
from tallyguard.functions.records import explode_records, make_struct


def aggregate_type_totals(log: DataFrame) -> DataFrame:
    """Aggregate counts and sums per ``tx_type``, including null. Supports streaming input."""
    exact_part, remainder = split_amount("amount")
    return log.groupBy("tx_type").agg(
        F.count("*").alias("tx_count"),
        sum_amount_parts(exact_part, remainder).alias("volume"),
        F.sum(exact_part).alias("exact_volume"),
        F.sum(remainder).alias("rest_volume"),
        sum_or_zero("isfraud").alias("label_sum"),
        F.count_if(F.col("isfraud") == 0).alias("safe_count"),
        F.count_if(F.col("isfraud") == 1).alias("fraud_count"),
    )


def _kpi_aggs() -> list[Column]:
    tx_count = sum_or_zero("tx_count")
    fraud_count = sum_or_zero("label_sum")
    return [
        tx_count.alias("total_transactions"),
        sum_amount_parts("exact_volume", "rest_volume").alias("total_volume"),
        fraud_count.alias("total_fraud"),
        percentage(fraud_count, tx_count).alias("fraud_rate"),
    ]


def compute_kpis(totals: DataFrame) -> DataFrame:
    """Return one row with the transaction count, volume, fraud count and fraud percentage."""
    return totals.agg(*_kpi_aggs())


def chart_series(label_column: str, count_column: str) -> Column:
    """Aggregate into parallel ``labels`` and ``data`` arrays, by descending count, then label."""
    bar = make_struct(
        order=-F.col(count_column), label=F.col(label_column), size=F.col(count_column)
    )
    bars = F.sort_array(F.collect_list(F.when(F.col(label_column).isNotNull(), bar)))
    return make_struct(labels=bars["label"], data=bars["size"])


def build_stats_document(totals: DataFrame) -> DataFrame:
    """Build the statistics document as one nested row from :func:`aggregate_type_totals` output.

    ``total_fraud`` counts labels, not predictions.
    """
    fraud_chart = make_struct(
        labels=F.array(*map(F.lit, schemas.CLASS_DISPLAY_LABELS)),
        data=F.array(sum_or_zero("safe_count"), sum_or_zero("fraud_count")),
    )
    charts = make_struct(
        type_chart=chart_series("tx_type", "tx_count"), fraud_chart=fraud_chart
    )
    return totals.agg(F.struct(*_kpi_aggs()).alias("kpis"), charts.alias("charts"))


def flatten_stats(stats: DataFrame) -> DataFrame:
    """Flatten the statistics document into one column per KPI and chart array."""
    return stats.select(
        "kpis.*",
        F.col("charts.type_chart.labels").alias("type_labels"),
        F.col("charts.type_chart.data").alias("type_data"),
        F.col("charts.fraud_chart.labels").alias("fraud_labels"),
        F.col("charts.fraud_chart.data").alias("fraud_data"),
    )


def _rounded_kpis() -> dict[str, Column]:
    tx_count = F.col("kpis.total_transactions")
    fraud_count = F.col("kpis.total_fraud")
    # Use a single division of whole numbers so floating-point error cannot shift an exact .5 tie.
    fraud_rate_ppm = F.try_divide(fraud_count * 1e6, tx_count)
    return {
        "total_transactions": tx_count,
        "total_volume": _round_half_up(F.col("kpis.total_volume")),
        "total_fraud": fraud_count,
        "fraud_rate": _round_half_up(fraud_rate_ppm) / 1e4,
    }


def _round_half_up(value: Column) -> Column:
    nearest = F.rint(value)
    return nearest + (value - nearest == 0.5).cast("double")


def build_kpi_report(stats: DataFrame) -> DataFrame:
    """Round the KPIs for display: volume to a whole number, fraud rate to four decimal places."""
    return stats.select(*(kpi.alias(name) for name, kpi in _rounded_kpis().items()))


def build_dashboard_metrics(stats: DataFrame) -> DataFrame:
    """Unpivot all dashboard metrics into ``panel, list_position, caption, figure`` rows."""
    kpis = _rounded_kpis()
    series = {"kpis": (F.array(*map(F.lit, kpis)), F.array(*kpis.values()))}
    for chart in ("type_chart", "fraud_chart"):
        series[chart] = (F.col(f"charts.{chart}.labels"), F.col(f"charts.{chart}.data"))
    panels = explode_records(
        make_struct(panel=panel, captions=labels, figures=values.cast("array<double>"))
        for panel, (labels, values) in series.items()
    )
    return (
        stats.select(panels)
        .select(
            "panel",
            F.posexplode("captions").alias("list_position", "caption"),
            "figures",
        )
        .withColumn("figure", F.get("figures", "list_position"))
        .drop("figures")
    )


def count_by_type(totals: DataFrame) -> DataFrame:
    """Return the payment count ``n`` for each non-null type."""
    return totals.dropna(subset="tx_type").select(
        "tx_type", F.col("tx_count").alias("n")
    )


def rank_types(totals: DataFrame) -> DataFrame:
    """Return :func:`count_by_type` with a ``list_position`` by descending count, then type."""
    position = F.row_number().over(Window.orderBy(F.desc("n"), "tx_type")) - 1
    return count_by_type(totals).select(position.alias("list_position"), "tx_type", "n")


def count_by_class(totals: DataFrame) -> DataFrame:
    """Return the count ``n`` of safe and fraudulent payments. Both rows are always present."""
    columns = ("safe_count", "fraud_count")
    class_totals = totals.agg(*(sum_or_zero(name).alias(name) for name in columns))
    pairs = zip(schemas.CLASS_DISPLAY_LABELS, columns)
    return class_totals.select(
        explode_records(
            make_struct(label=label, n=F.col(name)) for label, name in pairs
        )
    )


def compute_live_metrics(totals: DataFrame) -> DataFrame:
    """Return an overall row (``grain="total"``) and one row per payment type (``grain="type"``)."""
    overall = totals.agg(
        sum_or_zero("tx_count").alias("tx_count"),
        sum_amount_parts("exact_volume", "rest_volume").alias("volume"),
        sum_or_zero("safe_count").alias("safe_count"),
        sum_or_zero("fraud_count").alias("fraud_count"),
    )
    by_type = totals.filter(F.col("tx_type").isNotNull()).select(
        "tx_type", *overall.columns
    )
    return by_type.unionByName(overall, allowMissingColumns=True).select(
        F.when(F.isnull("tx_type"), "total").otherwise("type").alias("grain"),
        "*",
        percentage("fraud_count", "tx_count").alias("fraud_rate"),
    )
