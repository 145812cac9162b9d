"""Capacity trend reports: quantity changes, month-end totals, reporting gaps and a forecast.

Windows are partitioned by series or site, after the data is reduced to one row per day or month.
Partition size is therefore bounded by the date range, regardless of a site's record count.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.functions.dates import (
    OUTDATED_AFTER_DAYS,
    cutoff_date,
    month_from_number,
    month_number,
)
from aforo.operators.sizing import spread
from aforo.period import AS_OF, FIRST_MONTH, LAST_MONTH
from aforo.plans.reports.series import SERIES, build_series_reports
from aforo.schemas import CAPACITY
from aforo.sources.tables import read_table

_MIN_TREND_MONTHS = 3
_UNITS_EPSILON = 0.001


def detect_quantity_changes(reports: DataFrame) -> DataFrame:
    """Classify quantity changes between consecutive reports of each series.

    Unparseable and negative quantities are skipped so they are not mistaken for closures.
    """
    series_window = Window.partitionBy(*SERIES).orderBy("fecha_corte")
    previous_qty = F.col("cantidad_anterior")
    current_qty = F.col("cantidad")
    change_type = (
        F.when(previous_qty == 0, "APERTURA")
        .when(current_qty == 0, "CIERRE")
        .when(current_qty > previous_qty, "AUMENTO")
        .otherwise("REDUCCION")
    )
    return (
        reports.filter(current_qty >= 0)
        .select(
            *SERIES,
            "fecha_corte",
            F.lag("fecha_corte").over(series_window).alias("corte_anterior"),
            F.lag(current_qty).over(series_window).alias("cantidad_anterior"),
            current_qty,
        )
        .filter(previous_qty != current_qty)
        .withColumn("tipo", change_type)
    )


def compute_month_end_levels(
    reports: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate month-end capacity, forward-filling each report until it is superseded or expires.

    Each report is exploded to only the month ends it covers (at most 13), which avoids joining the
    series to a calendar table.
    """
    next_cutoff = F.lead("fecha_corte").over(
        Window.partitionBy(*SERIES).orderBy("fecha_corte")
    )
    expiry_date = F.least(
        next_cutoff, F.date_add("fecha_corte", OUTDATED_AFTER_DAYS + 1)
    )
    report_month = month_number("fecha_corte")
    validity_ranges = reports.withColumns(
        {
            "reported": report_month,
            "first": F.greatest(report_month, month_number(F.lit(first_month))),
            "last": F.least(
                month_number(expiry_date) - 1, month_number(F.lit(last_month))
            ),
        }
    )
    return (
        validity_ranges.filter("first <= last")
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy("month", "departamento", "grupo")
        .agg(
            F.count("*").alias("series"),
            total("cantidad").alias("unidades"),
            F.expr("count_if(reported < month) AS arrastradas"),
        )
        .select(F.last_day(month_from_number("month")).alias("fin_mes"), "*")
        .drop("month")
    )


def find_reporting_gaps(capacity: DataFrame, as_of: date) -> DataFrame:
    """Find each site's missing months, between reports or from its last report to period end."""
    records = capacity.filter("c_digo_sede IS NOT NULL").withColumnRenamed(
        "c_digo_sede", "sede"
    )
    reported_months = (
        spread(records, CAPACITY.key)
        .select("sede", cutoff_date("fecha_corte").alias("day"))
        .groupBy("sede", month_number("day").alias("month"))
        .agg(F.min("day").alias("earliest"))
        .filter(F.col("earliest") < as_of)
    )
    next_reported_month = F.lead("month").over(
        Window.partitionBy("sede").orderBy("month")
    )
    final_month = month_number(F.lit(as_of - timedelta(days=1)))
    return (
        reported_months.withColumn("following", next_reported_month)
        .withColumn("last", F.coalesce(F.col("following") - 1, final_month))
        .filter("last > month")
        .select(
            "sede",
            month_from_number(F.col("month") + 1).alias("desde"),
            month_from_number("last").alias("hasta"),
            F.expr("last - month AS meses"),
            F.expr("following IS NULL AS abierto"),
        )
    )


def forecast_linear_trend(
    levels: DataFrame, last_month: date, months_ahead: int
) -> DataFrame:
    """Extrapolate a least-squares trend for each department and service group.

    Missing months are excluded from the fit rather than treated as 0.
    """
    base_month = month_number(F.lit(last_month))
    month_offset = month_number("fin_mes") - base_month
    trends = levels.groupBy("departamento", "grupo").agg(
        F.count("*").cast("int").alias("meses"),
        F.regr_slope("unidades", month_offset).alias("slope"),
        F.regr_intercept("unidades", month_offset).alias("level"),
    )
    forecast = F.expr("level + slope * ahead")
    return (
        trends.filter(F.col("meses") >= _MIN_TREND_MONTHS)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))))
        .select(
            "departamento",
            "grupo",
            F.last_day(month_from_number(base_month + F.col("ahead"))).alias("fin_mes"),
            "meses",
            F.when(forecast >= _UNITS_EPSILON, forecast)
            .otherwise(0.0)
            .alias("pronostico"),
        )
    )


def capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return openings, closures, increases and decreases for each site and service.

    One row per report whose quantity differs from the previous report, with the previous cut-off
    date and quantity and the change type (``tipo``).
    """
    return detect_quantity_changes(
        build_series_reports(read_table(spark, data_dir, CAPACITY))
    )


def monthly_capacity(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return month-end capacity per department and service group.

    Sites do not report every month, so reports are forward-filled for up to 365 days. ``series``
    counts the series included at month end; ``arrastradas`` counts those filled from an earlier
    month.
    """
    reports = build_series_reports(
        read_table(spark, data_dir, CAPACITY), "departamento"
    )
    return compute_month_end_levels(reports, first_month, last_month)


def reporting_gaps(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the month ranges with no reports after each site's first report.

    A gap runs from month ``desde`` to month ``hasta``. ``abierto`` is true if the site had not
    resumed reporting before ``as_of``.
    """
    return find_reporting_gaps(read_table(spark, data_dir, CAPACITY), as_of)


def capacity_forecast(
    spark: SparkSession,
    data_dir: str,
    last_month: date = LAST_MONTH,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast capacity per department and service group from the last twelve month ends.

    ``pronostico`` is a linear trend fitted to ``meses`` months of data and floored at 0. At least
    three months are required.
    """
    year_offset, month = divmod(last_month.month, 12)
    first_month = date(last_month.year - 1 + year_offset, month + 1, 1)
    levels = monthly_capacity(spark, data_dir, first_month, last_month)
    return forecast_linear_trend(levels, last_month, months_ahead)
