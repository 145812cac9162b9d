"""Approximate aggregates from mergeable sketches, avoiding the shuffle cost of exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.dates import cutoff_date, month_start
from aforo.functions.numbers import is_numeric, parse_quantity
from aforo.functions.text import clean_text
from aforo.operators.profile import SKETCH_BITS
from aforo.operators.sizing import spread
from aforo.plans.model.facts import QUANTITY_TEXT
from aforo.plans.reports.series import SERVICE, with_service
from aforo.schemas import CAPACITY
from aforo.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_RANK_ACCURACY = 10_000


def estimate_reporting_providers(capacity: DataFrame) -> DataFrame:
    """Estimate distinct providers per department and month with HyperLogLog sketches.

    Each department also gets a total row, with a null ``mes``, that merges its monthly sketches.
    """
    monthly_sketches = (
        spread(capacity.filter("nit_ips != ''"), CAPACITY.key)
        .select(
            "departamento",
            "nit_ips",
            month_start(cutoff_date("fecha_corte")).alias("month"),
        )
        .groupBy(clean_text("departamento").alias("departamento"), "month")
        .agg(
            F.count("month").alias("dated"),
            F.hll_sketch_agg("nit_ips", SKETCH_BITS).alias("nits"),
        )
        .filter("dated > 0")
    )
    return (
        monthly_sketches.withColumn("mes", F.explode(F.array("month", F.lit(None))))
        .groupBy("departamento", "mes")
        .agg(
            F.sum("dated").alias("registros"),
            F.hll_sketch_estimate(F.hll_union_agg("nits")).alias("prestadores"),
        )
    )


def estimate_quantity_quantiles(capacity: DataFrame) -> DataFrame:
    percentiles = F.percentile_approx(
        parse_quantity(QUANTITY_TEXT), list(QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        with_service(spread(capacity, CAPACITY.key).filter(is_numeric(QUANTITY_TEXT)))
        .groupBy(*SERVICE)
        .agg(
            F.count("*").alias("registros"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_nits(capacity: DataFrame, one_in: int) -> DataFrame:
    """Find the NITs that account for at least ``1 / one_in`` of the records with a NIT.

    Partial aggregation runs before the shuffle, so exact counts cost no more here than a sketch.
    """
    counts = capacity.filter("nit_ips IS NOT NULL").groupBy("nit_ips").count()
    total_records = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") * one_in >= total_records).toDF(
        "nit_ips", "registros"
    )


def approx_reporting_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting providers per department, by month and across all months.

    Departments come from the capacity records. ``registros`` is exact; ``prestadores`` has a
    standard error of under 1%.
    """
    return estimate_reporting_providers(read_table(spark, data_dir, CAPACITY))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each service's quantities.

    Each is a reported quantity with a relative rank error of at most about 1 in 10,000.
    Non-numeric values are excluded.
    """
    return estimate_quantity_quantiles(read_table(spark, data_dir, CAPACITY))


def approx_frequent_nits(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the tax ids that appear in at least one in ``one_in`` capacity records.

    These are the hot keys that would skew a join or an aggregation.
    """
    return find_frequent_nits(read_table(spark, data_dir, CAPACITY), one_in)
