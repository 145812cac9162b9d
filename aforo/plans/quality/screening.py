"""Row-level validation of capacity records: unparseable values, unknown keys and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.dates import cutoff_date
from aforo.functions.numbers import is_digits, is_numeric, parse_quantity, quantity
from aforo.functions.text import empty_to_null
from aforo.operators.joins import flag_matches, lookup_join, orphans
from aforo.operators.quantiles import median_of_histogram
from aforo.operators.sizing import materialize_if_large
from aforo.plans.model.dimensions import select_registered_nits
from aforo.plans.model.facts import QUANTITY_TEXT, build_rejection_reasons
from aforo.plans.reports.series import SERVICE, with_service
from aforo.schemas import CAPACITY, REGISTRY
from aforo.sinks.scratch import materialize
from aforo.sources.tables import read_table, read_tables


def validate_capacity_records(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    """Return invalid records with reasons. Checks raw text, so flags more than a load rejects."""
    flagged = flag_matches(
        capacity, select_registered_nits(registry, "nit_ips"), "known", [CAPACITY.key]
    )
    is_valid = (
        F.col("known")
        & empty_to_null("nit_ips").isNotNull()
        & is_digits(QUANTITY_TEXT)
        & cutoff_date("fecha_corte").isNotNull()
    )
    return flagged.filter(~is_valid).select(
        CAPACITY.key,
        build_rejection_reasons("nit_ips", F.col("known"), QUANTITY_TEXT).alias(
            "motivo"
        ),
    )


def find_unregistered_sites(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    records = capacity.select(CAPACITY.key, "c_digo_sede", "nit_ips")
    site_codes = registry.select(F.col("codigohabilitacionsede").alias("c_digo_sede"))
    nits = select_registered_nits(registry, "nit_ips")
    unmatched = materialize_if_large(orphans(records, site_codes, [CAPACITY.key]))
    return flag_matches(
        unmatched, nits, "nit_conocido", [CAPACITY.key], nulls_match=False
    )


def detect_quantity_outliers(capacity: DataFrame, k: float) -> DataFrame:
    """Find quantities more than ``k`` median absolute deviations (MAD) from their service's median.

    Medians, unlike means, are robust to the data entry errors being detected. The median and MAD
    come from one histogram, so the records are scanned twice and never sorted.
    """

    def parse_records(records: DataFrame) -> DataFrame:
        return with_service(records).withColumn(
            "cantidad", parse_quantity(QUANTITY_TEXT)
        )

    raw_groups = capacity.groupBy(
        "nom_grupo_capacidad", "nom_descripcion_capacidad", QUANTITY_TEXT
    )
    histogram = materialize(
        parse_records(raw_groups.count())
        .groupBy(*SERVICE, "cantidad")
        .agg(F.expr("sum(count) FILTER (WHERE cantidad IS NOT NULL) AS n"))
        .filter("n IS NOT NULL")
    )
    medians = median_of_histogram(histogram, SERVICE, "cantidad", "n", "mediana")
    abs_deviation = F.expr("abs(bigint(cantidad) - mediana)")
    deviations = materialize(
        lookup_join(histogram, medians, SERVICE, ["cantidad"])
        .groupBy(*SERVICE, "mediana", abs_deviation.alias("distance"))
        .agg(F.sum("n").alias("n"))
    )
    mad = median_of_histogram(
        deviations, [*SERVICE, "mediana"], "distance", "n", "desviacion"
    )
    return (
        lookup_join(parse_records(capacity), mad, SERVICE, [CAPACITY.key], "inner")
        .filter(
            F.coalesce(abs_deviation, F.lit(0)) > F.greatest("desviacion", F.lit(1)) * k
        )
        .select(CAPACITY.key, *SERVICE, "cantidad", "mediana", "desviacion")
    )


def find_unparseable_values(capacity: DataFrame) -> DataFrame:
    """Count unparseable cut-offs and quantities, parsing once per distinct value, not per row."""
    raw_values = capacity.unpivot(
        CAPACITY.key, ["fecha_corte", QUANTITY_TEXT], "columna", "valor"
    )
    grouped = raw_values.filter("valor IS NOT NULL").groupBy("columna", "valor")
    is_cutoff = F.col("columna") == "fecha_corte"
    parseable = F.when(is_cutoff, cutoff_date("valor").isNotNull()).otherwise(
        is_numeric("valor")
    )
    return grouped.agg(
        F.when(~parseable, F.count("*")).alias("registros"),
        F.min(CAPACITY.key).alias("primer_id"),
    ).filter("registros IS NOT NULL")


def parse_cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each capacity record's cut-off as a date and flag unparseable values.

    Formats are tried in this order: ISO, 'Apr 2 2025 3:07PM', month/day/year and day/month/year.
    ``ilegible`` is true for a non-null value that matches no format or is not a valid date.
    """
    return (
        read_table(spark, data_dir, CAPACITY)
        .withColumn("fecha_corte_capacidad", cutoff_date("fecha_corte"))
        .selectExpr(
            CAPACITY.key,
            "fecha_corte_capacidad",
            "fecha_corte IS NOT NULL AND fecha_corte_capacidad IS NULL AS ilegible",
        )
    )


def coerce_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each capacity record's quantity to an integer and flag whether it was numeric.

    Fractions are truncated toward zero, and non-numeric values become 0. A value that overflows
    32 bits fails the job rather than being stored incorrectly.
    """
    return read_table(spark, data_dir, CAPACITY).select(
        CAPACITY.key,
        quantity(QUANTITY_TEXT).alias("capacidad_cantidad"),
        is_numeric(QUANTITY_TEXT).alias("es_numerica"),
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cut-offs and quantities that a load coerces to null or 0, with their counts.

    A load does not reject such records, so a new date format would otherwise go unnoticed.
    ``primer_id`` is the first record with the value.
    """
    return find_unparseable_values(read_table(spark, data_dir, CAPACITY))


def rejection_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw capacity records that fail validation, with all their rejection reasons.

    ``motivo`` lists any of: missing tax id, unregistered tax id, quantity that is not plain digits.
    It is 'OTRO_ERROR' when the only failure is an unparseable cut-off.
    """
    return validate_capacity_records(*read_tables(spark, data_dir, REGISTRY, CAPACITY))


def orphan_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capacity records with an unregistered site and flag whether the provider is registered.

    The model joins on the tax id alone, so a record with ``nit_conocido`` is loaded even though
    its site is not in the registry. Records without a site code are always included.
    """
    return find_unregistered_sites(*read_tables(spark, data_dir, REGISTRY, CAPACITY))


def quantity_outliers(spark: SparkSession, data_dir: str, k: float = 10) -> DataFrame:
    """Find the quantities that are outliers for their service.

    An outlier differs from the service's ``mediana`` by more than ``k`` times the median absolute
    deviation (``desviacion``, with a lower bound of 1). Most are data entry errors.
    """
    return detect_quantity_outliers(read_table(spark, data_dir, CAPACITY), k)
