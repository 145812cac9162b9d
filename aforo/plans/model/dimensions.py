"""The department, municipality and provider dimensions.

The registry has one record per site, so codes and tax ids (NITs) repeat, often with inconsistent
spellings. Each dimension is deduplicated by keeping the first record per key. Names are cleaned
after deduplication, once per key instead of once per record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.codes import department_code
from aforo.functions.text import clean_or_default, clean_text
from aforo.operators.dedup import first_per_key
from aforo.operators.ordering import add_row_numbers
from aforo.operators.sizing import materialize_if_large
from aforo.schemas import PROVIDERS, REGISTRY
from aforo.sources.tables import read_table

NIT = "nit_prestador"
FIRST_SEEN = "first_seen"
PROVIDER_ATTRIBUTES = [
    "codigo_prestador",
    "prestador_nombre",
    "clase_prestador",
    "naturaleza_juridica",
    "municipio_codigo",
]
PROVIDER_SOURCE_COLUMNS = [
    "codigoprestador",
    "nombreprestador",
    "claseprestador",
    "naturalezajuridica",
    "municipiosede",
]


def _provider_label_columns() -> list[Column]:
    return [
        clean_or_default("nombreprestador").alias("prestador_nombre"),
        clean_or_default("claseprestador").alias("clase_prestador"),
        clean_or_default("naturalezajuridica").alias("naturaleza_juridica"),
    ]


def provider_columns() -> list[Column]:
    """Map registry columns to the provider dimension's columns, excluding the surrogate key."""
    return [
        F.col("codigoprestador").alias("codigo_prestador"),
        F.col("numeroidentificacion").alias(NIT),
        *_provider_label_columns(),
        F.col("municipiosede").alias("municipio_codigo"),
    ]


def normalize_registry_records(registry: DataFrame) -> DataFrame:
    return registry.select(
        REGISTRY.key,
        department_code("municipiosede").alias("departamento_codigo"),
        clean_text("departamentodededesc").alias("departamento_nombre"),
        clean_text("municipiosededesc").alias("municipio_nombre"),
        *_provider_label_columns(),
    )


def get_first_municipality_records(registry: DataFrame) -> DataFrame:
    """Return the first record per municipality code, sufficient for both geographic dimensions."""
    locations = registry.select(
        REGISTRY.key, "municipiosede", "municipiosededesc", "departamentodededesc"
    )
    return first_per_key(locations, ["municipiosede"], REGISTRY.key)


def build_departments(registry: DataFrame) -> DataFrame:
    code = department_code("municipiosede").alias("departamento_codigo")
    records = registry.select(REGISTRY.key, code, "departamentodededesc")
    return first_per_key(records, ["departamento_codigo"], REGISTRY.key).select(
        "departamento_codigo",
        clean_text("departamentodededesc").alias("departamento_nombre"),
    )


def build_municipalities(registry: DataFrame) -> DataFrame:
    """Deduplicate by raw code: '5001' and '05001' are separate municipalities in department '05'."""
    records = registry.select(REGISTRY.key, "municipiosede", "municipiosededesc")
    return first_per_key(records, ["municipiosede"], REGISTRY.key).select(
        F.col("municipiosede").alias("municipio_codigo"),
        clean_text("municipiosededesc").alias("municipio_nombre"),
        department_code("municipiosede").alias("departamento_codigo"),
    )


def deduplicate_providers_by_nit(
    registry: DataFrame, order_by: str = REGISTRY.key, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first record per exact NIT, including null, with its record id as ``first_seen``.

    This is the provider dimension without the surrogate key, which most reports do not need.
    """
    keys = [*partition_by, "numeroidentificacion"]
    deduplicated = first_per_key(
        registry.select(order_by, *keys, *PROVIDER_SOURCE_COLUMNS), keys, order_by
    )
    return deduplicated.select(
        *partition_by, F.col(order_by).alias(FIRST_SEEN), *provider_columns()
    )


def providers(registry: DataFrame, order_by: str = REGISTRY.key) -> DataFrame:
    """Build the provider dimension, with surrogate keys from 1 in order of first appearance."""
    numbered = add_row_numbers(
        materialize_if_large(deduplicate_providers_by_nit(registry, order_by)),
        FIRST_SEEN,
        PROVIDERS.key,
    )
    return numbered.select(*PROVIDERS.columns)


def select_registered_nits(registry: DataFrame, column_name: str) -> DataFrame:
    """Select the registry's NITs as ``column_name``, keeping duplicates."""
    return registry.select(F.col("numeroidentificacion").alias(column_name))


def sites(
    registry: DataFrame,
    columns: Sequence[str],
    order_by: str = REGISTRY.key,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-null site code (``sede``), with ``columns`` from its first record."""
    records = registry.select(
        order_by, *partition_by, F.col("codigohabilitacionsede").alias("sede"), *columns
    )
    return first_per_key(
        records.filter("sede IS NOT NULL"), [*partition_by, "sede"], order_by
    ).drop(order_by)


def normalize_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each registry record's names and categories, and derive its department code.

    Text is upper-cased and trimmed, preserving accents. A missing provider name, class or legal
    nature defaults to 'NO REPORTA'; a missing department or municipality name stays null.
    """
    return normalize_registry_records(read_table(spark, data_dir, REGISTRY))


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per department code, with the name from its first registry record.

    The code is the first two digits of the site's municipality code, after restoring its leading
    zeros.
    """
    return build_departments(read_table(spark, data_dir, REGISTRY))


def dim_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per municipality code, with its name and department.

    Codes are compared without normalization, and the name comes from the first registry record for
    each code.
    """
    return build_municipalities(read_table(spark, data_dir, REGISTRY))


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tax id, with a dense surrogate key.

    Tax ids are compared exactly, so null and '' are separate providers. All values come from a
    provider's first registry record, and ``prestador_id`` follows the order of those records.
    """
    return providers(read_table(spark, data_dir, REGISTRY))
