"""Tax id (NIT) validation and matching of rejected records to registered providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.codes import canonical_nit, check_digit
from aforo.functions.text import clean_text, empty_to_null
from aforo.operators.dedup import first_per_key
from aforo.operators.edit_distance import find_similar_pairs
from aforo.operators.joins import lookup_join
from aforo.operators.sizing import materialize_if_large
from aforo.plans.model.dimensions import NIT, providers
from aforo.plans.model.facts import find_unregistered_records
from aforo.schemas import CAPACITY, PROVIDERS, REGISTRY
from aforo.sinks.scratch import materialize_all
from aforo.sources.tables import read_table, read_tables


def validate_check_digits(capacity: DataFrame) -> DataFrame:
    reported = F.col("num_digito_verificion")
    expected = F.col("esperado")
    status = (
        F.when(expected.isNull(), "NIT_MAL_FORMADO")
        .when(empty_to_null(reported).isNull(), "SIN_DIGITO")
        .when(reported == expected.cast("string"), "VALIDO")
        .otherwise("INVALIDO")
    )
    return (
        capacity.groupBy("nit_ips", reported)
        .agg(F.count("*").alias("registros"))
        .withColumn("esperado", check_digit("nit_ips"))
        .withColumn("estado", status)
    )


def match_by_canonical_nit(rejected: DataFrame, provider_dim: DataFrame) -> DataFrame:
    """Match rejected records to providers on the canonical NIT.

    Providers are aggregated to one row per canonical NIT first, so the join cannot fan out.
    """
    candidates = provider_dim.groupBy(canonical_nit(NIT).alias("nit_canonico")).agg(
        F.count("*").alias("candidatos"), F.min(PROVIDERS.key).alias(PROVIDERS.key)
    )
    records = materialize_if_large(rejected.select(CAPACITY.key, "nit_ips"))
    records = records.withColumn("nit_canonico", canonical_nit("nit_ips"))
    matched = lookup_join(
        records, candidates, ["nit_canonico"], [CAPACITY.key], nulls_match=False
    )
    return matched.fillna(0, ["candidatos"])


def match_by_nearest_name(
    rejected: DataFrame, registry: DataFrame, max_edits: int
) -> DataFrame:
    """Find the closest registered name in the same municipality; ties go to the earliest record."""
    match_keys = ["nombre", "municipio"]
    rejected_names = rejected.select(
        clean_text("nombre_prestador").alias("nombre"),
        clean_text("municipio").alias("municipio"),
    )
    registry_names = registry.select(
        REGISTRY.key,
        clean_text("nombreprestador").alias("target"),
        clean_text("municipiosededesc").alias("municipio"),
        F.col("numeroidentificacion").alias("nit_sugerido"),
    )
    name_counts, registered = materialize_all(
        rejected_names.groupBy(*match_keys).agg(F.count("*").alias("registros")),
        first_per_key(registry_names.dropna(), ["target", "municipio"], REGISTRY.key),
    )
    reported = name_counts.filter("nombre != '' AND municipio != ''")

    pairs = find_similar_pairs(
        reported.withColumnRenamed("nombre", "text"),
        registered.withColumnRenamed("target", "text"),
        ["municipio"],
        max_edits,
    ).withColumnsRenamed({"probe": "nombre", "distance": "distancia"})
    best_matches = first_per_key(
        pairs.join(registered, ["target", "municipio"]),
        match_keys,
        "distancia",
        REGISTRY.key,
    )
    return reported.join(best_matches, match_keys, "left").select(
        *match_keys, "registros", "nit_sugerido", "distancia"
    )


def nit_check_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reported tax id against its reported check digit.

    Returns one row per tax id and reported digit, with the expected digit in ``esperado``. An
    'INVALIDO' status suggests a mistyped tax id.
    """
    return validate_check_digits(read_table(spark, data_dir, CAPACITY))


def nit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rejected record to the provider whose tax id differs only in formatting.

    Ids are compared as ``nit_canonico``, without check digit, punctuation or leading zeros. If
    there are several ``candidatos``, the provider with the lowest key is returned.
    """
    registry, capacity = read_tables(spark, data_dir, REGISTRY, CAPACITY)
    return match_by_canonical_nit(
        find_unregistered_records(registry, capacity), providers(registry)
    )


def fuzzy_provider_match(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a provider for rejected records by fuzzy name matching within a municipality.

    Returns one row per rejected name and municipality. ``distancia`` is the Levenshtein distance;
    the suggestion is null if no registered name is within ``max_edits``.
    """
    registry, capacity = read_tables(spark, data_dir, REGISTRY, CAPACITY)
    return match_by_nearest_name(
        find_unregistered_records(registry, capacity), registry, max_edits
    )
