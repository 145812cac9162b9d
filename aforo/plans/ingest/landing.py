"""Profiling of landed responses and audits of the downloads that produced them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.schemas import (
    CAPACITY,
    CAPACITY_DATASET,
    DATASETS,
    REGISTRY_DATASET,
    RESPONSES,
)
from aforo.sources.pages import (
    PAGE_KEY,
    CompletePages,
    summarize_downloads,
    build_page_index,
    parse_responses,
)
from aforo.sources.tables import SAMPLE, SAMPLE_RECORDS, extract, read_table


def summarize_records(responses: DataFrame) -> DataFrame:
    """Return each delivered record's position in its dataset, non-null field count and tax id."""
    is_registry = F.col("dataset") == REGISTRY_DATASET.name
    nit_key = F.when(is_registry, REGISTRY_DATASET.nit_column).otherwise(
        CAPACITY_DATASET.nit_column
    )
    records = CompletePages.of(responses).records(*PAGE_KEY)
    return records.select(
        "dataset",
        "ordinal",
        "download_id",
        F.expr("page_offset + position AS source_offset"),
        F.size(F.array_compact(F.map_values("record"))).alias("field_count"),
        F.col("record")[nit_key].alias("nit"),
    )


def reconcile_record_counts(responses: DataFrame) -> DataFrame:
    complete_downloads = summarize_downloads(
        build_page_index(parse_responses(responses))
    ).filter("complete")
    return complete_downloads.groupBy("dataset").agg(
        F.count("*").alias("descargas"),
        total("announced").alias("anunciados"),
        F.sum("records").alias("recibidos"),
        F.count_if(~F.col("announced").eqNullSafe(F.col("records"))).alias(
            "descuadradas"
        ),
    )


def summarize_download_status(responses: DataFrame) -> DataFrame:
    """Classify each download as complete, failed (a page never succeeded) or else interrupted."""
    is_complete = F.col("complete")
    has_failed_page = F.col("failed_offset").isNotNull()
    status = (
        F.when(is_complete, "COMPLETA")
        .when(has_failed_page, "FALLIDA")
        .otherwise("INTERRUMPIDA")
    )
    resume_offset = F.coalesce("failed_offset", "next_offset", F.lit(0))
    return summarize_downloads(build_page_index(parse_responses(responses))).select(
        "dataset",
        "download_id",
        F.col("pages").alias("paginas"),
        F.col("requests").alias("solicitudes"),
        F.col("failures").alias("fallidas"),
        F.col("records").alias("registros"),
        status.alias("estado"),
        F.when(~is_complete, resume_offset).alias("reanudar_en"),
    )


def profile_delivered_fields(responses: DataFrame) -> DataFrame:
    """Count the delivered records containing each field and compare with the staging schema."""
    known_responses = responses.filter(
        F.col("dataset").isin([dataset.name for dataset in DATASETS])
    )
    records = CompletePages.of(known_responses).records("dataset")
    actual_fields = records.select(
        "dataset",
        F.explode(F.array_distinct(F.map_keys("record"))).alias("campo"),
        F.lit(False).alias("expected"),
    )
    values_sql = ", ".join(
        f"('{dataset.name}', '{column}', true)"
        for dataset in DATASETS
        for column in dataset.columns
    )
    expected_fields = responses.sparkSession.sql(f"VALUES {values_sql}")
    grouped_fields = actual_fields.union(expected_fields).groupBy("dataset", "campo")
    records = F.count_if(~F.col("expected"))
    status = F.when(records == 0, "FALTANTE").when(F.bool_or("expected"), "PRESENTE")
    return grouped_fields.agg(
        records.alias("registros"), status.otherwise("EXTRA").alias("estado")
    )


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all complete downloads in source order, with pages deduplicated.

    ``ordinal`` numbers a dataset's records from 1 and becomes their staging id; ``source_offset``
    is the position within the download. ``field_count`` and ``nit`` summarize each record.
    """
    return summarize_records(read_table(spark, data_dir, RESPONSES))


def source_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source's reported record count with the records received, per dataset.

    Only complete downloads are included. ``descuadradas`` counts those whose reported count is
    missing or mismatched, which means the source changed while it was being read.
    """
    return reconcile_record_counts(read_table(spark, data_dir, RESPONSES))


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's request and failure counts, status and resume offset.

    ``paginas`` counts requested pages, ``solicitudes`` requests, and ``fallidas`` requests with no
    usable response. ``reanudar_en`` is the first failed offset, or the one after the last record.
    """
    return summarize_download_status(read_table(spark, data_dir, RESPONSES))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in a delivery: which fields are present, missing or unexpected.

    Returns one row per dataset and ``campo``, with the number of records containing that field. A
    'FALTANTE' field fails the staging load; an 'EXTRA' field is dropped by it.
    """
    return profile_delivered_fields(read_table(spark, data_dir, RESPONSES))


def sample_scan(
    spark: SparkSession, data_dir: str, mode: str = SAMPLE, limit: int = SAMPLE_RECORDS
) -> DataFrame:
    """Return the first capacity records in source order, as a preview.

    This is the start of the dataset, not a random sample. With ``mode`` 'full' all records are
    returned. Raises an error if there are no records.
    """
    records = read_table(spark, data_dir, CAPACITY).drop("fecha_carga")
    return extract(records, CAPACITY.key, mode, limit)
