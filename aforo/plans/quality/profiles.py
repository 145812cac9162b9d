"""Column profiles of the staged sources, for assessing data quality before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.dates import month_start
from aforo.functions.numbers import percent
from aforo.operators.conform import union_batches
from aforo.operators.profile import cardinalities, completeness, profile
from aforo.schemas import CAPACITY, CAPACITY_DATASET, DATASETS, Dataset
from aforo.sources.tables import read_table


def _with_table_name(rows: DataFrame, dataset: Dataset) -> DataFrame:
    return rows.select(F.lit(dataset.table_name).alias("tabla"), "*")


def profile_sources(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Report each dataset's row, column and duplicate counts and its columns with the most nulls.

    Only source columns are profiled. ``puesto`` ranks them by ``nulos``; blanks are not nulls.
    """

    def profile_dataset(dataset: Dataset) -> DataFrame:
        df = read_table(spark, data_dir, dataset.table).drop(
            dataset.id_column, "fecha_carga"
        )
        return _with_table_name(profile(df, top), dataset)

    return union_batches(map(profile_dataset, DATASETS))


def completeness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks and lengths per capacity column and load month to track quality drift.

    ``vacios`` counts whitespace-only values. ``porcentaje_completo`` is the percentage of the
    month's rows that are neither null nor blank.
    """
    capacity = read_table(spark, data_dir, CAPACITY).withColumn(
        "mes", month_start("fecha_carga")
    )
    return completeness(capacity, CAPACITY_DATASET.columns, ["mes"]).withColumn(
        "porcentaje_completo", percent("filas - nulos - vacios", "filas")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's cardinality, to distinguish keys from categorical columns.

    ``no_nulos`` is exact; ``distintos`` has a standard error of under 1%.
    """

    def estimate_cardinalities(dataset: Dataset) -> DataFrame:
        df = read_table(spark, data_dir, dataset.table)
        return _with_table_name(
            cardinalities(df, dataset.columns, dataset.id_column), dataset
        )

    return union_batches(map(estimate_cardinalities, DATASETS))
