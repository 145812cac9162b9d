"""Impute capacity quantities that are unparseable (loaded as zero) or negative."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.dates import cutoff_date
from aforo.functions.numbers import parse_quantity
from aforo.functions.text import clean_text
from aforo.operators.joins import lookup_join
from aforo.operators.sizing import materialize_if_large, spread
from aforo.plans.learning.holdout import holdout, in_training
from aforo.plans.model.facts import QUANTITY_TEXT
from aforo.schemas import CAPACITY
from aforo.sinks.scratch import materialize
from aforo.sources.tables import read_table

# Grouping keys in fallback order, from most to least specific.
_PEER_GROUPS = (["site", "service"], ["service", "level", "year"], ["service"])


def impute_quantities(capacity: DataFrame) -> DataFrame:
    """Estimate quantities using the training median of the most specific peer group available.

    Falls back to the global training median. A site's capacity for a service changes slowly, so its
    other reports are the best predictor. Medians minimise absolute error and are robust to
    data-entry errors in the labels.
    """
    service_hash = F.xxhash64(
        clean_text("nom_grupo_capacidad"), clean_text("nom_descripcion_capacidad")
    )
    records = materialize(
        spread(capacity, CAPACITY.key)
        .withColumn("number", parse_quantity(QUANTITY_TEXT))
        .withColumn("cantidad", F.expr("if(number >= 0, number, NULL)"))
        .select(
            CAPACITY.key,
            "cantidad",
            holdout("cantidad", CAPACITY.key),
            F.ltrim("c_digo_sede", F.lit("0")).alias("site"),
            service_hash.alias("service"),
            F.col("num_nivel_atencion").alias("level"),
            F.year(cutoff_date("fecha_corte")).alias("year"),
        )
    )
    training = records.filter(in_training())
    median = F.percentile_approx("cantidad", 0.5, 1000)

    median_columns = []
    for group_keys in _PEER_GROUPS:
        median_columns.append(f"by_{'_'.join(group_keys)}")
        medians = materialize_if_large(
            training.groupBy(*group_keys).agg(median.alias(median_columns[-1]))
        )
        records = lookup_join(
            records, medians, group_keys, [CAPACITY.key], nulls_match=False
        )
    estimate = F.coalesce(*median_columns, training.agg(median).scalar()).cast("double")
    return records.select(
        CAPACITY.key, "cantidad", "conjunto", estimate.alias("cantidad_estimada")
    )


def quantity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each capacity record's quantity from other reports for its site and service.

    ``cantidad`` is null if the source value is non-numeric or negative. Of the remaining records,
    20% are held out as a test set (``conjunto`` = 'PRUEBA') to evaluate ``cantidad_estimada``.
    """
    return impute_quantities(read_table(spark, data_dir, CAPACITY))
