"""Reports on current capacity: rollups, provider shares, market concentration and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.codes import department_code, padded_municipality
from aforo.functions.columns import total
from aforo.functions.numbers import percent
from aforo.operators.joins import cross_join_values, null_safe_join
from aforo.plans.model.dimensions import NIT, deduplicate_providers_by_nit, sites
from aforo.plans.reports.series import SERVICE, get_latest_reports
from aforo.schemas import CAPACITY, REGISTRY
from aforo.sinks.scratch import checkpoint
from aforo.sources.tables import read_table, read_tables

# Maps each output column to its legal nature value as stored in the provider dimension.
NATURES = {"publicas": "PÚBLICA", "privadas": "PRIVADA", "mixtas": "MIXTA"}

_OFFERED_BY_KNOWN_NIT = "cantidad > 0 AND nit != ''"


def compute_territorial_rollup(latest_reports: DataFrame) -> DataFrame:
    """Roll up capacity by location; ``nivel`` distinguishes subtotals from null location names."""
    level = F.lit(["MUNICIPIO", "DEPARTAMENTO", "NACIONAL"])[
        F.bit_count(F.grouping_id())
    ]
    group_keys = ["grupo", "departamento", "municipio"]
    return (
        latest_reports.groupingSets(
            [group_keys[:1], group_keys[:2], group_keys], *group_keys
        )
        .agg(
            level.alias("nivel"),
            F.sum("cantidad").alias("unidades"),
            F.count_distinct("sede").alias("sedes"),
            F.count_distinct("nit").alias("prestadores"),
        )
        .select("nivel", *group_keys, "unidades", "sedes", "prestadores")
    )


def compute_share_by_nature(
    latest_reports: DataFrame, provider_dim: DataFrame
) -> DataFrame:
    """Split units by the registry's legal nature. Unknown providers count under ``otras``."""
    natures = provider_dim.select(F.col(NIT).alias("nit"), "naturaleza_juridica")
    totals_by_nature = (
        total("cantidad", F.col("naturaleza_juridica") == nature).alias(name)
        for name, nature in NATURES.items()
    )
    provider_totals = (
        latest_reports.filter("cantidad > 0")
        .groupBy("nit", "departamento", "grupo")
        .agg(F.sum("cantidad").alias("cantidad"))
    )
    return (
        null_safe_join(provider_totals, natures, ["nit"], "left")
        .groupBy("departamento", "grupo")
        .agg(*totals_by_nature, F.sum("cantidad").alias("todas"))
        .withColumn("otras", F.expr(" - ".join(["todas", *NATURES])))
        .withColumn("porcentaje_publico", percent("publicas", "todas"))
        .drop("todas")
    )


def rank_largest_providers(latest_reports: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` providers by units per department and service group.

    Spark applies the rank limit before the window's shuffle, so no task sorts a whole group.
    """
    market_keys = ["departamento", "grupo"]
    provider_totals = (
        latest_reports.filter(_OFFERED_BY_KNOWN_NIT)
        .groupBy(*market_keys, "nit")
        .agg(F.sum("cantidad").alias("unidades"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(F.desc("unidades"), "nit")
    )
    top_k = provider_totals.withColumn("puesto", rank).filter(F.col("puesto") <= k)
    market_totals = provider_totals.groupBy(*market_keys).agg(
        F.sum("unidades").alias("todas")
    )
    return null_safe_join(top_k, market_totals, market_keys).select(
        *market_keys,
        "puesto",
        "nit",
        "unidades",
        percent("unidades", "todas").alias("porcentaje"),
    )


def compute_market_concentration(latest_reports: DataFrame) -> DataFrame:
    """Compute each market's Herfindahl index and the fewest providers that hold 80% of its units.

    Providers of equal size are interchangeable, so the running sum is over distinct sizes. A
    market of n units has fewer than sqrt(2n) distinct sizes, regardless of its provider count.
    """
    market_keys = ["departamento", "municipio", *SERVICE]
    size_histogram = (
        latest_reports.filter(_OFFERED_BY_KNOWN_NIT)
        .groupBy(*market_keys, "nit")
        .agg(F.sum("cantidad").alias("size"))
        .groupBy(*market_keys, "size")
        .agg(F.count("*").alias("providers"), F.sum("size").alias("units"))
    )
    market_window = Window.partitionBy(*market_keys).orderBy(F.desc("size"))
    running_totals = size_histogram.withColumns(
        {
            "market_units": F.sum("units").over(
                market_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "larger_units": F.sum("units").over(market_window) - F.col("units"),
        }
    )
    scaled_shortfall = "greatest(4 * market_units - 5 * larger_units, 0)"
    providers_needed = (
        f"least(providers, ({scaled_shortfall} + 5 * size - 1) DIV (5 * size))"
    )
    return running_totals.groupBy(*market_keys).agg(
        F.expr("sum(units) AS unidades"),
        F.expr("sum(providers) AS prestadores"),
        F.expr("sum(providers * pow(size / market_units, 2)) AS indice"),
        F.expr(f"sum({providers_needed}) AS prestadores_80"),
    )


def find_coverage_gaps(latest_reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Find the municipality and service group pairs with no capacity.

    Each row includes the number of municipalities in the same department that offer the group.
    """
    municipality = padded_municipality("municipiosede").alias("municipio_codigo")
    site_locations = sites(registry, ["municipiosede"]).select("sede", municipality)
    coverage = checkpoint(
        latest_reports.groupBy("sede", "grupo")
        .agg(F.max("cantidad").alias("most"))
        .join(site_locations, "sede", "left")
        .groupBy("municipio_codigo", "grupo")
        .agg(F.expr("bool_or(most > 0) AS covered"))
    )
    covered = coverage.filter("covered AND municipio_codigo IS NOT NULL")
    department = department_code("municipio_codigo").alias("departamento_codigo")
    alternatives = covered.groupBy(department, "grupo").agg(
        F.count("*").alias("alternativas")
    )

    # The cross join is justified: nearly every (municipality, group) pair ends up in the result.
    municipalities = (
        registry.select(municipality).dropna().distinct().select("*", department)
    )
    all_pairs = cross_join_values(municipalities, coverage.select("grupo").distinct())
    return (
        all_pairs.join(covered, ["municipio_codigo", "grupo"], "left_anti")
        .join(alternatives, ["departamento_codigo", "grupo"], "left")
        .select("municipio_codigo", "grupo", "alternativas")
        .fillna(0)
    )


def _current(spark: SparkSession, data_dir: str, *label_cols: str) -> DataFrame:
    return get_latest_reports(read_table(spark, data_dir, CAPACITY), label_cols)


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current units, sites and providers per service group at each geographic level.

    ``nivel`` is 'NACIONAL', 'DEPARTAMENTO' or 'MUNICIPIO'. Sites and providers are exact distinct
    counts at each level, so unlike units they are not additive across levels.
    """
    return compute_territorial_rollup(
        _current(spark, data_dir, "departamento", "municipio")
    )


def public_private_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each department's current capacity into public, private, mixed and other.

    Only positive quantities count. ``porcentaje_publico`` is the public share of the total.
    """
    provider_dim = deduplicate_providers_by_nit(read_table(spark, data_dir, REGISTRY))
    return compute_share_by_nature(
        _current(spark, data_dir, "departamento"), provider_dim
    )


def top_providers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` largest providers per department and service group, with their shares.

    Providers are ranked by current units, with ties broken by tax id. ``porcentaje`` is the share
    among all providers in that market, not only the top ``k``.
    """
    return rank_largest_providers(_current(spark, data_dir, "departamento"), k)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure provider concentration for each municipality and service.

    ``indice`` is the sum of the providers' squared shares, which is 1 for a sole provider.
    ``prestadores_80`` is the minimum number of providers that together hold 80% of the units.
    """
    return compute_market_concentration(
        _current(spark, data_dir, "departamento", "municipio")
    )


def service_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the municipalities in which no registered site currently offers a service group.

    Site locations come from the registry. ``alternativas`` counts the municipalities in the same
    department that do offer the group.
    """
    registry, capacity = read_tables(spark, data_dir, REGISTRY, CAPACITY)
    return find_coverage_gaps(get_latest_reports(capacity, ()), registry)
