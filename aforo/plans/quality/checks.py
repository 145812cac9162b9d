"""Post-load data quality checks and constraint validation for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from aforo.operators.conform import union_batches
from aforo.operators.constraints import FAILED, PASSED, WARNING, Constraints, violations
from aforo.plans.model.dimensions import FIRST_SEEN, NIT, deduplicate_providers_by_nit
from aforo.schemas import CAPACITY, EXTRACTS, FACTS, PROVIDERS, REGISTRY, REJECTS, Table
from aforo.sources.tables import read_table, read_tables

# Audit log message templates for the three checks. Each takes a status followed by its counts.
ORPHANS_MESSAGE = "Test 1 - Integridad Referencial (0 huérfanos): %s (%d detectados)"
NAMES_MESSAGE = "Test 2 - No nulos en campos clave (dim_prestador): %s"
BALANCE_MESSAGE = "Test 3 - Balance de registros (Staging vs Core+Rechazos): %s (STG:%d | CORE:%d | RECH:%d)"
MESSAGE_SEPARATOR = " | "

# Maximum source value lengths that fit the model's columns.
REGISTRY_LENGTHS = {
    "codigoprestador": 50,
    "numeroidentificacion": 20,
    "nombreprestador": 255,
    "claseprestador": 100,
    "naturalezajuridica": 100,
    "municipiosede": 10,
}
CAPACITY_LENGTHS = {"nom_grupo_capacidad": 100, "nom_descripcion_capacidad": 500}

# The checks use row counts per provider key. Union the four stored tables first, so that a single
# shuffle aggregates them all.
_STORED_COUNTS_SQL = f"""
    SELECT prestador_id, sum(facts) AS facts, sum(providers) AS providers,
           sum(nameless) AS nameless, sum(staged) AS staged, sum(rejects) AS rejects
    FROM (
        SELECT prestador_id, 1, 0, 0, 0, 0 FROM {{facts}}
        UNION ALL SELECT prestador_id, 0, 1, int(prestador_nombre IS NULL), 0, 0 FROM {{providers}}
        UNION ALL SELECT NULL, 0, 0, 0, 1, 0 FROM {{staged}}
        UNION ALL SELECT NULL, 0, 0, 0, 0, 1 FROM {{rejects}} WHERE tabla_origen = '{CAPACITY.name}'
    ) AS tallies (prestador_id, facts, providers, nameless, staged, rejects)
    GROUP BY prestador_id
"""
# Without a stored model, pre-aggregate records by NIT before joining to providers. Counting needs
# no surrogate keys, so the id of each provider's first record serves as its key.
_STAGED_COUNTS_SQL = f"""
    SELECT {FIRST_SEEN} AS prestador_id,
           if(prestador_id IS NULL, 0, staged) AS facts,
           int(prestador_id IS NOT NULL) AS providers,
           int(prestador_id IS NOT NULL AND prestador_nombre IS NULL) AS nameless,
           staged,
           if(prestador_id IS NULL, staged, 0) AS rejects
    FROM (SELECT nit_ips, count(*) AS staged FROM {{staged}} GROUP BY nit_ips)
    FULL JOIN {{providers}} ON nit_ips <=> {NIT}
"""
_TOTALS_SQL = """
    coalesce(sum(facts), 0) AS facts,
    coalesce(sum(facts) FILTER (WHERE providers = 0 OR prestador_id IS NULL), 0) AS orphans,
    coalesce(sum(nameless), 0) AS nameless,
    coalesce(sum(staged), 0) AS staged,
    coalesce(sum(rejects), 0) AS rejects
"""
# Each check is (violation count expression, status if nonzero, message template, message counts).
_CHECKS = (
    ("orphans", FAILED, ORPHANS_MESSAGE, ["orphans"]),
    ("nameless", FAILED, NAMES_MESSAGE, []),
    (
        "staged - facts - rejects",
        WARNING,
        BALANCE_MESSAGE,
        ["staged", "facts", "rejects"],
    ),
)


def run_post_load_checks(
    staged: DataFrame, provider_dim: DataFrame, facts: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return one row per post-load check, each with the overall pass/fail result and summary.

    Orphaned facts and null provider names fail the load. A row count mismatch between staging and
    facts plus rejects only produces a warning.
    """
    return _report(
        _STORED_COUNTS_SQL, staged, providers=provider_dim, facts=facts, rejects=rejects
    )


def _report(counts_sql: str, staged: DataFrame, **tables: DataFrame) -> DataFrame:
    check_structs = []
    for number, (violations_expr, severity, template, count_columns) in enumerate(
        _CHECKS, 1
    ):
        status_expr = f"if({violations_expr} = 0, '{PASSED}', '{severity}')"
        check_structs.append(
            f"struct({number} AS prueba, {violations_expr} AS hallazgos, {status_expr} AS estado, "
            f"format_string('{template}', {', '.join([status_expr, *count_columns])}) AS mensaje)"
        )
    report_sql = f"""
        SELECT inline(checks),
               NOT array_contains(checks.estado, '{FAILED}') AS aprobado,
               array_join(checks.mensaje, '{MESSAGE_SEPARATOR}') AS resumen
        FROM (SELECT array({", ".join(check_structs)}) AS checks FROM (SELECT {_TOTALS_SQL} FROM ({counts_sql})))
    """
    return staged.sparkSession.sql(report_sql, staged=staged, **tables)


def read_warehouse_tables(
    spark: SparkSession, location: str, *tables: Table
) -> list[DataFrame]:
    """Read warehouse tables directly from their files at ``location``, without creating anything."""
    return [read_table(spark, f"{location}/{table.layer}", table) for table in tables]


def find_source_violations(
    registry: DataFrame, capacity: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Count constraint violations in the source tables.

    Site codes must be unique within an extract, and values must fit their target columns.
    """

    def build_registry_constraints(*partition_by: str) -> Constraints:
        return Constraints(
            key="codigohabilitacionsede",
            key_within=partition_by,
            required=["municipiosede", "nombreprestador"],
            lengths=REGISTRY_LENGTHS,
        )

    capacity_constraints = Constraints(
        lengths=CAPACITY_LENGTHS,
        parents={"nit_ips": registry.select("numeroidentificacion")},
    )
    return union_batches(
        [
            violations(REGISTRY.name, registry, build_registry_constraints()),
            violations(
                EXTRACTS.name, extracts, build_registry_constraints("extract_date")
            ),
            violations(CAPACITY.name, capacity, capacity_constraints),
        ]
    )


def quality_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the post-load checks on a stored model, or on one derived from staging.

    Checks for orphaned facts, null provider names, and a row count mismatch between staging and
    facts plus rejects. If ``location`` is given, the model is read as is from that warehouse.
    ``hallazgos`` is the violation count, and ``resumen`` is the summary that a run writes to the
    audit log.
    """
    capacity = read_table(spark, data_dir, CAPACITY)
    if location is not None:
        return run_post_load_checks(
            capacity, *read_warehouse_tables(spark, location, PROVIDERS, FACTS, REJECTS)
        )
    provider_dim = deduplicate_providers_by_nit(read_table(spark, data_dir, REGISTRY))
    return _report(_STAGED_COUNTS_SQL, capacity, providers=provider_dim)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw tables that violate each key, not-null and length constraint.

    A database would enforce these constraints on insert, but Parquet does not. Returns one row per
    ``tabla``, ``regla`` and ``columna``, with the count in ``violaciones``.
    """
    return find_source_violations(
        *read_tables(spark, data_dir, REGISTRY, CAPACITY, EXTRACTS)
    )
