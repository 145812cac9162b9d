"""Read-only integrity audit of a stored warehouse that reports each offending key."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.operators.conform import union_batches
from aforo.operators.constraints import FAILED, PASSED, WARNING
from aforo.plans.quality.checks import read_warehouse_tables
from aforo.schemas import CAPACITY, FACTS, MODEL_TABLES, PROVIDERS, REJECTS, Table
from aforo.sinks.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

ORPHAN = "HUERFANO"
REPEATED = "DUPLICADO"
NAMELESS = "NOMBRE_NULO"
BALANCE = "BALANCE"


class AuditResult(NamedTuple):
    findings: DataFrame
    passed: bool


def audit_warehouse(spark: SparkSession, location: str) -> AuditResult:
    """Audit the warehouse at ``location`` without rebuilding or modifying it.

    Reports one finding per ``tabla``, ``regla`` and offending key (``clave``), with the affected
    row count in ``hallazgos``. Orphaned foreign keys, duplicate primary keys and null provider
    names each fail the audit. An additional row reconciles the staged row count against facts
    and rejects; a mismatch is only a warning.
    """
    tables = (CAPACITY, *MODEL_TABLES)
    dfs = dict(
        zip(tables, read_warehouse_tables(spark, location, *tables), strict=True)
    )
    null_names = (
        dfs[PROVIDERS].filter("prestador_nombre IS NULL").groupBy(PROVIDERS.key).count()
    )
    results = [
        _check_row_balance(dfs),
        _format_findings(PROVIDERS, NAMELESS, null_names),
    ]
    for table in MODEL_TABLES:
        duplicate_keys = dfs[table].groupBy(table.key).count().filter("count > 1")
        results.append(_format_findings(table, REPEATED, duplicate_keys))
        for field in (field for field in table.fields if field.parent):
            # Aggregate before the join so that a hot foreign key does not skew it.
            fk_counts = dfs[table].groupBy(field.name).count()
            parent_keys = dfs[field.parent].select(
                F.col(field.parent.key).alias(field.name)
            )
            results.append(
                _format_findings(
                    table, ORPHAN, fk_counts.join(parent_keys, field.name, "left_anti")
                )
            )
    failure_count = F.count_if(F.col("estado") == FAILED)
    findings, metrics = materialize_with_metrics(
        union_batches(results), bad=failure_count
    )
    log.info(
        "%s has %d faulty keys: %s",
        location,
        metrics["bad"],
        FAILED if metrics["bad"] else PASSED,
    )
    return AuditResult(findings, passed=not metrics["bad"])


def _format_findings(table: Table, rule: str, counts: DataFrame) -> DataFrame:
    return counts.toDF("clave", "hallazgos").selectExpr(
        f"'{table.name}' AS tabla",
        f"'{rule}' AS regla",
        "string(clave) AS clave",
        "hallazgos",
        f"'{FAILED}' AS estado",
    )


def _check_row_balance(dfs: dict[Table, DataFrame]) -> DataFrame:
    rejects = dfs[REJECTS].filter(F.col("tabla_origen") == CAPACITY.name)
    signed_dfs = ((1, dfs[CAPACITY]), (-1, dfs[FACTS]), (-1, rejects))
    counts = union_batches(
        df.selectExpr(f"{sign} * count(*) AS n") for sign, df in signed_dfs
    )
    return counts.selectExpr(
        f"'{CAPACITY.name}' AS tabla",
        f"'{BALANCE}' AS regla",
        "string(NULL) AS clave",
        "sum(n) AS hallazgos",
        f"if(sum(n) = 0, '{PASSED}', '{WARNING}') AS estado",
    )
