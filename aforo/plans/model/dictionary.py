"""The data dictionary: type, keys and description of every column in the core schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.schemas import (
    CATALOG_COLUMNS,
    CATALOG_KEYS,
    CATALOG_PROPERTIES,
    CORE,
    MODEL_TABLES,
)
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_tables

# System catalog identifiers for tables, views, descriptions and types with a length or precision.
TABLE_KIND, VIEW_KIND = "USER_TABLE", "VIEW"
LISTED_OBJECT_TYPES = ("U", "V")
DESCRIPTION_PROPERTY = "MS_Description"
ONE_BYTE_TYPES = ("varchar", "char", "varbinary")
TWO_BYTE_TYPES = ("nvarchar", "nchar")
DECIMAL_TYPES = ("decimal", "numeric")
UNLIMITED_LENGTH = -1

_COLUMN_KEY = ["object_id", "column_id"]
_ENTRY_SCHEMA = (
    "tipo_objeto string, tabla_vista string, column_id int, nombre_campo string, tipo_dato string, "
    "permite_nulos int, es_identity int, es_pk int, es_fk int, descripcion string"
)


def _format_data_type() -> Column:
    type_name = F.col("type_name")
    max_length = F.col("max_length")
    bytes_per_char = F.when(type_name.isin(*ONE_BYTE_TYPES), 1).when(
        type_name.isin(*TWO_BYTE_TYPES), 2
    )
    size = (
        F.when(
            type_name.isin(*DECIMAL_TYPES),
            F.concat_ws(",", "num_precision", "num_scale"),
        )
        .when(bytes_per_char.isNotNull() & (max_length == UNLIMITED_LENGTH), "MAX")
        .otherwise((max_length / bytes_per_char).cast("int").cast("string"))
    )
    return F.concat_ws("", type_name, F.concat(F.lit("("), size, F.lit(")")))


def describe_catalog(
    columns: DataFrame, keys: DataFrame, properties: DataFrame, schema: str = CORE
) -> DataFrame:
    """Build the data dictionary for one schema from a system catalog export."""
    schema_columns = columns.filter(
        (F.col("object_schema") == schema)
        & F.col("object_type").isin(*LISTED_OBJECT_TYPES)
    )
    key_flags = keys.groupBy(*_COLUMN_KEY).agg(
        F.bool_or(F.col("key_kind") == "PK").cast("int").alias("es_pk"),
        F.bool_or(F.col("key_kind") == "FK").cast("int").alias("es_fk"),
    )
    descriptions = properties.filter(F.col("property_name") == DESCRIPTION_PROPERTY)
    return (
        schema_columns.join(key_flags, _COLUMN_KEY, "left")
        .join(descriptions, _COLUMN_KEY, "left")
        .fillna(0, ["es_pk", "es_fk"])
        .select(
            F.col("type_desc").alias("tipo_objeto"),
            F.concat_ws(".", "object_schema", "object_name").alias("tabla_vista"),
            "column_id",
            F.col("field_name").alias("nombre_campo"),
            _format_data_type().alias("tipo_dato"),
            F.col("is_nullable").cast("int").alias("permite_nulos"),
            F.col("is_identity").cast("int").alias("es_identity"),
            "es_pk",
            "es_fk",
            F.col("property_value").alias("descripcion"),
        )
        .orderBy("tabla_vista", "column_id")
    )


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Build the data dictionary for a warehouse's core tables and the views in its catalog."""
    spark = warehouse.spark
    schema = warehouse.schema(CORE)
    entries = []
    for table in (table for table in MODEL_TABLES if table.layer == CORE):
        for position, field in enumerate(table.fields, 1):
            is_key = field.name == table.key
            flags = (
                not (is_key or field.required),
                field.identity,
                is_key,
                bool(field.parent),
            )
            column = (
                TABLE_KIND,
                f"{CORE}.{table.name}",
                position,
                field.name,
                field.sql_type,
            )
            entries.append((*column, *map(int, flags), field.description))
    for view in spark.catalog.listTables(schema):
        if view.tableType == VIEW_KIND:
            for position, (name, dtype) in enumerate(
                spark.table(f"{schema}.{view.name}").dtypes, 1
            ):
                column = (VIEW_KIND, f"{CORE}.{view.name}", position, name, dtype)
                entries.append((*column, 1, 0, 0, 0, None))
    return spark.createDataFrame(entries, _ENTRY_SCHEMA).orderBy(
        "tabla_vista", "column_id"
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the core table and view columns in a catalog export, ordered by object and position.

    Data types include their length or precision. The nullable, identity, primary key and foreign
    key flags are 0 or 1.
    """
    tables = read_tables(
        spark, data_dir, CATALOG_COLUMNS, CATALOG_KEYS, CATALOG_PROPERTIES
    )
    return describe_catalog(*tables)
