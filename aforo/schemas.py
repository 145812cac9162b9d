"""Central definitions of every table the library reads or stores in the warehouse.

Read schemas, warehouse and database DDL, validation rules and the data dictionary are all derived
from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

STAGING, CORE = "staging", "core"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``parent`` is the table a foreign key references. ``identity`` values are assigned at load time.
    """

    name: str
    type: DataType = TEXT
    length: int | None = None
    required: bool = False
    identity: bool = False
    parent: Table | None = None
    description: str | None = None

    @property
    def sql_type(self) -> str:
        return f"varchar({self.length})" if self.length else self.type.simpleString()


@dataclass(frozen=True)
class Table:
    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    layer: str = STAGING
    description: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


@dataclass(frozen=True)
class Dataset:
    """A published dataset, with its source name, string columns and staging table."""

    name: str
    table_name: str
    id_column: str
    nit_column: str
    columns: tuple[str, ...]

    @property
    def table(self) -> Table:
        fields = (
            _identity_field(self.id_column),
            *_text_fields(*self.columns),
            Field("fecha_carga", TIMESTAMP),
        )
        return Table(self.table_name, fields, key=self.id_column)


def _text_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


def _identity_field(name: str, description: str | None = None) -> Field:
    return Field(name, BIGINT, identity=True, description=description)


# Source datasets. Column names keep the publisher's original spelling.
REGISTRY_DATASET = Dataset(
    name="reps",
    table_name="stg_reps_prestadores",
    id_column="stg_reps_id",
    nit_column="numeroidentificacion",
    columns=(
        "codigoprestador",
        "nombreprestador",
        "codigohabilitacionsede",
        "nombresede",
        "tipoid",
        "numeroidentificacion",
        "naturalezajuridica",
        "ese",
        "municipio_prestador",
        "departamentoprestadordesc",
        "municipioprestadordesc",
        "direccionprestador",
        "email_prestador",
        "telefonoprestador",
        "municipiosede",
        "departamentodededesc",
        "municipiosededesc",
        "direcci_nsede",
        "email_sede",
        "t_lefonosede",
        "claseprestador",
        "fecha_corte_reps",
    ),
)
CAPACITY_DATASET = Dataset(
    name="ciips",
    table_name="stg_ciips_capacidad_instalada",
    id_column="stg_ciips_id",
    nit_column="nit_ips",
    columns=(
        "departamento",
        "municipio",
        "c_digo_prestador",
        "nombre_prestador",
        "nit_ips",
        "num_digito_verificion",
        "naturaleza",
        "c_digo_sede",
        "n_mero_sede",
        "nom_sede_ips",
        "gerente",
        "direcci_n",
        "email",
        "tel_fono",
        "nom_grupo_capacidad",
        "nom_descripcion_capacidad",
        "num_cantidad_capacidad_instalada",
        "fecha_corte",
        "fuente",
        "num_nivel_atencion",
    ),
)
DATASETS = (REGISTRY_DATASET, CAPACITY_DATASET)

REGISTRY = REGISTRY_DATASET.table
CAPACITY = CAPACITY_DATASET.table

DEPARTMENTS = Table(
    "dim_departamento",
    (
        Field(
            "departamento_codigo",
            length=5,
            description="Official two-digit department code.",
        ),
        Field("departamento_nombre", length=150),
    ),
    key="departamento_codigo",
    layer=CORE,
)
MUNICIPALITIES = Table(
    "dim_municipio",
    (
        Field(
            "municipio_codigo",
            length=10,
            description="Municipality code, as it was received.",
        ),
        Field("municipio_nombre", length=150),
        Field("departamento_codigo", length=5, parent=DEPARTMENTS),
    ),
    key="municipio_codigo",
    layer=CORE,
)
PROVIDERS = Table(
    "dim_prestador",
    (
        _identity_field(
            "prestador_id",
            "Surrogate key, in order of first appearance in the registry.",
        ),
        Field("codigo_prestador", length=50),
        Field(
            "nit_prestador",
            length=20,
            description="Tax id, on which capacity is matched.",
        ),
        Field(
            "prestador_nombre",
            length=255,
            description="Name on the first registry record.",
        ),
        Field(
            "clase_prestador", length=100, description="Kind of provider, such as IPS."
        ),
        Field("naturaleza_juridica", length=100),
        Field("municipio_codigo", length=10, parent=MUNICIPALITIES),
    ),
    key="prestador_id",
    layer=CORE,
)
FACTS = Table(
    "fact_capacidad_instalada",
    (
        _identity_field("capacidad_id"),
        Field("prestador_id", BIGINT, required=True, parent=PROVIDERS),
        Field("servicio_codigo", length=100),
        Field(
            "servicio_nombre",
            length=500,
            description="Service, spelled as it was reported.",
        ),
        Field(
            "capacidad_cantidad",
            INT,
            description="Units reported; 0 if no number was given.",
        ),
        Field(
            "fecha_corte_capacidad",
            DATE,
            description="Day on which the units were counted.",
        ),
    ),
    key="capacidad_id",
    layer=CORE,
    description="One row per capacity report of a registered provider: beds, rooms and the like.",
)
REJECTS = Table(
    "stg_rechazos",
    (
        _identity_field("rechazo_id"),
        Field("motivo_rechazo", length=255),
        Field("tabla_origen", length=100),
        Field("registro_crudo"),
        Field("fecha_rechazo", TIMESTAMP),
    ),
    key="rechazo_id",
)
AUDIT_LOG = Table(
    "etl_log",
    (
        _identity_field("log_id"),
        Field("fecha_ejecucion", TIMESTAMP),
        Field("tabla_destino"),
        Field("registros_leidos", BIGINT),
        Field("registros_insertados", BIGINT),
        Field("registros_rechazados", BIGINT),
        Field("duracion_segundos", BIGINT),
        Field("estado"),
        Field("mensaje_resultado"),
    ),
    key="log_id",
)

# In load order: parents before their children.
MODEL_TABLES = (DEPARTMENTS, MUNICIPALITIES, PROVIDERS, FACTS, REJECTS)

RESPONSES = Table(
    "api_responses",
    (
        Field("request_id", BIGINT),
        Field("download_id", BIGINT),
        Field("dataset"),
        Field("request_kind"),
        Field("page_offset", BIGINT),
        Field("attempt", INT),
        Field("http_status", INT),
        Field("response_body"),
        Field("fetched_at", TIMESTAMP),
    ),
    key="request_id",
)
EXTRACTS = Table(
    "reps_extracts",
    (
        Field("extract_row_id", BIGINT),
        Field("extract_date", DATE),
        *_text_fields(
            "codigohabilitacionsede", "codigoprestador", "numeroidentificacion"
        ),
        *_text_fields(
            "nombreprestador", "claseprestador", "naturalezajuridica", "municipiosede"
        ),
    ),
    key="extract_row_id",
)
CSV_LINES = Table(
    "ciips_csv_lines",
    (Field("file_id", BIGINT), Field("line_no", INT), Field("line_text")),
)
REJECT_ARCHIVE = replace(REJECTS, name="reject_archive")

_CATALOG_COLUMN = (Field("object_id", BIGINT), Field("column_id", INT))
CATALOG_COLUMNS = Table(
    "catalog_columns",
    (
        *_CATALOG_COLUMN,
        *_text_fields("object_schema", "object_name", "object_type", "type_desc"),
        *_text_fields("field_name", "type_name"),
        Field("max_length", INT),
        Field("num_precision", INT),
        Field("num_scale", INT),
        Field("is_nullable", BOOLEAN),
        Field("is_identity", BOOLEAN),
    ),
)
CATALOG_KEYS = Table("catalog_keys", (*_CATALOG_COLUMN, Field("key_kind")))
CATALOG_PROPERTIES = Table(
    "catalog_properties",
    (*_CATALOG_COLUMN, *_text_fields("property_name", "property_value")),
)
