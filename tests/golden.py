"""Golden dataset of thirteen synthetic records whose expected model was computed by hand."""

import json
from pathlib import Path

from aforo.schemas import CAPACITY, DATASETS, REGISTRY, RESPONSES
from tests.support import LANDED_AT, add_rows

_REGISTRY_COLUMNS = (
    "codigoprestador numeroidentificacion nombreprestador claseprestador naturalezajuridica "
    "municipiosede municipiosededesc departamentodededesc"
).split()
REGISTRY_RECORDS = [
    dict(zip(_REGISTRY_COLUMNS, values, strict=True))
    for values in [
        (
            "P1",
            "100",
            " Clínica Uno ",
            "ips",
            "privada",
            "5001",
            "Medellín",
            "Antioquia",
        ),
        ("P2", "100", "Otra Sede", "ips", "privada", "11001", "Bogotá", "Bogotá D.C."),
        ("", "200", None, None, "pública", "05001", "medellín", "Otro Nombre"),
        (
            None,
            "300",
            "Hospital Tres",
            "ips",
            None,
            "11001",
            "Otro Nombre",
            "Bogotá D.C.",
        ),
    ]
]

_CAPACITY_COLUMNS = (
    "nit_ips nom_grupo_capacidad nom_descripcion_capacidad num_cantidad_capacidad_instalada "
    "fecha_corte"
).split()
CAPACITY_RECORDS = [
    dict(zip(_CAPACITY_COLUMNS, values, strict=True))
    for values in [
        ("100", "CAMAS", "Adultos", "10", "Fecha corte REPS: 2025-09-02"),
        ("100", "CAMAS", "Adultos ", "3.9", "Fecha corte REPS: 2025-09-01"),
        ("200", "CAMAS", "ADULTOS", "abc", "2025-03-01"),
        ("300", "SALAS", "Partos", "-2", "2025-02-28"),
        ("300", "SALAS", "Partos", "7", "sin fecha"),
        ("999", "CAMAS", "Niños", "abc", "2026-01-01"),
        (None, "CAMAS", "Adultos", "1", None),
        ("", "CAMAS", "Adultos", "-1", None),
        ("100 ", "CAMAS", "Adultos", "-5", None),
    ]
]


def staged(data_dir: Path, registry=REGISTRY_RECORDS, capacity=CAPACITY_RECORDS) -> str:
    """Write the records as staging tables and return the data directory."""
    add_rows(data_dir, REGISTRY, registry)
    add_rows(data_dir, CAPACITY, capacity)
    return str(data_dir)


def landed(
    data_dir: Path, registry=REGISTRY_RECORDS, capacity=CAPACITY_RECORDS, without=""
) -> str:
    """Write the records as API responses, omitting column ``without``, and return the directory."""
    responses = []
    for dataset, records in zip(DATASETS, (registry, capacity), strict=True):
        page = [
            {c: record.get(c) for c in dataset.columns if c != without}
            for record in records
        ]
        request = {
            "dataset": dataset.name,
            "download_id": 1,
            "request_kind": "page",
            "attempt": 1,
        }
        response = {**request, "http_status": 200, "fetched_at": LANDED_AT}
        responses.append(
            {**response, "page_offset": 0, "response_body": json.dumps(page)}
        )
        responses.append({**response, "page_offset": len(page), "response_body": "[]"})
    add_rows(data_dir, RESPONSES, responses)
    return str(data_dir)
