"""Generates small input tables in which nearly every value is an edge case.

All names, contact details and malformed strings are synthetic. Values are sampled from short lists,
so keys collide often. One hot NIT accounts for a third of the rows; ids are sparse and shuffled.
"""

import json
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

from aforo import schemas
from aforo.schemas import CAPACITY_DATASET, REGISTRY_DATASET, Table
from tests.support import add_rows

HOT_NIT = "900100"
NITS = ["", " 900101", "900101", "900.101", "0900101-5", "900102 ", "-", "ñ", "9" * 16]
NITS += [str(900110 + number) for number in range(25)]
NAMES = [
    None,
    "",
    " \t",
    "Clínica Uno",
    "clínica uno\n",
    "CLINICA UNO",
    "Clínica Una",
    "Clí",
    "A",
]
NAMES += [
    "\N{NO-BREAK SPACE}Hospital Dos",
    "Hospital  Dos",
    "Ospital Do",
    'El "Sol" \\ \N{SUNRISE}',
]
PLACES = [
    None,
    "",
    "Río Alto",
    "RÍO ALTO ",
    "Rio Alto",
    "Ri\N{COMBINING ACUTE ACCENT}o Alto",
    "Sur",
]
CODES = [None, "", "5001", "05001", "05002", "11001", "123456", " 5001", "7"]
SITES = [None, "", "01", "1", " 1", *(f"S{number}" for number in range(14))]
CLASSES = [None, "", "ips", " IPS", "Ips\t", "Transporte", "No reporta"]
NATURES = [None, "Pública", "publica", " PRIVADA", "Mixta"]
GROUPS = [None, "", "CAMAS", "camas ", "Camas", "SALAS"]
SERVICES = [None, "", "Adultos", "ADULTOS  ", "adultos\t", " Adultos", 'Niños, "UCI"\n']
QUANTITIES = [
    None,
    "",
    "0",
    "0",
    "3",
    "3.9",
    " 7 ",
    "-2.7",
    "-0.5",
    "+4",
    ".5",
    "3.",
    "1e2",
    "1,5",
]
QUANTITIES += ["5d", "NaN", "4\n", "5", "6", "900", "2147483647", "-2147483648"]
CUTOFFS = [
    None,
    "",
    "sin fecha",
    "2025-02-30",
    "2025-09-01",
    "2025-09-02",
    "2025-03-01",
    "2025-02-28",
]
CUTOFFS += [
    "2024-02-29T23:59:59.5",
    "2023-03-31",
    "2023-04-01",
    "2026-02-28",
    "2026-03-01",
]
CUTOFFS += [
    "Apr  2 2025  3:07PM",
    "sep 8 2024 12:00am",
    "03/02/2024",
    "13/02/2024",
    "1/31/2026",
]
CUTOFFS += ["1500-03-01", "9999-12-31", "2025-12-01 24:00:00"]
EMAILS = [
    None,
    "no tiene",
    "A@x.example ",
    "a@x.example",
    *(f"{n}@x.example" for n in range(300)),
]
PHONES = [
    None,
    "0",
    "555 01",
    "555-010-0",
    "5550100",
    *(str(5550200 + n) for n in range(300)),
]
SUMMARY = (
    "QUALITY_TESTS: Test 1 - Integridad Referencial (0 huérfanos): {} ({} detectados) | "
    "Test 2 - No nulos en campos clave (dim_prestador): PASSED | "
    "Test 3 - Balance de registros (Staging vs Core+Rechazos): {} (STG:9 | CORE:5 | RECH:04)"
)
MESSAGES = [
    None,
    "",
    "None",
    " None",
    'a;"b"\r\nc\\',
    "x\ry\n",
    '"',
    "\\",
    "#ñ ",
    '\\"',
]
MESSAGES += [
    SUMMARY.format("PASSED", 0, "PASSED"),
    SUMMARY.format("FAILED", 3, "WARNING"),
]
MESSAGES += [
    SUMMARY.format("PASSED", 0, "PASSED") + "\n",
    SUMMARY.format("FAILED", "1" * 13, "PASSED"),
]
BAD_BODIES = [
    None,
    "",
    "{}",
    '{"a":1}',
    "[1]",
    "[null]",
    '[{"a":1}',
    "[{}] x",
    "[{}][]",
    "[{'a':1}]",
]

REGISTRY_VALUES = {
    "numeroidentificacion": [HOT_NIT] * 16 + NITS[:-3],
    "nombreprestador": NAMES,
    "nombresede": NAMES,
    "codigohabilitacionsede": SITES[:-3],
    "claseprestador": CLASSES,
    "naturalezajuridica": NATURES,
    "municipiosede": CODES,
    "municipio_prestador": CODES,
    "municipiosededesc": PLACES,
    "departamentodededesc": PLACES,
    "email_prestador": EMAILS,
    "telefonoprestador": PHONES,
}
CAPACITY_VALUES = {
    "nit_ips": [HOT_NIT] * 20 + [None, None, "900.110", "0900111", "777"] + NITS,
    "num_digito_verificion": [None, "", "01", *"0123456789"],
    "nombre_prestador": NAMES,
    "naturaleza": NATURES,
    "c_digo_sede": SITES + ["S1"] * 9,
    "departamento": PLACES[:4],
    "municipio": PLACES,
    "nom_grupo_capacidad": GROUPS,
    "nom_descripcion_capacidad": SERVICES,
    "num_cantidad_capacidad_instalada": QUANTITIES,
    "fecha_corte": CUTOFFS + [f" Fecha corte REPS: {cutoff}" for cutoff in CUTOFFS[1:]],
    "num_nivel_atencion": [None, "1", "2", "3", " 1", "0"],
}


class _RecordGenerator(random.Random):
    def record(self, columns: tuple[str, ...], values: dict) -> dict:
        return {
            name: self.choice(values.get(name, [None, "", "x"])) for name in columns
        }

    def registry_record(self) -> dict:
        return self.record(REGISTRY_DATASET.columns, REGISTRY_VALUES)

    def capacity_record(self) -> dict:
        return self.record(CAPACITY_DATASET.columns, CAPACITY_VALUES)

    def moment(self) -> datetime:
        """Return a timestamp near a year boundary, spaced so that exact 30-day gaps are common."""
        year_start = datetime(self.choice([2025, 2026]), 1, 1)
        return year_start + timedelta(
            days=15 * self.randint(-3, 3), microseconds=self.choice([-1, 0, 1])
        )

    def numbered(self, table: Table, records: list[dict]) -> list[dict]:
        """Assign ascending ids spread across the bigint range, then shuffle the rows."""
        small_ids = self.sample(range(-70_000, 70_000), len(records) // 2)
        large_ids = (
            self.randrange(-(2**62), 2**62)
            for _ in range(len(records) - len(small_ids))
        )
        rows = [
            {**row, table.key: id_}
            for row, id_ in zip(records, sorted([*small_ids, *large_ids]))
        ]
        return self.sample(rows, len(rows))

    def staged(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records[:5], k=len(records) // 10)
        return [{**record, "fecha_carga": self.moment()} for record in with_duplicates]

    def page(self, dataset: str, size: int) -> str:
        make_record = (
            self.registry_record if dataset == "reps" else self.capacity_record
        )
        records = [
            {
                name: value
                for name, value in make_record().items()
                if value is not None or self.random() < 0.3
            }
            | self.choice([{}, {}, {"Email": "X"}, {"nota": None}, {"nit_ips": 900100}])
            for _ in range(size)
        ]
        return json.dumps(records + records[:1], ensure_ascii=self.random() < 0.5)

    def requests(self, dataset: str, outcome: str) -> Iterator[tuple]:
        yield "count", None, 500, '[{"count":"1"}]'
        yield "count", None, 200, self.choice(
            ['[{"count":"24"}]', '[{"count":24}]', "[]", '[{"count":"x"}]']
        )
        if outcome == "counted only":
            return
        yield "page", None, 200, self.page(dataset, 1)
        for offset in (0, 8, 2**40):
            yield "page", offset, self.choice([200, 200, None]), self.choice(BAD_BODIES)
            yield "page", offset, 503, "[]"
            if not (outcome == "failed" and offset):
                yield "page", offset, 200, self.page(dataset, 7)
                yield "page", offset, 200, self.page(dataset, 2)
        if outcome != "stopped":
            yield "page", 2**40 + 8, 200, " [ ] "

    def responses(self) -> list[dict]:
        outcomes = {
            -5: "complete",
            0: "failed",
            3: "complete",
            4: "stopped",
            2**50: "complete",
        }
        columns = ("request_kind", "page_offset", "http_status", "response_body")
        rows = [
            dict(
                zip(columns, request),
                dataset=dataset,
                download_id=id_,
                attempt=1,
                fetched_at=self.moment(),
            )
            for dataset in ("reps", "ciips", "other")
            for id_, outcome in {**outcomes, 9: "counted only"}.items()
            for request in self.requests(dataset, outcome)
        ]
        return self.sample(rows, len(rows))

    def csv_lines(self) -> list[dict]:
        fields = [
            "",
            '""',
            "a",
            " b ",
            '"c,d"',
            '"e""f"',
            '""""',
            "g\\",
            '"h\\"',
            '"i\nj"',
            "ñ",
        ] * 9
        fields += ['k"l', '"m', '"n" ']
        texts = [
            ",".join(self.choices(fields, k=self.choice([20] * 8 + [1, 19, 21])))
            for _ in range(60)
        ]
        lines = [
            {"file_id": index % 2, "line_no": index // 2 + 1, "line_text": text}
            for index, text in enumerate([*texts, "", " "])
        ]
        return lines + lines[:9]

    def archived_reject(self) -> dict:
        payload = {
            "nit_prestador": self.choice(
                [HOT_NIT] * 4 + [None, "", "777", "778", 900100]
            ),
            "servicio_codigo": self.choice([*GROUPS, 5]),
            "servicio_nombre": self.choice([*SERVICES, {"a": 1}]),
            "capacidad_cantidad": self.choice([None, 3, -2, 3.0, "3", 2**31, True]),
            "fecha_corte_capacidad": self.choice(
                [
                    None,
                    1727481600000,
                    -1,
                    2**62,
                    1.5,
                    "1727481600000",
                    "2025-02-30",
                    "2025-03-01",
                ]
            ),
        }
        raw_json = json.dumps(
            {key: value for key, value in payload.items() if self.random() < 0.9}
        )
        rejected_at = datetime(2024, 12, 25) + timedelta(hours=self.randrange(24 * 25))
        return {
            "motivo_rechazo": self.choice(
                [None, "Error no categorizado", "A | B", "a | b"]
            ),
            "tabla_origen": self.choice([schemas.CAPACITY.name] * 6 + [None, "other"]),
            "registro_crudo": self.choice(
                [raw_json] * 12
                + [None, "", raw_json[:-1], raw_json + "x", f"[{raw_json}]"]
            ),
            "fecha_rechazo": self.choice([rejected_at] * 9 + [None]),
        }

    def log_row(self) -> dict:
        steps = [
            "PIPELINE_GLOBAL",
            schemas.CAPACITY.name,
            schemas.FACTS.name,
            schemas.REJECTS.name,
        ]
        counts = [None, 0, 40, 40, 40, 40, 40, 50, 80, -10]
        time_offset = timedelta(
            minutes=30 * self.randrange(200), microseconds=self.choice([0, 0, 1, 1999])
        )
        return {
            "fecha_ejecucion": datetime(2024, 8, 30) + time_offset,
            "tabla_destino": self.choice(steps + steps[1:] + ["pipeline_global", ""]),
            "registros_leidos": self.choice(counts),
            "registros_insertados": self.choice(counts),
            "estado": self.choice(["EXITOSO"] * 6 + ["FALLIDO"] * 3 + ["fallido", ""]),
            "mensaje_resultado": self.choice(MESSAGES),
        }

    def catalog_column(self, object_id: int, column_id: int) -> dict:
        types = [
            "varchar",
            "nchar",
            "nvarchar",
            "varbinary",
            "decimal",
            "numeric",
            "int",
            "VARCHAR",
        ]
        return {
            "object_id": object_id,
            "column_id": column_id,
            "object_schema": ["core", "core", "Core"][object_id % 3],
            "object_name": f"object_{object_id}",
            "object_type": ["U", "V", "U", "TF"][object_id % 4],
            "type_desc": "SOME_KIND",
            "field_name": f"field_{column_id}",
            "type_name": self.choice(types),
            "max_length": self.choice([-1, -3, 0, 7, 100]),
            "num_precision": 9,
            "num_scale": 2,
            "is_nullable": self.random() < 0.5,
            "is_identity": self.random() < 0.5,
        }


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write the input tables. An odd seed adds a null registry NIT to exercise null-safe joins."""
    generator = _RecordGenerator(seed)
    registry = [generator.registry_record() for _ in range(90)]
    registry[7]["numeroidentificacion"] = None if seed % 2 else HOT_NIT
    extract_dates = [
        date(2024, 3, 1),
        date(2024, 9, 1),
        date(2025, 3, 1),
        date(2026, 3, 1),
    ]
    extracts = [
        {
            **generator.choice([record, record, generator.registry_record()]),
            "extract_date": day,
        }
        for day in extract_dates
        for record in generator.sample(registry, 40)
    ]
    column_keys = [
        {"object_id": o, "column_id": c} for o in range(8) for c in (1, 2, 5)
    ]
    tables = {
        schemas.REGISTRY: generator.staged(registry),
        schemas.CAPACITY: generator.staged(
            [generator.capacity_record() for _ in range(900)]
        ),
        schemas.EXTRACTS: extracts,
        schemas.RESPONSES: generator.responses(),
        schemas.CSV_LINES: generator.csv_lines(),
        schemas.REJECT_ARCHIVE: [generator.archived_reject() for _ in range(150)],
        schemas.AUDIT_LOG: [generator.log_row() for _ in range(300)],
        schemas.CATALOG_COLUMNS: [
            generator.catalog_column(**key) for key in column_keys[:-2]
        ],
        schemas.CATALOG_KEYS: [
            {**key, "key_kind": generator.choice(["PK", "FK", "INDEX", "pk"])}
            for key in generator.choices(column_keys, k=30)
        ],
        schemas.CATALOG_PROPERTIES: [
            {
                **key,
                "property_name": name,
                "property_value": generator.choice([None, "", name]),
            }
            for key in generator.sample(column_keys, 12)
            for name in ("MS_Description", "Owner")
        ],
    }
    for table, records in tables.items():
        rows = generator.numbered(table, records) if table.key else records
        add_rows(data_dir, table, rows[::2])
        add_rows(data_dir, table, rows[1::2])
