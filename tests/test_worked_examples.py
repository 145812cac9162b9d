"""Test report boundary cases on synthetic records against hand-calculated results."""

from datetime import date, datetime

import pytest

from aforo.plans.history.snapshots import provider_history
from aforo.plans.model.facts import QUANTITY_TEXT
from aforo.plans.networks.links import provider_succession
from aforo.plans.quality.audit_trail import run_history
from aforo.plans.quality.conflicts import repeated_records
from aforo.plans.quality.screening import quantity_outliers, unreadable_values
from aforo.plans.reports.supply import market_concentration
from aforo.plans.reports.trends import monthly_capacity, reporting_gaps
from aforo.schemas import AUDIT_LOG, CAPACITY, EXTRACTS, FACTS, REGISTRY, REJECTS
from tests import golden
from tests.support import add_rows, collect_sorted_tuples

EXTRACT_DATES = FIRST, SECOND, THIRD = (
    date(2024, 6, 1),
    date(2025, 1, 1),
    date(2025, 6, 1),
)


def make_capacity_record(
    site="S", cutoff="2026-01-01", units="1", nit="N", service="beds", place="x"
) -> dict:
    return {
        "c_digo_sede": site,
        "fecha_corte": cutoff,
        QUANTITY_TEXT: units,
        "nit_ips": nit,
        "nom_grupo_capacidad": "g",
        "nom_descripcion_capacidad": service,
        "departamento": place,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_with_records(job, capacity=(), registry=()):
        return collect_sorted_tuples(
            job(spark, golden.staged(tmp_path, registry, capacity))
        )

    return run_with_records


@pytest.fixture
def run_on_snapshots(run, tmp_path):
    """Run a job on three extracts and the current registry, each a list of 'site nit [name]'."""

    def run_with_snapshots(job, *snapshots):
        columns = ["codigohabilitacionsede", "numeroidentificacion", "nombreprestador"]
        *past_snapshots, registry = (
            [dict(zip(columns, s.split())) for s in sites] for sites in snapshots
        )
        dated_snapshots = zip(EXTRACT_DATES, past_snapshots, strict=True)
        extracts = [
            {**site, "extract_date": day}
            for day, sites in dated_snapshots
            for site in sites
        ]
        add_rows(tmp_path, EXTRACTS, extracts)
        return run(job, registry=registry)

    return run_with_snapshots


def test_monthly_capacity_forward_fills_for_at_most_365_days(run):
    records = [
        make_capacity_record("A", "2024-03-31", "5", place="a"),
        make_capacity_record("B", "2024-03-30", "7", place="b"),
        make_capacity_record("C", "2026-01-31", "9", place="c"),
        make_capacity_record("C", "2026-01-31", "-2", place="c"),
        make_capacity_record("C", "2026-02-01", "4", place=None),
        make_capacity_record("C", "2026-03-01", "99", place="c"),
    ]
    monthly_rows = run(monthly_capacity, records)
    by_department = {
        name: [(r[0], *r[3:]) for r in monthly_rows if r[1] == name]
        for name in (*"ABC", None)
    }
    assert (len(by_department["A"]), len(by_department["B"])) == (13, 12)
    assert by_department["A"][::12] == [
        (date(2024, 3, 31), 1, 5, 0),
        (date(2025, 3, 31), 1, 5, 1),
    ]
    assert by_department["C"] == [(date(2026, 1, 31), 1, -2, 0)]
    assert by_department[None] == [(date(2026, 2, 28), 1, 4, 0)]


def test_market_concentration_80_percent_threshold_is_inclusive(run):
    units_by_service = {"EXACT": [8, 1, 1], "SHORT": [79, 21], "TIED": [1] * 5}
    records = [
        make_capacity_record(f"S{n}", units=str(units), nit=f"N{n}", service=service)
        for service, provider_units in units_by_service.items()
        for n, units in enumerate(provider_units)
    ]
    records += [make_capacity_record(site, nit="N", service="SOLE") for site in "AB"]
    records.append(make_capacity_record("C", nit="", service="SOLE"))
    records.append(make_capacity_record("D", units="0", nit="M", service="SOLE"))
    assert [row[3:] for row in run(market_concentration, records)] == [
        ("EXACT", 10, 3, pytest.approx(0.66), 1),
        ("SHORT", 100, 2, pytest.approx(0.6682), 2),
        ("SOLE", 2, 1, 1, 1),
        ("TIED", 5, 5, pytest.approx(0.2), 4),
    ]


def test_gaps_are_detected_from_first_report_to_last_complete_month(run):
    cutoffs = ["2025-09-30", "2025-10-01", "2025-12-31", "2026-03-01", "no date"]
    records = [
        *(make_capacity_record("A", day) for day in cutoffs),
        make_capacity_record("B", "2026-02-28"),
        make_capacity_record(None),
    ]
    assert run(reporting_gaps, records) == [
        ("A", date(2025, 11, 1), date(2025, 11, 1), 1, False),
        ("A", date(2026, 1, 1), date(2026, 2, 1), 2, True),
    ]


def test_outliers_exceed_ten_median_absolute_deviations_from_lower_median(run):
    values = {
        "EVEN": [10, 12, 14, 16, 34, 35],
        "FLAT": [5, 5, 5, 5, 15, -6, "N/D", "N/D"],
    }
    records = [
        make_capacity_record(units=str(n), service=service)
        for service in values
        for n in values[service]
    ]
    expected = [(6, "G", "EVEN", 35, 14, 2), (12, "G", "FLAT", -6, 5, 0)]
    assert run(quantity_outliers, records) == expected


def test_succession_picks_provider_with_most_sites_and_breaks_ties_by_lowest_id(
    run_on_snapshots,
):
    assert run_on_snapshots(
        provider_succession,
        ["s1 A", "s2 A", "s3 A", "s4 X", "s5 X"],
        ["s1 C", "s2 C", "s3 B", "s4 Z", "s5 Y", "s1 ignored"],
        ["s1 D", "s3 B", "s4 Z"],
        ["s1 D", "s3 B", "s4 Z", "s5 B"],
    ) == [
        ("A", FIRST, "C", "D", 2, True),
        ("C", SECOND, "D", "D", 1, True),
        ("X", FIRST, "Y", "Y", 1, False),
        ("Y", SECOND, None, "Y", 0, False),
    ]


def test_provider_history_starts_new_version_after_gap_or_reverted_values(
    run_on_snapshots,
):
    versions = run_on_snapshots(
        provider_history,
        ["s A one", "s B same"],
        ["s A ONE", "s A ignored"],
        ["s A two", "s B same"],
        ["s A one", "s B same"],
    )
    assert [(*row[:3], *row[-2:]) for row in versions] == [
        ("A", 1, "ONE", FIRST, THIRD),
        ("A", 2, "TWO", THIRD, date(2026, 3, 1)),
        ("A", 3, "ONE", date(2026, 3, 1), None),
        ("B", 1, "SAME", FIRST, SECOND),
        ("B", 2, "SAME", THIRD, None),
    ]


def test_run_history_groups_steps_since_previous_end_marker(run, tmp_path):
    end_marker = ("PIPELINE_GLOBAL", 0, 0)
    steps = [
        (CAPACITY.name, 9, 8),
        *[(CAPACITY.name, 5, 5), (FACTS.name, None, 4), (REJECTS.name, 1, 1)],
        *[end_marker, end_marker],
        *[(CAPACITY.name, 5, 5), (FACTS.name, 3, 3), (REJECTS.name, 1, 1), end_marker],
        (FACTS.name, 1, 1),
    ]
    columns = [
        "tabla_destino",
        "registros_leidos",
        "registros_insertados",
        "fecha_ejecucion",
    ]
    timestamped_steps = (
        (*step, datetime(2025, 1, 20 - n)) for n, step in enumerate(steps, 1)
    )
    add_rows(
        tmp_path,
        AUDIT_LOG,
        [dict(zip(columns, step), estado="EXITOSO") for step in timestamped_steps],
    )
    assert run(run_history) == [
        (5, "EXITOSO", datetime(2025, 1, 15), 4, 1, 5, 4, 1, "PASSED"),
        (6, "EXITOSO", datetime(2025, 1, 14), 0, 0, None, None, None, None),
        (10, "EXITOSO", datetime(2025, 1, 10), 3, 0, 5, 3, 1, "WARNING"),
    ]


def test_unparseable_values_are_reported_but_nulls_are_not(run):
    values = [
        ("2025-02-30", "0"),
        (None, None),
        ("2025-02-28", "1,5"),
        ("2025-02-30", ""),
    ]
    assert run(
        unreadable_values,
        [make_capacity_record("S", cutoff, units) for cutoff, units in values],
    ) == [
        ("fecha_corte", "2025-02-30", 2, 1),
        (QUANTITY_TEXT, "", 1, 4),
        (QUANTITY_TEXT, "1,5", 1, 3),
    ]


def test_duplicates_must_match_on_all_source_columns(run):
    later_load = {"fecha_carga": datetime(2026, 2, 2)}
    base_record = {"email": "a"}
    capacity = [
        base_record,
        {"gerente": "a"},
        {**base_record, "fuente": ""},
        {**base_record, **later_load},
    ]
    assert run(repeated_records, capacity, [{"numeroidentificacion": "7"}] * 3) == [
        (CAPACITY.name, 1, 4, 2, None),
        (REGISTRY.name, 1, 3, 3, "7"),
    ]
