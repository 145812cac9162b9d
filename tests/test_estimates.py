"""Test that sketch-based estimates stay within their stated error bounds."""

import math

import pytest

from aforo.plans.quality.profiles import approx_column_cardinality
from aforo.plans.reports.estimates import (
    QUANTILES,
    approx_quantity_quantiles,
    approx_reporting_providers,
)
from tests.support import (
    data_folder,
    expected_rows,
    collect_rows,
    collect_sorted_tuples,
)


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward_dir):
    return data_folder("sf0.1") if request.param == "large" else awkward_dir


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (approx_column_cardinality, "exact_column_cardinality"),
        (approx_reporting_providers, "exact_reporting_providers"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, folder, job, statement):
    exact = [tuple(row.values()) for row in expected_rows(statement, folder)]
    estimates = {row[:3]: row[3] for row in collect_sorted_tuples(job(spark, folder))}
    assert len(estimates) == len(exact)
    for *key, distinct_count in exact:
        assert estimates[tuple(key)] == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = {
        (r["grupo"], r["servicio"]): r["quantities"]
        for r in expected_rows("sorted_quantities", folder)
    }
    estimates = collect_rows(approx_quantity_quantiles(spark, folder))
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row["grupo"], row["servicio"]]
        assert row["registros"] == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]
