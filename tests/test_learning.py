"""Test prediction coverage, predicted labels and clustering quality for the ML models."""

import random

import numpy as np
import pandas as pd
import pytest

from aforo.plans.learning.classifiers import (
    care_level_model,
    provider_class_model,
)
from aforo.plans.learning.imputation import quantity_imputation
from aforo.plans.learning.segments import segment_sites, site_segments
from aforo.plans.model.dimensions import dim_provider
from aforo.schemas import CAPACITY
from aforo.sinks.scratch import materialize
from aforo.sources.tables import read_table
from tests import golden
from tests.support import expected_rows, create_df, collect_rows, collect_sorted_tuples

ESTIMATE_COLUMNS = {
    care_level_model: "nivel_estimado",
    provider_class_model: "clase_estimada",
    quantity_imputation: "cantidad_estimada",
}


@pytest.mark.parametrize("job", ESTIMATE_COLUMNS)
def test_edge_case_rows_have_non_null_predictions(spark, awkward_dir, job):
    rows = collect_sorted_tuples(job(spark, awkward_dir))
    assert len({row[0] for row in rows}) == len(rows) > 0
    assert None not in [row[-1] for row in rows]


@pytest.mark.parametrize("levels", ["11", "13"])
def test_predicts_only_care_levels_seen_in_training(spark, tmp_path, levels):
    records = [
        {**record, "c_digo_sede": str(site_id), "num_nivel_atencion": level}
        for site_id, (record, level) in enumerate(
            zip(golden.CAPACITY_RECORDS, [*levels, None])
        )
    ]
    predictions_df = care_level_model(spark, golden.staged(tmp_path, capacity=records))
    assert {
        str(level)
        for (level,) in collect_sorted_tuples(predictions_df, "nivel_estimado")
    } <= set(levels)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    capacity = pd.DataFrame(expected_rows("current_capacity", folder)).query(
        "cantidad > 0"
    )
    units = capacity.pivot_table("cantidad", "sede", "grupo", "sum", fill_value=0)
    profiles = units.div(units.sum(axis=1), axis=0)

    actual = (
        pd.DataFrame(collect_rows(site_segments(spark, folder)))
        .set_index("sede")
        .sort_index()
    )
    assert actual.unidades.to_dict() == units.sum(axis=1).to_dict()
    assert set(actual.segmento) <= set(range(6))
    residuals = profiles - profiles.groupby(actual.segmento).transform("mean")
    assert np.allclose(actual.distancia, np.linalg.norm(residuals, axis=1), atol=1e-7)
    assert (actual.distancia**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices("ABCDEFGHILMNOPRSTUV", k=7))


@pytest.mark.parametrize(("groups", "profiles"), [(20, 3), (120, 6)])
def test_segmentation_uses_all_groups_regardless_of_cardinality_or_weight(
    spark, groups, profiles
):
    rows = [
        (f"S{site}", f"G{group}", 1 if group < profiles else 50)
        for site in range(30)
        for group in (site % profiles, *range(profiles, groups))
    ]
    segments_df = segment_sites(
        create_df(spark, "sede string, grupo string, cantidad int", rows), 6
    )
    segments, distances = zip(
        *collect_sorted_tuples(segments_df, "segmento", "distancia")
    )
    assert len(set(segments)) == profiles and max(distances) < 1e-6
