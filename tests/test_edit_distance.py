import random
from collections import Counter

import pytest

from aforo.operators.edit_distance import find_similar_pairs
from aforo.plans.quality.tax_ids import fuzzy_provider_match
from tests.support import expected_rows, create_df, collect_sorted_tuples


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "few"), [(2, 1000), (2, 3), (1, 3)])
def test_finds_all_similar_pairs_even_when_blocks_are_subdivided(spark, max_edits, few):
    rng = random.Random(few)

    def generate_rows() -> set[tuple]:
        suffixes = (
            "".join(rng.choices("abñ\N{SUNRISE}", k=rng.randrange(7)))
            for _ in range(150)
        )
        return {
            (rng.choice([None, "x"]), rng.choice(["", "CLINICA "]) + suffix)
            for suffix in suffixes
        }

    probes, targets = generate_rows(), generate_rows()
    expected = {
        (probe_town, probe, target, distance(probe, target))
        for probe_town, probe in probes
        for target_town, target in targets
        if probe_town == target_town and distance(probe, target) <= max_edits
    }
    input_dfs = (
        create_df(spark, "town string, text string", rows) for rows in (probes, targets)
    )
    actual = collect_sorted_tuples(
        find_similar_pairs(*input_dfs, ["town"], max_edits, few)
    )
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fuzzy_match_suggests_nearest_registered_name(spark, request, tables):
    folder = request.getfixturevalue(tables)
    registry = [
        row
        for row in expected_rows("cleaned_registry", folder)
        if None not in (row["numeroidentificacion"], row["nombreprestador"])
    ]
    rejected_counts = Counter(
        (row["clean_nombre_prestador"], row["clean_municipio"])
        for row in expected_rows("rejected_records", folder)
    )

    def find_best_match(name: str, municipality: str) -> tuple:
        candidates = (
            (
                distance(name, row["clean_nombreprestador"]),
                row["stg_reps_id"],
                row["numeroidentificacion"],
            )
            for row in registry
            if row["clean_municipiosededesc"] == municipality
        )
        edits, _, nit = min(candidates, default=(3, 0, None))
        return (nit, edits) if edits <= 2 else (None, None)

    expected = sorted(
        (*key, count, *find_best_match(*key))
        for key, count in rejected_counts.items()
        if all(key)
    )
    assert any(row[3] for row in expected)
    assert collect_sorted_tuples(fuzzy_provider_match(spark, folder)) == expected
