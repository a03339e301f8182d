"""Test the set overlap join against brute force and with an element common to all sets."""

import random
from itertools import combinations

import pytest

from shutterhouse.frames import create_local_df
from shutterhouse.operators.overlap import find_overlapping_sets
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0.0), (3, 0.0), (2, 0.5), (1, 0.8)]
)
def test_overlapping_sets_match_brute_force(spark, min_shared, min_jaccard):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 21)]
    sets = [
        set(rng.choices(range(20), weights, k=rng.randint(1, 25))) for _ in range(150)
    ]
    sets[0] |= {100, 101}
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    overlaps_df = find_overlapping_sets(
        create_local_df(spark, members, "set int, element int"), min_shared, min_jaccard
    )
    set_ids_by_size = sorted(range(len(sets)), key=lambda set_id: len(sets[set_id]))
    expected = [
        (a, b, shared_count)
        for a, b in combinations(set_ids_by_size, 2)
        if (shared_count := len(sets[a] & sets[b])) >= min_shared
        and shared_count / len(sets[a] | sets[b]) >= min_jaccard
    ]
    assert expected and collect_sorted_rows(
        overlaps_df, "set_a", "set_b", "shared"
    ) == sorted(expected)


def test_element_common_to_all_sets_does_not_explode_join(spark):
    """A self-join on element -1 would produce twenty billion pairs."""
    members_df = spark.range(200_000).selectExpr(
        "id AS set", "explode(array(-1, id DIV 2)) AS element"
    )
    assert find_overlapping_sets(members_df, min_shared=2).count() == 100_000
