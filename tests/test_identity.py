"""Tests for identity resolution, which groups asset ids linked by shared names."""

from itertools import pairwise
from random import Random

from tests.builders import silver
from tests.compare import collect_sorted_tuples
from tickloom.operators.identity import (
    find_connected_components,
    resolve_identity_groups,
)
from tickloom.sources.tables import create_local_dataframe


def test_only_shared_names_link_ids(spark):
    id_name_pairs = [
        ("c", "X"),
        ("b", "X"),
        ("b", "Y"),
        ("a", "Y"),
        ("X", "a"),
        ("d", ""),
        ("a", ""),
        ("", "X"),
        ("e", None),
    ]
    groups = resolve_identity_groups(
        silver(
            spark, *[(asset_id, None, None, name) for asset_id, name in id_name_pairs]
        )
    )
    assert collect_sorted_tuples(groups) == [
        ("X", "X", 1, 1),
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
    ]


def test_connected_components_of_long_chains_stars_and_random_graphs(spark):
    rng = Random(11)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(1_000, 1_300), 300))]
    edges += [(2_999, leaf) for leaf in range(2_000, 2_200)]
    edges += [
        (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300)) for _ in range(200)
    ]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_tuples(
            find_connected_components(
                create_local_dataframe(spark, edges, "one long, other long")
            )
        )
        == expected
    )
