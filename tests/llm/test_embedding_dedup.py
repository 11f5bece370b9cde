from collections import Counter

import numpy as np

from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import make_df, rows
from tillroll.llm.embedding_dedup import find_near_duplicate_vectors
from tillroll.llm.nn_descent import Search, build_graph

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
NODES_SCHEMA = "node long, vector array<double>"


def true_links(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def cluster(rng, size, stddev):
    return rng.standard_normal(24) + stddev * rng.standard_normal((size, 24))


def test_neighbour_list_sizes_double_up_to_max():
    assert Search(neighbours=2, max_neighbours=8).list_sizes() == [
        2,
        2,
        4,
        4,
        8,
        8,
        8,
        8,
        8,
    ]


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    angles = np.arange(12) * 0.25
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)])
    pairs = [cluster(rng, 2, 0.2) for _ in range(30)]
    # The last two clusters exceed max_neighbours: one is dense, the other mostly border points.
    clusters = [
        cluster(rng, 20, 0.05),
        cluster(rng, 150, 0.02),
        cluster(rng, 120, 0.17),
    ]
    vectors = np.concatenate([rng.standard_normal((300, 24)), chain, *pairs, *clusters])
    vectors = rng.permutation(
        np.concatenate([vectors, vectors[::9], [vectors[0]] * 200])
    )

    adjacency = true_links(vectors)
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), root, n == root, 1.0) for n, root in components.items()
    ]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings, Search(max_neighbours=32, block_size=48)
    )
    assert sorted(rows(result_df)) == expected


def test_nn_descent_finds_links_missed_by_initial_projections(spark, caplog):
    vectors = np.random.default_rng(2).standard_normal((1000, 4))
    nodes = make_df(spark, NODES_SCHEMA, enumerate(vectors.tolist()))
    settings = {"first_projections": 2, "projections_per_round": 0, "block_size": 40}
    assert build_graph(nodes, Search(**settings, max_rounds=1)).recall < 0.8
    assert "Recall is only" in caplog.text

    graph = build_graph(nodes, Search(**settings))
    actual = set(rows(graph.links, "node other"))
    expected = set(zip(*np.nonzero(true_links(vectors))))
    assert (
        actual <= expected
        and len(actual) >= 0.98 * len(expected)
        and graph.recall >= 0.99
    )


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    isolated += [[1.0, 1.0, 0.0], [-1.0, -1.0]]
    duplicates = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    embeddings = make_df(
        spark, EMBEDDINGS_SCHEMA, [*enumerate(isolated), *duplicates, (None, [5.0])]
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings, ["node", "vector", "kept"])
    )
    expected = [(n, 0, n, True) for n in [*range(len(isolated)), None]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    assert Counter(rows(result_df, "vec_id n_links component_id kept")) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(find_near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, []))) == []
    )
