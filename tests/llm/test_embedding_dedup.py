import math

import numpy as np

from cabinvoice.llm.embedding_dedup import find_embedding_components
from cabinvoice.llm.multi_index import MultiIndex, normalize_vectors
from tests.llm.corpus import min_reachable_nodes, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows


def components(spark, records, **options):
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<double>, label int", records
    )
    return rows(
        find_embedding_components(with_conflicting_columns(embeddings_df), **options)
    )


def test_links_have_no_false_positives_and_high_recall(spark, tight_limits):
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.normal(size=(500, 32)))
    # Skew the data: a third of the vectors belong to a single cluster.
    cluster_ids = np.append(rng.integers(500, size=1200), np.zeros(600, int))
    vectors = normalize_vectors(
        centroids[cluster_ids] + 0.025 * rng.normal(size=(1800, 32))
    )
    labels = (rng.random(1800) < 0.1).astype(int)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1800, dtype=bool)
    )
    expected_components = min_reachable_nodes(
        range(1800), np.argwhere(np.triu(adjacency)).tolist()
    )

    records = zip(range(1800), vectors.tolist(), labels.tolist())
    _, n_links, component_ids, is_kept = np.array(
        sorted(components(spark, records, tile_rows=100))
    ).T
    assert (n_links <= adjacency.sum(axis=1)).all()
    for mask in (cluster_ids == 0, cluster_ids > 0):
        assert n_links[mask].sum() >= 0.97 * adjacency[mask].sum()
    assert all(
        expected_components[vec_id] == expected_components[component_id]
        for vec_id, component_id in enumerate(component_ids)
    )
    assert np.mean(component_ids == list(expected_components.values())) >= 0.98
    assert (is_kept == (component_ids == np.arange(1800))).all()


def test_handles_edge_case_vectors(spark):
    unit_x = [1.0, 0.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, unit_x, None),
        (21, unit_x, None),
        (22, unit_x, 2),
        (23, [1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in records]
    records += [
        (31, unit_x, 1),
        (31, unit_x, 1),
        (30, [1e300, 1e298, 0.0], 1),
        (32, unit_x, 1),
    ]
    records += [(None, unit_x, 1)]
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert_rows_equal(
        components(spark, records), [*singletons, *duplicates, (None, 0, None, True)]
    )


def test_handles_empty_input(spark):
    assert components(spark, []) == []


def test_nearest_cells_are_sorted_by_distance():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(400, 8)))
    index = MultiIndex.fit(vectors, centroids=9, cosine=0.9, recall=0.99)
    cells, offsets = index.nearest_cells(vectors)
    cell_centroids = np.array(
        [[*left, *right] for left in index.codebooks[0] for right in index.codebooks[1]]
    )
    for vector, probed_cells in zip(vectors, np.split(cells, offsets[1:-1])):
        distances = ((cell_centroids - vector) ** 2).sum(axis=1)
        n_within_margin = (distances <= distances.min() + index.margin).sum()
        assert probed_cells.tolist() == np.argsort(distances)[:n_within_margin].tolist()
    assert len(cells) < len(vectors) * len(cell_centroids) / 2
