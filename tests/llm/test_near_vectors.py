"""Near-duplicate vectors in dense labels against a comparison of all pairs."""

import numpy as np
import pytest

from epiledger.llm import near_vectors


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def alike(rng, rows, size, similarity):
    """Vectors with about the given cosine between any two."""
    return np.sqrt(similarity) * unit(rng.normal(size=size)) + np.sqrt(1 - similarity) * unit(rng.normal(size=(rows, size)))


def compared(spark, vectors, window):
    """What is found, and the links and components by comparing all pairs."""
    table = spark.createDataFrame([(i, v.tolist(), 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = sorted(near_vectors.near_duplicates(table, window=window).collect())
    near = unit(vectors) @ unit(vectors).T >= near_vectors.SIMILARITY
    component = np.arange(len(vectors))
    while True:
        least = np.where(near, component, len(vectors)).min(1)
        if (least == component).all():
            return found, near.sum(1) - 1, component
        component = least


@pytest.mark.parametrize("clusters", [1, 3])
def test_single_links_in_a_dense_label_are_found(spark, clusters):
    rng = np.random.default_rng(clusters)
    vectors = np.concatenate([alike(rng, 2400 // clusters, 128, 0.9) for _ in range(clusters)])
    for i in range(0, 240, 2):
        vectors[i + 1] = unit(vectors[i]) + 0.35 * unit(rng.normal(size=128))
    found, many, component = compared(spark, vectors, 48)
    assert many.sum() >= 240
    assert sum(r.n_links for r in found) >= 0.999 * many.sum()
    assert sum(r.component_id != c for r, c in zip(found, component)) <= 1


def test_vectors_that_hang_on_a_large_group_by_one_link(spark):
    rng = np.random.default_rng(5)
    group = alike(rng, 1500, 96, 0.96)
    # Each of these is near one member of the group and further from the rest.
    hanging = unit(group[:60]) + 0.37 * unit(rng.normal(size=(60, 96)))
    found, many, component = compared(spark, np.concatenate([group, hanging]), 48)
    assert [(r.n_links, r.component_id) for r in found] == list(zip(many.tolist(), component.tolist()))
