import numpy as np
import pyarrow as pa

from starcellar.llm.embeddings import embedding_groups
from tests.llm.corpora import label_components, table, with_conflicting_columns


def make_vectors(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_just_above_threshold_and_no_edges_below(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        noise - originals * (noise * originals).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9001, 0.8999], [1500, 500])[:, None]
    vectors = np.vstack(
        [originals, cosines * originals + np.sqrt(1 - cosines**2) * orthogonal]
    )
    degrees = np.array(
        [
            row.n_links
            for row in sorted(
                embedding_groups(make_vectors(spark, enumerate(vectors))).collect()
            )
        ]
    )
    exact_degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.95 * exact_degrees.sum()


def test_tiled_cells_count_each_edge_once(spark):
    rng = np.random.default_rng(2)
    cluster = np.ones(6) + 0.3 * rng.normal(size=(120, 6))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:1].repeat(100, axis=0), rng.normal(size=(120, 6))])
    )
    groups_df = embedding_groups(
        make_vectors(spark, enumerate(vectors)),
        probes=4,
        sample_values=96,
        lane_rows=50,
    )
    rows = sorted(groups_df.collect())
    assert [row.n_links for row in rows] == build_adjacency_matrix(vectors).sum(
        axis=1
    ).tolist()
    assert [row.component_id for row in rows] == label_components(
        build_adjacency_matrix(vectors)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *similar_rows,
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    assert embedding_groups(
        with_conflicting_columns(make_vectors(spark, rows))
    ).orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows),
        (30, 0, 30, True),
        (31, 0, 31, True),
    ]
    assert embedding_groups(make_vectors(spark, [])).collect() == []
