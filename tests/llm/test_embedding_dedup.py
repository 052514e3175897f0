import math

import numpy as np

from lurelake.llm import queries
from lurelake.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from lurelake.session import create_local_df
from tests.llm.corpus import components, sorted_rows, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_embedding_dedup(rows, threshold):
    def normalize(vec_id, vector, label):
        if None not in (vec_id, vector, label) and None not in vector and any(vector):
            values = np.float32(vector).astype(float)
            return (
                values / np.linalg.norm(values) if np.isfinite(values).all() else None
            )

    valid_rows = [
        (i, row, unit_vec)
        for i, row in enumerate(rows)
        if (unit_vec := normalize(*row)) is not None
    ]
    neighbor_counts, edges = [0] * len(rows), []
    for i, row, unit_vec in valid_rows:
        for j, other_row, other_vec in valid_rows:
            if i != j and row[2] == other_row[2] and len(unit_vec) == len(other_vec):
                if unit_vec @ other_vec >= threshold:
                    neighbor_counts[i] += 1
                    edges.append((row[0], other_row[0]))
    roots = components([row[0] for row in rows], edges)
    return [
        (row[0], n, roots[row[0]], roots[row[0]] == row[0])
        for row, n in zip(rows, neighbor_counts)
    ]


def test_clusters_duplicates_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 6))[rng.integers(0, 12, 400)]
    points += 0.3 * rng.normal(size=points.shape)
    rows = [(i, point.tolist(), i % 2) for i, point in enumerate(points)]
    duplicate = rows[0][1]
    rows += [(1000 + i, duplicate, 0) for i in range(250)]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [None, *duplicate[1:]],
        [math.nan] * 6,
        [math.inf] * 6,
        duplicate[:3],
    ]
    rows += [(2000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (3000, duplicate, None),
        (3001, duplicate, None),
        (None, duplicate, 0),
        rows[5],
        (7, duplicate, 0),
    ]
    vectors = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "kept", "space"
    )
    result = find_near_duplicate_vectors(
        vectors.repartition(3), dimensions=4, block_size=12
    ).collect()
    assert sorted_rows(result) == sorted_rows(brute_force_embedding_dedup(rows, 0.93))


def test_interval_pruning_within_block_preserves_all_edges(spark):
    angles = np.random.default_rng(2).uniform(0, 2 * math.pi, 700)
    rows = [
        (i, [math.cos(angle), math.sin(angle)], 0) for i, angle in enumerate(angles)
    ]
    result = find_near_duplicate_vectors(
        create_local_df(spark, rows, SCHEMA), 0.9999
    ).collect()
    assert sorted_rows(result) == sorted_rows(brute_force_embedding_dedup(rows, 0.9999))


def test_distant_blocks_are_never_paired(spark):
    boxes = [("one", i, [float(i)], [i + 0.8]) for i in range(300)]
    boxes.append(("two", 300, [0.0], [1.0]))
    schema = "space string, block bigint, low array<double>, high array<double>"
    pairs = find_candidate_block_pairs(
        create_local_df(spark, boxes, schema), radius=0.3, dimensions=1
    ).collect()
    expected = [(i, i) for i in range(301)] + [(i, i + 1) for i in range(299)]
    assert sorted_rows(pairs) == sorted_rows(expected)


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).collect() == []
    )


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = brute_force_embedding_dedup(
        sample("embeddings", "vec_id", "embedding", "label"), 0.93
    )
    result = queries.embedding_dedup(spark, sample_dir).collect()
    assert sorted_rows(result) == sorted_rows(expected)
