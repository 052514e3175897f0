"""Near-duplicate embedding detection using the epsilon grid order join of Böhm et al. (2001).

Unit vectors with cosine similarity ``c`` are ``sqrt(2 - 2c)`` apart, and projecting them onto
orthonormal axes never increases that distance. Vectors are sorted by their cell in a grid of that
width over the leading principal axes, then split into blocks. Intervals of the sorted sequence are
joined recursively: Spark joins intervals of blocks, then each task joins intervals within a block
pair. Interval pairs are pruned when their bounding boxes are further apart than the cell width.

The join is exact, but pruning depends on the data. If vectors are spread uniformly over many
dimensions, few bounding boxes are far enough apart and most block pairs in a label are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from lurelake.llm.balance import salted_join
from lurelake.llm.batches import Batches, matrix_to_list_array, map_slices
from lurelake.llm.components import connected_components, local_connected_components
from lurelake.llm.scratch import Save, materialize_result, scratch_tables
from lurelake.operators.numbering import with_row_numbers

# PCA uses at most this many leading vector components, to bound the covariance matrix size.
MAX_COMPONENTS = 512

_FAN_OUT_BITS = 8
_LEAF_VECTORS = 256
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    dimensions: int = 8,
    block_size: int = 2048,
) -> DataFrame:
    """Link ``vec_id, embedding, label`` rows with equal labels and cosine >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other directly linked rows),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    A row is never linked if its id or label is null, or its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different lengths are never linked. Identical
    vectors and duplicate rows are linked as usual, and rows with the same id share a component.
    Rows with a null id have a null component and are kept. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    df = vectors.select(col("vec_id").cast("bigint"), "embedding", "label")
    df = df.withColumn("digest", when(_is_valid_vector(), _vector_digest()))
    with scratch_tables(vectors.sparkSession) as save:
        unique_vectors = save(_deduplicate_vectors(df))
        axes = _principal_axes(unique_vectors, dimensions)
        radius = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
        blocks = save(_grid_ordered_blocks(unique_vectors, axes, radius, block_size))
        matches = save(
            _with_block_members(
                find_candidate_block_pairs(blocks, radius, len(axes.T)), blocks
            ).mapInArrow(
                partial(_join_blocks, axes, radius, threshold),
                "place bigint, vec_id bigint, links bigint, linked_id bigint",
            )
        )
        return materialize_result(
            _propagate_links_to_duplicates(df, unique_vectors, matches, save)
        )


def find_candidate_block_pairs(
    blocks: DataFrame, radius: float, dimensions: int
) -> DataFrame:
    """Return block pairs in the same ``space`` whose bounding boxes are within ``radius``.

    Pairs satisfy ``first <= second``. Each iteration subdivides the remaining interval pairs.
    """
    boxes = with_row_numbers(blocks.select("space", "block", "low", "high"), ["block"])
    num_levels = max(1, math.ceil(blocks.count().bit_length() / _FAN_OUT_BITS))
    sq_dist_sql = " + ".join(
        f"pow(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
        for axis in range(dimensions)
    )
    pairs = boxes.selectExpr("space", "0L AS a_within", "0L AS b_within").distinct()
    for level in reversed(range(num_levels)):
        intervals = boxes.groupBy(
            "space", shiftright("row_no", level * _FAN_OUT_BITS).alias("number")
        ).agg(
            F.min("block").alias("block"),
            array(*(F.min(col("low")[axis]) for axis in range(dimensions))).alias(
                "low"
            ),
            array(*(F.max(col("high")[axis]) for axis in range(dimensions))).alias(
                "high"
            ),
        )
        for side in "ab":
            child_intervals = intervals.selectExpr(
                "space",
                f"shiftright(number, {_FAN_OUT_BITS}) AS {side}_within",
                f"struct(number, block, low, high) AS {side}",
            )
            pairs = pairs.join(child_intervals, ["space", f"{side}_within"])
        candidates = pairs.filter(
            expr("a.number <= b.number") & (expr(sq_dist_sql) <= radius**2)
        )
        pairs = candidates.selectExpr(
            "space", "a.number AS a_within", "b.number AS b_within"
        )
    return candidates.selectExpr("a.block AS first", "b.block AS second")


def _is_valid_vector() -> Column:
    return expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )


def _vector_digest() -> Column:
    return array(xxhash64("label", "embedding"), xxhash64("embedding", "label"))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate vectors and count their occurrences. Vectors only match within a ``space``."""
    return (
        df.filter("digest IS NOT NULL")
        .groupBy(
            "digest", "embedding", expr("concat(size(embedding), ':', label) AS space")
        )
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("count"))
        .withColumn("place", monotonically_increasing_id())
    )


def _unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width`` components."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    sizes = embeddings.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes)
    columns = np.arange(width)
    return values.take(starts[:, None] + columns, mode="clip") * (
        columns < sizes[:, None]
    )


def _principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the leading PCA axes of the deduplicated unit vectors as matrix columns."""
    width = min(
        vectors.selectExpr("max(size(embedding))").first()[0] or 1, MAX_COMPONENTS
    )

    def sum_moments(batches: Batches) -> Batches:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.insert(
                _unit_vectors(batch["embedding"], width), 0, 1, axis=1
            )
            sums += augmented.T @ augmented
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "entry bigint, value double"
    )
    flat_idx, totals = partial_sums.groupBy("entry").sum("value").toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.flat[flat_idx.to_numpy()] = totals.to_numpy()
    moments /= max(moments[0, 0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :dimensions].copy()


def _grid_ordered_blocks(
    vectors: DataFrame, axes: np.ndarray, radius: float, block_size: int
) -> DataFrame:
    """Split grid-ordered vectors into blocks with bounding boxes and increasing ``block`` ids."""

    def assign_cells(embeddings: pa.ListArray) -> list[pa.Array]:
        points = _unit_vectors(embeddings, len(axes)) @ axes
        return [matrix_to_list_array(np.floor(points / radius).astype(np.int32))]

    def build_blocks(batches: Batches) -> Batches:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["space"]).run_ends.to_pylist()
            for run_start, run_end in pairwise([0, *run_ends]):
                for start in range(run_start, run_end, block_size):
                    members = batch["member"][start : min(start + block_size, run_end)]
                    points = _unit_vectors(members.field("embedding"), len(axes)) @ axes
                    yield pa.record_batch(
                        {
                            "space": batch["space"][start : start + 1],
                            "low": [points.min(axis=0)],
                            "high": [points.max(axis=0)],
                            "members": pa.ListArray.from_arrays(
                                [0, len(members)], members
                            ),
                        }
                    )

    cell = map_slices(assign_cells, col("embedding"), "cell array<int>")
    sorted_df = (
        vectors.withColumn("cell", cell)
        .orderBy("space", "cell", "place")
        .selectExpr("space", "struct(place, vec_id, count, embedding) AS member")
    )
    member_type = sorted_df.schema["member"].dataType.simpleString()
    schema = f"space string, low array<double>, high array<double>, members array<{member_type}>"
    return sorted_df.mapInArrow(build_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _with_block_members(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect the members of each pair's blocks (a single block for self-pairs).

    Grouping by pair avoids task skew when one block is paired with many others.
    """
    exploded = pairs.selectExpr(
        "*", "explode(array_distinct(array(first, second))) AS block"
    )
    grouped = exploded.join(blocks, "block").groupBy("first", "second")
    return grouped.agg(collect_list("members").alias("pair")).select("pair")


def _candidate_leaf_pairs(
    points: np.ndarray, radius: float, a: range, b: range
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals to leaf size, pruning pairs more than ``radius`` apart."""
    left = slice(a.start, a.stop)
    right = slice(b.start, b.stop)
    gaps = np.maximum(
        points[left].min(axis=0) - points[right].max(axis=0),
        points[right].min(axis=0) - points[left].max(axis=0),
    )
    if a.start >= b.stop or np.linalg.norm(gaps.clip(0)) > radius:
        return
    if max(len(a), len(b)) <= _LEAF_VECTORS:
        yield left, right
    elif len(a) >= len(b):
        yield from _candidate_leaf_pairs(points, radius, a[: len(a) // 2], b)
        yield from _candidate_leaf_pairs(points, radius, a[len(a) // 2 :], b)
    else:
        yield from _candidate_leaf_pairs(points, radius, a, b[: len(b) // 2])
        yield from _candidate_leaf_pairs(points, radius, a, b[len(b) // 2 :])


def _join_blocks(
    axes: np.ndarray, radius: float, threshold: float, batches: Batches
) -> Batches:
    """For each block pair, yield every matched vector's link count and local component root id."""
    for batch in batches:
        for pair in batch["pair"]:
            members = pair.values.flatten()
            ids, counts = (
                members.field(name).to_numpy() for name in ("vec_id", "count")
            )
            embeddings = members.field("embedding")
            normalized = _unit_vectors(embeddings, len(embeddings[0]))
            points = _unit_vectors(embeddings, len(axes)) @ axes
            first_range = range(len(pair[0]))
            second_range = range(len(first_range), len(members)) or first_range
            degrees = np.zeros(len(members), np.int64)
            roots = np.arange(len(members))
            for a, b in _candidate_leaf_pairs(
                points, radius, first_range, second_range
            ):
                is_match = normalized[a] @ normalized[b].T >= threshold
                left, right = np.nonzero(np.triu(is_match, a.start - b.start + 1))
                left, right = left + a.start, right + b.start
                np.add.at(degrees, left, counts[right])
                np.add.at(degrees, right, counts[left])
                roots = local_connected_components(
                    len(members), roots[left], roots[right]
                )[roots]
            columns = dict(
                place=members.field("place"),
                vec_id=ids,
                links=degrees,
                linked_id=ids[roots],
            )
            yield pa.record_batch(columns).filter(degrees > 0)


def _propagate_links_to_duplicates(
    df: DataFrame, unique_vectors: DataFrame, matches: DataFrame, save: Save
) -> DataFrame:
    """Propagate each unique vector's link count and component to all its duplicates."""
    degrees = matches.groupBy("place").agg(F.sum("links").alias("links"))
    totals = unique_vectors.join(degrees, "place", "left").selectExpr(
        "digest",
        "count",
        "vec_id AS first_copy",
        "count - 1 + coalesce(links, 0) AS n_links",
    )
    ids = save(df.select("vec_id", "digest"))
    valid_df = save(
        salted_join(ids.filter("digest IS NOT NULL"), totals, "digest", ["vec_id"])
    )
    edges = matches.select("vec_id", "linked_id").union(
        valid_df.select("vec_id", "first_copy")
    )
    return (
        valid_df.select("vec_id", "n_links")
        .union(ids.filter("digest IS NULL").selectExpr("vec_id", "0L"))
        .join(
            connected_components(edges, save).toDF("vec_id", "root"), "vec_id", "left"
        )
        .selectExpr(
            "vec_id",
            "n_links",
            "coalesce(root, vec_id) AS component_id",
            "root IS NULL AS kept",
        )
    )
