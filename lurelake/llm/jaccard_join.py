"""Exact Jaccard similarity join on word shingles, using PartEnum signatures to find candidates.

Documents with identical shingle sets are deduplicated first. The rest are candidates if they share
a signature. Candidate pairs are never materialized: signatures with the same band and minimum
``doc_id`` have their documents merged into one bucket (the ``circle`` column). Buckets are split
into blocks and compared one bounded tile (a pair of blocks) at a time. Each tile emits only the
edges needed to span its connected components.

A large bucket is first compared with one of its own blocks, which takes linear time and connects
large clusters of near-duplicates. Only the documents left outside its largest component are then
compared with all its blocks, so no edge that affects the components is missed.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lurelake.llm.balance import salted_join, broadcast_if_small
from lurelake.llm.batches import (
    Batches,
    map_batches,
    map_slices,
    release_memory,
    iter_slices,
)
from lurelake.llm.columns import (
    document_key,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from lurelake.llm.components import connected_components, local_connected_components
from lurelake.llm.hashing import chain, word_hashes
from lurelake.llm.partenum import BANDS, PartEnum
from lurelake.llm.scratch import Save, materialize_result, scratch_tables

# Approximate limits on documents and shingles per block. A tile contains two blocks.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 2**20

_WHITESPACE = b" \t\n\v\f\r"
_MATRIX_CELLS = 2**21


def find_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster ``doc_id, text`` rows whose shingle Jaccard similarity is at least ``percent``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle set contains the
    64-bit hashes of all ``width``-word n-grams in the text, or a single shorter shingle if there
    are fewer words. Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id in the connected component. The ``percent`` threshold is inclusive.

    Null, empty and blank texts match nothing. Rows with a null id also match nothing and get a null
    component. Rows with the same id are compared individually but share a component. Empty input
    returns an empty result. ``docs`` is scanned three times, so it should be a materialized table.
    """
    return _find_duplicate_components(docs, width, percent).select(
        "key.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, unchanged, from each cluster found by :func:`find_similar_documents`.

    The row with the smallest id is kept, with ties broken arbitrarily. All rows with a null id
    are kept.
    """
    components = _find_duplicate_components(docs, width, percent).filter(
        "key.doc_id IS NOT NULL"
    )
    key_counts = components.groupBy("key", "component_id").count()
    is_repeated = F.sum("count").over(Window.partitionBy("key.doc_id")) > 1
    duplicate_flags = key_counts.select(
        "key",
        expr("key.doc_id != component_id AS is_copy"),
        is_repeated.alias("is_repeated"),
    )
    duplicate_keys = materialize_result(
        duplicate_flags.filter("is_copy OR is_repeated")
    )
    deduplicated = join_document_results(
        docs, broadcast_if_small(duplicate_keys), "left_anti"
    ).select("row")
    if not (tied_keys := duplicate_keys.filter("NOT is_copy")).isEmpty():
        tied_rows = join_document_results(
            docs, broadcast_if_small(tied_keys), "left_semi"
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key.doc_id").agg(min_by("row", "key")).drop("doc_id")
        )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words, offsets = word_hashes(texts, _WHITESPACE)
    shingles = _hash_shingles(words, width)
    return [
        (
            np.unique_counts(shingles[start : end - width + 1]).values
            if end - start >= width
            else _hash_shingles(words[start:end], max(end - start, 1))
        )
        for start, end in pairwise(offsets.tolist())
    ]


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(len(words) - width + 1, 0)
    return reduce(
        chain, (words[offset : offset + num_shingles] for offset in range(width))
    )


def _find_duplicate_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent between 1 and 100.")
    texts = docs.select(
        document_key().alias("key"),
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
    )
    summary = map_slices(
        partial(_summarize_shingle_sets, width),
        col("text"),
        "n_shingles long, digest binary",
    )
    with scratch_tables(docs.sparkSession) as save:
        summaries = save(with_struct_fields(texts, summary).drop("text"))
        eligible_docs = summaries.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = save(_min_doc_id_and_count_by(eligible_docs, "digest"))
        exact_duplicates = salted_join(
            eligible_docs, representatives.filter("count > 1"), "digest", ["doc_id"]
        )
        buckets = save(
            _candidate_buckets(texts, representatives, width, PartEnum(percent), save)
        )
        doc_shingles = save(
            _shingle_sets_for_ids(
                texts, save(buckets.select("doc_id").distinct()), width
            )
        )

        edges = _find_similarity_edges(
            _tiles_with_first_block(buckets), doc_shingles, percent
        )
        roots = connected_components(
            edges.union(exact_duplicates.select("doc_id", "first")), save
        )
        large_buckets = buckets.filter(_block_count(col("count")) > 2)
        if not large_buckets.isEmpty():
            edges = _find_similarity_edges(
                _remaining_tiles(large_buckets, roots, save), doc_shingles, percent
            )
            roots = connected_components(edges.union(roots), save)
        return materialize_result(
            summaries.join(roots.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
                "key", "n_shingles", "coalesce(root, doc_id) AS component_id"
            )
        )


def _summarize_shingle_sets(
    width: int, texts: pa.Array
) -> tuple[list[int], list[bytes]]:
    sets = shingle_sets(texts, width)
    return list(map(len, sets)), [
        hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
    ]


def _min_doc_id_and_count_by(rows: DataFrame, value: str) -> DataFrame:
    return rows.groupBy(value).agg(
        F.min("doc_id").alias("first"), count("*").alias("count")
    )


def _sign(width: int, scheme: PartEnum, batches: Batches) -> Batches:
    """Yield text signatures, setting ``is_twin`` after the first two occurrences in a slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            doc_signatures = [
                scheme.signatures(shingles)
                for shingles in shingle_sets(batch["text"][row_slice], width)
            ]
            signatures = np.concatenate(doc_signatures)
            ids = np.repeat(
                batch["doc_id"][row_slice].to_numpy(), list(map(len, doc_signatures))
            )
            sort_order = np.argsort(signatures, kind="stable")
            is_known_shared = np.zeros(len(signatures), bool)
            is_known_shared[sort_order[2:]] = (
                signatures[sort_order[2:]] == signatures[sort_order[:-2]]
            )
            yield pa.record_batch(
                {"signature": signatures, "doc_id": ids, "is_twin": is_known_shared}
            )


def _shared_signatures(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return ``signature, doc_id`` for signatures shared by multiple documents, in one shuffle.

    Rows flagged ``is_twin`` are already known to be shared, so they are salted by ``doc_id`` to
    avoid skew. However hot a signature is, its unsalted partition gets only two rows per slice.
    """
    texts_with_id = texts.filter("doc_id IS NOT NULL").select("doc_id", "text")
    schema = "signature bigint, doc_id bigint, is_twin boolean"
    signatures = map_batches(
        partial(_sign, width, scheme), texts_with_id, schema
    ).selectExpr(
        "signature",
        "if(is_twin, doc_id, NULL) AS twin",
        "if(is_twin, NULL, doc_id) AS other",
    )
    doc_count = count("*").over(Window.partitionBy("signature", "twin"))
    shared = signatures.withColumn("holders", doc_count).filter(
        "twin IS NOT NULL OR holders > 1"
    )
    return shared.selectExpr("signature", "coalesce(twin, other) AS doc_id")


def _candidate_buckets(
    texts: DataFrame,
    representatives: DataFrame,
    width: int,
    scheme: PartEnum,
    save: Save,
) -> DataFrame:
    """Return candidates as bucket key ``circle`` (band, min id), its ``count`` and ``doc_id``."""
    min_shared = lit([scheme.shared_at_least(band) for band in range(BANDS)])[
        col("band")
    ]
    doc_signatures = save(
        _shared_signatures(texts, width, scheme)
        .groupBy("doc_id", pmod("signature", lit(BANDS)).cast("int").alias("band"))
        .agg(collect_set("signature").alias("signatures"))
        .filter(size("signatures") >= min_shared)
        .join(representatives.selectExpr("first AS doc_id").distinct(), "doc_id")
        .select("doc_id", "band", explode("signatures").alias("signature"))
    )
    signature_stats = save(
        _min_doc_id_and_count_by(doc_signatures, "signature").filter("count > 1")
    )
    members = save(
        salted_join(doc_signatures, signature_stats, "signature", ["doc_id"])
        .selectExpr("struct(band, first) AS circle", "doc_id")
        .distinct()
    )
    return salted_join(members, members.groupBy("circle").count(), "circle", ["doc_id"])


def _shingle_sets_for_ids(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, shingles`` for the distinct texts whose id is in ``ids``."""
    matched_texts = texts.select("doc_id", "text").join(
        broadcast_if_small(ids), "doc_id", "left_semi"
    )
    shingles = map_slices(
        lambda text_slice: [
            [hashes.tobytes() for hashes in shingle_sets(text_slice, width)]
        ],
        col("text"),
        "shingles binary",
    )
    return with_struct_fields(matched_texts.distinct(), shingles).drop("text")


def _block_count(num_docs: Column) -> Column:
    """Return the number of blocks needed for ``num_docs`` documents in the bucket's size band."""
    capacity = expr(f"shiftright({BLOCK_SHINGLES}L, circle.band)")
    return ceil(num_docs / greatest(least(capacity, lit(BLOCK_DOCUMENTS)), lit(1)))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("circle", "doc_id"), num_blocks)


def _tiles_with_first_block(buckets: DataFrame) -> DataFrame:
    """Pair block 0 with every other block. This is exhaustive for buckets of up to two blocks."""
    num_blocks = _block_count(col("count"))
    block = _assign_block(num_blocks)
    other_blocks = sequence(lit(1), greatest(num_blocks - 1, lit(1)))
    tiles = when(block == 0, other_blocks).otherwise(array(block))
    return buckets.select("circle", "doc_id", tiles.alias("tiles"))


def _remaining_tiles(buckets: DataFrame, roots: DataFrame, save: Save) -> DataFrame:
    """Pair each block of documents outside a bucket's largest component with every other block."""
    members = save(
        buckets.join(roots.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
            "circle", "doc_id", "coalesce(root, doc_id) AS component"
        )
    )
    component_sizes = members.groupBy("circle", "component").agg(
        count("*").alias("size")
    )
    block_layout = component_sizes.groupBy("circle").agg(
        F.sum("size").alias("count"),
        expr("max(struct(size, component)).component AS largest"),
        _block_count(F.max("size")).alias("inner_blocks"),
        _block_count(F.sum("size") - F.max("size")).alias("outer_blocks"),
    )
    num_inner = col("inner_blocks")
    num_outer = col("outer_blocks")
    in_largest = col("component") == col("largest")
    block = when(in_largest, num_outer + _assign_block(num_inner)).otherwise(
        _assign_block(num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    tiles = transform(
        array_remove(paired_blocks, block),
        lambda other: sort_array(array(other, block)),
    )
    members_with_layout = salted_join(
        members, block_layout.filter(num_outer > 0), "circle", ["doc_id"]
    )
    return members_with_layout.select("circle", "doc_id", tiles.alias("tiles"))


def _find_similarity_edges(
    tile_assignments: DataFrame, doc_shingles: DataFrame, percent: int
) -> DataFrame:
    """Replicate each shingle set to its ``tiles`` and compare the sets within each tile."""
    return (
        tile_assignments.join(doc_shingles, "doc_id")
        .withColumn("tile", explode("tiles"))
        .groupBy("circle", "tile")
        .agg(collect_list(struct("doc_id", "shingles")).alias("members"))
        .select("members")
        .mapInArrow(partial(_compare_tiles, percent), "doc_id bigint, linked_id bigint")
    )


def _compare_tiles(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in batch["members"]:
            members = tile.values.sort(by="doc_id")
            ids = members.field("doc_id").to_numpy()
            sets = [
                np.frombuffer(buffer, np.uint64)
                for buffer in members.field("shingles").to_pylist()
            ]
            root_ids = ids[
                local_connected_components(len(ids), *_similar_pairs(sets, percent))
            ]
            edges.append(np.stack([ids, root_ids])[:, ids != root_ids])
        release_memory()
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1)), ["doc_id", "linked_id"]
        )


def _similar_pairs(
    sets: list[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of the sets in one tile that meet the similarity threshold.

    Sets with too many unshared elements cannot match and are pruned. Intersection sizes for the
    rest come from multiplying their incidence matrix over the shared elements by its transpose.
    """
    sizes = np.array(list(map(len, sets)))
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    sort_order = np.argsort(elements)
    set_ids = set_ids[sort_order]
    counts = np.unique_counts(elements).counts
    set_ids = set_ids[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)

    is_candidate = 100 * np.bincount(set_ids, minlength=len(sets)) >= percent * sizes
    candidates = np.flatnonzero(is_candidate)
    columns = columns[is_candidate[set_ids]]
    rows = candidates.searchsorted(set_ids[is_candidate[set_ids]])
    overlap = np.zeros((len(candidates), len(candidates)))
    chunk_size = max(_MATRIX_CELLS // max(len(candidates), 1), 1)
    for start in range(0, len(counts), chunk_size):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(candidates), min(chunk_size, len(counts) - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlap += incidence @ incidence.T
    # Test 100 * intersection >= percent * union, where union = |A| + |B| - intersection.
    overlap *= 100 + percent
    overlap -= percent * sizes[candidates]
    left, right = np.nonzero(np.triu(overlap >= percent * sizes[candidates, None], 1))
    return candidates[left], candidates[right]
