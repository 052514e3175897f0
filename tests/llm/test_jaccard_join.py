import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lurelake.llm import jaccard_join, queries
from lurelake.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from lurelake.llm.partenum import BANDS, PartEnum
from tests.llm.corpus import (
    assert_columns_preserved,
    components,
    make_documents_df,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)


def brute_force_jaccard_join(rows, width, percent):
    def get_shingles(text):
        words = tuple((text or "").encode().lower().split())
        return {words[i : i + width] for i in range(max(len(words) - width, 0) + 1)} - {
            ()
        }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations([row for row in doc_shingles if row[0] is not None], 2)
    roots = components(
        dict(doc_shingles), [(a, b) for (a, x), (b, y) in pairs if is_similar(x, y)]
    )
    return [(doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in doc_shingles]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words[: len(words) - rng.randint(0, 3)])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(2, 600),
    st.integers(30, 99),
    st.floats(0, 1),
    st.integers(50, 64),
    st.integers(0),
)
def test_sets_at_threshold_share_enough_signatures(
    overlap, percent, split_ratio, bits, seed
):
    scheme = PartEnum(percent)
    hamming_distance = overlap * 100 // percent - overlap
    elements = np.random.default_rng(seed).integers(
        0, 2**bits, overlap + hamming_distance, np.uint64
    )
    split_index = round(split_ratio * hamming_distance)
    a = np.sort(elements[: overlap + split_index])
    b = np.sort(elements[split_index:])
    band = min(len(a), len(b)).bit_length()
    shared_signatures = np.intersect1d(scheme.signatures(a), scheme.signatures(b))
    assert not hamming_distance or (
        shared_signatures % BANDS == band
    ).sum() >= scheme.shared_at_least(band)


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.integers(0, 2**64, size, np.uint64)) for size in range(50, 600)]
    signatures = np.concatenate(
        [PartEnum(85).signatures(elements) for elements in sets]
    )
    assert len(np.unique(signatures)) == len(signatures)


@pytest.mark.parametrize("width, percent, block", [(4, 85, 6), (5, 80, 1024)])
def test_near_duplicates_and_edge_cases_match_brute_force(
    spark, monkeypatch, width, percent, block
):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    rng = random.Random(8)
    base_texts = [
        random_text(size, size) for size in (9, 20, 36, 68, 130, 130, 130, 260)
    ]
    texts = [
        apply_random_edits(rng.choice(base_texts), rng.randint(1, 4), rng)
        for _ in range(350)
    ]
    long_text = random_text(0, 60_000)
    texts += [base_texts[0]] * 220 + [
        long_text,
        apply_random_edits(long_text, 300, rng),
        apply_random_edits(long_text, 9000, rng),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
    ]
    rows = [*enumerate(texts), (None, base_texts[0]), (3, texts[3]), (4, "one two")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_shingles", "signature"
    )
    result = find_similar_documents(docs, width, percent).collect()
    assert sorted_rows(result) == sorted_rows(
        brute_force_jaccard_join(rows, width, percent)
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_isolated_pairs_match_within_and_across_partitions(spark, partitions):
    rng = random.Random(9)
    rows = [
        (i, apply_random_edits(random_text(i // 2, 150), 1, rng)) for i in range(200)
    ]
    result = find_similar_documents(
        make_documents_df(spark, rows).repartition(partitions)
    ).collect()
    assert sorted(row.component_id for row in result) == [i - i % 2 for i in range(200)]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    result = find_similar_documents(
        make_documents_df(spark, rows), width=1, percent=85
    ).collect()
    assert sorted(result) == [(1, 20, 1), (2, 17, 1), (3, 100, 3), (4, 84, 4)]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(1, 100)
    expected = [(1, text), (4, None), (5, None), (6, "other"), (None, text)]
    duplicates = [(1, text), (2, text), (3, text + " more")]
    docs = with_conflicting_columns(make_documents_df(spark, expected + duplicates))
    result = drop_near_duplicates(docs).collect()
    assert sorted_rows(row[:2] for row in result) == sorted_rows(expected)
    assert_columns_preserved(result)


def test_empty_input(spark):
    assert find_similar_documents(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = brute_force_jaccard_join(sample("documents", "doc_id", "text"), 4, 85)
    assert sorted_rows(
        queries.jaccard_join(spark, sample_dir).collect()
    ) == sorted_rows(expected)
