import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from lurelake.llm import balance, decontamination, queries
from lurelake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from lurelake.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items, ngram_size):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for start in range(max(len(tokens) - ngram_size, 0) + 1):
                ngram_index[tokens[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(tokens), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("is_too_large_to_broadcast", [False, True])
def test_hits_match_brute_force(spark, monkeypatch, is_too_large_to_broadcast):
    if is_too_large_to_broadcast:
        monkeypatch.setattr(decontamination, "HASHES_PER_SCAN", 15)
        monkeypatch.setattr(balance, "BROADCAST_BYTES", 0)
    rng = random.Random(5)

    def make_text(num_words):
        words = rng.choices(["a", "B", "É", "é", "x1", "🙂"], k=num_words)
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [(i, make_text(rng.randint(2, 9))) for i in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "solo"),
        (None, "no id"),
        items[0],
        (23, items[1][1]),
    ]
    rows = [(i, make_text(rng.randint(1, 80))) for i in range(150)]
    rows += [(200, None), (201, ""), (None, "SOLO"), (1, "No, id"), rows[2]]
    rows += [
        (202, f"{random_text(0, 100_000)} solo"),
        *((300 + i, "solo") for i in range(400)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "hit_words", "item_id"
    )
    result = find_contamination(
        docs, with_conflicting_columns(make_benchmark_df(spark, items)), 4
    ).collect()
    actual = [(row.doc_id, row.n_words, row.hit_words, row.item_ids) for row in result]
    assert sorted_rows(actual) == sorted_rows(brute_force_contamination(rows, items, 4))
    assert_columns_preserved(result)


def test_removes_contaminated_spans_or_documents(spark):
    rows = [(1, "Keep this. One, two THREE! And this."), (2, "one two four"), (3, None)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark = make_benchmark_df(spark, [(1, "one two three")])
    cleaned = remove_contaminated_spans(docs, benchmark)
    assert sorted(row[:2] for row in cleaned.collect()) == [
        (1, "Keep this! And this."),
        *rows[1:],
    ]
    filtered = drop_contaminated(docs, benchmark)
    assert sorted(row[:2] for row in filtered.collect()) == rows[1:]
    assert cleaned.columns == filtered.columns == docs.columns


def test_empty_benchmark_or_corpus(spark):
    (row,) = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect()
    assert row[2:] == (2, [], [])
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir, sample):
    rows = sample("documents", "doc_id", "text")
    items = sample("benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, hit_positions, item_ids in brute_force_contamination(
        rows, items, 10
    ):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    result = queries.decontamination(spark, sample_dir).collect()
    assert sorted_rows(result) == sorted_rows(expected)
