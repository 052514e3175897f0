"""Helpers for building small test corpora. All text is synthetic."""

import random

from lurelake.session import create_local_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "count",
    "words",
    "digest",
    "fields",
    "_salt",
    "root",
    "a.b",
    "c d",
]


def make_documents_df(spark, rows):
    """Create a ``doc_id, text`` DataFrame with multiple partitions."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df, *extra_columns):
    """Add columns whose names may collide with an operator's, each with its name as its value."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
