import random

import numpy as np
import pyarrow as pa

from lurelake.llm import balance
from lurelake.llm.batches import iter_slices
from lurelake.llm.components import connected_components, local_connected_components
from lurelake.llm.hashing import word_hashes
from lurelake.llm.scratch import scratch_tables
from lurelake.session import create_local_df
from lurelake.sources import files
from tests.llm.corpus import components, sorted_rows


def test_connected_components_with_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, node) for node in range(100, 600)),
        (7, 7),
        (900, 100),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    with scratch_tables(spark) as save:
        edges_df = create_local_df(spark, [*edges, (None, 3)], "a bigint, b bigint")
        result = connected_components(edges_df, save).collect()
    assert sorted(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_local_connected_components_match_reference():
    edges = np.random.default_rng(0).integers(0, 300, (2, 200))
    expected = components(range(300), edges.T.tolist())
    assert local_connected_components(300, *edges).tolist() == list(expected.values())


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    joined = balance.salted_join(skewed_df, lookup_df, "key", ["id"], "left")
    assert sorted_rows(joined.collect()) == sorted_rows(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    key_partitions = joined.selectExpr("key", "spark_partition_id() AS task").collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 3


def test_broadcasts_only_small_tables(spark, monkeypatch):
    df = spark.range(100)
    assert balance.broadcast_if_small(df) is not df
    monkeypatch.setattr(balance, "BROADCAST_BYTES", 1000)
    assert balance.broadcast_if_small(df) is df


def test_top_rows_by_weight_respects_limit(spark):
    df = spark.range(40).selectExpr("pow(2, id div 2) AS weight")
    top_rows = balance.top_rows_by_weight(df, "weight", 5).collect()
    assert sorted(row.weight for row in top_rows) == [2**18, 2**18, 2**19, 2**19]
    assert balance.top_rows_by_weight(df, "weight", 40).count() == 40


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as save:
        path = save(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["abc", None, "", "x" * 50, "de", "fgh"])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in iter_slices(texts, 4)]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()
    assert not list(iter_slices(texts[:0]))


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "skipped",
        "Ab ab",
        "",
        "ab\0 É é",
        "x" * 8 + " " + "x" * 9,
        "x" * 16,
        " ",
        "x" * 9,
    ]
    hashes, offsets = word_hashes(pa.array(texts)[1:], b" ")
    words = [word for text in texts[1:] for word in text.encode().lower().split()]
    assert offsets.tolist() == [0, 2, 2, 5, 7, 8, 8, 9]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
