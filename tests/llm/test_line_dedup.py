import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from lurelake.llm import queries
from lurelake.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from lurelake.llm.scratch import scratch_tables
from lurelake.llm.suffix_array import longest_previous_factors, suffix_array
from lurelake.session import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    sorted_rows,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, min_chars, min_count=5):
    """Remove repeated runs by comparing each position with every earlier occurrence of its line."""
    counts = Counter(line for _, text in rows if text for line in text.split("\n"))
    frequent_lines = (line for line, count in counts.items() if count >= min_count)
    boilerplate = {line for line in frequent_lines if any(map(str.isalnum, line))}
    previous_suffixes = defaultdict(list)
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n") if text else [], set()
        for start, line in enumerate(lines):
            runs = (
                commonprefix([lines[start:], suffix])
                for suffix in previous_suffixes[line]
            )
            longest_run = max(runs, key=len, default=[])
            if sum(
                len(line) + 1 for line in longest_run
            ) >= min_chars or boilerplate.intersection(longest_run):
                removed.update(range(start, start + len(longest_run)))
            previous_suffixes[line].append(lines[start:])
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, text and deduplicated_text, sorted(removed)


def test_suffix_array_lcp_and_longest_previous_factors_match_brute_force(spark):
    rng = random.Random(6)
    sequences = [rng.choices([0, 0, 0, 1, 2], k=rng.randint(1, 17)) for _ in range(120)]
    sequences += [[0] * 21, sequences[0], sequences[1][-4:], [1, 2] * 8, [1, 2] * 4]
    rows, suffixes = [], {}
    for sequence_id, sequence in enumerate(sequences):
        start = 100 * sequence_id
        for i, symbol in enumerate(sequence):
            rows.append((start + i, symbol, start, start + len(sequence)))
            suffixes[start + i] = sequence[i:]
    with scratch_tables(spark) as save:
        symbols = create_local_df(
            spark, rows, "pos long, symbol long, start long, stop long"
        )
        suffix_array_df = save(suffix_array(symbols, save))
        suffix_rows = sorted(suffix_array_df.collect())
        lpf_by_pos = dict(
            longest_previous_factors(suffix_array_df, save, block_bits=2).collect()
        )

    ordered_suffixes = [suffixes[row.pos] for row in suffix_rows]
    assert ordered_suffixes == sorted(suffixes.values())
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([[], *ordered_suffixes], ordered_suffixes)
    ]
    assert [row.lcp for row in suffix_rows] == expected_lcp
    for pos, suffix in suffixes.items():
        lengths = (
            len(commonprefix([suffix, other]))
            for i, other in suffixes.items()
            if i < pos
        )
        assert lpf_by_pos.get(pos, 0) == max(lengths, default=0)


@pytest.mark.parametrize("min_count", [5, 10**6])
def test_removed_runs_match_brute_force(spark, min_count):
    rng = random.Random(7)
    lines = ["", "}", "end", "a line that is long enough by itself", "é🙂 short", "}\r"]
    rows = [
        (i, "\n".join(rng.choices([*lines, f"own {i}"], k=i % 9))) for i in range(400)
    ]
    rows += [(-1, None), (500, "\n".join(map(str, range(30_000))) + f"\n{lines[3]}")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "removed_lines", "pos"
    )
    result = remove_repeated_lines(docs, min_chars=12, min_count=min_count).collect()
    actual = [(row.doc_id, row.text, row.removed_lines) for row in result]
    assert sorted_rows(actual) == sorted_rows(
        brute_force_line_dedup(rows, 12, min_count)
    )
    assert_columns_preserved(result)


def test_removes_short_boilerplate_but_keeps_formatting_and_infrequent_repeats(spark):
    rows = [(i, f"a {i}\nAll rights reserved.\nb {i}\n\nc {i}\n}}") for i in range(5)]
    rows += [(i, f"a {i}\nYes.\nb {i}") for i in range(5, 9)]
    result = sorted(remove_repeated_lines(make_documents_df(spark, rows)).collect())
    assert [row.removed_lines for row in result] == [[]] + [[1]] * 4 + [[]] * 4
    assert sorted(deduplicate_lines(make_documents_df(spark, rows)).collect()) == [
        row[:2] for row in result
    ]


def test_handles_null_ids_duplicate_rows_and_emptied_documents(spark):
    rows = [
        (None, "first"),
        (1, "first\nsecond"),
        (1, "first\nsecond"),
        (2, "second\n "),
        (3, ""),
    ]
    result = deduplicate_lines(
        make_documents_df(spark, [*rows, (4, None)]), min_chars=5
    ).collect()
    expected = [(None, "first"), (1, "second"), (1, "second"), (3, ""), (4, None)]
    assert sorted_rows(result) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, "nothing"), (2, "repeats")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert sorted(remove_repeated_lines(make_documents_df(spark, rows)).collect()) == [
        (*row, []) for row in rows
    ]


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = list(brute_force_line_dedup(sample("documents", "doc_id", "text"), 40))
    assert any(removed for *_, removed in expected)
    assert sorted_rows(queries.line_dedup(spark, sample_dir).collect()) == sorted_rows(
        expected
    )
