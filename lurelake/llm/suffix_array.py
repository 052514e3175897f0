"""Distributed suffix array construction and repeat detection over multiple sequences.

The input has one row per symbol: a non-negative ``symbol``, its position ``pos``, and the ``start``
and exclusive ``stop`` of its sequence. Positions are consecutive within a sequence and follow
corpus order. Windows are partitioned by sequence, never by symbol, so a very frequent symbol does
not cause data skew.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    shiftright,
)

from lurelake.llm.balance import salted_join
from lurelake.llm.scratch import Save
from lurelake.operators.numbering import with_row_numbers

_FAN_IN_BITS = 8


def suffix_array(symbols_df: DataFrame, save: Save) -> DataFrame:
    """Build the suffix array, with columns ``slot`` (1-based sort order), ``pos`` and ``lcp``.

    ``lcp`` is the length of the longest common prefix (LCP) with the suffix in the previous slot.
    """
    ranked_df = with_row_numbers(
        _rank_by_prefix_doubling(symbols_df, save), ["ranks", "pos"]
    )
    return _with_lcp(ranked_df.withColumnRenamed("row_no", "slot"), symbols_df, save)


def longest_previous_factors(
    suffixes_df: DataFrame, save: Save, block_bits: int = 12
) -> DataFrame:
    """Compute the longest previous factor (LPF) at each position from a suffix array.

    ``copied`` is the length of the longest substring at ``pos`` that also starts at an earlier
    position. Positions without one are omitted.

    The LPF is the depth of the innermost LCP interval that contains an earlier position. Each block
    of slots resolves the intervals it fully contains. For intervals that cross a block boundary,
    only the earliest suffix is forwarded to the next round, which uses larger blocks.
    """
    round_dfs = [save(_scan_blocks(suffixes_df, block_bits))]
    max_slot = round_dfs[0].selectExpr("max(slot)").first()[0] or 0
    while max_slot >> block_bits:
        block_bits += _FAN_IN_BITS
        round_dfs.append(
            save(_scan_blocks(round_dfs[-1].filter("lcp IS NOT NULL"), block_bits))
        )
    factors_df = reduce(DataFrame.union, round_dfs).filter("copied > 0")
    return factors_df.groupBy("pos").agg(F.max("copied").alias("copied"))


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("stop").orderBy("pos")


def _rank_by_prefix_doubling(symbols_df: DataFrame, save: Save) -> DataFrame:
    """Add ``ranks``, where element k orders suffixes by their first 2**k symbols.

    Each round pairs a suffix's latest rank with that of the suffix 2**k positions ahead, then ranks
    the distinct pairs. A sequence is excluded from later rounds once its ranks cover its full
    length. Also adds ``previous``, the preceding symbol.
    """
    max_length = symbols_df.selectExpr("max(stop - start)").first()[0] or 0
    prev_symbol = lag("symbol").over(_sequence_window()).alias("previous")
    active_df = symbols_df.select(
        "pos", "start", "stop", prev_symbol, array("symbol").alias("ranks")
    )
    rank = element_at("ranks", -1)
    prefix_length = 1
    finished_dfs = []
    while prefix_length < max_length:
        next_rank = lead(rank, prefix_length, -1).over(_sequence_window())
        paired_df = save(active_df.withColumn("pair", array(rank, next_rank)))
        finished_dfs.append(
            paired_df.filter(f"stop - start <= {prefix_length}").drop("pair")
        )
        paired_df = paired_df.filter(f"stop - start > {prefix_length}")
        sorted_pairs_df = paired_df.groupBy("pair").count().orderBy("pair")
        pair_ranks_df = save(
            sorted_pairs_df.withColumn("rank", monotonically_increasing_id())
        )
        active_df = salted_join(paired_df, pair_ranks_df, "pair", ["pos"]).selectExpr(
            "pos", "start", "stop", "previous", "array_append(ranks, rank) AS ranks"
        )
        prefix_length *= 2
    return reduce(DataFrame.unionByName, finished_dfs, active_df)


def _with_lcp(ranked_df: DataFrame, symbols_df: DataFrame, save: Save) -> DataFrame:
    """Compute ``lcp``, comparing adjacent suffixes only when their preceding symbols differ.

    Every other common prefix ends at the same offset as that of the previous position. The compared
    (irreducible) prefixes total O(n log n) symbols (Kärkkäinen et al., 2009), and the ranks already
    guarantee that half of each matches.
    """
    prev_df = ranked_df.selectExpr(
        "slot + 1 AS slot", "struct(pos, stop, previous, ranks) AS other"
    )
    equal_ranks_sql = (
        "size(filter(zip_with(ranks, other.ranks, (a, b) -> a = b), same -> same))"
    )
    adjacent_df = save(
        ranked_df.join(prev_df, "slot", "left")
        .withColumn(
            "vouched", expr(f"shiftleft(1L, if(slot = 1, 0, {equal_ranks_sql})) div 2")
        )
        .selectExpr(
            *("slot", "pos", "stop", "vouched", "other.pos AS other_pos"),
            """if(previous = other.previous, NULL,
                  least(2 * vouched, stop - pos, other.stop - other.pos)) AS at_most""",
        )
    )
    mismatches_df = (
        adjacent_df.filter("vouched < at_most")
        .selectExpr(
            "pos", "other_pos", "explode(sequence(vouched, at_most - 1)) AS step"
        )
        .selectExpr("pos", "step", "pos + step AS here", "other_pos + step AS there")
        .join(symbols_df.selectExpr("pos AS here", "symbol"), "here")
        .join(symbols_df.selectExpr("pos AS there", "symbol AS other_symbol"), "there")
        .filter("symbol != other_symbol")
        .groupBy("pos")
        .agg(F.min("step").alias("mismatch"))
    )
    prefix_end = F.max(expr("pos + coalesce(mismatch, at_most)")).over(
        _sequence_window()
    )
    compared_df = adjacent_df.join(mismatches_df, "pos", "left")
    return compared_df.select("slot", "pos", (prefix_end - col("pos")).alias("lcp"))


def _scan_blocks(suffixes_df: DataFrame, block_bits: int) -> DataFrame:
    blocks_df = suffixes_df.select(
        "slot", "pos", "lcp", shiftright("slot", block_bits).alias("block")
    )
    schema = "slot bigint, pos bigint, copied bigint, lcp bigint"
    return blocks_df.groupBy("block").applyInArrow(_scan_block, schema)


def _scan_block(block: pa.Table) -> pa.Table:
    """Compute LPFs within a block. Only suffixes forwarded to the next round have ``lcp`` set."""
    sorted_block = block.sort_by("slot")
    slot, pos, lcp = (sorted_block[name].to_numpy() for name in ("slot", "pos", "lcp"))
    lpf = np.zeros(len(pos), np.int64)
    is_forwarded = np.zeros(len(pos), bool)
    lcp_with_next = np.append(lcp[1:], sys.maxsize)
    for step, adjacent_lcps in ((1, lcp), (-1, lcp_with_next)):
        earliest_at_depth = {}
        scan_results = _previous_smaller_lcps(
            pos[::step].tolist(), adjacent_lcps[::step].tolist()
        )
        for i, (length, has_earlier) in zip(range(len(pos))[::step], scan_results):
            if has_earlier:
                lpf[i] = max(lpf[i], length)
            else:
                earliest_at_depth[length] = i
        is_forwarded[list(earliest_at_depth.values())] = True
    forwarded_idx = np.flatnonzero(is_forwarded)
    forwarded_lcp = np.zeros(len(pos), np.int64)
    forwarded_lcp[forwarded_idx] = np.minimum.reduceat(
        lcp, np.append(0, forwarded_idx[:-1] + 1)
    )
    columns = [slot, pos, lpf, pa.array(forwarded_lcp, mask=~is_forwarded)]
    return pa.table(columns, ["slot", "pos", "copied", "lcp"]).filter(
        is_forwarded | (lpf > 0)
    )


def _previous_smaller_lcps(
    positions: list[int], lcps: list[int]
) -> Iterator[tuple[int, bool]]:
    """Yield each suffix's LCP with the nearest preceding suffix that has a smaller position, and
    whether one exists. If none does, the length is its LCP with all preceding suffixes.
    """
    stack: list[tuple[int, int]] = []
    for position, length in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            length = min(length, stack.pop()[1])
        yield length, bool(stack)
        stack.append((position, length))
