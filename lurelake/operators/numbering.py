"""Row numbers and surrogate ids, assigned without moving a whole table into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from lurelake.session import materialize

ID_BUCKETS = 65_536

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a leading ``row_no`` column.

    Each task computes a local top-k, so only ``limit`` rows need to be numbered.
    """
    top_rows = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.selectExpr("monotonically_increasing_id() + 1 AS row_no", "*")


def with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a leading ``row_no`` column with each row's position when sorted by ``order_by``.

    After a distributed sort, the row number is the position within the partition plus the sizes of
    all preceding partitions. Partition boundaries are sampled, so a checkpoint keeps them stable.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_place, {_ROW_BITS}) AS int)"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed.selectExpr(
        f"{offset_expr} + (_place & {2**_ROW_BITS - 1}) AS row_no", "* EXCEPT (_place)"
    )


def with_surrogate_ids(
    df: DataFrame, id_col: str, keys: Sequence[str], id_offset: Column | int = 0
) -> DataFrame:
    """Assign unique ids greater than ``id_offset`` to rows unique on ``keys``. Ids may have gaps.

    Rows are hashed into buckets, and ids within a bucket increase by the number of buckets. This
    needs no coordination, avoids the collisions of a plain hash, and is stable across task retries.
    """
    bucket = pmod(xxhash64(*keys), lit(ID_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return df.withColumn(id_col, row_index * ID_BUCKETS + bucket + 1 + id_offset)
