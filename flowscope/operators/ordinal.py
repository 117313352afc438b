"""Order-dependent primitives that stay distributed.

A global ``row_number()`` or an unpartitioned running sum puts every row into
one task. These helpers split the order column into blocks of bounded size,
work inside each block in parallel, and fix up the result with prefix sums over
the (small) table of block totals. A key that holds a third of all rows is
still split into many blocks, so no task sees more than one block of it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import cut_lineage

# Block tables up to this many rows are broadcast; beyond it they are shuffled.
BROADCAST_ROWS = 2_000_000
# Ranges of fewer rows are not worth a task of their own.
SMALL_BLOCK = 1 << 14


def _maybe_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    return F.broadcast(df) if row_bound <= BROADCAST_ROWS else df


def with_ordinal(
    df: DataFrame,
    order_col: str,
    name: str = "n",
    rows_per_block: int = 1 << 20,
    bounds_from: DataFrame | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, int]:
    """Add ``name``, the 1-based rank of the unique ``order_col``, with no gaps.

    Returns the DataFrame and the number of rows, which is also the largest
    ordinal. Spark samples ``order_col`` and cuts it into ranges of about equal
    numbers of rows, ``rows_per_block`` at most, wherever its values lie. Each
    range is sorted by its own task and written once with the rows' places in
    it; what is left is to add the number of rows in earlier ranges. The rows of
    ``bounds_from`` are counted for that (default ``df``; pass a cheaper
    superset, such as the raw input before an expensive filter).

    ``df`` is computed twice, for the sample and for the ranges. An expensive step
    is better passed as ``parse``: it is applied once, to the sorted ranges, and what
    it leaves of them is numbered. It must take each row on its own.
    """
    spark, parse = df.sparkSession, parse or (lambda rows: rows)
    most = (df if bounds_from is None else bounds_from).count()
    if most == 0:
        return parse(df).withColumn(name, F.lit(None).cast("bigint")), 0
    blocks = max(math.ceil(most / rows_per_block), min(math.ceil(most / SMALL_BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    ranged = parse(df.repartitionByRange(blocks, order_col).sortWithinPartitions(order_col))
    # The upper bits of this id are the range's number, the lower 33 the row's place in it.
    placed = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    block = F.shiftright("_at", 33)
    counts = sorted(placed.groupBy(block.alias("_blk")).count().collect())  # a row for each range
    before, offsets = 0, []
    for blk, count in counts:
        offsets.append((blk, before - (blk << 33) + 1))
        before += count
    if not offsets:
        return parse(df).withColumn(name, F.lit(None).cast("bigint")), 0
    offsets = _maybe_broadcast(spark.createDataFrame(offsets, "_blk bigint, _off bigint"), len(offsets))
    numbered = placed.withColumn("_blk", block).join(offsets, "_blk").withColumn(name, F.col("_at") + F.col("_off"))
    return numbered.select(*ranged.columns, name), before


def number_blocks(
    df: DataFrame,
    block_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    block_bound: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in (``block_cols``, ``order_cols``) order.

    Blocks are contiguous runs of the global order and must be of bounded
    size (an order-value range, or one file split). Each block is numbered by
    its own window; block offsets come from a prefix sum over block counts.
    """
    block_cols, order_cols = list(block_cols), list(order_cols)
    if counts is None:
        counts = df.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = (
        counts.withColumn(
            "_off",
            F.sum("_cnt").over(Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cnt"),
        )
        .select(*block_cols, "_off")
    )
    if block_bound is not None:
        offsets = _maybe_broadcast(offsets, block_bound)
    within = F.row_number().over(Window.partitionBy(*block_cols).orderBy(*order_cols))
    return (
        df.withColumn("_in", within)
        .join(offsets, block_cols)
        .withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint"))
        .drop("_in", "_off")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: dict[str, Column | str],
    block: int = 4096,
    block_bound: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` in ``order_col`` order.

    ``order_col`` must be unique within a key (e.g. a tick after grouping by
    tick). Rows are split by ``order_col div block``: each (key, block) is summed
    by its own window, and the totals of earlier blocks of the same key are added
    from a per-key prefix sum over the block table. ``block_bound`` is an upper
    bound on that table's rows, when known, to decide whether to broadcast it.
    """
    keys = list(keys)
    cols = {out: (F.col(v) if isinstance(v, str) else v) for out, v in values.items()}
    staged = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)).cast("bigint"))
    for out, c in cols.items():
        staged = staged.withColumn(f"_v_{out}", c)
    inner_w = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    for out in cols:
        staged = staged.withColumn(f"_in_{out}", F.sum(f"_v_{out}").over(inner_w))
    totals = staged.groupBy(*keys, "_blk").agg(*[F.sum(f"_v_{out}").alias(f"_bt_{out}") for out in cols])
    outer_w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *keys, "_blk", *[F.coalesce(F.sum(f"_bt_{out}").over(outer_w), F.lit(0)).alias(f"_pb_{out}") for out in cols]
    )
    if block_bound is not None:
        prior = _maybe_broadcast(prior, block_bound)
    joined = staged.join(prior, [*keys, "_blk"])
    for out in cols:
        joined = joined.withColumn(out, F.col(f"_pb_{out}") + F.col(f"_in_{out}"))
    drop = ["_blk"] + [f"{p}_{out}" for out in cols for p in ("_v", "_in", "_pb")]
    return joined.drop(*drop)


def next_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str,
    default: Column | int,
    block: int = 4096,
) -> DataFrame:
    """Add ``name``, the next ``order_col`` value of the same key, else ``default``.

    The blocked form of ``lead``: inside a block the next value comes from a
    window over that block; the last row of a block takes the first value of
    the key's next non-empty block, found in the small per-key block table.
    """
    keys = list(keys)
    default_col = default if isinstance(default, Column) else F.lit(default)
    staged = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)).cast("bigint"))
    inner = F.lead(order_col).over(Window.partitionBy(*keys, "_blk").orderBy(order_col))
    staged = staged.withColumn("_nx", inner)
    firsts = staged.groupBy(*keys, "_blk").agg(F.min(order_col).alias("_first"))
    firsts = firsts.select(
        *keys, "_blk", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_blk")).alias("_nextblk")
    )
    joined = staged.join(firsts, [*keys, "_blk"])
    return joined.withColumn(name, F.coalesce("_nx", "_nextblk", default_col)).drop("_blk", "_nx", "_nextblk")
