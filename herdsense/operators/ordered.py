"""Order-dependent operations on long per-animal series, skew-safe.

A plain ``Window.partitionBy('subject')`` sends an animal's whole series to one
task; one animal may hold a third of all rows.  These helpers split each
series into ordered blocks (a column that is monotone in the sort order, such
as an hour of time or a hash prefix), work inside ``(subject, block)``
partitions, and stitch block boundaries together through a small per-block
table.  Results equal the single-partition window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_positions(
    df: DataFrame,
    part: Sequence[str],
    block: str,
    order: Sequence[str],
    out: str = "pos",
) -> DataFrame:
    """Add the 1-based position of each row within ``part`` ordered by ``order``.

    ``block`` must be non-decreasing along ``order`` within a partition.  The
    rank is block-local; the offset is the running count of earlier blocks,
    computed on the (small) per-block count table.
    """
    part, order = list(part), list(order)
    local = F.row_number().over(Window.partitionBy(*part, block).orderBy(*_cols(order)))
    ranked = df.withColumn("_local_pos", local)
    counts = df.groupBy(*part, block).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*part).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    return (
        ranked.join(offsets, on=[*part, block], how="inner")
        .withColumn(out, (F.col("_offset") + F.col("_local_pos")).cast("long"))
        .drop("_offset", "_local_pos")
    )


def with_previous(
    df: DataFrame,
    part: Sequence[str],
    block: str,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add the value of ``value`` on the previous row of ``part`` in ``order``.

    Inside a block this is ``lag``; the first row of a block takes the value on
    the last row of the nearest earlier non-empty block.
    """
    part, order = list(part), list(order)
    w = Window.partitionBy(*part, block).orderBy(*_cols(order))
    lagged = df.withColumn(out, F.lag(value).over(w)).withColumn(
        "_first_in_block", F.row_number().over(w) == 1
    )
    last = df.groupBy(*part, block).agg(
        F.max_by(F.col(value), F.struct(*_cols(order))).alias("_last_value")
    )
    carried = last.withColumn(
        "_carry", F.lag("_last_value").over(Window.partitionBy(*part).orderBy(block))
    ).drop("_last_value")
    return (
        lagged.join(carried, on=[*part, block], how="inner")
        .withColumn(out, F.when(F.col("_first_in_block"), F.col("_carry")).otherwise(F.col(out)))
        .drop("_carry", "_first_in_block")
    )


def with_block_halo(
    df: DataFrame,
    block: str,
    copy_to_next: Column,
    halo_flag: str = "_halo",
) -> DataFrame:
    """Duplicate the rows that ``copy_to_next`` selects into the next block.

    The copies carry ``halo_flag = True`` so that a window computed per block
    sees its look-back rows and the copies can be dropped afterwards.
    """
    base = df.withColumn(halo_flag, F.lit(False))
    halo = df.where(copy_to_next).withColumn(block, F.col(block) + 1).withColumn(halo_flag, F.lit(True))
    return base.unionByName(halo)
