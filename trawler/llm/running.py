"""Running sums within groups of any size, with no group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(rows: DataFrame, group: str, size: str, order: list[str | Column], name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``size`` over the rows of its group that come before it.

    Rows come in an order that a hash of ``order`` fixes, so reruns agree. The
    hash also deals each group over 65,536 cells. Only the cells' sums are
    added up along the group, in two levels, and each cell orders its own rows.
    A null group is a group too.
    """
    kept = rows.columns
    rows = rows.withColumn("_hash", F.xxhash64(*order)).withColumn("_cell", F.col("_hash").bitwiseAND(0xFFFF))
    cells = rows.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_at")).agg(F.sum(size).alias("_sum"))
    cells = cells.withColumn("_coarse", F.shiftright("_at", 8))
    blocks = cells.groupBy(F.col("_group").alias("_of"), F.col("_coarse").alias("_block")).agg(F.sum("_sum").alias("_sum"))
    blocks = blocks.select("_of", "_block", _before("_sum", ["_of"], ["_block"]).alias("_blocks_before"))
    cells = cells.withColumn("_cells_before", _before("_sum", ["_group", "_coarse"], ["_at"]))
    cells = (cells.join(blocks, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_coarse") == F.col("_block")))
             .select("_group", "_at", (F.col("_cells_before") + F.col("_blocks_before")).alias("_base")))
    joined = rows.join(cells, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
    total = F.col("_base") + _before(size, [group, "_cell"], ["_hash", *order])
    return joined.withColumn(name, total).select(*kept, name)


def _before(value: str, by: list[str], order: list[str | Column]) -> Column:
    """The sum of ``value`` over the rows before this one."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))
