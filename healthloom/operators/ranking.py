"""Numbering the rows of a whole table in order, without a task that holds them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from healthloom.runtime import stored

_ROW_BITS = 33  # of monotonically_increasing_id: the partition stands above them, the row within it below


def rows_before(df: DataFrame, order: list, column: str = "before", amount: str | None = None) -> DataFrame:
    """Add how many rows stand before each row in ``order``, or the sum of their ``amount``.

    The rows are dealt to ranges, sorted and stored; the totals of the ranges,
    one row each, give every range its start.  Equal rows are numbered in any
    order among themselves and may lie in several ranges, so no value of a key
    burdens one task.  Pass narrow rows: they are shuffled whole.
    """
    keys = [*order, "_as_given"]
    ranged = stored(df.withColumn("_as_given", F.monotonically_increasing_id())
                    .repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_in_order", F.monotonically_increasing_id()).drop("_as_given"), "ranges")
    ranged = ranged.withColumn("_range", F.shiftright("_in_order", _ROW_BITS))
    totals = ranged.groupBy("_range").agg((F.sum(amount) if amount else F.count("*")).alias("_range_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_range_start"))
    if amount:
        above = Window.partitionBy("_range").orderBy("_in_order").rowsBetween(Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum(amount).over(above), F.lit(0))
    else:
        inside = F.col("_in_order").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ranged.withColumn("_in_range", inside).join(F.broadcast(starts), "_range")
            .withColumn(column, (F.col("_range_start") + F.col("_in_range")).cast("long"))
            .drop("_range", "_in_order", "_in_range", "_range_start"))


def ranked(df: DataFrame, order: list, column: str = "rank", within: tuple[str, ...] = ()) -> DataFrame:
    """Rank rows from 1 in ``order``, over the whole table or within each value of some columns."""
    placed = rows_before(df, [*within, *order], "_before")
    if not within:
        return placed.withColumn(column, F.col("_before") + 1).drop("_before")
    firsts = placed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in within]).agg(F.min("_before").alias("_first"))
    same: Column = reduce(Column.__and__, [placed[c].eqNullSafe(firsts[f"_of_{c}"]) for c in within])
    return (placed.join(firsts, same).withColumn(column, F.col("_before") - F.col("_first") + 1)
            .drop("_before", "_first", *[f"_of_{c}" for c in within]))
