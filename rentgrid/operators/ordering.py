"""Positions and ranks that stay parallel when one group or one value is huge.

`row_number()` over a window partitioned by property puts a whole property in
one task; a property holding a third of all units would then sort alone.  The
helpers here range-partition by (group, order) instead, so a large group is
split across tasks by its sort order, number rows locally, and add the count
of the group's rows that landed in earlier range partitions.  The offsets come
from a table with one row per (range partition, group), whose size is bounded
by the partition count plus the group count, not by the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.expressions import natural_key
from rentgrid.session import checkpoint_location


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _partitioned(df: DataFrame, partitions: int, *order: Column) -> DataFrame:
    """df in range partitions, with the number of each row's partition in `_pid`.

    Range boundaries come from a sample, and a plan that runs twice samples
    twice.  The rows are therefore stored with their partition number before
    anything counts or numbers them.
    """
    checkpoint_location(df.sparkSession)
    return df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def positions_within(df: DataFrame, group: str, order: list[Column], out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Adds `out`: 1-based position of each row within its group in `order` (which must be total)."""
    n = _partitions(df, partitions)
    ranged = _partitioned(df, n, F.col(group), *order)
    local = Window.partitionBy("_pid", group).orderBy(*order)
    ranged = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (ranged.join(offsets, ["_pid", group])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def rank_by_value(df: DataFrame, value: str, out: str = "rank", descending: bool = True,
                  partitions: int | None = None) -> DataFrame:
    """Adds `out` = 1 + number of rows whose `value` is larger (smaller if ascending); ties share a rank.

    Rows are first counted per distinct value, so a value shared by a large
    share of the rows is one row; the distinct values are range-partitioned,
    given running counts within each range partition, and shifted by the
    totals of the earlier partitions (a table with one row per range
    partition).  The ranks are joined back on the value.  The input is
    checkpointed to the session's checkpoint folder first, so the value the
    ranks are computed from and the value they are joined back on are the same
    stored numbers (a floating-point sum re-evaluated could differ in its last
    bit).
    """
    n = _partitions(df, partitions)
    checkpoint_location(df.sparkSession)
    base = df.checkpoint(eager=True)
    order = F.col(value).desc() if descending else F.col(value).asc()
    counts = base.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _partitioned(counts, n, order)
    before = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum("_n").alias("_total"))
    # One row per range partition: the running total over partitions needs no key.
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(prior), F.lit(0)).alias("_offset"))
    ranks = (ranged.join(F.broadcast(offsets), "_pid")
             .select(value, (F.lit(1) + F.col("_before") + F.col("_offset")).cast("long").alias(out)))
    return base.join(ranks, value, "left")


def natural_unit_order(units: DataFrame, partitions: int | None = None) -> DataFrame:
    """Position of each unit within its property when names sort naturally ('Unit 2' before 'Unit 10').

    NULL names go last; names that compare equal are ordered by unit id.
    """
    keyed = units.select("property_id", "unit_id", "unit_name",
                         natural_key(F.col("unit_name")).alias("_key"))
    ordered = positions_within(keyed, "property_id",
                               [F.col("_key").asc_nulls_last(), F.col("unit_id").asc()],
                               partitions=partitions)
    return ordered.select("property_id", "unit_id", "unit_name", "position")
