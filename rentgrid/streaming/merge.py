"""Upserting batches of charge-amount rows into a current-state table keyed by id.

Each batch (for example one day of arrivals) is merged by id.  The version of
an id with the latest `created_at` wins, whether it arrives now or is already
in the table; a deletion wins a tie.  Deleted ids stay in the table as marked
rows, which readers skip.  So a batch that is applied again, even after later
ones, changes nothing.

The target is a Parquet table partitioned by a hash bucket of the id.  A merge
rewrites only the buckets the batch touches, with dynamic partition overwrite,
so its cost follows the batch, not the table, whenever the batch is small
against the bucket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.streaming.tables import existing_table

TARGET_COLUMNS = ["id", "recurring_charge_id", "amount", "frequency", "effective_date", "created_at"]
BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One version per id: the latest by created_at, a deletion first among equals."""
    order = Window.partitionBy("id").orderBy(F.col("created_at").desc(), F.col("deleted_at").isNull().asc())
    return rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Merge one batch of raw charge-amount rows into the table at `target`.

    Every bucket the batch touches is rewritten whole.  A table keeps the
    number of buckets it was made with, so later merges must pass the same.
    """
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    columns = [*TARGET_COLUMNS, "deleted_at"]
    arriving = batch.select(*columns, _bucket(buckets).alias("bucket")).persist()
    rows, current = arriving, existing_table(spark, target)
    if current is not None:
        # At most `buckets` values: the list prunes the target scan to the touched buckets.
        touched = [r["bucket"] for r in arriving.select("bucket").distinct().collect()]
        rows = rows.unionByName(current.where(F.col("bucket").isin(touched)).select(*columns, "bucket"))
    latest_versions(rows).write.mode("overwrite").partitionBy("bucket").parquet(target)
    arriving.unpersist()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).where(F.col("deleted_at").isNull()).select(*TARGET_COLUMNS)


def apply_batches(spark: SparkSession, batches: list[DataFrame], target: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge batches in order and return the resulting table."""
    for batch in batches:
        merge_batch(spark, batch, target, buckets)
    return read_target(spark, target)


def apply_in_arrival_batches(spark: SparkSession, rows: DataFrame, target: str, period: str = "day",
                             buckets: int = BUCKETS) -> DataFrame:
    """Merge `rows` into `target` one arrival period (`day`, `month` or `year` of created_at) at a time, in order.

    Only the list of periods is brought to the driver (one value per period);
    each batch is merged by Spark.  Because a batch resolves versions of an id
    by created_at, coarser periods give the same table as finer ones.
    """
    period_of = F.date_trunc(period, F.col("created_at"))
    periods = [r["p"] for r in rows.select(period_of.alias("p")).distinct().orderBy("p").collect()]
    for start, end in zip(periods, [*periods[1:], None]):
        # A plain range of created_at reaches the scan, so each batch reads its own row groups.
        batch = rows.where(F.col("created_at") >= F.lit(start)) if start is not None else rows.where(F.col("created_at").isNull())
        merge_batch(spark, batch.where(F.col("created_at") < F.lit(end)) if start is not None and end is not None else batch, target, buckets)
    return read_target(spark, target)
