"""Streaming ingest of tenant sales entries and streaming monthly totals.

Entries land as Parquet files and may arrive in any order, more than once.
Each micro-batch drops the ids that the table already holds in the transaction
months the batch touches; copies of an entry share their month, so nothing
else needs to be remembered and no entry is ever too late.  The rows of a batch
go to a partition of their own within each month, so a batch that is replayed
after a failure replaces its own output.

* `start_sales_ingest` keeps the entries, partitioned by transaction month.
* `start_monthly_totals` keeps them too and recomputes the totals per (lease,
  month) of the months a batch touches, overwriting only those.

Both keep their progress in a checkpoint folder, which must be on shared
storage on a cluster, so a stopped job resumes without loss or duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentgrid.sources.schemas import RAW_SCHEMAS
from rentgrid.streaming.tables import existing_table

INGEST_COLUMNS = ["id", "lease_id", "transaction_date", "sales_volume", "created_at"]


def sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Live sales entries from the landing folder as a stream, with their transaction month."""
    reader = spark.readStream.schema(RAW_SCHEMAS["sales_entry"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(landing)
            .where(F.col("deleted_at").isNull())
            .select(*INGEST_COLUMNS, F.trunc("transaction_date", "month").alias("month")))


def touched_months(batch: DataFrame) -> list:
    """The transaction months a batch holds (one value per month, so a short list)."""
    return [r["month"] for r in batch.select("month").distinct().collect()]


def _in_months(months: list) -> F.Column:
    """Rows of the given transaction months; a month is NULL where the date is."""
    known = F.col("month").isin([m for m in months if m is not None])
    return known | F.col("month").isNull() if None in months else known


def _by_month(rows: DataFrame) -> DataFrame:
    """Brings the rows of a month together, so that a batch adds few files to it; large months are split again.

    Every later batch lists these files and reads those of its months.
    """
    return rows.hint("rebalance", F.col("month"))


def _append_new(batch: DataFrame, batch_id: int, table: str) -> list:
    """Write the entries of a micro-batch that `table` does not hold yet; returns the months it touches."""
    spark = batch.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    batch.persist()
    months = touched_months(batch)
    fresh, current = batch.dropDuplicates(["id"]), existing_table(spark, table)
    if current is not None:
        # What an interrupted run of this batch wrote does not count as held.
        held = current.where(_in_months(months) & (F.col("batch") != batch_id)).select("id")
        fresh = fresh.join(held, "id", "left_anti")
    _by_month(fresh.withColumn("batch", F.lit(batch_id))).write.mode("overwrite").partitionBy("month", "batch").parquet(table)
    batch.unpersist()
    return months


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_sales_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from `landing` into the month-partitioned Parquet `table`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _append_new(batch, batch_id, table)

    return _start(sales_stream(spark, landing, files_per_batch), write, checkpoint, available_now)


def read_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested sales table with its columns in order."""
    return spark.read.parquet(table).select(*INGEST_COLUMNS, "month")


TOTALS_COLUMNS = ["lease_id", "month", "sales", "entries"]


def start_monthly_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the streaming (lease, month) totals from `landing`; the entries they sum are kept beside `table`."""
    entries = f"{table}-entries"

    def write(batch: DataFrame, batch_id: int) -> None:
        months = _append_new(batch, batch_id, entries)
        if months:
            held = batch.sparkSession.read.parquet(entries).where(_in_months(months))
            totals = held.groupBy("lease_id", "month").agg(F.sum("sales_volume").alias("sales"), F.count(F.lit(1)).alias("entries"))
            _by_month(totals).write.mode("overwrite").partitionBy("month").parquet(table)

    return _start(sales_stream(spark, landing, files_per_batch), write, checkpoint, available_now)


def read_totals_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*TOTALS_COLUMNS)
