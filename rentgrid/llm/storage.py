"""Folders for intermediate tables on the storage that all executors share, and the keys of documents."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.session import scratch_path

# Documents without an id sort after all others.
NO_ID = (1 << 63) - 1


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


class StoredTable:
    """A table written to a new shared folder, compressed, and removed again when the block ends."""

    def __init__(self, df: DataFrame, name: str):
        self.spark, self.path = df.sparkSession, new_folder(df.sparkSession, name)
        df.write.parquet(self.path)

    def __enter__(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def __exit__(self, *error: object) -> None:
        _delete(self.spark, self.path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept in the shared checkpoint folder."""
    scratch_path(df.sparkSession, "")
    return df.checkpoint()


def release(*finished: DataFrame) -> None:
    """Deletes the files of tables that cut_lineage() returned and that nothing will read again."""
    for df in finished:
        file = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        if file.isDefined():
            _delete(df.sparkSession, file.get())


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    It does so once the driver has collected the plans that wrote them, which a driver with a quiet heap may not do
    for a long time.  Jobs of many short steps would fill the executors' disks meanwhile.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def order_id(column: str = "doc_id") -> Column:
    """A document's id for comparisons; rows without one come last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def text_key(column: str = "text") -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.col(column))


def with_rows(docs: DataFrame) -> DataFrame:
    """Each row of docs as one struct `row` beside its order id `doc`, so that no column name can clash."""
    fields = [docs[f"`{name}`"] for name in docs.columns]
    return docs.select(F.struct(*fields).alias("row"), order_id().alias("doc"))


def unpacked(rows: DataFrame, columns: list[str], replaced: dict[str, Column], added: list[str]) -> DataFrame:
    """The columns of `row` again, some replaced, followed by those of `added` that do not clash with them."""
    own = [replaced.get(name, F.col("row").getField(name)).alias(name) for name in columns]
    return rows.select(*own, *[name for name in added if name not in columns])
