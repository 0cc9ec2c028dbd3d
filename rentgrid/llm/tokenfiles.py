"""Token files: ids of a corpus in document order, stored as compressed byte or bit planes.

A file set is a Parquet table of chunks, written without Parquet's own compression, and a small index.  Each
chunk holds whole documents.  Its ids are cut into blocks of a fixed size; every block is transposed, so that
plane p holds byte p (or bit p) of all ids of the block, and each plane is compressed with zstandard on its
own.  High planes are nearly constant and shrink to almost nothing.  Parquet makes the commit atomic and lets
the files live on any storage that Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.storage import order_id
from rentgrid.llm.tokens import ID_TYPE, encoded

CHUNK_IDS = 1 << 20
BLOCK_IDS = 1 << 16
CHUNKS = ("shard int, chunk int, shard_start long, n_ids long, width int, unit string, "
          "doc_ids array<long>, lengths array<long>, planes array<binary>")


def to_planes(ids: np.ndarray, width: int, unit: str) -> list[bytes]:
    """The compressed planes of one block, lowest first."""
    compress = zstandard.ZstdCompressor(level=3).compress
    columns = ids.astype(ID_TYPE, copy=False).view(np.uint8).reshape(-1, 4)[:, :width]
    if unit == "bit":
        columns = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0)
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in columns.T]


def from_planes(planes: list[bytes], n: int, width: int, unit: str) -> np.ndarray:
    """The ids of one block of n ids."""
    expand = zstandard.ZstdDecompressor().decompress
    columns = np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1)
    if unit == "bit":
        columns = np.packbits(np.unpackbits(columns, axis=0, count=n), axis=1, bitorder="little")
    out = np.zeros((n, 4), np.uint8)
    out[:, :width] = columns
    return out.reshape(-1).view(ID_TYPE)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaces: str = "dropped", unit: str = "byte") -> None:
    """Encodes every text of docs and writes the ids below `path`, in ascending doc_id order.

    Each document ends with `end_id`; a null or empty text is that id alone.  Rows without a doc_id come last;
    rows that share one follow each other, ordered by their text.  An empty table gives an empty file set.
    """
    if unit not in ("byte", "bit"):
        raise ValueError(f"unit must be 'byte' or 'bit', not {unit!r}")

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts = [], []

        def flushed() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            width = max(1, (int(ids.max()).bit_length() + 7) // 8)
            planes = [p for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at:at + BLOCK_IDS], width, unit)]
            row = {"shard": shard, "chunk": number, "shard_start": start, "n_ids": len(ids), "width": width, "unit": unit,
                   "doc_ids": doc_ids, "lengths": [len(p) for p in parts], "planes": planes}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        held = 0
        for doc_id, ids in encoded(batches, tokenizer, spaces, end_id):
            doc_ids.append(doc_id)
            parts.append(ids)
            held += len(ids)
            if held >= CHUNK_IDS:
                yield flushed()
                number, start, held, doc_ids, parts = number + 1, start + held, 0, [], []
        if parts:
            yield flushed()

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(order_id()).sortWithinPartitions(order_id(), "text")
    ordered.mapInArrow(chunk, CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")

    # One row for each shard, so this window stays small however long the corpus is.
    chunks = spark.read.parquet(f"{path}/chunks").select("shard", "chunk", "shard_start", "n_ids", F.col("doc_ids")[0].alias("first_doc_id"))
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")
    index = chunks.join(shards.select("shard", before.alias("base")), "shard")
    index.select("shard", "chunk", (F.col("base") + F.col("shard_start")).alias("start"), "n_ids", "first_doc_id").coalesce(1).write.parquet(f"{path}/index")


SCHEMA = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
                    ("unit", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before it) and ids."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                n, width, blocks = row["n_ids"], row["width"], []
                each = width * (8 if row["unit"] == "bit" else 1)
                for number, at in enumerate(range(0, n, BLOCK_IDS)):
                    blocks.append(from_planes(row["planes"][number * each:(number + 1) * each], min(BLOCK_IDS, n - at), width, row["unit"]))
                data = np.concatenate(blocks).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                ids = [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    chunks = spark.read.parquet(f"{path}/chunks").join(spark.read.parquet(f"{path}/index").select("shard", "chunk", "start"), ["shard", "chunk"])
    return chunks.select("n_ids", "width", "unit", "doc_ids", "lengths", "planes", "start").mapInArrow(expand, "doc_id long, start long, ids binary")
