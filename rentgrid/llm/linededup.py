"""Repeated lines across documents, found with levelled sorted runs of line hashes.

Documents arrive in batches.  The store keeps one entry for each line key: how many documents hold it and the
largest of their ids.  A new batch is anti-joined with the runs: keys not seen before become a run of their
own at level 0, keys that are known already go to a smaller list of returns.  When a level has FANOUT runs
they are compacted into one sorted run of the next level.  Only keys that returned, or that are common within
one batch, can be repeated lines, so the final count touches those alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.storage import cut_lineage, new_folder, order_id, unpacked, with_rows

BATCHES = 4
FANOUT = 3
SALTS = 16
KEY = ["key_a", "key_b"]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 16-byte key of a line, or None where its text is too short to count."""
    plain = line.strip().lower()  # of bytes: only ASCII white space and A-Z
    if len(plain) < min_chars or (len(plain) < 4 * min_chars and len(plain.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(plain, digest_size=16).digest()


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key_a, key_b, doc): each distinct key of each document, from lines of at least `min_chars` characters."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                owners, keys = [], []
                for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist(), strict=True):
                    found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                    owners += [doc] * len(found)
                    keys += found
                halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owners, pa.int64())], [*KEY, "doc"])

    texts = docs.select(order_id().alias("doc"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, "key_a long, key_b long, doc long")


class LineRuns:
    """The levelled store of line keys: key_a, key_b, documents (long) and last (largest doc_id)."""

    def __init__(self, spark: SparkSession, path: str, fanout: int = FANOUT):
        self.spark, self.path, self.fanout = spark, path, fanout
        self.levels: list[list[str]] = []
        self.returns: list[str] = []
        self.written = 0

    def _write(self, rows: DataFrame) -> str:
        self.written += 1
        path = f"{self.path}/run-{self.written}"
        rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])

    def runs(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of (key_a, key_b, doc) rows."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc").alias("last"))
        runs = self.runs()
        if runs:
            batch = cut_lineage(batch)
            known = self._read(runs).select(*KEY)
            self.returns.append(self._write(batch.join(known, KEY, "left_semi")))
            batch = batch.join(known, KEY, "left_anti")
        self._place(self._write(batch), 0)

    def _place(self, path: str, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            # Runs share no key, so the sorted union of a level is its merged run.
            merged = self._write(self._read(self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def repeated(self, min_documents: int) -> DataFrame:
        """Keys held by at least `min_documents` documents, with the largest doc_id of each."""
        counts = self._read(self.runs())
        if self.returns:
            again = self._read(self.returns)
            returned = again.groupBy(*KEY).agg(F.lit(True).alias("returned"))
            first = counts.join(returned, KEY, "left").where(F.col("returned") | (F.col("documents") >= min_documents))
            counts = first.drop("returned").unionByName(again)
        totals = counts.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))
        return totals.where(F.col("documents") >= min_documents)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """docs with repeated lines removed from `text`, and the columns n_lines (before) and n_dropped.

    Lines are compared without white space at their ends and with A-Z as a-z.  Those of at least `min_chars`
    characters that at least `min_documents` documents hold stay only in the document with the largest doc_id.

    Every row counts as a document; rows that share the largest doc_id all keep the line, and rows without a
    doc_id count as larger than any.  A null or empty text is one empty line and comes out as "".  An empty
    table gives an empty table.  Where docs has columns named n_lines or n_dropped, its own are kept.
    """
    spark = docs.sparkSession
    lines = cut_lineage(line_keys(docs, min_chars))
    runs = LineRuns(spark, new_folder(spark, "line-runs"))
    for batch in range(BATCHES):
        runs.add(lines.where(F.pmod(F.xxhash64("doc"), F.lit(BATCHES)) == batch))
    # A line may stand in a large share of all documents, so each key is matched in SALTS parts.
    repeated = runs.repeated(min_documents).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    holders = lines.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
    dropped = holders.join(repeated, [*KEY, "salt"]).where(F.col("doc") < F.col("last"))
    drops = dropped.groupBy("doc").agg(F.collect_set(F.struct(*KEY)).alias("drops")).withColumnRenamed("doc", "holder")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                texts, before, gone = [], [], []
                for text, keys in zip(part.column("text").to_pylist(), part.column("drops").to_pylist(), strict=True):
                    split = (text or b"").split(b"\n")
                    drop = {np.array([k["key_a"], k["key_b"]], "<i8").tobytes() for k in keys or ()}
                    kept = [x for x in split if line_key(x, min_chars) not in drop] if drop else split
                    texts.append(b"\n".join(kept))
                    before.append(len(split))
                    gone.append(len(split) - len(kept))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.binary()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["row", "text", "n_lines", "n_dropped"])

    joined = with_rows(docs).join(drops, F.col("doc") == F.col("holder"), "left")
    rest = F.col("row").dropFields("text") if len(docs.columns) > 1 else F.struct(F.lit(0).alias("none"))
    rows = joined.select(rest.alias("row"), F.col("row.text").cast("binary").alias("text"), "drops")
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(rewrite, f"row {kind}, text binary, n_lines long, n_dropped long")
    return unpacked(found, docs.columns, {"text": F.col("text").cast("string")}, ["n_lines", "n_dropped"])
