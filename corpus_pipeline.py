"""Prepares a folder of documents for training: filter, clean, de-duplicate, decontaminate and pack.

    python corpus_pipeline.py /data/corpus /data/packed

The folder holds the tables documents, labels and benchmark.  Each stage reads what the one before it kept.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.jobs import tokenizer_file
from rentgrid.llm.linededup import drop_repeated_lines
from rentgrid.llm.neardup import near_duplicates
from rentgrid.llm.packing import pack_documents
from rentgrid.llm.phrases import benchmark_hits
from rentgrid.llm.quality import fit_quality, score_quality
from rentgrid.llm.storage import new_folder, order_id, text_key, unpacked, with_rows


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of docs that chosen (doc, key) names; key tells apart rows that share an id."""
    named = chosen.select(F.col("doc").alias("chosen_doc"), F.col("key").alias("chosen_key")).distinct()
    return docs.join(named, (order_id() == F.col("chosen_doc")) & (text_key() == F.col("chosen_key")), "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a classifier fitted on the labelled ones finds more likely bad than good."""
    weights = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, weights).where("score >= 0.5").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves each line that three or more documents share in one of them only."""
    return _with_length(drop_repeated_lines(docs).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest doc_id."""
    kept = near_duplicates(docs).where("kept").select("doc", "key").distinct()
    rows = with_rows(docs).withColumn("key", text_key("row.text")).join(kept, ["doc", "key"], "left_semi")
    # Rows that repeat as a whole are told apart by their number only.
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc", "key").orderBy("doc"))).where("copy = 1")
    return unpacked(rows, docs.columns, {}, [])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return _chosen(docs, benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit = 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_common_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in `folder`; every stage is stored before the next one reads it."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs


if __name__ == "__main__":
    from rentgrid.session import build_session

    run(build_session(app_name="corpus"), sys.argv[1]).write.parquet(sys.argv[2])
