"""Standard runs of the corpus operators over a folder of tables, each returning a digest of the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.linededup import drop_repeated_lines
from rentgrid.llm.neardup import near_duplicates
from rentgrid.llm.packing import pack_documents
from rentgrid.llm.passages import drop_repeated_passages
from rentgrid.llm.phrases import benchmark_hits
from rentgrid.llm.quality import fit_quality, score_quality
from rentgrid.llm.secretscan import find_secrets, fit_secrets
from rentgrid.llm.storage import NO_ID, new_folder
from rentgrid.llm.tokenfiles import read_token_files, write_token_files
from rentgrid.llm.topk import top_k
from rentgrid.llm.toxicity import fit_toxicity, score_toxicity
from rentgrid.llm.warc import read_written, write_warc


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), cached_words=1_000_000)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and lists what each document reads back as."""
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to line de-duplication, and a checksum of what stays."""
    docs = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def kept_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses as repeated passages, and a checksum of what stays."""
    docs = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    doc_id, component_id = (F.nullif(name, F.lit(NO_ID)) for name in ("doc", "component"))
    return found.select(doc_id.alias("doc_id"), "n_shingles", component_id.alias("component_id"), "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives and lists the record that each reads back as."""
    path = new_folder(spark, "archives")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page(column: str) -> Column:
        return F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")

    records = read_written(spark, path).where("error is null")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest-scoring vectors for every twentieth vector, against all others."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ids; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = fit_quality(docs, labels, use=~held_out)
    scored = score_quality(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ids; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels, use=~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, a checksum of the pattern matches and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    found = find_secrets(docs, fit_secrets(docs))
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are benchmark passages, and of which items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark)
    return hits.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
