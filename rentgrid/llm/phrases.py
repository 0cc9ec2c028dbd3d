"""Benchmark passages in training documents, found with a positional inverted index.

The index holds postings of terms: the document, the position and the terms around it.  Corpus counts tell
which term of each phrase is the rarest, and only those terms need postings.  The lists of a phrase are
adjusted by the offset of their term, so that equal start positions mean the same place in a document; they
are intersected from the rarest term on, and what is left is compared with the whole phrase.

Everything here is built from Spark's own functions.  The terms of the benchmark are looked up in blocks of a
fixed size, so what is broadcast stays bounded for benchmarks of any size.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.storage import cut_lineage, new_folder, order_id, text_key

PHRASE_WORDS = 10
BLOCK_TERMS = 100_000
# All ASCII characters but digits and lower-case letters end a word.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z as a-z; null has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def store_terms(docs: DataFrame, path: str) -> DataFrame:
    """(doc, key, n_words, words): the terms of every document in order, stored once for all later passes."""
    rows = docs.select(order_id().alias("doc"), text_key().alias("key"), words_of(F.col("text")).alias("words"))
    # One text with spaces reads back with far less memory than an array of texts.
    rows.select("doc", "key", F.size("words").cast("long").alias("n_words"), F.array_join("words", " ").alias("words")).write.parquet(path)
    return docs.sparkSession.read.parquet(path).withColumn("words", F.split("words", " "))


def benchmark_phrases(benchmark: DataFrame, size: int) -> DataFrame:
    """(phrase, item_id): each run of `size` words of an item, or the whole of a shorter one."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1)))
    return items.select("item_id", "words", starts.alias("start")).select(F.slice("words", F.col("start"), size).alias("phrase"), "item_id").distinct()


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """The distinct terms in broadcasts of about BLOCK_TERMS rows."""
    blocks = -(-terms.count() // BLOCK_TERMS)
    return [F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == i)) for i in range(blocks)]


def term_counts(stored: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, times): how often each of the terms stands in the corpus; terms that do not are left out."""
    words = stored.select(F.explode("words").alias("term"))
    parts = [words.join(block, "term").groupBy("term").agg(F.count("*").alias("times")) for block in _blocks(terms)]
    return reduce(DataFrame.union, parts) if parts else terms.withColumn("times", F.lit(0).cast("long"))


def postings(stored: DataFrame, terms: DataFrame, around: int) -> DataFrame:
    """(term, doc, key, position, before, context): each place of the terms, with up to `around` terms on either side.

    `position` counts from 0; `before` is the number of terms in `context` that precede the term itself.
    """
    words = stored.select("doc", "key", "words", F.posexplode("words").alias("position", "term"))
    before = F.least("position", F.lit(around))
    context = F.slice("words", F.col("position") - before + 1, before + 1 + around)
    parts = [words.join(block, "term").select("term", "doc", "key", "position", before.alias("before"), context.alias("context")) for block in _blocks(terms)]
    empty = words.where(F.lit(False)).select("term", "doc", "key", "position", before.alias("before"), context.alias("context"))
    return reduce(DataFrame.union, parts) if parts else empty


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, doc, key, start): every exact occurrence; phrases: phrase, term and offset of its rarest term."""
    found = index.join(phrases, "term").where(F.col("position") >= F.col("offset"))
    same = F.slice("context", F.greatest(F.lit(1), F.col("before") - F.col("offset") + 1), F.size("phrase")) == F.col("phrase")
    return found.where(same).select("phrase", "doc", "key", (F.col("position") - F.col("offset")).alias("start"))


def proximity_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, doc, key, position): places where all terms of a phrase stand near its rarest one, in any order."""
    near = F.size(F.array_except("phrase", "context")) == 0
    return index.join(phrases, "term").where(near).select("phrase", "doc", "key", "position")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """(doc, key, n_words, n_hit, items) for every document.

    `n_hit` counts the words inside any run of `size` consecutive words of a benchmark item, or inside the
    whole of an item that is shorter; `items` has the ids of those items as sorted texts.

    A null text has no words, and an item without words matches nothing.  Items without an id mark words but
    are not listed.  Rows that share a doc_id are told apart by `key`, a hash of their text; `doc` is the
    largest long where doc_id is null.  An empty table, or an empty benchmark, gives no hits.
    """
    spark = docs.sparkSession
    stored = store_terms(docs, new_folder(spark, "terms"))
    owners = cut_lineage(benchmark_phrases(benchmark, size))
    phrases = owners.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("offset", "term"))
    counts = cut_lineage(term_counts(stored, phrases.select("term").distinct()))

    # A phrase with a term that the corpus lacks occurs nowhere.
    ranked = phrases.join(counts, "term", "left").groupBy("phrase").agg(F.min(F.coalesce("times", F.lit(0))).alias("least"), F.min_by(F.struct("term", "offset"), F.struct(F.coalesce("times", F.lit(0)), "offset")).alias("rarest"))
    ranked = cut_lineage(ranked.where("least > 0").select("phrase", "rarest.term", "rarest.offset"))
    matches = phrase_matches(postings(stored, ranked.select("term").distinct(), size - 1), ranked)
    matches = cut_lineage(matches.select("phrase", "doc", "key", "start", (F.col("start") + F.size("phrase")).alias("end")))

    spans = matches.groupBy("doc", "key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    begin = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    merged = F.aggregate("spans", begin, lambda a, s: F.struct((a["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("hit"), F.greatest(a["reach"], s["end"]).alias("reach")))
    named = matches.select("phrase", "doc", "key").distinct().join(owners, "phrase").groupBy("doc", "key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = spans.select("doc", "key", merged["hit"].cast("long").alias("n_hit")).join(named, ["doc", "key"])
    rows = stored.select("doc", "key", "n_words").join(found, ["doc", "key"], "left")
    return rows.select("doc", "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
