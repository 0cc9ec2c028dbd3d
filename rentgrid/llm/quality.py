"""A quality classifier: support vectors over n-gram indicators scaled by naive Bayes log-count ratios.

Features are indicators of hashed byte n-grams and of n-grams over the repetition pattern of words (is a word
the same as one of the words before it?).  Each indicator is scaled by the log ratio of its smoothed counts in
the two classes; a linear hinge-loss model is then fitted by dual coordinate descent.  Fitting takes a bounded
sample of labelled documents and runs in one task; scoring reads every text once and moves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.storage import unpacked, with_rows
from rentgrid.llm.textscan import mix64, scan_words, slices, text_bytes

FEATURE_BITS = 17
NGRAM_BYTES = 4
SAMPLE_DOCUMENTS = 8000


def ngram_indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text."""
    data, breaks = text_bytes(texts)
    words = scan_words(texts)
    grams = np.zeros(len(data), np.uint32)
    for k in range(NGRAM_BYTES):
        grams[:len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)

    repeats = np.zeros(len(words.hashes), np.uint32)
    for back in (1, 2, 3):
        same = np.flatnonzero(words.hashes[back:] == words.hashes[:-back]) + back
        repeats[same] |= 1 << (back - 1)
    patterns = repeats.astype(np.uint64)
    for back in (1, 2, 3):
        patterns[back:] |= repeats[:-back].astype(np.uint64) << np.uint64(3 * back)
    patterns = (mix64(patterns, 31) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)

    last, order = np.zeros(1 << FEATURE_BITS, np.int64), np.arange(0)
    for i in range(len(texts)):
        own = np.concatenate([grams[breaks[i]:max(breaks[i], breaks[i + 1] - NGRAM_BYTES + 1)], patterns[words.first[i] + 3:words.first[i + 1]]])
        if len(own) > len(order):
            order = np.arange(2 * len(own))
        last[own] = order[:len(own)]
        yield own[last[own] == order[:len(own)]]


def fit_weights(documents: list[np.ndarray], labels: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """One weight for each feature, already multiplied by its log-count ratio, and the bias at the end.

    With a single class, or no documents, all weights are 0 and the bias is the sign of that class.
    """
    size = 1 << FEATURE_BITS
    weights = np.zeros(size + 1)
    if len(set(labels.tolist())) < 2:
        weights[-1] = 0.0 if not len(labels) else 1.0 if labels[0] else -1.0
        return weights
    counts = np.ones((2, size))
    for own, label in zip(documents, labels, strict=True):
        counts[int(label), own] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(labels > 0, 1.0, -1.0)
    # Both classes weigh the same, whatever their share.
    caps = np.where(labels > 0, penalty * len(labels) / (2 * (labels > 0).sum()), penalty * len(labels) / (2 * (labels <= 0).sum()))
    scale = np.array([1 / np.sqrt(max(1, len(own))) for own in documents])

    def value_of(i: int) -> np.ndarray:  # computed when needed: kept, the values take twice the room of the documents
        return ratio[documents[i]] * scale[i]

    norms = np.array([v @ v + 1 for v in map(value_of, range(len(documents)))])
    dual, plain, bias = np.zeros(len(documents)), np.zeros(size), 0.0
    draw = np.random.default_rng(0)
    for _ in range(rounds):
        for i in draw.permutation(len(documents)):
            own, value = documents[i], value_of(i)
            slope = signs[i] * (plain[own] @ value + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), caps[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                plain[own] += step * value
                bias += step
                dual[i] = new
    weights[:-1], weights[-1] = plain * ratio, bias
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, use: Column | None = None, sample: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Weights fitted on at most `sample` labelled documents, those with the smallest hashes of their ids.

    `labels` has doc_id and quality (1 is good); `use` is a condition on doc_id that picks the rows to learn
    from.  Rows with a null id or label are left out; of several labels of one document the largest counts.
    """
    chosen = labels.where("doc_id is not null and quality is not null")
    chosen = chosen.where(use) if use is not None else chosen
    chosen = chosen.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [x.astype(np.int32).tobytes() for x in ngram_indicators(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(found, pa.binary())], ["doc_id", "quality", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        weights = fit_weights([np.frombuffer(x, np.int32) for _, _, x in rows], np.array([q for _, q, _ in rows], int))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    # The sample has a fixed bound, so it can be broadcast and its features fit one task.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int").alias("quality"))), "doc_id")
    rows = rows.select("doc_id", "quality", "text").mapInArrow(features, "doc_id long, quality int, features binary")
    return np.frombuffer(rows.repartition(1).mapInArrow(fit, "weights binary").collect()[0].weights)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """docs with `score`, between 0 and 1: the higher, the likelier a text is good.

    Only the text counts.  A null or empty text gets the score of the bias alone.  An empty table gives an
    empty table.  If docs has a column named score, it is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = model.value
        # The text is read out of its row: a column of its own would double what tasks pass to and fro.
        texts = (pa.RecordBatch.from_arrays([batch.column("row"), batch.column("row").field("text").cast(pa.string())], ["row", "text"]) for batch in batches)
        for part in slices(texts):
            margins = [plain[own].sum() / np.sqrt(max(1, len(own))) for own in ngram_indicators(part.column("text"))]
            scores = 1 / (1 + np.exp(-2 * (np.array(margins, float) + plain[-1])))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores)], ["row", "score"])

    rows = with_rows(docs).select("row")
    found = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return unpacked(found, [name for name in docs.columns if name != "score"], {}, ["score"])
