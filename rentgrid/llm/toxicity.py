"""A toxicity classifier: a factorization machine over hashed terms.

Terms are the words of a text and their first few bytes, so that an insult is known in forms never seen before.  The
terms that tell the classes apart best are kept.  Each has a weight, and a vector whose products with the vectors of
the other terms in the text weigh pairs: an insult beside the mention of a group counts for more, or less, than the
two alone.  All pairs cost no more than one pass over the terms.

Terms are counted with Spark; the machine is then fitted in one task, on a bounded number of texts with a bounded
number of terms each.  Scoring reads every text once and moves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.storage import unpacked, with_rows
from rentgrid.llm.textscan import mix64, scan_words, slices, text_bytes

# Everything in ASCII but letters parts words; other characters belong to them.
BREAKS = bytes(c for c in range(128) if not chr(c).isalpha())
STEM_BYTES = (4, 5, 6, 8)
SAMPLE_DOCUMENTS = 4000  # of each class
TERMS = 1024
LEAST_DOCUMENTS = 4
FACTORS = 8
ROUNDS = 200
_SEEN_BITS = 22


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts and the index of the text that each stands in, repeats included."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    words, (data, _) = scan_words(lowered, spaces=BREAKS), text_bytes(lowered)
    lengths, owners = words.ends - words.starts, words.documents()
    terms, owner = [mix64(words.hashes, 1)], [owners]
    stem, starts = np.zeros(len(lengths), np.uint64), words.starts
    for k in range(max(STEM_BYTES)):
        long = lengths > k
        if not long.all():
            stem, starts, lengths, owners = stem[long], starts[long], lengths[long], owners[long]
        stem = stem | data[starts + k].astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in STEM_BYTES:
            terms.append(mix64(stem, 2 + k))
            owner.append(owners)
    return np.concatenate(terms), np.concatenate(owner)


@dataclass(frozen=True)
class Machine:
    """The known terms in ascending order, their weights and vectors, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def known(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each distinct known term of each text, by text, and the n + 1 offsets between texts."""
        found, owner = hashed_terms(texts)
        low = np.uint64((1 << _SEEN_BITS) - 1)
        seen = np.zeros(1 << _SEEN_BITS, bool)
        seen[self.terms & low] = True
        likely = np.flatnonzero(seen[found & low])
        found, owner = found[likely], owner[likely]
        at = np.searchsorted(self.terms, found)
        at[at == len(self.terms)] = 0
        exact = self.terms[at] == found if len(self.terms) else np.zeros(0, bool)
        pairs = np.unique(owner[exact] * len(self.terms) + at[exact])
        return pairs % max(1, len(self.terms)), np.searchsorted(pairs, np.arange(len(texts) + 1) * len(self.terms))

    def margins(self, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The score of each text before it is squeezed between 0 and 1."""
        sums = _sums(np.column_stack([self.weights, self.vectors, (self.vectors ** 2).sum(axis=1)])[numbers], first)
        return self.bias + sums[:, 0] + ((sums[:, 1:-1] ** 2).sum(axis=1) - sums[:, -1]) / 2


def _sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of rows[first[i]:first[i + 1]]; zeros where there are none."""
    out = np.zeros((len(first) - 1, rows.shape[1]))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(rows, first[full], axis=0)
    return out


def fit_machine(terms: np.ndarray, numbers: np.ndarray, first: np.ndarray, labels: np.ndarray, class_weights: tuple[float, float] = (1.0, 1.0),
                decay: float = 0.002, rounds: int = ROUNDS) -> Machine:
    """Weights and vectors with the least logistic loss on texts given by their term numbers.

    `class_weights` say how much a clean and a toxic text count, if the sample has other shares than the corpus.
    With a single class, or no texts, only the bias differs from 0.
    """
    size = len(terms)
    if not size or len(set(labels.tolist())) < 2:
        bias = 0.0 if not len(labels) else 5.0 if labels[0] else -5.0
        return Machine(terms, np.zeros(size), np.zeros((size, FACTORS)), bias)
    wanted = labels.astype(float)
    share = np.where(wanted > 0, class_weights[1], class_weights[0])
    share /= share.sum()
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    by_term = np.argsort(numbers, kind="stable")
    term_first = np.searchsorted(numbers[by_term], np.arange(size + 1))
    # One row for each term: its weight, then its vector; the last row holds the bias.
    state = np.zeros((size + 1, 1 + FACTORS), np.float32)
    state[:-1, 1:] = np.random.default_rng(0).normal(0, 0.05, (size, FACTORS))
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        machine = Machine(terms, state[:-1, 0], state[:-1, 1:], state[-1, 0])
        slope = (1 / (1 + np.exp(-machine.margins(numbers, first))) - wanted) * share
        together = _sums(machine.vectors[numbers], first)
        pull = np.empty((len(numbers), 1 + FACTORS), np.float32)
        pull[:, 0] = slope[owner]
        pull[:, 1:] = slope[owner, None] * (together[owner] - machine.vectors[numbers])
        gradient = np.vstack([_sums(pull[by_term], term_first), np.zeros((1, 1 + FACTORS))])
        gradient[:-1] += decay * state[:-1] / len(terms) ** 0.5
        gradient[-1, 0] = slope.sum()
        mean += 0.1 * (gradient - mean)
        spread += 0.01 * (gradient ** 2 - spread)
        state -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-7)
    return Machine(terms, state[:-1, 0], state[:-1, 1:], float(state[-1, 0]))


def _surprise(toxic: Column, clean: Column, toxic_all: int, clean_all: int) -> Column:
    """Log-likelihood ratio: how badly one rate for both classes explains a term's counts."""
    whole, found = toxic_all + clean_all, toxic + clean

    def part(seen: Column, total: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (total * share))).otherwise(0.0)

    return (part(toxic, found, toxic_all / whole) + part(clean, found, clean_all / whole)
            + part(toxic_all - toxic, whole - found, toxic_all / whole) + part(clean_all - clean, whole - found, clean_all / whole))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic, clean): in how many texts of each class a term stands, by slices."""
    for part in slices(batches):
        found, owner = hashed_terms(part.column("text"))
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        new = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][:len(found)]
        found, toxic = found[new], part.column("toxic").to_numpy()[owner[new]] > 0
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        hits = np.add.reduceat(toxic.astype(np.int64), starts) if len(starts) else starts
        rows = np.diff(np.r_[starts, len(found)])
        yield pa.RecordBatch.from_arrays([pa.array(found[starts].view(np.int64)), pa.array(hits), pa.array(rows - hits)], ["term", "toxic", "clean"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None, sample: int = SAMPLE_DOCUMENTS) -> Machine:
    """A machine fitted on at most `sample` labelled documents of each class, those with the smallest hashes of their ids.

    `labels` has doc_id and toxic (1 is toxic); `use` is a condition on doc_id that picks the rows to learn from.
    Rows with a null id or label are left out; of several labels of one document the largest counts.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    known = known.where(use) if use is not None else known
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    corpus = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(parts[0].union(parts[1])), "doc_id")  # at most twice the sample
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    terms = np.zeros(0, np.uint64)
    if len(sizes) == 2:
        counts = rows.select("text", "toxic").mapInArrow(_term_counts, "term long, toxic long, clean long")
        counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
        best = counts.orderBy(_surprise(F.col("toxic"), F.col("clean"), sizes[1], sizes[0]).desc(), "term").limit(TERMS)
        terms = np.sort(np.array([r.term for r in best.select("term").collect()], np.int64).view(np.uint64))
    blank = Machine(terms, np.zeros(len(terms)), np.zeros((len(terms), FACTORS)), 0.0)
    weights = tuple(corpus.get(label, 0) / max(1, sizes.get(label, 0)) for label in (0, 1))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, first = blank.known(part.column("text"))
            lists = [found[a:b].astype(np.int16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.array(lists, pa.binary())], ["doc_id", "toxic", "terms"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        lists = [np.frombuffer(x, np.int16) for _, _, x in found]
        first = np.cumsum([0, *map(len, lists)])
        machine = fit_machine(terms, np.concatenate([np.zeros(0, np.int16), *lists]).astype(np.int64), first, np.array([label for _, label, _ in found], int), weights)
        state = np.column_stack([machine.weights, machine.vectors]).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([state.tobytes()], pa.binary()), pa.array([machine.bias], pa.float64())], ["state", "bias"])

    lists = rows.select("doc_id", "toxic", "text").mapInArrow(number, "doc_id long, toxic int, terms binary")
    fitted = lists.repartition(1).mapInArrow(fit, "state binary, bias double").collect()
    if not fitted:
        return blank
    state = np.frombuffer(fitted[0].state).reshape(len(terms), 1 + FACTORS)
    return Machine(terms, state[:, 0], state[:, 1:], fitted[0].bias)


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """docs with `score`, between 0 and 1: the higher, the likelier a text is toxic.

    Only the text counts.  A null or empty text, or one without any known term, gets the score of the bias alone.  An
    empty table gives an empty table.  If docs has a column named score, it is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            margins = model.value.margins(*model.value.known(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(1 / (1 + np.exp(-margins)), pa.float64())], ["row", "score"])

    rows = with_rows(docs).select("row", F.col("row.text").cast("string").alias("text"))
    found = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return unpacked(found, [name for name in docs.columns if name != "score"], {}, ["score"])
