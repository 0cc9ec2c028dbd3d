"""Groups the spelling variants of words with a trie over letter counts.

An edit of one letter takes at most one letter away and adds at most one.  So words are arranged in a trie by how
often each group of letters occurs in them, one group after the other, and a search for a word's neighbours walks
down it with a budget of one surplus and one deficit.  What few words it reaches are then compared letter by letter.

The upper levels of the trie are Spark keys: a word is stored in its own branch and looked up in every branch that the
budget reaches.  Large branches are cut into blocks of words against words, so no task holds more than a block, and
only a summary of each word's neighbours leaves it, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.storage import cut_lineage
from rentgrid.llm.textscan import scan_words, slices, text_bytes

# Frequent letters first, each a group of its own, as they part the words best; all others share the last groups.
LETTERS = "eanitrosulcd"
GROUPS = len(LETTERS) + 4
BRANCH_LEVELS = 3
BLOCK_WORDS = 20_000
LEAF_WORDS = 48


class Words:
    """Words as code points, in the order of their letter counts."""

    def __init__(self, texts: pa.Array):
        joined = "".join(texts.to_pylist())
        self.points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(text) for text in texts.to_pylist()], np.int64)
        starts = np.cumsum(lengths) - lengths
        group = 12 + self.points % 4
        for number, letter in enumerate(LETTERS):
            group[self.points == ord(letter)] = number
        owner = np.repeat(np.arange(len(lengths)), lengths)
        counts = np.bincount(owner * GROUPS + group, minlength=len(lengths) * GROUPS).reshape(-1, GROUPS)
        # One bit for each letter (modulo 64) that occurs an odd number of times: an edit changes two at most.
        odd = np.zeros(len(lengths), np.uint64)
        np.bitwise_xor.at(odd, owner, np.uint64(1) << (self.points % 64).astype(np.uint64))
        # Two letters from each end: an edit leaves one of the ends as it is, if the word has five letters or more.
        ends = np.column_stack([self.points[np.minimum(starts + k, len(self.points) - 1)] for k in (0, 1)] +
                               [self.points[np.maximum(starts + lengths - k, 0)] for k in (1, 2)]).astype(np.uint32) if len(self.points) else np.zeros((len(lengths), 4), np.uint32)
        self.order = np.lexsort(counts.T[::-1])
        self.head, self.tail = (np.ascontiguousarray(ends[self.order, k:k + 2]).view(np.uint64)[:, 0] for k in (0, 2))
        self.lengths, self.starts, self.counts, self.odd = lengths[self.order], starts[self.order], counts[self.order], odd[self.order]

    def __len__(self) -> int:
        return len(self.order)


def one_edit_apart(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether words i of a and j of b, pair by pair, differ by exactly one inserted, deleted or replaced letter."""
    width = int(max(a.lengths[i].max(initial=1), b.lengths[j].max(initial=1)))
    longest, shortest = np.maximum(a.lengths[i], b.lengths[j]), np.minimum(a.lengths[i], b.lengths[j])
    out = np.zeros(len(i), bool)
    step = max(1, (1 << 22) // width)
    for at in range(0, len(i), step):
        part = slice(at, at + step)
        fits, place = shortest[part, None] > np.arange(width), np.arange(width)

        def same(first_a: np.ndarray, first_b: np.ndarray, sign: int) -> np.ndarray:
            """How many letters agree from one end on."""
            x, y = (np.where(fits, first[:, None] + sign * place, 0) for first in (first_a, first_b))
            return np.logical_and.accumulate(fits & (a.points[x] == b.points[y]), axis=1).sum(axis=1)

        left = same(a.starts[i[part]], b.starts[j[part]], 1)
        right = same(a.starts[i[part]] + a.lengths[i[part]] - 1, b.starts[j[part]] + b.lengths[j[part]] - 1, -1)
        whole = (left == longest[part]) & (longest[part] == shortest[part])
        out[part] = (longest[part] - shortest[part] <= 1) & (left + right >= longest[part] - 1) & ~whole
    return out


def near_pairs(queries: Words, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a word one edit apart, as positions in both, found by one walk down the trie."""
    stack = [(0, 0, len(words), np.arange(len(queries)), np.ones(len(queries), bool), np.ones(len(queries), bool))]
    while stack:
        level, low, high, asked, surplus, deficit = stack.pop()
        if not len(asked) or low == high:
            continue
        if high - low <= LEAF_WORDS or level == GROUPS:
            for at in range(0, len(asked), 1 << 14):
                some = asked[at:at + (1 << 14)]
                for first in range(low, high, 256):
                    few = np.bitwise_count(queries.odd[some][:, None] ^ words.odd[None, first:min(high, first + 256)]) <= 2
                    x, y = np.nonzero(few)
                    x, y = some[x], y + first
                    likely = (queries.head[x] == words.head[y]) | (queries.tail[x] == words.tail[y]) | (queries.lengths[x] < 5) | (words.lengths[y] < 5)
                    x, y = x[likely], y[likely]
                    near = one_edit_apart(queries, x, words, y)
                    yield x[near], y[near]
            continue
        column, wanted = words.counts[low:high, level], queries.counts[asked, level]
        cuts = np.r_[0, np.flatnonzero(column[1:] != column[:-1]) + 1, high - low]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            more = column[begin] - wanted
            goes = (more == 0) | (more == 1) & surplus | (more == -1) & deficit
            stack.append((level + 1, low + begin, low + end, asked[goes], surplus[goes] & (more[goes] != 1), deficit[goes] & (more[goes] != -1)))


def letter_runs(texts: pa.Array) -> pa.Array:
    """The texts with A-Z as a-z, and a space in place of every byte outside of runs of a-z and U+00C0 to U+00FF."""
    data, breaks = text_bytes(texts)
    letter = (data | 32) - np.uint8(97) < 26
    accented = data == 0xC3  # the first of two bytes of these characters and no others
    kept = np.where(letter, data | 32, 32).astype(np.uint8)
    kept[accented] = 0xC3
    second = np.flatnonzero(accented) + 1
    kept[second] = data[second]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(breaks.astype(np.int32)), pa.py_buffer(kept))


def _count_words(batches: Iterator[pa.RecordBatch], least_letters: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=8 << 20):
        runs = letter_runs(part.column("text"))
        words, (data, _) = scan_words(runs), text_bytes(runs)
        letters = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
        long = np.flatnonzero(letters[words.ends] - letters[words.starts] >= least_letters)
        _, first, counts = np.unique(words.hashes[long], return_index=True, return_counts=True)
        starts, lengths = words.starts[long[first]], (words.ends - words.starts)[long[first]]
        offsets = np.r_[0, np.cumsum(lengths)]
        letters = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
        found = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
        yield pa.RecordBatch.from_arrays([found, pa.array(counts)], ["word", "n"])


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of the words of all texts: runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z.

    Leaves out words of fewer letters, and those that occur less often in all texts together.  Null and empty texts
    have no words; an empty table gives an empty table.  Columns other than text are ignored.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(lambda batches: _count_words(batches, least_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _summaries(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """(word, n_near, best_n, best): how many stored words are near each asked one, and the most frequent of them."""
    queries, words = Words(asked.column("word")), Words(stored.column("word"))
    pairs = [(queries.order[x], words.order[y]) for x, y in near_pairs(queries, words)]
    x, y = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*pairs) if pairs else ((), ())))
    n, text = stored.column("n").to_numpy(), stored.column("word").combine_chunks()
    place = np.empty(len(text), np.int64)
    place[pc.sort_indices(text).to_numpy()] = np.arange(len(text))
    order = np.lexsort((place[y], -n[y], x))
    x, y = x[order], y[order]
    first = np.flatnonzero(np.r_[True, x[1:] != x[:-1]][:len(x)])
    return pa.table({"word": asked.column("word").take(pa.array(x[first])), "n_near": pa.array(np.diff(np.r_[first, len(x)])),
                     "best_n": pa.array(n[y[first]]), "best": text.take(pa.array(y[first]))})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for the words that have others one edit apart: their number and the most frequent one.

    `words` has distinct words with their counts n.  Of equally frequent ones the smallest in code-point order is best.
    """
    levels = [f"level{k}" for k in range(BRANCH_LEVELS)]
    counts = [(F.length("word") - F.length(F.replace("word", F.lit(letter)))).alias(level) for level, letter in zip(levels, LETTERS)]
    stored = words.select("word", "n", *counts)
    moves = [move for move in np.ndindex(*[3] * BRANCH_LEVELS) if move.count(2) <= 1 and move.count(0) <= 1]
    reached = F.array(*[F.struct(*[(F.col(level) + (step - 1)).alias(level) for level, step in zip(levels, move)]) for move in moves])
    asked = stored.select("word", F.explode(reached).alias("branch")).select("word", "branch.*")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*levels).agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias(name))

    grid = blocks(stored, "rows").join(blocks(asked, "columns"), levels)

    def block(own: str) -> Column:
        return F.pmod(F.xxhash64("word"), F.col(own)).cast("int")

    def every(other: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(other) - 1))

    keys = [*levels, "row", "column"]
    stored = stored.join(grid, levels).withColumn("row", block("rows")).withColumn("column", every("columns"))
    asked = asked.join(grid, levels).withColumn("column", block("columns")).withColumn("row", every("rows"))
    both = stored.select(*keys, "word", "n").unionByName(asked.select(*keys, "word", F.lit(None).cast("long").alias("n")))

    def compare(table: pa.Table) -> pa.Table:
        counted = table.column("n").is_valid()
        return _summaries(table.filter(pc.invert(counted)), table.filter(counted))

    # The joins left whole branches in one place; their blocks are dealt out anew.
    found = both.repartition(*keys).groupBy(*keys).applyInArrow(compare, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), F.col("best").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first"))
            .select("word", "n_near", (-F.col("first.order")).alias("best_n"), F.col("first.word").alias("best")))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n): which spelling each word is a variant of.

    A word's form is the most frequent word one inserted, deleted or replaced letter away, if that is at least `ratio`
    times as frequent; its root is where forms lead to in the end, the word itself if it has none.  n_near counts the
    words one edit away.

    `words` has the columns word and n.  Repeated words add up, null words and counts are left out, and an empty table
    gives an empty table.
    """
    if ratio < 2:
        raise ValueError("forms could lead in circles")
    words = cut_lineage(words.where("word is not null and n is not null").groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")))
    rows = words.join(near_words(words), "word", "left")
    has_form = F.col("best_n") >= F.col("n") * ratio
    rows = cut_lineage(rows.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                   F.when(has_form, F.col("best")).alias("form"), F.when(has_form, F.col("best_n")).alias("form_n")))
    # Each step doubles how far the chains of forms are followed.  Counts at least double along a chain, so it ends.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
