"""Repeated passages: windows of consecutive words that an earlier document already holds.

First pass: each window is represented by its minimiser, the smallest hash among the shorter runs of words in
it.  Equal windows have equal minimisers, so the count of a minimiser is never below that of its windows.
Tasks count minimisers in count-min sketches, which are merged by ranges of cells.  Second pass: only windows
whose minimiser is estimated to occur twice or more are grouped, by a 128-bit hash of their words.  A sketch
can only overestimate, so no repeated window is lost, however full it gets.

The merged sketch is a bitmap of fixed size and is the only thing that is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.llm.storage import order_id, text_key, unpacked, with_rows
from rentgrid.llm.textscan import Words, mix64, scan_words, slices, whole_windows, window_hashes

ROWS = 2
RANGE_BITS = 18  # cells merged by one step: 2^18
HELD_CELLS = 1 << 21


def minimisers(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of `size` words start, and the smallest hash of the runs of size // 2 words in each."""
    inner = max(1, size // 2)
    span = size - inner + 1
    least, width = window_hashes(words.hashes, inner), 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if span > width:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    starts = np.flatnonzero(whole_windows(words.first, size))
    return starts, least[starts]


def _cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix64(values, 11 + row) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)


def repeated_cells(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """The merged sketch: for each cell, whether it counted two or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flushed() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            packed = (cells % (1 << RANGE_BITS) * 2 + (counts > 1)).astype("<u4")
            ranges, at = np.unique(cells >> RANGE_BITS, return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array([x.tobytes() for x in np.split(packed, at[1:])], pa.binary())], ["cells", "counts"])

        for part in slices(batches):
            starts, least = minimisers(scan_words(part.column("text")), size)
            if len(starts):
                # Neighbouring windows mostly share their minimiser, which then counts once.
                new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)])
                held += [_cells(least[new], row, bits) for row in range(ROWS)]
                n += ROWS * len(new)
            if n >= HELD_CELLS:
                yield flushed()
                held, n = [], 0
        if held:
            yield flushed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["cells", "twice"])

        for batch in batches:
            for cells, counts in zip(batch.column("cells").to_pylist(), batch.column("counts"), strict=True):
                if cells != current:
                    if current is not None:
                        yield done()
                    current, once, twice = cells, np.zeros(1 << RANGE_BITS, bool), np.zeros(1 << RANGE_BITS, bool)
                packed = np.frombuffer(counts.as_buffer(), "<u4")
                at = packed >> 1
                twice[at] |= once[at] | (packed & 1).astype(bool)
                once[at] = True
        if current is not None:
            yield done()

    texts = docs.select(F.col("text").cast("string").alias("text"))
    partial = texts.mapInArrow(count, "cells int, counts binary").repartition("cells").sortWithinPartitions("cells")
    sketch = np.zeros(ROWS << (bits - 3), np.uint8)
    for row in partial.mapInArrow(merge, "cells int, twice binary").toLocalIterator():
        at = row.cells << (RANGE_BITS - 3)
        sketch[at:at + (1 << (RANGE_BITS - 3))] = np.frombuffer(row.twice, np.uint8)
    return sketch


def _runs(owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts of one owner; the input is sorted."""
    first = np.flatnonzero(np.r_[True, (owners[1:] != owners[:-1]) | (starts[1:] != starts[:-1] + 1)]) if len(starts) else np.zeros(0, np.int64)
    return first, np.diff(np.r_[first, len(starts)])


def repeated_windows(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """(doc, key, runs): for each document, runs (start, n) of windows that a smaller doc_id holds too."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size, bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sketch.value
        for part in slices(batches):
            words = scan_words(part.column("text"))
            starts, least = minimisers(words, size)
            likely = np.ones(len(starts), bool)
            for row in range(ROWS):
                at = _cells(least, row, bits)
                likely &= (cells[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            starts = starts[likely]
            a, b = window_hashes(words.hashes, size)[starts], window_hashes(words.hashes, size, 3)[starts]
            owner = words.documents()[starts] if len(starts) else starts
            doc, key = (part.column(name).to_numpy(zero_copy_only=False) for name in ("doc", "key"))
            place = starts - words.first[owner]
            # Within this part the smallest doc_id settles all others, so a common window is sent once for many rows.
            order = np.lexsort((doc[owner], b, a))
            head = np.r_[True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])] if len(order) else np.zeros(0, bool)
            least_doc = doc[owner[order]][head][np.cumsum(head) - 1]
            known = np.zeros(len(starts), bool)
            known[order] = doc[owner[order]] > least_doc
            ask = np.flatnonzero(~known)
            settled = np.flatnonzero(known)
            first, n = _runs(owner[settled], place[settled])
            settled = settled[first]
            rows = np.r_[ask, settled]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[a[ask], mix64(doc[owner[settled]].astype(np.uint64) ^ (place[settled].astype(np.uint64) << np.uint64(40)))].view(np.int64)),
                pa.array(np.r_[b[ask], np.zeros(len(settled), np.uint64)].view(np.int64), mask=np.r_[np.zeros(len(ask), bool), np.ones(len(settled), bool)]),
                pa.array(doc[owner[rows]]), pa.array(key[owner[rows]]), pa.array(place[rows].astype(np.int32)), pa.array(np.r_[np.ones(len(ask), np.int32), n.astype(np.int32)])],
                ["a", "b", "doc", "key", "start", "n"])

    texts = docs.select(order_id().alias("doc"), text_key().alias("key"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(find, "a long, b long, doc long, key long, start int, n int")
    first = F.min("doc").over(Window.partitionBy("a", "b"))
    held = rows.withColumn("first", first).where(F.col("b").isNull() | (F.col("doc") > F.col("first")))
    return held.groupBy("doc", "key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def drop_repeated_passages(docs: DataFrame, size: int = 50, sketch_bits: int = 26) -> DataFrame:
    """docs with repeated passages cut from `text`, and the columns n_words (before) and n_removed.

    Words are runs of characters other than ASCII white space, compared unchanged.  A word goes if any window
    of `size` consecutive words that covers it also starts in a document with a smaller doc_id.  Windows are
    judged on the input.  The remaining words are joined by one space.

    A null text has no words and comes out as "".  Rows that share a doc_id never remove words from each other,
    and rows without one count as larger than any.  An empty table gives an empty table.  Where docs has
    columns named n_words or n_removed, its own are kept.  `sketch_bits` sets the size of the broadcast sketch,
    2^(sketch_bits - 2) bytes: a fuller sketch lets more windows through to the exact grouping.
    """
    runs = repeated_windows(docs, size, sketch_bits).withColumnsRenamed({"doc": "run_doc", "key": "run_key"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                texts, before, gone = [], [], []
                found = part.column("runs")
                for i, text in enumerate(part.column("text").to_pylist()):
                    words = (text or b"").split()
                    n = len(words)
                    if found[i].is_valid:
                        spans = found[i].values
                        start, length = spans.field("start").to_numpy(), spans.field("n").to_numpy()
                        edges = np.zeros(n + 1, np.int64)
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + length + size - 1, -1)
                        keep = np.cumsum(edges[:n]) == 0
                        words = [words[k] for k in np.flatnonzero(keep).tolist()]
                    texts.append(b" ".join(words))
                    before.append(n)
                    gone.append(n - len(words))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.binary()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["row", "text", "n_words", "n_removed"])

    rows = with_rows(docs).withColumn("key", text_key("row.text"))
    joined = rows.join(runs, (F.col("doc") == F.col("run_doc")) & (F.col("key") == F.col("run_key")), "left")
    rest = F.col("row").dropFields("text") if len(docs.columns) > 1 else F.struct(F.lit(0).alias("none"))
    rows = joined.select(rest.alias("row"), F.col("row.text").cast("binary").alias("text"), "runs")
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(cut, f"row {kind}, text binary, n_words long, n_removed long")
    return unpacked(found, docs.columns, {"text": F.col("text").cast("string")}, ["n_words", "n_removed"])
