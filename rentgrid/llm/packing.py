"""Packs token ids of documents into sequences of near-equal length by multiway differencing.

Every task packs the documents it reads, so no text or token moves between executors and a lost task is
simply run again.  Full sequences are cut from long documents first.  What remains is cut into pieces of a
bounded size and gathered until it fills a group of sequences; Karmarkar-Karp differencing then spreads the
pieces of the group so that all its sequences come out nearly equal.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.tokens import CACHED_WORDS, encoded

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
PIECE_TOKENS = 256
GROUP_SEQUENCES = 32
SPARE_TOKENS = 4  # for each sequence of a group, left free so that small differences fit


def difference(sizes: Sequence[int], windows: int) -> list[list[int]]:
    """Spreads items over windows with near-equal sums; returns the item numbers of each window.

    Multiway differencing: each partial partition is a list of window sums, largest first.  The two with the
    widest spread are merged by adding the largest sums of one to the smallest of the other, until one is left.
    """
    empty = [(0, ())] * (windows - 1)
    heap = [(-size, i, [(size, (i,)), *empty]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        sums = [(a + b, (x, y) if x and y else x or y) for (a, x), (b, y) in zip(left, reversed(right), strict=True)]
        sums.sort(key=_sum, reverse=True)
        least = sums[-1][0]
        heapq.heappush(heap, (least - sums[0][0], serial, [(a - least, x) for a, x in sums]))
        serial += 1
    return [_flat(items) for _, items in heap[0][2]] if heap else [[] for _ in range(windows)]


def _sum(window: tuple) -> int:
    return window[0]


def _flat(tree: tuple) -> list[int]:
    out, rest = [], [tree]
    while rest:
        node = rest.pop()
        if isinstance(node, int):
            out.append(node)
        else:
            rest.extend(node)
    return out


def windows_within(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most `capacity`; their number rises until none is too full."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = [w for w in difference(sizes, windows) if w]
        if all(sum(sizes[i] for i in w) <= capacity for w in found):
            return found
        windows += 1


def _pieces(documents: Iterable, capacity: int, first_sequence: int) -> Iterator[tuple]:
    sequence = first_sequence
    piece = min(PIECE_TOKENS, capacity)
    room = GROUP_SEQUENCES * max(1, capacity - SPARE_TOKENS)
    group: list[tuple] = []

    def placed() -> Iterator[tuple]:
        nonlocal sequence, group
        for window in windows_within([x[2] for x in group], capacity) if group else []:
            offset = 0
            for i in sorted(window):
                yield (*group[i], sequence, offset)
                offset += group[i][2]
            sequence += 1
        group = []

    free = room
    for doc_id, ids in documents:
        total, at = len(ids), 0
        while total - at >= capacity:
            yield doc_id, at, capacity, ids[at:at + capacity].tobytes(), total, sequence, 0
            sequence, at = sequence + 1, at + capacity
        while at < total:
            size = min(piece, total - at, free)
            group.append((doc_id, at, size, ids[at:at + size].tobytes(), total))
            at, free = at + size, free - size
            if not free:
                yield from placed()
                free = room
    yield from placed()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, spaces: str = "leading",
                   cached_words: int = CACHED_WORDS) -> DataFrame:
    """Token sequences of at most `capacity` ids, as one row for each piece of a document.

    Returns doc_id, start (ids of the document before the piece), length, ids (little-endian unsigned 32-bit),
    doc_tokens (ids of the whole document with its end id), sequence_id and offset (place in the sequence,
    without gaps).  Every id lies in exactly one piece.

    A null or empty text is the end id alone.  Rows that repeat, or have no doc_id, are packed like any other.
    An empty table gives no rows.  Other columns of docs are ignored.

    Python workers keep the ids of up to `cached_words` words, some 250 bytes each.  More of them save time; fewer leave
    memory to other steps of the same session.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        names = [f.split()[0] for f in PIECES.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        rows: list[tuple] = []
        for row in _pieces(encoded(batches, tokenizer, spaces, end_id, cached_words=cached_words), capacity, first):
            rows.append(row)
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pack, PIECES)
