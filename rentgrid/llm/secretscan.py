"""Finds secrets in texts: fixed patterns, and a linear-chain conditional random field over tokens.

The field tags each token of a line as the begin of a secret, inside one, or outside.  Its features are the
shape of the token, the tokens and characters next to it, and how much of the file is digits and symbols.  It
learns from a bounded sample of texts that the patterns have marked, so it also finds secrets of similar shape
and setting that no pattern names.  Decoding is by Viterbi.  A line in which no token could pay for leaving
"outside" is all outside on the best path, so only the other lines are decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.storage import order_id, text_key
from rentgrid.llm.textscan import Words, scan_words, slices, text_bytes

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HINTS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia")
SAMPLE_DOCUMENTS = 2000
LINE_TOKENS = 100  # of a line in training
OUTSIDE, BEGIN, INSIDE = range(3)

_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_-"]] = True
_TOKEN[128:] = True
_BREAKS = bytes(np.flatnonzero(~_TOKEN).tolist())
_NAMES = 1 << 10
# Sizes of the feature groups: shape, class changes, token before, token after, character before, character after, file.
_GROUPS = np.array([256, 16, _NAMES, _NAMES, 256, 256, 64])
_FIRST = np.concatenate([[0], np.cumsum(_GROUPS)])


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of each match of the fixed patterns, in code points, by start and then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), kind) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def token_features(data: np.ndarray, breaks: np.ndarray, words: Words) -> np.ndarray:
    """Seven feature numbers for each token."""
    n = len(words.starts)
    if not n:
        return np.zeros((0, len(_GROUPS)), np.int32)

    def within(mask: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(mask, out=sums[1:])
        return sums[words.ends] - sums[words.starts]

    digit, upper = (data - 48 < 10), (data - 65 < 26)  # unsigned: one comparison for each range
    hexed = digit | (data - 97 < 6)
    size = words.ends - words.starts
    digits, uppers, hexes = within(digit), within(upper), within(hexed)
    changes = np.zeros(len(data), bool)
    changes[1:] = digit[1:] != digit[:-1]
    length = np.minimum(np.log2(size) * 2, 15).astype(np.int32)
    shape = length * 16 + (digits > 0) * 8 + (uppers > 0) * 4 + (digits + uppers < size) * 2 + (hexes == size)
    names = (words.hashes & np.uint64(_NAMES - 1)).astype(np.int32)
    owner = words.documents()
    joined = owner[1:] == owner[:-1]
    before, after = np.zeros(n, np.int32), np.zeros(n, np.int32)
    before[1:], after[:-1] = names[:-1] * joined, names[1:] * joined
    left = np.where(words.starts > breaks[owner], data[words.starts - 1], 0)
    right = np.where(words.ends < breaks[owner + 1], data[np.minimum(words.ends, len(data) - 1)], 0)
    sums = np.concatenate([[0], np.cumsum(digit | ~_TOKEN[data] & (data != 32))])
    share = (sums[breaks[1:]] - sums[breaks[:-1]]) / np.maximum(1, np.diff(breaks))
    file = np.minimum(share * 32, 7).astype(np.int32)[owner] * 8 + np.minimum(length // 2, 7)
    columns = [shape, np.minimum(within(changes), 15), before, after, left, right, file]
    return np.stack(columns, axis=1).astype(np.int32) + _FIRST[:-1].astype(np.int32)


def line_starts(data: np.ndarray, words: Words) -> np.ndarray:
    """The first token of each line that has tokens."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    lines = np.cumsum(data == 10)[words.starts] + words.documents()
    return np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]]))


def _padded(scores: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = first[:, None] + np.arange(size.max())
    real = np.arange(size.max()) < size[:, None]
    return scores[np.where(real, at, 0)], real


def viterbi(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> np.ndarray:
    """The best tags of each line; scores: lines x tokens x tags, real: which tokens exist."""
    lines, length, _ = scores.shape
    best, back = scores[:, 0].copy(), np.zeros(scores.shape, np.int8)
    for t in range(1, length):
        options = best[:, :, None] + moves
        back[:, t] = options.argmax(axis=1)
        best = np.where(real[:, t, None], options.max(axis=1) + scores[:, t], best)
        back[:, t][~real[:, t]] = np.arange(3)
    tags = np.zeros((lines, length), np.int8)
    tags[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        tags[:, t - 1] = back[np.arange(lines), t, tags[:, t]]
    return tags


def decode(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The tag of each token, line by line."""
    tags = np.zeros(len(scores), np.int8)
    if not len(scores):
        return tags
    # What leaving "outside" at a token can gain at most, with the moves on both sides of it.
    gain = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + 2 * max(0.0, float((moves - moves[OUTSIDE, OUTSIDE]).max()))
    size = np.diff(np.concatenate([starts, [len(scores)]]))
    lines = np.flatnonzero(np.maximum.reduceat(gain, starts) > 0)
    lines = lines[np.argsort(size[lines], kind="stable")]
    while len(lines):
        # Lines of similar length together, within a bounded amount of memory.
        fit = max(1, int(np.searchsorted(np.arange(1, len(lines) + 1) * size[lines], 200_000, "right")))
        own, lines = lines[:fit], lines[fit:]
        table, real = _padded(scores, starts[own], size[own])
        found = viterbi(table, moves, real)
        tags[(starts[own][:, None] + np.arange(table.shape[1]))[real]] = found[real]
    return tags


def fit_field(features: np.ndarray, tags: np.ndarray, size: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature x tag) and moves (tag x tag) of the most likely field, by gradient steps.

    The lines lie one after the other, `size` tokens each.  Without any line all weights are 0.
    """
    weights, moves = np.zeros((_FIRST[-1], 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -4.0
    if not len(size):
        return weights, moves
    first = np.concatenate([[0], np.cumsum(size)[:-1]])
    seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    _, real = _padded(np.zeros((len(features), 1)), first, size)
    truth = np.eye(3)[tags]
    pairs = np.ones(len(tags), bool)
    pairs[first] = False
    follow = np.flatnonzero(pairs)
    true_moves = np.zeros((3, 3))
    np.add.at(true_moves, (tags[follow - 1], tags[follow]), 1)

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)

    for _ in range(steps):
        table, _ = _padded(weights[features].sum(axis=1), first, size)
        length = table.shape[1]
        ahead, behind = np.zeros_like(table), np.zeros_like(table)
        ahead[:, 0] = table[:, 0]
        for t in range(1, length):
            new = total(ahead[:, t - 1, :, None] + moves, 1) + table[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = total(moves + (table[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0.0)
        norm = total(ahead[:, -1], 1)
        likely = np.exp(ahead + behind - norm[:, None, None])[real]
        both = ahead[:, :-1, :, None] + moves + (table + behind)[:, 1:, None, :] - norm[:, None, None, None]
        expected = np.exp(both[real[:, 1:]]).sum(axis=0)
        slope = np.zeros_like(weights)
        error = truth - likely
        for column in features.T:
            for tag in range(3):
                slope[:, tag] += np.bincount(column, error[:, tag], len(slope))
        slope -= 0.05 * weights
        step = true_moves - expected - 0.05 * moves
        seen_w += slope ** 2
        seen_m += step ** 2
        weights += 0.5 * slope / np.sqrt(seen_w)
        moves += 0.5 * step / np.sqrt(seen_m)
    return weights, moves


def _byte_spans(text: bytes) -> list[tuple[int, int]]:
    """Byte ranges of the secret values that the patterns mark."""
    plain = text.decode("utf-8", "replace")
    spans = [m.span(2) for m in ASSIGN.finditer(plain) if len(m[2]) >= 6]
    spans += [m.span() for pattern in (ACCESS, HEX) for m in pattern.finditer(plain)]
    return [(len(plain[:a].encode()), len(plain[:b].encode())) for a, b in spans]


def fit_secrets(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """A field fitted on at most `sample` texts that hold a word the patterns look for, and as many of any kind.

    Texts are picked by the smallest hashes of their ids; rows without an id are left out.
    """
    lowered = F.lower("text")
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.contains(lowered, F.lit(hint.decode()))
    named = docs.where("doc_id is not null")
    picked = [rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for rows in (named.where(hinted), named)]
    chosen = picked[0].union(picked[1]).distinct()

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, breaks = text_bytes(part.column("text"))
            words = scan_words(part.column("text"), lower=True, spaces=_BREAKS)
            features, tags = token_features(data, breaks, words), np.zeros(len(words.starts), np.int8)
            for i, text in enumerate(part.column("text").to_pylist()):
                for begin, end in _byte_spans((text or "").encode()):
                    own = np.flatnonzero((words.starts >= breaks[i] + begin) & (words.ends <= breaks[i] + end))
                    tags[own], tags[own[:1]] = INSIDE, BEGIN
            starts = line_starts(data, words)
            ends = np.concatenate([starts[1:], [len(tags)]]) if len(starts) else starts
            rows = []
            for begin, end in zip(starts.tolist(), ends.tolist(), strict=True):
                marked = np.flatnonzero(tags[begin:end])
                if len(marked) or begin % 8 == 0:
                    begin = max(begin, begin + int(marked[0]) - LINE_TOKENS // 2) if len(marked) else begin
                    end = min(end, begin + LINE_TOKENS)
                    rows.append((features[begin:end].tobytes(), tags[begin:end].tobytes()))
                    if len(marked):  # again without the words around it, so that shape and signs count by themselves
                        hidden = features[begin:end].copy()
                        hidden[tags[begin:end] != OUTSIDE, 2:4] = _FIRST[2:4]
                        rows.append((hidden.tobytes(), tags[begin:end].tobytes()))
                        hidden = hidden.copy()
                        hidden[tags[begin:end] != OUTSIDE, 4:6] = _FIRST[4:6] + 32  # a space on either side
                        rows.append((hidden.tobytes(), tags[begin:end].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary()) for k in range(2)], ["features", "tags"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        size = np.array([len(tags) for _, tags in rows], np.int64)
        features = np.frombuffer(b"".join(x for x, _ in rows), np.int32).reshape(-1, len(_GROUPS))
        weights, moves = fit_field(features, np.frombuffer(b"".join(t for _, t in rows), np.int8), size)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([moves.tobytes()], pa.binary())], ["weights", "moves"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text")
    rows = texts.mapInArrow(lines, "features binary, tags binary").repartition(1)
    model = rows.mapInArrow(fit, "weights binary, moves binary").collect()[0]
    return np.frombuffer(model.weights).reshape(-1, 3), np.frombuffer(model.moves).reshape(3, 3)


def find_secrets(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc, key, spans): for each document its secrets as structs of kind, start and end.

    Positions count code points and ends are exclusive.  Spans are ordered by start, then by kind as in KINDS.
    Kinds other than "model" are the matches of the fixed patterns; the field adds spans that overlap none.

    A null or empty text has no spans.  Rows that repeat give one result each.  An empty table gives an empty
    table.  Columns other than doc_id and text are ignored; `doc` is the largest long where doc_id is null and
    `key` is a hash of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1].astype(np.float32)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves = shared.value
        for part in slices(batches, limit=2 << 20):
            data, breaks = text_bytes(part.column("text"))
            words = scan_words(part.column("text"), lower=True, spaces=_BREAKS)
            features = token_features(data, breaks, words)
            scores = np.zeros((len(features), 3), np.float32)
            for column in features.T:
                scores += weights[column]
            tags = decode(scores, line_starts(data, words), moves)
            begins = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & (np.concatenate([[0], tags[:-1]]) == OUTSIDE))
            last = begins.copy()
            for k, at in enumerate(begins.tolist()):
                stop = words.first[np.searchsorted(words.first, at, "right")]
                while last[k] + 1 < stop and tags[last[k] + 1] == INSIDE:
                    last[k] += 1
            owner = np.searchsorted(words.first, begins, "right") - 1
            # A run of 24 characters from 0-9 and a-f lies in a token that long.
            long_tokens = np.unique(np.searchsorted(words.first, np.flatnonzero(words.ends - words.starts >= 24), "right") - 1)
            marked = set(owner.tolist()) | set(long_tokens.tolist())
            out = []
            whole = data.tobytes()
            for i in range(len(part)):
                text = whole[breaks[i]:breaks[i + 1]]
                low = text.lower()
                if i not in marked and not any(hint in low for hint in HINTS):
                    out.append([])
                    continue
                spans = pattern_spans(text.decode())
                for k in np.flatnonzero(owner == i).tolist():
                    begin = len(text[:words.starts[begins[k]] - breaks[i]].decode())
                    end = begin + len(text[words.starts[begins[k]] - breaks[i]:words.ends[last[k]] - breaks[i]].decode())
                    if all(end <= a or b <= begin for a, b, _ in spans):
                        spans.append((begin, end, 3))
                out.append([{"kind": KINDS[kind], "start": a, "end": b} for a, b, kind in sorted(spans, key=lambda s: (s[0], s[2]))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("key"), pa.array(out, kind)], ["doc", "key", "spans"])

    texts = docs.select(order_id().alias("doc"), text_key().alias("key"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc long, key long, spans array<struct<kind: string, start: long, end: long>>")
