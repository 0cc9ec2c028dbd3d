"""Repairs the turns of conversations at the least cost, so that user and assistant take turns after one system turn.

What repair costs depends only on each turn's role and fault.  So a conversation becomes a short string of symbols, and
equal strings are solved once.  A symbol has a min-plus matrix: the least cost, and the edits that reach it, from each
state of the dialogue to each other.  Frequent neighbours are replaced by rules, as in Re-Pair; a rule's matrix is the
product of those of its parts, so a passage that many conversations share is multiplied once.  Edits are ropes: joining
two of them copies nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.llm.storage import cut_lineage

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing said yet, system turn said, user turn said, assistant turn said.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Symbols of turns: the first letter of the role (x for any other), a capital if truncated; d must be deleted.
SYMBOLS = "suaxSUAXd"
BLOCK_TURNS = 1 << 16
PLAIN_EDITS = 64
MOST_RULES = 100_000


def _length(rope: str | tuple) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def _joined(a: str | tuple, b: str | tuple) -> str | tuple:
    length = _length(a) + _length(b)
    return a + b if length <= PLAIN_EDITS and isinstance(a, str) and isinstance(b, str) else (length, a, b)


def _before(a: str | tuple, b: str | tuple) -> bool:
    """Whether rope a sorts before rope b.  Parts that both share are passed over unread."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] * (len(x) > n)
            right += [y[n:]] * (len(y) > n)
        elif isinstance(y, str) or not isinstance(x, str) and x[0] >= y[0]:
            left += [x[2], x[1]]
            right.append(y)
        else:
            right += [y[2], y[1]]
            left.append(x)
    return bool(right)


def _text(rope: str | tuple) -> str:
    parts, open_parts = [], [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_parts += [part[2], part[1]]
    return "".join(parts)


def _better(new: tuple, old: tuple | None) -> bool:
    """Whether (cost, edits) is cheaper, or equally cheap and first in order."""
    return old is None or new[0] < old[0] or new[0] == old[0] and _before(new[1], old[1])


def _inserts(state: int) -> dict[int, int]:
    """How many inserted turns lead from a state to each state that they can reach."""
    counts = {state: 0}
    while True:
        further = {NEXT[s, role]: n + 1 for s, n in counts.items() for role in "ua" if (s, role) in NEXT and NEXT[s, role] not in counts}
        if not further:
            return counts
        counts |= further


def symbol_matrix(symbol: str) -> list[list]:
    """Least (cost, edits) between states over one turn, with the turns inserted before it.

    Edits are K to keep, R to change the role, D to delete and I to insert.  All end with that of the turn itself, so
    none is the beginning of another and their order holds whatever follows.
    """
    matrix = [[None] * len(STATES) for _ in STATES]
    role, fault = symbol.lower(), TRUNCATED if symbol.isupper() else 0
    for state in STATES:
        for middle, inserted in _inserts(state).items():
            edits = [(DELETE, "D", middle)]
            if symbol != "d":
                edits += [(fault, "K", NEXT[middle, role])] if (middle, role) in NEXT else []
                edits += [(fault + REROLE, "R", NEXT[middle, new]) for new in "ua" if (middle, new) in NEXT]
            for cost, edit, end in edits:
                found = (cost + INSERT * inserted, "I" * inserted + edit)
                if _better(found, matrix[state][end]):
                    matrix[state][end] = found
    return matrix


def product(a: list[list], b: list[list]) -> list[list]:
    """Least (cost, edits) between states over two parts in a row."""
    matrix = [[None] * len(STATES) for _ in STATES]
    for start in STATES:
        for middle in STATES:
            if a[start][middle] is not None:
                for end in STATES:
                    if b[middle][end] is not None:
                        cost = a[start][middle][0] + b[middle][end][0]
                        best = matrix[start][end]
                        if best is None or cost <= best[0]:
                            found = (cost, _joined(a[start][middle][1], b[middle][end][1]))
                            if _better(found, best):
                                matrix[start][end] = found
    return matrix


class Grammar:
    """Rules for pairs of symbols or rules, each with its matrix."""

    def __init__(self) -> None:
        self.matrices = [symbol_matrix(symbol) for symbol in SYMBOLS]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, a: int, b: int) -> int:
        """The number of the rule for a pair, made if it is new."""
        if (a, b) not in self.rules:
            self.rules[a, b] = len(self.matrices)
            self.matrices.append(product(self.matrices[a], self.matrices[b]))
        return self.rules[a, b]

    def compressed(self, texts: list[str]) -> list[np.ndarray]:
        """Symbol strings with their most frequent pair replaced by a rule, again and again, while that saves much."""
        codes = np.zeros(256, np.int64)
        codes[list(SYMBOLS.encode())] = np.arange(len(SYMBOLS))
        flat = np.concatenate([np.r_[codes[np.frombuffer(text.encode(), np.uint8)], -1] for text in texts])
        while len(flat) > 1:
            inside = np.flatnonzero((flat[:-1] >= 0) & (flat[1:] >= 0))
            pairs, counts = np.unique(flat[inside] * len(self.matrices) + flat[inside + 1], return_counts=True)
            if not len(pairs) or counts.max() < max(2, len(flat) // 1000):
                break
            a, b = divmod(int(pairs[counts.argmax()]), len(self.matrices))
            at = inside[(flat[inside] == a) & (flat[inside + 1] == b)]
            if a == b:  # of a run of equal symbols, every other pair
                begins = np.r_[True, np.diff(at) > 1]
                at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
            flat[at] = self.rule(a, b)
            flat = np.delete(flat, at + 1)
        ends = np.flatnonzero(flat < 0)
        return [flat[begin:end] for begin, end in zip(np.r_[0, ends[:-1] + 1], ends)]

    def cheapest(self, numbers: list[int]) -> tuple[int, str]:
        """Cost and edits that make a well-formed dialogue of the given symbols and rules."""
        while len(numbers) > 1:
            numbers = [self.rule(*numbers[i:i + 2]) if i + 1 < len(numbers) else numbers[i] for i in range(0, len(numbers), 2)]
        best = None
        for state, found in enumerate(self.matrices[numbers[0]][START] if numbers else [(0, "")]):
            if found is not None:
                inserted = min(n for end, n in _inserts(state).items() if end in (START, ASSISTANT))
                whole = (found[0] + INSERT * inserted, _joined(found[1], "I" * inserted))
                best = whole if _better(whole, best) else best
        return best[0], _text(best[1])


def edit_roles(symbols: str, edits: str) -> tuple[str, list[int | None]]:
    """For each edit the role that it gives (u or a; k: its own, -: none), and the number of its turn, from 1."""
    roles, turns, last, turn = [], [], "", 0
    for edit in edits:
        turn += edit != "I"
        turns.append(None if edit == "I" else turn)
        if edit in "IR":
            last = "a" if last == "u" else "u"
        elif edit == "K":
            last = symbols[turn - 1].lower()
        roles.append(last if edit in "IR" else "k" if edit == "K" else "-")
    return "".join(roles), turns


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grammar = Grammar()
    for batch in batches:
        if len(grammar.matrices) > MOST_RULES:
            grammar = Grammar()
        texts = batch.column("symbols").to_pylist()
        solved = [grammar.cheapest(numbers.tolist()) for numbers in grammar.compressed(texts)] if texts else []
        given = [edit_roles(text, edits) for text, (_, edits) in zip(texts, solved, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("symbols"), pa.array([cost for cost, _ in solved], pa.int64()), pa.array([edits for _, edits in solved], pa.string()),
                                          pa.array([roles for roles, _ in given], pa.string()), pa.array([turns for _, turns in given], pa.list_(pa.int32()))],
                                         ["symbols", "cost", "audit", "roles", "turns"])


def checked_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text, fault): the turns of each conversation in order, with their first fault.

    Order is by turn, nulls first, then by role and text.  A null role or text counts as one space.  A fault is blank
    (nothing but white space), duplicate (role and text came before) or truncated (no full stop, exclamation or
    question mark at the end).
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    by_turn = F.col("turn").asc_nulls_first()
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)))
    rows = rows.withColumn("position", F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text", "copy")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.select("conv_id", "position", "turn", "role", "text", fault.alias("fault"))


def _in_order(value: Column, order: str) -> Column:
    """Aggregate: the texts of a group joined in order."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(order), value.alias("value")))), lambda x: x["value"]), "")


def repair_audits(checked: DataFrame) -> DataFrame:
    """One row per conversation of `checked_turns`: its faults, and the cheapest edits that repair it.

    conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate and truncated, the turns
    with that fault; illegal, the turns whose role can't follow the one before; cost and audit, the edits in order (K
    keep, R change the role, D delete, I insert); roles and turns, what each edit does to which turn.  Of equally cheap
    edits those first in order are taken.
    """
    letter = F.substring("role", 1, 1)
    before = F.lag(letter).over(Window.partitionBy("conv_id").orderBy("position"))
    symbol = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol)
    rows = checked.select("conv_id", "position", "turn", "fault", symbol.alias("symbol"), (~F.concat(before, letter).isin("su", "ua", "au")).alias("illegal"),
                          F.floor(F.col("position") / BLOCK_TURNS).alias("block"))
    # Long conversations come together by blocks, so that no list holds them whole.
    faults = ("blank", "duplicate", "truncated")
    new_turn = F.coalesce(F.col("turn") != F.lag("turn").over(Window.partitionBy("conv_id").orderBy("position")), F.col("turn").isNotNull())
    blocks = (rows.withColumn("new_turn", new_turn).groupBy("conv_id", "block")
              .agg(_in_order(F.col("symbol"), "position").alias("symbols"), F.min("turn").alias("first"), F.max("turn").alias("last"), F.count_if("new_turn").alias("numbers"),
                   F.count_if("illegal").alias("illegal"), *[F.count_if(F.col("fault") == fault).alias(fault) for fault in faults]))
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0).cast("long"))
    found = cut_lineage(blocks.groupBy("conv_id").agg(_in_order(F.col("symbols"), "block").alias("symbols"), gaps.alias("gaps"), *[F.sum(c).alias(c) for c in (*faults, "illegal")]))
    solved = found.select("symbols").distinct().mapInArrow(_solve, "symbols string, cost long, audit string, roles string, turns array<int>")
    return found.join(solved, "symbols").select("conv_id", "gaps", *faults, "illegal", "cost", "audit", "roles", "turns")


def repaired_turns(checked: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, step, edit, role, text): the turns of the repaired conversations, in the order of `step`.

    Inserted turns have an empty text.  A conversation of which nothing is left has no rows.
    """
    steps = F.arrays_zip(F.split("audit", "").alias("edit"), F.split("roles", "").alias("gives"), F.col("turns").alias("position"))
    edits = audits.where("audit != ''").select("conv_id", F.posexplode(steps).alias("step", "e")).select("conv_id", "step", "e.edit", "e.gives", "e.position")
    rows = edits.where("edit != 'D'").join(checked.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left")
    role = F.when(F.col("gives") == "u", "user").when(F.col("gives") == "a", "assistant").otherwise(F.col("role"))
    return rows.select("conv_id", "step", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
