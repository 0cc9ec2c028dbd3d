"""Conversation repair against a search over all edits, on made-up turns."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from rentgrid.llm import dialogue

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(symbols):
    """(cost, edits) by trying every edit of every turn, with up to three inserted turns before each."""
    def inserted(found):
        out = defaultdict(set)
        for begin, ways in found.items():
            for cost, edits in ways:
                state = begin
                for n in range(4):
                    out[state].add((cost + 5 * n, edits + "I" * n))
                    state = "a" if state == "u" else "u"
        return out

    # Only the 30 best ways into a state are kept, far more than the ties there can be.
    found = {"": {(0, "")}}
    for symbol in symbols:
        ways = defaultdict(set)
        for state, before in inserted(found).items():
            for cost, edits in before:
                ways[state].add((cost + 2, edits + "D"))
                if symbol != "d":
                    options = [(0, "K", symbol.lower())] + [(1, "R", role) for role in "ua"]
                    for more, edit, role in options:
                        if (state, role) in NEXT:
                            ways[NEXT[state, role]].add((cost + more + 5 * symbol.isupper(), edits + edit))
        found = {state: set(sorted(w)[:30]) for state, w in ways.items()}
    ends = inserted(found)
    return min(ends[""] | ends["a"]) if "" in ends else min(ends["a"])


def test_every_short_and_some_long_strings():
    texts = ["".join(s) for n in range(4) for s in itertools.product(dialogue.SYMBOLS, repeat=n)]
    dice = random.Random(8)
    texts += ["".join(dice.choices(dialogue.SYMBOLS, k=dice.randint(4, 40))) for _ in range(150)] + ["ua" * 500 + "u", "u" * 999]
    grammar = dialogue.Grammar()
    solved = [grammar.cheapest(numbers.tolist()) for numbers in grammar.compressed(texts)]
    assert solved == [cheapest(text) for text in texts]


def test_long_texts_share_their_rules():
    grammar = dialogue.Grammar()
    (numbers,) = grammar.compressed(["ua" * 100_000])
    assert grammar.cheapest(numbers.tolist()) == (0, "K" * 200_000)
    assert len(grammar.rules) < 100


@pytest.fixture(scope="module")
def turns(spark):
    # Made up for the test: a good dialogue, a broken one, nulls everywhere, repeated rows and a column of a used name.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!\n"),
            (2, 0, "user", "What is it"), (2, 1, "user", "What is it?"), (2, 4, "assistant", " \t"), (2, 5, "assistant", "A test."), (2, 5, "assistant", "A test."),
            (3, None, None, None), (None, 1, "user", "Who am I?"), (4, 7, "robot", "Beep.")]
    return spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, edit string")


def test_repaired_turns(spark, turns):
    checked = dialogue.checked_turns(turns)
    audits = {r.conv_id: r for r in dialogue.repair_audits(checked).collect()}
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in audits.items()}
    assert faults == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 3, 6, "DKDKD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                      None: (0, 0, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D")}
    left = defaultdict(list)
    for r in dialogue.repaired_turns(checked, dialogue.repair_audits(checked).where("conv_id is not null")).orderBy("conv_id", "step").collect():
        left[r.conv_id].append((r.role, r.text))
    assert left == {1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!\n")], 2: [("user", "What is it?"), ("assistant", "A test.")]}
    assert all(re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in rows)) for rows in left.values())


def test_no_turns(spark, turns):
    checked = dialogue.checked_turns(turns.limit(0))
    audits = dialogue.repair_audits(checked)
    assert audits.count() == 0 and dialogue.repaired_turns(checked, audits).count() == 0
