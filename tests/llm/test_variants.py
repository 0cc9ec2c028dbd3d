"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

import pytest

from rentgrid.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    dice = random.Random(2)
    found = {}
    for _ in range(60):  # made-up words with chains of edits and many ties
        word = "".join(dice.choices("eanixzéü", k=dice.randint(1, 9)))
        for n in (64, 32, 9, 9, 4, 1):
            found.setdefault(word, n)
            at = dice.randrange(len(word) + 1)
            word = dice.choice([word[:at] + "e" + word[at:], word[:at] + word[at + 1:], word[:at] + "é" + word[at + 1:]])
    return {w: n for w, n in found.items() if w} | {"a" * 3000: 2, "a" * 3001: 9, "𝒳a": 5, "𝒴a": 5}


def test_all_pairs(spark, counts, monkeypatch):
    want = brute_force(counts)
    rows = [*counts.items(), (None, 5), ("nothing", None)]
    words = spark.createDataFrame(rows, "word string, n long")
    for size in (variants.BLOCK_WORDS, 7):  # with branches cut into many blocks as well
        monkeypatch.setattr(variants, "BLOCK_WORDS", size)
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in variants.spelling_variants(words).collect()}
        assert got == want
    assert sum(form is not None for form, *_ in want.values()) > 50
    assert variants.spelling_variants(words.limit(0)).count() == 0


def test_word_counts(spark):
    texts = ["Élan élan ÉLAN, naïve-naïve Łódź’s naïve÷x NAÏVE", None, "", "x" * 50_000 + " don't", "naïve", "élan\x00élan €élan€ 𝒳élan"] * 3
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int").repartition(2)
    for letters, count in ((1, 1), (5, 3), (4, 9)):
        got = {r.word: r.n for r in variants.word_counts(docs, letters, count).collect()}
        assert got == {w: n for w, n in want.items() if len(w) >= letters and n >= count}
