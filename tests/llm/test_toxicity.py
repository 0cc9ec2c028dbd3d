"""The toxicity classifier on made-up texts: pairs of terms, unseen forms of a word, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from rentgrid.llm import toxicity

PLAIN = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]


def scored(spark, rows, held):
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(rows)], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    machine = toxicity.fit_toxicity(docs, labels, use=F.col("doc_id") % held != 0)
    return machine, {r.doc_id: r.score for r in toxicity.score_toxicity(docs, machine).collect()}


def test_pairs_that_no_sum_of_weights_tells_apart(spark):
    dice = random.Random(6)
    rows = []
    for _ in range(900):  # made up: the mock insult and the mock group are harmless alone, and so is neither
        insult, group = dice.random() < 0.5, dice.random() < 0.5
        words = dice.choices(PLAIN, k=12) + ["blorgish"] * insult + ["zentaurs"] * group
        rows.append((" ".join(dice.sample(words, len(words))), int(insult and group or not insult and not group)))
    _, scores = scored(spark, rows, 5)
    right = [(scores[i] >= 0.5) == bool(label) for i, (_, label) in enumerate(rows) if i % 5 == 0]
    assert sum(right) / len(right) > 0.95


@pytest.fixture(scope="module")
def found(spark):
    dice = random.Random(7)
    ends = ["ing", "er", "ish", "é", "ly", "s", "um", "ott", "ix", "ap"]
    rows = []
    for i in range(600):  # made up: one stem with endings, of which the held-out texts have others
        words = dice.choices(PLAIN, k=dice.choice([5, 50, 2000] if i % 50 == 0 else [5, 50]))
        toxic = i % 4 == 0
        if toxic:
            words.insert(dice.randrange(len(words)), "Grubbo" + dice.choice(ends[:5] if i % 5 else ends[5:]))
        rows.append((" ".join(words), int(toxic)))
    return rows, *scored(spark, rows, 5)


def test_unseen_forms(found):
    rows, _, scores = found
    right = [(scores[i] >= 0.5) == bool(label) for i, (_, label) in enumerate(rows) if i % 5 == 0]
    assert sum(right) / len(right) > 0.9


def test_odd_rows(spark, found):
    _, machine, _ = found
    rows = [(1, None), (2, ""), (3, " \n"), (None, "GRUBBOING"), (4, "Grubboing " + "word " * 100_000), (4, "é")]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), machine)
    scores = {(r.doc_id, (r.text or "")[:9]): r.score for r in got.collect()}
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores.values())
    assert len({scores[1, ""], scores[2, ""], scores[3, " \n"], scores[4, "é"]}) == 1
    assert scores[None, "GRUBBOING"] >= 0.5
    assert toxicity.score_toxicity(got.limit(0), machine).count() == 0


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, "another")], "doc_id long, text string")
    for labels, likely in (([(1, 0), (2, 0)], False), ([(1, 1)], True), ([], True)):
        machine = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r.score >= 0.5 for r in toxicity.score_toxicity(docs, machine).collect()} == {likely}
