"""A large group of texts that are alike but mostly not linked, with a few links hidden in it."""

import random

import pyarrow as pa

from rentgrid.llm import neardup


def test_links_inside_a_group_of_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TILE_CLASSES", 20)  # several tiles, as in a larger group
    dice = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(120):  # made up: each text has a run of words of its own, every tenth one a near copy
        own = [f"x{i}y{k}" for k in range(75)]
        rows.append((i, base[:325] + own))
        if i % 10 == 0:
            rows.append((1000 + i, base[:325] + own[:-dice.randint(1, 20)]))
    sets = {i: {tuple(words[k:k + 5]) for k in range(len(words) - 4)} for i, words in rows}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    alike = []
    for i in sets:
        for j in sets:
            if i < j:
                same = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
                alike.append(same)
                if same >= 0.75:
                    parent[max(root(i), root(j))] = min(root(i), root(j))
    assert sum(0.6 < same < 0.75 for same in alike) > 7000
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    got = {r.doc: r.component for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: root(i) for i in sets}


def test_similar_texts_without_links_are_not_paired(spark):
    frame = [f"w{i}" for i in range(330)]
    rows = [(i, i, " ".join(frame + [f"x{i}y{k}" for k in range(70)])) for i in range(150)]  # made up: one frame, own endings
    rows += [(1000 + i, 1000 + i, rows[i][2] + " more") for i in (3, 40)]
    texts = spark.createDataFrame(rows, "node long, component long, text string")
    assert sorted(map(tuple, neardup.possible_links(texts, 75).collect())) == [(3, 1003), (40, 1040)]


def test_every_link_is_among_the_possible_ones():
    dice = random.Random(8)
    sets = {i: set(dice.sample(range(40), dice.randint(1, 36))) for i in range(300)}
    rows = [(shingle, i, i % 7, len(own), place) for i, own in sets.items() for place, shingle in enumerate(sorted(own)) if (len(own) - place) * 100 >= len(own) * 75]
    columns = ["shingle", "node", "component", "n", "place"]
    found = neardup._meeting(pa.table(dict(zip(columns, map(list, zip(*rows))))), 75)
    pairs = set(zip(found.column("a").to_pylist(), found.column("b").to_pylist()))
    links = {(i, j) for i in sets for j in sets if i < j and i % 7 != j % 7 and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert len(links) > 50 and links <= pairs
