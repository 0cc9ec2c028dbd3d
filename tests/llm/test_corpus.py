"""Corpus operators against brute force, on small made-up documents with nulls, repeats and odd texts."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentgrid.llm import neardup, passages, phrases, quality, secretscan, tokenfiles, topk, warc
from rentgrid.llm.components import connected_components
from rentgrid.llm.linededup import drop_repeated_lines
from rentgrid.llm.packing import pack_documents, windows_within
from rentgrid.llm.storage import new_folder

NO_ID = (1 << 63) - 1
COLUMNS = "doc_id long, text string, spans string, row int"  # the last two clash with names used inside


def made_up() -> list[tuple]:
    pick = random.Random(4)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 30, 150]))) for _ in range(40)]
    shared = " ".join(pick.choices(words, k=70))
    texts += [texts[1], texts[1].upper(), texts[2] + " more", f"{texts[3]} {shared} end", f"{shared}\n{texts[4]}", shared]
    texts += [f"{t}\n  A common Line of the corpus \n{t[:9]}" for t in texts[5:9]]
    texts += [None, "", " \n\t ", "one", "one", " ".join(pick.choices(words, k=6000)), "a  b\n \x0bc\xa0d"]
    rows = [(i * 3, text, "x", i) for i, text in enumerate(texts)]
    return [*rows, rows[1], (rows[1][0], "another text of the same id", "y", 1), (None, texts[1], None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def ids(rows):
    return [(NO_ID if i is None else i, (text or "").encode()) for i, text, *_ in rows]


def test_lines(docs, rows, empty):
    def key(line):
        return line.strip(b" \t\n\x0b\x0c\r").lower()

    holders = defaultdict(list)
    for i, text in ids(rows):
        for k in {key(line) for line in text.split(b"\n")}:
            if len(k.decode()) >= 20:
                holders[k].append(i)
    last = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    want = sorted((i, b"\n".join(x for x in text.split(b"\n") if last.get(key(x), i) == i).decode()) for i, text in ids(rows))
    got = drop_repeated_lines(docs)
    assert last and got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((NO_ID if r.doc_id is None else r.doc_id, r.text) for r in got.collect()) == want
    assert drop_repeated_lines(empty).count() == 0


def test_passages(docs, rows, empty):
    first, split = {}, [(i, text.split()) for i, text in ids(rows)]
    for i, words in split:
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            first[window] = min(first.get(window, i), i)
    want = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        want.append((i, len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    got = passages.drop_repeated_passages(docs, sketch_bits=20)
    assert sorted((NO_ID if r.doc_id is None else r.doc_id, r.n_removed, r.text) for r in got.collect()) == sorted(want)
    assert any(n for _, n, _ in want) and passages.drop_repeated_passages(empty, sketch_bits=20).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = []
    for i, text in ids(rows):
        words = text.lower().split()
        sets.append((i, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    component = {k: k for k in range(len(sets))}
    for k, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:k]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = component[k], component[j]
                component = {x: new if y == old else y for x, y in component.items()}
    least = defaultdict(lambda: NO_ID)
    for k, (i, _) in enumerate(sets):
        least[component[k]] = min(least[component[k]], i)
    want = sorted((i, len(s), least[component[k]]) for k, (i, s) in enumerate(sets))
    assert sorted((r.doc, r.n_shingles, r.component) for r in neardup.near_duplicates(docs).collect()) == want
    assert neardup.near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_benchmark_passages(spark, docs, rows, empty):
    texts = [text for _, text, *_ in rows]
    items = [(1, " ".join(texts[0].split()[:12])), (2, texts[3].upper()), (3, "one"), (4, None), (None, texts[2]), (12, "no such words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc, r.n_words): (r.n_hit, r["items"]) for r in phrases.benchmark_hits(docs, benchmark).collect()}
    by_text = {text: got[NO_ID if i is None else i, n] for i, text, *_ in rows for n in [len((text or "").replace("\xa0", "-").split())] if (NO_ID if i is None else i, n) in got}
    assert by_text["one"] == (1, ["3"]) and by_text[None] == (0, []) and by_text[texts[3]][1] == ["2"]
    assert sum(hit > 0 for hit, _ in got.values()) >= 5 and phrases.benchmark_hits(empty, benchmark).count() == 0
    assert phrases.benchmark_hits(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_packing_and_token_files(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    tokens = {}
    for i, text, *_ in rows:
        tokens.setdefault(i, []).append(np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes())
    pieces = pack_documents(docs, path, capacity=128).collect()
    assert all(any(t[4 * p.start:4 * (p.start + p.length)] == p.ids for t in tokens[p.doc_id]) for p in pieces)
    assert sum(p.length for p in pieces) == sum(len(t) // 4 for ts in tokens.values() for t in ts)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        assert [a for a, _ in sorted(parts)] == [sum(n for a, n in parts if a < at) for at, _ in sorted(parts)] and sum(n for _, n in parts) <= 128
    assert pack_documents(empty, path).count() == 0
    for unit in ("byte", "bit"):
        folder = new_folder(spark, "tokens-test")
        tokenfiles.write_token_files(docs, folder, path, 0, "leading", unit)
        back = sorted(tokenfiles.read_token_files(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in back] == sorted((i for i, *_ in rows), key=lambda i: NO_ID if i is None else i)
        assert all(bytes(r.ids) in tokens[r.doc_id] for r in back)
        assert [r.start for r in back] == [sum(len(x.ids) // 4 for x in back[:k]) for k in range(len(back))]


def test_windows_are_near_equal():
    pick = random.Random(1)
    sizes = [pick.randint(1, 200) for _ in range(200)]
    sums = [sum(sizes[i] for i in window) for window in windows_within(sizes, 1024)]
    assert max(sums) <= 1024 and max(sums) - min(sums) <= 5


def test_quality_learns_held_out_labels(spark):
    pick = random.Random(2)
    good = [" ".join(pick.choices(["the", "cat", "house", "tree", "walks", "home"], k=60)) for _ in range(80)]
    bad = [" ".join([pick.choice(["Buy", "Win"])] * 50) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(good + bad), (998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160)] + [(5, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, use=F.col("doc_id") % 3 != 1)).collect()
    assert len(scored) == 162 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id < 80) for r in scored if r.doc_id < 160 and r.doc_id % 3 == 1)


def test_secrets(spark):
    # All credentials here are made up.
    key = hashlib.sha256(b"made up").hexdigest()
    texts = [f"x é password = {key[:12]} and AKIA{'AB12' * 4} then {key[:30]}", "secret: token: abcdef", None, "", "nothing to see"]
    texts += [f"line {i}\nour password={hashlib.md5(str(i).encode()).hexdigest()[:18]} stays" for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc: [(s.kind, s.start, s.end) for s in r.spans] for r in secretscan.find_secrets(docs, secretscan.fit_secrets(docs)).collect()}
    assert [(k, texts[0][a:b][:8]) for k, a, b in found[0] if k != "model"] == [("assign", "password"), ("access", "AKIAAB12"), ("hex", key[:8])]
    assert found[1] == found[2] == found[3] == [] and len(found) == len(texts)


def test_archives_round_trip_and_salvage(spark):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (None, "http://d", "x" * 70_000)]
    folder = new_folder(spark, "archive-test")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    records = warc.read_written(spark, folder).collect()
    assert sorted((r.record_type, r.payload_bytes) for r in records) == [("response", 0), ("response", 9), ("response", 70_000), ("revisit", 9)]
    # Deliberately damaged copies: one byte changed, and one part cut out.
    plain = [warc.page_record(i, "http://x", "2000-01-01T00:00:00Z", b"payload %d" % i, None) for i in range(5)]
    zipped = [zlib.compressobj(6, zlib.DEFLATED, 31) for _ in plain]
    members = [z.compress(record) + z.flush() for z, record in zip(zipped, plain, strict=True)]
    for parts in (plain, members):
        broken = [*parts[:1], parts[1][:60] + bytes([parts[1][60] ^ 255]) + parts[1][61:], parts[2], parts[3][:80], parts[4]]
        if parts is plain:
            broken[1] = parts[1].replace(b"payload 1", b"payload X")
        got = list(warc.salvaged(b"".join(broken)))
        assert [r.get("payload") for r in got if not r["error"]] == [b"payload 0", b"payload 2", b"payload 4"]
        at = np.cumsum([0, *map(len, broken)])
        assert [(r["start"], r["end"]) for r in got if r["error"]] == [(at[1], at[2]), (at[3], at[4])]


def test_top_k_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 60)
    monkeypatch.setattr(topk, "LEAF_VECTORS", 8)
    draw = np.random.default_rng(3)
    vectors = {i: draw.normal(size=6).round(2).tolist() for i in range(150)} | {i: [0.5] * 6 for i in range(150, 200)}
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [1.0] * 6), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 200, 20):
        best = sorted((-int(whole[q] @ whole[c]), c) for c in whole if c != q)[:20]
        want += [(q, rank + 1, c, -score) for rank, (score, c) in enumerate(best)]
    assert sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 20 == 0).collect())) == want
