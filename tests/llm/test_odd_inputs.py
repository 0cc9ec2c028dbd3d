"""Corpus operators on inputs that need a path of their own: huge numbers, rare letters, odd archives, unnamed secrets."""

import gzip
import hashlib
import os
import random
import string

import numpy as np
import pytest

from rentgrid.llm import secretscan, tokens, topk, warc


def test_search_skips_closed_branches_and_agrees_with_brute_force():
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(30, 16)) * 64
    vectors = np.floor(centres[pick.integers(30, size=4000)] + pick.normal(size=(4000, 16)))
    ids, asked = pick.permutation(4000).astype(np.int64), slice(0, 50)
    tree = topk.BoxTree(ids, vectors)
    scores, found = tree.search(ids[asked], vectors[asked], np.full(50, topk.NONE + 1), 5)
    full = (vectors[asked] @ vectors.T).astype(np.int64)
    full[np.arange(50), np.arange(50)] = topk.NONE
    order = np.lexsort((np.broadcast_to(ids, full.shape), -np.maximum(full, topk.NONE + 1)))[:, :5]
    assert (found == ids[order]).all() and (scores == np.take_along_axis(full, order, 1)).all()
    assert tree.scanned < 50 * tree.is_leaf.sum() / 2


def test_scores_above_double_precision_are_exact(spark):
    rows = [(i, [float(i), 1.0]) for i in range(40)] + [(90, [3_000_001.0, 1.0]), (91, [3_000_000.0, 0.015625])]
    best = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), topk.F.col("vec_id") >= 90, k=1).collect()
    product = (3_000_001 * 64) * (3_000_000 * 64) + 64
    assert product > 2 ** 53 and {(r.query_id, r.vec_id, r.score) for r in best} == {(90, 91, product), (91, 90, product)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", "dropped"), ("byte_bpe_50k.json", "leading")])
def test_every_common_letter_is_encoded_as_by_the_tokenizer(name, spaces):
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), spaces)
    letters = [chr(i) for i in range(1, 0x3000) if chr(i).isalpha()]
    texts = [f"a {c}b{c} x{c}. {c},\n{c} \n\n A" for c in letters]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == [x.ids for x in whole]


def test_archives_of_one_member_and_other_digests_are_read():
    records = [warc.page_record(i, "http://x", "2000-01-01T00:00:00Z", b"payload %d" % i, None) for i in range(5)]
    member = gzip.compress(b"".join(records))
    got = list(warc.salvaged(b"junk" + member))
    assert [r.get("payload") for r in got] == [None] + [b"payload %d" % i for i in range(5)] and got[0]["error"]
    assert {(r["start"], r["end"]) for r in got[1:]} == {(4, 4 + len(member))}

    bare = warc.sha1_base32(b"payload 0").encode()
    for kind in ("sha256", "md5"):
        stated = f"{kind}:{hashlib.new(kind, b'payload 0').hexdigest()}".encode()
        assert [r["error"] for r in warc.salvaged(records[0].replace(b"sha1:" + bare, stated))] == [None]
        assert [bool(r["error"]) for r in warc.salvaged(records[1].replace(b"sha1:" + warc.sha1_base32(b"payload 1").encode(), stated))] == [True]


def test_field_finds_secrets_that_no_pattern_names(spark):
    """All texts and credentials here are made up for the test."""
    pick = random.Random(2)
    words = ["".join(pick.choices(string.ascii_lowercase, k=pick.randint(2, 9))) for _ in range(500)]

    def text(line: str) -> str:
        return "\n".join([" ".join(pick.choices(words, k=12)), line, " ".join(pick.choices(words, k=12))])

    def value() -> str:
        return "".join(pick.choices(string.ascii_letters + string.digits, k=32))

    known = [(i, text(f'{pick.choice(["password", "token", "api_key"])} = "{value()}"' if i % 2 else "nothing")) for i in range(400)]
    model = secretscan.fit_secrets(spark.createDataFrame(known, "doc_id long, text string"))
    new = [(i, text(f'credential = "{value()}"' if i % 2 else "nothing = here")) for i in range(200)]
    spans = {r.doc: [s for s in r.spans if s.kind == "model"] for r in secretscan.find_secrets(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    found = [i for i, own in spans.items() if own]
    right = [i for i in found if i % 2]
    assert len(right) >= 80 and len(right) >= 0.9 * len(found)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_words_at_line_ends_are_encoded_apart():
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "leading")
    texts = ["One end.\nNext line", "\nOne", "end \nNext", "end\n\nNext", "end \n\nNext\n", "end\r\n\r\nNext \n", "a\n b", "\n", "end\t\nİ"]
    assert encoder.encode(texts) == encoder._whole(texts)
    assert "end.\nNext" not in encoder.known and "end." in encoder.known
