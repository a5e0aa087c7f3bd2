from collections import Counter

import numpy as np
import pytest

from yieldspark.llm import repeats, text
from yieldspark.llm.repeats import remove_repeats


def plain_rest(texts, length):
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
        yield [tuple(x) for x in edges.tolist()], bytes(np.frombuffer(t, np.uint8)[~gone])


@pytest.mark.parametrize("length", [400, 120])
def test_removed_ranges_equal_brute_force(spark, docs, length):
    rows = [r for r in docs.collect() if len(r["text"] or "") < 20_000]
    long = next(r["text"] for r in rows if len(r["text"] or "") > 1500)
    rows = [(r["doc_id"], r["text"]) for r in rows]
    rows += [(2000 + k, "q" * k + long[k * 7 : k * 7 + length - 3 + k]) for k in range(8)]  # just under and over the length
    texts = [(t or "").encode() for _, t in rows]
    want = Counter((i, len(t), *map(str, x)) for (i, _), t, x in zip(rows, texts, plain_rest(texts, length), strict=True))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), length).collect()
    assert Counter((r["doc_id"], r["n_bytes"], str([tuple(x) for x in r["removed"]]), str(bytes(r["kept"]))) for r in got) == want


def test_long_texts_are_parsed_alike_in_slices(monkeypatch):
    draw = np.random.default_rng(6)
    body = draw.integers(97, 101, 30_000, dtype=np.uint8).tobytes()
    whole = [np.concatenate(x) for x in zip(*repeats.phrases([b"short", body], 400), strict=True)]
    monkeypatch.setattr(repeats, "BLOCK", 1000)
    sliced = [np.concatenate(x) for x in zip(*repeats.phrases([b"short", body], 400), strict=True)]
    assert all((a == b).all() for a, b in zip(whole, sliced, strict=True))
    at = np.arange(0, 29_000, 7)
    pieces = repeats.passage_hashes(body, at, 400)
    monkeypatch.setattr(repeats, "BLOCK", text.BLOCK)
    assert (pieces == repeats.passage_hashes(body, at, 400)).all()


def test_no_rows(no_docs):
    assert remove_repeats(no_docs).count() == 0


def test_long_passages_have_long_phrases(spark):
    draw = np.random.default_rng(8)
    made = lambda n: draw.integers(97, 123, n, dtype=np.uint8).tobytes().decode()
    shared = made(9000)
    texts = [made(3000) + shared + made(2000), made(500) + shared, made(9000), made(700) + shared[:3999], made(40) + shared[2000:6000]]
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4000).collect()
    want = dict(enumerate(plain_rest([t.encode() for t in texts], 4000)))
    assert {r["doc_id"]: ([tuple(x) for x in r["removed"]], bytes(r["kept"])) for r in got} == want
