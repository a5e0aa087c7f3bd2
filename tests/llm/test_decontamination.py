import re

from yieldspark.llm import decontamination
from yieldspark.llm.decontamination import find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def hits(text, items, width):
    """Every place at which every window of every item stands."""
    words, found = plain_words(text), set()
    for item, body in items:
        own = plain_words(body)
        n = min(width, len(own))
        for k in range(len(own) - n + 1) if own else ():
            found |= {(str(item), i, i + n - 1) for i in range(len(words) - n + 1) if words[i : i + n] == own[k : k + n]}
    return len(words), found


def test_passages_equal_brute_force(spark, docs, no_docs, monkeypatch):
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] % 3 == 0 and len(r["text"] or "") < 20_000}
    long = next(t for t in texts.values() if len(plain_words(t)) > 80)
    items = [(1, " ".join(long.split()[5:30]).upper()), (2, "it's"), (3, "w1"), (4, None), (5, "?!"), (6, "w1 w2"), (7, long), (8, "same same same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = docs.where("doc_id % 3 = 0 and (text is null or length(text) < 20000)")
    for block in (decontamination.BLOCK_BYTES, 40):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        for r in find_passages(rows, benchmark, 10).select("doc_id", "n_words", "passages").collect():
            n, want = hits(texts[r["doc_id"]], items, 10)
            assert (r["n_words"], {(p["item"], p["first"], p["last"]) for p in r["passages"]}) == (n, want)
            for p in r["passages"]:
                span = texts[r["doc_id"]][p["start"] : p["end"]]
                assert plain_words(span) == plain_words(texts[r["doc_id"]])[p["first"] : p["last"] + 1]
    assert find_passages(rows, benchmark.limit(0)).where("size(passages) > 0").count() == 0
    assert find_passages(no_docs, benchmark).count() == 0


def test_letters_whose_bytes_look_like_spaces(spark):
    # Made-up sentences; in UTF-8 their letters à, х and 酠 hold the bytes A0 and 85.
    items = [(1, "il va à la gare à midi et revient à la maison"), (2, "хлеб и воздух"), (3, "酠 a b")]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in items], "doc_id long, text string")
    for r in find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        _, want = hits(r["text"], items, 10)
        assert want and {(p["item"], p["first"], p["last"]) for p in r["passages"]} == want


def test_tasks_are_sent_each_text_once(spark, monkeypatch):
    sent, plain = [], decontamination.map_batches
    monkeypatch.setattr(decontamination, "map_batches", lambda df, *rest: sent.append(df.columns) or plain(df, *rest))
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, Text string")
    found = find_passages(docs, spark.createDataFrame([(1, "two")], "item_id long, text string"), text="text")
    assert [(r["doc_id"], r["n_words"], len(r["passages"])) for r in found.orderBy("doc_id").collect()] == [(1, 3, 1), (2, 0, 0)]
    assert sent == [["row", "n_words", "passages"]]
