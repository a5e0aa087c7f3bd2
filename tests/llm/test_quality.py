import re
from collections import Counter

import numpy as np

from yieldspark.llm import quality
from yieldspark.llm.quality import COUNTS, judge_quality, log_probabilities, word_facts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_equal_brute_force(docs, no_docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = judge_quality(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        want = plain_counts(texts[r["doc_id"]])
        assert tuple(r[c] for c in COUNTS) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["kept"] and r["base_failed"])
    assert judge_quality(no_docs).count() == 0


def test_probabilities_after_a_context_add_up_to_one():
    draw = np.random.default_rng(2)
    before, word = draw.geometric(0.2, (2, 3000)).clip(0, 63).astype(np.uint64)
    pairs, counts = np.unique(before << np.uint64(32) | word, return_counts=True)
    words, facts = word_facts(pairs, counts)
    times = np.array([*((counts == k).sum() for k in (1, 2, 3, 4)), len(counts)])
    for context in np.unique(before):
        # A pair that was never seen has the count 0.
        following = context << np.uint64(32) | words
        seen = np.array([dict(zip(pairs.tolist(), counts.tolist(), strict=True)).get(p, 0) for p in following.tolist()])
        with np.errstate(divide="ignore"):  # a word that only begins pairs has no probability
            assert abs(np.exp(log_probabilities(following, seen, words, facts, times)).sum() - 1) < 1e-9


def test_ranges_do_not_change_perplexity(spark, docs, monkeypatch):
    rows = docs.select("doc_id", "lang", "text")
    found = []
    for size in (1 << 25, 100_000):
        monkeypatch.setattr(quality, "RANGE_BYTES", size)
        found.append(sorted((r["doc_id"], round(r["log_perplexity"], 6)) for r in judge_quality(rows).collect()))
    assert found[0] == found[1] and len({p for _, p in found[0]}) > 100


def test_shuffled_words_are_less_likely(spark):
    draw = np.random.default_rng(7)
    phrases = [" ".join(f"w{k}" for k in draw.integers(0, 900, 4)) for _ in range(300)]
    texts = [" ".join(draw.choice(phrases, 40, replace=False)) for _ in range(200)]
    rows = [(i, "en", t) for i, t in enumerate(texts)] + [(900, "en", " ".join(draw.permutation(texts[0].split())))]
    judged = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert judged[900]["log_perplexity"] > 1.5 * judged[0]["log_perplexity"] and not judged[900]["kept"]


def test_text_unlike_its_language_is_rejected(spark):
    draw = np.random.default_rng(4)
    words = ["the", "rain", "in", "spain", "falls", "mainly", "on", "a", "plain", "of", "green", "hills"]
    good = [(i, "en", " ".join(draw.choice(words, 80))) for i in range(300)]
    bad = [(900, "en", " ".join("".join(map(chr, draw.integers(97, 123, 7))) for _ in range(80)))]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(good + bad, "doc_id long, lang string, text string")).collect()}
    assert not kept.pop(900) and sum(kept.values()) >= 298


def test_labelled_texts_are_told_apart(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = judge_quality(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text"))
    times = Counter((r["quality"], r["kept"]) for r in judged.where("not base_failed").join(labels, "doc_id").collect())
    assert times[0, False] >= 0.6 * (times[0, False] + times[0, True]) > 0
    assert times[1, True] >= 0.9 * (times[1, False] + times[1, True]) > 0
