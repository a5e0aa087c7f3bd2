import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from yieldspark.llm.mixing import document_sizes, mix_sources, source_targets


def shared_out(sizes, weights, share, most):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_sources_come_near_their_targets(docs):
    sizes = document_sizes(docs).withColumnRenamed("doc_id", "doc_key").where("size < 5000")
    rows = {r["doc_id"]: r for r in docs.collect() if words(r["text"]) < 5000}
    source_sizes = Counter()
    for r in sizes.collect():
        source_sizes[r["source"]] += r["size"]
    want = shared_out(source_sizes, (5, 2, 1), 1.5, 2)
    targets = {r["source"]: r["target"] for r in source_targets(sizes, (5.0, 2.0, 1.0), 1.5, 2).collect()}
    assert targets == pytest.approx(want)
    mix = mix_sources(sizes).orderBy("total").collect()
    taken, times = Counter(), Counter()
    for r in mix:
        assert r["size"] == words(rows[r["doc_key"]]["text"])
        taken[r["source"]] += r["size"]
        times[r["doc_key"]] += 1
    assert max(times[k] for k in times if k > 2) <= 2  # rows 0 to 2 are there twice
    assert all(abs(taken[s] - want[s]) <= 700 for s in want)
    assert 0 <= 1.5 * sum(source_sizes.values()) - sum(taken.values()) <= 700
    assert [r["total"] for r in mix] == [sum(x["size"] for x in mix[: i + 1]) for i in range(len(mix))]
    assert mix == mix_sources(sizes.repartition(3)).orderBy("total").collect()


def test_the_mix_keeps_its_proportions_all_along(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_key"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"), F.lit(10).cast("long").alias("size"))
    mix = mix_sources(docs, (1.0, 1.0), 0.5).orderBy("total").collect()
    seen = defaultdict(int)
    for i, r in enumerate(mix, 1):
        seen[r["source"]] += 1
        assert abs(seen["a"] - i / 2) <= 2


def test_no_rows(no_docs):
    assert mix_sources(document_sizes(no_docs).withColumnRenamed("doc_id", "doc_key")).count() == 0
