import zlib
from collections import Counter, defaultdict

import numpy as np

from yieldspark.llm.sharding import greedy_cuts, shard_documents, smallest_capacity


def test_smallest_capacity_is_the_smallest():
    draw = np.random.default_rng(3)
    for _ in range(50):
        ends = np.cumsum(draw.integers(1, 50, draw.integers(1, 40)))
        shards = int(draw.integers(1, 8))
        best = smallest_capacity(ends, shards)
        assert greedy_cuts(ends, best, shards)[-1] == len(ends)
        assert best == -(-int(ends[-1]) // shards) or greedy_cuts(ends, best - 1, shards)[-1] < len(ends)


def test_shards_hold_all_rows_once_with_gapless_slots(docs):
    got = shard_documents(docs, 6).collect()
    rows = docs.collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r["doc_id"] for r in rows)
    homes, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        body = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 8, zlib.crc32(body))
        homes[body].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(len(x) == 1 for x in homes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    groups = Counter()
    for r in got:
        groups[r["text"] or ""] += r["size"]
    largest = max(groups.values())  # the made-up long text is over a fair share and stands alone
    assert sizes[next(iter(homes[max(groups, key=groups.get).encode()]))] == largest
    others = [v for v in sizes.values() if v != largest]
    assert len(others) == 5 and max(others) - sum(others) / 5 < sorted(groups.values())[-2]


def test_even_groups_give_near_equal_shards(spark):
    sizes = shard_documents(spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id) as text"), 24).groupBy("shard").sum("size").collect()
    assert len(sizes) == 24 and max(r[1] for r in sizes) - min(r[1] for r in sizes) <= 24 * 18


def test_no_rows(no_docs):
    assert shard_documents(no_docs, 4).count() == 0
