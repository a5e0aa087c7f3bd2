import math

import numpy as np
from pyspark.sql import functions as F

from yieldspark.llm.negatives import ANCHOR_BITS, Anchor, encode, hard_negatives, rotation

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def brute_force(rows, every, positives, negatives, low, high):
    usable = {}
    for key, label, vector, *_ in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = (label, [math.floor(256 * x) for x in np.array(vector, np.float32).astype(float).tolist()])
    found = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), b) for b, (_, v) in usable.items() if b != a)
        for score, b in [s for s in scores if usable[s[1]][0] == label][:positives]:
            fit = [s for s in scores if usable[s[1]][0] != label and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            found += [(a, b, rank + 1, c, -score, -s) for rank, (s, c) in enumerate(fit)]
    return sorted(found)


def made_rows(n, size, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, size))
    vectors = centres[draw.integers(0, 6, n)] * 0.1 + draw.normal(size=(n, size)) * 0.1
    vectors[::9] = vectors[0]
    rows = [(i, int(draw.integers(0, 3)), v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [None] * size, [math.nan] * size, [math.inf] * size, [], [0.0] * size, [0.5], [-1.0] * size]
    rows += [(n + i, 1, v, "x", 1) for i, v in enumerate(odd)] + [(10 * n, None, [0.1] * size, "x", 1), (None, 1, [0.1] * size, "x", 1)]
    return rows + rows[:5]


def test_equals_brute_force(spark):
    for n, size, every in ((300, 16, 5), (400, 70, 7)):
        rows = made_rows(n, size, n)
        df = spark.createDataFrame(rows, SCHEMA).repartition(3)
        got = hard_negatives(df, F.col("id") % every == 0, 4, 3, 50, 95)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, every, 4, 3, 50, 95)


def test_bounds_hold_and_are_tight():
    draw = np.random.default_rng(3)
    for size in (1, 3, 64, 100):
        vectors = np.floor(draw.normal(size=(500, size)) * 60)
        codes, alignments, left = encode(vectors)
        codes = codes.swapaxes(0, 1)
        anchor = Anchor(vectors[7], vectors[7] @ rotation(size))
        assert len(anchor.planes) == ANCHOR_BITS
        lengths = np.linalg.norm(vectors, axis=1)
        low, high = anchor.bounds(codes, np.bitwise_count(codes).sum(axis=2), alignments.T, left, lengths)
        scores = vectors @ vectors[7]
        assert (low <= scores).all() and (scores <= high).all()
        assert np.median(high - low) < 0.4 * anchor.length * np.median(lengths) + 1


def test_no_rows_and_no_partners(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.col("id") % 2 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0, 2.0], "x", 1), (1, 2, [1.0, 2.0], "x", 1)], SCHEMA)
    assert hard_negatives(alone, F.col("id") % 2 == 0).count() == 0
