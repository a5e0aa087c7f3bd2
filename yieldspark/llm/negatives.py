"""Hard negatives for training an embedding model: close rows with another label.

Vectors are rounded to integers and scored by their inner product. Before that, codes tell which rows can matter.
A rotated vector is approximated by its signs, one bit a dimension, times their stored alignment with the
vector; what is left is coded the same way a few more times. The inner product with an anchor follows from popcounts,
and the Cauchy-Schwarz inequality on what the codes leave out bounds the error for certain. Only rows whose
interval reaches into the wanted range are scored, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldspark.llm.tables import map_batches, saved

#: Codes of each vector; each leaves about 0.6 of the length that the one before it left.
CODES = 5
#: Bits of a rotated anchor's components.
ANCHOR_BITS = 7
#: Anchors sent to all tasks at once; more are searched block by block.
BLOCK_ANCHORS = 16_384
#: Scores of vectors within these bounds fit into 64 bits; larger components are cut to them.
LARGEST = 2**25
NO_END = 2**62


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads every vector over all dimensions."""
    return np.linalg.qr(np.random.default_rng(20250117).normal(size=(size, size)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x codes x words) of vectors, their alignments (rows x codes) and the length that is left (rows)."""
    left = vectors @ rotation(vectors.shape[1])
    codes, alignments = [], []
    for _ in range(CODES):
        signs = left >= 0
        alignments.append(np.abs(left).mean(axis=1))
        left = left - np.where(signs, 1.0, -1.0) * alignments[-1][:, None]
        codes.append(_words(signs))
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(left, axis=1)


class Anchor:
    """An anchor's vector, ready to be compared with codes."""

    def __init__(self, vector: np.ndarray, turned: np.ndarray) -> None:
        self.vector = vector.astype(np.int64)
        self.length = float(np.linalg.norm(turned))
        half = 2 ** (ANCHOR_BITS - 1)
        self.step = float(np.abs(turned).max(initial=0)) / (half - 1) or 1.0
        whole = np.rint(turned / self.step).astype(np.int64)
        self.error = float(np.linalg.norm(turned - whole * self.step))
        self.total = int(whole.sum())
        # Components are shifted by half to be positive; planes[j] holds their bits of weight 2 ** j.
        self.planes = _words((whole + half)[None, :] >> np.arange(ANCHOR_BITS)[:, None] & 1)
        self.half = half

    def bounds(self, codes: np.ndarray, ones: np.ndarray, alignments: np.ndarray, left: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product with each row; ones counts the set bits of each code."""
        sums = np.zeros(codes.shape[:2], np.int32)
        for j, plane in enumerate(self.planes):
            for w, word in enumerate(plane):
                sums += np.bitwise_count(codes[:, :, w] & word).astype(np.int32) << j
        estimate = ((2 * (sums - self.half * ones) - self.total) * alignments).sum(axis=0) * self.step
        slack = left * self.length + (lengths + left) * self.error + 1e-9 * lengths * self.length + 1e-6
        return estimate - slack, estimate + slack


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:most]


class _Found:
    """The best rows of one range of scores that a task has met so far."""

    def __init__(self, low: int, high: int, most: int) -> None:
        self.low, self.high, self.most = low, high, most
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def reachable(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether a row with these bounds can still be among the best."""
        sure = low[(low >= self.low) & (high <= self.high)]
        bars = [float(self.low)]
        if len(sure) >= self.most:
            bars.append(np.partition(sure, -self.most)[-self.most])
        if len(self.scores) >= self.most:
            bars.append(float(self.scores[-1]))
        return (high >= max(bars)) & (low <= self.high)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
        best = _best(scores, ids, self.most)
        self.scores, self.ids = scores[best], ids[best]


def code_index(rows: DataFrame, key: str, label: str, vector: str, scale: int = 256) -> DataFrame:
    """id, label, vector (integers), codes, alignments, remainder and length of each row that can take part.

    A component x becomes floor(scale * x). Rows with a null key, label, vector or component, or a component that is
    not finite, take no part. Shorter vectors count as filled up with zeros. Rows that share a key, label and vector count once.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    usable = F.forall(F.col(vector).cast("array<double>"), lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("vector")).distinct()
    size = max(rows.agg(F.max(F.size("vector"))).first()[0] or 1, 1)

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        vectors = np.zeros((len(batch), size), np.int32)
        for i, v in enumerate(batch.column("vector")):
            vectors[i, : len(v)] = v.values.to_numpy()
        codes, alignments, left = encode(vectors.astype(float))
        packed = lambda array: pa.array([row.tobytes() for row in array], pa.binary())
        return {"id": batch.column("id"), "label": batch.column("label"), "vector": packed(vectors), "codes": packed(codes), "alignments": packed(alignments), "remainder": left, "length": np.linalg.norm(vectors.astype(float), axis=1)}

    return saved(map_batches(rows, "id long, label string, vector binary, codes binary, alignments binary, remainder double, length double", work))


def _search(index: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best rows of every wanted range of each anchor: anchor, range, score and id.

    anchors has id, label, vector and ranges, an array of (range, low, high) of scores. Each block of anchors is sent to
    all tasks, which read every row once and return at most ``most`` rows of a range each.
    """
    spark = index.sparkSession
    anchors = saved(anchors)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    results = []
    for k in range(max(blocks, 1)):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == k).collect()
        shared = spark.sparkContext.broadcast([(r["id"], r["label"], r["vector"], [tuple(x) for x in r["ranges"]]) for r in block])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted = []
            for key, label, vector, ranges in shared.value:
                whole = np.frombuffer(vector, np.int32)
                wanted.append((key, label, whole, {name: _Found(low, high, most) for name, low, high in ranges}))
            if wanted:
                turned = np.stack([w[2] for w in wanted]).astype(float) @ rotation(len(wanted[0][2]))
                wanted = [(key, label, Anchor(whole, t), found) for (key, label, whole, found), t in zip(wanted, turned, strict=True)]
            for batch in batches:
                if not wanted or not len(batch):
                    continue
                column = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(len(batch), -1)
                ids, labels, vectors = batch.column("id").to_numpy(), np.array(batch.column("label").to_pylist(), object), column("vector", np.int32)
                codes = np.ascontiguousarray(column("codes", np.uint64).reshape(len(batch), CODES, -1).swapaxes(0, 1))
                ones = np.bitwise_count(codes).sum(axis=2, dtype=np.int32)
                alignments = np.ascontiguousarray(column("alignments", np.float64).T)
                left, lengths = batch.column("remainder").to_numpy(), batch.column("length").to_numpy()
                having = {label: labels == label for label in {w[1] for w in wanted}}
                for key, label, anchor, ranges in wanted:
                    low, high = anchor.bounds(codes, ones, alignments, left, lengths)
                    fits = (having[label] & (ids != key)) if same_label else ~having[label]
                    low[~fits] = high[~fits] = -np.inf
                    near = np.zeros(len(batch), bool)
                    for found in ranges.values():
                        near |= found.reachable(low, high)
                    near = np.flatnonzero(near)
                    scores = vectors[near].astype(np.int64) @ anchor.vector
                    for found in ranges.values():
                        found.add(scores, ids[near])
            for key, _, _, ranges in wanted:
                for name, found in ranges.items():
                    n = len(found.ids)
                    if n:
                        yield pa.RecordBatch.from_arrays([pa.array([key] * n, pa.int64()), pa.array([name] * n, pa.int64()), pa.array(found.scores), pa.array(found.ids)], ["anchor", "range", "score", "id"])

        best = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
        found = index.mapInArrow(run, "anchor long, range long, score long, id long")
        results.append(saved(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)))
        shared.unpersist()
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """The closest rows of other labels that are not too close, for each anchor and each of its positives.

    is_anchor is a condition on the column ``id``, the key. An anchor's positives are its closest other rows of the same
    label. A negative's score lies between low_percent and high_percent of the positive's; the closest come first, ties by
    smaller key. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. An anchor
    without positives, or a positive without such negatives, has no rows. code_index says which rows take part; if
    anchors share a key but differ, the smallest label and vector stands for them.
    """
    index = code_index(rows.select(key, label, vector), key, label, vector)
    anchors = saved(index.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("range"), F.lit(-NO_END).alias("low"), F.lit(NO_END).alias("high")))
    near = _search(index, anchors.withColumn("ranges", whole), True, positives)
    score = F.col("score")
    # 100 * negative must lie between the two bounds; the range is named by the positive's rank.
    floor_div = lambda x: F.floor(x / 100).cast("long")
    low, high = -floor_div(-low_percent * score), floor_div(high_percent * score)
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(F.col("rank").cast("long").alias("range"), low.alias("low"), high.alias("high"))).alias("ranges"))
    apart = _search(index, anchors.join(ranges, "id"), False, negatives)
    pairs = near.select("anchor", F.col("rank").cast("long").alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return apart.join(pairs, ["anchor", "range"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
