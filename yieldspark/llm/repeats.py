"""Removal of long passages that stand anywhere else in the corpus, byte for byte.

Texts are parsed into phrases that start where a rolling hash is the smallest of its neighbourhood, so equal
passages are parsed alike wherever they stand. Sorting the phrases by what follows them brings equal
continuations together, as a suffix array of the parse does: a phrase whose continuation stands twice needs
no look inside. Only at the edges of repeated passages, and once for each distinct repeated phrase, are the
positions inside phrases sorted as well, as a suffix array of the dictionary does. Order matters only as
far as the length searched for, so suffixes are sorted by fingerprints of that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldspark.llm.tables import map_batches, read, saved
from yieldspark.llm.text import BLOCK, range_hash, running_hash, short_hash

#: Bytes of the rolling hash, and the least length to search for as a multiple of the neighbourhood.
ROLL, LEAST = 12, 100


def neighbourhood(length: int) -> int:
    """Positions among which a phrase start has the smallest hash.

    A repeated passage of ``length`` bytes then holds a phrase start, between one and two neighbourhoods
    from its own start, that is chosen by bytes inside the passage only.
    """
    return (length - ROLL + 3) // 3 - 10


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over each window of width values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def phrase_starts(sums: np.ndarray, width: int, ends: list[int]) -> np.ndarray:
    """Positions whose rolling hash is the smallest of some window of width positions; sums: see running_hash.

    Windows that reach across the end of a text, given in ends, do not count.
    """
    n = len(sums) - ROLL
    if n < width:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    rolling = (short_hash(sums, at, at + ROLL) >> np.uint64(32)).astype(np.uint32)
    least = _sliding(rolling, width, np.minimum)
    for end in ends:
        least[max(0, end - width - ROLL + 2) : end] = 0
    padded = np.concatenate([np.zeros(width - 1, np.uint32), least, np.zeros(width - 1, np.uint32)])
    return np.flatnonzero(_sliding(padded, width, np.maximum) == rolling)


def _groups(texts: list[bytes]) -> Iterator[list[int]]:
    group, size = [], 0
    for i, text in enumerate(texts):
        if group and size + len(text) > BLOCK:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(text)
    if group:
        yield group


def phrases(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For blocks of texts: text number, start and size of each phrase, and three hashes.

    The next-bytes hash covers what every repeated passage around the phrase start shares; the continuation
    hash covers all passages of ``length`` bytes that begin in the phrase; the surroundings hash covers all that
    decides how the passages around the phrase start are parsed.
    """
    width = neighbourhood(length)
    after = length - 2 * width + 2
    for group in _groups([t if len(t) >= length else b"" for t in texts]):
        # A very long text is read in slices; each sees enough on both sides to choose the same phrase starts.
        whole = b"".join(texts[i] for i in group if len(texts[i]) >= length)
        owners = np.array([i for i in group if len(texts[i]) >= length], np.int64)
        ends = np.cumsum([len(texts[i]) for i in owners])
        for low in range(0, len(whole), 2 * BLOCK):
            high = min(low + 2 * BLOCK, len(whole))
            first, last = max(0, low - 5 * width), min(len(whole), high + 3 * width + length)
            sums = running_hash(np.frombuffer(whole, np.uint8, last - first, first))
            begins = np.concatenate([[0], ends[:-1]])
            at = np.union1d(phrase_starts(sums, width, (ends[(ends > first) & (ends < last)] - first).tolist()) + first, begins[(begins >= first) & (begins < last)])
            text = np.searchsorted(ends, at, side="right")
            stop = np.minimum(np.append(at[1:], last), ends[text])
            use = (at >= low) & (at < high) & (at + after <= ends[text])
            at, text, stop = at[use], text[use], stop[use]
            until = np.minimum(stop - 1 + length, ends[text])
            left, right = np.maximum(at - 4 * width, begins[text]), np.minimum(at + length + 2 * width, ends[text])
            around = range_hash(sums, left - first, right - first) + (at - left).astype(np.uint64)
            at, until = at - first, until - first
            yield owners[text], at + first - begins[text], stop - at - first, range_hash(sums, at, at + after), range_hash(sums, at, until), around


def passage_hashes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the passages of the given length that begin at the sorted positions in starts."""
    found = [np.zeros(0, np.uint64)]
    for low in range(0, len(text), BLOCK):
        own = starts[np.searchsorted(starts, low) : np.searchsorted(starts, low + BLOCK)] - low
        if len(own):
            sums = running_hash(np.frombuffer(text, np.uint8, min(BLOCK + length, len(text) - low), low))
            found.append(range_hash(sums, own, own + length))
    return np.concatenate(found)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of size positions lie in one of the ranges [start, end)."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(ends, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def _unpack(marks: pa.Scalar, size_bits: int) -> tuple[np.ndarray, ...]:
    """Start and end of marked phrases; whether their continuation is repeated, whether they stand for it, and
    whether the places that share their next bytes have different surroundings."""
    packed = np.array(marks.values, np.int64) if marks.is_valid else np.zeros(0, np.int64)
    start = packed >> (size_bits + 3)
    return start, start + ((packed >> 3) & ((1 << size_bits) - 1)), (packed & 2) > 0, (packed & 1) > 0, (packed & 4) > 0


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Replace the text column of docs by n_bytes, removed and kept.

    A byte of a text (UTF-8, null as empty) is removed if a string of ``length`` bytes that covers it also
    starts anywhere else in the corpus, the same text included. Strings do not reach across texts, and are
    judged on the input, so every copy goes. removed lists the removed ranges, as start and end in bytes, none
    touching another; kept is what remains, as bytes. Repeated rows count as copies of each other. Other
    columns are passed on, and ones with the added names are replaced. length must be at least 100.
    """
    if length < LEAST:
        raise ValueError(f"length must be at least {LEAST}, not {length}")
    width = neighbourhood(length)
    # No phrase is as long as twice the length searched for.
    size_bits = max(10, (2 * length).bit_length())
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body")
    others = F.struct(*[c for c in docs.columns if c.lower() not in (text.lower(), "n_bytes", "removed", "kept")])
    # Repeated rows share a key and their marks; they count as several texts because each is parsed.
    key = F.xxhash64(others, text).alias("key")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for owner, start, size, near, rest, around in phrases(batch.column("body").to_pylist(), length):
                columns = [near.view(np.int64), rest.view(np.int64), (around >> np.uint64(32)).astype(np.int32), keys[owner], start << size_bits | size]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["near", "rest", "around", "key", "at"])

    parsed = docs.select(key, body).mapInArrow(parse, "near long, rest long, around int, key long, at long")
    order = Window.partitionBy("near").orderBy("rest", "key", "at")
    before, after = F.lag("rest").over(order), F.lead("rest").over(order)
    whole = Window.partitionBy("near")
    differ = F.min("around").over(whole) != F.max("around").over(whole)
    like = lambda x: F.coalesce(x == F.col("rest"), F.lit(False))
    twice = (
        parsed.select("key", "at", before.isNull().alias("first"), after.isNull().alias("last"), like(before).alias("as_before"), like(after).alias("as_after"), differ.alias("differ"))
        .where("not (first and last)")
        .select("key", (F.shiftleft("at", 3) + F.when(F.col("differ"), 4).otherwise(0) + F.when(F.col("as_before"), 2).when(F.col("as_after"), 3).otherwise(0)).alias("mark"))
    )
    marks = saved(twice.groupBy("key").agg(F.collect_set("mark").alias("marks")))

    def look_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, marked in zip(batch.column("key").to_pylist(), batch.column("body").to_pylist(), batch.column("marks"), strict=True):
                start, end, known, stands, differ = _unpack(marked, size_bits)
                places = len(text) - length + 1
                # No repeated passage has a phrase start there whose next bytes stand only once.
                once = np.setdiff1d(end, start)
                open_ = covered(start - 2 * width + 2, start - width + 2, places) & ~covered(once - 2 * width + 2, once - width + 2, places)
                open_ &= ~covered(start[known], end[known], places)
                # A repeated phrase is needed as a counterpart only where some place like it has other surroundings.
                edge = covered(start[differ] - 2 * width + 2, start[differ] - width + 2, places)
                inside = open_ | edge & covered(start[stands], end[stands], places)
                at = np.flatnonzero(inside)
                if len(at):
                    hashes = passage_hashes(text, at, length).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.where(open_[at], key, 0)), pa.array(np.where(open_[at], at, -1))], ["passage", "key", "at"])

    # Both joins read the same columns, so that Spark shuffles the texts once for the two.
    bodies = docs.select(key, body, others.alias("row"))
    passages = bodies.join(marks, "key").mapInArrow(look_inside, "passage long, key long, at long")
    same = Window.partitionBy("passage").orderBy("key", "at")
    edges = (
        passages.withColumn("other", F.lag("at").over(same).isNotNull() | F.lead("at").over(same).isNotNull())
        .where("other and at >= 0").groupBy("key").agg(F.collect_set("at").alias("edges"))
    )

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        removed, kept = [], []
        for text, marked, edge in zip(batch.column("body").to_pylist(), batch.column("marks"), batch.column("edges"), strict=True):
            start, end, known, *_ = _unpack(marked, size_bits)
            last = max(len(text) - length + 1, 0)
            start, end = start[known], np.minimum(end[known], last)
            extra = np.array(edge.values, np.int64) if edge.is_valid else np.zeros(0, np.int64)
            begins = np.concatenate([start[start < end], extra])
            if not len(begins):
                removed.append([])
                kept.append(text)
                continue
            gone = covered(begins, np.concatenate([end[start < end], extra + 1]) + length - 1, len(text))
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            removed.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return {"row": batch.column("row"), "n_bytes": [len(t) for t in batch.column("body").to_pylist()], "removed": spans, "kept": pa.array(kept, pa.binary())}

    rows = bodies.join(marks, "key", "left").join(edges, "key", "left").select("row", "body", "marks", "edges")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return map_batches(rows, schema, cut).select("row.*", "n_bytes", "removed", "kept")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that stand elsewhere too."""
    found = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
