"""Benchmark passages in documents, found with one automaton over the benchmark's word windows.

Benchmark texts and documents are normalised to lower-case words separated by single spaces. Every window
of consecutive benchmark words is a pattern of an Aho-Corasick automaton, which reads each document once;
matches are mapped back to words and to character offsets of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.llm.tables import map_batches, read

#: Bytes of benchmark text in one automaton; a larger benchmark is searched in blocks of this size.
BLOCK_BYTES = 4_000_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_ORIGINAL_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SPANS = "array<struct<item:string,first:int,last:int,start:int,end:int>>"


def normalise(text: bytes) -> str:
    """The words of a UTF-8 text, lower-cased, each between single spaces; a character stands for a byte."""
    return " " + b" ".join(text.translate(_LOWER).split()).decode("latin-1") + " "


def window_patterns(items: list[tuple[str, bytes]], width: int) -> dict[str, set[str]]:
    """The benchmark's windows of width words, with the items that hold each; a shorter item is one window."""
    found: dict[str, set[str]] = {}
    for item, text in items:
        # Only at spaces: other characters that str.split() takes for white space are bytes of letters here.
        words = [word for word in normalise(text).split(" ") if word]
        for k in range(max(1, len(words) - width + 1) if words else 0):
            found.setdefault(" " + " ".join(words[k : k + width]) + " ", set()).add(item)
    return found


def word_places(text: str) -> list[tuple[int, int]]:
    """Character offsets [start, end) of the words of a text, as normalise counts them."""
    return [m.span() for m in _ORIGINAL_WORD.finditer(text)]


def _blocks(items: Iterator[tuple[str, bytes]]) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    for item in items:
        if block and size + len(item[1]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item[1])
    yield block


_SPANS_ARROW = pa.list_(pa.struct([("item", pa.string()), *[(c, pa.int32()) for c in ("first", "last", "start", "end")]]))
_automata: dict[str, ahocorasick.Automaton] = {}


def _automaton(key: str, patterns: dict[str, set[str]]) -> ahocorasick.Automaton:
    if key not in _automata:
        _automata.clear()
        machine = ahocorasick.Automaton()
        for window, items in patterns.items():
            machine.add_word(window, (len(window), window.count(" ") - 1, sorted(items)))
        machine.make_automaton()
        _automata[key] = machine
    return _automata[key]


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text") -> DataFrame:
    """Add n_words and passages to docs: the benchmark windows that occur in each text.

    benchmark has item_id and text. passages lists, by place, the item and the numbers of the first and last
    word of each occurrence (words from 0), and its character offsets [start, end) in the original text. Null texts have no words; null item ids are named ``null``;
    items that share an id count as one. Existing columns with the added names are replaced.
    """
    spark = docs.sparkSession
    items = ((str(r["item_id"]) if r["item_id"] is not None else "null", bytes(r["text"])) for r in benchmark.where("text is not null").select("item_id", F.col("text").cast("binary")).toLocalIterator())
    others = [c for c in docs.columns if c.lower() not in ("n_words", "passages")]
    rows = docs.select(F.struct(*others).alias("row"), F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("passages"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, passages {SPANS}"
    # The text is read from its row: beside it, tasks would hold and return every text twice.
    place = [c.lower() for c in others].index(text.lower())
    for block in _blocks(items):
        shared = spark.sparkContext.broadcast((uuid.uuid4().hex, window_patterns(block, width)))

        def search(batch: pa.RecordBatch, shared=shared) -> dict[str, object]:
            machine = _automaton(*shared.value) if shared.value[1] else None
            counts, found = [], []
            bodies = pc.struct_field(batch.column("row"), [place]).cast(pa.binary())
            for body, before in zip(bodies, batch.column("passages"), strict=True):
                body = body.as_py() or b""
                plain = normalise(body)
                spans, places = [], None
                word, at = 0, 1
                for end, (length, n, names) in machine.iter(plain) if machine else ():
                    start = end - length + 2
                    # Ends rise, but a short window can start before a long one: count from the last place or back.
                    word += plain.count(" ", at, start) if start >= at else -plain.count(" ", start, at)
                    at = start
                    places = places or word_places(body.decode("utf-8", "replace"))
                    span = {"first": word, "last": word + n - 1, "start": places[word][0], "end": places[word + n - 1][1]}
                    spans += [{"item": x, **span} for x in names]
                counts.append(plain.count(" ") - 1 if len(plain) > 2 else 0)
                found.append((before.as_py() or []) + spans)
            return {"row": batch.column("row"), "n_words": pa.array(counts, pa.int64()), "passages": pa.array(found, _SPANS_ARROW)}

        rows = map_batches(rows, schema, search)
    return rows.select("row.*", "n_words", "passages")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside benchmark passages, and the items they come from."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, tables_dir, "benchmark")).select("doc_id", "n_words", "passages")
    covered = F.aggregate(
        F.sort_array(F.transform("passages", lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last")))),
        F.struct(F.lit(0).alias("n"), F.lit(-1).alias("until")),
        lambda a, p: F.struct(
            (a["n"] + F.greatest(F.lit(0), p["last"] - F.greatest(p["first"] - 1, a["until"]))).alias("n"),
            F.greatest(a["until"], p["last"]).alias("until"),
        ),
        lambda a: a["n"].cast("long"),
    )
    items = F.array_sort(F.array_distinct("passages.item"))
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )
