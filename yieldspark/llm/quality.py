"""Quality rules: plain counts of a text, and its perplexity under a word model of its language.

The model is an interpolated modified Kneser-Ney model over pairs of words, counted over all texts. Pairs
are kept in sorted arrays of packed hashes (32 bits a word), split by a hash of the pair, so that more text
means more ranges and not larger ones, and frequent words are dealt over all ranges. What a range must know
about its words (how often and before how many others they stand) is summed by word and sent back to it. Each
range then adds up its share of every text's log probability. A text is part of the corpus that judges it. A document is rejected if its perplexity lies
outside its language's band.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.llm.tables import map_batches, read, saved
from yieldspark.llm.text import BLOCK, SPACES, mix, shingles, word_hashes

#: Bytes of text whose word pairs one task counts, and bytes of text that are split by range at a time.
RANGE_BYTES, SPLIT_BYTES = 1 << 25, 1 << 23
SYMBOLS = "#*$%&|<>"
#: Distance of a band's bounds from the median, in standard deviations as estimated from the quartile on that side.
BAND = 3.0


def _blocks(texts: list[bytes], languages: list[str | None]) -> Iterator[tuple[str, list[int]]]:
    """Numbers of texts of one language, at most about BLOCK bytes at a time."""
    by_language: dict[str, list[int]] = {}
    for i, language in enumerate(languages):
        by_language.setdefault(language or "", []).append(i)
    for language, numbers in by_language.items():
        block, size = [], 0
        for i in numbers:
            if block and size + len(texts[i]) > BLOCK:
                yield language, block
                block, size = [], 0
            block.append(i)
            size += len(texts[i])
        yield language, block


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word of the texts packed behind the one before it (0 at the start of a text), and its text's number."""
    words, bounds = word_hashes(texts)
    words = words >> np.uint64(32)
    before = np.concatenate([np.zeros(1, np.uint64), words])[: len(words)]
    before[bounds[:-1][np.diff(bounds) > 0]] = 0
    return before << np.uint64(32) | words, np.repeat(np.arange(len(texts)), np.diff(bounds))


def word_facts(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of distinct pairs, and for each: the times it stands before a word; the pairs it begins that
    occur once, twice and more often; the pairs it ends."""
    first, last = pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)
    words, at = np.unique(np.concatenate([first, last]), return_inverse=True)
    begins, ends = at[: len(pairs)], at[len(pairs) :]
    facts = [np.bincount(begins, counts, len(words))]
    facts += [np.bincount(begins[np.minimum(counts, 3) == k], minlength=len(words)) for k in (1, 2, 3)]
    return words, np.stack([*facts, np.bincount(ends, minlength=len(words))]).astype(np.int64)


def log_probabilities(pairs: np.ndarray, counts: np.ndarray, words: np.ndarray, facts: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log probability of the second word of each distinct pair after the first.

    words (sorted) and facts are as in word_facts, over all texts. times has the number of distinct pairs
    that occur once to four times, from which the three discounts follow, and of all distinct pairs.
    """
    y = times[0] / max(times[0] + 2 * times[1], 1)
    discounts = np.array([0.0] + [min(max(k - (k + 1) * y * times[k] / times[k - 1], 0.1), k - 0.1) if times[k - 1] else 0.5 for k in (1, 2, 3)])
    before, word = np.searchsorted(words, pairs >> np.uint64(32)), np.searchsorted(words, pairs & np.uint64(2**32 - 1))
    left_over = discounts[1:] @ facts[1:4][:, before]
    return np.log((counts - discounts[np.minimum(counts, 3)] + left_over * facts[4][word] / times[4]) / facts[0][before])


_PART = "lang string, part int, source int, size long, body binary"
_PART_ARROW = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("source", pa.int32()), ("size", pa.int64()), ("body", pa.binary())])


def _parts(rows: list[tuple[str, int, int, list[np.ndarray]]]) -> pa.Table:
    packed = []
    for lang, part, source, arrays in rows:
        plain = pickle.dumps([np.ascontiguousarray(a) for a in arrays], protocol=5)
        packed.append({"lang": lang, "part": part, "source": source, "size": len(plain), "body": pa.compress(plain, codec="zstd", asbytes=True)})
    return pa.Table.from_pylist(packed, _PART_ARROW)


def _read(table: pa.Table) -> Iterator[tuple[int, list[np.ndarray]]]:
    for source, size, body in zip(*(table.column(c).to_pylist() for c in ("source", "size", "body")), strict=True):
        yield source, pickle.loads(pa.decompress(body, decompressed_size=size, codec="zstd", asbytes=True))


def word_surprise(docs: DataFrame) -> DataFrame:
    """Mean negative log probability of the words of each text that has any.

    docs has key, lang and text (bytes), the result key and surprise.
    """
    n_bytes = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = 1 + n_bytes // RANGE_BYTES

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        sizes: dict[str, int] = {}

        def send(lang: str) -> Iterator[pa.RecordBatch]:
            held = waiting.pop(lang)
            pairs, keys = (np.concatenate(x) for x in zip(*held, strict=True))
            part = mix(pairs) % np.uint64(n_parts)
            order = np.lexsort((pairs, part))
            pairs, keys, cuts = pairs[order], keys[order], np.searchsorted(part[order], np.arange(n_parts + 1, dtype=np.uint64))
            for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                if b > a:
                    own, at = np.unique(keys[a:b], return_inverse=True)
                    arrays = [(pairs[a:b] >> np.uint64(32)).astype(np.uint32), pairs[a:b].astype(np.uint32), own, at.astype(np.uint16 if len(own) < 2**16 else np.uint32)]
                    yield from _parts([(lang, k, 0, arrays)]).to_batches()

        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("key").to_numpy()
            for lang, numbers in _blocks(texts, batch.column("lang").to_pylist()):
                pairs, text = word_pairs([texts[i] for i in numbers])
                waiting.setdefault(lang, []).append((pairs, keys[numbers][text]))
                sizes[lang] = sizes.get(lang, 0) + sum(len(texts[i]) for i in numbers)
                if sizes[lang] > SPLIT_BYTES:
                    yield from send(lang)
                    sizes[lang] = 0
        for lang in list(waiting):
            yield from send(lang)

    def joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        held = [(first.astype(np.uint64) << np.uint64(32) | last, own[at]) for _, (first, last, own, at) in _read(table)]
        pairs, keys = zip(*held, strict=True)
        return np.concatenate(pairs), np.concatenate(keys)

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, part = (k.as_py() for k in key)
        pairs, counts = np.unique(joined(table)[0], return_counts=True)
        words, facts = word_facts(pairs, counts)
        times = np.array([*((counts == k).sum() for k in (1, 2, 3, 4)), len(counts)])
        owner = words % np.uint64(n_parts)
        asked = [(lang, k, part, [words[owner == k].astype(np.uint32), facts[:, owner == k].astype(np.uint32)]) for k in range(n_parts)]
        # The numbers of pairs by times are summed as those of one more word, in a part of its own.
        return _parts([*asked, (lang, -1, part, [np.zeros(1, np.uint32), times[:, None]])])

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, part = (k.as_py() for k in key)
        sources, held = zip(*_read(table), strict=True)
        words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        facts = np.stack([np.bincount(at, row, len(words)) for row in np.concatenate([f for _, f in held], axis=1)]).astype(np.int64)
        ends = np.cumsum([len(w) for w, _ in held])
        return _parts([(lang, source, part, [w, facts[:, at[end - len(w) : end]]]) for source, (w, _), end in zip(sources, held, ends.tolist(), strict=True)])

    def score(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        known = dict(_read(answers))
        times = known.pop(-1)[1][:, 0]
        words, facts = np.concatenate([w for w, _ in known.values()]).astype(np.uint64), np.concatenate([f for _, f in known.values()], axis=1)
        order = np.argsort(words)
        pairs, keys = joined(table)
        pairs, at, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        logs = log_probabilities(pairs, counts, words[order], facts[:, order], times)
        own, text = np.unique(keys, return_inverse=True)
        return pa.table({"key": own, "total": np.bincount(text, logs[at]), "n": np.bincount(text)})

    pairs = docs.mapInArrow(split, _PART)
    answers = pairs.groupBy("lang", "part").applyInArrow(ask, _PART).groupBy("lang", "part").applyInArrow(answer, _PART)
    sums = pairs.groupBy("lang", "part").cogroup(answers.groupBy("lang", "part")).applyInArrow(score, "key long, total double, n long")
    # Repeated rows share a key; their sums and numbers of words grow alike.
    return sums.groupBy("key").agg((-F.sum("total") / F.sum("n")).alias("surprise"))


def text_counts(text: bytes, n_words: int, windows: np.ndarray) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    # A UTF-8 continuation byte does not begin a character.
    data = np.frombuffer(text, np.uint8)
    chars = len(data) - int(((data & 0xC0) == 0x80).sum()) - sum(map(text.count, SPACES_EACH))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    repeated = 0
    if n_words >= 3:
        _, back, times = np.unique(windows, return_inverse=True, return_counts=True)
        if len(times) < len(windows):
            again = np.zeros(n_words, bool)
            for k in range(3):
                again[k : k + len(windows)] |= times[back] > 1
            repeated = int(again.sum())
    return chars, sum(map(text.count, SYMBOLS_EACH)), len(lines) - len(set(lines)), repeated


SPACES_EACH = [SPACES[k : k + 1] for k in range(len(SPACES))]
SYMBOLS_EACH = [c.encode() for c in SYMBOLS]
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Replace the text column of docs (which has lang and text) by counts, log_perplexity and verdicts.

    log_perplexity is that of the word model, a byte of text. base_failed: fewer than 50 words, or more than half of the words in three-word windows that the text
    repeats. kept: the base rules hold and log_perplexity lies in the language's band, the median of the
    texts that pass the base rules plus or minus ``band`` standard deviations, each side with its own, taken
    from its quartile. A null language is a language of its own; null texts count as empty and fail.
    Other columns are passed on; ones with added names are replaced.
    """

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column("_text").to_pylist()
        n_words = np.diff(word_hashes(texts)[1])
        counts = [text_counts(t, n, w) for t, n, w in zip(texts, n_words.tolist(), shingles(texts, 3), strict=True)]
        columns = np.array(counts, np.int64).reshape(-1, 4).T
        return {"row": batch.column("row"), "_lang": batch.column("_lang"), "_key": batch.column("_key"), "_bytes": [len(t) for t in texts], "n_words": n_words, **dict(zip(COUNTS[1:], columns, strict=True))}

    added = {*COUNTS, "log_perplexity", "base_failed", "kept", "text"}
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() not in added]).alias("row"), F.col("lang").alias("_lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text"))
    rows = rows.withColumn("_key", F.xxhash64("row", "_text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, _lang string, _key long, _bytes long, {', '.join(c + ' long' for c in COUNTS)}"
    surprise = word_surprise(rows.select(F.col("_key").alias("key"), F.col("_lang").alias("lang"), F.col("_text").alias("text")))
    counted = map_batches(rows, schema, count).join(surprise.withColumnRenamed("key", "_key"), "_key", "left")
    # By byte, so that a language's long and short words weigh by their length.
    counted = counted.withColumn("log_perplexity", F.coalesce(F.col("surprise") * F.col("n_words") / F.col("_bytes"), F.lit(0.0)))
    scored = saved(counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = scored.where("not base_failed").groupBy(F.col("_lang").alias("_of")).agg(quartiles.alias("q"))
    low, middle, high = (F.col("q")[k] for k in range(3))
    # Texts that are all alike have no spread, but their sums may differ in the last digits.
    reach = lambda side: band * F.greatest(side / 0.6745, F.lit(1e-6))
    inside = F.col("log_perplexity").between(middle - reach(middle - low), middle + reach(high - middle))
    judged = scored.join(F.broadcast(bands), F.col("_lang").eqNullSafe(F.col("_of")), "left")
    return judged.select("row.*", *COUNTS, "log_perplexity", "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    judged = judge_quality(read(spark, tables_dir, "documents").select("doc_id", "lang", "text"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "log_perplexity", "lang")
