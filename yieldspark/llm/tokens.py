"""Token counts of whole texts without encoding most of them.

A byte-level BPE tokenizer first splits a text into pre-tokens and then merges the bytes of each. The
vocabulary strings that encode alone as one token are found once, with the tokenizer itself; a pre-token
equal to one of them counts as one, and only the distinct others are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yieldspark.llm.tables import map_batches, read

#: The split pattern of byte-level BPE tokenizers.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that this pattern and the tokenizer put into the same classes in every Unicode version.
SETTLED = regex.compile(r"[\x00-\u0557\u2010-\u2027\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*+")
KNOWN_MOST = 400_000
LONG = 1 << 20


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that are one pre-token and encode alone as one token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = [s for s in (tokenizer.decode([i], skip_special_tokens=False) for i in ids) if "\ufffd" not in s]
    alone = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, alone, strict=True) if len(e.ids) == 1 and PRE_TOKENS.fullmatch(s) and PRE_TOKENS.findall(s) == [s])


class TokenCounter:
    """Counts tokens as the tokenizer's own encode does, without begin or end tokens."""

    def __init__(self, definition: str, whole: Iterable[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)

    def _merge(self, pre_tokens: set[str]) -> None:
        missing = [p for p in pre_tokens if p not in self.known]
        if len(self.known) + len(missing) > KNOWN_MOST:
            self.known = dict(self.whole)
            missing = [p for p in pre_tokens if p not in self.known]
        for k in range(0, len(missing), 10_000):
            words = missing[k : k + 10_000]
            encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            self.known.update(zip(words, np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)).tolist(), strict=True))

    def count(self, text: str) -> int:
        if any(t in text for t in self.added) or not (text.isascii() or SETTLED.fullmatch(text)):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) <= LONG:
            found = PRE_TOKENS.findall(text)
            self._merge(set(found))
            return sum(map(self.known.__getitem__, found))
        total, found = 0, []
        for match in PRE_TOKENS.finditer(text):
            found.append(match[0])
            if len(found) == 100_000:
                self._merge(set(found))
                total, found = total + sum(map(self.known.__getitem__, found)), []
        self._merge(set(found))
        return total + sum(map(self.known.__getitem__, found))


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(definition, whole)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Replace the text column of docs by n_bytes and n_tokens; null texts count as empty.

    The tokenizer file is read here and sent to the workers; its size is that of the vocabulary. The
    strings of special tokens inside a text count as those tokens, which is the library's default.
    Other columns are passed on; ones named n_bytes or n_tokens are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        counter = _counter(*shared.value)
        texts = batch.column("_text")
        return {"row": batch.column("row"), "n_bytes": pa.compute.binary_length(texts).cast("int64"), "n_tokens": [counter.count(t.as_py().decode("utf-8", "replace")) for t in texts]}

    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    rows = docs.select(F.struct(*kept, F.lit(0).alias("_")).alias("row"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))
    counted = map_batches(rows, f"row {rows.schema['row'].dataType.simpleString()}, n_bytes long, n_tokens long", count)
    return counted.select("row.*", "n_bytes", "n_tokens").drop("_")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"), file)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
