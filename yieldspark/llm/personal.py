"""Personal data in texts: patterns, and a skip-chain random field that finds further mentions of what they found.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The same number often comes back in another form
that no pattern fits. So the words with a digit or an @ of each document form a graph: neighbours are linked, and so are
words with the same digits or the same letters, however far apart. Pattern matches are given; loopy message passing
gives the labels of the other words, with weights that are learnt by hiding some matches.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.llm.tables import map_batches, read, saved

KINDS = ("email", "ip", "card", "phone")
#: Documents with matches, and words of each at most, from which the weights are learnt.
LEARN_TEXTS, LEARN_WORDS = 4_000, 500
#: Features of a word, out of so many.
MARKS, FEATURES = 4, 1024
ROUNDS = 12
#: Weight of equal labels on words with equal digits or letters before anything is learnt.
SAME_LABEL = 12.0
#: A word gets a label from this probability on.
SURE = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BEFORE_AT = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGITS = re.compile("[^0-9]+")
_SPAN = "array<struct<kind:string,start:int,end:int>>"
_WORDS = "array<struct<start:int,end:int,kind:int,beside:boolean,same:int,features:array<int>>>"
_SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_WORDS_ARROW = pa.list_(pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("beside", pa.bool_()), ("same", pa.int32()), ("features", pa.list_(pa.int32())),
]))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """All pattern matches as (kind, start, end), by kind and place. Time follows the length of the text."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        domain, local = _DOMAIN.match(text, at), text[free:at]
        start = free + len(local.rstrip(_BEFORE_AT))
        free = at + 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


@lru_cache(maxsize=65536)
def _hashed(*parts: object) -> int:
    value = 0
    for byte in repr(parts).encode("utf-8", "surrogatepass"):
        value = (value * 1_000_003 + byte) % 2_147_483_647
    return value % FEATURES


def words(text: str, spans: list[tuple[str, int, int]]) -> list[dict[str, object]]:
    """The words that may be personal data, with their label (0: none), links and features.

    beside: no other word lies between this one and the one before. same: the last word before with the same last seven digits
    or, with an @, the same letters; -1 if there is none. Shorter numbers repeat by chance.
    """
    labelled = sorted((start, end, KINDS.index(kind) + 1) for kind, start, end in spans)
    found, last, place, before = [], {}, 0, 0
    for m in _WORD.finditer(text):
        inner = m[0].rstrip(".,;:!?\"'#$%*&|<>[]{}=(+-/\\")
        start = m.end() - len(m[0].lstrip(".,;:!?\"'#$%*&|<>[]{}=)-/\\"))
        end = max(m.start() + len(inner), start)
        while place < len(labelled) and labelled[place][1] <= start:
            place += 1
        kind = labelled[place][2] if place < len(labelled) and labelled[place][0] < end else 0
        word = text[start:end]
        digits = _DIGITS.sub("", word)
        key = digits[-7:] if len(digits) >= 7 else word.lower() if "@" in word else None
        shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", word))[:40]
        marks = ["shape", shape], ["digits", min(len(digits), 20)], ["check", 13 <= len(digits) <= 19 and luhn(digits)], ["any"]
        found.append({
            "start": start, "end": end, "kind": kind, "beside": bool(found) and not text[before : m.start()].strip(),
            "same": last.get(key, -1), "features": [_hashed(*mark) for mark in marks],
        })
        before = m.end()
        if key:
            last[key] = len(found) - 1
    return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))


class Field:
    """Weights of the random field: features by label, and a table of label pairs for each kind of link."""

    def __init__(self) -> None:
        self.single = np.zeros((FEATURES, len(KINDS) + 1))
        self.pairs = np.stack([np.zeros((len(KINDS) + 1,) * 2), SAME_LABEL * np.eye(len(KINDS) + 1)])

    def marginals(self, features: np.ndarray, given: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word's labels, and of each link's label pairs.

        given holds known labels, else -1; links has a row (first word, second word, kind) each.
        """
        own = self.single[features].sum(axis=1)
        known = np.flatnonzero(given >= 0)
        own[known] = -50.0
        own[known, given[known]] = 0.0
        a, b, table = links[:, 0], links[:, 1], self.pairs[links[:, 2]]
        to_b, to_a = np.zeros((len(links), own.shape[1])), np.zeros((len(links), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, b, to_b)
            np.add.at(belief, a, to_a)
            new_b = _log_sum((belief[a] - to_a)[:, :, None] + table, 1)[:, 0]
            new_a = _log_sum((belief[b] - to_b)[:, None, :] + table, 2)[:, :, 0]
            to_b, to_a = new_b - _log_sum(new_b, 1), new_a - _log_sum(new_a, 1)
        belief = own.copy()
        np.add.at(belief, b, to_b)
        np.add.at(belief, a, to_a)
        both = (belief[a] - to_a)[:, :, None] + (belief[b] - to_b)[:, None, :] + table
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
        return np.exp(belief - _log_sum(belief, 1)), both / both.sum(axis=(1, 2), keepdims=True)

    def fit(self, texts: list[list[dict[str, object]]], steps: int = 150) -> Field:
        """Learn the weights from words whose labels are known, with half of the labels hidden at a time.

        A word without a match that repeats a matched one has no known label: it may be what the patterns miss.
        """
        features, labels, links = graph(texts)
        known = np.array([bool(word["kind"]) or kinds == {0} for text in texts for word, kinds in zip(text, group_kinds(text), strict=True)], bool)
        sure = known[links[:, :2]].all(axis=1) if len(links) else known[:0]
        draw, start, seen = np.random.default_rng(11), self.pairs.copy(), [np.zeros_like(self.single), np.zeros_like(self.pairs)]
        for _ in range(steps if len(labels) else 0):
            given = np.where(known & (draw.random(len(labels)) < 0.5), labels, -1)
            one, two = self.marginals(features, given, links)
            one[np.arange(len(labels)), labels] -= 1
            two[np.arange(len(links)), labels[links[:, 0]], labels[links[:, 1]]] -= 1
            one[~known], two[~sure] = 0, 0
            slopes = [0.01 * self.single, 0.01 * (self.pairs - start)]
            np.add.at(slopes[0], features, np.repeat(one[:, None, :], features.shape[1], axis=1))
            np.add.at(slopes[1], links[:, 2], two)
            for weights, slope, total in zip((self.single, self.pairs), slopes, seen, strict=True):
                total += slope**2
                weights -= 0.5 * slope / np.sqrt(total + 1e-9)
        return self


def group_kinds(text: list[dict[str, object]]) -> list[set[int]]:
    """For each word, the labels of all words with the same digits or letters; the sets are shared."""
    kinds: list[set[int]] = []
    for word in text:
        kinds.append(kinds[word["same"]] if word["same"] >= 0 else set())
        kinds[-1].add(word["kind"])
    return kinds


def graph(texts: list[list[dict[str, object]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and links of the words of several texts, numbered through."""
    features, labels, links, start = [], [], [], 0
    for text in texts:
        for i, word in enumerate(text, start):
            features.append(word["features"])
            labels.append(word["kind"])
            if word["beside"]:
                links.append((i - 1, i, 0))
            if word["same"] >= 0:
                links.append((start + word["same"], i, 1))
        start += len(text)
    return np.array(features, np.int64).reshape(start, MARKS), np.array(labels, np.int64), np.array(links, np.int64).reshape(-1, 3)


def further_spans(texts: list[list[dict[str, object]]], field: Field) -> list[list[tuple[str, int, int]]]:
    """For each text, the spans that the field adds: words that lead by links of equal digits or letters to a pattern match.

    Neighbouring words with one label are one span.
    """
    features, labels, links = graph(texts)
    chances, _ = field.marginals(features, np.where(labels > 0, labels, -1), links) if len(labels) else (np.zeros((0, 1)), None)
    found, start = [], 0
    for text in texts:
        kinds, spans, open_ = group_kinds(text), [], None
        for i, word in enumerate(text):
            best = int(chances[start + i].argmax())
            new = not word["kind"] and best and chances[start + i, best] >= SURE and best in kinds[i]
            if new and open_ == best and word["beside"]:
                spans[-1] = (spans[-1][0], spans[-1][1], word["end"])
            elif new:
                spans.append((KINDS[best - 1], word["start"], word["end"]))
            open_ = best if new else None
        found.append(spans)
        start += len(text)
    return found


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column of docs by matches and spans: pattern matches, and these with the further mentions found.

    Both list kind, start and end (code points, end exclusive) by kind and place. Texts without a match have no spans:
    there is nothing that they could mention again. A null text has none either. Other columns are passed on; columns with
    the added names are replaced. Repeated rows have equal results.
    """
    others = [c for c in docs.columns if c.lower() not in (text.lower(), "matches", "spans")]
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    kind = rows.schema["row"].dataType.simpleString()

    def match(batch: pa.RecordBatch) -> dict[str, object]:
        texts = [body.decode("utf-8", "replace") for body in batch.column("body").to_pylist()]
        spans = [pattern_spans(t) for t in texts]
        found = [words(t, s) if s else [] for t, s in zip(texts, spans, strict=True)]
        return {"row": batch.column("row"), "matches": _as_spans(spans), "words": pa.array(found, _WORDS_ARROW)}

    matched = saved(map_batches(rows, f"row {kind}, matches {_SPAN}, words {_WORDS}", match))
    learn = matched.where(F.size("words").between(1, LEARN_WORDS)).select("words", F.xxhash64("words").alias("order"))
    field = Field().fit([r["words"] for r in learn.orderBy("order").limit(LEARN_TEXTS).collect()])
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def extend(batch: pa.RecordBatch) -> dict[str, object]:
        matches = [[(s["kind"], s["start"], s["end"]) for s in spans] for spans in batch.column("matches").to_pylist()]
        more = further_spans(batch.column("words").to_pylist(), shared.value)
        spans = [sorted(a + b, key=lambda s: (KINDS.index(s[0]), *s[1:])) for a, b in zip(matches, more, strict=True)]
        return {"row": batch.column("row"), "matches": batch.column("matches"), "spans": _as_spans(spans)}

    return map_batches(matched, f"row {kind}, matches {_SPAN}, spans {_SPAN}", extend).select("row.*", "matches", "spans").drop("_")


def _as_spans(spans: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in spans], _SPAN_ARROW)


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches of each kind, their digest, and all spans."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("matches", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select("doc_id", *map(count, KINDS), F.sha2(listed("matches"), 256).alias("base_sha256"), listed("spans").alias("spans"))
