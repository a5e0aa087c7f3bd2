import hashlib
import random
import re

from yieldspark.llm.personal import KINDS, document_personal_data, find_personal_data, luhn, pattern_spans

SCHEMA = "doc_id long, text string, spans int, kind string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, *m.span()))
    return found


def test_patterns_match_their_plain_form():
    draw = random.Random(4)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "1", "25", "255", "4", "0", "a", "b.c", "_", "é", "\n", "%", "4111111111111111", "+49 30 1234567", "x@y.de", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 25)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "1 " * 1_500_000, "@" * 3_000_000, "+1" * 1_000_000, "a@b" * 1_000_000, "1." * 1_000_000):
        assert len(pattern_spans(text)) in (0, 250_000)


def made_number(draw, dotted):
    """A made-up phone number, in the form that the pattern knows or in another one."""
    a, b, c = draw.randrange(100, 999), draw.randrange(100, 999), draw.randrange(1000, 9999)
    return f"+1 ({a}) {b}-{c}", f"{a}.{b}.{c}" if dotted else f"{b}-{c}"


def made_texts(n):
    draw, rows, want = random.Random(8), [], {}
    prose = lambda: " ".join(draw.choices(["some", "words", "of", "prose", "7", "3rd", "2024", "item-5", "12,50"], k=draw.randrange(3, 30)))
    for i in range(n):
        first, again = made_number(draw, i % 2)
        other = made_number(draw, True)[0].replace("+", "").replace("(", "").replace(")", "")
        if i % 3 == 0:
            text = f"{prose()} call {first} or {prose()}"
            start = len(text) + 1
            rows.append((i, f"{text} {again}, {prose()}", 1, "x"))
            want[i] = {("phone", start, start + len(again))}
        elif i % 3 == 1:
            rows.append((i, f"{prose()} mail ann{i}@mail.example.com {prose()} 10.0.{i % 250}.1 {prose()}", 1, "x"))
        else:
            rows.append((i, f"{prose()} part {other} {prose()}", 1, "x"))
    return rows, want


def test_finds_other_forms_and_leaves_the_rest(spark):
    rows, want = made_texts(600)
    odd = [(1000, None, None, None), (1001, "", 1, "x"), (None, "10.0.0.1", 1, "x"), (1002, "no " * 50_000 + "10.0.0.1", 1, "x")]
    got = find_personal_data(spark.createDataFrame(rows + odd + odd, SCHEMA).repartition(3))
    assert got.columns == ["doc_id", "kind", "matches", "spans"]
    got, right, added = got.collect(), 0, 0
    assert len(got) == len(rows) + 8
    texts = {r[0]: r[1] or "" for r in rows + odd}
    for r in got:
        matches, spans = [tuple(s) for s in r["matches"]], [tuple(s) for s in r["spans"]]
        assert matches == plain_spans(texts[r["doc_id"]])
        assert set(matches) <= set(spans) and spans == sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))
        more = set(spans) - set(matches)
        right += len(more & want.get(r["doc_id"], set()))
        added += len(more)
    assert right >= 0.9 * len(want) and right >= 0.98 * added


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_documents(spark, sf0001):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    got = document_personal_data(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = plain_spans(texts[r["doc_id"]] or "")
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert set(text.split(",")) - {""} <= set(r["spans"].split(","))
