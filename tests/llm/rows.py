"""Small documents for the corpus tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, copy int"


def made_documents(n=120, seed=5):
    """Made-up texts: copies, near copies, shared passages and lines, odd white space, empty and null texts."""
    draw = random.Random(seed)
    words = ["Alpha", "beta,", "gamma", "delté", "über", "x", "y2k", "it's", "漢字", "end.", "#tag", "||", "😀"] + [f"w{i}" for i in range(300)]
    text = lambda k: "".join(draw.choice(words) + draw.choice([" "] * 12 + ["\n", "\t", "  ", " ", "\r\n"]) for _ in range(k))
    texts = [text(draw.choice([1, 3, 5, 8, 60, 150, 300])) for _ in range(n)]
    passage, line = text(90), "All rights reserved by the example press."
    for i in range(0, n, 7):
        texts[i] = texts[i] + passage + text(5)
    for i in range(0, n, 5):
        texts[i] = texts[i] + "\n" + line + "\n" + line + "\n" + text(20)
    copies = [texts[draw.randrange(n)] for _ in range(n // 4)]
    near = []
    for t in (texts[draw.randrange(n)] for _ in range(n // 3)):
        parts = t.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        near.append(" ".join(parts))
    odd = [None, None, "", " ", "\n\n", "a", "same same same same same same same same", "ab" * 700, "z" * 1500, "<|endoftext|> <|endoftext|>x", "\x00\x1f nul", " ".join(f"long{i % 977}" for i in range(30_000))]
    rows = [(i, t, draw.choice(["en", "de", None]), draw.choice(["a", "b", "b", "b", "c", "é", None]), None, "old", 1) for i, t in enumerate(texts + copies + near + odd)]
    return rows + rows[:3]
