import os

from tokenizers import Tokenizer

from yieldspark.llm.tokens import PRE_TOKENS, SETTLED, count_tokens


def _file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(docs, no_docs):
    tokenizer = Tokenizer.from_file(_file())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = count_tokens(docs, _file()).collect()
    assert len(got) == docs.count()
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))
    assert count_tokens(no_docs, _file()).count() == 0


def test_settled_characters_split_as_in_the_library():
    split = Tokenizer.from_file(_file()).pre_tokenizer.pre_tokenize_str
    settled = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000 and SETTLED.fullmatch(chr(c))]
    assert len(settled) > 30_000
    for c in settled:
        text = f"a{c}1{c}!{c} {c}"
        assert [x[1] for x in split(text)] == [m.span() for m in PRE_TOKENS.finditer(text)], hex(ord(c))
