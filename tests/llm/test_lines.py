from collections import defaultdict

from yieldspark.llm.lines import remove_shared_lines

SPACES = " \t\n\x0b\x0c\r"


def test_lines_on_enough_sites_go(docs, no_docs):
    for sites in (2, 4, 6):
        rows = docs.collect()
        spread = defaultdict(set)
        for r in rows:
            for line in (r["text"] or "").split("\n"):
                spread[line.strip(SPACES)].add(r["source"])
        want = {}
        for r in rows:
            lines = None if r["text"] is None else r["text"].split("\n")
            kept = lines and [x for x in lines if not x.strip(SPACES) or len(spread[x.strip(SPACES)]) < sites]
            want[r["doc_id"]] = (None, 0, 0) if lines is None else ("\n".join(kept), sum(bool(x.strip(SPACES)) for x in lines), len(lines) - len(kept))
        got = remove_shared_lines(docs, sites).collect()
        assert len(got) == len(rows)
        assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in got} == want
    assert remove_shared_lines(no_docs).count() == 0
