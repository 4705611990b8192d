"""Removal of repeated runs of lines against a plain loop."""

import random

from fieldwork.llm.line_dedup import remove_repeated_lines
from tests.llm.frames import documents


def brute_force(texts):
    first, covered = {}, [set() for _ in texts]
    for d, text in enumerate(texts):
        lines = (text or "").split("\n")
        for i in range(len(lines) - 2):
            home = first.setdefault(tuple(lines[i : i + 3]), (d, i))
            if home != (d, i):
                start = max(i, home[1] + 3) if home[0] == d else i
                covered[d] |= set(range(start, i + 3))
    return [None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in c) for t, c in zip(texts, covered, strict=True)]


def test_matches_a_plain_loop(spark):
    pick = random.Random(3)
    texts = [None, "", "a\nb", "a\na\na\na\na\na", "x\ny\nz\n", "x\ny\nz\n"]
    texts += ["\n".join(pick.choice("abc") for _ in range(pick.randint(1, 12))) for _ in range(60)]
    docs = documents(spark, texts)
    out = remove_repeated_lines(docs)
    assert out.columns == [*docs.columns, "lines_removed"]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == dict(enumerate(brute_force(texts)))


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark, ["a\nb\nc\nd"] * 2 + ["q"], ids=[4, 4, 4])
    assert sorted(r["text"] for r in remove_repeated_lines(docs).collect()) == ["a\nb\nc\nd", "a\nb\nc\nd", "q"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
