"""Removed bytes against a loop over all strings."""

import random

import pytest

from fieldwork.llm.repeats import RUNS, remove_repeats, settle
from tests.llm.frames import documents


def brute_force(texts, length=100):
    first, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in first:
                gone[i : i + length] = b"\1" * length
            first.add(raw[i : i + length])
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_loop_over_all_strings(spark, seed):
    pick = random.Random(seed)
    def word():
        return "".join(pick.choice("abcdé") for _ in range(pick.randint(1, 7)))

    parts = [" ".join(word() for _ in range(n)) for n in (20, 21, 22, 30, 40, 60, 90, 25)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, parts[0] * 4]
    for _ in range(70):
        text = " ".join(pick.choice(parts) if pick.random() < 0.6 else word() * pick.randint(1, 30) for _ in range(pick.randint(1, 6)))
        if pick.random() < 0.5:
            at = pick.randrange(len(text))
            text = text[:at] + "X" + text[at + 1 :]
        texts.append(text)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(documents(spark, texts)).collect()}
    assert found == dict(enumerate(brute_force(texts)))


def test_repeated_and_missing_ids(spark):
    long = " ".join(map(str, range(60)))
    rows = remove_repeats(documents(spark, [long, long, long, "x" + long], ids=[None, 5, 5, 5])).collect()
    assert sum(r["n_removed"] > 0 for r in rows) == 2  # one of the two texts with id 5, and the row without an id
    assert remove_repeats(documents(spark, [])).count() == 0


def test_runs_of_a_single_string_are_settled_without_comparing_cores(spark):
    rows = [(1, 7, doc, 0, 5, 1, 5) for doc in (3, 4)] + [(1, 8, 5, 0, 9, 1, 9), (None, None, 6, 0, 2, 1, 0)]
    runs = spark.createDataFrame(rows, RUNS)
    for single, cut in ((False, {3, 5}), (True, set())):
        spans, open_ = settle(runs, True, 100, single)
        assert sorted(map(tuple, spans.collect())) == [(4, 0, 5, 105), (6, 0, 2, 102)]
        assert {r["doc"] for r in open_.collect()} == cut
