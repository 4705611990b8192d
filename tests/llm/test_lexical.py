"""Ranked search against a plain loop over all documents, and against SQL."""

import math
import random
import re
from collections import Counter

import pytest

from fieldwork.llm import lexical
from tests.conftest import data_dir, rows_of
from tests.llm.frames import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, df = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * len(counted) // total
            parts = (math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores.append((-sum(parts), doc))
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:k])]
    return sorted(out)


def test_search_matches_a_plain_loop(spark):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(90)] + ["É", "naïve", "Ünder", "X9"]
    text = lambda n: "-".join(chance.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    texts = [None, "", "...", *(text(chance.randint(1, 60)) for _ in range(400)), text(40_000)]
    texts += texts[3:60]
    # The long query has more terms than one machine word has bits.
    queries = [(1, text(5)), (2, " ".join(words)), (3, None), (4, "nothing here"), (5, "W0 w0 w1"), (6, text(300))]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical.search(documents(spark, texts).selectExpr("*", "1 as item", "2 as score", "3 as n"), asked, k=15)
    assert sorted(map(tuple, found.collect())) == expected(list(enumerate(texts)), queries, 15)


def test_queries_in_blocks_give_the_same(spark, monkeypatch):
    docs = documents(spark, ["a b c", "b c d", "c d e", "a"])
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b c", "e d", "a"])], "item_id long, text string")
    whole = sorted(map(tuple, lexical.search(docs, asked).collect()))
    blocks = list(lexical.blocks(asked, 2))
    assert len(blocks) > 1
    assert sorted(tuple(r) for b in blocks for r in lexical.ranked(docs, b, 20).collect()) == whole


def test_empty_tables_and_missing_ids(spark):
    docs = documents(spark, ["a b", "a b", "a b", "c"], ids=[7, None, 7, 1])
    asked = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [(r["rank"], r["doc_id"]) for r in lexical.search(docs, asked).orderBy("rank").collect()] == [(1, 7), (2, 7), (3, None)]
    assert lexical.search(docs.limit(0), asked).count() == lexical.search(docs, asked.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, duck, scale):
    assert rows_of(lexical.benchmark_search(spark, data_dir(scale)).toPandas()) == rows_of(duck(data_dir(scale)).sql(lexical.BENCHMARK_SEARCH_SQL).df())
