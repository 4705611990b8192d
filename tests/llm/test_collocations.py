"""Phrases against a plain count of all of them, and against SQL."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldwork.llm import collocations as c
from tests.conftest import data_dir, rows_of


def expected(rows, support, best):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        kept, ranked = {p: a for p, a in found.items() if len(p) > 1 and a >= support}, []
        for p, a in kept.items():
            if any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in kept.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


def texts():
    chance = random.Random(3)
    words = ["the", "The", "of", "a", "é", "Ünit", "x\u00a0y", *(f"w{i}" for i in range(40))]
    line = lambda n: "".join(w + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in chance.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    rows = [(chance.choice(["en", "en", "de", None]), line(chance.randint(0, 80)) + "one two three four five six") for _ in range(300)]
    return [*rows, ("en", None), ("en", ""), ("fr", " \t..."), ("en", line(30_000)), *[("und", "copy of a copy")] * 30]


@pytest.mark.parametrize(("support", "best"), [(12, 2000), (40, 9)])
def test_phrases_match_a_plain_count(spark, support, best):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "lang string, text string, rank int, n int, hash int").repartition(7)
    assert sorted(map(tuple, c.collocations(docs, support, best).collect())) == expected(rows, support, best)


def test_rows_dealt_anew_at_each_reading_lose_no_phrase(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(6, F.expr("uuid()"))
    assert sorted(map(tuple, c.collocations(docs, 12, 2000).collect())) == expected(rows, 12, 2000)


def test_each_frequent_phrase_is_spelled_once(spark, monkeypatch):
    """However many tasks have a phrase; only the totals come once a task."""
    written, keep = [], c.stored
    monkeypatch.setattr(c, "stored", lambda df, job: written.append((job, keep(df, job))) or written[-1][1])
    docs = spark.createDataFrame([("en", "one two three four five six")] * 400, "lang string, text string").repartition(8)
    counts = c.phrase_counts(docs, 100).where("words > 0")
    spelled = [df.where("words > 0") for job, df in written if job == "spelled_phrases"]
    assert len(spelled) == 1 and spelled[0].count() == counts.count() == 6 + 5 + 4 + 3 + 2


def test_small_shares_count_the_same():
    import pyarrow as pa

    rows = [(lang or "und", text or "") for lang, text in texts()]
    batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows])], ["lang", "text"])
    count = lambda size: sum((Counter({(lang, w): n for w, n in Counter(words.take(pa.array(ids)).to_pylist()).items()}) for lang, ids, words in c.shares(iter([batch]), size)), Counter())
    assert count(1) == count(1000) == count(c.SHARE)


def test_an_empty_table_has_no_phrases(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_query_matches_sql(spark, duck):
    small = data_dir("sf0.01")
    assert rows_of(c.document_collocations(spark, small).toPandas()) == rows_of(duck(small).sql(c.DOCUMENT_COLLOCATIONS_SQL).df())
