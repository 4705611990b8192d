"""Quality scores on labels that follow the form of invented texts."""

import random

import numpy as np

from fieldwork.llm import quality
from tests.llm.frames import documents


def texts(n):
    pick, good, bad = random.Random(6), [], []
    for _ in range(n):
        words = ["".join(pick.choices("aeinrst", k=pick.randint(1, 9))) for _ in range(pick.randint(20, 120))]
        good.append(" ".join(words) + ".")
        bad.append(pick.choice([" ".join(w.upper() + "!!" for w in words), " ".join(words[:2] * 40), " | ".join(words)]))
    return [x for pair in zip(good, bad, strict=True) for x in pair]


def test_compression_covers_the_whole_of_a_long_text():
    at, part = quality.FEATURES.index("compression"), random.Random(3).randbytes(1 << 20).hex()
    assert abs(quality.text_features(" ".join([part] * 20))[at] / quality.text_features(part)[at] - 1) < 0.01


def test_held_out_accuracy(spark):
    docs = documents(spark, [*texts(300), None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality.score_quality(docs, quality.quality_model(docs, labels)).collect()
    assert len(rows) == 602 and all(0 <= r["quality_score"] <= 1 for r in rows)
    assert np.mean([(r["quality_score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in rows if 400 <= r["doc_id"] < 600]) > 0.97


def test_pairs_learn_what_single_features_cannot():
    pick = np.random.default_rng(3)
    x = pick.random((4000, 4))
    y = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:3000], y[:3000])
    assert (((model.score(x[3000:]) >= 0.5) == y[3000:]).mean()) > 0.9


def test_no_labels_and_an_empty_table(spark):
    docs = documents(spark, ["a b", None]).withColumnRenamed("source", "quality_score")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.quality_model(docs, none)
    assert [r["quality_score"] for r in quality.score_quality(docs, model).collect()] == [0.5, 0.5]
    assert quality.score_quality(docs.limit(0), model).count() == 0
