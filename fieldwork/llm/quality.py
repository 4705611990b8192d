"""Text quality by a generalised additive model with pairwise interactions.

The model holds a lookup table for each feature and for a few pairs of features. Boosting visits the
tables in turn and adds a shallow tree to each, so a score is the sum of a few looked-up values, and
every table can be read by itself. It is fitted on a bounded sample of labelled documents; Spark
extracts the features and scores all documents.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import table, text_of

MAX_LABELLED = 20_000
FEATURES = (
    "log_words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "upper", "digits",
    "symbols", "marked_words", "same_endings", "words_per_stop", "compression", "repeated_lines", "short_words",
)
BINS, PAIR_BINS = 48, 12
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 40, 6
RATE = 0.15
PIECE = 1 << 24


def _compressed_size(raw: bytes) -> int:
    """Bytes of ``raw`` after compression, of which only a piece is held at a time."""
    packer, whole = zlib.compressobj(1), memoryview(raw)
    return sum(len(packer.compress(whole[a : a + PIECE])) for a in range(0, len(raw), PIECE)) + len(packer.flush())


def text_features(text: str) -> list[float]:
    """Measures of form that hold in any language; all zero for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    raw = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(KIND[np.frombuffer(raw, np.uint8)], minlength=5)
    letters = max(1, kinds[1] + kinds[2])
    ends = Counter([w[-2:] for w in words if not w[-1].isalnum()])
    lines = [x for x in text.split("\n") if x]
    return [
        float(np.log(n)),
        len(text) / n,
        len(counts) / n**0.8,
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        kinds[1] / letters,
        kinds[3] / len(raw),
        kinds[4] / len(raw),
        ends.total() / n,
        max(ends.values(), default=0) / n,
        n / (1 + text.count(".")),
        _compressed_size(raw) / len(raw),
        1 - len(set(lines)) / max(1, len(lines)),
        sum(len(w) < 3 for w in words) / n,
    ]


# Kinds of bytes: 1 upper-case letters, 2 other letters (all of a multi-byte character), 3 digits, 4 other signs.
KIND = np.array([1 if 65 <= b <= 90 else 2 if 97 <= b <= 122 or b > 127 else 3 if 48 <= b <= 57 else 0 if b < 33 or b in b".,'" else 4 for b in range(256)])


@dataclass
class AdditiveModel:
    """Edges of the bins of each feature, and the tables whose values add up to a log-odds."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, (edges, values) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += values[np.searchsorted(edges, x[:, j], "right")]
        for a, b, values in self.pairs:
            total += values[np.searchsorted(self.pair_edges[a], x[:, a], "right"), np.searchsorted(self.pair_edges[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values for the bins of a tree with three leaves: the best split, then the best split of either side."""
    leaves = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None, None)
        for a, b in leaves:
            g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - g[-1] ** 2 / (w[-1] + 1)
            at = int(gain[:-1].argmax()) if b - a > 1 else None
            if at is not None and gain[at] > best[0]:
                best = (gain[at], (a, b), a + at + 1)
        if best[1] is None:
            break
        leaves.remove(best[1])
        leaves += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(gradient))
    for a, b in leaves:
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cross of one split in each direction."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    gs = [g, g[-1:] - g, g[:, -1:] - g, g[-1, -1] - g[-1:] - g[:, -1:] + g]
    ws = [w, w[-1:] - w, w[:, -1:] - w, w[-1, -1] - w[-1:] - w[:, -1:] + w]
    gain = sum(a**2 / (b + 1) for a, b in zip(gs, ws, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    v = [a[i, j] / (b[i, j] + 1) for a, b in zip(gs, ws, strict=True)]
    low, left = np.arange(len(g))[:, None] <= i, np.arange(g.shape[1])[None] <= j
    return float(gain[i, j]), np.where(low, np.where(left, v[0], v[2]), np.where(left, v[1], v[3]))


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables in turn; then those of the pairs that explain most of what is left."""
    if not len(y):
        return AdditiveModel(0.0)
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    def cut(v: np.ndarray, n: int) -> np.ndarray:
        return np.unique(np.quantile(v, np.linspace(0, 1, n + 1)[1:-1]))

    model.edges, model.pair_edges = [cut(v, BINS) for v in x.T], [cut(v, PAIR_BINS) for v in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, v, "right") for e, v in zip(model.edges, x.T, strict=True)]
    coarse = [np.searchsorted(e, v, "right") for e, v in zip(model.pair_edges, x.T, strict=True)]
    total = np.full(len(y), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, b in enumerate(bins):
            g, w = (np.bincount(b, v, len(model.tables[j])) for v in pull())
            step = RATE * _tree(g, w)
            model.tables[j] += step
            total += step[b]

    def grids(a: int, b: int) -> list[np.ndarray]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        return [np.bincount(coarse[a] * shape[1] + coarse[b], v, shape[0] * shape[1]).reshape(shape) for v in pull()]

    best = sorted(itertools.combinations(range(len(bins)), 2), key=lambda p: -_quarters(*grids(*p))[0])[:PAIRS]
    model.pairs = [(a, b, np.zeros((len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1))) for a, b in best]
    for _ in range(PAIR_ROUNDS):
        for a, b, values in model.pairs:
            step = RATE * _quarters(*grids(a, b))[1]
            values += step
            total += step[coarse[a], coarse[b]]
    return model


def quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Fit on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1), chosen by a hash of the id."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality")
    )
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": [text_features(t) for t in batch["text"]]})

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = texts.mapInPandas(measured, "quality double, x array<double>").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(len(found), len(FEATURES))
    order = np.lexsort([*x.T, found["quality"]])  # the order in which rows arrive does not matter
    return fit_additive_model(x[order], found["quality"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``quality_score``: the probability (0 to 1) that a text is good.

    Null and empty texts are scored like any other, with all features zero. A model fitted on no
    labels scores 0.5 throughout. A column that already has the new name is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.array([text_features(t) for t in batch], float).reshape(len(batch), len(FEATURES))))

    return docs.withColumn("quality_score", score(text_of(docs)))


def held_out(doc_id: Column) -> Column:
    """Rows that no model may learn from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scored = score_quality(docs.select("doc_id", "text"), quality_model(docs, labels.where(~held_out(labels["doc_id"]))))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    )
