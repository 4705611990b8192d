"""Approximate nearest neighbours over learned partitions.

A sample's neighbour graph is cut into parts of equal size so that few neighbours are separated. A
small classifier learns the part of a vector; it files every vector under its most probable part and
sends a query to as many probable parts as the sample's own neighbours need. What is found there is
ranked by exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwork.llm.common import stored, table

SAMPLE = 8_192
LEVELS = 5
GRAPH_NEIGHBOURS = 10
RECALL = 0.96
BLOCK = 32_768
QUERY_BLOCK = 16_384


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product for each row."""
    out = []
    for a in range(0, len(x), 256):
        s = x[a : a + 256] @ x.T
        s[np.arange(len(s)), np.arange(a, a + len(s))] = -np.inf
        out.append(np.argpartition(-s, min(k, len(x) - 1) - 1, axis=1)[:, :k].copy())  # a slice would keep the whole block
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, levels: int) -> np.ndarray:
    """Halve the graph ``levels`` times. Each cut starts at a median; then the pairs that gain most change sides."""
    part = np.zeros(len(x), np.int64)
    for _ in range(levels):
        side = np.zeros(len(x), np.int64)
        for p in np.unique(part):
            at = np.flatnonzero(part == p)
            own = x[at] - x[at].mean(0)
            axis = np.linalg.eigh(own.T @ own)[1][:, -1]
            side[at[np.argsort(own @ axis, kind="stable")[len(at) // 2 :]]] = 1
            for _ in range(12):
                inside = part[graph[at]] == p
                pull = np.where(inside, np.where(side[graph[at]] == 1, 1, -1), 0).sum(1)
                right, left = at[side[at] == 1], at[side[at] == 0]
                r, l_ = np.sort(pull[side[at] == 1]), np.sort(-pull[side[at] == 0])
                n = min(len(r), len(l_))
                swaps = int(((r[:n] + l_[:n]) < 0).sum()) // 2
                if not swaps:
                    break
                leave = right[np.argsort(pull[side[at] == 1], kind="stable")[:swaps]]
                enter = left[np.argsort(-pull[side[at] == 0], kind="stable")[:swaps]]
                side[leave], side[enter] = 0, 1
        part = 2 * part + side
    return part


@dataclass
class Router:
    """A linear softmax classifier of parts, and how many of the most probable ones a query visits."""

    weights: np.ndarray
    visits: int

    def order(self, x: np.ndarray) -> np.ndarray:
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def fit_router(x: np.ndarray, levels: int = LEVELS, k: int = GRAPH_NEIGHBOURS, recall: float = RECALL) -> Router:
    """Learn parts on the sample ``x``; a query visits enough of them to meet ``recall`` of the sample's neighbours."""
    levels = min(levels, int(np.log2(max(1, len(x) // 64))) if len(x) >= 64 else 0)
    size = x.shape[1]
    if not levels:
        return Router(np.zeros((size + 1, 1)), 1)
    graph = neighbour_graph(x, k)
    part = balanced_parts(x, graph, levels)
    unit = np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.ones((len(x), 1))])
    target = np.eye(2**levels)[part]
    target = 0.5 * target + 0.5 * target[graph].mean(1)  # a part is probable where neighbours lie
    w = np.zeros((size + 1, 2**levels))
    speed = np.zeros_like(w)
    for _ in range(200):
        z = unit @ w
        p = np.exp(z - z.max(1, keepdims=True))
        speed = 0.9 * speed + unit.T @ (target - p / p.sum(1, keepdims=True)) / len(x)
        w += 4.0 * speed
    order = Router(w, 0).order(x)
    filed = order[:, 0]
    rank = np.argsort(order, axis=1)
    needed = np.sort(rank[np.arange(len(x))[:, None], filed[graph]].ravel())
    return Router(w, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, sample: int = SAMPLE
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; a query never finds its own id. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` in double precision, ties to the smaller id. The router is
    fitted on at most ``sample`` vectors; every vector is filed. Vectors that are null, empty, zero,
    not finite or of another length than most take no part. Repeated rows count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = df["embedding"].cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.where(df["vec_id"].isNotNull() & df["embedding"].isNotNull() & fine).select(df["vec_id"].cast("long").alias("vec_id"), x.alias("embedding"))

    rows, asked = usable(vectors), usable(queries)
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows, asked = (d.where(F.size("embedding") == (size["n"] if size else 0)) for d in (rows, asked))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["embedding"]
    router = fit_router(np.array(chosen.tolist(), float).reshape(len(chosen), size["n"] if size else 1), recall=recall)

    def deal(visits: int):
        def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    order = router.order(np.stack(batch["embedding"]))[:, :visits]
                    yield batch.loc[batch.index.repeat(order.shape[1])].assign(part=order.ravel())

        return dealt

    schema = "vec_id long, embedding array<double>, part int"
    filed, sent = stored(rows.mapInPandas(deal(1), schema), "filed_vectors"), asked.mapInPandas(deal(router.visits), schema)
    # Parts of any size are cut into blocks, and every block of queries meets every block of vectors.
    sizes = filed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    loads = sent.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("loads"))
    grid = stored(sizes.join(loads, "part"), "part_blocks")

    def cut(df: DataFrame, own: str, other: str) -> DataFrame:
        at = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return df.join(F.broadcast(grid), "part").select(
            "part", at.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "vec_id", "embedding"
        )

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(found):
            return pd.DataFrame(columns=columns)
        return pd.DataFrame(best_matches(asked, found, k), columns=columns)

    keys = ["part", "blocks", "loads"]
    met = cut(sent, "loads", "blocks").groupBy(*keys).cogroup(cut(filed, "blocks", "loads").groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.distinct().withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(asked: pd.DataFrame, found: pd.DataFrame, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, score) of the best ``k`` for each query, exact and with ties to the smaller id."""
    found = found.sort_values("vec_id")
    # Of equal vectors only the first k + 1 can be among the best k.
    found = found.assign(raw=found["embedding"].map(lambda v: v.tobytes())).drop_duplicates(["vec_id", "raw"])
    found = found[found.groupby("raw").cumcount() <= k]
    ids, x = found["vec_id"].to_numpy(np.int64), np.stack(found["embedding"])
    asked = asked.drop_duplicates("vec_id")
    out = []
    for a in range(0, len(asked), 256):
        names, q = asked["vec_id"].to_numpy(np.int64)[a : a + 256], np.stack(asked["embedding"].iloc[a : a + 256])
        scores = q @ x.T
        for name, own, s in zip(names.tolist(), q, scores, strict=True):
            s[ids == name] = -np.inf
            at = np.flatnonzero(s > -np.inf)
            if len(at) > k:
                least = np.partition(s, len(s) - k)[len(s) - k]
                at = np.flatnonzero(s >= least - 1e-9 * (1 + abs(least)))
            exact = (x[at] * own).sum(axis=1)  # the same sum for equal vectors, which a matrix product does not promise
            for i in np.lexsort((ids[at], -exact))[:k]:
                out.append((name, int(ids[at[i]]), float(exact[i])))
    return out


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
