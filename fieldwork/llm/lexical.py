"""Ranked lexical search: the best documents of a corpus for each query text.

A document's score sums weight times saturated frequency over the terms of the query. Within each
task the documents of a query are grouped by the mask of terms that they hold. No document of a mask
can score more than the best frequencies of its terms allow, so masks are scored from the highest
such limit down, until the next one lies below the worst of the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.common import LAST_ID, stored, table, text_of

BEST = 20
BLOCK_TERMS = 500_000  # terms of the queries that are searched together; more queries take more passes
GROUPS = 64  # the best documents of all tasks are first ranked in so many groups a query

LETTERS = bytes(range(ord("A"), ord("Z") + 1))
TERM_BYTES = bytes(range(ord("0"), ord("9") + 1)) + LETTERS + LETTERS.lower() + bytes(range(0x80, 0x100))
AS_TERMS = bytes(c if c in TERM_BYTES else 0x20 for c in range(256)).translate(bytes.maketrans(LETTERS, LETTERS.lower()))


def terms(text: bytes) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII in UTF-8 text, with A-Z in lower case."""
    return text.translate(AS_TERMS).split()


def blocks(queries: DataFrame, size: int = BLOCK_TERMS) -> Iterator[list[tuple[int, Counter]]]:
    """Queries (id and counted terms) in groups that hold about ``size`` terms, so that each fits a task."""
    block, held = [], 0
    for item, text in queries.select("item_id", text_of(queries).cast("binary").alias("text")).distinct().toLocalIterator():
        block.append((item, Counter(terms(bytes(text)))))
        held += len(block[-1][1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def matches(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc``, its number of terms ``n``, and which of the numbered terms it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                held.append(np.fromiter(found.keys(), np.int32, len(found)))
                times.append(np.fromiter(found.values(), np.int64, len(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc", "n", "terms", "times"],
            )

    rows = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)).alias("doc"), text_of(docs).cast("binary").alias("text"))
    return rows.mapInArrow(find, "doc long, n long, terms array<int>, times array<long>").where("n > 0")


class Postings:
    """The term occurrences of one batch of documents, ordered by term."""

    def __init__(self, batch: pa.RecordBatch):
        held, times = batch.column(2), batch.column(3)
        lengths = np.diff(held.offsets.to_numpy())
        term = held.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.ids = batch.column(0).to_numpy()
        self.row = np.repeat(np.arange(len(lengths)), lengths)[order]
        often, norm = times.flatten().to_numpy()[order], batch.column(1).to_numpy()[self.row]
        self.part = 1_000_000_000 * often // (1000 * often + 12 * norm)
        self.terms, self.starts = np.unique(term[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(term))

    def of(self, wanted: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and score parts of those of the ``wanted`` terms that occur here."""
        if not len(self.terms):
            return []
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        return [(self.row[self.starts[k] : self.ends[k]], self.part[self.starts[k] : self.ends[k]] * w) for k, t, w in zip(at, wanted, weights) if self.terms[k] == t and w]


def by_mask(found: list[tuple[np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows grouped by the mask of terms that they hold, the highest score limit first.

    Returns the rows, where each group ends, and each group's limit.
    """
    words = np.zeros((1 + (len(found) - 1) // 64, size), np.uint64)
    limit = np.zeros(size, np.int64)
    for k, (rows, parts) in enumerate(found):
        words[k // 64, rows] |= np.uint64(1 << k % 64)
        limit[rows] += parts.max()
    rows = np.flatnonzero(limit)
    order = np.lexsort((*words[:, rows], -limit[rows]))
    rows = rows[order]
    ends = np.flatnonzero(np.append((words[:, rows[1:]] != words[:, rows[:-1]]).any(axis=0), True)) + 1
    return rows, ends, limit[rows[ends - 1]]


def best_of(found: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best documents among ``best`` and those of a batch."""
    rows, ends, limits = by_mask(found, len(ids))
    scores, docs = best
    done, step = 0, k
    while done < len(ends) and (len(scores) < k or limits[done] >= scores[-1]):
        upto = min(len(ends), done + step)
        if len(scores) == k:
            upto = max(done + 1, min(upto, int(np.searchsorted(-limits, -scores[-1], side="right"))))
        chosen = np.sort(rows[ends[done - 1] if done else 0 : ends[upto - 1]])
        total = np.zeros(len(chosen), np.int64)
        for held, parts in found:
            at = np.minimum(np.searchsorted(held, chosen), len(held) - 1)
            total += np.where(held[at] == chosen, parts[at], 0)
        scores, docs = np.append(scores, total), np.append(docs, ids[chosen])
        order = np.lexsort((docs, -scores))[:k]
        scores, docs = scores[order], docs[order]
        done, step = upto, step * 2
    return scores, docs


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of each query by score, at most; equal scores by smaller ``doc_id``.

    ``docs`` holds ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other columns are
    ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Null and empty texts
    find nothing and are not found. Each of several rows with equal ``doc_id`` is a document; a missing
    id ranks behind equal scores. Queries equal in id and text count once.
    """
    spark = docs.sparkSession
    results = [ranked(docs, block, k) for block in blocks(queries)]
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def ranked(docs: DataFrame, block: list[tuple[int, Counter]], k: int) -> DataFrame:
    """The result of :func:`search` for one block of queries."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted(set().union(*(counted for _, counted in block))))}
    held = stored(matches(docs, numbers), "matched_terms")
    n_docs, n_terms = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = []
    for _, counted in block:
        wanted = np.array(sorted(numbers[t] for t in counted), np.int32)
        often = {numbers[t]: c for t, c in counted.items()}
        asked.append((wanted, weights[wanted] * np.array([often[t] for t in wanted.tolist()], np.int64) if len(wanted) else weights[:0]))
    shared = spark.sparkContext.broadcast(asked)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(shared.value)
        for batch in batches:
            postings = Postings(batch)
            for i, (wanted, weight) in enumerate(shared.value):
                if found := postings.of(wanted, weight):
                    best[i] = best_of(found, postings.ids, best[i], k)
        sizes = [len(s) for s, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes), np.concatenate([d for _, d in best]), np.concatenate([s for s, _ in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc", "score"])

    # Products of counts may pass 64 bits.
    norm = F.expr(f"75 + cast((25 * cast(n as decimal(18)) * {n_docs}BD) div {max(n_terms, 1)}BD as long)")
    found = held.select("doc", norm.alias("norm"), "terms", "times").mapInArrow(score, "item long, doc long, score long").where("score > 0")
    order = [F.desc("score"), F.asc("doc")]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(GROUPS))).orderBy(*order)
    few = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k).drop("rank")
    top = few.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "item long, item_id long")
    return top.join(F.broadcast(ids), "item").select("item_id", "rank", F.when(F.col("doc") != LAST_ID, F.col("doc")).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"))


BENCHMARK_SEARCH_SQL = r"""
WITH lowered AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), sized AS (
    SELECT doc_id, terms, len(terms) AS n FROM lowered WHERE len(terms) > 0
), totals AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sized
), counted AS (
    SELECT doc_id, n, term, count(*) AS tf FROM (SELECT doc_id, n, unnest(terms) AS term FROM sized) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counted, totals GROUP BY term, docs
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN counted USING (term) JOIN weights USING (term), totals
    GROUP BY item_id, doc_id
), placed AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scored WHERE score > 0
)
SELECT * FROM placed WHERE rank <= 20
"""
